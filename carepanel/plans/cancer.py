"""Cancer waiting times: monthly share treated within the standard per
provider and 62-day sheet, and its quarterly form per care system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.functions.numbers import ratio
from carepanel.functions.periods import fiscal_quarter, fiscal_year, month_year_text
from carepanel.operators.apportion import apportion
from carepanel.operators.rollups import quarterly_to_annual
from carepanel.operators.cells import column_labels, row_labels, scope_cells
from carepanel.plans.indicator import with_value
from carepanel.plans.inputs import Inputs, as_inputs, release_cells
from carepanel.plans.orgs import org_crosswalk

PERIOD_ROW, TYPE_ROW = 4, 5
TOTAL, WITHIN = "Total Treated", "Within Standard"


def tidy_cancer_cells(cells: DataFrame) -> DataFrame:
    """62-day sheets to a monthly indicator per provider and sheet."""
    sheets = scope_cells(cells, path_contains="/cancer/", sheet_starts="62").filter(F.col("row") > 3)
    data = row_labels(sheets, {"org": 1, "org_name": 2}).filter(
        (F.col("row") > TYPE_ROW) & (F.col("col") > 2))
    periods = sheets.filter(F.col("row") == PERIOD_ROW).select(
        "path", "sheet", "col",
        F.coalesce(F.col("date"), F.try_to_date(F.trim("text")), month_year_text("text"))
        .cast("string").alias("text"))
    data = column_labels(data, periods, "period", fill_right=True)
    data = column_labels(data, sheets.filter(F.col("row") == TYPE_ROW), "type")
    d = F.to_date("period")
    out = (data.filter(F.col("type").isin(TOTAL, WITHIN))
           .groupBy(F.year(d).alias("year"), F.month(d).alias("month"), "org", "org_name", "sheet")
           .agg(F.max(F.when(F.col("type") == WITHIN, F.col("number"))).alias("numerator"),
                F.max(F.when(F.col("type") == TOTAL, F.col("number"))).alias("denominator")))
    return out.select("year", "month", "org", "org_name",
                      F.concat(F.col("sheet"), F.lit(" (proportion within standard)")).alias("metric"),
                      "numerator", "denominator", ratio("numerator", "denominator").alias("value"),
                      F.lit("monthly").alias("frequency"))


def cancer_waits(inputs: Inputs) -> DataFrame:
    return inputs.derived("tidy_cancer_waits", lambda i: tidy_cancer_cells(release_cells(i, path_contains="/cancer/")))


def by_system(waits: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Quarterly counts split equally over each provider's care systems."""
    q = waits.withColumns({"fy": fiscal_year("year", "month"), "quarter": fiscal_quarter("month")})
    s = apportion(q, crosswalk, "org", ["numerator", "denominator"], ["metric", "fy", "quarter"],
                  split=True, how="inner", empty_as_zero=True)
    return with_value(s.select(F.col("fy").alias("year"), "quarter", "org", "metric", "numerator",
                               "denominator"), "quarterly")


# Queries

def tidy_cancer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of cancer patients treated within the standard."""
    return cancer_waits(as_inputs(spark, data_dir))


def cancer_waits_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly share treated within the standard per care system and sheet."""
    i = as_inputs(spark, data_dir)
    return by_system(cancer_waits(i), org_crosswalk(i))


def cancer_waits_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Financial-year share of cancer patients treated within the standard
    per care system and sheet: the quarterly counts summed over the year's
    fiscal quarters, then divided."""
    i = as_inputs(spark, data_dir)
    return quarterly_to_annual(by_system(cancer_waits(i), org_crosswalk(i)), "sum", "financial")

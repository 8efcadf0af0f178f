"""Delayed discharges: daily share of patients no longer meeting the criteria
to reside who remain in hospital, and its monthly and quarterly averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.functions.numbers import ratio, strict_mean
from carepanel.functions.periods import fiscal_quarter, fiscal_year
from carepanel.operators.cells import anchor_rows, column_labels, row_labels, scope_cells
from carepanel.plans.indicator import header_text
from carepanel.plans.inputs import Inputs, as_inputs, release_cells

NO_LONGER_MEET = "Number of patients who no longer meet the criteria to reside"
REMAINING = "Number of patients remaining in hospital who no longer meet the criteria to reside"
DAILY_METRIC = "Proportion of patients who no longer meet the criteria to reside that remain in hospital"
MONTHLY_METRIC = ("Average daily proportion of patients who no longer meet the criteria to reside "
                  "that remain in hospital")


def tidy_discharge_cells(cells: DataFrame) -> DataFrame:
    """Daily sitrep sheets to one row per date and care system. The date row
    is the first row holding a column-5 cell; metrics are in the row below."""
    sheet = scope_cells(cells, path_contains="/nctr/", sheet="Table 2")
    anchored = sheet.join(anchor_rows(sheet, F.col("col") == 5), ["path", "sheet"])
    region = anchored.filter(F.col("row") >= F.col("anchor_row"))
    data = row_labels(region, {"region": 2, "org": 3, "org_name": 4}).filter(
        (F.col("row") > F.col("anchor_row") + 1) & (F.col("col") >= 5))
    data = column_labels(data, header_text(region.filter(F.col("row") == F.col("anchor_row"))), "date_text",
                         fill_right=True)
    data = column_labels(data, region.filter(F.col("row") == F.col("anchor_row") + 1), "metric_text")
    kept = data.filter(F.coalesce(F.col("org").startswith("Q"), F.lit(False))
                       & F.col("metric_text").isin(REMAINING, NO_LONGER_MEET))
    daily = kept.groupBy(F.try_to_date("date_text").alias("date"), "region", "org", "org_name").agg(
        F.max(F.when(F.col("metric_text") == REMAINING, F.col("number"))).alias("numerator"),
        F.max(F.when(F.col("metric_text") == NO_LONGER_MEET, F.col("number"))).alias("denominator"),
    )
    return daily.select("date", "region", "org", "org_name", F.lit(DAILY_METRIC).alias("metric"),
                        "numerator", "denominator", ratio("numerator", "denominator").alias("value"))


def daily(inputs: Inputs) -> DataFrame:
    return inputs.derived("tidy_discharge_delays", lambda i: tidy_discharge_cells(release_cells(i, path_contains="/nctr/")))


def monthly_average(daily_rows: DataFrame) -> DataFrame:
    """Calendar-month means of the daily counts; a month with any missing day
    value is NULL."""
    m = daily_rows.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "org", "org_name").agg(
        strict_mean("numerator").alias("numerator"), strict_mean("denominator").alias("denominator"))
    return m.select("year", "month", "org", "org_name", F.lit(MONTHLY_METRIC).alias("metric"),
                    "numerator", "denominator", ratio("numerator", "denominator").alias("value"),
                    F.lit("monthly").alias("frequency"))


def quarterly_average(monthly: DataFrame) -> DataFrame:
    """Fiscal-quarter means of the monthly measures, NULLs skipped."""
    q = monthly.groupBy(fiscal_year("year", "month").alias("year"), fiscal_quarter("month").alias("quarter"),
                        "org", "org_name").agg(F.avg("numerator").alias("numerator"),
                                               F.avg("denominator").alias("denominator"))
    return q.select("year", "quarter", "org", "org_name", "numerator", "denominator",
                    ratio("numerator", "denominator").alias("value"), F.lit("quarterly").alias("frequency"))


# Queries

def tidy_discharge_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of delayed-discharge patients remaining in hospital."""
    return daily(as_inputs(spark, data_dir))


def discharge_delays_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly average daily share of delayed-discharge patients remaining."""
    return monthly_average(daily(as_inputs(spark, data_dir)))


def discharge_delays_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly average of the monthly delayed-discharge measures."""
    return quarterly_average(monthly_average(daily(as_inputs(spark, data_dir))))


def regional_monthly_average(daily_rows: DataFrame) -> DataFrame:
    """Per region and calendar month: each day's counts summed over the
    region's care systems that report both, then averaged over the days."""
    per_day = daily_rows.dropna(subset=["numerator", "denominator"]).groupBy("region", "date").agg(F.sum("numerator").alias("numerator"),
                                                       F.sum("denominator").alias("denominator"))
    m = per_day.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "region").agg(
        F.avg("numerator").alias("numerator"), F.avg("denominator").alias("denominator"))
    return m.select("year", "month", "region", "numerator", "denominator",
                    ratio("numerator", "denominator").alias("value"), F.lit("monthly").alias("frequency"))


def discharge_delays_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly average daily share of delayed-discharge patients remaining in
    hospital per region, from its care systems' daily counts."""
    return regional_monthly_average(daily(as_inputs(spark, data_dir)))

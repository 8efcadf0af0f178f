"""Emergency department attendances: monthly share over four hours per care
system and department type, with quarterly and annual sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepanel.functions.numbers import ratio, to_number
from carepanel.functions.periods import month_year_text
from carepanel.operators.cells import column_labels, keep_selected_sheets, row_labels, scope_cells, value_right_of
from carepanel.operators.rollups import monthly_to_quarterly, quarterly_to_annual
from carepanel.plans.inputs import Inputs, as_inputs, release_cells

SHEET_RULES = ["System Level Data", "STP Level Data"]
CATEGORY_ROW, DEPARTMENT_ROW = 15, 16
ATTENDANCES = "A&E attendances"
OVER_FOUR_HOURS = [
    "A&E attendances > 4 hours from arrival to admission, transfer or discharge",
    "A&E attendances greater than 4 hours from arrival to admission, transfer or discharge",
]
DEPARTMENT_PREFIXES = ["Type 1 Departments - ", "Type 2 Departments - ", "Type 3 Departments - "]
TOTAL_DEPARTMENTS = "Total attendances"
PLACEHOLDERS = ["N/A", "-", ""]
# Limits of a chart of individual values, in mean moving ranges; consecutive values on one side that make a shift.
LIMIT_RANGES, SHIFT_RUN = 2.66, 7
# Differences up to this count as equal.
TOLERANCE = 1e-9


def tidy_emergency_cells(cells: DataFrame) -> DataFrame:
    """System-level attendance sheets to a monthly indicator per care system
    and department type."""
    ae = keep_selected_sheets(scope_cells(cells, path_contains="/ae/"), SHEET_RULES)
    period = (value_right_of(ae, "Period:", "period_text")
              .groupBy("path", "sheet").agg(F.min_by("period_text", F.struct("row", "col")).alias("period_text")))
    region = ae.filter((F.col("row") > 14) & (F.col("col") >= 2))
    data = row_labels(region, {"org": 2, "org_name": 3}).filter(
        (F.col("row") > DEPARTMENT_ROW) & (F.col("col") > 3))
    data = column_labels(data, region.filter(F.col("row") == CATEGORY_ROW), "category", fill_right=True)
    data = column_labels(data, region.filter(F.col("row") == DEPARTMENT_ROW), "department")
    dept = F.when(F.col("department") == "Total Attendances > 4 hours", F.lit(TOTAL_DEPARTMENTS)).otherwise(
        F.col("department"))
    keep_dept = F.lit(False)
    for prefix in DEPARTMENT_PREFIXES:
        keep_dept = keep_dept | dept.startswith(prefix)
    keep_dept = keep_dept | (dept == TOTAL_DEPARTMENTS)
    value = to_number("number", "text", null_tokens=PLACEHOLDERS)
    rows = (data.withColumn("metric", dept).filter(F.coalesce(keep_dept, F.lit(False)))
            .join(period, ["path", "sheet"], "left"))
    d = month_year_text("period_text")
    out = (rows.groupBy(F.year(d).alias("year"), F.month(d).alias("month"), "org", "org_name", "metric")
           .agg(F.max(F.when(F.col("category").isin(OVER_FOUR_HOURS), value)).alias("numerator"),
                F.max(F.when(F.col("category") == ATTENDANCES, value)).alias("denominator")))
    return out.select("year", "month", "org", "org_name", "metric", "numerator", "denominator",
                      ratio("numerator", "denominator").alias("value"), F.lit("monthly").alias("frequency"))


def emergency(inputs: Inputs) -> DataFrame:
    return inputs.derived("tidy_emergency", lambda i: tidy_emergency_cells(release_cells(i, path_contains="/ae/")))


def control_chart(indicator: DataFrame) -> DataFrame:
    """Each month's value against its series' usual variation.

    A series is an organisation's and metric's months in time order; missing
    months are passed over. ``outside`` flags values beyond the limits, which
    a series of one month doesn't have; ``shift`` flags runs of at least
    SHIFT_RUN values on one side of the centre. A window holds one series,
    that is one row per month."""
    series = Window.partitionBy("org", "metric")
    in_time = series.orderBy("year", "month")
    value, centre = F.col("value"), F.col("centre")
    monthly = (indicator.filter(value.isNotNull()).groupBy("year", "month", "org", "metric")
               .agg(ratio(F.sum("numerator"), F.sum("denominator")).alias("value")))
    side = F.when(value - centre > TOLERANCE, 1).when(centre - value > TOLERANCE, -1).otherwise(0)
    turned = (F.col("side") != F.lag("side").over(in_time)).cast("int")
    spread = LIMIT_RANGES * F.avg("moved").over(series)
    return (monthly.withColumns({"centre": F.avg("value").over(series), "moved": F.abs(value - F.lag("value").over(in_time))})
            .withColumns({"lower_limit": centre - spread, "upper_limit": centre + spread, "side": side})
            .withColumn("turned", F.coalesce(turned, F.lit(0)))
            .withColumn("run", F.sum("turned").over(in_time))
            .withColumn("run_length", F.count(F.lit(1)).over(Window.partitionBy("org", "metric", "run")))
            .select("year", "month", "org", "metric", "value", "centre", "lower_limit", "upper_limit",
                    ((value < F.col("lower_limit") - TOLERANCE) | (value > F.col("upper_limit") + TOLERANCE)).alias("outside"),
                    ((F.col("side") != 0) & (F.col("run_length") >= SHIFT_RUN)).alias("shift")))


def _no_name(df: DataFrame) -> DataFrame:
    return df.drop("org_name")


# Queries

def tidy_emergency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of attendances over four hours per care system and
    department type."""
    return emergency(as_inputs(spark, data_dir))


def emergency_breach_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly four-hour breaches and attendances per care system and
    department type."""
    return monthly_to_quarterly(_no_name(emergency(as_inputs(spark, data_dir))), "sum")


def emergency_annual_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-hour breaches and attendances per financial year, from quarters."""
    q = monthly_to_quarterly(_no_name(emergency(as_inputs(spark, data_dir))), "sum")
    return quarterly_to_annual(q, "sum", "financial")


def emergency_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a care system's share of waits over four hours departs
    from its usual variation."""
    return control_chart(emergency(as_inputs(spark, data_dir)))

"""GP appointment counts from monthly appointment CSV rows.

Every aggregate here groups by member file, area code and a small attribute,
so Spark's partial (map-side) aggregation shrinks the largest table in the
collection before any shuffle; a hot area code only makes one partial
aggregate larger, never one task's input.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepanel.functions.numbers import ratio, strict_sum, zero_sum
from carepanel.operators.columns import first_present
from carepanel.plans.inputs import Inputs, as_inputs
from carepanel.session import stored_folder
from carepanel.sources.tables import files_version

# Header variants over the years: the area column and the status column.
AREA_ALIASES = ["stp_ons_code", "icb_ons_code", "stp_code"]
STATUS_ALIASES = ["appt_status", "appointment_status"]
WAIT_KEYS = ["member", "area_code", "time_between_book_and_appt"]
# Stands for an empty text while CSV files are read, where nothing at all means NULL.
EMPTY = "\x00"
# Table of finished months beside the CSV files; readers skip names that start so.
FINISHED = "_finished"


def harmonise(appointments: DataFrame) -> DataFrame:
    """Add ``area_code`` and ``status``: the first filled of each alias set
    present in the table."""
    return appointments.withColumns({
        "area_code": first_present(appointments, AREA_ALIASES),
        "status": first_present(appointments, STATUS_ALIASES),
    })


def attended_wait_counts(appointments: DataFrame) -> DataFrame:
    """Attended appointments per member, area code and booking delay. The sum
    is NULL when any summed count is NULL; repeated rows each count."""
    return (harmonise(appointments).filter(F.col("status") == "Attended")
            .groupBy(*WAIT_KEYS)
            .agg(strict_sum("count_of_appointments").cast("bigint").alias("count_of_appointments")))


def written_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts that ``write_monthly_csv`` has stored; no rows where there are none yet."""
    schema = "area_code string, time_between_book_and_appt string, count_of_appointments bigint, member string"
    try:
        stored = spark.read.schema(schema).option("header", True).option("emptyValue", EMPTY).csv(out_dir)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], schema)
    return stored.replace(EMPTY, "", ["area_code", "time_between_book_and_appt"]).select(*WAIT_KEYS, "count_of_appointments")


def _append_csv(counts: DataFrame, out_dir: str) -> None:
    (counts.write.mode("append").partitionBy("member").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out_dir))


def write_monthly_csv(counts: DataFrame, out_dir: str) -> list[str | None]:
    """Write one headed CSV folder per member month under ``out_dir``
    (``member=<name>/``); members without rows get none. Members already
    written by an earlier run are skipped, so a rerun after a stop only
    writes what is missing; a member's files appear only when its write job
    commits. Returns the members written."""
    done = written_counts(counts.sparkSession, out_dir).select(F.col("member").alias("written")).distinct()
    todo = counts.join(done, F.col("member").eqNullSafe(F.col("written")), "left_anti").repartition("member").persist()
    members = [r.member for r in todo.select("member").distinct().collect()]
    if members:
        _append_csv(todo, out_dir)
    todo.unpersist()
    return sorted(members, key=lambda m: (m is None, m))


def finished_months(spark: SparkSession, out_dir: str) -> DataFrame:
    """``member`` of every month that ``write_missing_months`` has finished,
    with or without attended appointments, or that has a file."""
    done = written_counts(spark, out_dir).select("member")
    try:
        return done.unionByName(spark.read.schema("member string").parquet(f"{out_dir}/{FINISHED}")).distinct()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return done.distinct()


def write_missing_months(appointments: DataFrame, out_dir: str) -> list[str | None]:
    """Count the appointments of the months not finished yet and write them
    as ``write_monthly_csv`` does. Of finished months only the names are read,
    so a rerun with nothing new reads no counts. Returns the months counted."""
    spark = appointments.sparkSession
    done = finished_months(spark, out_dir).withColumnRenamed("member", "finished")
    names = appointments.select("member").distinct()
    missing = [r.member for r in names.join(done, F.col("member").eqNullSafe(F.col("finished")), "left_anti").collect()]
    if missing:
        wanted = F.col("member").isin([m for m in missing if m is not None])
        wanted = wanted | F.col("member").isNull() if None in missing else wanted
        # One file a month, written side by side: the counts are too few to be spread by their size.
        tasks = min(len(missing), spark.sparkContext.defaultParallelism)
        _append_csv(attended_wait_counts(appointments.filter(wanted)).repartition(tasks, "member"), out_dir)
        spark.createDataFrame([(m,) for m in missing], "member string").coalesce(1).write.mode("append").parquet(f"{out_dir}/{FINISHED}")
    return sorted(missing, key=lambda m: (m is None, m))


def dna_rates(appointments: DataFrame) -> DataFrame:
    """Share of booked appointments not attended, per member and area."""
    a = harmonise(appointments).filter(F.col("status").isin("Attended", "DNA"))
    counted = a.groupBy("member", "area_code").agg(
        zero_sum(F.when(F.col("status") == "DNA", F.col("count_of_appointments"))).cast("double").alias("numerator"),
        zero_sum("count_of_appointments").cast("double").alias("denominator"),
    )
    return counted.withColumn("value", ratio("numerator", "denominator"))


def mode_mix(appointments: DataFrame) -> DataFrame:
    """Appointments per member, area and mode, with each mode's share of the
    member and area total (a window over the small aggregated groups)."""
    counted = (harmonise(appointments).groupBy("member", "area_code", "appt_mode")
               .agg(zero_sum("count_of_appointments").cast("bigint").alias("appointments")))
    total = F.sum("appointments").over(Window.partitionBy("member", "area_code"))
    return counted.withColumn("share", ratio(F.col("appointments"), total))


def practice_sketches(appointments: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """A HyperLogLog sketch of the practice codes per member and area. The
    aggregate buffer is bounded (2^lg_config_k registers at most, far fewer
    for small counts, which the sketch keeps exactly), and sketches can be
    stored and merged later with ``hll_union_agg``."""
    return (harmonise(appointments).groupBy("member", "area_code")
            .agg(F.hll_sketch_agg("gp_code", lg_config_k).alias("sketch")))


def distinct_practices(appointments: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct practices per member and area."""
    return practice_sketches(appointments, lg_config_k).select(
        "member", "area_code", F.hll_sketch_estimate("sketch").cast("double").alias("practices"))


def gp_waits(inputs: Inputs) -> DataFrame:
    return inputs.derived("gp_wait_counts", lambda i: attended_wait_counts(i.table("appointments")))


# Queries

def gp_wait_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attended GP appointments per monthly member file, area code and booking
    delay, stored as one CSV per month. Returns what is stored. A rerun over
    the same files counts only missing months; changed files start afresh."""
    inputs = as_inputs(spark, data_dir)
    out_dir = f"{stored_folder(spark, 'monthly_wait_counts', data_dir)}/{files_version(inputs.table('appointments'))}"
    write_missing_months(inputs.table("appointments"), out_dir)
    return written_counts(spark, out_dir)


def dna_rate_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of booked GP appointments not attended, per area code and month."""
    return dna_rates(as_inputs(spark, data_dir).table("appointments"))


def appointment_mode_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments by mode and each mode's share per area code and month."""
    return mode_mix(as_inputs(spark, data_dir).table("appointments"))


def approx_distinct_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of reporting practices per area code and month."""
    return distinct_practices(as_inputs(spark, data_dir).table("appointments"))


def member_period(member: Column | str) -> tuple[Column, Column]:
    """Year and month of a member name like 'Apr_22.csv'."""
    from carepanel.functions.periods import month_number
    m = F.col(member) if isinstance(member, str) else member
    pattern = r"^([A-Za-z]{3})_([0-9]{2})\.csv$"
    year = (F.lit(2000) + F.regexp_extract(m, pattern, 2).try_cast("int")).cast("int")
    month = month_number(F.regexp_extract(m, pattern, 1))
    return year, month

"""Attended appointment counts kept current as appointment rows arrive.

Two forms: a Structured Streaming job over a landing folder of Parquet files,
and a batch upsert run at given cut times. Both store the counts themselves,
one partition a month, and replace only the months that new rows belong to, so
late rows change their own month and nothing is recounted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carepanel.functions.numbers import strict_sum
from carepanel.plans.appointments import WAIT_KEYS, attended_wait_counts
from carepanel.streaming.store import replace_partitions, stored_rows

COUNTS = "member string, area_code string, time_between_book_and_appt string, count_of_appointments long"


def _months(rows: DataFrame) -> list[str]:
    """The months (member names) that rows belong to."""
    return [r.member for r in rows.select("member").distinct().collect()]


def start_wait_count_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, checkpoint: str,
                            table_dir: str, files_per_batch: int = 64,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Stream the landing folder into a stored table of counts.

    The streaming aggregation keeps per-key totals in its state store
    (checkpointed, so a restart neither loses nor repeats rows) and emits the
    keys a micro-batch changed. Their new totals take the place of the old
    ones in the stored table, so a replayed batch leaves it as it is. Runs
    until the files present have been processed.

    ``files_per_batch`` bounds a micro-batch; a month is rewritten once for
    all the files of a batch. ``state_partitions`` sets the number of state partitions when the query
    first starts (it is then fixed by the checkpoint); the key space here is
    months times areas times delay bands, so it can be far below the batch
    shuffle setting. The stream takes a copy of the session settings when it
    starts, so the session's own setting is restored straight after.
    """
    rows = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        months = _months(batch)
        if months:
            same_key = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in WAIT_KEYS]
            unchanged = (stored_rows(batch.sparkSession, table_dir, COUNTS).filter(F.col("member").isin(months)).alias("old")
                         .join(batch.alias("new"), same_key, "left_anti"))
            replace_partitions(unchanged.unionByName(batch), table_dir, "member")
        batch.unpersist()

    writer = (attended_wait_counts(rows).writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def streamed_wait_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table that the stream keeps."""
    return stored_rows(spark, table_dir, COUNTS).select(*WAIT_KEYS, "count_of_appointments")


def upsert_loaded_rows(appointments: DataFrame, store_dir: str, cut: str) -> bool:
    """Merge rows loaded after the last recorded cut and up to ``cut``
    (a timestamp text) into the stored counts. Returns False, changing
    nothing, when ``cut`` is not after the last recorded cut.

    Every month also holds the cut it was last merged at. A run that is
    repeated after a stop leaves out the months that it had already merged."""
    spark = appointments.sparkSession
    last = stored_rows(spark, f"{store_dir}/cuts", "cut string").agg(F.max("cut")).first()[0]
    if last is not None and cut <= last:
        return False
    loaded, moment = F.col("loaded_at"), appointments.schema["loaded_at"].dataType
    new_rows = appointments.filter(loaded <= F.lit(cut).cast(moment))
    if last is not None:
        new_rows = new_rows.filter(loaded > F.lit(last).cast(moment))
    stored = stored_rows(spark, f"{store_dir}/months", f"{COUNTS}, merged_at string")
    merged = _months(stored.filter(F.col("merged_at") == cut))
    months = [m for m in _months(new_rows) if m not in merged]
    if months:
        wanted = F.col("member").isin(months)
        both = stored.filter(wanted).drop("merged_at").unionByName(attended_wait_counts(new_rows.filter(wanted)))
        sums = both.groupBy(*WAIT_KEYS).agg(strict_sum("count_of_appointments").cast("bigint").alias("count_of_appointments"))
        replace_partitions(sums.withColumn("merged_at", F.lit(cut)), f"{store_dir}/months", "member")
    spark.createDataFrame([(cut,)], "cut string").coalesce(1).write.mode("append").parquet(f"{store_dir}/cuts")
    return True


def upserted_wait_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The table that ``upsert_loaded_rows`` keeps."""
    return stored_rows(spark, f"{store_dir}/months", COUNTS).select(*WAIT_KEYS, "count_of_appointments")

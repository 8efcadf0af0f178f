"""Load only the monthly files that have not been loaded yet.

The landing folder is a file stream: its checkpoint remembers which archives
were taken, so a run opens new ones only and no list of files passes through
the driver. A manifest table holds the monthly files of every archive. Of each
month the first archive counts; its rows become a partition of their own, so a
replay after a stop writes the same partitions instead of adding rows twice.
"""

from __future__ import annotations

import re
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepanel.functions.text import base_name
from carepanel.sources.zip_csv import APPOINTMENT_SCHEMA, decode_archives, relative_archives

#: The part of a file's name that says which month it holds ('Apr_22.csv').
MONTHLY_FILE = r"[A-Za-z]{3}_[0-9]{2}\.csv"
ARCHIVE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
MANIFEST_SCHEMA = "path string, member string, month string, loaded boolean, batch long"
#: A stream ignores files this much older than its newest one; archives may be copied with their old times.
OLDEST_FILE = "36500d"


def read_manifest(spark: SparkSession, manifest: str) -> DataFrame:
    """The manifest: a row per monthly file of every archive opened, and one
    without a member for an archive that holds none. Empty before the first run."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{manifest}/files")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def archive_members(archives: DataFrame, member_pattern: str) -> DataFrame:
    """``path, member, month`` of the monthly files in the given archives."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
                    names = ((name, re.search(member_pattern, name)) for name in archive.namelist())
                    found += [(path, name, month.group()) for name, month in names if month] or [(path, None, None)]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in range(3)], ["path", "member", "month"])

    return archives.select("path", "content").mapInArrow(listed, "path string, member string, month string")


def ingest_new_archives(spark: SparkSession, landing: str, manifest: str, table: str,
                        schema: T.StructType = APPOINTMENT_SCHEMA, member_pattern: str = MONTHLY_FILE,
                        path_glob: str = "*.zip") -> DataFrame:
    """Append the monthly files not loaded yet to ``table`` and record them in
    ``manifest``. Returns the names of the archives that this run opened.

    Of several archives with the same month the first by path counts, unless an
    earlier run has loaded the month. An archive is known by its path: one
    replaced under its old name isn't opened again.
    """
    batches: list[int] = []

    def load(archives: DataFrame, batch: int) -> None:
        spark = archives.sparkSession
        batches.append(batch)
        loaded = read_manifest(spark, manifest).filter(F.col("loaded") & (F.col("batch") < batch)).select("month").distinct()
        members = archive_members(archives, member_pattern)
        first = members.filter("month is not null").groupBy("month").agg(F.min("path").alias("first_path")).join(loaded, "month", "left_anti")
        (members.join(first, "month", "left")
         .select("path", "member", "month", F.coalesce(F.col("path") == F.col("first_path"), F.lit(False)).alias("loaded"))
         .coalesce(1).write.mode("overwrite").parquet(f"{manifest}/files/batch={batch}"))
        # The list is read back from storage: its size is known, so the archives' bytes are not shuffled for a short one.
        wanted = (read_manifest(spark, manifest).filter(F.col("loaded") & (F.col("batch") == batch))
                  .groupBy("path").agg(F.collect_set("member").alias("members")))
        rows = relative_archives(decode_archives(archives.join(wanted, "path"), schema, member_pattern), landing)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("archive", "member").parquet(table))

    stream = (spark.readStream.schema(ARCHIVE_SCHEMA).format("binaryFile").option("pathGlobFilter", path_glob)
              .option("recursiveFileLookup", True).option("maxFileAge", OLDEST_FILE).load(landing))
    (stream.writeStream.foreachBatch(load).trigger(availableNow=True)
     .option("checkpointLocation", f"{manifest}/taken").start().awaitTermination())
    return (read_manifest(spark, manifest).filter(F.col("batch").isin(batches))
            .select(base_name("path").alias("archive")).distinct())


def loaded_rows(spark: SparkSession, table: str, schema: T.StructType = APPOINTMENT_SCHEMA) -> DataFrame:
    """The stored table: ``archive, member`` and the columns of ``schema``."""
    keys = [T.StructField("archive", T.StringType()), T.StructField("member", T.StringType())]
    names = ["archive", "member", *schema.fieldNames()]
    return spark.read.schema(T.StructType([*keys, *schema.fields])).parquet(table).select(*names)

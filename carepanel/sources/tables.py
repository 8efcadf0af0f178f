"""Reading the stored input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``.

    Only the columns a plan uses are read, and filters reach the scan, because
    the plans are declared lazily on top of this read.
    """
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def files_version(table: DataFrame) -> str:
    """A short name for the state of the files behind ``table``: it changes
    when a file is added, removed or replaced. Reads no column of the data."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.hex(F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time")))).first()[0]
    return state or "empty"

"""Stored tables that are replaced partition by partition.

A write replaces only the partitions it has rows for, when the job commits.
Other partitions stay as they are and no old versions remain. Lost executors do
no harm. If the driver is lost during the commit itself, a partition that was
being replaced may be missing and has to be built anew.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; empty before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_partitions(rows: DataFrame, path: str, by: str) -> None:
    """Writes ``rows`` in place of the partitions of ``by`` that they belong
    to. They may come from the same table: it changes once they are written.
    Rows of one partition are brought together, but a large one is split over
    several tasks."""
    (rows.hint("rebalance", F.col(by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(path))

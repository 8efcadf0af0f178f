"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from carepanel.session import checkpoint_dir

#: Shuffle files of a job that ends in a written table go when it has ended.
_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder; where none is set, a temporary folder in local
    mode and the warehouse on a cluster."""
    folder = checkpoint_dir(spark)
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local[") or spark.sparkContext.master == "local":
        folder = tempfile.mkdtemp(prefix="run-")
    else:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_intermediate"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within the block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Scratch:
    """Writes intermediate tables for one run of an operator.

    A written table cuts the lineage: if an executor is lost, later jobs read
    the table again instead of repeating what led to it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._root = f"{shared_folder(spark).rstrip('/')}/tables-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` as a Parquet table of this run and reads it back."""
        with settings(self._spark, _CLEANUP):
            df.write.option("compression", "zstd").parquet(self.path(name))
        return self._spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Removes a table that this run wrote and no later step reads."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

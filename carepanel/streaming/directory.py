"""A current organisation directory maintained from arriving documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.plans.orgs import DOCUMENT_COLUMNS
from carepanel.streaming.store import replace_partitions, stored_rows

#: Organisations are dealt over so many partitions; a merge replaces those that its arrivals fall in.
BUCKETS = 64


def newest_per_org(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per org_code, the document with the greatest fetched_at; on a tie the
    stored document stays."""
    both = (stored.select(*DOCUMENT_COLUMNS).withColumn("_stored", F.lit(1))
            .unionByName(arrivals.select(*DOCUMENT_COLUMNS).withColumn("_stored", F.lit(0))))
    others = [c for c in DOCUMENT_COLUMNS if c != "org_code"]
    best = both.groupBy("org_code").agg(
        F.max_by(F.struct(*others), F.struct("fetched_at", "_stored")).alias("d"))
    return best.select("org_code", *[F.col(f"d.{c}").alias(c) for c in others])


def current_documents(spark: SparkSession, path: str, fetched_at: str = "timestamp_ntz") -> DataFrame:
    """The stored directory, with its ``bucket``; ``fetched_at`` names that column's type."""
    types = ", ".join(f"{c} {fetched_at if c == 'fetched_at' else 'string'}" for c in DOCUMENT_COLUMNS)
    return stored_rows(spark, path, f"{types}, bucket int")


def upsert_documents(arrivals: DataFrame, path: str) -> None:
    """Merge a batch of arriving documents into the stored directory. Merging
    a batch again changes nothing."""
    bucket = F.pmod(F.xxhash64("org_code"), F.lit(BUCKETS)).cast("int")
    touched = [r.bucket for r in arrivals.select(bucket.alias("bucket")).distinct().collect()]
    fetched_at = arrivals.schema["fetched_at"].dataType.simpleString()
    stored = current_documents(arrivals.sparkSession, path, fetched_at).filter(F.col("bucket").isin(touched))
    if touched:
        replace_partitions(newest_per_org(stored, arrivals).withColumn("bucket", bucket), path, "bucket")

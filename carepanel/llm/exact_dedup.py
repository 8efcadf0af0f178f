"""Exact deduplication with keyed streaming state.

A stream of fingerprints fills a disk-backed state store that never expires.
Under each text's SHA-256 digest the state keeps the document that stays (the
largest doc_id), the file that holds it and how many texts arrived. The groups
are read from this state. Only texts whose digest was hit more than once are
gathered, to compare their full bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.llm.groups import join_counted
from carepanel.llm.scratch import Scratch, settings

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Stores of many partitions would each reserve megabytes that they don't fill.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: Lets Spark drop most texts without a copy at the scan, by a filter of bounded size over the digests that were hit.
_FILTER_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1t",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@dataclass
class DigestIndex:
    """What one run of the stream has stored."""

    fingerprints: DataFrame  # doc_id, digest, locator
    state: DataFrame  # digest, keep_id, locator, group_size


def index_texts(spark: SparkSession, docs: DataFrame, scratch: Scratch,
                digest: Callable[[Column], Column] = sha256) -> DigestIndex:
    """Streams the fingerprints of ``docs`` through the keyed state."""
    fingerprints = scratch.table(docs.select(
        "doc_id", digest(_text()).alias("digest"), F.input_file_name().alias("locator")), "fingerprints")
    stream = (
        spark.readStream.schema(fingerprints.schema).parquet(scratch.path("fingerprints"))
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "locator")).alias("retained"), F.count(F.lit(1)).alias("group_size"))
    )
    with settings(spark, _STATE_SETTINGS):
        (stream.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
         .option("checkpointLocation", scratch.path("digest_state")).start().awaitTermination())
    if fingerprints.isEmpty():  # the stream stored nothing that could be read
        state = fingerprints.select("digest", F.col("doc_id").alias("keep_id"), "locator", F.lit(1).cast("long").alias("group_size"))
    else:
        state = spark.read.format("statestore").load(scratch.path("digest_state")).select(
            "key.digest", F.col("value.max.doc_id").alias("keep_id"), "value.max.locator", F.col("value.count").alias("group_size"))
    return DigestIndex(fingerprints, scratch.table(state, "groups"))


def duplicate_groups(spark: SparkSession, docs: DataFrame,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For each row of ``docs`` the document that stays for its text.

    Returns doc_id, digest, keep_id, group_size and kept. A null text counts as
    empty; the largest doc_id stays. Rows that repeat both doc_id and text
    belong to one document and are kept or dropped together. A row without a
    doc_id stays only if no equal text has one. Other columns are not read.
    """
    scratch = Scratch(spark)
    index = index_texts(spark, docs, scratch, digest)
    total = index.fingerprints.count()
    texts = docs.select("doc_id", _text().alias("text"), digest(_text()).alias("digest"))
    hit = index.state.where("group_size > 1").select("digest", "group_size")
    with settings(spark, _FILTER_SETTINGS):
        different = scratch.table(join_counted(texts, hit, ["digest"], "group_size", total).select("digest", "text").distinct()
                                  .groupBy("digest").count().where("count > 1").select("digest"), "different")
    found = join_counted(index.fingerprints.drop("locator"), index.state.drop("locator"), ["digest"], "group_size", total)
    if not different.isEmpty():  # different texts share a digest: group them by their bytes
        mixed = texts.join(different, "digest")
        groups = mixed.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        found = found.join(different, "digest", "left_anti").unionByName(
            mixed.join(groups, ["digest", "text"]).select("digest", "doc_id", "keep_id", "group_size"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text a document with a larger doc_id has; all columns stay."""
    dropped = duplicate_groups(spark, docs).where(~F.col("kept")).select("doc_id", "digest")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), sha256(_text()).alias("text_digest"))
    return rows.join(dropped, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_digest") == F.col("digest")), "left_anti").select("row.*")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every row of the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return duplicate_groups(spark, docs).select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))

"""Sharding by extendible hashing.

A directory indexed by the leading bits of a hash points to shards. It starts
with one shard; a shard over the byte limit is split on one more bit, others
stay as they are. The sizes for many depths are summed at once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.llm.scratch import Scratch

#: Bytes of text in a shard, at most.
SHARD_BYTES = 16 << 20
#: Bits that a directory looks beyond those that evenly filled shards need.
SPARE_BITS = 5
#: Bits of the hash that can tell keys apart.
HASH_BITS = 60

_OUT = ("doc_id", "n_bytes", "shard", "depth", "shard_bytes", "shard_docs")


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def _split(rows: DataFrame, known: int, bits: int, limit: int) -> DataFrame:
    """The directory of ``rows`` for prefixes of ``bits`` bits, of which ``known`` are already used.

    Returns cell (the prefix), depth, prefix, shard_bytes and shard_docs; depth
    is null for cells that are still over the limit.
    """
    cells = rows.groupBy(_prefix(bits).alias("cell")).agg(F.sum("n_bytes").alias("b"), F.count(F.lit(1)).alias("n"))
    by_depth = cells.select("cell", "b", "n", F.explode(F.sequence(F.lit(known), F.lit(bits))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
    shards = by_depth.groupBy("depth", "prefix").agg(F.sum("b").alias("shard_bytes"), F.sum("n").alias("shard_docs"))
    fits = by_depth.join(shards.where(F.col("shard_bytes") <= limit), ["depth", "prefix"])
    # The first depth at which a cell's shard fits: all before it were split.
    first = fits.groupBy("cell").agg(F.min(F.struct("depth", "prefix", "shard_bytes", "shard_docs")).alias("s")).select("cell", "s.*")
    return cells.select("cell").join(first, "cell", "left")


def assign_shards(spark: SparkSession, docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """doc_id, n_bytes, shard, depth, shard_bytes and shard_docs for every row.

    ``shard`` is the shard's hash prefix in binary digits. A null text has no
    bytes. A text that alone exceeds the limit is a shard of its own. Rows that
    repeat one doc_id share a hash; if they exceed the limit together, they are
    dealt out over numbered parts of their shard. Other columns are not read.
    """
    scratch = Scratch(spark)
    rows = scratch.table(docs.select("doc_id", F.xxhash64("doc_id").alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                     F.monotonically_increasing_id().alias("place")), "rows")
    alone = F.concat(F.lit("single-"), F.hex("hash"), F.lit("-"), F.col("place"))
    found = rows.where(F.col("n_bytes") > limit).select("doc_id", "n_bytes", alone.alias("shard"), F.lit(HASH_BITS).alias("depth"), F.col("n_bytes").alias("shard_bytes"), F.lit(1).cast("long").alias("shard_docs"))
    rest = rows.where(F.col("n_bytes") <= limit)
    total = rest.agg(F.sum("n_bytes")).first()[0] or 0
    known, bits = 0, min(HASH_BITS, max(0, math.ceil(math.log2(max(total, 1) / limit))) + SPARE_BITS)
    while True:
        directory = scratch.table(_split(rest, known, bits, limit), f"directory_{bits}")
        pointed = rest.withColumn("cell", _prefix(bits)).join(directory, "cell")
        name = F.when(F.col("depth") == 0, F.lit("")).otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
        found = found.unionByName(pointed.where("depth is not null").withColumn("shard", name).select(*_OUT))
        if directory.where("depth is null").isEmpty():
            return found
        rest = scratch.table(pointed.where("depth is null").select(*rest.columns), f"rest_{bits}")
        if bits == HASH_BITS:
            return found.unionByName(_parts(rest, limit).select(*_OUT))
        known, bits = bits + 1, min(HASH_BITS, bits + 12)


def _parts(rows: DataFrame, limit: int) -> DataFrame:
    """Deals rows that no hash bit tells apart over parts; ``place`` counts up within each partition of the first table."""
    largest = rows.groupBy("hash").agg(F.max("n_bytes").alias("largest"))
    part = F.floor(F.col("place") / F.greatest(F.lit(1), F.floor(F.lit(limit) / F.col("largest"))))
    dealt = rows.join(largest, "hash").withColumn("shard", F.concat(F.lpad(F.bin(_prefix(HASH_BITS)), HASH_BITS, "0"), F.lit("-"), part.cast("string")))
    sums = dealt.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count(F.lit(1)).alias("shard_docs"))
    return dealt.join(sums, "shard").withColumn("depth", F.lit(HASH_BITS))


def write_shards(spark: SparkSession, docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Writes ``docs`` as Parquet with one folder per shard (``shard=...``); doc_id must be unique."""
    shards = assign_shards(spark, docs, limit).select(F.col("doc_id").alias("id"), F.concat(F.lit("s"), "shard").alias("shard"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"))
    rows.join(shards, F.col("id").eqNullSafe(F.col("row_id"))).repartition("shard").select("row", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every row of the documents table."""
    return assign_shards(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight, so
documents of higher quality tend to come first. Each source takes as many
complete epochs as its target allows, then documents in key order until the
remaining word budget is met. Prefix sums run over key ranges first; only the
range that holds the cut is sorted by row, so a large source is never gathered
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepanel.llm.scratch import Scratch

#: Weights of the sources by code point order (null last), repeating.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix, as a share of all words.
BUDGET_SHARE = 1.5
#: A source gives at most so many times its own size.
MAX_EPOCHS = 2
#: Quality weights lie between this and 1.
LEAST_QUALITY = 0.1
#: Rows in a key range, about; a range is what one task sorts.
RANGE_ROWS = 20_000
#: Up to so many sources their cuts are broadcast; beyond, they are joined.
BROADCAST_SOURCES = 50_000
SEED = 17


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column, words: Column) -> Column:
    """1 for texts whose mean word length is that of prose (3 to 10 characters), less the further it is off."""
    mean = F.length(text) / F.greatest(words, F.lit(1)) - 1
    off = F.greatest(3 - mean, mean - 10, F.lit(0.0))
    return F.coalesce(F.greatest(F.lit(LEAST_QUALITY), 1 / (1 + off)), F.lit(LEAST_QUALITY))


def _drawn(docs: DataFrame, *keep: Column) -> DataFrame:
    """doc_id, source, size, the key and ``place``: the key on a scale from 0 to 1 on which no range is crowded."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return (docs.select(*keep, "doc_id", "source", "text", word_count(F.col("text")).alias("size"))
            .withColumn("key", -F.log(uniform) / text_quality(F.col("text"), F.col("size")))
            .withColumn("place", 1 - F.exp(-F.col("key") * LEAST_QUALITY)).drop("text"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size -> target: the budget shared by weight, none above MAX_EPOCHS times its size.

    Sources are put in order of the share at which they are full; the level at
    which the rest share what is left follows from two running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    weighed = sizes.select("source", "source_size", weights[(F.row_number().over(by_name) - 1) % len(SOURCE_WEIGHTS)].alias("weight"),
                           (F.col("source_size") * float(MAX_EPOCHS)).alias("most"))
    full_first = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(full_first.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * BUDGET_SHARE - before) / waiting
    return (weighed.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(everything))
            .select("source", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most").alias("target")))


def source_cuts(drawn: DataFrame) -> DataFrame:
    """For each source its target, complete epochs, and where in key order its last, partial epoch ends."""
    ranges = max(16, drawn.count() // RANGE_ROWS)
    part = F.least((F.col("place") * ranges).cast("long"), F.lit(ranges - 1))
    sums = drawn.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("part"))
    s, t = sums.withColumn("upto", upto).alias("s"), targets.alias("t")
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    # The first range that reaches the rest holds the cut.
    holding = (s.join(t, same_source).where("upto >= rest and rest > 0").groupBy("t.source")
               .agg(F.min(F.struct("part", (F.col("upto") - F.col("words")).alias("before"), "rest")).alias("cut")).select("source", "cut.*"))
    d, h = drawn.withColumn("part", part).alias("d"), holding.alias("h")
    near = d.join(h, F.col("d.source").eqNullSafe(F.col("h.source")) & (F.col("d.part") == F.col("h.part"))).select(
        "h.source", "h.part", "before", "rest", "key", "doc_id", "size")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    # A document over which the budget ends is taken if that comes nearer to the budget.
    taken = F.col("before") + running - F.col("size") / 2 <= F.col("rest")
    cuts = (near.withColumn("taken", taken).groupBy("source", "part")
            .agg(F.max(F.when(F.col("taken"), F.struct("key", "doc_id"))).alias("last"))
            .select("source", (F.col("part") / ranges).alias("from_place"), F.col("last.key").alias("last_key"), F.col("last.doc_id").alias("last_id")))
    c = cuts.alias("c")
    return t.join(c, F.col("t.source").eqNullSafe(F.col("c.source")), "left").select(
        F.col("t.source").alias("source"), "source_size", "target", "epochs", "from_place", "last_key", "last_id")


def _with_copies(drawn: DataFrame, cuts: DataFrame) -> DataFrame:
    """Adds how often each row is taken."""
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    d, c = drawn.alias("d"), cuts.alias("c")
    last = F.coalesce((F.col("key") < F.col("last_key")) | ((F.col("key") == F.col("last_key")) & (F.col("doc_id") <= F.col("last_id"))), F.lit(False))
    in_part = F.coalesce((F.col("place") < F.col("from_place")) | last, F.lit(False))
    return d.join(c, F.col("d.source").eqNullSafe(F.col("c.source"))).select("d.*", "source_size", "target", (F.col("epochs") + in_part.cast("long")).alias("copies"))


def taken_words(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken (words the mix takes, repeats counted) for every row.

    A null text has no words. Rows that repeat a doc_id within a source are
    taken together. Columns other than doc_id, source and text are not read.
    """
    scratch = Scratch(spark)
    drawn = scratch.table(_drawn(docs), "drawn")
    cuts = scratch.table(source_cuts(drawn), "cuts")
    return _with_copies(drawn, cuts).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with all its columns."""
    scratch = Scratch(spark)
    cuts = scratch.table(source_cuts(scratch.table(_drawn(docs), "drawn")), "cuts")
    rows = _with_copies(_drawn(docs, F.struct("*").alias("row")), cuts)
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every row of the documents table."""
    return taken_words(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Near-duplicate documents by HyperMinHash.

A document is the set of its five-word shingles. Each register of its sketch
keeps the smallest value of one hash function, compressed to the count of
leading zeros and a few bits after them. Bands of registers bring similar
documents together; there the registers estimate the Jaccard similarity, less
the matches expected by chance. Groups that pass are confirmed on full sets,
and links are followed to connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.llm.groups import components, runs, spanning_links
from carepanel.llm.scratch import Scratch
from carepanel.llm.words import WordHasher, mixed

SHINGLE_WORDS = 5
#: Documents are linked from this Jaccard similarity, in percent.
SIMILARITY = 75
BANDS, BAND_REGISTERS = 24, 3
REGISTERS = BANDS * BAND_REGISTERS
#: Bits after the leading one that a register keeps.
MANTISSA_BITS = 10
#: Standard errors by which an estimate may fall short before a pair is given up.
ALLOWANCE = 4.0
#: Documents of one band value that a task compares; more are compared block by block.
BLOCK = 4096

_MULTIPLIERS = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.random.Generator(np.random.PCG64(12)).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(hasher: WordHasher, texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text of fewer words is one shingle; without words the set is empty."""
    for _, words, starts, *_ in hasher.slices(texts):
        shingles = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
        for place in range(SHINGLE_WORDS):
            shingles += words[place : place + len(shingles)] * _PLACES[place]
        shingles = mixed(shingles)
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(shingles[start : end - SHINGLE_WORDS + 1])
            elif end > start:
                yield mixed((words[start:end] * _PLACES[: end - start]).sum(keepdims=True) + np.uint64(end - start))
            else:
                yield words[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set."""
    least = np.full(REGISTERS, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (_MULTIPLIERS[:, None] * shingles[None, at : at + 2048]).min(axis=1), out=least)
    zeros = (63 - np.floor(np.log2(np.maximum(least, 1).astype(np.float64)))).clip(0, 63).astype(np.uint64)
    after = (least << zeros) << np.uint64(1) >> np.uint64(64 - MANTISSA_BITS)
    return ((zeros << np.uint64(MANTISSA_BITS)) | after).astype(np.uint16)


def estimated_similarity(matching: np.ndarray, size: float, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of matching registers, corrected for registers that match by chance."""
    chance = 0.7213 * 2.0**-MANTISSA_BITS * size * sizes / (size + sizes) ** 2
    return (matching - chance) / (1 - chance)


def _least_estimate() -> float:
    wanted = SIMILARITY / 100
    return wanted - ALLOWANCE * (wanted * (1 - wanted) / REGISTERS) ** 0.5


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(lower_case=True)
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for shingles in shingle_sets(hasher, batch.column("text")):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None)
            sketches.append(registers(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
                                         ["doc_id", "text_key", "n_shingles", "digest", "sketch"])


def _similar_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each band value, the groups that estimates connect; the same group found in several bands has the same name."""
    least = _least_estimate()
    for run in runs(batches, "run"):
        if run.num_rows < 2:
            continue
        ids = run.column("doc_id").to_numpy()
        sketches = np.frombuffer(b"".join(run.column("sketch").to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
        sizes = run.column("n_shingles").to_numpy().astype(np.float64)

        def similar(item: int, others: np.ndarray, sketches=sketches, sizes=sizes) -> np.ndarray:
            matching = (sketches[others] == sketches[item]).mean(axis=1)
            return estimated_similarity(matching, sizes[item], sizes[others]) >= least

        group = np.arange(len(ids))
        for item, other in spanning_links(len(ids), similar):
            group[other] = group[item]
        order = np.argsort(group, kind="stable")
        for members in np.split(ids[order], np.flatnonzero(np.diff(group[order])) + 1):
            if len(members) > 1:
                members = np.sort(members)
                name = int.from_bytes(hashlib.blake2b(members, digest_size=8).digest(), "little", signed=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(members), name)), pa.array(members)], ["run", "member"])


def exact_links(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links between sets whose Jaccard similarity reaches SIMILARITY, enough to connect all that are connected."""
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(distinct), dtype=np.int32)
    held: list[np.ndarray] = [np.zeros(0, dtype=np.int64), flat[:0]]

    def linked(item: int, others: np.ndarray) -> np.ndarray:
        if len(held[0]) != len(others) or (held[0] != others).any():
            wanted = np.zeros(len(sets), dtype=bool)
            wanted[others] = True
            held[:] = [others, flat[np.repeat(wanted, sizes)]]
        own = flat[ends[item] - sizes[item] : ends[item]]
        marked[own] = 1
        starts = np.concatenate(([0], np.cumsum(sizes[others])[:-1]))
        common = np.add.reduceat(marked[held[1]], starts)
        marked[own] = 0
        return 100 * common >= SIMILARITY * (sizes[item] + sizes[others] - common)

    return spanning_links(len(sets), linked)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(lower_case=True)
    for run in runs(batches, "run"):
        ids = run.column("member").to_numpy()
        links = list(exact_links(list(shingle_sets(hasher, run.column("text").combine_chunks()))))
        if links:
            a, b = np.array(links).T
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def _band_values(distinct: DataFrame) -> DataFrame:
    """Members of every band value that at least two sketches share; ``run`` names what one task compares."""
    width = 2 * BAND_REGISTERS
    keys = distinct.select("doc_id", F.explode(F.array(*[F.xxhash64(F.lit(b), F.substring("sketch", b * width + 1, width)) for b in range(BANDS)])).alias("key"))
    shared = keys.groupBy("key").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # With one block the only pair of blocks is (0, 0); else each block meets every other.
    pairs = (keys.join(shared, "key").withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    runs_of = F.when(F.col("blocks") == 1, F.col("key")).otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
    return pairs.select("doc_id", runs_of.alias("run")).join(distinct.select("doc_id", "n_shingles", "sketch"), "doc_id")


def near_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, component_id and kept for every row.

    The smallest doc_id of each component is its component_id and stays. A text
    without words, or null, is linked with nothing. Rows that repeat a doc_id
    are judged by their own texts; a row without a doc_id takes no part and
    stays. Columns other than doc_id and text are not read.
    """
    scratch = Scratch(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    sketches = scratch.table(texts.mapInArrow(_sketched, "doc_id long, text_key long, n_shingles long, digest binary, sketch binary"), "sketches")
    # Documents with equal sets are one class, which its smallest doc_id stands for.
    distinct = scratch.table(sketches.where("digest is not null and doc_id is not null").groupBy("digest")
                             .agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "sketch")).alias("first")).select("digest", "first.*"), "distinct")
    similar = (_band_values(distinct).repartition("run").sortWithinPartitions("run")
               .mapInArrow(_similar_groups, "run long, member long").distinct())
    groups = scratch.table(similar.join(distinct.select(F.col("doc_id").alias("member"), "text_key"), "member"), "groups")
    # Merged at every size: the list of members grows with the documents.
    with_text = groups.hint("merge").join(texts.withColumnRenamed("doc_id", "member"), ["member", "text_key"]).select("run", "member", "text")
    links = with_text.repartition("run").sortWithinPartitions("run").mapInArrow(_confirmed, "a long, b long")
    roots = components(links, scratch, "links")
    classes = distinct.select("digest", "doc_id").join(roots, F.col("doc_id") == F.col("node"), "left").select("digest", F.coalesce("root", "doc_id").alias("root"))
    found = sketches.drop("sketch").join(classes, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return found.select("doc_id", "text_key", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, with all its columns."""
    dropped = near_groups(spark, docs).where(~F.col("kept")).select(F.col("doc_id").alias("id"), "text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_key"))
    return rows.join(dropped, (F.col("row_id") == F.col("id")) & (F.col("row_key") == F.col("text_key")), "left_anti").select("row.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every row of the documents table."""
    return near_groups(spark, spark.read.parquet(f"{data_dir}/documents.parquet")).drop("text_key")

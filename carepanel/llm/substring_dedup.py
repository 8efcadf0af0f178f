"""Removing passages that an earlier document already has.

Each window of 50 words picks the smallest hash among its runs of eight words
as its anchor, so equal windows have equal anchors in all documents. Passages
around anchors that several documents share are gathered by anchor in shards.
Each shard builds a compressed full-text index and streams its passages through
it; matches of 50 words or more with an earlier document are removed. Hashes only
bring passages together: what is removed has been compared word by word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.llm.fm_index import repeated_intervals
from carepanel.llm.groups import join_counted, runs
from carepanel.llm.scratch import Scratch
from carepanel.llm.words import WordHasher, mixed

WINDOW = 50
ANCHOR_WORDS = 8
#: Passages in a shard's index, about.
SHARD_PASSAGES = 8192
#: An anchor that more documents share has its windows gathered one by one, so that equal ones meet as counts.
CROWDED = 1 << 15
#: So are those of an anchor with a longer passage anywhere: one anchor throughout means a text that repeats itself.
LONGEST_PASSAGE = 4 * WINDOW
#: Bytes of passages handed on at a time.
BATCH_BYTES = 8 << 20

_PLACES = np.random.Generator(np.random.PCG64(13)).integers(1, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PASSAGE = "doc_id long, text_key long, start long, size long, anchor long, digest long, passage string"


def _hashed_runs(words: np.ndarray, length: int) -> np.ndarray:
    out = np.zeros(max(0, len(words) - length + 1), dtype=np.uint64)
    for place in range(length):
        out += words[place : place + len(out)] * _PLACES[place]
    return mixed(out)


def window_anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of the window that starts at each word; the last WINDOW - 1 words start none."""
    least, covered, wanted = _hashed_runs(words, ANCHOR_WORDS), 1, WINDOW - ANCHOR_WORDS + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        covered += step
    return least.view(np.int64)


def _anchor_runs(anchors: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """First window of each run of windows with one anchor among the words start to end, and the end of the last run."""
    own = anchors[start : max(start, end - WINDOW + 1)]
    return own, np.concatenate(([0], np.flatnonzero(own[1:] != own[:-1]) + 1, [len(own)])) if len(own) else np.zeros(1, dtype=np.int64)


def _document_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(lower_case=False)
    for batch in batches:
        rows, found, long = [], [], []
        for at, words, starts, *_ in hasher.slices(batch.column("text")):
            anchors = window_anchors(words)
            for row, (start, end) in enumerate(zip(starts[:-1], starts[1:], strict=True), at):
                own, cuts = _anchor_runs(anchors, start, end)
                if len(own):
                    found.append(np.unique(own[cuts[:-1]]))
                    rows.append(np.full(len(found[-1]), row))
                    long.append(np.isin(found[-1], own[cuts[:-1]][np.diff(cuts) + WINDOW - 1 > LONGEST_PASSAGE]))
        if rows:
            take = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(take), batch.column("text_key").take(take), pa.array(np.concatenate(found)), pa.array(np.concatenate(long))],
                                             ["doc_id", "text_key", "anchor", "long"])


def _digest(words: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(np.ascontiguousarray(words), digest_size=8).digest(), "little", signed=True)


def _window_runs(words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Name, first word and end of each stretch that repeats of one window cover without a gap.

    ``at`` holds the windows' first words. However often a text repeats itself,
    there is one stretch for each of its different windows, unless gaps part them.
    """
    names = _hashed_runs(words, WINDOW).view(np.int64)[at]
    order = np.lexsort((at, names))
    names, at = names[order], at[order]
    goes_on = (names[1:] == names[:-1]) & (at[1:] - at[:-1] <= WINDOW)
    for place in range(WINDOW):
        goes_on &= words[at[1:] + place] == words[at[:-1] + place]
    first = np.flatnonzero(np.concatenate(([True], ~goes_on)))
    last = np.concatenate((first[1:], [len(at)])) - 1
    yield from zip(names[first].tolist(), at[first].tolist(), (at[last] + WINDOW).tolist(), strict=True)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of each document around its shared anchors, and around crowded ones each different window.

    ``passage`` holds the words, joined by one space. A window's row spans all of a stretch that its repeats cover.
    """
    hasher = WordHasher(lower_case=False)
    schema = pa.schema([(n, pa.string() if n == "passage" else pa.int64()) for n in ("doc_id", "text_key", "start", "size", "anchor", "digest", "passage")])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    for batch in batches:
        ids, keys = batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist()
        wanted = [np.array(a, dtype=np.int64) for a in batch.column("anchors").to_pylist()]
        crowded = [np.array(c, dtype=np.int64) for c in batch.column("crowded").to_pylist()]
        rows, held = [], 0
        for at, words, starts, first, last, data in hasher.slices(batch.column("text")):
            anchors = window_anchors(words)
            for row, (start, end) in enumerate(zip(starts[:-1], starts[1:], strict=True), at):
                own, cuts = _anchor_runs(anchors, start, end)
                if not len(own):
                    continue
                single = np.isin(own, crowded[row])
                whole = np.flatnonzero(np.isin(own[cuts[:-1]], wanted[row]) & ~single[cuts[:-1]])
                found = [(int(own[cuts[k]]), None, int(cuts[k]), int(cuts[k + 1]) + WINDOW - 1) for k in whole]
                if single.any():
                    found += [(name, name, a, b) for name, a, b in _window_runs(words[start:end], np.flatnonzero(single))]
                for anchor, name, a, b in found:
                    last_word = start + (b if name is None else a + WINDOW) - 1
                    text = b" ".join(data[first[start + a] : last[last_word] + 1].tobytes().split()).decode()
                    rows.append((ids[row], keys[row], a, b - a, anchor, _digest(words[start + a : start + b]) if name is None else name, text))
                    held += len(text)
                    if held > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Intervals of each shard's passages that a passage of an earlier document has."""
    for run in runs(batches, "shard"):
        split = pc.split_pattern(run.column("passage").combine_chunks().cast(pa.large_string()), " ")
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        words = split.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
        passage, start, end = repeated_intervals(words, sizes, run.column("owner").to_numpy(), WINDOW)
        if len(passage):
            taken = run.column("id").take(pa.array(passage)).combine_chunks()
            yield pa.RecordBatch.from_arrays([taken, pa.array(start), pa.array(end)], ["id", "from", "to"])


def _without_removed(texts: bool):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                words = (text or "").encode().split()  # bytes are split at exactly the white space that ends a word
                left, at = [], 0
                for span in sorted(spans or (), key=lambda s: s["from"]):
                    left += words[at : span["from"]]
                    at = max(at, span["to"])
                left += words[at:]
                joined = b" ".join(left)
                rows.append((len(words), len(words) - len(left), hashlib.sha256(joined).hexdigest(), *([joined.decode()] if texts else [])))
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"][: 1 + len(columns)])
    return kept


def repeated_spans(spark: SparkSession, read: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """doc_id, text_key and spans (word positions from, to) of what an earlier document has; ``read`` has doc_id, text_key and text."""
    scratch = Scratch(spark)
    read = read.where("doc_id is not null")
    anchors = scratch.table(read.mapInArrow(_document_anchors, "doc_id long, text_key long, anchor long, long boolean"), "anchors")
    shared = scratch.table(anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count(F.lit(1)).alias("n"), F.max("long").alias("long"))
                           .where("a < b").select("anchor", "n", (F.col("long") | (F.col("n") > crowded)).alias("full")), "shared")
    wanted = join_counted(anchors.drop("long"), shared, ["anchor"], "n", anchors.count()).groupBy("doc_id", "text_key").agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("full"), F.col("anchor"))).alias("crowded"))
    passages = scratch.table(read.join(wanted, ["doc_id", "text_key"]).mapInArrow(_passages, _PASSAGE), "passages")
    # Equal passages are one; its smallest doc_id owns it, and all others lose it whole.
    distinct = scratch.table(passages.groupBy("anchor", "digest", "passage").agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("n"))
                             .withColumn("id", F.monotonically_increasing_id()), "distinct")
    varied = distinct.groupBy("anchor").count().where("count > 1").select("anchor")
    shards = distinct.count() // SHARD_PASSAGES + 1
    searched = (distinct.join(varied, "anchor").select(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"), "id", "owner", "passage")
                .repartition(min(shards, 20_000), "shard").sortWithinPartitions("shard").mapInArrow(_searched, "id long, from long, to long"))
    intervals = scratch.table(searched.groupBy("id").agg(F.collect_list(F.struct("from", "to")).alias("found")), "intervals")
    # The digest names a passage, unless different ones have it in common.
    ambiguous = not distinct.groupBy("anchor", "digest").count().where("count > 1").isEmpty()
    name = ["anchor", "digest", *(["passage"] if ambiguous else [])]
    owners = distinct.join(intervals, "id", "left").select(*name, "owner", "found", "n")
    whole = F.array(F.struct(F.col("start").alias("from"), (F.col("start") + F.col("size")).alias("to")))
    parts = F.transform("found", lambda s: F.struct((s["from"] + F.col("start")).alias("from"), (s["to"] + F.col("start")).alias("to")))
    spans = join_counted(passages.select(*name, "doc_id", "text_key", "start", "size"), owners, name, "n", passages.count()).select(
        "doc_id", "text_key", F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(parts).alias("spans"))
    return scratch.table(spans.where("spans is not null").groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans")), "spans")


def remove_repeated(spark: SparkSession, docs: DataFrame, with_text: bool = False, crowded: int = CROWDED) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 for every row; with ``with_text`` also the kept words, joined by spaces.

    A word goes if it lies in a window of 50 words that also starts in a
    document with a smaller doc_id, judged on the input. A null text has no
    words. Rows that repeat a doc_id don't take words from each other; a row
    without a doc_id keeps all. Columns other than doc_id and text are not read.
    """
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    spans = repeated_spans(spark, read, crowded)
    return read.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(
        _without_removed(with_text), "doc_id long, n_words long, n_removed long, kept_sha256 string" + (", kept_text string" if with_text else ""))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated-passage removal takes from every row of the documents table."""
    return remove_repeated(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))

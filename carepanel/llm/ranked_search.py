"""Ranked lexical search through a frequency-ordered tree of documents.

Each document is reduced to the terms that some item asks for, rarest first.
Sorted by these paths, documents that begin alike share a branch. The highest
term counts and the smallest length factor below a branch bound every score in
it, so an item descends only where its best documents can still be beaten.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepanel.llm.scratch import Scratch
from carepanel.llm.text_features import hash_share

RANKS = 50
#: Items searched for in one pass over the documents.
ITEM_BLOCK = 1000
#: Documents of one tree and of a branch that isn't divided further.
TREE_DOCS, LEAF_DOCS = 8192, 64
#: Documents of one task of the search.
TASK_DOCS = 16384
#: About so many documents are searched first; what an item finds there is the score to beat everywhere.
FIRST_DOCS = 20_000
#: Bytes of a text whose terms are counted at a time.
PIECE_BYTES = 1 << 20

#: Letters in lower case, digits and all bytes of other characters stay; the rest separates terms.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text; none for a null."""
    data, counts, at = (text or b"").translate(_TERM_BYTES), Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        counts.update(data[at:end].split())
        at = end
    return counts


def _term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, number of terms, and the terms of the vocabulary with their counts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found = term_counts(text)
                known = vocabulary.keys() & found.keys()
                sizes.append(found.total())
                terms.append([vocabulary[t] for t in known])
                counts.append([found[t] for t in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "size", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(counted, "doc_id long, size long, terms array<int>, counts array<long>")


def _paths(vectors: DataFrame, place: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """doc_id, length factor m, and the path: places of the terms in order of frequency, as big-endian
    bytes that sort like the numbers, with the counts in the same order."""
    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column("terms")
            lengths = np.diff(np.asarray(terms.offsets))
            places, counts = place[np.asarray(terms.flatten())], np.asarray(batch.column("counts").flatten())
            order = np.lexsort((places, np.repeat(np.arange(len(lengths)), lengths)))
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            path = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets * 4), pa.py_buffer(places[order].astype(">u4"))])
            factor = pa.array([50 + 50 * size * n_docs // n_terms for size in batch.column("size").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), factor, path, pa.ListArray.from_arrays(pa.array(offsets), pa.array(counts[order]))],
                                             ["doc_id", "m", "path", "counts"])

    paths = vectors.where(F.size("terms") > 0).mapInArrow(ordered, "doc_id long, m long, path binary, counts array<long>")
    tasks = min(-(-n_docs // TASK_DOCS), 20_000)
    return paths.repartitionByRange(tasks, "path", "doc_id").sortWithinPartitions("path", "doc_id")


def gains(weights: np.ndarray, counts: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    """What terms of these weights and counts add to the score of documents with length factor ``m``."""
    return weights * (1_000_000_000 * counts // (1000 * counts + 20 * m))


class ItemSearch:
    """The best documents of each item among the trees searched so far.

    items: the places of each item's terms; weights: by place; beat: a score
    per item that its last result is known to reach.
    """

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, beat: np.ndarray, k: int) -> None:
        self._weights, self._k = weights, k
        self._terms = np.concatenate(items)
        self._owner = np.repeat(np.arange(len(items)), list(map(len, items)))
        self._beat = np.maximum(beat, 1)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]

    def add_tree(self, ids: np.ndarray, m: np.ndarray, starts: np.ndarray, places: np.ndarray, counts: np.ndarray) -> None:
        """Searches documents ``ids``; document i has the terms ``places[starts[i]:starts[i + 1]]``."""
        self._ids, self._m, self._starts, self._places, self._counts = ids, m, starts, places, counts
        self._gains = gains(self._weights[places], counts, np.repeat(m, np.diff(starts)))
        branches = [(0, len(ids), 0, np.arange(len(self.best)))]
        while branches:
            start, end, depth, items = branches.pop()
            items = self._promising(start, end, items)
            if not len(items):
                continue
            if end - start <= LEAF_DOCS:
                self._score(start, end, items)
            else:
                branches.extend((*branch, items) for branch in self._divided(start, end, depth))

    def _promising(self, start: int, end: int, items: np.ndarray) -> np.ndarray:
        """Those of ``items`` that some document of the branch may serve better than what they have."""
        held = slice(self._starts[start], self._starts[end])
        most = np.zeros(len(self._weights), np.int64)
        np.maximum.at(most, self._places[held], self._counts[held])
        most = gains(self._weights, most, self._m[start:end].min())
        bound = np.zeros(len(self.best), np.int64)
        np.add.at(bound, self._owner, most[self._terms])
        return items[bound[items] >= self._beat[items]]

    def _divided(self, start: int, end: int, depth: int) -> Iterator[tuple[int, int, int]]:
        """Smaller branches: by the next term of the path, small neighbours together."""
        following = np.zeros(1, np.int64)
        while (following == following[0]).all() and following[0] >= 0:
            at, stop = self._starts[start:end] + depth, self._starts[start + 1 : end + 1]
            following = np.where(at < stop, self._places[np.minimum(at, len(self._places) - 1)], -1)
            depth += 1
        depth -= 1
        cuts = [start, *(np.flatnonzero(np.diff(following)) + start + 1).tolist(), end]
        left = start
        for here, after in zip(cuts[:-1], cuts[1:], strict=True):
            if after - left <= LEAF_DOCS:
                continue
            if left < here:
                yield left, here, depth
            left = here
            if after - here > LEAF_DOCS:
                if following[here - start] >= 0:
                    yield here, after, depth + 1
                else:  # equal paths to the end
                    yield from ((a, min(a + LEAF_DOCS, after), depth) for a in range(here, after, LEAF_DOCS))
                left = after
        if left < end:
            yield left, end, depth

    def _score(self, start: int, end: int, items: np.ndarray) -> None:
        """Exact scores of the branch's documents for ``items``."""
        held = slice(self._starts[start], self._starts[end])
        places, row = np.unique(self._places[held], return_inverse=True)
        table = np.zeros((len(places), end - start), np.int64)
        table[row, np.repeat(np.arange(end - start), np.diff(self._starts[start : end + 1]))] = self._gains[held]
        row = np.minimum(np.searchsorted(places, self._terms), len(places) - 1)
        wanted = np.zeros(len(self.best), bool)
        wanted[items] = True
        shared = (places[row] == self._terms) & wanted[self._owner]
        owners, first = np.unique(self._owner[shared], return_index=True)
        if not len(owners):
            return
        scores = np.add.reduceat(table[row[shared]], first, axis=0)
        better = scores >= self._beat[owners][:, None]
        for at in np.flatnonzero(better.any(axis=1)):
            item, found = owners[at], better[at]
            score = np.concatenate([self.best[item][0], scores[at, found]])
            ids = np.concatenate([self.best[item][1], self._ids[start:end][found]])
            order = np.lexsort((ids, -score))[: self._k]
            self.best[item] = score[order], ids[order]
            if len(order) == self._k:
                self._beat[item] = max(self._beat[item], score[order[-1]])


def _best_of_shards(paths: DataFrame, items: list[np.ndarray], weights: np.ndarray, beat: np.ndarray, k: int) -> DataFrame:
    """item (its number), rank, doc_id and score of the best documents over all shards."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ItemSearch(items, weights, beat, k)
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_DOCS):
                part = batch.slice(at, TREE_DOCS)
                counts = part.column("counts")
                starts = np.asarray(counts.offsets, dtype=np.int64)
                search.add_tree(np.asarray(part.column("doc_id")), np.asarray(part.column("m")), starts - starts[0],
                                np.frombuffer(b"".join(part.column("path").to_pylist()), ">u4").astype(np.int64), np.asarray(counts.flatten()))
        for item, (scores, ids) in enumerate(search.best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    found = paths.mapInArrow(searched, "item long, doc_id long, score long")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = RANKS) -> DataFrame:
    """item_id, rank, doc_id and score: the ``k`` best documents of every item.

    ``docs`` has doc_id and text, ``items`` item_id and text. Terms are runs of
    ASCII letters (in lower case), digits and characters beyond ASCII. A rare
    term weighs more, its repeats add less and less, and long documents need
    more of them. Equal scores go to the smaller doc_id; documents without any
    term of the item are not ranked.

    A null or empty text has no terms. Documents without a doc_id are left out.
    Rows that share an item_id are one item; rows that share a doc_id are
    documents of their own. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null")
    texts = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in batched(texts.toLocalIterator(), ITEM_BLOCK):
        asked = [(row.item_id, sorted(term_counts(row.text.encode()))) for row in block]
        result = result.unionByName(_ranked_for_block(docs, [(item_id, terms) for item_id, terms in asked if terms], k))
    return result


def _ranked_for_block(docs: DataFrame, items: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    spark = docs.sparkSession
    scratch = Scratch(spark)
    vocabulary = {term: number for number, term in enumerate(sorted({term for _, terms in items for term in terms}))}
    vectors = scratch.table(_term_vectors(docs, vocabulary), "term_vectors")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = count
    numbers = spark.createDataFrame([(number, item_id) for number, (item_id, _) in enumerate(items)], "item long, item_id long")
    if not frequency.any():
        return numbers.where("false").select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    by_frequency = np.argsort(frequency, kind="stable")
    place = np.argsort(by_frequency)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequency[by_frequency]], np.int64)
    wanted = [place[[vocabulary[term] for term in terms]] for _, terms in items]
    paths = scratch.table(_paths(vectors, place, n_docs, n_terms), "paths")
    beat = np.zeros(len(items), np.int64)
    first = _best_of_shards(paths.where(hash_share("doc_id", 17) < FIRST_DOCS / n_docs), wanted, weights, beat, k)
    for item, score in first.where(F.col("rank") == k).select("item", "score").collect():
        beat[item] = score
    found = _best_of_shards(paths, wanted, weights, beat, k)
    return found.join(F.broadcast(numbers), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that rank highest for each item of the benchmark table."""
    return ranked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))

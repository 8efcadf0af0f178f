"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is summarised by the mean and the deviation of each of its segments.
These bound the distance of two vectors from below, and with their lengths the
inner product from above. Coarse segments are tried first, finer ones for what
is left, and exact products only for the survivors. Queries and candidates meet
block by block, so no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepanel.llm.groups import runs

#: Components are multiplied by this and rounded down.
SCALE = 256
NEIGHBOURS = 5
#: Ids divisible by this are the queries.
QUERY_STEP = 50
#: Segment lengths, coarse to fine.
SEGMENTS = (16, 4)
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
_PAIRS = 1 << 15
#: Range of a score; components beyond it are moved to its ends as well.
_LEAST, _MOST = -(2**63) + 1, 2**63 - 1


def _length(x: np.ndarray) -> float:
    """Length of the longest row."""
    return float(np.linalg.norm(x.astype(np.float64), axis=1).max(initial=0))


def inner_products(x: np.ndarray, y: np.ndarray, fit: bool) -> np.ndarray:
    """Inner products of the rows of two arrays of 64-bit integers. Where they
    may not ``fit`` 64 bits, they are summed in integers of any size and moved
    to the range of a score."""
    if fit:
        return np.einsum("ij,ij->i", x, y)
    sums = (sum(map(int.__mul__, a, b)) for a, b in zip(x.tolist(), y.tolist(), strict=True))
    return np.array([min(max(s, _LEAST), _MOST) for s in sums], dtype=np.int64)


def _statistics(x: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that the dot product of two rows bounds the vectors' inner product."""
    segments = np.pad(x, ((0, 0), (0, -x.shape[1] % length))).reshape(len(x), -1, length)
    means = segments.mean(axis=2)
    deviations = np.sqrt(((segments - means[:, :, None]) ** 2).sum(axis=2))
    return np.concatenate([means * length**0.5, deviations], axis=1)


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query its k best vectors of this block, other than itself: query ids, ids and scores."""
    q_levels = [_statistics(queries.astype(np.float64), s) for s in SEGMENTS]
    v_levels = [_statistics(vectors.astype(np.float64), s) for s in SEGMENTS]

    fit = _length(queries) * _length(vectors) < 2.0**62

    def exact(q: np.ndarray, v: np.ndarray) -> np.ndarray:
        return np.concatenate([inner_products(queries[q[a : a + _PAIRS]], vectors[v[a : a + _PAIRS]], fit) for a in range(0, len(q), _PAIRS)] or [np.zeros(0, np.int64)])

    for start in range(0, len(queries), 128):
        own = np.arange(start, min(start + 128, len(queries)))
        bound = q_levels[0][own] @ v_levels[0].T
        slack = 1e-9 * (1 + np.abs(bound).max(initial=0))
        bound[query_ids[own][:, None] == ids[None, :]] = -np.inf
        # The exact scores of the k most promising vectors set the score to beat.
        tried = np.argpartition(-bound, min(k, bound.shape[1]) - 1, axis=1)[:, :k]
        scores = exact(np.repeat(own, tried.shape[1]), tried.ravel()).reshape(tried.shape).astype(np.float64)
        scores[np.take_along_axis(bound, tried, axis=1) == -np.inf] = -np.inf
        beat = scores.min(axis=1) if tried.shape[1] == k else np.full(len(own), -np.inf)
        q, v = np.nonzero((bound >= (beat - slack)[:, None]) & (bound > -np.inf))
        for q_stats, v_stats in zip(q_levels[1:], v_levels[1:], strict=True):
            keep = [np.einsum("ij,ij->i", q_stats[own[q[a : a + _PAIRS]]], v_stats[v[a : a + _PAIRS]]) >= beat[q[a : a + _PAIRS]] - slack for a in range(0, len(q), _PAIRS)]
            kept = np.concatenate(keep or [np.zeros(0, bool)])
            q, v = q[kept], v[kept]
        score = exact(own[q], v)
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        first = np.searchsorted(q, q)
        top = np.arange(len(q)) - first < k
        yield query_ids[own[q[top]]], ids[v[top]], score[top]


def nearest(vectors: DataFrame, k: int = NEIGHBOURS, query_step: int = QUERY_STEP) -> DataFrame:
    """query_id, rank, vec_id and score: the k best rows for every row whose vec_id is divisible by ``query_step``.

    ``vectors`` has vec_id and embedding. Vectors that are null, empty or hold a
    null or non-finite component take no part, nor do rows without a vec_id. A
    score beyond 64 bits counts as the largest or smallest that fits. Vectors of different lengths are not compared. Repeated rows count
    once; ties go to the smaller vec_id. Other columns are not read.
    """
    edge = float(2**63 - 2**10)  # the largest double below 2**63
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(edge)), F.lit(-edge))))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = (vectors.where(F.col("vec_id").isNotNull() & usable & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), scaled.cast("array<long>").alias("v")).distinct())
    is_query = F.col("vec_id") % query_step == 0
    count, n_queries = rows.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    query_blocks, blocks = -(-n_queries // QUERY_BLOCK) or 1, -(-count // CANDIDATE_BLOCK) or 1
    place = F.xxhash64("vec_id", "v")

    def block(n: int, others: int, first: bool) -> DataFrame:
        own, other = F.pmod(place, F.lit(n)), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        met = rows.select("vec_id", "v", own.alias("own"), other.alias("other"))
        pair = ("own", "other") if first else ("other", "own")
        return met.select(F.xxhash64(F.size("v"), *pair).alias("run"), F.lit(first).alias("query"), "vec_id", "v")

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "run"):
            query, ids = run.column("query").to_numpy(), run.column("vec_id").to_numpy()
            x = np.asarray(run.column("v").combine_chunks().flatten(), dtype=np.int64).reshape(len(ids), -1)
            if query.any() and not query.all():
                for found in best_matches(ids[query], x[query], ids[~query], x[~query], k):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["query_id", "vec_id", "score"])

    both = block(query_blocks, blocks, True).where(is_query).unionByName(block(blocks, query_blocks, False))
    # A pair of blocks is little data but much work: don't let several be joined in one task.
    found = both.repartition(min(query_blocks * blocks, 20_000), "run").sortWithinPartitions("run").mapInArrow(matched, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest rows of the embeddings table for its query rows."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

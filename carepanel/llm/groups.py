"""Linking documents: runs of equal keys within a task, links within a run, and connected components across all."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepanel.llm.scratch import Scratch

#: A key that holds more than this fraction of all rows is hot; there are fewer than its inverse of them.
HOT_SHARE = 1 / 1000


def join_counted(rows: DataFrame, keyed: DataFrame, on: list[str], count: str, total: int) -> DataFrame:
    """Joins ``rows`` with ``keyed``, which has one row per key and in ``count`` how many of ``rows`` have that key.

    The few hot keys are broadcast, so their rows stay where they are; only the
    others are shuffled. Rows without a partner are left out. ``total`` is the
    number of ``rows``.
    """
    least = total * HOT_SHARE
    hot = F.broadcast(keyed.where(F.col(count) > least))
    others = rows.join(F.broadcast(keyed.where(F.col(count) > least).select(*on)), on, "left_anti")
    return rows.join(hot, on).unionByName(others.join(keyed.where(F.col(count) <= least), on))


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Splits sorted batches into tables of one key each; a key may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            held.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected among ``count`` items, at most one per item.

    ``linked(item, others)`` tells which others the item is linked to. Each item
    is held against those that no link has reached yet, so no link between two
    groups is missed and pairs within a found group are not all compared.
    """
    left = np.arange(count)
    while len(left) > 1:
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            item = waiting.pop()
            found = linked(item, left)
            for other in left[found]:
                waiting.append(int(other))
                yield item, int(other)
            left = left[~found]


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and the smallest node reachable from it (``root``), for every linked node that isn't its own root.

    ``links`` has a and b. Each round points the larger neighbours of every
    node, then the smaller ones, to the smallest; it ends when nothing changes.
    """
    now = scratch.table(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct(), f"{name}_0")
    before = None
    turn = 0
    while (state := now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()) != before:
        before, turn = state, turn + 1
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select(F.col("node").alias("at"), F.least("node", "least").alias("least"))
        large = both.where("root > node").join(least, F.col("node") == F.col("at")).select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        large = scratch.table(large, f"{name}_{turn}_large")
        least = large.groupBy("node").agg(F.min("root").alias("least")).select(F.col("node").alias("at"), "least")
        small = large.join(least, F.col("node") == F.col("at"))
        now = scratch.table(small.select(F.col("root").alias("node"), F.col("least").alias("root")).where("node != root")
                            .unionByName(least.select(F.col("at").alias("node"), F.col("least").alias("root"))).distinct(), f"{name}_{turn}")
    return now

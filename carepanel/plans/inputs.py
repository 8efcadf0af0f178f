"""Lazily read input tables and memoise derived tables for one run.

A run that builds several indicators (the quarterly panel, for example) shares
one ``Inputs`` so every table is read through one plan node and every derived
table, such as the organisation crosswalk, is declared once and reused.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carepanel.operators.cells import scope_cells
from carepanel.session import checkpoint_dir
from carepanel.sources.tables import read_table


class Inputs:
    """The stored tables under one folder, plus derived tables built once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def derived(self, name: str, build: Callable[[Inputs], DataFrame]) -> DataFrame:
        if name not in self._derived:
            self._derived[name] = build(self)
        return self._derived[name]

    def materialised(self, name: str, build: Callable[[Inputs], DataFrame], small: bool = False) -> DataFrame:
        """A derived table computed once per run and shared by every plan
        that uses it (the organisation crosswalk, the latest directory
        documents, a release family's cells). With a checkpoint folder set, the table is written there,
        which cuts its lineage and survives the loss of executors; otherwise it
        is persisted. ``small`` marks tables bounded by organisations or areas
        rather than by facts; they are coalesced to the default parallelism
        first so they are not stored as many tiny pieces."""
        if name not in self._derived:
            df = build(self)
            if small:
                df = df.coalesce(self.spark.sparkContext.defaultParallelism)
            if checkpoint_dir(self.spark):
                df = df.checkpoint(eager=True)
            else:
                df = df.persist()
            self._derived[name] = df
        return self._derived[name]


def release_cells(inputs: Inputs, **scope) -> DataFrame:
    """The cells of one release family (for example ``path_contains='/ae/'``),
    staged once per run: every layout step of a tidier reads this subset
    instead of filtering the whole cell table again."""
    key = "cells:" + ",".join(f"{k}={v}" for k, v in sorted(scope.items()))
    return inputs.materialised(key, lambda i: scope_cells(i.table("sheet_cells"), **scope))


def as_inputs(spark_or_inputs: SparkSession | Inputs, data_dir: str | None = None) -> Inputs:
    if isinstance(spark_or_inputs, Inputs):
        return spark_or_inputs
    return Inputs(spark_or_inputs, data_dir)

"""Column-level operators for inputs whose headers drift between releases."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_present(df: DataFrame, aliases: Iterable[str], dtype: str | None = None) -> Column:
    """The first non-null value among the alias columns present in ``df``;
    NULL when none of them is present."""
    present = [F.col(a) for a in aliases if a in df.columns]
    if not present:
        return F.lit(None).cast(dtype or "string")
    return F.coalesce(*present) if len(present) > 1 else present[0]


def select_matching(df: DataFrame, prefix: str | None = None, suffix: str | None = None,
                    between: tuple[str, str] | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Keep ``keep`` and the columns named with a prefix, a suffix, or lying
    between two named columns (inclusive, in table order)."""
    names = list(df.columns)
    chosen = [c for c in keep if c in names]
    span = set()
    if between is not None:
        a, b = names.index(between[0]), names.index(between[1])
        span = set(names[min(a, b):max(a, b) + 1])
    for c in names:
        if c in chosen:
            continue
        if ((prefix is not None and c.startswith(prefix)) or (suffix is not None and c.endswith(suffix))
                or c in span):
            chosen.append(c)
    return df.select(*[F.col(f"`{c}`") for c in chosen])


def harmonise_columns(df: DataFrame, aliases: Mapping[str, Iterable[str]]) -> DataFrame:
    """Rename whichever alias is present to its canonical name. Two present
    aliases of one name are an error, as they would be merged silently."""
    renames = {}
    for canonical, names in aliases.items():
        found = [n for n in names if n in df.columns]
        if len(found) > 1:
            raise ValueError(f"columns {found} are all aliases of {canonical!r}")
        if found and found[0] != canonical:
            renames[found[0]] = canonical
    return df.withColumnsRenamed(renames) if renames else df


#: A byte-order mark at the start of a file, and what other programs make of it in a column's name.
BYTE_ORDER_MARKS = ("\ufeff", "\u00ef\u00bb\u00bf", "\u00ef..", "X...")


def clean_headers(df: DataFrame) -> DataFrame:
    """Strip a byte-order mark, as such or garbled, from column names."""
    def clean(name: str) -> str:
        for mark in BYTE_ORDER_MARKS:
            name = name.removeprefix(mark)
        return name
    return df.toDF(*[clean(c) for c in df.columns])


def filter_if_present(df: DataFrame, columns: Iterable[str], predicate: Callable[[Column], Column]) -> DataFrame:
    """Keep rows where ``predicate`` holds for every listed column that exists;
    absent columns impose nothing."""
    cond = F.lit(True)
    for c in columns:
        if c in df.columns:
            cond = cond & F.coalesce(predicate(F.col(c)), F.lit(False))
    return df.filter(cond)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Remove columns that are NULL in every row (one aggregate pass)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]).first()
    return df.select(*[F.col(f"`{c}`") for c in df.columns if counts[c]])

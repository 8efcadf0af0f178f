"""Null-aware arithmetic and aggregates.

Indicator tables carry a numerator and a denominator; ratios are always
recomputed from them after aggregation and never averaged. Division never
raises: a zero or missing divisor gives NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when either is NULL or the
    denominator is 0."""
    n, d = _col(numerator).cast("double"), _col(denominator).cast("double")
    return F.when(d != 0, F.try_divide(n, d))


def strict_sum(c: Column | str) -> Column:
    """Sum that is NULL when any input value is NULL (or there are none)."""
    x = _col(c)
    return F.when(F.count(F.lit(1)) == F.count(x), F.sum(x))


def strict_mean(c: Column | str) -> Column:
    """Mean that is NULL when any input value is NULL."""
    x = _col(c)
    return F.when(F.count(F.lit(1)) == F.count(x), F.avg(x))


def zero_sum(c: Column | str) -> Column:
    """Sum skipping NULLs, 0 when every value is NULL."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def row_sum_strict(columns: Iterable[Column | str]) -> Column:
    """Row-wise sum that is NULL when any of the columns is NULL."""
    cols = [_col(c) for c in columns]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def to_number(number: Column | str, text: Column | str, null_tokens: Iterable[str] = (),
              zero_tokens: Iterable[str] = ()) -> Column:
    """A cell's value: its number, else its text read as a number. Text that is
    one of ``null_tokens`` is NULL, one of ``zero_tokens`` is 0, and any other
    non-numeric text is NULL."""
    t = F.trim(_col(text))
    value = F.coalesce(_col(number), t.try_cast("double"))
    zero_tokens, null_tokens = list(zero_tokens), list(null_tokens)
    if zero_tokens:
        value = F.when(_col(number).isNull() & t.isin(zero_tokens), F.lit(0.0)).otherwise(value)
    if null_tokens:
        value = F.when(_col(number).isNull() & t.isin(null_tokens), F.lit(None).cast("double")).otherwise(value)
    return value

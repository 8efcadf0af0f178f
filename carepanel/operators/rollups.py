"""Roll indicator tables up over fiscal and calendar periods.

An indicator table carries ``numerator`` and ``denominator``; roll-ups
aggregate each separately and recompute ``value`` as their ratio, so ratios
are never averaged. Grouping keys are whichever of ``org``, ``org_name`` and
``metric`` the table has, plus the new period keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.functions.numbers import ratio, zero_sum
from carepanel.functions.periods import fiscal_quarter, fiscal_year

ENTITY_KEYS = ["org", "org_name", "metric"]


def _present(df: DataFrame, keys: Iterable[str]) -> list[str]:
    return [k for k in keys if k in df.columns]


def _aggregate(how: str, c: str) -> Column:
    if how == "sum":
        return zero_sum(c).cast("double")
    if how == "mean":
        return F.avg(c).cast("double")
    raise ValueError(f"unknown aggregate {how!r}; use 'sum' or 'mean'")


def rollup(df: DataFrame, period: dict[str, Column], how: str, frequency: str,
           keys: Iterable[str] = ENTITY_KEYS) -> DataFrame:
    """Group by the entity keys present and the given period expressions;
    ``how`` is 'sum' (NULLs skipped, 0 when all are NULL) or 'mean' (NULLs
    skipped, NULL when all are NULL)."""
    entity = _present(df, keys)
    grouped = df.withColumns(period).groupBy(*period.keys(), *entity).agg(
        _aggregate(how, "numerator").alias("numerator"),
        _aggregate(how, "denominator").alias("denominator"),
    )
    return grouped.withColumns({"value": ratio("numerator", "denominator"), "frequency": F.lit(frequency)})


def monthly_to_quarterly(df: DataFrame, how: str = "sum", year_basis: str = "fiscal") -> DataFrame:
    """Months to fiscal quarters (April-June is 1). With ``year_basis``
    'fiscal', January-March belong to the year before; 'calendar' keeps the
    calendar year."""
    year = fiscal_year("year", "month") if year_basis == "fiscal" else F.col("year").cast("int")
    return rollup(df, {"year": year, "quarter": fiscal_quarter("month")}, how, "quarterly")


def monthly_to_annual(df: DataFrame, how: str = "sum", year_type: str = "financial") -> DataFrame:
    """Months to financial years (January-March to the year before) or
    calendar years."""
    if year_type not in ("financial", "calendar"):
        raise ValueError("year_type must be 'financial' or 'calendar'")
    year = fiscal_year("year", "month") if year_type == "financial" else F.col("year").cast("int")
    return rollup(df, {"year": year}, how, f"annual {year_type}")


def quarterly_to_annual(df: DataFrame, how: str = "sum", year_type: str = "financial",
                        quarter_basis: str = "fiscal") -> DataFrame:
    """Quarters to years. Fiscal quarters 1-4 of year Y form financial year Y;
    calendar quarters move quarter 1 to the year before for financial years."""
    if year_type not in ("financial", "calendar"):
        raise ValueError("year_type must be 'financial' or 'calendar'")
    if quarter_basis == "calendar" and year_type == "financial":
        year = F.when(F.col("quarter") == 1, F.col("year") - 1).otherwise(F.col("year")).cast("int")
    else:
        year = F.col("year").cast("int")
    return rollup(df, {"year": year}, how, f"annual {year_type}")

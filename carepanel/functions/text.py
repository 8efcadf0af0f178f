"""Text and path expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(c: Column | str) -> Column:
    """Collapse every run of white space, line breaks included, to one space
    and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def folder(path: Column | str) -> Column:
    """The part of a path before its last '/' ('' when there is none)."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)


def extension(path: Column | str) -> Column:
    """The file extension after the last '.' of the base name, lower case;
    '' when there is none."""
    return F.lower(F.regexp_extract(base_name(path), r"\.([^.]*)$", 1))


def first_match(c: Column | str, pattern: str, group: int = 0) -> Column:
    """First match of a regular expression, NULL when there is none."""
    return F.nullif(F.regexp_extract(_col(c), pattern, group), F.lit(""))


def starts_with(c: Column | str, prefix: str) -> Column:
    """Null-safe prefix test: NULL text gives false."""
    return F.coalesce(_col(c).startswith(prefix), F.lit(False))


def contains(c: Column | str, part: str) -> Column:
    """Null-safe substring test: NULL text gives false."""
    return F.coalesce(_col(c).contains(part), F.lit(False))

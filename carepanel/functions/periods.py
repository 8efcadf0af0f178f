"""Calendar and fiscal period expressions.

Every function returns a Spark ``Column`` built from built-in functions, so the
work stays inside whole-stage code generation. The fiscal year starts in April:
April-June is quarter 1 and January-March is quarter 4 of the year before.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; abbreviations are their first three letters.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
MONTH_ABBREVIATIONS = [name[:3] for name in MONTH_NAMES]

FULL_MONTH_PATTERN = "(" + "|".join(MONTH_NAMES) + ")"
ABBREVIATION_PATTERN = "(" + "|".join(MONTH_ABBREVIATIONS) + ")"
# Any month name or abbreviation, ignoring case; full names are tried first.
ANY_MONTH_PATTERN = "(?i)(" + "|".join(MONTH_NAMES + MONTH_ABBREVIATIONS) + ")"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_map_sql() -> str:
    numbers: dict[str, int] = {}
    for i, name in enumerate(MONTH_NAMES, start=1):
        numbers[name.lower()] = i
        numbers[name[:3].lower()] = i
    return "map(" + ", ".join(f"'{k}', {v}" for k, v in numbers.items()) + ")"


# Lower-case month names and abbreviations to month numbers, as one SQL literal
# (parsed once in the JVM rather than built literal by literal).
MONTH_MAP_SQL = _month_map_sql()
ABBREVIATIONS_SQL = "array(" + ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS) + ")"


def _month_map() -> Column:
    return F.expr(MONTH_MAP_SQL)


def month_number(name: Column | str) -> Column:
    """Month number 1-12 of a full English month name or its three-letter
    abbreviation, in any case; NULL for anything else."""
    return F.try_element_at(_month_map(), F.lower(F.trim(_col(name))))


def month_abbreviation(month: Column | str) -> Column:
    """Three-letter English abbreviation ('Jan') of a month number."""
    return F.try_element_at(F.expr(ABBREVIATIONS_SQL), _col(month).try_cast("int"))


def fiscal_quarter(month: Column | str) -> Column:
    """Fiscal quarter of a month number: April-June 1 ... January-March 4."""
    m = _col(month).try_cast("int")
    return (F.floor(F.pmod(m - 4, F.lit(12)) / 3) + 1).try_cast("int")


def fiscal_year(year: Column | str, month: Column | str) -> Column:
    """Fiscal year (its starting calendar year) of a calendar year and month."""
    y, m = _col(year).try_cast("int"), _col(month).try_cast("int")
    return F.when(m <= 3, y - 1).otherwise(y).try_cast("int")


def year_from_fiscal_label(label: Column | str, sentinel: int = -999) -> Column:
    """'2018-19' gives 2018; any other text gives the sentinel."""
    t = _col(label)
    return F.when(
        F.coalesce(t.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.lit(False)),
        F.substring(t, 1, 4).try_cast("int"),
    ).otherwise(F.lit(sentinel)).try_cast("int")


def first_year_in(text: Column | str) -> Column:
    """First run of four digits in a text as an integer, NULL when absent."""
    return F.regexp_extract(_col(text), "([0-9]{4})", 1).try_cast("int")


def first_month_abbreviation_in(text: Column | str) -> Column:
    """Number of the first three-letter English month abbreviation found in a
    text, ignoring case."""
    pattern = "(?i)(" + "|".join(MONTH_ABBREVIATIONS) + ")"
    return month_number(F.nullif(F.regexp_extract(_col(text), pattern, 1), F.lit("")))


def first_month_name_in(text: Column | str) -> Column:
    """Number of the first English month name or abbreviation found in a text,
    ignoring case."""
    return month_number(F.nullif(F.regexp_extract(_col(text), ANY_MONTH_PATTERN, 1), F.lit("")))


def _two_digit_year(yy: Column) -> Column:
    return (F.lit(2000) + yy.try_cast("int")).try_cast("int")


def _valid_month(m: Column) -> Column:
    return F.when((m >= 1) & (m <= 12), m)


def parse_period(label: Column | str) -> Column:
    """Parse a period label into ``struct<year int, month int, quarter int>``.

    Accepted shapes: 'YYYY-MON', 'dd/mm/yyyy', 'MonYY', 'RTT-<Month>-<YYYY>',
    'ddMONYYYY', 'Mon_YY.csv', 'Qn YYYY', '<Month> <YYYY>' and ISO dates.
    Month names are full or three-letter, in any case; two-digit years are
    2000+YY. Quarter labels give a NULL month. Unknown shapes give NULLs.
    """
    t = F.trim(_col(label))

    def grp(pattern: str, idx: int) -> Column:
        return F.nullif(F.regexp_extract(t, pattern, idx), F.lit(""))

    p_year_mon = r"^([0-9]{4})-([A-Za-z]+)$"
    p_dmy = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    p_monyy = r"^([A-Za-z]+)([0-9]{2})$"
    p_rtt = r"^RTT-([A-Za-z]+)-([0-9]{4})$"
    p_dmony = r"^([0-9]{1,2})([A-Za-z]+)([0-9]{4})$"
    p_mon_yy_csv = r"^([A-Za-z]+)_([0-9]{2})\.csv$"
    p_quarter = r"^Q([1-4]) ([0-9]{4})$"
    p_month_year = r"^([A-Za-z]+) ([0-9]{4})$"
    p_iso = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"

    branches = [
        (p_year_mon, grp(p_year_mon, 1).try_cast("int"), month_number(grp(p_year_mon, 2))),
        (p_dmy, grp(p_dmy, 3).try_cast("int"), _valid_month(grp(p_dmy, 2).try_cast("int"))),
        (p_monyy, _two_digit_year(grp(p_monyy, 2)), month_number(grp(p_monyy, 1))),
        (p_rtt, grp(p_rtt, 2).try_cast("int"), month_number(grp(p_rtt, 1))),
        (p_dmony, grp(p_dmony, 3).try_cast("int"), month_number(grp(p_dmony, 2))),
        (p_mon_yy_csv, _two_digit_year(grp(p_mon_yy_csv, 2)), month_number(grp(p_mon_yy_csv, 1))),
        (p_month_year, grp(p_month_year, 2).try_cast("int"), month_number(grp(p_month_year, 1))),
        (p_iso, grp(p_iso, 1).try_cast("int"), _valid_month(grp(p_iso, 2).try_cast("int"))),
    ]
    year = F.lit(None).try_cast("int")
    month = F.lit(None).try_cast("int")
    # A shape counts only when its month part is a real month; later shapes are
    # tried when an earlier one matched the text but not the month.
    for pattern, y, m in reversed(branches):
        ok = F.coalesce(t.rlike(pattern), F.lit(False)) & m.isNotNull()
        year = F.when(ok, y).otherwise(year)
        month = F.when(ok, m).otherwise(month)
    is_quarter = F.coalesce(t.rlike(p_quarter), F.lit(False))
    year = F.when(is_quarter, grp(p_quarter, 2).try_cast("int")).otherwise(year)
    quarter = F.when(is_quarter, grp(p_quarter, 1).try_cast("int"))
    return F.struct(year.try_cast("int").alias("year"), month.try_cast("int").alias("month"),
                    quarter.try_cast("int").alias("quarter"))


def month_year_text(text: Column | str) -> Column:
    """'<Month> <YYYY>' (full English month name) to the first day of that
    month as a date; NULL for any other text."""
    t = F.trim(_col(text))
    pattern = "^" + FULL_MONTH_PATTERN + " ([0-9]{4})$"
    ok = F.coalesce(t.rlike(pattern), F.lit(False))
    y = F.regexp_extract(t, pattern, 2).try_cast("int")
    m = month_number(F.regexp_extract(t, pattern, 1))
    return F.when(ok, F.make_date(y, m, F.lit(1)))

"""How many people moved to another partnership or council since the first edition of the area lookups.

The yearly lookup files name their columns after the edition ('STP19CD'), some
start with a byte-order mark, and some have columns that were never filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.functions.periods import first_year_in
from carepanel.operators.columns import clean_headers, drop_empty_columns, harmonise_columns, select_matching
from carepanel.operators.reshape import earliest_vintage, pivot_long
from carepanel.sources.csv_files import read_csv_by_header

#: Names of the column of small areas.
SMALL_AREA = {"lsoa11cd": ["LSOA11CD", "LSOA11_CD", "lsoa11cd"]}
#: The kinds of area that a lookup may give, by the start of its column's name.
KINDS = ("STP", "UTLA")


class IncompleteLookup(ValueError):
    """Lookup files lack the small area or any column of codes."""


def read_area_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """``kind, year, lsoa11cd, code``: every filled code of the CSV files in
    ``folder``, with the year from the file's name. Files without small areas
    or codes stop the job; the error names them."""
    rows = spark.createDataFrame([], "kind string, year int, lsoa11cd string, code string")
    incomplete: list[str] = []
    for names, table in read_csv_by_header(spark, folder):
        table = harmonise_columns(drop_empty_columns(clean_headers(table)), SMALL_AREA)
        found = {kind: select_matching(table, prefix=kind) for kind in KINDS}
        if "lsoa11cd" not in table.columns or not any(t.columns for t in found.values()):
            incomplete += names
            continue
        for kind, codes in found.items():
            if codes.columns:
                long = pivot_long(table, ["file_name", "lsoa11cd"], codes.columns, "field", "code")
                rows = rows.unionByName(long.filter("code is not null").select(
                    F.lit(kind).alias("kind"), first_year_in("file_name").alias("year"), "lsoa11cd", "code"))
    if incomplete:
        raise IncompleteLookup(f"area lookups without small areas or codes: {', '.join(sorted(incomplete))}")
    return rows


def people_by_change(lookups: DataFrame, persons: DataFrame) -> DataFrame:
    """People and small areas per kind, year, code in the kind's first year
    (``base_code``) and code in the year itself.

    ``persons`` has ``lsoa11cd, population``; areas it lacks count without
    people. English areas only. An area with several codes counts under each
    pair; repeated lines change nothing."""
    english = lookups.filter(F.col("lsoa11cd").startswith("E")).distinct()
    base = None
    for kind in KINDS:
        first = earliest_vintage(english.filter(F.col("kind") == kind)).select("kind", "lsoa11cd", F.col("code").alias("base_code"))
        base = first if base is None else base.unionByName(first)
    return (english.join(base, ["kind", "lsoa11cd"], "left").join(persons.select("lsoa11cd", "population"), "lsoa11cd", "left")
            .groupBy("kind", "year", "base_code", "code")
            .agg(F.count(F.lit(1)).alias("areas"), F.coalesce(F.sum("population"), F.lit(0.0)).cast("double").alias("persons")))

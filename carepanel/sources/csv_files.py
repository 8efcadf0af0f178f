"""Read many headed CSV files whose header layouts differ as one typed table.

Releases of one dataset change their headers over time (case, spacing,
renamed columns, reordered columns). Spark's CSV reader takes the column
order of the first file for all files, so a single headed read would align
columns by position. Instead every file is read once without a header, each
file's header row is recognised by matching its cells against alias lists,
and each data row picks its values by the positions its own file's header
gives. The per-file layout table has one row per file.
"""

from __future__ import annotations

import csv
import os
import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

def header_key(name: str) -> str:
    """Letters and digits only, lower case: 'SA Rate (%)', 'SA.Rate....' and
    'sa_rate' all give 'sarate'."""
    return re.sub(r"[^0-9a-z]", "", name.lower())


def _key_expr(c: Column) -> Column:
    return F.regexp_replace(F.lower(c), "[^0-9a-z]", "")


def _file_name() -> Column:
    """The name of a row's file; the metadata column has it encoded as in a URL."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def read_csv_layouts(
    spark: SparkSession,
    paths: str | Sequence[str],
    aliases: Mapping[str, Sequence[str]],
    schema: T.StructType,
) -> tuple[DataFrame, DataFrame]:
    """Read headed CSV files, aligning columns by meaning.

    ``aliases`` maps each target column to the header names it may carry.
    ``schema`` declares the target columns and types (values that do not cast
    become NULL). A header row names every target column; columns it names
    besides are left out. Returns ``(rows, unmatched)``: the rows with
    ``file_name`` (base name) and the target columns, and the files without
    such a row (``file_path``), to be reported.

    Quoted text may hold commas, doubled quotes and line breaks. A file with
    such a break has lines with an odd number of quotes; those files are read
    in one task each, while all others are split over tasks however large.
    """
    lookup = {header_key(n): target for target, names in aliases.items() for n in names}
    known = F.create_map(*[x for k, v in lookup.items() for x in (F.lit(k), F.lit(v))])
    required = F.array(*[F.lit(f.name) for f in schema.fields])

    def targets(cells: Column) -> Column:
        return F.transform(cells, lambda c: F.try_element_at(known, _key_expr(F.coalesce(c, F.lit("")))))

    def names_all(found: Column) -> Column:
        return F.size(F.array_except(required, found)) == 0

    # The widest header line sets how many columns are read.
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("file_path"))
    line = F.split("value", ",")
    open_quote = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1
    width, broken = lines.agg(F.max(F.when(names_all(targets(line)), F.size(line))),
                              F.collect_set(F.when(open_quote, F.col("file_path")))).first()
    raw_schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width or 1)])

    def cells(files: str | Sequence[str], multi_line: bool) -> DataFrame:
        return (spark.read.schema(raw_schema).option("header", False).option("mode", "PERMISSIVE")
                .option("escape", '"').option("multiLine", multi_line).csv(files)
                .select(F.col("_metadata.file_path").alias("file_path"), _file_name().alias("file_name"), F.array(*raw_schema.names).alias("cells")))

    raw = cells(paths, False)
    if broken:
        raw = raw.filter(~F.col("file_path").isin(broken)).unionByName(cells(list(map(unquote, broken)), True))
    marked = raw.withColumn("targets", targets(F.col("cells"))).withColumn("is_header", names_all(F.col("targets")))
    layouts = marked.filter("is_header").groupBy("file_path").agg(F.first("targets").alias("targets"))
    marked = marked.drop("targets")
    files = raw.select("file_path").distinct()
    unmatched = files.join(layouts, "file_path", "left_anti")
    data = marked.filter(~F.col("is_header")).join(layouts, "file_path")
    cols = []
    for field in schema.fields:
        pos = F.array_position("targets", field.name)
        value = F.when(pos > 0, F.try_element_at("cells", pos.cast("int")))
        cols.append(value.try_cast(field.dataType).alias(field.name) if field.dataType != T.StringType()
                    else value.alias(field.name))
    rows = data.select("file_name", *cols)
    return rows, unmatched


def read_csv_by_header(spark: SparkSession, paths: str | Sequence[str]) -> list[tuple[list[str], DataFrame]]:
    """The CSV files under ``paths``, one table per distinct header line: the
    names of its files, and their rows as text with ``file_name`` first.

    For files whose columns are told apart by name patterns, so that no list
    of aliases can be given. File names and header lines reach the driver."""
    lines = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"))
    headers = lines.filter("start = 0 and trim(value) != ''").groupBy("path").agg(F.min_by("value", "at").alias("header"))
    found = []
    for row in headers.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy("header").collect():
        schema = T.StructType([T.StructField(name, T.StringType()) for name in next(csv.reader([row.header]))])
        files = [unquote(path) for path in row.paths]
        table = spark.read.schema(schema).option("header", True).option("escape", '"').csv(files)
        found.append(([os.path.basename(f) for f in files], table.select(_file_name().alias("file_name"), "*")))
    return found


# Header names of the two sickness-absence layouts: history files, then monthly files.
SICKNESS_ALIASES = {
    "date": ["Date", "DATE"],
    "org_code": ["Org Code", "ORG_CODE"],
    "org_name": ["Org Name", "ORG_NAME"],
    "org_type": ["Org Type", "ORG_TYPE"],
    "fte_days_sick": ["FTE Days Sick", "FTE_DAYS_LOST"],
    "fte_days_available": ["FTE Days Available", "FTE_DAYS_AVAILABLE"],
    "sa_rate": ["SA Rate (%)", "SICKNESS_ABSENCE_RATE_PERCENT"],
}
SICKNESS_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("org_code", T.StringType()),
    T.StructField("org_name", T.StringType()),
    T.StructField("org_type", T.StringType()),
    T.StructField("fte_days_sick", T.DoubleType()),
    T.StructField("fte_days_available", T.DoubleType()),
    T.StructField("sa_rate", T.DoubleType()),
])


def read_sickness_csv(spark: SparkSession, paths: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Sickness-absence CSV files of either layout as one table."""
    return read_csv_layouts(spark, paths, SICKNESS_ALIASES, SICKNESS_SCHEMA)

"""Spreadsheet layout operators over a cell table.

A cell table has one row per non-empty cell:
``path, sheet, sheet_index, row, col, text, number, date`` (positions from 1).
Statistical releases put labels above and to the left of their figures, often
with merged headers that span several columns. These operators attach those
labels to each figure with windows and joins partitioned by workbook, sheet
and row or column, so every workbook is handled in parallel and no sheet is
ever collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepanel.functions.text import base_name

SHEET = ["path", "sheet"]
ROW = ["path", "sheet", "row"]
CELL = ["path", "sheet", "row", "col"]


def scope_cells(
    cells: DataFrame,
    path_contains: str | None = None,
    name_starts: str | None = None,
    sheet: str | None = None,
    sheet_starts: str | None = None,
    sheet_contains: str | None = None,
    sheet_index: int | None = None,
) -> DataFrame:
    """Cells of the workbooks and sheets in scope. Every test is on the path or
    sheet columns, so it is pushed to the Parquet scan where it can be."""
    cond = F.lit(True)
    if path_contains is not None:
        cond = cond & F.col("path").contains(path_contains)
    if name_starts is not None:
        cond = cond & base_name("path").startswith(name_starts)
    if sheet is not None:
        cond = cond & (F.col("sheet") == sheet)
    if sheet_starts is not None:
        cond = cond & F.col("sheet").startswith(sheet_starts)
    if sheet_contains is not None:
        cond = cond & F.col("sheet").contains(sheet_contains)
    if sheet_index is not None:
        cond = cond & (F.col("sheet_index") == sheet_index)
    return cells.filter(F.coalesce(cond, F.lit(False)))


def row_labels(cells: DataFrame, columns: Mapping[str, int]) -> DataFrame:
    """Add, to every cell, the texts found in the given columns of its row
    ("behead left"). One exchange on (path, sheet, row); rows are short."""
    w = Window.partitionBy(*ROW)
    return cells.withColumns(
        {name: F.max(F.when(F.col("col") == c, F.col("text"))).over(w) for name, c in columns.items()}
    )


def column_labels(
    data: DataFrame,
    headers: DataFrame,
    name: str,
    fill_right: bool = False,
) -> DataFrame:
    """Attach to each data cell the label of its column ("behead up").

    ``headers`` holds ``path, sheet, col, text`` of the header cells. With
    ``fill_right`` a header also labels the columns to its right up to the next
    header ("behead up-left", for merged header cells).

    The headers of a sheet are gathered into one array sorted by column (its
    length is bounded by the sheet's width) and joined to the cells by
    workbook and sheet; each cell then picks its label from the array. The
    header table has one row per sheet, so adaptive execution can broadcast
    it and the cells are not shuffled for this step.
    """
    h = (headers.select(*SHEET, F.struct(F.col("col").alias("c"), F.col("text").alias("t")).alias("h"))
         .groupBy(*SHEET).agg(F.array_sort(F.collect_list("h")).alias("_headers")))
    if fill_right:
        label = F.try_element_at(F.filter("_headers", lambda x: x.c <= F.col("col")), F.lit(-1)).t
    else:
        label = F.try_element_at(F.filter("_headers", lambda x: x.c == F.col("col")), F.lit(1)).t
    return data.join(h, SHEET, "left").withColumn(name, label).drop("_headers")


def anchor_rows(cells: DataFrame, condition: Column, name: str = "anchor_row") -> DataFrame:
    """First row, per sheet, holding a cell that meets ``condition``:
    ``path, sheet, <name>``. Sheets without such a cell give no row."""
    return cells.filter(F.coalesce(condition, F.lit(False))).groupBy(*SHEET).agg(F.min("row").alias(name))


def value_right_of(cells: DataFrame, label: str, name: str = "value") -> DataFrame:
    """Cells whose text is exactly ``label``, with the text of the cell one
    column to the right (NULL when that cell is missing):
    ``path, sheet, sheet_index, row, col, <name>``.

    The label cells are few, so the cells to their right are first found with
    a semi-join (the small side can be broadcast), and only those meet the
    labels in the final join; the full cell table is never shuffled for it.
    """
    keys = [*SHEET, "row", "col"]
    labels = cells.filter(F.col("text") == label).select("path", "sheet", "sheet_index", "row", "col")
    right = (cells.select(*SHEET, "row", (F.col("col") - 1).alias("col"), F.col("text").alias(name))
             .join(labels.select(*keys), keys, "left_semi"))
    return labels.join(right, keys, "left")


def first_cell(cells: DataFrame, condition: Column, name: str, keys: Sequence[str] = ("path",)) -> DataFrame:
    """Text of the first cell, in sheet, row then column order, meeting
    ``condition``, per ``keys``."""
    order = F.struct("sheet_index", "row", "col")
    return (cells.filter(F.coalesce(condition, F.lit(False)))
            .groupBy(*keys).agg(F.min_by("text", order).alias(name)))


@dataclass(frozen=True)
class SheetRule:
    """One way to pick a sheet: an exact name, a regular expression on the
    name, or a 1-based position."""

    name: str | None = None
    pattern: str | None = None
    position: int | None = None

    def matches(self) -> Column:
        if self.name is not None:
            return F.col("sheet") == self.name
        if self.pattern is not None:
            return F.col("sheet").rlike(self.pattern)
        return F.col("sheet_index") == self.position


def select_sheets(cells: DataFrame, rules: Iterable[SheetRule | str | int]) -> DataFrame:
    """Per workbook, the sheet chosen by the first rule that matches any of its
    sheets: ``path, sheet, sheet_index``. Workbooks with no match give no row.

    Strings are exact names and integers positions; pass ``SheetRule`` for a
    regular expression. Ties within a rule go to the earliest sheet.
    """
    rules = [r if isinstance(r, SheetRule) else
             (SheetRule(position=r) if isinstance(r, int) else SheetRule(name=r)) for r in rules]
    rank = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules))):
        rank = F.when(F.coalesce(rule.matches(), F.lit(False)), F.lit(i)).otherwise(rank)
    sheets = (cells.select("path", "sheet", "sheet_index").distinct()
              .withColumn("rule_rank", rank).filter(F.col("rule_rank").isNotNull()))
    chosen = F.min_by(F.struct("sheet", "sheet_index"), F.struct("rule_rank", "sheet_index"))
    return sheets.groupBy("path").agg(chosen.alias("s")).select("path", "s.sheet", "s.sheet_index")


def keep_selected_sheets(cells: DataFrame, rules: Iterable[SheetRule | str | int]) -> DataFrame:
    """Cells of the sheet chosen per workbook by ``select_sheets``."""
    chosen = select_sheets(cells, rules).select("path", "sheet")
    return cells.join(chosen, ["path", "sheet"], "left_semi")


def cells_to_table(
    cells: DataFrame,
    header_row: int,
    id_columns: Mapping[str, str | int],
    null_tokens: Iterable[str] = ("N/A", "-", ""),
    labels: Iterable[str] | None = None,
    text_numbers: bool = True,
) -> DataFrame:
    """Turn a rectangular region with a header row into a long typed table.

    Returns ``path, sheet, row, <id columns>, label, value``: one row per data
    row (below the header row) and per header column that is not an id column
    (only those in ``labels`` when given). Id columns are given by header text
    or by 1-based position. ``value`` is the cell's number, or its text read
    as a number (only its number when ``text_numbers`` is false); placeholder
    tokens, other text and missing cells give NULL.
    Per-row collections and header lists are bounded by the sheet's width.
    """
    tokens = list(null_tokens)
    headers = (cells.filter(F.col("row") == header_row)
               .select(*SHEET, "col", F.col("text").alias("label")))
    by_text = {n: h for n, h in id_columns.items() if isinstance(h, str)}
    by_pos = {n: c for n, c in id_columns.items() if not isinstance(c, str)}
    is_id = F.coalesce(F.col("label").isin(list(by_text.values())), F.lit(False))
    for c in by_pos.values():
        is_id = is_id | (F.col("col") == c)
    if labels is not None:
        is_value = ~is_id & F.coalesce(F.col("label").isin(list(labels)), F.lit(False))
    else:
        is_value = ~is_id & F.col("label").isNotNull()
    data = cells.filter(F.col("row") > header_row)
    labelled = column_labels(data, headers.withColumnRenamed("label", "text"), "label")
    text = F.trim(F.col("text"))
    value = F.when(text.isin(tokens) & F.col("number").isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("number"), text.try_cast("double")) if text_numbers else F.col("number"))
    rows = labelled.groupBy(*ROW).agg(
        *[F.max(F.when(F.col("label") == h, F.col("text"))).alias(n) for n, h in by_text.items()],
        *[F.max(F.when(F.col("col") == c, F.col("text"))).alias(n) for n, c in by_pos.items()],
        F.map_from_entries(F.collect_list(F.when(is_value, F.struct(F.col("col"), value)))).alias("values"),
    )
    value_headers = (headers.filter(is_value)
                     .groupBy(*SHEET).agg(F.collect_list(F.struct("col", "label")).alias("headers")))
    names = list(id_columns.keys())
    return (rows.join(value_headers, SHEET, "inner")
            .select(*ROW, *names, F.explode("headers").alias("h"), "values")
            .select(*ROW, *names, F.col("h.label").alias("label"),
                    F.try_element_at("values", F.col("h.col")).alias("value")))

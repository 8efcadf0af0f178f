"""Hand-worked cases for the layout, roll-up and apportioning operators."""

from pyspark.sql import functions as F

from carepanel.functions.numbers import ratio, strict_mean, zero_sum
from carepanel.operators.cells import cells_to_table, column_labels, row_labels, select_sheets, SheetRule
from carepanel.operators.rollups import monthly_to_quarterly, quarterly_to_annual, monthly_to_annual

CELL_SCHEMA = "path string, sheet string, sheet_index int, row int, col int, text string, number double, date date"


def cells(spark, grid, path="p.xlsx", sheet="S"):
    rows = []
    for r, line in enumerate(grid, start=1):
        for c, v in enumerate(line, start=1):
            if v is None:
                continue
            num = float(v) if isinstance(v, (int, float)) else None
            rows.append((path, sheet, 1, r, c, str(v), num, None))
    return spark.createDataFrame(rows, CELL_SCHEMA)


def test_merged_headers_label_each_figure(spark):
    grid = [[None, None, "Available", None, "Occupied", None],
            ["Year", "Org", "Total", "Acute", "Total", "Acute"],
            ["2018-19", "R1", 10, 8, 9, 6]]
    c = cells(spark, grid)
    data = row_labels(c, {"org": 2}).filter((F.col("row") == 3) & (F.col("col") >= 3))
    data = column_labels(data, c.filter(F.col("row") == 1), "block", fill_right=True)
    data = column_labels(data, c.filter(F.col("row") == 2), "category")
    got = {(r.block, r.category): r.number for r in data.collect()}
    assert got == {("Available", "Total"): 10, ("Available", "Acute"): 8,
                   ("Occupied", "Total"): 9, ("Occupied", "Acute"): 6}
    assert {r.org for r in data.collect()} == {"R1"}


def test_cells_to_table_keeps_missing_cells_as_null(spark):
    grid = [["Code", "Q1 2021", "Q2 2021"], ["R1", 5, "-"], ["R2", None, "n/a text"]]
    out = cells_to_table(cells(spark, grid), 1, {"code": "Code"})
    got = {(r.code, r.label): r.value for r in out.collect()}
    assert got == {("R1", "Q1 2021"): 5.0, ("R1", "Q2 2021"): None, ("R2", "Q1 2021"): None,
                   ("R2", "Q2 2021"): None}


def test_select_sheets_priority(spark):
    rows = [("a", "ICB", 2, 1, 1, "x", None, None), ("a", "Commissioner", 3, 1, 1, "x", None, None),
            ("b", "Commissioner", 1, 1, 1, "x", None, None), ("c", "Other", 1, 1, 1, "x", None, None),
            ("d", "62-day", 2, 1, 1, "x", None, None)]
    df = spark.createDataFrame(rows, CELL_SCHEMA)
    got = {r.path: (r.sheet, r.sheet_index) for r in select_sheets(df, ["System", "ICB", "Commissioner"]).collect()}
    assert got == {"a": ("ICB", 2), "b": ("Commissioner", 1)}
    got = {r.path: r.sheet for r in select_sheets(df, [SheetRule(pattern="^62")]).collect()}
    assert got == {"d": "62-day"}


def indicator(spark, rows):
    return spark.createDataFrame(rows, "org string, year int, month int, numerator double, denominator double")


def test_quarter_roll_up_of_january_to_march(spark):
    df = indicator(spark, [("X", 2023, 1, 10.0, 100.0), ("X", 2023, 2, None, 100.0), ("X", 2023, 3, 30.0, 400.0)])
    mean = monthly_to_quarterly(df, "mean").first()
    total = monthly_to_quarterly(df, "sum").first()
    assert (mean.year, mean.quarter, mean.numerator, mean.denominator) == (2022, 4, 20.0, 200.0)
    assert (total.numerator, total.denominator) == (40.0, 600.0)
    cal = monthly_to_quarterly(df, "sum", year_basis="calendar").first()
    assert (cal.year, cal.quarter) == (2023, 4)


def test_empty_sum_is_zero_and_value_null(spark):
    df = indicator(spark, [("X", 2023, 5, None, None)])
    r = monthly_to_quarterly(df, "sum").first()
    assert (r.numerator, r.denominator, r.value) == (0.0, 0.0, None)


def test_strict_mean_is_null_with_a_missing_day(spark):
    df = spark.createDataFrame([(10.0, 100.0), (None, 300.0)], "n double, d double")
    r = df.agg(strict_mean("n").alias("n"), strict_mean("d").alias("d")).first()
    assert (r.n, r.d) == (None, 200.0)


def test_month_quarter_year_sums_compose(spark):
    rows = [("X", y, m, float(m * y % 17), float(m + 3)) for y in (2021, 2022) for m in range(1, 13)]
    df = indicator(spark, rows)
    via_q = {(r.org, r.year): (r.numerator, r.denominator)
             for r in quarterly_to_annual(monthly_to_quarterly(df, "sum"), "sum").collect()}
    direct = {(r.org, r.year): (r.numerator, r.denominator) for r in monthly_to_annual(df, "sum").collect()}
    assert via_q == direct


def crosswalk(spark):
    return spark.createDataFrame([("A", "X", 2), ("A", "Y", 2), ("B", "Y", 1)],
                                 "health_org_code string, icb_code string, divisor long")


def test_ratio_and_zero_sum(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (3.0, 4.0)], "a double, b double")
    assert [r.v for r in df.select(ratio("a", "b").alias("v")).collect()] == [None, None, 0.75]
    assert df.filter("a is null").agg(zero_sum("a")).first()[0] == 0


def test_distinct_practice_estimates(spark):
    from carepanel.plans.appointments import distinct_practices
    rows = [(f"M{g % 3}", f"A{g}", None, None, f"P{v}", "Attended", None)
            for g in (1, 5, 40, 99, 400, 2500) for v in range(g) for _ in range(2)]
    df = spark.createDataFrame(rows, "member string, stp_ons_code string, icb_ons_code string, stp_code string, "
                                     "gp_code string, appt_status string, appointment_status string")
    got = {r.area_code: r.practices for r in distinct_practices(df).collect()}
    for g in (1, 5, 40, 99):
        assert got[f"A{g}"] == g
    for g in (400, 2500):
        assert abs(got[f"A{g}"] - g) / g <= 0.05


def test_path_parts(spark):
    from carepanel.functions.text import base_name, extension, folder
    df = spark.createDataFrame([("data-raw/rtt/Apr23-Admitted.XLSX",), ("plain",)], "p string")
    got = [tuple(r) for r in df.select(folder("p"), base_name("p"), extension("p")).collect()]
    assert got == [("data-raw/rtt", "Apr23-Admitted.XLSX", "xlsx"), ("", "plain", "")]


def test_filter_applies_to_present_columns_only(spark):
    from carepanel.operators.columns import filter_if_present
    df = spark.createDataFrame([("ALL", 1), ("5", 2), (None, 3)], "age string, n int")
    assert [r.n for r in filter_if_present(df, ["age", "sex"], lambda c: c == "ALL").collect()] == [1]
    assert filter_if_present(df, ["sex"], lambda c: c == "ALL").count() == 3

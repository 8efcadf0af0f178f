"""Property tests: operators against brute-force pandas versions on random
small tables, including NULLs and repeated keys."""

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from carepanel.operators.rollups import monthly_to_annual, monthly_to_quarterly

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.integers(min_value=0, max_value=1000).map(float))
rows = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(2020, 2022), st.integers(1, 12), values, values),
                min_size=1, max_size=30)


def close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (b is None or (isinstance(b, float) and math.isnan(b)))
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def fiscal(year, month):
    return (year - 1 if month <= 3 else year), (month - 4) % 12 // 3 + 1


@SETTINGS
@given(rows)
def test_quarterly_sums_and_means_match_pandas(spark, data):
    df = spark.createDataFrame(data, "org string, year int, month int, numerator double, denominator double")
    pdf = pd.DataFrame(data, columns=["org", "year", "month", "numerator", "denominator"])
    pdf[["fy", "q"]] = [fiscal(y, m) for y, m in zip(pdf.year, pdf.month)]
    for how in ("sum", "mean"):
        got = {(r.org, r.year, r.quarter): (r.numerator, r.denominator)
               for r in monthly_to_quarterly(df, how).collect()}
        g = pdf.groupby(["org", "fy", "q"])
        want = g[["numerator", "denominator"]].sum(min_count=0) if how == "sum" else g[["numerator", "denominator"]].mean()
        assert set(got) == set(want.index)
        for k, (n, d) in want.iterrows():
            n = None if pd.isna(n) else n
            d = None if pd.isna(d) else d
            assert close(got[k][0], n) and close(got[k][1], d), (how, k, got[k], (n, d))


@SETTINGS
@given(rows)
def test_annual_sum_equals_sum_of_quarters(spark, data):
    df = spark.createDataFrame(data, "org string, year int, month int, numerator double, denominator double")
    from carepanel.operators.rollups import quarterly_to_annual
    direct = {(r.org, r.year): (r.numerator, r.denominator) for r in monthly_to_annual(df, "sum").collect()}
    via = {(r.org, r.year): (r.numerator, r.denominator)
           for r in quarterly_to_annual(monthly_to_quarterly(df, "sum"), "sum").collect()}
    assert direct.keys() == via.keys()
    for k in direct:
        assert close(direct[k][0], via[k][0]) and close(direct[k][1], via[k][1])


crosswalks = st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D"]), st.sampled_from(["X", "Y", "Z"])),
                      min_size=1, max_size=8, unique=True)


@SETTINGS
@given(rows)
def test_partitioning_does_not_change_results(spark, data):
    df = spark.createDataFrame(data, "org string, year int, month int, numerator double, denominator double")
    a = sorted(tuple(r) for r in monthly_to_quarterly(df.repartition(1), "mean").collect())
    b = sorted(tuple(r) for r in monthly_to_quarterly(df.repartition(7, "month"), "mean").collect())
    assert len(a) == len(b) and all(all(close(x, y) if isinstance(x, float) else x == y for x, y in zip(p, q))
                                    for p, q in zip(a, b))


grids = st.lists(st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c"]), st.integers(0, 9)),
                          min_size=1, max_size=6), min_size=2, max_size=6)


@SETTINGS
@given(grids)
def test_header_labels_match_brute_force(spark, grid):
    from carepanel.operators.cells import column_labels, row_labels
    rows = []
    for r, line in enumerate(grid, start=1):
        for c, v in enumerate(line, start=1):
            if v is not None:
                rows.append(("p", "s", 1, r, c, str(v), float(v) if isinstance(v, int) else None, None))
    if not rows:
        return
    cells = spark.createDataFrame(rows, "path string, sheet string, sheet_index int, row int, col int, "
                                        "text string, number double, date date")
    data = row_labels(cells, {"first": 1}).filter(F.col("row") > 1)
    data = column_labels(data, cells.filter(F.col("row") == 1), "merged", fill_right=True)
    data = column_labels(data, cells.filter(F.col("row") == 1), "exact")
    got = {(r.row, r.col): (r.first, r.merged, r.exact) for r in data.collect()}
    header = {c: str(v) for c, v in enumerate(grid[0], start=1) if v is not None}
    want = {}
    for r, line in enumerate(grid, start=1):
        if r == 1:
            continue
        first = None if line[0] is None else str(line[0])
        for c, v in enumerate(line, start=1):
            if v is None:
                continue
            left = [header[k] for k in sorted(header) if k <= c]
            want[(r, c)] = (first, left[-1] if left else None, header.get(c))
    assert got == want

"""Indicator rules on small made-up inputs with results worked out by hand."""

import pytest
from pyspark.sql import functions as F
from carepanel.plans.discharge import NO_LONGER_MEET, REMAINING, regional_monthly_average, tidy_discharge_cells
from carepanel.plans.geography import convert_area_codes
from carepanel.sources.csv_files import read_csv_layouts, read_sickness_csv
from tests.compare import assert_same

CELLS = "path string, sheet string, sheet_index int, row int, col int, text string, number double, date date"


def cells(spark, path, sheet, index, rows):
    """A sheet from {(row, col): text or number}."""
    return spark.createDataFrame(
        [(path, sheet, index, r, c, str(v), float(v) if isinstance(v, (int, float)) else None, None)
         for (r, c), v in rows.items()], CELLS)


def test_discharged_counts_alone_make_no_row(spark):
    sheet = cells(spark, "/nctr/a.xlsx", "Table 2", 2, {
        (5, 5): "2022-04-01", (6, 5): NO_LONGER_MEET, (6, 6): REMAINING, (6, 7): "Number of patients discharged",
        (7, 2): "North", (7, 3): "QZ1", (7, 4): "One", (7, 5): 10, (7, 6): 4, (7, 7): 6,
        (8, 2): "North", (8, 3): "QZ2", (8, 4): "Two", (8, 7): 9})
    assert [(r.org, r.numerator, r.denominator) for r in tidy_discharge_cells(sheet).collect()] == [("QZ1", 4.0, 10.0)]


def test_region_sums_only_systems_that_report_both(spark):
    daily = spark.createDataFrame([("North", "2022-04-01", 4.0, 10.0), ("North", "2022-04-01", None, 90.0)],
                                  "region string, date string, numerator double, denominator double")
    row = regional_monthly_average(daily.withColumn("date", F.to_date("date"))).first()
    assert (row.numerator, row.denominator, row.value) == (4.0, 10.0, 0.4)


def test_quotes_line_breaks_and_unknown_columns_in_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Date,Org Code,Org Name,Note,Org Type,FTE Days Sick,FTE Days Available,SA Rate (%)\n"
        '2009-APR,R1,"THE ""OLD"" TRUST, EAST\nWING",x,Acute,1,10,10\n')
    rows, unmatched = read_sickness_csv(spark, str(tmp_path))
    assert [tuple(r)[1:] for r in rows.collect()] == [("2009-APR", "R1", 'THE "OLD" TRUST, EAST\nWING', "Acute", 1.0, 10.0, 10.0)]
    assert unmatched.count() == 0


def test_csv_wider_than_a_hundred_columns(spark, tmp_path):
    names = [f"band_{i}" for i in range(120)]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + ",".join(map(str, range(120))) + "\n")
    schema = spark.createDataFrame([], ", ".join(f"{n} int" for n in names)).schema
    rows, _ = read_csv_layouts(spark, str(tmp_path), {n: [n] for n in names}, schema)
    assert [tuple(r)[1:] for r in rows.collect()] == [tuple(range(120))]


def test_area_conversion_does_not_read_the_appointments_again(spark, sf001):
    plan = convert_area_codes(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "gp_code" not in plan and "appointment_date" not in plan and "appt_status" not in plan


def test_comparison_counts_repeats(spark, sf001):
    df = spark.createDataFrame([(1,), (1,), (2,)], "a int")
    with pytest.raises(AssertionError):
        assert_same(df, sf001, "SELECT * FROM (VALUES (1), (2), (2)) t(a)")


def test_only_files_with_quoted_line_breaks_are_read_whole(spark, tmp_path, request):
    header = "Date,Org Code,Org Name,Org Type,FTE Days Sick,FTE Days Available,SA Rate (%)\n"
    (tmp_path / "plain.csv").write_text(header + "".join(f'2009-APR,R{i},"A ""B"", C",Acute,1,10,10\n' for i in range(3000)))
    (tmp_path / "broken one.csv").write_text(header + "".join(f'2009-MAY,S{i},"A\nB",Acute,1,10,10\n' for i in range(3000)))
    for key, value in (("spark.sql.files.maxPartitionBytes", "20000"), ("spark.sql.files.openCostInBytes", "0")):
        before = spark.conf.get(key)
        spark.conf.set(key, value)
        request.addfinalizer(lambda key=key, before=before: spark.conf.set(key, before))
    rows, unmatched = read_sickness_csv(spark, str(tmp_path))
    tasks = {r.file_name: r.n for r in rows.withColumn("task", F.spark_partition_id()).groupBy("file_name").agg(F.countDistinct("task").alias("n")).collect()}
    got = {(r.org_code, r.org_name) for r in rows.collect()}
    assert unmatched.count() == 0
    assert tasks["plain.csv"] > 3 and tasks["broken one.csv"] == 1
    assert got == {(f"R{i}", 'A "B", C') for i in range(3000)} | {(f"S{i}", "A\nB") for i in range(3000)}

import pytest
from pyspark.sql import functions as F

from carepanel.functions.periods import fiscal_quarter, fiscal_year, parse_period, year_from_fiscal_label

LABELS = [
    ("2009-APR", 2009, 4, None), ("2022-mar", 2022, 3, None), ("31/03/2022", 2022, 3, None),
    ("Apr18", 2018, 4, None), ("RTT-April-2018", 2018, 4, None), ("09APR2022", 2022, 4, None),
    ("Apr_22.csv", 2022, 4, None), ("Q1 2021", 2021, None, 1), ("June 2023", 2023, 6, None),
    ("2021-04-01", 2021, 4, None), ("Sept 2023", None, None, None), ("", None, None, None),
    ("13/13/2020", None, None, None), (None, None, None, None),
]


def test_parse_period_shapes(spark):
    df = spark.createDataFrame([(lab,) for lab, *_ in LABELS], "label string")
    got = {r.label: (r.year, r.month, r.quarter)
           for r in df.select("label", parse_period("label").alias("p")).select("label", "p.*").collect()}
    for lab, y, m, q in LABELS:
        assert got[lab] == (y, m, q), lab


@pytest.mark.parametrize("month,quarter,fy", [(4, 1, 2022), (6, 1, 2022), (7, 2, 2022), (12, 3, 2022),
                                              (1, 4, 2021), (3, 4, 2021)])
def test_fiscal_quarter_and_year(spark, month, quarter, fy):
    r = spark.range(1).select(fiscal_quarter(F.lit(month)).alias("q"), fiscal_year(F.lit(2022), F.lit(month)).alias("y")).first()
    assert (r.q, r.y) == (quarter, fy)


def test_fiscal_year_label(spark):
    df = spark.createDataFrame([("2018-19",), ("2018/19",), (None,)], "t string")
    assert [r.y for r in df.select(year_from_fiscal_label("t").alias("y")).collect()] == [2018, -999, -999]

"""Convert indicators keyed by old statistical area codes to current
care-system health codes.

Per year, an old partnership-area code is split over care systems by the
population weights of that year's small-area crosswalk; years before the
first crosswalk borrow its weights; later years, and codes the crosswalk does
not know, are recoded one-to-one through the care-system code lookups. Codes
that are already health codes pass unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepanel.functions.numbers import ratio, strict_sum
from carepanel.functions.periods import fiscal_quarter, fiscal_year
from carepanel.plans.appointments import dna_rates, gp_waits, member_period
from carepanel.plans.inputs import Inputs, as_inputs
from carepanel.plans.lookups import ccg_recode, latest_code_recode
from carepanel.plans.patients import population_by_system
from carepanel.plans.population import area_population_table, stp_crosswalk

FIRST_WEIGHT_YEAR, LAST_WEIGHT_YEAR = 2017, 2021


def population_weights(crosswalk: DataFrame, area_col: str = "stp_code") -> DataFrame:
    """``year, area, icb_code, weight``: population share of each care system
    in an area and year; NULL populations are skipped."""
    rows = crosswalk.filter(F.col("population").isNotNull())
    pair = rows.groupBy("year", F.col(area_col).alias("area"), "icb_code").agg(F.sum("population").alias("pop"))
    total = F.sum("pop").over(Window.partitionBy("year", "area"))
    return pair.select("year", "area", "icb_code", ratio(F.col("pop"), total).alias("weight"))


def area_code_mapping(keys: DataFrame, code_col: str, year_col: str, weights: DataFrame, recode: DataFrame,
                      first_year: int = FIRST_WEIGHT_YEAR, last_year: int = LAST_WEIGHT_YEAR) -> DataFrame:
    """``year, code, _target, _weight`` for the distinct (year, code) keys of
    an indicator: 'Q' codes map to themselves; 'E' codes of years up to
    ``last_year`` that the weights know for their year (``first_year`` for
    earlier years) split by weight; other 'E' codes map through ``recode`` or
    not at all. Built from the keys alone, so it is small."""
    code = F.col(code_col)
    k = keys.select(F.col(year_col).alias("_year"), code.alias("_code")).distinct()
    passed = k.filter(F.coalesce(F.col("_code").startswith("Q"), F.lit(False))).select(
        "_year", "_code", F.col("_code").alias("_target"), F.lit(1.0).alias("_weight"))
    e = k.filter(F.coalesce(F.col("_code").startswith("E"), F.lit(False))).withColumn(
        "_wyear", F.when(F.col("_year") <= last_year, F.greatest(F.col("_year"), F.lit(first_year))))
    w = weights.select(F.col("year").alias("_wyear"), F.col("area").alias("_code"),
                       F.col("icb_code").alias("_wtarget"), F.col("weight").alias("_w"))
    split = e.join(w, ["_wyear", "_code"]).select(
        "_year", "_code", F.col("_wtarget").alias("_target"), F.col("_w").alias("_weight"))
    known = split.select("_year", "_code").distinct()
    rc = recode.select(F.col("ons_code").alias("_code"), F.col("health_code").alias("_target"))
    recoded = (e.join(known, ["_year", "_code"], "left_anti").join(rc, "_code")
               .select("_year", "_code", "_target", F.lit(1.0).alias("_weight")))
    return passed.unionByName(split).unionByName(recoded)


def convert_area_codes_by_year(df: DataFrame, code_col: str, year_col: str, measures: Iterable[str],
                               keys: Iterable[str], weights: DataFrame, recode: DataFrame,
                               first_year: int = FIRST_WEIGHT_YEAR, last_year: int = LAST_WEIGHT_YEAR,
                               target: str = "org") -> DataFrame:
    """Convert ``code_col`` to care-system codes and sum ``measures`` per
    ``target``, ``year_col`` and ``keys``.

    'Q' codes pass with weight 1. 'E' codes of years up to ``last_year`` that
    the weights know for their year (``first_year`` for earlier years) are
    split by weight; other 'E' codes are recoded through ``recode``
    (``ons_code, health_code``) or dropped; any other code is dropped. The
    facts meet a mapping built from their distinct (year, code) keys in one
    join, so the fact table is read once whatever route a code takes.
    """
    measures, keys = list(measures), list(keys)
    mapping = area_code_mapping(df, code_col, year_col, weights, recode, first_year, last_year)
    cond = df[year_col].eqNullSafe(mapping["_year"]) & (df[code_col] == mapping["_code"])
    joined = df.join(mapping, cond)
    return joined.groupBy(F.col("_target").alias(target), df[year_col], *keys).agg(
        *[F.sum(F.col(m).cast("double") * F.col("_weight")).alias(m) for m in measures])


def with_health_code(df: DataFrame, code_col: str, recode: DataFrame, target: str = "org") -> DataFrame:
    """Add ``target``, the health code of ``code_col``, without merging or
    splitting rows: 'E' codes go through ``recode`` (``ons_code,
    health_code``) and stay as they are where it has none; 'Q' codes stay;
    rows with any other code drop."""
    rc = recode.select(F.col("ons_code").alias("_ons"), F.col("health_code").alias("_health"))
    code = F.col(code_col)
    kept = df.filter(code.startswith("E") | code.startswith("Q"))
    return (kept.join(rc, code.startswith("E") & (code == F.col("_ons")), "left")
            .withColumn(target, F.coalesce("_health", code)).drop("_ons", "_health"))


def older_people(populations: DataFrame, lsoa_maps: DataFrame, first_age: int = 65) -> DataFrame:
    """Share of people aged ``first_age`` and over per year and commissioner
    area. A count is NULL when a small area's population is missing from it."""
    areas = (lsoa_maps.filter(F.col("field") == "CCG21CD")
             .select(F.col("lsoa11cd").alias("lsoa"), F.col("code").alias("source_code")).distinct())
    is_old = F.coalesce(F.col("age").try_cast("int") >= first_age, F.lit(False)) | (F.col("age") == "90+")
    groups = (populations.filter(F.col("lsoa").startswith("E01") & (is_old | (F.col("age") == "All Ages")))
              .groupBy("year", "lsoa", (F.col("age") == "All Ages").alias("everyone"))
              .agg(strict_sum("population").alias("population")))
    sums = groups.join(areas, "lsoa").groupBy("year", "source_code", "everyone").agg(strict_sum("population").alias("population"))
    return (sums.groupBy("year", "source_code")
            .agg(F.max(F.when(~F.col("everyone"), F.col("population"))).cast("double").alias("numerator"),
                 F.max(F.when(F.col("everyone"), F.col("population"))).cast("double").alias("denominator"))
            .withColumn("value", ratio("numerator", "denominator")))


def stored_waits(inputs: Inputs) -> DataFrame:
    """The monthly appointment counts, computed once: the conversion reads
    them for its codes and again for its measures, not the appointments."""
    return inputs.materialised("stored_waits", gp_waits, small=True)


def converted_waits(inputs: Inputs) -> DataFrame:
    def build(i: Inputs) -> DataFrame:
        waits = stored_waits(i)
        year, month = member_period("member")
        dated = waits.withColumns({"year": year, "month": month})
        out = convert_area_codes_by_year(
            dated, "area_code", "year", ["count_of_appointments"], ["month", "time_between_book_and_appt"],
            population_weights(stp_crosswalk(i)), latest_code_recode(i.table("code_lookups")))
        return out.select("year", "month", "org", "time_between_book_and_appt",
                          F.col("count_of_appointments").alias("count"))
    return inputs.derived("convert_area_codes", build)


def appointments_per_population(converted: DataFrame, population: DataFrame) -> DataFrame:
    """Attended appointments per 1,000 registered patients per care system and
    fiscal quarter."""
    q = converted.groupBy(fiscal_year("year", "month").alias("year"), fiscal_quarter("month").alias("quarter"),
                          "org").agg(F.sum("count").alias("appointments"))
    j = q.join(population, ["year", "quarter", "org"])
    return j.select("year", "quarter", "org", "appointments", "population",
                    ratio(F.col("appointments") * 1000, F.col("population")).alias("per_1000"))


# Queries

def convert_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attended appointment counts moved from statistical area codes to
    current care-system health codes."""
    return converted_waits(as_inputs(spark, data_dir))


def area_codes_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly attended appointments per care system: the appointment counts
    summed per calendar year and old area code, then converted by weights,
    backfilled weights or code lookup according to the year."""
    i = as_inputs(spark, data_dir)
    year, _ = member_period("member")
    yearly = (stored_waits(i).withColumn("year", year).groupBy("year", "area_code")
              .agg(F.sum("count_of_appointments").alias("appointments")))
    return convert_area_codes_by_year(yearly, "area_code", "year", ["appointments"], [],
                                      population_weights(stp_crosswalk(i)),
                                      latest_code_recode(i.table("code_lookups")))


def gp_appointments_per_1000(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attended GP appointments per 1,000 registered patients per care system
    and quarter."""
    i = as_inputs(spark, data_dir)
    return appointments_per_population(converted_waits(i), population_by_system(i))


def older_people_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of people aged 65 and over per year and commissioner area, with
    the health code of its care system."""
    i = as_inputs(spark, data_dir)
    shares = older_people(area_population_table(i), i.table("lsoa_maps"))
    return with_health_code(shares, "source_code", ccg_recode(i.table("code_lookups"))).select(
        "year", "source_code", "org", "numerator", "denominator", "value")


def missed_appointments_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of booked GP appointments missed per month and area. The areas
    count as current care systems in every year, so no weights apply."""
    i = as_inputs(spark, data_dir)
    year, month = member_period("member")
    rates = dna_rates(i.table("appointments")).withColumns({"year": year, "month": month, "source_code": F.col("area_code")})
    return with_health_code(rates, "source_code", latest_code_recode(i.table("code_lookups"))).select(
        "year", "month", "source_code", "org", "numerator", "denominator", "value")

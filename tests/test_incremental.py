"""Incremental jobs: cut order does not matter, reruns are no-ops, and older
directory documents never replace newer ones."""

import datetime as dt

from pyspark.sql import functions as F

from carepanel.plans.appointments import attended_wait_counts
from carepanel.streaming.appointments import upsert_loaded_rows, upserted_wait_counts
from carepanel.streaming.directory import current_documents, upsert_documents

APPT = ("member string, archive string, stp_ons_code string, icb_ons_code string, stp_code string, gp_code string, "
        "appointment_date string, appt_status string, appointment_status string, hcp_type string, appt_mode string, "
        "time_between_book_and_appt string, count_of_appointments long, loaded_at timestamp")


def appointments(spark):
    base = dt.datetime(2022, 5, 1)
    rows = []
    for i in range(40):
        member = ["Apr_22.csv", "May_22.csv"][i % 2]
        count = None if i == 7 else i
        rows.append((member, "a.zip", "E1" if i % 3 else None, None, None if i % 3 else "QZ1", "G1", "01APR2022",
                     "Attended" if i % 5 else "DNA", None, "GP", "Face", "Same Day", count,
                     base + dt.timedelta(days=i * 3)))
    rows.append(rows[3])  # a repeated row counts twice
    return spark.createDataFrame(rows, APPT)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_upsert_equals_batch_whatever_the_cuts(spark, tmp_path):
    rows = appointments(spark)
    expected = as_set(attended_wait_counts(rows))
    for k, cuts in enumerate([["2022-12-31 00:00:00"], ["2022-05-20 00:00:00", "2022-06-15 00:00:00",
                                                        "2022-12-31 00:00:00"]]):
        store = str(tmp_path / f"s{k}")
        for c in cuts:
            assert upsert_loaded_rows(rows, store, c)
        assert not upsert_loaded_rows(rows, store, cuts[-1])
        assert as_set(upserted_wait_counts(spark, store)) == expected


def test_directory_keeps_newest_document(spark, tmp_path):
    schema = ("org_code string, name string, status string, rels string, succs string, roles string, "
              "postcode string, fetched_at timestamp")
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    table = str(tmp_path / "dir")
    upsert_documents(spark.createDataFrame([("A", "new", "Active", None, None, None, None, t2)], schema), table)
    upsert_documents(spark.createDataFrame([("A", "old", "Active", None, None, None, None, t1),
                                                   ("B", "b", "Active", None, None, None, None, t1)], schema), table)
    upsert_documents(spark.createDataFrame([("A", "same time", "Active", None, None, None, None, t2)], schema), table)
    got = {r.org_code: r.name for r in current_documents(spark, table, "timestamp").collect()}
    assert got == {"A": "new", "B": "b"}
    assert current_documents(spark, table, "timestamp").filter(F.col("org_code") == "A").count() == 1


def test_monthly_csv_written_once_per_member(spark, tmp_path):
    from carepanel.plans.appointments import write_monthly_csv
    counts = attended_wait_counts(appointments(spark))
    out = str(tmp_path / "csv")
    first = write_monthly_csv(counts.filter(F.col("member") == "Apr_22.csv"), out)
    assert first == ["Apr_22.csv"]
    second = write_monthly_csv(counts, out)
    assert second == ["May_22.csv"]
    assert write_monthly_csv(counts, out) == []
    back = spark.read.option("header", True).schema(
        "area_code string, time_between_book_and_appt string, count_of_appointments long, member string").csv(out)
    assert as_set(back.select(*counts.columns)) == as_set(counts)


def test_monthly_csv_keeps_missing_members_and_outer_spaces(spark, tmp_path):
    from carepanel.plans.appointments import write_monthly_csv, written_counts
    rows = [(None, "E1", " Same  Day ", 1), ("Apr_22.csv", None, "", None)]
    counts = spark.createDataFrame(rows, "member string, area_code string, time_between_book_and_appt string, count_of_appointments long")
    out = str(tmp_path / "csv")
    assert written_counts(spark, out).count() == 0
    assert write_monthly_csv(counts, out) == ["Apr_22.csv", None]
    assert write_monthly_csv(counts, out) == []
    assert {tuple(r) for r in written_counts(spark, out).collect()} == set(rows)


def test_monthly_counts_start_afresh_when_files_change(spark, tmp_path):
    from carepanel.plans.appointments import gp_wait_counts
    table = str(tmp_path / "appointments.parquet")
    appointments(spark).write.parquet(table)
    first = as_set(gp_wait_counts(spark, str(tmp_path)))
    assert first == as_set(attended_wait_counts(appointments(spark)))
    assert as_set(gp_wait_counts(spark, str(tmp_path))) == first
    appointments(spark).write.mode("append").parquet(table)
    assert as_set(gp_wait_counts(spark, str(tmp_path))) == as_set(attended_wait_counts(appointments(spark).unionAll(appointments(spark))))


def test_finished_months_are_not_counted_again(spark, tmp_path, monkeypatch):
    from carepanel.plans import appointments as plan
    rows = appointments(spark).unionByName(appointments(spark).limit(1).withColumns({"member": F.lit("Jun_22.csv"), "appt_status": F.lit("DNA")}))
    out, counted = str(tmp_path / "csv"), []
    count = plan.attended_wait_counts
    monkeypatch.setattr(plan, "attended_wait_counts", lambda df: counted.append({r.member for r in df.select("member").distinct().collect()}) or count(df))
    assert plan.write_missing_months(rows.filter("member != 'May_22.csv'"), out) == ["Apr_22.csv", "Jun_22.csv"]
    assert plan.write_missing_months(rows, out) == ["May_22.csv"]
    assert plan.write_missing_months(rows, out) == []
    assert counted == [{"Apr_22.csv", "Jun_22.csv"}, {"May_22.csv"}]
    assert as_set(plan.written_counts(spark, out)) == as_set(count(rows))


def stored_files(folder):
    return {str(f): f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}


def test_a_merge_rewrites_only_the_months_it_touches(spark, tmp_path):
    rows = appointments(spark)
    assert upsert_loaded_rows(rows, str(tmp_path), "2022-06-01 00:00:00")
    before = stored_files(tmp_path / "months")
    assert upsert_loaded_rows(rows.filter("member = 'May_22.csv'"), str(tmp_path), "2022-12-31 00:00:00")
    after = stored_files(tmp_path / "months")
    assert {f for f in before if "Apr_22" in f} == {f for f in after if "Apr_22" in f}
    assert {f for f in before if "May_22" in f}.isdisjoint(after)


def test_a_merge_that_stopped_before_its_cut_was_recorded_can_be_repeated(spark, tmp_path):
    rows, cut = appointments(spark), "2022-12-31 00:00:00"
    upsert_loaded_rows(rows, str(tmp_path), "2022-05-20 00:00:00")
    upsert_loaded_rows(rows.filter("member = 'May_22.csv'"), str(tmp_path), cut)
    for f in (tmp_path / "cuts").glob("*"):
        if f.suffix == ".parquet" and spark.read.parquet(str(f)).first().cut == cut:
            f.unlink()  # as if the run had stopped after its first month
    spark.catalog.refreshByPath(str(tmp_path / "cuts"))
    assert upsert_loaded_rows(rows, str(tmp_path), cut)
    assert as_set(upserted_wait_counts(spark, str(tmp_path))) == as_set(attended_wait_counts(rows))


def test_stream_keeps_the_counts_themselves(spark, tmp_path):
    from carepanel.streaming.appointments import start_wait_count_stream, streamed_wait_counts
    rows, landing = appointments(spark), str(tmp_path / "landing")
    for part in (rows.filter("month(loaded_at) < 7"), rows.filter("month(loaded_at) >= 7")):
        part.repartition(2).write.mode("append").parquet(landing)
        start_wait_count_stream(spark, landing, rows.schema, str(tmp_path / "checkpoint"), str(tmp_path / "table"), state_partitions=2).awaitTermination()
    assert as_set(streamed_wait_counts(spark, str(tmp_path / "table"))) == as_set(attended_wait_counts(rows))
    assert "count_of_appointments" in spark.read.parquet(str(tmp_path / "table")).columns

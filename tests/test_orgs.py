"""Organisation resolution on a made-up directory (all codes are invented)."""

import json

from carepanel.plans.orgs import build_crosswalk, locate_postcodes, parsed_documents, resolve_successor_chains

DIR_SCHEMA = ("org_code string, name string, status string, rels string, succs string, roles string, "
              "postcode string, fetched_at timestamp")


def doc(code, parents=(), successors=(), postcode=None, when="2024-01-01 00:00:00", inactive=()):
    import datetime as dt
    rels = [{"status": "Active", "rel_id": "RE4", "target": p} for p in parents]
    rels += [{"status": "Inactive", "rel_id": "RE4", "target": p} for p in inactive]
    succs = [{"succ_type": "Successor", "target": s} for s in successors]
    return (code, code, "Active", json.dumps(rels), json.dumps(succs), "[]", postcode,
            dt.datetime.fromisoformat(when))


def lookups(spark, icbs):
    rows = [("icb_2022_workbook", json.dumps({"icb22cd": f"E{c}", "icb22cdh": c})) for c in icbs]
    return spark.createDataFrame(rows, "source string, properties string")


def test_resolver_cases(spark):
    directory = spark.createDataFrame([
        doc("O1", parents=["X", "M"]),
        doc("O2", parents=["X", "Y", "M"], postcode="AA1 1AA"),
        doc("O3", parents=["M", "N"], postcode="aa11ab"),
        doc("O4", successors=["O1"]),
        doc("X", parents=["M", "N"]),
        doc("O5", parents=["M"], inactive=["Y"], postcode="ZZ9 9ZQ"),
        doc("O1", parents=["Y"], when="2023-01-01 00:00:00"),
    ], DIR_SCHEMA)
    postcodes = spark.createDataFrame([("AA1 1AA", "L1"), ("AA1 1AB", "L3"), ("ZZ9 9ZZ", "L2")],
                                      "postcode string, lsoa_code string")
    lsoa_maps = spark.createDataFrame([("f", "LSOA11CD", "L1", "ICB22CDH", "X"), ("f", "LSOA11CD", "L3", "ICB22CDH", "Z"),
                                       ("f", "LSOA11CD", "L2", "ICB22CDH", "Y")],
                                      "file_name string, lsoa_header string, lsoa11cd string, field string, code string")
    xw = build_crosswalk(parsed_documents(directory), lookups(spark, ["X", "Y", "Z"]), postcodes, lsoa_maps)
    got = {(r.health_org_code, r.icb_code): r.divisor for r in xw.collect()}
    assert got == {("O1", "X"): 1, ("O2", "X"): 2, ("O2", "Y"): 2, ("O3", "Z"): 1, ("O4", "X"): 1,
                   ("X", "X"): 1, ("O5", "Y"): 1}


def test_prefix_completion_takes_smallest_postcode(spark):
    table = spark.createDataFrame([("AB12CD", "L9"), ("AB12CA", "L8"), ("AB13AA", "L7")],
                                  "postcode string, lsoa_code string")
    q = spark.createDataFrame([("o1", "AB12CX"), ("o2", "AB13AA"), ("o3", "QQ")], "k string, postcode string")
    got = {r.k: (r.lsoa_code, r.matched) for r in locate_postcodes(q, table).collect()}
    assert got == {"o1": ("L8", "prefix"), "o2": ("L7", "exact"), "o3": (None, None)}


def test_successor_chains_with_cycle(spark):
    directory = spark.createDataFrame([
        doc("A", successors=["B"]), doc("B", successors=["C"]), doc("C"),
        doc("D", successors=["E", "C"]), doc("E", successors=["C"]),
        doc("P", successors=["Q"]), doc("Q", successors=["P"]), doc("S"),
    ], DIR_SCHEMA)
    got = {(r.org_code, r.current_code, r.hops) for r in resolve_successor_chains(parsed_documents(directory)).collect()}
    assert got == {("A", "C", 2), ("B", "C", 1), ("C", "C", 0), ("D", "C", 1), ("E", "C", 1),
                   ("P", None, None), ("Q", None, None), ("S", "S", 0)}

"""Organisation directory: parents, successors, roles, postcodes and the
organisation-to-care-system crosswalk.

The directory is a table of stored documents, one per organisation fetch, with
nested JSON relations. Everything here is joins over that table and the
postcode and small-area lookups; no per-organisation requests are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepanel.plans.inputs import Inputs, as_inputs
from carepanel.session import checkpoint_dir

RELS_SCHEMA = "array<struct<status:string,rel_id:string,target:string>>"
SUCCS_SCHEMA = "array<struct<succ_type:string,target:string>>"
ROLES_SCHEMA = "array<struct<id:string,primary_role:boolean>>"

# Primary roles of the provider types kept by the acute-organisation filters.
ALLOWED_PROVIDER_ROLES = ["RO107", "RO157", "RO172", "RO197"]

DOCUMENT_COLUMNS = ["org_code", "name", "status", "rels", "succs", "roles", "postcode", "fetched_at"]


def latest_documents(directory: DataFrame) -> DataFrame:
    """Per org_code, the document with the greatest fetched_at, all columns
    unchanged. A hash aggregate with map-side partial aggregation."""
    others = [c for c in DOCUMENT_COLUMNS if c != "org_code"]
    return (directory.groupBy("org_code")
            .agg(F.max_by(F.struct(*others), "fetched_at").alias("d"))
            .select("org_code", *[F.col(f"d.{c}").alias(c) for c in others]))


def parsed_documents(directory: DataFrame) -> DataFrame:
    """Latest documents with their relation, successor and role lists parsed;
    missing or unreadable lists are empty."""
    def parse(c: str, schema: str) -> Column:
        return F.coalesce(F.from_json(F.col(c), schema), F.array().cast(schema))
    return latest_documents(directory).select(
        "org_code", "name", "status", "postcode", "fetched_at",
        parse("rels", RELS_SCHEMA).alias("rels"),
        parse("succs", SUCCS_SCHEMA).alias("succs"),
        parse("roles", ROLES_SCHEMA).alias("roles"),
    )


def document_rows(directory: DataFrame) -> DataFrame:
    """Latest document per organisation flattened into one row per relation,
    successor and role entry: ``org_code, kind, target, detail, postcode``."""
    docs = parsed_documents(directory)
    entries = F.concat(
        F.transform("rels", lambda r: F.struct(F.lit("rel").alias("kind"), r.target.alias("target"),
                                               r.status.alias("detail"))),
        F.transform("succs", lambda s: F.struct(F.lit("succ").alias("kind"), s.target.alias("target"),
                                                s.succ_type.alias("detail"))),
        F.transform("roles", lambda r: F.struct(
            F.lit("role").alias("kind"), r.id.alias("target"),
            F.when(r.primary_role, F.lit("primary")).when(~r.primary_role, F.lit("other")).alias("detail"))),
    )
    return (docs.select("org_code", "postcode", F.explode_outer(entries).alias("e"))
            .select("org_code", F.col("e.kind").alias("kind"), F.col("e.target").alias("target"),
                    F.col("e.detail").alias("detail"), "postcode"))


def active_parents(docs: DataFrame) -> DataFrame:
    """``org_code, parent``: distinct targets of relations with status exactly
    'Active'; no row for organisations without one."""
    return (docs.select("org_code", F.explode(F.filter("rels", lambda r: r.status == "Active")).alias("r"))
            .select("org_code", F.col("r.target").alias("parent")).distinct())


def direct_successors(docs: DataFrame) -> DataFrame:
    """``org_code, successor``: distinct targets of entries whose type is
    exactly 'Successor' (one hop); no row for organisations without one."""
    return (docs.select("org_code", F.explode(F.filter("succs", lambda s: s.succ_type == "Successor")).alias("s"))
            .select("org_code", F.col("s.target").alias("successor")).distinct())


def with_null_default(orgs: DataFrame, pairs: DataFrame, value: str) -> DataFrame:
    """Every organisation with its values; one NULL row when it has none."""
    return orgs.select("org_code").join(pairs, "org_code", "left").select("org_code", value)


def primary_roles(docs: DataFrame, allowed: list[str] = ALLOWED_PROVIDER_ROLES) -> DataFrame:
    """``org_code, role_id, allowed``: the id of the first primary role entry."""
    role = F.try_element_at(F.filter("roles", lambda r: F.coalesce(r.primary_role, F.lit(False))), F.lit(1)).id
    return docs.select("org_code", role.alias("role_id")).withColumn(
        "allowed", F.coalesce(F.col("role_id").isin(allowed), F.lit(False)))


def lookup_properties(code_lookups: DataFrame) -> DataFrame:
    """Code lookups with their JSON properties as a string map ``p``."""
    return code_lookups.withColumn("p", F.from_json("properties", "map<string,string>"))


def valid_icb_codes(code_lookups: DataFrame) -> DataFrame:
    """``icb_code``: every care-system health code of the 2022 and 2023
    editions."""
    p = lookup_properties(code_lookups)
    codes = F.array(F.try_element_at("p", F.lit("icb22cdh")), F.try_element_at("p", F.lit("icb23cdh")))
    return (p.select(F.explode(codes).alias("icb_code"))
            .filter(F.col("icb_code").isNotNull()).distinct())


def normalise_postcode(c: Column | str) -> Column:
    """Upper case with all white space removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.upper(col), r"\s", "")


def lsoa_icb_lookup(lsoa_maps: DataFrame) -> DataFrame:
    """``lsoa11cd, icb_code`` from the small-area lookup rows of field
    'ICB22CDH'; repeated rows count once."""
    return (lsoa_maps.filter(F.col("field") == "ICB22CDH")
            .select("lsoa11cd", F.col("code").alias("icb_code")).distinct())


def locate_postcodes(queries: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Match ``queries(key..., postcode)`` (already normalised) to small areas.

    An exact match gives its lsoa_code ('exact'). Otherwise the last character
    is dropped and the smallest table postcode starting with the rest is taken
    ('prefix'). Prefixes are matched by an equi-join on generated prefixes of
    the table postcodes, which are at most a handful per postcode and are
    first reduced to the prefixes the queries need.
    """
    table = (postcodes.select(normalise_postcode("postcode").alias("pc"), "lsoa_code")
             .groupBy("pc").agg(F.min("lsoa_code").alias("lsoa_code")))
    exact = queries.join(table.withColumnRenamed("pc", "postcode"), "postcode", "left")
    needed = (exact.filter(F.col("lsoa_code").isNull())
              .select(F.expr("substring(postcode, 1, length(postcode) - 1)").alias("prefix")).distinct())
    prefixes = (table.select("pc", F.explode(F.sequence(F.lit(0), F.length("pc"))).alias("n"))
                .select(F.expr("substring(pc, 1, n)").alias("prefix"), "pc")
                .join(needed, "prefix", "left_semi")
                .groupBy("prefix").agg(F.min("pc").alias("pc"))
                .join(table, "pc").select("prefix", F.col("lsoa_code").alias("prefix_lsoa")))
    return (exact.withColumn("prefix", F.expr("substring(postcode, 1, length(postcode) - 1)"))
            .join(prefixes, "prefix", "left")
            .select(*[c for c in queries.columns],
                    F.coalesce("lsoa_code", "prefix_lsoa").alias("lsoa_code"),
                    F.when(F.col("lsoa_code").isNotNull(), F.lit("exact"))
                     .when(F.col("prefix_lsoa").isNotNull(), F.lit("prefix")).alias("matched")))


def org_postcode_icbs(docs: DataFrame, postcodes: DataFrame, lsoa_maps: DataFrame) -> DataFrame:
    """``org_code, postcode, lsoa_code, icb_code, matched`` for every latest
    document with a postcode."""
    q = docs.filter(F.col("postcode").isNotNull()).select("org_code", normalise_postcode("postcode").alias("postcode"))
    located = locate_postcodes(q, postcodes)
    return (located.join(lsoa_icb_lookup(lsoa_maps).withColumnRenamed("lsoa11cd", "lsoa_code"), "lsoa_code", "left")
            .select("org_code", "postcode", "lsoa_code", "icb_code", "matched"))


def build_crosswalk(docs: DataFrame, code_lookups: DataFrame, postcodes: DataFrame,
                    lsoa_maps: DataFrame) -> DataFrame:
    """Map each organisation to its current care systems.

    Candidates are the organisation's successors (one hop) if it has any, else
    itself. Its care systems are itself if it is one; else the active parents
    of its candidates that are care systems; else those found from its
    postcode, or its candidates' postcodes. Returns distinct
    ``health_org_code, icb_code`` with ``divisor``, the organisation's number of
    care systems, for equal splitting.
    """
    valid = valid_icb_codes(code_lookups)
    orgs = docs.select("org_code")
    candidates = (orgs.join(direct_successors(docs), "org_code", "left")
                  .select("org_code", F.coalesce("successor", "org_code").alias("candidate")))
    parents = active_parents(docs).withColumnRenamed("org_code", "candidate")
    via_self = orgs.join(valid, orgs.org_code == valid.icb_code, "inner").select("org_code", "icb_code")
    via_parent = (candidates.join(parents, "candidate")
                  .join(valid, F.col("parent") == valid.icb_code, "inner").select("org_code", "icb_code"))
    own_pc = docs.select("org_code", "postcode")
    cand_pc = (candidates.join(docs.select(F.col("org_code").alias("candidate"),
                                           F.col("postcode").alias("cand_postcode")), "candidate")
               .select("org_code", "cand_postcode"))
    chosen_pc = (own_pc.join(cand_pc, "org_code", "left")
                 .select("org_code", F.coalesce("postcode", "cand_postcode").alias("pc"))
                 .filter(F.col("pc").isNotNull()).distinct()
                 .select("org_code", normalise_postcode("pc").alias("postcode")))
    via_pc = (locate_postcodes(chosen_pc, postcodes)
              .join(lsoa_icb_lookup(lsoa_maps).withColumnRenamed("lsoa11cd", "lsoa_code"), "lsoa_code")
              .select("org_code", "icb_code"))
    ranked = (via_self.withColumn("rank", F.lit(1))
              .unionByName(via_parent.withColumn("rank", F.lit(2)))
              .unionByName(via_pc.withColumn("rank", F.lit(3)))
              .filter(F.col("icb_code").isNotNull()))
    by_org = Window.partitionBy("org_code")
    best = (ranked.withColumn("best", F.min("rank").over(by_org))
            .filter(F.col("rank") == F.col("best")).select("org_code", "icb_code").distinct())
    return best.select(F.col("org_code").alias("health_org_code"), "icb_code",
                       F.count("icb_code").over(Window.partitionBy("org_code")).alias("divisor"))


def directory_documents(inputs: Inputs) -> DataFrame:
    """The run's latest directory documents, parsed once."""
    return inputs.materialised("directory_documents", lambda i: parsed_documents(i.table("org_directory")),
                               small=True)


def org_crosswalk(inputs: Inputs) -> DataFrame:
    """The run's crosswalk, computed once and reused by every indicator."""
    return inputs.materialised("org_crosswalk", lambda i: build_crosswalk(
        directory_documents(i), i.table("code_lookups"), i.table("postcodes"), i.table("lsoa_maps")), small=True)


def resolve_successor_chains(docs: DataFrame) -> DataFrame:
    """Follow successor links repeatedly to each organisation's current codes.

    Breadth-first search over the successor edges as repeated joins; each
    round joins the newly reached (origin, node) pairs to the edges and keeps
    pairs not seen before, so it ends after the longest chain. Returns
    ``org_code, current_code, hops``: codes reached by one or more edges that
    have no successors themselves, at their shortest distance; an organisation
    without edges is its own current code at 0 hops; one reaching only cycles
    gives one row of NULLs.
    """
    spark = docs.sparkSession
    edges = (direct_successors(docs).filter(F.col("successor").isNotNull())
             .withColumnRenamed("org_code", "node").persist())
    frontier = edges.select(F.col("node").alias("origin"), F.col("successor").alias("node"),
                            F.lit(1).alias("hops"))
    visited = frontier.persist()
    visited.count()
    use_checkpoint = checkpoint_dir(spark) is not None
    while True:
        step = (frontier.join(edges, "node")
                .select("origin", F.col("successor").alias("node"), (F.col("hops") + 1).alias("hops"))
                .join(visited.select("origin", "node"), ["origin", "node"], "left_anti")
                .groupBy("origin", "node").agg(F.min("hops").alias("hops")))
        step = step.checkpoint() if use_checkpoint else step.persist()
        if step.isEmpty():
            break
        visited = visited.unionByName(step)
        visited = visited.checkpoint() if use_checkpoint else visited.persist()
        frontier = step
    has_edges = edges.select(F.col("node").alias("origin")).distinct()
    terminal = (visited.join(edges.select("node").distinct(), "node", "left_anti")
                .select(F.col("origin").alias("org_code"), F.col("node").alias("current_code"), "hops"))
    orgs = docs.select("org_code")
    alone = (orgs.join(has_edges, orgs.org_code == has_edges.origin, "left_anti")
             .select("org_code", F.col("org_code").alias("current_code"), F.lit(0).alias("hops")))
    cyclic = (has_edges.join(terminal.select(F.col("org_code").alias("origin")).distinct(), "origin", "left_anti")
              .select(F.col("origin").alias("org_code"), F.lit(None).cast("string").alias("current_code"),
                      F.lit(None).cast("int").alias("hops")))
    return terminal.unionByName(alone).unionByName(cyclic).withColumn("hops", F.col("hops").cast("int"))


# Queries: each reads the stored tables under ``data_dir``.

def org_directory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest directory document per organisation as relation, successor and
    role rows."""
    return document_rows(as_inputs(spark, data_dir).table("org_directory"))


def org_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active parent organisations of each organisation (NULL when none)."""
    docs = parsed_documents(as_inputs(spark, data_dir).table("org_directory"))
    return with_null_default(docs, active_parents(docs), "parent")


def org_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct successors of each organisation (NULL when none)."""
    docs = parsed_documents(as_inputs(spark, data_dir).table("org_directory"))
    return with_null_default(docs, direct_successors(docs), "successor")


def org_primary_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary role of each organisation and whether it is an allowed provider
    type."""
    return primary_roles(parsed_documents(as_inputs(spark, data_dir).table("org_directory")))


def postcode_to_icb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Care system of each organisation located from its postcode."""
    i = as_inputs(spark, data_dir)
    return org_postcode_icbs(parsed_documents(i.table("org_directory")), i.table("postcodes"), i.table("lsoa_maps"))


def org_icb_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every directory organisation mapped to its current care systems with an
    equal-split divisor."""
    return org_crosswalk(as_inputs(spark, data_dir))


def successor_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each organisation's current codes reached through successor chains."""
    return resolve_successor_chains(parsed_documents(as_inputs(spark, data_dir).table("org_directory")))

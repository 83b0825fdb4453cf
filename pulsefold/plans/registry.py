"""Registry-seeded health: known components start from their registered children.

The registry lists, per component, its expected children by position.  Those
seeds start the snapshot jobs' state; reports of unregistered keys are set
aside rather than folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.operators.fold import final_states, seed_positions, table_seeds
from pulsefold.operators.scan import DEFAULT_CHUNK_SIZE
from pulsefold.plans.health import keyed_reports
from pulsefold.plans.ingest import decode_reports
from pulsefold.sources.topics import read_registry, table_path

KEY = ["component_id"]


def registry_entries(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (component_id, position) entries; exported copies count once."""
    return (
        read_registry(spark, table_path(base, "component_registry"))
        .select("component_id", "position", "subcomponent_id")
        .dropDuplicates(["component_id", "position"])
    )


def seeds_from_registry(entries: DataFrame) -> DataFrame:
    """Each component's starting state: its children in position order, all UNKNOWN."""
    return entries.groupBy("component_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "subcomponent_id"))).alias("_kids")
    ).select(
        "component_id",
        F.lit("UNKNOWN").alias("component_status"),
        F.transform(
            "_kids",
            lambda k: F.struct(k["subcomponent_id"].alias("subcomponent_id"), F.lit("UNKNOWN").alias("status")),
        ).alias("subcomponents"),
    )


def seed_components(spark: SparkSession, base: str) -> DataFrame:
    return seeds_from_registry(registry_entries(spark, base))


def registered_keys(spark: SparkSession, base: str) -> DataFrame:
    return registry_entries(spark, base).select("component_id").distinct()


def seeded_health(spark: SparkSession, base: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Every registered component's health after folding its reports into its seed."""
    seeds = table_seeds(seed_components(spark, base), chunk_size)
    return final_states(keyed_reports(spark, base), KEY, seeds)


def unseeded_reports(spark: SparkSession, base: str) -> DataFrame:
    """Valid reports whose key is null or not registered exactly."""
    return decode_reports(spark, base).join(registered_keys(spark, base), "component_id", "left_anti").select(
        "partition", "seq", "component_id", "subcomponent_id", "status", "ts"
    )


def unseeded_key_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per unregistered key (null is one group): report count, seq range, distinct children."""
    return unseeded_reports(spark, base).groupBy("component_id").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count_distinct("subcomponent_id").alias("n_children"),
    )


def idle_seeds(spark: SparkSession, base: str) -> DataFrame:
    """Registered components that never sent a valid report."""
    reporting = decode_reports(spark, base).select("component_id")
    return seed_components(spark, base).join(reporting, "component_id", "left_anti").select(
        "component_id", F.size("subcomponents").alias("n_children")
    )


def _reported_children(spark: SparkSession, base: str) -> DataFrame:
    return keyed_reports(spark, base).groupBy("component_id", "subcomponent_id").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n_reports")
    )


def silent_children(spark: SparkSession, base: str) -> DataFrame:
    """Seeded children of reporting components that no report reaches: a null id, a
    repeat of an earlier id, or an id none of the component's reports carries."""
    seeds = table_seeds(seed_components(spark, base))
    reported = _reported_children(spark, base)
    reporting = reported.select("component_id").distinct()
    pos = seed_positions(seeds).join(reporting, "component_id", "left_semi")
    hit = reported.select("component_id", F.col("subcomponent_id").alias("sid"), F.lit(True).alias("_hit"))
    return pos.join(hit, ["component_id", "sid"], "left").filter(
        ~F.col("updatable") | F.col("_hit").isNull()
    ).select("component_id", F.col("pos").cast("int").alias("position"), F.col("sid").alias("subcomponent_id"))


def unexpected_children(spark: SparkSession, base: str) -> DataFrame:
    """Reported children of registered components that their seed does not list."""
    seeds = table_seeds(seed_components(spark, base))
    seeded_ids = seed_positions(seeds).filter(F.col("sid").isNotNull()).select(
        "component_id", F.col("sid").alias("subcomponent_id")
    ).distinct()
    reported = _reported_children(spark, base).join(seeds.table.select("component_id"), "component_id", "left_semi")
    return reported.join(seeded_ids, ["component_id", "subcomponent_id"], "left_anti").select(
        "component_id", "subcomponent_id", "first_seq", "n_reports"
    )


def registry_issues(spark: SparkSession, base: str) -> DataFrame:
    """Registry entries whose child id is null, repeated at a later position, or padded."""
    e = registry_entries(spark, base).select("component_id", "position", "subcomponent_id")
    first = e.filter(F.col("subcomponent_id").isNotNull()).groupBy("component_id", "subcomponent_id").agg(
        F.min("position").alias("_first")
    )
    j = e.join(first, ["component_id", "subcomponent_id"], "left")
    padded = F.col("subcomponent_id").rlike(r"^\s|\s$")
    issue = (
        F.when(F.col("subcomponent_id").isNull(), F.lit("null_id"))
        .when(F.col("_first") < F.col("position"), F.lit("repeated_id"))
        .when(padded, F.lit("padded_id"))
    )
    return j.select("component_id", "position", "subcomponent_id", issue.alias("issue")).filter(
        F.col("issue").isNotNull()
    )


def loose_form(c) -> Column:
    """An id without surrounding white space, in Unicode lower case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def near_miss_keys(spark: SparkSession, base: str) -> DataFrame:
    """Unregistered report keys that equal a registered id up to case and outer white space."""
    reg = registered_keys(spark, base)
    counts = keyed_reports(spark, base).groupBy("component_id").agg(F.count(F.lit(1)).alias("n_reports"))
    unknown = counts.join(reg, "component_id", "left_anti").withColumn("_loose", loose_form("component_id"))
    regl = reg.select(F.col("component_id").alias("registered_id")).withColumn("_loose", loose_form("registered_id"))
    return unknown.join(regl, "_loose", "inner").select("component_id", "registered_id", "n_reports")


def near_miss_child_ids(spark: SparkSession, base: str) -> DataFrame:
    """Unexpected reported child ids that equal a seeded child id up to case and outer white space."""
    seeds = table_seeds(seed_components(spark, base))
    seeded = (
        seed_positions(seeds)
        .filter(F.col("sid").isNotNull())
        .select("component_id", F.col("sid").alias("seeded_id"))
        .distinct()
        .withColumn("_loose", loose_form("seeded_id"))
    )
    unexpected = unexpected_children(spark, base).withColumn("_loose", loose_form("subcomponent_id"))
    return unexpected.join(seeded, ["component_id", "_loose"], "inner").select(
        "component_id", "subcomponent_id", "seeded_id", "n_reports"
    )


# Reference SQL (DuckDB, over the registry registered as a view) for registry_issues.
REGISTRY_ISSUES_SQL = r"""
WITH e AS (
    SELECT DISTINCT component_id, position, subcomponent_id FROM component_registry
), f AS (
    SELECT component_id, subcomponent_id, min(position) AS first_pos
    FROM e WHERE subcomponent_id IS NOT NULL GROUP BY component_id, subcomponent_id
), flagged AS (
    SELECT e.component_id, e.position, e.subcomponent_id,
           CASE WHEN e.subcomponent_id IS NULL THEN 'null_id'
                WHEN f.first_pos < e.position THEN 'repeated_id'
                WHEN regexp_matches(e.subcomponent_id, '^\s|\s$') THEN 'padded_id' END AS issue
    FROM e LEFT JOIN f ON e.component_id = f.component_id AND e.subcomponent_id = f.subcomponent_id
)
SELECT component_id, position, subcomponent_id, issue FROM flagged WHERE issue IS NOT NULL
"""

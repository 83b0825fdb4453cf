"""Corrections of what the health jobs start from: misspelt reports, and a registry that has fallen behind.

Ids match if they are equal without surrounding white space and in lower case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.functions.codec import with_report_fields
from pulsefold.operators.fold import final_states, table_seeds
from pulsefold.operators.scan import DEFAULT_CHUNK_SIZE, Running, running, with_chunk
from pulsefold.plans.health import fold_input
from pulsefold.plans.ingest import report_topic
from pulsefold.plans.registry import loose_form, seed_components
from pulsefold.plans.windows import with_arrival
from pulsefold.schema import STATUSES
from pulsefold.session import materialize, run_folder
from pulsefold.sources.sinks import write_table
from pulsefold.sources.topics import distinct_records, read_registry, table_path, to_records

KEY = ["component_id"]
#: Arrival times of a component are numbered in slices of a minute, so that no task holds all its reports.
SLICE_US = 60_000_000


def _only_match(found: DataFrame, known: DataFrame, keys: list[str], name: str) -> DataFrame:
    """For each of the `found` ids that isn't `known` but matches exactly one that is: (keys, name, right)."""
    right = known.groupBy(*keys, loose_form(name).alias("loose")).agg(F.min(name).alias("right"), F.count_distinct(name).alias("n")).filter("n = 1").drop("n")
    return found.select(*keys, name).distinct().join(known, [*keys, name], "left_anti").withColumn("loose", loose_form(name)).join(
        right, [*keys, "loose"]).drop("loose")


def repaired_reports(spark: SparkSession, base: str, seeds: DataFrame) -> DataFrame:
    """Valid reports with a key, in which component, child and status are repaired, and `old_` columns as they were sent.

    A misspelt component or child is only repaired where a single registered one matches.
    """
    decoded = with_report_fields(to_records(report_topic(spark, base)), keep_status_text=True).filter("reject_reason is null and key is not null")
    said = F.upper(loose_form("status_text"))
    reports = materialize(distinct_records(decoded.select(
        "partition", "seq", "ts", F.col("key").alias("old_component_id"), F.col("subcomponent_id").alias("old_subcomponent_id"),
        F.col("status").alias("old_status"), F.coalesce("status", F.when(said.isin(*STATUSES), said)).alias("status"))))
    components = _only_match(reports.select(F.col("old_component_id").alias("component_id")), seeds.select(*KEY), [], "component_id")
    keyed = reports.join(components.select(F.col("component_id").alias("old_component_id"), F.col("right").alias("component_id")), "old_component_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "old_component_id"))
    listed = seeds.select(*KEY, F.explode("subcomponents.subcomponent_id").alias("subcomponent_id")).filter("subcomponent_id is not null").distinct()
    children = _only_match(keyed.select(*KEY, F.col("old_subcomponent_id").alias("subcomponent_id")), listed, KEY, "subcomponent_id")
    return keyed.join(children.select(*KEY, F.col("subcomponent_id").alias("old_subcomponent_id"), F.col("right").alias("subcomponent_id")),
                      [*KEY, "old_subcomponent_id"], "left").withColumn("subcomponent_id", F.coalesce("subcomponent_id", "old_subcomponent_id"))


def in_arrival_order(reports: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Number the reports of each component as they arrived, as `seq`, though they were sent under different keys.

    A key's offsets say nothing about those of another, which may be in another partition.
    """
    arrived = with_arrival(reports.withColumnsRenamed({"component_id": "to", "old_component_id": "component_id"}), chunk_size).drop("component_id", "_chunk")
    placed = arrived.withColumnRenamed("to", "component_id").withColumn("place", F.struct("arrival", "partition", "seq")).withColumn("micros", F.unix_micros("arrival"))
    return running(with_chunk(placed, "micros", SLICE_US), KEY, "place", [Running("number", F.lit(1), "sum")]).drop("seq", "_chunk", "place", "micros").withColumnRenamed(
        "number", "seq")


def report_repair_job(spark: SparkSession, base: str, path: str | None = None, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Health of the registered components that have repaired reports, and their status without the repairs.

    The repaired reports are written to `path` (by default a folder of this run), with what was sent and what it became.
    """
    registered = materialize(seed_components(spark, base))
    reports = materialize(repaired_reports(spark, base, registered))
    same = lambda name: F.col(name).eqNullSafe(F.col(f"old_{name}"))
    repaired = reports.filter(~(same("component_id") & same("subcomponent_id") & same("status")))
    write_table(repaired, path or f"{run_folder(spark, 'report_repair_job')}/repaired", mode="errorifexists")
    counts = materialize(repaired.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_repaired")))
    # Only components with repairs are folded, once with and once without them.
    seeds = table_seeds(registered.join(counts, KEY, "left_semi"), chunk_size)
    health = lambda rows: final_states(materialize(rows), KEY, seeds)
    sent = reports.select("partition", "seq", "ts", *(F.col(f"old_{name}").alias(name) for name in ("component_id", "subcomponent_id", "status")))
    before = health(sent).select(*KEY, F.col("component_status").alias("old_status"))
    columns = ["partition", "seq", "ts", "component_id", "old_component_id", "subcomponent_id", "status"]
    after = health(in_arrival_order(reports.select(columns).join(seeds.table, KEY, "left_semi"), chunk_size))
    return after.join(before, KEY).join(counts, KEY).select(*KEY, "component_status", "subcomponents", "old_status", "n_repaired")


def updated_registry(entries: DataFrame, reports: DataFrame, min_reports: int = 10) -> DataFrame:
    """The registry with the components and children that really report: (component_id, position, subcomponent_id, change).

    Only ids with at least `min_reports` reports are added, or replace a registered spelling. Reports
    are counted first, so that all else works on one row per component and child.
    """
    reported = materialize(reports.filter("component_id is not null").groupBy("component_id", "subcomponent_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq")))
    registered = entries.select(*KEY).distinct()
    new = reported.groupBy(*KEY).agg(F.sum("n").alias("n")).filter(F.col("n") >= min_reports).withColumn("loose", loose_form("component_id"))
    new = new.join(registered.select(loose_form("component_id").alias("loose")), "loose", "left_anti")
    new = new.groupBy("loose").agg(F.min_by("component_id", F.struct(-F.col("n"), "component_id")).alias("component_id"))
    seeded = entries.filter("subcomponent_id is not null").groupBy(*KEY, "subcomponent_id").agg(F.min("position").alias("place"))
    ids = reported.join(registered.union(new.select(*KEY)), KEY, "left_semi").join(seeded, [*KEY, "subcomponent_id"], "full")
    most = F.min_by(F.struct("subcomponent_id", F.col("place").isNotNull().alias("seeded")), F.struct(-F.coalesce("n", F.lit(0)), "first_seq"))
    children = ids.groupBy(*KEY, loose_form("subcomponent_id").alias("loose")).agg(
        F.sum("n").alias("n"), F.min("first_seq").alias("first_seq"), most.alias("most"),
        F.min("place").alias("place"), F.min_by("subcomponent_id", "place").alias("listed"))
    enough = F.coalesce(F.col("n") >= min_reports, F.lit(False))
    in_list = Window.partitionBy(*KEY).orderBy(F.col("place").asc_nulls_last(), "first_seq")
    return children.filter(enough | F.col("place").isNotNull()).select(
        *KEY, (F.row_number().over(in_list) - 1).alias("position"), F.when(enough, F.col("most.subcomponent_id")).otherwise(F.col("listed")).alias("subcomponent_id"),
        F.when(~enough | F.col("most.seeded"), "kept").when(F.col("place").isNotNull(), "corrected").otherwise("added").alias("change"))


def registry_update_job(spark: SparkSession, base: str, min_reports: int = 10, path: str | None = None) -> DataFrame:
    """Write the updated registry to `path` (by default a folder of this run), in the registry's own form, and return it.

    The registry itself stays as it is. Components keep the time of their registration; new ones get the present time.
    """
    registry = read_registry(spark, table_path(base, "component_registry"))
    entries = registry.dropDuplicates(["component_id", "position"])
    updated = materialize(updated_registry(entries, fold_input(spark, base), min_reports))
    since = registry.groupBy(*KEY).agg(F.min("registered_at").alias("registered_at"), F.lit(True).alias("known"))
    rows = updated.join(since, KEY, "left").withColumn("registered_at", F.when(F.col("known"), F.col("registered_at")).otherwise(F.current_timestamp()))
    write_table(rows.select(registry.columns), path or f"{run_folder(spark, 'registry_update_job')}/component_registry.parquet", mode="errorifexists")
    return updated

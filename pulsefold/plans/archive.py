"""The archived snapshot topic of an earlier run: recovery, audits and warm starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.status import rollup_status
from pulsefold.operators.fold import final_states, table_seeds
from pulsefold.operators.scan import DEFAULT_CHUNK_SIZE
from pulsefold.plans.health import keyed_reports
from pulsefold.plans.ingest import decode_components, decode_reports

KEY = ["component_id"]


def latest_archived_state(spark: SparkSession, base: str) -> DataFrame:
    """Per archived key, its last valid archived component (the payload's own id is
    ignored; the record key names the component)."""
    d = decode_components(spark, base).filter(F.col("record_key").isNotNull())
    last = d.groupBy("record_key").agg(
        F.max_by(
            F.struct("component_status", "subcomponents", "ts", "seq"), F.struct("seq", "partition")
        ).alias("_s")
    )
    return last.select(
        F.col("record_key").alias("component_id"),
        F.col("_s.component_status").alias("component_status"),
        F.col("_s.subcomponents").alias("subcomponents"),
        F.col("_s.ts").alias("archived_ts"),
        F.col("_s.seq").alias("seq"),
    )


def archive_rollup_check(spark: SparkSession, base: str) -> DataFrame:
    """Archived snapshots whose stored parent disagrees with the rollup of their
    stored children (undecided rollups are left out: a held status is legitimate)."""
    d = decode_components(spark, base).withColumn("verdict", rollup_status("subcomponents"))
    return d.filter(
        F.col("verdict").isNotNull() & ~F.col("verdict").eqNullSafe(F.col("component_status"))
    ).select(
        "partition", "seq", F.col("record_key").alias("component_id"),
        F.col("component_status").alias("stored_status"), "verdict",
    )


def failing_children_in_archive(spark: SparkSession, base: str) -> DataFrame:
    """Children with status KO in each component's last archived state."""
    return latest_archived_state(spark, base).select(
        "component_id", F.posexplode("subcomponents").alias("position", "child")
    ).filter(F.col("child.status") == "KO").select(
        "component_id", F.col("position").cast("int"), F.col("child.subcomponent_id").alias("subcomponent_id")
    )


def warm_start_health(spark: SparkSession, base: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Each archived component's state after folding all new reports into its last
    archived state (kept as stored, null statuses included)."""
    seeds = table_seeds(latest_archived_state(spark, base), chunk_size)
    return final_states(keyed_reports(spark, base), KEY, seeds)


def status_drift_since_archive(spark: SparkSession, base: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Archived parent status next to the status after a warm start over all new reports."""
    archived = latest_archived_state(spark, base).select(*KEY, F.col("component_status").alias("archived_status"))
    current = warm_start_health(spark, base, chunk_size).select(*KEY, F.col("component_status").alias("current_status"))
    counts = decode_reports(spark, base).groupBy("component_id").agg(F.count(F.lit(1)).alias("n_reports"))
    return (
        archived.join(current, KEY, "left")
        .join(counts, KEY, "left")
        .select(
            *KEY,
            "archived_status",
            "current_status",
            (~F.col("archived_status").eqNullSafe(F.col("current_status"))).alias("changed"),
            F.coalesce(F.col("n_reports"), F.lit(0)).cast("long").alias("n_reports"),
        )
    )

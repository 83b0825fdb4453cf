"""Batch jobs that write their results: the ingest split, the unseeded side
output, the registry validation table and the published health records."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pulsefold.plans import health, ingest, registry, snapshots
from pulsefold.sources.sinks import write_records, write_table


def ingest_reports(spark: SparkSession, base: str, out_dir: str) -> None:
    """Typed reports to ``reports``, rejected records with their reason to ``rejects``,
    and reports of unregistered keys to ``unseeded``."""
    write_table(ingest.decode_reports(spark, base), f"{out_dir}/reports")
    write_table(ingest.report_rejects(spark, base), f"{out_dir}/rejects")
    write_table(registry.unseeded_reports(spark, base), f"{out_dir}/unseeded")


def validate_registry(spark: SparkSession, base: str, out_dir: str) -> None:
    """Flagged registry entries to the ``registry_issues`` validation table."""
    write_table(registry.registry_issues(spark, base), f"{out_dir}/registry_issues")


def publish_health(spark: SparkSession, base: str, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Each component's all-time health as keyed JSON records."""
    write_records(health.encode_health_records(spark, base), target, fmt, options)


def publish_merged_snapshots(spark: SparkSession, base: str, target: str) -> None:
    """Both fixed-seed snapshot replays into one output, duplicates kept."""
    write_table(snapshots.merged_snapshot_output(spark, base), target, partition_by=["interval_seconds"])

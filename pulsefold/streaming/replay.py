"""Run a streaming job over a topic dump until it has consumed it, and read the
job's final table.

Each run gets a fresh folder under the cluster's checkpoint root
(``spark.checkpoint.dir``) holding its checkpoint and outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.plans.archive import latest_archived_state
from pulsefold.plans.ingest import snapshot_rejects
from pulsefold.plans.monitoring import lateness_summary
from pulsefold.plans.registry import seed_components
from pulsefold.plans.snapshots import FIXED_SEED_JOBS
from pulsefold.plans.windows import utc_day, window_corrections
from pulsefold.session import materialize, run_folder
from pulsefold.sources.sinks import replace_rows, write_records
from pulsefold.sources.topics import table_path
from pulsefold.streaming import jobs
from pulsefold.streaming.history import start_health_history_job
from pulsefold.streaming.ordered import published, staged_reports


def stream_path(path: str) -> str:
    """A path that a streaming file source accepts: as a pattern that matches just this file or folder,
    wherever it is stored, since a single file can't be named as it is."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def run(spark: SparkSession, name: str, starter, source: str, until=None,
        tables: dict[str, DataFrame] | None = None, **kw) -> str:
    """Start a job, wait until it consumed its input and ``until(query, out)`` returned, stop it.

    ``tables`` are written next to the job's own output tables before it starts.
    """
    folder = run_folder(spark, name)
    out, ckpt = f"{folder}/out", f"{folder}/checkpoint"
    for table, rows in (tables or {}).items():
        rows.write.parquet(f"{out}/{table}")
    q = starter(spark, stream_path(source), out, ckpt, **kw)
    try:
        jobs.await_caught_up(q)
        if until:
            until(q, out)
    finally:
        q.stop()
    return out


def reports_source(base: str) -> str:
    return table_path(base, "report_log")


def windowed_health_job(spark: SparkSession, base: str) -> DataFrame:
    out = run(spark, "windowed_health_job", jobs.start_windowed_health_job, reports_source(base))
    return jobs.final_windows(spark, out)


def window_update_emissions(spark: SparkSession, base: str) -> DataFrame:
    """The keyed JSON records the windowed job publishes, with the micro-batch that published them."""
    out = run(spark, "windowed_health_job", jobs.start_windowed_health_job, reports_source(base))
    return jobs.read_table(spark, out, "published")


def _fixed_seed_table(spark: SparkSession, key: str, children: list[str]) -> DataFrame:
    return spark.createDataFrame(
        [(key, "UNKNOWN", [(c, "UNKNOWN") for c in children])],
        "component_id string, component_status string, "
        "subcomponents array<struct<subcomponent_id:string,status:string>>",
    )


def seeded_job(spark: SparkSession, base: str, name: str, seeds: DataFrame, interval_seconds: int,
               tables: dict[str, DataFrame] | None = None) -> DataFrame:
    out = run(spark, name, jobs.start_component_health_job, reports_source(base), tables=tables,
              seeds=seeds, interval_seconds=interval_seconds)
    return jobs.current_health(spark, out)


def processor_snapshot_job(spark: SparkSession, base: str) -> DataFrame:
    """component1 with two UNKNOWN children, published every 60 seconds."""
    interval, key, children = FIXED_SEED_JOBS[0]
    return seeded_job(spark, base, "processor_snapshot_job", _fixed_seed_table(spark, key, children), interval)


def transformer_snapshot_job(spark: SparkSession, base: str) -> DataFrame:
    """component1 with three UNKNOWN children, published every 10 seconds."""
    interval, key, children = FIXED_SEED_JOBS[1]
    return seeded_job(spark, base, "transformer_snapshot_job", _fixed_seed_table(spark, key, children), interval)


def registry_snapshot_job(spark: SparkSession, base: str, interval_seconds: int = 60) -> DataFrame:
    return seeded_job(spark, base, "registry_snapshot_job", seed_components(spark, base), interval_seconds)


def warm_start_snapshot_job(spark: SparkSession, base: str, interval_seconds: int = 60) -> DataFrame:
    """Start from each component's last valid archived snapshot; invalid ones go to ``quarantine`` with their reason."""
    seeds = latest_archived_state(spark, base).select("component_id", "component_status", "subcomponents")
    return seeded_job(spark, base, "warm_start_snapshot_job", seeds, interval_seconds,
                      tables={"quarantine": snapshot_rejects(spark, base)})


def running_health_job(spark: SparkSession, base: str) -> DataFrame:
    out = run(spark, "running_health_job", jobs.start_component_health_job, reports_source(base))
    return jobs.current_health(spark, out)


def report_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    out = run(spark, "report_ingest_job", jobs.start_report_ingest_job, reports_source(base))
    return jobs.read_table(spark, out, "clean").drop("batch_id")


def uppercase_job(spark: SparkSession, base: str) -> DataFrame:
    out = run(spark, "uppercase_job", jobs.start_uppercase_job, table_path(base, "text_log"))
    return spark.read.parquet(out).select("key", "value", "partition", "offset")


def live_snapshot_ticks(spark: SparkSession, base: str, interval_seconds: int = 2, ticks: int = 3) -> DataFrame:
    """What the registry snapshot job publishes at its wall-clock ticks while it streams:
    every registered component at every tick, changed or not.

    The job runs until at least ``ticks`` ticks are complete, however long they take.
    """
    out = run(spark, "live_snapshot_ticks", jobs.start_component_health_job, reports_source(base),
              until=lambda query, out: jobs.await_ticks(query, ticks),
              seeds=seed_components(spark, base), interval_seconds=interval_seconds)
    return jobs.read_table(spark, out, "published").select("snapshot_ts", "key", "value")


def ko_alert_job(spark: SparkSession, base: str) -> DataFrame:
    """Alerts for components that become KO or leave KO."""
    out = run(spark, "ko_alert_job", jobs.start_ko_alert_job, reports_source(base))
    return jobs.read_table(spark, out, "alerts").drop("batch_id")


def expiring_health_job(spark: SparkSession, base: str, ttl_seconds: int = 900) -> DataFrame:
    """Changes of each component's status, where children that fall silent count as UNKNOWN."""
    out = run(spark, "expiring_health_job", jobs.start_expiring_health_job, reports_source(base), ttl_seconds=ttl_seconds)
    return jobs.read_table(spark, out, "changes").drop("batch_id")


def late_window_repair_job(spark: SparkSession, base: str) -> DataFrame:
    """Windows that the windowed job left wrong or missing, as late reports were dropped, in their right state.

    They replace their rows in the job's ``windows`` table, which is kept by day, and are published to ``repairs``.
    """
    out = run(spark, "late_window_repair_job", jobs.start_windowed_health_job, reports_source(base))
    by_day = lambda windows: windows.withColumn("day", utc_day(F.col("window_start")))
    by_day(jobs.final_windows(spark, out)).write.partitionBy("day").parquet(f"{out}/windows")
    windows = spark.read.parquet(f"{out}/windows").drop("day")
    repairs = materialize(window_corrections(staged_reports(spark, out), jobs.read_table(spark, out, "late"), windows))
    replace_rows(by_day(repairs), f"{out}/windows", ["component_id", "window_start"], "day")
    write_records(published(repairs), f"{out}/repairs")
    return repairs


def stream_lateness_drops(spark: SparkSession, base: str) -> DataFrame:
    """How late the reports were that the windowed job dropped, by partition and day."""
    out = run(spark, "stream_lateness_drops", jobs.start_windowed_health_job, reports_source(base))
    return lateness_summary(jobs.read_table(spark, out, "late"))


def health_topic_history_job(spark: SparkSession, base: str) -> DataFrame:
    """One published state per component and 60-second tick."""
    out = run(spark, "health_topic_history_job", start_health_history_job, table_path(base, "snapshot_log"))
    return spark.read.parquet(f"{out}/history").select("component_id", "tick", "component_status", "subcomponents", "seq")

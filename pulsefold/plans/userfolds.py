"""Jobs built on the general-purpose operators with caller-supplied functions.

Each one reads the real topics; they show the operators doing the project's own
work (health per window, snapshots, alerts, upper-casing), so their results can
be checked against the dedicated plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions import steps
from pulsefold.operators.generic import fold_by_key, map_records, scheduled_fold
from pulsefold.operators.scan import tasks_for
from pulsefold.plans.health import keyed_reports
from pulsefold.plans.registry import seed_components
from pulsefold.plans.snapshots import DEFAULT_END, DEFAULT_START, Ticks
from pulsefold.plans.text import text_topic
from pulsefold.plans.windows import with_arrival, with_window
from pulsefold.schema import COMPONENTS_DDL
from pulsefold.sources.topics import distinct_records, to_records


def uppercase_text_records(spark: SparkSession, base: str) -> DataFrame:
    """Free-text records with each value upper-cased and its key kept."""
    records = distinct_records(to_records(text_topic(spark, base)))
    return map_records(records, value_fn=F.upper).select("key", "value", "partition", F.col("seq").alias("offset"))


def windowed_health_by_fold(spark: SparkSession, base: str, seconds: int = 30) -> DataFrame:
    """Health per component and 30-second window, run through the generic ordered fold
    with the health step (equal to the aggregate-based windowed plan)."""
    reports = with_window(keyed_reports(spark, base), seconds).select(
        "component_id", "window_start", "seq", "subcomponent_id", "status"
    )

    def step(key, state, row):
        return steps.apply_report(state, row["subcomponent_id"], row["status"])

    def result(key, state):
        cols = steps.to_columns(key[0], state)
        return {**cols, "window_start": key[1]}

    return fold_by_key(
        reports,
        ["component_id", "window_start"],
        "seq",
        lambda key: steps.new_component(),
        step,
        result,
        f"component_id string, window_start timestamp, component_status string, "
        f"subcomponents array<struct<subcomponent_id:string,status:string>>",
    ).select(
        "component_id",
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end"),
        "component_status",
        "subcomponents",
    )


def registry_snapshots_by_scheduled_fold(
    spark: SparkSession,
    base: str,
    interval_seconds: int = 600,
    start: dt.datetime = DEFAULT_START,
    end: dt.datetime = DEFAULT_END,
    emit=None,
) -> DataFrame:
    """Registry-seeded health published every ``interval_seconds`` through the
    generic scheduled fold (equal to the periodic snapshot replay)."""
    ticks = Ticks(start, end, interval_seconds)
    seeds = seed_components(spark, base)
    reports = keyed_reports(spark, base)
    reports = with_arrival(reports, tasks=tasks_for(reports)).select(
        "component_id", "seq", "arrival", "subcomponent_id", "status"
    )

    def seed_state(row):
        return steps.from_row(row.get("component_status"), row.get("subcomponents"))

    def step(key, state, row):
        return steps.apply_report(state, row.get("subcomponent_id"), row.get("status"))

    def publish(key, state):
        cols = steps.to_columns(key, state)
        return {"component_status": cols["component_status"], "subcomponents": cols["subcomponents"]}

    schema = COMPONENTS_DDL.replace("component_id string, ", "")
    return scheduled_fold(
        reports, seeds, "component_id", "seq", "arrival", seed_state, step, publish, schema,
        ticks.start_us, ticks.step_us, ticks.n, emit=emit,
    )


def failing_alerts(published: DataFrame) -> DataFrame:
    """Emit hook: keep only failing components and reshape each into an alert with
    its failing children."""
    failing = F.filter("subcomponents", lambda c: c["status"] == "KO")
    return published.filter(F.col("component_status") == "KO").select(
        "snapshot_ts",
        "component_id",
        F.size(failing).alias("n_failing"),
        F.transform(failing, lambda c: c["subcomponent_id"]).alias("failing_children"),
    )


def failing_component_alerts(spark: SparkSession, base: str, interval_seconds: int = 600) -> DataFrame:
    """At each tick, one alert row per registered component whose health is KO."""
    return registry_snapshots_by_scheduled_fold(spark, base, interval_seconds, emit=failing_alerts)

"""Windowed health: the fold per component and epoch-aligned tumbling window.

Each (component, window) group starts afresh from the default component and
folds the window's reports in arrival order (``seq``), not timestamp order, so
a late report lands in its own window even after later windows saw reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.status import any_status

from pulsefold.operators.fold import annotate, child_lists, default_seeds, final_states, with_children, with_parent
from pulsefold.operators.scan import DEFAULT_CHUNK_SIZE, Running, running, tasks_for, with_chunk
from pulsefold.plans.health import fold_input, keyed_reports
from pulsefold.session import materialize
from pulsefold.sources.topics import distinct_records

WINDOW_SECONDS = 30
# A windowed stream keeps a window open for updates this long after stream time passes it.
LATENESS_HOURS = 24
GROUP = ["component_id", "window_start"]


def window_start(ts: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def with_window(reports: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    return reports.withColumn("window_start", window_start(F.col("ts"), seconds))


def _window_end(seconds: int) -> Column:
    return (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end")


def health_per_window(reports: DataFrame, seconds: int = WINDOW_SECONDS, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Final state per component and window of ``reports``; those without a key or ``ts`` have no window."""
    reports = reports.filter(F.col("component_id").isNotNull() & F.col("ts").isNotNull())
    seeds = default_seeds(chunk_size=chunk_size)
    return final_states(materialize(with_window(reports, seconds)), GROUP, seeds).select(
        "component_id", "window_start", _window_end(seconds), "component_status", "subcomponents"
    )


def windowed_health(spark: SparkSession, base: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    return health_per_window(fold_input(spark, base), chunk_size=chunk_size)


def changelog_of(reports: DataFrame, seconds: int = WINDOW_SECONDS, chunk_size: int = DEFAULT_CHUNK_SIZE, select=None) -> DataFrame:
    """The window's state right after each report (or after those whose ``seq`` is in ``select(reports)``, a table
    with the group columns and ``seq``)."""
    seeds = default_seeds(chunk_size=chunk_size)
    annot = annotate(with_window(reports, seconds), GROUP, seeds)
    lists = child_lists(annot, GROUP, seeds)
    rows = with_parent(annot, GROUP, lists)
    if select is not None:
        rows = rows.join(select(annot), [*GROUP, "seq"], "left_semi")
    carry = [c for c in ("ts", "commit_end", "component_status") if c in rows.columns]
    return with_children(annot, rows, GROUP, seeds, lists, carry).select(
        "component_id", "window_start", _window_end(seconds), "seq", "ts",
        *[c for c in ("commit_end",) if c in rows.columns], "component_status", "subcomponents",
    )


def windowed_health_changelog(spark: SparkSession, base: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    return changelog_of(fold_input(spark, base), chunk_size=chunk_size)


def with_arrival(reports: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE, keys=("component_id",), tasks: int | None = None,
                 keep_chunk: bool = False) -> DataFrame:
    """Add ``arrival``: the greatest timestamp among the key's reports up to this one in
    seq order (a stream's time as seen when the report arrives)."""
    r = with_chunk(reports, "seq", chunk_size)
    r = running(r, list(keys), "seq", [Running("arrival", F.col("ts"), "max")], tasks=tasks)
    return r if keep_chunk else r.drop("_chunk")


def commit_coalesced_changelog(spark: SparkSession, base: str, seconds: int = WINDOW_SECONDS,
                               chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """The windowed changelog as a 30-second commit interval publishes it: per key,
    window and commit, only the last update."""
    reports = keyed_reports(spark, base)
    reports = with_arrival(reports, chunk_size, tasks=tasks_for(reports))
    reports = reports.withColumn(
        "commit_end", window_start(F.col("arrival"), seconds) + F.expr(f"INTERVAL {seconds} SECONDS")
    )

    def last_per_commit(reports: DataFrame) -> DataFrame:
        return reports.groupBy(*GROUP, "commit_end").agg(F.max("seq").alias("seq")).select(*GROUP, "seq")

    out = changelog_of(reports, seconds, chunk_size, select=last_per_commit)
    return out.select(
        "component_id", "window_start", "window_end", "commit_end", "seq", "component_status", "subcomponents"
    )


def late_report_filter(spark: SparkSession, base: str, seconds: int = WINDOW_SECONDS,
                       lateness_hours: int = LATENESS_HOURS, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Reports too late for their window: it ended at or before the partition's stream
    time (greatest earlier timestamp of the partition) minus the lateness bound."""
    r = keyed_reports(spark, base).select("partition", "seq", "component_id", "ts")
    return with_lateness(r, seconds, lateness_hours, chunk_size).filter("late").select(
        "partition", "seq", "component_id", "ts", "window_start", "stream_time")


def with_lateness(reports: DataFrame, seconds: int = WINDOW_SECONDS, lateness_hours: int = LATENESS_HOURS,
                  chunk_size: int = DEFAULT_CHUNK_SIZE, before: str | None = None, tasks: int | None = None) -> DataFrame:
    """Add ``window_start``, ``stream_time`` (the partition's greatest time at earlier offsets) and ``late``.

    ``before`` names a column with the partition's greatest time before all of these reports.
    """
    r = with_chunk(reports, "seq", chunk_size)
    r = running(r, ["partition"], "seq", [Running("stream_time", F.col("ts"), "max")], inclusive=False, tasks=tasks).drop("_chunk")
    if before:
        r = r.withColumn("stream_time", F.greatest("stream_time", before)).drop(before)
    late = (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")) <= (F.col("stream_time") - F.expr(f"INTERVAL {lateness_hours} HOURS"))
    return with_window(r, seconds).withColumn("late", F.coalesce(late, F.lit(False)))


def window_corrections(reports: DataFrame, late: DataFrame, published: DataFrame) -> DataFrame:
    """The right state of every published window that is wrong or missing because its ``late`` reports were dropped.

    Only windows with late reports are computed again, from all of their ``reports``, which may hold copies.
    """
    touched = late.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_late_reports"))
    right = health_per_window(distinct_records(with_window(reports).join(touched, GROUP, "left_semi").drop("window_start")))
    old = published.select(*GROUP, F.struct("component_status", "subcomponents").alias("_old"))
    compared = right.join(touched, GROUP).join(old, GROUP, "left")
    same = F.struct("component_status", "subcomponents").eqNullSafe(F.col("_old"))
    return compared.filter(~same).select(
        *GROUP, "window_end", "component_status", "subcomponents", F.col("_old.component_status").alias("published_status"), "n_late_reports")


def windowed_status_counts(spark: SparkSession, base: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Component windows by final status per UTC day of the window start."""
    return (
        windowed_health(spark, base, chunk_size)
        .groupBy(utc_day(F.col("window_start")).alias("day"), "component_status")
        .agg(F.count(F.lit(1)).alias("n_windows"))
    )


def held_status_windows(spark: SparkSession, base: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Windows whose final parent is held because null child statuses leave it undecided."""
    kids = F.col("subcomponents")
    return windowed_health(spark, base, chunk_size).filter(
        ~any_status(kids, "KO") & ~any_status(kids, "UNKNOWN") & F.exists(kids, lambda c: c["status"].isNull())
    ).select("component_id", "window_start", "component_status")


def reopened_windows(spark: SparkSession, base: str, seconds: int = WINDOW_SECONDS,
                     chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Windows changed by a report that arrives after a later window of the same
    component already received reports."""
    r = with_window(keyed_reports(spark, base).select("component_id", "seq", "ts"), seconds)
    r = with_chunk(r, "seq", chunk_size)
    r = running(r, ["component_id"], "seq", [Running("_latest_window", F.col("window_start"), "max")], inclusive=False)
    return r.filter(F.col("_latest_window") > F.col("window_start")).groupBy("component_id", "window_start").agg(
        F.min("seq").alias("first_reopen_seq"), F.count(F.lit(1)).alias("n_late_reports")
    )

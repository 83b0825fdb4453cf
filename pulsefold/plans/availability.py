"""How long components and children had a status on each day.

A status lasts from the report that brought it until the next change, through any
silence. Its periods are never built: a change at a time adds that time of the day
to the old status and takes it from the new one, and the status at the end of the
day gets the day's length. So each day of a component is a plain sum, whatever the
number of its reports, and only days are put in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.operators.fold import annotate
from pulsefold.operators.scan import DEFAULT_CHUNK_SIZE, Running, running, tasks_for, with_chunk
from pulsefold.plans.health import keyed_reports, parents_of
from pulsefold.plans.snapshots import DEFAULT_END, DEFAULT_START, _micros, registry_seeds
from pulsefold.plans.windows import with_arrival
from pulsefold.session import materialize

DAY_US = 86_400_000_000


def time_per_day(changes: DataFrame, subjects: DataFrame, keys: list[str], statuses: list[str], start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Microseconds that each subject spent in each status, on every UTC day from ``start`` to ``end`` (excluded).

    ``changes`` has the keys, ``seq``, ``arrival``, ``from_status`` and ``to_status``; ``subjects`` has every key once
    and its ``first_status``. Returns the keys, ``day`` and ``<status>_us`` columns.
    """
    start_us, end_us = _micros(start), _micros(end)
    day_start = lambda day: F.greatest(day * DAY_US, F.lit(start_us))
    day_end = lambda day: F.least((day + 1) * DAY_US, F.lit(end_us))
    at = F.greatest(F.unix_micros("arrival"), F.lit(start_us))
    timed = changes.select(*keys, "seq", "from_status", "to_status", at.alias("_at")).filter(F.col("_at") < end_us).withColumn("_day", F.floor(F.col("_at") / DAY_US))
    since = F.col("_at") - day_start(F.col("_day"))

    def moved(status: str) -> Column:
        is_status = lambda c: F.coalesce((F.col(c) == status).cast("long"), F.lit(0))
        return F.sum(since * (is_status("from_status") - is_status("to_status")))

    sums = timed.groupBy(*keys, "_day").agg(F.max_by(F.struct(F.col("to_status").alias("status")), "seq").alias("_last"), *(moved(s).alias(f"_{s}") for s in statuses))
    first, last = start_us // DAY_US, (end_us - 1) // DAY_US
    days = F.explode(F.sequence(F.lit(first), F.lit(last)) if end_us > start_us else F.array().cast("array<bigint>"))
    grid = subjects.select(*keys, F.struct(F.col("first_status").alias("status")).alias("_first"), days.alias("_day"))
    so_far = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    # A null status is kept apart from a day without changes by its struct.
    daily = grid.join(sums, [*keys, "_day"], "left").withColumn("_status", F.coalesce(F.last("_last", ignorenulls=True).over(so_far), "_first")["status"])
    length = day_end(F.col("_day")) - day_start(F.col("_day"))
    return daily.select(*keys, F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), *(
        (F.coalesce(f"_{s}", F.lit(0)) + F.when(F.col("_status") == s, length).otherwise(0)).cast("long").alias(f"{s.lower()}_us") for s in statuses))


def daily_availability(spark: SparkSession, base: str, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END,
                       chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """How long each registered component was OK, KO and UNKNOWN on each day, components that never report included."""
    seeds = registry_seeds(spark, base, chunk_size)
    reports = keyed_reports(spark, base)
    arrived = with_arrival(reports, chunk_size, tasks=tasks_for(reports), keep_chunk=True)
    parents = parents_of(annotate(arrived, ["component_id"], seeds), "arrival")
    changes = parents.filter(~F.col("component_status").eqNullSafe(F.col("from_status"))).withColumnRenamed("component_status", "to_status")
    components = seeds.table.select("component_id", F.col("component_status").alias("first_status"))
    return time_per_day(changes, components, ["component_id"], ["OK", "KO", "UNKNOWN"], start, end)


def ko_duration_by_child(spark: SparkSession, base: str, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END,
                         chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """How long each reported child was KO on each day; days without such a time have no row."""
    keys = ["component_id", "subcomponent_id"]
    reports = with_chunk(with_arrival(keyed_reports(spark, base), chunk_size).select(*keys, "seq", "arrival", "status"), "seq", chunk_size)
    reports = running(reports, keys, "seq", [Running("_before", F.struct("status"), "last")], inclusive=False)
    is_ko = lambda c: F.when(F.col(c) == "KO", "KO")
    changes = reports.select(*keys, "seq", "arrival", is_ko("_before.status").alias("from_status"), is_ko("status").alias("to_status")).filter(
        ~F.col("from_status").eqNullSafe(F.col("to_status")))
    changes = materialize(changes)
    children = changes.select(*keys).distinct().withColumn("first_status", F.lit(None).cast("string"))
    return time_per_day(changes, children, keys, ["KO"], start, end).filter("ko_us > 0")

"""Reports on the monitoring itself: its gaps, its producers, and which children fail together or alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.functions.codec import utf8_text
from pulsefold.functions.status import find_child, rollup_status, upsert_child
from pulsefold.operators.scan import Running, running, with_chunk
from pulsefold.plans.health import fold_input, keyed_reports
from pulsefold.plans.ingest import decoded_reports, report_topic
from pulsefold.plans.registry import seeded_health
from pulsefold.plans.windows import utc_day, windowed_health, with_lateness, with_window
from pulsefold.session import materialize
from pulsefold.sources.topics import distinct_records, read_headers, table_path, to_records


def monitoring_sessions(spark: SparkSession, base: str, gap_seconds: int = 600) -> DataFrame:
    """Periods in which each component was reported on without a silence of ``gap_seconds`` or more.

    Reports are first added up in slots of that length, which no session breaks inside.
    So only slots are put in order, however many reports a component has.
    """
    gap_us = gap_seconds * 1_000_000
    key = "component_id"
    slots = materialize(keyed_reports(spark, base).groupBy(key, F.floor(F.unix_micros("ts") / gap_us).alias("slot"), "subcomponent_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n")))
    in_order = Window.partitionBy(key).orderBy("slot")
    starts = slots.groupBy(key, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = starts.withColumn("opens", F.coalesce(silence >= gap_us, F.lit(True)).cast("long"))
    sessions = starts.select(key, "slot", F.sum("opens").over(in_order).alias("session"))
    return slots.join(sessions, [key, "slot"]).groupBy(key, "session").agg(
        F.min("first").alias("first_ts"), F.max("last").alias("last_ts"), F.sum("n").alias("n_reports"),
        F.count_distinct("subcomponent_id").alias("n_children")).drop("session")


def record_producers(spark: SparkSession, base: str) -> DataFrame:
    """The producer of each record, named by its last ``producer-id`` header: (partition, seq, producer_id)."""
    named = F.filter("headers", lambda h: h["key"] == "producer-id")
    return distinct_records(read_headers(spark, table_path(base, "report_headers")).select(
        "partition", F.col("offset").alias("seq"), utf8_text(F.get(named, F.size(named) - 1)["value"]).alias("producer_id")))


def producer_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Records of each producer, and how many were rejected, had no usable status or came too late for their window.

    Records without a named producer form a group of their own.
    """
    records = materialize(distinct_records(decoded_reports(to_records(report_topic(spark, base))).select(
        "partition", "seq", "ts", F.col("key").alias("component_id"), F.col("reject_reason").isNotNull().alias("rejected"), F.col("status").isNull().alias("no_status"))))
    keyed = records.filter(~F.col("rejected") & F.col("component_id").isNotNull())
    late = with_lateness(keyed.select("partition", "seq", "component_id", "ts")).filter("late").select("partition", "seq", "late")
    producers = record_producers(spark, base)
    count = lambda condition: F.count_if(condition).alias
    return records.join(late, ["partition", "seq"], "left").join(producers, ["partition", "seq"], "left").groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("n_records"), count(F.col("rejected"))("n_rejects"),
        count(~F.col("rejected") & F.col("no_status"))("n_null_status"), count(F.col("late").isNotNull())("n_late"))


def producer_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """How often other producers contradict what a producer last said of a child in a window.

    With two statuses, all verdicts on a child are contradicted as soon as two differ, so no pairs of producers are made.
    """
    reports = fold_input(spark, base).filter(F.col("status").isin("OK", "KO"))
    sent = with_window(reports).join(record_producers(spark, base).filter("producer_id is not null"), ["partition", "seq"])
    child = ["component_id", "subcomponent_id", "window_start"]
    verdicts = sent.groupBy(*child, "producer_id").agg(F.max_by("status", "seq").alias("status"))
    others = Window.partitionBy(*child)
    shared = verdicts.select("producer_id", "status", F.count(F.lit(1)).over(others).alias("n"), (F.min("status").over(others) != F.max("status").over(others)).alias("differ")).filter("n > 1")
    count = lambda status: F.count_if(F.col("differ") & (F.col("status") == status))
    return shared.groupBy("producer_id").agg(F.count(F.lit(1)).alias("n_shared"), count("KO").alias("n_ko_contradicted"), count("OK").alias("n_ok_contradicted"))


def co_failing_children(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of a component's children that fail in the same windows, and in how many each of them fails.

    Windows in which the same children fail are counted once with their number, and pairs are made one row at a time.
    """
    failing = F.array_sort(F.array_distinct(F.transform(F.filter("subcomponents", lambda c: c["status"] == "KO"), lambda c: c["subcomponent_id"])))
    together = materialize(windowed_health(spark, base).select("component_id", failing.alias("ids")).filter(F.size("ids") > 0).groupBy("component_id", "ids").agg(
        F.count(F.lit(1)).alias("n")))
    single = together.select("component_id", F.explode("ids").alias("child"), "n").groupBy("component_id", "child").agg(F.sum("n").alias("n"))
    first = together.select("component_id", "ids", "n", F.posexplode("ids").alias("at", "child_a")).filter(F.col("at") + 1 < F.size("ids"))
    pairs = first.select("component_id", "child_a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("child_b"), "n").groupBy(
        "component_id", "child_a", "child_b").agg(F.sum("n").alias("n_both"))
    of = lambda side: single.select("component_id", F.col("child").alias(f"child_{side}"), F.col("n").alias(f"n_{side}"))
    return pairs.join(of("a"), ["component_id", "child_a"]).join(of("b"), ["component_id", "child_b"]).select(
        "component_id", "child_a", "child_b", "n_both", "n_a", "n_b")


def recovery_candidates(spark: SparkSession, base: str) -> DataFrame:
    """For each registered component that isn't OK, the one child whose recovery alone would make it OK.

    Only a component with a single child that isn't OK can have one. What one more report would do is tried on it:
    a child without an id, or a later copy of one, can't be reached by any.
    """
    kids = F.col("subcomponents")
    open_ = F.filter(kids, lambda c: ~c["status"].eqNullSafe(F.lit("OK")))
    single = seeded_health(spark, base).filter(~F.col("component_status").eqNullSafe(F.lit("OK")) & (F.size(open_) == 1)).withColumn(
        "subcomponent_id", F.get(open_, 0)["subcomponent_id"])
    recovered = upsert_child(kids, F.col("subcomponent_id"), F.lit("OK"))
    return single.filter(rollup_status(recovered) == "OK").select(
        "component_id", "component_status", "subcomponent_id", find_child(kids, F.col("subcomponent_id"))["status"].alias("child_status"))


def lateness_summary(late: DataFrame, window_seconds: int = 30, chunk_us: int = 60_000_000) -> DataFrame:
    """Dropped reports by partition and day of their drop: number, median, 90th percentile and maximum of their lateness.

    Percentiles are read off running counts of equal values, which are split by value, so no day is collected.
    """
    keys = ["partition", "day"]
    lateness = F.unix_micros("stream_time") - F.unix_micros("window_start") - window_seconds * 1_000_000
    counts = late.select("partition", utc_day(F.col("stream_time")).alias("day"), lateness.alias("lateness")).groupBy(*keys, "lateness").agg(F.count(F.lit(1)).alias("n"))
    counts = running(with_chunk(counts, "lateness", chunk_us), keys, "lateness", [Running("so_far", F.col("n"), "sum")])
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("n_dropped"), F.max("lateness").alias("max_lateness_us"))
    reached = lambda percent: F.min(F.when(F.col("so_far") * 100 >= F.col("n_dropped") * percent, F.col("lateness"))).alias(f"p{percent}_lateness_us")
    return counts.join(totals, keys).groupBy(*keys, "n_dropped", "max_lateness_us").agg(reached(50), reached(90)).select(
        *keys, "n_dropped", "p50_lateness_us", "p90_lateness_us", "max_lateness_us")

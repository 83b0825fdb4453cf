"""Streaming jobs agree with the batch plans, however the stream is cut, and
resume from their checkpoint."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulsefold.plans import archive, health, ingest, registry, text, windows
from pulsefold.session import checkpoint_root
from pulsefold.streaming import replay
from sequential_fold import rows_to_state


@pytest.fixture(scope="module")
def topic_dir(small_dir):
    """The report topic split into several files in arrival order, so a stream reads
    it in several micro-batches (one file each)."""
    table = pq.read_table(os.path.join(small_dir, "report_log.parquet"))
    out = tempfile.mkdtemp(prefix="topic-")
    n = table.num_rows
    parts = 4
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return out


def by_key(rows, key):
    return {tuple(r[k] for k in key): rows_to_state(r) for r in rows}


@pytest.fixture(params=["UTC", "America/New_York"])
def time_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.fixture(scope="module")
def unordered_topics(odd_dir):
    """The odd topic dumps in their own row order, cut into four files each."""
    folder = tempfile.mkdtemp(prefix="unordered-")
    for name in ("report_log", "text_log"):
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        os.makedirs(f"{folder}/{name}")
        size = -(-len(table) // 4)
        for k in range(4):
            pq.write_table(table.slice(k * size, size), f"{folder}/{name}/{k}.parquet")
    return folder


def expected_alerts(spark, base):
    """Alerts from the history of whole states, one component after the other."""
    caused = {(r["component_id"], r["seq"]): r["subcomponent_id"] for r in health.keyed_reports(spark, base).collect()}
    before = {}
    for r in sorted(health.component_status_history(spark, base).collect(), key=lambda r: (r["component_id"], r["seq"])):
        old, new = before.get(r["component_id"], "UNKNOWN"), r["component_status"]
        before[r["component_id"]] = new
        if old != new and "KO" in (old, new):
            failing = [c["subcomponent_id"] for c in r["subcomponents"] if c["status"] == "KO"] if new == "KO" else []
            yield (r["component_id"], r["seq"], r["ts"], "opened" if new == "KO" else "closed", new, caused[r["component_id"], r["seq"]], failing)


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_repaired_windows_equal_the_batch_result(spark, table):
    base = os.path.join(os.environ["TEST_DATA_DIR"], table)
    repairs = replay.late_window_repair_job(spark, base).collect()
    assert repairs and all(r["n_late_reports"] >= 1 for r in repairs)
    key = ["component_id", "window_start"]
    folder = max(glob.glob(f"{checkpoint_root(spark)}/late_window_repair_job/*/out"), key=os.path.getmtime)
    right = by_key(windows.windowed_health(spark, base).collect(), key)
    assert by_key(spark.read.parquet(f"{folder}/windows").collect(), key) == right
    assert all(rows_to_state(r) == right[tuple(r[k] for k in key)] for r in repairs)


def test_live_ticks_are_complete_however_long_they_take(spark, small_dir):
    """A tick takes longer than the interval here."""
    seeds = registry.seed_components(spark, small_dir).count()
    ticks = replay.live_snapshot_ticks(spark, small_dir, interval_seconds=1, ticks=6).groupBy("snapshot_ts").agg(
        F.count_distinct("key").alias("n")).collect()
    assert len(ticks) >= 6 and {r["n"] for r in ticks} == {seeds}


def test_warm_start_quarantines_invalid_snapshots(spark, odd_dir):
    got = {r["component_id"] for r in replay.warm_start_snapshot_job(spark, odd_dir).collect()}
    assert got == {r["component_id"] for r in archive.latest_archived_state(spark, odd_dir).collect()}
    written = spark.read.parquet(f"{checkpoint_root(spark)}/warm_start_snapshot_job/*/out/quarantine")
    rows = lambda df: sorted(map(repr, df.select("partition", "seq", "key", "value", "reason").collect()))
    assert rows(written) and rows(written) == rows(ingest.snapshot_rejects(spark, odd_dir))

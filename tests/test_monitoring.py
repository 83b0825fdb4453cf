"""Reports on the monitoring, on the odd tables, against plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from pulsefold.functions import steps
from pulsefold.plans import health, ingest, monitoring, registry, windows
from pulsefold.streaming import replay


@pytest.fixture(scope="module")
def keyed(spark, odd_dir):
    return health.keyed_reports(spark, odd_dir).collect()


@pytest.mark.parametrize("gap", [600, 7])
def test_sessions(spark, odd_dir, keyed, gap):
    by = defaultdict(list)
    for r in keyed:
        by[r["component_id"]].append((r["ts"], r["subcomponent_id"]))
    expected = []
    for component, rows in by.items():
        session = []
        for row in [*sorted(rows), None]:
            if session and (row is None or row[0] - session[-1][0] >= dt.timedelta(seconds=gap)):
                expected.append((component, session[0][0], session[-1][0], len(session), len({c for _, c in session})))
                session = []
            session.append(row)
    assert sorted(map(tuple, monitoring.monitoring_sessions(spark, odd_dir, gap).collect())) == sorted(expected)


def test_producers(spark, odd_dir):
    named = {}
    for r in pq.read_table(f"{odd_dir}/report_headers.parquet").to_pylist():
        values = [h["value"] for h in r["headers"] or [] if h and h["key"] == "producer-id"]
        named[r["partition"], r["offset"]] = values[-1].decode("utf-8", "replace") if values and values[-1] is not None else None
    place = lambda rows: [(r["partition"], r["seq"]) for r in rows]
    records = place(ingest.read_report_records(spark, odd_dir).collect())
    groups = [records, place(ingest.report_rejects(spark, odd_dir).collect()),
              place(ingest.decode_reports(spark, odd_dir).filter("status is null").collect()), place(windows.late_report_filter(spark, odd_dir).collect())]
    counts = [Counter(named.get(p) for p in group) for group in groups]
    got = {r["producer_id"]: tuple(r)[1:] for r in monitoring.producer_quality_report(spark, odd_dir).collect()}
    assert got == {producer: tuple(c[producer] for c in counts) for producer in counts[0]}


def test_children_that_fail_together(spark, odd_dir):
    single, both = Counter(), Counter()
    for r in windows.windowed_health(spark, odd_dir).collect():
        failing = sorted({c["subcomponent_id"] for c in r["subcomponents"] if c["status"] == "KO"})
        single.update((r["component_id"], c) for c in failing)
        both.update((r["component_id"], *pair) for pair in combinations(failing, 2))
    expected = {(c, a, b, n, single[c, a], single[c, b]) for (c, a, b), n in both.items()}
    assert expected and set(map(tuple, monitoring.co_failing_children(spark, odd_dir).collect())) == expected


def test_recovery(spark, odd_dir):
    expected = set()
    for r in registry.seeded_health(spark, odd_dir).collect():
        for child in {c["subcomponent_id"] for c in r["subcomponents"]} - {None}:
            state = steps.apply_report(steps.from_row(r["component_status"], r["subcomponents"]), child, "OK")
            if r["component_status"] != "OK" and state["component_status"] == "OK":
                now = next(c["status"] for c in r["subcomponents"] if c["subcomponent_id"] == child)
                expected.add((r["component_id"], r["component_status"], child, now))
    assert expected and set(map(tuple, monitoring.recovery_candidates(spark, odd_dir).collect())) == expected


def test_lateness_of_dropped_reports(spark, odd_dir):
    by = defaultdict(list)
    for r in windows.late_report_filter(spark, odd_dir).collect():
        lateness = r["stream_time"] - r["window_start"] - dt.timedelta(seconds=30)
        by[r["partition"], r["stream_time"].date()].append(lateness // dt.timedelta(microseconds=1))
    least = lambda values, percent: sorted(values)[-(-len(values) * percent // 100) - 1]
    expected = {(*key, len(v), least(v, 50), least(v, 90), max(v)) for key, v in by.items()}
    assert expected and set(map(tuple, replay.stream_lateness_drops(spark, odd_dir).collect())) == expected

"""Children that fall silent count as UNKNOWN, against a fold of one report after the other."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from pulsefold.plans import health
from pulsefold.streaming import replay
from sequential_fold import new_state, step


def expected_changes(spark, base, ttl):
    states, clocks, heard = {}, {}, {}
    for r in sorted(health.keyed_reports(spark, base).collect(), key=lambda r: (r["partition"], r["seq"])):
        part, component = r["partition"], r["component_id"]
        clock = clocks[part] = max(r["ts"], clocks.get(part, r["ts"]))
        alive = heard.setdefault(part, {})
        over = sorted((seq, at, key) for key, (seq, at) in alive.items() if at + ttl <= clock)
        events = [(*key, "UNKNOWN", seq, "expiry", at + ttl) for seq, at, key in over]
        for _, _, key in over:
            del alive[key]
        for name, child, status, seq, cause, at in [*events, (component, r["subcomponent_id"], r["status"], r["seq"], "report", clock)]:
            state = states.setdefault(name, new_state())
            before = state[0]
            step(state, child, status)
            if state[0] != before:
                yield name, seq, cause, at, before, state[0]
        alive[component, r["subcomponent_id"]] = (r["seq"], clock)


def changes(df):
    return sorted(tuple(r) for r in df.select("component_id", "seq", "cause", "changed_at", "from_status", "to_status").collect())


@pytest.mark.parametrize("seconds", [900, 86_400])
def test_whole_topic(spark, odd_dir, seconds):
    expected = sorted(expected_changes(spark, odd_dir, dt.timedelta(seconds=seconds)))
    assert {cause for _, _, cause, *_ in expected} == {"report", "expiry"}
    assert changes(replay.expiring_health_job(spark, odd_dir, seconds)) == expected

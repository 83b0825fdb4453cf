"""Times per day against periods that are built one by one."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from pulsefold.plans import availability, health, registry
from sequential_fold import fold

DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 3, 2, 7, 30)


def add_period(totals, key, status, begin, end, start, stop):
    """Split a period at midnight and add up its parts between start and stop."""
    begin, end = max(begin, start), min(end, stop)
    while begin < end:
        midnight = dt.datetime.combine(begin.date(), dt.time()) + DAY
        totals[(*key, begin.date())][status] += (min(end, midnight) - begin) // dt.timedelta(microseconds=1)
        begin = midnight


def arrivals(reports):
    """Reports in seq order with the greatest time of their component so far."""
    latest = {}
    for r in sorted(reports, key=lambda r: r["seq"]):
        latest[r["component_id"]] = max(latest.get(r["component_id"], r["ts"]), r["ts"])
        yield r, latest[r["component_id"]]


@pytest.mark.parametrize("table, start, end", [("odd", START, START + 5.2 * DAY), ("sf0.001", START.replace(hour=0, minute=0), START.replace(hour=0, minute=0) + 7 * DAY)])
def test_equals_single_periods(spark, table, start, end):
    base = os.path.join(os.environ["TEST_DATA_DIR"], table)
    reports = [r.asDict() for r in health.keyed_reports(spark, base).collect()]
    seeds = {r["component_id"]: (r["component_status"], [list(c) for c in r["subcomponents"]]) for r in registry.seed_components(spark, base).collect()}
    _, history = fold(reports, seeds=seeds)
    components, children = defaultdict(lambda: defaultdict(int)), defaultdict(lambda: defaultdict(int))
    since, child_since = {c: (s[0], dt.datetime.min) for c, s in seeds.items()}, {}
    for r, arrival in arrivals(reports):
        component, child = r["component_id"], (r["component_id"], r["subcomponent_id"])
        if component in seeds:
            add_period(components, (component,), *since[component], arrival, start, end)
            since[component] = (history[component, r["seq"]][0], arrival)
        if child in child_since:
            add_period(children, child, *child_since[child], arrival, start, end)
        child_since[child] = (r["status"], arrival)
    for component, last in since.items():
        add_period(components, (component,), *last, end, start, end)
    for child, last in child_since.items():
        add_period(children, child, *last, end, start, end)

    utc = lambda t: t.replace(tzinfo=dt.timezone.utc)
    got = {(r["component_id"], r["day"]): (r["ok_us"], r["ko_us"], r["unknown_us"]) for r in availability.daily_availability(spark, base, utc(start), utc(end), 500).collect()}
    assert got == {key: (t["OK"], t["KO"], t["UNKNOWN"]) for key, t in components.items()}
    got = {tuple(r)[:3]: r["ko_us"] for r in availability.ko_duration_by_child(spark, base, utc(start), utc(end), 500).collect()}
    assert got == {key: t["KO"] for key, t in children.items() if t["KO"]}

"""Every plan on the odd tables (nulls, copies, repeated keys) against brute force."""

import datetime as dt
from collections import defaultdict

import pytest

from pulsefold.plans import archive, health, ingest, registry, text, windows
from sequential_fold import fold, rows_to_state

US = 1_000_000
CHUNK = 5000  # small chunks, so hot keys span several of them


def micros(t):
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() * US) if t.tzinfo is None else int(t.timestamp() * US)


@pytest.fixture(scope="module")
def base(odd_dir):
    return odd_dir


@pytest.fixture(scope="module")
def reports(spark, base):
    return [r.asDict() for r in ingest.decode_reports(spark, base).collect()]


@pytest.fixture(scope="module")
def keyed(reports):
    return [r for r in reports if r["component_id"] is not None]


@pytest.fixture(scope="module")
def seeds(spark, base):
    rows = registry.registry_entries(spark, base).collect()
    by = defaultdict(list)
    for r in rows:
        by[r["component_id"]].append((r["position"], r["subcomponent_id"]))
    return {k: ("UNKNOWN", tuple((sid, "UNKNOWN") for _, sid in sorted(v))) for k, v in by.items()}


def window_of(r):
    return (r["component_id"], micros(r["ts"]) // (30 * US) * (30 * US))


def test_records_and_rejects_partition_the_log(spark, base, reports):
    recs = ingest.read_report_records(spark, base).collect()
    rejects = ingest.report_rejects(spark, base).collect()
    keys = {(r["partition"], r["seq"]) for r in recs}
    assert len(keys) == len(recs)
    good = {(r["partition"], r["seq"]) for r in reports}
    bad = {(r["partition"], r["seq"]) for r in rejects}
    assert len(good) == len(reports) and len(bad) == len(rejects)
    assert not good & bad and good | bad == keys
    counts = {r["reason"]: r["n_records"] for r in ingest.reject_reason_counts(spark, base).collect()}
    expect = defaultdict(int)
    for r in rejects:
        expect[r["reason"]] += 1
    assert counts == dict(expect)


def test_canonical_records_decode_back(spark, base, reports):
    from pulsefold.functions.codec import with_report_fields

    canon = ingest.canonical_report_records(spark, base)
    back = {(r["partition"], r["seq"]): (r["subcomponent_id"], r["status"]) for r in with_report_fields(canon).collect()}
    assert back == {(r["partition"], r["seq"]): (r["subcomponent_id"], r["status"]) for r in reports}


def test_component_health_and_history(spark, base, keyed):
    final, hist = fold(keyed)
    got = {r["component_id"]: rows_to_state(r) for r in health.component_health(spark, base, CHUNK).collect()}
    assert got == final
    gh = {(r["component_id"], r["seq"]): rows_to_state(r) for r in health.component_status_history(spark, base, CHUNK).collect()}
    assert gh == hist


def test_status_transitions_and_ko_episodes(spark, base, keyed):
    _, hist = fold(keyed)
    by = defaultdict(list)
    for (k, seq), st in hist.items():
        by[k].append((seq, st[0]))
    ts = {(r["component_id"], r["seq"]): r["ts"] for r in keyed}
    trans, episodes = set(), set()
    for k, rows in by.items():
        prev = "UNKNOWN"
        start = None
        for seq, s in sorted(rows):
            if s != prev:
                trans.add((k, seq, prev, s))
            if s == "KO" and prev != "KO":
                start = seq
            if s != "KO" and prev == "KO":
                episodes.add((k, start, seq))
            prev = s
        if prev == "KO":
            episodes.add((k, start, None))
    got = {(r["component_id"], r["seq"], r["from_status"], r["to_status"]) for r in health.status_transitions(spark, base, CHUNK).collect()}
    assert got == trans
    eps = health.ko_episodes(spark, base, CHUNK).collect()
    assert {(r["component_id"], r["start_seq"], r["end_seq"]) for r in eps} == episodes
    for r in eps:
        assert r["start_ts"] == ts[(r["component_id"], r["start_seq"])]


def test_held_status_components(spark, base, keyed):
    final, _ = fold(keyed)
    expect = {}
    for k, (parent, kids) in final.items():
        ss = [s for _, s in kids]
        if "KO" not in ss and "UNKNOWN" not in ss and None in ss:
            expect[k] = (parent, ss.count(None))
    got = {r["component_id"]: (r["component_status"], r["n_null_children"]) for r in health.held_status_components(spark, base, CHUNK).collect()}
    assert got == expect


def test_child_level_queries(spark, base, keyed):
    by = defaultdict(list)
    for r in keyed:
        by[(r["component_id"], r["subcomponent_id"])].append(r)
    latest = {}
    changes = {}
    for k, rows in by.items():
        rows.sort(key=lambda r: r["seq"])
        latest[k] = (rows[-1]["status"], rows[0]["seq"], rows[-1]["seq"], len(rows))
        changes[k] = (len(rows), sum(1 for a, b in zip(rows, rows[1:]) if a["status"] != b["status"]))
    got = {(r["component_id"], r["subcomponent_id"]): (r["status"], r["first_seq"], r["last_seq"], r["n_reports"])
           for r in health.latest_child_status(spark, base).collect()}
    assert got == latest
    got = {(r["component_id"], r["subcomponent_id"]): (r["n_reports"], r["n_changes"])
           for r in health.child_status_changes(spark, base, CHUNK).collect()}
    assert got == changes


def test_out_of_order_and_reopened(spark, base, keyed):
    by = defaultdict(list)
    for r in keyed:
        by[r["component_id"]].append(r)
    ooo, reopen = {}, defaultdict(list)
    for k, rows in by.items():
        rows.sort(key=lambda r: r["seq"])
        mx, mw = None, None
        for r in rows:
            if mx is not None and r["ts"] < mx:
                ooo[(k, r["seq"])] = micros(mx) - micros(r["ts"])
            w = window_of(r)[1]
            if mw is not None and mw > w:
                reopen[(k, w)].append(r["seq"])
            mx = r["ts"] if mx is None else max(mx, r["ts"])
            mw = w if mw is None else max(mw, w)
    got = {(r["component_id"], r["seq"]): r["lag_us"] for r in health.out_of_order_reports(spark, base, CHUNK).collect()}
    assert got == ooo
    got = {(r["component_id"], micros(r["window_start"])): (r["first_reopen_seq"], r["n_late_reports"])
           for r in windows.reopened_windows(spark, base, chunk_size=CHUNK).collect()}
    assert got == {k: (min(v), len(v)) for k, v in reopen.items()}


def test_windowed_health_and_changelog(spark, base, keyed):
    final, hist = fold(keyed, group=window_of)
    got = {(r["component_id"], micros(r["window_start"])): rows_to_state(r) for r in windows.windowed_health(spark, base, CHUNK).collect()}
    assert got == final
    log = windows.windowed_health_changelog(spark, base, CHUNK).collect()
    gh = {((r["component_id"], micros(r["window_start"])), r["seq"]): rows_to_state(r) for r in log}
    assert gh == hist


def test_commit_coalesced_changelog(spark, base, keyed):
    _, hist = fold(keyed, group=window_of)
    by = defaultdict(list)
    for r in keyed:
        by[r["component_id"]].append(r)
    last = {}
    for k, rows in by.items():
        rows.sort(key=lambda r: r["seq"])
        arr = None
        for r in rows:
            arr = r["ts"] if arr is None else max(arr, r["ts"])
            commit_end = micros(arr) // (30 * US) * (30 * US) + 30 * US
            g = window_of(r)
            last[(g, commit_end)] = r["seq"]
    expect = {(g, ce): (seq, hist[(g, seq)]) for (g, ce), seq in last.items()}
    got = {((r["component_id"], micros(r["window_start"])), micros(r["commit_end"])): (r["seq"], rows_to_state(r))
           for r in windows.commit_coalesced_changelog(spark, base, chunk_size=CHUNK).collect()}
    assert got == expect


def test_late_report_filter(spark, base, keyed):
    by = defaultdict(list)
    for r in keyed:
        by[r["partition"]].append(r)
    late = set()
    for p, rows in by.items():
        rows.sort(key=lambda r: r["seq"])
        st = None
        for r in rows:
            if st is not None and window_of(r)[1] + 30 * US <= micros(st) - 24 * 3600 * US:
                late.add((p, r["seq"]))
            st = r["ts"] if st is None else max(st, r["ts"])
    got = {(r["partition"], r["seq"]) for r in windows.late_report_filter(spark, base, chunk_size=CHUNK).collect()}
    assert got == late


def test_seeded_health_and_registry_views(spark, base, keyed, reports, seeds):
    final, _ = fold(keyed, seeds=seeds)
    got = {r["component_id"]: rows_to_state(r) for r in registry.seeded_health(spark, base, CHUNK).collect()}
    assert got == final
    got = {r["component_id"]: (r["component_status"], tuple((c["subcomponent_id"], c["status"]) for c in r["subcomponents"]))
           for r in registry.seed_components(spark, base).collect()}
    assert got == seeds
    unseeded = {(r["partition"], r["seq"]) for r in reports if r["component_id"] not in seeds}
    assert {(r["partition"], r["seq"]) for r in registry.unseeded_reports(spark, base).collect()} == unseeded
    reporting = {r["component_id"] for r in reports}
    assert {r["component_id"]: r["n_children"] for r in registry.idle_seeds(spark, base).collect()} == {
        k: len(v[1]) for k, v in seeds.items() if k not in reporting
    }
    ids = defaultdict(set)
    for r in keyed:
        ids[r["component_id"]].add(r["subcomponent_id"])
    silent = set()
    for k, (_, kids) in seeds.items():
        if k not in ids:
            continue
        seen = set()
        for i, (sid, _) in enumerate(kids):
            if sid is None or sid in seen or sid not in ids[k]:
                silent.add((k, i, sid))
            if sid is not None:
                seen.add(sid)
    assert {(r["component_id"], r["position"], r["subcomponent_id"]) for r in registry.silent_children(spark, base).collect()} == silent
    unexpected = {}
    for r in sorted(keyed, key=lambda r: r["seq"]):
        k = r["component_id"]
        if k in seeds and r["subcomponent_id"] not in {s for s, _ in seeds[k][1] if s is not None}:
            f, n = unexpected.get((k, r["subcomponent_id"]), (r["seq"], 0))
            unexpected[(k, r["subcomponent_id"])] = (f, n + 1)
    got = {(r["component_id"], r["subcomponent_id"]): (r["first_seq"], r["n_reports"]) for r in registry.unexpected_children(spark, base).collect()}
    assert got == unexpected


def test_unseeded_key_summary(spark, base, reports, seeds):
    by = defaultdict(list)
    for r in reports:
        if r["component_id"] not in seeds:
            by[r["component_id"]].append(r)
    expect = {k: (len(v), min(r["seq"] for r in v), max(r["seq"] for r in v), len({r["subcomponent_id"] for r in v}))
              for k, v in by.items()}
    got = {r["component_id"]: (r["n_reports"], r["first_seq"], r["last_seq"], r["n_children"])
           for r in registry.unseeded_key_summary(spark, base).collect()}
    assert got == expect


def test_registry_issues(spark, base):
    entries = {(r["component_id"], r["position"]): r["subcomponent_id"] for r in registry.registry_entries(spark, base).collect()}
    expect = {}
    for (c, p), sid in entries.items():
        if sid is None:
            expect[(c, p)] = "null_id"
        elif any(c2 == c and p2 < p and s2 == sid for (c2, p2), s2 in entries.items()):
            expect[(c, p)] = "repeated_id"
        elif sid != sid.strip(" \t\n\r\x0b\x0c"):
            expect[(c, p)] = "padded_id"
    got = {(r["component_id"], r["position"]): r["issue"] for r in registry.registry_issues(spark, base).collect()}
    assert got == expect


def test_near_misses(spark, base, keyed, seeds):
    counts = defaultdict(int)
    for r in keyed:
        counts[r["component_id"]] += 1
    expect = set()
    for k, n in counts.items():
        if k in seeds:
            continue
        for reg in seeds:
            if k.strip().lower() == reg.strip().lower():
                expect.add((k, reg, n))
    got = {(r["component_id"], r["registered_id"], r["n_reports"]) for r in registry.near_miss_keys(spark, base).collect()}
    assert got == expect


def test_archive(spark, base):
    comps = ingest.decode_components(spark, base).collect()
    rejects = ingest.snapshot_rejects(spark, base).collect()
    assert not {(r["partition"], r["seq"]) for r in comps} & {(r["partition"], r["seq"]) for r in rejects}
    latest = {}
    for r in comps:
        if r["record_key"] is None:
            continue
        if r["record_key"] not in latest or r["seq"] > latest[r["record_key"]]["seq"]:
            latest[r["record_key"]] = r
    got = {r["component_id"]: (r["seq"], rows_to_state(r)) for r in archive.latest_archived_state(spark, base).collect()}
    assert got == {k: (r["seq"], rows_to_state(r)) for k, r in latest.items()}
    bad = set()
    for r in comps:
        ss = [c["status"] for c in r["subcomponents"]]
        v = "KO" if "KO" in ss else "UNKNOWN" if "UNKNOWN" in ss else "OK" if all(s == "OK" for s in ss) else None
        if v is not None and v != r["component_status"]:
            bad.add((r["partition"], r["seq"], v))
    got = {(r["partition"], r["seq"], r["verdict"]) for r in archive.archive_rollup_check(spark, base).collect()}
    assert got == bad
    failing = {(k, i, c["subcomponent_id"]) for k, r in latest.items() for i, c in enumerate(r["subcomponents"]) if c["status"] == "KO"}
    got = {(r["component_id"], r["position"], r["subcomponent_id"]) for r in archive.failing_children_in_archive(spark, base).collect()}
    assert got == failing


def test_warm_start(spark, base, keyed, reports):
    latest = {r["component_id"]: rows_to_state(r) for r in archive.latest_archived_state(spark, base).collect()}
    final, _ = fold(keyed, seeds=latest)
    got = {r["component_id"]: rows_to_state(r) for r in archive.warm_start_health(spark, base, CHUNK).collect()}
    assert got == final
    n = defaultdict(int)
    for r in reports:
        n[r["component_id"]] += 1
    got = {r["component_id"]: (r["archived_status"], r["current_status"], r["changed"], r["n_reports"])
           for r in archive.status_drift_since_archive(spark, base, CHUNK).collect()}
    assert got == {k: (v[0], final[k][0], v[0] != final[k][0], n.get(k, 0)) for k, v in latest.items()}


def test_text_topic(spark, base):
    raw = text.text_topic(spark, base).collect()
    bad = {}
    for r in raw:
        def invalid(b):
            if b is None:
                return False
            try:
                bytes(b).decode("utf-8")
                return False
            except UnicodeDecodeError:
                return True
        if invalid(r["key"]) or invalid(r["value"]):
            bad[(r["partition"], r["offset"])] = (invalid(r["key"]), invalid(r["value"]))
    got = {(r["partition"], r["offset"]): (r["bad_key"], r["bad_value"]) for r in text.text_encoding_errors(spark, base).collect()}
    assert got == bad
    up = text.uppercase_text(spark, base).collect()
    assert len(up) == len({(r["partition"], r["offset"]) for r in raw})
    values = {(r["partition"], r["offset"]): r["value"] for r in raw}
    for r in up:
        v = values[(r["partition"], r["offset"])]
        expect = None if v is None else bytes(v).decode("utf-8", "replace").upper()
        assert r["value"] == expect


def test_redelivered_records(spark, base):
    raw = ingest.report_topic(spark, base).collect()
    groups = defaultdict(set)
    for r in raw:
        k = None if r["key"] is None else bytes(r["key"])
        v = None if r["value"] is None else bytes(r["value"])
        groups[(r["partition"], k, v, r["timestamp"])].add(r["offset"])
    expect = {(p, min(o)): (None if k is None else k.decode("utf-8", "replace"), len(o))
              for (p, k, v, t), o in groups.items() if len(o) >= 2}
    got = {(r["partition"], r["first_seq"]): (r["key"], r["n_copies"]) for r in ingest.redelivered_records(spark, base).collect()}
    assert got == expect


def test_near_miss_child_ids(spark, base, keyed, seeds):
    counts = defaultdict(int)
    for r in keyed:
        counts[(r["component_id"], r["subcomponent_id"])] += 1
    expect = set()
    for (k, sid), n in counts.items():
        if k not in seeds:
            continue
        seeded = {s for s, _ in seeds[k][1] if s is not None}
        if sid in seeded:
            continue
        for s in seeded:
            if sid.strip().lower() == s.strip().lower():
                expect.add((k, sid, s, n))
    got = {(r["component_id"], r["subcomponent_id"], r["seeded_id"], r["n_reports"])
           for r in registry.near_miss_child_ids(spark, base).collect()}
    assert got == expect

"""Property tests: the Spark fold equals a sequential fold on random reports,
including null statuses, null and unexpected children and tiny chunks."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pulsefold.operators.fold import table_seeds
from pulsefold.plans.health import health_of, history_of
from pulsefold.plans.windows import health_per_window
from sequential_fold import fold, rows_to_state

SCHEMA = "component_id string, subcomponent_id string, status string, ts timestamp, seq bigint, partition int"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Made-up reports: a few components, children and statuses (null included).
report = st.tuples(
    st.sampled_from(["c1", "c2", "c3"]),
    st.sampled_from(["subcomponent1", "subcomponent2", "subcomponent3", "subcomponent4", "Subcomponent1", "x ", None]),
    st.sampled_from(["OK", "KO", "UNKNOWN", None]),
    st.integers(min_value=0, max_value=120),
)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    data = [(c, s, v, EPOCH + dt.timedelta(seconds=t), i * 3, 0) for i, (c, s, v, t) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(3), [
        {"component_id": c, "subcomponent_id": s, "status": v, "seq": i * 3, "t": t} for i, (c, s, v, t) in enumerate(rows)
    ]


@SETTINGS
@given(st.lists(report, min_size=1, max_size=40), st.sampled_from([2, 7, 1 << 20]))
def test_all_time_fold(spark, rows, chunk):
    df, plain = frame(spark, rows)
    from pulsefold.operators.fold import default_seeds

    seeds = default_seeds(chunk_size=chunk)
    final, hist = fold(plain)
    assert {r["component_id"]: rows_to_state(r) for r in health_of(df, seeds).collect()} == final
    got = {(r["component_id"], r["seq"]): rows_to_state(r) for r in history_of(df, seeds).collect()}
    assert got == hist


@SETTINGS
@given(st.lists(report, min_size=1, max_size=40), st.sampled_from([2, 1 << 20]))
def test_windowed_fold(spark, rows, chunk):
    df, plain = frame(spark, rows)
    final, _ = fold(plain, group=lambda r: (r["component_id"], r["t"] // 30))
    got = {(r["component_id"], int((r["window_start"] - dt.datetime(1970, 1, 1)).total_seconds()) // 30): rows_to_state(r)
           for r in health_per_window(df, chunk_size=chunk).collect()}
    assert got == final


@SETTINGS
@given(st.lists(report, min_size=1, max_size=40), st.sampled_from([3, 1 << 20]))
def test_seeded_fold_with_dirty_seeds(spark, rows, chunk):
    df, plain = frame(spark, rows)
    # Made-up seeds: a repeated id, a null id, a null parent and a KO child.
    seed_rows = [
        ("c1", "UNKNOWN", [("subcomponent1", "UNKNOWN"), ("subcomponent1", "UNKNOWN"), (None, "UNKNOWN")]),
        ("c2", None, [("subcomponent2", "KO"), ("subcomponent3", None)]),
        ("c9", "OK", []),
    ]
    table = spark.createDataFrame(
        seed_rows,
        "component_id string, component_status string, subcomponents array<struct<subcomponent_id:string,status:string>>",
    )
    seeds = {k: (p, tuple(tuple(c) for c in kids)) for k, p, kids in seed_rows}
    final, _ = fold(plain, seeds=seeds)
    got = {r["component_id"]: rows_to_state(r) for r in health_of(df, table_seeds(table, chunk)).collect()}
    assert got == final

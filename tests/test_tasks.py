"""How reports are dealt over tasks: large components are spread, and rows move no more often than they must."""

from pyspark.sql import functions as F

from pulsefold.operators.fold import annotate, default_seeds, final_states, table_seeds
from pulsefold.plans.health import component_status_history, fold_input, history_of, ko_alerts, parents_of
from pulsefold.plans.windows import with_arrival
from pulsefold.schema import TOPIC_SCHEMA
from pulsefold.session import materialize
from pulsefold.sources.topics import distinct_records


def reports(spark, n=64):
    return spark.range(n).select(
        F.lit("a").alias("component_id"), F.lit("x").alias("subcomponent_id"), F.lit("OK").alias("status"), F.col("id").alias("seq"),
        F.timestamp_seconds("id").alias("ts"), F.lit(0).alias("partition"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_components_reports_meet_their_seed_in_many_tasks(spark):
    old = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    seed = spark.createDataFrame([("a", "UNKNOWN", [(None, "OK"), ("x", "KO"), ("x", "OK")]), ("b", "OK", [])],
                                 "component_id string, component_status string, subcomponents array<struct<subcomponent_id:string,status:string>>")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        out = annotate(materialize(reports(spark)), ["component_id"], table_seeds(seed, chunk_size=4))
        rows = out.select("_slot", "_init", "_s_ko", "_n_seed", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert len(rows) == 64 and {tuple(r)[:4] for r in rows} == {(1, 1, 1, 3)}
    assert len({r["task"] for r in rows}) > 1


def test_arrival_times_take_one_shuffle_of_the_reports(spark):
    arrived = with_arrival(materialize(reports(spark)), chunk_size=8, tasks=3)
    assert plan(arrived).count("REPARTITION_BY_NUM") == 1
    assert arrived.filter("arrival = ts").count() == 64


def test_copies_are_sorted_once(spark):
    twice = reports(spark).union(reports(spark))
    once = distinct_records(twice, tasks=3)
    assert plan(once).count("Sort [") == 1
    assert once.count() == 64


def write_reports(spark, base):
    """A small status topic in which records come twice and some have no key, no status or no valid payload."""
    value = F.when(F.col("id") % 11 == 0, "{").otherwise(F.to_json(F.struct(
        F.concat(F.lit("child"), F.col("id") % 5).alias("subcomponentId"), F.get(F.array(*map(F.lit, ("OK", "OK", "KO", None))), (F.col("id") * 7 % 4).cast("int")).alias("subcomponentStatus"))))
    rows = spark.range(120).select(
        F.when(F.col("id") % 13 != 0, F.concat(F.lit("component"), F.col("id") % 3)).cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit("status").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"), F.lit(0).alias("timestampType"))
    rows.union(rows.filter("offset % 4 = 0")).select(TOPIC_SCHEMA.names).write.parquet(f"{base}/report_log.parquet")
    return str(base)


def test_the_history_moves_reports_once(spark, tmp_path):
    base = write_reports(spark, tmp_path)
    history = component_status_history(spark, base, chunk_size=16)
    assert "REPARTITION" not in plan(history)
    dealt = annotate(fold_input(spark, base, 16), ["component_id"], default_seeds(chunk_size=16), dealt=True)
    assert "Exchange" not in plan(dealt.groupBy("component_id", "_chunk", "subcomponent_id").count())
    again = history_of(fold_input(spark, base), default_seeds(chunk_size=16))
    assert sorted(history.collect()) == sorted(again.collect())
    assert history.count() == sum(i % 11 != 0 and i % 13 != 0 for i in range(120))


def test_alerts_and_states_leave_dealt_reports_in_place(spark):
    seed = spark.createDataFrame([("a", "KO", [(None, "OK"), ("x", None), ("x", "OK")]), ("b", "OK", []), ("idle", None, [])],
                                 "component_id string, component_status string, subcomponents array<struct<subcomponent_id:string,status:string>>")
    pick = lambda *values: F.get(F.array(*map(F.lit, values)), (F.hash("id") % 4 + 4).cast("int") % 4)
    rows = materialize(reports(spark).withColumn("id", F.col("seq")).withColumns({
        "component_id": F.when(F.col("id") % 3 > 0, "a").otherwise(F.when(F.col("id") % 5 > 0, "b").otherwise("unknown")),
        "subcomponent_id": F.when(F.col("id") % 16 != 9, F.concat(F.lit("x"), F.when(F.col("id") % 2 > 0, (F.col("id") % 7).cast("string")).otherwise(""))),
        "status": F.when(F.col("id") < 60, pick("OK", "KO", "OK", None))}).drop("id"))
    seeds = table_seeds(seed, chunk_size=8)
    dealt = materialize(rows.withColumn("_chunk", F.floor(F.col("seq") / 8)).repartition(5, "component_id", "_chunk"), dealt=True)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many reports
        moved, kept = annotate(rows, ["component_id"], seeds), annotate(dealt, ["component_id"], seeds, dealt=True)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "REPARTITION" not in plan(parents_of(kept, dealt=True))
    assert "Exchange" not in plan(kept.groupBy("component_id", "_chunk", "subcomponent_id").count())
    in_order = lambda df: sorted(map(repr, df.collect()))
    assert in_order(ko_alerts(kept, seeds, dealt=True)) == in_order(ko_alerts(moved, seeds)) != []
    states = in_order(final_states(kept, ["component_id"], seeds, dealt=True))
    assert states == in_order(final_states(moved, ["component_id"], seeds)) and len(states) == 3

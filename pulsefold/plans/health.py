"""All-time component health: the fold over every report of a component.

Each component starts from the default component (parent UNKNOWN, children
subcomponent1..3 all UNKNOWN) and folds its reports in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.status import any_status

from pulsefold.functions.codec import component_json
from pulsefold.operators.fold import ChildLists, Seeds, annotate, child_lists, default_seeds, final_states, with_children, with_parent
from pulsefold.operators.scan import DEFAULT_CHUNK_SIZE, Running, running, tasks_for, with_chunk
from pulsefold.plans.ingest import decode_reports
from pulsefold.session import materialize

KEY = ["component_id"]
HISTORY_COLUMNS = ["component_id", "seq", "ts", "component_status", "subcomponents"]


def keyed_reports(spark: SparkSession, base: str) -> DataFrame:
    """Valid reports with a non-null key: the input of every fold.

    Materialized once, for plans that read them from several branches: decoding
    the payloads is the most expensive step.
    """
    return materialize(fold_input(spark, base))


def fold_input(spark: SparkSession, base: str, chunk_size: int | None = None) -> DataFrame:
    """The same reports for plans that hand them straight to the fold, which keeps its own copy.

    With ``chunk_size``, they are dealt by component and chunk already."""
    return decode_reports(spark, base, chunk_size).filter(F.col("component_id").isNotNull())


def health_of(reports: DataFrame, seeds: Seeds | None = None) -> DataFrame:
    """Final all-time state per component of ``reports``."""
    seeds = seeds or default_seeds()
    return final_states(materialize(reports), KEY, seeds)


def component_health(spark: SparkSession, base: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    return health_of(fold_input(spark, base), default_seeds(chunk_size=chunk_size))


def history_of(reports: DataFrame, seeds: Seeds | None = None, children: bool = True, dealt: bool = False) -> DataFrame:
    """The state right after each report: one row per report. ``dealt`` reports (see :func:`fold_input`) don't move again."""
    seeds = seeds or default_seeds()
    annot = annotate(reports, KEY, seeds, dealt=dealt)
    if not children:
        return with_parent(annot, KEY, dealt=dealt).select("component_id", "seq", "ts", "component_status")
    lists = child_lists(annot, KEY, seeds)
    return with_children(annot, with_parent(annot, KEY, lists, dealt=dealt), KEY, seeds, lists, ["ts", "component_status"]).select(HISTORY_COLUMNS)


def component_status_history(spark: SparkSession, base: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    return history_of(fold_input(spark, base, chunk_size), default_seeds(chunk_size=chunk_size), dealt=True)


def parent_history(spark: SparkSession, base: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Parent status right after each report, with the status before it (no child lists)."""
    return parents_of(annotate(fold_input(spark, base), KEY, default_seeds(chunk_size=chunk_size)))


def parents_of(annot: DataFrame, *extra: str, lists: ChildLists | None = None, dealt: bool = False) -> DataFrame:
    """Parent status right after and before each annotated report, with ``extra`` columns of it."""
    return with_parent(annot, KEY, lists, dealt=dealt).select(
        "component_id", "seq", "ts", "subcomponent_id", "component_status", "from_status", "_chunk", *extra, *(lists.columns if lists else []))


def status_transitions(spark: SparkSession, base: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Every change of a component's parent status, with the report that caused it."""
    h = parent_history(spark, base, chunk_size)
    return h.filter(~F.col("component_status").eqNullSafe(F.col("from_status"))).select(
        "component_id", "seq", "ts", "from_status", F.col("component_status").alias("to_status")
    )


def ko_episodes(spark: SparkSession, base: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Maximal runs of KO parent status, with the reports that opened and closed them.

    Runs open and close alternately, so the n-th opening pairs with the n-th
    closing of a component; numbering them is a chunked running count.
    """
    h = parent_history(spark, base, chunk_size)
    is_ko = F.col("component_status") == "KO"
    was_ko = F.col("from_status") == "KO"
    edges = materialize(h.filter(is_ko != was_ko).select(
        "component_id", "seq", "ts", "_chunk", is_ko.alias("_opens")
    ))
    edges = running(edges, KEY, "seq", [Running("_n", F.col("_opens").cast("int"), "sum")], tasks=tasks_for(edges))
    opens = edges.filter("_opens").select("component_id", "_n", F.col("seq").alias("start_seq"), F.col("ts").alias("start_ts"))
    closes = edges.filter(~F.col("_opens")).select("component_id", "_n", F.col("seq").alias("end_seq"), F.col("ts").alias("end_ts"))
    return opens.join(closes, ["component_id", "_n"], "left").select(
        "component_id", "start_seq", "start_ts", "end_seq", "end_ts"
    )


def ko_alerts(annot: DataFrame, seeds: Seeds, dealt: bool = False) -> DataFrame:
    """An alert for every change of a component to or from KO, with the child that caused it
    and, where it became KO, the children that fail right after that report."""
    lists = child_lists(annot, KEY, seeds)
    changes = parents_of(annot, lists=lists, dealt=dealt).filter(
        ~F.col("component_status").eqNullSafe(F.col("from_status")) & ((F.col("component_status") == "KO") | (F.col("from_status") == "KO")))
    alerts = materialize(changes.select(
        "component_id", "seq", "_chunk", *lists.columns, "ts", F.when(F.col("component_status") == "KO", "opened").otherwise("closed").alias("alert"),
        F.col("component_status").alias("new_status"), F.col("subcomponent_id").alias("caused_by")))
    # Child lists are only built where a component became KO.
    opened = with_children(annot, alerts.filter("alert = 'opened'"), KEY, seeds, lists, ["ts", "alert", "new_status", "caused_by"])
    failing = F.transform(F.filter("subcomponents", lambda c: c["status"] == "KO"), lambda c: c["subcomponent_id"])
    none = F.array().cast("array<string>")
    return opened.withColumn("failing_children", failing).drop("subcomponents").unionByName(
        alerts.filter("alert = 'closed'").drop("_chunk", *lists.columns).withColumn("failing_children", none)).select(
        "component_id", "seq", "ts", "alert", "new_status", "caused_by", "failing_children")


def latest_child_status(spark: SparkSession, base: str) -> DataFrame:
    """Last-arrived status of every reported child, with report count and first/last arrival."""
    return keyed_reports(spark, base).groupBy("component_id", "subcomponent_id").agg(
        F.max_by("status", "seq").alias("status"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("n_reports"),
    )


def held_status_components(spark: SparkSession, base: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Components whose final parent is held because null child statuses leave it undecided."""
    h = component_health(spark, base, chunk_size)
    kids = F.col("subcomponents")
    return h.filter(
        ~any_status(kids, "KO") & ~any_status(kids, "UNKNOWN")
        & F.exists(kids, lambda c: c["status"].isNull())
    ).select(
        "component_id",
        "component_status",
        F.size(F.filter(kids, lambda c: c["status"].isNull())).alias("n_null_children"),
    )


def out_of_order_reports(spark: SparkSession, base: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Reports whose time is earlier than a report of the same component that arrived before."""
    r = with_chunk(keyed_reports(spark, base).select("component_id", "seq", "ts"), "seq", chunk_size)
    r = running(r, KEY, "seq", [Running("max_earlier_ts", F.col("ts"), "max")], inclusive=False)
    return r.filter(F.col("ts") < F.col("max_earlier_ts")).select(
        "component_id",
        "seq",
        "ts",
        "max_earlier_ts",
        (F.unix_micros("max_earlier_ts") - F.unix_micros("ts")).alias("lag_us"),
    )


def child_status_changes(spark: SparkSession, base: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """How often each child's reported status changes (null equals null)."""
    keys = ["component_id", "subcomponent_id"]
    r = with_chunk(keyed_reports(spark, base).select(*keys, "seq", "status"), "seq", chunk_size)
    r = running(r, keys, "seq", [Running("_prev", F.struct("status"), "last")], inclusive=False)
    changed = F.col("_prev").isNotNull() & ~F.col("_prev.status").eqNullSafe(F.col("status"))
    return r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_reports"), F.sum(changed.cast("long")).alias("n_changes")
    )


def encode_health_records(spark: SparkSession, base: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Each component's all-time health as a keyed JSON record of the wire format."""
    h = component_health(spark, base, chunk_size)
    return h.select(
        F.col("component_id").alias("key"),
        component_json("component_id", "component_status", "subcomponents").alias("value"),
    )

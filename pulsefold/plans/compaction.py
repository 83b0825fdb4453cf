"""Shrink the report topic to the records that still rebuild every component's health.

A component's children are rebuilt from each child's first report, which gives
its place in the list, and its last one, which gives its status. That is all
where the children decide the parent status. Where they leave it undecided, it
is held from the last report that decided it: what each child said by then is
kept as well, and so is every later report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.status import rollup_status
from pulsefold.operators.fold import annotate, default_seeds, final_states, with_parent
from pulsefold.operators.scan import DEFAULT_CHUNK_SIZE
from pulsefold.plans.health import fold_input
from pulsefold.plans.ingest import report_topic
from pulsefold.session import materialize, run_folder
from pulsefold.sources.sinks import write_table
from pulsefold.sources.topics import distinct_records

KEY = ["component_id"]
COLUMNS = ["partition", "seq", "component_id", "subcomponent_id", "status", "ts"]


def needed_reports(reports: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """The reports that give the same health as all of them, also once the same further reports follow."""
    seeds = default_seeds(chunk_size=chunk_size)
    annot = annotate(reports, KEY, seeds)
    held = final_states(annot, KEY, seeds).filter(rollup_status("subcomponents").isNull()).select(*KEY)
    decided = materialize(with_parent(annot.join(held, KEY, "left_semi"), KEY, tasks=0).filter("_verdict is not null").groupBy(*KEY).agg(
        F.max("seq").alias("decided")))
    rows = annot.select(*COLUMNS).join(decided, KEY, "left")
    by_then = F.max(F.when(F.col("seq") <= F.col("decided"), F.col("seq")))
    ends = rows.groupBy(*KEY, "subcomponent_id").agg(F.array(F.min("seq"), F.max("seq"), by_then).alias("ends")).select(
        *KEY, F.explode(F.array_distinct(F.array_compact("ends"))).alias("seq"), F.lit(True).alias("end"))
    return rows.join(ends, [*KEY, "seq"], "left").filter("end or seq > decided").select(*COLUMNS)


def write_compacted_topic(topic: DataFrame, kept: DataFrame, path: str) -> None:
    """Write the records of the `kept` reports as a topic dump, unchanged and in order.

    Files follow each other by partition and offset, so that a long partition is spread over several.
    """
    places = kept.select("partition", F.col("seq").alias("offset"))
    records = distinct_records(topic.join(places, ["partition", "offset"], "left_semi").select(topic.columns), seq_col="offset")
    write_table(records.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset"), path, mode="errorifexists")


def report_compaction_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the compacted report topic to `path` (by default a folder of this run) and return its reports."""
    kept = materialize(needed_reports(fold_input(spark, base)))
    write_compacted_topic(report_topic(spark, base), kept, path or f"{run_folder(spark, 'report_compaction_job')}/report_log.parquet")
    return kept

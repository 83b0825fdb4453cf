"""The published health topic as a history: one state per component and publishing tick.

Tasks that got none of a component's reports publish a stub of it at every tick. A real
state always counts more than a stub and a later one more than an earlier one, so the
order in which records are read doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsefold.functions.codec import with_component_fields
from pulsefold.functions.status import all_status
from pulsefold.plans.windows import utc_day, window_start
from pulsefold.sources.topics import stream_topic, to_records


def keep_best(rows: DataFrame, out_dir: str, table: str, keys: list[str], rank: Column, batch_id: int) -> None:
    """Keep the highest ranked row of each key in a table that is stored by ``day``.

    What each batch brings is kept in ``<table>_parts``. The days that it touches are built again from these
    parts, so a batch that is given again, or that was cut short, leaves no trace.
    """
    spark = rows.sparkSession
    best = lambda df: df.groupBy(*keys, "day").agg(F.max_by(F.struct(*(c for c in df.columns if c not in (*keys, "day"))), rank).alias("_row")).select(*keys, "_row.*", "day")
    parts = f"{out_dir}/{table}_parts"
    best(rows).write.mode("overwrite").partitionBy("day").parquet(f"{parts}/batch_id={batch_id}")
    days = rows.select("day").distinct()
    all_parts = spark.read.schema(rows.schema).parquet(parts)
    best(all_parts.join(F.broadcast(days), "day", "left_semi").select(rows.columns)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{out_dir}/{table}")


def start_health_history_job(spark: SparkSession, source: str, out_dir: str, checkpoint: str, *, tick_seconds: int = 60, fmt: str = "parquet",
                             options: dict | None = None, max_files_per_trigger: int | None = None, trigger_seconds: int = 1) -> StreamingQuery:
    """Read published component records into ``history``, and invalid ones with their reason into ``quarantine``."""
    decoded = with_component_fields(to_records(stream_topic(spark, source, fmt, options, max_files_per_trigger)))

    def write(batch: DataFrame, batch_id: int) -> None:
        invalid = batch.filter("reject_reason is not null").select(
            "partition", "seq", "key", "value", F.col("reject_reason").alias("reason"), utc_day(F.col("ts")).alias("day"))
        keep_best(invalid, out_dir, "quarantine", ["partition", "seq"], F.col("reason"), batch_id)
        tick = window_start(F.col("ts"), tick_seconds)
        stub = F.col("component_status").eqNullSafe(F.lit("UNKNOWN")) & all_status("subcomponents", "UNKNOWN")
        states = batch.filter("reject_reason is null and key is not null").select(
            F.col("key").alias("component_id"), tick.alias("tick"), "component_status", "subcomponents", "seq", (~stub).alias("real"), utc_day(tick).alias("day"))
        keep_best(states, out_dir, "history", ["component_id", "tick"], F.struct("real", "seq"), batch_id)

    return (decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(processingTime=f"{trigger_seconds} seconds").start())

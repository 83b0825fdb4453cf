"""Reading and decoding the status and snapshot topics.

Every job starts here: a topic dump becomes keyed text records, then typed
child reports (or nested components), and anything that is not a valid
payload goes to a quarantine table with a reason instead of stopping the job.

Payloads are decoded before duplicates are removed, so the de-duplicating
shuffle moves narrow decoded rows rather than raw multi-kilobyte payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.codec import (
    report_json,
    utf8_text,
    with_component_fields,
    with_report_fields,
)
from pulsefold.operators.scan import BUCKET, tasks_for, with_chunk
from pulsefold.sources.topics import distinct_records, read_topic, table_path, to_records

REPORT_COLUMNS = ["component_id", "subcomponent_id", "status", "ts", "seq", "partition"]
REJECT_COLUMNS = ["partition", "seq", "key", "value", "reason"]


def report_topic(spark: SparkSession, base: str) -> DataFrame:
    return read_topic(spark, table_path(base, "report_log"))


def snapshot_topic(spark: SparkSession, base: str) -> DataFrame:
    return read_topic(spark, table_path(base, "snapshot_log"))


def read_report_records(spark: SparkSession, base: str) -> DataFrame:
    """Keyed text records of the status topic, one per (partition, offset)."""
    return distinct_records(to_records(report_topic(spark, base))).select(
        "key", "value", "ts", "seq", "partition"
    )


def decoded_reports(records: DataFrame) -> DataFrame:
    """Records with report fields and ``reject_reason`` (null for valid reports)."""
    return with_report_fields(records)


def reports_from_records(records: DataFrame) -> DataFrame:
    """Typed reports of the valid records (no de-duplication)."""
    return (
        decoded_reports(records)
        .filter(F.col("reject_reason").isNull())
        .select(F.col("key").alias("component_id"), "subcomponent_id", "status", "ts", "seq", "partition")
    )


def rejects_from_records(records: DataFrame) -> DataFrame:
    return (
        decoded_reports(records)
        .filter(F.col("reject_reason").isNotNull())
        .select("partition", "seq", "key", "value", F.col("reject_reason").alias("reason"))
    )


def decode_reports(spark: SparkSession, base: str, chunk_size: int | None = None) -> DataFrame:
    """Valid child reports, one per distinct record, statuses normalized.

    With ``chunk_size``, they also have their chunk, and are dealt by component and chunk for the fold."""
    topic = report_topic(spark, base)
    reports = reports_from_records(to_records(topic))
    if chunk_size is None:
        return distinct_records(reports, tasks=tasks_for(topic))
    return distinct_records(with_chunk(reports, "seq", chunk_size), tasks=tasks_for(topic), by=("component_id", BUCKET))


def report_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Status records that are not valid reports, with the reason."""
    return distinct_records(rejects_from_records(to_records(report_topic(spark, base))))


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rejected distinct records per reason."""
    return report_rejects(spark, base).groupBy("reason").agg(F.count(F.lit(1)).alias("n_records"))


def decoded_components(spark: SparkSession, base: str) -> DataFrame:
    recs = to_records(snapshot_topic(spark, base))
    return with_component_fields(recs)


def decode_components(spark: SparkSession, base: str) -> DataFrame:
    """Archived snapshots as nested component rows, one per distinct valid record."""
    d = decoded_components(spark, base).filter(F.col("reject_reason").isNull())
    return distinct_records(
        d.select(
            "partition",
            "seq",
            F.col("key").alias("record_key"),
            "component_id",
            "component_status",
            "subcomponents",
            "ts",
        )
    )


def snapshot_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Archived snapshot records that are not a component object, with the reason."""
    d = decoded_components(spark, base).filter(F.col("reject_reason").isNotNull())
    return distinct_records(d.select("partition", "seq", "key", "value", F.col("reject_reason").alias("reason")))


def canonical_report_records(spark: SparkSession, base: str) -> DataFrame:
    """Every valid report re-encoded as compact canonical JSON, keyed by component."""
    return decode_reports(spark, base).select(
        "partition",
        "seq",
        F.col("component_id").alias("key"),
        report_json("subcomponent_id", "status").alias("value"),
    )


def redelivered_records(spark: SparkSession, base: str) -> DataFrame:
    """Records delivered more than once: same partition, key, value and timestamp at
    two or more distinct offsets."""
    t = report_topic(spark, base)
    # Group on a hash of the payload plus its length: payloads may be large, and
    # the hash keeps the shuffle key narrow.  Equal bytes give equal hashes; the
    # byte length and a second independent hash make a false merge practically
    # impossible.
    return (
        t.select(
            "partition",
            "offset",
            "timestamp",
            "key",
            F.xxhash64("value").alias("_h1"),
            F.sha2(F.coalesce(F.col("value"), F.lit(b"")), 256).alias("_h2"),
            F.col("value").isNull().alias("_vnull"),
            F.length("value").alias("_vlen"),
        )
        .groupBy("partition", "key", "_h1", "_h2", "_vnull", "_vlen", "timestamp")
        .agg(F.min("offset").alias("first_seq"), F.count_distinct("offset").alias("n_copies"))
        .filter(F.col("n_copies") >= 2)
        .select("partition", "first_seq", utf8_text("key").alias("key"), F.col("timestamp").alias("ts"), "n_copies")
    )

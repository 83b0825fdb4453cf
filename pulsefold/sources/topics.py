"""Reading topic dumps (batch or stream) and the component registry.

A topic dump has the shape a topic reader returns (``key`` and ``value`` bytes,
``partition``, ``offset``, ``timestamp`` ...).  The readers use a fixed schema,
never inference, so a parquet folder, a Kafka topic or a stream of files give
the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.codec import utf8_text
from pulsefold.schema import HEADERS_SCHEMA, REGISTRY_SCHEMA, TOPIC_SCHEMA


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Batch read of a topic dump with its fixed schema.

    ``fmt="kafka"`` reads a real topic (``options`` carry the broker and topic, and
    ``path`` is ignored); any file format reads a folder of dumps.
    """
    reader = spark.read
    if fmt == "kafka":
        return reader.format("kafka").options(**(options or {})).load().select(*TOPIC_SCHEMA.names)
    return reader.format(fmt).schema(TOPIC_SCHEMA).options(**(options or {})).load(path)


def stream_topic(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a topic from its earliest record, with the fixed schema."""
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **(options or {})}
        return spark.readStream.format("kafka").options(**opts).load().select(*TOPIC_SCHEMA.names)
    reader = spark.readStream.format(fmt).schema(TOPIC_SCHEMA).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def to_records(topic: DataFrame) -> DataFrame:
    """Keyed text records: key and value decoded as UTF-8 (U+FFFD for bad bytes),
    ``ts`` the record timestamp and ``seq`` the offset (arrival position)."""
    return topic.select(
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        F.col("timestamp").alias("ts"),
        F.col("offset").alias("seq"),
        F.col("partition"),
    )


def distinct_records(df: DataFrame, partition_col: str = "partition", seq_col: str = "seq", tasks: int | None = None,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """One row per record: rows repeating a (partition, offset) are identical copies.

    With ``tasks``, records are dealt over so many, and sorted there only, not also before they move.
    ``by`` names other columns to deal them by, for a caller that needs them together."""
    if tasks:
        df = df.repartition(tasks, *(by or (partition_col, seq_col)))
    return df.dropDuplicates([*by, partition_col, seq_col])


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Record headers that were exported apart from their records."""
    return spark.read.schema(HEADERS_SCHEMA).parquet(path)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)

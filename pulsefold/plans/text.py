"""Free-text records: encoding checks and upper-casing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.codec import is_valid_utf8, utf8_text
from pulsefold.sources.topics import distinct_records, read_topic, table_path


def text_topic(spark: SparkSession, base: str) -> DataFrame:
    return read_topic(spark, table_path(base, "text_log"))


def text_encoding_errors(spark: SparkSession, base: str) -> DataFrame:
    """Records whose key or value is not valid UTF-8 (null and empty are valid)."""
    t = text_topic(spark, base).select(
        "partition", "offset", (~is_valid_utf8("key")).alias("bad_key"), (~is_valid_utf8("value")).alias("bad_value")
    )
    return distinct_records(t.filter(F.col("bad_key") | F.col("bad_value")), seq_col="offset")


def uppercase_records(topic: DataFrame) -> DataFrame:
    """Each record with its value upper-cased (full Unicode mapping, no locale rules)
    and its key kept; both decoded as UTF-8 with U+FFFD for bad bytes."""
    return topic.select(
        utf8_text("key").alias("key"),
        F.upper(utf8_text("value")).alias("value"),
        "partition",
        "offset",
    )


def uppercase_text(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the upper-casing job over the whole text topic."""
    return distinct_records(uppercase_records(text_topic(spark, base)), seq_col="offset")


# Reference SQL (DuckDB, over the text topic registered as a view) for text_encoding_errors.
TEXT_ENCODING_ERRORS_SQL = """
SELECT DISTINCT partition, "offset",
       (key IS NOT NULL AND try(decode(key)) IS NULL) AS bad_key,
       (value IS NOT NULL AND try(decode(value)) IS NULL) AS bad_value
FROM text_log
WHERE (key IS NOT NULL AND try(decode(key)) IS NULL) OR (value IS NOT NULL AND try(decode(value)) IS NULL)
"""

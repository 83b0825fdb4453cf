"""JSON and text codecs of the wire format, as DataFrame transforms.

Decoding is Spark's ``from_json`` against a fixed schema, with a corrupt-record
column: parsing accepts single quotes and unquoted field names, ignores unknown
fields and text after the object, keeps the last of repeated fields and matches
field names case-sensitively.  Invalid payloads are classified rather than
raised, so a job can quarantine them and go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.status import normalize_status
from pulsefold.schema import (
    COMPONENT_JSON_DDL,
    REASON_EMPTY,
    REASON_MALFORMED,
    REASON_MISSING_ID,
    REPORT_JSON_DDL,
)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
}


def utf8_text(c) -> Column:
    """Bytes to text, each invalid UTF-8 sequence replaced by U+FFFD; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast("string"))


def is_valid_utf8(c) -> Column:
    """True when the bytes are valid UTF-8 (null and empty count as valid)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.is_valid_utf8(c.cast("string")), F.lit(True))


def parse_report(value) -> Column:
    """Parse a report payload into ``struct<subcomponentId, subcomponentStatus, _corrupt_record>``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.from_json(value, REPORT_JSON_DDL, JSON_OPTIONS)


def parse_component(value) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.from_json(value, COMPONENT_JSON_DDL, JSON_OPTIONS)


def object_reason(value: Column, parsed: Column) -> Column:
    """'empty' for a null or empty payload, 'malformed' when it is not one JSON object,
    else null."""
    return F.when(value.isNull() | (value == ""), F.lit(REASON_EMPTY)).when(
        parsed.isNull() | parsed["_corrupt_record"].isNotNull(), F.lit(REASON_MALFORMED)
    )


def report_reason(value: Column, parsed: Column) -> Column:
    """Why a report payload is invalid, or null when it is a valid report."""
    return F.coalesce(
        object_reason(value, parsed),
        F.when(parsed["subcomponentId"].isNull(), F.lit(REASON_MISSING_ID)),
    )


def _parsed_once(records: DataFrame, parsed: Column) -> DataFrame:
    """Add the parsed payload as ``_p``, evaluated once per row.

    The parse is produced by a one-element ``explode`` (a Generate node), so a
    later filter on fields of ``_p`` is not pushed down into copies of the
    parse: without it, each reference to ``_p`` re-parses the payload.
    """
    return records.select("*", F.explode(F.array(parsed)).alias("_p"))


def with_report_fields(records: DataFrame, value_col: str = "value", keep_status_text: bool = False) -> DataFrame:
    """Add ``subcomponent_id``, ``status`` and ``reject_reason`` from a text payload column,
    and on request ``status_text``, the status as it was sent."""
    v = F.col(value_col)
    parsed = _parsed_once(records, parse_report(v))
    if keep_status_text:
        parsed = parsed.withColumn("status_text", F.col("_p.subcomponentStatus"))
    return (
        parsed
        .withColumn("reject_reason", report_reason(v, F.col("_p")))
        .withColumn("subcomponent_id", F.col("_p.subcomponentId"))
        .withColumn("status", normalize_status(F.col("_p.subcomponentStatus")))
        .drop("_p")
    )


def with_component_fields(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``component_id``, ``component_status``, ``subcomponents`` and ``reject_reason``."""
    v = F.col(value_col)
    p = F.col("_p")
    children = F.transform(
        F.coalesce(p["subcomponents"], F.array()),
        lambda c: F.struct(
            c["subcomponentId"].alias("subcomponent_id"),
            normalize_status(c["subcomponentStatus"]).alias("status"),
        ),
    )
    return (
        _parsed_once(records, parse_component(v))
        .withColumn("reject_reason", object_reason(v, p))
        .withColumn("component_id", p["componentId"])
        .withColumn("component_status", normalize_status(p["componentStatus"]))
        .withColumn("subcomponents", children)
        .drop("_p")
    )


def report_json(subcomponent_id, status) -> Column:
    """Compact JSON of one report; a null status is left out."""
    sid = F.col(subcomponent_id) if isinstance(subcomponent_id, str) else subcomponent_id
    st = F.col(status) if isinstance(status, str) else status
    return F.to_json(F.struct(sid.alias("subcomponentId"), st.alias("subcomponentStatus")))


def component_json(component_id, component_status, subcomponents) -> Column:
    """Compact JSON of a component in wire field order; null fields are left out."""
    cid = F.col(component_id) if isinstance(component_id, str) else component_id
    st = F.col(component_status) if isinstance(component_status, str) else component_status
    arr = F.col(subcomponents) if isinstance(subcomponents, str) else subcomponents
    wire_children = F.transform(
        arr,
        lambda c: F.struct(
            c["subcomponent_id"].alias("subcomponentId"), c["status"].alias("subcomponentStatus")
        ),
    )
    return F.to_json(
        F.struct(
            cid.alias("componentId"),
            st.alias("componentStatus"),
            wire_children.alias("subcomponents"),
        )
    )

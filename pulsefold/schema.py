"""Schemas and constants of the component-health data model.

A *component* (the record key, e.g. ``component7``) has an ordered list of
*children* (``subcomponent1`` ...), each with a status.  Statuses are the
three names below or null.  Tables use snake_case columns; the JSON wire
format keeps camelCase names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The three status names a child or a parent can carry (anything else is null).
OK = "OK"
KO = "KO"
UNKNOWN = "UNKNOWN"
STATUSES = (OK, KO, UNKNOWN)

# The starting children of a component that has no seed: three UNKNOWN children.
DEFAULT_CHILDREN = ("subcomponent1", "subcomponent2", "subcomponent3")

CHILD_TYPE = T.StructType(
    [
        T.StructField("subcomponent_id", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
CHILDREN_TYPE = T.ArrayType(CHILD_TYPE)

# Raw dump of a message topic, in the shape a topic reader returns.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

#: Headers of a topic's records, named by partition and offset.
HEADERS_SCHEMA = "topic string, partition int, offset long, headers array<struct<key:string,value:binary>>"

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("component_id", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("subcomponent_id", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

# Keyed text records: the decoded form of a topic dump.
RECORDS_DDL = "key string, value string, ts timestamp, seq bigint, partition int"

# Typed child reports.
REPORTS_DDL = (
    "component_id string, subcomponent_id string, status string, "
    "ts timestamp, seq bigint, partition int"
)

COMPONENTS_DDL = (
    "component_id string, component_status string, "
    "subcomponents array<struct<subcomponent_id:string,status:string>>"
)

# JSON payload schemas, bound by field name (camelCase on the wire).
REPORT_JSON_DDL = "subcomponentId string, subcomponentStatus string, _corrupt_record string"
COMPONENT_JSON_DDL = (
    "componentId string, componentStatus string, "
    "subcomponents array<struct<subcomponentId:string,subcomponentStatus:string>>, "
    "_corrupt_record string"
)

# Rejection reasons of the decoders.
REASON_EMPTY = "empty"
REASON_MALFORMED = "malformed"
REASON_MISSING_ID = "missing_id"

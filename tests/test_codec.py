"""Decoding, encoding and text rules on small made-up payloads."""

from pyspark.sql import functions as F

from pulsefold.functions.codec import report_json, utf8_text, with_component_fields, with_report_fields
from pulsefold.functions.status import find_child, normalize_status, rollup_status, upsert_child

# Made-up payloads covering each decoding rule.
PAYLOADS = [
    ('{"subcomponentId":"a","subcomponentStatus":"OK"}', ("a", "OK", None)),
    ('{"subcomponentId":"a","subcomponentStatus":"ok"}', ("a", None, None)),
    ('{"subcomponentId":"a","subcomponentStatus":" OK"}', ("a", None, None)),
    ('{"subcomponentId":"a","subcomponentStatus":"DEGRADED"}', ("a", None, None)),
    ('{"subcomponentId":"a","subcomponentStatus":1}', ("a", None, None)),
    ('{"subcomponentId":"a","subcomponentStatus":null}', ("a", None, None)),
    ('{"subcomponentId":7,"subcomponentStatus":"KO","x":1}', ("7", "KO", None)),
    ("{'subcomponentId':'a','subcomponentStatus':'UNKNOWN'}", ("a", "UNKNOWN", None)),
    ('{subcomponentId:"a"}', ("a", None, None)),
    ('{"subcomponentId":"a","subcomponentId":"b"}', ("b", None, None)),
    ('{"subcomponentId":{"n" : 1}}', ('{"n":1}', None, None)),
    ('{"subcomponentId":"a"} trailing', ("a", None, None)),
    ('{\n  "subcomponentId" : "a",\n  "subcomponentStatus" : "KO"\n}', ("a", "KO", None)),
    ("{}", (None, None, "missing_id")),
    ('{"SubcomponentId":"a"}', (None, None, "missing_id")),
    ('{"subcomponentId":null,"subcomponentStatus":"OK"}', (None, "OK", "missing_id")),
    ("", (None, None, "empty")),
    (None, (None, None, "empty")),
    ("null", (None, None, "malformed")),
    ("   ", (None, None, "malformed")),
    ('{"subcomponentId":', (None, None, "malformed")),
    ('[{"subcomponentId":"a"}]', (None, None, "malformed")),
    ("{subcomponentId:a,subcomponentStatus:OK}", (None, None, "malformed")),
]


def test_report_decoding_rules(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAYLOADS)], "i int, value string")
    got = {r["i"]: r for r in with_report_fields(df).collect()}
    for i, (payload, (sid, status, reason)) in enumerate(PAYLOADS):
        r = got[i]
        assert r["reject_reason"] == reason, payload
        if reason is None:
            assert (r["subcomponent_id"], r["status"]) == (sid, status), payload


def test_component_decoding(spark):
    rows = [
        (0, '{"componentId":"c","componentStatus":"ko","subcomponents":[{"subcomponentId":"s1","subcomponentStatus":"KO"},{"subcomponentId":"s1"}]}'),
        (1, '{"componentId":"c"}'),
        (2, '{"componentId":"c","subcomponents":null}'),
        (3, '{"componentId":"c","subcomponents":[{"subcomponentId":'),
        (4, ""),
    ]
    df = spark.createDataFrame(rows, "i int, value string")
    got = {r["i"]: r for r in with_component_fields(df).collect()}
    assert got[0]["component_status"] is None
    assert [tuple(c) for c in got[0]["subcomponents"]] == [("s1", "KO"), ("s1", None)]
    assert got[1]["subcomponents"] == [] and got[1]["reject_reason"] is None
    assert got[2]["subcomponents"] == []
    assert got[3]["reject_reason"] == "malformed"
    assert got[4]["reject_reason"] == "empty"


def test_canonical_round_trip(spark):
    df = spark.createDataFrame([("a<b>&", "OK"), ("x", None), ("ü", "KO")], "sid string, st string")
    enc = df.select("sid", "st", report_json("sid", "st").alias("value"))
    back = with_report_fields(enc).collect()
    for r in back:
        assert (r["subcomponent_id"], r["status"]) == (r["sid"], r["st"])
    assert '"subcomponentStatus"' not in [r for r in back if r["st"] is None][0]["value"]


def test_utf8_replacement_matches_unicode_rules(spark):
    # Made-up byte strings with invalid sequences.
    samples = [b"ok", b"", None, b"\xff", b"a\xc3(b", b"\xe2\x82", b"\xf0\x9f\x98\x80", b"caf\xc3\xa9\xed\xa0\x80"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, b binary")
    got = {r["i"]: r["t"] for r in df.select("i", utf8_text("b").alias("t")).collect()}
    for i, s in enumerate(samples):
        assert got[i] == (None if s is None else s.decode("utf-8", "replace"))


def test_uppercase_is_full_unicode_mapping(spark):
    df = spark.createDataFrame([("hello",), ("straße",), ("ﬁx",), ("ıi",), ("σς",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(F.upper("v")).collect()]
    assert got == ["HELLO", "STRASSE", "FIX", "II", "ΣΣ", "", None]


def test_status_expressions(spark):
    df = spark.createDataFrame(
        [([("a", "OK"), ("b", None)],), ([("a", "OK")],), ([("a", "KO"), ("b", "UNKNOWN")],), ([],)],
        "kids array<struct<subcomponent_id:string,status:string>>",
    )
    got = [r[0] for r in df.select(rollup_status("kids")).collect()]
    assert got == [None, "OK", "KO", "OK"]
    up = df.select(upsert_child("kids", F.lit("b"), F.lit("KO")).alias("k"), find_child("kids", "a").alias("f")).collect()
    assert [tuple(c) for c in up[0]["k"]] == [("a", "OK"), ("b", "KO")]
    assert [tuple(c) for c in up[1]["k"]] == [("a", "OK"), ("b", "KO")]
    assert tuple(up[0]["f"]) == ("a", "OK") and up[3]["f"] is None
    n = spark.createDataFrame([("OK",), ("ok",), (None,), ("UNKNOWN",)], "s string").select(normalize_status("s")).collect()
    assert [r[0] for r in n] == ["OK", None, None, "UNKNOWN"]

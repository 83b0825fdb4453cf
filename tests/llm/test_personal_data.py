"""Personal data against a plain search with Python's expressions. All addresses and numbers are made up for the test."""

import os
import re

import pytest
from pyspark.sql import functions as F

from pulsefold.llm.personal_data import KINDS, masked, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def stands(kind, value):
    digits = [int(x) for x in value if x in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    return [(k, m.start(), m.end()) for k in PATTERNS for m in re.finditer(PATTERNS[k], text or "") if stands(k, m[0])]


def found(df):
    return {r["doc_id"]: [(KINDS[x["kind"]], x["start"], x["end"]) for x in r["found"]] for r in df.collect()}


def test_made_up_texts(spark):
    texts = [None, "", "a@b.cc", "é😀 a@b.c_d@e.f, x@y@z.w. a@b.c._x@y.z @a.b a@b", "1.2.3.4 300.1.1.1 1.2.3.4.5.6.7.8 001.2.3.255",
             "4111 1111 1111 1111 4111-1111-1111-1112 5 55", "+1 (555) 555-0100, +12 +1 222 333 44 ( ) x +4930123456789012", "no data", "1 " * 9000, "a" * 50000 + "@b.c"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert found(personal_data(df)) == {i: expected(t) for i, t in enumerate(texts)}
    assert personal_data(df.limit(0)).collect() == []


def test_terms_that_reveal_an_address(spark):
    rows = [(i, f"word{i} the zorblatt wrote to jim@example.org about thing{i} today") for i in range(5)]
    rows += [(10 + i, f"today the thing and other things about {i}") for i in range(60)] + [(90, "copy jim@example.org")]
    out = {r["doc_id"]: r["text"] for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", masked().alias("text")).collect()}
    assert out[0] == "word0 the [TERM] [TERM] to [EMAIL] about thing0 today"
    assert out[12] == rows[7][1] and out[90] == "copy [EMAIL]"


def test_revealing_terms_are_masked_wherever_they_occur(spark):
    far = " and so on" * 20
    rows = [(i, f"Zorblatt{far} {i} mail jim@example.org{far} zorblatt, Zorblatté éZORBLATT.") for i in range(10)]
    rows += [(10 + i, f"mail and other things {i}") for i in range(60)] + [(90, "😀 the zorblatt"), (91, "😀 the zorblatt"), (92, None)]
    rows += [(100 + i, "copied quixotic ann@example.com") for i in range(5)]
    out = {r["doc_id"]: r["text"] for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", masked().alias("text")).collect()}
    assert len(out) == len(rows) and out[90] == out[91] == "😀 the [TERM]" and out[92] is None
    assert out[3] == f"[TERM]{far} 3 mail [EMAIL]{far} [TERM], [TERM] [TERM]."
    assert out[12] == "mail and other things 2" and out[101] == "copied quixotic [EMAIL]"


def test_versions_of_a_note_reveal_nothing(spark):
    note = "The harbour committee met at the old lighthouse to plan the dredging of the northern channel before winter and asked all owners of boats to write to pat@example.org with their wishes, as the storms of last year had moved so much sand that larger boats could enter at high tide only. Please answer by the end of {}"
    rows = [(i, note.format(month)) for i, month in enumerate(["April", "May", "June", "July"])]
    rows += [(10, "A lighthouse keeper joined the committee")] + [(20 + i, f"other things about {i}") for i in range(60)]
    rows += [(100 + i, f"{word} {word}s, quartzberg: " + ", ".join(f"p{k}@example.net" for k in range(40))) for i, word in enumerate(["red", "blue", "green"])]
    out = {r["doc_id"]: r["text"] for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", masked().alias("text")).collect()}
    assert out[10] == rows[4][1] and out[1] == rows[1][1].replace("pat@example.org", "[EMAIL]")
    assert "quartzberg" in out[100]  # lists of the same forty addresses are near copies too


def test_clashing_columns_and_repeated_rows(spark):
    row = ("a@b.cc", None, 1, "k", "f", "t")
    df = spark.createDataFrame([row, row, (None, 2, 2, None, None, None)], "text string, doc_id long, row int, text_key string, found string, start string")
    got = personal_data(df, keep=["doc_id", "row", "text_key", "start", "text"]).collect()
    assert sorted((r["row"], r["text_key"], len(r["found"])) for r in got) == [(1, "k", 1), (1, "k", 1), (2, None, 0)]
    assert len(personal_data(df).columns) == len(df.columns)  # a column named found gives way to the result


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_tables(spark, table):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], table, "documents.parquet"))
    got = found(personal_data(docs).withColumn("found", F.filter("found", lambda x: x["kind"] < 4)))
    assert got == {r["doc_id"]: expected(r["text"]) for r in docs.collect()}

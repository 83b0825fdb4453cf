"""Formatted conversations read back, and their digests against plain Python."""

import hashlib
import os
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsefold.llm import chat


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_digests(rows):
    rows = sorted(((c, t, r or "", x or "") for c, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, *r[1:]))
    for conversation, turns in groupby(rows, key=lambda r: r[0]):
        turns = list(turns)
        learned = "".join(x for *_, role, x in turns if role == "assistant")
        yield conversation, len(turns), sha("".join(f"{r}\n{x}\n" for *_, r, x in turns)), len(learned), sha(learned)


def digests(df):
    return {tuple(r)[:5] for r in chat.conversation_digests(df).collect()}


# Turns made up for the test: marks as text, texts that end or start like marks, unknown roles, repeated rows, nothing at all.
TURNS = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"[\INST] [\\/INST] \[INST] <\s> $1 \1"), (1, 2, "user", "["), (1, 3, "assistant", "<"),
         (2, 0, "to[/ROLE]ol", "[/TURN]"), (2, 1, None, None), (2, 1, None, None), (3, 5, "assistant", "INST] 🎉\r\n"), (None, 0, "user", "x"), (4, 0, "", ""),
         (5, 200, "user", "b"), (5, 3, "system", "a"), (5, 201, "assistant", "é" * 5000)]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_made_up_turns(spark):
    df = spark.createDataFrame(TURNS, SCHEMA).withColumn("segments", F.lit(1)).withColumn("id", F.lit(2))
    assert digests(df) == set(plain_digests(TURNS))
    assert digests(df.limit(0)) == set()
    misplaced = {r["conv_id"]: r["misplaced"] for r in chat.format_conversations(df).collect()}
    assert misplaced == {1: 0, 2: 3, 3: 1, None: 0, 4: 1, 5: 0}


@settings(max_examples=15, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("[<\\/INSTs]>a\n"), max_size=25), min_size=1, max_size=60))
def test_any_text_comes_back(spark, texts):
    rows = [(i // 5, i, "assistant" if i % 2 else "tool", text) for i, text in enumerate(texts)]
    assert digests(spark.createDataFrame(rows, SCHEMA)) == set(plain_digests(rows))


def test_template_with_unclear_marks():
    with pytest.raises(ValueError):
        chat.Template((chat.Role("system", "<<SYS>>", "<</SYS>>"),), {})


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_tables(spark, table):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], table, "conversations.parquet"))
    assert digests(df) == set(plain_digests(map(tuple, df.select("conv_id", "turn", "role", "text").collect())))

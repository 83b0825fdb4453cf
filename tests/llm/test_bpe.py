"""Encoding and decoding against the tokenizer itself."""

import os

import numpy as np
import pytest

from pulsefold.llm import bpe


def check(docs):
    spec = bpe.read_spec()
    tokenizer = bpe.load_tokenizer(spec)
    apart = bpe.decode(bpe.encode(docs, spec, table_words=500), spec).collect()
    assert sorted(map(repr, bpe.encode(docs, spec, table_words=500, decoded=True).collect())) == sorted(map(repr, apart))
    for row in apart:
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids, row["text"]
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_made_up_texts(spark):
    texts = [None, "", " \n", "It's we'll 'tis!'s", "a<|endoftext|> b <|x", "ΑΣ ὈΔΥΣΣΕΎΣ", "İs é ǅ ²½ \x1ca\x1f", "日本語 🎉🎉", "x" * 3000, "naïve ÀÉ"] * 2
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    check(docs)
    check(docs.limit(0))


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_tables(spark, table):
    check(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], table, "documents.parquet")))

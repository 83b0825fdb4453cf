"""Each stage of the corpus pipeline on rows made up for the test, and the whole pipeline on tables."""

import os

import pytest

import corpus_pipeline
from pulsefold.llm import decontamination, near_duplicates

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i}" for i in range(60))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def test_one_near_duplicate_stays(spark):
    docs = documents(spark, [LONG, LONG.upper(), LONG + " more", "another text", None, ""])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5]


def test_benchmark_passages_go(spark, tmp_path):
    spark.createDataFrame([("a", " ".join(LONG.split()[20:35]))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [LONG, " ".join(LONG.split()[:29]), None, "word20 word21"])
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3]


def test_personal_data_is_masked(spark):
    docs = documents(spark, ["write to made.up@example.org today", "nothing here", None])
    masked = {r["doc_id"]: r for r in corpus_pipeline.mask_personal_data(spark, docs, "").collect()}
    assert "example.org" not in masked[0]["text"] and masked[0]["text"].startswith("write to ") and masked[0]["text"].endswith(" today")
    assert masked[0]["n_chars"] == len(masked[0]["text"])
    assert (masked[1]["text"], masked[1]["n_chars"]) == ("nothing here", 12) and len(masked) == 3


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_whole_pipeline(spark, table):
    base = os.path.join(os.environ["TEST_DATA_DIR"], table)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    result = corpus_pipeline.run(spark, base)
    assert result.columns[: len(docs.columns)] == docs.columns
    rows = result.select("doc_id", "text", "n_tokens").collect()
    ids = {r["doc_id"] for r in rows}
    assert len(docs.columns) < len(result.columns) and len(ids) == len(rows) > docs.count() / 4
    assert all((r["n_tokens"] > 0) == bool(r["text"]) for r in rows)
    left = docs.join(result.select("doc_id"), "doc_id", "left_semi")
    assert near_duplicates.near_duplicates(left).filter("n_shingles > 0 and not kept").isEmpty()
    assert decontamination.contamination(left, spark.read.parquet(f"{base}/benchmark.parquet")).filter("n_hit > 0").isEmpty()

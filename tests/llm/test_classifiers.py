"""Classifiers of documents on rows that were held out, and on odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pulsefold.llm import language, quality, toxicity


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def share_right(scored, labels, label):
    rows = scored.filter("held_out").join(labels, "doc_id")
    return rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_held_out_accuracy(spark, base):
    labels = spark.read.parquet(f"{base}/labels.parquet")
    assert share_right(quality.document_quality(spark, base), labels, "quality") > 0.98
    assert share_right(toxicity.document_toxicity(spark, base), labels, "toxic") > 0.95
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, base).filter("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.99


def test_odd_rows(spark):
    """Texts and labels made up for the test."""
    rows = [(1, None, None), (2, "", "en"), (3, "12 !?", "fr"), (4, "the and of " * 9000, "en"), (4, "le la des", "fr"), (5, "You awful fool. Fine day.", "en")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(4, 1, 0), (5, 0, 1), (6, None, None)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.limit(0)):
        for scored in (quality.quality_scores(docs, some, F.lit(True)), toxicity.toxicity(docs, some, F.lit(True))):
            scores = [r["score"] for r in scored.collect()]
            assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    found = {(r["doc_id"], r["lang_pred"]) for r in language.languages(docs.drop("score"), F.lit(True)).collect()}
    assert {x for x in found if x[0] < 5} == {(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "fr")}
    assert language.languages(docs.drop("score").limit(0), F.lit(True)).collect() == []
    assert quality.quality_scores(docs.limit(0), labels, F.lit(True)).collect() == []
    assert toxicity.toxicity(docs.limit(0), labels, F.lit(True)).collect() == []


def test_short_and_unspaced_junk_is_rejected(spark, tmp_path):
    """Texts and labels made up for the test."""
    words = "rain fell on the quiet town while people walked home along old streets and talked about their day".split()
    good = [" ".join(words[i % 7:] + words[: i % 5]).capitalize() + "." for i in range(60)]
    junk = ["$$$ !!! ### " * (1 + i % 3) for i in range(30)] + ["#$!" * (20 + i) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    docs.selectExpr("doc_id", "int(doc_id < 60) as quality").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(60))


def test_threshold_comes_from_learnt_rows_only(spark):
    scores = spark.createDataFrame([(1, 0.1), (2, 0.305), (3, 0.6), (4, 0.9), (5, 0.8), (6, 1.0)], "doc_id long, score double")
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1), (5, 0), (6, None)], "doc_id long, quality int")
    assert quality.best_threshold(scores, labels, F.col("doc_id") != 5) == 0.6
    assert quality.best_threshold(scores, labels, F.col("doc_id") > 5) == quality.THRESHOLD

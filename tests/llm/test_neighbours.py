"""Nearest neighbours against a comparison with all vectors."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsefold.llm.neighbours import PrefixForest, nearest_embeddings, nearest_neighbours, sufficient_reach, usable


@pytest.mark.parametrize("table", ["odd", "sf0.1"])
def test_recall(spark, table):
    base = os.path.join(os.environ["TEST_DATA_DIR"], table)
    rows = spark.read.parquet(f"{base}/embeddings.parquet").filter(usable("embedding")).collect()
    ids, vectors = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows])
    found = {(r["query_id"], r["vec_id"]): r["score"] for r in nearest_embeddings(spark, base).collect()}
    hits = wanted = 0
    for i in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[i]).sum(1)
        nearest = [j for j in np.lexsort((ids, -scores)) if j != i][:20]
        hits += sum((ids[i], ids[j]) in found for j in nearest)
        wanted += len(nearest)
    assert hits / wanted >= 0.9


def test_few_candidates_among_clusters():
    rng = np.random.default_rng(2)
    centers = rng.standard_normal((200, 64))
    vectors = centers[rng.integers(0, 200, 20_000)] + 0.3 * rng.standard_normal((20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    held = list(PrefixForest(vectors).candidates(vectors[-100:], sufficient_reach(vectors, 20) * len(vectors)))
    scores = vectors[-100:] @ vectors.T
    recall = np.mean([found[np.argsort(-own)[:21]].mean() for found, own in zip(held, scores, strict=True)])
    assert recall >= 0.9 and np.mean(held) < 0.2


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [2.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1.0]), (10, [-1.0, 3.0]), (None, [9.0, 9.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in nearest_neighbours(df, F.col("vec_id").isin(1, 4, 5), 3).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 10, -1.0)]
    assert nearest_neighbours(df.limit(0), F.lit(True)).collect() == []

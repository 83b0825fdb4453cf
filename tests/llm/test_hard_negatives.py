"""Hard negatives against a plain comparison of all rows."""

import math
import os

import pytest
from pyspark.sql import functions as F

from pulsefold.llm.hard_negatives import hard_negatives


def plain_negatives(rows, is_anchor):
    valid = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            valid[i] = min(valid.get(i, row), row)
    for anchor in filter(is_anchor, valid):
        label, own = valid[anchor]
        scores = sorted((-sum(x * y for x, y in zip(own, v)), i, other == label) for i, (other, v) in valid.items() if i != anchor and len(v) == len(own))
        for positive, p in [(i, -s) for s, i, same in scores if same][:5]:
            hard = [(i, -s) for s, i, same in scores if not same and 80 * p <= 100 * -s <= 100 * p][:5]
            yield from ((anchor, positive, rank, i, p, s) for rank, (i, s) in enumerate(hard, 1))


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_tables(spark, table):
    vectors = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], table, "embeddings.parquet"))
    got = sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()))
    assert got == sorted(plain_negatives(map(tuple, vectors.select("vec_id", "embedding", "label").collect()), lambda i: i % 10 == 0))
    assert got


def test_odd_vectors(spark):
    """Made-up ties, repeated rows, missing values, other lengths and huge components."""
    nan = float("nan")
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.5], 0), (3, [1.0, 0.7], 1), (4, [1.0, 0.1], 2), (5, [0.9, 0.0], 1), (6, [0.7, 0.0], 1), (7, None, 1),
            (8, [nan, 1.0], 1), (9, [None, 1.0], 1), (10, [1.0, 0.0], None), (11, [1.0], 1), (None, [1.0, 0.0], 1), (12, [0.0, 0.0], 0), (13, [-1.0, 0.0], 0), (14, [3e6, 1e6], 1), (15, [], 1)]
    rows += [(i, [1.0, 0.0], i % 2) for i in range(20, 60)]
    vectors = spark.createDataFrame([(*r, "z") for r in rows], "vec_id long, embedding array<float>, label int, id string")
    got = sorted(map(tuple, hard_negatives(vectors, F.lit(True)).collect()))
    assert got == sorted(plain_negatives(rows, lambda i: True)) and got
    assert hard_negatives(vectors.limit(0), F.lit(True)).collect() == []
    assert hard_negatives(vectors, F.lit(False)).collect() == []

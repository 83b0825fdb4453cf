"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Every anchor is scored against all rows, in cells of some anchors and some rows.
A cell only hands on what can be in the result. The pairs of an anchor then come
sorted by descending score, so one pass over them opens a window at each positive
and fills it with the negatives that follow; no anchor's pairs are held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.session import materialize

#: Anchors and rows of a cell, and anchors that are scored at a time.
CELL, STEP = 50_000, 200
#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
PAIR = "anchor_id long, id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable(vector: str) -> Column:
    """Whether a vector and all its components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))), F.lit(False))


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; floating point is exact as long as they stay under 2^53."""
    largest = [float(np.abs(m).max(initial=0)) for m in (anchors, rows)]
    if largest[0] * largest[1] * rows.shape[1] < 2**53:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return anchors @ rows.T


def _first(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the `count` highest allowed scores of each line are, ties by place: (lines, places)."""
    n = scores.shape[1]
    if n > count:
        low, high = int(scores.min()), int(scores.max())
        if (high - low + 2) * n < 2**62:
            ranked = np.where(allowed, (scores - low + 1) * n - np.arange(n), -1)
            places = np.argpartition(-ranked, count - 1, axis=1)[:, :count]
        else:
            places = np.lexsort((np.broadcast_to(np.arange(n), scores.shape), -scores, ~allowed))[:, :count]
    else:
        places = np.broadcast_to(np.arange(n), scores.shape)
    lines = np.repeat(np.arange(len(scores)), places.shape[1])
    places = places.ravel()
    kept = allowed[lines, places]
    return lines[kept], places[kept]


def _pairs(anchor: np.ndarray, row: np.ndarray, score: np.ndarray) -> pa.Table:
    return pa.table({"anchor_id": pa.array(anchor, pa.int64()), "id": pa.array(row, pa.int64()), "score": pa.array(score, pa.int64())})


def _scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple]:
    """Some anchors at a time: their table, ids and scores, and which rows share their label."""
    vectors, labels = _matrix(rows), rows["label"].to_numpy()
    for at in range(0, len(anchors), STEP):
        some = anchors.slice(at, STEP)
        yield some, some["id"].to_numpy(), _scores(_matrix(some), vectors), some["label"].to_numpy()[:, None] == labels


def _in_cells(anchors: DataFrame, rows: DataFrame, pick, parallel: int) -> DataFrame:
    """Apply `pick` to every cell: each anchor goes to all groups of rows, and each row to all groups of anchors."""
    groups = max(-(-rows.count() // CELL), parallel)
    parts = -(-anchors.count() // CELL) or 1

    def spread(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        # New names of the columns tell the two sides apart where both come from one table.
        return df.select(*(F.col(c).alias(c) for c in df.columns), F.pmod(F.xxhash64("id", F.lit(7)), F.lit(n)).alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    cell = ["length", "cell_rows", "cell_anchors"]
    asked = spread(anchors, "cell_anchors", parts, "cell_rows", groups).withColumn("cell_rows", F.col("cell_rows").cast("long"))
    searched = spread(rows, "cell_rows", groups, "cell_anchors", parts).withColumn("cell_anchors", F.col("cell_anchors").cast("long"))

    def search(asked: pa.Table, searched: pa.Table) -> pa.Table:
        return pa.concat_tables([_pairs([], [], []), *pick(asked, searched.sort_by("id"))] if len(asked) and len(searched) else [_pairs([], [], [])])

    return asked.groupBy(*cell).cogroup(searched.groupBy(*cell)).applyInArrow(search, PAIR)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, lowest_percent: int = 80,
                   id_column: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Negatives for each anchor (the rows that `anchors` holds for) and each of its positives.

    A row's score is its inner product with the anchor, in whole numbers (see `SCALE`); the higher score comes
    first, ties by the smaller id. Positives are the first other rows of the anchor's label. Negatives are the
    first rows of other labels that score at most as high as the positive and at least `lowest_percent` of it.
    Returns one row for each (`RESULT`); a positive without such rows has none.

    Rows without a label, or with a null vector or a null or non-finite component, take no part. Vectors of
    different lengths don't meet. Rows that repeat an id count once, with the smallest label and vector.
    Inner products must stay under 2^63. Other columns are ignored.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    rows = vectors.filter(F.col(label).isNotNull() & usable(vector)).select(
        F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asked"))
    rows = materialize(rows.filter("id is not null").groupBy("id").agg(F.min(F.struct("label", "vector", "asked")).alias("row")).select(
        "id", "row.*", F.size("row.vector").alias("length")))
    asked, rows = rows.filter("asked").drop("asked"), rows.drop("asked")
    parallel = vectors.sparkSession.sparkContext.defaultParallelism

    def near(anchors: pa.Table, rows: pa.Table) -> Iterator[pa.Table]:
        ids = rows["id"].to_numpy()
        for _, own, scores, same in _scored(anchors, rows):
            line, place = _first(scores, same & (ids != own[:, None]), positives)
            yield _pairs(own[line], ids[place], scores[line, place])

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = materialize(_in_cells(asked, rows, near, parallel).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives).drop("place"))

    def hard(anchors: pa.Table, rows: pa.Table) -> Iterator[pa.Table]:
        ids = rows["id"].to_numpy()
        for some, own, scores, same in _scored(anchors, rows):
            limits = some["limits"].to_pylist()
            for k in range(max(map(len, limits))):
                limit = np.array([x[k] if k < len(x) else -1 for x in limits])[:, None]
                line, place = _first(scores, ~same & (lowest_percent * limit <= 100 * scores) & (scores <= limit), negatives)
                yield _pairs(own[line], ids[place], scores[line, place])

    limits = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("limits"))
    others = _in_cells(asked.join(limits, "id"), rows, hard, parallel).distinct()
    pairs = found.select("*", F.lit(False).alias("negative")).unionByName(others.select("*", F.lit(True).alias("negative")))
    # At equal scores the positive comes first, so that its window is open.
    pairs = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for own, row, score, negative in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "id", "score", "negative")), strict=True):
                if own != anchor:
                    anchor, windows = own, []
                if not negative:
                    windows.append([row, score, 0])
                    continue
                windows = [w for w in windows if w[2] < negatives and lowest_percent * w[1] <= 100 * score]
                for window in windows:
                    window[2] += 1
                    out.append((own, window[0], window[2], row, window[1], score))
            if out:
                columns = [pa.array(column, pa.int32() if at == 2 else pa.int64()) for at, column in enumerate(zip(*out, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in RESULT.split(", ")])

    return pairs.mapInArrow(fill, RESULT)

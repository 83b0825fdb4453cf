"""Document quality by a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics. Each class, good
and bad, gets a mean and a covariance, shrunk towards its diagonal. A
document's score compares its log densities under both, whose Mahalanobis
distances come from Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm.hashing import slices, word_hashes
from pulsefold.session import materialize

#: Weight of the diagonal in a class covariance, and the least variance of a statistic.
SHRINKAGE, LEAST_VARIANCE = 0.1, 1e-3
THRESHOLD = 0.7

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: Bytes that are counted in proportion to the text's length.
KINDS = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "stops": np.isin(_BYTES, [*b".,;:?'"]),
    "shouts": np.isin(_BYTES, [*b"!"]),
    "signs": np.isin(_BYTES, [*b'"#$%&()*+/<=>@[\\]^_`{|}~']),
}
STATISTICS = ("words", "word_length", "distinct", "repeats", "lines", *KINDS)


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of `STATISTICS` for each text."""

    def within(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[bounds])

    words, bounds = word_hashes(data, offsets, _SPACE)
    count, size = np.diff(bounds), np.diff(offsets)
    text = np.repeat(np.arange(len(count)), count)
    order = np.lexsort((words, text))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[1:] != text[:-1])
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    letters = within(~_SPACE[data], offsets)
    columns = [
        np.log1p(count), np.log((letters + 1) / (count + 1)), np.log((within(new, bounds) + 1) / (count + 1)),
        np.sqrt(within(same, bounds) / (count + 1)), np.log((within(data == 10, offsets) + 1) / (count + 1)),
    ]
    return np.stack(columns + [np.sqrt(within(kind[data], offsets) / (size + 1)) for kind in KINDS.values()], 1)


def statistics(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """The statistics of every whole text: (id, statistics). Null counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                rows = _statistics(data, offsets)
                places = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(rows)), pa.ListArray.from_arrays(places, pa.array(rows.ravel()))], ["id", "statistics"])

    ids = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    return ids.mapInArrow(measure, "id long, statistics array<double>")


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log determinants of the bad and the good class."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the good class, at equal shares of both."""
        bad, good = (
            -0.5 * (((rows - mean) @ factor.T) ** 2).sum(1) - offset
            for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit(rows: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit both classes to (statistics, label) rows; labels other than 0 and 1 are left out.

    Spark adds up counts, sums and products; only those reach the driver. A
    class without rows gets a wide density around the other's mean.
    """
    size = len(STATISTICS)
    value = F.struct(F.lit(1.0).alias("one"), "statistics")
    products = F.flatten(F.transform("statistics", lambda x: F.transform("statistics", lambda y: x * y)))
    every = rows.filter("label in (0, 1)").select("label", F.concat(F.array(value["one"]), "statistics", products).alias("values"))
    sums = np.zeros((2, 1 + size + size * size))
    for label, place, total in every.select("label", F.posexplode("values")).groupBy("label", "pos").agg(F.sum("col")).collect():
        sums[label, place] = total
    model = Discriminant([], [], [])
    for label in (0, 1):
        n, total, product = sums[label, 0], sums[label, 1 : size + 1], sums[label, size + 1 :].reshape(size, size)
        if n < 2:
            n, total, product = (sums.sum(0)[0] or 1), sums.sum(0)[1 : size + 1], np.eye(size) * 1e4
        mean = total / n
        covariance = product / n - np.outer(mean, mean)
        spread = np.diag(np.maximum(np.diag(covariance), 0) + LEAST_VARIANCE)
        lower = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + LEAST_VARIANCE * np.eye(size))
        model.means.append(mean)
        model.factors.append(np.linalg.inv(lower))
        model.offsets.append(float(np.log(np.diag(lower)).sum()))
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document: (id, score), from 0 to 1 and higher for good ones.

    `labels` has the id column and `quality`; only its rows that `learn_from`
    holds for are learnt from. Null and empty texts are scored by the same
    statistics as others. Repeated rows get the same score.
    """
    measured = materialize(statistics(docs, id_column, text))
    known = labels.filter(learn_from).select(F.col(id_column).alias("id"), F.col("quality").alias("label"))
    model = docs.sparkSession.sparkContext.broadcast(fit(measured.join(known, "id")))

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.value.score(rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(STATISTICS))))

    return measured.select(F.col("id").alias(id_column), score("statistics").alias("score"))


def best_threshold(scores: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id") -> float:
    """The score, in hundredths, below which labelled documents are called bad with the fewest mistakes.

    Only the rows of `labels` that `learn_from` holds for count, and both classes
    weigh the same. Of equally good scores the highest is taken, and `THRESHOLD`
    if a class has no rows.
    """
    known = labels.filter(learn_from).filter("quality in (0, 1)").select(id_column, "quality")
    counts = np.zeros((2, 101))
    for label, place, count in scores.join(known, id_column).groupBy("quality", F.floor(F.col("score") * 100)).count().collect():
        counts[label, place] = count
    if not counts.sum(1).all():
        return THRESHOLD
    bad, good = np.cumsum(counts / counts.sum(1, keepdims=True), 1)[:, :-1]
    mistakes = np.round(good - bad, 12)
    return float(np.flatnonzero(mistakes == mistakes.min())[-1] + 1) / 100


def held_out(parts: int, part: int, id_column: str = "doc_id") -> Column:
    """Whether a document belongs to the part that is kept from learning."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(parts)) == part


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document, learnt from three quarters of the labels."""
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    scores = quality_scores(docs, labels, ~held_out(4, 2))
    return scores.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

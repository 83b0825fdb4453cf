"""Toxic documents and their offending sentences, by multiple-instance learning.

Labels say only whether a whole document is toxic. Each sentence gets a
probability from its words, and a document is toxic if any of its sentences is
(noisy-or). Fitting that to the labels of documents teaches the weights of
words, which then point out the sentences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm.hashing import slices, word_hashes
from pulsefold.llm.quality import held_out

BUCKETS = 1 << 18
#: Labelled documents of each class that the weights are fitted to, at most.
SAMPLE = 3000
#: Words with a weight, and the documents of the sample that a word must occur in to get one.
FEATURES, LEAST_DOCUMENTS = 2000, 4
ROUNDS, STEP, PENALTY = 150, 0.3, 1e-4
THRESHOLD = 0.7

_BYTES = np.arange(256)
_SEPARATOR = ~((_BYTES >= 128) | ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122))
_SENTENCE_END = np.isin(_BYTES, [*b".!?\n"])


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each word, the sentence of each word and the text of each sentence."""
    starts = np.unique(np.concatenate([offsets, np.flatnonzero(_SENTENCE_END[data]) + 1]))
    words, bounds = word_hashes(data, starts, _SEPARATOR)
    sentence = np.repeat(np.arange(len(starts) - 1), np.diff(bounds))
    texts = np.searchsorted(offsets, starts[:-1], "right") - 1
    return (words % np.uint64(BUCKETS)).astype(np.int64), sentence, texts


class NoisyOr:
    """Weights of word buckets and a bias; a sentence's score is their logistic sum."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def sentences(self, words: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
        sums = np.bincount(sentence, self.weights[words], count) + self.bias
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def _any_of(scores: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    return -np.expm1(np.bincount(texts, np.log1p(-np.minimum(scores, 1 - 1e-12)), count))


def fit(words: np.ndarray, sentence: np.ndarray, texts: np.ndarray, labels: np.ndarray) -> NoisyOr:
    """Fit the weights to documents: `texts` has the document of each sentence.

    Only words whose share of documents differs most between the classes get a weight.
    """
    model = NoisyOr(np.zeros(BUCKETS), -6.0)
    if not len(words) or labels.min() == labels.max():
        return model
    pairs = np.unique(texts[sentence] * BUCKETS + words)
    toxic = labels[pairs // BUCKETS] == 1
    seen = np.stack([np.bincount(pairs[toxic == k] % BUCKETS, minlength=BUCKETS) for k in (False, True)])
    shares = (seen + 0.5) / (np.bincount(labels, minlength=2)[:, None] + 1)
    spread = np.sqrt((shares * (1 - shares) / np.bincount(labels, minlength=2)[:, None]).sum(0))
    strength = np.where(seen.sum(0) >= LEAST_DOCUMENTS, np.abs(shares[1] - shares[0]) / spread, 0)
    chosen = np.zeros(BUCKETS, bool)
    chosen[np.argsort(-strength, kind="stable")[:FEATURES]] = True
    chosen &= strength > 2
    keep = chosen[words]
    words, sentence = words[keep], sentence[keep]
    model.weights[chosen] = np.clip(np.log(shares[1] / shares[0]), -1, 6)[chosen]
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)
    moments = np.zeros((2, BUCKETS + 1))
    for step in range(1, ROUNDS + 1):
        scores = model.sentences(words, sentence, len(texts))
        whole = np.clip(_any_of(scores, texts, len(labels)), 1e-9, 1 - 1e-9)
        slope = np.where(labels == 1, -(1 - whole) / whole, 1.0) * balance
        change = slope[texts] * scores
        gradient = np.append(np.bincount(words, change[sentence], BUCKETS) + PENALTY * model.weights, change.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        update = STEP * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        model.weights -= np.where(chosen, update[:-1], 0)
        model.bias -= update[-1]
    return model


def _learn(docs: DataFrame, labels: DataFrame) -> NoisyOr:
    """Fit to at most `SAMPLE` documents of each class, drawn by a hash of their id."""
    sample = [labels.filter(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(SAMPLE) for k in (0, 1)]
    chosen = docs.join(F.broadcast(sample[0].union(sample[1])), "id").select("text", F.col("toxic").cast("long").alias("toxic"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(0)):
                words, sentence, texts = _sentences(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in (
                    words, sentence, texts, batch.column(1).slice(first, len(offsets) - 1).to_numpy())], ["words", "sentence", "texts", "labels"])

    parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
    sentences = documents = 0
    for row in chosen.mapInArrow(split, "words binary, sentence binary, texts binary, labels binary").collect():
        words, sentence, texts, own = (np.frombuffer(x, np.int64) for x in row)
        for part, values in zip(parts, (words, sentence + sentences, texts + documents, own), strict=True):
            part.append(values)
        sentences, documents = sentences + len(texts), documents + len(own)
    words, sentence, texts, own = map(np.concatenate, parts)
    return fit(words, sentence, texts, own) if len(own) else NoisyOr(np.zeros(BUCKETS), -6.0)


def toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document: (id, score, offending).

    `labels` has the id column and `toxic`; only its rows that `learn_from`
    holds for are learnt from. `offending` lists the sentences, counted from 0,
    that are more likely toxic than not; sentences end at ".", "!", "?" and line
    ends. Null and empty texts score 0. Repeated rows get the same score.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    known = labels.filter(learn_from).select(F.col(id_column).alias("id"), "toxic")
    shared = docs.sparkSession.sparkContext.broadcast(_learn(docs, known))

    @F.arrow_udf("struct<score double, offending array<int>>")
    def score(values: pa.Array) -> pa.Array:
        scores, offending = [np.zeros(0)], []
        for _, data, offsets in slices(values):
            words, sentence, texts = _sentences(data, offsets)
            each = shared.value.sentences(words, sentence, len(texts)) * (np.bincount(sentence, minlength=len(texts)) > 0)
            scores.append(_any_of(each, texts, len(offsets) - 1))
            at = np.flatnonzero(each > 0.5)
            place = at - np.searchsorted(texts, texts[at])
            cuts = np.searchsorted(texts[at], np.arange(len(offsets)))
            offending += [place[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(offending, pa.list_(pa.int32()))], ["score", "offending"])

    return docs.withColumn("found", score("text")).select(F.col("id").alias(id_column), "found.score", "found.offending")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, learnt from two thirds of the labels."""
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    return toxicity(docs, labels, ~held_out(3, 1)).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "offending")

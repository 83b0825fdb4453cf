"""Language identification by naive Bayes over hashed character n-grams.

Spark counts the n-grams of the documents whose language is known. The log
probabilities, one row of `BUCKETS` for each language, are sent to every
executor, where texts are scored in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm.hashing import slices
from pulsefold.llm.quality import held_out

BUCKETS = 1 << 14
SIZES = (1, 2, 3)
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, its small letter's code, or 0 if it is no letter."""
    small = ((c, c.lower()) for c in map(chr, range(0x110000)))
    return np.fromiter((ord(s) if len(s) == 1 else ord(c) if c.isalpha() else 0 for c, s in small), np.uint32, 0x110000) * np.fromiter(
        (c.isalpha() for c in map(chr, range(0x110000))), bool, 0x110000)


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all n-grams with a letter, the text of each, and whether each text has a letter."""
    codes = _letters()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)].astype(np.uint64)
    bounds = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    buckets, texts = [], []
    for size in SIZES:
        count = len(codes) - size + 1
        if count < 1:
            continue
        value, some = np.full(count, size, np.uint64), np.zeros(count, bool)
        for k in range(size):
            value = (value + codes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
            some |= codes[k : k + count] > 0
        keep = some & (text[:count] == text[size - 1 :])
        buckets.append((value[keep] >> np.uint64(50)).astype(np.int32))
        texts.append(text[:count][keep])
    has_letter = np.bincount(text[codes > 0], minlength=len(offsets) - 1) > 0
    none = np.zeros(0, np.int32)
    return np.concatenate(buckets or [none]), np.concatenate(texts or [none]), has_letter


def ngram_counts(docs: DataFrame, text: str, language: str) -> DataFrame:
    """How often each bucket occurs in each language: (language, bucket, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).to_pylist()
            for first, data, offsets in slices(batch.column(0)):
                buckets, texts, _ = ngrams(data, offsets)
                own = names[first : first + len(offsets) - 1]
                known = {name: i for i, name in enumerate(dict.fromkeys(own))}
                rows = np.array([known[name] for name in own], np.int64)[texts] * BUCKETS + buckets
                for name, found in zip(known, np.bincount(rows, minlength=len(known) * BUCKETS).reshape(-1, BUCKETS), strict=True):
                    totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(found[at])], ["language", "bucket", "n"])

    known = docs.filter(F.col(language).isNotNull()).select(F.col(text).alias("text"), F.col(language).alias("language"))
    return known.mapInArrow(count, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))


def languages(docs: DataFrame, learn_from: Column, text: str = "text", language: str = "lang") -> DataFrame:
    """Add `lang_pred` and `score`, the probability of that language, to every document.

    Only rows that `learn_from` holds for, with a language, are learnt from. A
    text that is null or has no letter, or any text if nothing could be learnt,
    is `und` with a score of 0. Ties go to the first language by name.
    """
    counts = ngram_counts(docs.filter(learn_from), text, language).collect()
    names = sorted({r["language"] for r in counts})
    table = np.ones((len(names), BUCKETS))
    place = {name: i for i, name in enumerate(names)}
    for row in counts:
        table[place[row["language"]], row["bucket"]] += row["n"]
    shared = docs.sparkSession.sparkContext.broadcast((names, np.log(table / table.sum(1, keepdims=True))))

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        known, logs = shared.value
        found, scores = [], []
        for _, data, offsets in slices(texts):
            buckets, rows, has_letter = ngrams(data, offsets)
            if not known:
                has_letter[:] = False
            sums = np.stack([np.bincount(rows, logs[i][buckets], len(has_letter)) for i in range(len(known))] or [np.zeros(len(has_letter))])
            best = sums.argmax(0)
            found += [known[i] if ok else UNKNOWN for i, ok in zip(best, has_letter, strict=True)]
            scores.append(np.where(has_letter, 1 / np.exp(sums - sums.max(0)).sum(0), 0.0))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["lang_pred", "score"])

    return docs.withColumn("predicted", predict(text)).select(*docs.columns, "predicted.lang_pred", "predicted.score")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those that name theirs."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    return languages(docs, ~held_out(5, 0)).select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")

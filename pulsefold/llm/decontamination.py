"""Find benchmark passages in training documents by winnowing.

Both sides are cut into words and into windows of ten words in a row. The
smallest hash of a window's eight-word grams is its fingerprint, so that two
texts which share ten words in a row share a fingerprint. Fingerprints of
documents are matched with those of the benchmark, and windows that match are
compared word by word; overlapping windows add up to the whole shared passage.
A benchmark item of fewer than ten words is a single, shorter window.

All steps are built-in column functions, compiled into one pass over the texts.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.session import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 8
#: Fingerprints of the benchmark that are sent to every executor at a time; more make further passes.
FINGERPRINTS_AT_ONCE = 500_000

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def small_letters(value: Column) -> Column:
    """The value with ASCII capitals as small letters and all else as it is."""
    ascii_only = F.octet_length(value) == F.char_length(value)
    return F.when(ascii_only, F.lower(value)).otherwise(F.translate(value, ascii_uppercase, ascii_lowercase))


def words(text: str) -> Column:
    """The words of a text: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return F.array_remove(F.split(small_letters(F.coalesce(F.col(text), F.lit(""))), NOT_IN_WORDS), "")


def fingerprint(array: str, start: Column, length: int) -> Column:
    """The smallest hash of the grams in the window of `length` words from `start`, counted from 0."""
    size = min(GRAM_WORDS, length)
    word = lambda k: F.col(array)[start + k]
    grams = [F.xxhash64(*(word(i + k) for k in range(size))) for i in range(length - size + 1)]
    return F.least(*grams) if len(grams) > 1 else grams[0]


def window(array: str, start: Column, length: int) -> Column:
    """The text of the window of `length` words from `start`, counted from 0."""
    return F.concat_ws(" ", *(F.col(array)[start + k] for k in range(length)))


def windows_of(texts: DataFrame, length: int) -> DataFrame:
    """Add `start`: -1 for the text itself, then the first word of each of its windows."""
    last = F.greatest(F.lit(-1), F.size("words") - length)
    return texts.withColumn("start", F.explode(F.sequence(F.lit(-1), last)))


def benchmark_windows(items: DataFrame, length: int) -> DataFrame:
    """Each distinct window of the items: (window, fingerprint, items). `items` has (item, words)."""
    size = F.size("words")
    own = items.filter(size >= length if length == WINDOW_WORDS else size == length)
    start = F.col("start")
    each = windows_of(own, length).filter("start >= 0").select(
        "item", window("words", start, length).alias("window"), fingerprint("words", start, length).alias("fingerprint"))
    return each.groupBy("window", "fingerprint").agg(F.collect_set("item").alias("items"))


def matched_windows(docs: DataFrame, known: DataFrame, length: int) -> DataFrame:
    """Every document once, and once for each window with a `known` fingerprint.

    `docs` has (id, text_key, words). Returns (id, text_key, n_words, start, length,
    window); the row of the document itself has a start of -1.
    """
    start = F.col("start")
    hashed = windows_of(docs, length).withColumn("fingerprint", F.when(start >= 0, fingerprint("words", start, length)))
    matched = hashed.join(F.broadcast(known.withColumn("known", F.lit(True))), "fingerprint", "left")
    return matched.filter("known or start = -1").select(
        "id", "text_key", F.size("words").alias("n_words"), "start", F.lit(length).alias("length"),
        F.when(start >= 0, window("words", start, length)).alias("window"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark words in each document: (id, n_words, hits, n_hit, items).

    `hits` has the (first, last) words of each place where a window of the
    benchmark occurs (null: none), `n_hit` counts the words inside any, and `items` has the
    ids, as text, of the items with such a window. Null and empty texts have no
    words, on either side, and match nothing. An item without an id marks words but isn't
    named. There is a result for each row, also where rows repeat an id or have none.
    """
    # The hash tells texts with the same id apart.
    docs = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"), words(text).alias("words"))
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), words(item_text).alias("words"))
    lengths = {r[0] for r in items.select(F.least(F.size("words"), F.lit(WINDOW_WORDS))).distinct().collect()}
    found, windows = [], []
    for length in sorted(lengths - {0} | {WINDOW_WORDS}):
        own = materialize(benchmark_windows(items, length))
        known = own.select("fingerprint").distinct()
        passes = max(1, -(-known.count() // FINGERPRINTS_AT_ONCE))
        for k in range(passes):
            part = matched_windows(docs, known.filter(F.pmod("fingerprint", F.lit(passes)) == k), length)
            found.append(part if length == WINDOW_WORDS and k == 0 else part.filter("start >= 0"))
        windows.append(own.select("window", "items"))
    found = materialize(reduce(DataFrame.union, found))
    span = F.struct((F.col("start") + 1).alias("first"), (F.col("start") + F.col("length")).alias("last"))
    windows = reduce(DataFrame.union, windows)
    hits = found.filter("start >= 0").select("id", "text_key", "window", span.alias("span")).join(windows, "window").groupBy("id", "text_key").agg(
        F.sort_array(F.collect_set("span")).alias("hits"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, x: F.struct((done["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(done["end"], x["first"] - 1))).alias("n"),
                                 F.greatest(done["end"], x["last"]).alias("end")), lambda done: done["n"])
    hits = hits.select(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"), "hits", covered.alias("n_hit"), "items")
    every = found.filter("start = -1").select("id", "text_key", F.col("n_words").cast("long").alias("n_words"))
    return every.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left").select(
        F.col("id").alias(id_column), "n_words", "hits",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    found = contamination(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))

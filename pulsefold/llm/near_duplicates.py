"""Near-duplicate documents by MinHash.

A document is the set of its distinct word shingles. Two documents are linked
when their sets overlap by at least `similarity` (intersection over union), and
linked documents form groups.

* One-permutation hashing cuts the hash range into bins and keeps each bin's
  smallest shingle hash, so a document is hashed once for all bins. A bin
  without shingles borrows from a bin drawn for it (optimal densification).
* Bands of bins give bucket keys. Equal sets are merged before, so that a
  thousand copies of a text count as one in every later step.
* In each bucket, the most central member is paired with the others: a star,
  whose size is that of the bucket, not its square. Each pair is checked on the
  full sets, and groups are found by passing the smallest id along the links.
* Members of a bucket that are still in different groups are compared by odd
  sketches, a few bytes a document, which tell how many shingles two sets
  differ in at least. Pairs that this doesn't rule out are checked in full, so
  that no link inside a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.llm.hashing import mix, shingle_hashes, slices, word_hashes
from pulsefold.session import materialize

SHINGLE_WORDS = 5
#: Two sets at a similarity of 0.85 share no band with a probability of 3e-6.
BANDS, BAND_BINS = 40, 8
BINS = BANDS * BAND_BINS
#: 64-bit words of an odd sketch.
SKETCH_WORDS = 8
#: Members of a bucket outside its largest group that one task compares with the others.
BLOCK_MEMBERS = 1000
#: Slots of the filter of candidate ids that is sent to every executor (2 MB).
FILTER_SLOTS = 1 << 24

_SEPARATOR = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_EMPTY = np.uint64(2**64 - 1)
#: For each bin, the order in which it asks other bins for a value.
_DONORS = np.random.default_rng(7).permuted(np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1)


def _sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, rows, hashes, row of each hash): each row's distinct shingles, in order."""
    for first, data, offsets in slices(texts):
        words, bounds = word_hashes(data, offsets, _SEPARATOR)
        hashes, rows = shingle_hashes(words, bounds, SHINGLE_WORDS)
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        yield first, len(offsets) - 1, hashes[new], rows[new]


def signatures(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """The densified smallest hash of each bin, for `count` non-empty sets."""
    bins = ((mix(hashes) >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    found = np.full(count * BINS, _EMPTY)
    np.minimum.at(found, rows * BINS + bins, hashes)
    found = found.reshape(count, BINS)
    filled, result = found != _EMPTY, found.copy()
    row, column = np.nonzero(~filled)
    for attempt in range(BINS):
        if not len(row):
            break
        donor = _DONORS[column, attempt]
        ready = filled[row, donor]
        result[row[ready], column[ready]] = found[row[ready], donor[ready]]
        row, column = row[~ready], column[~ready]
    return result


def _band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(signature), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_BINS):
        keys = mix(keys + signature[:, k::BAND_BINS])
    return keys


def odd_sketches(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """For each of `count` sets, a bit per hash slot: whether an odd number of its shingles falls there.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    slot = mix(hashes + np.uint64(3)) % np.uint64(SKETCH_WORDS * 64)
    found = np.zeros((count, SKETCH_WORDS), np.uint64)
    np.bitwise_xor.at(found, (rows, (slot >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (slot & np.uint64(63)))
    return found


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, count, hashes, rows in _sets(batch.column(1)):
            sizes = np.bincount(rows, minlength=count)
            keys = np.zeros((2, count), np.uint64)
            for k, salt in enumerate((1, 2)):
                np.add.at(keys[k], rows, mix(hashes + np.uint64(salt)))
            full = np.flatnonzero(sizes)
            place = np.cumsum(sizes > 0) - 1
            bands = _band_keys(signatures(hashes, place[rows], len(full)))
            offsets = np.append(0, np.cumsum(np.where(sizes > 0, BANDS, 0))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, count), pa.array(sizes.astype(np.int64)),
                pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64))),
            ], ["id", "n_shingles", "key1", "key2", "bands"])


def _candidate_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets of the documents with the given ids: (id, shingles, sketch).

    A bitmap of fixed size keeps the sets of most other documents out of the
    join; it may let some through, which the join then drops.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_SLOTS))
    bitmap = np.zeros(FILTER_SLOTS // 8, np.uint8)
    parts = ids.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    for part, bits in parts.collect():
        at = (part - 1) * len(bits)
        bitmap[at : at + len(bits)] = np.frombuffer(bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            slots = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((wanted[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)))
            for first, count, hashes, rows in _sets(batch.column(1)):
                offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=count))).astype(np.int32)
                places = np.arange(0, count * SKETCH_WORDS + 1, SKETCH_WORDS, dtype=np.int32)
                sketches = odd_sketches(hashes, rows, count).ravel().view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, count),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(places), pa.array(sketches)),
                ], ["id", "shingles", "sketch"])

    sets = docs.select("id", "text", slot.alias("slot")).mapInArrow(build, "id long, shingles array<long>, sketch array<long>")
    return sets.join(ids, "id", "left_semi")


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The members of buckets with several: (bucket, id, weight). `buckets` has (bucket, id).

    `weight` says how central a member is: the sum of the sizes of its buckets.
    A text and its edited copies meet in more buckets than two of the copies do.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    shared = materialize(buckets.join(sizes, "bucket"))
    return materialize(shared.join(shared.groupBy("id").agg(F.sum("size").alias("weight")), "id").drop("size"))


def candidate_stars(members: DataFrame) -> DataFrame:
    """Pair the most central member of each bucket with its others: (a, b). `members` has (bucket, id, weight)."""
    center = F.first("id").over(Window.partitionBy("bucket").orderBy(F.desc("weight"), "id"))
    pairs = members.withColumn("center", center).filter("center != id")
    return pairs.select(F.least("center", "id").alias("a"), F.greatest("center", "id").alias("b")).distinct()


def pairs_apart(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of a bucket's members in different groups that may be alike enough: (a, b).

    `members` has (bucket, id, component). Members outside the largest group of
    their bucket are compared with all members, in blocks of about
    `BLOCK_MEMBERS`. With d the number of shingles in which two sets differ and
    t the sum of their sizes, they are linked if d * (100 + percent) <= t * (100 - percent).
    """
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    split = parts.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("others")).filter("others > 0")
    split = split.select("bucket", "main", F.ceil(F.col("others") / BLOCK_MEMBERS).alias("blocks"))
    sketches = sets.select("id", F.size("shingles").alias("size"), "sketch")
    members = materialize(members.join(split, "bucket").join(sketches, "id"))
    left = members.filter("component != main").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).alias("x")
    right = members.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).alias("y")
    bits = sum(F.bit_count(F.col("x.sketch")[k].bitwiseXOR(F.col("y.sketch")[k])) for k in range(SKETCH_WORDS))
    differ = F.greatest(bits, F.abs(F.col("x.size") - F.col("y.size")))
    pairs = left.join(right, (
        F.expr("x.bucket = y.bucket and x.block = y.block and x.component != y.component and (y.component = y.main or x.id < y.id)")
        & (differ * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent))))
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough; `sets` has (id, shingles)."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size(F.array_intersect("left", "right")).alias("common"), (F.size("left") + F.size("right")).alias("total"))
    return both.filter(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: (id, component). `links` has (a, b).

    Every round points each node's larger neighbours, then its smaller ones, at
    the smallest of them, until only stars around the smallest ids are left.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = materialize(
            small.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", "least")).filter("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Group near-duplicate documents: (id, n_shingles, component_id, kept).

    Words are runs of characters other than white space, ASCII capitals as small
    letters. A text of fewer words than a shingle is one shingle. Documents are
    linked when 100 * intersection >= percent * union; `component_id` is the
    smallest id of a group, whose row is the one `kept`. Null and empty texts
    have no shingles and are linked with nothing. A repeated row is returned as
    often as it occurs; a null id joins the group of its text.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    described = materialize(docs.mapInArrow(_describe, "id long, n_shingles long, key1 long, key2 long, bands array<long>"))
    classes = described.filter("n_shingles > 0").groupBy("key1", "key2").agg(
        F.min("id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    classes = materialize(classes)
    buckets = classes.filter("first_id is not null").select(F.explode("bands").alias("bucket"), F.col("first_id").alias("id"))
    members = shared_buckets(buckets)
    sets = materialize(_candidate_sets(docs, members.select("id").distinct()).dropDuplicates(["id"]))
    groups = smallest_reachable(confirmed_links(candidate_stars(members), sets, percent))
    grouped = members.join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    more = confirmed_links(pairs_apart(grouped, sets, percent), sets, percent)
    groups = smallest_reachable(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    classes = classes.select("key1", "key2", "first_id").join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
    classes = classes.select("key1", "key2", F.coalesce("component", "first_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return described.drop("bands").join(classes, ["key1", "key2"], "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))

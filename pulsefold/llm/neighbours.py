"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree hashes vectors to long bit strings, one bit for each random plane, and
keeps them as a sorted array. A query descends to the longest prefix that it
shares with any string. If the trees hold too few candidates there, all ascend
together, a bit at a time, to shorter prefixes with more of them. Candidates are
ranked by their exact inner product.

Every task keeps a forest for each `CHUNK` of the vectors that it reads, and
queries are sent to all tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TREES, BITS = 6, 24
#: Candidates that the trees must hold together, as a multiple of the vectors in the forest. Vectors without
#: clusters need many for a good recall, clustered ones few, so each table's reach is the first of these that
#: finds `RECALL` of the neighbours in a sample of it. With the last, all vectors are candidates.
REACHES, RECALL = (0.05, 0.1, 0.2, 0.4, 0.8, 1.2, 1.6, 2.4, TREES), 0.95
#: Vectors in that sample (about, and twice as many at most), and how many of them are searched for.
SAMPLE, SAMPLE_QUERIES = 20_000, 200
#: Vectors of a forest, and queries that are sent out at a time.
CHUNK, QUERY_BLOCK = 50_000, 10_000


class PrefixForest:
    """Sorted hash strings of some vectors in each of `TREES` trees."""

    def __init__(self, vectors: np.ndarray):
        # One more component makes all lengths equal, so that the nearest by angle has the largest inner product.
        squares = (vectors**2).sum(1)
        level = np.append(vectors, np.sqrt(squares.max() - squares)[:, None], 1)
        self.planes = np.random.default_rng(11).standard_normal((TREES, level.shape[1], BITS))
        codes = [self._codes(level, planes) for planes in self.planes]
        self.orders = [np.argsort(c, kind="stable") for c in codes]
        self.codes = [c[order] for c, order in zip(codes, self.orders, strict=True)]

    @staticmethod
    def _codes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (vectors @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1))

    def candidates(self, queries: np.ndarray, wanted: float) -> Iterator[np.ndarray]:
        """For each query, which vectors share a prefix with it in some tree."""
        level = np.append(queries, np.zeros((len(queries), 1)), 1)
        own = np.stack([self._codes(level, planes) for planes in self.planes])
        first, last = np.zeros((2, TREES, len(queries)), np.int64)
        open_ = np.arange(len(queries))
        for cut in range(BITS + 1):
            low = own[:, open_] >> cut << cut
            for tree, codes in enumerate(self.codes):
                first[tree, open_] = np.searchsorted(codes, low[tree])
                last[tree, open_] = np.searchsorted(codes, low[tree] + (1 << cut))
            open_ = open_[(last - first)[:, open_].sum(0) < wanted]
            if not len(open_):
                break
        for i in range(len(queries)):
            found = np.zeros(len(self.orders[0]), bool)
            for tree, order in enumerate(self.orders):
                found[order[first[tree, i] : last[tree, i]]] = True
            yield found


def sufficient_reach(vectors: np.ndarray, count: int) -> float:
    """The first of `REACHES` that finds `RECALL` of the `count` nearest vectors of those at the start of `vectors`."""
    queries = vectors[:SAMPLE_QUERIES]
    count = min(count, len(vectors) - 1)
    if count < 1:
        return REACHES[-1]
    scores = queries @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argpartition(scores, -count, 1)[:, -count:]
    forest = PrefixForest(vectors)
    for reach in REACHES[:-1]:
        found = forest.candidates(queries, max(reach * len(vectors), count + 1))
        if np.mean([held[own].mean() for held, own in zip(found, nearest, strict=True)]) >= RECALL:
            return reach
    return REACHES[-1]


def _nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, count: int, reach: float) -> Iterator[tuple]:
    forest = PrefixForest(vectors)
    wanted = min(max(reach * len(ids), count + 1), TREES * len(ids))
    for query_id, query, found in zip(query_ids, queries, forest.candidates(queries, wanted), strict=True):
        at = np.flatnonzero(found & (ids != query_id))
        scores = vectors[at] @ query
        if len(at) > count:
            # The matrix product may round equal vectors differently, so the last places are decided on exact sums.
            at = at[scores >= np.partition(scores, -count)[-count] - 1e-9 * (1 + np.abs(scores).max())]
        scores = (vectors[at] * query).sum(1)
        best = np.lexsort((ids[at], -scores))[:count]
        yield np.full(len(best), query_id), ids[at][best], scores[best]


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: Column, count: int = 20, id_column: str = "vec_id",
                       vector: str = "embedding", reach: float | None = None) -> DataFrame:
    """The `count` nearest other rows of each row that `queries` holds for.

    Returns (query_id, rank, id, score), the largest inner product first and ties
    by the smaller id. Null and zero vectors and those with null or non-finite
    components take no part, nor do those of another length than the query. Rows
    that repeat an id are candidates of their own, but never of that id; rows without
    an id take no part. `reach` is chosen on a sample of the table unless given.
    """
    spark = vectors.sparkSession
    rows = vectors.filter(usable(vector) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("is_query"))
    asked = rows.filter("is_query").select("id", "vector", F.size("vector").alias("length"))
    sizes = rows.groupBy(F.size("vector")).agg(F.count_if("is_query"), F.count("*")).collect()
    results = [spark.createDataFrame([], "query_id long, id long, score double")]
    for length, total, of_length in sizes:
        blocks = -(-total // QUERY_BLOCK)
        if blocks and reach is None:
            one_in = -(-of_length // SAMPLE)
            sample = rows.filter((F.size("vector") == length) & (F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(one_in)) == 0))
            sample = sample.select("vector").limit(2 * SAMPLE).toArrow()["vector"].combine_chunks()
            enough = sufficient_reach(_matrix(sample, length), count) if len(sample) else REACHES[-1]
        else:
            enough = reach
        for k in range(blocks):
            block = asked.filter((F.col("length") == length) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == k)).dropDuplicates(["id"]).toArrow()
            if len(block):
                found = _matrix(block["vector"].combine_chunks(), length)
                results.append(_search(rows.filter(F.size("vector") == length), block["id"].to_numpy(), found, count, enough))
    every = results[0]
    for part in results[1:]:
        every = every.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return every.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _search(rows: DataFrame, query_ids: np.ndarray, queries: np.ndarray, count: int, reach: float) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast((query_ids, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = shared.value
        held: list[pa.RecordBatch] = []

        def answer() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, vectors = table["id"].to_numpy(), _matrix(table["vector"].combine_chunks(), queries.shape[1])
            for found in _nearest(ids, vectors, query_ids, queries, count, reach):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "id", "score"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CHUNK:
                yield from answer()
                held = []
        if sum(map(len, held)):
            yield from answer()

    return rows.select("id", "vector").mapInArrow(search, "query_id long, id long, score double")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % 20 == 0).select(
        "query_id", "rank", "vec_id", "score")

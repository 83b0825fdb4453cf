"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text into runs of bytes. Wherever tokens of both end at
the same byte, the text is cut into groups; tokens are linked when their bytes
overlap. Each link is rated by how many documents of the corpus hold its pair of
ids linked.

A text's tokens are cut into byte ranges, and every range gives a `Fragment`: an
open head, closed groups and an open tail. Joining two neighbours closes the group
across their border, and joining is associative, so the ranges of a very long text
are aligned in different tasks and joined in a tree. A shorter text is one range.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsefold.llm.bpe import BYTE_LETTERS
from pulsefold.session import materialize, run_folder

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How a byte-level tokenizer of this kind splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text in a range, and neighbouring ranges that one task joins.
RANGE_BYTES, FAN_IN = 1 << 20, 16
#: Pairs of ids whose counts are sent to every executor, 17 bytes each; the others are joined.
TABLE_PAIRS = 1_000_000
#: Tokens that a task aligns at a time, and distinct pairs that it counts before it hands them on.
STEP_TOKENS, COUNTED_PAIRS = 400_000, 1_000_000

FRAGMENT = ("closed boolean, n_a long, n_b long, head_a binary, head_b binary, groups string, n_groups long, links binary, "
            "tail_a binary, tail_b binary")


class Vocabularies:
    """The two tokenizers, A (byte-level) and B (pieces), and the bytes of their tokens."""

    def __init__(self, byte_spec: str, piece_model: bytes):
        spec = json.loads(byte_spec)
        added = {token["content"] for token in spec["added_tokens"]}
        byte_of = {chr(BYTE_LETTERS.get(b, b)): b for b in range(256)}
        ranks = {bytes(map(byte_of.get, piece)): i for piece, i in spec["model"]["vocab"].items() if piece not in added}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_itself = Tokenizer.from_str(byte_spec)
        self.a_itself.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        a_bytes = np.full(max(ranks.values()) + 1, b"", object)
        a_bytes[list(ranks.values())] = list(ranks)
        b_bytes = np.array([self._piece_bytes(i) for i in range(self.b.get_piece_size())], object)
        self.bytes = a_bytes, b_bytes
        self.sizes = tuple(np.array(list(map(len, table)), np.int64) for table in self.bytes)
        #: Ids as text, with what follows them inside a group and at its end.
        self.names = tuple(np.array([[f"{i}{mark}" for i in range(len(table))] for mark in marks], object)
                           for table, marks in zip(self.bytes, (",|", ",;"), strict=True))

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both, or none if the tokens of one don't spell the text with a space before it."""
        spaced = f" {text}"
        try:
            a = self.a.encode_to_numpy(spaced, disallowed_special=()).astype(np.int64)
        except ValueError:  # the faster splitter gives up on a million blanks in a row
            a = np.array(self.a_itself.encode(spaced, add_special_tokens=False).ids, np.int64)
        ids = a, np.array(self.b.encode(text), np.int64)
        whole = spaced.encode()
        if not text or any(b"".join(table[i].tolist()) != whole for table, i in zip(self.bytes, ids, strict=True)):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return ids


@lru_cache(maxsize=1)
def load_vocabularies(byte_spec: str, piece_model: bytes) -> Vocabularies:
    return Vocabularies(byte_spec, piece_model)


@dataclass
class Groups:
    """Aligned groups of one text: `1,2|3;4|5,6`, their number, and a code for every link."""

    text: str
    count: int
    links: np.ndarray


def closed_groups(v: Vocabularies, a: np.ndarray, b: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray, texts: bool = True) -> Iterator[Groups]:
    """The groups of several texts whose tokens follow each other in `a` and `b`.

    Each text has so many tokens of both, and these spell the same bytes. The groups' text may be left out.
    """
    a_ends, b_ends = np.cumsum(v.sizes[0][a]), np.cumsum(v.sizes[1][b])
    near = np.searchsorted(b_ends, a_ends)
    a_cuts, b_cuts = b_ends[near] == a_ends, np.zeros(len(b), bool)
    b_cuts[near[a_cuts]] = True
    # Between two neighbouring ends of any kind lies one link. Sorting merges two ordered runs.
    link_ends = np.sort(np.concatenate([a_ends, b_ends[~b_cuts]]), kind="stable")
    links = a[np.searchsorted(a_ends, link_ends)] * len(v.sizes[1]) + b[np.searchsorted(b_ends, link_ends)]
    a_closed, b_closed = (np.append(0, np.flatnonzero(cuts) + 1) for cuts in (a_cuts, b_cuts))
    a_last, b_last = np.cumsum(a_counts), np.cumsum(b_counts)
    if texts:
        # A group's tokens of A come first, then those of B.
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + b_closed[np.cumsum(a_cuts) - a_cuts]] = v.names[0][a_cuts.astype(int), a]
        names[np.arange(len(b)) + a_closed[np.cumsum(b_cuts) - b_cuts + 1]] = v.names[1][b_cuts.astype(int), b]
    link_last, group_last = np.searchsorted(link_ends, np.append(0, a_ends)[a_last], "right"), np.searchsorted(a_closed, a_last)
    token = link = group = 0
    for next_token, next_link, next_group in zip((a_last + b_last).tolist(), link_last.tolist(), group_last.tolist(), strict=True):
        text = "".join(names[token:next_token].tolist())[:-1] if texts else ""
        yield Groups(text, next_group - group, links[link:next_link])
        token, link, group = next_token, next_link, next_group


def one_text(v: Vocabularies, a: np.ndarray, b: np.ndarray) -> Groups:
    return next(closed_groups(v, a, b, np.array([len(a)]), np.array([len(b)])))


@dataclass
class Fragment:
    """Tokens of some neighbouring bytes: those up to the first place where both sides end, groups, and the rest.

    Without such a place, all tokens are in the head and there are no groups (`None`).
    """

    head: tuple[np.ndarray, np.ndarray]
    groups: Groups | None
    tail: tuple[np.ndarray, np.ndarray]


def fragment(v: Vocabularies, a: np.ndarray, b: np.ndarray, a_start: int, b_start: int) -> Fragment:
    """The fragment of a range whose tokens start at these bytes of the text."""
    a_ends, b_ends = a_start + np.cumsum(v.sizes[0][a]), b_start + np.cumsum(v.sizes[1][b])
    shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
    if not len(shared):
        return Fragment((a, b), None, (a[:0], b[:0]))
    (a0, a1), (b0, b1) = (np.searchsorted(ends, shared[[0, -1]]) + 1 for ends in (a_ends, b_ends))
    return Fragment((a[:a0], b[:b0]), one_text(v, a[a0:a1], b[b0:b1]), (a[a1:], b[b1:]))


def _both(x: tuple, y: tuple) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([x[0], y[0]]), np.concatenate([x[1], y[1]])


def joined(parts: list[Groups]) -> Groups:
    return Groups(";".join(p.text for p in parts if p.count), sum(p.count for p in parts), np.concatenate([p.links for p in parts]))


def join_fragments(v: Vocabularies, left: Fragment, right: Fragment) -> Fragment:
    """The fragment of both ranges; the group that reaches over their border closes if both have a shared end."""
    if left.groups is None:
        return Fragment(_both(left.head, right.head), right.groups, right.tail)
    if right.groups is None:
        return Fragment(left.head, left.groups, _both(left.tail, right.head))
    return Fragment(left.head, joined([left.groups, one_text(v, *_both(left.tail, right.head)), right.groups]), right.tail)


def _pack(ids: np.ndarray) -> bytes:
    """Ids as bytes; 16 bits hold those of most vocabularies."""
    return b"s" + ids.astype("<u2").tobytes() if not len(ids) or ids.max() < 1 << 16 else b"l" + ids.astype("<u4").tobytes()


def _unpack(data: bytes | None) -> np.ndarray:
    return np.frombuffer(data, "<u2" if data[:1] == b"s" else "<u4", offset=1).astype(np.int64) if data else np.zeros(0, np.int64)


def _fragment_row(f: Fragment, n_a: int, n_b: int) -> tuple:
    groups = f.groups or Groups("", 0, np.zeros(0, np.int64))
    return f.groups is not None, n_a, n_b, *map(_pack, f.head), groups.text, groups.count, groups.links.tobytes(), *map(_pack, f.tail)


def _row_fragment(row: dict) -> Fragment:
    groups = Groups(row["groups"], row["n_groups"], np.frombuffer(row["links"], np.int64)) if row["closed"] else None
    return Fragment((_unpack(row["head_a"]), _unpack(row["head_b"])), groups, (_unpack(row["tail_a"]), _unpack(row["tail_b"])))


def token_ranges(docs: DataFrame, spec, key: str, text: str, range_bytes: int) -> DataFrame:
    """Encode every text, and cut the tokens of long ones into ranges by the byte that they end at.

    Returns a row of its own number, the key, the range and the number of ranges, its tokens and where they start.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"row long, key {kind}, part int, parts int, a binary, b binary, a_start long, b_start long"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = load_vocabularies(*spec.value)
        for batch in batches:
            rows, size = [], 0
            for at, value in enumerate(batch.column("text")):
                a, b = v.encode(value.as_py() or "")
                a_ends, b_ends = np.cumsum(v.sizes[0][a]), np.cumsum(v.sizes[1][b])
                borders = np.arange(1, -(-int(a_ends[-1]) // range_bytes)) * range_bytes if len(a) else []
                a_cuts, b_cuts = ([0, *np.searchsorted(ends, borders, "right"), len(ends)] for ends in (a_ends, b_ends))
                for part in range(len(a_cuts) - 1):
                    (a0, a1), (b0, b1) = a_cuts[part : part + 2], b_cuts[part : part + 2]
                    rows.append((at, part, len(a_cuts) - 1, _pack(a[a0:a1]), _pack(b[b0:b1]),
                                 int(a_ends[a0 - 1]) if a0 else 0, int(b_ends[b0 - 1]) if b0 else 0))
                size += len(a)
                if size > STEP_TOKENS:
                    yield _ranges_batch(batch, rows)
                    rows, size = [], 0
            if rows:
                yield _ranges_batch(batch, rows)

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(encode, schema)


def _ranges_batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    at, part, parts, a, b, a_start, b_start = zip(*rows, strict=True)
    taken = batch.select(["row", "key"]).take(pa.array(at))
    columns = [pa.array(part, pa.int32()), pa.array(parts, pa.int32()), pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array(a_start), pa.array(b_start)]
    return pa.RecordBatch.from_arrays([*taken.columns, *columns], ["row", "key", "part", "parts", "a", "b", "a_start", "b_start"])


def _fragments_table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def joined_ranges(ranges: DataFrame, spec, parts: int) -> DataFrame:
    """One fragment for every text of several ranges, joined in a tree of `FAN_IN` neighbours a step."""
    key = ranges.schema["key"].dataType.simpleString()
    schema = f"row long, key {key}, part int, {FRAGMENT}"
    arrow = ranges.select("row", "key", F.lit(0).alias("part"), *(F.lit(None).cast(x.split()[1]).alias(x.split()[0]) for x in FRAGMENT.split(", "))).limit(0).toArrow().schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = load_vocabularies(*spec.value)
        for batch in batches:
            for r in batch.to_pylist():
                a, b = _unpack(r["a"]), _unpack(r["b"])
                yield _fragments_table([(r["row"], r["key"], r["part"], *_fragment_row(fragment(v, a, b, r["a_start"], r["b_start"]), len(a), len(b)))], arrow)

    def join(table: pa.Table) -> pa.Table:
        v = load_vocabularies(*spec.value)
        rows = table.sort_by("part").to_pylist()
        whole = _row_fragment(rows[0])
        for row in rows[1:]:
            whole = join_fragments(v, whole, _row_fragment(row))
        n_a, n_b = (sum(r[n] for r in rows) for n in ("n_a", "n_b"))
        return pa.Table.from_batches([_fragments_table([(rows[0]["row"], rows[0]["key"], rows[0]["part"] // FAN_IN, *_fragment_row(whole, n_a, n_b))], arrow)])

    fragments = ranges.repartition("row", "part").mapInArrow(cut, schema)
    while parts > 1:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("up")).applyInArrow(join, schema)
        parts = -(-parts // FAN_IN)
    return fragments


def _closed(batches: Iterator[pa.RecordBatch], v: Vocabularies, texts: bool = True) -> Iterator[tuple[pa.RecordBatch, list[Groups]]]:
    """Batches of texts with their groups; a text starts where both sides do, so its head is whole groups."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column("head_a")).to_numpy(zero_copy_only=False)
        steps = np.cumsum(sizes) // (2 * STEP_TOKENS)
        for step in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(steps)) + 1):
            if not len(step):
                continue
            part = batch.slice(step[0], len(step))
            a, b = ([_unpack(x) for x in part.column(c).to_pylist()] for c in ("head_a", "head_b"))
            heads = closed_groups(v, np.concatenate(a), np.concatenate(b), np.array(list(map(len, a))), np.array(list(map(len, b))), texts)
            bodies = zip(*(part.column(c).to_pylist() for c in ("groups", "n_groups", "links")), strict=True)
            yield part, [joined([head, Groups(text, n, np.frombuffer(links, np.int64))]) if n else head
                         for head, (text, n, links) in zip(heads, bodies, strict=True)]


def pair_documents(texts: DataFrame, spec) -> DataFrame:
    """In how many texts each pair of ids is linked: (pair, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = load_vocabularies(*spec.value)
        held, size = [], 0
        for _, groups in _closed(batches, v, texts=False):
            pairs = np.concatenate([np.unique(g.links) for g in groups])
            held.append(np.unique(pairs, return_counts=True))
            size += len(held[-1][0])
            if size > COUNTED_PAIRS:
                held = [_merged(held)]
                size = len(held[0][0])
                if size > COUNTED_PAIRS // 2:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, held[0])), ["pair", "n"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _merged(held))), ["pair", "n"])

    return texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _merged(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, at = np.unique(np.concatenate([pair for pair, _ in counted]), return_inverse=True)
    return pairs, np.bincount(at, np.concatenate([n for _, n in counted]), len(pairs)).astype(np.int64)


def _rare_sums(texts: DataFrame, spec, table, pairs: DataFrame) -> DataFrame:
    """Per row, the links whose pair is not in the table of frequent ones: (row, rare_best, rare_sum)."""

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, known = load_vocabularies(*spec.value), table.value[0]
        for batch, groups in _closed(batches, v, texts=False):
            for row, g in zip(batch.column("row").to_pylist(), groups, strict=True):
                pair, times = np.unique(g.links[~np.isin(g.links, known)], return_counts=True)
                if len(pair):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pair), row)), pa.array(pair), pa.array(times)], ["row", "pair", "times"])

    found = texts.mapInArrow(rare, "row long, pair long, times long").join(pairs, "pair")
    return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"),
                                    F.sum(F.col("times") * F.col("n")).alias("rare_sum"))


def align_tokens(docs: DataFrame, byte_spec: str, piece_model: bytes, key: str = "doc_id", text: str = "text",
                 range_bytes: int = RANGE_BYTES, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and one of pieces (B), for every row of `docs`.

    A encodes each text with a space before it, which B adds itself; strings of special tokens are plain text.
    Returns the key, `n_a`, `n_b`, `groups` (ids of A, then of B, as `1,2|3;4|5,6`), `n_groups`, `n_links`,
    `n_best` (links whose pair is in as many rows as any pair of their id of A) and `count_sum` (in how many
    rows each link's pair is linked, added up). Null and empty texts, and those that the tokens of A or B don't
    spell, have no tokens: zeros and no groups. Repeated rows and keys count as rows of their own, null keys
    stay, and other columns are left out.

    The `table_pairs` most frequent pairs are looked up in a table that every executor has. If there are more,
    the counts of the others are joined.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast((byte_spec, piece_model))
    folder = f"{run_folder(spark, 'alignment')}/ranges"
    token_ranges(docs, spec, key, text, range_bytes).write.option("compression", "zstd").parquet(folder)
    ranges = spark.read.parquet(folder)
    nothing = lambda kind: F.lit(b"").alias(kind)
    texts = ranges.filter("parts = 1").select(
        "row", "key", F.col("a").alias("head_a"), F.col("b").alias("head_b"), F.lit("").alias("groups"), F.lit(0).cast("long").alias("n_groups"), nothing("links"),
        *(F.greatest(F.floor((F.octet_length(c) - 1) / F.when(F.substring(c, 1, 1) == b"s", 2).otherwise(4)), F.lit(0)).cast("long").alias(f"n_{c}") for c in "ab"))
    parts = ranges.agg(F.max("parts")).first()[0] or 1
    if parts > 1:
        long_texts = materialize(joined_ranges(ranges.filter("parts > 1"), spec, parts))
        texts = texts.unionByName(long_texts.select(texts.columns))

    counted = materialize(pair_documents(texts, spec))
    width = load_vocabularies(byte_spec, piece_model).b.get_piece_size()
    first = F.floor(F.col("pair") / width)
    highest = counted.groupBy(first.alias("a")).agg(F.max("n").alias("highest"))
    pairs = counted.join(highest, first == F.col("a")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    frequent = pairs.orderBy(F.desc("n"), "pair").limit(table_pairs).toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "n", "best")))
    if counted.count() > table_pairs:
        texts = texts.join(_rare_sums(texts, spec, table, pairs), "row", "left")
    else:
        texts = texts.select("*", *(F.lit(0).cast("long").alias(c) for c in ("rare_best", "rare_sum")))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, (known, counts, best) = load_vocabularies(*spec.value), table.value
        for batch, groups in _closed(batches, v):
            sizes, links = np.array([len(g.links) for g in groups]), np.concatenate([g.links for g in groups])
            last = np.cumsum(sizes)
            at = np.searchsorted(known, links)
            at[at == len(known)] = 0
            found = known[at] == links if len(known) else np.zeros(len(links), bool)
            totals = []
            for each in (best, counts):
                running = np.append(0, np.cumsum(np.where(found, each[at], 0) if len(known) else found, dtype=np.int64))
                totals.append(running[last] - running[last - sizes])
            rare = [np.nan_to_num(batch.column(c).to_numpy(zero_copy_only=False)).astype(np.int64) for c in ("rare_best", "rare_sum")]
            columns = [pa.array([g.text for g in groups]), pa.array([g.count for g in groups], pa.int64()), pa.array(sizes, pa.int64()),
                       pa.array(totals[0] + rare[0]), pa.array(totals[1] + rare[1])]
            kept = [batch.column(c) for c in ("key", "n_a", "n_b")]
            yield pa.RecordBatch.from_arrays([*kept, *columns], ["key", "n_a", "n_b", "groups", "n_groups", "n_links", "n_best", "count_sum"])

    kind = docs.schema[key].dataType.simpleString()
    rated = texts.mapInArrow(rate, f"key {kind}, n_a long, n_b long, groups string, n_groups long, n_links long, n_best long, count_sum long")
    return rated.withColumnRenamed("key", key)


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """The two tokenizers' files in `folder`, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as spec, open(os.path.join(folder, PIECE_FILE), "rb") as model:
        return spec.read(), model.read()


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of both tokenizers align in every document, with a digest of the groups."""
    aligned = align_tokens(spark.read.parquet(f"{base}/documents.parquet"), *read_tokenizers())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))

"""BPE encoding and decoding through a table of distinct words.

Texts repeat their words, so the merges need not run per occurrence: the
corpus is split into words in Spark, each frequent distinct word is encoded
once, and the ids are joined back in the order of the words. Decoding looks
each id's piece up in a table of the vocabulary.

The joined table is held to `table_words` entries, the most frequent words of
the corpus, because it is sent to every executor. A rarer word is encoded where
it occurs, with the same merges, so the ids never depend on the table's size.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
TABLE_WORDS = 100_000
#: Distinct words that a task counts before it hands them on.
COUNTER_WORDS = 100_000

#: Words of lower-cased texts, by the characters that a text is limited to. Each
#: splits exactly as the tokenizer does; other texts go through the tokenizer.
CONTRACTION = "'(?:s|t|re|ve|m|ll|d)"
ASCII_WORD = re.compile(rf"[a-z]+|{CONTRACTION}|[0-9]|[^\sa-z0-9]+")
LATIN_WORD = re.compile(rf"[a-zªµºß-öø-ÿ]+|{CONTRACTION}|[0-9]|[^\sa-zªµºß-öø-ÿ0-9]+")
#: Characters of Latin-1 that Python and the tokenizer class differently.
UNLIKE = "\x1c\x1d\x1e\x1f²³¹¼½¾"

#: Byte-level alphabet: printable bytes stand for themselves, the others follow from U+0100.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


@lru_cache(maxsize=2)
def load_tokenizer(spec: str) -> Tokenizer:
    """The tokenizer of a JSON specification, without truncation and padding."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(text: str, tokenizer: Tokenizer) -> list[str]:
    """The normalised words of a text, in order, as the tokenizer splits them."""
    if not any(map(text.__contains__, UNLIKE)):
        if text.isascii():
            return ASCII_WORD.findall(text.lower())
        try:
            text.encode("latin-1")
            return LATIN_WORD.findall(text.lower())
        except UnicodeEncodeError:
            pass
    text = tokenizer.normalizer.normalize_str(text)
    return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _special_tokens(tokenizer: Tokenizer) -> re.Pattern:
    return re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or r"(?!)")


def _pack(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_word(word: str, tokenizer: Tokenizer) -> bytes:
    """The packed ids of one normalised word."""
    letters = word.encode().decode("latin-1").translate(BYTE_LETTERS)
    return _pack([token.id for token in tokenizer.model.tokenize(letters)])


class WordIds:
    """Packed ids by word; a word that the table lacks is encoded when it occurs."""

    def __init__(self, table: dict[str, bytes], tokenizer: Tokenizer):
        self.table, self.rare, self.tokenizer = table, {}, tokenizer

    def join(self, words: list[str]) -> bytes:
        ids = list(map(self.table.get, words))
        if None in ids:
            if len(self.rare) > COUNTER_WORDS:
                self.rare.clear()
            for at, word in enumerate(words):
                if ids[at] is None:
                    if (found := self.rare.get(word)) is None:
                        found = self.rare[word] = encode_word(word, self.tokenizer)
                    ids[at] = found
        return b"".join(ids)


def word_counts(texts: DataFrame, text: str, spec) -> DataFrame:
    """Count the words of all texts: (word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, counts = load_tokenizer(spec.value), Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(split_words(value.as_py() or "", tokenizer))
                if len(counts) > COUNTER_WORDS:
                    yield _counted(counts)
                    counts = Counter()
        yield _counted(counts)

    counted = texts.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter) -> pa.RecordBatch:
    # A word seen once here is rare; leaving it out only keeps it from the table of frequent words.
    often = {w: n for w, n in counts.items() if n > 1}
    return pa.RecordBatch.from_arrays([pa.array(often.keys(), pa.string()), pa.array(often.values(), pa.int64())], ["word", "n"])


class Pieces:
    """The pieces of a tokenizer by id."""

    def __init__(self, tokenizer: Tokenizer):
        size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.table = np.array([tokenizer.id_to_token(i) or "" for i in range(size)], object)

    def join(self, packed: bytes) -> str:
        return " ".join(self.table[np.frombuffer(packed, "<u4")])


def encode(docs: DataFrame, spec: str, text: str = "text", table_words: int = TABLE_WORDS, decoded: bool = False) -> DataFrame:
    """Add `token_ids`: the ids of each whole text as little-endian unsigned 32-bit integers.

    `spec` is the tokenizer's JSON. Ids equal the tokenizer's own without added
    special tokens. A null or empty text, or one of white space only, has no
    ids. Strings of special tokens inside a text become those tokens. Repeated
    rows and other columns stay as they are.

    With `decoded`, that column of `decode` is added in the same step, so that
    each task needs one tokenizer instead of two.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(spec)

    @F.arrow_udf("binary")
    def encode_words(words: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(shared.value)
        for batch in words:
            yield pa.array([encode_word(word, tokenizer) for word in batch.to_pylist()], pa.binary())

    frequent = word_counts(docs, text, shared).orderBy(F.desc("n"), "word").limit(table_words)
    encoded = frequent.repartition("word").select("word", encode_words("word").alias("ids"))
    table = context.broadcast({word: bytes(ids) for word, ids in encoded.collect()})

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def encode_text(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(shared.value)
        special, ids, pieces = _special_tokens(tokenizer), WordIds(table.value, tokenizer), Pieces(tokenizer) if decoded else None

        def one(value: str) -> bytes:
            if "<" in value and special.search(value):
                return _pack(tokenizer.encode(value, add_special_tokens=False).ids)
            return ids.join(split_words(value, tokenizer))

        for batch in texts:
            packed = [one(value.as_py() or "") for value in batch]
            joined = list(map(pieces.join, packed)) if decoded else [None] * len(packed)
            yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(joined, pa.string())], ["ids", "decoded"])

    encoded = docs.withColumn("token_ids", encode_text(text))
    return encoded.withColumns({"token_ids": F.col("token_ids.ids")} | ({"decoded": F.col("token_ids.decoded")} if decoded else {}))


def decode(docs: DataFrame, spec: str, ids: str = "token_ids") -> DataFrame:
    """Add `decoded`: the pieces of packed ids, joined as the tokenizer joins them.

    Special tokens are kept. Null or empty ids give an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    @F.arrow_udf("string")
    def join_pieces(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(load_tokenizer(shared.value))
        for batch in packed:
            yield pa.array([pieces.join(x.as_py() or b"") for x in batch], pa.string())

    return docs.withColumn("decoded", join_pieces(ids))


def read_spec(folder: str | None = None) -> str:
    """The JSON of the word tokenizer in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def token_count(ids: str = "token_ids") -> Column:
    return F.floor(F.octet_length(ids) / 4).cast("long")


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    spec = read_spec()
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return encode(docs, spec, decoded=True).select(
        "doc_id",
        token_count().alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

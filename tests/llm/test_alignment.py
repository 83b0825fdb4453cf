"""Token alignment against a comparison of all pairs of tokens, and its fragments against whole texts."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulsefold.llm import alignment
from pulsefold.llm.bpe import BYTE_LETTERS


def spans(tokens):
    at, out = 0, []
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def plain_alignment(texts):
    """(n_a, n_b, groups, n_links, n_best, count_sum) of each text, from the tokenizers' own output."""
    spec, model = alignment.read_tokenizers()
    byte_level, pieces = Tokenizer.from_str(spec), sentencepiece.SentencePieceProcessor(model_proto=model)
    byte_level.encode_special_tokens = True
    byte_of = {chr(BYTE_LETTERS.get(b, b)): b for b in range(256)}
    found = []
    for text in texts:
        spaced = f" {text or ''}"
        a = [(i, bytes(byte_of[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(spaced, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
        if not text or any(b"".join(data for _, data in side) != spaced.encode() for side in (a, b)):
            found.append(None)
            continue
        a, b = spans(a), spans(b)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        side = lambda tokens, low, high: ",".join(str(i) for i, _, e in tokens if low < e <= high)
        groups = ";".join(f"{side(a, low, high)}|{side(b, low, high)}" for low, high in zip([0, *ends], ends))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        found.append((len(a), len(b), groups, links))
    counts = Counter(pair for row in found if row for pair in set(row[3]))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    for row in found:
        links = row[3] if row else []
        yield (*(row[:3] if row else (0, 0, "")), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links))


# Made up for the test: special tokens as plain text, odd white space, a byte that no piece has, and one long word.
TEXTS = [None, "", " ", "a b  c\n\td", "<s> x </s> <|endoftext|>", "▁x y", "\x00a", "naïve ÀÉ 日本語 🎉🎉 a b", "x" * 900, "word " * 60, "tokenizers disagree; unsurprisingly, antidisestablishmentarianism."]


@pytest.mark.parametrize("limits", [{}, {"range_bytes": 7}, {"table_pairs": 5}, {"range_bytes": 40, "table_pairs": 0}])
def test_equals_plain_alignment(spark, limits):
    texts = TEXTS + TEXTS[3:8]
    docs = spark.createDataFrame([(i if i % 3 else None, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    columns = ["n_a", "n_b", "groups", "n_links", "n_best", "count_sum"]
    rows = alignment.align_tokens(docs, *alignment.read_tokenizers(), **limits).select("doc_id", *columns, "n_groups").collect()
    expected = [(i if i % 3 else None, *row) for i, row in enumerate(plain_alignment(texts))]
    assert sorted(map(repr, (tuple(r)[:-1] for r in rows))) == sorted(map(repr, expected))
    assert all(r["n_groups"] == r["groups"].count("|") for r in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(docs, *alignment.read_tokenizers()).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.text(st.sampled_from("ab é日\n.x"), min_size=1, max_size=80), st.lists(st.integers(1, 90), max_size=6), st.integers(0, 5))
def test_joining_is_associative(text, borders, split):
    v = alignment.load_vocabularies(*alignment.read_tokenizers())
    a, b = v.encode(text)
    a_ends, b_ends = np.cumsum(v.sizes[0][a]), np.cumsum(v.sizes[1][b])
    borders = sorted({*borders, 0, 10_000})
    parts = []
    for low, high in zip(borders, borders[1:]):
        mine = [(ends > low) & (ends <= high) for ends in (a_ends, b_ends)]
        starts = [int(ends[ends <= low].max(initial=0)) for ends in (a_ends, b_ends)]
        parts.append(alignment.fragment(v, a[mine[0]], b[mine[1]], *starts))

    def join(some):
        whole = some[0]
        for part in some[1:]:
            whole = alignment.join_fragments(v, whole, part)
        return whole

    at = 1 + split % len(parts)
    whole = join(parts)
    again = alignment.join_fragments(v, join(parts[:at]), join(parts[at:])) if at < len(parts) else whole
    for f in (whole, again):
        groups = alignment.joined([alignment.one_text(v, *f.head), f.groups])
        direct = alignment.one_text(v, a, b)
        assert (groups.text, groups.count, groups.links.tolist()) == (direct.text, direct.count, direct.links.tolist())
        assert not len(f.tail[0]) and not len(f.tail[1])


def test_long_runs(spark):
    v = alignment.load_vocabularies(*alignment.read_tokenizers())
    own = v.a_itself.encode(" " * 1_200_001, add_special_tokens=False).ids
    assert v.encode(" " * 1_200_000)[0].tolist() == own


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_tables(spark, table):
    base = os.path.join(os.environ["TEST_DATA_DIR"], table)
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").filter("text is null or length(text) < 4000").collect()
    some = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_a"], r["n_b"], r["groups"], r["n_links"], r["n_best"], r["count_sum"])
           for r in alignment.align_tokens(some, *alignment.read_tokenizers()).collect()}
    assert got == dict(zip((r["doc_id"] for r in docs), plain_alignment([r["text"] for r in docs]), strict=True))
    rows = alignment.document_alignment(spark, base).collect()
    assert len(rows) == spark.read.parquet(f"{base}/documents.parquet").count()
    assert {len(r["groups_sha256"]) for r in rows} <= {0, 64}

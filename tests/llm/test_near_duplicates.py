"""Near-duplicate groups against a brute-force comparison of all pairs."""

import os
import random
import re

import pytest

from pulsefold.llm.near_duplicates import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = top(i), top(j)
                group[max(x, y)] = min(x, y)
    return {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def test_made_up_families(spark):
    """Texts made up for the test: edited copies, exact copies, short and empty texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    texts = [None, "", " \n\t ", "one", "ONE", "one two three", "a b c d e", "A b c d\te", "Été x", "été x"]
    for size in (12, 60, 400):
        for _ in range(6):
            words = [word() for _ in range(size)]
            texts.append(" ".join(words))
            for _ in range(5):
                copy = list(words)
                for _ in range(rng.randint(0, max(1, size // 60))):
                    copy[rng.randrange(size)] = word()
                texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, bands int")
    assert found(near_duplicates(df)) == brute_force(rows)


def test_loose_family(spark):
    """Texts made up for the test: many versions of one text, about as far apart as a link allows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    base, texts = [word() for _ in range(300)], []
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randint(3, 9)):
            copy[rng.randrange(300)] = word()
        texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    expected = brute_force(rows)
    assert 1 < sum(kept for _, _, kept in expected.values()) < 150
    assert found(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == expected


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_fewer_words_than_a_shingle_in_all(spark):
    """A single text in its partition, and the same one among longer texts."""
    rows = [(0, "x y"), (1, None), (2, "a b c d e f g"), (3, "X Y"), (4, "z")]
    assert found(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5, "doc_id"))) == brute_force(rows)


def test_repeated_rows_and_null_ids(spark):
    rows = [(3, "p q r s t u"), (3, "p q r s t u"), (None, "p q r s t u"), (1, "P q r s t u"), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, False), (0, 1, False), (1, 1, True), (3, 1, False), (3, 1, False)]


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_tables(spark, table):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], table, "documents.parquet"))
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert found(near_duplicates(docs)) == brute_force(rows)

"""Benchmark passages found by winnowing, against a comparison of all windows."""

import os
import random
import re

import pytest

from pulsefold.llm.decontamination import contamination


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(10, len(w))
        for i in range(len(w) - size + 1) if w else ():
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    sizes = {len(w) for w in windows}
    result = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i : i + size])]
        result[doc] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    return result


def found(df):
    return {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["items"])) for r in df.collect()}


def test_made_up_passages(spark):
    """Texts made up for the test, from few words so that grams repeat."""
    rng = random.Random(5)
    text = lambda n, letters="abcd": " ".join(rng.choices(letters, k=n))
    items = [(1, text(30)), (2, text(10)), (3, "x y z"), (4, None), (5, " .,"), (6, "q"), (None, text(14, "uvw")), (8, "Ça va, é1 ok?"), (9, "X-Y z")]
    docs = [(0, None), (1, ""), (2, "x y"), (3, "a x, Y z. X y z"), (4, items[0][1]), (5, text(200)), (6, "ça VA É1 ok"), (7, "ça va é1 OK")]
    docs += [(10 + i, text(40) + "\n" + " - ".join(items[i % 2][1].split()[i:]) + " " + text(5)) for i in range(12)]
    docs += [(30, "b " + items[6][1].upper()), (31, "a " * 300)]
    left = spark.createDataFrame([(i, t, 0, "w") for i, t in docs], "doc_id long, text string, length int, words string")
    right = spark.createDataFrame(items, "item_id long, text string")
    assert found(contamination(left, right)) == brute_force(docs, items)
    assert found(contamination(left, right.limit(0))) == brute_force(docs, [])
    assert found(contamination(left.limit(0), right)) == {}


def test_repeated_and_missing_ids(spark):
    """Each row is judged by its own text; a repeated row counts as often as it occurs."""
    passage = "a b c d e f g h i j"
    rows = [(1, passage), (1, "k l"), (1, passage), (None, passage + " k"), (None, "k l"), (None, None)]
    result = contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, passage)], "item_id long, text string"))
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"], r["items"]) for r in result.collect())
    assert got == [(0, 0, 0, []), (0, 2, 0, []), (0, 11, 10, ["7"]), (1, 2, 0, []), (1, 10, 10, ["7"]), (1, 10, 10, ["7"])]


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_tables(spark, table):
    read = lambda name: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], table, f"{name}.parquet"))
    docs, items = read("documents"), read("benchmark")
    expected = brute_force([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()])
    assert found(contamination(docs, items)) == expected

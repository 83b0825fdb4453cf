"""Find and mask personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Each
value found is a protected entity. Other words may reveal it even where the
value itself is masked: over all whole documents, the information that a term
gives about an entity (their pointwise mutual information) is compared with the
information that the entity itself carries. Terms that give away at least
`DISCLOSURE` of it are masked wherever they occur. Near copies of a text bear a
term out once, or else every word that versions of a note share would be masked.

All steps are built-in column functions.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.llm.decontamination import NOT_IN_WORDS, small_letters, words
from pulsefold.llm.near_duplicates import candidate_stars, confirmed_links, shared_buckets, smallest_reachable
from pulsefold.session import materialize

#: Patterns by kind. Possessive parts and look-behinds keep them linear on long runs of one sort.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
#: Share of an entity's information that a term may give away, and the different texts that must bear it out:
#: in one or two texts, every rare word goes together with the entity.
DISCLOSURE, LEAST_TEXTS = 0.9, 3
LEAST_TERM_LETTERS = 4
#: Texts are near copies if their sets of word shingles overlap by this percentage. Two such texts share no band with
#: a probability of 2e-4.
SHINGLE_WORDS, COPY_PERCENT = 5, 80
BANDS, BAND_VALUES = 12, 3
#: Tables of at most so many rows are sent to all tasks, so that the texts they are joined to stay in place.
FEW_ROWS = 100_000


def _passes(value: Column) -> Column:
    """Whether a value of `kind` stands up to the checks that its pattern can't make."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.length(digits)
    parts = F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))

    def counted(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    luhn = F.aggregate(F.transform(F.sequence(F.lit(1), count), counted), F.lit(0), lambda total, x: total + x) % 10 == 0
    return (F.when(F.col("kind") == "ip", parts).when(F.col("kind") == "card", F.when(count.between(13, 19), luhn).otherwise(False))
            .when(F.col("kind") == "phone", count.between(9, 15)).otherwise(True))


def _found(kind: str) -> Column:
    """The matches of a kind, each with the length of what lies between it and the one before."""
    pattern = F.lit(PATTERNS[kind])
    gaps, values = F.split("text", PATTERNS[kind], -1), F.regexp_extract_all("text", pattern, F.lit(0))

    def entry(pair: Column, i: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), i.alias("place"), F.char_length(pair["gaps"]).alias("gap"), pair["values"].alias("value"))

    pairs = F.arrays_zip(gaps.alias("gaps"), values.alias("values"))
    needed = {"email": "@", "ip": ".", "phone": "+"}.get(kind, "")
    return F.when(F.contains("text", F.lit(needed)), F.transform(pairs, entry))


def _text_key(text: str) -> Column:
    """What tells a text from all others."""
    return F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_key")


def mentions(docs: DataFrame, text: str, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """The columns `keep` of `docs` as the struct `doc`, with a `row` number and a `text_key`, and the mentions in its texts.

    Mentions have (row, kind, start, end, value), with offsets in characters and
    the end exclusive.
    """
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("doc"), _text_key(text), F.coalesce(F.col(text), F.lit("")).alias("text"))
    itself = F.array(F.struct(
        F.lit(None).cast("string").alias("kind"), F.lit(0).alias("place"), F.lit(0).alias("gap"),
        F.lit(None).cast("string").alias("value")))
    none = F.filter(itself, lambda x: F.lit(False))
    entries = F.concat(itself, *(F.coalesce(_found(kind), none) for kind in PATTERNS))
    each = materialize(numbered.select("row", "doc", "text_key", F.explode(F.filter(entries, lambda x: x["kind"].isNull() | (x["place"] > 0) | x["value"].isNotNull())).alias("at"))
                       .select("row", F.when(F.col("at.kind").isNull(), F.col("doc")).alias("doc"),
                               F.when(F.col("at.kind").isNull(), F.col("text_key")).alias("text_key"), "at.*"))
    order = Window.partitionBy("row", "kind").orderBy("place")
    length = F.coalesce(F.char_length("value"), F.lit(0))
    placed = each.filter("kind is not null").select("row", "kind", "value", F.sum(F.col("gap") + length).over(order).alias("end"))
    found = placed.filter("value is not null").filter(_passes(F.col("value"))).select(
        "row", "kind", (F.col("end") - F.char_length("value")).alias("start"), "end", "value")
    return each.filter("kind is null").select("row", "text_key", "doc"), found


def _beside(table: DataFrame) -> DataFrame:
    """A materialized table, to be sent to all tasks if it is small."""
    return F.broadcast(table) if table.count() <= FEW_ROWS else table


def _texts(docs: DataFrame, text: str, keys: DataFrame) -> DataFrame:
    """Each different text of `docs` that has one of the materialized `keys`, once: (text_key, text)."""
    texts = docs.select(_text_key(text), F.col(text).alias("text"))
    return texts.join(_beside(keys), "text_key", "left_semi").dropDuplicates(["text_key"])


def _terms(text: str) -> Column:
    """The different words of a text that are long enough for a term."""
    return F.filter(F.array_distinct(words(text)), lambda word: F.length(word) >= LEAST_TERM_LETTERS)


def near_copies(docs: DataFrame, text: str, keys: DataFrame) -> DataFrame:
    """The texts with the materialized `keys` that are near copies of others: (id, component), with one component for all copies.

    The shingle hash nearest to a random number, by exclusive or, is the same in two texts as likely as any shingle
    of theirs is shared. Texts that agree in a band of such values are compared on their full sets.
    """
    def shingles(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - SHINGLE_WORDS + 1, F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(found, i, SHINGLE_WORDS))))

    sets = materialize(_texts(docs, text, keys).select(F.col("text_key").alias("id"), F.get(F.transform(F.array(words("text")), shingles), F.lit(0)).alias("shingles")))
    numbers = random.Random(11)
    nearest = lambda number: F.array_min(F.transform("shingles", lambda value: value.bitwiseXOR(F.lit(number))))
    bands = [F.xxhash64(F.lit(band), *(nearest(numbers.getrandbits(63)) for _ in range(BAND_VALUES))) for band in range(BANDS)]
    members = shared_buckets(materialize(sets.select("id", F.explode(F.array(*bands)).alias("bucket"))))
    return smallest_reachable(confirmed_links(candidate_stars(members), sets, COPY_PERCENT))


def revealing_terms(docs: DataFrame, text: str, rows: DataFrame, found: DataFrame) -> DataFrame | None:
    """The terms that give an entity away, or None if there are none.

    Terms and entities are counted by the documents that hold them. Only texts that
    aren't near copies of each other bear a term out.
    """
    entity = F.concat_ws(":", "kind", F.lower("value")).alias("entity")
    holding = materialize(found.select("row", entity).distinct().join(rows.select("row", "text_key"), "row")
                          .groupBy("entity", "text_key").agg(F.count("*").alias("copies")))
    often = holding.groupBy("entity").agg(F.count("*").alias("texts")).filter(F.col("texts") >= LEAST_TEXTS)
    holding = materialize(holding.join(often.select("entity"), "entity", "left_semi"))
    if holding.isEmpty():
        return None
    groups = near_copies(docs, text, materialize(holding.select("text_key").distinct()))
    holding = materialize(holding.join(groups.withColumnRenamed("id", "text_key"), "text_key", "left").withColumn("source", F.coalesce("component", "text_key")))
    enough = F.count_distinct("source") >= LEAST_TEXTS
    # Entities that are always together, as on copies of a long list, have the same terms: one of them stands for all.
    same_texts = [F.bit_xor(F.xxhash64("text_key", F.lit(seed))).alias(f"texts{seed}") for seed in (1, 2)]
    entities = holding.groupBy("entity").agg(F.sum("copies").alias("entity_count"), enough.alias("enough"), *same_texts).filter("enough")
    entities = materialize(entities.groupBy("texts1", "texts2", "entity_count").agg(F.min("entity").alias("entity")).select("entity", "entity_count"))
    if entities.isEmpty():
        return None
    holding = materialize(holding.join(entities, "entity", "left_semi"))
    terms = _texts(docs, text, materialize(holding.select("text_key").distinct())).select("text_key", F.explode(_terms("text")).alias("term"))
    together = materialize(terms.join(holding, "text_key").groupBy("entity", "term").agg(F.sum("copies").alias("both"), enough.alias("enough")).filter("enough"))
    # Only terms that are borne out are counted over all documents.
    candidates = materialize(together.select("term").distinct())
    counts = docs.select(F.explode(_terms(text)).alias("term")).join(_beside(candidates), "term", "left_semi").groupBy("term").agg(F.count("*").alias("term_count"))
    total = F.lit(docs.count())
    information = F.log(total / F.col("entity_count"))
    mutual = F.log(F.col("both") * total / (F.col("entity_count") * F.col("term_count")))
    return together.join(entities, "entity").join(counts, "term").filter(
        (information > 0) & (mutual / information >= DISCLOSURE)).select("term").distinct()


def places_of_terms(docs: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """Every place of the materialized `terms` as whole words in the different texts: (text_key, start, end)."""
    held = docs.select(_text_key(text), F.explode(_terms(text)).alias("term")).join(_beside(terms), "term")
    held = materialize(held.groupBy("text_key").agg(F.array_join(F.collect_set("term"), "|").alias("terms")))
    in_word = f"[^{NOT_IN_WORDS[1:-1]}"
    pattern = F.concat(F.lit(f"(?<!{in_word})(?:"), "terms", F.lit(f")(?!{in_word})"))
    texts = _texts(docs, text, held.select("text_key")).join(held, "text_key").select(
        "text_key", small_letters(F.col("text")).alias("text"), pattern.alias("pattern"))
    sizes = lambda parts: F.transform(parts, F.char_length)
    pairs = F.arrays_zip(
        sizes(F.split("text", F.col("pattern"), -1)).alias("gap"), sizes(F.regexp_extract_all("text", F.col("pattern"), F.lit(0))).alias("length"))
    order = Window.partitionBy("text_key").orderBy("place")
    return texts.select("text_key", F.posexplode(pairs).alias("place", "at")).filter("at.length is not null").select(
        "text_key", F.col("at.length").alias("length"), F.sum(F.col("at.gap") + F.col("at.length")).over(order).alias("end")).select(
        "text_key", (F.col("end") - F.col("length")).alias("start"), "end")


def personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (all by default) and `found`, the spans of personal data in each whole text.

    A span has (kind, start, end): kind is the index in `KINDS`, offsets count
    characters and the end is exclusive. Null and empty texts have no spans.
    Repeated rows and rows without an id are kept apart and all returned. A column of
    `docs` that is named `found` isn't returned.
    """
    keep = [name for name in keep or docs.columns if name != "found"]
    rows, found = mentions(docs, text, keep)
    found = materialize(found)
    spans = found.select("row", "kind", "start", "end")
    revealing = revealing_terms(docs, text, rows, found)
    revealing = revealing and materialize(revealing)
    if revealing and not revealing.isEmpty():
        places = materialize(places_of_terms(docs, text, revealing))
        terms = rows.select("row", "text_key").join(_beside(places), "text_key").select("row", F.lit("term").alias("kind"), "start", "end")
        # Terms inside a mention are masked with it.
        before = Window.partitionBy("row").orderBy("start")
        reach = F.max(F.when(F.col("kind") != "term", F.col("end"))).over(before)
        spans = spans.union(terms).withColumn("reach", reach).filter("kind != 'term' or reach is null or start >= reach").drop("reach")
    kind = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    spans = spans.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct(kind.alias("kind"), F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end")))).alias("found"))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return rows.join(spans, "row", "left").select("doc.*", F.coalesce("found", none).alias("found"))


def masked(text: str = "text", found: str = "found") -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans, the first names the whole."""
    by_place = F.array_sort(F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("end"))

    def add(state: Column, x: Column) -> Column:
        between = F.substring(F.col(text), state["end"] + 1, x["start"] - state["end"])
        done = F.when(x["start"] >= state["end"], F.concat(state["done"], between, names[x["kind"]])).otherwise(state["done"])
        return F.struct(done.alias("done"), F.greatest(state["end"], x["end"]).alias("end"))

    rest = lambda state: F.concat(state["done"], F.substring(F.col(text), state["end"] + 1, F.char_length(F.col(text))))
    return F.when(F.size(found) > 0, F.aggregate(by_place, start, add, rest)).otherwise(F.col(text))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = personal_data(docs, keep=["doc_id"])
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")
    base_spans = F.filter("found", lambda x: x["kind"] < len(PATTERNS))
    count = lambda i: F.size(F.filter("found", lambda x: x["kind"] == i)).cast("long")
    return found.select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)),
        F.sha2(joined(base_spans).cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))

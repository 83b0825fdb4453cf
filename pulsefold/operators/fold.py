"""The component-health fold, expressed as Spark aggregates and windows.

The fold, per group (a component, or a component and time window), starts from
a seed (a parent status and an ordered child list) and applies each report
``(child id, status)`` in arrival order (``seq``):

* the first child whose id equals the report's id exactly takes its status
  (null included); a null child id never matches; an unmatched id is appended;
* the parent becomes KO if any child is KO, else UNKNOWN if any is UNKNOWN, else
  OK if all are OK; otherwise (children OK or null, at least one null) it keeps
  its previous status.

Instead of running that loop, the engine derives every quantity from
order-independent aggregates plus chunked prefix scans (windows per group and
offset chunk, combined across chunks through small per-chunk tables):

* a child's status after a report is its last report so far (or its seed);
* the child list is the seed followed by new ids in order of first arrival;
* the counts of KO, UNKNOWN and null children after each report are running
  sums of per-report deltas (new status minus the child's previous status);
* the parent is the last *decided* verdict so far (or the seed's status).

So no task ever holds all reports of a key, and hot keys parallelize.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.status import code_status, status_code
from pulsefold.operators.scan import BUCKET, DEFAULT_CHUNK_SIZE, tasks_for, with_chunk
from pulsefold.schema import DEFAULT_CHILDREN, UNKNOWN
from pulsefold.session import materialize

CID = "subcomponent_id"

_CHILD_OUT = "struct<subcomponent_id:string,status:string>"


@dataclass(frozen=True)
class Seeds:
    """Starting state of the fold.

    ``table`` (``component_id, component_status, subcomponents``) seeds each of its
    components; reports of other components must be removed by the caller (see
    :func:`split_seeded`).  Without a table every group starts from
    ``children``, all with ``status``, and parent ``status``.
    """

    table: DataFrame | None = None
    children: tuple = DEFAULT_CHILDREN
    status: str = UNKNOWN
    chunk_size: int = DEFAULT_CHUNK_SIZE
    extra: dict = field(default_factory=dict)

    @property
    def is_default(self) -> bool:
        return self.table is None


def default_seeds(children=DEFAULT_CHILDREN, status: str = UNKNOWN, chunk_size: int = DEFAULT_CHUNK_SIZE) -> Seeds:
    return Seeds(None, tuple(children), status, chunk_size)


def table_seeds(table: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> Seeds:
    """Seeds from a component table, materialized once, as many branches of a fold plan read it."""
    return Seeds(materialize(table.select("component_id", "component_status", "subcomponents")), chunk_size=chunk_size)


def _derived(seeds: Seeds, name: str, build) -> DataFrame:
    """A table made from the seeds, materialized when a plan first asks for it."""
    if name not in seeds.extra:
        seeds.extra[name] = materialize(build())
    return seeds.extra[name]


def _lit_children(seeds: Seeds) -> Column:
    """The default child list as a literal array of (pos, id, code, updatable)."""
    first = {}
    for i, cid in enumerate(seeds.children):
        first.setdefault(cid, i)
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(cid).cast("string").alias("sid"),
                status_code(F.lit(seeds.status)).alias("scode"),
                F.lit(cid is not None and first[cid] == i).alias("updatable"),
            )
            for i, cid in enumerate(seeds.children)
        ]
    )


def seed_positions(seeds: Seeds) -> DataFrame:
    """One row per seeded child position: ``component_id, pos, sid, scode, updatable``.

    Only the first position of a non-null id is updated by reports.
    """
    return _derived(seeds, "positions", lambda: _seed_positions(seeds.table))


def _seed_positions(t: DataFrame) -> DataFrame:
    exploded = t.select("component_id", F.posexplode("subcomponents").alias("pos", "child")).select(
        "component_id",
        "pos",
        F.col("child.subcomponent_id").alias("sid"),
        status_code(F.col("child.status")).alias("scode"),
    )
    first = exploded.filter(F.col("sid").isNotNull()).groupBy("component_id", "sid").agg(
        F.min("pos").alias("_first")
    )
    return exploded.join(first, ["component_id", "sid"], "left").select(
        "component_id", "pos", "sid", "scode", F.coalesce(F.col("_first") == F.col("pos"), F.lit(False)).alias("updatable")
    )


def _seed_summary(seeds: Seeds) -> DataFrame:
    """Per seeded component: its parent status, the counts of KO/UNKNOWN/null children, and the children with an id (``_kids``)."""
    arr = F.col("subcomponents")

    def n(pred):
        return F.size(F.filter(arr, pred))

    return seeds.table.select(
        "component_id",
        F.col("component_status").alias("_s_parent"),
        n(lambda c: c["status"] == "KO").alias("_s_ko"),
        n(lambda c: c["status"] == "UNKNOWN").alias("_s_unk"),
        n(lambda c: c["status"].isNull()).alias("_s_null"),
        F.size(arr).alias("_n_seed"),
        F.filter(F.transform(arr, lambda c, i: F.struct(i.alias("pos"), c["subcomponent_id"].alias("sid"), status_code(c["status"]).alias("scode"))),
                 lambda c: c["sid"].isNotNull()).alias("_kids"),
    )


def split_seeded(reports: DataFrame, seeds: Seeds) -> tuple[DataFrame, DataFrame]:
    """Reports of seeded components, and the rest (null keys and unknown keys)."""
    keys = seeds.table.select("component_id").distinct()
    seeded = reports.join(keys, "component_id", "left_semi")
    unseeded = reports.join(keys, "component_id", "left_anti")
    return seeded, unseeded


def annotate(reports: DataFrame, group_cols: list[str], seeds: Seeds, dealt: bool = False) -> DataFrame:
    """Prepare reports for the fold.

    Adds ``_chunk``, ``_code`` (status code), ``_slot`` (seed position the report
    updates, null for a new child), ``_init`` (that position's seed status code),
    seed counts ``_s_ko/_s_unk/_s_null`` and the seed parent ``_s_parent``.
    Reports of components without a seed are dropped when seeds are a table; ``reports`` are then
    read twice. ``dealt`` says that they were repartitioned by group and chunk, which the result then keeps.
    """
    r = (reports if BUCKET in reports.columns else with_chunk(reports, "seq", seeds.chunk_size)).withColumn("_code", status_code(F.col("status")))
    if seeds.is_default:
        lit = _lit_children(seeds)
        match = F.filter(lit, lambda c: c["updatable"] & (c["sid"] == F.col(CID)))
        hit = F.get(match, 0)
        n = len(seeds.children)
        return materialize(r.select(
            "*",
            hit["pos"].alias("_slot"),
            hit["scode"].alias("_init"),
            F.lit(n if seeds.status == "KO" else 0).alias("_s_ko"),
            F.lit(n if seeds.status == "UNKNOWN" else 0).alias("_s_unk"),
            F.lit(n if seeds.status is None else 0).alias("_s_null"),
            F.lit(seeds.status).cast("string").alias("_s_parent"),
            F.lit(n).alias("_n_seed"),
        ), dealt)
    # Seeds meet the reports by chunk, so that a component with many reports spreads over many tasks.
    by_chunk = ["component_id", BUCKET]
    start = r.select(*by_chunk).distinct().join(_derived(seeds, "summary", lambda: _seed_summary(seeds)), "component_id")
    r = r.join(start, by_chunk).withColumn("_hit", F.get(F.filter("_kids", lambda c: c["sid"] == F.col(CID)), F.lit(0)))
    return materialize(r.withColumns({"_slot": F.col("_hit.pos"), "_init": F.col("_hit.scode")}).drop("_kids", "_hit"), dealt)


def _own_child(child: str, seq: str) -> Column:
    """Tells the children without an id apart: such a report never matches another,
    so it is a child of its own, known by its offset (-1 for children with an id)."""
    return F.when(F.col(child).isNull(), F.col(seq)).otherwise(F.lit(-1)).cast("long")


#: A child list is held in whole numbers, one octal digit per child: 0 until its first
#: report, then its status code plus 1. Running sums of the digits' changes give every list.
DIGITS = 21
MAX_WORDS = 8


@dataclass(frozen=True)
class ChildLists:
    """The children that reports append to each group's seed: ``table`` has the groups with such
    children and their ids in order of first arrival (``_new``); ``words`` numbers hold the longest list.

    ``wide`` has the groups that don't fit: those with more children, or with children without an id.
    """

    table: DataFrame
    wide: DataFrame | None
    words: int

    @property
    def columns(self) -> list[str]:
        """The numbers that hold a list, in the rows of :func:`with_parent`."""
        return [f"_w{i}" for i in range(self.words)]


def child_lists(annot: DataFrame, g: list[str], seeds: Seeds) -> ChildLists:
    first = annot.filter(F.col("_slot").isNull()).groupBy(*g, CID, _own_child(CID, "seq").alias("_own")).agg(
        F.min("seq").alias("_first"), F.first("_n_seed").alias("_n_seed"))
    new = materialize(first.groupBy(*g).agg(
        F.array_sort(F.collect_list(F.struct("_first", CID)))[CID].alias("_new"),
        (F.first("_n_seed") + F.count(F.lit(1))).alias("_n"), (F.count(F.lit(1)) > F.count(CID)).alias("_no_id")))
    fits = ~F.col("_no_id") & (F.col("_n") <= DIGITS * MAX_WORDS)
    longest, n_wide = new.agg(F.max(F.when(fits, F.col("_n"))), F.count_if(~fits)).first()
    seeded = len(seeds.children) if seeds.is_default else seeds.table.agg(F.max(F.size("subcomponents"))).first()[0]
    words = min(MAX_WORDS, max(1, -(-max(longest or 0, seeded or 0) // DIGITS)))
    wide = new.filter(~fits).select(*g) if n_wide else None
    if (seeded or 0) > DIGITS * MAX_WORDS:
        long_seeds = annot.filter(F.col("_n_seed") > DIGITS * MAX_WORDS).select(*g)
        wide = (long_seeds if wide is None else wide.unionByName(long_seeds)).distinct()
    return ChildLists(new.filter(fits).select(*g, "_new"), wide, words)


def _position() -> Column:
    """The reported child's place in its group's list."""
    return F.coalesce(F.col("_slot"), F.col("_n_seed") + F.array_position("_new", F.col(CID)) - 1).cast("int")


def _digit_change(word: int, before: Column) -> Column:
    """What a report adds to a number of its group's list, if its child had the status code ``before``."""
    unit = F.call_function("shiftleft", F.lit(1).cast("long"), 3 * (F.col("_pos") % DIGITS))
    change = F.col("_code") + 1 - F.coalesce(before + 1, F.lit(0))
    return F.when(F.floor(F.col("_pos") / DIGITS) == word, change * unit).otherwise(F.lit(0).cast("long"))


def _chunk_table(a: DataFrame, g: list[str], lists: ChildLists | None = None) -> DataFrame:
    """Per ``(group, chunk)``: each reported child's status code before the chunk
    (``_m``, a map) and the KO/UNKNOWN/null count changes of all earlier chunks; with
    ``lists``, also the child lists' changes in them (``_st_w0``, ...) and ``_new``.

    Built from one row per (group, child, chunk), so it is small next to the reports.
    """
    s = a.groupBy(*g, CID, _own_child(CID, "seq").alias("_own"), BUCKET).agg(
        F.max_by("_code", "seq").alias("_last"), F.first("_init").alias("_init"),
        *([F.first("_slot").alias("_slot"), F.first("_n_seed").alias("_n_seed")] if lists else []),
    )
    s = s.withColumn("_before", F.lag("_last").over(Window.partitionBy(*g, CID, "_own").orderBy(BUCKET)))
    start = F.coalesce(F.col("_before"), F.col("_init"))

    def d(code: int) -> Column:
        return (F.col("_last") == code).cast("int") - F.coalesce((start == code).cast("int"), F.lit(0))

    words = range(lists.words if lists else 0)
    packed = []
    if lists:
        s = s.join(lists.table, g, "left").withColumn("_pos", _position()).withColumn("_code", F.col("_last"))
        packed = [F.sum(_digit_change(i, F.col("_before"))).alias(f"_d_w{i}") for i in words] + [F.first("_new").alias("_new")]
    c = s.groupBy(*g, BUCKET).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("_before").isNotNull(), F.struct(F.col(CID), F.col("_before"))))
        ).alias("_m"),
        F.sum(d(1)).alias("_dk"),
        F.sum(d(2)).alias("_du"),
        F.sum(d(3)).alias("_dn"),
        *packed,
    )
    w = Window.partitionBy(*g).orderBy(BUCKET)
    wb = w.rowsBetween(Window.unboundedPreceding, -1)
    return c.select(
        *g,
        BUCKET,
        "_m",
        F.coalesce(F.sum("_dk").over(wb), F.lit(0)).alias("_st_ko"),
        F.coalesce(F.sum("_du").over(wb), F.lit(0)).alias("_st_unk"),
        F.coalesce(F.sum("_dn").over(wb), F.lit(0)).alias("_st_null"),
        (F.col(BUCKET) == F.max(BUCKET).over(Window.partitionBy(*g))).alias("_last_chunk"),
        *[F.coalesce(F.sum(f"_d_w{i}").over(wb), F.lit(0)).alias(f"_st_w{i}") for i in words],
        *(["_new"] if lists else []),
    )


def _row_verdicts(rows: DataFrame, g: list[str], lists: ChildLists | None = None) -> DataFrame:
    """Per report: counts of KO/UNKNOWN/null children right after it, ``_verdict``
    and ``_within`` (last decided verdict so far inside its chunk); with ``lists``, also
    the child list right after it, in ``_w0``, ..."""
    # A chunk's maps and lists are only read here: the windows below sort narrow rows.
    rows = rows.withColumn("_at_start", F.try_element_at(F.col("_m"), F.col(CID)))
    if lists:
        rows = rows.withColumn("_pos", _position())
    rows = rows.drop("_m", "_new")
    words = range(lists.words if lists else 0)
    reported = F.coalesce(
        F.lag("_code").over(Window.partitionBy(*g, CID, _own_child(CID, "seq"), BUCKET).orderBy("seq")),
        F.col("_at_start"),
    )
    rows = rows.withColumn("_reported", reported)
    prev = F.coalesce("_reported", "_init")

    def delta(code: int) -> Column:
        return (F.col("_code") == code).cast("int") - F.coalesce((prev == code).cast("int"), F.lit(0))

    w = Window.partitionBy(*g, BUCKET).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    r = rows.select("*", delta(1).alias("_d_ko"), delta(2).alias("_d_unk"), delta(3).alias("_d_null"),
                    *[_digit_change(i, F.col("_reported")).alias(f"_d_w{i}") for i in words])
    ko = F.sum("_d_ko").over(w) + F.col("_st_ko") + F.col("_s_ko")
    unk = F.sum("_d_unk").over(w) + F.col("_st_unk") + F.col("_s_unk")
    nul = F.sum("_d_null").over(w) + F.col("_st_null") + F.col("_s_null")
    r = r.select(
        "*",
        F.when(ko > 0, F.lit("KO")).when(unk > 0, F.lit("UNKNOWN")).when(nul == 0, F.lit("OK")).alias("_verdict"),
        *[(F.sum(f"_d_w{i}").over(w) + F.col(f"_st_w{i}")).alias(f"_w{i}") for i in words],
    )
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    return r.select(
        "*",
        F.last("_verdict", ignorenulls=True).over(w).alias("_within"),
        F.last("_verdict", ignorenulls=True).over(earlier).alias("_within_before"),
    ).drop(
        "_d_ko", "_d_unk", "_d_null", "_at_start", "_reported", "_pos", *[f"{c}_w{i}" for i in words for c in ("_d", "_st")]
    )


def with_parent(annot: DataFrame, group_cols: list[str], lists: ChildLists | None = None, tasks: int | None = None,
                dealt: bool = False) -> DataFrame:
    """Add, per report, ``_verdict`` (the rollup right after it, null when undecided)
    and ``component_status`` (the parent right after it: the last decided
    verdict so far, else the seed's parent), and ``from_status``, the parent before it.

    ``annot`` is counted to deal it over enough tasks, unless ``tasks`` is given (0 leaves it to Spark, for few rows)
    or it was ``dealt`` by group and chunk when it was annotated.
    With ``lists``, also the child list right after it, for :func:`with_children`."""
    g = list(group_cols)
    # Every row-level window and aggregate below is keyed by a superset of (group, chunk).
    # Only the chunk-level tables (one row per group, child and chunk) move again.
    if dealt:
        a = annot
    else:
        tasks = tasks_for(annot) if tasks is None else tasks
        a = annot.repartition(*([tasks] if tasks else []), *g, BUCKET)
    # Three branches read the chunk table: it is computed once.
    chunks = materialize(_chunk_table(a, g, lists))
    rows = _row_verdicts(a.join(chunks, [*g, BUCKET], "left"), g, lists)
    # Last decided verdict before each chunk; only chunks followed by another
    # chunk of the same group contribute, so single-chunk groups skip this.
    inner = chunks.filter(~F.col("_last_chunk"))
    ld = (
        _row_verdicts(a.join(inner, [*g, BUCKET], "inner"), g)
        .groupBy(*g, BUCKET)
        .agg(F.expr("max_by(_verdict, seq) FILTER (WHERE _verdict IS NOT NULL)").alias("_ld"))
    )
    # For chunk k, the latest decided verdict of any chunk before k: chunk rows
    # (kind 0) sort before verdict rows (kind 1) of the same chunk.
    prior = (
        chunks.select(*g, BUCKET, F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("_ld"))
        .unionByName(ld.select(*g, BUCKET, F.lit(1).alias("_kind"), "_ld"))
    )
    prior = prior.select(
        *g,
        BUCKET,
        "_kind",
        F.last("_ld", ignorenulls=True)
        .over(Window.partitionBy(*g).orderBy(BUCKET, "_kind").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_ld_before"),
    ).filter(F.col("_kind") == 0).drop("_kind")
    out = rows.join(prior, [*g, BUCKET], "left")
    out = out.withColumns({
        "component_status": F.coalesce("_within", "_ld_before", "_s_parent"),
        "from_status": F.coalesce("_within_before", "_ld_before", "_s_parent"),
    })
    return out.drop("_st_ko", "_st_unk", "_st_null", "_last_chunk", "_within", "_within_before", "_ld_before")


def with_children(annot: DataFrame, rows: DataFrame, group_cols: list[str], seeds: Seeds, lists: ChildLists, carry: list[str]) -> DataFrame:
    """``subcomponents``, the child list right after each report, for all or some ``rows`` of :func:`with_parent`.

    The result has the group columns, ``seq`` and the columns named in ``carry``.

    The work is one pass over the rows, whatever the number of children. Only groups in ``lists.wide`` look up each child.
    """
    g = list(group_cols)
    words = lists.columns
    rows = rows.select(*g, "seq", BUCKET, *words, *carry)
    wide = None
    if lists.wide is not None:
        probes = rows.join(lists.wide, g, "left_semi").select(*g, F.col("seq").alias("_probe_seq"), *carry)
        wide = states_at(annot.join(lists.wide, g, "left_semi"), probes, g, seeds).withColumnRenamed("_probe_seq", "seq")
        rows = rows.join(lists.wide, g, "left_anti")

    # Lists are joined by chunk, so that a group with many reports spreads over many tasks.
    chunks = annot.select(*g, BUCKET).distinct()
    if seeds.is_default:
        listed = rows.join(chunks.join(lists.table, g), [*g, BUCKET], "left")
        seed = F.array(*(F.struct(F.lit(c).cast("string").alias("subcomponent_id"), F.lit(seeds.status).cast("string").alias("status")) for c in seeds.children))
    else:
        start = seeds.table.select("component_id", F.col("subcomponents").alias("_seed"))
        listed = rows.join(chunks.join(start, "component_id").join(lists.table, g, "left"), [*g, BUCKET], "left")
        seed = F.col("_seed")

    def code(i: Column) -> Column:
        """The status code of the child in place ``i``; -1 before its first report."""
        word = F.col(words[0]) if len(words) == 1 else F.get(F.array(*words), F.floor(i / DIGITS).cast("int"))
        return F.call_function("shiftright", word, (3 * (i % DIGITS)).cast("int")).bitwiseAND(F.lit(7).cast("long")) - 1

    def child(sid: Column, status: Column) -> Column:
        return F.struct(sid.alias("subcomponent_id"), status.alias("status"))

    seeded = F.transform(seed, lambda c, i: child(c["subcomponent_id"], F.when(code(i) < 0, c["status"]).otherwise(code_status(code(i)))))
    n = F.size(seed)
    added = F.transform(F.filter("_new", lambda c, i: code(n + i) >= 0), lambda c, i: child(c, code_status(code(n + i))))
    empty = F.array().cast(f"array<{_CHILD_OUT}>")
    out = listed.select(*g, "seq", *carry, F.concat(seeded.cast(f"array<{_CHILD_OUT}>"), F.coalesce(added.cast(f"array<{_CHILD_OUT}>"), empty)).alias("subcomponents"))
    return out if wide is None else out.unionByName(wide)


def _seed_pairs(probes: DataFrame, seeds: Seeds) -> DataFrame:
    """Every probe paired with every seeded position of its component."""
    if seeds.is_default:
        return probes.select("*", F.explode(_lit_children(seeds)).alias("_sp")).select(
            *probes.columns,
            F.col("_sp.pos").alias("pos"),
            F.col("_sp.sid").alias("sid"),
            F.col("_sp.scode").alias("scode"),
            F.col("_sp.updatable").alias("updatable"),
        )
    return probes.join(seed_positions(seeds), "component_id", "inner")


def states_at(annot: DataFrame, probes: DataFrame, group_cols: list[str], seeds: Seeds) -> DataFrame:
    """The child list of each probe's group right after report ``_probe_seq``.

    ``probes`` has the group columns, ``_probe_seq`` (unique per group) and any
    other columns, which are carried to the result; the result adds
    ``subcomponents`` (one row per probe).  Each child's status is an as-of
    lookup (its last report at or before the probe), computed per
    ``(group, chunk)`` from the chunk-start state plus a window inside the chunk.
    """
    g = list(group_cols)
    carry = [c for c in probes.columns if c not in (*g, "_probe_seq")]
    chunk = seeds.chunk_size
    p = probes

    # Pair each probe with its group's children.  The join runs on
    # (group, chunk) against a small grid of children per chunk, so a hot
    # group's probes spread over many tasks.
    p = p.withColumn("_pc", F.floor(F.col("_probe_seq") / F.lit(chunk)).cast("long"))
    chunks_of = p.select(*g, "_pc").distinct()
    new_children = (
        annot.filter(F.col("_slot").isNull())
        .groupBy(*g, CID, _own_child(CID, "seq").alias("_own"))
        .agg(F.min("seq").alias("_first_seq"))
    )
    grid_new = chunks_of.join(new_children, g, "inner").filter(
        F.col("_first_seq") < (F.col("_pc") + 1) * F.lit(chunk)
    )
    pairs_new = p.join(grid_new, [*g, "_pc"], "inner").filter(F.col("_first_seq") <= F.col("_probe_seq")).select(
        *g, "_probe_seq", *carry,
        F.col(CID).alias("sid"), "_own", F.lit(1).alias("_tag"), F.col("_first_seq").alias("_ord"),
        F.lit(None).cast("int").alias("scode"), F.lit(True).alias("updatable"),
    )
    if seeds.is_default:
        seeded = _seed_pairs(p, seeds)
    else:
        grid_seed = chunks_of.join(seed_positions(seeds), "component_id", "inner")
        seeded = p.join(grid_seed, [*g, "_pc"], "inner")
    pairs_seed = seeded.select(
        *g, "_probe_seq", *carry,
        "sid", F.lit(-1).cast("long").alias("_own"), F.lit(0).alias("_tag"), F.col("pos").cast("long").alias("_ord"), "scode", "updatable",
    )
    pairs = pairs_new.unionByName(pairs_seed).select(
        "*", F.col("_probe_seq").alias("seq"), F.when(F.col("updatable"), 1).otherwise(2).alias("_kind"),
        F.lit(None).cast("int").alias("_code"),
    )
    events = annot.select(
        *g, F.col(CID).alias("sid"), _own_child(CID, "seq").alias("_own"), "seq", F.lit(0).alias("_kind"), "_code"
    )
    # Children are matched by (_kid, _own), which are never null.
    kid = F.coalesce("sid", F.lit("")).alias("_kid")
    events, pairs = events.select("*", kid), pairs.select("*", kid)
    u = with_chunk(events.unionByName(pairs, allowMissingColumns=True), "seq", chunk)
    u = u.repartition(*g, BUCKET)

    # Each child's status code at the start of each chunk that has a lookup for it.
    last_per_chunk = events.transform(lambda e: with_chunk(e, "seq", chunk)).groupBy(*g, "_kid", "_own", BUCKET).agg(
        F.max_by("_code", "seq").alias("_last"), F.lit(1).alias("_k")
    )
    wanted = u.filter(F.col("_kind") == 1).select(*g, "_kid", "_own", BUCKET).distinct().select(
        "*", F.lit(None).cast("int").alias("_last"), F.lit(0).alias("_k")
    )
    start = last_per_chunk.unionByName(wanted).select(
        *g, "_kid", "_own", BUCKET, "_k",
        F.last("_last", ignorenulls=True)
        .over(Window.partitionBy(*g, "_kid", "_own").orderBy(BUCKET, "_k").rowsBetween(Window.unboundedPreceding, 0))
        .alias("_start"),
    ).filter(F.col("_k") == 0).drop("_k")

    w = Window.partitionBy(*g, "_kid", "_own", BUCKET).orderBy("seq", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    u = u.select("*", F.last(F.when(F.col("_kind") == 0, F.col("_code")), ignorenulls=True).over(w).alias("_in"))
    looked = u.filter(F.col("_kind") > 0).join(start, [*g, "_kid", "_own", BUCKET], "left")
    looked = looked.select(
        "*",
        F.when(F.col("_kind") == 2, F.col("scode"))
        .otherwise(F.coalesce(F.col("_in"), F.col("_start"), F.col("scode")))
        .alias("_c"),
    )
    arrays = looked.groupBy(*g, BUCKET, "_probe_seq").agg(
        F.array_sort(F.collect_list(F.struct("_tag", "_ord", "sid", "_c"))).alias("_kids"),
        *[F.first(c).alias(c) for c in carry],
    )
    return arrays.select(
        *g,
        "_probe_seq",
        *carry,
        F.transform(
            "_kids",
            lambda k: F.struct(k["sid"].alias("subcomponent_id"), code_status(k["_c"]).alias("status")),
        )
        .cast(f"array<{_CHILD_OUT}>")
        .alias("subcomponents"),
    )


def final_states(reports: DataFrame, group_cols: list[str], seeds: Seeds, dealt: bool = False) -> DataFrame:
    """One row per group with its state after its last report.

    With a seed table, every seed gets a row (a seed without reports as given).
    The child list comes from one grouped aggregate, which meets the seeds once per
    group, not per report; the per-report scan runs only for groups whose final rollup
    is undecided (their held parent needs the history). ``reports`` are then read a
    second time, so they should be materialized; those of :func:`annotate` will do too, and stay
    in place if they were ``dealt`` there.
    """
    g = list(group_cols)
    # A null child id never matches another, so each such report is a child of its own.
    own = F.when(F.col(CID).isNull(), F.col("seq")).alias("_own")
    per_child = reports.groupBy(*g, CID, own).agg(
        F.max_by(status_code(F.col("status")), "seq").alias("_c"),
        F.min("seq").alias("_first_seq"),
        F.max("seq").alias("_last_seq"),
    )

    def entry(sid: Column, seed: int, order: Column, code: Column) -> Column:
        return F.struct(sid.alias("sid"), F.lit(seed).alias("_seed"), order.cast("long").alias("_ord"), code.alias("_c"))

    state = per_child.groupBy(*g).agg(
        F.collect_list(entry(F.col(CID), 0, F.col("_first_seq"), F.col("_c"))).alias("_reported"),
        F.max("_last_seq").alias("_last_seq"),
    )
    if seeds.is_default:
        # Every group has reports: no seed table to join.
        seeded = F.transform(_lit_children(seeds), lambda c: entry(c["sid"], 1, c["pos"], c["scode"]))
        state = state.withColumn("_s_parent", F.lit(seeds.status).cast("string"))
    else:
        seeded = F.transform("_children", lambda c, i: entry(c["subcomponent_id"], 1, i, status_code(c["status"])))
        start = seeds.table.select("component_id", F.col("component_status").alias("_s_parent"), F.coalesce("subcomponents", F.array().cast(f"array<{_CHILD_OUT}>")).alias("_children"))
        state = start.join(state, g, "left")
    # Sorted by id, a reported child comes right before the first seeded one with its id, which takes its status.
    state = state.select(*g, "_s_parent", "_last_seq", F.array_sort(
        F.when(F.col("_reported").isNull(), seeded).otherwise(F.concat(seeded, "_reported"))).alias("_all"))

    def updates(reported: Column, seeded: Column) -> Column:
        return F.coalesce((reported["_seed"] == 0) & (seeded["_seed"] == 1) & (reported["sid"] == seeded["sid"]), F.lit(False))

    def placed(k: Column, i: Column) -> Column:
        """A child in its place: seeded ones first, then new ones by first arrival."""
        before = F.get("_all", i - 1)
        return F.struct(
            F.when(updates(k, F.get("_all", i + 1)), 2).otherwise(1 - k["_seed"]).alias("_tag"), k["_ord"].alias("_ord"), k["sid"].alias("sid"),
            F.when(updates(before, k), before["_c"]).otherwise(k["_c"]).alias("_c"))

    kids = F.array_sort(F.filter(F.transform("_all", placed), lambda k: k["_tag"] < 2))
    state = state.select(*g, "_s_parent", "_last_seq", kids.alias("_kids"))
    state = materialize(state.select(
        *g,
        "_s_parent",
        F.transform(
            "_kids",
            lambda k: F.struct(k["sid"].alias("subcomponent_id"), code_status(k["_c"]).alias("status")),
        ).cast(f"array<{_CHILD_OUT}>").alias("subcomponents"),
        F.when(F.exists("_kids", lambda k: k["_c"] == 1), F.lit("KO"))
        .when(F.exists("_kids", lambda k: k["_c"] == 2), F.lit("UNKNOWN"))
        .when(F.forall("_kids", lambda k: k["_c"] == 0), F.lit("OK"))
        .alias("_verdict"),
        "_last_seq",
    ))
    # Groups whose final rollup is undecided keep their last decided parent.
    held_groups = state.filter(F.col("_verdict").isNull() & F.col("_last_seq").isNotNull()).select(*g)
    if held_groups.isEmpty():
        held_parent = F.lit(None).cast("string")
    else:
        # Few reports belong to such groups, and the scan reads them several times.
        if dealt:
            held_groups = reports.select(*g, BUCKET).distinct().join(held_groups, g, "left_semi")
        undecided = reports.join(held_groups, held_groups.columns, "left_semi")
        undecided = materialize(undecided, dealt) if "_slot" in reports.columns else annotate(undecided, g, seeds)
        held = materialize(with_parent(undecided, g, dealt=dealt).groupBy(*g).agg(F.max_by("component_status", "seq").alias("_held_parent")))
        state, held_parent = state.join(held, g, "left"), F.col("_held_parent")
    parent = (
        F.when(F.col("_last_seq").isNull(), F.col("_s_parent"))
        .when(F.col("_verdict").isNotNull(), F.col("_verdict"))
        .otherwise(held_parent)
    )
    return state.select(*g, parent.alias("component_status"), F.coalesce("subcomponents", F.array().cast(f"array<{_CHILD_OUT}>")).alias("subcomponents"))

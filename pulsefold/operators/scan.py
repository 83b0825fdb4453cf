"""Ordered running aggregates that stay parallel on hot keys.

A window ``partitionBy(key).orderBy(seq)`` puts every row of a key into one
task, so one key holding a third of the data would run in one task.  Here each
key's rows are cut into *chunks* of ``seq // chunk_size`` (``seq`` is an
arrival offset, so a chunk holds at most ``chunk_size`` rows of a key):

1. a window over ``(key, chunk)`` gives the running value inside the chunk;
2. a grouped aggregate gives one total per ``(key, chunk)`` (partial
   aggregation, so it is cheap);
3. a window over the chunk totals of a key (one row per chunk, not per row)
   gives what came before each chunk;
4. a join on ``(key, chunk)`` combines the two.

All supported aggregates are associative (sum, max, last non-null), so the
result equals the single-window result exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per chunk.  A chunk holds at most this many rows of one key, which
# bounds the rows one window task sees for any key.
DEFAULT_CHUNK_SIZE = 1 << 20

BUCKET = "_chunk"

# Reports that one task sorts. Compressed sizes, which adaptive execution goes by, say little about them.
ROWS_PER_TASK = 1 << 17


def tasks_for(df: DataFrame) -> int:
    """How many tasks the rows of a materialized table need."""
    return df.count() // ROWS_PER_TASK + 1


def with_chunk(df: DataFrame, order_col: str, chunk_size: int, name: str = BUCKET) -> DataFrame:
    """Add the chunk number ``floor(order / chunk_size)`` of each row."""
    return df.withColumn(name, F.floor(F.col(order_col) / F.lit(chunk_size)).cast("long"))


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is 'sum', 'max' or 'last' (last non-null value)."""

    name: str
    value: Column
    kind: str


def running(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    aggs: list[Running],
    *,
    chunk_col: str = BUCKET,
    inclusive: bool = True,
    repartition: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Add running aggregates over the rows of the same ``keys`` in ``order_col`` order.

    ``inclusive`` includes the current row; otherwise only strictly earlier rows
    count (a row with nothing before it gets null, or 0 for a sum).  ``df`` must
    carry ``chunk_col`` (see :func:`with_chunk`), derived from the order column so
    that chunk order agrees with row order.  ``order_col`` must be unique within
    ``keys``.

    With ``repartition`` the input is first hash-partitioned by
    ``(keys, chunk)``: both the row pass and the chunk totals then read the same
    shuffle output, so the input is computed once. ``tasks`` sets the number of its
    partitions (see :func:`tasks_for`); ``df`` is then materialized, and its sums and
    maxima are totalled before they move.
    """
    early = df if tasks and all(a.kind in ("sum", "max") for a in aggs) else None
    if repartition:
        df = df.repartition(*([tasks] if tasks else []), *keys, chunk_col)
    frame_end = Window.currentRow if inclusive else -1
    w_in = (
        Window.partitionBy(*keys, chunk_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    vals = {a.name: f"_v_{a.name}" for a in aggs}
    values = [a.value.alias(vals[a.name]) for a in aggs]
    base = df.select("*", *values)

    within = []
    totals = []
    for a in aggs:
        v = F.col(vals[a.name])
        if a.kind == "sum":
            within.append(F.sum(v).over(w_in).alias(f"_in_{a.name}"))
            totals.append(F.sum(v).alias(f"_tot_{a.name}"))
        elif a.kind == "max":
            within.append(F.max(v).over(w_in).alias(f"_in_{a.name}"))
            totals.append(F.max(v).alias(f"_tot_{a.name}"))
        elif a.kind == "last":
            within.append(F.last(v, ignorenulls=True).over(w_in).alias(f"_in_{a.name}"))
            totals.append(
                F.expr(f"max_by({vals[a.name]}, {order_col}) FILTER (WHERE {vals[a.name]} IS NOT NULL)").alias(
                    f"_tot_{a.name}"
                )
            )
        else:
            raise ValueError(f"unknown running aggregate {a.kind!r}")

    with_within = base.select("*", *within)
    chunk_totals = (base if early is None else early.select("*", *values)).groupBy(*keys, chunk_col).agg(*totals)

    w_before = (
        Window.partitionBy(*keys).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    before = []
    for a in aggs:
        t = F.col(f"_tot_{a.name}")
        if a.kind == "sum":
            before.append(F.sum(t).over(w_before).alias(f"_bf_{a.name}"))
        elif a.kind == "max":
            before.append(F.max(t).over(w_before).alias(f"_bf_{a.name}"))
        else:
            before.append(F.last(t, ignorenulls=True).over(w_before).alias(f"_bf_{a.name}"))
    prefix = chunk_totals.select(*keys, chunk_col, *before)

    joined = with_within.join(prefix, on=[*keys, chunk_col], how="left")
    out = []
    for a in aggs:
        i, b = F.col(f"_in_{a.name}"), F.col(f"_bf_{a.name}")
        if a.kind == "sum":
            out.append((F.coalesce(i, F.lit(0)) + F.coalesce(b, F.lit(0))).alias(a.name))
        elif a.kind == "max":
            out.append(F.greatest(i, b).alias(a.name))
        else:
            out.append(F.coalesce(i, b).alias(a.name))
    drop = [c for a in aggs for c in (vals[a.name], f"_in_{a.name}", f"_bf_{a.name}")]
    return joined.select(*[c for c in joined.columns if c not in drop], *out)

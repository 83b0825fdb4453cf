"""Column expressions over statuses and child lists.

Everything here is a built-in Spark expression (JVM side, no Python per row),
meant for ``select``/``withColumn`` on whole component tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsefold.schema import KO, OK, STATUSES, UNKNOWN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_status(c) -> Column:
    """Keep a status only if it is exactly OK, KO or UNKNOWN; anything else is null."""
    c = _col(c)
    return F.when(c.isin(*STATUSES), c)


def rollup_status(children) -> Column:
    """Parent verdict of a child list: KO if any child is KO, else UNKNOWN if any is
    UNKNOWN, else OK if every child is OK (an empty list counts as all OK); null when
    undecided (all children OK or null, at least one null)."""
    arr = _col(children)
    return (
        F.when(any_status(arr, KO), F.lit(KO))
        .when(any_status(arr, UNKNOWN), F.lit(UNKNOWN))
        .when(all_status(arr, OK), F.lit(OK))
    )


def any_status(children, status: str) -> Column:
    """True when some child has exactly this status (null-safe, never null)."""
    return F.coalesce(
        F.exists(_col(children), lambda c: c["status"].eqNullSafe(F.lit(status))), F.lit(False)
    )


def all_status(children, status: str) -> Column:
    """True when every child has exactly this status (null-safe; true for an empty list)."""
    return F.coalesce(
        F.forall(_col(children), lambda c: c["status"].eqNullSafe(F.lit(status))), F.lit(True)
    )


def find_child(children, child_id) -> Column:
    """The first child whose id equals ``child_id`` exactly, or null when none does."""
    cid = _col(child_id) if not isinstance(child_id, str) else F.lit(child_id)
    return F.get(F.filter(_col(children), lambda c: c["subcomponent_id"] == cid), 0)


def upsert_child(children, child_id, status) -> Column:
    """Set the status of the first child with this id, or append the child.

    A null id never matches, so it is appended.
    """
    arr = _col(children)
    cid = child_id if isinstance(child_id, Column) else F.lit(child_id)
    st = status if isinstance(status, Column) else F.lit(status)
    pos = F.array_position(
        F.transform(arr, lambda c: F.coalesce(c["subcomponent_id"] == cid, F.lit(False))), True
    )
    updated = F.transform(
        arr,
        lambda c, i: F.when(
            i + 1 == pos, F.struct(c["subcomponent_id"].alias("subcomponent_id"), st.alias("status"))
        ).otherwise(c),
    )
    appended = F.array_append(arr, F.struct(cid.alias("subcomponent_id"), st.alias("status")))
    return F.when(pos > 0, updated).otherwise(appended)


def status_code(c) -> Column:
    """Small integer code of a normalized status: OK 0, KO 1, UNKNOWN 2, null 3."""
    c = _col(c)
    return (
        F.when(c == OK, F.lit(0))
        .when(c == KO, F.lit(1))
        .when(c == UNKNOWN, F.lit(2))
        .otherwise(F.lit(3))
    )


def code_status(c) -> Column:
    """Inverse of :func:`status_code`."""
    c = _col(c)
    return F.when(c == 0, F.lit(OK)).when(c == 1, F.lit(KO)).when(c == 2, F.lit(UNKNOWN))

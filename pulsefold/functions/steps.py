"""The health fold's step as a small Python function over one component's state.

This is the per-report rule itself, for the generic fold operators that take a
caller's step (``fold_by_key``, ``scheduled_fold`` and the streaming
processors).  The batch plans never loop over reports: they express the same
rule with Spark aggregates and windows.
"""

from __future__ import annotations

DEFAULT_CHILDREN = ("subcomponent1", "subcomponent2", "subcomponent3")


def new_component(children=DEFAULT_CHILDREN, status: str | None = "UNKNOWN") -> dict:
    """A component with the given children, all UNKNOWN, and parent ``status``."""
    return {"component_status": status, "subcomponents": [[c, "UNKNOWN"] for c in children]}


def from_row(component_status, subcomponents) -> dict:
    """A component state from stored columns (children as (id, status) pairs)."""
    kids = []
    for c in subcomponents if subcomponents is not None else []:
        if isinstance(c, dict):
            kids.append([c.get("subcomponent_id"), c.get("status")])
        else:
            kids.append([c[0], c[1]])
    return {"component_status": component_status, "subcomponents": kids}


def apply_report(state: dict, subcomponent_id, status) -> dict:
    """Fold one report into a component: the first child with this exact id takes the
    status (a null id never matches), else the child is appended; then the parent is
    KO if any child is KO, else UNKNOWN if any is UNKNOWN, else OK if all are OK,
    else unchanged."""
    kids = state["subcomponents"]
    for kid in kids:
        if kid[0] is not None and kid[0] == subcomponent_id:
            kid[1] = status
            break
    else:
        kids.append([subcomponent_id, status])
    state["component_status"] = decided_status(kids) or state["component_status"]
    return state


def decided_status(kids) -> str | None:
    """The parent status that the children's statuses decide, None where the parent keeps its own."""
    statuses = {k[1] for k in kids}
    for status in ("KO", "UNKNOWN"):
        if status in statuses:
            return status
    return "OK" if statuses == {"OK"} else None


def to_columns(component_id, state: dict) -> dict:
    return {
        "component_id": component_id,
        "component_status": state["component_status"],
        "subcomponents": [{"subcomponent_id": k[0], "status": k[1]} for k in state["subcomponents"]],
    }

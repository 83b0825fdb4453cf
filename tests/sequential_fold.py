"""A plain sequential fold over reports, used as the expected result in tests."""

from __future__ import annotations

DEFAULT = ("subcomponent1", "subcomponent2", "subcomponent3")


def new_state(children=DEFAULT, status="UNKNOWN", child_status="UNKNOWN"):
    return [status, [[c, child_status] for c in children]]


def step(state, cid, status):
    kids = state[1]
    for k in kids:
        if k[0] is not None and k[0] == cid:
            k[1] = status
            break
    else:
        kids.append([cid, status])
    ss = [k[1] for k in kids]
    if "KO" in ss:
        state[0] = "KO"
    elif "UNKNOWN" in ss:
        state[0] = "UNKNOWN"
    elif all(s == "OK" for s in ss):
        state[0] = "OK"
    return state


def freeze(state):
    return (state[0], tuple(tuple(k) for k in state[1]))


def fold(reports, group=lambda r: r["component_id"], seeds=None, default=True):
    """reports: dicts with component_id, subcomponent_id, status, seq (+ ts).
    Returns (final: {group: frozen state}, history: {(group, seq): frozen state})."""
    states = {}
    hist = {}
    for r in sorted(reports, key=lambda r: (group(r), r["seq"])):
        g = group(r)
        if g not in states:
            if seeds is not None:
                if r["component_id"] not in seeds:
                    continue
                s = seeds[r["component_id"]]
                states[g] = [s[0], [list(k) for k in s[1]]]
            else:
                states[g] = new_state()
        step(states[g], r["subcomponent_id"], r["status"])
        hist[(g, r["seq"])] = freeze(states[g])
    final = {g: freeze(s) for g, s in states.items()}
    if seeds is not None:
        for k, s in seeds.items():
            final.setdefault(k, (s[0], tuple(tuple(x) for x in s[1])))
    return final, hist


def rows_to_state(row):
    return (row["component_status"], tuple((c["subcomponent_id"], c["status"]) for c in row["subcomponents"]))

"""Stateful streaming operators (``transformWithStateInPandas`` processors).

A processor runs any step function, one record after the other.  It gets every
record once: the jobs remove exported copies before, by exact (partition, offset).
Inside a micro-batch a key's rows are sorted by (partition, offset).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

STATE_TEXT = T.StructType([T.StructField("v", T.StringType())])

def _sorted(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    chunks = list(rows)
    if not chunks:
        return pd.DataFrame()
    pdf = pd.concat(chunks, ignore_index=True) if len(chunks) > 1 else chunks[0]
    return pdf.sort_values(["partition", "seq"], kind="stable")


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


class ScheduledFoldProcessor(StatefulProcessor):
    """Seeded per-key fold of any key, value and state types, with optional
    publishing of every key's state on a repeating wall-clock timer.

    ``step(key, state, row)`` folds one record (a dict of its columns) into the
    state; ``publish(key, state)`` gives the output columns of a state row
    (a dict), or reshapes, drops or multiplies it (a list of dicts, or None);
    ``seed_state(seed_row)`` builds a seeded key's state.  The state is kept as
    JSON text, so it may be any JSON-serializable value.

    With ``default_state`` unset only seeded keys fold; records of other keys
    are emitted as ``unseeded``.  With it, a new key starts from
    ``default_state()``.  After each micro-batch a changed key is emitted as
    ``state``; with ``interval_ms`` every key is emitted as ``snapshot`` at each
    tick, changed or not.  Records with a ``reject_reason`` pass through as
    ``reject``; records with a null key are skipped (or ``unseeded``).
    """

    def __init__(self, step, publish, columns: list[str], seed_state=None, default_state=None,
                 interval_ms: int | None = None):
        self.step = step
        self.publish = publish
        self.columns = columns
        self.seed_state = seed_state
        self.default_state = default_state
        self.interval_ms = interval_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", STATE_TEXT)

    def _out(self, kind: str, **cols) -> dict:
        row = {c: None for c in self.columns}
        row.update({k: v for k, v in cols.items() if k in row})
        row["kind"] = kind
        return row

    def _published(self, kind: str, key, state, **extra) -> list[dict]:
        shaped = self.publish(key, state)
        if shaped is None:
            return []
        if isinstance(shaped, dict):
            shaped = [shaped]
        return [self._out(kind, **{**cols, **extra}) for cols in shaped]

    def _load(self):
        return json.loads(self.state.get()[0]) if self.state.exists() else None

    def _arm(self, timer_values) -> None:
        if self.interval_ms:
            self.handle.registerTimer(timer_values.getCurrentProcessingTimeInMs() + self.interval_ms)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        row = {c: _none(v) for c, v in initialState.iloc[-1].items()}
        self.state.update((json.dumps(self.seed_state(row)),))
        self._arm(timerValues)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        k = key[0]
        pdf = _sorted(rows)
        cols = list(pdf.columns)
        state = self._load()
        had_state = state is not None
        changed = False
        out = []
        for values in pdf.itertuples(index=False, name=None):
            r = {c: _none(v) for c, v in zip(cols, values)}
            if r.get("reject_reason") is not None:
                out.append(self._out("reject", **r, reason=r["reject_reason"]))
                continue
            if state is None or k is None:
                if self.default_state is None or k is None:
                    if self.default_state is None:
                        out.append(self._out("unseeded", **r))
                    continue
                state = self.default_state()
            state = self.step(k, state, r)
            changed = True
        if changed:
            self.state.update((json.dumps(state),))
            out.extend(self._published("state", k, state, seq=int(pdf["seq"].max())))
        if not had_state and state is not None and self.interval_ms and self.default_state is not None:
            self._arm(timerValues)
        if out:
            yield pd.DataFrame(out, columns=self.columns)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        state = self._load()
        self._arm(timerValues)
        if state is not None:
            ts = pd.Timestamp(expiredTimerInfo.getExpiryTimeInMs(), unit="ms", tz="UTC")
            rows = self._published("snapshot", key[0], state, snapshot_ts=ts)
            if rows:
                yield pd.DataFrame(rows, columns=self.columns)

    def close(self) -> None:
        pass

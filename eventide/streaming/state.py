"""Keyed state functions for Structured Streaming (``applyInPandasWithState``).

Each function receives one key's new rows of a micro-batch (possibly in
several pandas chunks), folds them into a small state row and emits result
rows. Rows within a batch are sorted before folding, so the output does not
depend on how a batch was chunked. The batch forms in
``eventide.operators`` compute the same rows over whole tables.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark import cloudpickle

# Python workers receive this module's functions by value, so they run
# without the package being installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RIDE_STATE = ("has_start boolean, start_us long, taxi_id long, passenger_cnt int, "
              "has_end boolean, end_us long, alerted boolean")
RIDE_DURATION_SCHEMA = ("ride_id long, taxi_id long, start_time timestamp, end_time timestamp, "
                        "passenger_cnt smallint, duration_s double")
LONG_RIDE_SCHEMA = "ride_id long, taxi_id long, start_time timestamp, has_end boolean"
_BLANK_RIDE = (False, None, None, None, False, None, False)


def _fold_ride(state: GroupState, chunks: Iterator[pd.DataFrame]) -> dict:
    """Merge a ride's new START/END rows into its state (repeats are harmless).

    Works on the chunks' numpy columns: a state function runs once per key
    and micro-batch, so per-call overhead is what counts.
    """
    st = dict(zip(["has_start", "start_us", "taxi_id", "passenger_cnt", "has_end", "end_us", "alerted"],
                  state.get if state.exists else _BLANK_RIDE))
    if state.hasTimedOut:
        return st
    for chunk in chunks:
        is_start = chunk["is_start"].to_numpy()
        if not st["has_start"] and is_start.any():
            i = int(is_start.argmax())
            cnt = chunk["passenger_cnt"].iloc[i]
            st.update(has_start=True, start_us=int(chunk["start_time"].iloc[i].value // 1000),
                      taxi_id=int(chunk["taxi_id"].iloc[i]), passenger_cnt=None if pd.isna(cnt) else int(cnt))
        if not st["has_end"] and not is_start.all():
            i = int((~is_start).argmax())
            st.update(has_end=True, end_us=int(chunk["end_time"].iloc[i].value // 1000))
    return st


def _timestamp(us: int) -> pd.Timestamp:
    return pd.Timestamp(us, unit="us")


def _keep(state: GroupState, st: dict, timeout_us: int) -> None:
    state.update(tuple(st.values()))
    state.setTimeoutTimestamp(timeout_us // 1000 + 1)


def ride_durations_state(settle_ms: int):
    """State function pairing a ride's START and END, whatever their order.

    An unmatched event waits in state; when its partner arrives the ride is
    emitted and the state cleared. An event whose partner has not come once
    the watermark passes its time plus ``settle_ms`` is dropped.
    """

    settle = settle_ms * 1000

    def fn(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        st = _fold_ride(state, chunks)
        wm = state.getCurrentWatermarkMs() * 1000
        if st["has_start"] and st["has_end"]:
            state.remove()
            yield pd.DataFrame({
                "ride_id": [key[0]], "taxi_id": [st["taxi_id"]], "start_time": [_timestamp(st["start_us"])],
                "end_time": [_timestamp(st["end_us"])],
                "passenger_cnt": pd.array([st["passenger_cnt"]], dtype="Int16"),
                "duration_s": [(st["end_us"] - st["start_us"]) / 1e6],
            })
            return
        seen = st["start_us"] if st["has_start"] else st["end_us"]
        if state.hasTimedOut or wm >= seen + settle:
            state.remove()
            return
        _keep(state, st, seen + settle)

    return fn


def long_ride_state(limit_ms: int, settle_ms: int):
    """State function alerting on rides not ended within ``limit_ms`` of their start.

    A START arms an event-time timer at ``start + limit``. If the END comes
    first, the ride alerts only when it lasted longer than the limit. When
    the timer fires without an END, the ride will alert; the alert is emitted
    when the END arrives (``has_end`` true) or, failing that, once the
    watermark passes ``start + settle`` (``has_end`` false), so each ride
    alerts once with its final ``has_end``. A lone END is dropped after it
    settles.
    """

    limit, settle = limit_ms * 1000, settle_ms * 1000

    def alert(key, st, has_end: bool) -> pd.DataFrame:
        return pd.DataFrame({"ride_id": [key[0]], "taxi_id": [st["taxi_id"]],
                             "start_time": [_timestamp(st["start_us"])], "has_end": [has_end]})

    def fn(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        st = _fold_ride(state, chunks)
        wm = state.getCurrentWatermarkMs() * 1000
        if st["has_start"] and st["has_end"]:
            state.remove()
            if st["end_us"] - st["start_us"] > limit:
                yield alert(key, st, True)
            return
        if st["has_start"]:
            if wm >= st["start_us"] + limit:
                st["alerted"] = True
            if st["alerted"] and wm >= st["start_us"] + settle:
                state.remove()
                yield alert(key, st, False)
                return
            _keep(state, st, st["start_us"] + (settle if st["alerted"] else limit))
            return
        if wm >= st["end_us"] + settle:
            state.remove()
            return
        _keep(state, st, st["end_us"] + settle)

    return fn


def match_rides_stream(events: DataFrame, fn, schema: str) -> DataFrame:
    """Run a ride state function over a watermarked stream of ride events."""
    cols = events.select("ride_id", "is_start", "start_time", "end_time", "taxi_id",
                         F.col("passenger_cnt").cast("int").alias("passenger_cnt"), "event_time")
    return cols.groupBy("ride_id").applyInPandasWithState(fn, schema, RIDE_STATE, "append",
                                                          GroupStateTimeout.EventTimeTimeout)

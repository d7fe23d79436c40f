"""A user's own function over the ordered rows of each key, with state and timers.

Rows of a key are handed over one after the other from a sorted partition, so
a busy key takes time in one task but no more memory than any other.
"""

from __future__ import annotations

import pickle
import sys
from bisect import insort
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from eventide.streaming.carried import FAR_FUTURE_MS, Passed, run_in_event_order

# Python workers receive this module's classes by value, so they run
# without the package being installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_AT_ONCE = 10_000


class KeyContext:
    """What a process sees of its key: ``state`` (anything that pickles, None at
    first), its timers (epoch milliseconds of event time) and ``emit``."""

    def __init__(self, key: Any, state: Any = None, timers: Sequence[int] = ()) -> None:
        self.key, self.state, self.timers = key, state, list(timers)
        self.rows: list[tuple] = []

    def emit(self, *row: Any) -> None:
        self.rows.append(row)

    def register_timer(self, time_ms: int) -> None:
        """Call ``on_timer`` once event time has passed ``time_ms``; registering a time twice changes nothing."""
        if time_ms not in self.timers:
            insort(self.timers, time_ms)

    def delete_timer(self, time_ms: int) -> None:
        if time_ms in self.timers:
            self.timers.remove(time_ms)


class KeyedProcess:
    """Override what is needed; every method may change the state, the timers and emit rows."""

    def on_row(self, row: Any, ctx: KeyContext) -> None:
        """A row of the key, in event-time order."""

    def on_timer(self, time_ms: int, ctx: KeyContext) -> None:
        """Event time has passed a timer, which is no longer registered."""

    def on_end(self, ctx: KeyContext) -> None:
        """The input has ended; pending timers have fired."""


def _fire_before(process: KeyedProcess, ctx: KeyContext, time_ms: int) -> None:
    while ctx.timers and ctx.timers[0] < time_ms:
        process.on_timer(ctx.timers.pop(0), ctx)


def _runner(process: KeyedProcess, key: str, time_ms: str, columns: list[str], out: pa.Schema, now_ms: int, ended: bool) -> Callable:
    """Goes through rows sorted by key; a key's kept context comes before its rows."""
    make, width = Row(*columns), len(out) - 2

    def close(ctx: KeyContext) -> list[tuple]:
        _fire_before(process, ctx, now_ms)
        if ended:
            process.on_end(ctx)
        rows = [(*row, None, None) for row in ctx.rows]
        kept = ctx.state is not None or ctx.timers
        return rows + ([(*[None] * width, ctx.key, pickle.dumps((ctx.state, ctx.timers)))] if kept and not ended else [])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(out)], schema=out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx, done = None, []
        for batch in batches:
            for values in zip(*(c.to_pylist() for c in batch.columns)):
                row, kept = make(*values[:-1]), values[-1]
                if ctx is None or row[key] != ctx.key:
                    done += close(ctx) if ctx else []
                    ctx = KeyContext(row[key], *(pickle.loads(kept) if kept else ()))
                if not kept:
                    _fire_before(process, ctx, row[time_ms] if row[time_ms] is not None else FAR_FUTURE_MS)
                    process.on_row(row, ctx)
                if len(done) + len(ctx.rows) >= ROWS_AT_ONCE:
                    yield batch_of(done + [(*r, None, None) for r in ctx.rows])
                    done, ctx.rows = [], []
        done += close(ctx) if ctx else []
        if done:
            yield batch_of(done)

    return run


def process_rows(
    rows: DataFrame, kept: DataFrame, key: str, time_ms: str, order: Sequence[str], process: KeyedProcess, schema: str, passed: Passed,
) -> tuple[DataFrame, DataFrame]:
    """Run ``process`` over all rows of a stretch of event time, given what was ``kept`` (the key and ``_kept``) before it.

    Returns the emitted rows and what to keep. Rows of a key come by ``order``,
    nulls first, and a timer fires before the first row later than it.
    """
    emitted = rows.sparkSession.createDataFrame([], schema).schema
    full = StructType([*emitted.fields, StructField("_key", rows.schema[key].dataType), StructField("_kept", BinaryType())])
    known = rows.withColumn("_kept", F.lit(None).cast("binary")).unionByName(kept, allowMissingColumns=True)
    ordered = known.repartition(key).sortWithinPartitions(key, F.col("_kept").isNull(), *order)
    run = _runner(process, key, time_ms, rows.columns, to_arrow_schema(full), passed.now_ms, passed.ended)
    out = ordered.mapInArrow(run, full).checkpoint()
    return out.where("_kept is null").select(*emitted.names), out.where("_kept is not null").select(F.col("_key").alias(key), "_kept")


def process_keyed(
    stream: DataFrame, root: str, key: str, time_ms: str, order: Sequence[str], process: KeyedProcess, schema: str,
    delay_ms: int | None = None, unique_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Run ``process`` over a stream whose rows may come in any order; returns its rows and the late input rows.

    ``delay_ms`` is how much later than ``time_ms`` (epoch milliseconds) a row
    may come, None for any time; repeats by ``unique_by`` are dropped. The result doesn't depend on how the stream is
    cut into micro-batches.
    """
    kept = StructType([stream.schema[key], StructField("_kept", BinaryType())])
    return run_in_event_order(stream, root, time_ms, delay_ms, kept,
                              lambda rows, before, passed: process_rows(rows, before, key, time_ms, order, process, schema, passed), unique_by)


class Fold(KeyedProcess):
    """Emits the key and the folded value after every row, as a left fold does."""

    def __init__(self, start: Callable[[Any], Any], add: Callable[[Any, Any], Any]) -> None:
        self.start, self.add = start, add

    def on_row(self, row: Any, ctx: KeyContext) -> None:
        ctx.state = self.start(row) if ctx.state is None else self.add(ctx.state, row)
        ctx.emit(ctx.key, *ctx.state)


def fold_in_order(
    rows: DataFrame, key: str, order: Sequence[str], start: Callable[[Any], tuple], add: Callable[[tuple, Any], tuple], schema: str,
) -> DataFrame:
    """A left fold of each key's rows that need not be associative: one row of ``schema`` (the key, then the folded values) per input row.

    ``start(row)`` gives the first value and ``add(value, row)`` the next. For
    sums, counts, minima and maxima use ``operators.running``, which also
    spreads a busy key over many tasks.
    """
    nothing = rows.sparkSession.createDataFrame([], StructType([rows.schema[key], StructField("_kept", BinaryType())]))
    return process_rows(rows, nothing, key, order[0], order, Fold(start, add), schema, Passed(-FAR_FUTURE_MS, FAR_FUTURE_MS, True))[0]


class NegativeRuns(KeyedProcess):
    """Report runs of negative readings; a run still open after ``limit_ms`` is escalated."""

    SCHEMA = "key long, opened_ts long, closed_ts long, readings long, lowest long, escalated boolean"

    def __init__(self, limit_ms: int = 3_600_000) -> None:
        self.limit_ms = limit_ms

    def on_row(self, row: Any, ctx: KeyContext) -> None:
        if row.value >= 0:
            self._close(ctx, row.ts)
            return
        if ctx.state is None:
            ctx.state = {"opened": row.ts, "readings": 0, "lowest": row.value, "escalated": False}
            ctx.register_timer(row.ts + self.limit_ms)
        ctx.state["readings"] += 1
        ctx.state["lowest"] = min(ctx.state["lowest"], row.value)

    def on_timer(self, time_ms: int, ctx: KeyContext) -> None:
        ctx.state["escalated"] = True

    def on_end(self, ctx: KeyContext) -> None:
        self._close(ctx, None)

    def _close(self, ctx: KeyContext, closed: int | None) -> None:
        if ctx.state is not None:
            run = ctx.state
            ctx.emit(ctx.key, run["opened"], closed, run["readings"], run["lowest"], run["escalated"])
            ctx.delete_timer(run["opened"] + self.limit_ms)
        ctx.state = None

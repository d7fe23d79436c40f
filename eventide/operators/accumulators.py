"""Aggregates written by the user in Python, with partial results before the shuffle.

Subclass ``Accumulator`` and pass it to ``aggregate`` for a whole table, or to
``changes_of_batch`` inside a stream. Each task first sums up its own rows, so
a busy key sends one accumulator per task instead of its rows.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, BooleanType, StructField, StructType

KEYS_AT_ONCE = 10_000
ROWS_AT_ONCE = 10_000


class Accumulator:
    """A user's aggregate. States are of any kind that pickles; methods may change and must return them."""

    def create(self) -> Any:
        raise NotImplementedError

    def accumulate(self, state: Any, row: Any) -> Any:
        raise NotImplementedError

    def retract(self, state: Any, row: Any) -> Any:
        """Undo ``accumulate`` for an equal row, which another task may have taken."""
        raise NotImplementedError(f"{type(self).__name__} can't retract rows")

    def merge(self, state: Any, other: Any) -> Any:
        raise NotImplementedError

    def result(self, state: Any) -> list[tuple]:
        """The rows of a group, without its keys: one for a plain aggregate, any number for a table aggregate."""
        raise NotImplementedError


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    taken: list[tuple] = []
    for row in rows:
        taken.append(row)
        if len(taken) >= ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*taken), schema)], schema=schema)
            taken = []
    if taken:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*taken), schema)], schema=schema)


def partial_states(df: DataFrame, keys: Sequence[str], accumulator: Accumulator, is_add: str | None = None) -> DataFrame:
    """``keys`` and ``_state``: each task's accumulators, several for a key only if a task has very many keys.

    Rows whose ``is_add`` is false are retracted.
    """
    schema = StructType([*(df.schema[k] for k in keys), StructField("_state", BinaryType())])
    arrow, columns = to_arrow_schema(schema), df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = Row(*columns)

        def rows() -> Iterator[tuple]:
            states: dict[tuple, Any] = {}
            for batch in batches:
                for values in zip(*(c.to_pylist() for c in batch.columns)):
                    row = make(*values)
                    key = tuple(row[k] for k in keys)
                    state = states[key] if key in states else accumulator.create()
                    add = is_add is None or row[is_add]
                    states[key] = accumulator.accumulate(state, row) if add else accumulator.retract(state, row)
                    if len(states) >= KEYS_AT_ONCE:
                        yield from ((*k, pickle.dumps(s)) for k, s in states.items())
                        states = {}
            yield from ((*k, pickle.dumps(s)) for k, s in states.items())

        yield from _batches(rows(), arrow)

    return df.mapInArrow(run, schema)


def _merged(states: DataFrame, keys: Sequence[str], accumulator: Accumulator, out: StructType, finish: Callable) -> DataFrame:
    """Merge the states of each key, one after the other; ``finish(key, old, state)`` gives the rows.

    ``old`` is the state from before the batch, if any (``_old`` is true).
    """
    arrow, width = to_arrow_schema(out), len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            last, old, state = None, None, None
            for batch in batches:
                for *key, data, was in zip(*(c.to_pylist() for c in batch.columns)):
                    if last is not None and key != last:
                        yield from finish(tuple(last), old, state)
                    if key != last:
                        last, old, state = key, data if was else None, pickle.loads(data)
                    else:
                        state = accumulator.merge(state, pickle.loads(data))
            if last is not None:
                yield from finish(tuple(last), old, state)

        yield from _batches(rows(), arrow)

    ordered = states.select(*keys, "_state", "_old").repartition(*keys) if width else states.select("_state", "_old").coalesce(1)
    return ordered.sortWithinPartitions(*keys, F.col("_old").desc()).mapInArrow(run, out)


def aggregate(df: DataFrame, keys: Sequence[str], accumulator: Accumulator, schema: str, is_add: str | None = None) -> DataFrame:
    """The rows that the accumulator gives for every group: its keys, then the columns of ``schema``.

    Null keys are a group. With ``is_add``, the table is a changelog, and rows
    where it is false take back an equal earlier row.
    """
    results = df.sparkSession.createDataFrame([], schema).schema
    out = StructType([*(df.schema[k] for k in keys), *results.fields])
    states = partial_states(df, keys, accumulator, is_add).withColumn("_old", F.lit(False))
    return _merged(states, keys, accumulator, out, lambda key, _, state: ((*key, *row) for row in accumulator.result(state)))


def changes_of_batch(
    batch: DataFrame, carried: DataFrame, keys: Sequence[str], accumulator: Accumulator, schema: str, is_add: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """A micro-batch's changes to the result, as a changelog, and the states to carry on (``keys`` and ``_state``).

    Rows of the result that the batch removes come with ``is_add`` false and new
    ones with true; rows that stay the same are not repeated. A step of
    ``streaming.carried.run_with_carried_table``.
    """
    results = batch.sparkSession.createDataFrame([], schema).schema
    key_fields = [batch.schema[k] for k in keys]
    out = StructType([*key_fields, *results.fields, StructField("is_add", BooleanType()), StructField("_state", BinaryType())])
    nothing = (None,) * len(results)

    def finish(key: tuple, old: bytes | None, state: Any) -> Iterator[tuple]:
        before = Counter(accumulator.result(pickle.loads(old)) if old else [])
        after = Counter(accumulator.result(state))
        for is_new, rows in ((False, before - after), (True, after - before)):
            yield from ((*key, *row, is_new, None) for row in rows.elements())
        yield (*key, *nothing, None, pickle.dumps(state))

    fresh = partial_states(batch, keys, accumulator, is_add).withColumn("_old", F.lit(False))
    states = fresh.unionByName(carried.withColumn("_old", F.lit(True)))
    merged = _merged(states, keys, accumulator, out, finish).checkpoint()
    return merged.where("_state is null").drop("_state"), merged.where("_state is not null").select(*keys, "_state")

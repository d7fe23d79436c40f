"""Aggregates that a user writes in Python."""

from __future__ import annotations

import random
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from eventide.operators.accumulators import Accumulator, aggregate, partial_states
from eventide.operators.aggregates import ColumnAggregate

# Python workers don't find the module of a test, so its classes travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
SCHEMA = "key string, value long, is_add boolean"


class TopThree(Accumulator):
    """The three largest values of a group and their places, also after rows are taken back."""

    def create(self):
        return Counter()

    def accumulate(self, state, row):
        state[row.value] += 1
        return state

    def retract(self, state, row):
        state[row.value] -= 1
        return state

    def merge(self, state, other):
        for value, count in other.items():
            state[value] += count
        return state

    def result(self, state):
        values = sorted(state.elements(), reverse=True)[:3]
        return [(place + 1, value) for place, value in enumerate(values)]


class Range(TopThree):
    def retract(self, state, row):
        return Accumulator.retract(self, state, row)

    def result(self, state):
        return [(max(state) - min(state),)]


def changes(seed, n):
    """A changelog that only takes back what it has added."""
    rng, held, rows = random.Random(seed), [], []
    for _ in range(n):
        if held and rng.random() < 0.4:
            key, value = held.pop(rng.randrange(len(held)))
            rows.append((key, value, False))
        else:
            held.append((rng.choice(["a", "a", "b", None]), rng.randrange(50)))
            rows.append((*held[-1], True))
    return rows, held


def top_three(held):
    return sorted(((key, place + 1, value) for key in {k for k, _ in held}
                   for place, value in enumerate(sorted((v for k, v in held if k == key), reverse=True)[:3])), key=str)


def test_table_aggregate_with_retraction(spark):
    rows, held = changes(1, 900)
    df = spark.createDataFrame(rows, SCHEMA)
    got = aggregate(df.repartition(7), ["key"], TopThree(), "place long, value long", "is_add")
    assert sorted(map(tuple, got.collect()), key=str) == top_three(held)
    whole = aggregate(df.where("is_add"), [], Range(), "width long").collect()
    values = [v for _, v, add in rows if add]
    assert [tuple(r) for r in whole] == [(max(values) - min(values),)]
    assert aggregate(df.limit(0), ["key"], TopThree(), "place long, value long").collect() == []
    with pytest.raises(Exception, match="can't retract"):
        aggregate(df, ["key"], Range(), "width long", "is_add").collect()


def test_a_busy_key_sends_one_accumulator_per_task(spark):
    df = spark.range(40_000).select(F.lit("busy").alias("key"), "id", (F.col("id") % 9).alias("value")).repartition(5)
    assert partial_states(df, ["key"], TopThree()).count() == 5


def test_extremes_in_columns_refuse_to_retract():
    largest = ColumnAggregate(lambda: [("m", "max", F.col("value"))], lambda buffer: buffer["m"])
    with pytest.raises(ValueError, match="only sums"):
        largest.over(F.col("is_add"))

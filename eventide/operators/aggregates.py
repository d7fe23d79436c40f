"""Grouped aggregates, top-n, word counts, approximate sketches and user aggregates.

All of these are ``groupBy().agg()`` or a ranked window with a limit, which
Spark runs as a partial aggregate (or a partial group limit) before the
shuffle, so a hot key ships one partial row per task instead of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.strings import WORD_SEPARATOR, word_pieces


def group_agg(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    return df.groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()])


def explode_words(df: DataFrame, text: str, keep: Sequence[str] = (), separator: str = WORD_SEPARATOR) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` (1-based) and ``word``.

    Only the first and last raw piece can be empty (a leading or trailing
    separator), so a word's position is its raw index, shifted by one when
    the first piece is empty; no window or per-element lambda is needed.
    """
    split = df.select(*keep, word_pieces(text, separator).alias("_p"))
    shifted = split.select(
        *keep, F.when(F.col("_p")[0] == "", F.lit(0)).otherwise(F.lit(1)).alias("_shift"),
        F.posexplode("_p").alias("_raw", "word"),
    )
    return shifted.where(F.col("word") != "").select(*keep, (F.col("_raw") + F.col("_shift")).alias("pos"), "word")


def word_frequencies(df: DataFrame, text: str, separator: str = WORD_SEPARATOR) -> DataFrame:
    """Total occurrences per word. Each task counts its own words first (the
    combine step) and the shuffle carries only those partial counts, which the
    final step sums."""
    return explode_words(df, text, separator=separator).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def distinct_on(df: DataFrame, keys: Sequence[str], order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One row per key: the first by ``order`` (ascending), as a min over a struct.

    Unlike a window with ``row_number``, this is a partial aggregate, so a hot
    key costs one row per task in the shuffle.
    """
    probe = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(f) for f in fields])
    best = df.groupBy(*keys).agg(F.min(probe).alias("_m"))
    return best.select(*keys, *[F.col(f"_m.{f}").alias(f) for f in fields if f not in keys])


def weighted_avg(df: DataFrame, keys: Sequence[str], value: str, weight: str, out: str, scale: int = 2) -> DataFrame:
    """Per key, ``trunc(sum(value * weight)) div sum(weight)`` with an exact decimal
    sum (``value`` carries at most ``scale`` decimals); null when the weights
    sum to 0. Rows with a null value or weight are skipped."""
    kept = df.where(F.col(value).isNotNull() & F.col(weight).isNotNull())
    product = F.col(value).cast(f"decimal(20,{scale})") * F.col(weight).cast("decimal(20,0)")
    sums = kept.groupBy(*keys).agg(F.sum(product).alias("_t"), F.sum(F.col(weight)).alias("_w"))
    avg = F.expr("CASE WHEN _w = 0 THEN NULL ELSE CAST(_t AS BIGINT) DIV _w END")
    return sums.select(*keys, avg.alias(out))


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per key by ``order``, with a 1-based rank; equal values
    take separate ranks. Spark plans this as a window group limit with a
    partial limit before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def approx_distinct(col: str, lg_k: int = 16) -> Column:
    """Distinct count from a mergeable HyperLogLog sketch with 2**lg_k buckets
    (relative standard error about 0.4% at the default), nulls ignored.

    The sketch is a compact binary buffer merged across tasks, so a group
    costs one sketch per task in the shuffle, whatever its cardinality.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_quantiles(col: str, probs: Sequence[float], accuracy: int = 10_000) -> Column:
    """Quantile sketch; the rank error is at most ``1 / accuracy`` of the group size."""
    return F.percentile_approx(col, list(probs), accuracy)


@dataclass(frozen=True)
class ColumnAggregate:
    """A user aggregate written as Spark column expressions.

    ``accumulate`` maps an input row to buffer contributions, one
    ``(name, kind, expr)`` per buffer field, where kind is sum, min or max.
    ``retract`` gives the contribution of a retracted row (defaults to the
    negated sums); minima and maxima can't retract. Spark merges partial buffers across
    tasks; ``result`` turns the merged buffer into the value.
    """

    accumulate: Callable[[], list[tuple[str, str, Column]]]
    result: Callable[[dict[str, Column]], Column]
    retract: Callable[[], list[tuple[str, str, Column]]] | None = None

    def over(self, is_add: Column | None = None) -> Column:
        parts = self.accumulate()
        if is_add is not None:
            if any(kind != "sum" for _, kind, _ in parts):
                raise ValueError("only sums can take rows back; see operators.accumulators for other aggregates")
            back = self.retract() if self.retract else [(n, k, -e) for n, k, e in parts]
            back_map = {n: e for n, _, e in back}
            parts = [(n, k, F.when(is_add, e).otherwise(back_map[n])) for n, k, e in parts]
        fn = {"sum": F.sum, "min": F.min, "max": F.max}
        buffer = {n: fn[k](e) for n, k, e in parts}
        return self.result(buffer)


def mean_aggregate(value: str) -> ColumnAggregate:
    """Mean as (sum, count) buffers; retract subtracts a row's value and one."""
    v = F.col(value).cast("double")
    return ColumnAggregate(
        accumulate=lambda: [("s", "sum", v), ("n", "sum", F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0)))],
        result=lambda b: F.when(b["n"] > 0, b["s"] / b["n"]),
    )

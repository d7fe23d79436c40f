"""Running (per-arrival) aggregates and count windows over keyed, ordered rows.

Each operator emits one row per input row, as a stream operator would after
each element. Order is explicit (``order``), and ``bucket`` splits hot keys
(see ``eventide.operators.scan``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import prefix_scan


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def running_sum(df: DataFrame, keys: Sequence[str], order, value: str, out: str = "running_sum", bucket=None) -> DataFrame:
    """Sum of non-null ``value`` so far (inclusive); null until a non-null value."""
    return prefix_scan(df, keys, _cols(order), {out: ("sum", F.col(value))}, bucket)


def running_count(df: DataFrame, keys: Sequence[str], order, out: str = "count", bucket=None) -> DataFrame:
    """Number of rows of the key so far, the current row included."""
    return prefix_scan(df, keys, _cols(order), {out: ("count", F.lit(1))}, bucket)


def running_reduce(
    df: DataFrame, keys: Sequence[str], order, specs: dict[str, tuple[str, Column]], bucket=None
) -> DataFrame:
    """A left fold made of associative parts, e.g. ``{"s": ("sum", v), "t": ("max", ts)}``.

    The first row of a key folds to itself, as a reduce emits its first input
    unchanged. Other folds need ``streaming.process.fold_in_order``.
    """
    return prefix_scan(df, keys, _cols(order), specs, bucket)


def running_min(
    df: DataFrame, keys: Sequence[str], order, value: str, keep_first: Sequence[str], out: str = "value_min", bucket=None
) -> DataFrame:
    """Minimum of ``value`` so far; ``keep_first`` fields stay as in the key's first row.

    ``first_<name>`` columns hold those fields; the first row is the minimum of
    the order, so it is found with a min over the ordered struct.
    """
    order_cols = _cols(order)
    first = F.struct(*order_cols, *[F.col(c).alias(f"_k_{c}") for c in keep_first])
    scanned = prefix_scan(df, keys, order_cols, {out: ("min", F.col(value)), "_first": ("min", first)}, bucket)
    return scanned.withColumns({f"first_{c}": F.col(f"_first._k_{c}") for c in keep_first}).drop("_first")


def running_min_by(
    df: DataFrame, keys: Sequence[str], order, value: str, fields: Sequence[str], out: str = "min_row", bucket=None
) -> DataFrame:
    """The row (``fields``) holding the smallest ``value`` so far; ties keep the earliest.

    The struct compares by value first and then by the order columns, so among
    equal values the earliest row in the order wins.
    """
    order_cols = _cols(order)
    probe = F.struct(F.col(value).alias("_v"), *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                     *[F.col(c).alias(c) for c in fields])
    scanned = prefix_scan(df, keys, order_cols, {"_m": ("min", probe)}, bucket)
    return scanned.withColumn(out, F.struct(*[F.col(f"_m.{c}").alias(c) for c in fields])).drop("_m")


def count_window_agg(
    df: DataFrame,
    keys: Sequence[str],
    order,
    size: int,
    aggs: dict[str, Column],
    group_col: str = "group_no",
    bucket=None,
) -> DataFrame:
    """Aggregate each full group of ``size`` consecutive rows per key.

    Row numbers come from a running count (split by ``bucket``), groups are
    ``(row - 1) div size + 1``, and a key's incomplete tail group emits
    nothing. The final step is an ordinary grouped aggregate, partially
    combined before the shuffle.
    """
    numbered = running_count(df, keys, order, out="_rn", bucket=bucket)
    grouped = numbered.withColumn(group_col, F.floor((F.col("_rn") - 1) / F.lit(size)).cast("long") + 1)
    out = grouped.groupBy(*keys, group_col).agg(F.count(F.lit(1)).alias("_n"), *[e.alias(n) for n, e in aggs.items()])
    return out.where(F.col("_n") == size).drop("_n")

"""Ordered scans that survive hot keys: running aggregates, neighbours, ranks.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to
one task, so a key holding a third of the data becomes a third of the job in
one task. The scans here split each key's ordered rows into *buckets* (any
expression that is non-decreasing along the order; ``in_even_ranges`` gives
buckets of about equal size whatever the keys are),
work inside ``(key, bucket)`` in parallel, and stitch buckets together with a
small per-bucket summary (``keys x buckets`` rows):

1. local result inside each ``(key, bucket)`` with a window;
2. one summary row per ``(key, bucket)`` (partial aggregate, map-side combined);
3. a carry per bucket from all earlier buckets of the key (window over the
   small summary);
4. join the carry back on ``(key, bucket)`` and combine.

Only associative combines are offered (sum, count, min, max, first/last by
order), which is what makes the split exact. With ``bucket=None`` the scan is
a plain per-key window, for small or well-spread keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_scan_bucket"
RANGE = "_range"

_AGG = {
    "sum": F.sum,
    "count": F.count,
    "min": F.min,
    "max": F.max,
}


def _keys_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on keys (null-safe) plus the bucket column, keeping left's columns."""
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    cond.append(F.col(f"_l.{_B}") == F.col(f"_r.{_B}"))
    extra = [c for c in right.columns if c not in set(keys) | {_B}]
    return l.join(r, cond, "left").select("_l.*", *[F.col(f"_r.{c}") for c in extra])


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind in ("sum", "count"):
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if kind == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def _spec(spec: tuple, inclusive: bool) -> tuple[str, Column, bool]:
    kind, expr = spec[0], spec[1]
    return kind, expr, (spec[2] if len(spec) > 2 else inclusive)


def in_even_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Add ``RANGE``, a bucket for scans of ``keys`` along ``order``.

    Rows are range-partitioned by key and order, so a busy key gets as many
    buckets as its rows need. They are checkpointed: scans read their input
    more than once, and retried tasks must see the same ranges.
    """
    from eventide.session import shared_root

    shared_root(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys, *order).withColumn(RANGE, F.spark_partition_id()).checkpoint()


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    specs: dict[str, tuple],
    bucket: Column | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates per key along ``order``.

    ``specs`` maps an output name to ``(kind, expr)`` or ``(kind, expr,
    inclusive)`` with kind one of sum, count, min, max. An inclusive result
    covers the current row; otherwise only strictly earlier rows (null, or 0
    for counts, on the first row). ``bucket`` must be non-decreasing along
    ``order`` within a key. All specs share one window pass, one summary and
    one join.
    """
    specs_n = {n: _spec(v, inclusive) for n, v in specs.items()}

    def frame(w, incl: bool):
        return w.rowsBetween(Window.unboundedPreceding, Window.currentRow if incl else -1)

    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns({n: _AGG[k](e).over(frame(w, i)) for n, (k, e, i) in specs_n.items()})

    df = df.withColumn(_B, bucket)
    w_local = Window.partitionBy(*keys, _B).orderBy(*order)
    local = df.withColumns({f"_loc_{n}": _AGG[k](e).over(frame(w_local, i)) for n, (k, e, i) in specs_n.items()})
    # One summary column per distinct (kind, expr); inclusive and exclusive
    # results of the same aggregate share it.
    totals = df.groupBy(*keys, _B).agg(*[_AGG[k](e).alias(f"_tot_{n}") for n, (k, e, _) in specs_n.items()])
    w_carry = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry_kind = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}
    carry = totals.select(
        *keys, _B, *[carry_kind[k](F.col(f"_tot_{n}")).over(w_carry).alias(f"_car_{n}") for n, (k, _, _) in specs_n.items()]
    )
    joined = _keys_join(local, carry, keys)
    out = joined.withColumns(
        {n: _combine(k, F.col(f"_car_{n}"), F.col(f"_loc_{n}")) for n, (k, _, _) in specs_n.items()}
    )
    counts = {n: F.coalesce(F.col(n), F.lit(0)) for n, (k, _, _) in specs_n.items() if k == "count"}
    if counts:
        out = out.withColumns(counts)
    return out.drop(_B, *[f"_loc_{n}" for n in specs_n], *[f"_car_{n}" for n in specs_n])


def neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    name: str,
    direction: str = "next",
    bucket: Column | None = None,
) -> DataFrame:
    """Add struct ``name`` holding ``cols`` of the next (or previous) row of the key.

    ``order`` names columns sorted ascending; the struct is null for the last
    (or first) row of a key. Across buckets the neighbour comes from the
    first (or last) row of the nearest non-empty bucket.
    """
    payload = F.struct(*[F.col(c) for c in cols])
    fn = F.lead if direction == "next" else F.lag
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(name, fn(payload).over(w))

    df = df.withColumn(_B, bucket)
    w_local = Window.partitionBy(*keys, _B).orderBy(*order)
    local = df.withColumn("_loc_nb", fn(payload).over(w_local))
    edge_row = F.struct(*[F.col(c) for c in order], payload.alias("_p"))
    edge = F.min(edge_row) if direction == "next" else F.max(edge_row)
    summary = df.groupBy(*keys, _B).agg(edge.alias("_edge"))
    w_carry = Window.partitionBy(*keys).orderBy(_B)
    carry = summary.select(*keys, _B, fn(F.col("_edge._p")).over(w_carry).alias("_car_nb"))
    joined = _keys_join(local, carry, keys)
    return joined.withColumn(name, F.coalesce("_loc_nb", "_car_nb")).drop(_B, "_loc_nb", "_car_nb")


def global_row_number(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, without a single-task window.

    Rows are range-partitioned and sorted; each partition's row count gives its
    offset (a table with one row per partition, so broadcasting it is safe),
    and a row's number is its offset plus its place in the partition. The
    sorted rows are checkpointed to the shared folder first, so both passes
    see the same partitioning even if a task is retried.
    """
    spark = df.sparkSession
    from eventide.session import shared_root

    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    ranged = ranged.checkpoint(eager=True)
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + local + F.lit(1))
    return out.drop("_pid", "_mono", "_off")


def running_totals(df: DataFrame, order: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """Add running sums, the current row included, over all rows in one total order.

    Rows are range-partitioned on ``order``, so every task holds an even share
    whatever the keys are; a partition's sums start from the totals of those
    before it (one row per partition). The ordered rows are checkpointed, so
    that retried tasks see the same partitions. Sums are long, null counts as 0.
    """
    from eventide.session import shared_root

    spark = df.sparkSession
    shared_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    valued = df.withColumns({name: F.coalesce(expr, F.lit(0)).cast("long") for name, expr in totals.items()})
    ranged = valued.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_pid").agg(*[F.sum(name).alias(f"_{name}") for name in totals])
    offsets = sums.select("_pid", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in totals])
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), "_pid")
    out = out.withColumns({name: F.sum(name).over(inside) + F.col(f"_{name}") for name in totals})
    return out.drop("_pid", *[f"_{name}" for name in totals])

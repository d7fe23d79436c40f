"""Event-time windows: tumbling and sliding aggregates, per-window reductions,
late-row detection.

Windows are epoch-aligned and half-open ``[start, start + size)``. Grouping by
``(key, window)`` is an ordinary aggregate, so Spark combines partial results
before the shuffle and a hot key is split by its windows. In streams the same
functions apply after ``withWatermark`` on the time column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_ts, plus_seconds
from eventide.operators.scan import prefix_scan
from eventide.session import shared_root


def with_window(df: DataFrame, time_col: str, seconds: int, start: str = "window_start", end: str | None = None) -> DataFrame:
    """Add the tumbling window's start (and optionally end) for each row."""
    out = df.withColumn(start, floor_ts(time_col, seconds))
    if end:
        out = out.withColumn(end, plus_seconds(start, seconds))
    return out


def window_min_by(
    df: DataFrame, keys: Sequence[str], time_col: str, seconds: int, value: str, order: Sequence[str], fields: Sequence[str],
    latest_on_tie: bool = True,
) -> DataFrame:
    """Per key and window, the row with the smallest ``value``.

    Ties go to the latest row in ``order`` (or the earliest when
    ``latest_on_tie`` is false). A min over a struct of (value, ordering) is a
    plain aggregate, partially combined before the shuffle.
    """
    sign = -1 if latest_on_tie else 1
    probe = F.struct(
        F.col(value).alias("_v"),
        *[(F.col(o) * F.lit(sign)).alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(f).alias(f) for f in fields],
    )
    w = with_window(df, time_col, seconds)
    best = w.groupBy(*keys, "window_start").agg(F.min(probe).alias("_m"))
    return best.select(*keys, "window_start", *[F.col(f"_m.{f}").alias(f) for f in fields])


def window_process(
    df: DataFrame, keys: Sequence[str], time_col: str, seconds: int, fn_aggs: dict[str, Column]
) -> DataFrame:
    """Hand each key's window to aggregate expressions along with its bounds.

    ``fn_aggs`` are aggregate expressions evaluated over the window's rows;
    the result carries ``window_start`` and ``window_end``.
    """
    w = with_window(df, time_col, seconds)
    out = w.groupBy(*keys, "window_start").agg(*[e.alias(n) for n, e in fn_aggs.items()])
    return out.withColumn("window_end", plus_seconds("window_start", seconds)).select(
        *keys, "window_start", "window_end", *fn_aggs.keys()
    )


def late_rows(
    df: DataFrame,
    arrival_order: Sequence[str],
    time_col: str,
    seconds: int,
    delay_seconds: float = 0.0,
    tick_ms: int = 1,
    bucket: Column | None = None,
) -> DataFrame:
    """Tag rows whose window had already closed when they arrived.

    The watermark seen by a row is the greatest event time among all rows
    that arrived before it, minus ``delay_seconds``; the first row sees none.
    A row is late when ``window_end - tick <= watermark``. The running maximum
    over the whole (unkeyed) arrival order is a prefix scan split by
    ``bucket``, never a single-partition window. Adds ``window_start``,
    ``watermark`` and ``is_late``.
    """
    order = [F.col(c) for c in arrival_order]
    scanned = prefix_scan(df, [], order, {"_maxseen": ("max", F.col(time_col))}, bucket, inclusive=False)
    wm = plus_seconds("_maxseen", -delay_seconds)
    tagged = scanned.withColumn("window_start", floor_ts(time_col, seconds)).withColumn("watermark", wm)
    close = plus_seconds("window_start", seconds - tick_ms / 1000.0)
    return tagged.withColumn("is_late", F.coalesce(close <= F.col("watermark"), F.lit(False))).drop("_maxseen")


def quiet_gap_sessions(df: DataFrame, key: str, order: Sequence[str], gap_s: float, cols: Sequence[str]) -> DataFrame:
    """Cut each key's rows into sessions separated by more than ``gap_s`` of quiet.

    ``order`` names the time column and then what breaks ties. One row per
    session: the key, structs ``first`` and ``last`` (``order`` and ``cols`` of
    its outer rows) and ``rows``. Rows are range-partitioned, so a busy key is
    spread over many tasks; only the sessions at the borders of partitions, two
    for each, are then put together. The ordered rows are checkpointed, so that
    retried tasks see the same partitions.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def numbered(rows: DataFrame, by: Sequence[str], first: str, last: str, sort: Sequence[str]) -> DataFrame:
        w = Window.partitionBy(*by).orderBy(*sort)
        quiet = F.unix_micros(F.col(first)) - F.unix_micros(F.lag(last).over(w))
        opens = F.coalesce(quiet > int(gap_s * 1_000_000), F.lit(True)).cast("int")
        return rows.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    place = [key, *order]
    ranged = df.select(*place, *cols).repartitionByRange(n, *place).withColumn("_pid", F.spark_partition_id()).checkpoint()
    row = F.struct(*order, *cols)
    pieces = numbered(ranged, ["_pid", key], order[0], order[0], order).groupBy("_pid", key, "_session").agg(
        F.min(row).alias("first"), F.max(row).alias("last"), F.count(F.lit(1)).alias("rows"))
    # One row per partition.
    borders = ranged.groupBy("_pid").agg(F.min(F.struct(*place)).alias("_low"), F.max(F.struct(*place)).alias("_high"))

    def outer(side: str) -> Column:
        return F.struct(F.col(key), *[F.col(f"{side}.{c}").alias(c) for c in order])

    pieces = pieces.join(F.broadcast(borders), "_pid").withColumn("_border", (outer("first") == F.col("_low")) | (outer("last") == F.col("_high")))
    joined = numbered(pieces.where("_border").drop("_session"), [key], f"first.{order[0]}", f"last.{order[0]}", ["first"]).groupBy(
        key, "_session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows"))
    out = [key, "first", "last", "rows"]
    return pieces.where("not _border").select(*out).unionByName(joined.select(*out))

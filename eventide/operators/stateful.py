"""Batch forms of keyed, stateful stream jobs.

Each function computes over a whole table the rows that the streaming job
(``eventide.streaming.state``) emits over the same input: inactivity
timeouts, fraud alerts, cumulative distinct users, ride matching and
long-ride alerts. State and timers become neighbour scans and running
aggregates split by time bucket, so a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_ts, plus_seconds
from eventide.operators.scan import neighbour, prefix_scan


def count_with_timeout(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str,
    timeout_s: float,
    bucket: Column | None = None,
    mode: str = "event_time",
    arrival: Sequence[str] | None = None,
    arrival_bucket: Column | None = None,
) -> DataFrame:
    """Emit a key's cumulative count whenever the key then stays quiet for ``timeout_s``.

    ``mode="event_time"``: a row emits when the key has no later row, or the
    next row's time is more than ``timeout_s`` after it (timers per key,
    independent of other keys).

    ``mode="watermark"``: a stream's timers fire on the shared watermark, the
    greatest event time of all rows that arrived earlier (in ``arrival``
    order); a row emits when the key has no later row, or the watermark just
    before the key's next row has reached ``time + timeout``. The watermark is
    an unkeyed running maximum, split by ``arrival_bucket``.

    Adds ``count`` and ``emit``; filter on ``emit``.
    """
    counted = prefix_scan(df, keys, [F.col(o) for o in order], {"count": ("count", F.lit(1))}, bucket)
    limit = F.lit(int(timeout_s * 1_000_000))
    if mode == "watermark":
        counted = prefix_scan(counted, [], [F.col(a) for a in (arrival or order)],
                              {"_wm": ("max", F.col(time_col))}, arrival_bucket, inclusive=False)
        nxt = neighbour(counted, keys, order, [time_col, "_wm"], "_next", "next", bucket)
        due = F.unix_micros(F.col("_next._wm")) - F.unix_micros(F.col(time_col)) >= limit
        return nxt.withColumn("emit", F.col("_next").isNull() | F.coalesce(due, F.lit(False))).drop("_next", "_wm")
    nxt = neighbour(counted, keys, order, [time_col], "_next", "next", bucket)
    gap = F.unix_micros(F.col(f"_next.{time_col}")) - F.unix_micros(F.col(time_col))
    emit = F.col("_next").isNull() | (gap > limit)
    return nxt.withColumn("emit", emit).drop("_next")


def fraud_alerts(
    df: DataFrame,
    account: str,
    ts_ms: str,
    amount: str,
    small_below: float = 1.0,
    large_above: float = 500.0,
    within_ms: int = 3_600_000,
    bucket: Column | None = None,
) -> DataFrame:
    """Alerts for a small charge directly followed by a large one on the same account.

    Per account, ordered by (ts, amount): a pair of consecutive transactions
    with ``small < small_below`` and ``large > large_above`` (strict) and at
    most ``within_ms`` apart. Any transaction in between breaks the pair, so
    this is a previous-row test; duplicates must be removed by the caller.
    """
    prev = neighbour(df, [account], [ts_ms, amount], [ts_ms, amount], "_p", "prev", bucket)
    hit = (
        (F.col(f"_p.{amount}") < small_below)
        & (F.col(amount) > large_above)
        & (F.col(ts_ms) - F.col(f"_p.{ts_ms}") <= within_ms)
    )
    return prev.where(hit).select(
        account,
        F.col(f"_p.{ts_ms}").alias("small_ts"), F.col(f"_p.{amount}").alias("small_amount"),
        F.col(ts_ms).alias("large_ts"), F.col(amount).alias("large_amount"),
    )


def cumulative_distinct(
    df: DataFrame,
    user: str,
    time_col: str,
    period_s: int = 86400,
    step_s: int = 3600,
    timeout_s: int = 7200,
) -> DataFrame:
    """Distinct users so far per period at each tick, plus a final count.

    For a period P: F and L are its first and last event time floored to the
    second, E = L + timeout. Ticks are F + k*step (k >= 1) before E, and a
    final row comes at E. The count at a tick is the number of users whose
    first event in P is at or before the tick.

    Users are first reduced to one row per (period, user) with their first
    time (a partial aggregate, so a period is never one hot key); then only
    per-(period, tick) counts move, and a running sum over the few ticks of a
    period gives the curve.
    """
    step = step_s * 1_000_000
    firsts = df.where(F.col(user).isNotNull()).groupBy(
        floor_ts(time_col, period_s).alias("period_start"), F.col(user)
    ).agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    periods = firsts.groupBy("period_start").agg(
        floor_ts(F.min("_first"), 1).alias("_F"),
        plus_seconds(floor_ts(F.max("_last"), 1), timeout_s).alias("_E"),
        F.count(F.lit(1)).alias("_users"),
    )
    span = F.unix_micros(F.col("_E")) - F.unix_micros(F.col("_F"))
    periods = periods.withColumn("_ticks", F.floor((span - F.lit(1)) / F.lit(step)))
    # Tick index of a user's first event: the first k with F + k*step >= first.
    per_user = firsts.join(periods.select("period_start", "_F"), "period_start").select(
        "period_start",
        F.greatest(F.lit(1), F.ceil((F.unix_micros("_first") - F.unix_micros("_F")) / F.lit(step))).alias("_k"),
    )
    new_at = per_user.groupBy("period_start", "_k").agg(F.count(F.lit(1)).alias("_new"))
    ticks = periods.select(
        "period_start", "_F", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_ticks").cast("long"))).alias("_k")
    )
    curve = ticks.join(new_at, ["period_start", "_k"], "left").withColumn(
        "active_users",
        F.sum(F.coalesce("_new", F.lit(0))).over(
            Window.partitionBy("period_start").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    tick_rows = curve.select(
        "period_start",
        F.timestamp_micros(F.unix_micros("_F") + F.col("_k") * F.lit(step)).alias("tick_time"),
        F.col("active_users").cast("long").alias("active_users"),
        F.lit(False).alias("is_final"),
    )
    final_rows = periods.select(
        "period_start", F.col("_E").alias("tick_time"), F.col("_users").alias("active_users"), F.lit(True).alias("is_final")
    )
    return tick_rows.unionByName(final_rows)


def match_start_end(
    events: DataFrame, id_col: str, is_start: str, start_cols: Sequence[str], end_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Pair each id's START row with its END row (one of each per id).

    ``start_cols`` are taken from the START row and ``end_cols`` from the END
    row; ``how="left"`` keeps STARTs without an END. An equi-join on the id,
    so arrival order does not matter.
    """
    starts = events.where(F.col(is_start)).select(id_col, *start_cols)
    ends = events.where(~F.col(is_start)).select(id_col, *[F.col(c).alias(f"end_{c}") for c in end_cols],
                                                 F.lit(True).alias("has_end"))
    out = starts.join(ends, id_col, how)
    return out.withColumn("has_end", F.coalesce("has_end", F.lit(False)))

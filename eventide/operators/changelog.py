"""Add/retract changelogs of running aggregates, and folding them back.

A changelog row is ``(key..., seq, is_add, value...)``: when a key's aggregate
changes after its ``seq``-th row, the old value is retracted and the new one
added, retraction first. Spark's update mode keeps only the latest value per
batch, so these operators compute the changelog explicitly from running
aggregates (split-key prefix scans, see ``eventide.operators.scan``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import RANGE, in_even_ranges, prefix_scan


def running_changelog(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: tuple[str, str, Column],
    bucket: Column | None = None,
    seq_col: str = "seq",
) -> DataFrame:
    """Changelog of one running aggregate ``(name, kind, expr)`` per key.

    For the key's k-th row (``seq = k``): a retract of the previous value, if
    there was one and it differs, then an add of the new value, if it differs
    from the previous. Unchanged aggregates emit nothing.
    """
    name, kind, expr = value
    scanned = prefix_scan(
        df, keys, order, {"_new": (kind, expr), "_old": (kind, expr, False), seq_col: ("count", F.lit(1))}, bucket
    )
    # Before a key's first row there is no previous value, not even a zero count.
    scanned = scanned.withColumn("_old", F.when(F.col(seq_col) > 1, F.col("_old")))
    changed = ~F.col("_old").eqNullSafe(F.col("_new"))
    rows = F.array(
        F.when(changed & F.col("_old").isNotNull(), F.struct(F.lit(False).alias("is_add"), F.col("_old").alias(name))),
        F.when(changed & F.col("_new").isNotNull(), F.struct(F.lit(True).alias("is_add"), F.col("_new").alias(name))),
    )
    out = scanned.select(*keys, seq_col, F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("_c"))
    return out.select(*keys, seq_col, "_c.is_add", f"_c.{name}")


def _running_top2(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, bucket) -> DataFrame:
    """Top-2 values before and after each row, equal values taking separate ranks.

    The second largest of a multiset is the largest ``min(p_j, max_{i<j} p_i)``,
    so both ranks are running maxima and the split-key scan applies.
    """
    v = F.col(value)
    s = prefix_scan(df, keys, order, {"_seq": ("count", F.lit(1)), "_a1": ("max", v), "_b1": ("max", v, False)}, bucket)
    s = s.withColumn("_m", F.when(F.col("_b1").isNotNull(), F.least(v, F.col("_b1"))))
    return prefix_scan(s, keys, order, {"_a2": ("max", F.col("_m")), "_b2": ("max", F.col("_m"), False)}, bucket)


def top2_changelog(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, out: str = "price", bucket=None,
    delta: bool = False,
) -> DataFrame:
    """Changelog of each key's top-2 values after every row.

    ``delta=False``: for the k-th row, retract every (rank, value) of the
    previous top-2 and add every one of the new top-2, even when unchanged.
    ``delta=True``: only ranks whose value changed emit a retract of the old
    value (if any) and an add of the new one.
    """
    s = _running_top2(df, keys, order, value, bucket)

    def row(is_add: bool, rank: int, col: str, cond: Column) -> Column:
        return F.when(cond & F.col(col).isNotNull(), F.struct(
            F.lit(is_add).alias("is_add"), F.lit(rank).alias("rank"), F.col(col).alias(out)))

    if delta:
        c1 = ~F.col("_b1").eqNullSafe(F.col("_a1"))
        c2 = ~F.col("_b2").eqNullSafe(F.col("_a2"))
        rows = F.array(row(False, 1, "_b1", c1), row(True, 1, "_a1", c1), row(False, 2, "_b2", c2), row(True, 2, "_a2", c2))
    else:
        t = F.lit(True)
        rows = F.array(row(False, 1, "_b1", t), row(False, 2, "_b2", t), row(True, 1, "_a1", t), row(True, 2, "_a2", t))
    exploded = s.select(*keys, F.col("_seq").alias("seq"), F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("_c"))
    return exploded.select(*keys, "seq", "_c.is_add", "_c.rank", f"_c.{out}")


def continue_count_changelog(
    new_rows: DataFrame, counts: DataFrame, keys: Sequence[str], order: Sequence[str], count_col: str = "clicks",
) -> DataFrame:
    """Changelog of running counts for a batch of new rows, continuing from
    ``counts`` (``keys``, ``count_col``) carried over from earlier batches.

    The k-th new row of a key with c earlier rows gets ``seq = c + k``: an add
    of that count and, from the second row on, a retract of the previous one.
    A carried count takes part in the scan as a first row that weighs ``c``.
    """
    earlier = counts.select(*keys, F.col(count_col).alias("_n"), F.lit(0).alias("_new"))
    fresh = new_rows.select(*keys, *order, F.lit(1).cast("long").alias("_n"), F.lit(1).alias("_new"))
    rows = in_even_ranges(fresh.unionByName(earlier, allowMissingColumns=True), keys, ["_new", *order])
    seq = prefix_scan(rows, keys, [F.col(c) for c in ("_new", *order)], {"seq": ("sum", F.col("_n"))}, F.col(RANGE))
    changes = F.array(
        F.when(F.col("seq") >= 2, F.struct(F.lit(False).alias("is_add"), (F.col("seq") - 1).alias(count_col))),
        F.struct(F.lit(True).alias("is_add"), F.col("seq").alias(count_col)),
    )
    out = seq.where("_new = 1").select(*keys, "seq", F.explode(F.filter(changes, lambda r: r.isNotNull())).alias("_c"))
    return out.select(*keys, "seq", "_c.is_add", f"_c.{count_col}")

"""Row-wise operators: projection, derived columns, filters, fan-out, routing,
pass-through counting and fail-fast guards.

All are narrow transformations (no shuffle) except ``key_by``, whose hash
repartition is the point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def project(df: DataFrame, cols: dict[str, Column | str]) -> DataFrame:
    """Pick and map fields: output name -> column or expression."""
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in cols.items()])


def add_columns(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return df.withColumns(cols)


def keep_where(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep rows where every predicate is true (null counts as false)."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return df.where(cond)


def unpivot_pairs(df: DataFrame, keep: Sequence[str], pairs: dict[str, Column | str], name: str, value: str) -> DataFrame:
    """Flat-map one row into one row per (label, value) pair, via ``stack``."""
    items = []
    for label, c in pairs.items():
        items += [F.lit(label), F.col(c) if isinstance(c, str) else c]
    return df.select(*keep, F.stack(F.lit(len(pairs)), *items).alias(name, value))


def key_by(df: DataFrame, key: str | Column, partitions: int | None = None, part_col: str | None = "part") -> DataFrame:
    """Hash-partition rows by key so each key's rows sit in one partition.

    ``part_col`` records the partition that holds the row.
    """
    k = F.col(key) if isinstance(key, str) else key
    out = df.repartition(partitions, k) if partitions else df.repartition(k)
    return out.withColumn(part_col, F.spark_partition_id()) if part_col else out


def tag(df: DataFrame, name: str, predicate: Column) -> DataFrame:
    """Add a boolean tag; null counts as false."""
    return df.withColumn(name, F.coalesce(predicate, F.lit(False)))


def observe_rows(df: DataFrame, name: str = "rows_seen") -> tuple[DataFrame, Observation]:
    """Count rows as they pass, across all tasks, without changing them.

    The count is available from the returned ``Observation`` once an action
    on the returned DataFrame has finished (``observation.get[name]``).
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias(name)), obs


def guard(df: DataFrame, bad: Column, message: Column) -> DataFrame:
    """Pass rows through, failing the job at the first row where ``bad`` holds.

    The check is a filter whose condition raises, so it runs on every row and
    cannot be pruned; a failed job commits no output.
    """
    return df.where(F.when(F.coalesce(bad, F.lit(False)), F.raise_error(message)).otherwise(F.lit(True)))

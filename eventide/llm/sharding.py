"""Shards of nearly equal size from whole groups of equal texts.

Groups stand in a fixed order and are never split. The smallest capacity with
which the given number of shards suffices is found by binary search; whether a
capacity suffices is checked greedily, filling one shard after the other.
"""

from __future__ import annotations

import operator
from bisect import bisect_left, bisect_right
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import running_totals
from eventide.sources.tables import read_table

SHARDS = 16
TRIED_AT_ONCE = 16
DRIVER_ENDS = 100_000

GROUP = ["_hash", "_check"]


def text_size(text: Column) -> Column:
    """Bytes of the text in UTF-8 and one for its end; 1 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _grouped(docs: DataFrame, text_col: str) -> DataFrame:
    """With two independent hashes of the text; texts are equal where both are. Hash order mixes the documents."""
    text = F.col(text_col)
    return docs.withColumns({GROUP[0]: F.xxhash64(text), GROUP[1]: F.xxhash64(F.lit("check"), F.reverse(text), text.isNull())})


class Ends:
    """Where groups end. ``last(limits)`` has the last end up to each limit, ``next(limits)`` the first from it on."""

    def __init__(self, groups: DataFrame) -> None:
        self.groups = groups

    def _query(self, fold: Callable, held: Callable, limits: list[int]) -> list[int]:
        return list(self.groups.agg(*[fold(F.when(held(F.col("end"), x), F.col("end"))) for x in limits]).first())

    def last(self, limits: list[int]) -> list[int]:
        return [x or 0 for x in self._query(F.max, operator.le, limits)]

    def next(self, limits: list[int]) -> list[int]:
        return self._query(F.min, operator.ge, limits)


class KnownEnds(Ends):
    """The same for ends that the driver holds."""

    def __init__(self, ends: list[int]) -> None:
        self.ends = [0, *sorted(ends)]

    def last(self, limits: list[int]) -> list[int]:
        return [self.ends[bisect_right(self.ends, x) - 1] for x in limits]

    def next(self, limits: list[int]) -> list[int]:
        return [self.ends[bisect_left(self.ends, x)] for x in limits]


def _fill(capacities: list[int], shards: int, ends: Ends) -> list[list[int]]:
    """Per capacity, where each shard ends if shards are filled one after the other."""
    at, found = [0] * len(capacities), []
    for _ in range(shards):
        at = ends.last([a + c for a, c in zip(at, capacities)])
        found.append(at)
    return [list(e) for e in zip(*found)]


def _smallest_capacity(low: int, high: int, shards: int, total: int, groups: DataFrame) -> int:
    """The smallest capacity from ``low`` to ``high`` (which suffices) with which the shards hold everything.

    Capacities are tried many at once, one query per shard, until the group
    ends that can still matter are few enough for the driver to finish.
    """
    near = F.lit(True)
    while low < high:
        ends = [r[0] for r in groups.where(near).select("end").limit(DRIVER_ENDS + 1).collect()]
        if len(ends) <= DRIVER_ENDS:
            known = KnownEnds(ends)
            while low < high:
                middle = (low + high) // 2
                if _fill([middle], shards, known)[0][-1] == total:
                    high = middle
                else:
                    low = middle + 1
            return high
        step = max(1, -(-(high - low) // (TRIED_AT_ONCE - 1)))
        tried = [*range(low, high, step), high]
        filled = _fill(tried, shards, Ends(groups))
        best = next(k for k, found in enumerate(filled) if found[-1] == total)
        if best == 0:
            return tried[0]
        low, high = tried[best - 1] + 1, tried[best]
        # A shard's end grows with the capacity, so it lies between those of the two capacities.
        near = F.lit(False)
        for a, b in zip(filled[best - 1], filled[best]):
            near |= F.col("end").between(a, b)
    return high


def smallest_capacity_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Ends of the shards for groups with their ``size`` and ``end`` (running total of sizes).

    No shard exceeds the smallest capacity that suffices; within it, each takes
    an even part of what is left.
    """
    total, largest = groups.agg(F.max("end"), F.max("size")).first()
    if not total:
        return [0] * shards
    even = -(-total // shards)
    capacity = _smallest_capacity(max(even, largest), even + largest, shards, total, groups)
    few = [r[0] for r in groups.select("end").limit(DRIVER_ENDS + 1).collect()]
    ends = KnownEnds(few) if len(few) <= DRIVER_ENDS else Ends(groups)
    # Each shard must reach far enough for the later ones to hold the rest.
    least = [total]
    for _ in range(shards - 1):
        least.append(ends.next([max(least[-1] - capacity, 0)])[0] if least[-1] > capacity else 0)
    cuts, at = [], 0
    for left, needed in zip(range(shards, 0, -1), reversed(least)):
        aim = min(max(at + (total - at) / left, needed), at + capacity)
        below, above = ends.last([int(aim)])[0], ends.next([min(-int(-aim // 1), total)])[0]
        nearer = above if above - aim < aim - below and above <= at + capacity else below
        at = nearer if nearer >= needed else above
        cuts.append(at)
    return cuts


def _cuts(rows: DataFrame, shards: int) -> tuple[DataFrame, list[int]]:
    """Rows in order with running totals ``upto`` and ``row``, and the totals at which shards end."""
    ranked = running_totals(rows, [*GROUP, "doc_id"], {"upto": F.col("size"), "row": F.lit(1)}).checkpoint()
    groups = ranked.groupBy(*GROUP).agg(F.sum("size").alias("size"), F.max("upto").alias("end")).checkpoint()
    return ranked, smallest_capacity_cuts(groups, shards)


def _shard(upto: Column, cuts: list[int]) -> Column:
    return sum((F.when(upto > c, 1).otherwise(0) for c in cuts[:-1]), F.lit(0)).cast("int")


def shard_by_size(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place of every document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    No shard is larger than the smallest possible capacity; equal texts share a
    shard. Slots count from 0 in each shard, without gaps. Repeated rows have
    slots of their own. Null texts are one group; other columns are ignored.
    """
    rows = _grouped(docs, text_col).select(
        F.col(id_col).cast("long").alias("doc_id"), text_size(F.col(text_col)).alias("size"),
        F.crc32(F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")).alias("text_crc32"), *GROUP,
    )
    ranked, cuts = _cuts(rows, shards)
    placed = ranked.withColumn("shard", _shard(F.col("upto"), cuts))
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def with_shard(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text", out_col: str = "shard") -> DataFrame:
    """The documents with all their columns and their shard in ``out_col`` (replaced if it exists).

    The text is read twice but never shuffled: a shard is a range of text hashes.
    """
    rows = _grouped(docs, text_col).select(F.col(id_col).cast("long").alias("doc_id"), text_size(F.col(text_col)).alias("size"), *GROUP)
    ranked, cuts = _cuts(rows, shards)
    shard = _shard(F.col("upto"), cuts)
    key = F.struct(*GROUP)
    lasts = {r["shard"]: r["last"] for r in ranked.groupBy(shard.alias("shard")).agg(F.max(key).alias("last")).collect()}
    bounds = [F.struct(*[F.lit(v).alias(g) for g, v in zip(GROUP, lasts[k])]) for k in sorted(lasts)]
    later = [F.when(key > b, k2 - k1).otherwise(0) for b, k1, k2 in zip(bounds, sorted(lasts), sorted(lasts)[1:])]
    place = sum(later, F.lit(min(lasts, default=0))).cast("int")
    return _grouped(docs.drop(out_col), text_col).withColumn(out_col, place).drop(*GROUP)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, in 16 shards of nearly equal bytes."""
    placed = shard_by_size(read_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for edges ``a``, ``b``.

    Each round hangs every node and its neighbours below the smallest of them:
    first the larger neighbours, then the others, until no edge changes. A node
    with very many neighbours costs rows, not memory: only minima are gathered.
    Nodes without an edge to another node have no row.
    """
    shared_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("top"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
        least = down.groupBy("a").agg(F.min("b").alias("top"))
        joined = down.join(least, "a")
        small = joined.where("b <> top").select(F.col("b").alias("a"), F.col("top").alias("b"))
        edges = small.unionByName(least.select("a", F.col("top").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            tops = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
        state = now

"""A mixture of sources with given weights, made by repeating and leaving out documents.

A source's rate is its target size over its size. Each of its documents is
taken as often as the whole part of the rate says, and once more with the
remaining fraction as probability, decided by a hash of the document. The
hashes of a source are drawn against one limit, which makes up for chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import running_totals
from eventide.session import stored
from eventide.sources.tables import read_table

WEIGHTS = [3, 1, 2]
SHARE = 1.5
MOST_REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _chance(id_col: str, text_col: str, seed: int) -> Column:
    """From 0 to 1, by a hash of id and text."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 52)) / float(1 << 52)


def _sized(docs: DataFrame, source_col: str, id_col: str, text_col: str, seed: int) -> DataFrame:
    """``source``, ``size`` and ``chance`` of every document."""
    return docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), _chance(id_col, text_col, seed).alias("chance"))


def _targets(sized: DataFrame, weights: list[float], share: float, most_repeats: float) -> DataFrame:
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.withColumn("last", F.col("source").isNull().cast("int"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = stored(running_totals(sizes, ["last", "source"], {"place": F.lit(1)}).withColumn("weight", weight), "sources")
    most = F.col("source_size") * most_repeats
    total = (rows.agg(F.sum("source_size")).first()[0] or 0) * min(share, most_repeats)
    level, full = 0.0, -1
    while True:
        above = most <= F.col("weight") * level
        count, taken, left = rows.agg(
            F.count_if(above), F.sum(F.when(above, most).otherwise(0.0)), F.sum(F.when(~above, F.col("weight")).otherwise(0.0))
        ).first()
        if count == full or not left:
            break
        full, level = count, (total - taken) / left
    target = F.least(most.cast("double"), F.col("weight") * level) if left else most.cast("double")
    return rows.select("source", "source_size", target.alias("target"))


def source_targets(
    docs: DataFrame, source_col: str = "source", text_col: str = "text", weights: list[float] = WEIGHTS,
    share: float = SHARE, most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """Columns ``source``, ``source_size`` (words) and ``target``, one row per source.

    Sources in ascending order, null last, take the weights in turn. All targets
    add up to ``share`` of all words. None exceeds ``most_repeats`` times its
    source; what a source can't take goes to the others by weight.
    """
    return _targets(docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), weights, share, most_repeats)


def _rates(sized: DataFrame, weights: list[float], share: float, most_repeats: float) -> DataFrame:
    """Per source its size and target, the ``whole`` part of its rate, and the ``limit`` below which a document's chance gives one more copy.

    Chances are even, so the limit is about the rate's fraction. Independent
    draws would miss the target of a small source by far, so it is put where
    the words of the documents below it come nearest to what is missing.
    """
    targets = _targets(sized, weights, share, most_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(targets.withColumn("whole", F.floor(rate)).withColumn("missing", F.col("target") - F.floor(rate) * F.col("source_size")), "sources")
    draws = sized.groupBy("source", "chance").agg(F.sum("size").alias("size")).withColumn("last", F.col("source").isNull().cast("int"))
    summed = running_totals(draws, ["last", "source", "chance"], {"upto": F.col("size")})
    starts = summed.groupBy("source").agg(F.min(F.col("upto") - F.col("size")).alias("start")).withColumnRenamed("source", "of")
    known = targets.join(starts, F.col("source").eqNullSafe(F.col("of"))).select("of", "start", "missing")
    known = stored(known, "sources").withColumnRenamed("of", "source_of")
    off = F.abs(F.col("upto") - F.col("start") - F.col("missing"))
    nearest = summed.join(known, F.col("source").eqNullSafe(F.col("source_of"))).groupBy("source_of").agg(
        F.min(F.struct(off.alias("off"), "chance")).alias("best"), F.first("missing").alias("missing"))
    limit = F.when(F.col("best.off") < F.col("missing"), F.col("best.chance")).otherwise(-1.0)
    limits = nearest.select("source_of", limit.alias("limit"))
    return stored(targets.join(limits, F.col("source").eqNullSafe(F.col("source_of"))).drop("source_of", "missing"), "sources")


def _copies() -> Column:
    return (F.col("whole") + (F.col("chance") <= F.col("limit")).cast("long")).cast("long")


def mix_sources(
    docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
    weights: list[float] = WEIGHTS, share: float = SHARE, most_repeats: float = MOST_REPEATS, seed: int = 0,
) -> DataFrame:
    """The mixture: rows of ``docs`` with all their columns, repeated or left out.

    Reruns give the same rows. Documents of a source without words are left
    out. Rows equal in id and text are repeated alike; a null id or source is a
    value like any other. An empty table gives no rows.
    """
    rates = _rates(stored(_sized(docs, source_col, id_col, text_col, seed), "sources"), weights, share, most_repeats)
    held = docs.select(F.struct("*").alias("doc")).withColumn("chance", _chance(f"doc.{id_col}", f"doc.{text_col}", seed))
    taken = held.join(rates, F.col(f"doc.{source_col}").eqNullSafe(F.col("source"))).withColumn("copies", _copies()).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mixture takes of every document, with its source's size and target."""
    docs = read_table(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", F.col("source").alias("of"), word_count(F.col("text")).alias("size"), _chance("doc_id", "text", 0).alias("chance")), "sources")
    rates = _rates(sized.withColumnRenamed("of", "source"), WEIGHTS, SHARE, MOST_REPEATS)
    return sized.join(rates, F.col("of").eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", (_copies() * F.col("size")).alias("taken"))

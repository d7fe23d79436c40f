"""From raw documents to shards for training: clean, de-duplicate, decontaminate, mix, shard.

Each stage takes the session, the documents that its predecessor kept and the
folder of the tables; all but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontaminate import drop_leaked
from eventide.llm.mixing import mix_sources
from eventide.llm.near_duplicates import near_duplicate_components
from eventide.llm.quality import clean_lines
from eventide.llm.sharding import with_shard
from eventide.session import stored, work_dir
from eventide.sources.tables import read_table


# Columns that stages add for a while.
VERDICT, ROW = "_quality_verdict", "_row_number"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take failing lines out and drop documents that the rules reject.

    Null and empty texts are rejected. Equal rows share a verdict; null and
    repeated ids make no difference.
    """
    kept = clean_lines(docs, out_col=VERDICT).where(F.col(VERDICT)["kept"]).drop(VERDICT)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Repeated rows are duplicates too, and one of them stays. Where ids are null
    or occur twice, rows are numbered first, so that none goes with another's id.
    """
    columns, key = docs.columns, "doc_id"
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        docs, key = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus_rows"), ROW
    groups = near_duplicate_components(docs.select(F.col(key).alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return docs.join(first, key, "left_semi").select(*columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or in part.

    Null and empty texts hold none; each row is judged by itself.
    """
    return drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights.

    A null source is a source; rows equal in id and text are repeated alike.
    """
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of every document; shards have nearly equal bytes.

    Equal texts share a shard, nulls too.
    """
    return with_shard(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; each stage's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

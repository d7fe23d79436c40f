"""Message topics: Kafka-shaped records ``(key, value, topic, partition, offset, ts)``.

Codecs and routing are pure transforms over record columns, so the same code
runs over a Kafka source (``kafka_reader``) or over a stored topic table, and
is tested through files. A Kafka sink delivers at least once; consumers
de-duplicate by ``(topic, partition, offset)`` or by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.json import decode_rate


def kafka_reader(spark: SparkSession, servers: str, topics: str, starting: str = "earliest",
                 min_partitions: int | None = None, streaming: bool = True):
    """A Kafka reader from the earliest (or latest) offset.

    ``min_partitions`` asks for more reading tasks than topic partitions. The
    Kafka connector must be on the classpath.
    """
    r = (spark.readStream if streaming else spark.read).format("kafka")
    r = r.option("kafka.bootstrap.servers", servers).option("subscribe", topics)
    r = r.option("startingOffsets", starting)
    if min_partitions:
        r = r.option("minPartitions", min_partitions)
    return r


def kafka_json_records(df: DataFrame, key_col: str, value_cols: list[str]) -> DataFrame:
    """Rows as Kafka records: key the key column as UTF-8 text, value the
    listed columns as one compact JSON object."""
    return df.select(F.col(key_col).cast("string").cast("binary").alias("key"),
                     F.to_json(F.struct(*[F.col(c) for c in value_cols])).alias("value"))


def kafka_writer(records: DataFrame, servers: str, topic: str | None = None):
    """A Kafka writer for ``(key, value[, topic])`` records. Leave ``topic`` unset
    when each record names its topic: the option would override the column.
    Delivery is at least once, so consumers de-duplicate by key."""
    w = records.write.format("kafka").option("kafka.bootstrap.servers", servers)
    return w.option("topic", topic) if topic else w


def as_text_records(records: DataFrame) -> DataFrame:
    """Records with key and value decoded from UTF-8 (null key stays null)."""
    return records.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("msg_ts"),
    )


def spread_reads(records: DataFrame, min_tasks: int) -> DataFrame:
    """Read a topic with at least ``min_tasks`` tasks, more than it has partitions.

    Records are range-split on (topic, partition, offset), so each task reads
    a contiguous offset range of one partition, like Kafka's ``minPartitions``.
    A scan that already has as many tasks stays as it is.
    """
    if records.rdd.getNumPartitions() >= min_tasks:
        return records
    return records.repartitionByRange(min_tasks, "topic", "partition", "offset")


def route_by_parity(records: DataFrame, id_field: Column, ts_field: Column, odd_topic: str = "test1",
                    even_topic: str = "test2") -> DataFrame:
    """Route decoded records by id parity, each topic with its own payload.

    Even ids go to ``even_topic`` as ``{"id":..,"timestamp":..}``, odd ids to
    ``odd_topic`` as ``{"id":..}``; the key is the id as UTF-8 text. The
    writer's ``topic`` option must stay unset so the column decides.
    """
    even = F.pmod(id_field, F.lit(2)) == 0
    return records.select(
        F.when(even, F.lit(even_topic)).otherwise(F.lit(odd_topic)).alias("topic"),
        id_field.cast("string").cast("binary").alias("key"),
        F.when(even, F.to_json(F.struct(id_field.alias("id"), ts_field.alias("timestamp"))))
        .otherwise(F.to_json(F.struct(id_field.alias("id")))).alias("value"),
    )


def decode_or_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split topic records into decoded rate records and a quarantine of
    records that failed to parse (with topic, partition and offset)."""
    d = records.withColumn("_r", decode_rate(F.col("value").cast("string")))
    good = d.where("_r.ok").select("topic", "partition", "offset", "msg_ts", F.col("_r.id").alias("id"),
                                   F.col("_r.timestamp").alias("timestamp"))
    bad = d.where(~F.col("_r.ok")).select("topic", "partition", "offset", F.col("value").cast("string").alias("value"))
    return good, bad

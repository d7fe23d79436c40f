"""Rate records ``(id, timestamp)``: ids counting up, one record per interval.

A batch of ``n`` records comes from ``spark.range``; an endless stream comes
from Spark's ``rate-micro-batch`` source, whose ``value`` is the id. Both give
``timestamp = start_ms + interval_ms * id`` in epoch milliseconds, so stream
results are reproducible and comparable with the batch form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def rate_rows(spark: SparkSession, n: int = 100, start_ms: int = 0, interval_ms: int = 1000,
              partitions: int | None = None) -> DataFrame:
    """``n`` rate records as a batch DataFrame."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    return ids.select(F.col("id").cast("int").alias("id"),
                      (F.lit(start_ms) + F.col("id") * F.lit(interval_ms)).alias("timestamp"))


def rate_stream(spark: SparkSession, rows_per_batch: int = 100, start_ms: int = 0, interval_ms: int = 1000) -> DataFrame:
    """An endless stream of rate records, ``rows_per_batch`` per micro-batch."""
    src = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    return src.select(F.col("value").cast("int").alias("id"),
                      (F.lit(start_ms) + F.col("value") * F.lit(interval_ms)).alias("timestamp"))

"""Replay a stored table as a stream, in a given order, in chunks.

The table is written as chunks, each holding a contiguous range of the order,
and read back with the file stream source, one chunk per micro-batch. Stream
jobs can then be run and checked against the batch result at any chunk size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import global_row_number
from eventide.session import read_back

ROWS_PER_FILE = 1_000_000


def number_rows(df: DataFrame, order: Sequence[Column], seq_col: str = "seq") -> DataFrame:
    """Add the 1-based position of each row in replay order."""
    return global_row_number(df, order, seq_col)


def write_replay_chunks(df: DataFrame, order: Sequence[Column], path: str, chunks: int = 8,
                        seq_col: str | None = "seq") -> int:
    """Write rows as ``chunks`` groups of files under ``path``, each a contiguous range of ``order``.

    Returns the number of files of a chunk, for ``read_replay``. It follows the
    number of rows, and a task writes each file. Rows are range-partitioned and
    staged once; chunks are then copied to ``path`` one after the other, so file
    times follow replay order, and the file source takes the oldest first. With
    ``seq_col`` the rows also get their 1-based position in ``order``.
    """
    if seq_col:
        df, order = number_rows(df, order, seq_col), [F.col(seq_col)]
    files = max(1, math.ceil(df.count() / (chunks * ROWS_PER_FILE)))
    chunk = F.floor(F.spark_partition_id() / F.lit(files)).cast("int")
    staging = f"{path.rstrip('/')}_staging"
    staged = df.repartitionByRange(chunks * files, *order).withColumn("_chunk", chunk)
    staged.write.partitionBy("_chunk").parquet(staging)
    spark = df.sparkSession
    for i in range(chunks):
        part = read_back(spark, staging, staged.schema).where(F.col("_chunk") == i).drop("_chunk")
        part.repartition(files).write.mode("append").parquet(path)
        # Empty partitions leave no file, but micro-batches are cut by the number of files.
        for _ in range((i + 1) * files - len(spark.read.parquet(path).inputFiles()) if files > 1 else 0):
            append_rows(part.limit(0), path)
    return files


def append_rows(df: DataFrame, path: str) -> None:
    """Append a few rows (such as an end-of-input sentinel) as the newest file of a replay."""
    df.coalesce(1).write.mode("append").parquet(path)


def read_replay(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """The chunks as a stream; with the number of files of a chunk, one chunk per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def with_event_time(df: DataFrame, time_expr: Column, name: str = "event_time", delay: str | None = None) -> DataFrame:
    """Declare event time (and, when ``delay`` is given, a watermark) on a stream."""
    out = df.withColumn(name, time_expr)
    return out.withWatermark(name, delay) if delay is not None else out

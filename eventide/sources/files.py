"""File sinks: keyed fan-out to folders, hourly text folders, CSV tables.

Folders are Spark partition folders (``bucket=3/``), so readers prune them.
Streaming writes go through the file sink, whose commit log makes files
visible only when a micro-batch (a checkpoint) commits and keeps a restarted
query from writing a batch twice. Where the schema differs between folders,
``foreachBatch`` writes each batch into ``batch=<id>`` sub-folders with
dynamic partition overwrite, so a replayed batch replaces its own files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def stream_to_folders(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str,
    partition_cols: Sequence[str],
    max_records_per_file: int | None = None,
    trigger_s: float | None = None,
) -> DataStreamWriter:
    """A file-sink writer with one folder per value of ``partition_cols``.

    ``trigger_s`` sets the checkpoint interval of a long-running job;
    ``max_records_per_file`` rolls part files by size.
    """
    w = (
        df.writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_cols)
        .outputMode("append")
    )
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    if trigger_s:
        w = w.trigger(processingTime=f"{trigger_s} seconds")
    return w


def write_routes(
    batch: DataFrame,
    batch_id: int,
    routes: Sequence[tuple[Column, list[Column]]],
    path: str,
    fmt: str,
    partition_col: str,
) -> None:
    """Write one micro-batch through (predicate, projection) routes under one root.

    Each route's rows go to ``<partition_col>=<v>/batch=<id>/`` with dynamic
    partition overwrite, so routes may carry different schemas and a replayed
    batch overwrites only its own folders.
    """
    for predicate, projection in routes:
        part = batch.where(predicate).select(*projection, F.col(partition_col), F.lit(batch_id).alias("batch"))
        (
            part.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col, "batch")
            .format(fmt)
            .save(path)
        )


def csv_records(df: DataFrame, cols: Sequence[str], out: str = "value") -> DataFrame:
    """Each row as one headerless CSV record; a null field is stored empty."""
    return df.select(F.to_csv(F.struct(*[F.col(c) for c in cols])).alias(out))


def parse_csv_records(df: DataFrame, text: str, schema: str) -> DataFrame:
    """Parse CSV records into typed columns; an empty field reads as null."""
    parsed = df.select(F.from_csv(F.col(text), schema, {"mode": "PERMISSIVE"}).alias("_r"))
    return parsed.select("_r.*")

"""Running streaming queries to completion, with checkpoints and retries."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventide.session import read_back

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
REPORT_INTERVAL_S = 1


def start_with_state_partitions(writer: DataStreamWriter, partitions: int | None = None) -> StreamingQuery:
    """Start a streaming query with ``partitions`` state-store partitions.

    A stateful query fixes its partition count at first start (it is kept in
    the checkpoint). It defaults to the cluster's default parallelism (its
    total cores), not the session's shuffle-partition setting, which is tuned
    for batch shuffles. The session setting is restored once the query has
    taken its own copy.
    """
    spark = SparkSession.active()
    n = partitions or spark.sparkContext.defaultParallelism
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(n))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def run_until_done(writer: DataStreamWriter, state_partitions: int | None = None) -> StreamingQuery:
    """Start with an ``availableNow`` trigger (all input present now, in
    source-sized batches) and wait until it has processed everything.

    Raises if rows came too late for the watermark: Spark leaves them out
    without an error, and the result would be incomplete. A query only keeps
    its latest reports, so they are read while it runs.
    """
    q = start_with_state_partitions(writer.trigger(availableNow=True), state_partitions)
    dropped_by_batch: dict[int, int] = {}
    ended = False
    while not ended:
        ended = q.awaitTermination(REPORT_INTERVAL_S)
        for report in q.recentProgress:
            dropped_by_batch[report.batchId] = sum(s.numRowsDroppedByWatermark for s in report.stateOperators)
    if q.exception() is not None:
        raise q.exception()
    dropped = sum(dropped_by_batch.values())
    if dropped:
        raise RuntimeError(f"{dropped} rows arrived after the watermark had passed them")
    return q


def run_past_the_end(stream: DataFrame, root: str, end: DataFrame, start: Callable[[DataFrame], DataStreamWriter]) -> None:
    """Run a query over all of a stream, and then over the rows of ``end``, whose time lies
    far in the future, so that the watermark passes every window and timer of the stream.

    ``start`` gives the query's writer, with a fixed checkpoint, for the stream
    with these rows. They come by a folder that is empty until the rest has been processed.
    """
    folder = f"{root}/end"
    end.limit(0).write.parquet(folder)
    whole = stream.unionByName(stream.sparkSession.readStream.schema(stream.schema).parquet(folder))
    run_until_done(start(whole))
    end.write.mode("append").parquet(folder)
    run_until_done(start(whole))


def delivered(stream: DataFrame, root: str) -> DataFrame:
    """Run a stream without further steps to the end of input; returns what its file sink has committed below ``root``."""
    run_until_done(stream.writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint"))
    return read_back(stream.sparkSession, f"{root}/out", stream.schema)


def run_with_retries(
    start: Callable[[], StreamingQuery], attempts: int = 3, delay_s: float = 5.0, sleep=time.sleep
) -> StreamingQuery:
    """Start a query and wait for it; on failure restart it from its checkpoint.

    ``start`` must build the query with a fixed ``checkpointLocation`` so that
    every attempt resumes where the last one committed. After ``attempts``
    failed attempts, ``delay_s`` apart, the last error is raised.
    """
    last: Exception | None = None
    for attempt in range(attempts):
        try:
            q = start()
            q.awaitTermination()
            err = q.exception()
            if err is None:
                return q
            last = err
        except Exception as e:  # a failed start or a failed run both retry
            last = e
        if attempt + 1 < attempts:
            sleep(delay_s)
    assert last is not None
    raise last

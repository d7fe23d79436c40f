"""Card payment jobs over ``card_transactions``: event time, time arithmetic,
fraud alerts and a per-account top-2 table aggregate.

Account activity is heavily skewed, so the per-account previous-transaction
scan is split into even ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_ts, local_wall_clock, millis_to_ts, plus_seconds, ts_to_millis
from eventide.operators import aggregates, stateful
from eventide.operators.scan import RANGE, in_even_ranges
from eventide.session import work_dir
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.carried import Passed, none_late, run_in_event_order
from eventide.streaming.runner import delivered

DAY_MS = 86_400_000


def _transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_transactions")


def event_time_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments as a stream with event time from their epoch-millisecond stamps and a watermark without delay."""
    payments = stream_table(spark, tables_dir, "card_transactions")
    return payments.select("account_id", "amount", millis_to_ts("ts").alias("event_time")).withWatermark("event_time", "0 seconds")


def assign_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``event_time_stream`` delivers to a table. Only steps that keep state drop late rows, so none is lost."""
    return delivered(event_time_stream(spark, tables_dir), work_dir(spark, "assign_event_time"))


def time_math_fns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch ms to timestamp and back, day floor, ms within the day, UTC+8 wall
    clock and one hour later."""
    t = _transactions(spark, tables_dir).withColumn("event_time", millis_to_ts("ts"))
    return t.select(
        "account_id", "ts", "event_time",
        floor_ts("event_time", 86_400).alias("day_start"),
        F.pmod(F.col("ts"), F.lit(DAY_MS)).alias("ms_in_day"),
        local_wall_clock("event_time", "+08:00").alias("local_time"),
        ts_to_millis("event_time").alias("back_ms"),
        plus_seconds("event_time", 3600).alias("plus_hour"),
    )


def _alerts(ranged: DataFrame) -> DataFrame:
    return stateful.fraud_alerts(ranged, "account_id", "ts", "amount", 1.0, 500.0, 3_600_000, bucket=F.col(RANGE))


def fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the fraud rule over the whole table."""
    return _alerts(in_even_ranges(_transactions(spark, tables_dir).distinct(), ["account_id"], ["ts", "amount"]))


def fraud_alert_job(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, delay_ms: int = 600_000) -> DataFrame:
    """Streamed: alert when an account's charge below 1 is directly followed,
    within an hour, by a charge above 500.

    Transactions are streamed as stored, with event time from ``ts``, and may
    come up to ``delay_ms`` out of order; each account's last one is carried
    on. Repeats may come at any time and are dropped; any other row that comes
    later fails the job.
    """
    root = work_dir(spark, "fraud_alert_job")
    order, columns = ["ts", "amount"], ["account_id", "ts", "amount"]

    def step(rows: DataFrame, last: DataFrame, _: Passed) -> tuple[DataFrame, DataFrame]:
        known = in_even_ranges(last.unionByName(rows), ["account_id"], order)
        latest = known.groupBy("account_id").agg(F.max(F.struct(*order)).alias("last"))
        return _alerts(known), latest.select("account_id", "last.*")

    stream = stream_table(spark, tables_dir, "card_transactions", files_per_batch).select(*columns)
    return none_late(*run_in_event_order(stream, root, "ts", delay_ms, "account_id long, ts long, amount double", step, columns))


def table_aggregate_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's largest and second-largest amounts with their rank.

    The table aggregate (group in, up to two rows out) is a ranked window
    with a limit, which Spark runs with a partial per-task limit before the
    shuffle, so a busy account ships at most two rows per task.
    """
    tx = _transactions(spark, tables_dir).distinct()
    top = aggregates.top_n(tx, ["account_id"], [F.col("amount").desc()], 2)
    return top.select("account_id", F.col("rank").cast("int"), "amount")


# --- reference SQL ----------------------------------------------------------

ASSIGN_EVENT_TIME_SQL = "SELECT account_id, amount, make_timestamp(ts * 1000) AS event_time FROM card_transactions"

TIME_MATH_FNS_SQL = """
SELECT account_id, ts, make_timestamp(ts * 1000) AS event_time,
       make_timestamp((ts // 86400000) * 86400000000) AS day_start, ts % 86400000 AS ms_in_day,
       make_timestamp(ts * 1000 + 28800000000) AS local_time, ts AS back_ms,
       make_timestamp(ts * 1000 + 3600000000) AS plus_hour
FROM card_transactions
"""

FRAUD_ALERT_JOB_SQL = """
WITH t AS (SELECT DISTINCT * FROM card_transactions),
p AS (SELECT account_id, ts, amount, lag(ts) OVER w AS pts, lag(amount) OVER w AS pamount
      FROM t WINDOW w AS (PARTITION BY account_id ORDER BY ts, amount))
SELECT account_id, pts AS small_ts, pamount AS small_amount, ts AS large_ts, amount AS large_amount
FROM p WHERE pamount < 1 AND amount > 500 AND ts - pts <= 3600000
"""

TABLE_AGGREGATE_UDF_SQL = """
SELECT account_id, rank::INT AS rank, amount FROM (
  SELECT account_id, amount, row_number() OVER (PARTITION BY account_id ORDER BY amount DESC) AS rank
  FROM (SELECT DISTINCT * FROM card_transactions)) WHERE rank <= 2
"""

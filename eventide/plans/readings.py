"""Keyed reading jobs over ``keyed_readings``: running aggregates, count
windows, per-window reductions and side outputs.

Readings are ordered per key by ``ts`` then ``value`` (nulls first). One key
holds a large share of rows, so running scans split each key into ranges of
about equal size (see ``eventide.operators.scan``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import millis_to_ts
from eventide.operators import running, transforms, windows
from eventide.operators.scan import RANGE, in_even_ranges
from eventide.session import read_back, work_dir
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.carried import Passed, none_late, run_in_event_order
from eventide.streaming.process import NegativeRuns, process_keyed


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "keyed_readings")


def _valued(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _readings(spark, tables_dir).where(F.col("value").isNotNull())


def _order():
    """ts, then value; Spark's ascending order puts nulls first."""
    return [F.col("ts"), F.col("value")]


def _ranged(readings: DataFrame) -> DataFrame:
    """Readings with even ranges of key and order, for running scans."""
    return in_even_ranges(readings, ["key"], _order())


def running_sum_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of non-null values so far per key, one row per reading (whole table)."""
    out = running.running_sum(_ranged(_readings(spark, tables_dir)), ["key"], _order(), "value", bucket=F.col(RANGE))
    return out.select("key", "ts", "value", "running_sum")


def running_sum(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, delay_ms: int | None = None) -> DataFrame:
    """Streamed: sum of non-null values so far per key, one row per reading, in order of event time.

    Readings are streamed as stored and may come in any order. With ``delay_ms``
    results appear once event time has passed a reading by that much, and a
    later one fails the job; without it, repeats may come at any time, and
    results appear at the end of input. A key's sum is carried to the next
    stretch of time, where it takes part in the scan as a first reading.
    """

    def step(readings: DataFrame, totals: DataFrame, _: Passed) -> tuple[DataFrame, DataFrame]:
        order = [F.col("fresh"), *_order()]
        rows = readings.withColumn("fresh", F.lit(True)).unionByName(
            totals.withColumn("fresh", F.lit(False)), allowMissingColumns=True)
        ranged = in_even_ranges(rows, ["key"], order)
        sums = running.running_sum(ranged, ["key"], order, "value", bucket=F.col(RANGE))
        return sums.where("fresh").select("key", "ts", "value", "running_sum"), ranged.groupBy("key").agg(F.sum("value").alias("value"))

    stream = stream_table(spark, tables_dir, "keyed_readings", files_per_batch)
    return none_late(*run_in_event_order(stream, work_dir(spark, "running_sum"), "ts", delay_ms, "key long, value long", step))


def keyed_process(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, delay_ms: int | None = None) -> DataFrame:
    """Streamed: runs of negative readings per key, escalated by a timer when
    still open after an hour, found by a function with its own state.
    ``delay_ms`` is as for ``running_sum``."""
    readings = stream_table(spark, tables_dir, "keyed_readings", files_per_batch).where("value is not null")
    return none_late(*process_keyed(readings, work_dir(spark, "keyed_process"), "key", "ts", ["ts", "value"],
                                    NegativeRuns(), NegativeRuns.SCHEMA, delay_ms))


def running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings so far per key, with each reading's timestamp."""
    out = running.running_count(_ranged(_readings(spark, tables_dir)), ["key"], _order(), bucket=F.col(RANGE))
    return out.select("key", "ts", "count")


def running_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left fold per key: sum of values and greatest ts so far."""
    out = running.running_reduce(
        _ranged(_valued(spark, tables_dir)), ["key"], _order(),
        {"value_sum": ("sum", F.col("value")), "ts_max": ("max", F.col("ts"))}, bucket=F.col(RANGE))
    return out.select("key", "value_sum", "ts_max")


def running_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum value so far per key; ts stays that of the key's first reading."""
    out = running.running_min(_ranged(_valued(spark, tables_dir)), ["key"], _order(), "value", ["ts"], bucket=F.col(RANGE))
    return out.select("key", "first_ts", "value_min")


def running_min_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading with the smallest value so far per key (earliest on ties)."""
    out = running.running_min_by(_ranged(_valued(spark, tables_dir)), ["key"], _order(), "value", ["key", "ts", "value"],
                                 bucket=F.col(RANGE))
    return out.select("min_row.key", "min_row.ts", "min_row.value")


def count_window_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each full group of three consecutive readings per key."""
    return running.count_window_agg(
        _ranged(_valued(spark, tables_dir)), ["key"], _order(), 3, {"avg_value": F.avg(F.col("value").cast("double"))},
        bucket=F.col(RANGE))


def window_min_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and hour window, the reading with the smallest value (latest on ties)."""
    timed = _valued(spark, tables_dir).withColumn("event_time", millis_to_ts("ts"))
    return windows.window_min_by(timed, ["key"], "event_time", 3600, "value", ["ts"], ["ts", "value"])


def window_process(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and hour window: bounds, reading count, value sum and negatives."""
    timed = _readings(spark, tables_dir).withColumn("event_time", millis_to_ts("ts"))
    return windows.window_process(timed, ["key"], "event_time", 3600, {
        "readings": F.count(F.lit(1)),
        "value_sum": F.sum("value"),
        "negatives": F.count(F.when(F.col("value") < 0, F.lit(1))),
    })


def side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative readings to a side output, the rest to the main output, in one pass.

    Rows are tagged once and written in one job, one folder per output;
    the returned rows are both outputs read back with their tag.
    """
    tagged = transforms.tag(_readings(spark, tables_dir), "side", F.col("value") < 0)
    path = work_dir(spark, "side_output")
    tagged.write.partitionBy("side").parquet(path)
    back = read_back(spark, path, tagged.withColumn("side", F.col("side").cast("string")).schema)
    return back.select("key", "value", "ts", F.col("side").cast("boolean").alias("side"))


# --- reference SQL ----------------------------------------------------------

_W = "PARTITION BY key ORDER BY ts, value NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

RUNNING_SUM_SQL = f"SELECT key, ts, value, sum(value) OVER ({_W}) AS running_sum FROM keyed_readings"
RUNNING_COUNT_SQL = f"SELECT key, ts, count(*) OVER ({_W}) AS count FROM keyed_readings"
RUNNING_REDUCE_SQL = f"""
SELECT key, sum(value) OVER ({_W}) AS value_sum, max(ts) OVER ({_W}) AS ts_max
FROM keyed_readings WHERE value IS NOT NULL
"""
RUNNING_MIN_SQL = f"""
SELECT key, min(ts) OVER (PARTITION BY key) AS first_ts, min(value) OVER ({_W}) AS value_min
FROM keyed_readings WHERE value IS NOT NULL
"""
RUNNING_MIN_BY_SQL = f"""
SELECT key, m.ts AS ts, m.value AS value FROM (
  SELECT key, min({{'value': value, 'ts': ts}}) OVER ({_W}) AS m FROM keyed_readings WHERE value IS NOT NULL)
"""
COUNT_WINDOW_AGG_SQL = """
SELECT key, g AS group_no, avg(value::DOUBLE) AS avg_value FROM (
  SELECT key, value, (row_number() OVER (PARTITION BY key ORDER BY ts, value) - 1) // 3 + 1 AS g
  FROM keyed_readings WHERE value IS NOT NULL)
GROUP BY key, g HAVING count(*) = 3
"""
WINDOW_MIN_BY_SQL = """
SELECT key, make_timestamp((ts // 3600000) * 3600000000) AS window_start, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY key, ts // 3600000 ORDER BY value, ts DESC) AS rn
  FROM keyed_readings WHERE value IS NOT NULL)
WHERE rn = 1
"""
WINDOW_PROCESS_SQL = """
SELECT key, make_timestamp((ts // 3600000) * 3600000000) AS window_start,
       make_timestamp((ts // 3600000) * 3600000000 + 3600000000) AS window_end,
       count(*) AS readings, sum(value) AS value_sum, count(*) FILTER (WHERE value < 0) AS negatives
FROM keyed_readings GROUP BY 1, 2, 3
"""
SIDE_OUTPUT_SQL = "SELECT key, value, ts, coalesce(value < 0, false) AS side FROM keyed_readings"
KEYED_PROCESS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER w AS n, row_number() OVER (PARTITION BY key, value < 0 ORDER BY ts, value) AS m
  FROM keyed_readings WHERE value IS NOT NULL WINDOW w AS (PARTITION BY key ORDER BY ts, value)),
nxt AS (SELECT *, lead(ts) OVER (PARTITION BY key ORDER BY n) AS next_ts FROM r)
SELECT key, min(ts) AS opened_ts, arg_max(struct_pack(t := next_ts), n).t AS closed_ts, count(*) AS readings, min(value) AS lowest,
       coalesce(arg_max(struct_pack(t := next_ts), n).t - min(ts) > 3600000, true) AS escalated
FROM nxt WHERE value < 0 GROUP BY key, n - m
"""

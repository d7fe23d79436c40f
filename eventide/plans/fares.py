"""Fare jobs over ``ride_fares`` (with ``ride_events`` and ``taxi_drivers``):
stream-to-stream joins, lookups, per-driver top fares, hourly statistics,
a user aggregate and table management.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_ts, utc_day
from eventide.operators import aggregates, joins, transforms
from eventide.operators.windows import window_process
from eventide.session import own_database, read_back, work_dir
from eventide.sources import replay
from eventide.sources.tables import SCHEMAS, read_table, stream_table
from eventide.streaming import upsert
from eventide.streaming.carried import none_late
from eventide.streaming.runner import run_until_done
from eventide.streaming.sessions import join_sessions


def _fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ride_fares")


def _unique_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ride_id; rows equal in ride_id are copies."""
    return _fares(spark, tables_dir).dropDuplicates(["ride_id"])


def _join_sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Left: ride STARTs timed by start_time. Right: fares timed by arrival."""
    return _sides(read_table(spark, tables_dir, "ride_events"), _fares(spark, tables_dir))


def _streamed_sides(spark: SparkSession, tables_dir: str, files_per_batch: int | None) -> tuple[DataFrame, DataFrame]:
    return _sides(*(stream_table(spark, tables_dir, name, files_per_batch) for name in ("ride_events", "ride_fares")))


def _sides(rides: DataFrame, fares: DataFrame) -> tuple[DataFrame, DataFrame]:
    left = rides.where("is_start").select("taxi_id", "ride_id", F.col("start_time").alias("ride_time"))
    right = fares.select("taxi_id", F.col("ride_id").alias("fare_ride_id"), F.col("arrival_time").alias("fare_time"))
    return left, right


_PAIR_COLS = ["taxi_id", "ride_id", "fare_ride_id", "ride_time", "fare_time"]


def tumbling_window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride starts paired with fares of the same taxi in the same hour window."""
    left, right = _join_sides(spark, tables_dir)
    out = joins.tumbling_window_join(left, right, "taxi_id", "ride_time", "fare_time", 3600)
    return out.select("taxi_id", "window_start", *_PAIR_COLS[1:])


def sliding_window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride starts paired with fares per 2-hour window sliding by 1 hour."""
    left, right = _join_sides(spark, tables_dir)
    out = joins.sliding_window_join(left, right, "taxi_id", "ride_time", "fare_time", 7200, 3600)
    return out.select("taxi_id", "window_start", *_PAIR_COLS[1:])


def session_window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride starts paired with fares in one activity session (30-minute gap) of a taxi."""
    left, right = _join_sides(spark, tables_dir)
    out = joins.session_window_join(left, right, "taxi_id", "ride_time", "fare_time", 1800)
    return out.select("taxi_id", "session_start", *_PAIR_COLS[1:])


def ride_fare_sessions_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None,
                              delay_ms: int = 7 * 3_600_000) -> DataFrame:
    """Streamed: distinct ride starts paired with distinct fares in one activity session
    (30-minute gap) of a taxi. Starts come up to 6 h late, repeats at any time."""
    left, right = _streamed_sides(spark, tables_dir, files_per_batch)
    out = none_late(*join_sessions(left, right, work_dir(spark, "ride_fare_sessions_stream"), "taxi_id", "ride_time", "fare_time",
                                   1800, delay_ms, ["taxi_id", "ride_id", "fare_ride_id"]))
    return out.select("taxi_id", "session_start", *_PAIR_COLS[1:])


def interval_join_stream(spark: SparkSession, tables_dir: str, chunks: int = 4) -> DataFrame:
    """Streamed interval join: both sides replayed in arrival order with
    watermarks (ride starts 7 h, fares 1 h); the time-range condition lets
    Spark drop join state once the watermark passes it."""
    root = work_dir(spark, "interval_join_stream")
    rides = read_table(spark, tables_dir, "ride_events")
    rides_files = replay.write_replay_chunks(rides, [F.col("arrival_time"), F.col("ride_id"), F.col("is_start").desc()],
                               f"{root}/rides", chunks, seq_col=None)
    fares_files = replay.write_replay_chunks(_fares(spark, tables_dir), [F.col("arrival_time"), F.col("ride_id")],
                               f"{root}/fares", chunks, seq_col=None)
    left = replay.read_replay(spark, f"{root}/rides", SCHEMAS["ride_events"], rides_files).where("is_start").select(
        "taxi_id", "ride_id", F.col("start_time").alias("ride_time")).withWatermark("ride_time", "7 hours")
    right = replay.read_replay(spark, f"{root}/fares", SCHEMAS["ride_fares"], fares_files).select(
        F.col("taxi_id").alias("fare_taxi_id"), F.col("ride_id").alias("fare_ride_id"),
        F.col("arrival_time").alias("fare_time")).withWatermark("fare_time", "1 hour")
    cond = (F.col("taxi_id") == F.col("fare_taxi_id")) & F.col("fare_time").between(
        F.col("ride_time") - F.expr("INTERVAL 2 HOURS"), F.col("ride_time") + F.expr("INTERVAL 1 HOURS"))
    pairs = left.join(right, cond).select(*_PAIR_COLS)
    run_until_done(pairs.writeStream.format("parquet").option("path", f"{root}/out").option(
        "checkpointLocation", f"{root}/checkpoint"))
    return read_back(spark, f"{root}/out", pairs.schema)


def interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride starts paired with fares arriving from 2 h before to 1 h after, inclusive."""
    left, right = _join_sides(spark, tables_dir)
    out = joins.interval_join(left, right, "taxi_id", "ride_time", "fare_time", -7200, 3600)
    return out.select(*_PAIR_COLS)


def ride_fare_join_job(spark: SparkSession, tables_dir: str, chunks: int = 4) -> DataFrame:
    """Streamed: ride events joined with fares of the same ride arriving in the
    same 10 s window of processing (arrival) time; both records are kept.

    Both tables are replayed as streams in arrival order with watermarks on
    arrival time; the join keys are the ride and the window, and the arrival
    bound lets Spark drop each side's join state once the watermark passes it.
    """
    root = work_dir(spark, "ride_fare_join_job")
    rides = read_table(spark, tables_dir, "ride_events")
    rides_files = replay.write_replay_chunks(rides, [F.col("arrival_time"), F.col("ride_id"), F.col("is_start").desc()],
                               f"{root}/rides", chunks, seq_col=None)
    fares_files = replay.write_replay_chunks(_fares(spark, tables_dir), [F.col("arrival_time"), F.col("ride_id")],
                               f"{root}/fares", chunks, seq_col=None)
    left = replay.read_replay(spark, f"{root}/rides", SCHEMAS["ride_events"], rides_files).select(
        "ride_id", "is_start", F.col("arrival_time").alias("ride_arrival")).withWatermark("ride_arrival", "1 minute")
    right = replay.read_replay(spark, f"{root}/fares", SCHEMAS["ride_fares"], fares_files).select(
        F.col("ride_id").alias("fare_ride_id"), "taxi_id", "total_fare",
        F.col("arrival_time").alias("fare_arrival")).withWatermark("fare_arrival", "1 minute")
    left = left.withColumn("window_start", floor_ts("ride_arrival", 10))
    right = right.withColumn("fare_window", floor_ts("fare_arrival", 10))
    cond = ((F.col("ride_id") == F.col("fare_ride_id")) & (F.col("window_start") == F.col("fare_window"))
            & F.col("fare_arrival").between(F.col("ride_arrival") - F.expr("INTERVAL 10 SECONDS"),
                                            F.col("ride_arrival") + F.expr("INTERVAL 10 SECONDS")))
    pairs = left.join(right, cond).select(
        "ride_id", "is_start", "ride_arrival", "fare_arrival", "window_start", "taxi_id", "total_fare")
    run_until_done(pairs.writeStream.format("parquet").option("path", f"{root}/out").option(
        "checkpointLocation", f"{root}/checkpoint"))
    return read_back(spark, f"{root}/out", pairs.schema)


def ride_fare_join_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride events joined with fares of the same ride arriving in the same 10 s
    window of processing (arrival) time; both records are kept (whole tables)."""
    rides = read_table(spark, tables_dir, "ride_events").select(
        "ride_id", "is_start", F.col("arrival_time").alias("ride_arrival"))
    fares = _fares(spark, tables_dir).select(
        "ride_id", "taxi_id", "total_fare", F.col("arrival_time").alias("fare_arrival"))
    out = joins.tumbling_window_join(rides, fares, "ride_id", "ride_arrival", "fare_arrival", 10)
    return out.select("ride_id", "is_start", "ride_arrival", "fare_arrival", "window_start", "taxi_id", "total_fare")


def driver_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fare with its driver's name and home zone; unknown drivers give nulls."""
    fares = _fares(spark, tables_dir).select("ride_id", "driver_id", "arrival_time")
    drivers = read_table(spark, tables_dir, "taxi_drivers")
    out = joins.lookup_join(fares, drivers, "driver_id", ["full_name", "home_zone"])
    return out.select("ride_id", "driver_id", "arrival_time", "full_name", "home_zone")


GROUP_AGG_SPARK_SQL = """
SELECT payment_type, count(*) AS fares, count(tip) AS tipped, sum(CAST(total_fare AS DOUBLE)) AS fare_sum
FROM {view} GROUP BY payment_type
"""


def group_agg_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare count, tipped count and fare sum per payment type, in SQL over a view."""
    view = "ride_fares_view"
    _fares(spark, tables_dir).createOrReplaceTempView(view)
    try:
        return spark.sql(GROUP_AGG_SPARK_SQL.format(view=view))
    finally:
        spark.catalog.dropTempView(view)


def group_agg(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Streamed: the same SQL over a streaming view of the fares; each
    micro-batch emits the groups it updated (update mode), which are upserted
    into a table keyed by payment type; the final table is returned."""
    root = work_dir(spark, "group_agg")
    view = "ride_fares_stream"
    stream_table(spark, tables_dir, "ride_fares", files_per_batch).createOrReplaceTempView(view)
    counts = spark.sql(GROUP_AGG_SPARK_SQL.format(view=view))
    spark.catalog.dropTempView(view)
    table, schema = f"{root}/table", "payment_type string, fares bigint, tipped bigint, fare_sum double"

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert.upsert_rows(batch, batch_id, table, ["payment_type"], ["fares", "tipped", "fare_sum"], schema)

    run_until_done(counts.writeStream.outputMode("update").foreachBatch(merge).option(
        "checkpointLocation", f"{root}/checkpoint"))
    return upsert.read_current(spark, table, schema)


def filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fares over 20, ride id ending in 1, 3 or 7, not paid in cash, and untolled or tipped."""
    return transforms.keep_where(
        _fares(spark, tables_dir),
        F.col("total_fare") > 20,
        (F.col("ride_id") % 10).isin(1, 3, 7),
        ~F.col("payment_type").isin("CASH", "Cash "),
        (F.col("tolls") == 0) | (F.col("tip") > 0),
    )


def top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two largest fares per driver, ties broken by ride id."""
    ranked = aggregates.top_n(
        _unique_fares(spark, tables_dir), ["driver_id"], [F.col("total_fare").desc(), F.col("ride_id")], 2)
    return ranked.select("driver_id", F.col("rank").cast("int"), "ride_id", "total_fare")


def processing_time_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare count and sum per taxi per hour of arrival (processing) time."""
    out = window_process(
        _fares(spark, tables_dir), ["taxi_id"], "arrival_time", 3600,
        {"fares": F.count(F.lit(1)), "fare_sum": F.sum(F.col("total_fare").cast("double"))},
    )
    return out.select("taxi_id", "window_start", "fares", "fare_sum")


def hourly_top_driver_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the driver with the most tips (ties: smallest driver id).

    Tips are summed per (hour, driver) as a partial aggregate, then the best
    driver per hour is a max over a struct, again a partial aggregate, so
    the hot driver costs one row per task.
    """
    tips = _unique_fares(spark, tables_dir).where(F.col("tip").isNotNull())
    per_driver = tips.groupBy(floor_ts("start_time", 3600).alias("window_start"), "driver_id").agg(
        F.sum(F.col("tip").cast("double")).alias("tip_sum"))
    best = per_driver.groupBy("window_start").agg(
        F.max(F.struct("tip_sum", (-F.col("driver_id")).alias("neg_driver"))).alias("_b"))
    return best.select("window_start", (-F.col("_b.neg_driver")).alias("driver_id"), F.col("_b.tip_sum").alias("tip_sum"))


def approx_fare_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile fare per hour (rank error well under 1%)."""
    fares = _unique_fares(spark, tables_dir)
    out = fares.groupBy(floor_ts("start_time", 3600).alias("window_start")).agg(
        F.count(F.lit(1)).alias("fares"),
        aggregates.approx_quantiles("total_fare", [0.5, 0.9], 10_000).alias("_q"),
    )
    return out.select("window_start", "fares", F.col("_q")[0].cast("float").alias("p50"),
                      F.col("_q")[1].cast("float").alias("p90"))


def aggregate_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each taxi's mean fare per UTC day through a user aggregate whose partial
    buffers Spark merges across tasks."""
    mean = aggregates.mean_aggregate("total_fare")
    fares = _unique_fares(spark, tables_dir)
    return fares.groupBy("taxi_id", utc_day("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("fares"), mean.over().alias("mean_fare"))


def table_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a table and a view over fares, describe the table, list both, drop both.

    Returns the description: one row per column with its 1-based position and
    Spark SQL type name. Raises if listing or dropping does not behave.
    """
    location = work_dir(spark, "table_lifecycle")
    view = f"fares_view_{uuid.uuid4().hex[:12]}"
    with own_database(spark) as database:
        table = f"{database}.fares_copy"
        _fares(spark, tables_dir).write.option("path", location).format("parquet").saveAsTable(table)
        spark.table(table).createOrReplaceTempView(view)
        described = spark.sql(f"DESCRIBE TABLE {table}").collect()
        columns = [r for r in described if r["col_name"] and not r["col_name"].startswith("#")]
        rows = [(i + 1, r["col_name"], r["data_type"]) for i, r in enumerate(columns)]

        def listed() -> list[bool]:
            tables = {t.name for t in spark.catalog.listTables(database) if not t.isTemporary}
            return ["fares_copy" in tables, view in {r["viewName"] for r in spark.sql("SHOW VIEWS").collect()}]

        if listed() != [True, True]:
            raise RuntimeError("the new table or view is not listed")
        spark.sql(f"DROP TABLE {table}")
        spark.catalog.dropTempView(view)
        if any(listed()):
            raise RuntimeError("dropped table or view is still listed")
    return spark.createDataFrame(rows, "position int, col_name string, data_type string")


# --- reference SQL ----------------------------------------------------------

_L = "(SELECT taxi_id, ride_id, start_time AS ride_time FROM ride_events WHERE is_start)"
_R = "(SELECT taxi_id, ride_id AS fare_ride_id, arrival_time AS fare_time FROM ride_fares)"


def _hour(t: str, plus: str = "") -> str:
    return f"make_timestamp((epoch_us({t}) // 3600000000) * 3600000000{plus})"


TUMBLING_WINDOW_JOIN_SQL = f"""
SELECT l.taxi_id, {_hour('l.ride_time')} AS window_start, l.ride_id, r.fare_ride_id,
       timezone('UTC', l.ride_time) AS ride_time, timezone('UTC', r.fare_time) AS fare_time
FROM {_L} l JOIN {_R} r ON l.taxi_id = r.taxi_id
 AND epoch_us(l.ride_time) // 3600000000 = epoch_us(r.fare_time) // 3600000000
"""

SLIDING_WINDOW_JOIN_SQL = f"""
WITH l AS (SELECT *, unnest([{_hour('ride_time')}, {_hour('ride_time', ' - 3600000000')}]) AS ws FROM {_L}),
     r AS (SELECT *, unnest([{_hour('fare_time')}, {_hour('fare_time', ' - 3600000000')}]) AS ws FROM {_R})
SELECT l.taxi_id, l.ws AS window_start, l.ride_id, r.fare_ride_id,
       timezone('UTC', l.ride_time) AS ride_time, timezone('UTC', r.fare_time) AS fare_time
FROM l JOIN r ON l.taxi_id = r.taxi_id AND l.ws = r.ws
"""

SESSION_WINDOW_JOIN_SQL = f"""
WITH t AS (SELECT taxi_id, ride_time AS t FROM {_L} UNION SELECT taxi_id, fare_time FROM {_R}),
g AS (SELECT taxi_id, t, lag(t) OVER (PARTITION BY taxi_id ORDER BY t) AS p FROM t),
o AS (SELECT taxi_id, t, CASE WHEN p IS NULL OR epoch_us(t) - epoch_us(p) > 1800000000 THEN t END AS open FROM g),
s AS (SELECT taxi_id, t, max(open) OVER (PARTITION BY taxi_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS ss FROM o)
SELECT l.taxi_id, timezone('UTC', ls.ss) AS session_start, l.ride_id, r.fare_ride_id,
       timezone('UTC', l.ride_time) AS ride_time, timezone('UTC', r.fare_time) AS fare_time
FROM {_L} l JOIN s ls ON l.taxi_id = ls.taxi_id AND l.ride_time = ls.t
JOIN {_R} r ON r.taxi_id = l.taxi_id
JOIN s rs ON rs.taxi_id = r.taxi_id AND rs.t = r.fare_time AND rs.ss = ls.ss
"""

RIDE_FARE_SESSIONS_STREAM_SQL = f"SELECT DISTINCT * FROM ({SESSION_WINDOW_JOIN_SQL})"

INTERVAL_JOIN_SQL = f"""
SELECT l.taxi_id, l.ride_id, r.fare_ride_id, timezone('UTC', l.ride_time) AS ride_time,
       timezone('UTC', r.fare_time) AS fare_time
FROM {_L} l JOIN {_R} r ON l.taxi_id = r.taxi_id
 AND epoch_us(r.fare_time) BETWEEN epoch_us(l.ride_time) - 7200000000 AND epoch_us(l.ride_time) + 3600000000
"""

RIDE_FARE_JOIN_JOB_SQL = """
SELECT e.ride_id, e.is_start, timezone('UTC', e.arrival_time) AS ride_arrival,
       timezone('UTC', f.arrival_time) AS fare_arrival,
       make_timestamp((epoch_us(e.arrival_time) // 10000000) * 10000000) AS window_start,
       f.taxi_id, f.total_fare
FROM ride_events e JOIN ride_fares f ON e.ride_id = f.ride_id
 AND epoch_us(e.arrival_time) // 10000000 = epoch_us(f.arrival_time) // 10000000
"""

DRIVER_LOOKUP_JOB_SQL = """
SELECT f.ride_id, f.driver_id, timezone('UTC', f.arrival_time) AS arrival_time, d.full_name, d.home_zone
FROM ride_fares f LEFT JOIN (SELECT DISTINCT ON (driver_id) * FROM taxi_drivers) d ON f.driver_id = d.driver_id
"""

GROUP_AGG_SQL = """
SELECT payment_type, count(*) AS fares, count(tip) AS tipped, sum(total_fare::DOUBLE) AS fare_sum
FROM ride_fares GROUP BY payment_type
"""

FILTER_SQL = """
SELECT ride_id, taxi_id, driver_id, timezone('UTC', start_time) AS start_time, payment_type, tip, tolls, total_fare,
       timezone('UTC', arrival_time) AS arrival_time
FROM ride_fares
WHERE total_fare > 20 AND ride_id % 10 IN (1, 3, 7) AND payment_type NOT IN ('CASH', 'Cash ')
  AND (tolls = 0 OR tip > 0)
"""

TOP_N_SQL = """
SELECT driver_id, rank::INT AS rank, ride_id, total_fare FROM (
  SELECT driver_id, ride_id, total_fare,
         row_number() OVER (PARTITION BY driver_id ORDER BY total_fare DESC, ride_id) AS rank
  FROM (SELECT DISTINCT ON (ride_id) * FROM ride_fares))
WHERE rank <= 2
"""

PROCESSING_TIME_AGG_SQL = """
SELECT taxi_id, make_timestamp((epoch_us(arrival_time) // 3600000000) * 3600000000) AS window_start,
       count(*) AS fares, sum(total_fare::DOUBLE) AS fare_sum
FROM ride_fares GROUP BY 1, 2
"""

HOURLY_TOP_DRIVER_TIPS_SQL = """
WITH t AS (
  SELECT make_timestamp((epoch_us(start_time) // 3600000000) * 3600000000) AS window_start, driver_id,
         sum(tip::DOUBLE) AS tip_sum
  FROM (SELECT DISTINCT ON (ride_id) * FROM ride_fares) WHERE tip IS NOT NULL GROUP BY 1, 2)
SELECT window_start, driver_id, tip_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY tip_sum DESC, driver_id) AS rn FROM t)
WHERE rn = 1
"""

AGGREGATE_UDF_SQL = """
SELECT taxi_id, (timezone('UTC', start_time))::DATE AS day, count(*) AS fares, avg(total_fare::DOUBLE) AS mean_fare
FROM (SELECT DISTINCT ON (ride_id) * FROM ride_fares) GROUP BY 1, 2
"""

TABLE_LIFECYCLE_SQL = """
SELECT ordinal_position::INT AS position, column_name AS col_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'FLOAT' THEN 'float'
                      ELSE 'timestamp' END AS data_type
FROM information_schema.columns WHERE table_name = 'ride_fares'
"""

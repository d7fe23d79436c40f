"""Taxi ride jobs over ``ride_events``: geo enrichment, cell statistics, ride
matching, long-ride alerts, projections, replay and guards.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. SQL constants
state the same results for DuckDB over the stored tables and serve as tests.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from eventide.functions import geo
from eventide.functions.time import floor_ts, plus_seconds, seconds_between
from eventide.operators import stateful, transforms
from eventide.operators.scan import global_row_number
from eventide.session import read_back, work_dir
from eventide.sources import replay
from eventide.sources.tables import SCHEMAS, read_table, stream_table
from eventide.streaming import state
from eventide.streaming.carried import Passed, none_late, run_in_event_order
from eventide.streaming.runner import delivered, run_past_the_end, run_until_done


def _rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ride_events")


def _unique_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (ride_id, is_start); repeats are exact copies."""
    return _rides(spark, tables_dir).dropDuplicates(["ride_id", "is_start"])


def _both_in_box(df: DataFrame) -> DataFrame:
    return df.where(geo.in_box("start_lon", "start_lat") & geo.in_box("end_lon", "end_lat"))


def _event_time() -> F.Column:
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


# --- geo -------------------------------------------------------------------

def geo_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each event's start and end points lie in the city box."""
    return _rides(spark, tables_dir).select(
        "ride_id", "is_start",
        geo.in_box("start_lon", "start_lat").alias("start_in_box"),
        geo.in_box("end_lon", "end_lat").alias("end_in_box"),
    )


def geo_grid_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells of the start and end points of events inside the box."""
    return _both_in_box(_rides(spark, tables_dir)).select(
        "ride_id", "is_start",
        geo.grid_cell("start_lon", "start_lat").alias("start_cell"),
        geo.grid_cell("end_lon", "end_lat").alias("end_cell"),
    )


def geo_cell_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre coordinates of every cell some ride starts in."""
    starts = _both_in_box(_rides(spark, tables_dir)).where("is_start")
    cells = starts.select(geo.grid_cell("start_lon", "start_lat").alias("cell")).distinct()
    return cells.select("cell", geo.cell_center_lon("cell").alias("center_lon"), geo.cell_center_lat("cell").alias("center_lat"))


def _finished_rides_in_box(spark: SparkSession, tables_dir: str, unique: bool) -> DataFrame:
    ends = _rides(spark, tables_dir).where(~F.col("is_start"))
    if unique:
        ends = ends.dropDuplicates(["ride_id"])
    return _both_in_box(ends)


def geo_route_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells crossed by each finished ride's straight route, walking from the west."""
    ends = _finished_rides_in_box(spark, tables_dir, unique=True)
    route = geo.route_cells("start_lon", "start_lat", "end_lon", "end_lat")
    return ends.select("ride_id", F.posexplode(route).alias("step", "cell"))


def geo_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate km between start and end of each finished ride in the box."""
    ends = _finished_rides_in_box(spark, tables_dir, unique=False)
    return ends.select("ride_id", geo.distance_km("start_lon", "start_lat", "end_lon", "end_lat").alias("distance_km"))


def geo_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compass direction (whole degrees, 0 east, 90 south) of each finished ride."""
    ends = _finished_rides_in_box(spark, tables_dir, unique=False)
    return ends.select("ride_id", geo.direction_deg("start_lon", "start_lat", "end_lon", "end_lat").alias("direction"))


def popular_cells_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides starting and ending per cell per hour, with the cell centre.

    A START counts at its start cell and start time, an END at its end cell
    and end time. The grouping is a partial aggregate on (cell, hour, kind).
    """
    events = _both_in_box(_unique_events(spark, tables_dir))
    lon = F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))
    lat = F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))
    cells = events.select(
        geo.grid_cell(lon, lat).alias("cell"),
        plus_seconds(floor_ts(_event_time(), 3600), 3600).alias("window_end"),
        "is_start",
    )
    counted = cells.groupBy("cell", "window_end", "is_start").agg(F.count(F.lit(1)).alias("rides"))
    return counted.select(
        "cell", "window_end", "is_start",
        geo.cell_center_lon("cell").alias("center_lon"), geo.cell_center_lat("cell").alias("center_lat"), "rides",
    )


def cell_traffic_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct finished rides whose route crosses each cell, per hour of ride end."""
    ends = _finished_rides_in_box(spark, tables_dir, unique=True)
    route = geo.route_cells("start_lon", "start_lat", "end_lon", "end_lat")
    # Rides are unique here, so distinct (ride, cell) pairs are the distinct
    # cells of each route: de-duplicated inside the row, with no shuffle.
    pairs = ends.select(floor_ts("end_time", 3600).alias("window_start"), F.explode(F.array_distinct(route)).alias("cell"))
    return pairs.groupBy("cell", "window_start").agg(F.count(F.lit(1)).alias("rides"))


# --- matching and alerts ----------------------------------------------------

def ride_durations_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair each ride's START and END and report its duration in seconds (whole table)."""
    matched = stateful.match_start_end(
        _unique_events(spark, tables_dir), "ride_id", "is_start",
        ["taxi_id", "start_time", "passenger_cnt"], ["end_time"],
    )
    return matched.select(
        "ride_id", "taxi_id", "start_time", F.col("end_end_time").alias("end_time"), "passenger_cnt",
        seconds_between("end_end_time", "start_time").alias("duration_s"),
    )


def long_ride_alerts_batch(spark: SparkSession, tables_dir: str, limit_s: int = 7200) -> DataFrame:
    """Rides that started but did not end within ``limit_s`` of event time (whole table)."""
    matched = stateful.match_start_end(
        _unique_events(spark, tables_dir), "ride_id", "is_start", ["taxi_id", "start_time"], ["end_time"], how="left"
    )
    too_long = seconds_between("end_end_time", "start_time") > limit_s
    return matched.where(~F.col("has_end") | too_long).select("ride_id", "taxi_id", "start_time", "has_end")


# Ride events come up to 6 h late.
RIDE_DELAY = "7 hours"
# User state functions forget a ride this long after its start.
RIDE_SETTLE_MS = 15 * 3600 * 1000
END_OF_INPUT = "2100-01-01 00:00:00"


def _run_on_rides(spark: SparkSession, tables_dir: str, name: str, job: Callable[[DataFrame], DataFrame], schema: str,
                  files_per_batch: int | None, delay: str) -> DataFrame:
    """Output of a streamed job over the ride events, each once, with event time and a watermark.
    An event far in the future comes last, so that every pending timer fires."""
    root = work_dir(spark, name)

    def start(events: DataFrame) -> DataStreamWriter:
        timed = replay.with_event_time(events.dropDuplicates(["ride_id", "is_start"]), _event_time(), "event_time", delay)
        return job(timed).writeStream.format("parquet").outputMode("append").option("path", f"{root}/out").option(
            "checkpointLocation", f"{root}/checkpoint")

    end = spark.createDataFrame([(-1, True)], "ride_id long, is_start boolean").withColumns(
        {time: F.lit(END_OF_INPUT).cast("timestamp") for time in ("start_time", "end_time", "arrival_time")}
        | {key: F.lit(-1).cast("long") for key in ("taxi_id", "driver_id")})
    none = spark.createDataFrame([], SCHEMAS["ride_events"])
    run_past_the_end(stream_table(spark, tables_dir, "ride_events", files_per_batch), root,
                     none.unionByName(end, allowMissingColumns=True), start)
    return read_back(spark, f"{root}/out", schema).where(F.col("ride_id") >= 0)


def ride_durations(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Streamed: pair each ride's START and END, whichever arrives first, however
    far apart, and report the duration in seconds.

    The state has one row per ride with what has arrived of it. A ride is
    written when its second event arrives, and again if one is repeated, so
    the written rows are read once per ride.
    """
    root = work_dir(spark, "ride_durations")
    start = F.struct("taxi_id", "start_time", "passenger_cnt")
    rides = stream_table(spark, tables_dir, "ride_events", files_per_batch).groupBy("ride_id").agg(
        F.max(F.when(F.col("is_start"), start)).alias("s"), F.max(F.when(~F.col("is_start"), F.col("end_time"))).alias("end_time"))
    pairs = rides.where("s is not null and end_time is not null").select(
        "ride_id", "s.taxi_id", "s.start_time", "end_time", "s.passenger_cnt",
        seconds_between("end_time", "s.start_time").alias("duration_s"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/out/batch={batch_id}")

    run_until_done(pairs.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint"))
    return read_back(spark, f"{root}/out", pairs.schema).dropDuplicates(["ride_id"])


def long_ride_alerts(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, limit_s: int = 7200,
                     delay: str = RIDE_DELAY) -> DataFrame:
    """Streamed: alert on rides that did not end within ``limit_s`` of their start.

    A started ride is kept until it ends or event time has passed its limit,
    which gives the alert. Kept rides are a table, not state in memory.
    Whether such a ride ended later is then looked up among all END events.
    """
    events = stream_table(spark, tables_dir, "ride_events", files_per_batch).select(
        "ride_id", "is_start", "taxi_id", "start_time", "end_time", F.unix_millis(_event_time()).alias("event_ms"))

    def step(rows: DataFrame, under_way: DataFrame, passed: Passed) -> tuple[DataFrame, DataFrame]:
        starts = rows.where("is_start").select(*under_way.columns).unionByName(under_way)
        ends = rows.where(~F.col("is_start")).select(F.col("ride_id").alias("e_id"), F.col("end_time").alias("e_time"))
        in_time = F.col("e_time").between(F.col("start_time"), plus_seconds("start_time", limit_s))
        without_end = starts.join(ends, (F.col("ride_id") == F.col("e_id")) & in_time, "left_anti")
        due = F.unix_millis(plus_seconds("start_time", limit_s)) <= passed.now_ms
        return without_end.where(due), without_end.where(~due)

    alerts = none_late(*run_in_event_order(
        events, work_dir(spark, "long_ride_alerts"), "event_ms", int(pd.Timedelta(delay).total_seconds() * 1000),
        "ride_id long, taxi_id long, start_time timestamp", step, ["ride_id", "is_start", "event_ms"]))
    ended = _rides(spark, tables_dir).where(~F.col("is_start")).groupBy("ride_id").agg(F.max("end_time").alias("end_time"))
    found = alerts.join(ended, "ride_id", "left").withColumn("has_end", F.col("end_time").isNotNull())
    # An END from before its START was not found by the stream, but such a ride isn't long.
    return found.where(~F.col("has_end") | (F.col("end_time") > F.col("start_time"))).drop("end_time")


def _run_ride_state(spark: SparkSession, tables_dir: str, name: str, fn, schema: str, files_per_batch: int | None) -> DataFrame:
    return _run_on_rides(spark, tables_dir, name, lambda events: state.match_rides_stream(events, fn, schema), schema,
                         files_per_batch, RIDE_DELAY)


def ride_durations_keyed_state(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """``ride_durations`` with user code: a keyed state function holds the
    unmatched event of each ride."""
    out = _run_ride_state(spark, tables_dir, "ride_durations_state", state.ride_durations_state(RIDE_SETTLE_MS),
                          state.RIDE_DURATION_SCHEMA, files_per_batch)
    return out.select("ride_id", "taxi_id", "start_time", "end_time", "passenger_cnt", "duration_s")


def long_ride_alerts_keyed_state(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, limit_s: int = 7200) -> DataFrame:
    """``long_ride_alerts`` with user code: a keyed state function with an
    event-time timer armed two hours after each START."""
    fn = state.long_ride_state(limit_s * 1000, RIDE_SETTLE_MS)
    out = _run_ride_state(spark, tables_dir, "long_ride_alerts_state", fn, state.LONG_RIDE_SCHEMA, files_per_batch)
    return out.select("ride_id", "taxi_id", "start_time", "has_end")


# --- row-wise ---------------------------------------------------------------

def project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep ids and add one to the passenger count."""
    return transforms.project(_rides(spark, tables_dir), {
        "ride_id": "ride_id", "is_start": "is_start", "taxi_id": "taxi_id",
        "passengers_plus_one": (F.col("passenger_cnt") + 1).cast("int"),
    })


def flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's start point as two rows, one per axis."""
    return transforms.unpivot_pairs(
        _rides(spark, tables_dir), ["ride_id", "is_start"],
        {"lon": F.col("start_lon"), "lat": F.col("start_lat")}, "axis", "coord",
    )


def key_by(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Write events grouped by taxi, one file set per partition, and read them back
    with the partition that held each row."""
    rows = _rides(spark, tables_dir).select("ride_id", "is_start", "taxi_id", "arrival_time")
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = transforms.key_by(rows, "taxi_id", partitions)
    path = work_dir(spark, "key_by")
    keyed.write.partitionBy("part").parquet(path)
    return read_back(spark, path, keyed.schema).select("ride_id", "is_start", "taxi_id", "arrival_time", F.col("part").cast("int"))


def row_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass events through; fail the job if any event arrived before it happened."""
    rows = _rides(spark, tables_dir).select("ride_id", "is_start", "start_time", "end_time", "taxi_id", "arrival_time")
    bad = F.col("arrival_time") < _event_time()
    msg = F.concat(F.lit("event arrived before it happened: ride_id="), F.col("ride_id").cast("string"))
    return transforms.guard(rows, bad, msg)


def ride_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of each event and its rank in event-time order, START first on ties."""
    rows = _rides(spark, tables_dir).select("ride_id", "is_start", _event_time().alias("event_time"))
    order = [F.col("event_time"), F.col("is_start").desc(), F.col("ride_id")]
    return global_row_number(rows, order, "rank").select("ride_id", "is_start", "event_time", "rank")


# --- streams ----------------------------------------------------------------

def _replay_order() -> list[F.Column]:
    return [F.col("arrival_time"), F.col("ride_id"), F.col("is_start").desc()]


def replay_stream(spark: SparkSession, tables_dir: str, chunks: int = 4) -> DataFrame:
    """Replay ride events as a stream in arrival order and collect what it delivers.

    Rows are numbered in replay order, written as chunk files and streamed
    with event time and a watermark declared; the sink's committed rows are
    returned.
    """
    root = work_dir(spark, "replay_stream")
    files = replay.write_replay_chunks(_rides(spark, tables_dir), _replay_order(), f"{root}/chunks", chunks)
    schema = T.StructType([*SCHEMAS["ride_events"].fields, T.StructField("seq", T.LongType())])
    stream = replay.read_replay(spark, f"{root}/chunks", schema, files)
    stream = replay.with_event_time(stream, _event_time(), "event_time", delay="6 hours")
    writer = stream.writeStream.format("parquet").option("path", f"{root}/out").option(
        "checkpointLocation", f"{root}/checkpoint")
    run_until_done(writer)
    cols = ["seq"] + [f.name for f in SCHEMAS["ride_events"].fields] + ["event_time"]
    return read_back(spark, f"{root}/out", stream.schema).select(*cols)


def busy_starts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride events registered as a view over a stream, busy START rows selected in SQL, and the result turned back into a stream."""
    view = "ride_events_view"
    stream_table(spark, tables_dir, "ride_events").createOrReplaceTempView(view)
    try:
        return spark.sql(f"SELECT ride_id, taxi_id, passenger_cnt FROM {view} WHERE is_start AND passenger_cnt > 2")
    finally:
        spark.catalog.dropTempView(view)


def stream_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``busy_starts_stream`` delivers to a table."""
    return delivered(busy_starts_stream(spark, tables_dir), work_dir(spark, "stream_view"))


# --- reference SQL (DuckDB; tables as views under their names) --------------

def _box(lon: str, lat: str) -> str:
    return (f"({lon}::DOUBLE BETWEEN -74.05 AND -73.7 AND {lat}::DOUBLE BETWEEN 40.5 AND 41.0)")


def _cell(lon: str, lat: str) -> str:
    return (f"(floor((74.05::DOUBLE - abs({lon}::DOUBLE)) / 0.0014::DOUBLE)"
            f" + 250 * floor((41.0::DOUBLE - {lat}::DOUBLE) / 0.00125::DOUBLE))::INT")


def _center(cell: str) -> str:
    x = f"({cell} % 250)"
    y = f"((({cell}) - {x}) // 250)::DOUBLE"
    return (f"(-(74.05::DOUBLE - {x} * 0.0014::DOUBLE - 0.0007::DOUBLE))::FLOAT AS center_lon, "
            f"(41.0::DOUBLE - {y} * 0.00125::DOUBLE - 0.000625::DOUBLE)::FLOAT AS center_lat")


def _hour_start(t: str) -> str:
    return f"make_timestamp((epoch_us({t}) // 3600000000) * 3600000000)"


BOTH_IN_BOX = f"{_box('start_lon', 'start_lat')} AND {_box('end_lon', 'end_lat')}"
UNIQUE_EVENTS = "SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events"

GEO_IN_BOX_SQL = f"""
SELECT ride_id, is_start,
       coalesce({_box('start_lon', 'start_lat')}, false) AS start_in_box,
       coalesce({_box('end_lon', 'end_lat')}, false) AS end_in_box
FROM ride_events
"""

GEO_GRID_CELL_SQL = f"""
SELECT ride_id, is_start, {_cell('start_lon', 'start_lat')} AS start_cell, {_cell('end_lon', 'end_lat')} AS end_cell
FROM ride_events WHERE {BOTH_IN_BOX}
"""

GEO_CELL_CENTER_SQL = f"""
WITH c AS (SELECT DISTINCT {_cell('start_lon', 'start_lat')} AS cell FROM ride_events WHERE is_start AND {BOTH_IN_BOX})
SELECT cell, {_center('cell')} FROM c
"""

GEO_DISTANCE_SQL = f"""
SELECT ride_id,
       110.25 * sqrt(power(start_lat::DOUBLE - end_lat::DOUBLE, 2)
                     + power((start_lon::DOUBLE - end_lon::DOUBLE) * cos(radians(end_lat::DOUBLE)), 2)) AS distance_km
FROM ride_events WHERE NOT is_start AND {BOTH_IN_BOX}
"""

GEO_DIRECTION_SQL = f"""
WITH v AS (
  SELECT ride_id, -degrees(atan2(end_lat::DOUBLE - start_lat::DOUBLE,
                                 (end_lon::DOUBLE - start_lon::DOUBLE) * cos(radians(start_lat::DOUBLE)))) AS a
  FROM ride_events WHERE NOT is_start AND {BOTH_IN_BOX})
SELECT ride_id, floor(CASE WHEN fmod(a, 360) < 0 THEN fmod(fmod(a, 360) + 360, 360) ELSE fmod(a, 360) END)::INT AS direction
FROM v
"""

_ROUTE_WALK = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT ON (ride_id) * FROM ride_events WHERE NOT is_start AND {BOTH_IN_BOX}),
g AS (
  SELECT ride_id, end_time,
    floor((74.05::DOUBLE - abs(start_lon::DOUBLE)) / 0.0014::DOUBLE)::BIGINT AS ax,
    floor((41.0::DOUBLE - start_lat::DOUBLE) / 0.00125::DOUBLE)::BIGINT AS ay,
    floor((74.05::DOUBLE - abs(end_lon::DOUBLE)) / 0.0014::DOUBLE)::BIGINT AS bx,
    floor((41.0::DOUBLE - end_lat::DOUBLE) / 0.00125::DOUBLE)::BIGINT AS by_
  FROM e),
p AS (
  SELECT ride_id, end_time,
    CASE WHEN bx < ax THEN bx ELSE ax END AS sx, CASE WHEN bx < ax THEN by_ ELSE ay END AS sy,
    CASE WHEN bx < ax THEN ax ELSE bx END AS ex, CASE WHEN bx < ax THEN ay ELSE by_ END AS ey
  FROM g),
q AS (SELECT *, (ey - sy)::DOUBLE / ((ex - sx)::DOUBLE + 1e-8) AS slope FROM p),
walk AS (
  SELECT ride_id, end_time, 0 AS step, sx AS x, sy AS y, sx, sy, ex, ey, slope FROM q
  UNION ALL
  SELECT ride_id, end_time, step + 1,
    x + CASE WHEN diag OR (slope > 0 AND m < y) OR (slope <= 0 AND m > y) THEN 1 ELSE 0 END,
    y + CASE WHEN diag OR NOT ((slope > 0 AND m < y) OR (slope <= 0 AND m > y))
             THEN CASE WHEN slope > 0 THEN 1 ELSE -1 END ELSE 0 END,
    sx, sy, ex, ey, slope
  FROM (
    SELECT *, abs(m - y) < 0.05 AS diag FROM (
      SELECT *, (x - sx + 0.5) * slope + sy + CASE WHEN slope > 0 THEN -0.5 ELSE 0.5 END AS m
      FROM walk WHERE x < ex OR y <> ey) m1) m2)
"""

GEO_ROUTE_CELLS_SQL = _ROUTE_WALK + "SELECT ride_id, step::INT AS step, (x + 250 * y)::INT AS cell FROM walk"

CELL_TRAFFIC_HOURLY_SQL = _ROUTE_WALK + f"""
SELECT (x + 250 * y)::INT AS cell, {_hour_start('end_time')} AS window_start, count(DISTINCT ride_id) AS rides
FROM walk GROUP BY 1, 2
"""

POPULAR_CELLS_HOURLY_SQL = f"""
WITH k AS (SELECT * FROM ({UNIQUE_EVENTS}) WHERE {BOTH_IN_BOX}),
c AS (
  SELECT is_start,
    CASE WHEN is_start THEN {_cell('start_lon', 'start_lat')} ELSE {_cell('end_lon', 'end_lat')} END AS cell,
    CASE WHEN is_start THEN start_time ELSE end_time END AS t
  FROM k)
SELECT cell, {_hour_start('t')} + INTERVAL 1 HOUR AS window_end, is_start, {_center('cell')}, count(*) AS rides
FROM c GROUP BY cell, window_end, is_start
"""

RIDE_DURATIONS_SQL = f"""
WITH r AS ({UNIQUE_EVENTS})
SELECT s.ride_id, s.taxi_id, timezone('UTC', s.start_time) AS start_time, timezone('UTC', e.end_time) AS end_time,
       s.passenger_cnt, (epoch_us(e.end_time) - epoch_us(s.start_time)) / 1e6 AS duration_s
FROM r s JOIN r e ON s.ride_id = e.ride_id AND s.is_start AND NOT e.is_start
"""

LONG_RIDE_ALERTS_SQL = f"""
WITH r AS ({UNIQUE_EVENTS})
SELECT s.ride_id, s.taxi_id, timezone('UTC', s.start_time) AS start_time, e.ride_id IS NOT NULL AS has_end
FROM r s LEFT JOIN r e ON s.ride_id = e.ride_id AND NOT e.is_start
WHERE s.is_start AND (e.ride_id IS NULL OR epoch_us(e.end_time) - epoch_us(s.start_time) > 7200000000)
"""

PROJECT_SQL = "SELECT ride_id, is_start, taxi_id, (passenger_cnt + 1)::INT AS passengers_plus_one FROM ride_events"

FLAT_MAP_SQL = """
SELECT ride_id, is_start, 'lon' AS axis, start_lon AS coord FROM ride_events
UNION ALL
SELECT ride_id, is_start, 'lat' AS axis, start_lat AS coord FROM ride_events
"""

ROW_GUARD_SQL = """
SELECT ride_id, is_start, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time,
       taxi_id, timezone('UTC', arrival_time) AS arrival_time
FROM ride_events
"""

RIDE_EVENT_TIME_SQL = """
SELECT ride_id, is_start, timezone('UTC', t) AS event_time,
       row_number() OVER (ORDER BY t, is_start DESC, ride_id) AS rank
FROM (SELECT ride_id, is_start, CASE WHEN is_start THEN start_time ELSE end_time END AS t FROM ride_events)
"""

REPLAY_STREAM_SQL = """
SELECT row_number() OVER (ORDER BY arrival_time, ride_id, is_start DESC) AS seq,
       ride_id, is_start, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time,
       start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id,
       timezone('UTC', arrival_time) AS arrival_time,
       timezone('UTC', CASE WHEN is_start THEN start_time ELSE end_time END) AS event_time
FROM ride_events
"""

STREAM_VIEW_SQL = "SELECT ride_id, taxi_id, passenger_cnt FROM ride_events WHERE is_start AND passenger_cnt > 2"

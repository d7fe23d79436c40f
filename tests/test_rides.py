"""Ride jobs against their reference SQL, plus laws the SQL cannot state."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck
from eventide.plans import rides
from eventide.session import shared_root

CASES = [
    (rides.geo_in_box, rides.GEO_IN_BOX_SQL),
    (rides.geo_grid_cell, rides.GEO_GRID_CELL_SQL),
    (rides.geo_cell_center, rides.GEO_CELL_CENTER_SQL),
    (rides.geo_distance, rides.GEO_DISTANCE_SQL),
    (rides.geo_direction, rides.GEO_DIRECTION_SQL),
    (rides.geo_route_cells, rides.GEO_ROUTE_CELLS_SQL),
    (rides.cell_traffic_hourly, rides.CELL_TRAFFIC_HOURLY_SQL),
    (rides.popular_cells_hourly, rides.POPULAR_CELLS_HOURLY_SQL),
    (rides.ride_durations, rides.RIDE_DURATIONS_SQL),
    (rides.long_ride_alerts, rides.LONG_RIDE_ALERTS_SQL),
    (rides.ride_durations_batch, rides.RIDE_DURATIONS_SQL),
    (rides.long_ride_alerts_batch, rides.LONG_RIDE_ALERTS_SQL),
    (rides.ride_durations_keyed_state, rides.RIDE_DURATIONS_SQL),
    (rides.long_ride_alerts_keyed_state, rides.LONG_RIDE_ALERTS_SQL),
    (rides.project, rides.PROJECT_SQL),
    (rides.flat_map, rides.FLAT_MAP_SQL),
    (rides.row_guard, rides.ROW_GUARD_SQL),
    (rides.ride_event_time, rides.RIDE_EVENT_TIME_SQL),
    (rides.stream_view, rides.STREAM_VIEW_SQL),
    (rides.replay_stream, rides.REPLAY_STREAM_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, sf):
    d = data_dir(sf)
    assert_same(fn(spark, d), duck(d).execute(sql).df())


def test_key_by_keeps_rows_and_groups_taxis(spark):
    d = data_dir("sf0.01")
    out = rides.key_by(spark, d)
    src = spark.read.parquet(f"{d}/ride_events.parquet").select("ride_id", "is_start", "taxi_id", "arrival_time")
    assert out.drop("part").exceptAll(src).count() == 0 and src.exceptAll(out.drop("part")).count() == 0
    assert out.groupBy("taxi_id").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0


def test_row_guard_fails_on_bad_row(spark, tmp_path):
    d = data_dir("sf0.001")
    src = spark.read.parquet(f"{d}/ride_events.parquet")
    # A made-up row that arrives an hour before its start.
    bad = src.limit(1).withColumn("arrival_time", F.col("start_time") - F.expr("INTERVAL 1 HOUR")).withColumn(
        "is_start", F.lit(True))
    src.unionByName(bad).write.parquet(str(tmp_path / "ride_events.parquet"))
    with pytest.raises(Exception, match="arrived before it happened"):
        rides.row_guard(spark, str(tmp_path)).collect()


def test_stream_view_is_a_stream(spark):
    assert rides.busy_starts_stream(spark, data_dir("sf0.001")).isStreaming
    assert "ride_events_view" not in [t.name for t in spark.catalog.listTables()]


def test_rides_under_way_are_kept_in_a_table(spark):
    rides.long_ride_alerts(spark, data_dir("sf0.001"))
    runs = Path(urlparse(shared_root(spark)).path, "eventide", "long_ride_alerts")
    newest = max(runs.iterdir(), key=lambda run: run.stat().st_mtime)
    assert (newest / "carried").is_dir() and not (newest / "checkpoint" / "state").exists()

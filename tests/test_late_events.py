"""Events that come very late or far apart, malformed messages, slow services and tables of the user."""

from __future__ import annotations

import datetime as dt
import random
import time

import pytest

from conftest import spark_rows
from eventide.functions.json import decode_rate
from eventide.plans import clicks, orders, readings, rides
from eventide.sources.tables import SCHEMAS

DAY = dt.datetime(2024, 3, 5)
NEVER = dt.datetime(1970, 1, 1)


def ride(ride_id, start, hours=None):
    """The START row of a ride, and its END row if it ends."""
    rows = [(ride_id, True, start, NEVER, 0.0, 0.0, 0.0, 0.0, 1, 7, 8, start)]
    if hours is not None:
        end = start + dt.timedelta(hours=hours)
        rows.append((ride_id, False, start, end, 0.0, 0.0, 0.0, 0.0, 1, 7, 8, end))
    return rows


def test_rides_of_any_length_are_matched(spark, tmp_path):
    rows = [*ride(1, DAY, 13), *ride(2, DAY, 1), *ride(3, DAY), *ride(4, DAY + dt.timedelta(days=9), 200), *ride(1, DAY, 13), *ride(5, DAY, -3)]
    spark.createDataFrame(rows, SCHEMAS["ride_events"]).repartition(3).write.parquet(f"{tmp_path}/ride_events.parquet")
    for files in (None, 1):
        got = rides.ride_durations(spark, str(tmp_path), files).collect()
        assert sorted((r.ride_id, r.duration_s) for r in got) == [(1, 46_800), (2, 3_600), (4, 720_000), (5, -10_800)]
    alerts = rides.long_ride_alerts(spark, str(tmp_path), 1, delay="30 days").collect()
    assert sorted((r.ride_id, r.has_end) for r in alerts) == [(1, True), (3, False), (4, True)]


@pytest.mark.parametrize("chunks", [1, 6])
def test_late_clicks_stay_and_late_repeats_go(spark, tmp_path, chunks):
    rows = [(i, f"u{i % 5}", "/", DAY + dt.timedelta(hours=i)) for i in range(400)]
    rows[399] = (399, "u4", "/", DAY - dt.timedelta(days=10))
    rows.append(rows[0])
    spark.createDataFrame(rows, SCHEMAS["page_visits"]).write.parquet(f"{tmp_path}/page_visits.parquet")
    assert clicks.click_dedup_stream(spark, str(tmp_path), chunks).count() == 400
    assert {r.user: r.clicks for r in clicks.changelog_upsert(spark, str(tmp_path), chunks).collect()} == {f"u{k}": 80 for k in range(5)}
    assert sum(r.clicks for r in clicks.hourly_clicks_job(spark, str(tmp_path), chunks, 30 * 86_400).collect()) == 400


def test_windows_and_days_of_clicks_in_any_order(spark, tmp_path):
    """Clicks up to 4 h late in eight files, the last of which repeats some of the first."""
    rng = random.Random(6)
    rows = [(i, rng.choice(["ann", "bob", "cem", None]), "/", DAY + dt.timedelta(minutes=11 * i)) for i in range(700)]
    rows.sort(key=lambda r: r[3] + dt.timedelta(minutes=rng.randrange(240)))
    for k in range(8):
        part = rows[k * 100 : (k + 1) * 100] or rows[:50]
        spark.createDataFrame(part, SCHEMAS["page_visits"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/page_visits.parquet")
    d = str(tmp_path)
    assert spark_rows(clicks.hourly_clicks_job(spark, d, 1)) == spark_rows(clicks.hourly_clicks(spark, d))
    assert spark_rows(clicks.daily_active_users_stream(spark, d, 1)) == spark_rows(clicks.daily_active_users_job(spark, d))
    with pytest.raises(RuntimeError, match="after event time had passed"):
        clicks.daily_active_users_stream(spark, d, 1, 0)


@pytest.mark.parametrize("chunks", [1, 5])
def test_running_sum_keeps_readings_of_any_order_and_file(spark, tmp_path, chunks):
    rows = [(i % 3, None if i % 50 == 0 else i, 1_709_600_000_000 + 1_000 * ((i * 7919) % 1_000)) for i in range(1_000)]
    spark.createDataFrame(rows, SCHEMAS["keyed_readings"]).repartition(4).write.parquet(f"{tmp_path}/keyed_readings.parquet")
    streamed, whole = (sorted(map(str, f(spark, str(tmp_path)).collect())) for f in (
        lambda s, d: readings.running_sum(s, d, chunks), readings.running_sum_batch))
    assert len(streamed) == 1_000 and streamed == whole


def test_only_whole_json_objects_are_rates(spark):
    # Deliberately malformed values.
    values = {
        '{"id":5,"timestamp":7}': True, ' {"id":5, "timestamp":7, "x":{"y":[1]}} ': True, "{'id':5,'timestamp':7}": False,
        '{"id":5,"timestamp":7} trailing': False, '{"id":5,"timestamp":7},{"id":6,"timestamp":7}': False,
        '{"id":5,"timestamp":7}] x': False, '{"id":5,"timestamp":7},"x"': False, '[{"id":5,"timestamp":7}]': False, '{"id":"5","timestamp":7}': False, "": False, "null": False,
    }
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", decode_rate("v").alias("r")).collect()
    assert {r.v: r.r.ok for r in rows} == values


def test_tables_of_the_user_are_left_alone(spark, tmp_path):
    spark.createDataFrame([(1, "NORTH", 2, "u", 3.0, 20, DAY)], SCHEMAS["region_orders"]).write.parquet(f"{tmp_path}/region_orders.parquet")
    spark.sql(f"CREATE TABLE big_orders (a INT) USING parquet LOCATION '{tmp_path}/mine'")
    try:
        assert orders.insert_into(spark, str(tmp_path)).count() == 3
        assert spark.catalog.tableExists("big_orders")
    finally:
        spark.sql("DROP TABLE big_orders")

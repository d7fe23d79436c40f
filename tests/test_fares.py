"""Fare jobs against their reference SQL, plus checks of the approximate ones."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same, data_dir, duck
from eventide.plans import fares

CASES = [
    (fares.tumbling_window_join, fares.TUMBLING_WINDOW_JOIN_SQL),
    (fares.sliding_window_join, fares.SLIDING_WINDOW_JOIN_SQL),
    (fares.session_window_join, fares.SESSION_WINDOW_JOIN_SQL),
    (fares.ride_fare_sessions_stream, fares.RIDE_FARE_SESSIONS_STREAM_SQL),
    (fares.interval_join, fares.INTERVAL_JOIN_SQL),
    (fares.ride_fare_join_job, fares.RIDE_FARE_JOIN_JOB_SQL),
    (fares.ride_fare_join_batch, fares.RIDE_FARE_JOIN_JOB_SQL),
    (fares.driver_lookup_job, fares.DRIVER_LOOKUP_JOB_SQL),
    (fares.group_agg, fares.GROUP_AGG_SQL),
    (fares.group_agg_batch, fares.GROUP_AGG_SQL),
    (fares.interval_join_stream, fares.INTERVAL_JOIN_SQL),
    (fares.filter, fares.FILTER_SQL),
    (fares.top_n, fares.TOP_N_SQL),
    (fares.processing_time_agg, fares.PROCESSING_TIME_AGG_SQL),
    (fares.hourly_top_driver_tips, fares.HOURLY_TOP_DRIVER_TIPS_SQL),
    (fares.aggregate_udf, fares.AGGREGATE_UDF_SQL),
    (fares.table_lifecycle, fares.TABLE_LIFECYCLE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, sf):
    d = data_dir(sf)
    assert_same(fn(spark, d), duck(d).execute(sql).df())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_fare_percentiles_within_rank_error(spark, sf):
    d = data_dir(sf)
    got = {r["window_start"]: r for r in fares.approx_fare_percentiles(spark, d).collect()}
    con = duck(d)
    windows = con.execute("""
        SELECT make_timestamp((epoch_us(start_time) // 3600000000) * 3600000000) AS w, list(total_fare ORDER BY total_fare)
        FROM (SELECT DISTINCT ON (ride_id) * FROM ride_fares) GROUP BY 1""").fetchall()
    assert len(got) == len(windows)
    for w, values in windows:
        row = got[w]
        n = len(values)
        assert row["fares"] == n
        for p, name in [(0.5, "p50"), (0.9, "p90")]:
            exact = math.ceil(p * n)
            tol = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - row[name]) < 1e-6]
            assert ranks and min(abs(r - exact) for r in ranks) <= tol

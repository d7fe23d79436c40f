"""Reading and order jobs against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same, data_dir, duck
from eventide.plans import orders, readings

CASES = [
    (readings.running_sum_batch, readings.RUNNING_SUM_SQL),
    (readings.running_count, readings.RUNNING_COUNT_SQL),
    (readings.running_reduce, readings.RUNNING_REDUCE_SQL),
    (readings.running_min, readings.RUNNING_MIN_SQL),
    (readings.running_min_by, readings.RUNNING_MIN_BY_SQL),
    (readings.count_window_agg, readings.COUNT_WINDOW_AGG_SQL),
    (readings.window_min_by, readings.WINDOW_MIN_BY_SQL),
    (readings.window_process, readings.WINDOW_PROCESS_SQL),
    (readings.side_output, readings.SIDE_OUTPUT_SQL),
    (readings.keyed_process, readings.KEYED_PROCESS_SQL),
    (orders.add_columns, orders.ADD_COLUMNS_SQL),
    (orders.weighted_avg, orders.WEIGHTED_AVG_SQL),
    (orders.top_n_changelog, orders.TOP_N_CHANGELOG_SQL),
    (orders.top_n_delta, orders.TOP_N_DELTA_SQL),
    (orders.string_fns, orders.STRING_FNS_SQL),
    (orders.scalar_udf, orders.SCALAR_UDF_SQL),
    (orders.insert_into, orders.INSERT_INTO_SQL),
    (orders.csv_topic_table_job, orders.CSV_TOPIC_TABLE_JOB_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, sf):
    d = data_dir(sf)
    assert_same(fn(spark, d), duck(d).execute(sql).df())


@pytest.mark.parametrize("sf,chunks", [("sf0.01", 4), ("odd", 1), ("odd", 7)])
def test_running_sum_stream_matches_reference_sql(spark, sf, chunks):
    d = data_dir(sf)
    assert_same(readings.running_sum(spark, d, chunks), duck(d).execute(readings.RUNNING_SUM_SQL).df())

"""Fleet jobs against their reference SQL; travel times against the usual guess."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, spark_rows
from eventide.operators.windows import quiet_gap_sessions
from eventide.plans import clicks, readings


def test_a_session_of_one_busy_user_spans_partitions(spark):
    rows = [("busy", 60 * i, i) for i in range(500)] + [("busy", 60 * 499 + 1801, 500), ("calm", 0, 501), ("calm", 1800, 502)]
    clicks_ = spark.createDataFrame(rows, "user string, s long, id long").withColumn("t", F.timestamp_seconds("s"))
    out = quiet_gap_sessions(clicks_, "user", ["t", "id"], 1800, [])
    assert sorted((r["user"], r["first"]["id"], r["last"]["id"], r["rows"]) for r in out.collect()) == [
        ("busy", 0, 499, 500), ("busy", 500, 500, 1), ("calm", 501, 502, 2)]


@pytest.mark.parametrize("job", [readings.keyed_process, clicks.daily_active_users_stream])
def test_streams_do_not_depend_on_chunks(spark, job):
    d = data_dir("sf0.001")
    assert spark_rows(job(spark, d, 1)) == spark_rows(job(spark, d, 7))

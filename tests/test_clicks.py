"""Click jobs against their reference SQL; stream forms against batch forms."""

from __future__ import annotations

import time

import pytest

from conftest import assert_same, data_dir, duck, spark_rows
from eventide.plans import clicks

CASES = [
    (clicks.distinct_on, clicks.DISTINCT_ON_SQL),
    (clicks.hourly_clicks, clicks.HOURLY_CLICKS_JOB_SQL),
    (clicks.hourly_clicks_job, clicks.HOURLY_CLICKS_JOB_SQL),
    (clicks.clicks_changelog_job, clicks.CLICKS_CHANGELOG_JOB_SQL),
    (clicks.changelog_upsert, clicks.CHANGELOG_UPSERT_SQL),
    (clicks.click_dedup_stream, clicks.CLICK_DEDUP_STREAM_SQL),
    (clicks.resumable_table_job, clicks.RESUMABLE_TABLE_JOB_SQL),
    (clicks.quiet_key_count_batch, clicks.QUIET_KEY_COUNT_JOB_SQL),
    (clicks.late_rows_job, clicks.LATE_ROWS_JOB_SQL),
    (clicks.daily_active_users_job, clicks.DAILY_ACTIVE_USERS_JOB_SQL),
    (clicks.daily_active_users_stream, clicks.DAILY_ACTIVE_USERS_JOB_SQL),
    (clicks.click_sessions_job, clicks.CLICK_SESSIONS_JOB_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, sf):
    d = data_dir(sf)
    assert_same(fn(spark, d), duck(d).execute(sql).df())


@pytest.mark.parametrize("chunks", [1, 5])
def test_changelog_stream_equals_batch(spark, chunks):
    d = data_dir("sf0.001")
    cols = ["user", "seq", "is_add", "clicks"]
    assert spark_rows(clicks.clicks_changelog_job(spark, d, chunks).select(*cols)) == spark_rows(
        clicks.clicks_changelog(spark, d).select(*cols))


def test_approx_daily_users_within_two_percent(spark):
    d = data_dir("sf0.01")
    got = {r["day"]: r["users"] for r in clicks.approx_daily_users(spark, d).collect()}
    exact = dict(duck(d).execute(
        "SELECT (timezone('UTC', ctime))::DATE, count(DISTINCT user) FROM page_visits GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n


def test_copy_resumes_after_failure_without_loss_or_repeats(spark, tmp_path):
    from pyspark.sql import functions as F

    from eventide.sources import replay
    from eventide.sources.tables import SCHEMAS
    from eventide.streaming.runner import run_with_retries

    d = data_dir("odd")
    visits = spark.read.parquet(f"{d}/page_visits.parquet")
    replay.write_replay_chunks(visits, [F.col("visit_id")], str(tmp_path / "chunks"), 5, seq_col=None)
    stream = replay.read_replay(spark, str(tmp_path / "chunks"), SCHEMAS["page_visits"])
    attempts, partial = [], []

    def start():
        w = stream.writeStream.format("parquet").option("path", str(tmp_path / "table")).option(
            "checkpointLocation", str(tmp_path / "checkpoint"))
        attempts.append(1)
        if len(attempts) == 1:
            # The first attempt commits a chunk, then fails as if its executor were lost.
            q = w.trigger(processingTime="1 second").start()
            while not q.recentProgress:
                time.sleep(0.2)
            q.stop()
            partial.append(spark.read.parquet(str(tmp_path / "table")).count())
            raise RuntimeError("made-up failure after the first micro-batch")
        return w.trigger(availableNow=True).start()

    run_with_retries(start, attempts=3, delay_s=0.0)
    assert len(attempts) == 2
    assert 0 < partial[0] < visits.count()
    out = spark.read.parquet(str(tmp_path / "table"))
    assert out.count() == visits.count()
    assert out.exceptAll(visits).count() == 0 and visits.exceptAll(out).count() == 0


def test_retries_give_up_after_the_limit():
    from eventide.streaming.runner import run_with_retries

    calls, sleeps = [], []

    def start():
        calls.append(1)
        raise RuntimeError("made-up failure on every start")

    with pytest.raises(RuntimeError):
        run_with_retries(start, attempts=3, delay_s=5.0, sleep=sleeps.append)
    assert len(calls) == 3 and sleeps == [5.0, 5.0]


def test_quiet_key_stream_matches_reference_sql(spark):
    # The stream's watermark relies on clicks stored in arrival order.
    d = data_dir("sf0.01")
    assert_same(clicks.quiet_key_count_job(spark, d), duck(d).execute(clicks.QUIET_KEY_COUNT_JOB_SQL).df())

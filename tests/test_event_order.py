"""Streams whose rows come out of order, late or twice give the result of the batch jobs."""

from __future__ import annotations

import random
import sys
from datetime import datetime

import duckdb
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from conftest import assert_same, spark_rows
from eventide.plans import cards, clicks, readings, shapes
from eventide.sources.tables import SCHEMAS
from eventide.streaming import runner
from eventide.streaming.process import KeyedProcess, fold_in_order, process_keyed

START_MS = 1_709_600_000_000

# Python workers don't find the module of a test, so its classes travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_files(spark, rows, schema, path, files):
    """Rows in the given order, dealt to files that a stream reads one after the other."""
    size = -(-len(rows) // files)
    for k in range(files):
        spark.createDataFrame(rows[k * size : (k + 1) * size], schema).coalesce(1).write.mode("append").parquet(str(path))


def shuffled(rows, time_of, most_ms):
    """Each row up to ``most_ms`` later than its place in order of time."""
    rng = random.Random(5)
    return sorted(rows, key=lambda r: time_of(r) + rng.randrange(most_ms))


@pytest.mark.parametrize("files", [1, 4])
def test_readings_in_any_order(spark, tmp_path, files):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(-3, 6), START_MS + 60_000 * k) for k in range(600)]
    rows = shuffled(rows, lambda r: r[2], 1_800_000)
    write_files(spark, rows, SCHEMAS["keyed_readings"], tmp_path / "keyed_readings.parquet", files)
    d = str(tmp_path)
    assert spark_rows(readings.running_sum(spark, d, 1, 1_800_000)) == spark_rows(readings.running_sum_batch(spark, d))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW keyed_readings AS SELECT * FROM read_parquet('{d}/keyed_readings.parquet/*.parquet')")
    assert_same(readings.keyed_process(spark, d, 1, 1_800_000), con.execute(readings.KEYED_PROCESS_SQL).df())
    if files > 1:
        with pytest.raises(RuntimeError, match="after event time had passed"):
            readings.running_sum(spark, d, 1, 0)


@pytest.mark.parametrize("files", [1, 12])
def test_payments_in_any_order_with_repeats(spark, tmp_path, files):
    rng = random.Random(2)
    rows = [(rng.choice([7, 7, 8]), START_MS + 120_000 * k, rng.choice([0.5, 1.0, 600.0, 500.0, 20.0])) for k in range(1_500)]
    # The last rows repeat some of the first, days later.
    rows = shuffled(rows, lambda r: r[1], 600_000) + rows[:40]
    write_files(spark, rows, SCHEMAS["card_transactions"], tmp_path / "card_transactions.parquet", files)
    got = spark_rows(cards.fraud_alert_job(spark, str(tmp_path), 1))
    assert got and got == spark_rows(cards.fraud_alerts(spark, str(tmp_path)))


@pytest.mark.parametrize("files", [3])
def test_clicks_in_several_batches_with_repeats(spark, tmp_path, files):
    rng = random.Random(3)
    clicks_ms = [START_MS + 40_000 * k - rng.choice([0, 0, 0, 9_000_000]) for k in range(800)]
    rows = [(k, rng.choice(["ann", "bob", None]), "/", datetime.fromtimestamp(ms / 1000)) for k, ms in enumerate(clicks_ms)]
    write_files(spark, rows + rows[5:30], SCHEMAS["page_visits"], tmp_path / "page_visits.parquet", files)
    con = duckdb.connect()
    con.execute(f"SET TimeZone='UTC'; CREATE VIEW page_visits AS SELECT * FROM read_parquet('{tmp_path}/page_visits.parquet/*.parquet')")
    for job, sql in ((clicks.late_rows_job, clicks.LATE_ROWS_JOB_SQL), (clicks.quiet_key_count_job, clicks.QUIET_KEY_COUNT_JOB_SQL),
                     (clicks.clicks_changelog_job, clicks.CLICKS_CHANGELOG_JOB_SQL), (clicks.changelog_upsert, clicks.CHANGELOG_UPSERT_SQL)):
        assert_same(job(spark, str(tmp_path), 1), con.execute(sql).df())


@pytest.mark.parametrize("files", [1, 4])
def test_rules_on_a_stream_of_shapes(spark, tmp_path, files):
    rng, at = random.Random(4), datetime.fromtimestamp
    shapes_seen = ["circle", "square", "line", None]
    rows = [(k, (rng.choice(["red", "blue", None]),), (rng.choice(shapes_seen),), at(START_MS / 1000 + 10 * k)) for k in range(500)]
    rows = shuffled(rows, lambda r: r[3].timestamp() * 1000, 60_000) + rows[:9]
    write_files(spark, rows, SCHEMAS["shape_items"], tmp_path / "shape_items.parquet", files)
    # The first rule is replaced halfway, while items wait for its second shape.
    rules = [("a", ("circle",), ("square",), at(0)), ("a", ("line",), ("circle",), at(START_MS / 1000 + 2_500)), ("b", ("line",), ("line",), at(0))]
    spark.createDataFrame(rules, SCHEMAS["shape_rules"]).write.parquet(f"{tmp_path}/shape_rules.parquet")
    got = spark_rows(shapes.shape_rule_match_job(spark, str(tmp_path), 1))
    assert got and got == spark_rows(shapes.shape_rule_matches(spark, str(tmp_path)))


def test_one_late_row_among_many_batches_is_an_error(spark, tmp_path):
    times = [(1, None, START_MS + 3_600_000 * k) for k in range(15)]
    times[3] = (1, None, START_MS - 90_000_000)
    write_files(spark, times, SCHEMAS["keyed_readings"], tmp_path / "in", len(times))
    stream = spark.readStream.schema(SCHEMAS["keyed_readings"]).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    timed = stream.withColumn("at", F.timestamp_millis("ts")).withWatermark("at", "1 second")
    counts = timed.groupBy(F.window("at", "1 hour")).count()
    writer = counts.writeStream.format("noop").outputMode("append").option("checkpointLocation", str(tmp_path / "check"))
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(kept, 5)
    try:
        with pytest.raises(RuntimeError, match="1 rows arrived after the watermark"):
            runner.run_until_done(writer, 1)
    finally:
        spark.conf.unset(kept)


class Reminders(KeyedProcess):
    """Two timers per row, of which the second is deleted by the next row."""

    def on_row(self, row, ctx):
        if ctx.state:
            ctx.delete_timer(ctx.state)
        ctx.state = row.ts + 500
        for due in (row.ts + 500, row.ts + 100, row.ts + 100):
            ctx.register_timer(due)

    def on_timer(self, time_ms, ctx):
        ctx.emit(ctx.key, time_ms)

    def on_end(self, ctx):
        ctx.emit(ctx.key, -1)


@pytest.mark.parametrize("delay", [None, 0])
def test_several_timers_fire_in_order(spark, tmp_path, delay):
    write_files(spark, [(1, None, 1_000), (None, None, 1_200), (1, None, 1_300)], SCHEMAS["keyed_readings"], tmp_path / "in", 3)
    stream = spark.readStream.schema(SCHEMAS["keyed_readings"]).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    rows, late = process_keyed(stream, str(tmp_path / "run"), "key", "ts", ["ts"], Reminders(), "key long, due long", delay)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [(1, 1_100), (1, 1_400), (1, 1_800), (1, -1), (None, 1_300), (None, 1_700), (None, -1)], key=str)
    assert late.count() == 0


def test_a_fold_that_depends_on_order(spark):
    rows = [(k % 3 or None, k, k * 7 % 11) for k in range(500)]
    df = spark.createDataFrame(rows, "key long, at long, value long").repartition(6)
    got = fold_in_order(df, "key", ["at"], lambda r: (r.value, r.at), lambda v, r: ((v[0] * 3 - r.value) % 1_000, r.at), "key long, folded long, at long")
    want, last = [], {}
    for key, at, value in rows:
        last[key] = value if key not in last else (last[key] * 3 - value) % 1_000
        want.append((key, last[key], at))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert fold_in_order(df.limit(0), "key", ["at"], None, None, "key long, folded long").collect() == []

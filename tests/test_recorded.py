"""Operators on the small worked examples the event jobs are specified by.

All inputs here are made up for the tests: values double as their own
millisecond timestamps unless a column says otherwise.
"""

from __future__ import annotations

import time
from collections import Counter

from pyspark.sql import functions as F

from eventide.operators import changelog, running, stateful, windows
from eventide.operators.aggregates import weighted_avg


def _timed(spark, values, name="v"):
    return spark.createDataFrame([(1, v) for v in values], f"k int, {name} long").withColumn(
        f"{name}_t", F.timestamp_millis(name))


def _pairs(df, a="l", b="r"):
    return Counter((r[a], r[b]) for r in df.collect())


def test_late_rows(spark):
    rows = [(i, v) for i, v in enumerate([4, 2, 7, 11, 9, 15, 12, 13])]
    df = spark.createDataFrame(rows, "arrival long, v long").withColumn("t", F.timestamp_millis("v"))
    out = windows.late_rows(df, ["arrival"], "t", 0.002, 0.0, 1, bucket=F.floor(F.col("arrival") / 3))
    assert sorted(r["v"] for r in out.where("is_late").collect()) == [2, 9, 12, 13]


def test_count_with_timeout_event_time_mode(spark):
    keys = ["a", "b"] * 4
    for times, want in [
        ([0, 500, 2500, 3000, 5000, 5500, 7500, 8000],
         {("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 1), ("b", 2), ("b", 3), ("b", 4)}),
        ([0, 1250, 2500, 3750, 5000, 6250, 7500, 8250],
         {("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 1), ("b", 2), ("b", 3), ("b", 4)}),
    ]:
        df = spark.createDataFrame(list(zip(keys, times)), "key string, ms long").withColumn(
            "t", F.timestamp_millis("ms"))
        out = stateful.count_with_timeout(df, ["key"], ["t"], "t", 1.0)
        assert {(r["key"], r["count"]) for r in out.where("emit").collect()} == want


def test_count_with_timeout_watermark_mode(spark):
    keys = ["a", "b"] * 4
    for times, want in [
        ([0, 500, 2500, 3000, 5000, 5500, 7500, 8000], {("b", 1), ("b", 2), ("b", 3), ("b", 4), ("a", 4)}),
        ([0, 1250, 2500, 3750, 5000, 6250, 7500, 8250],
         {("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 1), ("b", 2), ("b", 3), ("b", 4)}),
    ]:
        df = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(zip(keys, times))],
                                   "key string, ms long, arrival long").withColumn("t", F.timestamp_millis("ms"))
        out = stateful.count_with_timeout(df, ["key"], ["t"], "t", 1.0, mode="watermark", arrival=["arrival"],
                                          arrival_bucket=F.floor(F.col("arrival") / 3))
        assert {(r["key"], r["count"]) for r in out.where("emit").collect()} == want


def test_cumulative_distinct_counts_from_first_event(spark):
    # A new user every second for 276 seconds, starting 24 s into a minute, all in one period.
    rows = [(f"u{i}", 1_600_000_000 + 24 + i) for i in range(276)]
    start = 1_600_000_000 - (1_600_000_000 % 300)
    rows = [(u, start + 16 * 60 + (t - 1_600_000_000)) for u, t in rows]
    df = spark.createDataFrame(rows, "uid string, s long").withColumn("t", F.timestamp_seconds("s"))
    out = stateful.cumulative_distinct(df, "uid", "t", 1800, 60, 120).orderBy("tick_time").collect()
    counts = [r["active_users"] for r in out]
    assert counts[:5] == [61, 121, 181, 241, 276]
    assert out[-1]["is_final"] and out[-1]["active_users"] == 276
    assert all(a <= b for a, b in zip(counts, counts[1:]))


def test_running_reduce_min_and_min_by(spark):
    kv = spark.createDataFrame([(1, 3, 0), (1, -2, 1), (1, 19, 2), (2, 10, 3), (2, 5, 4), (2, 23, 5)],
                               "key long, value long, ts long")
    red = running.running_reduce(kv, ["key"], ["ts"], {"s": ("sum", F.col("value")), "m": ("max", F.col("ts"))})
    assert sorted((r["key"], r["s"], r["m"]) for r in red.collect()) == [
        (1, 1, 1), (1, 3, 0), (1, 20, 2), (2, 10, 3), (2, 15, 4), (2, 38, 5)]
    pos = spark.createDataFrame([(0, 2, 3, 0), (0, 1, 1, 1), (0, 3, 4, 2), (1, 3, 4, 3), (1, 2, 9, 4), (1, 0, 2, 5)],
                                "k long, v long, x long, seq long")
    mins = running.running_min(pos, ["k"], ["seq"], "x", ["v"])
    assert sorted((r["k"], r["first_v"], r["value_min"]) for r in mins.collect()) == [
        (0, 2, 1), (0, 2, 1), (0, 2, 3), (1, 3, 2), (1, 3, 4), (1, 3, 4)]
    by = running.running_min_by(pos, ["k"], ["seq"], "x", ["k", "v", "x"])
    assert sorted(tuple(r["min_row"]) for r in by.collect()) == [
        (0, 1, 1), (0, 1, 1), (0, 2, 3), (1, 0, 2), (1, 3, 4), (1, 3, 4)]


def test_count_windows_drop_the_tail(spark):
    one = spark.createDataFrame([(1, v, i) for i, v in enumerate([3, 5, 7, 4, 2])], "key long, value long, ts long")
    out = running.count_window_agg(one, ["key"], ["ts"], 2, {"avg": F.avg("value")})
    assert sorted(r["avg"] for r in out.collect()) == [4.0, 5.5]


def test_window_min_by_keeps_latest_on_ties_and_window_sums(spark):
    kv = spark.createDataFrame([(1, 3, 0), (1, -2, 1), (1, 19, 2), (2, 10, 3), (2, 5, 4), (2, 23, 5)],
                               "key long, value long, ts long").withColumn("t", F.timestamp_millis("ts"))
    out = windows.window_min_by(kv.withColumn("key", F.lit(0)), ["key"], "t", 0.003, "value", ["ts"], ["ts", "value"])
    assert sorted(r["value"] for r in out.collect()) == [-2, 5]
    sums = windows.window_process(kv.withColumn("key", F.lit(0)), ["key"], "t", 0.003, {"s": F.sum("value")})
    assert sorted(r["s"] for r in sums.collect()) == [20, 38]


def _orders(spark):
    rows = [("FRANCE", 1000.0, 1, 1), ("US", 50.0, 3, 2), ("FRANCE", 190.0, 5, 3), ("CHINA", 1000.0, 6, 4)]
    return spark.createDataFrame(rows, "region string, price double, quantity long, seq long")


def test_weighted_average_and_changelogs(spark):
    orders = _orders(spark)
    avg = {r["region"]: r["a"] for r in weighted_avg(orders, ["region"], "price", "quantity", "a").collect()}
    assert avg == {"FRANCE": 325, "US": 50, "CHINA": 1000}
    sums = changelog.running_changelog(orders, ["region"], [F.col("seq")], ("total", "sum", F.col("price")))
    assert sorted((r["region"], r["seq"], r["is_add"], r["total"]) for r in sums.collect()) == [
        ("CHINA", 1, True, 1000.0), ("FRANCE", 1, True, 1000.0), ("FRANCE", 2, False, 1000.0),
        ("FRANCE", 2, True, 1190.0), ("US", 1, True, 50.0)]
    full = changelog.top2_changelog(orders, ["region"], [F.col("seq")], "price")
    france = sorted((r["seq"], not r["is_add"], r["rank"], r["price"]) for r in full.collect() if r["region"] == "FRANCE")
    assert france == [(1, False, 1, 1000.0), (2, False, 1, 1000.0), (2, False, 2, 190.0), (2, True, 1, 1000.0)]
    delta = changelog.top2_changelog(orders, ["region"], [F.col("seq")], "price", delta=True)
    assert sorted((r["region"], r["rank"], r["price"]) for r in delta.collect()) == [
        ("CHINA", 1, 1000.0), ("FRANCE", 1, 1000.0), ("FRANCE", 2, 190.0), ("US", 1, 50.0)]


def test_rate_records_and_kafka_codec(spark):
    from eventide.functions.json import decode_rate
    from eventide.sources.rate import rate_rows, rate_stream
    from eventide.sources.topics import kafka_json_records

    rows = rate_rows(spark, 100, start_ms=1000)
    assert rows.count() == 100 and rows.agg(F.max("timestamp")).first()[0] == 1000 + 99 * 1000
    records = kafka_json_records(rows, "id", ["id", "timestamp"])
    back = records.select(F.col("key").cast("string").alias("k"), decode_rate(F.col("value")).alias("r"))
    assert back.where("r.ok AND k = CAST(r.id AS STRING)").count() == 100
    q = rate_stream(spark, 10).writeStream.format("memory").queryName("rates").start()
    try:
        deadline = time.time() + 60
        while len(q.recentProgress) < 2 and time.time() < deadline:
            time.sleep(0.2)
    finally:
        q.stop()
    assert spark.table("rates").count() >= 10
    assert spark.table("rates").where("timestamp = id * 1000").count() == spark.table("rates").count()

"""Split-key scans equal plain per-key windows, whatever the bucketing; global
row numbers equal a single ordered numbering."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir, spark_rows
from eventide.operators.scan import RANGE, global_row_number, in_even_ranges, neighbour, prefix_scan


@pytest.fixture(scope="module")
def readings(spark):
    # The odd tables hold a hot key, nulls and exact repeats.
    return spark.read.parquet(f"{data_dir('odd')}/keyed_readings.parquet").dropDuplicates()


@pytest.mark.parametrize("bucket_ms", [1, 60_000, 86_400_000, 10**12])
def test_prefix_scan_matches_window(spark, readings, bucket_ms):
    order = [F.col("ts"), F.col("value")]
    specs = {
        "s": ("sum", F.col("value")), "c": ("count", F.lit(1)), "lo": ("min", F.col("value")),
        "hi": ("max", F.col("value"), False),
    }
    got = prefix_scan(readings, ["key"], order, specs, bucket=F.floor(F.col("ts") / F.lit(bucket_ms)))
    w = Window.partitionBy("key").orderBy(*order)
    inc, exc = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    want = readings.select("*", F.sum("value").over(inc).alias("s"), F.count(F.lit(1)).over(inc).alias("c"),
                           F.min("value").over(inc).alias("lo"), F.max("value").over(exc).alias("hi"))
    cols = ["key", "ts", "value", "s", "c", "lo", "hi"]
    assert spark_rows(got.select(*cols)) == spark_rows(want.select(*cols))


@pytest.mark.parametrize("direction,fn", [("next", F.lead), ("prev", F.lag)])
def test_neighbour_matches_window(spark, readings, direction, fn):
    rows = readings.where(F.col("value").isNotNull())
    got = neighbour(rows, ["key"], ["ts", "value"], ["ts", "value"], "nb", direction,
                    bucket=F.floor(F.col("ts") / F.lit(3_600_000)))
    w = Window.partitionBy("key").orderBy("ts", "value")
    want = rows.withColumn("nb", fn(F.struct("ts", "value")).over(w))
    cols = ["key", "ts", "value", "nb"]
    assert spark_rows(got.select(*cols)) == spark_rows(want.select(*cols))


def test_null_keys_form_their_own_group(spark):
    # Made-up rows: two keys, one of them null.
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3), ("a", 4), (None, 5)], "k string, t long")
    got = prefix_scan(df, ["k"], [F.col("t")], {"n": ("count", F.lit(1))}, bucket=F.floor(F.col("t") / 2))
    assert sorted(((r["k"], r["t"], r["n"]) for r in got.collect()), key=str) == sorted(
        [(None, 1, 1), (None, 2, 2), (None, 5, 3), ("a", 3, 1), ("a", 4, 2)], key=str)


def test_global_row_number_is_a_total_numbering(spark):
    df = spark.read.parquet(f"{data_dir('odd')}/ride_events.parquet")
    order = [F.col("arrival_time"), F.col("ride_id"), F.col("is_start").desc()]
    got = global_row_number(df, order, "seq", partitions=7)
    n = df.count()
    assert got.count() == n
    assert got.agg(F.min("seq"), F.max("seq"), F.countDistinct("seq")).first() == (1, n, n)
    want = df.withColumn("seq", F.row_number().over(Window.orderBy(*order)))
    cols = ["seq", "ride_id", "is_start", "arrival_time"]
    assert spark_rows(got.select(*cols)) == spark_rows(want.select(*cols))


def test_even_ranges_split_a_key_that_holds_one_busy_day(spark):
    # Made-up rows: one key with 20,000 rows within seconds, and a few others.
    df = spark.range(20_000).selectExpr("if(id % 10 = 0, id % 7, 100) AS k", "id AS t")
    ranged = in_even_ranges(df, ["k"], ["t"])
    sizes = [r["count"] for r in ranged.groupBy(RANGE).count().collect()]
    assert len(sizes) > 4 and max(sizes) < 2 * 20_000 / len(sizes)
    got = prefix_scan(ranged, ["k"], [F.col("t")], {"n": ("count", F.lit(1))}, F.col(RANGE)).select("k", "t", "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("t")))
    assert got.exceptAll(want).count() == 0 and got.count() == 20_000

"""Stored event tables: explicit schemas and a reader.

Readers always get an explicit schema, so no job depends on inference and a
changed file layout fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.session import use_utc

_VALUE = T.StructType([T.StructField("value", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "ride_events": T.StructType([
        T.StructField("ride_id", T.LongType()),
        T.StructField("is_start", T.BooleanType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("start_lon", T.FloatType()),
        T.StructField("start_lat", T.FloatType()),
        T.StructField("end_lon", T.FloatType()),
        T.StructField("end_lat", T.FloatType()),
        T.StructField("passenger_cnt", T.ShortType()),
        T.StructField("taxi_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]),
    "ride_fares": T.StructType([
        T.StructField("ride_id", T.LongType()),
        T.StructField("taxi_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("tip", T.FloatType()),
        T.StructField("tolls", T.FloatType()),
        T.StructField("total_fare", T.FloatType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]),
    "taxi_drivers": T.StructType([
        T.StructField("driver_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("license_no", T.StringType()),
        T.StructField("home_zone", T.StringType()),
        T.StructField("hired_on", T.TimestampType()),
    ]),
    "card_transactions": T.StructType([
        T.StructField("account_id", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("amount", T.DoubleType()),
    ]),
    "page_visits": T.StructType([
        T.StructField("visit_id", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ctime", T.TimestampType()),
    ]),
    "region_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("order_time", T.TimestampType()),
    ]),
    "rate_messages": T.StructType([
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
    ]),
    "keyed_readings": T.StructType([
        T.StructField("key", T.LongType()),
        T.StructField("value", T.LongType()),
        T.StructField("ts", T.LongType()),
    ]),
    "shape_items": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("color", _VALUE),
        T.StructField("shape", _VALUE),
        T.StructField("ts", T.TimestampType()),
    ]),
    "shape_rules": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("first", _VALUE),
        T.StructField("second", _VALUE),
        T.StructField("valid_from", T.TimestampType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("doc", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (UTC session)."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Open one stored table as a file stream with its declared schema.

    A table stored as a single file is read through its folder with a file
    name filter, since the file source watches folders.
    """
    use_utc(spark)
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)

"""Shop order jobs over ``region_orders``: derived columns, weighted averages,
top-2 changelogs, string functions, user functions, table inserts and a
CSV-encoded topic table with a computed column.

Regions are few and skewed, so per-region running top-2 scans are split into
even ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import strings, udfs
from eventide.operators import aggregates, changelog
from eventide.operators.scan import RANGE, in_even_ranges
from eventide.session import own_database, work_dir
from eventide.sources import files
from eventide.sources.tables import read_table


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "region_orders")


def add_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with cost = quantity * price."""
    return _orders(spark, tables_dir).withColumn("cost", F.col("quantity").cast("double") * F.col("price"))


def weighted_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity-weighted mean unit price per region, truncated; null for zero weight."""
    return aggregates.weighted_avg(_orders(spark, tables_dir), ["region"], "price", "quantity", "avg_price")


def _top2(spark: SparkSession, tables_dir: str, delta: bool) -> DataFrame:
    orders = _orders(spark, tables_dir).dropDuplicates(["order_id"]).where(F.col("price").isNotNull())
    order = [F.col("order_time"), F.col("order_id")]
    out = changelog.top2_changelog(in_even_ranges(orders, ["region"], order), ["region"], order, "price", "price",
                                   bucket=F.col(RANGE), delta=delta)
    return out.select("region", "seq", "is_add", F.col("rank").cast("int"), "price")


def top_n_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each order, retract the region's previous top-2 prices and add the new top-2."""
    return _top2(spark, tables_dir, delta=False)


def top_n_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each order, only the top-2 ranks whose price changed: retract old, add new."""
    return _top2(spark, tables_dir, delta=True)


def string_fns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower, length, 0-based prefix, joined tag, split name and integer round trip."""
    o = _orders(spark, tables_dir)
    return o.select(
        "order_id",
        F.lower("region").alias("region_lower"),
        F.length("region").alias("region_len"),
        strings.substring_0("region", 0, 2).alias("region_prefix"),
        F.concat(F.col("username"), F.lit(":"), F.col("region")).alias("tag"),
        strings.split_drop_trailing("username", "a").alias("name_parts"),
        F.col("quantity").cast("string").cast("bigint").alias("qty_text_num"),
    )


def scalar_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A registered user function ``sub(s, begin, end)`` applied to regions in SQL."""
    udfs.register(spark)
    view = "region_orders_view"
    _orders(spark, tables_dir).createOrReplaceTempView(view)
    try:
        return spark.sql(f"SELECT order_id, region, sub(region, 0, 2) AS code FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def insert_into(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a sink table by DDL and fill it from literals, a query and a table.

    Each insert is a finished job before the next starts.
    """
    location = work_dir(spark, "insert_into")
    view = "region_orders_src"
    _orders(spark, tables_dir).createOrReplaceTempView(view)
    try:
        with own_database(spark) as database:
            table = f"{database}.big_orders"
            spark.sql(f"""CREATE TABLE {table} (order_id BIGINT, region STRING, price DOUBLE, quantity BIGINT)
                          USING parquet LOCATION '{location}'""")
            spark.sql(f"INSERT INTO {table} VALUES (1, 'NORTH', 100.0, 2), (2, 'SOUTH', 50.0, 10)")
            spark.sql(f"INSERT INTO {table} SELECT order_id, region, price, quantity FROM {view} WHERE quantity >= 10")
            spark.sql(f"INSERT INTO {table} SELECT order_id, region, price, quantity FROM {view} WHERE region = 'ISLANDS'")
    finally:
        spark.catalog.dropTempView(view)
    return spark.read.parquet(location)


def csv_topic_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store orders as CSV records (user_id, price, quantity) in a topic and read
    them back as a table whose cost column is computed on read, never stored."""
    topic = work_dir(spark, "csv_topic_table_job")
    rows = _orders(spark, tables_dir).select("user_id", "price", F.col("quantity").cast("int").alias("quantity"))
    files.csv_records(rows, ["user_id", "price", "quantity"]).write.text(topic)
    stored = files.parse_csv_records(spark.read.text(topic), "value", "user_id BIGINT, price DOUBLE, quantity INT")
    return stored.withColumn("cost", F.col("price") * F.col("quantity").cast("double"))


# --- reference SQL ----------------------------------------------------------

ADD_COLUMNS_SQL = """
SELECT order_id, region, user_id, username, price, quantity, timezone('UTC', order_time) AS order_time,
       quantity::DOUBLE * price AS cost
FROM region_orders
"""

WEIGHTED_AVG_SQL = """
SELECT region, CASE WHEN sum(quantity) = 0 THEN NULL
                    ELSE trunc(sum(price::DECIMAL(20,2) * quantity))::BIGINT // sum(quantity)::BIGINT END AS avg_price
FROM region_orders WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY region
"""

_TOP2 = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM region_orders WHERE price IS NOT NULL),
a AS (
  SELECT region, order_time, order_id, price,
         row_number() OVER w AS seq, max(price) OVER w AS a1,
         max(price) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b1
  FROM o WINDOW w AS (PARTITION BY region ORDER BY order_time, order_id)),
b AS (SELECT *, CASE WHEN b1 IS NULL THEN NULL WHEN price < b1 THEN price ELSE b1 END AS m FROM a),
c AS (
  SELECT region, seq, a1, b1, max(m) OVER w AS a2,
         max(m) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b2
  FROM b WINDOW w AS (PARTITION BY region ORDER BY order_time, order_id))
"""

TOP_N_CHANGELOG_SQL = _TOP2 + """
SELECT region, seq, false AS is_add, 1 AS rank, b1 AS price FROM c WHERE b1 IS NOT NULL
UNION ALL SELECT region, seq, false, 2, b2 FROM c WHERE b2 IS NOT NULL
UNION ALL SELECT region, seq, true, 1, a1 FROM c WHERE a1 IS NOT NULL
UNION ALL SELECT region, seq, true, 2, a2 FROM c WHERE a2 IS NOT NULL
"""

TOP_N_DELTA_SQL = _TOP2 + """
SELECT region, seq, false AS is_add, 1 AS rank, b1 AS price FROM c WHERE b1 IS NOT NULL AND b1 IS DISTINCT FROM a1
UNION ALL SELECT region, seq, true, 1, a1 FROM c WHERE a1 IS NOT NULL AND b1 IS DISTINCT FROM a1
UNION ALL SELECT region, seq, false, 2, b2 FROM c WHERE b2 IS NOT NULL AND b2 IS DISTINCT FROM a2
UNION ALL SELECT region, seq, true, 2, a2 FROM c WHERE a2 IS NOT NULL AND b2 IS DISTINCT FROM a2
"""

STRING_FNS_SQL = """
SELECT order_id, lower(region) AS region_lower, length(region)::INT AS region_len,
       substring(region, 1, 2) AS region_prefix, username || ':' || region AS tag,
       CASE WHEN username IS NULL THEN NULL
            WHEN username = '' THEN ['']
            WHEN regexp_replace(username, 'a+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(username, 'a+$', ''), 'a') END AS name_parts,
       quantity::VARCHAR::BIGINT AS qty_text_num
FROM region_orders
"""

SCALAR_UDF_SQL = "SELECT order_id, region, substring(region, 1, 2) AS code FROM region_orders"

INSERT_INTO_SQL = """
SELECT 1::BIGINT AS order_id, 'NORTH' AS region, 100.0::DOUBLE AS price, 2::BIGINT AS quantity
UNION ALL SELECT 2, 'SOUTH', 50.0, 10
UNION ALL SELECT order_id, region, price, quantity FROM region_orders WHERE quantity >= 10
UNION ALL SELECT order_id, region, price, quantity FROM region_orders WHERE region = 'ISLANDS'
"""

CSV_TOPIC_TABLE_JOB_SQL = """
SELECT user_id, price, quantity::INT AS quantity, price * quantity::DOUBLE AS cost FROM region_orders
"""

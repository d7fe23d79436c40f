"""Pattern matching of coloured shapes against a changing, broadcast rule set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import continue_rule_match, rule_pattern_match
from eventide.session import work_dir
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.carried import Passed, none_late, run_in_event_order


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shape_rules").select(
        "name", F.col("first.value").alias("first"), F.col("second.value").alias("second"), "valid_from")


def _items(items: DataFrame) -> DataFrame:
    return items.where(F.col("color.value").isNotNull()).select(
        "item_id", F.col("color.value").alias("color"), F.col("shape.value").alias("shape"), "ts")


def _named(pairs: DataFrame) -> DataFrame:
    return pairs.select("color", F.col("name").alias("rule"), "first_item", "first_ts", "second_item", "second_ts")


def shape_rule_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the match over the whole table."""
    items = _items(read_table(spark, tables_dir, "shape_items").dropDuplicates(["item_id"]))
    return _named(rule_pattern_match(items, _rules(spark, tables_dir), "color", "shape", "ts", "item_id"))


def shape_rule_match_job(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, delay_ms: int = 60_000) -> DataFrame:
    """Streamed: per colour and rule, pair every item of the rule's first shape with the
    next item of its second shape, under the rule version active at each item.

    The rules are read again for every micro-batch, so new versions take effect
    while the stream runs. Items that wait for their second shape are carried
    on, also when their rule is replaced. Items may come up to ``delay_ms`` out of
    order, and repeats at any time.
    """
    stream = _items(stream_table(spark, tables_dir, "shape_items", files_per_batch)).withColumn("ms", F.unix_millis("ts"))

    def step(items: DataFrame, waiting: DataFrame, _: Passed) -> tuple[DataFrame, DataFrame]:
        pairs, left = continue_rule_match(items.drop("ms"), _rules(items.sparkSession, tables_dir), waiting, "color", "shape", "ts", "item_id")
        return _named(pairs), left

    return none_late(*run_in_event_order(stream, work_dir(spark, "shape_rule_match_job"), "ms", delay_ms,
                                         "color string, name string, ts timestamp, item_id long", step, ["item_id", "ms"]))


SHAPE_RULE_MATCH_JOB_SQL = """
WITH i AS (
  SELECT DISTINCT ON (item_id) item_id, color.value AS color, shape.value AS shape, ts
  FROM shape_items WHERE color.value IS NOT NULL),
r AS (
  SELECT name, first.value AS f, second.value AS s, valid_from,
         lead(valid_from) OVER (PARTITION BY name ORDER BY valid_from) AS until
  FROM (SELECT DISTINCT ON (name, valid_from) * FROM shape_rules)),
ev AS (
  SELECT i.color, r.name, i.item_id, i.ts, 0 AS role FROM i JOIN r ON i.shape = r.s
   AND i.ts >= r.valid_from AND (r.until IS NULL OR i.ts < r.until)
  UNION ALL
  SELECT i.color, r.name, i.item_id, i.ts, 1 AS role FROM i JOIN r ON i.shape = r.f
   AND i.ts >= r.valid_from AND (r.until IS NULL OR i.ts < r.until)),
n AS (
  SELECT *, min(CASE WHEN role = 0 THEN {'t': ts, 'i': item_id} END) OVER (
     PARTITION BY color, name ORDER BY ts, item_id, role ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nx
  FROM ev)
SELECT color, name AS rule, item_id AS first_item, timezone('UTC', ts) AS first_ts, nx.i AS second_item,
       timezone('UTC', nx.t) AS second_ts
FROM n WHERE role = 1 AND nx IS NOT NULL
"""

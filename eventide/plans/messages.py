"""Message-topic jobs over ``rate_messages``: reading, decoding, de-duplication,
routing by id to topics, keyed fan-out to folders and file tables, and
pass-through counting.

Stream jobs read the topic table as a file stream and write through the file
sink, whose commit log makes each micro-batch's files visible at its checkpoint
and never twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.json import decode_rate, encode_rate
from eventide.functions.time import millis_to_ts
from eventide.operators import transforms
from eventide.session import read_back, work_dir
from eventide.sources import files, topics
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.runner import run_until_done

READ_TASKS = 12


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rate_messages")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = topics.decode_or_quarantine(_messages(spark, tables_dir))
    return good


def _rate_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None) -> DataFrame:
    """Valid rate records ``(id, timestamp)`` as a stream of the stored table; their order does not matter here."""
    stream = stream_table(spark, tables_dir, "rate_messages", files_per_batch)
    decoded = stream.select(decode_rate(F.col("value").cast("string")).alias("_r"))
    return decoded.where("_r.ok").select("_r.id", "_r.timestamp")


def _line(id_col: str = "id", ts_col: str = "timestamp"):
    return F.concat(F.lit("("), F.col(id_col).cast("string"), F.lit(","), F.col(ts_col).cast("string"), F.lit(")"))


def topic_consumer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records from the earliest offset as text, read by more tasks than partitions."""
    return topics.as_text_records(topics.spread_reads(_messages(spark, tables_dir), READ_TASKS))


def json_codec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode each record's JSON to (id, ts) and encode it back to compact JSON."""
    m = _messages(spark, tables_dir).select("topic", "partition", "offset",
                                            decode_rate(F.col("value").cast("string")).alias("_r"))
    return m.select("topic", "partition", "offset", F.col("_r.ok").alias("ok"), F.col("_r.id").alias("id"),
                    F.col("_r.timestamp").alias("ts"),
                    F.when(F.col("_r.ok"), encode_rate("_r.id", "_r.timestamp")).alias("json"))


def message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per id: its first delivery (smallest msg_ts, then topic, partition, offset)."""
    first = _valid(spark, tables_dir).groupBy("id").agg(
        F.min(F.struct("msg_ts", "topic", "partition", "offset", "timestamp")).alias("_f"))
    return first.select("id", "_f.timestamp", "_f.topic", "_f.partition", "_f.offset", "_f.msg_ts")


def topic_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route valid records by id parity to topics with their own payloads;
    records that fail to parse go to a quarantine with their coordinates.

    Without a broker the topics are folders, one per topic; the returned rows
    are what was written, read back.
    """
    root = work_dir(spark, "topic_split_job")
    good, bad = topics.decode_or_quarantine(_messages(spark, tables_dir))
    bad.write.parquet(f"{root}/quarantine")
    routed = topics.route_by_parity(good, F.col("id"), F.col("timestamp"))
    routed.write.partitionBy("topic").parquet(f"{root}/topics")
    return read_back(spark, f"{root}/topics", routed.schema).select("topic", "key", "value")


def split_by_key_text_job(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream valid records as '(ID,TS)' lines into one folder per bucket (id mod 10)."""
    root = work_dir(spark, "split_by_key_text_job")
    rates = _rate_stream(spark, tables_dir, files_per_batch)
    lines = rates.select(F.pmod("id", F.lit(10)).alias("bucket"), _line().alias("value"))
    run_until_done(files.stream_to_folders(lines, f"{root}/out", f"{root}/checkpoint", "text", ["bucket"]))
    back = read_back(spark, f"{root}/out", "value string, bucket string", "text")
    return back.select(F.col("bucket").cast("int"), F.col("value").alias("line"))


def split_by_key_parquet_job(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream valid records as Parquet (id, timestamp) into one folder per bucket;
    files are committed at each checkpoint."""
    root = work_dir(spark, "split_by_key_parquet_job")
    rates = _rate_stream(spark, tables_dir, files_per_batch).withColumn("bucket", F.pmod("id", F.lit(10)))
    run_until_done(files.stream_to_folders(rates, f"{root}/out", f"{root}/checkpoint", "parquet", ["bucket"]))
    back = read_back(spark, f"{root}/out", rates.schema)
    return back.select(F.col("bucket").cast("int"), "id", "timestamp")


def split_by_key_schemas_job(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Fan records out by bucket with a per-bucket schema, as text and as Parquet.

    Text: even buckets '(ID,TS)', odd buckets 'ID'. Parquet: even buckets
    (id, timestamp), odd buckets (id, timestamp, flag = id mod 2). Each
    micro-batch is written through routes under one root per format; the
    Parquet form is returned.
    """
    root = work_dir(spark, "split_by_key_schemas_job")
    rates = _rate_stream(spark, tables_dir, files_per_batch).withColumn("bucket", F.pmod("id", F.lit(10)))
    even = F.pmod("bucket", F.lit(2)) == 0
    text_routes = [(even, [_line().alias("value")]), (~even, [F.col("id").cast("string").alias("value")])]
    parquet_routes = [(even, [F.col("id"), F.col("timestamp")]),
                      (~even, [F.col("id"), F.col("timestamp"), F.pmod("id", F.lit(2)).alias("flag")])]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            files.write_routes(batch, batch_id, text_routes, f"{root}/text", "text", "bucket")
            files.write_routes(batch, batch_id, parquet_routes, f"{root}/parquet", "parquet", "bucket")
        finally:
            batch.unpersist()

    run_until_done(rates.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint"))
    return read_back(spark, f"{root}/parquet", "bucket int, id int, timestamp bigint, flag int")


def rolling_text_sink_job(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None,
                          max_records_per_file: int = 1_000_000) -> DataFrame:
    """Stream valid records as '(ID,TS)' lines into hourly folders yyyy-MM-dd--HH
    (UTC hour of the record's timestamp), rolling part files by size."""
    root = work_dir(spark, "rolling_text_sink_job")
    rates = _rate_stream(spark, tables_dir, files_per_batch)
    lines = rates.select(F.date_format(millis_to_ts("timestamp"), "yyyy-MM-dd--HH").alias("folder"),
                         _line().alias("value"))
    run_until_done(files.stream_to_folders(lines, f"{root}/out", f"{root}/checkpoint", "text", ["folder"],
                                           max_records_per_file=max_records_per_file))
    back = read_back(spark, f"{root}/out", "value string, folder string", "text")
    return back.select("folder", F.col("value").alias("line"))


def csv_table_sink_job(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Insert streamed valid records into a headerless CSV file table created by
    DDL (event INT, timestamp BIGINT), then read the table back."""
    root = work_dir(spark, "csv_table_sink_job")
    table = f"rate_csv_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {table} (event INT, timestamp BIGINT) USING csv "
              f"OPTIONS (header 'false') LOCATION '{root}/table'")
    rates = _rate_stream(spark, tables_dir, files_per_batch)
    view = f"{table}_source"
    rates.createOrReplaceTempView(view)
    rows = spark.sql(f"SELECT id AS event, timestamp FROM {view}")
    spark.catalog.dropTempView(view)
    run_until_done(rows.writeStream.format("csv").option("header", "false").option("path", f"{root}/table").option(
        "checkpointLocation", f"{root}/checkpoint"))
    # The table is external: its files stay, and the returned rows read them.
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    return spark.read.schema("event int, timestamp bigint").csv(f"{root}/table")


def observe_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count records as they flow unchanged into a sink, across all tasks."""
    sink = work_dir(spark, "observe_count")
    observed, obs = transforms.observe_rows(_messages(spark, tables_dir), "rows_seen")
    observed.write.parquet(sink)
    return spark.createDataFrame([(int(obs.get["rows_seen"]),)], "rows_seen bigint")


# --- reference SQL ----------------------------------------------------------

_VALID = """(
  SELECT *, (decode(value)::JSON->>'id')::BIGINT::INT AS id, (decode(value)::JSON->>'timestamp')::BIGINT AS ts
  FROM rate_messages
  WHERE json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
    AND json_type(decode(value), '$.id') IN ('BIGINT', 'UBIGINT')
    AND json_type(decode(value), '$.timestamp') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(decode(value)::JSON->>'id' AS BIGINT) BETWEEN -2147483648 AND 2147483647
    AND TRY_CAST(decode(value)::JSON->>'timestamp' AS BIGINT) IS NOT NULL)"""

TOPIC_CONSUMER_JOB_SQL = """
SELECT topic, partition, "offset", decode(key) AS key, decode(value) AS value, timezone('UTC', msg_ts) AS msg_ts
FROM rate_messages
"""

JSON_CODEC_SQL = f"""
SELECT m.topic, m.partition, m."offset", v.id IS NOT NULL AS ok, v.id, v.ts,
       CASE WHEN v.id IS NOT NULL THEN '{{"id":' || v.id || ',"timestamp":' || v.ts || '}}' END AS json
FROM rate_messages m LEFT JOIN {_VALID} v ON m.topic = v.topic AND m.partition = v.partition AND m."offset" = v."offset"
"""

MESSAGE_DEDUP_SQL = f"""
SELECT id, ts AS timestamp, topic, partition, "offset", timezone('UTC', msg_ts) AS msg_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_ts, topic, partition, "offset") AS rn FROM {_VALID})
WHERE rn = 1
"""

TOPIC_SPLIT_JOB_SQL = f"""
SELECT CASE WHEN id % 2 = 0 THEN 'test2' ELSE 'test1' END AS topic, encode(id::VARCHAR) AS key,
       CASE WHEN id % 2 = 0 THEN '{{"id":' || id || ',"timestamp":' || ts || '}}' ELSE '{{"id":' || id || '}}' END AS value
FROM {_VALID}
"""

SPLIT_BY_KEY_TEXT_JOB_SQL = f"""
SELECT ((id % 10 + 10) % 10)::INT AS bucket, '(' || id || ',' || ts || ')' AS line FROM {_VALID}
"""

SPLIT_BY_KEY_PARQUET_JOB_SQL = f"""
SELECT ((id % 10 + 10) % 10)::INT AS bucket, id, ts AS timestamp FROM {_VALID}
"""

SPLIT_BY_KEY_SCHEMAS_JOB_SQL = f"""
SELECT ((id % 10 + 10) % 10)::INT AS bucket, id, ts AS timestamp,
       CASE WHEN ((id % 10 + 10) % 10) % 2 = 1 THEN ((id % 2 + 2) % 2)::INT END AS flag
FROM {_VALID}
"""

ROLLING_TEXT_SINK_JOB_SQL = f"""
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d--%H') AS folder, '(' || id || ',' || ts || ')' AS line
FROM {_VALID}
"""

CSV_TABLE_SINK_JOB_SQL = f"SELECT id AS event, ts AS timestamp FROM {_VALID}"

OBSERVE_COUNT_SQL = "SELECT count(*) AS rows_seen FROM rate_messages"

"""Card and message jobs against their reference SQL, plus stream and codec checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck, spark_rows
from eventide.functions.json import decode_rate
from eventide.plans import cards, messages

CASES = [
    (cards.assign_event_time, cards.ASSIGN_EVENT_TIME_SQL),
    (cards.time_math_fns, cards.TIME_MATH_FNS_SQL),
    (cards.fraud_alert_job, cards.FRAUD_ALERT_JOB_SQL),
    (cards.table_aggregate_udf, cards.TABLE_AGGREGATE_UDF_SQL),
    (messages.topic_consumer_job, messages.TOPIC_CONSUMER_JOB_SQL),
    (messages.json_codec, messages.JSON_CODEC_SQL),
    (messages.message_dedup, messages.MESSAGE_DEDUP_SQL),
    (messages.topic_split_job, messages.TOPIC_SPLIT_JOB_SQL),
    (messages.split_by_key_text_job, messages.SPLIT_BY_KEY_TEXT_JOB_SQL),
    (messages.split_by_key_parquet_job, messages.SPLIT_BY_KEY_PARQUET_JOB_SQL),
    (messages.split_by_key_schemas_job, messages.SPLIT_BY_KEY_SCHEMAS_JOB_SQL),
    (messages.rolling_text_sink_job, messages.ROLLING_TEXT_SINK_JOB_SQL),
    (messages.csv_table_sink_job, messages.CSV_TABLE_SINK_JOB_SQL),
    (messages.observe_count, messages.OBSERVE_COUNT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, sf):
    d = data_dir(sf)
    assert_same(fn(spark, d), duck(d).execute(sql).df())


def test_decode_edge_cases(spark):
    # Made-up message values covering each way a record can be invalid.
    values = [
        ('{"id":5,"timestamp":7}', True), ('{"timestamp":7,"id":-5,"extra":"x"}', True),
        ('{"id":"5","timestamp":7}', False), ('{"id":5.5,"timestamp":7}', False), ('{"id":5}', False),
        ('{"id":5,"timestamp":7', False), ("not json", False), ('{"id":3000000000,"timestamp":7}', False),
        ("[1,2]", False), (None, False),
    ]
    df = spark.createDataFrame(values, "v string, want boolean")
    got = df.select("want", decode_rate("v").alias("r")).collect()
    assert [r["r"]["ok"] for r in got] == [w for _, w in values]


@pytest.mark.parametrize("chunks", [1, 7])
def test_fraud_stream_equals_batch(spark, chunks):
    d = data_dir("odd")
    assert spark_rows(cards.fraud_alert_job(spark, d, chunks)) == spark_rows(cards.fraud_alerts(spark, d))


def test_assign_event_time_stream_has_watermark(spark):
    s = cards.event_time_stream(spark, data_dir("sf0.001"))
    assert s.isStreaming
    # Append mode over a windowed aggregate is only allowed with a watermark.
    agg = s.groupBy(F.window("event_time", "1 hour")).count()
    q = agg.writeStream.format("memory").queryName("tx_hourly").outputMode("append").trigger(availableNow=True).start()
    q.awaitTermination()
    assert q.exception() is None

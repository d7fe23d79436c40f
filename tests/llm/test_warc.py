"""Archives are read back as they were written, and conditions keep payloads from being read."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F

from eventide.llm.warc import SCHEMA, WarcReader, archived_pages, pack_record, page_records, read_records, register, split_http

PAGE = "<html>" + "é" * 60 + "\r\n\r\nWARC/1.1 \r\nWARC-Type: response\r\n\r\n</html>"
ROWS = [{"record_type": "response", "record_id": f"urn:x:{k}", "target_uri": f"http://a.example/{k}", "http_headers": {"Server": "s"},
         "content_type": "application/http; msgtype=response"} for k in range(3)]


def plain(row, payload):
    return gzip.decompress(pack_record(row, payload))


@pytest.mark.parametrize("pack", [
    lambda parts: b"".join(pack_record(*p) for p in parts),
    lambda parts: b"".join(plain(*p) for p in parts),
    lambda parts: gzip.compress(b"".join(plain(*p) for p in parts)),
    lambda parts: b"".join(gzip.compress(plain(*p)) for p in parts),
])
def test_every_kind_of_archive(pack):
    payloads = [PAGE.encode(), b"", bytes(range(256)) * 300]
    data = pack(list(zip(ROWS, payloads)))
    got = [(row["record_id"], split_http(row, block)) for _, row, block in read_records(io.BytesIO(data), len(data))]
    assert got == [(r["record_id"], ({":status": "HTTP/1.1 200 OK", "server": "s"}, p)) for r, p in zip(ROWS, payloads)]
    some = read_records(io.BytesIO(data), len(data), lambda row: row["record_id"] == "urn:x:1")
    assert [block is None for _, _, block in some] == [True, False, True]


def test_unwanted_payloads_are_jumped_over():
    class Counted(io.BytesIO):
        taken = 0

        def read(self, n=-1):
            found = super().read(n)
            self.taken += len(found)
            return found

    noise = b"".join(hashlib.sha256(str(k).encode()).digest() for k in range(20_000))
    data = b"".join(pack_record(r, noise) for r in ROWS)
    raw = Counted(data)
    assert len(list(read_records(raw, len(data), lambda row: False))) == 3
    assert raw.taken < len(data) / 50


def test_cut_off_archives_are_an_error():
    data = plain(ROWS[0], b"x" * 500)[:-200]
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(io.BytesIO(data), len(data)))


def test_conditions_on_header_columns_are_taken(spark):
    reader = WarcReader(spark.createDataFrame([], SCHEMA).schema, {"path": "/tmp"})
    filters = [ds.EqualTo(("record_type",), "response"), ds.GreaterThan(("offset",), 5), ds.StringContains(("target_uri",), "/1"), ds.Not(ds.IsNull(("date",)))]
    assert list(reader.pushFilters(filters)) == [filters[1], filters[3]]
    assert [reader._matches({"record_type": t, "target_uri": u}) for t, u in
            [("response", "/1"), ("response", "/2"), ("revisit", "/1"), ("response", None)]] == [True, False, False, False]


def test_pages_come_back_from_their_archives(spark, tmp_path):
    register(spark)
    pages = [(5, "http://a.example/\r\nX: y", PAGE), (3, "u", PAGE), (None, None, PAGE), (7, "u", PAGE), (8, "u", "short"), (9, "u", "short"), (10, None, None), (11, "u", "")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    df.write.parquet(f"{tmp_path}/pages.parquet")
    size, digest = len(PAGE.encode()), hashlib.sha256(PAGE.encode()).hexdigest()
    short, empty = hashlib.sha256(b"short").hexdigest(), hashlib.sha256(b"").hexdigest()
    assert {tuple(r) for r in archived_pages(spark, str(tmp_path)).collect()} == {
        (3, size, digest, "response", None), *((k, size, digest, "revisit", 3) for k in (5, 7, None)),
        (8, 5, short, "response", None), (9, 5, short, "response", None), (10, 0, empty, "response", None), (11, 0, empty, "response", None)}

    page_records(df).repartition(3).write.format("warc").mode("append").option("fileBytes", 1).save(f"{tmp_path}/out")
    whole = spark.read.format("warc").option("partitionBytes", 400).load(f"{tmp_path}/out")
    assert whole.select("file").distinct().count() == whole.count() == 8 and whole.rdd.getNumPartitions() > 1
    found = whole.where("record_type = 'response' and target_uri like 'u%'").select("record_id", F.decode("payload", "UTF-8")).collect()
    assert {tuple(r) for r in found} == {("urn:page:3", PAGE), ("urn:page:8", "short"), ("urn:page:9", "short"), ("urn:page:11", "")}
    light = spark.read.format("warc").schema("headers map<string, string>, target_uri string").load(f"{tmp_path}/out")
    assert light.where("target_uri like '%example%'").first().headers["warc-profile"].endswith("identical-payload-digest")
    with pytest.raises(Exception, match="not replaced"):
        df.select(F.lit("x").alias("record_id")).write.format("warc").mode("overwrite").save(f"{tmp_path}/out")


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []

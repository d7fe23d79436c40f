"""Web archives (WARC) as a Spark data source, and the archiving of pages.

``register(spark)`` makes the format ``warc`` known::

    spark.read.format("warc").load(folder).where("record_type = 'response'")
    spark.read.format("warc").schema("target_uri string, http_headers map<string, string>").load(folder)

Every record's headers are read first. Conditions on header columns decide at
once whether the record is wanted, and its payload is neither read nor decoded
if it is not, or if the schema has no payload. Archives written here store the
length of each compressed record, as the format allows, so that readers jump
over what they don't want; in others it is inflated and thrown away.
"""

from __future__ import annotations

import gzip
import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.session import stored, work_dir
from eventide.sources.tables import read_table

# Columns and the header fields that they stand for.
FIELDS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "date": "WARC-Date", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "content_type": "Content-Type",
}
SCHEMA = (", ".join(f"{name} string" for name in FIELDS)
          + ", headers map<string, string>, http_headers map<string, string>, payload binary, file string, offset long")
PARTITION_BYTES = 128 << 20
FILE_BYTES = 1 << 30
LEAST_REVISITED = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A gzip header with an extra field "sl": the lengths of the compressed and of the plain record.
_SKIP = struct.Struct("<4sIBBH2sHII")
_HEAD_END = b"\r\n\r\n"


def parse_headers(lines: bytes) -> dict[str, str]:
    """Header fields by name in lower case; of a repeated field the last counts."""
    text = lines.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    pairs = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _described(headers: dict[str, str]) -> dict[str, Any]:
    row: dict[str, Any] = {column: headers.get(field.lower()) for column, field in FIELDS.items()}
    for column in ("record_id", "refers_to"):
        row[column] = row[column] and row[column].strip("<>")
    return row | {"headers": headers}


def _jumping(raw: Any, size: int, wanted: Callable) -> Iterator[tuple[int, dict, bytes | None]]:
    """Records of an archive whose members tell their length."""
    at = 0
    while at < size:
        raw.seek(at)
        start = raw.read(min(4096, size - at))
        length = _SKIP.unpack_from(start)[7]
        inflate = zlib.decompressobj(31)
        text = inflate.decompress(start[:length])
        while _HEAD_END not in text:
            more = raw.read(4096)
            if not more or inflate.eof:
                raise ValueError("a record without an end of its headers")
            text += inflate.decompress(more)
        head, _, block = text.partition(_HEAD_END)
        row = _described(parse_headers(head))
        if wanted(row):
            rest = raw.read(max(0, at + length - raw.tell()))
            block = (block + inflate.decompress(rest))[: int(row["headers"]["content-length"])]
        else:
            block = None
        yield at, row, block
        at += length


def _in_turn(stream: Any, wanted: Callable) -> Iterator[tuple[int, dict, bytes | None]]:
    """Records of any other archive; offsets count inflated bytes."""
    while True:
        at, line = stream.tell(), stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins at {at}")
        lines = [line]
        while (line := stream.readline()).strip():
            lines.append(line)
        row = _described(parse_headers(b"".join(lines)))
        length = int(row["headers"]["content-length"])
        if wanted(row):
            block = stream.read(length)
            if len(block) < length:
                raise ValueError(f"the record at {at} is cut off")
        else:
            block = None
            stream.seek(length, io.SEEK_CUR)
        yield at, row, block


def read_records(raw: Any, size: int, wanted: Callable = lambda row: True) -> Iterator[tuple[int, dict, bytes | None]]:
    """Offset, described headers and block of every record; no block where ``wanted(row)`` is false."""
    start = raw.read(_SKIP.size)
    raw.seek(0)
    if start[:2] != b"\x1f\x8b":
        return _in_turn(io.BufferedReader(raw), wanted)
    if len(start) == _SKIP.size and start[3] == 4 and _SKIP.unpack(start)[5] == b"sl":
        return _jumping(raw, size, wanted)
    return _in_turn(gzip.GzipFile(fileobj=raw), wanted)


def split_http(row: dict, block: bytes) -> tuple[dict | None, bytes]:
    """HTTP headers (with the status line as ``:status``) and payload of a record's block."""
    if not (row["content_type"] or "").replace(" ", "").startswith("application/http"):
        return None, block
    head, _, payload = block.partition(_HEAD_END)
    return {":status": head.split(b"\r\n", 1)[0].decode("latin-1"), **parse_headers(head)}, payload


def pack_record(row: dict, payload: bytes | None) -> bytes:
    """One compressed record; ``http_headers`` of the row come before its payload. Line breaks in values are encoded."""
    def lines(fields: dict) -> str:
        return "".join(f"{k}: {quote(v, safe=''.join(map(chr, range(32, 127)))) if chr(10) in v or chr(13) in v else v}\r\n"
                       for k, v in fields.items() if v is not None)

    http = row.get("http_headers")
    block = payload or b""
    if http is not None:
        http = dict(http)
        status = http.pop(":status", "HTTP/1.1 200 OK")
        block = f"{status}\r\n{lines(http)}\r\n".encode() + block
    named = {field: row.get(column) for column, field in FIELDS.items()}
    for field in ("WARC-Record-ID", "WARC-Refers-To"):
        named[field] = named[field] and f"<{named[field]}>"
    extra = {k: v for k, v in dict(row.get("headers") or {}).items() if k.lower() not in {f.lower() for f in (*named, "Content-Length")}}
    head = lines({**named, **extra, "Content-Length": str(len(block))})
    text = f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(wbits=-15)
    body = deflate.compress(text) + deflate.flush()
    length = _SKIP.size + len(body) + 8
    return (_SKIP.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, length, len(text) & 0xFFFFFFFF)
            + body + struct.pack("<II", zlib.crc32(text), len(text) & 0xFFFFFFFF))


_TESTS: dict[type, Callable[[Any, Any], bool]] = {
    ds.EqualTo: lambda found, value: found == value,
    ds.In: lambda found, value: found in value,
    ds.StringStartsWith: lambda found, value: found.startswith(value),
    ds.StringEndsWith: lambda found, value: found.endswith(value),
    ds.StringContains: lambda found, value: value in found,
    ds.IsNotNull: lambda found, _: True,
}


class WarcReader(ds.DataSourceReader):
    """Reads whole files, several small ones in one task."""

    def __init__(self, schema: StructType, options: dict) -> None:
        self.columns = schema.names
        self.path, self.partition_bytes = options["path"], int(options.get("partitionBytes", PARTITION_BYTES))
        self.tests: list[tuple[str, type, Any]] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for f in filters:
            if type(f) in _TESTS and f.attribute[0] in FIELDS:
                self.tests.append((f.attribute[0], type(f), getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[ds.InputPartition]:
        fs, path = pafs.FileSystem.from_uri(self.path)
        found = fs.get_file_info(path)
        files = [found] if found.is_file else fs.get_file_info(pafs.FileSelector(path, recursive=True))
        archives = [f for f in files if f.is_file and f.base_name[0] not in "._" and f.base_name.endswith((".warc", ".warc.gz"))]
        parts: list[list] = []
        room = 0
        for f in sorted(archives, key=lambda f: f.path):
            if f.size > room:
                parts.append([])
                room = self.partition_bytes
            parts[-1].append((f.path, f.size))
            room -= f.size
        return [ds.InputPartition(p) for p in parts] or [ds.InputPartition([])]

    def _matches(self, row: dict) -> bool:
        return all(row[column] is not None and _TESTS[kind](row[column], value) for column, kind, value in self.tests)

    def read(self, partition: ds.InputPartition) -> Iterator[tuple]:
        fs, _ = pafs.FileSystem.from_uri(self.path)
        blocks = bool({"payload", "http_headers"} & set(self.columns))
        for path, size in partition.value:
            with fs.open_input_file(path) as raw:
                for offset, row, block in read_records(raw, size, lambda row: blocks and self._matches(row)):
                    if block is None and not self._matches(row):
                        continue
                    http, payload = split_http(row, block) if block is not None else (None, None)
                    row |= {"http_headers": http, "payload": payload, "file": path, "offset": offset}
                    yield tuple(row[c] for c in self.columns)


class Written(ds.WriterCommitMessage):
    """Files that a task has finished, still under hidden names."""

    def __init__(self, files: list[str]) -> None:
        self.files = files


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes each task's records to files of its own, which appear when the whole job has succeeded."""

    def __init__(self, options: dict) -> None:
        self.path, self.file_bytes = options["path"], int(options.get("fileBytes", FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, folder = pafs.FileSystem.from_uri(self.path)
        fs.create_dir(folder)
        name, files, out = f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}", [], None
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() >= self.file_bytes:
                    if out is not None:
                        out.close()
                    files.append(f"{folder}/.{name}-{len(files)}.warc.gz")
                    out = fs.open_output_stream(files[-1], compression=None)
                out.write(pack_record({"date": now, **row}, row.get("payload")))
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list) -> None:
        fs, _ = pafs.FileSystem.from_uri(self.path)
        for path in (p for m in messages if m for p in m.files):
            folder, name = path.rsplit("/", 1)
            fs.move(path, f"{folder}/{name[1:]}")

    def abort(self, messages: list) -> None:
        fs, _ = pafs.FileSystem.from_uri(self.path)
        for path in (p for m in messages if m for p in m.files):
            fs.delete_file(path)


class WarcSource(ds.DataSource):
    """The format ``warc``: a path to a file or folder, with ``partitionBytes`` or ``fileBytes`` as options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to, not replaced")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let Spark hand conditions to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame) -> DataFrame:
    """One record per page (``page_id``, ``url``, ``html``), ready for the format ``warc``.

    Of pages with equal payloads of at least 100 bytes, that with the smallest
    ``page_id`` is a response and the others revisit it, without a payload. A
    null ``html`` is an empty payload, and a null ``page_id`` counts as the
    largest. Repeated rows of the smallest ``page_id`` are all responses.
    Other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sized = pages.select("page_id", "url", payload.alias("payload"), F.octet_length("html").alias("size"), F.sha2(payload, 256).alias("digest"))
    copies = sized.where(F.col("size") >= LEAST_REVISITED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    firsts = stored(copies.where("copies > 1 and first is not null").drop("copies"), "revisits")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.create_map(F.lit("Content-Type"), F.lit("text/html; charset=utf-8"), F.lit("Content-Length"), F.octet_length("payload").cast("string"))
    return sized.join(firsts, "digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("url").alias("target_uri"), F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(revisit, F.concat(F.lit("urn:page:"), F.col("first").cast("string"))).alias("refers_to"),
        F.when(revisit, F.create_map(F.lit("WARC-Profile"), F.lit(SAME_PAYLOAD))).alias("headers"),
        http.alias("http_headers"), F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages below the shared work folder and list what the archives hold.

    Sizes and digests come from the stored payload; for revisits, which have none, from their headers.
    """
    register(spark)
    path = work_dir(spark, "archives")
    page_records(read_table(spark, tables_dir, "pages")).write.format("warc").mode("append").save(path)
    columns = "record_type string, record_id string, refers_to string, payload_digest string, http_headers map<string, string>, payload binary"
    records = spark.read.format("warc").schema(columns).load(path)
    revisit = F.col("record_type") == "revisit"
    page = F.nullif(F.substring_index("record_id", ":", -1), F.lit("")).cast("long")
    return records.select(
        page.alias("page_id"),
        F.when(revisit, F.col("http_headers")["content-length"].cast("long")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("payload_digest", ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", F.substring_index("refers_to", ":", -1).cast("long").alias("refers_to"),
    )

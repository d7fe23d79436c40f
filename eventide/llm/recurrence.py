"""Which windows of a corpus occur more than once: the distributed part.

Documents are spread over *buckets* of a few megabytes. Three passes over the
bucketed documents find every repeated window exactly, with shuffles of one row
per anchor (see :mod:`eventide.llm.passages`) instead of one per position:

1. each bucket sends one row per distinct anchor, and learns which anchors other
   buckets have too, and whether all of them have the same text around it;
2. where the text around a shared anchor differs, each bucket sends the distinct
   windows there, and learns which of them other buckets have;
3. each bucket puts the answers together with its own repetitions.

A bucket sends a passage once however often it holds it, so a passage that a
third of all documents share gives no more rows than there are buckets. Windows
are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.passages import segments
from eventide.llm.texts import BYTE_CODES, chunks, split_words, utf8_column

BUCKET_BYTES = 8 << 20
SHARED, MIXED, WINDOW = 0, 1, 2  # kinds of answers

ANCHORS = "bucket int, anchor long, content long, first_doc long"
WINDOWS = "bucket int, key long, first_doc long"


def bucketed(docs: DataFrame, id_col: str, text_col: str, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Columns ``bucket``, ``doc_id`` and ``text``; the number of buckets follows the size of all texts."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    return rows.select(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket"), "doc_id", "text")


@dataclass
class Bucket:
    """Segments of all texts of a bucket, in order of document and position.

    ``bounds`` are the symbols before each text; ``start`` counts symbols of the
    bucket; ``windows`` has the hash of the window at every symbol.
    """

    number: int
    table: pa.Table
    ids: np.ndarray
    data: np.ndarray
    byte_bounds: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    text: np.ndarray
    windows: np.ndarray
    codes: np.ndarray  # this and the next two: of words only
    word_start: np.ndarray
    word_stop: np.ndarray


def read_bucket(table: pa.Table, window: int, gram: int, by_word: bool) -> Bucket:
    """Sort a bucket's documents by id (nulls first, then by text) and find their segments."""
    order = pc.sort_indices(table, sort_keys=[("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start")
    table = table.take(order)
    ids = pc.fill_null(table["doc_id"], -(1 << 63)).to_numpy()
    data, byte_bounds = utf8_column(table["text"])
    parts, words, bounds, offset = [], [], [np.zeros(1, dtype=np.int64)], 0
    for i, j in chunks(byte_bounds):
        piece, ends = data[byte_bounds[i] : byte_bounds[j]], byte_bounds[i : j + 1] - byte_bounds[i]
        if by_word:
            found = split_words(piece, ends)
            codes, ends = found.codes, found.bounds
            words.append((codes, found.start + byte_bounds[i], found.stop + byte_bounds[i]))
        else:
            codes = BYTE_CODES[piece]
        part = segments(codes, ends[1:], window, gram)
        hashes = np.zeros(len(codes), dtype=np.uint64)
        hashes[: len(part.windows)] = part.windows
        parts.append((part.start + offset, part.count, part.anchor, part.content, part.text + i, hashes))
        bounds.append(ends[1:] + offset)
        offset += len(codes)
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, dtype=np.int64)] * 5 + [np.zeros(0, dtype=np.uint64)]
    columns[2:4] = [c.view(np.int64) for c in columns[2:4]]
    held = [np.concatenate(c) for c in zip(*words)] if words else [np.zeros(0, dtype=np.int64)] * 3
    number = table["bucket"][0].as_py() if len(table) else 0
    return Bucket(number, table, ids, data, byte_bounds, np.concatenate(bounds), *columns, *held)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal keys together, earliest first, and where each group begins."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else order


def _positions(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All window positions of the given segments."""
    before = np.cumsum(count) - count
    return np.repeat(start - before, count) + np.arange(count.sum())


def _anchor_rows(bucket: Bucket) -> pa.Table:
    order, begins = _groups(bucket.anchor)
    content = bucket.content[order]
    uniform = np.zeros(0, dtype=bool)
    if len(begins):
        uniform = np.minimum.reduceat(content, begins) == np.maximum.reduceat(content, begins)
    first = order[begins]
    return pa.table({
        "bucket": pa.array(np.full(len(begins), bucket.number, dtype=np.int32)),
        "anchor": bucket.anchor[first],
        "content": pa.array(bucket.content[first], mask=~uniform),
        "first_doc": bucket.ids[bucket.text[first]],
    })


def _window_rows(bucket: Bucket, anchors: np.ndarray) -> pa.Table:
    held = np.isin(bucket.anchor, anchors)
    at = _positions(bucket.start[held], bucket.count[held])
    keys = bucket.windows[at].view(np.int64)
    order, begins = _groups(keys)
    first = order[begins]
    texts = np.repeat(bucket.text[held], bucket.count[held])
    return pa.table({
        "bucket": pa.array(np.full(len(begins), bucket.number, dtype=np.int32)),
        "key": keys[first],
        "first_doc": bucket.ids[texts[first]],
    })


def repeated_windows(bucket: Bucket, answers: pa.Table, later_only: bool) -> np.ndarray:
    """Positions of all windows of the bucket that occur elsewhere in the corpus;
    with ``later_only``, of those that also occur earlier."""
    kinds, keys = answers["kind"].to_numpy(), answers["key"].to_numpy()
    order, begins = _groups(bucket.anchor)
    sizes = np.diff(np.append(begins, len(order)))
    content = bucket.content[order]
    mixed = np.zeros(len(order), dtype=bool)
    if len(begins):
        mixed[order] = np.repeat(np.minimum.reduceat(content, begins) != np.maximum.reduceat(content, begins), sizes)
    mixed |= np.isin(bucket.anchor, keys[kinds == MIXED])

    def again(order: np.ndarray, begins: np.ndarray) -> np.ndarray:
        out = np.ones(len(order), dtype=bool)
        out[order[begins] if later_only else order[begins[np.diff(np.append(begins, len(order))) == 1]]] = False
        return out

    whole = ~mixed & (again(order, begins) | np.isin(bucket.anchor, keys[kinds == SHARED]))
    at = _positions(bucket.start[mixed], bucket.count[mixed])
    hashes = bucket.windows[at].view(np.int64)
    single = again(*_groups(hashes)) | np.isin(hashes, keys[kinds == WINDOW])
    return np.concatenate([_positions(bucket.start[whole], bucket.count[whole]), at[single]])


def match_anchors(rows: DataFrame, later_only: bool) -> DataFrame:
    """Answers (bucket, kind, key) to the anchors that the buckets sent."""
    same = Window.partitionBy("anchor")
    found = rows.withColumns({
        "buckets": F.count(F.lit(1)).over(same),
        "known": F.count("content").over(same),
        "least": F.min("content").over(same),
        "most": F.max("content").over(same),
        "earliest": F.min("first_doc").over(same),
    }).where("buckets > 1")
    mixed = (F.col("known") < F.col("buckets")) | (F.col("least") < F.col("most"))
    held = mixed | (F.col("first_doc") > F.col("earliest")) if later_only else F.lit(True)
    return found.where(held).select(
        "bucket", F.when(mixed, MIXED).otherwise(SHARED).alias("kind"), F.col("anchor").alias("key")
    )


def _match_windows(rows: DataFrame, later_only: bool) -> DataFrame:
    same = Window.partitionBy("key")
    found = rows.withColumns({"buckets": F.count(F.lit(1)).over(same), "earliest": F.min("first_doc").over(same)})
    held = F.col("first_doc") > F.col("earliest") if later_only else F.col("buckets") > 1
    return found.where(held).select("bucket", F.lit(WINDOW).alias("kind"), "key")


def with_repeated_windows(
    texts: DataFrame,
    window: int,
    gram: int,
    by_word: bool,
    later_only: bool,
    finish: Callable[[Bucket, np.ndarray], pa.Table],
    schema: str,
    match: Callable[[DataFrame, bool], DataFrame] = match_anchors,
) -> DataFrame:
    """Run ``finish(bucket, positions of repeated windows)`` on every bucket of ``texts``."""

    def anchors(table: pa.Table) -> pa.Table:
        return _anchor_rows(read_bucket(table, window, gram, by_word))

    def windows(table: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(asked) or not len(table):
            return _window_rows(read_bucket(table.slice(0, 0), window, gram, by_word), np.zeros(0, dtype=np.int64))
        return _window_rows(read_bucket(table, window, gram, by_word), asked["key"].to_numpy())

    def last(table: pa.Table, answers: pa.Table) -> pa.Table:
        bucket = read_bucket(table, window, gram, by_word)
        return finish(bucket, repeated_windows(bucket, answers, later_only))

    by_bucket = texts.groupBy("bucket")
    answers = match(by_bucket.applyInArrow(anchors, ANCHORS), later_only)
    mixed = answers.where(F.col("kind") == MIXED)
    sent = by_bucket.cogroup(mixed.groupBy("bucket")).applyInArrow(windows, WINDOWS)
    return by_bucket.cogroup(answers.unionByName(_match_windows(sent, later_only)).groupBy("bucket")).applyInArrow(last, schema)


def covered(bucket: Bucket, positions: np.ndarray, window: int) -> np.ndarray:
    """Which symbols of the bucket lie in a window at one of the positions."""
    steps = np.zeros(bucket.bounds[-1] + 1, dtype=np.int32)
    steps[positions] += 1
    steps[positions + window] -= 1
    return np.cumsum(steps[:-1], dtype=np.int32) > 0

"""Removal of byte passages that occur earlier in the corpus, by suffix arrays in levels.

The suffixes that start at anchors stand for all others: any two equal passages
of ``min_bytes`` have an anchor at the same place. The space of suffixes is
split by fingerprint over the tasks. Each task takes batches of suffixes as they
arrive, sorts each into a suffix array, scans it against the arrays it has, and
merges arrays of about equal size, so that it keeps a logarithmic number of
levels and moves each suffix a logarithmic number of times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.recurrence import MIXED, SHARED, Bucket, bucketed, covered, with_repeated_windows
from eventide.sources.tables import read_table

MIN_BYTES = 100
GRAM_BYTES = 50
ANSWERS = "bucket int, kind int, key long"


class SuffixLevels:
    """Sorted arrays of suffix fingerprints, each more than twice as long as the next.

    A level has for each fingerprint the text that follows (its hash, and
    whether suffixes differ there), the earliest document and the number of
    suffixes. A fingerprint can be in several levels.
    """

    KIND = np.dtype([("key", "i8"), ("content", "i8"), ("first", "i8"), ("times", "i8"), ("mixed", "?")])

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> None:
        """Take in a batch as a new array; merge arrays of about equal size."""
        fresh = self._merged(batch)
        while self.levels and len(self.levels[-1]) <= 2 * len(fresh):
            fresh = self._merged(np.concatenate([self.levels.pop(), fresh]))
        self.levels.append(fresh)

    @staticmethod
    def _merged(rows: np.ndarray) -> np.ndarray:
        if not len(rows):
            return rows
        rows = rows[np.argsort(rows["key"], kind="stable")]
        begins = np.flatnonzero(np.concatenate([[True], rows["key"][1:] != rows["key"][:-1]]))
        out = rows[begins]
        out["first"] = np.minimum.reduceat(rows["first"], begins)
        out["times"] = np.add.reduceat(rows["times"], begins)
        differ = np.minimum.reduceat(rows["content"], begins) != np.maximum.reduceat(rows["content"], begins)
        out["mixed"] = np.logical_or.reduceat(rows["mixed"], begins) | differ
        return out

    def scan(self, batch: np.ndarray) -> np.ndarray:
        """For each suffix of a batch, what all levels together know of its fingerprint."""
        out = batch.copy()
        out["times"] = 0
        for level in self.levels:
            if len(level):
                at = np.minimum(np.searchsorted(level["key"], batch["key"]), len(level) - 1)
                hit = np.flatnonzero(level["key"][at] == batch["key"])
                there = level[at[hit]]
                out["first"][hit] = np.minimum(out["first"][hit], there["first"])
                out["times"][hit] += there["times"]
                out["mixed"][hit] |= there["mixed"] | (there["content"] != batch["content"][hit])
        return out


def _match_in_levels(rows: DataFrame, later_only: bool) -> DataFrame:
    """Find the suffixes that an earlier bucket has too, one part of the suffix space per task.

    One family of levels has suffixes by their first bytes, the other by all
    text around the anchor. If all that text is in an earlier document, the
    bucket needs to know no more. Otherwise, if the first bytes go on in
    different ways, it is asked for its single windows.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, whole, held = SuffixLevels(), SuffixLevels(), []
        for batch in batches:
            rows = np.zeros(len(batch), dtype=SuffixLevels.KIND)
            rows["key"] = batch["anchor"].to_numpy()
            rows["content"] = batch["content"].fill_null(0).to_numpy(zero_copy_only=False)
            rows["mixed"] = batch["content"].is_null().to_numpy(zero_copy_only=False)
            rows["first"] = batch["first_doc"].to_numpy()
            rows["times"] = 1
            longer = rows.copy()
            longer["key"] = rows["content"]
            short.add(rows)
            whole.add(longer[~rows["mixed"]])
            held.append((batch["bucket"].to_numpy(), rows, longer))
        for buckets, rows, longer in held:
            earlier = ~rows["mixed"] & (whole.scan(longer)["first"] < rows["first"])
            found = short.scan(rows)
            kept = earlier | (found["mixed"] & (found["times"] > 1))
            yield pa.record_batch({
                "bucket": buckets[kept],
                "kind": np.where(earlier[kept], SHARED, MIXED).astype(np.int32),
                "key": rows["key"][kept],
            })

    return rows.repartition("anchor").mapInArrow(match, ANSWERS)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES, gram_bytes: int = GRAM_BYTES
) -> DataFrame:
    """Remove each byte that a passage of ``min_bytes`` covers which also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``kept`` (the bytes
    left, which can break a character) and ``removed`` (spans of bytes). A null
    text counts as empty. A null id counts as the smallest; of rows with one id,
    the one with the smaller text comes first. Other columns are ignored.
    """

    def finish(bucket: Bucket, positions: np.ndarray) -> pa.Table:
        gone = covered(bucket, positions, min_bytes)
        left = np.concatenate([[0], np.cumsum(~gone)])[bucket.bounds]
        kept = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bucket.ids), [None, pa.py_buffer(left), pa.py_buffer(bucket.data[~gone])]
        )
        edges = np.zeros(len(gone) + 1, dtype=bool)
        edges[bucket.bounds] = True
        after, before = np.append(gone, False), np.concatenate([[False], gone])
        start = np.flatnonzero(after & (~before | edges))
        stop = np.flatnonzero(before & (~after | edges))
        text = np.searchsorted(bucket.bounds, start, side="right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(start - bucket.bounds[text]), pa.array(stop - bucket.bounds[text])], names=["start", "stop"]
        )
        return pa.table({
            "doc_id": bucket.table["doc_id"],
            "n_bytes": np.diff(bucket.bounds),
            "kept": kept.cast(pa.binary()),
            "removed": pa.ListArray.from_arrays(pa.array(np.searchsorted(start, bucket.bounds), pa.int32()), spans),
        })

    return with_repeated_windows(
        bucketed(docs, id_col, text_col), min_bytes, gram_bytes, False, True, finish,
        "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, stop: long>>", _match_in_levels,
    )


def first_occurrences_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 100 bytes or more that occur earlier, as a digest."""
    out = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return out.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

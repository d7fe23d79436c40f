"""Test items that leaked into training documents, found with spaced seeds.

A seed is a mask over neighbouring words; its hash leaves the masked-out words
out of account. The three masks are chosen so that any stretch of 8 to 20 words
in which up to a fifth of the words are replaced keeps at least one hash. Hashes
that test items and documents share give places to compare word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.passages import mix
from eventide.llm.texts import chunks, split_words, utf8_column
from eventide.session import stored
from eventide.sources.tables import read_table

MASKS = ["10010111", "11110001", "111011"]
SPAN_WORDS = 20
LEAST_WORDS = 8
LEAST_EQUAL = 0.8
BLOCK_BYTES = 4 << 20  # a task holds some 30 bytes for each byte of a block
BLOCKS_AT_ONCE = 2
SLICE = 1 << 18  # pairs of equal seeds, or words to compare, that are held at a time

OVERLAPS = "doc_id long, item_id long, start long, n_equal long, n_words long"


def _masked(codes: np.ndarray, mask: str) -> np.ndarray:
    """The hashes of a mask at all positions where it fits."""
    n = max(len(codes) - len(mask) + 1, 0)
    out = np.zeros(n, dtype=np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            out = out * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
    return mix(out)


def _seeds(codes: np.ndarray) -> Iterator[np.ndarray]:
    """The hashes of each mask."""
    return (_masked(codes, mask) for mask in MASKS)


class ItemBlock:
    """A block of test items: their words and the positions of all their seeds."""

    def __init__(self, ids: pa.Array, texts: pa.Array) -> None:
        words = split_words(*utf8_column(texts), lower=True)
        self.ids, self.codes, self.bounds = ids, words.codes, words.bounds
        text = np.repeat(np.arange(len(ids)), np.diff(words.bounds))
        long_enough = np.diff(words.bounds) >= LEAST_WORDS
        self.tables = []
        for mask, seeds in zip(MASKS, _seeds(words.codes)):
            last = text[len(mask) - 1 :]
            at = np.flatnonzero((text[: len(seeds)] == last) & long_enough[last]) if len(seeds) else np.zeros(0, np.int64)
            order = np.argsort(seeds[at], kind="stable")
            # A small table turns away most seeds of documents before the search.
            shift = np.uint64(64 - max(16, (32 * len(at)).bit_length()))
            present = np.zeros(1 << int(64 - shift), dtype=bool)
            present[seeds[at] >> shift] = True
            self.tables.append((seeds[at][order], at[order], present, shift))
        # Items too short for the masks, by size: hashes of all their words.
        self.short = []
        for size in range(1, LEAST_WORDS):
            items = np.flatnonzero(np.diff(words.bounds) == size)
            if len(items):
                hashes = _masked(words.codes, "1" * size)[words.bounds[items]]
                order = np.argsort(hashes, kind="stable")
                self.short.append((size, hashes[order], items[order]))

    def copies(self, codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Exact copies of short items, in the form of ``overlaps``."""
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        for size, keys, items in self.short:
            hashes = _masked(codes, "1" * size)
            low, high = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, side="right")
            at = np.flatnonzero((high > low) & (text[: len(hashes)] == text[size - 1 :]))
            times = (high - low)[at]
            for i, j in chunks(np.concatenate([[0], np.cumsum(times)]), SLICE):
                n = times[i:j]
                spot = np.repeat(at[i:j], n)
                item = items[np.repeat(low[at[i:j]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                whole = np.full(len(spot), size)
                yield text[spot], item, spot - bounds[text[spot]], whole, whole

    def overlaps(self, codes: np.ndarray, bounds: np.ndarray, first_only: bool = False) -> Iterator[tuple[np.ndarray, ...]]:
        """Text, item, first word, equal words and compared words of each overlap, in parts of bounded size.

        With ``first_only``, a text is left alone after the part in which its first overlap is found.
        """
        spots, hits, n_spots = [], [], 0
        for (keys, places, present, shift), seeds in zip(self.tables, _seeds(codes)):
            at = np.flatnonzero(present[seeds >> shift])
            at = at[np.argsort(seeds[at], kind="stable")]
            # Per seed that both sides have: its places in the items, and the range of its places in the texts.
            shared, begin, n = np.unique(seeds[at], return_index=True, return_counts=True)
            low, high = np.searchsorted(keys, shared), np.searchsorted(keys, shared, side="right")
            times = high - low
            item_at = places[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
            hits.append(np.stack([item_at, np.repeat(begin + n_spots, times), np.repeat(n, times)]))
            spots.append(at)
            n_spots += len(at)
        spots, (item_at, begin, n) = np.concatenate(spots), np.concatenate(hits, axis=1)
        order = np.argsort(item_at, kind="stable")
        item_at, begin, n = item_at[order], begin[order], n[order]
        item = np.searchsorted(self.bounds, item_at, side="right") - 1
        done = np.zeros(len(bounds) - 1, dtype=bool)
        # All pairs of an item are in one part, so that no overlap is found twice.
        ends = np.append(np.flatnonzero(np.diff(item)) + 1, len(item)) if len(item) else []
        pairs = np.concatenate([[0], np.cumsum(n)])
        i = 0
        for k, j in enumerate(ends):
            if k + 1 < len(ends) and pairs[ends[k + 1]] - pairs[i] <= SLICE:
                continue
            laid = np.zeros((3, 0), dtype=np.int64)
            while i < j:
                stop = min(j, max(i + 1, int(np.searchsorted(pairs, pairs[i] + SLICE, side="right")) - 1))
                times = n[i:stop]
                spot = spots[np.repeat(begin[i:stop] - np.cumsum(times) + times, times) + np.arange(times.sum())]
                text = np.searchsorted(bounds, spot, side="right") - 1
                # Where the item's first word falls if the two are laid over each other.
                first = spot - np.repeat(item_at[i:stop] - self.bounds[item[i:stop]], times)
                found = np.stack([text, np.repeat(item[i:stop], times), first])[:, ~done[text]]
                laid = np.unique(np.concatenate([laid, found], axis=1), axis=1)
                i = stop
            words = np.concatenate([[0], np.cumsum(np.diff(self.bounds)[laid[1]])])
            for a, b in chunks(words, SLICE):
                part = laid[:, a:b][:, ~done[laid[0, a:b]]]
                leaked = self._compared(codes, bounds, *part)
                done[leaked[0]] = first_only
                yield leaked
            if first_only and done[np.searchsorted(bounds, spots, side="right") - 1].all():
                return

    def _compared(self, codes: np.ndarray, bounds: np.ndarray, text: np.ndarray, item: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Those of the places that are overlaps, word by word."""
        sizes = np.diff(self.bounds)[item]
        ends = np.cumsum(sizes)
        step = np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes)
        place = np.repeat(first, sizes) + step
        inside = (place >= np.repeat(bounds[text], sizes)) & (place < np.repeat(bounds[text + 1], sizes))
        equal = np.zeros(len(place), dtype=np.int64)
        equal[inside] = codes[place[inside]] == self.codes[(np.repeat(self.bounds[item], sizes) + step)[inside]]
        before = np.concatenate([[0], np.cumsum(equal)])
        span = np.repeat(np.minimum(sizes, SPAN_WORDS), sizes)
        whole = step + span <= np.repeat(sizes, sizes)
        at = np.arange(len(place))[whole]
        leaked = before[at + span[whole]] - before[at] >= LEAST_EQUAL * span[whole]
        held = np.unique(np.repeat(np.arange(len(sizes)), sizes)[whole][leaked])
        total = before[ends] - before[ends - sizes]
        return text[held], item[held], (first - bounds[text])[held], total[held], sizes[held]


def _blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[ItemBlock]:
    """The test items in blocks of bounded size, one at a time on the driver."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "") + 1
        if size >= block_bytes:
            yield ItemBlock(pa.array(ids, pa.int64()), pa.array(texts, pa.string()))
            ids, texts, size = [], [], 0
    if ids:
        yield ItemBlock(pa.array(ids, pa.int64()), pa.array(texts, pa.string()))


def _scan(column: pa.Array, items: ItemBlock, first_only: bool = False, short_items: bool = True) -> Iterator[tuple[np.ndarray, ...]]:
    data, bounds = utf8_column(column)
    for i, j in chunks(bounds):
        words = split_words(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], lower=True)
        for text, *rest in items.overlaps(words.codes, words.bounds, first_only):
            yield text + i, *rest
        for text, *rest in items.copies(words.codes, words.bounds) if short_items else ():
            yield text + i, *rest


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pairs of a document and a test item that it holds, whole or in part.

    An item has leaked if 20 words of it in a row (all, if it is shorter) stand
    in the document with at most a fifth of them replaced; A-Z count as a-z.
    Items of fewer than 8 words match only where all of their words stand in a
    row. Null and empty texts never match; repeated rows and null ids are judged
    like all others. One row per alignment of the two: ``start`` is the
    word of the document at which the item begins (negative if its beginning is
    missing), ``n_equal`` of the item's ``n_words`` are equal there.

    Each block of about ``block_bytes`` of items goes to the tasks whole and is
    held against all documents; there is no limit on the number of blocks.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    out = spark.createDataFrame([], OVERLAPS)
    for number, block in enumerate(_blocks(items, item_id_col, item_text_col, block_bytes)):
        shared = spark.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for text, item, start, equal, size in _scan(batch.column(1), shared.value):
                    yield pa.record_batch({
                        "doc_id": batch.column(0).take(pa.array(text)), "item_id": shared.value.ids.take(pa.array(item)),
                        "start": start, "n_equal": equal, "n_words": size,
                    })

        found = rows.mapInArrow(scan, OVERLAPS)
        out = found if number == 0 else out.unionByName(found)
    return out


def drop_leaked(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES, short_items: bool = False,
) -> DataFrame:
    """The documents, with all their columns, that hold none of the test items.

    Items of fewer than 8 words, which clean documents hold by chance, count
    only with ``short_items``. Documents are written between groups of
    ``BLOCKS_AT_ONCE`` blocks, so that no task holds more blocks than that.
    """
    at = docs.columns.index(text_col)
    for number, block in enumerate(_blocks(items, item_id_col, item_text_col, block_bytes)):
        if number and number % BLOCKS_AT_ONCE == 0:
            docs = stored(docs, "without_leaks")
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), dtype=bool)
                for text, *_ in _scan(batch.column(at), shared.value, True, short_items):
                    clean[text] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All places where a benchmark item stands in a document."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

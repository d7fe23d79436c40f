"""Whole columns of text as numpy arrays of bytes and words.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. These are all single bytes in UTF-8, so words
are found in the bytes of many texts at once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from eventide.llm.passages import gram_sums, mix, run_hashes

CHUNK_BYTES = 1 << 16  # temporary arrays of a chunk stay in the processor's cache

BYTE_CODES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTES = np.arange(256, dtype=np.uint8)
SPACES = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]


def utf8_column(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the bounds of each (one more
    than there are texts). A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(bounds: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes; a longer text is a range of its own."""
    first, last = 0, len(bounds) - 1
    while first < last:
        stop = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        stop = min(max(stop, first + 1), last)
        yield first, stop
        first = stop


@dataclass
class Words:
    """Words of several texts: 64-bit codes, start and end in the bytes, and the
    number of words before each text (one more than there are texts)."""

    codes: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    bounds: np.ndarray


def split_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts that lie between ``bounds`` of ``data``; ``lower`` takes A-Z as a-z."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(SPACES[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A text's end also ends its last word.
    cuts = bounds[1:-1]
    joined = inside[cuts] & inside[cuts + 1]
    begins[cuts[joined]] = True
    ends[cuts[joined]] = True
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = gram_sums((LOWER_CODES if lower else BYTE_CODES)[data])
    codes = mix(run_hashes(sums, start, stop) + (stop - start).astype(np.uint64))
    return Words(codes, start, stop, np.searchsorted(start, bounds))

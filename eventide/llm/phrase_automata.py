"""Removal of word passages that recur anywhere in the corpus, by Aho-Corasick automata.

Recurring passages are confirmed first, over the whole corpus. Then each bucket
of documents compiles the confirmed passages that it can meet into an automaton
of its own, over word numbers instead of letters, and streams all its documents
through it to locate every occurrence. An automaton is as large as the distinct
recurring text of one bucket, whatever the size of the corpus.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.passages import mix
from eventide.llm.recurrence import Bucket, bucketed, with_repeated_windows
from eventide.sources.tables import read_table

WINDOW_WORDS = 35
GRAM_WORDS = 15
BUCKET_BYTES = 6 << 20


def _passages(bucket: Bucket, positions: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of one occurrence of each distinct confirmed passage.

    A passage is a run of recurring windows that share an anchor: equal text
    anywhere else falls into equal runs.
    """
    at = np.sort(positions)
    segment = np.searchsorted(bucket.start, at, side="right")
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(segment) > 0)])) if len(at) else at
    first, last = at[new], at[np.append(new[1:], len(at)) - 1] if len(at) else at
    content = mix(mix(bucket.windows[first]) + bucket.windows[last] + (last - first).astype(np.uint64))
    _, once = np.unique(content, return_index=True)
    return first[once], last[once] + window


def _locate(bucket: Bucket, positions: np.ndarray, window: int) -> np.ndarray:
    """Which words of the bucket lie in an occurrence of a confirmed passage."""
    steps = np.zeros(bucket.bounds[-1] + 1, dtype=np.int32)
    if len(positions):
        numbers = np.unique(bucket.codes, return_inverse=True)[1].tolist()
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for start, stop in zip(*(x.tolist() for x in _passages(bucket, positions, window))):
            automaton.add_word(tuple(numbers[start:stop]), stop - start)
        automaton.make_automaton()
        for start, stop in zip(bucket.bounds[:-1].tolist(), bucket.bounds[1:].tolist()):
            if stop - start >= window:
                for last, length in automaton.iter(tuple(numbers[start:stop])):
                    steps[start + last + 1 - length] += 1
                    steps[start + last + 1] -= 1
    return np.cumsum(steps[:-1]) > 0


def _joined_words(bucket: Bucket, held: np.ndarray) -> pa.Array:
    """Per text, the words of ``held`` joined by one space."""
    start, stop = bucket.word_start[held], bucket.word_stop[held]
    before = np.concatenate([[0], np.cumsum(held)])[bucket.bounds]
    sizes = stop - start + 1  # each word with the space after it
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(start - ends[:-1], sizes) + np.arange(ends[-1])
    out = np.append(bucket.data, np.uint8(32))[at]
    out[ends[1:] - 1] = 32
    bounds = ends[before]
    # The last space of a text goes.
    keep = np.ones(len(out), dtype=bool)
    filled = bounds[1:] > bounds[:-1]
    keep[bounds[1:][filled] - 1] = False
    bounds = bounds - np.concatenate([[0], np.cumsum(filled)])
    return pa.LargeStringArray.from_buffers(len(bucket.ids), pa.py_buffer(bounds), pa.py_buffer(out[keep])).cast(pa.string())


def remove_recurring_phrases(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS, bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove each word in a run of ``window_words`` words that occurs anywhere else too.

    All occurrences go, the first included. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined
    by one space. A null text counts as empty; rows that repeat a document count
    as occurrences of their own. Other columns are ignored.
    """

    def finish(bucket: Bucket, positions: np.ndarray) -> pa.Table:
        gone = _locate(bucket, positions, window_words)
        removed = np.concatenate([[0], np.cumsum(gone)])[bucket.bounds]
        return pa.table({
            "doc_id": bucket.table["doc_id"],
            "n_words": np.diff(bucket.bounds),
            "n_removed": np.diff(removed),
            "kept": _joined_words(bucket, ~gone),
        })

    return with_repeated_windows(
        bucketed(docs, id_col, text_col, bucket_bytes), window_words, gram_words, True, False, finish,
        "doc_id long, n_words long, n_removed long, kept string",
    )


def without_recurring_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its word passages that recur in the corpus, as a digest."""
    out = remove_recurring_phrases(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

"""Removal of repeated passages against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from llm_rows import SCHEMA, make_docs, odd_texts

from eventide.llm.passages import segments
from eventide.llm.phrase_automata import remove_recurring_phrases
from eventide.llm.recurrence import bucketed
from eventide.llm.suffix_dedup import SuffixLevels, remove_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def without_earlier_bytes(docs, size):
    seen, out = set(), {}
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - size + 1):
            if data[p : p + size] in seen:
                gone[p : p + size] = b"\1" * size
            seen.add(data[p : p + size])
        spans = [(m.start(), m.end()) for m in re.finditer(b"\1+", bytes(gone))]
        out[doc_id] = (len(data), bytes(b for b, g in zip(data, gone) if not g), spans)
    return out


def without_recurring_words(docs, size):
    words = {d: WORD.findall(t or "") for d, t in docs}
    counts = Counter(tuple(w[p : p + size]) for w in words.values() for p in range(len(w) - size + 1))
    out = {}
    for doc_id, found in words.items():
        gone = [False] * len(found)
        for p in range(len(found) - size + 1):
            if counts[tuple(found[p : p + size])] > 1:
                gone[p : p + size] = [True] * size
        out[doc_id] = (len(found), sum(gone), " ".join(w for w, g in zip(found, gone) if not g))
    return out


@pytest.mark.parametrize("bucket_bytes", [8 << 20, 3_000])
def test_repeated_bytes_match_brute_force(spark, odd_texts, bucket_bytes, monkeypatch):
    monkeypatch.setattr(bucketed, "__defaults__", (bucket_bytes,))
    docs = make_docs(spark, odd_texts).withColumnRenamed("lang", "kept").withColumnRenamed("source", "bucket")
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), [tuple(s) for s in r.removed]) for r in remove_repeated_passages(docs).collect()}
    assert got == without_earlier_bytes(list(enumerate(odd_texts)), 100)


@pytest.mark.parametrize("bucket_bytes", [6 << 20, 3_000])
def test_recurring_words_match_brute_force(spark, odd_texts, bucket_bytes):
    docs = make_docs(spark, odd_texts).withColumnRenamed("lang", "kept").withColumnRenamed("source", "anchor")
    rows = remove_recurring_phrases(docs, bucket_bytes=bucket_bytes).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == without_recurring_words(list(enumerate(odd_texts)), 35)


def test_repeated_rows_and_null_ids_keep_one_row_each(spark, odd_texts):
    text = odd_texts[7]
    docs = spark.createDataFrame([(1, text, "", "", 0), (1, text, "", "", 0), (None, text, "", "", 0), (None, None, "", "", 0)], SCHEMA)
    bytes_left = sorted(len(r.kept) for r in remove_repeated_passages(docs).collect())
    assert bytes_left == [0, 0, 0, len(text.encode())]
    assert [r.kept for r in remove_recurring_phrases(docs).collect()] == [""] * 4


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(docs).collect() == []
    assert remove_recurring_phrases(docs).collect() == []


def test_segments_hold_every_window_once():
    rng = np.random.default_rng(1)
    symbols = rng.integers(1, 1 << 63, 5_000, dtype=np.uint64)
    ends = np.array([0, 700, 730, 2_000, 2_000, 5_000])
    found = segments(symbols, ends, 35, 12)
    windows = np.concatenate([np.arange(s, s + n) for s, n in zip(found.start, found.count)])
    bounds = np.concatenate([[0], ends])
    assert windows.tolist() == [p for a, b in zip(bounds[:-1], bounds[1:]) for p in range(a, b - 34)]


def test_levels_stay_few_and_know_all_suffixes():
    rng = np.random.default_rng(2)
    levels, rows = SuffixLevels(), np.zeros(4_000, dtype=SuffixLevels.KIND)
    rows["key"], rows["first"], rows["times"] = rng.integers(0, 1_500, 4_000), np.arange(4_000), 1
    rows["content"] = rows["key"] * (rows["key"] % 2) + rng.integers(0, 2, 4_000) * (rows["key"] % 2 == 0)
    for batch in np.split(rows, 100):
        levels.add(batch)
    assert len(levels.levels) <= 8
    found = levels.scan(rows)
    for anchor in range(0, 1_500, 50):
        same = rows[rows["key"] == anchor]
        seen = found[rows["key"] == anchor]
        assert set(seen["times"]) <= {len(same)}
        assert set(seen["first"]) <= {same["first"].min()} if len(same) else True
        assert set(seen["mixed"]) <= {len(set(same["content"])) > 1}

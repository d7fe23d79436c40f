"""The jobs over the stored documents, digests included, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from test_passages import WORD, without_earlier_bytes, without_recurring_words

from conftest import data_dir
from eventide.llm.decontaminate import benchmark_leaks
from eventide.llm.mixing import mixed_documents
from eventide.llm.near_duplicates import near_duplicate_documents
from eventide.llm.phrase_automata import without_recurring_phrases
from eventide.llm.quality import document_quality
from eventide.llm.secret_scan import document_secrets
from eventide.llm.sharding import document_shards
from eventide.llm.suffix_dedup import first_occurrences_only

SECRETS = {
    "assign": r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "(AKIA[A-Z0-9]+)",
    "hex": "([0-9a-f]+)",
}
LEAST = {"assign": 8, "access": 16, "hex": 32}


@pytest.fixture(scope="module")
def tables():
    return data_dir("odd")


@pytest.fixture(scope="module")
def docs(spark, tables):
    return {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_shards(spark, tables, docs):
    rows = document_shards(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    filled, homes, slots = Counter(), defaultdict(set), defaultdict(list)
    for r in rows:
        data = (docs[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data)) or docs[r.doc_id].text is None
        filled[r.shard] += r.size
        homes[docs[r.doc_id].text].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(shards) == 1 for shards in homes.values()) and set(filled) == set(range(16))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert {r.law for r in rows} == {"bytes"} and {r.grown_shard for r in rows} == {None}
    assert max(filled.values()) <= 1.1 * sum(filled.values()) / 16


def test_near_duplicates(spark, tables, docs):
    sets, holders = {}, defaultdict(list)
    for d, r in docs.items():
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(r.text or "")]
        sets[d] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        for shingle in sets[d]:
            holders[shingle].append(d)
    lowest = {d: d for d in docs}

    def root(d):
        while lowest[d] != d:
            d = lowest[d]
        return d

    for d in docs:
        for other, both in Counter(o for s in sets[d] for o in holders[s] if o < d).items():
            if 100 * both >= 85 * (len(sets[d]) + len(sets[other]) - both):
                a, b = sorted((root(d), root(other)))
                lowest[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_documents(spark, tables).collect()}
    assert got == {d: (len(sets[d]), root(d), root(d) == d) for d in docs}


def test_quality_counts(spark, tables, docs):
    rows = document_quality(spark, tables).collect()
    assert len(rows) == len(docs)
    for r in rows:
        text = docs[r.doc_id].text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = len({k + i for k, w in enumerate(windows) if times[w] > 1 for i in range(3)})
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_secrets(spark, tables, docs):
    rows = document_secrets(spark, tables).collect()
    assert len(rows) == len(docs)
    for r in rows:
        found = [(m.start(), order, m.end(), kind) for order, (kind, pattern) in enumerate(SECRETS.items())
                 for m in re.finditer(pattern, docs[r.doc_id].text or "") if len(m[1]) >= LEAST[kind]]
        spans = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]
        kinds = Counter(f[3] for f in found)
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert r.base_sha256 == digest(",".join(spans).encode())
        assert set(spans) <= set(r.spans.split(","))


def test_mixture(spark, tables, docs):
    rows = mixed_documents(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    sizes, taken, target, largest = Counter(), Counter(), {}, Counter()
    for r in rows:
        source = docs[r.doc_id].source
        assert r.size == len(WORD.findall(docs[r.doc_id].text or "")) and r.taken <= 2 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
        largest[source] = max(largest[source], r.size)
    assert all(r.source_size == sizes[docs[r.doc_id].source] for r in rows)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in sizes)


def test_repeated_passages(spark, tables, docs):
    want = without_earlier_bytes([(d, docs[d].text) for d in sorted(docs)], 100)
    got = {r.doc_id: tuple(r)[1:] for r in first_occurrences_only(spark, tables).collect()}
    assert got == {d: (n, n - len(kept), len(spans), digest(kept)) for d, (n, kept, spans) in want.items()}


def test_recurring_phrases(spark, tables, docs):
    want = without_recurring_words([(d, r.text) for d, r in docs.items()], 35)
    got = {r.doc_id: tuple(r)[1:] for r in without_recurring_phrases(spark, tables).collect()}
    assert got == {d: (n, gone, digest(kept.encode())) for d, (n, gone, kept) in want.items()}


def test_benchmark_leaks(spark):
    """Every item laid over every place of every document, word by word."""
    small = data_dir("sf0.001")
    numbers = defaultdict(lambda: len(numbers))
    lower = {c: c + 32 for c in range(65, 91)}

    def coded(text):
        return [numbers[w.translate(lower)] for w in WORD.findall(text or "")]

    items = {r.item_id: np.array(coded(r.text)) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()}
    apart = [-1] * max(map(len, items.values()))
    laid, ids, places = list(apart), [None] * len(apart), [0] * len(apart)
    for r in spark.read.parquet(f"{small}/documents.parquet").collect():
        words = coded(r.text)
        # Words before a document belong to it too, as the item may begin there.
        ids[-len(apart) :] = [r.doc_id] * len(apart)
        places[-len(apart) :] = range(-len(apart), 0)
        laid += words + apart * 2
        ids += [r.doc_id] * len(words) + [None] * 2 * len(apart)
        places += [*range(len(words))] + [0] * 2 * len(apart)
    laid, want = np.array(laid), set()
    for item, words in items.items():
        span = min(20, len(words))
        equal = np.stack([laid[k : len(laid) - len(words) + k] == w for k, w in enumerate(words)]).astype(np.int8)
        sums = np.concatenate([np.zeros((1, equal.shape[1]), np.int8), np.cumsum(equal, axis=0, dtype=np.int8)])
        for at in np.flatnonzero(((sums[span:] - sums[:-span]) >= 0.8 * span).any(axis=0)).tolist():
            want.add((ids[at], item, places[at]))
    assert want and {(r.doc_id, r.item_id, r.start) for r in benchmark_leaks(spark, small).collect()} == want

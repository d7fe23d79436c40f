"""Secrets in text: keywords by an Aho-Corasick automaton, then patterns near them.

One pass of the automaton finds the places where a secret can begin; only there
does the kind's pattern run, anchored at the keyword. Token formats that carry
their own checksum must also pass it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventide.sources.tables import read_table

# Kinds in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "checked_token"]

KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    # Prefixes of code host and package registry tokens: 30 random characters and their checksum follow.
    "checked_token": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
}
PATTERNS = {
    "assign": re.compile(
        r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "checked_token": re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{36})(?![0-9A-Za-z])"),
}
LEAST = {"assign": 8, "access": 16, "checked_token": 36}
HEX = re.compile(r"[0-9a-f]{32,}")

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
CHECKSUM_CHARS = 6

SCHEMA = "doc_id long, secrets array<struct<kind: string, start: long, stop: long>>"


def checksum_holds(token: str) -> bool:
    """Whether the last characters are the base-62 CRC-32 of those before."""
    value = 0
    for char in token[-CHECKSUM_CHARS:]:
        value = value * 62 + BASE62.index(char)
    return value == zlib.crc32(token[:-CHECKSUM_CHARS].encode())


def _automaton() -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            out.add_word(word, (kind, len(word)))
    out.make_automaton()
    return out


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start, then by kind."""
    found = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    # Only A-Z are folded, so positions stay.
    folded = text.lower() if text.isascii() else text.encode().lower().decode()
    done = dict.fromkeys(KEYWORDS, 0)
    hits = sorted((last + 1 - size, kind) for last, (kind, size) in automaton.iter(folded))
    for start, kind in hits:
        match = PATTERNS[kind].match(text, start) if start >= done[kind] else None
        if match:
            done[kind] = match.end()
            if len(match[1]) >= LEAST[kind] and (kind != "checked_token" or checksum_holds(match[1])):
                found.append((kind, start, match.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and all secrets found in its text.

    A null text counts as empty; a text without secrets gets an empty list.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            found = [
                [{"kind": k, "start": a, "stop": b} for k, a, b in find_secrets(t.as_py() or "", automaton)]
                for t in batch.column(1)
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.record_batch({"doc_id": batch.column(0), "secrets": pa.array(found, kind)})

    return docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"cast(`{text_col}` as string) text").mapInArrow(scan, SCHEMA)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of secrets of each kind and all their places, for every document."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"
    count = "cast(size(filter(secrets, s -> s.kind = '{0}')) as long) n_{0}"
    return found.selectExpr(
        "doc_id",
        *[count.format(k) for k in ("assign", "access", "hex")],
        f"sha2({listed.format("filter(secrets, s -> s.kind in ('assign', 'access', 'hex'))")}, 256) base_sha256",
        f"{listed.format('secrets')} spans",
    )

"""Quality rules that judge lines first and documents by what is left of them.

A line goes if it looks like navigation, boilerplate, shouting or symbol noise,
or belongs to a passage without any sentence in it; lines that are wrapped at
an even width are one passage. A document is rejected if it is very short, repeats
itself, or loses too much of its text with those lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.passages import gram_hashes, gram_sums, mix, run_hashes
from eventide.llm.texts import BYTE_CODES, BYTES, SPACES, Words, chunks, split_words, utf8_column
from eventide.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_LOST_SHARE = 0.5
MAX_SYMBOLS_PER_WORD = 0.25
MAX_SHOUTED_SHARE = 0.7
SENTENCE_WORDS = 8  # a line of so many words must stand in a passage that ends a sentence somewhere
MENU_WORDS, MENU_LINES = 3, 8  # so many lines in a row of so few words, without a sentence's end, are a menu
WRAPPED_SHARE = 0.75  # a line this close to its paragraph's width can run on into the next

# Phrases that mark a short line as boilerplate of a web page.
BOILERPLATE = [
    b"all rights reserved", b"accept cookies", b"cookie policy", b"enable javascript", b"lorem ipsum",
    b"privacy policy", b"sign up for our newsletter", b"skip to content", b"terms of use", b"terms of service",
]
BOILERPLATE_WORDS = 30

SYMBOLS = np.isin(BYTES, np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
CAPITALS = (BYTES >= 65) & (BYTES <= 90)
SMALL = (BYTES >= 97) & (BYTES <= 122)
CHARACTERS = np.arange(1 << 17)
# Stops, question and exclamation marks of all scripts, and the letters of Thai and Lao, which are written without stops.
SENTENCE_ENDS = np.isin(CHARACTERS, [ord(c) for c in (
    ".!?\u2026\u203c\u203d\u2047\u2048\u2049\u2e2e\u2e3c\u3002\uff61\uff0e\uff01\uff1f\ufe52\ufe56\ufe57\u037e\u0589\u055c\u055e"
    "\u061d\u061e\u061f\u06d4\u0700\u0701\u0702\u07f9\u0837\u0839\u083d\u083e\u0964\u0965\u0df4\u0f0d\u0f0e\u104a\u104b\u1362\u1367\u1368"
    "\u166e\u1735\u1736\u17d4\u17d5\u1803\u1809\u1944\u1945\u1aa8\u1aa9\u1aaa\u1aab\u1b5a\u1b5b\u1b5e\u1b5f\u1c3b\u1c3c\u1c7e\u1c7f"
    "\ua4ff\ua60e\ua60f\ua6f3\ua6f7\ua876\ua877\ua8ce\ua8cf\ua92f\ua9c8\ua9c9\uaa5d\uaa5e\uaa5f\uaaf0\uaaf1\uabeb"
)]) | ((CHARACTERS >= 0x0E01) & (CHARACTERS <= 0x0EDF))
CLOSING = np.isin(CHARACTERS, [ord(c) for c in (
    "\"')]}\u00ab\u00bb\u2018\u2019\u201a\u201b\u201c\u201d\u201e\u201f\u2039\u203a\u3009\u300b\u300d\u300f\u3011\uff02\uff07\uff09\uff3d\uff5d\uff63"
)])
FIRST_BYTES = (BYTES & 0xC0) != 0x80  # one per code point

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
QUALITY = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]
                       + [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def _characters(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points that begin at these bytes; those beyond ``CHARACTERS`` count as its last."""
    one, two, three, four = (data[np.minimum(at + k, len(data) - 1)].astype(np.int64) & (0x3F if k else 0xFF) for k in range(4))
    wide = np.where(one < 0xF0, (one & 0x0F) << 12 | two << 6 | three, (one & 0x07) << 18 | two << 12 | three << 6 | four)
    return np.minimum(np.where(one < 0x80, one, np.where(one < 0xE0, (one & 0x1F) << 6 | two, wide)), len(CHARACTERS) - 1)


def _end_sentences(data: np.ndarray, words: Words) -> np.ndarray:
    """Whether each word has a sentence's end in its last three characters, closing quotes and brackets left out."""
    place, number = np.flatnonzero(FIRST_BYTES[data]), _sums(FIRST_BYTES[data])
    first, last = number[words.start], number[words.stop] - 1
    quoted = np.arange(len(first))
    while len(quoted):
        quoted = quoted[last[quoted] > first[quoted]]
        quoted = quoted[CLOSING[_characters(data, place[last[quoted]])]]
        last[quoted] -= 1
    ended = np.zeros(len(first), dtype=bool)
    for k in range(3 if len(first) else 0):
        ended |= SENTENCE_ENDS[_characters(data, place[np.maximum(last - k, first)])]
    return ended


def _passages(text: np.ndarray, line_words: np.ndarray, width: np.ndarray, closed: np.ndarray) -> np.ndarray:
    """Number of the passage of each line: a line that is ``closed`` or much shorter than its paragraph's others ends one.

    Blank lines part paragraphs. A line of one word, such as a long address, does not widen its paragraph.
    """
    same = (text[1:] == text[:-1]) & (line_words[1:] > 0) & (line_words[:-1] > 0)
    paragraph = np.concatenate([[0], np.cumsum(~same)])[: len(text)]
    widest = np.zeros(len(text), dtype=np.int64)
    np.maximum.at(widest, paragraph, np.where(line_words > 1, width, 0))
    runs_on = same & ~closed[:-1] & (width[:-1] >= WRAPPED_SHARE * widest[paragraph[:-1]])
    return np.concatenate([[0], np.cumsum(~runs_on)])[: len(text)]


def _menus(text: np.ndarray, filled: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Lines of menus with one entry a line: many ``short`` lines in a row, blank ones left out."""
    at = np.flatnonzero(filled)
    begins = np.concatenate([[True], (text[at][1:] != text[at][:-1]) | (short[at][1:] != short[at][:-1])])[: len(at)]
    run = np.cumsum(begins) - 1
    found = np.zeros(len(text), dtype=bool)
    found[at] = short[at] & (np.bincount(run)[run] >= MENU_LINES if len(at) else False)
    return found


def _judge(data: np.ndarray, bounds: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts and verdicts for the texts between ``bounds``; start, end and verdict of their lines."""
    words = split_words(data, bounds)
    n_words = np.diff(words.bounds)
    letters, symbols = _sums(FIRST_BYTES[data] & ~SPACES[data]), _sums(SYMBOLS[data])

    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], breaks + 1]))
    start = start[start < len(data)]
    text = np.searchsorted(bounds, start, side="right") - 1
    stop = np.append(start[1:], len(data))[: len(start)]
    stop = stop - ((data[stop - 1] == 10) if len(stop) else 0)

    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, stop)
    line_words = last - first
    filled = line_words > 0
    content = mix(run_hashes(gram_sums(BYTE_CODES[data]), start, stop) + (stop - start).astype(np.uint64))
    keys = mix(content + text.astype(np.uint64))[filled]
    distinct = np.unique(keys, return_index=True)[1]
    lines = np.bincount(text[filled], minlength=len(n_words))
    duplicated = lines - np.bincount(text[filled][distinct], minlength=len(n_words))

    triples = gram_hashes(words.codes, 3)[0]
    of_text = np.repeat(np.arange(len(n_words)), n_words)
    at = np.flatnonzero(of_text[: len(triples)] == of_text[2:]) if len(triples) else np.zeros(0, dtype=np.int64)
    _, number, times = np.unique(mix(triples[at] + of_text[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = np.zeros(len(words.codes), dtype=bool)
    for step in range(3):
        again[at[times[number] > 1] + step] = True
    repeated = np.diff(_sums(again)[words.bounds])

    shouted = _sums(CAPITALS[data]), _sums(SMALL[data])
    capitals, small = (s[words.stop] - s[words.start] for s in shouted)
    loud = _sums((capitals > 1) & (small == 0))
    ends = _end_sentences(data, words)
    ended = _sums(ends)
    characters = _sums(FIRST_BYTES[data])
    closed = filled & np.append(ends, False)[last - 1]
    passage = _passages(text, line_words, characters[stop] - characters[start], closed)
    sentences = np.bincount(passage, weights=ended[last] - ended[first])[passage]
    failed = filled & (
        (symbols[stop] - symbols[start] > MAX_SYMBOLS_PER_WORD * line_words)
        | ((loud[last] - loud[first] > MAX_SHOUTED_SHARE * line_words) & (line_words >= 3))
        | ((sentences == 0) & (line_words >= SENTENCE_WORDS))
    )
    failed |= _menus(text, filled, filled & (line_words <= MENU_WORDS) & (ended[last] == ended[first]))
    lowered = data.tobytes().lower()
    for phrase in BOILERPLATE:
        found = lowered.find(phrase)
        while found >= 0:
            line = np.searchsorted(start, found, side="right") - 1
            # The texts follow one another, and a phrase must not begin in one and end in the next.
            failed[line] |= line_words[line] <= BOILERPLATE_WORDS and found + len(phrase) <= stop[line]
            found = lowered.find(phrase, found + 1)

    chars = letters[stop] - letters[start]
    word_chars = np.diff(letters[bounds])
    lost = np.bincount(text[failed], weights=chars[failed], minlength=len(n_words))
    base_failed = (n_words < MIN_WORDS) | (repeated > MAX_REPEATED_SHARE * n_words)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": np.diff(symbols[bounds]), "n_dup_lines": duplicated,
        "n_repeat_words": repeated, "base_failed": base_failed, "kept": ~base_failed & (lost <= MAX_LOST_SHARE * word_chars),
    }, start, stop, failed


def clean_lines(docs: DataFrame, text_col: str = "text", out_col: str = "quality") -> DataFrame:
    """Take failing lines out of every text and judge each document.

    Keeps all rows and columns; ``text_col`` has the lines that are left, and
    ``out_col`` (replaced if it exists) the counts over the whole text and the
    verdict ``kept``. A null text stays null, counts as empty and is rejected.
    Each row is judged by itself, so repeated rows and ids get equal verdicts.
    """
    docs = docs.drop(out_col)
    at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_column(batch.column(at))
            found: dict[str, list[np.ndarray]] = {c: [] for c in QUALITY.names}
            changed: dict[int, str] = {}
            for i, j in chunks(bounds):
                piece, ends = data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
                counts, start, stop, failed = _judge(piece, ends)
                for name, values in counts.items():
                    found[name].append(values)
                text = np.searchsorted(ends, start, side="right") - 1
                for t in np.unique(text[failed]).tolist():
                    left = np.flatnonzero((text == t) & ~failed)
                    changed[i + t] = b"\n".join(piece[a:b].tobytes() for a, b in zip(start[left], stop[left])).decode()
            texts = batch.column(at)
            if changed:
                texts = texts.to_pylist()
                for t, text in changed.items():
                    texts[t] = text
                texts = pa.array(texts, batch.column(at).type)
            verdict = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(v) if v else [], pa.bool_() if n in ("base_failed", "kept") else pa.int64())
                 for n, v in found.items()], names=QUALITY.names)
            columns = [texts if k == at else c for k, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays([*columns, verdict], names=[*batch.schema.names, out_col])

    return docs.mapInArrow(clean, T.StructType([*docs.schema.fields, T.StructField(out_col, QUALITY)]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return clean_lines(docs).select("doc_id", *[F.col(f"quality.{c}") for c in QUALITY.names])

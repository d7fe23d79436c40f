"""Content-chosen anchors for finding repeated passages in sequences of symbols.

A passage of ``window`` symbols (bytes or words) that occurs twice must be
found whatever surrounds it, without comparing every position with every other.
Each window picks the ``gram`` symbols inside it whose hash is smallest, its
*anchor*: the choice depends on the window's content alone, so equal windows
pick the same anchor at the same offset. Neighbouring windows mostly share
their anchor, so a text falls into *segments*, runs of windows with one anchor,
and only one row per segment has to travel through a shuffle.

The functions work on the joined symbols of several texts at once; no window
crosses the end of its text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_POS_BITS = 30
_POS_MASK = np.uint64((1 << _POS_BITS) - 1)
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, 1 << 17), base, dtype=np.uint64)  # grows to the longest text
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    out = values ^ (values >> np.uint64(32))
    out *= _MIX
    out ^= out >> np.uint64(29)
    return out


def gram_sums(symbols: np.ndarray) -> np.ndarray:
    """Prefix sums of ``symbol * base**position``; symbols are random 64-bit codes.

    The polynomial of any run of symbols is one subtraction and one product away.
    """
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * _power_table(_BASE, len(symbols)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the runs from ``start`` to ``stop`` of the symbols behind ``sums``."""
    return (sums[stop] - sums[start]) * _power_table(_INVERSE, len(sums))[start]


def gram_hashes(symbols: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each size, hashes of all runs of that many symbols."""
    sums, back = gram_sums(symbols), _power_table(_INVERSE, len(symbols))
    out = []
    for size in sizes:
        n = max(len(symbols) - size + 1, 0)
        out.append((sums[size : size + n] - sums[:n]) * back[:n])
    return out


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    length = 1
    while length < width:
        step = min(length, width - length)
        values = np.minimum(values[: len(values) - step], values[step:])
        length += step
    return values


@dataclass
class Segments:
    """Segments of joined texts: position of the first window, number of
    windows, hash of the anchor, hash of all that the windows cover, number of
    the text. ``windows`` has the hash of the window at every position."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    text: np.ndarray
    windows: np.ndarray


def segments(symbols: np.ndarray, ends: np.ndarray, window: int, gram: int) -> Segments:
    """Split joined texts, which end at the ascending positions ``ends``, into segments."""
    grams, windows = gram_hashes(symbols, gram, window)
    if not len(windows):
        none = np.zeros(0, dtype=np.int64)
        return Segments(none, none, none.view(np.uint64), none.view(np.uint64), none, windows)
    grams = mix(grams)
    order = grams & ~_POS_MASK
    order |= np.arange(len(grams), dtype=np.uint64)
    chosen = _sliding_min(order, window - gram + 1)
    start = np.concatenate([[0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1])
    stop = np.append(start[1:], len(windows))
    anchor = (chosen[start] & _POS_MASK).astype(np.int64)
    # Of an anchor's windows, those count that lie in the anchor's text from end to end.
    text = np.searchsorted(ends, anchor, side="right")
    start = np.maximum(start, np.concatenate([[0], ends])[text])
    stop = np.minimum(stop, ends[text] - window + 1)
    held = stop > start
    start, stop, anchor, text = start[held], stop[held], anchor[held], text[held]
    content = mix(mix(windows[start]) + windows[stop - 1] + (stop - start).astype(np.uint64))
    return Segments(start, stop - start, grams[anchor], content, text, windows)

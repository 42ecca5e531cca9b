"""Vectorised hashing of words and word windows with NumPy.

Hashes are 64-bit polynomial hashes taken from running sums, so one pass over
a text's bytes hashes every word of it, and one pass over the word hashes
hashes every window of n words. Callers that need certainty compare the words
behind equal hashes.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}

#: Bytes that separate words: space and the ASCII controls tab to carriage return.
SPACES = bytes([9, 10, 11, 12, 13, 32])


def byte_table(separators: bytes) -> np.ndarray:
    """A 256-entry table that is true for bytes belonging to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def _power(kind: str, n: int) -> np.ndarray:
    held = _powers.get(kind)
    if held is None or len(held) < n:
        held = np.full(max(n, 1 << 16), _BASE if kind == "up" else _BASE_INVERSE, dtype=np.uint64)
        held[0] = 1
        held = np.cumprod(held, dtype=np.uint64)
        if n <= 1 << 22:  # do not hold on to arrays that a single huge text asked for
            _powers[kind] = held
    return held[:n]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power("up", len(values)), out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _power("down", len(values) + 1)[starts])


def word_spans(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte offsets of the maximal runs of word bytes."""
    flags = np.zeros(len(data) + 2, dtype=np.int8)
    flags[1:-1] = in_word[data]
    edges = np.flatnonzero(np.diff(flags))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, start and end byte offsets of the words of a text."""
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_spans(data, in_word)
    return _range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends), starts, ends


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every window of ``n`` consecutive word hashes."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(len(words) - n + 1)
    return _range_hashes(words, starts, starts + n)

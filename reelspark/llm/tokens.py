"""Vectorised word hashing over Arrow string columns.

A word is a maximal run of ASCII letters (lower-cased), ASCII digits and
characters outside ASCII.  All functions work on the UTF-8 buffer of a whole
Arrow batch with numpy, so cost per word stays far below that of Python strings,
and equal words get equal hashes in every task and every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words in a shingle for every near-duplicate operator.
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 16

#: Byte -> its lower-case value + 1 for word bytes, 0 for separators.
_WORD_BYTE = np.array(
    [b + 33 if 65 <= b <= 90 else b + 1 if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0
     for b in range(256)], dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, _BLOCK)
_DOWN = _powers(_INVERSE, _BLOCK)


def _power_at(positions: np.ndarray, base: int, low: np.ndarray) -> np.ndarray:
    """``base ** position`` modulo 2**64 from two small tables."""
    high = _powers(pow(base, _BLOCK, 1 << 64), int(positions[-1] // _BLOCK) + 1 if len(positions) else 1)
    return low[positions % _BLOCK] * high[positions // _BLOCK]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column, and the byte offset of each row; nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of each word, word offset of each row, and the folded bytes."""
    folded = _WORD_BYTE[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = folded != 0
    change = inside[1:] != inside[:-1]
    # A row border inside a run of word bytes ends one word and starts another.
    inner = offsets[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(data))])
    inner = inner[inside[inner] & inside[inner + 1]]
    edges = np.flatnonzero(change)
    if len(inner):
        edges = np.sort(np.concatenate([edges, inner, inner]))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, offsets), folded


def words_from_spans(starts: np.ndarray, ends: np.ndarray, folded: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word by differences of one running sum; overwrites ``folded``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    whole = len(folded) // _BLOCK * _BLOCK
    high = _powers(pow(_BASE, _BLOCK, 1 << 64), len(folded) // _BLOCK + 1)
    if whole:
        block = folded[:whole].reshape(-1, _BLOCK)
        block *= _UP
        block *= high[:len(block), None]
    folded[whole:] *= _UP[:len(folded) - whole] * high[-1]
    total = np.zeros(len(folded) + 1, dtype=np.uint64)
    np.cumsum(folded, out=total[1:])
    return mix((total[ends] - total[starts]) * _power_at(starts, _INVERSE, _DOWN))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a string column, and the word offset of each row."""
    data, offsets = text_buffer(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends, rows, folded = word_spans(data, offsets)
    return words_from_spans(starts, ends, folded), rows


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of each run of ``size`` words of one text; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n]
    return mix(out)


def span_hashes(words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each run of words from ``first`` (ascending) to before ``end``, of any length."""
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _power_at(np.arange(len(words)), _BASE, _UP), out=total[1:])
    return mix((total[end] - total[first]) * _power_at(first, _INVERSE, _DOWN))

"""Word and shingle hashes of whole Arrow batches of texts.

Words are runs of bytes other than ``\\x20`` and ``\\x09``-``\\x0D``; ``A``-``Z``
count as lower case, other letters as they are. All words of a batch are hashed
by a handful of numpy passes, not by a Python loop over words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_BREAKS = b" \t\n\x0b\x0c\r"
PIECE_BYTES = 1 << 21  # bytes hashed at once, which bounds the temporary arrays

_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(WORD_BREAKS)] = True
_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_CODE[65:91] = _CODE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of consecutive rows; row ``i`` owns words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # byte positions in ``data``
    ends: np.ndarray
    data: np.ndarray


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the row offsets in them; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(offsets):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _powers(length: int) -> np.ndarray:
    out = np.full(length, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_words(column: pa.Array) -> Words:
    """The words of every text, in order, as 64-bit hashes."""
    data, offsets = utf8_bytes(column)
    inside = ~_BREAK[data]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    edge = np.ones(len(data) + 1, dtype=bool)  # True where no word continues from the left
    edge[1:-1] = ~inside[:-1]
    edge[rows] = True
    starts = np.flatnonzero(inside & edge[:-1])
    edge[1:-1] = ~inside[1:]
    edge[rows] = True
    ends = np.flatnonzero(inside & edge[1:]) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    powers = _powers(int((ends - starts).max(initial=1)))
    w = 0
    while w < len(starts):
        until = max(w + 1, int(np.searchsorted(ends, starts[w] + PIECE_BYTES)))
        lengths = ends[w:until] - starts[w:until]
        at = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
        piece = slice(starts[w], ends[until - 1])
        values = _CODE[data[piece][inside[piece]]] * powers[place]
        hashes[w:until] = scramble(np.add.reduceat(values, at))
        w = until
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each row's sorted distinct hashes of ``size`` consecutive words.

    A row with fewer words has its whole sequence as one shingle; a row
    without words has none.
    """
    h, first = words.hashes, words.first
    joined = h.copy()
    for step in range(1, size):
        joined[:-step or None] = scramble(joined[:-step or None] * _BASE + h[step:])
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(joined[a:b - size + 1]))
        elif b > a:
            whole = h[a:a + 1]
            for k in range(a + 1, b):
                whole = scramble(whole * _BASE + h[k:k + 1])
            out.append(whole)
        else:
            out.append(h[:0])
    return out

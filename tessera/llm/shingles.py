"""Word shingles and MinHash signatures of many texts at once.

Texts are read where Arrow keeps them: one buffer of UTF-8 bytes and the offsets of
the texts in it. Every step is a numpy operation over the whole buffer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Values in a signature, of 16 bits each.
POSITIONS = 64
_SEED = 20250101


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatters the bits of 64-bit numbers, in place."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xA5CB9243F1C6B3F5)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(32)
    return x


_RNG = np.random.default_rng(_SEED)
_BYTE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_GAP = np.zeros(256, dtype=bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = _RNG.integers(0, 2**64, 3, dtype=np.uint64) | np.uint64(1)
_FACTORS = _RNG.integers(0, 2**64, POSITIONS, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each starts and the last ends; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and how many words each text has."""
    data, offsets = _buffer(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    word = ~_GAP[data]
    before = np.append(False, word[:-1])
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.nonzero(word & ~before)[0]
    after = np.append(word[1:], False)
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.nonzero(word & ~after)[0] + 1
    # The sum over a word's bytes, each times a power of its place, moved to place 0.
    sums = np.append(np.uint64(0), np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), dtype=np.uint64))
    hashes = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts]
    n = np.searchsorted(starts, offsets[1:]) - np.searchsorted(starts, offsets[:-1])
    return _mix(hashes), n


def shingle_sets(texts: pa.Array, width: int = 3) -> list[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text of fewer than ``width`` words has one shingle, the whole; a text without words none.
    """
    hashes, n = word_hashes(texts)
    ends = np.cumsum(n)
    weighted = [hashes * p for p in (_PLACES if width == 3 else np.resize(_PLACES, width) + 2 * np.arange(width, dtype=np.uint64))]
    full = max(len(hashes) - width + 1, 0)
    shingles = _mix(np.sum([w[i : i + full] for i, w in enumerate(weighted)], axis=0, dtype=np.uint64))
    sets = []
    for end, k in zip(ends, n, strict=True):
        if k >= width:
            sets.append(np.unique(shingles[end - k : end - width + 1]))
        elif k:
            whole = np.uint64(k) + np.sum([weighted[i][end - k + i] for i in range(k)], dtype=np.uint64)
            sets.append(_mix(np.array([whole], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """16 bits of the smallest hash under each of 64 hash functions; empty sets get zeros."""
    sizes = np.array([len(s) for s in sets])
    out = np.zeros((len(sets), POSITIONS), dtype=np.uint16)
    some = np.nonzero(sizes)[0]
    if len(some):
        joined = np.concatenate([sets[i] for i in some])
        starts = np.append(0, np.cumsum(sizes[some])[:-1])
        for k, factor in enumerate(_FACTORS):
            # The smallest value itself is near 0 for large sets: its bits are mixed first.
            out[some, k] = _mix(np.minimum.reduceat(joined * factor, starts)) >> np.uint64(48)
    return out

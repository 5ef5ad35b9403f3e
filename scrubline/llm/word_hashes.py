"""64-bit hashes of all words of a column of texts, by numpy over the raw bytes.

Words are what stands between ASCII white space, with A-Z as a-z.  No Python
object is made for a word, so millions a second can be hashed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that are hashed at once; a run goes on to the end of its last word.
CHUNK_BYTES = 1 << 21
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_letters = np.arange(256, dtype=np.uint64)
_letters[65:91] += np.uint64(32)
_BYTE = mix((_letters + np.uint64(1)) * _FACTOR)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _FACTOR, np.uint64)]), dtype=np.uint64)


def _hash_words(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in ``data``; a text begins at each of ``begins``."""
    letter = ~_SPACE[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    first[begins] = letter[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    kept = np.flatnonzero(letter)
    at = np.searchsorted(kept, starts)
    lengths = np.diff(np.append(at, len(kept)))
    place = np.arange(len(kept)) - np.repeat(at, lengths)
    sums = np.add.reduceat(_BYTE[data[kept]] * _powers(int(lengths.max()))[place], at)
    return starts, mix(sums + lengths.astype(np.uint64))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of every text (NULL: 0), and the hashes of all words in order."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[0] == offsets[-1]:
        return np.zeros(len(texts), np.int64), np.empty(0, np.uint64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    starts, hashes, lo = [], [], 0
    while lo < len(data):
        hi = min(len(data), lo + CHUNK_BYTES)
        while hi < len(data) and not _SPACE[data[hi]]:
            gap = np.flatnonzero(_SPACE[data[hi : hi + 4096]])
            hi = min(len(data), hi + (int(gap[0]) if len(gap) else 4096))
        own = offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, hi)]
        s, h = _hash_words(data[lo:hi], own - lo)
        starts.append(s + lo)
        hashes.append(h)
        lo = hi
    return np.diff(np.searchsorted(np.concatenate(starts), offsets)), np.concatenate(hashes)


def shingles(counts: np.ndarray, words: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles: (number per text, hashes that ascend within a text).

    A text of fewer words has its whole sequence as one shingle, and one without
    words has none.
    """
    n = len(words)
    ends = np.cumsum(counts)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.repeat(ends - counts, made) + np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made)
    length = np.repeat(np.minimum(counts, size), made)
    total = length.astype(np.uint64)
    for place in range(size):
        there = np.minimum(first + place, max(n - 1, 0))
        total = mix(total + np.where(place < length, words[there], np.uint64(0)) * _FACTOR) if n else total
    text = np.repeat(np.arange(len(counts)), made)
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    new = np.ones(len(total), bool)
    new[1:] = (text[1:] != text[:-1]) | (total[1:] != total[:-1])
    return np.bincount(text[new], minlength=len(counts)), total[new]


def slices(batches: Iterator[pa.RecordBatch], column: int, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about ``size`` bytes at most."""
    for batch in batches:
        lengths = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        lo = 0
        while lo < len(batch):
            done = lengths[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(lengths, done + size, "right")))
            yield batch.slice(lo, hi - lo)
            lo = hi

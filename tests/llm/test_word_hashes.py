"""Vectorised word hashing against plain splitting."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from scrubline.llm import word_hashes
from scrubline.llm.word_hashes import hash_words, shingles

TEXTS = [None, "", "a", " A  b\ta ", "x\x0by\x0cz", "é É a", "no-break here", "one two three four", "One two\nthree four five six one two three four five"]


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w]


def test_equal_words_have_equal_hashes(monkeypatch):
    texts = TEXTS + ["w" * 30 + f" {i} end" for i in range(50)]
    for size in (1 << 21, 7):
        monkeypatch.setattr(word_hashes, "CHUNK_BYTES", size)
        for cut in (0, 3):
            counts, hashes = hash_words(pa.array(texts)[cut:])
            plain = [words(t) for t in texts[cut:]]
            assert counts.tolist() == [len(w) for w in plain]
            flat = [w for ws in plain for w in ws]
            assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_shingles_are_distinct_runs():
    counts, hashes = shingles(*hash_words(pa.array(TEXTS)))
    plain = []
    for text in TEXTS:
        w = words(text)
        plain.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    assert counts.tolist() == [len(s) for s in plain]
    assert len(np.unique(hashes)) == len(set().union(*plain))

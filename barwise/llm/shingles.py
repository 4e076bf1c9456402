"""Hashed word shingles of documents, computed in Arrow batches."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; none for a null text."""
    return text.encode().lower().split() if text else []


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all ``width``-word shingles of a text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    mixed = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        mixed = (mixed ^ hashes[i : len(words) - span + 1 + i]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]

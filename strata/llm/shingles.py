"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """Hashes of the words met so far; starts afresh at ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different inputs stay different."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, words: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles of ``text``.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    with fewer words is one shingle; a text without words has none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(words.__getitem__, parts), np.uint64, len(parts))
    size = min(size, len(parts))
    count = len(parts) - size + 1
    value = np.full(count, size, np.uint64)
    for offset in range(size):
        value = value * _BASE + hashed[offset : offset + count]
    return np.unique(mixed(value))

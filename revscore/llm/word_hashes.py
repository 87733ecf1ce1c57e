"""Words of many texts as 64-bit hashes, computed on whole batches at once.

A word is a run of letters and digits, in lower case. Every byte beyond
ASCII counts as a letter.
"""

from __future__ import annotations

import numpy as np

LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def word_hashes(documents: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes in order, and the position where each text's words begin (and end)."""
    raw = [d.lower().encode("utf-8", "replace") for d in documents]
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    letter = LETTER[data]
    edges = np.flatnonzero(np.diff(letter, prepend=False))
    starts, lengths = edges[::2], np.diff(edges)[::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(documents) + 1, np.int64)
    first = np.cumsum(lengths) - lengths  # of each word among the letters
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), ODD, np.uint64))
    hashes = mix(np.add.reduceat((data[letter] + np.uint64(1)) * powers[place], first))
    ends = np.cumsum([0] + [len(r) + 1 for r in raw])
    return hashes, np.searchsorted(starts, ends)


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every run of ``k`` words; of all words if there are fewer."""
    if not len(words):
        return words
    k = min(k, len(words))
    total = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        total = (total + words[i:i + len(total)]) * ODD
    return mix(total)

"""Words and word hashes of texts, shared by the corpus operators.

A word is a maximal run of bytes other than space and the control characters
from tab to carriage return. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

import numpy as np
from pandas.util import hash_array


def hash_words(text: str | None, lower: bool = False) -> np.ndarray:
    """One 64-bit hash per word of a text, in order; ``lower`` folds A to Z."""
    data = (text or "").encode()
    words = (data.lower() if lower else data).split()
    return hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole text if it is shorter."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    found = words[:count]
    for i in range(1, size):
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count])
    return mix(found + np.uint64(size))

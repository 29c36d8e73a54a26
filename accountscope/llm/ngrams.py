"""Words and word n-grams of texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Bytes of letters (lower-cased), digits and all characters beyond ASCII; others separate words.
WORD_BYTES = bytes(
    i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i > 127 else 32 for i in range(256)
)


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z lower-cased; null has none."""
    return text.encode().translate(WORD_BYTES).split() if text else []


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams; fewer than n words count as one n-gram."""
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(n, len(hashes))
    grams = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        grams = mixed(grams + hashes[i:len(hashes) - width + 1 + i])
    return np.unique(grams)

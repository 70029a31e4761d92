"""Word shingles of texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x94D049BB133111EB, 0xBF58476D1CE4E5B9], dtype=np.uint64)
# Distinct words whose hashes a task remembers; beyond it the table starts anew.
_REMEMBERED = 500_000


class WordHashes(dict):
    """Hash of each word, computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    values = (values ^ (values >> np.uint64(33))) * _ODD[4]
    values = (values ^ (values >> np.uint64(29))) * _ODD[5]
    return values ^ (values >> np.uint64(32))


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case; null has none."""
    return (text or b"").lower().split()


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, in order; fewer words make one shorter run."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        total = mixed(total + hashes[i:i + count] * _ODD[i % 8])
    return total


def shingle_set(text: bytes | None, width: int, words: WordHashes) -> np.ndarray:
    """Distinct shingle hashes of a text, sorted."""
    return np.unique(runs(words.of(words_of(text)), width))

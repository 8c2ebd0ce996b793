"""Word and shingle hashing shared by the text operators: whole texts in, NumPy arrays out."""

from __future__ import annotations

import numpy as np
import xxhash

#: Distinct words remembered per worker before the memory is emptied.
REMEMBERED_WORDS = 250_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser (splitmix64), so that every output bit depends on every input bit."""
    x = values + _GOLDEN
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def known_word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word, in order."""
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def word_hashes(text: bytes | None) -> np.ndarray:
    """64-bit hash of each word of a UTF-8 text, in order.

    Words are runs of anything but ASCII white space; A-Z count as a-z. Null and blank texts have none.
    """
    return known_word_hashes(text.lower().split() if text else [])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter, non-empty text has its whole sequence as its only run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = words[: len(words) - size + 1].copy()
    for i in range(1, size):
        runs = mix(runs) + words[i: len(words) - size + 1 + i]
    return mix(runs + np.uint64(size))

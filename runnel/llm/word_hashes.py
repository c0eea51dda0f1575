"""64-bit hashes of all words of many texts, by array operations."""

from __future__ import annotations

import numpy as np

from runnel.llm.batches import SEPARATORS

BASE = 0x9E3779B97F4A7C15
GROUP_BYTES = 1 << 19


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    factors = np.full(count, base & (1 << 64) - 1, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class WordHasher:
    """Hashes words (see ``plain_words``) by differences of running sums."""

    def __init__(self):
        self.grow(GROUP_BYTES + 1)

    def grow(self, size: int) -> None:
        self.powers, self.inverse = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        """Word hashes of every text."""
        found: list[np.ndarray] = []
        group: list[bytes] = []
        size = 0
        for text in texts:
            if group and size + len(text) + 1 > GROUP_BYTES:
                found += self.hash_group(group)
                group, size = [], 0
            group.append(text)
            size += len(text) + 1
        return found + self.hash_group(group) if group else found

    def hash_group(self, texts: list[bytes]) -> list[np.ndarray]:
        joined = np.frombuffer(b" ".join([b"", *texts, b""]).translate(SEPARATORS), dtype=np.uint8)
        if len(joined) > len(self.powers):
            self.grow(2 * len(joined))
        is_word = joined != 32
        edges = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum(joined * self.powers[:len(joined)], dtype=np.uint64)])
        hashes = mixed((sums[ends] - sums[starts]) * self.inverse[starts])
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        return np.split(hashes, np.searchsorted(starts, text_ends[:-1] + 1))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words; one for all words of a shorter text."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[k:len(words) - size + 1 + k]
    return mixed(total + np.uint64(size))

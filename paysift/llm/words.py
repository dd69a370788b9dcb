"""Words of whole texts and 64-bit hashes of them that every process computes alike."""

from __future__ import annotations

import numpy as np

#: Lower-cases A-Z and turns tab to carriage return into spaces; UTF-8 text stays valid.
SPACED = bytes(0x20 if 0x09 <= b <= 0x0D else b for b in bytes(range(256)).lower())

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
ALPHANUMERIC = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())

MULTIPLIER = 0x9E3779B97F4A7C15


def normalised(text: str | None, table: bytes) -> bytes:
    """The text's UTF-8 bytes with words in lower case between spaces; none for null."""
    return (text or "").encode("utf-8", "replace").translate(table)


def mixed(values: np.ndarray) -> np.ndarray:
    """The hashes with all their bits stirred."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class WordHasher:
    """Hashes all words of a text at once.

    A word's hash is a polynomial in its bytes: the difference of two running sums over the
    text, brought back to the word's start.
    """

    def __init__(self):
        self.letters = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        size = max(size, 2 * len(self.powers))

        def powers(base: int) -> np.ndarray:
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        self.powers, self.inverses = powers(MULTIPLIER), powers(pow(MULTIPLIER, -1, 2**64))

    def of(self, words: bytes) -> np.ndarray:
        """Hashes of the words between spaces, in order."""
        letters = np.frombuffer(words, np.uint8)
        if len(letters) >= len(self.powers):
            self._grow(len(letters) + 1)
        inside = np.zeros(len(letters) + 2, np.int8)
        inside[1:-1] = letters != 0x20
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(self.letters[letters] * self.powers[: len(letters)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words.

    Fewer words make one shingle of the whole sequence; no words make none.
    """
    if not len(hashes):
        return hashes
    width = min(size, len(hashes))
    count = len(hashes) - width + 1
    runs = np.full(count, width, np.uint64)
    for i in range(width):
        runs = runs * np.uint64(MULTIPLIER) + hashes[i : count + i]
    return np.unique(mixed(runs))

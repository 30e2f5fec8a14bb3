"""Words of UTF-8 text and 64-bit hashes of any stretch of them.

A word is a run of characters other than space and the control characters 9 to 13:
exactly what ``bytes.split`` yields on UTF-8. Hashes depend only on content, never on
the process, and agree between executors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

#: A word, for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"
#: The characters that separate words.
SEPARATORS = " \t\n\x0b\x0c\r"

_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = _inverses = np.ones(1, np.uint64)


def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base modulo 2**64 and of its inverse; kept between calls."""
    global _powers, _inverses
    while len(_powers) < n:
        step = len(_powers)
        _powers = np.concatenate([_powers, _powers * np.uint64(pow(_BASE, step, 1 << 64))])
        _inverses = np.concatenate([_inverses, _inverses * np.uint64(pow(_INVERSE, step, 1 << 64))])
    return _powers[:n], _inverses[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (splitmix64's finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(words: list[bytes]) -> np.ndarray:
    """A hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


class Stretches:
    """Hashes of stretches of a word sequence, each in constant time."""

    def __init__(self, words: np.ndarray):
        self.length = len(words)
        up, self._down = _powers_upto(self.length + 1)
        self._sums = np.zeros(self.length + 1, np.uint64)
        np.cumsum(words * up[:-1], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of every ``size`` consecutive words; empty when there are fewer."""
        n = max(0, self.length - size + 1)
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n] + np.uint64(size)) if n else self._sums[:0]


def repeated(values: np.ndarray) -> np.ndarray:
    """The values that occur more than once, each at least once, in ascending order."""
    ordered = np.sort(values)
    return ordered[1:][ordered[1:] == ordered[:-1]]


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in a window of ``size`` at one of the distinct ``starts``."""
    change = np.zeros(length + 1, np.int64)
    change[starts] += 1
    change[starts + size] -= 1
    return np.cumsum(change[:-1]) > 0


def utf8(column: pa.Array) -> list[bytes | None]:
    """The values of an Arrow string column as UTF-8 bytes."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()

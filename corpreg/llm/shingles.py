"""Word shingles as 64-bit hashes, computed over whole runs of texts with numpy.

Words are runs of bytes other than blanks (space, tab, line feed, vertical tab,
form feed, carriage return), with A-Z lower-cased and nothing else changed.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a one-to-one function."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


# A random-looking value for each byte, and one odd factor for each place.
_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
_STEP = _U(0xD1342543DE82EF95)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(max(n, 1), _STEP, dtype=_U))


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's words in order, as hashes."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = ~_BLANK[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    ends = np.cumsum([len(t) + 1 for t in texts])
    if not len(starts):
        return [np.empty(0, _U)] * len(texts)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    value = _BYTE[_LOWER[data[starts[0]:]]] * _powers(int(lengths.max()))[place]
    value[~inside[starts[0]:]] = 0
    words = mix(np.add.reduceat(value, starts - starts[0]))
    return np.split(words, np.searchsorted(starts, ends[:-1]))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, sorted.

    A shorter text has its whole word sequence as one shingle, an empty text none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    factors = _powers(size)
    total = np.full(len(words) - size + 1, size, dtype=_U)
    for i in range(size):
        total += words[i:len(words) - size + 1 + i] * factors[i]
    return np.unique(mix(total))

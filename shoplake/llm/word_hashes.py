"""64-bit hashes of words, whole Arrow columns of texts at a time.

The same word has the same hash in every task, so hashes can be compared
across the corpus.  Words are runs of bytes other than ASCII white space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES_AT_ONCE = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    """A random value for each byte: 0 for white space, and with ``lower``
    the same for a letter from A to Z and its lower-case form."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    values[_IS_SPACE] = 0
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_places = mix(np.arange(1, 1025, dtype=np.uint64)) | np.uint64(1)


def _place_factors(count: int) -> np.ndarray:
    """An odd factor for each place in a word."""
    global _places
    if count > len(_places):
        _places = mix(np.arange(1, 2 * count + 1, dtype=np.uint64)) | np.uint64(1)
    return _places


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of strings, one text behind the other, and
    where each begins.  A null text counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def word_starts(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, given which bytes are inside one, and each text's
    bounds in that list."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(inside)]
    begins[edges] |= inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column of strings, and each text's bounds:
    text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``.
    A null text has none.  No hash is 0."""
    data, offsets = text_bytes(texts)
    starts, bounds = word_starts(~_IS_SPACE[data], offsets)
    hashes = np.empty(len(starts), np.uint64)
    ends = np.append(starts[1:], len(data))
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BYTES_AT_ONCE, "right")))
        here = starts[first:last]
        sizes = ends[first:last] - here
        places = np.arange(here[0], ends[last - 1]) - np.repeat(here, sizes)
        values = _VALUES[lower][data[here[0]:ends[last - 1]]] * _place_factors(int(sizes.max()))[places]
        hashes[first:last] = mix(np.add.reduceat(values, here - here[0]))
        first = last
    hashes[hashes == 0] = 1
    return hashes, bounds


def hash_runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive words, from every start."""
    count = max(0, len(words) - width + 1)
    total = np.full(count, width, np.uint64)
    for place in range(width):
        total = mix(total * _ODD + words[place:place + count])
    return total

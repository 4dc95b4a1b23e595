"""Words of whole Arrow text columns as 64-bit codes, without a Python object for each word.

A word's code is a polynomial over its bytes modulo 2**64 with random byte values, so
running sums over a column give the codes of all its words.  Equal words have
equal codes; two different words agree with a chance of about 2**-62.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of a text that are summed at a time, which bounds the memory for a very long one.
PART_BYTES = 1 << 22


class Words(NamedTuple):
    """``codes[i]`` is the word at bytes ``starts[i]:ends[i]``; document d has words ``bounds[d]:bounds[d + 1]``."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    values: np.ndarray

    def beginnings(self, size: int) -> np.ndarray:
        """Codes of the words' first ``size`` bytes; a shorter word's own code."""
        return span_codes(self.data, self.starts, np.minimum(self.starts + size, self.ends), self.values)

    def texts(self, places: np.ndarray) -> pa.Array:
        """The words at ``places`` as strings, with A-Z as a-z."""
        sizes = self.ends[places] - self.starts[places]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[places] - ends + sizes, sizes) + np.arange(sizes.sum())
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[self.data[at]])])


def byte_values(separators: set[int]) -> np.ndarray:
    """A random odd value for each byte, the same for A-Z as for a-z; 0 for separators."""
    values = np.random.default_rng(7).integers(1 << 62, (1 << 64) - 1, 256, np.uint64) | np.uint64(1)
    values[65:91] = values[97:123]
    values[sorted(separators)] = 0
    return values


SPACES = {0x20, *range(0x09, 0x0E)}
#: Words are runs of anything but white space, with A-Z as a-z.
SPACED = byte_values(SPACES)
#: Words are runs of letters, digits and all bytes from 0x80, with A-Z as a-z.
PLAIN = byte_values({b for b in range(128) if not chr(b).isalnum()})
_EXACT = np.random.default_rng(8).integers(1 << 62, (1 << 64) - 1, 256, np.uint64) | np.uint64(1)


def _power(which: int, n: int) -> np.ndarray:
    """1, f, f**2, ... modulo 2**64, kept for the next call."""
    if len(_powers[which]) < n:
        steps = np.full(max(n, 1 << 20), (_FACTOR, _INVERSE)[which], np.uint64)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which][:n]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes evenly."""
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(29))


def span_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A code for each ``data[start:end]`` from its bytes' ``values``; the spans ascend and don't overlap."""
    codes = np.zeros(len(starts), np.uint64)
    for a in range(0, len(data), PART_BYTES):
        part = data[a:a + PART_BYTES]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * _power(0, len(part)), out=sums[1:])
        i, k = np.searchsorted(ends, a, "right"), np.searchsorted(starts, a + len(part))
        if i < k:
            first, last = np.maximum(starts[i:k] - a, 0), np.minimum(ends[i:k] - a, len(part))
            own = (sums[last] - sums[first]) * _power(1, len(part) + 1)[first]
            own[:1] *= np.uint64(pow(_FACTOR, max(0, a - int(starts[i])), 1 << 64))  # it may have begun in an earlier part
            codes[i:k] += own
    return mixed(codes)


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to A-Z, a-z or U+00C0 to U+00FF."""
    inside = (_LOWER[data] >= 97) & (_LOWER[data] <= 122)
    lead = np.flatnonzero(data == 0xC3)
    inside[lead] = inside[lead + 1] = True
    return inside


def split_words(texts: pa.Array, values: np.ndarray = SPACED, letters: Callable[[np.ndarray], np.ndarray] | None = None) -> Words:
    """The words of each text; null has none.

    Words are runs of bytes that have a value, or of those that ``letters`` finds among all bytes.
    """
    texts = texts.cast(pa.large_string())
    _, ends, chars = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(chars or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = (values != 0)[data] if letters is None else letters(data)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(span_codes(data, starts, stops, values), starts, stops, np.searchsorted(starts, offsets), data, offsets, values)


def exact_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A code for each ``data[start:end]``, in which every byte counts as it is."""
    return span_codes(data, starts, ends, _EXACT)


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for each run of ``size`` consecutive words."""
    total = np.full(max(0, len(codes) - size + 1), size, np.uint64)
    for i in range(size):
        total = (total + codes[i:len(codes) - size + 1 + i]) * np.uint64(_FACTOR)
        total ^= total >> np.uint64(32)
    return total

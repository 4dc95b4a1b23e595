"""Simple-8b coding of integers: as many as fit into each 64-bit word.

A word's top four bits select how many integers it holds and how wide they are; the
other 60 bits hold them, first one lowest.  Selector 0 is an escape for an integer of
more than 60 bits: its word holds a place in a list of such integers.  A word never
crosses a block of ``BLOCK`` integers, so with each block's end every word can be
decoded at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 1024
#: Integers in a word, by selector; each has 60 // n bits.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_BITS = np.array([60, *(60 // COUNTS[1:])])
_WIDTH_OF = np.array([int(x).bit_length() for x in range(1 << 16)], np.uint8)


class Coded(NamedTuple):
    words: np.ndarray  # uint64
    block_ends: np.ndarray  # int64: words up to each block's end
    escapes: np.ndarray  # uint64: integers of more than 60 bits


def _widths(values: np.ndarray) -> np.ndarray:
    if not len(values) or values.max() < 1 << 16:
        return _WIDTH_OF[values.astype(np.int64)]
    return np.searchsorted(np.uint64(1) << np.arange(64, dtype=np.uint64), values, side="right").astype(np.uint8)


def encode(values: np.ndarray) -> Coded:
    """Code unsigned 64-bit integers; each word takes the most that fit."""
    values = values.astype(np.uint64)
    blocks = -(-len(values) // BLOCK)
    reach = BLOCK + int(COUNTS.max())
    grid = np.zeros((blocks, reach), np.uint64)
    escapes = np.flatnonzero(values >> np.uint64(60))
    plain = values.copy()
    plain[escapes] = np.arange(len(escapes), dtype=np.uint64)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[:len(values)] = plain
    grid[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    width = np.zeros(grid.shape, np.uint8)
    padded = np.zeros(blocks * BLOCK, np.uint8)
    padded[:len(values)] = _widths(values)
    width[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    # The widest of the next n integers at each place, for each n of the selectors in turn.
    selector = np.zeros((blocks, BLOCK), np.uint8)
    most, n = width, 1
    for s in range(len(COUNTS) - 1, 0, -1):
        while n < COUNTS[s]:
            step = min(n, COUNTS[s] - n)
            most, n = np.maximum(most[:, :most.shape[1] - step], most[:, step:]), n + step
        selector[most[:, :BLOCK] <= _BITS[s]] = s
    length = np.full(blocks, BLOCK)
    if blocks:
        length[-1] = len(values) - (blocks - 1) * BLOCK
    # All blocks step from word to word together.
    at, rows, places = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(rows):
        places.append(rows * reach + at[rows])
        at[rows] += COUNTS[selector[rows, at[rows]]]
        rows = rows[at[rows] < length[rows]]
    starts = np.sort(np.concatenate(places)) if places else np.zeros(0, np.int64)
    used = selector[starts // reach, starts % reach]
    words, flat = used.astype(np.uint64) << np.uint64(60), grid.reshape(-1)
    for s in np.unique(used):
        own = np.flatnonzero(used == s)
        for i in range(COUNTS[s]):
            words[own] |= flat[starts[own] + i] << np.uint64(i * _BITS[s])
    return Coded(words, np.searchsorted(starts, np.arange(1, blocks + 1) * reach), values[escapes])


def decode(coded: Coded, n: int) -> np.ndarray:
    """The first ``n`` integers of ``coded``."""
    blocks, reach = len(coded.block_ends), BLOCK + int(COUNTS.max())
    selector = (coded.words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    firsts = np.concatenate([[0], coded.block_ends[:-1]]).astype(np.int64)[:blocks]
    block = np.repeat(np.arange(blocks), np.diff(np.concatenate([[0], coded.block_ends])))
    starts = block * reach + before - before[firsts][block] if len(counts) else before
    out = np.zeros(blocks * reach, np.uint64)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(_BITS[s])) - 1)
        for i in range(COUNTS[s]):
            value = (coded.words[own] >> np.uint64(i * _BITS[s])) & mask
            out[starts[own] + i] = coded.escapes[value] if s == 0 else value
    return out.reshape(blocks, reach)[:, :BLOCK].reshape(-1)[:n]

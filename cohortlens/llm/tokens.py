"""Token ids of whole texts by a ``tokenizers`` vocabulary file, with the ids of known pieces kept.

A byte-level BPE vocabulary splits a text before any lone space or line feed between two
other characters.  The pieces between such places have the same ids wherever they stand, so
only new ones go to the tokenizer.  Pieces, their ids and a text's ids are runs of NumPy
arrays; no Python object is made for a piece that is known.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from cohortlens.llm.words import exact_codes

#: Pieces kept in a process, about 30 bytes each; with more, it starts afresh.
KNOWN_PIECES = 1_000_000
#: Text whose pieces are looked up at once, and pieces that are encoded at once: the tokenizer's result takes far more memory than the ids.
_CHUNK, _BUNDLE = 1 << 20, 4096
_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21)])


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _spaces(data: np.ndarray) -> np.ndarray:
    """Bytes of white space in UTF-8 text, and of some punctuation whose bytes begin alike."""
    space = _SPACE[data]
    follow = np.append(data[1:], [0])
    for lead, second, size in ((0xC2, (0x85, 0xA0), 2), (0xE1, (0x9A,), 3), (0xE2, (0x80, 0x81), 3), (0xE3, (0x80,), 3)):
        at = np.flatnonzero(data == lead)
        at = at[np.isin(follow[at], second)]
        for i in range(size):
            space[at + i] = True
    return space


class TextEncoder:
    """Encodes texts without special tokens; their strings in a text are ordinary text."""

    def __init__(self, vocabulary: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.encode_special_tokens = True
        mark = self._ids_of(["a\n\n b"])[0]
        self.mark = mark[1] if len(mark) == 3 else None
        self._forget()

    def _forget(self) -> None:
        self.codes, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.size, self.ids = np.zeros(0, np.int32), np.zeros(0, "<u4")

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, codes: np.ndarray, pieces: list[bytes], plain: np.ndarray) -> None:
        """Keep the ids of new ``pieces``.  The ``plain`` ones are encoded in bundles, with an empty line before each."""
        plain = np.flatnonzero(plain)
        bundles = ["".join("\n\n" + pieces[i].decode() for i in plain[a:a + _BUNDLE]) for a in range(0, len(plain), _BUNDLE)]
        found = np.concatenate([np.zeros(0, "<u4"), *(np.array(self._ids_of([b])[0], "<u4") for b in bundles)])
        cuts = np.flatnonzero(found == self.mark) if self.mark is not None else plain[:0]
        if len(cuts) != len(plain):
            plain, cuts, found = plain[:0], cuts[:0], found[:0]
        other = np.setdiff1d(np.arange(len(pieces)), plain)
        ids = self._ids_of([pieces[i].decode() for i in other])
        size = np.zeros(len(pieces), np.int32)
        size[plain], size[other] = np.diff(np.append(cuts, len(found))) - 1, [len(x) for x in ids]
        first = np.zeros(len(pieces), np.int64)
        first[plain], first[other] = cuts + 1, len(found) + np.cumsum(size[other]) - size[other]
        place = np.searchsorted(self.codes, codes)
        self.first = np.insert(self.first, place, first + len(self.ids))
        self.codes, self.size = np.insert(self.codes, place, codes), np.insert(self.size, place, size)
        self.ids = np.concatenate([self.ids, found, np.array([i for x in ids for i in x], "<u4")])

    def _of_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces of ``data``, and how many each has."""
        codes, first, inverse = np.unique(exact_codes(data, starts, ends), return_index=True, return_inverse=True)
        new = np.searchsorted(self.codes, codes, "right") == np.searchsorted(self.codes, codes)
        if len(self.codes) + new.sum() > KNOWN_PIECES:
            self._forget()
            new[:] = True
        if new.any():
            own = first[new]
            self._learn(codes[new], [data[a:b].tobytes() for a, b in zip(starts[own].tolist(), ends[own].tolist())], plain[own])
        place = np.searchsorted(self.codes, codes)[inverse]
        size = self.size[place]
        at = np.repeat(self.first[place] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return self.ids[at], size

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and how many each has with it; null is empty."""
        texts = texts.cast(pa.large_string())
        _, ends, chars = texts.buffers()
        offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(chars or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        space = _spaces(data)
        cut = np.flatnonzero((data == 0x20) | (data == 0x0A))
        cut = cut[(cut > 0) & (cut < len(data) - 1)]
        begins = np.zeros(len(data) + 1, bool)
        begins[cut[~space[cut - 1] & ~space[cut + 1]]] = True
        lone = begins.copy()
        last = offsets[1:][np.diff(offsets) > 0] - 1
        begins[last] = lone[last] = False  # a space at a text's end stays with the word before it
        lone[offsets], begins[offsets] = False, True
        starts = np.flatnonzero(begins[:-1])
        stops = np.append(starts[1:], len(data))
        spaces = np.concatenate([[0], np.cumsum(space)])
        plain = lone[starts] & (spaces[stops] - spaces[starts] == 1)
        ids, sizes, at = [np.zeros(0, "<u4")], [np.zeros(0, np.int32)], 0
        while at < len(starts):
            to = max(at + 1, int(np.searchsorted(stops, starts[at] + _CHUNK, "right")))
            a, b = starts[at], stops[to - 1]
            found = self._of_pieces(data[a:b], starts[at:to] - a, stops[at:to] - a, plain[at:to])
            ids.append(found[0])
            sizes.append(found[1])
            at = to
        before = np.concatenate([[0], np.cumsum(np.concatenate(sizes), dtype=np.int64)])
        n = np.diff(before[np.searchsorted(starts, offsets)]) + 1
        out, ends = np.empty(n.sum(), "<u4"), np.cumsum(n) - 1
        inner = np.ones(len(out), bool)
        inner[ends] = False
        out[inner], out[ends] = np.concatenate(ids), end
        return out, n


def as_binary(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary value for each run of ``sizes`` ids: little-endian unsigned 32-bit integers."""
    offsets = 4 * np.concatenate([[0], np.cumsum(sizes)])
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())


@lru_cache(maxsize=1)
def encoder(vocabulary: bytes) -> TextEncoder:
    """The process's encoder for a vocabulary file's content."""
    return TextEncoder(vocabulary)


def read_vocabulary(path: str | None) -> bytes:
    """The vocabulary file's content, so that executors need no copy of the file."""
    with open(path or default_vocabulary(), "rb") as file:
        return file.read()

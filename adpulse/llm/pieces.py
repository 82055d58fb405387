"""Tokenising whole texts by way of their distinct pieces.

A text is cut at places which no token crosses, the distinct pieces of a batch are
encoded once, and their ids are put together again. Words repeat so often that this
takes a fraction of the time of encoding the texts themselves, with the same ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from .batches import text_bytes

_SPACE, _LETTER, _PUNCT, _DIGIT, _OTHER = range(5)


def _classes() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)
    for code in range(33, 127):
        kinds[code] = _LETTER if chr(code).isalpha() else _DIGIT if chr(code).isdigit() else _PUNCT
    kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
    return kinds


_KIND = _classes()


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Places that no token of a byte-level BPE vocabulary with the usual split pattern crosses:
    before white space that follows a visible ASCII character, before punctuation that follows
    an ASCII letter, and between a single line end and a letter."""
    kind = _KIND[data]
    before, after = kind[:-1], kind[1:]
    cut = (after == _SPACE) & (before != _SPACE) & (before != _OTHER)
    cut |= (after == _PUNCT) & (before == _LETTER)
    cut[1:] |= (after[1:] == _LETTER) & (data[1:-1] == 10) & (before[:-1] != _SPACE) & (before[:-1] != _OTHER)
    return np.flatnonzero(cut) + 1


def space_cuts(data: np.ndarray) -> np.ndarray:
    """Places before a space that follows anything else."""
    space = data == 32
    return np.flatnonzero(space[1:] & ~space[:-1]) + 1


def close_texts(ids: np.ndarray, ends: np.ndarray, end_id: int, begin_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with ``end_id`` after each text's own, and ``begin_id`` before them if there is one;
    and where each text's ids end then."""
    more = 1 if begin_id is None else 2
    ends = ends + more * np.arange(1, len(ends) + 1)
    closed = np.empty(len(ids) + more * len(ends), np.int32)
    own = np.ones(len(closed), bool)
    own[ends - 1] = False
    if begin_id is not None:
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
        own[starts] = False
    closed[own] = ids
    closed[ends - 1] = end_id
    if begin_id is not None:
        closed[starts] = begin_id
    return closed, ends


def distinct_pieces(texts: pa.Array, cuts: Callable[[np.ndarray], np.ndarray]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct pieces of ``texts``, which of them each piece is, and how many pieces there are
    up to each text's end."""
    data, starts = text_bytes(texts)
    if not len(data):
        return [], np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    edges = np.zeros(len(data) + 1, bool)
    edges[cuts(data)] = True
    edges[starts] = True
    edges = np.flatnonzero(edges)
    found = pa.Array.from_buffers(pa.large_string(), len(edges) - 1,
                                  [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
    return found.dictionary.to_pylist(), found.indices.to_numpy(), np.searchsorted(edges, starts[1:])


class PieceCodes:
    """Encodes texts piece by piece and remembers the pieces it has met.

    ``encode`` gives the ids of each of a list of pieces. The memory is emptied when it
    holds ``most`` pieces or ids, so it stays bounded however many words a corpus has.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]],
                 cuts: Callable[[np.ndarray], np.ndarray], most: int = 120_000):
        self.encode, self.cuts, self.most = encode, cuts, most
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.ends = np.zeros(1 << 14, np.int64)

    def _learn(self, fresh: list[str]) -> None:
        coded = self.encode(fresh)
        n, m = len(self.known), len(fresh)
        lengths = np.fromiter(map(len, coded), np.int64, m)
        used = int(self.ends[n - 1]) if n else 0
        total = used + int(lengths.sum())
        if n + m > len(self.ends):
            self.ends = np.resize(self.ends, 2 * (n + m))
        if total > len(self.ids):
            self.ids = np.resize(self.ids, 2 * total)
        self.ends[n:n + m] = used + np.cumsum(lengths)
        self.ids[used:total] = np.fromiter(chain.from_iterable(coded), np.int32, total - used)
        self.known.update(zip(fresh, range(n, n + m), strict=True))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where each text's ids end."""
        pieces, index, last = distinct_pieces(texts, self.cuts)
        if not pieces:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        if len(self.known) > self.most or (len(self.known) and self.ends[len(self.known) - 1] > 8 * self.most):
            self._forget()
        code = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        fresh = np.flatnonzero(code < 0)
        if len(fresh):
            code[fresh] = len(self.known) + np.arange(len(fresh))
            self._learn([pieces[k] for k in fresh.tolist()])
        code = code[index]
        first = np.where(code > 0, self.ends[code - 1], 0)
        length = self.ends[code] - first
        ends = np.cumsum(length)
        ids = self.ids[np.repeat(first - (ends - length), length) + np.arange(ends[-1])]
        return ids, np.where(last > 0, ends[last - 1], 0)

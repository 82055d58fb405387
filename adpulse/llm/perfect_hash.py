"""Minimal perfect hashing: n distinct 64-bit keys to the slots 0 to n - 1, in a few bits a key."""

from __future__ import annotations

import numpy as np

_LEVEL_FACTOR = 2  # bits in a level for each key that is left
_U = np.uint64


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one scrambling of 64-bit keys (the finaliser of splitmix64), another for each seed."""
    x = keys.astype(np.uint64) + _U((seed * 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def build(keys: np.ndarray) -> list[np.ndarray]:
    """The levels of a perfect hash of distinct ``keys``, each a boolean array.

    In each level the keys that are alone at their place set it and are done; the others
    go on to the next level. A key's slot is the number of places set before its own.
    """
    levels, left = [], np.asarray(keys)
    while len(left):
        size = _LEVEL_FACTOR * len(left) + 1
        at = (mix(left, len(levels) + 1) % _U(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        left = left[~alone[at]]
    return levels


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key; -1, or another key's slot, for keys that weren't there at the build."""
    keys = np.asarray(keys)
    found = np.full(len(keys), -1, np.int64)
    before = 0
    for k, level in enumerate(levels):
        at = (mix(keys, k + 1) % _U(len(level))).astype(np.int64)
        hit = (found < 0) & level[at]
        if hit.any():
            found[hit] = before + np.cumsum(level)[at[hit]] - 1
        before += int(level.sum())
    return found

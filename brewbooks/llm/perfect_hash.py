"""Minimal perfect hash by displacement: n distinct keys get the slots 0 to n - 1 without a clash."""

from __future__ import annotations

import numpy as np

_STEP, _A, _B = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
_ALL = (1 << 64) - 1


def hashed(keys: np.ndarray, seeds: np.ndarray | int = 0) -> np.ndarray:
    x = np.asarray(keys).astype(np.int64).view(np.uint64) + np.asarray(seeds).astype(np.uint64) * np.uint64(_STEP) + np.uint64(_STEP)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_A)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(_B)
    return x ^ (x >> np.uint64(31))


def _hashed_one(key: int, seed: int) -> int:
    x = (key + seed * _STEP + _STEP) & _ALL
    x = ((x ^ (x >> 30)) * _A) & _ALL
    x = ((x ^ (x >> 27)) * _B) & _ALL
    return x ^ (x >> 31)


def build(keys: np.ndarray) -> np.ndarray:
    """A displacement per bucket: a seed that gives the bucket's keys free slots, or for a single key
    its slot itself, as -slot - 1."""
    n = len(keys)
    moves = np.zeros(n, np.int64)
    if not n:
        return moves
    bucket = (hashed(keys) % np.uint64(n)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=n)
    starts = np.cumsum(sizes) - sizes
    taken = bytearray(n)
    ordered = (keys[order].astype(np.int64).view(np.uint64)).tolist()
    for b in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())].tolist():
        mine, seed = ordered[starts[b] : starts[b] + sizes[b]], 0
        while True:
            seed += 1
            slots = {_hashed_one(k, seed) % n for k in mine}
            if len(slots) == len(mine) and not any(taken[s] for s in slots):
                break
        for s in slots:
            taken[s] = 1
        moves[b] = seed
    moves[np.flatnonzero(sizes == 1)] = -np.flatnonzero(np.frombuffer(taken, np.uint8) == 0) - 1
    return moves


def slots(moves: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The keys' slots. A key that wasn't among those built from gets a slot too: compare fingerprints."""
    n = np.uint64(len(moves))
    move = moves[(hashed(keys) % n).astype(np.int64)]
    return np.where(move < 0, -move - 1, (hashed(keys, np.maximum(move, 0)) % n).astype(np.int64))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (hashed(keys, 0x5BD1E995) >> np.uint64(32)).astype(np.uint32)

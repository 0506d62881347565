"""Static binary fuse filters over 64-bit keys, built and probed with NumPy.

A filter answers "was this key in the set?" with no false negatives and about 1 false positive in
256. It holds one byte per slot and roughly 1.13 to 1.4 slots per key, and never changes once built.
"""

from __future__ import annotations

import math

import numpy as np

from marketlens.llm.wordhash import mix

_U = np.uint64


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots in neighbouring segments for each key (rows), and the key's one-byte fingerprint."""
    h = mix(keys + _U(seed) * _U(0x9E3779B97F4A7C15))
    first = ((h >> _U(32)) * _U(segments) >> _U(32)).astype(np.int64)
    g = mix(h)
    at = [(g >> _U(21 * i) & _U(segment - 1)).astype(np.int64) + (first + i) * segment for i in range(3)]
    return np.stack(at), (h & _U(255)).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """(seed, segment length, segments, fingerprints) for distinct unsigned 64-bit ``keys``."""
    n = len(keys)
    segment = 1 << max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    segments = max(1, math.ceil(n * factor / segment) - 2)
    for seed in range(1, 1000):
        at, prints = _slots(keys, seed, segment, segments)
        order = _peel(at, (segments + 2) * segment)
        if order is None:
            continue
        table = np.zeros((segments + 2) * segment, np.uint8)
        for owners, free in reversed(order):
            a, b, c = at[:, owners]
            # The free slot still holds 0, so the three together give the value it needs.
            table[free] = prints[owners] ^ table[a] ^ table[b] ^ table[c]
        return seed, segment, segments, table.tobytes()
    raise ValueError(f"no filter found for {n} keys; are they distinct?")


def _peel(at: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, their own slots): each key leaves when a slot holds it alone. None if some stay."""
    left = at.shape[1]
    degree = np.bincount(at.ravel(), minlength=size)
    held = np.zeros(size, np.int64)
    for row in at:
        np.bitwise_xor.at(held, row, np.arange(at.shape[1]))
    rounds = []
    alone = np.flatnonzero(degree == 1)
    while len(alone):
        owners, first = np.unique(held[alone], return_index=True)
        rounds.append((owners, alone[first]))
        left -= len(owners)
        touched = at[:, owners]
        for row in touched:
            np.subtract.at(degree, row, 1)
            np.bitwise_xor.at(held, row, owners)
        touched = np.unique(touched)
        alone = touched[degree[touched] == 1]
    return None if left else rounds


def contains(fuse: tuple[int, int, int, bytes], keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the set the filter was built from; always true for its members."""
    seed, segment, segments, data = fuse
    table = np.frombuffer(data, np.uint8)
    at, prints = _slots(keys, int(seed), int(segment), int(segments))
    return table[at[0]] ^ table[at[1]] ^ table[at[2]] == prints

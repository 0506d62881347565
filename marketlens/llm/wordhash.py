"""Vectorised word and n-gram hashing of text batches, for use inside Arrow/pandas tasks.

A word is a maximal run of characters other than space and ``\\t \\n \\v \\f \\r``. Hashes are 64 bits
wide and depend on the word's UTF-8 bytes alone, so equal words hash alike in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_U = np.uint64
_SEED = np.random.Generator(np.random.PCG64(20240315))
_BYTE = _SEED.integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_LANE = _SEED.integers(1, 2**63, 64, dtype=np.uint64) | _U(1)
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Bytes hashed at a time; a longer text is hashed alone, whole.
BATCH_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _U(29))
    x = x * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(32))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _U(_BASE))
    out[0] = _U(1)
    return np.multiply.accumulate(out)


_POWERS = _powers(256)


def word_hashes(texts: list[str], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the first word's index per text plus the total.

    ``lower`` folds A-Z (and nothing else) to a-z first.
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    buf = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
    ends = np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)
    space = _IS_SPACE[buf]
    before = np.empty_like(space)
    before[0], before[1:] = True, space[:-1]
    starts = np.flatnonzero(before & ~space)
    offsets = np.concatenate([[0], np.searchsorted(starts, ends)]).astype(np.int64)
    if not len(starts):
        return np.empty(0, np.uint64), offsets
    stops = np.flatnonzero(space & ~before)
    if lower:
        buf = _LOWER[buf]
    lengths = stops - starts
    # Bytes of words only, each weighted by its place in its word.
    place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    values = _BYTE[buf[~space]] * powers[place]
    return mix(np.add.reduceat(values, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64)), offsets


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that start at each position (``n - 1`` fewer values than words)."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out += words[i:len(words) - n + 1 + i] * _LANE[i]
    return mix(out + _U(n))


def in_batches(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Consecutive texts (null as empty) in lists of about ``BATCH_BYTES`` characters, none cut."""
    held: list[str] = []
    size = 0
    for t in texts:
        held.append(t or "")
        size += len(held[-1])
        if size >= BATCH_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held

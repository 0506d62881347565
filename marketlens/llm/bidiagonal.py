"""Singular values and right singular vectors of a small square matrix, by way of its bidiagonal form.

Householder reflections bring the matrix to upper bidiagonal form B. The differential quotient-difference
algorithm with shifts (dqds) finds the squared singular values of B without forming B'B, each to high relative
accuracy. A vector comes from a twisted factorisation of B'B less its eigenvalue: one factorisation runs down,
one runs up, and they meet where the remainder is least.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit v such that x - 2 v (v'x) has a first entry only; zeros where x is zero."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    return v / (np.linalg.norm(v) or 1.0)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, entries above it, V) with U' matrix V upper bidiagonal for some orthogonal U."""
    m, n = matrix.astype(float), len(matrix)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(m[k:, k])
        m[k:, k:] -= 2 * np.outer(v, v @ m[k:, k:])
        if k < n - 2:
            v = _reflector(m[k, k + 1:])
            m[k:, k + 1:] -= 2 * np.outer(m[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(m).copy(), np.diag(m, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One dqds transform and its least pivot; None if the shift exceeds the least eigenvalue."""
    d = least = q[0] - shift
    new_q, new_e = [], []
    for i, off in enumerate(e):
        pivot = d + off
        if d < 0 or pivot <= 0:
            return None
        ratio = q[i + 1] / pivot
        new_q.append(pivot)
        new_e.append(off * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return None if d < 0 else (new_q + [d], new_e, least)


def _safe_shift(q: list[float], e: list[float]) -> float:
    """A lower bound of the least eigenvalue, 0 if there is no better one."""
    half = np.sqrt(e) / 2
    bound = (np.sqrt(q) - np.append(half, 0) - np.insert(half, 0, 0)).min()
    return float(max(bound, 0.0) ** 2 * (1 - 8 * _EPS))


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """In falling order. ``diagonal`` must have no zeros."""
    blocks, found = [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0, 0.0)], []
    while blocks:
        q, e, total, guess = blocks.pop()
        if len(q) == 1:
            found.append(q[0] + total)
            continue
        # An entry that no longer changes its neighbours splits the matrix.
        cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= _EPS ** 2 * (total + min(q[i], q[i + 1]))), None)
        if cut is not None:
            blocks += [(q[:cut + 1], e[:cut], total, 0.0), (q[cut + 1:], e[cut + 1:], total, 0.0)]
            continue
        safe = _safe_shift(q, e)
        shift = max(safe, guess)
        done = _step(q, e, shift)
        if done is None:
            shift = safe
            done = _step(q, e, shift)
        if done is None:
            shift = 0.0
            done = _step(q, e, shift)
        q, e, least = done
        blocks.append((q, e, total + shift, 0.5 * least))
    return np.sort(found)[::-1]


class _Twisted:
    """B'B less ``value`` as a twisted factorisation with its joint at the least remainder."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        n, tiny = len(diagonal), _EPS ** 2 * float((diagonal ** 2).max())
        d, low = diagonal ** 2, above / diagonal[:-1]
        safe = lambda x: x if abs(x) > tiny else tiny
        self.down, self.up, from_top, from_end = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n), np.zeros(n)
        top, s = np.zeros(n), -value
        for i in range(n):
            top[i], from_top[i] = s, safe(s + d[i])
            if i < n - 1:
                self.down[i] = d[i] * low[i] / from_top[i]
                s = self.down[i] * low[i] * s - value
        end = np.zeros(n)
        end[-1] = p = d[-1] - value
        for i in range(n - 2, -1, -1):
            p = safe(p)
            from_end[i + 1] = safe(d[i] * low[i] ** 2 + p)
            self.up[i] = low[i] * d[i] / from_end[i + 1]
            end[i] = p = p * d[i] / from_end[i + 1] - value
        joint = top + end + value
        self.at = int(np.abs(joint).argmin())
        self.pivots = np.concatenate([from_top[:self.at], [safe(joint[self.at])], from_end[self.at + 1:]])

    def solve(self, y: np.ndarray) -> np.ndarray:
        w, r, n = y.astype(float), self.at, len(y)
        for i in range(r):
            w[i + 1] -= self.down[i] * w[i]
        for i in range(n - 2, r - 1, -1):
            w[i] -= self.up[i] * w[i + 1]
        w /= self.pivots
        for i in range(r - 1, -1, -1):
            w[i] -= self.down[i] * w[i + 1]
        for i in range(r, n - 1):
            w[i + 1] -= self.up[i] * w[i]
        return w / np.linalg.norm(w)


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values of a square matrix, falling, and their right vectors as columns."""
    diagonal, above, right = bidiagonalise(matrix)
    scale = max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0))
    if scale == 0:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    # A zero on the diagonal becomes a value far below the matrix's own rounding errors.
    diagonal = np.where(np.abs(diagonal) < 0.01 * _EPS * scale, 0.01 * _EPS * scale, diagonal)
    values = squared_singular_values(diagonal, above)[:count]
    found = np.zeros((len(matrix), 0))
    start = np.random.default_rng(0)
    for value in values:
        twisted = _Twisted(diagonal, above, value)
        z = twisted.solve(np.eye(len(matrix))[twisted.at])
        # Equal singular values lead to the same vector again; another start finds what is left of their space.
        for _ in range(4):
            rest = z - found @ (found.T @ z)
            if np.linalg.norm(rest) > 0.9:
                break
            y = start.standard_normal(len(matrix)) if np.linalg.norm(rest) < 1e-6 else rest
            z = twisted.solve(y - found @ (found.T @ y))
        rest = z - found @ (found.T @ z)
        rest -= found @ (found.T @ rest)
        found = np.column_stack([found, rest / np.linalg.norm(rest)])
    return np.sqrt(values), right @ found

"""Runs of repeated words or phrases within a text ("buy now buy now buy now buy now"), found and collapsed.

A run is a stretch of words in which words ``period`` apart are identical, which no neighbouring word extends, and
which is at least ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods long. Each run corresponds to a maximal pair:
two places, ``period`` apart, from which the same words follow, with different words before and behind. So runs
are read off the maximal pairs whose places are close enough together, and nothing needs to be extended.

Maximal pairs come from the tree of LCP intervals over the sorted suffixes, walked from the leaves up. Every interval
holds the places of its suffixes in order, classed by the word on their left. Where intervals join, the smaller one's
places are looked up in the larger one. Within the distance that counts, the places of an interval are equally
spaced, and all but the first share their left word, so only the outermost place on either side can make a pair.

Words are compared within their text alone. An exact screen goes first: a run's words all lie in a stretch whose
``SCREEN``-word sequences recur within that stretch. The rest of a text, usually all of it, needs no suffixes.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.corpus import text_or_empty
from marketlens.llm.wordhash import in_batches, mix, ngram_hashes

LEAST_WORDS = 6
LEAST_REPEATS = 4
# Words of a sequence that recurs in even the shortest run.
SCREEN = 5


def _stretches(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, stretch of each): the words that may be in a run. Stretches can overlap by a few words."""
    at, part = np.arange(len(words)), owner
    while len(at) >= LEAST_WORDS:
        grams = ngram_hashes(words[at].view(np.uint64), SCREEN)
        inside = part[:len(grams)]
        whole = inside == part[SCREEN - 1:]
        # Two sequences may share a slot by chance. That leaves more words to look at, never fewer.
        slot = (mix(grams + mix(inside.astype(np.uint64))) >> np.uint64(64 - len(grams).bit_length() - 2)).astype(np.int64)
        again = whole & (np.bincount(slot[whole], minlength=slot.max() + 1)[slot] > 1)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]])))
        first, sequences = edges[::2], edges[1::2] - edges[::2]
        long = sequences > LEAST_WORDS - SCREEN
        first, sizes = first[long], sequences[long] + SCREEN - 1
        before = len(at)
        at = at[np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        part = np.repeat(np.arange(len(sizes)), sizes)
        if len(at) > 0.9 * before:
            return at, part
    return at[:0], part[:0]


def _suffixes(words: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of all stretches, and how many words each shares with the next one (0 across stretches)."""
    n = len(words)
    rank = np.unique(part * (int(words.max()) + 1) + words, return_inverse=True)[1]
    levels, width, order = [rank.astype(np.int32)], 1, np.argsort(rank, kind="stable")
    while rank[order[-1]] < n - 1:
        behind = np.zeros(n, np.int64)
        behind[:n - width] = np.where(part[width:] == part[:n - width], rank[width:] + 1, 0)
        key = rank * (n + 1) + behind
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) > 0)
        levels.append(rank.astype(np.int32))
        width *= 2
    shared = np.zeros(n - 1, np.int64)
    for level in reversed(levels):
        a, b = order[:-1] + shared, order[1:] + shared
        there = np.maximum(a, b) < n
        shared[there] += width * (level[a[there]] == level[b[there]])
        width //= 2
    return order, np.append(shared, 0)


def _maximal_pairs(order: np.ndarray, shared: np.ndarray, left: list[int]) -> dict[tuple[int, int], int]:
    """(start, length) of every run with its least period, from the intervals of suffixes that share enough words."""
    found: dict[tuple[int, int], int] = {}

    def pair(a: int, b: int, depth: int) -> None:
        if left[a] != left[b] and depth + b - a >= LEAST_WORDS:
            run = a, depth + b - a
            found[run] = min(found.get(run, b - a), b - a)

    def join(a: list[int], b: list[int], depth: int) -> list[int]:
        few, many = (a, b) if len(a) < len(b) else (b, a)
        reach = depth // (LEAST_REPEATS - 1)
        for place in few:
            i = bisect_left(many, place - reach)
            if i < len(many) and many[i] < place:
                pair(many[i], place, depth)
            i = bisect_right(many, place + reach) - 1
            if i >= 0 and many[i] > place:
                pair(place, many[i], depth)
        if len(few) < 8:
            for place in few:
                insort(many, place)
            return many
        return sorted(many + few)

    open_intervals: list[tuple[int, list[int]]] = []
    for place, depth in zip(order.tolist(), np.where(shared < SCREEN, 0, shared).tolist()):
        places = [place]
        while open_intervals and open_intervals[-1][0] >= depth:
            inner, held = open_intervals.pop()
            places = join(held, places, inner)
        if depth:
            open_intervals.append((depth, places))
    return found


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs of each text, given as its words; by start, then period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    number = {w: i for i, w in enumerate(dict.fromkeys(chain(*texts)))}
    words = np.fromiter(map(number.__getitem__, chain(*texts)), np.int64, int(sizes.sum()))
    owner, first = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    at, part = _stretches(words, owner)
    if len(at):
        left = np.where(at == first[owner[at]], -1, words[at - 1])
        for (start, length), period in _maximal_pairs(*_suffixes(words[at], part), left.tolist()).items():
            text = owner[at[start]]
            runs[text].append((int(at[start] - first[text]), length, period))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words that no run holds behind its first period, joined by single spaces."""
    if runs:
        gone = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            gone[start + period] += 1
            gone[start + length] -= 1
        words = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def _collapse(texts: pd.Series) -> pd.DataFrame:
    out = []
    for batch in in_batches(texts):
        # bytes.split() knows the same white space as the corpus jobs do: \t \n \v \f \r and space.
        split = [t.encode("utf-8", "surrogatepass").split() for t in batch]
        for words, runs in zip(split, find_runs(split)):
            out.append((*([r[i] for r in runs] for i in range(3)), _collapsed(words, runs)))
    return pd.DataFrame(out, columns=["starts", "lengths", "periods", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` (array of start, length and period, in words from 0) and ``collapsed_text``.

    Both replace columns of these names. Of each run, ``collapsed_text`` keeps the first period; its words are joined
    by single spaces. A null or blank text has no runs and an empty ``collapsed_text``. Ids are not looked at.
    """
    docs = docs.drop("runs", "collapsed_text")
    # Marked so that Spark runs it once per text, however many columns are read from its result.
    collapse = F.pandas_udf(_collapse, "struct<starts: array<long>, lengths: array<long>, periods: array<long>, text: string>").asNondeterministic()
    runs = F.arrays_zip(F.col("_found.starts").alias("start"), F.col("_found.lengths").alias("length"), F.col("_found.periods").alias("period"))
    return docs.withColumn("_found", collapse(text_or_empty())).select(*docs.columns, runs.alias("runs"), F.col("_found.text").alias("collapsed_text"))

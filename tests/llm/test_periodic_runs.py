"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import random

from marketlens.llm.periodic_runs import collapse_runs, find_runs


def every_period(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def loops(rng: random.Random) -> list[bytes]:
    """Made-up words with phrases that repeat, often cut short."""
    words: list[bytes] = []
    kinds = rng.choice([1, 2, 3, 5])
    for _ in range(rng.randrange(8)):
        words += [b"%d" % rng.randrange(kinds) for _ in range(rng.randint(1, 6))] * rng.choice([1, 1, 2, 4, 5, 9])
        words = words[:len(words) - rng.randint(0, 2)]
    return words


def test_runs_against_every_period():
    rng = random.Random(5)
    for _ in range(1500):
        texts = [loops(rng) for _ in range(rng.randint(1, 4))]
        assert find_runs(texts) == [every_period(t) for t in texts]


def test_very_long_runs():
    assert find_runs([[b"so"] * 200_000, [b"%d" % (i % 1000) for i in range(100_000)]]) == [[(0, 200_000, 1)], [(0, 100_000, 1000)]]


def test_collapsed_texts(docs, no_docs, rows):
    got = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    for doc, text, *_ in rows:
        words = (text or "").encode().split()
        runs = every_period(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in got[doc]["runs"]] == runs
        assert got[doc]["collapsed_text"] == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    clash = collapse_runs(docs.withColumnRenamed("n_words", "runs"))
    assert clash.columns == ["doc_id", "text", "lang", "source", "runs", "collapsed_text"] and clash.count() == len(rows)
    assert collapse_runs(no_docs).count() == 0

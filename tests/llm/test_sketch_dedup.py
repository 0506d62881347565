"""Near duplicates by sketches, against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np

from marketlens.llm import sketch_dedup
from marketlens.llm.corpus import UPPER, WHITE_SPACE
from tests.llm.conftest import prose


def all_pairs(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text in texts.items():
        w = [x for x in re.split(f"[{WHITE_SPACE}]+", (text or "").translate(str.maketrans(UPPER, UPPER.lower()))) if x]
        sets[doc] = {tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set()
    group = {d: d for d in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in texts}


def classes(found) -> dict[int, tuple[int, int]]:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()}


def test_sketches_are_full_and_agree_like_their_sets():
    items = np.random.default_rng(1).integers(0, 2**63, 500, dtype=np.uint64)
    for size, common in ((4, 3), (50, 40), (500, 400)):
        both = sketch_dedup.sketches([items[:size], items[:common]])
        assert (both != sketch_dedup._EMPTY).all()
        assert abs((both[0] == both[1]).mean() - common / size) < 0.15


def test_classes_of_odd_texts(docs, no_docs, rows):
    assert classes(sketch_dedup.sketch_duplicate_classes(docs)) == all_pairs({r[0]: r[1] for r in rows})
    assert sketch_dedup.sketch_duplicate_classes(no_docs).count() == 0


def test_drifting_and_similar_texts(spark):
    """Made-up texts: one drifts until its ends share little, one group has many copies, some are similar but not enough."""
    base, other = [f"w{i}" for i in range(400)], prose(5, 300)
    texts = [" ".join(base[i * 8:i * 8 + 150]) for i in range(25)]
    texts += [" ".join([*other[:i * 7], "new", *other[i * 7 + 1:]]) for i in range(40)]
    texts += [" ".join(other[:230] + prose(50 + i, 70)) for i in range(10)] + ["a b c d e", "a b c d e f", "a b c d", "a b c"]
    table = dict(enumerate(texts[::-1]))
    assert classes(sketch_dedup.sketch_duplicate_classes(spark.createDataFrame(list(table.items()), "doc_id long, text string"))) == all_pairs(table)


def test_large_neighbourhoods(spark, monkeypatch):
    """With tiny cells every neighbourhood is dealt into parts."""
    monkeypatch.setattr(sketch_dedup, "CELL_SHINGLES", 1000)
    common = prose(8, 200)
    table = {i: " ".join(common[:190 - i % 7 * 4] + prose(900 + i // 2, 40)) for i in range(40)}
    assert classes(sketch_dedup.sketch_duplicate_classes(spark.createDataFrame(list(table.items()), "doc_id long, text string"))) == all_pairs(table)

"""Exact, near, passage and line deduplication against brute-force versions."""

from __future__ import annotations

import re

import numpy as np

from marketlens.llm import exact_dedup, fusefilter
from marketlens.llm.automaton import SuffixAutomaton
from marketlens.llm.components import connected_components
from marketlens.llm.corpus import UPPER, WHITE_SPACE
from marketlens.llm.exact_dedup import dedup, dedup_batch, digests, take_snapshot
from marketlens.llm.line_dedup import add_batch, drop_repeated_lines
from marketlens.llm.near_dedup import link_cell, near_duplicate_classes, shingle_sets
from marketlens.llm.passage_dedup import remove_repeated_passages
from marketlens.session import materialize

FOLD = str.maketrans(UPPER, UPPER.lower())


def words(text: str | None) -> list[str]:
    return [w for w in re.split(f"[{WHITE_SPACE}]+", text or "") if w]


def test_fuse_filter_knows_its_members_and_few_others():
    keys = np.random.default_rng(1).integers(0, 2**63, 30_000, dtype=np.uint64)
    for n in (1, 2, 3, 10, 1000, 20_000):
        built = fusefilter.build(keys[:n])
        assert fusefilter.contains(built, keys[:n]).all()
        assert fusefilter.contains(built, keys[20_000:]).mean() < 0.01


def test_exact_copies(docs, rows):
    groups: dict[str, list[int]] = {}
    for doc, text, *_ in rows:
        groups.setdefault((text or "").translate(FOLD), []).append(doc)
    want = {d: (max(g), len(g)) for g in groups.values() for d in g}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in dedup(docs).collect()} == want


def test_batches_read_the_filters_of_their_snapshot(spark, docs, rows, monkeypatch):
    part = lambda i: materialize(digests(docs.where(f"doc_id % 3 = {i}")))
    snapshot = take_snapshot(part(0))
    monkeypatch.setattr(exact_dedup, "build_filters", None)
    for i in (1, 2):
        groups: dict[str, list[int]] = {}
        for doc, text, *_ in rows:
            if doc % 3 in (0, i):
                groups.setdefault((text or "").translate(FOLD), []).append(doc)
        want = {d: (max(g), len(g)) for g in groups.values() for d in g}
        assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in dedup_batch(docs, snapshot, part(i)).collect()} == want


def brute_classes(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for d, t in texts.items():
        w = words((t or "").translate(FOLD))
        sets[d] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in texts}


def test_near_duplicate_classes(docs, rows):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_classes(docs).collect()}
    assert got == brute_classes({r[0]: r[1] for r in rows})


def test_cell_links_chains_whose_ends_differ():
    """Made-up texts that drift: neighbours are alike, the first and the last are not."""
    import pandas as pd
    base = [f"w{i}" for i in range(400)]
    texts = {i: " ".join(base[i * 12:i * 12 + 150]) for i in range(20)}
    found = link_cell(pd.DataFrame({"doc_id": list(texts), "shingles": list(shingle_sets(pd.Series(texts)))}))
    assert {0: 0, **dict(zip(found["a"], found["b"]))} == {d: g for d, (_, g) in brute_classes(texts).items()}


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 50), (60, 60)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(31), 0), 40: 40, 50: 40}


def test_automaton_against_search():
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 3, 40).tolist() for _ in range(8)]
    automaton = SuffixAutomaton()
    for owner, text in enumerate(texts):
        automaton.add(text, owner)
    automaton.finish()
    first: dict[tuple, int] = {}
    for owner, text in enumerate(texts):
        for i in range(36):
            first.setdefault(tuple(text[i:i + 5]), owner)
    for owner in range(9):
        query = rng.integers(0, 4, 60).tolist()
        want = [first.get(tuple(query[i:i + 5]), 99) < owner for i in range(56)]
        assert automaton.windows_before(query, 5, owner) == want


def test_repeated_passages(docs, rows):
    seen: dict[tuple, int] = {}
    want = {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        w = words(text)
        gone = set()
        for i in range(len(w) - 12):
            if seen.setdefault(tuple(w[i:i + 13]), doc) < doc:
                gone.update(range(i, i + 13))
        want[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    got = remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in got} == want


def test_repeated_lines_over_batches(docs, rows):
    runs = []
    for i in range(4):
        runs = add_batch(runs, docs.where(f"doc_id % 4 = {i}"))
    assert [r.level for r in runs if not r.common] == [1, 0]
    keys = {r[0]: [x.strip(WHITE_SPACE).translate(FOLD) for x in (r[1] or "").split("\n")] for r in rows}
    counts: dict[str, int] = {}
    for lines in keys.values():
        for key in set(lines):
            counts[key] = counts.get(key, 0) + 1
    for r in drop_repeated_lines(docs, runs, 10).collect():
        lines = (r["text"] or "").split("\n")
        kept = [x for x, k in zip(lines, keys[r["doc_id"]]) if not k or counts[k] < 10]
        assert (r["n_lines"], r["n_dropped"], r["kept_text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_later_batches_add_open_lines_only(spark):
    """Every text has a line that all share and one of its own."""
    batch = lambda i: spark.createDataFrame([(10 * i + k, f"shared\nown {10 * i + k}") for k in range(4)], "doc_id long, text string")
    runs = []
    for i in range(14):
        runs = add_batch(runs, batch(i), 10)
        if i >= 3:
            newest = [r for r in runs if not r.common][-1]
            assert newest.lines.where("documents > 1").count() == 0
    common = [r for r in runs if r.common]
    assert sum(r.lines.count() for r in common) == 1 and len(runs) < 10
    assert [r["kept_text"] for r in drop_repeated_lines(batch(0), runs, 10).orderBy("doc_id").collect()] == [f"own {k}" for k in range(4)]


def test_texts_with_very_many_common_lines(spark):
    lines = [f"line {i}" for i in range(100_000)]
    table = spark.createDataFrame([(i, "\n".join([*lines, f"own {i}", "", *lines[:5]])) for i in range(3)], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_dropped"], r["kept_text"]) for r in drop_repeated_lines(table, add_batch([], table, 3), 3).collect()}
    assert got == {i: (100_005, f"own {i}\n") for i in range(3)}


def test_empty_tables(no_docs):
    assert dedup(no_docs).count() == 0
    assert near_duplicate_classes(no_docs).count() == 0
    assert remove_repeated_passages(no_docs).count() == 0
    assert drop_repeated_lines(no_docs, add_batch([], no_docs)).count() == 0

"""Near-duplicate texts: an exact Jaccard join on word n-grams, as a T-occurrence search.

A text's set holds its distinct ``SHINGLE``-word shingles (A-Z folded); a shorter text is one
shingle, a text without words has an empty set and no links. Two texts link when their sets' Jaccard
similarity is at least ``SIMILARITY``. No linked pair is missed, and no group is written out as pairs:

1. A text can miss at most a fifth of its shingles in a linked one. Texts with more shingles that no
   other text holds are set aside, first by the shingles in a fixed quarter of the hash range, then
   by all of them. Texts with the same set go on as one.
2. Linked texts share one of their rarest shingles (as many as may be missing, plus one). Texts that
   meet there, directly or through others, form a neighbourhood.
3. Neighbourhoods are packed into cells of about ``CELL_SHINGLES`` shingles; a larger one is dealt
   into parts, and every two parts meet in a cell. A cell is searched with inverted lists: the short
   lists are merged and counted, and texts that come close to the needed overlap are looked up in
   the few long lists by binary search (DivideSkip).
4. Links join texts into classes by connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.corpus import read_table
from marketlens.llm.wordhash import in_batches, mix, ngram_hashes, word_hashes
from marketlens.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
CELL_SHINGLES = 1_000_000
_SAMPLED = np.uint64(1 << 62)


def shingle_sets(texts: pd.Series, shingle: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``shingle`` words."""
    for batch in in_batches(texts):
        words, at = word_hashes(batch, lower=True)
        grams = ngram_hashes(words, shingle)
        for first, end in zip(at, at[1:]):
            if end - first >= shingle:
                yield np.unique(grams[first:end - shingle + 1])
            else:
                yield ngram_hashes(words[first:end], end - first) if end > first else grams[:0]


def _may_miss(size: float) -> int:
    """Shingles of a set of this size that a linked set can lack."""
    return math.floor(size * (1 - SIMILARITY) + 1e-9)


def _sampled_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        sets = [s[:np.searchsorted(s, _SAMPLED)] for s in shingle_sets(pdf["text"])]
        yield pd.DataFrame({"shingle": np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64), "doc_id": np.repeat(pdf["doc_id"].to_numpy(), [len(s) for s in sets])})


def _sets_of_sociable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every text's set size, and a fingerprint and the set itself where enough of it occurs elsewhere."""
    for pdf in batches:
        sets = list(shingle_sets(pdf["text"]))
        near = [len(s) > 0 and lonely <= _may_miss(len(s)) for s, lonely in zip(sets, pdf["lonely"])]
        prints = [s.tobytes() if len(s) < 3 else np.array([s.sum(), mix(s).sum(), len(s)], np.uint64).tobytes() for s in sets]
        yield pd.DataFrame({"doc_id": pdf["doc_id"], "n_shingles": [len(s) for s in sets],
                            "set_print": [p if n else None for p, n in zip(prints, near)],
                            "shingles": pd.Series([s.view(np.int64) if n else None for s, n in zip(sets, near)], index=pdf.index, dtype=object)})


def _lonely(held: DataFrame) -> DataFrame:
    """Per text, how many of the given (shingle, doc_id) no other text holds."""
    alone = held.groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")).where("n = 1")
    return alone.groupBy("doc_id").agg(F.count(F.lit(1)).alias("lonely"))


def _neighbourhoods(sets: DataFrame) -> DataFrame:
    """(doc_id, place, shingles) of the texts that share a rare shingle; those joined by it, directly or not, have one place."""
    held = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    counted = materialize(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")))
    lonely = counted.where("n = 1").groupBy(F.col("first").alias("doc_id")).agg(F.count(F.lit(1)).alias("lonely"))
    missing = F.floor(F.size("shingles") * F.lit(1 - SIMILARITY) + F.lit(1e-9))
    left = materialize(sets.join(lonely.hint("shuffle_hash"), "doc_id", "left").fillna(0, ["lonely"]).where(F.col("lonely") <= missing)
                       .select("doc_id", "shingles", (missing + 1 - F.col("lonely")).alias("rarest")))
    shared = left.select("doc_id", "rarest", F.explode("shingles").alias("shingle")).join(
        counted.where("n > 1").select("shingle", "n"), "shingle")
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("n", "shingle"))
    rare = materialize(shared.withColumn("rank", rank).where("rank <= rarest").select("shingle", "doc_id"))
    hubs = rare.groupBy("shingle").agg(F.min("doc_id").alias("hub"))
    places = connected_components(rare.join(hubs, "shingle").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    return left.join(places.select(F.col("node").alias("doc_id"), F.col("component").alias("place")), "doc_id").select(
        "doc_id", "place", "shingles")


def _cells(sized: DataFrame) -> DataFrame:
    """The placed sets with the cells they are searched in; every two texts of a neighbourhood share a cell."""
    weights = materialize(sized.groupBy("place").agg(F.sum(F.size("shingles")).alias("weight")))
    packs = max(1, math.ceil((weights.agg(F.sum("weight")).first()[0] or 0) / CELL_SHINGLES))
    parts = F.greatest(F.lit(1), F.ceil(2 * F.col("weight") / CELL_SHINGLES)).cast("int")
    dealt = sized.join(weights.select("place", parts.alias("parts")), "place").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    small = dealt.where("parts = 1").select(
        F.lit(-1).cast("long").alias("place"), F.pmod(F.xxhash64("place"), F.lit(packs)).cast("int").alias("i"), F.lit(0).alias("j"), "doc_id", "shingles")
    large = dealt.where("parts > 1").withColumn("other", other).select(
        "place", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "doc_id", "shingles")
    return small.unionByName(large)


class Lists:
    """Inverted lists over a cell's sets, which must be in rising order of id."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        _, self.terms = np.unique(np.concatenate(sets), return_inverse=True)
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        order = np.argsort(self.terms, kind="stable")
        self.postings = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.start = np.concatenate([[0], np.cumsum(np.bincount(self.terms))])

    def overlapping(self, query: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Sets that share at least ``least`` shingles with one of them, and how many they share."""
        terms = self.terms[self.first[query]:self.first[query + 1]]
        lengths = self.start[terms + 1] - self.start[terms]
        terms = terms[np.argsort(lengths, kind="stable")]
        aside = min(least - 1, int(least / (0.01 * math.log2(lengths.max() + 1) + 1)))
        short, long = terms[:len(terms) - aside], terms[len(terms) - aside:]
        merged = np.concatenate([self.postings[self.start[t]:self.start[t + 1]] for t in short])
        found, shared = np.unique(merged, return_counts=True)
        near = shared >= least - aside
        found, shared = found[near], shared[near]
        for t in long:
            held = self.postings[self.start[t]:self.start[t + 1]]
            at = np.minimum(np.searchsorted(held, found), len(held) - 1)
            shared = shared + (held[at] == found)
        enough = shared >= least
        return found[enough], shared[enough]


def link_cell(pdf: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join the same texts as all links within the cell do.

    A query also finds the texts up to twice the allowed distance away. Jaccard distance is a metric,
    so a linked text whose own links could only lead to texts already joined needs no query.
    """
    pdf = pdf.sort_values("doc_id")
    lists, ids = Lists([np.asarray(s) for s in pdf["shingles"]]), pdf["doc_id"].to_numpy()
    group, done, far = np.arange(len(ids)), np.zeros(len(ids), bool), 1 - SIMILARITY
    for q in range(len(ids)):
        if done[q]:
            continue
        found, shared = lists.overlapping(q, max(1, math.ceil((1 - 2 * far) * lists.sizes[q] - 1e-9)))
        union = lists.sizes[q] + lists.sizes[found] - shared
        linked = 100 * shared >= round(100 * SIMILARITY) * union
        for g in np.unique(group[found[linked]]):
            group[group == g] = group[q]
        distance = 1 - shared / union
        outside = distance[group[found] != group[q]]
        done[found[linked & (distance + far + 1e-9 < outside.min(initial=2 * far))]] = True
        done[q] = True
    heads = pd.Series(ids).groupby(group).transform("min").to_numpy()
    return pd.DataFrame({"a": ids, "b": heads})[ids != heads]


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the least id that links lead to.

    ``docs`` needs unique doc_id and text. Null and blank texts have no shingles and stand alone.
    """
    docs = docs.select("doc_id", "text")
    lonely = _lonely(docs.mapInPandas(_sampled_shingles, "shingle long, doc_id long"))
    sized = materialize(docs.join(lonely.hint("shuffle_hash"), "doc_id", "left").fillna(0, ["lonely"]).mapInPandas(
        _sets_of_sociable, "doc_id long, n_shingles long, set_print binary, shingles array<long>"))
    same = materialize(sized.where("set_print IS NOT NULL").groupBy("set_print").agg(F.min("doc_id").alias("first")))
    firsts = same.select(F.col("first").alias("doc_id")).hint("shuffle_hash")
    sets = materialize(sized.join(firsts, "doc_id").select("doc_id", "shingles"))
    links = _cells(materialize(_neighbourhoods(sets))).groupBy("place", "i", "j").applyInPandas(link_cell, "a long, b long")
    copies = sized.select("doc_id", "set_print").join(same, "set_print").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    classes = connected_components(links.unionByName(copies))
    return sized.select("doc_id", "n_shingles").join(classes, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole document table."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents", "doc_id", "text"))

"""Removal of passages that an earlier document holds too, found with suffix automata.

Every window of ``WINDOW`` words that also starts in a document with a smaller id goes, with all
words it covers; overlapping windows make one span. Windows are judged on the texts as they came.

Matching every document with every other one would grow with the square of the corpus, so an exact
screen comes first. A window's anchor is the least hash among its ``ANCHOR``-word n-grams; equal
windows have equal anchors. Only windows whose anchor occurs in several documents go on. The first
document to hold an anchor is the reference for it. References are packed into shards, each shard's
passages become one suffix automaton, and the other documents' passages stream through the automaton
of their anchor's shard. Windows that the reference lacks although it holds the anchor are compared
among themselves by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.automaton import SuffixAutomaton
from marketlens.llm.corpus import WHITE_SPACE, read_table, text_or_empty
from marketlens.llm.wordhash import in_batches, ngram_hashes, word_hashes
from marketlens.session import materialize

WINDOW = 13
ANCHOR = 6
# Words of reference and streamed passages in a shard, about.
SHARD_WORDS = 200_000


def _window_anchors(words: np.ndarray) -> np.ndarray:
    """Place of the anchor of each window of ``words``."""
    grams = ngram_hashes(words, ANCHOR)
    span = WINDOW - ANCHOR + 1
    if len(grams) < span:
        return np.empty(0, np.int64)
    return np.lib.stride_tricks.sliding_window_view(grams, span).argmin(axis=1) + np.arange(len(grams) - span + 1)


def _texts(pdf: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, word hashes, anchor hash per window) of each text with a window."""
    row = 0
    for batch in in_batches(pdf["text"]):
        words, at = word_hashes(batch)
        grams, places = ngram_hashes(words, ANCHOR), _window_anchors(words)
        for first, end in zip(at, at[1:]):
            if end - first >= WINDOW:
                yield row, words[first:end], grams[places[first:end - WINDOW + 1]].view(np.int64)
            row += 1


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        ids, found = pdf["doc_id"].to_numpy(), [(row, np.unique(anchors)) for row, _, anchors in _texts(pdf)]
        yield pd.DataFrame({"anchor": np.concatenate([np.empty(0, np.int64), *(a for _, a in found)]),
                            "doc_id": np.repeat(ids[[r for r, _ in found]], [len(a) for _, a in found])})


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, end) of the stretches of equal values."""
    edges = np.flatnonzero(np.diff(keys)) + 1
    return zip(np.concatenate([[0], edges]), np.concatenate([edges, [len(keys)]]))


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of windows with shared anchors: the reference's id, the document, its first word's place, the words."""
    for pdf in batches:
        out = []
        for row, words, anchors in _texts(pdf):
            known = np.asarray(pdf["anchors"].iloc[row])
            order = np.argsort(known)
            at = np.minimum(np.searchsorted(known, anchors, sorter=order), len(known) - 1)
            hit = known[order[at]] == anchors
            refs = np.where(hit, np.asarray(pdf["refs"].iloc[row])[order[at]], np.iinfo(np.int64).min)
            out += [(refs[a], pdf["doc_id"].iloc[row], a, words[a:b + WINDOW - 1].view(np.int64)) for a, b in _runs(refs) if hit[a]]
        yield pd.DataFrame(out, columns=["ref", "doc_id", "place", "words"])


def _match_shard(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per streamed passage: the windows that an earlier document holds, and hashes of the undecided ones."""
    own = (pdf["ref"] == pdf["doc_id"]).to_numpy()
    automaton = SuffixAutomaton()
    for doc, words in zip(pdf["doc_id"][own], pdf["words"][own]):
        automaton.add(words.tolist(), int(doc))
    automaton.finish()
    out = []
    for doc, place, words in zip(pdf["doc_id"][~own], pdf["place"][~own], pdf["words"][~own]):
        held = np.array(automaton.windows_before(words.tolist(), WINDOW, int(doc)))
        hashes = ngram_hashes(np.asarray(words).view(np.uint64), WINDOW).view(np.int64)
        out.append((doc, (np.flatnonzero(held) + place).astype(np.int32), (np.flatnonzero(~held) + place).astype(np.int32), hashes[~held]))
    return pd.DataFrame(out, columns=["doc_id", "held", "open", "hashes"])


def _shards(passages: DataFrame) -> DataFrame:
    """Passages with their shard. A reference that very many documents repeat is copied to several parts."""
    size = F.size("words")
    own = F.col("ref") == F.col("doc_id")
    weights = materialize(passages.groupBy("ref").agg(F.sum(size).alias("weight")))
    packs = max(1, math.ceil((weights.agg(F.sum("weight")).first()[0] or 0) / SHARD_WORDS))
    parts = F.ceil(F.col("weight") / SHARD_WORDS).cast("int")
    heavy = weights.where(F.col("weight") > SHARD_WORDS).select("ref", parts.alias("parts"))
    dealt = passages.join(heavy, "ref", "left")
    part = F.when(own, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")))
    light = dealt.where("parts IS NULL").withColumn("shard", F.pmod(F.xxhash64("ref"), F.lit(packs))).withColumn("part", F.lit(-1))
    return light.unionByName(dealt.where("parts IS NOT NULL").withColumn("shard", F.col("ref")).withColumn("part", F.explode(part))).drop("parts")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, places): first words of the windows that a document with a smaller id holds too."""
    anchors = docs.mapInPandas(_anchors, "anchor long, doc_id long").repartition("anchor")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("ref"), F.max("doc_id").alias("last")).where("ref < last")
    marks = anchors.join(shared.drop("last").hint("shuffle_hash"), "anchor").groupBy("doc_id").agg(
        F.collect_set(F.struct("anchor", "ref")).alias("marks"))
    marked = docs.join(marks.hint("shuffle_hash"), "doc_id").select(
        "doc_id", "text", F.col("marks.anchor").alias("anchors"), F.col("marks.ref").alias("refs"))
    passages = materialize(marked.mapInPandas(_passages, "ref long, doc_id long, place int, words array<long>"))
    matched = materialize(_shards(passages).groupBy("shard", "part").applyInPandas(
        _match_shard, "doc_id long, held array<int>, open array<int>, hashes array<long>"))
    undecided = matched.select("doc_id", F.inline(F.arrays_zip(F.col("open").alias("place"), F.col("hashes").alias("window"))))
    first = undecided.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    late = undecided.join(first, "window").where("first < doc_id").select("doc_id", F.array("place").alias("held"))
    return matched.select("doc_id", "held").where(F.size("held") > 0).unionByName(late).groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_list("held"))).alias("places"))


def _without(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
    out = []
    for text, starts in zip(texts, places):
        words = [w for w in text.translate(_TO_SPACE).split(" ") if w]
        gone = np.zeros(len(words) + 1, np.int64)
        if starts is not None:
            np.add.at(gone, starts, 1)
            np.add.at(gone, np.asarray(starts) + WINDOW, -1)
        gone = np.cumsum(gone)[:-1] > 0
        out.append((len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g) if gone.any() else " ".join(words)))
    return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])


_TO_SPACE = str.maketrans(dict.fromkeys(WHITE_SPACE, " "))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (unique doc_id, text, any other columns) with n_words, n_removed and kept_text, replaced if there.

    ``kept_text`` holds the words that stay, joined by single spaces. Null counts as the empty text.
    """
    places = materialize(repeated_windows(docs.select("doc_id", "text")))
    docs = docs.drop("n_words", "n_removed", "kept_text")
    joined = docs.join(places.withColumnRenamed("places", "_places").hint("shuffle_hash"), "doc_id", "left")
    without = F.pandas_udf(_without, "struct<n_words: long, n_removed: long, kept_text: string>")
    return joined.withColumn("_kept", without(text_or_empty(), F.col("_places"))).select(*docs.columns, "_kept.*")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, removed words and the digest of those that stay."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents", "doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

"""Near-duplicate texts by fast similarity sketches, banding, and an exact comparison of every candidate.

A text's set holds its distinct ``SHINGLE``-word shingles (A-Z folded); a shorter text is one shingle, a text without
words has an empty set and no links. Two texts link when their sets' Jaccard similarity is ``SIMILARITY`` or more.

* A sketch has ``BINS`` entries. In every round each shingle is hashed to one bin, and a bin that is still empty keeps
  the least hash it gets. After ``BINS`` rounds each further round fills one bin from all shingles, so none stays
  empty. Two sketches agree in about the share of entries that is the sets' similarity, closely concentrated around it.
* ``ROWS`` entries make a band. Texts with an equal band share a bucket. At the similarity wanted, all ``BANDS`` bands
  differ for about one pair in ten million; more similar ones are missed still less.
* Texts with the same set go on as one. Each is compared with the least text of the buckets that it shares most.
  A large group of near copies is settled here, with one comparison per text.
* Buckets that still hold more than one class are searched. Those that share a text, directly or through others, form
  a neighbourhood. Every text outside its largest class is compared with all others there, by sketch first. Sets are
  compared where sketches come near enough, and only links that join two classes are written out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.corpus import read_table
from marketlens.llm.near_dedup import shingle_sets
from marketlens.llm.wordhash import mix
from marketlens.session import materialize

SHINGLE = 2
SIMILARITY = 0.8
ROWS = 5
BANDS = 40
BINS = ROWS * BANDS
# Different sets with fewer shingles are never similar enough.
LEAST_SHINGLES = math.ceil(SIMILARITY / (1 - SIMILARITY) - 1e-9)
# How far a sketch may be off; at 200 entries, more than 5 standard deviations.
SKETCH_ERROR = 0.15
# Shingles of the texts that one task compares with others, about.
CELL_SHINGLES = 250_000
_EMPTY = np.uint64(2**64 - 1)
_ROUND = np.uint64(0x9E3779B97F4A7C15)
_ROUNDS = np.arange(1, 2 * BINS + 1, dtype=np.uint64) * _ROUND


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` entries for each set of hashes; sets must not be empty."""
    out = np.full(len(sets) * BINS, _EMPTY)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate([np.empty(0, np.uint64), *sets])
    for turn in range(2 * BINS):
        if not len(items):
            break
        hashed = mix(items + _ROUNDS[turn])
        bins = (hashed >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32) if turn < BINS else turn - BINS
        place = owner * BINS + np.asarray(bins, np.int64)
        free = out[place] == _EMPTY
        np.minimum.at(out, place[free], (hashed[free] & np.uint64(2**32 - 1)) | np.uint64(turn) << np.uint64(32))
        texts = np.unique(owner)
        open_texts = np.zeros(len(sets), bool)
        open_texts[texts] = (out.reshape(-1, BINS)[texts] == _EMPTY).any(axis=1)
        left = open_texts[owner]
        items, owner = items[left], owner[left]
    return out.reshape(-1, BINS)


def band_keys(sketched: np.ndarray) -> np.ndarray:
    """One hash per band and sketch; equal only for the same band."""
    rows = mix(sketched).reshape(len(sketched), BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :]
    for i in range(ROWS):
        keys = mix(keys * _ROUND + rows[:, :, i])
    return keys.view(np.int64)


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        sets = list(shingle_sets(pdf["text"], SHINGLE))
        rows = [i for i, s in enumerate(sets) if len(s) >= LEAST_SHINGLES]
        sketched = sketches([sets[i] for i in rows])
        bands, short = np.full((2, len(sets)), None, object)
        for i, keys, sketch in zip(rows, band_keys(sketched), sketched.astype(np.uint8)):
            bands[i], short[i] = keys, sketch.tobytes()
        yield pd.DataFrame({"doc_id": pdf["doc_id"].to_numpy(), "n_shingles": [len(s) for s in sets],
                            "set_print": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                            "bands": bands, "sketch": short})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame({"doc_id": pdf["doc_id"], "shingles": [s.view(np.int64) for s in shingle_sets(pdf["text"], SHINGLE)]})


def _linked(shared: int | Column, union: int | Column) -> bool | Column:
    return 100 * shared >= round(100 * SIMILARITY) * union


def _links_among(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose sets are similar enough."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("_shared", F.size(F.array_intersect("_a", "_b")))
    return both.where(_linked(F.col("_shared"), F.size("_a") + F.size("_b") - F.col("_shared"))).select("a", "b")


def _search_cell(pdf: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join the classes of each place, from the texts that ``ask`` to those that are ``held``."""
    pdf = pdf.sort_values(["place", "doc_id"])
    ids, classes, held, ask, sets = (pdf[c].to_numpy() for c in ("doc_id", "class", "held", "ask", "shingles"))
    sketched = np.frombuffer(b"".join(pdf["sketch"]), np.uint8).reshape(-1, BINS)
    edges = np.flatnonzero(np.diff(pdf["place"].to_numpy())) + 1
    found = []
    for first, end in zip([0, *edges], [*edges, len(pdf)]):
        group = classes[first:end].copy()
        for q in np.flatnonzero(ask[first:end]):
            others = np.flatnonzero(held[first:end] & (group != group[q]))
            agree = (sketched[first:end][others] == sketched[first + q]).mean(axis=1)
            near = np.flatnonzero(agree >= SIMILARITY - SKETCH_ERROR)
            # The most similar first: one link is enough for a class.
            for t in others[near[np.argsort(-agree[near], kind="stable")]]:
                if group[t] != group[q]:
                    x, y = sets[first + q], sets[first + t]
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    if _linked(shared, len(x) + len(y) - shared):
                        found.append((ids[first + q], ids[first + t]))
                        group[group == group[t]] = group[q]
    return pd.DataFrame(found, columns=["a", "b"])


def _neighbourhoods(members: DataFrame, classes: DataFrame) -> DataFrame:
    """(doc_id, class, place): the texts of the buckets that hold several classes; a place joins what shares a text."""
    met = materialize(members.join(classes, "doc_id"))
    mixed = met.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("band")
    places = connected_components(met.join(mixed, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    return places.select(F.col("node").alias("doc_id"), F.col("component").alias("place")).join(classes, "doc_id")


def _cells(placed: DataFrame) -> DataFrame:
    """``placed`` with the cells it is searched in. A text that asks meets every text of its place in one of them.

    The largest class of a place does not ask. So its texts are copied once for every part of the others only.
    """
    placed = materialize(placed.withColumn("weight", F.size("shingles")))
    sums = placed.groupBy("place", "class").agg(F.sum("weight").alias("weight"))
    places = materialize(sums.groupBy("place").agg(F.max_by("class", F.struct("weight", "class")).alias("main"), F.sum("weight").alias("all"),
                                                   (F.sum("weight") - F.max("weight")).alias("asking")))
    packs = max(1, math.ceil((places.agg(F.sum("all")).first()[0] or 0) / CELL_SHINGLES))
    parts = lambda weight: F.greatest(F.lit(1), F.ceil(F.col(weight) / CELL_SHINGLES)).cast("int")
    dealt = placed.join(places.select("place", "main", parts("all").alias("columns"), parts("asking").alias("rows")), "place").withColumn("ask", F.col("class") != F.col("main"))
    small = dealt.where("columns = 1").withColumn("held", F.lit(True)).withColumn("cell", F.pmod(F.xxhash64("place"), F.lit(packs)))
    large = dealt.where("columns > 1")
    part = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asking = large.where("ask").withColumn("held", F.lit(False)).withColumn("row", part("rows")).withColumn("column", every("columns"))
    holding = large.withColumn("ask", F.lit(False)).withColumn("held", F.lit(True)).withColumn("column", part("columns")).withColumn("row", every("rows"))
    split = asking.unionByName(holding).withColumn("cell", F.xxhash64("place", "row", "column"))
    columns = ["cell", "place", "doc_id", "class", "ask", "held", "sketch", "shingles"]
    return small.select(columns).unionByName(split.select(columns))


def sketch_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the least id that links lead to.

    ``docs`` needs unique doc_id and text. Null and blank texts have no shingles and stand alone.
    """
    docs = docs.select("doc_id", "text")
    sized = materialize(docs.mapInPandas(_sketched, "doc_id long, n_shingles long, set_print binary, bands array<long>, sketch binary"))
    same = materialize(sized.where("set_print IS NOT NULL").groupBy("set_print").agg(F.min("doc_id").alias("first")))
    seeds = materialize(sized.where("bands IS NOT NULL").join(same.select(F.col("first").alias("doc_id")).hint("shuffle_hash"), "doc_id")
                        .select("doc_id", "bands", "sketch"))
    held = seeds.select("doc_id", F.explode("bands").alias("band"))
    shared = held.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").drop("last")
    members = materialize(held.join(shared, "band"))
    hubs = materialize(members.groupBy("doc_id", "hub").agg(F.count(F.lit(1)).alias("n")).groupBy("doc_id").agg(
        F.max_by("hub", F.struct("n", -F.col("hub"))).alias("hub")))
    sets = materialize(docs.join(hubs.select("doc_id").hint("shuffle_hash"), "doc_id").mapInPandas(_sets, "doc_id long, shingles array<long>"))
    stars = materialize(_links_among(hubs.where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")), sets))
    joined = connected_components(stars).select(F.col("node").alias("doc_id"), F.col("component").alias("class"))
    classes = materialize(hubs.select("doc_id").join(joined, "doc_id", "left").select("doc_id", F.coalesce("class", "doc_id").alias("class")))
    placed = _neighbourhoods(members, classes).join(sets, "doc_id").join(seeds.select("doc_id", "sketch"), "doc_id")
    links = stars.unionByName(_cells(placed).groupBy("cell").applyInPandas(_search_cell, "a long, b long"))

    copies = sized.select("doc_id", "set_print").join(same, "set_print").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links.unionByName(copies))
    return sized.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def sketch_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole document table, and which document of each stays."""
    return sketch_duplicate_classes(read_table(spark, tables_dir, "documents", "doc_id", "text")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))

"""Exact deduplication of an incoming batch against an immutable snapshot of the corpus.

A snapshot keeps one bucket per distinct text (its digest, the document that stays and the number
of copies) and static binary fuse filters over the digests, one per shard of about
``KEYS_PER_SHARD`` keys. Both are written once with the snapshot; new batches only read them. Copies inside a new batch are grouped first. The filters then screen the
batch's distinct digests, and only those that pass are joined with the snapshot's buckets, where
the texts themselves are compared.

Two texts are equal when they are identical after folding A-Z to a-z. Null counts as the empty
text. Of equal texts the row with the largest document id stays. Ids must be unique and not null.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import fusefilter
from marketlens.llm.corpus import fold_case, read_table, text_or_empty
from marketlens.session import materialize

KEYS_PER_SHARD = 1 << 14


@dataclass(frozen=True)
class Snapshot:
    """Written tables: the (doc_id, digest) rows, their buckets, and one filter per shard of the buckets."""

    digests: DataFrame
    buckets: DataFrame
    filters: DataFrame
    shards: int


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest): SHA-256 of each folded text, as bytes."""
    return docs.select("doc_id", F.unhex(F.sha2(fold_case(text_or_empty()), 256)).alias("digest"))


def group_copies(hashed: DataFrame) -> DataFrame:
    """One bucket per digest: ``keep_id`` (the largest id) and ``copies``; combined before the shuffle."""
    return hashed.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))


def _sharded(buckets: DataFrame, shards: int) -> DataFrame:
    key = F.xxhash64("digest")
    return buckets.select("digest", key.alias("key"), F.pmod(key, F.lit(shards)).alias("shard"))


def build_filters(buckets: DataFrame, shards: int) -> DataFrame:
    """One binary fuse filter per shard of the snapshot's digests."""
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        seed, segment, segments, data = fusefilter.build(np.unique(pdf["key"].to_numpy().view(np.uint64)))
        return pd.DataFrame({"shard": pdf["shard"].iloc[:1], "seed": seed, "segment": segment,
                             "segments": segments, "fingerprints": [data]})

    return _sharded(buckets, shards).select("shard", "key").groupBy("shard").applyInPandas(
        build, "shard long, seed long, segment long, segments long, fingerprints binary")


def screen(buckets: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Digests of ``buckets`` that the snapshot may hold: all that it holds, and about 1 in 256 others."""
    def probe(new: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if new.empty or held.empty:
            return new[["digest"]].iloc[:0]
        fuse = held[["seed", "segment", "segments", "fingerprints"]].iloc[0]
        return new.loc[fusefilter.contains(tuple(fuse), new["key"].to_numpy().view(np.uint64)), ["digest"]]

    return (_sharded(buckets, shards).groupBy("shard").cogroup(filters.groupBy("shard"))
            .applyInPandas(probe, "digest binary"))


def equal_texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (digest, old_id, new_id) whose two documents hold the same folded bytes."""
    wanted = materialize(pairs.select("digest", F.explode(F.array("old_id", "new_id")).alias("doc_id")))
    texts = docs.select("doc_id", fold_case(text_or_empty()).alias("folded")).join(wanted.hint("shuffle_hash"), "doc_id")
    # Equal when the least and the greatest text of a digest are the same.
    same = texts.groupBy("digest").agg((F.min("folded") == F.max("folded")).alias("same"))
    return pairs.join(same.where("same"), "digest").select("digest", "old_id", "new_id")


def take_snapshot(hashed: DataFrame) -> Snapshot:
    """Write the buckets and filters of written :func:`digests`."""
    buckets = materialize(group_copies(hashed))
    shards = max(1, buckets.count() // KEYS_PER_SHARD)
    return Snapshot(hashed, buckets, materialize(build_filters(buckets, shards)), shards)


def dedup_batch(docs: DataFrame, snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """Deduplicate ``batch`` (from :func:`digests`) against ``snapshot``; their ids are disjoint, and ``docs`` has the texts of both.

    One row per document of both: doc_id, digest, keep_id, group_size. Empty inputs give no rows.
    """
    old, new = snapshot.buckets, materialize(group_copies(batch))
    maybe = screen(new, snapshot.filters, snapshot.shards)
    pairs = materialize(maybe.join(new, "digest").join(
        old.select("digest", F.col("keep_id").alias("old_id"), F.col("copies").alias("old_copies")), "digest")
        .select("digest", "old_id", "old_copies", F.col("keep_id").alias("new_id"), F.col("copies").alias("new_copies")))
    found = equal_texts(docs, pairs.select("digest", "old_id", "new_id")).select("digest").join(pairs, "digest").select(
        "digest", F.greatest("old_id", "new_id").alias("all_keep"),
        (F.col("old_copies") + F.col("new_copies")).alias("all_copies"))
    found = materialize(found)

    def settled(hashed: DataFrame, buckets: DataFrame) -> DataFrame:
        groups = buckets.join(found, "digest", "left").select(
            "digest", F.coalesce("all_keep", "keep_id").alias("keep_id"),
            F.coalesce("all_copies", "copies").alias("group_size"))
        return hashed.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size")

    return settled(snapshot.digests, old).unionByName(settled(batch, new))


def dedup(docs: DataFrame) -> DataFrame:
    """Deduplicate a whole table that arrives in two loads: half its ids as snapshot, half as new batch."""
    hashed = materialize(digests(docs))
    late = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    return dedup_batch(docs, take_snapshot(hashed.where(~late)), hashed.where(late))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the copy that stays, the number of equal texts, and the digest of the folded text."""
    return dedup(read_table(spark, tables_dir, "documents", "doc_id", "text")).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM documents)
WINDOW same AS (PARTITION BY folded)
"""

"""From raw documents to a training mix: good texts, no copies, no benchmark items, balanced sources.

Each stage takes all documents that the one before it kept and returns those that it keeps, with the
columns of the document table. The last one adds ``copies``, how often the mix takes a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import decontamination, exact_dedup, mixing, near_dedup, quality
from marketlens.llm.corpus import read_table
from marketlens.session import materialize


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(materialize(dropped.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, calls good."""
    model = quality.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.score(spark, model) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the largest id, of every group of equal texts."""
    return _without(docs, exact_dedup.dedup(docs).where("doc_id <> keep_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of every class of near duplicates."""
    return _without(docs, near_dedup.near_duplicate_classes(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, in its own words or with other names and numbers."""
    return _without(docs, decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with the number of copies it takes of each."""
    mixed = mixing.mix(mixing.labelled_sizes(docs, read_table(spark, sf_dir, "labels")))
    taken = materialize(mixed.where("copies > 0").select("doc_id", "copies"))
    return docs.drop("copies").join(taken.hint("shuffle_hash"), "doc_id").select(*docs.drop("copies").columns, "copies")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the document table; every stage's result is written once and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

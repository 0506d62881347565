"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a word budget: its weight's share of all words, at most ``MAX_EPOCHS`` times its
own size, the excess going to the other sources by weight. As many complete epochs as fit are taken
first. The rest of the budget is filled by Efraimidis-Spirakis sampling: each document draws the key
``u ** (1 / quality)`` with u uniform on (0, 1), and documents are taken in falling order of key
until their summed sizes meet the budget. u is a hash of the document id and a seed, so reruns agree.

No source is sorted as a whole. Keys fall into narrow bins whose sizes are summed first; only the
one bin per source in which the budget runs out is put in exact order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.corpus import read_table, word_count
from marketlens.session import materialize

MAX_EPOCHS = 3
WEIGHTS = (1.0, 2.0, 3.0)
ROWS_PER_BIN = 1000
# Sampling weight of documents labelled good or bad; unlabelled ones weigh 1.
QUALITY_WEIGHTS = {1: 2.0, 0: 0.5}


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Per source: ``source_size``, ``target`` and ``rows``. Weights repeat over the sources in order, null last.

    With every target at min(cap, level * weight), the level is the first one, in rising order of
    cap / weight, that leaves its own source below its cap.
    """
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    # One row per source: small enough for windows without partitions.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    cap = F.col("source_size") * F.lit(float(MAX_EPOCHS))
    rising = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
    levelled = listed.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= cap)
    first_fit = F.first(F.when(F.col("fits"), F.col("level")), ignorenulls=True).over(everything)
    # Rounding can leave the last source a hair above its cap; then all sources stand at their caps.
    target = F.least(cap, F.coalesce(first_fit * F.col("weight"), cap))
    return levelled.select("source", "source_size", "rows", target.alias("target"))


def sampling_key(quality: Column, seed: int) -> Column:
    """``u ** (1 / quality)``, between 0 and 1; larger keys are taken first."""
    u = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return F.pow(u, 1.0 / quality)


def mix(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``sized`` holds doc_id (unique), source, size (words) and quality (sampling weight above 0; null
    counts as 1). Adds source_size, target and ``copies``, 0 to ``MAX_EPOCHS``. A source's taken words
    miss its target by half a document at most. An empty table gives an empty mix.
    """
    quality = F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    sized = materialize(sized.withColumn("_key", sampling_key(quality, seed)))
    targets = materialize(source_targets(sized, weights).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    known = targets.withColumnRenamed("source", "_source")
    bins = F.greatest(F.lit(1), F.ceil(F.col("rows") / ROWS_PER_BIN))
    docs = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_bin", F.floor((1 - F.col("_key")) * bins))
    filled = docs.groupBy("_source", "_bin").agg(F.sum("size").alias("_words"), F.first("rest").alias("_rest"))
    upto = F.sum("_words").over(Window.partitionBy("_source").orderBy("_bin"))
    edges = materialize(filled.select(F.col("_source").alias("_in"), F.col("_bin").alias("_at"), (upto - F.col("_words")).alias("_before"),
                                      (upto <= F.col("_rest")).alias("_whole"), (upto - F.col("_words") < F.col("_rest")).alias("_begun")))
    placed = docs.join(edges, F.col("_source").eqNullSafe(F.col("_in")) & (F.col("_bin") == F.col("_at")))
    columns = [*sized.columns, "source_size", "target", "epochs"]
    plain = placed.where("_whole OR NOT _begun").select(*columns, F.col("_whole").cast("int").alias("extra"))
    ordered = Window.partitionBy("_source").orderBy(F.desc("_key"), "doc_id")
    middle = F.col("_before") + F.sum("size").over(ordered) - F.col("size") / 2
    edge = placed.where("_begun AND NOT _whole").select(*columns, (middle <= F.col("rest")).cast("int").alias("extra"))
    return plain.unionByName(edge).withColumn("copies", (F.col("epochs") + F.col("extra")).cast("int")).drop("_key", "epochs", "extra")


def labelled_sizes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents as :func:`mix` takes them, with sampling weights from the quality labels there are."""
    weight = F.when(F.col("label") == 1, QUALITY_WEIGHTS[1]).when(F.col("label") == 0, QUALITY_WEIGHTS[0]).otherwise(1.0)
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("label"))
    return docs.select("doc_id", "source", word_count().alias("size")).join(known, "doc_id", "left").select(
        "doc_id", "source", "size", weight.alias("quality"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "source", "text")
    return mix(labelled_sizes(docs, read_table(spark, tables_dir, "labels"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

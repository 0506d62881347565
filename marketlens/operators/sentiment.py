"""Lexicon sentiment of review comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import letter_tokens
from marketlens.operators.stats import checked_broadcast


def word_polarity(lexicon: DataFrame) -> DataFrame:
    """One polarity per lower-cased word: the mean over the languages that list it."""
    return lexicon.groupBy(F.lower("word").alias("word")).agg(F.avg("polarity").alias("polarity"))


def listing_sentiment(reviews: DataFrame, lexicon: DataFrame, keys=("city", "listing_id"),
                      text_col: str = "comments") -> DataFrame:
    """Per listing: number of reviews with a comment and their mean score.

    A review scores the mean polarity of its lexicon words, every occurrence counted, or 0 without
    any. Comments are read once. Reviews have no unique key (repeated rows are copies), so their
    words are grouped by a hash of the comment: equal comments score alike and are counted together.
    """
    words = checked_broadcast(word_polarity(lexicon))
    said = reviews.where(F.col(text_col).isNotNull()).groupBy(*keys, F.sha2(text_col, 256).alias("_comment")).agg(
        F.count(F.lit(1)).alias("_copies"), F.first(text_col).alias("_text"))
    tokens = said.select(*keys, "_comment", "_copies", F.explode_outer(letter_tokens("_text")).alias("word"))
    scored = tokens.join(words, "word", "left").groupBy(*keys, "_comment").agg(
        F.first("_copies").alias("_copies"), F.coalesce(F.avg("polarity"), F.lit(0.0)).alias("_score"))
    n = F.sum("_copies")
    return scored.groupBy(*keys).agg(n.alias("n_scored"), (F.sum(F.col("_score") * F.col("_copies")) / n).alias("sentiment"))

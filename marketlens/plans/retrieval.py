"""Similarity search and market question answering over caller-supplied embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.neighbors import cosine_top_k, usable_vectors
from marketlens.sources.tables import read_raw

EMBEDDING_DIM = 48


def vector_top_k(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """For every usable question vector, the k most similar document vectors with rank and text."""
    kv = usable_vectors(read_raw(spark, root, "knowledge_vectors"), dim=EMBEDDING_DIM)
    qs = kv.where(F.col("role") == "question")
    docs = kv.where(F.col("role") == "document")
    out = cosine_top_k(qs, docs, k=k)
    return out.select("question_id", "rank", "doc_id", "score", F.col("doc_city"), F.col("doc_text"))


def market_document_retrieval(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Answer the market questions with the best-matching market fact sheets.

    Fact sheets come from the listings (one per market). Each sheet is embedded in the space of
    the supplied document vectors as the normalised mean of its market's document embeddings;
    every usable question vector is then matched to its k most similar sheets by cosine.
    """
    from marketlens.plans.market import market_fact_sheets
    sheets = market_fact_sheets(spark, root)
    kv = usable_vectors(read_raw(spark, root, "knowledge_vectors"), dim=EMBEDDING_DIM)
    docs = kv.where(F.col("role") == "document")
    dims = F.posexplode(F.col("embedding")).alias("i", "x")
    centroid = (docs.select("city", dims).groupBy("city", "i").agg(F.avg(F.col("x").cast("double")).alias("x"))
                .groupBy("city").agg(F.array_sort(F.collect_list(F.struct("i", "x"))).alias("_p"))
                .select("city", F.transform("_p", lambda s: s["x"].cast("float")).alias("embedding")))
    sheet_vecs = sheets.join(centroid, "city").select(
        F.xxhash64("city").alias("vec_id"), "city", F.col("doc_text").alias("text"), "embedding")
    sheet_vecs = usable_vectors(sheet_vecs, dim=EMBEDDING_DIM)
    questions = kv.where(F.col("role") == "question")
    hits = cosine_top_k(questions, sheet_vecs, k=k)
    q = questions.select(F.col("vec_id").alias("question_id"), F.col("text").alias("question_text"),
                         F.col("city").alias("question_city"))
    return hits.join(q, "question_id").select(
        "question_id", "question_text", "question_city", "rank", F.col("doc_city").alias("city"), "score",
        F.col("doc_text"))

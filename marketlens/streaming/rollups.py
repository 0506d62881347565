"""Streaming rollups of calendar nights, reviews and captured offer payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import availability_flag, code_point_length, iso_date, money
from marketlens.operators.offers import with_prices


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None,
                file_glob: str | None = None, bytes_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over the folder ``path`` with a declared schema.

    A batch takes at most ``files_per_batch`` files, or files of about ``bytes_per_batch`` in all.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def run_update_stream(aggregated: DataFrame, table_path: str, checkpoint_path: str,
                      available_now: bool = True, processing_time: str | None = None):
    """Start ``aggregated`` in update mode, appending each batch's updated rows under its batch id.

    With ``available_now`` the query processes everything present and stops; otherwise it runs
    on a processing-time trigger and the caller manages its lifetime.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_rows(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch (the running totals after all batches)."""
    df = spark.read.parquet(table_path)
    rest = [c for c in df.columns if c not in keys and c != "batch_id"]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def calendar_occupancy_state(calendar_stream: DataFrame) -> DataFrame:
    """Running per-listing totals: nights, free nights, price sum and priced nights."""
    p = money("price")
    return calendar_stream.groupBy("city", "listing_id").agg(
        F.count(F.lit(1)).alias("nights"), F.sum(availability_flag("available")).alias("free"),
        F.sum(p).alias("price_sum"), F.count(p).alias("priced"))


def occupancy_from_state(state: DataFrame, days: int = 30) -> DataFrame:
    occ = F.lit(1.0) - F.col("free") / F.col("nights")
    avg = F.when(F.col("priced") > 0, F.col("price_sum") / F.col("priced"))
    return state.select("city", "listing_id", "nights", occ.alias("occupancy_rate"), avg.alias("avg_price"),
                        (avg * occ * F.lit(days)).alias("est_revenue"))


def review_activity_state(review_stream: DataFrame) -> DataFrame:
    """Running per (market, year) totals over reviews with a valid ISO date."""
    d = iso_date("date")
    return review_stream.where(d.isNotNull()).groupBy("city", F.year(d).alias("year")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum(code_point_length("comments")).alias("length_sum"),
        F.count("comments").alias("n_comments"))


def review_activity_from_state(state: DataFrame) -> DataFrame:
    avg = F.when(F.col("n_comments") > 0, F.col("length_sum") / F.col("n_comments"))
    return state.select("city", "year", "n_reviews", avg.cast("double").alias("avg_comment_length"))


def offer_prices_state(payload_stream: DataFrame) -> DataFrame:
    """Running per (market, capture day) totals; prices are extracted per payload without state."""
    priced = with_prices(payload_stream)
    total = F.aggregate("prices", F.lit(0.0), lambda a, p: a + p)
    per_payload = priced.select("city", "fetched_at", F.size("prices").alias("_n"), total.alias("_s"),
                                F.array_max("prices").alias("_m"))
    day = F.window("fetched_at", "1 day")
    return per_payload.groupBy("city", day.alias("w")).agg(
        F.count(F.lit(1)).alias("n_payloads"), F.sum("_n").alias("n_prices"), F.sum("_s").alias("price_sum"),
        F.max("_m").alias("max_price"))


def offer_prices_from_state(state: DataFrame) -> DataFrame:
    avg = F.when(F.col("n_prices") > 0, F.col("price_sum") / F.col("n_prices"))
    return state.select("city", F.to_date(F.col("w.start")).alias("day"), "n_payloads", "n_prices",
                        avg.alias("avg_price"), "max_price")

"""Monthly booking rate and revenue of each listing, forecast from what was known at a cut-off date."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import availability_flag, iso_date, money
from marketlens.ml import training as TR
from marketlens.operators.clean import in_price_band, latest_snapshot
from marketlens.session import materialize, output_dir
from marketlens.sources.tables import read_raw

CUTOFF = "2025-01-01"
# The model learns to forecast this many months from the nights before them.
LEARNED_MONTHS = 3
RECENT_DAYS = 60
# Nights at the market's rate that a listing's own nights are mixed with, so that few nights say little.
PRIOR_NIGHTS = 20
KEYS = ["city", "listing_id"]
FEATURES = ("past_rate", "recent_rate", "market_rate", "accommodates", "entire_home", "reviews_per_month")


def booked_nights(calendar: DataFrame) -> DataFrame:
    """city, listing_id, date, booked (0/1) and the price within the plausible range; repeated rows stay."""
    price = money("price")
    return calendar.select(*KEYS, iso_date("date").alias("date"), (1 - availability_flag("available")).alias("booked"),
                           F.when(in_price_band(price), price).alias("price")).where("date IS NOT NULL")


def monthly_rates(nights: DataFrame) -> DataFrame:
    return nights.groupBy(*KEYS, F.trunc("date", "month").alias("month")).agg(F.count(F.lit(1)).alias("nights"), F.avg("booked").alias("actual_rate"))


def with_features(months: DataFrame, nights: DataFrame, listings: DataFrame, as_of: str) -> DataFrame:
    """``months`` with past_price and :data:`FEATURES`, from nights and listing rows before ``as_of`` alone.

    A listing without earlier nights gets its market's rate, a market without any the rate of all markets.
    """
    known = nights.where(F.col("date") < F.lit(as_of).cast("date"))
    recent = F.col("date") >= F.date_sub(F.lit(as_of).cast("date"), RECENT_DAYS)
    past = known.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n"), F.sum("booked").alias("_b"), F.count_if(recent).alias("_rn"),
                                    F.sum(F.when(recent, F.col("booked"))).alias("_rb"), F.avg("price").alias("past_price"))
    markets = known.groupBy("city").agg(F.avg("booked").alias("market_rate"))
    everywhere = known.agg(F.avg("booked")).first()[0]
    seen = latest_snapshot(listings.where(iso_date("last_scraped") < F.lit(as_of).cast("date"))).select(
        "city", F.col("id").alias("listing_id"), "accommodates", (F.col("room_type") == "Entire home/apt").cast("double").alias("entire_home"), "reviews_per_month")
    shrunk = lambda booked, n: (F.coalesce(booked, F.lit(0)) + PRIOR_NIGHTS * F.col("market_rate")) / (F.coalesce(n, F.lit(0)) + PRIOR_NIGHTS)
    return (months.join(past, KEYS, "left").join(markets, "city", "left").join(seen, KEYS, "left")
            .withColumn("market_rate", F.coalesce("market_rate", F.lit(0.5 if everywhere is None else everywhere)))
            .withColumns({"past_rate": shrunk(F.col("_b"), F.col("_n")), "recent_rate": shrunk(F.col("_rb"), F.col("_rn"))})
            .select(*months.columns, "past_price", *FEATURES))


def booking_rate_forecast(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Booked share of each listing and month from ``cutoff`` on, forecast from earlier nights and listing rows.

    The model learns from the last months before the cut-off, with features as known before those. It is saved and
    loaded again to score. Per-market errors are written to ``scores`` beside the forecast.
    """
    nights = booked_nights(read_raw(spark, root, "calendar"))
    listings = read_raw(spark, root, "listings").select("city", "id", "last_scraped", "accommodates", "room_type", "reviews_per_month")
    start = str(spark.range(1).select(F.add_months(F.lit(cutoff).cast("date"), -LEARNED_MONTHS)).first()[0])
    learned = monthly_rates(nights.where(F.col("date").between(F.lit(start).cast("date"), F.date_sub(F.lit(cutoff).cast("date"), 1))))
    train = materialize(with_features(learned, nights, listings, start))
    out = output_dir(spark, "booking_rate_forecast", root)
    TR.fit_pipeline(train, FEATURES, TR.linear_model("actual_rate").setWeightCol("nights")).write().save(f"{out}/model")

    asked = with_features(monthly_rates(nights.where(F.col("date") >= F.lit(cutoff).cast("date"))), nights, listings, cutoff)
    scored = TR.predict(PipelineModel.load(f"{out}/model"), asked, FEATURES)
    rate = F.greatest(F.least("prediction", F.lit(1.0)), F.lit(0.0))
    forecast = scored.withColumn("predicted_rate", rate).select(
        *KEYS, "month", "nights", "actual_rate", "predicted_rate", "past_price", (F.col("past_price") * F.col("predicted_rate") * 30).alias("predicted_revenue"))
    forecast.write.mode("errorifexists").parquet(f"{out}/forecast")
    forecast = spark.read.parquet(f"{out}/forecast")
    TR.regression_scores(forecast, "actual_rate", "predicted_rate", by=["city"]).select("city", "n", "rmse", "mae", "r2").write.mode("errorifexists").parquet(f"{out}/scores")
    return forecast

"""Per-listing and per-market rollups of calendar and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import availability_flag, code_point_length, iso_date, money
from marketlens.functions.parsing import FALSE_WORDS, OFFERED_WORDS
from marketlens.operators.stats import exact_quantiles

NIGHTS_PER_MONTH = 30


def occupancy_revenue(calendar: DataFrame, keys=("city", "listing_id"), days: int = NIGHTS_PER_MONTH) -> DataFrame:
    """Booked share of nights, mean nightly price and estimated monthly revenue per listing.

    A night is free only when its flag reads 't'/'true'; anything else counts as booked.
    ``est_revenue = avg_price * occupancy_rate * days``.
    """
    keys = list(keys)
    agg = calendar.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("nights"),
        F.sum(availability_flag("available")).alias("_free"),
        F.avg(money("price")).alias("avg_price"),
    )
    occ = F.lit(1.0) - F.col("_free") / F.col("nights")
    return agg.select(
        *keys, "nights", occ.alias("occupancy_rate"), "avg_price",
        (F.col("avg_price") * occ * F.lit(days)).alias("est_revenue"),
    )


def availability_value(calendar: DataFrame, keys=("city", "listing_id")) -> DataFrame:
    """Share of nights offered (flag in t/true/1/yes) and the summed price of offered nights."""
    keys = list(keys)
    a = F.coalesce(F.lower("available").isin(*OFFERED_WORDS), F.lit(False)).cast("int")
    p = money("price")
    return calendar.groupBy(*keys).agg(
        F.avg(a).cast("double").alias("availability_rate"),
        F.coalesce(F.sum(p * a), F.lit(0.0)).alias("available_value"),
    )


def monthly_occupancy(calendar: DataFrame, keys=("city", "listing_id")) -> DataFrame:
    """Booked share per listing and month number (1-12), years merged; invalid dates dropped."""
    keys = list(keys)
    d = iso_date("date")
    return (
        calendar.where(d.isNotNull())
        .groupBy(*keys, F.month(d).alias("month"))
        .agg((F.lit(1.0) - F.avg(availability_flag("available"))).alias("monthly_occ"))
    )


def market_monthly_occupancy(calendar: DataFrame) -> DataFrame:
    """Share of rows marked booked ('f'/'false') per market and year-month."""
    d = iso_date("date")
    booked = F.coalesce(F.lower("available").isin(*FALSE_WORDS), F.lit(False)).cast("int")
    return (
        calendar.where(d.isNotNull())
        .groupBy("city", F.trunc(d, "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(booked).cast("double").alias("booked_share"))
    )


def relative_price(calendar: DataFrame) -> DataFrame:
    """Mean calendar price of each listing over the market median of listing mean prices."""
    per_listing = calendar.groupBy("city", "listing_id").agg(F.avg(money("price")).alias("avg_price"))
    medians = exact_quantiles(per_listing, ["city"], "avg_price", {"market_median": 0.5})
    out = per_listing.join(medians, "city", "left")
    rel = F.when(F.col("market_median") != 0, F.col("avg_price") / F.col("market_median"))
    return out.select("city", "listing_id", "avg_price", "market_median", rel.alias("price_relative"))


def calendar_modes(calendar: DataFrame) -> DataFrame:
    """Rows per weekday name with each market's modal weekday and modal month.

    Ties go to the alphabetically smallest day name and the smallest month number.
    """
    d = iso_date("date")
    valid = calendar.where(d.isNotNull()).select("city", d.alias("d"))
    by_day = valid.groupBy("city", F.date_format("d", "EEEE").alias("weekday")).agg(F.count(F.lit(1)).alias("n_rows"))
    by_month = valid.groupBy("city", F.month("d").alias("m")).agg(F.count(F.lit(1)).alias("c"))
    modal_month = by_month.groupBy("city").agg(
        F.min_by("m", F.struct(-F.col("c"), F.col("m"))).alias("modal_month"))
    w = Window.partitionBy("city")
    modal_day = F.min_by("weekday", F.struct(-F.col("n_rows"), F.col("weekday"))).over(w)
    return (
        by_day.withColumn("modal_weekday", modal_day)
        .join(modal_month, "city", "left")
        .select("city", "weekday", "n_rows", "modal_weekday", F.col("modal_month").cast("int"))
    )


def review_activity(reviews: DataFrame) -> DataFrame:
    """Reviews per market and year with the mean comment length in code points."""
    d = iso_date("date")
    return (
        reviews.where(d.isNotNull())
        .groupBy("city", F.year(d).alias("year"))
        .agg(F.count(F.lit(1)).alias("n_reviews"),
             F.avg(code_point_length("comments")).cast("double").alias("avg_comment_length"))
    )

"""Demand signals per listing: how fast reviews come in, and free gaps too short to be booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import iso_date, money
from marketlens.operators.clean import in_price_band
from marketlens.plans.sqlparts import band_sql, iso_date_sql, money_sql
from marketlens.sources.tables import read_raw

AS_OF = "2025-03-10"


def _is_free():
    return F.coalesce(F.lower("available").isin("t", "true"), F.lit(False))


def listing_review_velocity(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per listing: reviews per month over the 90 and 365 days that end with ``as_of``, and its occupancy.

    Copies of a review count once. Listings known only from their calendar have 0 reviews, listings
    without calendar rows a null occupancy.
    """
    reviews = read_raw(spark, root, "reviews").groupBy("city", "listing_id", "id").agg(F.max(iso_date("date")).alias("date"))
    age = F.datediff(F.lit(as_of).cast("date"), "date")
    recent = reviews.groupBy("city", "listing_id").agg(*[
        F.count_if((age >= 0) & (age < days)).alias(f"reviews_{days}d") for days in (90, 365)])
    booked = read_raw(spark, root, "calendar").groupBy("city", "listing_id").agg(
        (1 - F.avg(_is_free().cast("double"))).alias("occupancy_rate"))
    known = recent.join(booked, ["city", "listing_id"], "full").fillna(0, ["reviews_90d", "reviews_365d"])
    return known.select("city", "listing_id", "reviews_90d", "reviews_365d", (F.col("reviews_90d") / 3).alias("per_month_90d"),
                        (F.col("reviews_365d") / 12).alias("per_month_365d"), "occupancy_rate")


LISTING_REVIEW_VELOCITY_SQL = f"""
WITH r AS (SELECT city, listing_id, count(*) FILTER (WHERE age BETWEEN 0 AND 89) AS reviews_90d,
                  count(*) FILTER (WHERE age BETWEEN 0 AND 364) AS reviews_365d
           FROM (SELECT city, listing_id, DATE '{AS_OF}' - max({iso_date_sql('date')}) AS age FROM reviews GROUP BY city, listing_id, id) GROUP BY 1, 2),
c AS (SELECT city, listing_id, avg(CASE WHEN lower(available) IN ('t', 'true') THEN 0.0 ELSE 1.0 END) AS occupancy_rate
      FROM calendar GROUP BY 1, 2)
SELECT city, listing_id, coalesce(reviews_90d, 0) AS reviews_90d, coalesce(reviews_365d, 0) AS reviews_365d,
       coalesce(reviews_90d, 0) / 3 AS per_month_90d, coalesce(reviews_365d, 0) / 12 AS per_month_365d, occupancy_rate
FROM r FULL JOIN c USING (city, listing_id)
"""


def stranded_gap_nights(spark: SparkSession, root: str) -> DataFrame:
    """Booked and free stretches of every listing; free gaps between bookings below the minimum stay are stranded.

    Nights merge their repeated rows first, so a block of many units is one row per night before any
    window is sorted.
    """
    price = money("price")
    rows = read_raw(spark, root, "calendar").select(
        "city", "listing_id", iso_date("date").alias("date"), _is_free().alias("free"),
        F.when(in_price_band(price), price).alias("price"), "minimum_nights").where(F.col("date").isNotNull())
    nights = rows.groupBy("city", "listing_id", "date").agg(
        F.max("free").alias("free"), F.avg("price").alias("price"), F.min("minimum_nights").alias("minimum_nights"))
    # Days minus their rank within the listing and state are equal along a stretch.
    state = Window.partitionBy("city", "listing_id", "free").orderBy("date")
    stretches = nights.withColumn("run", F.date_sub("date", F.row_number().over(state))).groupBy("city", "listing_id", "free", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("nights"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("value"), F.min("minimum_nights").alias("min_stay"))
    order = Window.partitionBy("city", "listing_id").orderBy("start_date")
    between = (F.lag("end_date").over(order) == F.date_sub("start_date", 1)) & (F.lead("start_date").over(order) == F.date_add("end_date", 1))
    stranded = F.coalesce(F.col("free") & between & (F.col("nights") < F.col("min_stay")), F.lit(False))
    return stretches.select("city", "listing_id", "start_date", "end_date", F.when(F.col("free"), "free").otherwise("booked").alias("state"),
                            "nights", "value", "min_stay", stranded.cast("int").alias("stranded"))


STRANDED_GAP_NIGHTS_SQL = f"""
WITH n AS (SELECT city, listing_id, {iso_date_sql('date')} AS d, bool_or(coalesce(lower(available) IN ('t', 'true'), false)) AS free,
                  avg({money_sql('price')}) FILTER (WHERE {band_sql(money_sql('price'))}) AS price, min(minimum_nights) AS m
           FROM calendar WHERE {iso_date_sql('date')} IS NOT NULL GROUP BY 1, 2, 3),
e AS (SELECT *, CASE WHEN lag(d) OVER w = d - 1 AND lag(free) OVER w = free THEN 0 ELSE 1 END AS fresh
      FROM n WINDOW w AS (PARTITION BY city, listing_id ORDER BY d)),
g AS (SELECT *, sum(fresh) OVER (PARTITION BY city, listing_id ORDER BY d) AS run FROM e),
s AS (SELECT city, listing_id, run, free, min(d) AS start_date, max(d) AS end_date, count(*)::INT AS nights,
             coalesce(sum(price), 0) AS value, min(m) AS min_stay FROM g GROUP BY 1, 2, 3, 4)
SELECT s.city, s.listing_id, start_date, end_date, CASE WHEN s.free THEN 'free' ELSE 'booked' END AS state, nights, value, min_stay,
       CASE WHEN s.free AND nights < min_stay AND b.d IS NOT NULL AND a.d IS NOT NULL THEN 1 ELSE 0 END AS stranded
FROM s LEFT JOIN n b ON b.city = s.city AND b.listing_id = s.listing_id AND b.d = start_date - 1
LEFT JOIN n a ON a.city = s.city AND a.listing_id = s.listing_id AND a.d = end_date + 1
"""

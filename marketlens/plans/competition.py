"""How a listing's price stands among its nearest comparable listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.geo import planar_km
from marketlens.operators.clean import clean_listings, latest_snapshot
from marketlens.operators.neighbors import nearest_rows
from marketlens.operators.stats import checked_broadcast
from marketlens.plans.sqlparts import band_sql, iso_date_sql, money_sql
from marketlens.sources.tables import read_raw

COMPETITORS = 10


def _quantile(ordered: Column, p: float) -> Column:
    """Linear interpolation at position ``p * (n - 1)`` of a short sorted array."""
    at = p * (F.size(ordered) - 1)
    low, high = F.get(ordered, F.floor(at).cast("int")), F.get(ordered, F.ceil(at).cast("int"))
    return low + (high - low) * (at - F.floor(at))


def price_positions(listings: DataFrame, k: int = COMPETITORS) -> DataFrame:
    """Each listing's price against its ``k`` nearest others of the same market, room type and capacity.

    ``listings`` has one row per (city, id) with price, room_type, accommodates, coordinates and center_lat.
    """
    # A text key, in which a missing value is a value of its own.
    alike = F.to_json(F.struct("city", "room_type", "accommodates"))
    # Longitudes are scaled so that distances in degrees order listings as their distances in km do.
    rows = listings.withColumn("_alike", alike).withColumn("_across", F.col("longitude") * F.cos(F.radians("center_lat")))
    near = nearest_rows(rows, k + 1, "_alike", "latitude", "_across", "id", ("price", "longitude"))
    distance = planar_km(F.col("latitude") - F.col("near_latitude"), F.col("longitude") - F.col("near_longitude"), F.col("center_lat"))
    others = near.where("id <> near_id").withColumn("_km", distance)
    order = Window.partitionBy("_alike", "id").orderBy("_km", "near_id")
    found = others.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).groupBy("city", "id").agg(
        F.count(F.lit(1)).cast("int").alias("n_competitors"), F.max("_km").alias("max_distance_km"), F.sort_array(F.collect_list("near_price")).alias("_prices"))
    found = found.select("city", "id", "n_competitors", "max_distance_km", *[
        _quantile(F.col("_prices"), p).alias(name) for name, p in (("q25", 0.25), ("median_price", 0.5), ("q75", 0.75))])
    position = F.when(F.col("price") < F.col("q25"), "low").when(F.col("price") > F.col("q75"), "high").when(F.col("q25").isNotNull(), "fair")
    return listings.select("city", "id", "price").join(found, ["city", "id"], "left").fillna(0, ["n_competitors"]).select(
        "city", "id", "price", "n_competitors", "max_distance_km", "q25", "median_price", "q75",
        (F.col("price") / F.col("median_price") - 1).alias("price_gap"), position.alias("position"))


def competitor_price_position(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: the prices of its ten nearest comparable listings, and whether it is priced low, fair or high."""
    listings = clean_listings(read_raw(spark, root, "listings").select(
        "city", "id", "last_scraped", "price", "room_type", "accommodates", "latitude", "longitude"))
    centers = checked_broadcast(read_raw(spark, root, "markets").select("city", "center_lat"))
    return price_positions(latest_snapshot(listings, prefer=("price",)).join(centers, "city"))


COMPETITOR_PRICE_POSITION_SQL = f"""
WITH l AS (SELECT city, id, room_type, accommodates, latitude, longitude, center_lat, {money_sql('price')} AS price,
                  row_number() OVER (PARTITION BY city, id ORDER BY {iso_date_sql('last_scraped')} DESC NULLS LAST, {money_sql('price')} DESC) AS nth
           FROM listings JOIN markets USING (city)
           WHERE {band_sql(money_sql('price'))} AND latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (SELECT a.city, a.id, b.id AS other, b.price,
             sqrt(((a.latitude - b.latitude) * 111) ** 2 + ((a.longitude - b.longitude) * 111 * cos(radians(a.center_lat))) ** 2) AS km
      FROM l a JOIN l b ON a.city = b.city AND a.id <> b.id AND a.room_type IS NOT DISTINCT FROM b.room_type
           AND a.accommodates IS NOT DISTINCT FROM b.accommodates WHERE a.nth = 1 AND b.nth = 1),
n AS (SELECT city, id, count(*)::INT AS n, max(km) AS km, quantile_cont(price, 0.25) AS q25, median(price) AS med, quantile_cont(price, 0.75) AS q75
      FROM (SELECT *, row_number() OVER (PARTITION BY city, id ORDER BY km, other) AS k FROM p) WHERE k <= {COMPETITORS} GROUP BY 1, 2)
SELECT city, id, price, coalesce(n, 0) AS n_competitors, km AS max_distance_km, q25, med AS median_price, q75, price / med - 1 AS price_gap,
       CASE WHEN price < q25 THEN 'low' WHEN price > q75 THEN 'high' WHEN n > 0 THEN 'fair' END AS position
FROM l LEFT JOIN n USING (city, id) WHERE nth = 1
"""

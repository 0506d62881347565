"""Listings of all markets on common columns and units, for pooled analysis."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import money
from marketlens.plans.sqlparts import money_sql
from marketlens.session import output_dir
from marketlens.sources import parquet as pq
from marketlens.sources.tables import read_raw

log = logging.getLogger(__name__)

COMMON_COLUMNS = {
    "city": "string", "id": "bigint", "last_scraped": "string", "room_type": "string", "latitude": "double",
    "longitude": "double", "accommodates": "double", "bedrooms": "double", "beds": "double", "bathrooms": "double",
    "price": "double", "rating": "double", "number_of_reviews": "int", "estimated_occupancy_l365d": "int",
}


def bathroom_count(text: str | Column) -> Column:
    """``1.5 shared baths`` is 1.5, ``Half-bath`` is 0.5; null without a number or half bath."""
    text = F.col(text) if isinstance(text, str) else text
    number = F.regexp_extract(text, r"[0-9]+(\.[0-9]+)?", 0)
    return F.when(number != "", number.cast("double")).when(F.lower(text).contains("half-bath"), 0.5)


def market_exports(listings: DataFrame) -> tuple[list[DataFrame], set[str], list[str]]:
    """The markets' tables, the columns that all of them share, and the markets that rate up to 100.

    A market's table has only the columns that it fills. Markets with the same columns come in one table, so there are
    as many tables as formats, however many markets there are. One aggregate finds all of this.
    """
    columns = [c for c in listings.columns if c != "city"]
    rating = F.max("review_scores_rating") if "review_scores_rating" in columns else F.lit(None)
    found = listings.groupBy("city").agg(*[F.count(c).alias(c) for c in columns], rating.alias("_largest")).collect()
    formats: dict[tuple[str, ...], list[str]] = {}
    for r in found:
        formats.setdefault(tuple(c for c in columns if r[c]), []).append(r["city"])
    exports = [listings.where(F.col("city").isin(cities)).select("city", *filled) for filled, cities in sorted(formats.items())]
    return exports, set.intersection(*map(set, formats)) | {"city"} if formats else set(), sorted(r["city"] for r in found if (r["_largest"] or 0) > 5)


def on_common_columns(exports: list[DataFrame], rated_to_100: list[str]) -> DataFrame:
    """Market tables with different columns as one table in the common columns and units; absent columns are null."""
    known = exports[0].sparkSession.createDataFrame([], ", ".join(
        f"{c} {kind}" for c, kind in (COMMON_COLUMNS | {"price": "string", "bathrooms_text": "string", "review_scores_rating": "double"}).items()))
    united = reduce(lambda a, b: a.unionByName(b.select(*[c for c in b.columns if c in known.columns]), allowMissingColumns=True), exports, known)
    return united.withColumns({
        "bathrooms": F.coalesce("bathrooms", bathroom_count("bathrooms_text")), "price": money("price"),
        "rating": F.col("review_scores_rating") / F.when(F.col("city").isin(rated_to_100), 20.0).otherwise(1.0)}).select(*COMMON_COLUMNS)


def common_market_listings(spark: SparkSession, root: str) -> DataFrame:
    """Unite the markets' listings, whose columns differ, and write them partitioned by market.

    Repeated rows stay. ``shared_columns``, written beside ``listings``, names the columns that every market fills.
    """
    exports, shared, rated_to_100 = market_exports(read_raw(spark, root, "listings").drop("name", "description"))
    path = output_dir(spark, "common_market_listings", root)
    spark.createDataFrame([(c,) for c in sorted(shared)], "column_name string").coalesce(1).write.mode("errorifexists").parquet(f"{path}/shared_columns")
    log.info("columns that all markets share: %s; tables in %s", ", ".join(sorted(shared)), path)
    schema = spark.createDataFrame([], ", ".join(f"{c} {kind}" for c, kind in COMMON_COLUMNS.items())).schema
    table = on_common_columns(exports, rated_to_100) if exports else spark.createDataFrame([], schema)
    pq.write_partitioned(table, f"{path}/listings", "city")
    return pq.read_partitioned(spark, f"{path}/listings", schema).select(*COMMON_COLUMNS)


COMMON_MARKET_LISTINGS_SQL = f"""
SELECT city, id, last_scraped, room_type, latitude, longitude, accommodates, bedrooms, beds,
       coalesce(bathrooms, TRY_CAST(nullif(regexp_extract(bathrooms_text, '[0-9]+(\\.[0-9]+)?'), '') AS DOUBLE),
                CASE WHEN lower(bathrooms_text) LIKE '%half-bath%' THEN 0.5 END) AS bathrooms,
       {money_sql('price')} AS price,
       review_scores_rating / CASE WHEN max(review_scores_rating) OVER (PARTITION BY city) > 5 THEN 20 ELSE 1 END AS rating,
       number_of_reviews, estimated_occupancy_l365d
FROM listings
"""

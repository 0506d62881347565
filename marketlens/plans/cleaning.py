"""Cleaning jobs over the raw market tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import flag, money
from marketlens.operators import clean as C
from marketlens.plans.sqlparts import band_sql, flag_sql, iso_date_sql, money_sql
from marketlens.session import output_dir
from marketlens.sources.tables import LISTINGS_SCHEMA, read_raw
from marketlens.sources import parquet as pq
from marketlens.sources import versioned


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows with a parsed nightly price in [10, 2000] and both coordinates present."""
    return C.clean_listings(read_raw(spark, root, "listings"))


_LISTING_COLS = [f.name for f in LISTINGS_SCHEMA.fields]

CLEAN_LISTINGS_SQL = (
    "SELECT " + ", ".join(money_sql("price") + " AS price" if c == "price" else c for c in _LISTING_COLS)
    + f" FROM listings WHERE {band_sql(money_sql('price'))} AND latitude IS NOT NULL AND longitude IS NOT NULL"
)


def clean_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar nights with a parsed price in [10, 2000], typed date and 0/1 availability."""
    return C.clean_calendar(read_raw(spark, root, "calendar"))


CLEAN_CALENDAR_SQL = f"""
SELECT listing_id, {iso_date_sql('date')} AS date, {flag_sql('available')} AS available,
       {money_sql('price')} AS price, adjusted_price, minimum_nights, maximum_nights, city
FROM calendar WHERE {band_sql(money_sql('price'))}
"""


def price_text_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Listing price text parsed in the strict and the lenient mode, side by side."""
    df = read_raw(spark, root, "listings")
    return df.select("city", "id", F.col("price").alias("price_text"),
                     money("price", "strict").alias("price_strict"),
                     money("price", "lenient").alias("price_lenient"))


PRICE_TEXT_PARSING_SQL = f"""
SELECT city, id, price AS price_text, {money_sql('price')} AS price_strict,
       CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'), '([0-9]+\\.?[0-9]*|\\.[0-9]+)')
            THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END AS price_lenient
FROM listings
"""


def availability_flag_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Each raw availability text per market with its 0/1 flag, with and without a default."""
    df = read_raw(spark, root, "calendar")
    counts = df.groupBy("city", "available").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("city", "available", "n_rows", flag("available").alias("flag"),
                         flag("available", default=0).alias("flag_or_zero"))


AVAILABILITY_FLAG_PARSING_SQL = f"""
SELECT city, available, count(*) AS n_rows, {flag_sql('available')} AS flag,
       coalesce({flag_sql('available')}, 0) AS flag_or_zero
FROM calendar GROUP BY city, available
"""


def clean_market_tables(spark: SparkSession, root: str) -> DataFrame:
    """Clean listings, calendar and reviews of every market, write them partitioned by city,
    and report rows in, out and removed per market and table."""
    out = output_dir(spark, "clean_market_tables", root)
    raw = {n: read_raw(spark, root, n) for n in ("listings", "calendar", "reviews")}
    cleaned = {
        "listings": C.clean_listings(raw["listings"]),
        "calendar": C.clean_calendar(raw["calendar"]),
        "reviews": C.clean_reviews(raw["reviews"]),
    }
    parts = []
    for name, df in cleaned.items():
        path = f"{out}/{name}"
        pq.write_partitioned(df, path, "city")
        rows_out = spark.read.parquet(path).groupBy("city").agg(F.count(F.lit(1)).alias("rows_out"))
        rows_in = raw[name].groupBy("city").agg(F.count(F.lit(1)).alias("rows_in"))
        parts.append(
            rows_in.join(rows_out, "city", "left").select(
                "city", F.lit(name).alias("table_name"), "rows_in",
                F.coalesce("rows_out", F.lit(0)).cast("long").alias("rows_out"))
        )
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return report.withColumn("rows_removed", F.col("rows_in") - F.col("rows_out"))


CLEAN_MARKET_TABLES_SQL = f"""
SELECT city, 'listings' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE {band_sql(money_sql('price'))} AND latitude IS NOT NULL AND longitude IS NOT NULL) AS rows_out,
       count(*) - count(*) FILTER (WHERE {band_sql(money_sql('price'))} AND latitude IS NOT NULL AND longitude IS NOT NULL) AS rows_removed
FROM listings GROUP BY city
UNION ALL
SELECT city, 'calendar', count(*), count(*) FILTER (WHERE {band_sql(money_sql('price'))}),
       count(*) - count(*) FILTER (WHERE {band_sql(money_sql('price'))})
FROM calendar GROUP BY city
UNION ALL
SELECT city, 'reviews', count(*), count(*), 0 FROM reviews GROUP BY city
"""


def listing_snapshot_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge listing snapshots into the current listings table keyed by (city, id).

    The table stays under the job's stable output folder. For each key the latest ``last_scraped`` wins, ties broken
    deterministically. Only markets with a new or changed row are written; merging the same input again writes nothing.
    """
    path = output_dir(spark, "listing_snapshot_upsert", root, stable=True) + "/current"
    return upsert_latest(spark, read_raw(spark, root, "listings"), path)


def upsert_latest(spark: SparkSession, incoming: DataFrame, path: str,
                  keys=("city", "id"), order_col: str = "last_scraped") -> DataFrame:
    """Upsert ``incoming`` into the versioned table at ``path`` and return the table; the latest snapshot per key wins.

    Reads the current rows of those markets only that ``incoming`` names. A null market is a market of its own.
    """
    def merged(markets):
        rows = incoming.where(versioned.in_markets(markets))
        return C.latest_snapshot(held(markets).unionByName(rows), keys, order_col)

    def held(markets):
        return versioned.read_current(spark, path, incoming.schema, {m: v for m, v in versions.items() if m in markets})

    versions = versioned.current_versions(spark, path)
    named = {r[0] for r in incoming.select("city").distinct().collect()}
    known = named & versions.keys()
    changed = named - known
    if known:
        changed |= {r[0] for r in merged(known).subtract(held(known)).select("city").distinct().collect()}
    if changed:
        versions = versioned.write_markets(merged(changed), path, changed, versions)
    return versioned.read_current(spark, path, incoming.schema, versions)

"""Market rollup jobs: occupancy, revenue, prices, seasonality, reviews and offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import iso_date, money
from marketlens.operators import rollups as R
from marketlens.operators.clean import in_price_band
from marketlens.operators.offers import payload_price_summary
from marketlens.operators.sentiment import listing_sentiment
from marketlens.operators.stats import exact_quantiles, top_k
from marketlens.plans.sqlparts import band_sql, free_sql, iso_date_sql, money_sql
from marketlens.session import output_dir
from marketlens.sources import parquet as pq
from marketlens.sources.tables import read_raw


def listing_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: booked share of calendar nights, mean nightly price, estimated monthly revenue."""
    return R.occupancy_revenue(read_raw(spark, root, "calendar"))


LISTING_OCCUPANCY_SQL = f"""
SELECT city, listing_id, count(*) AS nights,
       1 - sum({free_sql()}) / count(*) AS occupancy_rate,
       avg({money_sql('price')}) AS avg_price,
       avg({money_sql('price')}) * (1 - sum({free_sql()}) / count(*)) * 30 AS est_revenue
FROM calendar GROUP BY city, listing_id
"""


def availability_value(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: share of nights offered and the summed price of the offered nights."""
    return R.availability_value(read_raw(spark, root, "calendar"))


AVAILABILITY_VALUE_SQL = f"""
SELECT city, listing_id,
       avg(CASE WHEN lower(available) IN ('t', 'true', '1', 'yes') THEN 1.0 ELSE 0.0 END) AS availability_rate,
       coalesce(sum({money_sql('price')} * CASE WHEN lower(available) IN ('t', 'true', '1', 'yes') THEN 1 ELSE 0 END), 0.0)
         AS available_value
FROM calendar GROUP BY city, listing_id
"""


def listing_monthly_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per listing and month number: booked share of nights; the table is also written per market."""
    df = R.monthly_occupancy(read_raw(spark, root, "calendar"))
    path = output_dir(spark, "listing_monthly_occupancy", root)
    pq.write_partitioned(df, path, "city")
    return spark.read.parquet(path).select("city", "listing_id", "month", "monthly_occ")


LISTING_MONTHLY_OCCUPANCY_SQL = f"""
SELECT city, listing_id, month({iso_date_sql('date')}) AS month, 1 - avg({free_sql()}) AS monthly_occ
FROM calendar WHERE {iso_date_sql('date')} IS NOT NULL GROUP BY 1, 2, 3
"""


def market_monthly_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per market and year-month: share of calendar rows marked booked."""
    return R.market_monthly_occupancy(read_raw(spark, root, "calendar"))


MARKET_MONTHLY_OCCUPANCY_SQL = f"""
SELECT city, date_trunc('month', {iso_date_sql('date')})::DATE AS month_start, count(*) AS n_rows,
       avg(CASE WHEN lower(available) IN ('f', 'false') THEN 1.0 ELSE 0.0 END) AS booked_share
FROM calendar WHERE {iso_date_sql('date')} IS NOT NULL GROUP BY 1, 2
"""


def relative_price(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: mean calendar price over the market median of listing mean prices."""
    return R.relative_price(read_raw(spark, root, "calendar"))


RELATIVE_PRICE_SQL = f"""
WITH l AS (SELECT city, listing_id, avg({money_sql('price')}) AS avg_price FROM calendar GROUP BY 1, 2),
m AS (SELECT city, quantile_cont(avg_price, 0.5) AS market_median FROM l WHERE avg_price IS NOT NULL GROUP BY 1)
SELECT l.city, l.listing_id, l.avg_price, m.market_median,
       CASE WHEN m.market_median <> 0 THEN l.avg_price / m.market_median END AS price_relative
FROM l LEFT JOIN m USING (city)
"""


def review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: mean lexicon polarity of its review comments."""
    return listing_sentiment(read_raw(spark, root, "reviews"), read_raw(spark, root, "sentiment_lexicon"))


def calendar_modes(spark: SparkSession, root: str) -> DataFrame:
    """Per market: calendar rows per weekday with the modal weekday name and modal month."""
    return R.calendar_modes(read_raw(spark, root, "calendar"))


CALENDAR_MODES_SQL = f"""
WITH v AS (SELECT city, {iso_date_sql('date')} AS d FROM calendar WHERE {iso_date_sql('date')} IS NOT NULL),
w AS (SELECT city, dayname(d) AS weekday, count(*) AS n_rows FROM v GROUP BY 1, 2),
mw AS (SELECT city, arg_min(weekday, (-n_rows, weekday)) AS modal_weekday FROM w GROUP BY 1),
mm AS (SELECT city, arg_min(m, (-c, m)) AS modal_month
       FROM (SELECT city, month(d) AS m, count(*) AS c FROM v GROUP BY 1, 2) GROUP BY 1)
SELECT w.city, w.weekday, w.n_rows, mw.modal_weekday, CAST(mm.modal_month AS INTEGER) AS modal_month
FROM w JOIN mw USING (city) JOIN mm USING (city)
"""


def review_activity_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per market and year: number of reviews and mean comment length."""
    return R.review_activity(read_raw(spark, root, "reviews"))


REVIEW_ACTIVITY_BY_YEAR_SQL = f"""
SELECT city, year({iso_date_sql('date')}) AS year, count(*) AS n_reviews, avg(length(comments)) AS avg_comment_length
FROM reviews WHERE {iso_date_sql('date')} IS NOT NULL GROUP BY 1, 2
"""


def price_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Per market and month: price mean, spread and count, and a market seasonality index."""
    cal = read_raw(spark, root, "calendar")
    d, p = iso_date("date"), money("price")
    monthly = (
        cal.where(d.isNotNull() & in_price_band(p))
        .groupBy("city", F.month(d).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_prices"), F.avg(p).alias("mean_price"),
             F.stddev_samp(p).alias("std_price"))
        .where(F.col("n_prices") > 10)
    )
    w = Window.partitionBy("city")
    index = F.avg("std_price").over(w) / F.avg("mean_price").over(w)
    return (monthly.withColumn("seasonality_index", index)
            .withColumn("high_seasonality", F.col("seasonality_index") > 0.3))


PRICE_SEASONALITY_SQL = f"""
WITH m AS (
  SELECT city, month({iso_date_sql('date')}) AS month, count(*) AS n_prices,
         avg({money_sql('price')}) AS mean_price, stddev_samp({money_sql('price')}) AS std_price
  FROM calendar WHERE {iso_date_sql('date')} IS NOT NULL AND {band_sql(money_sql('price'))}
  GROUP BY 1, 2 HAVING count(*) > 10)
SELECT *, avg(std_price) OVER (PARTITION BY city) / avg(mean_price) OVER (PARTITION BY city) AS seasonality_index,
       avg(std_price) OVER (PARTITION BY city) / avg(mean_price) OVER (PARTITION BY city) > 0.3 AS high_seasonality
FROM m
"""


def market_summary_frame(listings: DataFrame) -> DataFrame:
    """Per market over listings in the price band: count, mean and median price, mean capacity and bedrooms."""
    p = money("price")
    kept = listings.where(in_price_band(p)).withColumn("price", p)
    base = kept.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg("price").alias("avg_price"),
        F.avg("accommodates").alias("avg_accommodates"), F.avg("bedrooms").alias("avg_bedrooms"))
    med = exact_quantiles(kept, ["city"], "price", {"median_price": 0.5})
    return base.join(med, "city", "left").select(
        "city", "n_listings", "avg_price", "median_price", "avg_accommodates", "avg_bedrooms")


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per market: listing count, mean and median price, mean capacity and bedrooms (price band)."""
    return market_summary_frame(read_raw(spark, root, "listings"))


MARKET_SUMMARY_SQL = f"""
SELECT city, count(*) AS n_listings, avg({money_sql('price')}) AS avg_price,
       quantile_cont({money_sql('price')}, 0.5) AS median_price,
       avg(accommodates) AS avg_accommodates, avg(bedrooms) AS avg_bedrooms
FROM listings WHERE {band_sql(money_sql('price'))} GROUP BY city
"""


def market_fact_sheets(spark: SparkSession, root: str) -> DataFrame:
    """One text fact sheet per market, the corpus for market question answering."""
    s = market_summary_frame(read_raw(spark, root, "listings"))

    def fmt(c, decimals):
        return F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", F.round(c, decimals))).otherwise("n/a")

    text = F.concat(
        F.lit("Market "), F.col("city"), F.lit(": "), F.col("n_listings").cast("string"),
        F.lit(" listings; mean nightly price "), fmt(F.col("avg_price"), 0),
        F.lit("; median "), fmt(F.col("median_price"), 0),
        F.lit("; mean capacity "), fmt(F.col("avg_accommodates"), 1),
        F.lit(" guests; mean bedrooms "), fmt(F.col("avg_bedrooms"), 1), F.lit("."))
    return s.select("city", text.alias("doc_text"), "n_listings", "avg_price", "median_price")


def top_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Per market: the ten reviewers with the most reviews (ties by smaller reviewer id)."""
    reviews = read_raw(spark, root, "reviews")
    counts = reviews.groupBy("city", "reviewer_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    ranked = top_k(counts, ["city"], [F.col("n_reviews").desc(), F.col("reviewer_id").asc()], 10,
                   salt_cols=["reviewer_id"])
    return ranked.select("city", F.col("rank").cast("int"), "reviewer_id", "n_reviews")


TOP_REVIEWERS_SQL = """
SELECT city, CAST(rank AS INTEGER) AS rank, reviewer_id, n_reviews FROM (
  SELECT city, reviewer_id, count(*) AS n_reviews,
         row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, reviewer_id) AS rank
  FROM reviews GROUP BY city, reviewer_id) WHERE rank <= 10
"""

# Fixed market codes and season months used as model features.
MARKET_CODES = {"paris": 1, "seattle": 2}
PARIS_TOURISM_MONTHS = (6, 7, 8, 12)
PARIS_RAINY_MONTHS = (10, 11, 12, 1, 2)
SEATTLE_DRY_MONTHS = (7, 8, 9)
SEATTLE_VERY_RAINY_MONTHS = (11, 12, 1, 2)


def season_flag_columns(city, month) -> list:
    """city_code and the tourism and weather season flags for a (city, month)."""
    code = F.lit(0)
    for name, value in MARKET_CODES.items():
        code = F.when(city == name, F.lit(value)).otherwise(code)

    def flag(name, months):
        return ((city == name) & month.isin(*months)).cast("int")

    return [code.cast("int").alias("city_code"),
            flag("paris", PARIS_TOURISM_MONTHS).alias("is_tourism"),
            flag("paris", PARIS_RAINY_MONTHS).alias("is_rainy"),
            flag("seattle", SEATTLE_DRY_MONTHS).alias("is_dry"),
            flag("seattle", SEATTLE_VERY_RAINY_MONTHS).alias("is_very_rainy")]


def market_season_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per market and calendar month present: fixed market code and season flags."""
    cal = read_raw(spark, root, "calendar")
    d = iso_date("date")
    counts = cal.where(d.isNotNull()).groupBy("city", F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counts.select("city", "month", "n_rows", *season_flag_columns(F.col("city"), F.col("month")))


MARKET_SEASON_FLAGS_SQL = f"""
SELECT city, month, n_rows,
  CASE city WHEN 'paris' THEN 1 WHEN 'seattle' THEN 2 ELSE 0 END AS city_code,
  CASE WHEN city = 'paris' AND month IN (6, 7, 8, 12) THEN 1 ELSE 0 END AS is_tourism,
  CASE WHEN city = 'paris' AND month IN (10, 11, 12, 1, 2) THEN 1 ELSE 0 END AS is_rainy,
  CASE WHEN city = 'seattle' AND month IN (7, 8, 9) THEN 1 ELSE 0 END AS is_dry,
  CASE WHEN city = 'seattle' AND month IN (11, 12, 1, 2) THEN 1 ELSE 0 END AS is_very_rainy
FROM (SELECT city, month({iso_date_sql('date')}) AS month, count(*) AS n_rows FROM calendar
      WHERE {iso_date_sql('date')} IS NOT NULL GROUP BY 1, 2)
"""


def approx_price_quantiles(spark: SparkSession, root: str, relative_error: float = 1e-4) -> DataFrame:
    """Per market: approximate quartiles and 90th percentile of calendar prices (band), exact count.

    Uses mergeable quantile sketches (``percentile_approx``), whose rank error is bounded by
    ``relative_error * n``; memory per market stays fixed however many nights there are.
    """
    cal = read_raw(spark, root, "calendar")
    p = money("price")
    acc = int(round(1.0 / relative_error))
    qs = F.percentile_approx(p, [0.25, 0.5, 0.75, 0.9], acc)
    agg = cal.where(in_price_band(p)).groupBy("city").agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
    return agg.select("city", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])])


def approx_distinct_reviewers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per market: exact review count and HyperLogLog estimates of distinct reviewers and listings."""
    rev = read_raw(spark, root, "reviews")
    return rev.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.approx_count_distinct("reviewer_id", rsd).alias("approx_reviewers"),
        F.approx_count_distinct("listing_id", rsd).alias("approx_listings"))


def offer_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per captured payload: count, mean, median, min and max of the extracted nightly prices."""
    return payload_price_summary(read_raw(spark, root, "offer_payloads"))


REVIEW_SENTIMENT_SQL = """
WITH lex AS (SELECT lower(word) AS word, avg(polarity) AS pol FROM sentiment_lexicon GROUP BY 1),
r AS (SELECT row_number() OVER () AS rid, city, listing_id, comments FROM reviews WHERE comments IS NOT NULL),
t AS (SELECT rid, unnest(regexp_extract_all(lower(comments), '\\p{L}+')) AS tok FROM r),
s AS (SELECT rid, avg(pol) AS score FROM t JOIN lex ON t.tok = lex.word GROUP BY rid)
SELECT city, listing_id, count(*) AS n_scored, avg(coalesce(score, 0)) AS sentiment
FROM r LEFT JOIN s USING (rid) GROUP BY 1, 2
"""


def listing_features_frame(listings: DataFrame, calendar: DataFrame, reviews: DataFrame,
                           lexicon: DataFrame) -> DataFrame:
    """The market feature table: one row per kept listing with its calendar and review rollups.

    Listings and calendar are cleaned first (price band, coordinates); each fact table is
    aggregated once per listing before the joins, and the joins are left joins on
    (city, listing id), so listings without calendar or reviews keep null rollups.
    """
    from marketlens.operators.clean import clean_calendar, clean_listings, latest_snapshot
    from marketlens.functions import amenity_count
    used = listings.select("city", "id", "last_scraped", "price", "latitude", "longitude", "amenities", "host_is_superhost")
    kept = latest_snapshot(clean_listings(used))
    cal = clean_calendar(calendar).withColumnRenamed("listing_id", "id")
    occ = cal.groupBy("city", "id").agg(
        (F.lit(1.0) - F.avg(F.coalesce(F.col("available") == 1, F.lit(False)).cast("double"))).alias("occupancy_rate"),
        F.avg("price").alias("avg_price"))
    occ = occ.withColumn("est_revenue", F.col("avg_price") * F.col("occupancy_rate") * F.lit(R.NIGHTS_PER_MONTH))
    sent = listing_sentiment(reviews, lexicon).select("city", F.col("listing_id").alias("id"), "sentiment")
    out = kept.join(occ, ["city", "id"], "left").join(sent, ["city", "id"], "left")
    return out.select("city", "id", "price", "occupancy_rate", "avg_price", "est_revenue", "sentiment",
                      amenity_count("amenities").alias("amenities_count"),
                      F.coalesce(F.col("host_is_superhost") == "t", F.lit(False)).cast("int").alias("is_superhost"))


def listing_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Clean, roll up calendar and reviews per listing, join them to the listings and write the
    feature table partitioned by market."""
    table = listing_features_frame(read_raw(spark, root, "listings"), read_raw(spark, root, "calendar"),
                                   read_raw(spark, root, "reviews"), read_raw(spark, root, "sentiment_lexicon"))
    path = output_dir(spark, "listing_feature_table", root)
    pq.write_partitioned(table, path, "city")
    return spark.read.parquet(path).select("city", "id", "price", "occupancy_rate", "avg_price", "est_revenue",
                                           "sentiment", "amenities_count", "is_superhost")


LISTING_FEATURE_TABLE_SQL = f"""
WITH l AS (SELECT city, id, {money_sql('price')} AS price, amenities, host_is_superhost,
                  row_number() OVER (PARTITION BY city, id ORDER BY {iso_date_sql('last_scraped')} DESC) AS rn
           FROM listings WHERE {band_sql(money_sql('price'))} AND latitude IS NOT NULL AND longitude IS NOT NULL),
c AS (SELECT city, listing_id AS id, 1 - avg(CASE WHEN lower(available) IN ('t', 'true') THEN 1.0 ELSE 0.0 END) AS occ,
             avg({money_sql('price')}) AS avg_price
      FROM calendar WHERE {band_sql(money_sql('price'))} GROUP BY 1, 2),
lex AS (SELECT lower(word) AS word, avg(polarity) AS pol FROM sentiment_lexicon GROUP BY 1),
r AS (SELECT row_number() OVER () AS rid, city, listing_id, comments FROM reviews WHERE comments IS NOT NULL),
t AS (SELECT rid, unnest(regexp_extract_all(lower(comments), '\\p{{L}}+')) AS tok FROM r),
s AS (SELECT rid, avg(pol) AS score FROM t JOIN lex ON t.tok = lex.word GROUP BY rid),
snt AS (SELECT city, listing_id AS id, avg(coalesce(score, 0)) AS sentiment FROM r LEFT JOIN s USING (rid) GROUP BY 1, 2)
SELECT l.city, l.id, l.price, c.occ AS occupancy_rate, c.avg_price, c.avg_price * c.occ * 30 AS est_revenue, snt.sentiment,
       CAST(coalesce(len(string_split(l.amenities, ',')), 0) AS INTEGER) AS amenities_count,
       CASE WHEN l.host_is_superhost = 't' THEN 1 ELSE 0 END AS is_superhost
FROM l LEFT JOIN c USING (city, id) LEFT JOIN snt USING (city, id) WHERE l.rn = 1
"""


def top_earning_listings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per market: the k listings with the highest estimated monthly revenue from the calendar, with
    their occupancy, mean nightly price and price relative to the market median (ties by listing id)."""
    cal = read_raw(spark, root, "calendar")
    occ = R.occupancy_revenue(cal)
    rel = R.relative_price(cal).select("city", "listing_id", "market_median", "price_relative")
    ranked = top_k(occ.where(F.col("est_revenue").isNotNull()), ["city"],
                   [F.col("est_revenue").desc(), F.col("listing_id").asc()], k, salt_cols=["listing_id"])
    return ranked.join(rel, ["city", "listing_id"], "left").select(
        "city", F.col("rank").cast("int"), "listing_id", "est_revenue", "occupancy_rate", "avg_price",
        "market_median", "price_relative")


TOP_EARNING_LISTINGS_SQL = f"""
WITH o AS (SELECT city, listing_id, avg({money_sql('price')}) AS avg_price,
                  1 - sum({free_sql()}) / count(*) AS occupancy_rate,
                  avg({money_sql('price')}) * (1 - sum({free_sql()}) / count(*)) * 30 AS est_revenue
           FROM calendar GROUP BY 1, 2),
m AS (SELECT city, quantile_cont(avg_price, 0.5) AS market_median FROM o WHERE avg_price IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY est_revenue DESC, listing_id) AS rank
      FROM o WHERE est_revenue IS NOT NULL)
SELECT r.city, CAST(rank AS INTEGER) AS rank, listing_id, est_revenue, occupancy_rate, avg_price, market_median,
       CASE WHEN market_median <> 0 THEN avg_price / market_median END AS price_relative
FROM r LEFT JOIN m USING (city) WHERE rank <= 10
"""

"""Feature jobs over listings and calendar: geography, ratios, bins, encodings, splits and enrichments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import iso_date, money, month_number, weekday_number
from marketlens.operators import features as FE
from marketlens.operators.clean import in_price_band, latest_snapshot
from marketlens.operators.stats import (checked_broadcast, exact_quantiles, quota_split, top_k,
                                         unpivot_columns)
from marketlens.plans.sqlparts import band_sql, iso_date_sql, money_sql
from marketlens.session import output_dir
from marketlens.sources import parquet as pq
from marketlens.sources.tables import read_raw


def _listings(spark, root):
    return read_raw(spark, root, "listings")


def _banded(spark, root):
    """Listing rows with parsed price in [10, 2000]; price holds the parsed number."""
    df = _listings(spark, root)
    return df.withColumn("price", money("price")).where(in_price_band(F.col("price")))


def distance_to_center(spark: SparkSession, root: str) -> DataFrame:
    """Per listing row: distance in km from its market centre."""
    markets = checked_broadcast(read_raw(spark, root, "markets"))
    return FE.distance_to_center(_listings(spark, root), markets).select("city", "id", "distance_km")


DISTANCE_TO_CENTER_SQL = """
SELECT city, id, sqrt(power((latitude - center_lat) * 111, 2)
                    + power((longitude - center_lon) * 111 * cos(radians(center_lat)), 2)) AS distance_km
FROM listings JOIN markets USING (city)
"""


def coordinate_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per listing row: absolute distance of latitude and longitude from the market medians."""
    return FE.offsets_from_median(_listings(spark, root)).select("city", "id", "lat_offset", "lon_offset")


COORDINATE_OFFSETS_SQL = """
SELECT city, id, abs(latitude - ml) AS lat_offset, abs(longitude - mo) AS lon_offset
FROM listings JOIN (SELECT city, quantile_cont(latitude, 0.5) AS ml, quantile_cont(longitude, 0.5) AS mo
                    FROM listings GROUP BY city) USING (city)
"""


def group_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per listing row: price statistics of its neighbourhood and property type, and its distance from them."""
    df = _banded(spark, root).select("city", "id", "price", "neighbourhood_cleansed", "property_type")
    nb = df.groupBy("city", "neighbourhood_cleansed").agg(
        F.avg("price").alias("nb_mean"), F.stddev_samp("price").alias("nb_std"), F.count(F.lit(1)).alias("nb_count"))
    nb = nb.join(exact_quantiles(df, ["city", "neighbourhood_cleansed"], "price", {"nb_median": .5}),
                 ["city", "neighbourhood_cleansed"], "left")
    pt = df.groupBy("city", "property_type").agg(F.avg("price").alias("pt_mean"), F.count(F.lit(1)).alias("pt_count"))
    pt = pt.join(exact_quantiles(df, ["city", "property_type"], "price", {"pt_median": .5}),
                 ["city", "property_type"], "left")
    out = df.join(nb, ["city", "neighbourhood_cleansed"], "left").join(pt, ["city", "property_type"], "left")
    return out.select("city", "id", "price", "nb_mean", "nb_median", "nb_std", "nb_count", "pt_mean", "pt_median",
                      "pt_count", (F.col("price") - F.col("nb_mean")).alias("price_minus_nb_mean"),
                      (F.col("price") - F.col("nb_median")).alias("price_minus_nb_median"))


GROUP_PRICE_STATS_SQL = f"""
WITH p AS (SELECT city, id, {money_sql('price')} AS price, neighbourhood_cleansed AS nb, property_type AS pt
           FROM listings WHERE {band_sql(money_sql('price'))}),
n AS (SELECT city, nb, avg(price) AS nb_mean, quantile_cont(price, 0.5) AS nb_median, stddev_samp(price) AS nb_std,
             count(*) AS nb_count FROM p WHERE nb IS NOT NULL GROUP BY 1, 2),
t AS (SELECT city, pt, avg(price) AS pt_mean, quantile_cont(price, 0.5) AS pt_median, count(*) AS pt_count
      FROM p WHERE pt IS NOT NULL GROUP BY 1, 2)
SELECT p.city, id, price, nb_mean, nb_median, nb_std, nb_count, pt_mean, pt_median, pt_count,
       price - nb_mean AS price_minus_nb_mean, price - nb_median AS price_minus_nb_median
FROM p LEFT JOIN n ON p.city = n.city AND p.nb = n.nb LEFT JOIN t ON p.city = t.city AND p.pt = t.pt
"""


def capacity_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Per listing row: smoothed and guarded capacity ratios."""
    out = FE.capacity_ratios(_listings(spark, root))
    return out.select("city", "id", "nb_amenities", "guests_per_bedroom_s", "amenities_per_guest", "review_age_ratio",
                      "people_per_bedroom", "people_per_bathroom", "people_per_bed", "beds_per_bathroom",
                      "rooms_per_person")


CAPACITY_RATIOS_SQL = """
SELECT city, id, CAST(coalesce(len(string_split(amenities, ',')), 0) AS INTEGER) AS nb_amenities,
  accommodates / (bedrooms + 1) AS guests_per_bedroom_s,
  coalesce(len(string_split(amenities, ',')), 0) / (accommodates + 1) AS amenities_per_guest,
  number_of_reviews / (reviews_per_month + 0.1) AS review_age_ratio,
  accommodates / (bedrooms + 1e-8) AS people_per_bedroom, accommodates / (bathrooms + 1e-8) AS people_per_bathroom,
  accommodates / (beds + 1e-8) AS people_per_bed, beds / (bathrooms + 1e-8) AS beds_per_bathroom,
  (bedrooms + bathrooms) / (accommodates + 1e-8) AS rooms_per_person
FROM listings
"""

# Capacity and review columns combined pairwise and raised to powers.
INTERACTION_COLUMNS = ("accommodates", "bedrooms", "beds", "bathrooms", "number_of_reviews", "review_scores_rating")


def interaction_power_features(spark: SparkSession, root: str) -> DataFrame:
    """Per listing row: pairwise products and guarded quotients, squares, roots and logs."""
    df = _listings(spark, root)
    mins = FE.column_minimums(df, INTERACTION_COLUMNS)
    return df.select("city", "id", *FE.interaction_columns(INTERACTION_COLUMNS),
                     *FE.power_columns(INTERACTION_COLUMNS, mins))


def review_date_ages(spark: SparkSession, root: str, as_of: str = "2025-03-31") -> DataFrame:
    """Per listing row: date parts of the first and last review and their age in days at ``as_of``."""
    df = _listings(spark, root)
    return df.select("city", "id", *FE.iso_date_parts(df, ["first_review", "last_review"], as_of))


REVIEW_DATE_AGES_SQL = "SELECT city, id, " + ", ".join(
    f"year({iso_date_sql(c)}) AS {c}_year, month({iso_date_sql(c)}) AS {c}_month, "
    f"isodow({iso_date_sql(c)}) - 1 AS {c}_weekday, quarter({iso_date_sql(c)}) AS {c}_quarter, "
    f"date_diff('day', {iso_date_sql(c)}, DATE '2025-03-31') AS {c}_days_since"
    for c in ("first_review", "last_review")) + " FROM listings"

QUINTILE_COLUMNS = ("accommodates", "number_of_reviews", "reviews_per_month")


def price_quantile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Per listing row and continuous column: 0-based quintile bin within the market."""
    long = unpivot_columns(_listings(spark, root), ["city", "id"], QUINTILE_COLUMNS)
    return FE.quantile_bins(long, ["city", "column_name"]).select("city", "id", "column_name", "value", "bin")


TARGET_MEAN_COLUMNS = ("accommodates", "bedrooms", "bathrooms")


def target_mean_bins(spark: SparkSession, root: str, bins: int = 5) -> DataFrame:
    """Per market, column and value: mean price of rows with that value, cut into equal-width bins."""
    long = unpivot_columns(_banded(spark, root), ["city", "price"], TARGET_MEAN_COLUMNS)
    means = long.where(F.col("value").isNotNull()).groupBy("city", "column_name", "value").agg(
        F.avg("price").alias("mean_price"))
    w = Window.partitionBy("city", "column_name")
    lo, hi = F.min("mean_price").over(w), F.max("mean_price").over(w)
    raw = F.ceil(F.lit(float(bins)) * (F.col("mean_price") - lo) / (hi - lo)) - 1
    b = F.when(hi == lo, F.lit(bins // 2)).otherwise(F.greatest(raw, F.lit(0)))
    return means.withColumn("bin", b.cast("int"))


TARGET_MEAN_BINS_SQL = f"""
WITH p AS (SELECT city, {money_sql('price')} AS price, accommodates, bedrooms, bathrooms FROM listings
           WHERE {band_sql(money_sql('price'))}),
u AS (SELECT * FROM p UNPIVOT (value FOR column_name IN (accommodates, bedrooms, bathrooms))),
m AS (SELECT city, column_name, value, avg(price) AS mean_price FROM u GROUP BY 1, 2, 3)
SELECT city, column_name, value, mean_price,
  CAST(CASE WHEN max(mean_price) OVER w = min(mean_price) OVER w THEN 2
       ELSE greatest(ceil(5 * (mean_price - min(mean_price) OVER w) / (max(mean_price) OVER w - min(mean_price) OVER w)) - 1, 0)
       END AS INTEGER) AS bin
FROM m WINDOW w AS (PARTITION BY city, column_name)
"""


def min_max_rescale(spark: SparkSession, root: str, lo: float = 100.0, hi: float = 50.0) -> DataFrame:
    """Per listing row in the band: price rescaled linearly within its market onto [lo, hi]."""
    df = _banded(spark, root).select("city", "id", "price")
    rng = df.groupBy("city").agg(F.min("price").alias("_pmin"), F.max("price").alias("_pmax"))
    scaled = F.when(F.col("_pmax") != F.col("_pmin"), F.lit(lo) + (F.col("price") - F.col("_pmin"))
                    / (F.col("_pmax") - F.col("_pmin")) * F.lit(hi - lo))
    return df.join(rng, "city").select("city", "id", "price", scaled.alias("scaled"))


MIN_MAX_RESCALE_SQL = f"""
WITH p AS (SELECT city, id, {money_sql('price')} AS price FROM listings WHERE {band_sql(money_sql('price'))})
SELECT city, id, price, CASE WHEN mx <> mn THEN 100 + (price - mn) / (mx - mn) * (50 - 100) END AS scaled
FROM p JOIN (SELECT city, min(price) AS mn, max(price) AS mx FROM p GROUP BY city) USING (city)
"""


def rating_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per listing row: binary high-rating labels under the scale, band, 70th-percentile and fixed rules."""
    df = _listings(spark, root).select("city", "id", F.col("review_scores_rating").alias("rating"))
    stats = df.groupBy("city").agg(F.max("rating").alias("_max")).join(
        exact_quantiles(df, ["city"], "rating", {"_median": .5, "_q70": .7}), "city", "left")
    r = F.col("rating")
    t = F.when(F.col("_max") <= 5, 4.5).when(F.col("_max") <= 100, 80.0).otherwise(F.col("_median"))
    band = F.when(F.col("_max") <= 5, (r >= 4.5) & (r <= 5)).otherwise((r >= 80) & (r <= 100))

    def lab(c):
        return F.when(r.isNotNull(), c.cast("int"))

    return df.join(stats, "city", "left").select(
        "city", "id", "rating", lab(r >= t).alias("label_scale"), lab(band).alias("label_band"),
        lab(r >= F.col("_q70")).alias("label_q70"), lab(r >= 5.0).alias("label_fixed"))


RATING_LABELS_SQL = """
WITH s AS (SELECT city, max(review_scores_rating) AS mx, quantile_cont(review_scores_rating, 0.5) AS med,
                  quantile_cont(review_scores_rating, 0.7) AS q70 FROM listings GROUP BY city)
SELECT city, id, review_scores_rating AS rating,
  CAST(review_scores_rating >= CASE WHEN mx <= 5 THEN 4.5 WHEN mx <= 100 THEN 80 ELSE med END AS INTEGER) AS label_scale,
  CAST(CASE WHEN mx <= 5 THEN review_scores_rating BETWEEN 4.5 AND 5 ELSE review_scores_rating BETWEEN 80 AND 100 END
       AS INTEGER) AS label_band,
  CAST(review_scores_rating >= q70 AS INTEGER) AS label_q70, CAST(review_scores_rating >= 5.0 AS INTEGER) AS label_fixed
FROM listings JOIN s USING (city)
"""

CATEGORY_COLUMNS = ("neighbourhood_cleansed", "property_type", "room_type")


def category_long(df: DataFrame, cols=CATEGORY_COLUMNS) -> DataFrame:
    """(city, column_name, value) with nulls replaced by 'Unknown'."""
    long = unpivot_columns(df, ["city"], cols, value_type="string")
    return long.withColumn("value", F.coalesce("value", F.lit("Unknown")))


def category_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Per market: 0-based codes of listing categories in sorted order, nulls coded as 'Unknown'."""
    codes = FE.dense_codes(category_long(_listings(spark, root)), ["city", "column_name"])
    return codes.select("city", "column_name", "value", "code", "n_rows")


CATEGORY_ENCODING_SQL = f"""
WITH u AS (SELECT city, column_name, coalesce(value, 'Unknown') AS value FROM
  (SELECT city, {', '.join(CATEGORY_COLUMNS)} FROM listings)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(CATEGORY_COLUMNS)})))
SELECT city, column_name, value, CAST(row_number() OVER (PARTITION BY city, column_name ORDER BY value) - 1 AS INTEGER) AS code,
       count(*) AS n_rows
FROM u GROUP BY city, column_name, value
"""

FILL_COLUMNS = ("accommodates", "bedrooms", "beds", "bathrooms", "reviews_per_month", "review_scores_rating")


def median_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Per market and numeric column: median and mean fill values and the nulls they replace."""
    long = unpivot_columns(_listings(spark, root), ["city"], FILL_COLUMNS)
    base = long.groupBy("city", "column_name").agg(
        F.count_if(F.col("value").isNull()).alias("n_missing"), F.avg("value").alias("fill_mean"))
    med = exact_quantiles(long, ["city", "column_name"], "value", {"fill_median": .5})
    return base.join(med, ["city", "column_name"], "left").select("city", "column_name", "n_missing", "fill_median",
                                                                  "fill_mean")


MEDIAN_IMPUTATION_SQL = f"""
SELECT city, column_name, count(*) FILTER (WHERE value IS NULL) AS n_missing,
       quantile_cont(value, 0.5) AS fill_median, avg(value) AS fill_mean
FROM (SELECT city, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in FILL_COLUMNS)} FROM listings)
UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(FILL_COLUMNS)}))
GROUP BY city, column_name
"""


def standardization(spark: SparkSession, root: str) -> DataFrame:
    """Per listing row and numeric column: value centred on the market mean over the population std."""
    long = unpivot_columns(_listings(spark, root), ["city", "id"], FILL_COLUMNS)
    stats = long.groupBy("city", "column_name").agg(F.avg("value").alias("_mu"), F.stddev_pop("value").alias("_sd"))
    z = F.when(F.col("value").isNull(), None).when(F.col("_sd") == 0, 0.0).otherwise(
        (F.col("value") - F.col("_mu")) / F.col("_sd"))
    return long.join(stats, ["city", "column_name"], "left").select("city", "id", "column_name", "value", z.alias("z"))


STANDARDIZATION_SQL = f"""
WITH u AS (SELECT city, id, column_name, value FROM
  (SELECT city, id, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in FILL_COLUMNS)} FROM listings)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(FILL_COLUMNS)})))
SELECT city, id, column_name, value,
  CASE WHEN value IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (value - mu) / sd END AS z
FROM u JOIN (SELECT city, column_name, avg(value) AS mu, stddev_pop(value) AS sd FROM u GROUP BY 1, 2)
  USING (city, column_name)
"""

# Columns collapsed to their most frequent values, with how many values each keeps.
RARE_KEEP = {"amenities": 20, "neighbourhood_cleansed": 15, "property_type": 10}


def rare_category_collapse(spark: SparkSession, root: str, max_distinct: int = 50) -> DataFrame:
    """Per market: high-cardinality text columns collapsed to their top values plus 'other'."""
    df = _listings(spark, root)
    long = unpivot_columns(df, ["city"], list(RARE_KEEP), value_type="string")
    counts = long.groupBy("city", "column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    nd = counts.groupBy("city", "column_name").agg(F.count("value").alias("_nd"))
    keep_n = F.create_map(*[x for k, v in RARE_KEEP.items() for x in (F.lit(k), F.lit(v))])
    ranked = top_k(counts.where(F.col("value").isNotNull()), ["city", "column_name"],
                   [F.col("n_rows").desc(), F.col("value").asc()], max(RARE_KEEP.values()), rank_col="_rank",
                   salt_cols=["value"])
    kept = ranked.where(F.col("_rank") <= F.element_at(keep_n, F.col("column_name"))).select(
        "city", "column_name", "value", F.lit(True).alias("_keep"))
    out = counts.join(nd, ["city", "column_name"]).join(kept, ["city", "column_name", "value"], "left")
    collapsed = F.when(F.col("_nd") <= max_distinct, F.col("value")).when(F.col("_keep"), F.col("value")).otherwise(
        F.lit("other"))
    return out.select("city", "column_name", "value", "n_rows", collapsed.alias("collapsed"))


RARE_CATEGORY_COLLAPSE_SQL = """
WITH u AS (SELECT * FROM (SELECT city, amenities, neighbourhood_cleansed, property_type FROM listings)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN (amenities, neighbourhood_cleansed, property_type))),
c AS (SELECT city, column_name, value, count(*) AS n_rows FROM u GROUP BY ALL),
r AS (SELECT *, count(value) OVER (PARTITION BY city, column_name) AS nd,
        CASE WHEN value IS NOT NULL THEN row_number() OVER (PARTITION BY city, column_name, value IS NULL
                                                            ORDER BY n_rows DESC, value) END AS rk FROM c)
SELECT city, column_name, value, n_rows,
  CASE WHEN nd <= 50 THEN value
       WHEN rk <= CASE column_name WHEN 'amenities' THEN 20 WHEN 'neighbourhood_cleansed' THEN 15 ELSE 10 END THEN value
       ELSE 'other' END AS collapsed
FROM r
"""


def holdout_split(spark: SparkSession, root: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Train/test assignment of every (city, id) for a reproducible 80/20 holdout."""
    keys = _listings(spark, root).select("city", "id").distinct()
    return quota_split(keys, ["city"], ["city", "id"], test, seed)


def stratified_split(spark: SparkSession, root: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Train/test assignment holding the test share within each market price quartile."""
    df = _banded(spark, root)
    latest = latest_snapshot(df.select("city", "id", "last_scraped", "price"), prefer=["price"])
    long = latest.select("city", "id", "price", F.col("price").alias("value"))
    binned = FE.quantile_bins(long, ["city"], "value", q=4, min_distinct=0).withColumnRenamed("bin", "stratum")
    return quota_split(binned.select("city", "id", "price", "stratum"), ["city", "stratum"], ["city", "id"], test, seed)


def weekday_month_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Free-text weekday and month fields of the event feed as integers with the usual defaults."""
    ev = read_raw(spark, root, "local_events")
    return ev.select("city", "date", "event_name", "day_name", "month_text",
                     weekday_number("day_name").alias("weekday"), month_number("month_text").alias("month"))


WEEKDAY_MONTH_NORMALIZATION_SQL = """
SELECT city, date, event_name, day_name, month_text,
  CAST(CASE day_name WHEN 'Monday' THEN 0 WHEN 'Tuesday' THEN 1 WHEN 'Wednesday' THEN 2 WHEN 'Thursday' THEN 3
    WHEN 'Friday' THEN 4 WHEN 'Saturday' THEN 5 WHEN 'Sunday' THEN 6 WHEN '0' THEN 0 WHEN '1' THEN 1 WHEN '2' THEN 2
    WHEN '3' THEN 3 WHEN '4' THEN 4 WHEN '5' THEN 5 WHEN '6' THEN 6 ELSE 0 END AS INTEGER) AS weekday,
  CAST(coalesce(CASE WHEN regexp_full_match(month_text, '[+-]?[0-9]+') THEN TRY_CAST(month_text AS INTEGER) END, 1)
       AS INTEGER) AS month
FROM local_events
"""

SALE_MEASURES = ("area_m2", "rooms", "lat", "lon", "price")


def non_finite_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Property records with NaN and infinite measures replaced by nulls."""
    df = read_raw(spark, root, "property_sales")
    fixed = {c: F.when(F.isnan(c) | F.col(c).isin(float("inf"), float("-inf")), None).otherwise(F.col(c))
             for c in SALE_MEASURES}
    return df.withColumns(fixed)


NON_FINITE_CLEANUP_SQL = "SELECT sale_id, city, property_type, " + ", ".join(
    f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in SALE_MEASURES) + " FROM property_sales"


def listing_id_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive row numbers 1..n for the event feed (a table without ids), in a stated order."""
    from marketlens.operators.rownumbers import consecutive_ids
    ev = read_raw(spark, root, "local_events")
    order = ["city", "date", "event_name", "day_name", "month_text", "expected_attendance"]
    out = consecutive_ids(ev, order, "row_id")
    return out.select("row_id", *order)


LISTING_ID_ASSIGNMENT_SQL = """
SELECT row_number() OVER (ORDER BY city NULLS FIRST, date NULLS FIRST, event_name NULLS FIRST, day_name NULLS FIRST,
                          month_text NULLS FIRST, expected_attendance NULLS FIRST) AS row_id,
       city, date, event_name, day_name, month_text, expected_attendance
FROM local_events
"""


def amenity_column_split(spark: SparkSession, root: str) -> DataFrame:
    """Packed amenities split at every comma into positional pieces (long form), null-padded."""
    df = _listings(spark, root).select("city", "id", F.split("amenities", ",", -1).alias("_parts"))
    width = df.agg(F.max(F.size("_parts")).alias("n")).first()["n"] or 0
    if width <= 0:
        return df.select("city", "id", F.lit(None).cast("int").alias("position"),
                         F.lit(None).cast("string").alias("piece")).limit(0)
    pos = F.explode(F.sequence(F.lit(1), F.lit(int(width)))).alias("position")
    out = df.select("city", "id", "_parts", pos)
    return out.select("city", "id", F.col("position").cast("int"), F.get("_parts", F.col("position") - 1).alias("piece"))


AMENITY_COLUMN_SPLIT_SQL = """
WITH s AS (SELECT city, id, string_split(amenities, ',') AS parts FROM listings),
w AS (SELECT max(len(parts)) AS n FROM s)
SELECT city, id, CAST(p AS INTEGER) AS position, parts[p] AS piece FROM s, w, range(1, n + 1) t(p)
"""


def calendar_context_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Holiday and local-event flags on every calendar night; the enriched calendar is written per market."""
    cal = read_raw(spark, root, "calendar")
    markets = read_raw(spark, root, "markets").select("city", "country")
    holidays = read_raw(spark, root, "holidays").select("country", F.col("holiday_date").alias("date"))
    # Per (city, date) holiday set: bounded by markets x holiday days, both fixed dimensions.
    hol = checked_broadcast(markets.join(holidays, "country").select("city", "date").distinct()
                            .withColumn("holiday_flag", F.lit(1)))
    ev = read_raw(spark, root, "local_events")
    ev_d = iso_date("date")
    events = checked_broadcast(ev.where(ev_d.isNotNull()).groupBy("city", ev_d.alias("date")).agg(
        F.count_distinct("event_name").cast("int").alias("event_count")))
    out = (cal.withColumn("date", iso_date("date"))
           .join(hol, ["city", "date"], "left").join(events, ["city", "date"], "left")
           .select("listing_id", "city", "date", "available", "price",
                   F.coalesce("holiday_flag", F.lit(0)).cast("int").alias("holiday_flag"),
                   F.coalesce("event_count", F.lit(0)).cast("int").alias("event_count")))
    out = out.withColumn("event_flag", (F.col("event_count") > 0).cast("int"))
    path = output_dir(spark, "calendar_context_enrichment", root)
    pq.write_partitioned(out, path, "city")
    return spark.read.parquet(path).select("listing_id", "city", "date", "available", "price", "holiday_flag",
                                           "event_flag", "event_count")


CALENDAR_CONTEXT_ENRICHMENT_SQL = f"""
WITH h AS (SELECT DISTINCT city, holiday_date AS d FROM markets JOIN holidays USING (country)),
e AS (SELECT city, {iso_date_sql('date')} AS d, count(DISTINCT event_name) AS n FROM local_events
      WHERE {iso_date_sql('date')} IS NOT NULL GROUP BY 1, 2),
c AS (SELECT listing_id, city, {iso_date_sql('date')} AS date, available, price FROM calendar)
SELECT c.listing_id, c.city, c.date, c.available, c.price,
       CASE WHEN h.d IS NOT NULL THEN 1 ELSE 0 END AS holiday_flag,
       CASE WHEN coalesce(e.n, 0) > 0 THEN 1 ELSE 0 END AS event_flag, CAST(coalesce(e.n, 0) AS INTEGER) AS event_count
FROM c LEFT JOIN h ON c.city = h.city AND c.date = h.d LEFT JOIN e ON c.city = e.city AND c.date = e.d
"""


def temporal_feature_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Per listing night: date parts plus trailing 7-row price statistics, lags and differences."""
    cal = read_raw(spark, root, "calendar")
    d = iso_date("date")
    nights = cal.where(d.isNotNull()).groupBy("city", "listing_id", d.alias("date")).agg(
        F.avg(money("price")).alias("price"))
    nights = nights.select("city", "listing_id", "date", "price", *FE.calendar_parts(F.col("date")))
    out = FE.trailing_stats(nights, "price", ["city", "listing_id"], "date")
    path = output_dir(spark, "temporal_feature_enrichment", root)
    pq.write_partitioned(out, path, "city")
    return spark.read.parquet(path).select(
        "city", "listing_id", "date", "price", "year", "month", "day", "day_of_week", "week_of_year", "is_weekend",
        "quarter", "season", "price_rolling_7_mean", "price_rolling_7_std", "price_lag_1", "price_lag_7",
        "price_diff_1", "price_diff_7")


TEMPORAL_FEATURE_ENRICHMENT_SQL = f"""
WITH n AS (SELECT city, listing_id, {iso_date_sql('date')} AS date, avg({money_sql('price')}) AS price FROM calendar
           WHERE {iso_date_sql('date')} IS NOT NULL GROUP BY 1, 2, 3)
SELECT city, listing_id, date, price, year(date) AS year, month(date) AS month, day(date) AS day,
  isodow(date) - 1 AS day_of_week, weekofyear(date) AS week_of_year,
  CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend, quarter(date) AS quarter,
  CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring'
       WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
  avg(price) OVER w7 AS price_rolling_7_mean, stddev_samp(price) OVER w7 AS price_rolling_7_std,
  lag(price, 1) OVER w AS price_lag_1, lag(price, 7) OVER w AS price_lag_7,
  price - lag(price, 1) OVER w AS price_diff_1, price - lag(price, 7) OVER w AS price_diff_7
FROM n WINDOW w AS (PARTITION BY city, listing_id ORDER BY date),
  w7 AS (PARTITION BY city, listing_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def local_density(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Per listing: mean distance in degrees to its k nearest listings of the same market, itself included."""
    from marketlens.operators.neighbors import local_density as density
    pts = _listings(spark, root).select("city", "id", "latitude", "longitude")
    return density(pts, k=k).select("city", "id", "latitude", "longitude", "density")


def _interaction_sql() -> str:
    cols = INTERACTION_COLUMNS
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            parts.append(f"CAST({a} AS DOUBLE) * {b} AS {a}_x_{b}")
            parts.append(f"CAST({a} AS DOUBLE) / ({b} + 1e-8) AS {a}_div_{b}")
    for c in cols:
        lowest = f"(SELECT min(CAST({c} AS DOUBLE)) FROM listings)"
        parts.append(f"CAST({c} AS DOUBLE) * {c} AS {c}_squared")
        parts.append(f"CASE WHEN {lowest} >= 0 THEN sqrt({c} + 1e-8) END AS {c}_sqrt")
        parts.append(f"CASE WHEN {lowest} > 0 THEN ln({c} + 1e-8) END AS {c}_log")
    return f"SELECT city, id, {', '.join(parts)} FROM listings"


INTERACTION_POWER_FEATURES_SQL = _interaction_sql()

"""Profiling and data-quality jobs over the raw market tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import iso_date, money
from marketlens.operators import profile as P
from marketlens.operators.clean import in_price_band
from marketlens.operators.stats import exact_quantiles, numeric_columns
from marketlens.plans.sqlparts import band_sql, iso_date_sql, money_sql
from marketlens.sources.tables import DATE_COLUMNS, LISTINGS_SCHEMA, NATURAL_KEYS, read_raw, read_table

FACT_TABLES = ("listings", "calendar", "reviews")
# Listing columns that identify rather than describe; left out of numeric profiles.
ID_COLUMNS = ("id", "host_id")
CATEGORICAL_COLUMNS = ("neighbourhood_cleansed", "property_type", "room_type", "host_is_superhost", "bathrooms_text")

_NUMERIC_LISTING_COLS = [f.name for f in LISTINGS_SCHEMA.fields
                         if f.dataType.typeName() in ("integer", "long", "double") and f.name not in ID_COLUMNS]


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per market and numeric listing column: count, mean, std, min, quartiles, max."""
    df = read_raw(spark, root, "listings")
    return P.describe_numeric(df, numeric_columns(df, ID_COLUMNS))


NUMERIC_PROFILE_SQL = f"""
WITH l AS (SELECT city, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in _NUMERIC_LISTING_COLS)} FROM listings),
u AS (SELECT * FROM l UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(_NUMERIC_LISTING_COLS)})))
SELECT city, column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM u GROUP BY city, column_name
"""


def categorical_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per market and text listing column: count, distinct values, top value and its frequency."""
    return P.describe_categorical(read_raw(spark, root, "listings"), CATEGORICAL_COLUMNS)


CATEGORICAL_PROFILE_SQL = f"""
WITH u AS (SELECT * FROM (SELECT city, {', '.join(CATEGORICAL_COLUMNS)} FROM listings)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(CATEGORICAL_COLUMNS)}))),
f AS (SELECT city, column_name, value, count(*) AS c FROM u WHERE value IS NOT NULL GROUP BY ALL),
g AS (SELECT DISTINCT city, column_name FROM u)
SELECT g.city, g.column_name, coalesce(sum(c), 0) AS n, count(value) AS n_distinct,
       arg_min(value, (-c, value)) AS top, coalesce(max(c), 0) AS top_freq
FROM g LEFT JOIN f USING (city, column_name) GROUP BY g.city, g.column_name
"""


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table, market and column: null count, null share and distinct count, worst first."""
    return _union([P.null_profile(read_raw(spark, root, t), t) for t in FACT_TABLES])


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table and market: rows repeated in whole and rows repeating the natural key."""
    parts = []
    for t in FACT_TABLES:
        d = P.duplicate_counts(read_raw(spark, root, t), NATURAL_KEYS[t])
        parts.append(d.select(F.lit(t).alias("table_name"), "city", "n_rows", "dup_rows",
                              (F.col("dup_rows") / F.col("n_rows")).alias("dup_share"), "dup_keys"))
    return _union(parts)


DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, a.city, a.n_rows, a.dup_rows, a.dup_rows / a.n_rows AS dup_share, b.dup_keys
    FROM (SELECT city, sum(c) AS n_rows, sum(c - 1) AS dup_rows
          FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL) GROUP BY city) a
    JOIN (SELECT city, sum(c - 1) AS dup_keys FROM (SELECT city, {', '.join(NATURAL_KEYS[t])}, count(*) AS c
          FROM {t} GROUP BY ALL) GROUP BY city) b USING (city)"""
    for t in FACT_TABLES)


def _listing_prices(spark, root):
    return read_raw(spark, root, "listings").select("city", money("price").alias("price"))


def price_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per market: distribution of listing prices below 5000 with the 90th percentile."""
    df = _listing_prices(spark, root).where(F.col("price") < 5000)
    base = df.groupBy("city").agg(F.count("price").alias("n"), F.avg("price").alias("mean"),
                                  F.stddev_samp("price").alias("std"), F.min("price").alias("min"),
                                  F.max("price").alias("max"))
    qs = exact_quantiles(df, ["city"], "price", {"q25": .25, "q50": .5, "q75": .75, "q90": .9})
    return base.join(qs, "city").select("city", "n", "mean", "std", "min", "q25", "q50", "q75", "q90", "max")


PRICE_DISTRIBUTION_SQL = f"""
SELECT city, count(p) AS n, avg(p) AS mean, stddev_samp(p) AS std, min(p) AS min,
  quantile_cont(p, 0.25) AS q25, quantile_cont(p, 0.5) AS q50, quantile_cont(p, 0.75) AS q75,
  quantile_cont(p, 0.9) AS q90, max(p) AS max
FROM (SELECT city, {money_sql('price')} AS p FROM listings) WHERE p < 5000 GROUP BY city
"""


def price_range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per market: listing and calendar rows priced outside [10, 2000], with and without nulls."""
    parts = []
    for t in ("listings", "calendar"):
        p = money("price")
        agg = read_raw(spark, root, t).groupBy("city").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(p < 10).alias("below"),
            F.count_if(p > 2000).alias("above"), F.count_if(p.isNull()).alias("null_price"))
        parts.append(agg.select(F.lit(t).alias("table_name"), "city", "n_rows", "below", "above", "null_price",
                                (F.col("below") + F.col("above")).alias("violations"),
                                (F.col("below") + F.col("above") + F.col("null_price")).alias("violations_with_nulls")))
    return _union(parts)


PRICE_RANGE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, city, count(*) AS n_rows, count(*) FILTER (WHERE p < 10) AS below,
       count(*) FILTER (WHERE p > 2000) AS above, count(*) FILTER (WHERE p IS NULL) AS null_price,
       count(*) FILTER (WHERE p < 10 OR p > 2000) AS violations,
       count(*) FILTER (WHERE p < 10 OR p > 2000 OR p IS NULL) AS violations_with_nulls
    FROM (SELECT city, {money_sql('price')} AS p FROM {t}) GROUP BY city"""
    for t in ("listings", "calendar"))


def iqr_price_outliers(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Per market: listing prices above Q3 + k*IQR, counted and as a share."""
    df = _listing_prices(spark, root).where(F.col("price").isNotNull())
    qs = exact_quantiles(df, ["city"], "price", {"q1": .25, "q3": .75})
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn("upper", F.col("q3") + k * F.col("iqr"))
    counts = df.join(qs, "city").groupBy("city").agg(
        F.count_if(F.col("price") > F.col("upper")).alias("n_outliers"), F.count(F.lit(1)).alias("_n"))
    return qs.join(counts, "city").select("city", "q1", "q3", "iqr", "upper", "n_outliers",
                                         (F.col("n_outliers") / F.col("_n")).alias("share"))


IQR_PRICE_OUTLIERS_SQL = f"""
WITH p AS (SELECT city, {money_sql('price')} AS price FROM listings),
q AS (SELECT city, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM p
      WHERE price IS NOT NULL GROUP BY city)
SELECT city, q1, q3, q3 - q1 AS iqr, q3 + 3 * (q3 - q1) AS upper,
       count(*) FILTER (WHERE price > q3 + 3 * (q3 - q1)) AS n_outliers,
       count(*) FILTER (WHERE price > q3 + 3 * (q3 - q1)) / count(*) AS share
FROM p JOIN q USING (city) WHERE price IS NOT NULL GROUP BY city, q1, q3
"""


def _banded_prices(spark, root):
    return _listing_prices(spark, root).where(in_price_band(F.col("price")))


def price_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Per market: equal-width bins of listing prices in the band, with counts and densities."""
    return P.histogram(_banded_prices(spark, root), "price", bins)


PRICE_HISTOGRAM_SQL = f"""
WITH p AS (SELECT city, {money_sql('price')} AS price FROM listings WHERE {band_sql(money_sql('price'))}),
s AS (SELECT city, min(price) AS lo, max(price) AS hi, count(*) AS n, (max(price) - min(price)) / 50 AS w FROM p GROUP BY city),
b AS (SELECT s.*, range AS bin FROM s, range(50))
SELECT b.city, CAST(b.bin AS INTEGER) AS bin, lo + bin * w AS bin_low, lo + (bin + 1) * w AS bin_high,
  (SELECT count(*) FROM p WHERE p.city = b.city AND
     (CASE WHEN w = 0 THEN b.bin = 0
           ELSE p.price >= lo + b.bin * w AND (p.price < lo + (b.bin + 1) * w OR (b.bin = 49 AND p.price <= hi)) END)) AS count,
  CASE WHEN w > 0 THEN (SELECT count(*) FROM p WHERE p.city = b.city AND p.price >= lo + b.bin * w AND
     (p.price < lo + (b.bin + 1) * w OR (b.bin = 49 AND p.price <= hi))) / (n * w) END AS density
FROM b
"""


def price_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per market: box-plot numbers of listing prices in the band."""
    df = _banded_prices(spark, root)
    qs = exact_quantiles(df, ["city"], "price", {"q1": .25, "median": .5, "q3": .75})
    lo_f = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi_f = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    p = F.col("price")
    agg = df.join(qs, "city").groupBy("city", "q1", "median", "q3").agg(
        F.min(F.when(p >= lo_f, p)).alias("whisker_low"), F.max(F.when(p <= hi_f, p)).alias("whisker_high"))
    out = df.join(agg, "city").groupBy("city", "q1", "median", "q3", "whisker_low", "whisker_high").agg(
        F.count_if((p < F.col("whisker_low")) | (p > F.col("whisker_high"))).alias("n_outliers"))
    return out


PRICE_BOX_STATS_SQL = f"""
WITH p AS (SELECT city, {money_sql('price')} AS price FROM listings WHERE {band_sql(money_sql('price'))}),
q AS (SELECT city, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
      FROM p GROUP BY city),
w AS (SELECT city, q1, median, q3,
        min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
        max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM p JOIN q USING (city) GROUP BY ALL)
SELECT w.*, (SELECT count(*) FROM p WHERE p.city = w.city AND (price < whisker_low OR price > whisker_high)) AS n_outliers
FROM w
"""


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table and market: rows, columns and the first and last valid date."""
    parts = []
    for t in FACT_TABLES:
        df = read_raw(spark, root, t)
        d = iso_date(DATE_COLUMNS[t])
        agg = df.groupBy("city").agg(F.count(F.lit(1)).alias("n_rows"), F.min(d).alias("first_date"),
                                     F.max(d).alias("last_date"))
        parts.append(agg.select(F.lit(t).alias("table_name"), "city", "n_rows",
                                F.lit(len(df.columns)).alias("n_columns"), "first_date", "last_date"))
    return _union(parts)


def date_coercion(spark: SparkSession, root: str) -> DataFrame:
    """Per market: review dates that parse as real ISO days, failures and the valid date range."""
    d = iso_date("date")
    return read_raw(spark, root, "reviews").groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(d).alias("n_valid"),
        (F.count(F.lit(1)) - F.count(d)).alias("n_invalid"), F.min(d).alias("min_date"), F.max(d).alias("max_date"))


DATE_COERCION_SQL = f"""
SELECT city, count(*) AS n_rows, count({iso_date_sql('date')}) AS n_valid,
       count(*) - count({iso_date_sql('date')}) AS n_invalid,
       min({iso_date_sql('date')}) AS min_date, max({iso_date_sql('date')}) AS max_date
FROM reviews GROUP BY city
"""

# Columns every raw table must carry.
REQUIRED_COLUMNS = {
    "listings": ("id", "city", "price", "latitude", "longitude"),
    "calendar": ("listing_id", "city", "date", "available", "price"),
    "reviews": ("listing_id", "city", "date", "comments"),
}


def quality_check_report(spark: SparkSession, root: str) -> DataFrame:
    """Per market and raw table: required columns, repeated rows, price violations, null shares and flags."""
    parts = []
    for t in FACT_TABLES:
        df = read_table(spark, root, t)
        missing = ",".join(sorted(set(REQUIRED_COLUMNS[t]) - set(df.columns)))
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)]
        if t != "reviews" and "price" in df.columns:
            aggs.append(F.count_if(~in_price_band(money("price"))).alias("price_violations"))
        else:
            aggs.append(F.lit(None).cast("long").alias("price_violations"))
        stats = df.groupBy("city").agg(*aggs)
        nulls = [F.col(f"_null_{i}") for i in range(len(df.columns))]
        worst = (F.greatest(*nulls) if len(nulls) > 1 else nulls[0]) / F.col("n_rows")
        dups = P.duplicate_counts(df, [c for c in NATURAL_KEYS[t] if c in df.columns] or [df.columns[0]])
        rep = stats.withColumn("max_null_share", worst).join(dups.select("city", "dup_rows"), "city")
        parts.append(rep.select(
            "city", F.lit(t).alias("table_name"), "n_rows", F.lit(missing).alias("missing_required"),
            F.col("dup_rows").alias("duplicate_rows"), "price_violations", "max_null_share",
            (F.col("n_rows") == 0).alias("flag_empty"), (F.col("max_null_share") > 0.5).alias("flag_sparse"),
            (F.col("price_violations") > 0).alias("flag_price")))
    return _union(parts)


# Features the modelling table is expected to carry.
EXPECTED_FEATURES = ("price", "latitude", "longitude", "accommodates", "bedrooms", "beds", "bathrooms", "amenities",
                     "review_scores_rating", "number_of_reviews", "occupancy_rate", "est_revenue", "sentiment")


def feature_completeness_check(spark: SparkSession, root: str) -> DataFrame:
    """Per market and expected feature: null and present counts and percentages; absent columns are all null."""
    df = read_table(spark, root, "listings")
    present = [c for c in EXPECTED_FEATURES if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count(F.col(c)).alias(f"_p_{i}") for i, c in enumerate(present)]
    stats = df.groupBy("city").agg(*aggs)
    entries = []
    for c in EXPECTED_FEATURES:
        if c in present:
            n_present = F.col(f"_p_{present.index(c)}")
        else:
            n_present = F.lit(0).cast("long")
        entries.append(F.struct(F.lit(c).alias("feature"), F.lit(c not in present).alias("is_absent"),
                                n_present.alias("n_present")))
    long = stats.select("city", "_n", F.inline(F.array(*entries)))
    n_null = F.col("_n") - F.col("n_present")
    return long.select("city", "feature", "is_absent", n_null.alias("n_null"), "n_present",
                       F.round(n_null * 100.0 / F.col("_n"), 2).alias("pct_null"),
                       F.round(F.col("n_present") * 100.0 / F.col("_n"), 2).alias("pct_present"))


def sparse_column_drop(spark: SparkSession, root: str) -> DataFrame:
    """Per market and listing column: null share and whether it survives the 0.8 and 0.5 sparsity cuts."""
    df = read_table(spark, root, "listings")
    cols = [c for c in df.columns if c not in ("id", "city")]
    stats = df.groupBy("city").agg(F.count(F.lit(1)).alias("_n"),
                                   *[F.count_if(F.col(c).isNull()).alias(f"_z_{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), (F.col(f"_z_{i}") / F.col("_n")).alias("null_share"))
               for i, c in enumerate(cols)]
    long = stats.select("city", F.inline(F.array(*entries)))
    return long.select("city", "column_name", "null_share", (F.col("null_share") < 0.8).alias("keep_eda"),
                       (F.col("null_share") <= 0.5).alias("keep_model"))


def uninformative_column_drop(spark: SparkSession, root: str, max_distinct: int = 50) -> DataFrame:
    """Per market and listing column: drop text columns with many values and numeric columns without variation."""
    df = read_table(spark, root, "listings")
    cols = [c for c in df.columns if c not in ("id", "city")]
    numeric = set(numeric_columns(df))
    stats = P.column_nulls_distincts(df, cols)
    num_cols = [c for c in cols if c in numeric]
    ranges = df.groupBy("city").agg(*[F.struct(F.min(c).cast("double").alias("lo"), F.max(c).cast("double").alias("hi")).alias(f"_r_{i}")
                                      for i, c in enumerate(num_cols)])
    rlong = ranges.select("city", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_r_{i}.lo").alias("lo"),
                                                              F.col(f"_r_{i}.hi").alias("hi")) for i, c in enumerate(num_cols)])))
    out = stats.join(rlong, ["city", "column_name"], "left")
    is_num = F.col("column_name").isin(*num_cols)
    drop = F.when(is_num, F.col("lo").isNull() | (F.col("lo") == F.col("hi"))).otherwise(F.col("n_distinct") >= max_distinct)
    return out.select("city", "column_name", "n_distinct", drop.alias("drop"))


def rating_threshold(df: DataFrame, rating: str = "review_scores_rating", by: str = "city") -> DataFrame:
    """Per market: 4.5 when ratings top out at 5, 80 when at 100, else the median rating."""
    mx = df.groupBy(by).agg(F.max(rating).alias("_max"))
    med = exact_quantiles(df, [by], rating, {"_median": 0.5})
    t = (F.when(F.col("_max") <= 5, F.lit(4.5)).when(F.col("_max") <= 100, F.lit(80.0)).otherwise(F.col("_median")))
    return mx.join(med, by, "left").select(by, "_max", t.alias("threshold"))


def rating_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per market: counts and shares of high-rating and other listings on the market's own scale."""
    df = read_raw(spark, root, "listings")
    t = rating_threshold(df)
    r = F.col("review_scores_rating")
    labelled = df.join(t, "city").select("city", F.when(r.isNotNull(), (r >= F.col("threshold")).cast("int")).alias("label"))
    counts = labelled.groupBy("city", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = labelled.groupBy("city").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.join(totals, "city").select("city", "label", "n", (F.col("n") / F.col("_rows")).alias("share"))


RATING_CLASS_BALANCE_SQL = """
WITH t AS (SELECT city, CASE WHEN max(review_scores_rating) <= 5 THEN 4.5 WHEN max(review_scores_rating) <= 100 THEN 80
                      ELSE quantile_cont(review_scores_rating, 0.5) END AS th FROM listings GROUP BY city),
l AS (SELECT city, CASE WHEN review_scores_rating IS NOT NULL THEN CAST(review_scores_rating >= th AS INTEGER) END AS label
      FROM listings JOIN t USING (city))
SELECT city, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY city) AS share FROM l GROUP BY city, label
"""


TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, city, count(*) AS n_rows, {n} AS n_columns,
        min(TRY_CAST({c} AS DATE)) FILTER (WHERE regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')) AS first_date,
        max(TRY_CAST({c} AS DATE)) FILTER (WHERE regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')) AS last_date
        FROM {t} GROUP BY city"""
    for t, c, n in (("listings", "last_scraped", 39), ("calendar", "date", 8), ("reviews", "date", 7)))

SPARSE_COLUMN_DROP_SQL = f"""
WITH u AS (SELECT * FROM (SELECT city, {', '.join(f'CAST({c} AS VARCHAR) AS {c}' for c in
                                                  [f.name for f in LISTINGS_SCHEMA.fields if f.name not in ('id', 'city')])}
                          FROM listings)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(f.name for f in LISTINGS_SCHEMA.fields
                                                                      if f.name not in ('id', 'city'))})))
SELECT city, column_name, count(*) FILTER (WHERE value IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE value IS NULL) / count(*) < 0.8 AS keep_eda,
       count(*) FILTER (WHERE value IS NULL) / count(*) <= 0.5 AS keep_model
FROM u GROUP BY city, column_name
"""


def _unpivot_text_sql(table: str, cols) -> str:
    from marketlens.sources.tables import RAW_SCHEMAS
    floating = {f.name for f in RAW_SCHEMAS[table].fields if f.dataType.typeName() == "double"}
    casts = ", ".join(f"CAST(CASE WHEN {c} = 0 THEN 0.0 ELSE {c} END AS VARCHAR) AS {c}" if c in floating
                      else f"CAST({c} AS VARCHAR) AS {c}" for c in cols)
    return (f"(SELECT * FROM (SELECT city, {casts} FROM {table}) "
            f"UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(cols)})))")


def _fact_columns(t):
    from marketlens.sources.tables import RAW_SCHEMAS
    return [f.name for f in RAW_SCHEMAS[t].fields if f.name != "city"]


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, city, column_name, count(*) FILTER (WHERE value IS NULL) AS null_count,
        count(*) FILTER (WHERE value IS NULL) / count(*) AS null_share, count(DISTINCT value) AS n_distinct,
        CAST(row_number() OVER (PARTITION BY city ORDER BY count(*) FILTER (WHERE value IS NULL) / count(*) DESC,
                                column_name) AS INTEGER) AS rank
        FROM {_unpivot_text_sql(t, _fact_columns(t))} GROUP BY city, column_name"""
    for t in FACT_TABLES)

_PRESENT = [c for c in EXPECTED_FEATURES if c in {f.name for f in LISTINGS_SCHEMA.fields}]
FEATURE_COMPLETENESS_CHECK_SQL = " UNION ALL ".join(
    (f"""SELECT city, '{c}' AS feature, false AS is_absent, count(*) - count({c}) AS n_null, count({c}) AS n_present,
         round((count(*) - count({c})) * 100.0 / count(*), 2) AS pct_null, round(count({c}) * 100.0 / count(*), 2) AS pct_present
         FROM listings GROUP BY city""" if c in _PRESENT else
     f"""SELECT city, '{c}' AS feature, true AS is_absent, count(*) AS n_null, 0 AS n_present, 100.0 AS pct_null,
         0.0 AS pct_present FROM listings GROUP BY city""")
    for c in EXPECTED_FEATURES)

_DESCRIBED = [f.name for f in LISTINGS_SCHEMA.fields if f.name not in ("id", "city")]
_NUMERIC_DESCRIBED = [c for c in _DESCRIBED if c in _NUMERIC_LISTING_COLS or c == "host_id"]
UNINFORMATIVE_COLUMN_DROP_SQL = " UNION ALL ".join(
    (f"""SELECT city, '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct,
         (min({c}) IS NULL OR min({c}) = max({c})) AS drop FROM listings GROUP BY city"""
     if c in _NUMERIC_DESCRIBED else
     f"""SELECT city, '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, count(DISTINCT {c}) >= 50 AS drop
         FROM listings GROUP BY city""")
    for c in _DESCRIBED)

"""The leak-free modelling table: allowed listing features, encoded categories, filled numbers
and six derived geographic and ratio features. Fill values and encoders are fitted per market
and returned as small tables so they can be saved with the data and re-applied when scoring."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import amenity_count, center_distance_km
from marketlens.operators.clean import clean_listings, latest_snapshot
from marketlens.operators.features import dense_codes
from marketlens.operators.stats import exact_quantiles, unpivot_columns

# Numeric listing columns allowed into models (none is derived from price).
ALLOWED_NUMERIC = ("accommodates", "bedrooms", "beds", "bathrooms", "latitude", "longitude", "minimum_nights",
                   "availability_30", "availability_365", "number_of_reviews", "reviews_per_month",
                   "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
                   "review_scores_checkin", "review_scores_communication", "review_scores_location",
                   "review_scores_value")
# Categorical listing columns and the names of their codes.
CATEGORICAL = {"neighbourhood_cleansed": "neighbourhood_code", "property_type": "property_type_code",
               "room_type": "room_type_code"}
DERIVED = ("nb_amenities", "distance_center_km", "lat_from_median", "lon_from_median", "people_per_bedroom",
           "amenities_per_person", "estimated_months_active")
FEATURES = (*ALLOWED_NUMERIC, *CATEGORICAL.values(), *DERIVED)
RATING_COLUMNS = tuple(c for c in ALLOWED_NUMERIC if c.startswith("review_scores_"))


def model_rows(listings: DataFrame, require_price: bool = True) -> DataFrame:
    """One row per (city, id) from its latest snapshot; with ``require_price`` only rows with a
    parsed price in the band and coordinates, else every row with coordinates (price may be null)."""
    from marketlens.functions import money
    listings = listings.drop("name", "description")
    if require_price:
        kept = clean_listings(listings)
    else:
        kept = listings.withColumn("price", money("price")).where(
            F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return latest_snapshot(kept)


def fit_fill_values(rows: DataFrame, cols=ALLOWED_NUMERIC) -> DataFrame:
    """Per (city, column_name): the median of the non-null values (mean of the middle two)."""
    long = unpivot_columns(rows, ["city"], list(cols))
    return exact_quantiles(long, ["city", "column_name"], "value", {"fill_value": 0.5})


def fit_encoders(rows: DataFrame) -> DataFrame:
    """Per (city, column_name, value): 0-based code in code-point order, null read as 'Unknown'."""
    long = unpivot_columns(rows, ["city"], list(CATEGORICAL), value_type="string").withColumn(
        "value", F.coalesce("value", F.lit("Unknown")))
    return dense_codes(long, ["city", "column_name"]).select("city", "column_name", "value", "code")


def apply_fill_values(rows: DataFrame, fills: DataFrame, cols=ALLOWED_NUMERIC) -> DataFrame:
    """Cast the numeric columns to double and replace nulls by the market's fill value.

    A column absent from ``rows`` counts as all-null before filling.
    """
    wide = fills.groupBy("city").pivot("column_name", list(cols)).agg(F.first("fill_value"))
    wide = wide.select("city", *[F.col(c).alias(f"_fill_{c}") for c in cols])
    out = rows.join(wide, "city", "left")
    filled = {}
    for c in cols:
        raw = F.col(c).cast("double") if c in rows.columns else F.lit(None).cast("double")
        filled[c] = F.coalesce(raw, F.col(f"_fill_{c}"))
    return out.withColumns(filled).drop(*[f"_fill_{c}" for c in cols])


def apply_encoders(rows: DataFrame, encoders: DataFrame) -> DataFrame:
    """Add the integer code of each categorical column (null for a value the encoder has not seen)."""
    out = rows
    for col, code in CATEGORICAL.items():
        enc = encoders.where(F.col("column_name") == col).select(
            "city", F.col("value").alias(f"_v_{col}"), F.col("code").alias(code))
        key = F.coalesce(F.col(col).cast("string"), F.lit("Unknown")) if col in rows.columns else F.lit("Unknown")
        out = out.withColumn(f"_v_{col}", key).join(enc, ["city", f"_v_{col}"], "left").drop(f"_v_{col}")
    return out


def add_derived(rows: DataFrame, fills: DataFrame, markets: DataFrame) -> DataFrame:
    """The six derived features, computed from filled values, plus the amenity count.

    The market medians of the coordinates are the fitted fill values, so a row's features do not
    depend on the other rows it is scored with.
    """
    med = fills.groupBy("city").agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("fill_value"))).alias(f"_med_{c}") for c in ("latitude", "longitude")])
    centres = markets.select("city", "center_lat", "center_lon")
    out = rows.join(med, "city", "left").join(centres, "city", "left")
    nb = amenity_count("amenities") if "amenities" in rows.columns else F.lit(0)
    out = out.withColumn("nb_amenities", nb)
    return out.withColumns({
        "distance_center_km": center_distance_km(F.col("latitude"), F.col("longitude"), F.col("center_lat"),
                                                 F.col("center_lon")),
        "lat_from_median": F.abs(F.col("latitude") - F.col("_med_latitude")),
        "lon_from_median": F.abs(F.col("longitude") - F.col("_med_longitude")),
        "people_per_bedroom": F.try_divide(F.col("accommodates"), F.col("bedrooms") + 1),
        "amenities_per_person": F.try_divide(F.col("nb_amenities").cast("double"), F.col("accommodates") + 1),
        "estimated_months_active": F.try_divide(F.col("number_of_reviews"), F.col("reviews_per_month") + 0.1),
    }).drop("_med_latitude", "_med_longitude", "center_lat", "center_lon")


def build_model_table(listings: DataFrame, markets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(model table, fill values, encoders) fitted on the kept rows of every market.

    The kept rows and the two fitted tables are checkpointed: each feeds several aggregates and
    joins, and materialising them once keeps the plan from re-reducing the snapshots every time.
    """
    from marketlens.session import checkpoint_dir, materialize
    checkpoint_dir(listings.sparkSession)
    rows = model_rows(listings).transform(materialize)
    fills = fit_fill_values(rows).transform(materialize)
    encoders = fit_encoders(rows).transform(materialize)
    table = add_derived(apply_encoders(apply_fill_values(rows, fills), encoders), fills, markets)
    return table.select("city", "id", "price", *FEATURES), fills, encoders

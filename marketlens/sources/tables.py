"""Raw market tables: where they live and their declared schemas.

Raw inputs keep text as text (money, flags and dates are strings); parsing happens in the
operators so the raw values stay available for quality reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LISTINGS_SCHEMA = _schema(
    ("id", _L), ("city", _S), ("last_scraped", _S), ("name", _S), ("description", _S),
    ("host_id", _L), ("host_is_superhost", _S), ("host_total_listings_count", _D),
    ("neighbourhood_cleansed", _S), ("property_type", _S), ("room_type", _S),
    ("latitude", _D), ("longitude", _D), ("accommodates", _D), ("bedrooms", _D), ("beds", _D),
    ("bathrooms", _D), ("bathrooms_text", _S), ("amenities", _S), ("price", _S),
    ("cleaning_fee", _S), ("security_deposit", _S), ("minimum_nights", _I), ("maximum_nights", _I),
    ("availability_30", _I), ("availability_365", _I), ("number_of_reviews", _I),
    ("reviews_per_month", _D), ("first_review", _S), ("last_review", _S),
    ("review_scores_rating", _D), ("review_scores_accuracy", _D), ("review_scores_cleanliness", _D),
    ("review_scores_checkin", _D), ("review_scores_communication", _D),
    ("review_scores_location", _D), ("review_scores_value", _D),
    ("estimated_occupancy_l365d", _I), ("estimated_revenue_l365d", _D),
)

CALENDAR_SCHEMA = _schema(
    ("listing_id", _L), ("date", _S), ("available", _S), ("price", _S), ("adjusted_price", _S),
    ("minimum_nights", _I), ("maximum_nights", _I), ("city", _S),
)

REVIEWS_SCHEMA = _schema(
    ("listing_id", _L), ("id", _L), ("date", _S), ("reviewer_id", _L), ("reviewer_name", _S),
    ("comments", _S), ("city", _S),
)

OFFER_PAYLOADS_SCHEMA = _schema(
    ("payload_id", _L), ("city", _S), ("fetched_at", T.TimestampNTZType()), ("source", _S), ("payload", _S),
)

PROPERTY_SALES_SCHEMA = _schema(
    ("sale_id", _L), ("city", _S), ("property_type", _S), ("area_m2", _D), ("rooms", _D),
    ("lat", _D), ("lon", _D), ("price", _D),
)

KNOWLEDGE_VECTORS_SCHEMA = _schema(
    ("vec_id", _L), ("role", _S), ("city", _S), ("text", _S), ("embedding", T.ArrayType(T.FloatType())),
)

MARKETS_SCHEMA = _schema(
    ("city", _S), ("country", _S), ("currency", _S), ("timezone", _S), ("center_lat", _D), ("center_lon", _D),
)

HOLIDAYS_SCHEMA = _schema(("country", _S), ("holiday_date", T.DateType()), ("holiday_name", _S))

LOCAL_EVENTS_SCHEMA = _schema(
    ("city", _S), ("date", _S), ("event_name", _S), ("day_name", _S), ("month_text", _S),
    ("expected_attendance", _L),
)

SENTIMENT_LEXICON_SCHEMA = _schema(("word", _S), ("polarity", _D), ("lang", _S))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "listings": LISTINGS_SCHEMA,
    "calendar": CALENDAR_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "offer_payloads": OFFER_PAYLOADS_SCHEMA,
    "property_sales": PROPERTY_SALES_SCHEMA,
    "knowledge_vectors": KNOWLEDGE_VECTORS_SCHEMA,
    "markets": MARKETS_SCHEMA,
    "holidays": HOLIDAYS_SCHEMA,
    "local_events": LOCAL_EVENTS_SCHEMA,
    "sentiment_lexicon": SENTIMENT_LEXICON_SCHEMA,
}

# Natural keys of the three market fact tables.
NATURAL_KEYS = {"listings": ["id"], "calendar": ["listing_id", "date"], "reviews": ["id"]}
# Column holding each fact table's date.
DATE_COLUMNS = {"listings": "last_scraped", "calendar": "date", "reviews": "date"}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its Parquet footer (columns may be absent)."""
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema; no inference, absent columns read as null."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))

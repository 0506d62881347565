"""The exploration report over all markets in one long table: overviews, profiles, null and duplicate
counts, monthly occupancy, review activity and top reviewers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import market, profiling


def _long(df: DataFrame, section: str, keys: list[str]) -> DataFrame:
    """Rows of (section, city, item, metric, value) with the non-key columns as text metrics."""
    metrics = [c for c in df.columns if c not in keys and c != "city"]
    item = F.concat_ws("/", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics]
    return df.select(F.lit(section).alias("section"), "city", item.alias("item"), F.inline(F.array(*entries)))


def market_eda_report(spark: SparkSession, root: str) -> DataFrame:
    """All exploration sections stacked as (section, city, item, metric, value)."""
    parts = [
        _long(profiling.table_overview(spark, root), "overview", ["table_name"]),
        _long(profiling.numeric_profile(spark, root), "numeric_profile", ["column_name"]),
        _long(profiling.categorical_profile(spark, root), "categorical_profile", ["column_name"]),
        _long(profiling.null_profile(spark, root).where(F.col("null_count") > 0), "nulls", ["table_name", "column_name"]),
        _long(profiling.duplicate_report(spark, root), "duplicates", ["table_name"]),
        _long(profiling.price_distribution(spark, root), "price_distribution", []),
        _long(market.market_monthly_occupancy(spark, root), "monthly_occupancy", ["month_start"]),
        _long(market.review_activity_by_year(spark, root), "review_activity", ["year"]),
        _long(market.top_reviewers(spark, root), "top_reviewers", ["rank"]),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)

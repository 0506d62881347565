"""Cleaning of the three market tables: price band, coordinates, typed flags and dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import flag, iso_date, money

PRICE_LOW = 10.0
PRICE_HIGH = 2000.0


def in_price_band(price, lo: float = PRICE_LOW, hi: float = PRICE_HIGH, inclusive: bool = True):
    """Predicate on a parsed price; null prices never pass.

    The inclusive band is written as one distance test so the (costly) parsed price appears
    once in the predicate; a null price makes it null, which a filter treats as false.
    """
    if inclusive:
        mid, half = (lo + hi) / 2.0, (hi - lo) / 2.0
        return F.coalesce(F.abs(price - F.lit(mid)) <= F.lit(half), F.lit(False))
    return price.isNotNull() & (price > lo) & (price < hi)


def with_parsed_price(df: DataFrame, col: str = "price", mode: str = "strict") -> DataFrame:
    """Replace the money text in ``col`` by its parsed double, keeping the column position."""
    return df.withColumn(col, money(col, mode))


def clean_listings(listings: DataFrame, lo: float = PRICE_LOW, hi: float = PRICE_HIGH) -> DataFrame:
    """Listings with a parsed price inside the band and both coordinates present.

    Repeated rows and repeated ids stay; only ``price`` changes (text to double).
    """
    out = with_parsed_price(listings)
    return out.where(in_price_band(F.col("price"), lo, hi)
                     & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def clean_calendar(calendar: DataFrame, lo: float = PRICE_LOW, hi: float = PRICE_HIGH) -> DataFrame:
    """Calendar nights with a parsed price inside the band; ``date`` typed, ``available`` as 0/1/null."""
    out = (
        calendar.withColumn("price", money("price"))
        .withColumn("date", iso_date("date"))
        .withColumn("available", flag("available"))
    )
    return out.where(in_price_band(F.col("price"), lo, hi))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews keep every row; the date is typed (invalid ISO dates become null)."""
    return reviews.withColumn("date", iso_date("date"))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with every column of ``cols`` present."""
    return df.na.drop(how="any", subset=list(cols))


def latest_snapshot(df: DataFrame, keys: Sequence[str] = ("city", "id"), order_col: str = "last_scraped",
                    prefer: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order_col`` date.

    Ties are broken by ``prefer`` columns (greatest wins) and then by the whole row, so the
    choice is deterministic whatever the partitioning. Implemented as ``max(struct)`` so the
    reduction runs map-side before the shuffle, which keeps a hot key from reaching one task
    as raw rows.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = [iso_date(order_col).alias("_ord")] + [F.col(c).alias(f"_pref_{c}") for c in prefer]
    packed = F.struct(*ordering, *[F.col(c) for c in rest]).alias("_row")
    reduced = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return reduced.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)

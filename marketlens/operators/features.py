"""Per-listing feature builders: geography, ratios, interactions, date parts, bins and encodings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import amenity_count, center_distance_km, iso_date
from marketlens.operators.stats import exact_quantiles

EPS = 1e-8


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)


def distance_to_center(listings: DataFrame, markets: DataFrame) -> DataFrame:
    """Distance in km from each listing to its market centre; listings of unknown markets drop out."""
    centres = markets.select("city", "center_lat", "center_lon")
    joined = listings.join(centres, "city", "inner")
    d = center_distance_km(F.col("latitude"), F.col("longitude"), F.col("center_lat"), F.col("center_lon"))
    return joined.withColumn("distance_km", d)


def offsets_from_median(df: DataFrame, cols=("latitude", "longitude"), names=("lat_offset", "lon_offset"),
                        by: str = "city") -> DataFrame:
    """Absolute distance of each coordinate from its market median."""
    med = None
    for c in cols:
        q = exact_quantiles(df, [by], c, {f"_med_{c}": 0.5})
        med = q if med is None else med.join(q, by, "full")
    out = df.join(med, by, "left")
    for c, n in zip(cols, names):
        out = out.withColumn(n, F.abs(F.col(c) - F.col(f"_med_{c}")))
    return out.drop(*[f"_med_{c}" for c in cols])


def capacity_ratios(df: DataFrame, eps: float = EPS) -> DataFrame:
    """Smoothed and eps-guarded capacity ratios of guests, rooms, beds, baths, amenities and reviews."""
    acc, bed, beds, bath = F.col("accommodates"), F.col("bedrooms"), F.col("beds"), F.col("bathrooms")
    nb = amenity_count("amenities")
    e = F.lit(eps)
    return df.select(
        "*", nb.alias("nb_amenities"),
        _div(acc, bed + 1).alias("guests_per_bedroom_s"),
        _div(nb.cast("double"), acc + 1).alias("amenities_per_guest"),
        _div(F.col("number_of_reviews").cast("double"), F.col("reviews_per_month") + 0.1).alias("review_age_ratio"),
        _div(acc, bed + e).alias("people_per_bedroom"),
        _div(acc, bath + e).alias("people_per_bathroom"),
        _div(acc, beds + e).alias("people_per_bed"),
        _div(beds, bath + e).alias("beds_per_bathroom"),
        _div(bed + bath, acc + e).alias("rooms_per_person"),
    )


def interaction_columns(cols: Sequence[str], eps: float = EPS) -> list[Column]:
    """For each pair a before b: ``a_x_b`` and ``a_div_b = a / (b + eps)``."""
    out = []
    for a, b in combinations(cols, 2):
        ca, cb = F.col(a).cast("double"), F.col(b).cast("double")
        out += [(ca * cb).alias(f"{a}_x_{b}"), _div(ca, cb + F.lit(eps)).alias(f"{a}_div_{b}")]
    return out


def power_columns(cols: Sequence[str], minimums: dict[str, float | None], eps: float = EPS) -> list[Column]:
    """Square always; ``sqrt(x+eps)`` when the column minimum is >= 0; ``ln(x+eps)`` when it is > 0."""
    out = []
    null = F.lit(None).cast("double")
    for c in cols:
        x = F.col(c).cast("double")
        m = minimums.get(c)
        out.append((x * x).alias(f"{c}_squared"))
        out.append((F.sqrt(x + F.lit(eps)) if m is not None and m >= 0 else null).alias(f"{c}_sqrt"))
        out.append((F.ln(x + F.lit(eps)) if m is not None and m > 0 else null).alias(f"{c}_log"))
    return out


def column_minimums(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Whole-table minimum of each column: one aggregate row, a handful of numbers to the driver."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def date_parts(d: Column, prefix: str, as_of: Column | None = None) -> list[Column]:
    """Year, month, weekday (Monday 0), quarter and optionally days until ``as_of``."""
    out = [F.year(d).alias(f"{prefix}_year"), F.month(d).alias(f"{prefix}_month"),
           F.weekday(d).alias(f"{prefix}_weekday"), F.quarter(d).alias(f"{prefix}_quarter")]
    if as_of is not None:
        out.append(F.datediff(as_of, d).alias(f"{prefix}_days_since"))
    return out



def calendar_parts(d: Column) -> list[Column]:
    """Date parts for calendar nights: ISO week, Monday-0 weekday, weekend flag and season."""
    m = F.month(d)
    season = F.when(m.isin(12, 1, 2), "Winter").when(m.isin(3, 4, 5), "Spring").when(
        m.isin(6, 7, 8), "Summer").when(m.isin(9, 10, 11), "Autumn")
    return [F.year(d).alias("year"), m.alias("month"), F.dayofmonth(d).alias("day"),
            F.weekday(d).alias("day_of_week"), F.weekofyear(d).alias("week_of_year"),
            (F.weekday(d) >= 5).cast("int").alias("is_weekend"), F.quarter(d).alias("quarter"),
            season.alias("season")]


def trailing_stats(df: DataFrame, col: str, by: Sequence[str], order: str, n: int = 7,
                   lags: Sequence[int] = (1, 7)) -> DataFrame:
    """Trailing n-row mean and sample std (current row included), lags and differences per entity."""
    w = Window.partitionBy(*by).orderBy(order)
    frame = w.rowsBetween(-(n - 1), Window.currentRow)
    x = F.col(col)
    out = df.withColumn(f"{col}_rolling_{n}_mean", F.avg(x).over(frame)).withColumn(
        f"{col}_rolling_{n}_std", F.stddev_samp(x).over(frame))
    for k in lags:
        out = out.withColumn(f"{col}_lag_{k}", F.lag(x, k).over(w))
    for k in lags:
        out = out.withColumn(f"{col}_diff_{k}", x - F.col(f"{col}_lag_{k}"))
    return out


def quantile_bins(long: DataFrame, keys: Sequence[str], value: str = "value", q: int = 5,
                  min_distinct: int = 6, fit_on: DataFrame | None = None) -> DataFrame:
    """0-based right-closed quantile bins per group with duplicate edges merged.

    Edges are the exact interpolated quantiles at 0, 1/q, ..., 1. A value's bin is the number
    of inner edges strictly below it. Groups with fewer than ``min_distinct`` distinct values
    get null bins. With ``fit_on`` the edges come from those rows (say, training rows) and are
    applied to ``long``.
    """
    keys = list(keys)
    fit = long if fit_on is None else fit_on
    probs = {f"_e{i}": i / q for i in range(q + 1)}
    edges = exact_quantiles(fit, keys, value, probs)
    distinct = fit.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count_distinct(value).alias("_nd"))
    inner = F.array_distinct(F.array(*[F.col(f"_e{i}") for i in range(q + 1)]))
    edges = edges.join(distinct, keys).select(*keys, "_nd", F.slice(F.array_sort(inner), 2, q + 1).alias("_edges"))
    out = long.join(edges, keys, "left")
    # All but the last distinct edge are interval starts; count those strictly below the value.
    starts = F.slice(F.col("_edges"), 1, F.greatest(F.size("_edges") - 1, F.lit(0)))
    b = F.size(F.filter(starts, lambda e: e < F.col(value)))
    binned = F.when(F.col(value).isNotNull() & (F.col("_nd") >= min_distinct), b)
    return out.withColumn("bin", binned.cast("int")).drop("_nd", "_edges")


def dense_codes(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """0-based codes of the distinct values of each group in code-point order, with row counts."""
    counts = long.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy(*keys).orderBy(value)
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def iso_date_parts(df: DataFrame, cols: Sequence[str], as_of: str) -> list[Column]:
    """Date parts and age in days at ``as_of`` of each strict-ISO date column."""
    out = []
    for c in cols:
        out += date_parts(iso_date(c), c, F.lit(as_of).cast("date"))
    return out

"""Profiles and data-quality measures. Results are long-form: one row per group and column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.stats import exact_quantiles, text_key, unpivot_columns

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def describe_numeric(df: DataFrame, columns: Sequence[str], by: str = "city",
                     probs: dict[str, float] = QUARTILES) -> DataFrame:
    """Per (by, column): n, mean, sample std, min, exact interpolated quantiles and max.

    The columns are unpivoted once; every statistic comes from one grouped pass plus the
    exact-quantile pass. A column without values in a group gives n = 0 and nulls.
    """
    long = unpivot_columns(df, [by], columns)
    base = long.groupBy(by, "column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long, [by, "column_name"], "value", probs)
    return base.join(qs, [by, "column_name"], "left").select(
        by, "column_name", "n", "mean", "std", "min", *probs.keys(), "max")


def describe_categorical(df: DataFrame, columns: Sequence[str], by: str = "city") -> DataFrame:
    """Per (by, column): non-null count, distinct values, most frequent value (ties: smallest) and its count."""
    long = unpivot_columns(df, [by], columns, value_type="string").where(F.col("value").isNotNull())
    freq = long.groupBy(by, "column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    out = freq.groupBy(by, "column_name").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_distinct"),
        F.min_by("value", F.struct(-F.col("c"), F.col("value"))).alias("top"), F.max("c").alias("top_freq"))
    # Columns with no values at all in a group still get a row.
    groups = df.select(by).distinct()
    names = F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")
    grid = groups.select(by, names)
    return grid.join(out, [by, "column_name"], "left").select(
        by, "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"), "top",
        F.coalesce("top_freq", F.lit(0)).cast("long").alias("top_freq"))


def column_nulls_distincts(df: DataFrame, columns: Sequence[str], by: str = "city") -> DataFrame:
    """Per (by, column): rows, null count and distinct non-null values (values compared as stored;
    for floating columns -0.0 and 0.0 are one value, as in numeric comparison)."""
    floating = {n for n, t in df.dtypes if t in ("double", "float")}
    df = df.select(by, *[F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).alias(c) if c in floating
                         else F.col(c) for c in columns])
    long = unpivot_columns(df, [by], columns, value_type="string")
    per_value = long.groupBy(by, "column_name", text_key(F.col("value")).alias("value")).agg(F.count(F.lit(1)).alias("c"))
    return per_value.groupBy(by, "column_name").agg(
        F.sum("c").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("c"))), F.lit(0)).cast("long").alias("null_count"),
        F.count("value").alias("n_distinct"))


def null_profile(df: DataFrame, table_name: str, by: str = "city") -> DataFrame:
    """Per column (except ``by``): null count, null share and distinct count, ranked worst first."""
    cols = [c for c in df.columns if c != by]
    stats = column_nulls_distincts(df, cols, by)
    share = F.col("null_count") / F.col("n_rows")
    w = Window.partitionBy(by).orderBy(F.col("null_share").desc(), F.col("column_name"))
    return (stats.withColumn("null_share", share)
            .withColumn("rank", F.row_number().over(w))
            .select(F.lit(table_name).alias("table_name"), by, "column_name", "null_count", "null_share",
                    "n_distinct", "rank"))


def duplicate_counts(df: DataFrame, keys: Sequence[str], by: str = "city") -> DataFrame:
    """Per group: rows, rows repeating an earlier identical row, rows repeating an earlier key."""
    named = {by, *keys}
    df = df.select(*[text_key(F.col(c)).alias(c) if t == "string" and c not in named else F.col(c) for c, t in df.dtypes])
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c")).groupBy(by).agg(
        F.sum("c").alias("n_rows"), F.sum(F.col("c") - 1).alias("dup_rows"))
    keyed = df.groupBy(by, *keys).agg(F.count(F.lit(1)).alias("c")).groupBy(by).agg(
        F.sum(F.col("c") - 1).alias("dup_keys"))
    return whole.join(keyed, by, "left").select(by, "n_rows", "dup_rows", "dup_keys")


def histogram(df: DataFrame, value: str, bins: int = 50, by: str = "city") -> DataFrame:
    """Equal-width bins between each group's min and max; the last bin is closed. All bins are listed."""
    v = F.col(value)
    stats = df.groupBy(by).agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    tagged = df.join(stats, by, "inner").where(v.isNotNull())
    raw = F.floor((v - F.col("lo")) / F.col("w")).cast("int")
    # Correct floating rounding so that lo + b*w <= v < lo + (b+1)*w holds exactly.
    b = F.when(v < F.col("lo") + raw * F.col("w"), raw - 1).when(
        v >= F.col("lo") + (raw + 1) * F.col("w"), raw + 1).otherwise(raw)
    b = F.when(F.col("w") == 0, F.lit(0)).otherwise(F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)))
    counts = tagged.groupBy(by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(by, "lo", "w", "n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [by, "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    return out.select(
        by, "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_high"), "count",
        F.when(F.col("w") > 0, F.col("count") / (F.col("n") * F.col("w"))).alias("density"))

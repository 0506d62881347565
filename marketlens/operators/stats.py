"""Distributed statistics building blocks used across the library.

* ``exact_quantiles``: exact, linearly interpolated quantiles per group without holding a
  group's values in one task. Values are first counted per distinct value (map-side partial
  aggregation), then per value range; only the ranges that hold a wanted position are ordered.
* ``top_k``: per-group top-k in two stages (salted pre-selection, then a final pick over at
  most ``k * buckets`` rows per group) so a group holding a third of the data never lands in
  one task.
* ``quota_split``: a reproducible train/test assignment that puts exactly ``round(frac*n)``
  keys of every stratum in test, using a hash histogram instead of a global sort.
* ``pearson``: pairwise-complete Pearson correlation that is null (not an error) for a
  constant side.
* ``checked_broadcast``: broadcast a dimension only after its row count is checked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are broadcast to the join.
BROADCAST_MAX_ROWS = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Use for dimension tables (markets, holidays, lexicons); the count is one cheap job.
    Aggregates derived from facts are left to adaptive execution, which broadcasts them from
    runtime statistics.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def _value_range(v: Column) -> Column:
    """``v`` rounded to its leading 17 bits (Veltkamp splitting): values of one range round alike, in order."""
    scaled = v * F.lit(float(2 ** 36 + 1))
    return F.when(F.abs(v) < 1e290, scaled - (scaled - v)).otherwise(F.signum(v) * 1e300)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str | Column,
                    probs: dict[str, float], count_col: str | None = None) -> DataFrame:
    """Exact quantiles per group with linear interpolation at position ``p * (n - 1)``.

    Returns one row per group with the group keys, one column per entry of ``probs`` and,
    when ``count_col`` is given, the number of non-null values. Nulls are ignored; a group
    without values does not appear.
    """
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    freq = (
        df.select(*keys, v.cast("double").alias("_v"))
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_r", _value_range(F.col("_v")))
    )
    up_to = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = (
        freq.groupBy(*keys, "_r").agg(F.sum("_c").alias("_rc"))
        .withColumn("_end", F.sum("_rc").over(up_to(*keys).orderBy("_r")))
        .withColumn("_n", F.sum("_rc").over(Window.partitionBy(*keys)))
        .withColumn("_start", F.col("_end") - F.col("_rc"))
    )
    position = {name: F.lit(float(p)) * (F.col("_n") - 1) for name, p in probs.items()}
    below = {name: F.floor(pos) for name, pos in position.items()}
    above = {name: F.least(k + 1, F.col("_n") - 1) for name, k in below.items()}
    holds = lambda k, start, end: (F.col(start) <= k) & (k < F.col(end))
    wanted = ranges.where(reduce(or_, [holds(k, "_start", "_end") for k in [*below.values(), *above.values()]]))
    wanted = wanted.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_r").alias("_wr"), "_start", "_n")
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    placed = (
        freq.join(wanted, reduce(and_, same, F.col("_r") == F.col("_wr")))
        .withColumn("_hi", F.col("_start") + F.sum("_c").over(up_to(*keys, "_r").orderBy("_v")))
        .withColumn("_lo", F.col("_hi") - F.col("_c"))
    )
    at = lambda k: F.max(F.when(holds(k, "_lo", "_hi"), F.col("_v")))
    out = placed.groupBy(*keys).agg(F.max("_n").alias("_n"), *[at(below[n]).alias(f"_a_{n}") for n in probs],
                                    *[at(above[n]).alias(f"_b_{n}") for n in probs])
    sel = [F.col(k) for k in keys]
    for name in probs:
        a, b, f = F.col(f"_a_{name}"), F.col(f"_b_{name}"), position[name] - below[name]
        sel.append(F.when(f == 0, a).otherwise(a + (b - a) * f).alias(name))
    if count_col:
        sel.append(F.col("_n").alias(count_col))
    return out.select(*sel)


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank", salt_cols: Sequence[str] | None = None, buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order).

    With ``salt_cols`` the rows are first cut to the top k inside (group, hash bucket of the
    salt columns), then ranked within the group over at most ``k * buckets`` survivors.
    """
    group_cols = list(group_cols)
    if salt_cols:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(buckets))
        pre = Window.partitionBy(*group_cols, salt).orderBy(*order)
        df = df.withColumn("_pre", F.row_number().over(pre)).where(F.col("_pre") <= k).drop("_pre")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def hash_rank(df: DataFrame, strata: Sequence[str], key_cols: Sequence[str], seed: int = 42,
              rank_col: str = "_rank", size_col: str | None = "_size", bucket_bits: int = 12) -> DataFrame:
    """Add the 0-based position of each row within its stratum in ``xxhash64(seed, *key_cols)`` order.

    No stratum is sorted as a whole: rows fall into ``2**bucket_bits`` hash-range buckets, a
    running count over the (small) bucket histogram gives each bucket its offset, and rows are
    ranked only inside their bucket. Ties in the hash are broken by the key columns, so the
    result depends on the seed and the keys only, never on partitioning or row order.
    """
    strata, key_cols = list(strata), list(key_cols)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    tagged = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))
    hist = tagged.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    run = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("_off", F.sum("_cnt").over(run) - F.col("_cnt"))
            .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*strata)))
            .select(*strata, "_b", "_off", "_n"))
    w = Window.partitionBy(*strata, "_b").orderBy("_h", *key_cols)
    out = tagged.join(hist, [*strata, "_b"]).withColumn(rank_col, F.col("_off") + F.row_number().over(w) - 1)
    if size_col:
        out = out.withColumn(size_col, F.col("_n"))
    return out.drop("_h", "_b", "_off", "_n")


def quota_split(df: DataFrame, strata: Sequence[str], key_cols: Sequence[str], frac: float,
                seed: int = 42, split_col: str = "split") -> DataFrame:
    """Add ``split`` = 'test' | 'train' with exactly ``round(frac * n)`` test keys per stratum.

    ``df`` holds one row per key; the first ``round(frac * n)`` keys of each stratum in hash
    order (see ``hash_rank``) are test. Reproducible for a seed, independent of partitioning.
    """
    ranked = hash_rank(df, strata, key_cols, seed)
    target = F.round(F.lit(float(frac)) * F.col("_size"))
    return ranked.withColumn(split_col, F.when(F.col("_rank") < target, "test").otherwise("train")).drop(
        "_rank", "_size")


def hash_folds(df: DataFrame, strata: Sequence[str], key_cols: Sequence[str], k: int, seed: int = 42,
               fold_col: str = "fold") -> DataFrame:
    """Add a 1-based ``fold`` in 1..k; fold sizes within a stratum differ by at most one."""
    ranked = hash_rank(df, strata, key_cols, seed)
    return ranked.withColumn(fold_col, (F.pmod(F.col("_rank"), F.lit(k)) + 1).cast("int")).drop("_rank", "_size")


def pearson_parts(y: Column, x: Column) -> list[Column]:
    """Aggregates (n, sxx, syy, sxy) over rows where both sides are non-null."""
    return [F.regr_count(y, x), F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)]


def pearson_from_parts(sxx: Column, syy: Column, sxy: Column) -> Column:
    """r = sxy / sqrt(sxx * syy); null when either side is constant or empty."""
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def pearson(y: Column, x: Column) -> Column:
    """Pairwise-complete Pearson correlation as one aggregate expression."""
    return pearson_from_parts(F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x))


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name_col: str = "column_name",
                    value_col: str = "value", value_type: str = "double") -> DataFrame:
    """Long form ``ids + (name_col, value_col)`` of the given columns, values cast to one type."""
    cast = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), name_col, value_col)


def text_key(text: Column) -> Column:
    """A short stand-in for grouping by a text: the text itself, or its MD5 digest where that is not longer."""
    return F.when(F.length(text) < 32, text).otherwise(F.md5(text))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Integer and floating columns in schema order."""
    numeric = ("int", "bigint", "smallint", "tinyint", "double", "float")
    return [n for n, t in df.dtypes if t in numeric and n not in set(exclude)]

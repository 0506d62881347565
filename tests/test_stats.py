"""Exact quantiles, top-k, hash splits and folds against brute force on small built tables."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketlens.operators.stats import _value_range, exact_quantiles, hash_folds, quota_split, top_k


def test_exact_quantiles_match_numpy_linear(spark):
    rng = random.Random(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 57), ("d", 400)):
        for _ in range(n):
            rows.append((g, float(rng.choice([rng.randint(0, 20), rng.random() * 100]))))
    rows += [("c", None), ("e", None)]  # nulls are ignored; a group with only nulls has no row
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q0": 0.0, "q25": 0.25, "q50": 0.5, "q90": 0.9, "q100": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, count_col="n").collect()}
    assert set(got) == {"a", "b", "c", "d"}
    for g in got:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for name, p in probs.items():
            assert abs(got[g][name] - np.quantile(vals, p)) < 1e-9


def test_value_ranges_keep_order_and_split_a_market(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([48.8 + rng.random(20_000) * 0.1, -rng.lognormal(0, 20, 2000), [0.0, 1e308, -1e308, np.inf, -np.inf, 5e-324]])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    ranges = np.array([r[0] for r in df.orderBy("v").select(_value_range(F.col("v"))).collect()])
    assert (np.diff(ranges[np.isfinite(ranges)]) >= 0).all() and np.isfinite(ranges).all()
    assert np.unique(ranges, return_counts=True)[1].max() < 400
    keyed = df.withColumn("g", F.lit(None).cast("string"))  # a null key is a group too
    got = exact_quantiles(keyed, ["g"], "v", {"low": 0.1, "mid": 0.5}).first()
    assert np.allclose([got["low"], got["mid"]], np.quantile(values, [0.1, 0.5]), rtol=1e-12)


def test_top_k_with_ties_matches_sort(spark):
    rows = [("x", i % 7, i) for i in range(200)] + [("y", 5, 1), ("y", 5, 0)]
    df = spark.createDataFrame(rows, "g string, score int, id int")
    got = top_k(df, ["g"], [F.col("score").desc(), F.col("id").asc()], 3, salt_cols=["id"], buckets=8)
    got = sorted((r["g"], r["rank"], r["id"]) for r in got.collect())
    expect = []
    for g in ("x", "y"):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))[:3]
        expect += [(g, i + 1, r[2]) for i, r in enumerate(ranked)]
    assert got == sorted(expect)


def test_quota_split_is_exact_and_stable(spark):
    rows = [("m1", i) for i in range(1013)] + [("m2", i) for i in range(7)] + [("m3", 1)]
    df = spark.createDataFrame(rows, "city string, id long")
    a = {(r["city"], r["id"]): r["split"] for r in quota_split(df, ["city"], ["city", "id"], 0.2).collect()}
    b = {(r["city"], r["id"]): r["split"] for r in quota_split(df.repartition(5), ["city"], ["city", "id"], 0.2).collect()}
    assert a == b
    tests = Counter(c for (c, _), s in a.items() if s == "test")
    assert tests["m1"] == round(0.2 * 1013) and tests["m2"] == round(0.2 * 7) and tests["m3"] == 0


def test_hash_folds_are_balanced_and_cover(spark):
    df = spark.createDataFrame([("m", i) for i in range(103)], "city string, id long")
    folds = [r["fold"] for r in hash_folds(df, ["city"], ["city", "id"], 5).collect()]
    sizes = Counter(folds)
    assert set(sizes) == {1, 2, 3, 4, 5} and max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(sizes.values()) == 103

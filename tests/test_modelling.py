"""Modelling: exact linear fits, the model table, importances, schedules and metrics."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from marketlens.ml import modeltable as MT
from marketlens.ml import training as TR
from marketlens.plans import modelling as M
from marketlens.sources.tables import read_raw
from tests.conftest import data_root


def test_model_table_one_row_per_key_and_filled(spark):
    root = os.path.join(data_root(), "odd")
    table, fills, encoders = MT.build_model_table(read_raw(spark, root, "listings"), read_raw(spark, root, "markets"))
    rows = table.collect()
    keys = [(r["city"], r["id"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(10 <= r["price"] <= 2000 for r in rows)
    codes = encoders.where(F.col("column_name") == "room_type").collect()
    for city in {c for c, _ in keys}:
        mine = sorted((r["value"], r["code"]) for r in codes if r["city"] == city)
        assert [c for _, c in mine] == list(range(len(mine)))
        assert [v for v, _ in mine] == sorted(v for v, _ in mine)
    assert "price" not in " ".join(MT.FEATURES)


def test_linear_family_matches_exact_minimisers(spark):
    rng = np.random.default_rng(0)
    n = 300
    x = np.column_stack([rng.integers(1, 9, n), rng.integers(0, 5, n), rng.integers(1, 4, n)]).astype(float)
    y = 30 + 22 * x[:, 0] + 15 * x[:, 1] * x[:, 2] + rng.normal(0, 10, n)
    df = spark.createDataFrame([("m", *map(float, r), float(v)) for r, v in zip(x, y)],
                               "city string, accommodates double, bedrooms double, bathrooms double, price double")
    row = M.gram_statistics(df, M.LINEAR_FIT_FEATURES).collect()[0]
    got = {}
    for model, term, coef in M.solve_linear_family(row, M.LINEAR_FIT_FEATURES):
        got.setdefault(model, {})[term] = coef
    xm, ym = x - x.mean(0), y - y.mean()
    ols = np.linalg.lstsq(np.column_stack([np.ones(n), x]), y, rcond=None)[0]
    assert np.allclose([got["ols"]["intercept"]] + [got["ols"][f] for f in M.LINEAR_FIT_FEATURES], ols, rtol=1e-6)
    ridge = np.linalg.solve(xm.T @ xm + np.eye(3), xm.T @ ym)
    assert np.allclose([got["ridge"][f] for f in M.LINEAR_FIT_FEATURES], ridge, rtol=1e-6)
    # Lasso and elastic net: the optimality (KKT) conditions hold at the returned point.
    for model, l1, l2 in (("lasso", 1.0, 0.0), ("elasticnet", 0.5, 0.5)):
        w = np.array([got[model][f] for f in M.LINEAR_FIT_FEATURES])
        b = got[model]["intercept"]
        grad = -(x.T @ (y - b - x @ w)) / n + l2 * w
        for j in range(3):
            if abs(w[j]) > 1e-9:
                assert abs(grad[j] + l1 * np.sign(w[j])) < 1e-6
            else:
                assert abs(grad[j]) <= l1 + 1e-6
        assert abs(np.mean(y - x @ w) - b) < 1e-6


def test_elimination_schedule_rule():
    assert M.elimination_schedule(28) == [2, 1]
    assert M.elimination_schedule(89) == [8] * 8
    assert M.elimination_schedule(25) == [] and M.elimination_schedule(10) == []
    assert sum(M.elimination_schedule(40)) == 15


def test_importances_sum_to_one_and_rank_planted_copy_above_noise(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        a = rng.random() * 10
        rows.append(("m", i, a, a * 2 + rng.random() * 0.01, rng.random(), 50 + 30 * a + rng.random()))
    df = spark.createDataFrame(rows, "city string, id long, signal double, copy double, noise double, price double")
    model = TR.fit_pipeline(df, ["signal", "copy", "noise"], TR.forest_model(trees=20))
    ranking = M.importance_ranking(model, ["signal", "copy", "noise"])
    assert abs(sum(v for _, v in ranking) - 1.0) < 1e-9
    assert ranking[-1][0] == "noise"


def test_regression_and_classification_scores(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 3.0)], "price double, prediction double")
    s = TR.scores_dict(TR.regression_scores(df))
    assert abs(s["r2"] - (1 - 1.0 / 2.0)) < 1e-12 and abs(s["rmse"] - (1 / 3) ** 0.5) < 1e-12
    c = spark.createDataFrame([(1, 0), (0, 0)], "label int, prediction int")
    m = TR.scores_dict(TR.classification_scores(c))
    assert m["precision"] == 0.0 and m["recall"] == 0.0 and m["f1"] == 0.0 and m["accuracy"] == 0.5


def test_expanded_features_have_clusters_of_both_sizes(spark):
    from marketlens.plans import modelling
    columns = [*modelling.EXPANSION_BASE, "reviews_per_month"]
    rows = spark.createDataFrame([("a", i, *[float((i * (j + 3)) % 11 + 1) for j in range(len(columns))]) for i in range(40)],
                                 "city string, id long, " + ", ".join(f"{c} double" for c in columns))
    out, candidates = modelling.expand_features(rows, rows.where("id < 30"))
    assert {"cluster_3", "cluster_3_dist", "cluster_5", "cluster_5_dist"} <= set(candidates)
    got = out.select("cluster_3", "cluster_5", "cluster_3_dist").collect()
    assert len({r[0] for r in got}) == 3 and len({r[1] for r in got}) == 5 and all(r[2] >= 0 for r in got)

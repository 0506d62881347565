"""Modelling jobs: the leak-free model table, feature selection, price and rating models, and
their evaluation. Statistics are distributed aggregates; model fits are ``pyspark.ml`` fits,
one per market (markets are fitted concurrently)."""

from __future__ import annotations

import json
import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.ml import modeltable as MT
from marketlens.ml import training as TR
from marketlens.operators.leakage import target_correlations
from marketlens.operators.stats import checked_broadcast, exact_quantiles, hash_folds, quota_split, unpivot_columns
from marketlens.session import checkpoint_dir, output_dir, materialize
from marketlens.sources.tables import read_raw

SEED = 42
TEST_SHARE = 0.2
# Tree fits are slow for the size of their files, so a large market is cut into files of so many rows, one task each.
ROWS_PER_FIT_TASK = 50_000


def model_table(spark: SparkSession, root: str) -> DataFrame:
    """The modelling table, materialised in the checkpoint folder so every fit reads it once."""
    checkpoint_dir(spark)
    table, _, _ = MT.build_model_table(read_raw(spark, root, "listings"), read_raw(spark, root, "markets"))
    return table.transform(materialize)


def model_table_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the leak-free modelling table and write it per market with its fill values and encoders."""
    table, fills, encoders = MT.build_model_table(read_raw(spark, root, "listings"), read_raw(spark, root, "markets"))
    out = output_dir(spark, "model_table_rebuild", root)
    table.write.mode("errorifexists").partitionBy("city").parquet(f"{out}/table")
    fills.write.mode("errorifexists").parquet(f"{out}/fill_values")
    encoders.write.mode("errorifexists").parquet(f"{out}/encoders")
    return spark.read.parquet(f"{out}/table").select("city", "id", "price", *MT.FEATURES)


def _by_market(table: DataFrame) -> DataFrame:
    """Written by market: the fits that follow read one market each."""
    return materialize(table, "city", ROWS_PER_FIT_TASK)


def _split(table: DataFrame, seed: int = SEED, test: float = TEST_SHARE) -> DataFrame:
    return quota_split(table, ["city"], ["city", "id"], test, seed)


def f_scores(df: DataFrame, features, target: str = "price") -> DataFrame:
    """Per (city, feature): r with the target and F = r^2 / (1 - r^2) * (n - 2) (+inf when |r| = 1)."""
    corr = target_correlations(df, target, features, min_pairs=-1)
    r2 = F.col("r") * F.col("r")
    f = F.when(r2 >= 1, F.lit(float("inf"))).otherwise(r2 / (F.lit(1.0) - r2) * (F.col("n_pairs") - 2))
    return corr.select("city", "feature", "r", "n_pairs", f.alias("f_score"))


def _top_by_f(scores: DataFrame, k: int) -> DataFrame:
    from marketlens.operators.stats import top_k
    return top_k(scores, ["city"], [F.col("f_score").desc(), F.col("feature").asc()], k)


def k_best_features(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Per market: the k modelling features with the largest univariate F statistic against price."""
    table = model_table(spark, root)
    ranked = _top_by_f(f_scores(table, list(MT.FEATURES)), k)
    return ranked.select("city", F.col("rank").cast("int"), "feature", "r", "f_score")


# ----------------------------------------------------------------------------- exact linear fits

LINEAR_FIT_FEATURES = ("accommodates", "bedrooms", "bathrooms")


def gram_statistics(df: DataFrame, features, target: str = "price") -> DataFrame:
    """Per city: n and the sums needed for least squares (x, x x', x y, y), one aggregate pass over
    the rows where the target and every feature are present."""
    complete = F.col(target).isNotNull()
    for a in features:
        complete = complete & F.col(a).isNotNull()
    df = df.where(complete)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(target).alias("sy")]
    for i, a in enumerate(features):
        aggs.append(F.sum(a).alias(f"sx_{i}"))
        aggs.append(F.sum(F.col(a) * F.col(target)).alias(f"sxy_{i}"))
        for j, b in enumerate(features):
            if j >= i:
                aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"sxx_{i}_{j}"))
    return df.groupBy("city").agg(*aggs)


def _centred(row, p):
    n = float(row["n"])
    mx = np.array([row[f"sx_{i}"] for i in range(p)], dtype=float) / n
    my = row["sy"] / n
    sxx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            sxx[i, j] = sxx[j, i] = row[f"sxx_{i}_{j}"] - n * mx[i] * mx[j]
    sxy = np.array([row[f"sxy_{i}"] - n * mx[i] * my for i in range(p)])
    return n, mx, my, sxx, sxy


def _coordinate_descent(g: np.ndarray, c: np.ndarray, l1: float, l2: float, tol: float = 1e-15,
                        max_iter: int = 200_000) -> np.ndarray:
    """argmin 1/2 w'Gw - c'w + l1 |w|_1 + l2/2 |w|^2 by cyclic coordinate descent."""
    w = np.zeros(len(c))
    for _ in range(max_iter):
        delta = 0.0
        for j in range(len(c)):
            if g[j, j] + l2 <= 0:
                continue
            rho = c[j] - g[j] @ w + g[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (g[j, j] + l2)
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta <= tol * max(1.0, np.abs(w).max()):
            break
    return w


def solve_linear_family(row, features) -> list[tuple[str, str, float]]:
    """Exact OLS, ridge (alpha 1 on SSE), lasso and elastic net (on SSE / 2n) from the sums of one city."""
    p = len(features)
    n, mx, my, sxx, sxy = _centred(row, p)
    fits = {
        "ols": np.linalg.lstsq(sxx, sxy, rcond=None)[0],
        "ridge": np.linalg.solve(sxx + np.eye(p), sxy),
        "lasso": _coordinate_descent(sxx / n, sxy / n, 1.0, 0.0),
        "elasticnet": _coordinate_descent(sxx / n, sxy / n, 0.5, 0.5),
    }
    out = []
    for model, w in fits.items():
        out.append((model, "intercept", float(my - mx @ w)))
        out += [(model, f, float(v)) for f, v in zip(features, w)]
    return out


def linear_price_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per market: least-squares, ridge, lasso and elastic-net price fits on three capacity features.

    The data enter only through per-market sums (one distributed aggregate); the small normal
    equations and coordinate descents are solved from those sums. A feature that a market never
    reports is constant there, with coefficient 0.
    """
    table = model_table(spark, root).fillna(0.0, list(LINEAR_FIT_FEATURES))
    stats = gram_statistics(table, LINEAR_FIT_FEATURES).collect()
    rows = []
    for r in stats:
        if r["n"] < 2:
            continue
        rows += [(r["city"], m, t, c) for m, t, c in solve_linear_family(r, LINEAR_FIT_FEATURES)]
    schema = "city string, model string, term string, coefficient double"
    return spark.createDataFrame(rows, schema)


# ----------------------------------------------------------------------------- tree models


def _fit_market(table: DataFrame, city: str, features, estimator, split_col: str | None = "split", clip: bool = False):
    train = table.where((F.col("city") == city) & (F.col(split_col) == "train") if split_col else F.col("city") == city)
    return TR.fit_pipeline(train, features, estimator, clip=clip)


def importance_ranking(model, features) -> list[tuple[str, float]]:
    imp = model.stages[-1].featureImportances.toArray()
    return sorted(zip(features, imp.tolist()), key=lambda t: (-t[1], t[0]))


def importance_selection(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    """Per market: modelling features ranked by forest importance for price (train rows), top k."""
    table = _split(model_table(spark, root)).transform(_by_market)
    feats = list(MT.FEATURES)

    def one(city):
        model = _fit_market(table, city, feats, TR.forest_model())
        return [(city, i + 1, f, float(v)) for i, (f, v) in enumerate(importance_ranking(model, feats)[:k])]

    rows = [r for part in TR.for_each_market(TR.market_list(table), one) for r in part]
    return spark.createDataFrame(rows, "city string, rank int, feature string, importance double")


def elimination_schedule(m: int, keep: int = 25, step_share: float = 0.1) -> list[int]:
    """How many features each round removes: max(1, floor(share * m)), the last round only down to ``keep``."""
    step = max(1, int(math.floor(step_share * m)))
    out, left = [], m
    while left > keep:
        r = min(step, left - keep)
        out.append(r)
        left -= r
    return out


def recursive_elimination(spark: SparkSession, root: str, keep: int = 25) -> DataFrame:
    """Per market: refit a 50-tree forest and drop the least important tenth of the starting features until ``keep`` remain."""
    table = _split(model_table(spark, root)).transform(_by_market)
    feats = list(MT.FEATURES)

    def one(city):
        remaining = list(feats)
        gone = {}
        for rnd, n_drop in enumerate(elimination_schedule(len(feats), keep), start=1):
            model = _fit_market(table, city, remaining, TR.forest_model(trees=50))
            ranking = importance_ranking(model, remaining)
            worst = [f for f, _ in sorted(ranking, key=lambda t: (t[1], t[0]))[:n_drop]]
            for f in worst:
                gone[f] = rnd
            remaining = [f for f in remaining if f not in gone]
        return [(city, f, f not in gone, gone.get(f)) for f in feats]

    rows = [r for part in TR.for_each_market(TR.market_list(table), one) for r in part]
    return spark.createDataFrame(rows, "city string, feature string, kept boolean, eliminated_round int")


def _train_test_metrics(table, city, feats, name, estimator, clip=False):
    model = _fit_market(table, city, feats, estimator, clip=clip)
    preds = TR.predict(model, table.where(F.col("city") == city), feats)
    scores = TR.regression_scores(preds, by=["split"]).collect()
    return model, {r["split"]: r.asDict() for r in scores}


def cross_validation(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per market and model: k-fold cross-validated R2 with its mean and population std."""
    table = hash_folds(model_table(spark, root), ["city"], ["city", "id"], k, SEED).transform(_by_market)
    feats = list(MT.FEATURES)
    jobs = [(c, m, f) for c in TR.market_list(table) for m in ("linear", "forest") for f in range(1, k + 1)]

    def one(job):
        city, name, fold = job
        data = table.where(F.col("city") == city)
        model = TR.fit_pipeline(data.where(F.col("fold") != fold), feats, TR.MODEL_FACTORIES[name]())
        s = TR.scores_dict(TR.regression_scores(TR.predict(model, data.where(F.col("fold") == fold), feats)))
        return (city, name, fold, s.get("n"), s.get("r2"))

    rows = TR.for_each_market(jobs, one, parallelism=8)
    df = spark.createDataFrame(rows, "city string, model string, fold int, fold_rows bigint, r2 double")
    from pyspark.sql import Window
    w = Window.partitionBy("city", "model")
    return df.withColumn("r2_mean", F.avg("r2").over(w)).withColumn("r2_std", F.stddev_pop("r2").over(w))


def overfit_gap(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """Per market and model: train R2 minus test R2, flagged above ``threshold``."""
    table = _split(model_table(spark, root)).transform(_by_market)
    feats = list(MT.FEATURES)
    jobs = [(c, m) for c in TR.market_list(table) for m in ("linear", "forest")]

    def one(job):
        city, name = job
        _, s = _train_test_metrics(table, city, feats, name, TR.MODEL_FACTORIES[name]())
        return (city, name, s.get("train", {}).get("r2"), s.get("test", {}).get("r2"))

    rows = TR.for_each_market(jobs, one, parallelism=8)
    df = spark.createDataFrame(rows, "city string, model string, train_r2 double, test_r2 double")
    gap = F.col("train_r2") - F.col("test_r2")
    return df.withColumn("gap", gap).withColumn("overfit", F.col("gap") > threshold)


def honest_metrics(spark: SparkSession, root: str, n_features: int = 15, save: bool = True) -> DataFrame:
    """Split first, pick features by F on train rows, fit linear, forest and boosted models, score on test.
    The linear pipeline begins with a fitted clipping stage, which is saved with it."""
    table = _split(model_table(spark, root)).transform(_by_market)
    out = output_dir(spark, "honest_price_baseline", root)
    if save:
        table.write.mode("errorifexists").partitionBy("city").parquet(f"{out}/train_test")
    chosen = _top_by_f(f_scores(table.where(F.col("split") == "train"), list(MT.FEATURES)), n_features)
    picks = {}
    for r in chosen.collect():
        picks.setdefault(r["city"], []).append((r["rank"], r["feature"]))
    jobs = [(c, m) for c in TR.market_list(table) for m in ("linear", "forest", "boosted")]

    def one(job):
        city, name = job
        feats = [f for _, f in sorted(picks[city])]
        model, s = _train_test_metrics(table, city, feats, name, TR.MODEL_FACTORIES[name](), clip=name == "linear")
        if save:
            model.write().save(f"{out}/models/{city}/{name}")
        test, train = s.get("test", {}), s.get("train", {})
        return (city, name, train.get("n"), test.get("n"), test.get("r2"), test.get("rmse"), test.get("mae"))

    rows = TR.for_each_market(jobs, one, parallelism=8)
    return spark.createDataFrame(rows, "city string, model string, n_train bigint, n_test bigint, r2 double, "
                                       "rmse double, mae double")


def honest_price_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Per market: holdout first, 15 features chosen on train, linear / forest / boosted test metrics."""
    return honest_metrics(spark, root)


def model_leaderboard(spark: SparkSession, root: str, baseline: str = "linear") -> DataFrame:
    """Rank the baseline models by test R2 per market, pick the best by mean R2, and show the gain
    over the baseline model in R2 points and percent."""
    from pyspark.sql import Window
    m = honest_metrics(spark, root, save=False)
    w = Window.partitionBy("city").orderBy(F.col("r2").desc_nulls_last(), F.col("model"))
    base = m.where(F.col("model") == baseline).select("city", F.col("r2").alias("_base"))
    means = m.groupBy("model").agg(F.avg("r2").alias("mean_r2"))
    # The best model by mean R2 over markets (ties: the alphabetically first name); one small row.
    best = means.orderBy(F.col("mean_r2").desc_nulls_last(), F.col("model")).first()["model"]
    out = m.withColumn("rank", F.row_number().over(w)).join(base, "city", "left").join(means, "model")
    out = out.withColumn("best_overall", F.col("model") == F.lit(best))
    return out.select("city", "model", "rank", "r2", "mean_r2", "best_overall",
                      ((F.col("r2") - F.col("_base")) * 100).alias("gain_points"),
                      F.when(F.col("_base") != 0, (F.col("r2") - F.col("_base")) / F.abs(F.col("_base")) * 100)
                      .alias("gain_percent"))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per market: RMSE, R2, MAE and residual mean and spread of forest price predictions on test rows."""
    table = _split(model_table(spark, root)).transform(_by_market)
    feats = list(MT.FEATURES)

    def one(city):
        model = _fit_market(table, city, feats, TR.forest_model())
        preds = TR.predict(model, table.where((F.col("city") == city) & (F.col("split") == "test")), feats)
        s = TR.scores_dict(TR.regression_scores(preds))
        return (city, s.get("n"), s.get("rmse"), s.get("r2"), s.get("mae"), s.get("residual_mean"),
                s.get("residual_std"))

    rows = TR.for_each_market(TR.market_list(table), one)
    return spark.createDataFrame(rows, "city string, n_test bigint, rmse double, r2 double, mae double, "
                                       "residual_mean double, residual_std double")


def per_market_price_models(spark: SparkSession, root: str) -> DataFrame:
    """One forest per market and one pooled forest (with a market code), compared on each market's test rows."""
    table = _split(model_table(spark, root))
    markets = TR.market_list(table)
    idx = F.create_map(*[x for i, c in enumerate(markets) for x in (F.lit(c), F.lit(i))])
    table = table.withColumn("market_code", F.element_at(idx, F.col("city")).cast("double")).transform(_by_market)
    feats = list(MT.FEATURES)

    def market(city):
        model = _fit_market(table, city, feats, TR.forest_model())
        preds = TR.predict(model, table.where((F.col("city") == city) & (F.col("split") == "test")), feats)
        s = TR.scores_dict(TR.regression_scores(preds))
        return (city, "market", s.get("n"), s.get("r2"), s.get("rmse"))

    rows = TR.for_each_market(markets, market)
    pooled_feats = feats + ["market_code"]
    pooled = TR.fit_pipeline(table.where(F.col("split") == "train"), pooled_feats, TR.forest_model())
    preds = TR.predict(pooled, table.where(F.col("split") == "test"), pooled_feats)
    for r in TR.regression_scores(preds, by=["city"]).collect():
        rows.append((r["city"], "pooled", r["n"], r["r2"], r["rmse"]))
    return spark.createDataFrame(rows, "city string, scope string, n_test bigint, r2 double, rmse double")


# ----------------------------------------------------------------------------- rating classifier


def rating_rows(spark: SparkSession, root: str) -> DataFrame:
    """Modelling rows with a raw rating, labelled highly rated on the market's own scale."""
    listings = read_raw(spark, root, "listings")
    table = model_table(spark, root)
    raw = MT.model_rows(listings).select("city", "id", F.col("review_scores_rating").alias("_rating"))
    rated = table.join(raw, ["city", "id"]).where(F.col("_rating").isNotNull())
    mx = rated.groupBy("city").agg(F.max("_rating").alias("_max"))
    label = F.when(F.col("_max") <= 5, F.col("_rating") >= 4.5).otherwise(F.col("_rating") >= 80).cast("double")
    return rated.join(mx, "city").withColumn("label", label).drop("_max", "_rating")


def class_weights(df: DataFrame, by=("city",)) -> DataFrame:
    """Balanced weights n / (classes * n_class) per market, from the rows given (train rows)."""
    counts = df.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("_nc"))
    tot = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("label").alias("_k"))
    w = counts.join(tot, list(by)).select(*by, "label", (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias("weight"))
    return df.join(w, [*by, "label"], "left")


RATING_FEATURES = tuple(f for f in MT.FEATURES if f not in MT.RATING_COLUMNS)


def _rating_fits(spark, root):
    rows = rating_rows(spark, root)
    split = quota_split(rows, ["city", "label"], ["city", "id"], TEST_SHARE, SEED).transform(_by_market)
    feats = list(RATING_FEATURES)
    classes = {r["city"]: r["k"] for r in split.groupBy("city").agg(F.count_distinct("label").alias("k")).collect()}
    markets = [c for c in sorted(classes) if classes[c] >= 2]
    return split, feats, markets


def rating_classifier(spark: SparkSession, root: str, cv_folds: int = 3) -> DataFrame:
    """Per market: a class-balanced forest classifier of high ratings, test metrics and stratified CV F1."""
    split, feats, markets = _rating_fits(spark, root)

    def one(city):
        data = split.where(F.col("city") == city)
        train = class_weights(data.where(F.col("split") == "train"))
        model = TR.fit_pipeline(train, feats, TR.forest_classifier())
        test = TR.scores_dict(TR.classification_scores(TR.predict(model, data.where(F.col("split") == "test"), feats)))
        folds = hash_folds(data.where(F.col("split") == "train"), ["label"], ["city", "id"], cv_folds, SEED)
        f1s = []
        for k in range(1, cv_folds + 1):
            tr = class_weights(folds.where(F.col("fold") != k))
            m = TR.fit_pipeline(tr, feats, TR.forest_classifier())
            f1s.append(TR.scores_dict(TR.classification_scores(
                TR.predict(m, folds.where(F.col("fold") == k), feats))).get("f1", 0.0))
        n_train = data.where(F.col("split") == "train").count()
        n_test = test["tp"] + test["fp"] + test["tn"] + test["fn"]
        return (city, n_train, n_test, test["accuracy"], test["precision"], test["recall"], test["f1"],
                float(np.mean(f1s)), float(np.std(f1s)))

    rows = TR.for_each_market(markets, one)
    return spark.createDataFrame(rows, "city string, n_train bigint, n_test bigint, accuracy double, "
                                       "precision double, recall double, f1 double, cv_f1_mean double, "
                                       "cv_f1_std double")


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per market: confusion matrix, accuracy, precision, recall and F1 of the rating classifier on test rows."""
    split, feats, markets = _rating_fits(spark, root)

    def one(city):
        data = split.where(F.col("city") == city)
        model = TR.fit_pipeline(class_weights(data.where(F.col("split") == "train")), feats, TR.forest_classifier())
        s = TR.scores_dict(TR.classification_scores(TR.predict(model, data.where(F.col("split") == "test"), feats)))
        return (city, s["tp"], s["fp"], s["tn"], s["fn"], s["accuracy"], s["precision"], s["recall"], s["f1"])

    rows = TR.for_each_market(markets, one)
    return spark.createDataFrame(rows, "city string, tp bigint, fp bigint, tn bigint, fn bigint, accuracy double, "
                                       "precision double, recall double, f1 double")


# ----------------------------------------------------------------------------- clustering

CLUSTER_FEATURES = ("accommodates", "bedrooms", "beds", "bathrooms", "number_of_reviews", "review_scores_rating")


def listing_clusters(spark: SparkSession, root: str, ks=(3, 5), starts: int = 10) -> DataFrame:
    """Per listing row: k-means cluster and distance to the nearest centre, for each k, on mean-filled,
    standardised features; per market the best of ``starts`` seeded runs by within-cluster cost."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import vector_to_array
    checkpoint_dir(spark)
    df = read_raw(spark, root, "listings").select("city", "id", *CLUSTER_FEATURES)
    long_stats = df.groupBy("city").agg(*[F.avg(c).alias(f"_mu_{c}") for c in CLUSTER_FEATURES])
    filled = df.join(long_stats, "city").withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.col(f"_mu_{c}")) for c in CLUSTER_FEATURES})
    sd = filled.groupBy("city").agg(*[F.avg(c).alias(f"_m_{c}") for c in CLUSTER_FEATURES],
                                    *[F.stddev_pop(c).alias(f"_s_{c}") for c in CLUSTER_FEATURES])
    z = {f"z_{c}": F.when(F.coalesce(F.col(f"_s_{c}"), F.lit(0.0)) > 0,
                          (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0))
         for c in CLUSTER_FEATURES}
    data = filled.join(sd, "city").withColumns(z).select("city", "id", *z.keys())
    data = data.transform(materialize)
    zcols = list(z.keys())
    assembled = TR.assembler(zcols).transform(data.fillna(0.0, subset=zcols)).transform(materialize)

    distinct_points = {r["city"]: r["n"] for r in assembled.groupBy("city").agg(
        F.count_distinct(*zcols).alias("n")).collect()}

    def one(job):
        city, k = job
        part = assembled.where(F.col("city") == city)
        # k-means cannot place more centres than there are distinct points.
        k = min(k, distinct_points.get(city, 0))
        if k < 1:
            return city, job[1], []
        if k == 1:
            from pyspark.ml.stat import Summarizer
            mean = part.select(Summarizer.mean(F.col("features")).alias("m")).first()["m"]
            return city, job[1], [mean.toArray().tolist()]
        best = None
        for s in range(starts):
            model = KMeans(k=k, seed=SEED + s, maxIter=100, tol=0.0, featuresCol="features").fit(part)
            cost = model.summary.trainingCost
            if best is None or cost < best[0]:
                best = (cost, model)
        centres = [c.tolist() for c in best[1].clusterCenters()]
        return city, job[1], centres

    jobs = [(c, k) for c in TR.market_list(assembled) for k in ks]
    results = TR.for_each_market(jobs, one, parallelism=8)
    by_market = {}
    for city, k, found in results:
        by_market.setdefault(city, {})[k] = [[float(v) for v in c] for c in found]
    centres = spark.createDataFrame([(city, *[found.get(k, []) for k in ks]) for city, found in by_market.items()],
                                    "city string, " + ", ".join(f"_c{k} array<array<double>>" for k in ks))

    def nearest(k: int) -> Column:
        def to_centre(centre: Column, place: Column) -> Column:
            squares = F.zip_with("_v", centre, lambda a, b: (a - b) * (a - b))
            return F.struct(F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("d"), place.alias("idx"))
        return F.array_min(F.transform(f"_c{k}", to_centre))

    placed = assembled.select("city", "id", vector_to_array("features").alias("_v")).join(checked_broadcast(centres), "city")
    placed = placed.select("city", "id", *[nearest(k).alias(f"_n{k}") for k in ks])
    return placed.select("city", "id", *[c for k in ks for c in (F.col(f"_n{k}.idx").cast("int").alias(f"cluster_{k}"),
                                                                 F.col(f"_n{k}.d").alias(f"dist_{k}"))])


# ----------------------------------------------------------------------------- property price model

SALE_FEATURES = ("area_m2", "rooms", "lat", "lon", "type_id")
# Property type codes of the simple price model; any other type counts as an apartment.
PROPERTY_TYPE_IDS = {"studio": 0, "apartment": 1, "house": 2}


def property_price_model(spark: SparkSession, root: str, trees: int = 400) -> DataFrame:
    """Train the simple property price forest on area, rooms, position and type; report test MAE and save it."""
    sales = read_raw(spark, root, "property_sales")
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & ~F.col(c).isin(float("inf"), float("-inf"))
              for c in ("price", "area_m2", "rooms", "lat", "lon")]
    ok = finite[0]
    for c in finite[1:]:
        ok = ok & c
    kind = F.lower(F.trim(F.col("property_type")))
    type_id = F.coalesce(F.element_at(F.create_map(*[x for k, v in PROPERTY_TYPE_IDS.items()
                                                      for x in (F.lit(k), F.lit(v))]), kind), F.lit(1))
    rows = sales.where(ok).withColumn("type_id", type_id.cast("double"))
    # Copies of a record share its sale_id, so they land on the same side of the split.
    u = F.xxhash64(F.lit(SEED), F.col("sale_id"))
    rows = rows.withColumn("split", F.when(F.pmod(u, F.lit(10_000)) < 10_000 * TEST_SHARE, "test").otherwise("train"))
    rows = rows.transform(materialize)
    model = TR.fit_pipeline(rows.where(F.col("split") == "train"), SALE_FEATURES,
                            TR.forest_model(trees=trees, depth=8, leaf=2))
    preds = TR.predict(model, rows, SALE_FEATURES)
    scores = {r["split"]: r.asDict() for r in TR.regression_scores(preds, by=["split"]).collect()}
    out = output_dir(spark, "property_price_model", root)
    model.write().save(f"{out}/model")
    meta = {"features": list(SALE_FEATURES), "mae": scores.get("test", {}).get("mae"),
            "n_train": scores.get("train", {}).get("n"), "n_test": scores.get("test", {}).get("n")}
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").write.mode("errorifexists").text(f"{out}/metadata")
    return spark.createDataFrame([(meta["n_train"], meta["n_test"], meta["mae"])],
                                 "n_train bigint, n_test bigint, mae double")


# ----------------------------------------------------------------------------- leakage ablation


def leakage_ablation(spark: SparkSession, root: str, test_share: float = 0.3) -> DataFrame:
    """Per market: refit a linear price model on leak-free columns only and measure the drop in test R2."""
    from marketlens.functions import money
    from marketlens.operators.clean import in_price_band
    from marketlens.operators.stats import numeric_columns
    from marketlens.plans.audit import leakage_audit_frame
    from marketlens.sources.tables import read_table
    listings = read_table(spark, root, "listings")
    rows = listings.withColumn("price", money("price")).where(in_price_band(F.col("price")))
    audit = leakage_audit_frame(rows)
    numeric = numeric_columns(rows, ("id", "host_id", "price"))
    suspect = {(r["city"], r["column_name"]) for r in audit.where("suspect").select("city", "column_name").collect()}
    # Every row is its own sample here; a row number inside (city, id) keeps repeated rows apart.
    from pyspark.sql import Window
    keyed = rows.select("city", "id", "price", *numeric).withColumn("_copy", F.row_number().over(Window.partitionBy("city", "id").orderBy(
        *[F.col(c).asc_nulls_first() for c in ("price", *numeric)])))
    split = quota_split(keyed, ["city"], ["city", "id", "_copy"], test_share, SEED)
    split = split.transform(materialize)
    medians = exact_quantiles(unpivot_columns(split.where(F.col("split") == "train"), ["city"], numeric),
                              ["city", "column_name"], "value", {"median": 0.5})
    fills = medians.groupBy("city").pivot("column_name", numeric).agg(F.first("median"))
    fills = fills.select("city", *[F.col(c).alias(f"_f_{c}") for c in numeric])
    data = split.join(fills, "city", "left").withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.col(f"_f_{c}"), F.lit(0.0)) for c in numeric}).transform(_by_market)

    def one(city):
        part = data.where(F.col("city") == city)
        safe = [c for c in numeric if (city, c) not in suspect]
        res = {}
        for name, feats in (("all", numeric), ("safe", safe)):
            model = TR.fit_pipeline(part.where(F.col("split") == "train"), feats, TR.linear_model())
            s = TR.scores_dict(TR.regression_scores(TR.predict(model, part.where(F.col("split") == "test"), feats)))
            res[name] = s.get("r2")
        counts = {r["split"]: r["count"] for r in part.groupBy("split").count().collect()}
        r2a, r2s = res["all"], res["safe"]
        drop = (r2a - r2s) / r2a if r2a is not None and r2s is not None and r2a > 0 else None
        confirmed = (r2s is not None and r2s < 0.5) or (drop is not None and drop > 0.7)
        return (city, counts.get("train", 0), counts.get("test", 0), r2a, r2s, drop, confirmed)

    out = TR.for_each_market(TR.market_list(data), one)
    return spark.createDataFrame(out, "city string, n_train bigint, n_test bigint, r2_all double, r2_safe double, "
                                      "relative_drop double, leak_confirmed boolean")


# ----------------------------------------------------------------------------- persisted scoring

PRICE_FLOOR = 15.0


def _prepare_for_scoring(rows: DataFrame, fills: DataFrame, encoders: DataFrame, markets: DataFrame) -> DataFrame:
    """Listing rows to model features with saved fill values and encoders; absent features count as 0."""
    for c in MT.ALLOWED_NUMERIC:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(0.0))
    prepared = MT.add_derived(MT.apply_encoders(MT.apply_fill_values(rows, fills), encoders), fills, markets)
    return prepared


def batch_listing_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Persist the price and rating models with their preparation and metadata, reload them, and
    score every listing with coordinates; scores are written per market."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array
    checkpoint_dir(spark)
    out = output_dir(spark, "batch_listing_scoring", root)
    listings, markets = read_raw(spark, root, "listings"), read_raw(spark, root, "markets")
    table, fills, encoders = MT.build_model_table(listings, markets)
    feats = list(MT.FEATURES)
    table = _split(table).transform(materialize)
    price_model = TR.fit_pipeline(table.where(F.col("split") == "train"), feats, TR.forest_model(), scale=True)
    price_test = TR.scores_dict(TR.regression_scores(
        TR.predict(price_model, table.where(F.col("split") == "test"), feats)))
    rated = rating_rows(spark, root)
    rated = quota_split(rated, ["city", "label"], ["city", "id"], TEST_SHARE, SEED).transform(materialize)
    rfeats = list(RATING_FEATURES)
    rating_model = TR.fit_pipeline(class_weights(rated.where(F.col("split") == "train")), rfeats,
                                   TR.forest_classifier(), scale=True)
    rating_test = TR.scores_dict(TR.classification_scores(
        TR.predict(rating_model, rated.where(F.col("split") == "test"), rfeats)))
    # Persist: two pipelines, the fitted preparation tables and a metadata sidecar.
    price_model.write().save(f"{out}/bundle/price_model")
    rating_model.write().save(f"{out}/bundle/rating_model")
    fills.write.mode("errorifexists").parquet(f"{out}/bundle/fill_values")
    encoders.write.mode("errorifexists").parquet(f"{out}/bundle/encoders")
    meta = {"price_features": feats, "rating_features": rfeats,
            "price_train_rows": table.where(F.col("split") == "train").count(),
            "rating_train_rows": rated.where(F.col("split") == "train").count(),
            "price_test_metrics": price_test, "rating_test_metrics": rating_test}
    spark.createDataFrame([(json.dumps(meta, default=float),)], "metadata string").write.mode("errorifexists").text(
        f"{out}/bundle/metadata")
    # Reload everything and score every listing with coordinates (price not required).
    price_loaded = PipelineModel.load(f"{out}/bundle/price_model")
    rating_loaded = PipelineModel.load(f"{out}/bundle/rating_model")
    fills_l = spark.read.parquet(f"{out}/bundle/fill_values")
    enc_l = spark.read.parquet(f"{out}/bundle/encoders")
    rows = MT.model_rows(listings, require_price=False)
    prepared = _prepare_for_scoring(rows, fills_l, enc_l, markets)
    priced = TR.predict(price_loaded, prepared, feats).select(
        "city", "id", F.greatest(F.col("prediction"), F.lit(PRICE_FLOOR)).alias("predicted_price"), *rfeats)
    scored = rating_loaded.transform(TR.prepared(priced, rfeats)).select(
        "city", "id", "predicted_price", F.col("prediction").cast("int").alias("rating_class"),
        vector_to_array("probability")[1].alias("rating_probability"))
    scored.write.mode("errorifexists").partitionBy("city").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores").select("city", "id", "predicted_price", "rating_class",
                                                      "rating_probability")


# ----------------------------------------------------------------------------- ensembles


def ridge_from_sums(row, features, alpha: float = 1.0) -> tuple[float, np.ndarray]:
    """Ridge (SSE + alpha |w|^2, intercept free) from one group's sums."""
    n, mx, my, sxx, sxy = _centred(row, len(features))
    w = np.linalg.solve(sxx + alpha * np.eye(len(features)), sxy)
    return float(my - mx @ w), w


# Base learners of the ensembles: a forest and two boosting presets, shallow and deep.
ENSEMBLE_BASES = {
    "forest": lambda: TR.forest_model(),
    "boosted": lambda: TR.boosted_model(depth=3),
    "boosted_deep": lambda: TR.boosted_model(depth=5),
}


def price_ensembles(spark: SparkSession, root: str, folds: int = 5, validation_share: float = 0.2) -> DataFrame:
    """Per market: voting, stacking and validation-R2-weighted ensembles of three base price models,
    all scored on held-out test rows that never inform fitting or weights."""
    table = _split(model_table(spark, root))
    train = table.where(F.col("split") == "train")
    train = quota_split(train.drop("split"), ["city"], ["city", "id"], validation_share, SEED + 1).withColumnRenamed(
        "split", "role")
    train = hash_folds(train, ["city"], ["city", "id"], folds, SEED)
    # Feature vectors are written once: Spark sends a fit's input plan along with each of its many small jobs.
    train, test = (TR.assembler(MT.FEATURES).transform(TR.prepared(rows, MT.FEATURES)).drop(*MT.FEATURES).transform(_by_market)
                   for rows in (train, table.where(F.col("split") == "test")))
    markets = TR.market_list(table)
    names = list(ENSEMBLE_BASES)

    def base_predictions(job):
        city, name, part = job
        tr = train.where(F.col("city") == city)
        if part == "validation":
            fit_rows, score_rows = tr.where(F.col("role") == "train"), tr.where(F.col("role") == "test")
        elif part == "test":
            fit_rows, score_rows = tr, test.where(F.col("city") == city)
        else:
            fit_rows, score_rows = tr.where(F.col("fold") != part), tr.where(F.col("fold") == part)
        preds = ENSEMBLE_BASES[name]().fit(fit_rows).transform(score_rows)
        return preds.select("city", "id", "price", F.lit(name).alias("model"), "prediction").transform(materialize)

    def all_predictions(parts) -> DataFrame:
        return reduce(DataFrame.unionByName, [found[c, n, p] for c in markets for n in names for p in parts])

    def side_by_side(preds: DataFrame) -> DataFrame:
        return preds.groupBy("city", "id", "price").pivot("model", names).agg(F.first("prediction"))

    # The slowest fits start first, so that none is left over at the end.
    jobs = [(c, n, p) for n in reversed(names) for c in markets for p in ("test", "validation", *range(1, folds + 1))]
    found = dict(zip(jobs, TR.for_each_market(jobs, base_predictions, parallelism=16)))
    val_r2 = {(r["city"], r["model"]): r["r2"]
              for r in TR.regression_scores(all_predictions(["validation"]), by=["city", "model"]).collect()}
    sums = {r["city"]: r for r in gram_statistics(side_by_side(all_predictions(range(1, folds + 1))), names).collect()}
    weights, mixes = {}, []
    for city in markets:
        # Weighted: softmax of validation R2 (validation rows are carved from train).
        v = np.array([-1e9 if val_r2.get((city, n)) is None else val_r2[city, n] for n in names], dtype=float)
        e = np.exp(v - v.max())
        weights[city] = (e / e.sum()).tolist()
        # Stacking: ridge (alpha 1) on out-of-fold base predictions.
        b0, w = ridge_from_sums(sums[city], names)
        mixes.append((city, weights[city], b0, w.tolist()))
    mixes = spark.createDataFrame(mixes, "city string, _weights array<double>, _b0 double, _stack array<double>")
    preds = side_by_side(all_predictions(["test"])).join(checked_broadcast(mixes), "city").withColumns({
        "voting": sum(F.col(n) for n in names) / len(names),
        "stacking": F.col("_b0") + sum(F.col(n) * F.col("_stack")[i] for i, n in enumerate(names)),
        "weighted": sum(F.col(n) * F.col("_weights")[i] for i, n in enumerate(names)),
    })
    models = [*names, "voting", "stacking", "weighted"]
    scores = {(r["city"], r["model"]): r for r in TR.regression_scores(
        preds.unpivot(["city", "price"], models, "model", "prediction"), by=["city", "model"]).collect()}
    rows = []
    for city in markets:
        for m in models:
            s = scores[city, m].asDict() if (city, m) in scores else {}
            wj = json.dumps(dict(zip(names, weights[city]))) if m == "weighted" else None
            rows.append((city, m, s.get("r2"), s.get("rmse"), wj))
    return spark.createDataFrame(rows, "city string, model string, r2 double, rmse double, weights string")


# ----------------------------------------------------------------------------- feature expansion

EXPANSION_BASE = ("accommodates", "bedrooms", "beds", "bathrooms", "number_of_reviews", "review_scores_rating")
EXPANSION_CLUSTERS = (3, 5)
EXPANSION_BINNED = ("accommodates", "number_of_reviews", "reviews_per_month")


def expand_features(rows: DataFrame, train: DataFrame, seed: int = SEED) -> tuple[DataFrame, list[str]]:
    """Candidate features for one market: the table's features plus capacity ratios, pairwise products
    and quotients, squares, roots and logs, quintile bins and k-means cluster ids and distances. Every
    fitted piece (minimums, bin edges, cluster centres, scaling) comes from ``train`` only."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.functions import vector_to_array
    from marketlens.operators import features as FE
    out = rows.withColumns({
        "guests_per_bedroom_s": F.try_divide(F.col("accommodates"), F.col("bedrooms") + 1),
        "people_per_bathroom": F.try_divide(F.col("accommodates"), F.col("bathrooms") + FE.EPS),
        "people_per_bed": F.try_divide(F.col("accommodates"), F.col("beds") + FE.EPS),
        "beds_per_bathroom": F.try_divide(F.col("beds"), F.col("bathrooms") + FE.EPS),
        "rooms_per_person": F.try_divide(F.col("bedrooms") + F.col("bathrooms"), F.col("accommodates") + FE.EPS),
    })
    ratio_cols = ["guests_per_bedroom_s", "people_per_bathroom", "people_per_bed", "beds_per_bathroom",
                  "rooms_per_person"]
    mins = FE.column_minimums(train, EXPANSION_BASE)
    inter = FE.interaction_columns(EXPANSION_BASE)
    power = FE.power_columns(EXPANSION_BASE, mins)
    out = out.select("*", *inter, *power)
    inter_cols = [f"{a}_{op}_{b}" for i, a in enumerate(EXPANSION_BASE) for b in EXPANSION_BASE[i + 1:]
                  for op in ("x", "div")]
    power_cols = [f"{c}_{s}" for c in EXPANSION_BASE for s in ("squared", "sqrt", "log")]
    # Quintile bins with edges from the training rows.
    long_all = out.select("city", "id", *[F.col(c).alias(c) for c in EXPANSION_BINNED]).unpivot(
        ["city", "id"], list(EXPANSION_BINNED), "column_name", "value")
    long_fit = train.select("city", "id", *EXPANSION_BINNED).unpivot(
        ["city", "id"], list(EXPANSION_BINNED), "column_name", "value")
    bins = FE.quantile_bins(long_all, ["city", "column_name"], fit_on=long_fit, min_distinct=1)
    wide_bins = bins.groupBy("city", "id").pivot("column_name", list(EXPANSION_BINNED)).agg(F.first("bin"))
    wide_bins = wide_bins.select("city", "id", *[F.col(c).cast("double").alias(f"{c}_qbin") for c in EXPANSION_BINNED])
    out = out.join(wide_bins, ["city", "id"], "left")
    bin_cols = [f"{c}_qbin" for c in EXPANSION_BINNED]
    # k-means on standardised base columns, fitted on training rows.
    asm = TR.assembler(list(EXPANSION_BASE), "_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(
        asm.transform(TR.prepared(train, EXPANSION_BASE)))
    fit_on = scaler.transform(asm.transform(TR.prepared(train, EXPANSION_BASE)))
    out = scaler.transform(asm.transform(TR.prepared(out, EXPANSION_BASE)))
    vec = vector_to_array("features")
    for k in EXPANSION_CLUSTERS:
        km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cl").fit(fit_on)
        centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in km.clusterCenters()])
        dist = F.sqrt(F.aggregate(F.zip_with(vec, F.element_at(centres, F.col("_cl") + 1), lambda a, b: (a - b) * (a - b)),
                                  F.lit(0.0), lambda acc, x: acc + x))
        out = km.transform(out).withColumn(f"cluster_{k}", F.col("_cl").cast("double")).withColumn(f"cluster_{k}_dist", dist).drop("_cl")
    out = out.drop("_raw", "features")
    cluster_cols = [f"cluster_{k}{end}" for k in EXPANSION_CLUSTERS for end in ("", "_dist")]
    cands = list(dict.fromkeys([*MT.FEATURES, *ratio_cols, *inter_cols, *power_cols, *bin_cols, *cluster_cols]))
    return out, cands


def feature_expansion_selection(spark: SparkSession, root: str, keep: int = 25, folds: int = 5) -> DataFrame:
    """Per market: expand the features, then keep ``keep`` by consensus of an F-score top 50, recursive
    forest elimination and forest importances (all on train rows), topped up by importance; report
    5-fold CV R2 on train and test R2 of a boosted model on the kept features."""
    table = _split(model_table(spark, root)).transform(_by_market)

    def one(city):
        rows = table.where(F.col("city") == city)
        train0 = rows.where(F.col("split") == "train")
        expanded, cands = expand_features(rows, train0)
        expanded = materialize(expanded, rows_per_file=ROWS_PER_FIT_TASK)
        train = expanded.where(F.col("split") == "train")
        fs = {r["feature"] for r in _top_by_f(f_scores(train, cands), 2 * keep).collect()}
        remaining = list(cands)
        for n_drop in elimination_schedule(len(cands), keep):
            ranking = importance_ranking(TR.fit_pipeline(train, remaining, TR.forest_model(trees=50)), remaining)
            worst = {f for f, _ in sorted(ranking, key=lambda t: (t[1], t[0]))[:n_drop]}
            remaining = [f for f in remaining if f not in worst]
        importance = importance_ranking(TR.fit_pipeline(train, cands, TR.forest_model()), cands)
        top_imp = [f for f, _ in importance[:keep]]
        common = [f for f, _ in importance if f in fs and f in set(remaining) and f in set(top_imp)]
        chosen = common + [f for f, _ in importance if f not in common][: keep - len(common)]
        chosen = chosen[:keep]
        folded = materialize(hash_folds(train, ["city"], ["city", "id"], folds, SEED), rows_per_file=ROWS_PER_FIT_TASK)

        def boosted_r2(rows):
            fit_rows, score_rows = rows
            model = TR.fit_pipeline(fit_rows, chosen, TR.boosted_model(depth=4))
            return TR.scores_dict(TR.regression_scores(TR.predict(model, score_rows, chosen))).get("r2")

        held_out = [(folded.where(F.col("fold") != k), folded.where(F.col("fold") == k)) for k in range(1, folds + 1)]
        *r2s, test_r2 = TR.for_each_market([*held_out, (train, expanded.where(F.col("split") == "test"))], boosted_r2)
        cv = float(np.mean([r for r in r2s if r is not None])) if any(r is not None for r in r2s) else None
        return [(city, i + 1, f, cv, test_r2) for i, f in enumerate(chosen)]

    rows = [r for part in TR.for_each_market(TR.market_list(table), one, parallelism=8) for r in part]
    return spark.createDataFrame(rows, "city string, rank int, feature string, cv_r2 double, test_r2 double")


# ----------------------------------------------------------------------------- hyperparameter search

# Search grids: every combination is a candidate; settings are drawn from them with a fixed seed.
FOREST_GRID = {"numTrees": [20, 50, 100], "maxDepth": [4, 6, 8, 10], "minInstancesPerNode": [1, 5, 10]}
BOOSTED_GRID = {"maxIter": [10, 20, 30], "maxDepth": [2, 3, 4, 5], "stepSize": [0.05, 0.1, 0.2, 0.3]}
SEARCH_SIZES = {"forest": 30, "boosted": 50}


def sample_settings(grid: dict, n: int, seed: int = SEED) -> list[dict]:
    """``n`` distinct settings drawn reproducibly from the grid (all of them if the grid is smaller)."""
    import itertools
    import random
    keys = sorted(grid)
    combos = [dict(zip(keys, vals)) for vals in itertools.product(*[grid[k] for k in keys])]
    rng = random.Random(seed)
    return combos if len(combos) <= n else rng.sample(combos, n)


def _estimator(family: str, params: dict):
    if family == "forest":
        return TR.forest_model(trees=params["numTrees"], depth=params["maxDepth"], leaf=params["minInstancesPerNode"])
    return TR.boosted_model(rounds=params["maxIter"], depth=params["maxDepth"], rate=params["stepSize"])


def price_model_tuning(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Per market and family: seeded random search scored by mean k-fold R2 on train rows, refit of
    the best setting on all train rows, and its test score. Test rows never reach fitting or choice."""
    table = _split(model_table(spark, root))
    train = hash_folds(table.where(F.col("split") == "train"), ["city"], ["city", "id"], folds, SEED).transform(
        _by_market)
    test = table.where(F.col("split") == "test").transform(_by_market)
    feats = list(MT.FEATURES)
    markets = TR.market_list(table)
    grids = {"forest": FOREST_GRID, "boosted": BOOSTED_GRID}
    settings = {f: sample_settings(grids[f], SEARCH_SIZES[f]) for f in grids}
    jobs = [(c, f, i, k) for c in markets for f in grids for i in range(len(settings[f])) for k in range(1, folds + 1)]

    def score(job):
        city, fam, i, k = job
        data = train.where(F.col("city") == city)
        m = TR.fit_pipeline(data.where(F.col("fold") != k), feats, _estimator(fam, settings[fam][i]))
        return job, TR.scores_dict(TR.regression_scores(TR.predict(m, data.where(F.col("fold") == k), feats))).get("r2")

    cv = {}
    for (city, fam, i, _), r2 in TR.for_each_market(jobs, score, parallelism=8):
        cv.setdefault((city, fam, i), []).append(r2 if r2 is not None else float("nan"))

    def refit(job):
        city, fam = job
        means = {i: float(np.mean(cv[(city, fam, i)])) for i in range(len(settings[fam]))}
        best = max(means, key=lambda i: (np.nan_to_num(means[i], nan=-np.inf), -i))
        m = TR.fit_pipeline(train.where(F.col("city") == city), feats, _estimator(fam, settings[fam][best]))
        s = TR.scores_dict(TR.regression_scores(TR.predict(m, test.where(F.col("city") == city), feats)))
        return (city, fam, json.dumps(settings[fam][best], sort_keys=True), means[best],
                float(np.std(cv[(city, fam, best)])), s.get("r2"), s.get("rmse"))

    rows = TR.for_each_market([(c, f) for c in markets for f in grids], refit, parallelism=8)
    return spark.createDataFrame(rows, "city string, model string, best_params string, cv_r2_mean double, "
                                       "cv_r2_std double, test_r2 double, test_rmse double")

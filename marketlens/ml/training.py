"""Model fitting and scoring helpers on top of ``pyspark.ml``.

Fits run per market; markets are independent, so their fits are submitted concurrently from a
small thread pool and Spark schedules the jobs side by side. Metrics are computed with one
distributed aggregate per prediction table; only statistics reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42


def assembler(features: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep")


def prepared(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Features as doubles with remaining nulls (or absent columns) set to 0."""
    cols = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in df.columns else F.lit(0.0)
            for c in features}
    return df.withColumns(cols)


def linear_model(label: str = "price") -> LinearRegression:
    """Ordinary least squares with intercept."""
    return LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0)


def forest_model(label: str = "price", trees: int = 100, depth: int = 8, leaf: int = 10,
                 seed: int = SEED) -> RandomForestRegressor:
    """Bagged regression trees considering every feature at each split."""
    return RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth,
                                 minInstancesPerNode=leaf, featureSubsetStrategy="all", subsamplingRate=1.0,
                                 bootstrap=True, seed=seed, maxMemoryInMB=128)


def boosted_model(label: str = "price", rounds: int = 50, depth: int = 6, rate: float = 0.1,
                  seed: int = SEED) -> GBTRegressor:
    """Gradient-boosted regression trees."""
    return GBTRegressor(featuresCol="features", labelCol=label, maxIter=rounds, maxDepth=depth, stepSize=rate,
                        seed=seed)


MODEL_FACTORIES: dict[str, Callable[[], object]] = {
    "linear": linear_model,
    "forest": forest_model,
    "boosted": boosted_model,
}


def clipping_stage(train: DataFrame, features: Sequence[str], lo: float = 0.01, hi: float = 0.99) -> SQLTransformer:
    """A stage that adds ``<feature>_clipped``, held to the feature's [lo, hi] quantile range in ``train``.

    Keeps a linear model from extrapolating on stray values, such as a listing placed at 0.0 degrees.
    """
    ranges = zip(features, train.approxQuantile(list(features), [lo, hi], 0.001))
    clipped = [f"least(greatest(`{f}`, {r[0]!r}D), {r[1]!r}D) AS `{f}_clipped`" for f, r in ranges]
    return SQLTransformer(statement=f"SELECT *, {', '.join(clipped)} FROM __THIS__")


def fit_pipeline(train: DataFrame, features: Sequence[str], estimator, scale: bool = False, clip: bool = False) -> PipelineModel:
    stages = [clipping_stage(prepared(train, features), features)] if clip else []
    stages.append(assembler([f"{f}_clipped" for f in features] if clip else features, "raw_features" if scale else "features"))
    if scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True))
    stages.append(estimator)
    return Pipeline(stages=stages).fit(prepared(train, features))


def predict(model: PipelineModel, df: DataFrame, features: Sequence[str]) -> DataFrame:
    return model.transform(prepared(df, features))


def regression_scores(preds: DataFrame, label: str = "price", prediction: str = "prediction",
                      by: Sequence[str] = ()) -> DataFrame:
    """Per group: n, r2 = 1 - SSE/SST, rmse, mae, and the mean and std of residuals."""
    y, p = F.col(label), F.col(prediction)
    res = y - p
    agg = preds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(res * res).alias("_sse"), F.var_pop(y).alias("_vy"),
        F.avg(F.abs(res)).alias("mae"), F.avg(res).alias("residual_mean"), F.stddev_pop(res).alias("residual_std"))
    sst = F.col("_vy") * F.col("n")
    return agg.select(*by, "n", F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
                      F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), "mae", "residual_mean", "residual_std")


def classification_scores(preds: DataFrame, label: str = "label", prediction: str = "prediction",
                          by: Sequence[str] = ()) -> DataFrame:
    """Per group: confusion counts, accuracy, precision, recall and F1; 0 when a denominator is 0."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    agg = preds.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))

    def safe(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision, recall = safe(tp, tp + fp), safe(tp, tp + fn)
    return agg.select(*by, "tp", "fp", "tn", "fn", safe(tp + tn, tp + fp + tn + fn).alias("accuracy"),
                      precision.alias("precision"), recall.alias("recall"),
                      safe(2 * precision * recall, precision + recall).alias("f1"))


def scores_dict(scores: DataFrame) -> dict:
    row = scores.first()
    return row.asDict() if row else {}


def for_each_market(markets: Sequence[str], fn: Callable[[str], object], parallelism: int = 4) -> list:
    """Run ``fn(market)`` for every market, several at a time; results in market order."""
    if len(markets) <= 1 or parallelism <= 1:
        return [fn(m) for m in markets]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(markets))) as pool:
        return list(pool.map(fn, markets))


def market_list(df: DataFrame, col: str = "city") -> list[str]:
    """The distinct markets of a table (a small dimension) in sorted order."""
    return sorted(r[0] for r in df.select(col).distinct().collect())


def forest_classifier(label: str = "label", trees: int = 100, depth: int = 8, leaf: int = 1,
                      weight: str | None = "weight", seed: int = SEED) -> RandomForestClassifier:
    clf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth,
                                 minInstancesPerNode=leaf, seed=seed, maxMemoryInMB=128)
    if weight:
        clf = clf.setWeightCol(weight)
    return clf


def to_json(d: dict) -> str:
    return json.dumps(d, sort_keys=True)

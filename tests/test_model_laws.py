"""What the modelling jobs promise, on two small markets and with small models."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.ml import training as TR
from marketlens.plans import modelling
from marketlens.session import materialize
from marketlens.sources.tables import read_raw


@pytest.fixture(scope="module")
def two_markets(spark, sf001, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("two"))
    for name in ("listings", "markets"):
        read_raw(spark, sf001, name).where("city IN ('paris', 'lisbon')").write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(autouse=True)
def small_models(monkeypatch):
    forest, boosted, classifier = TR.forest_model, TR.boosted_model, TR.forest_classifier
    small = {"forest": lambda *a, **k: forest(trees=4, depth=4), "boosted": lambda *a, **k: boosted(rounds=2, depth=2)}
    monkeypatch.setattr(TR, "forest_model", small["forest"])
    monkeypatch.setattr(TR, "boosted_model", small["boosted"])
    monkeypatch.setattr(TR, "forest_classifier", lambda *a, **k: classifier(trees=4, depth=4))
    for name, factory in small.items():
        monkeypatch.setitem(TR.MODEL_FACTORIES, name, factory)


def test_fits_read_one_market(spark):
    table = materialize(spark.range(1000).select(F.concat(F.lit("0"), F.col("id") % 5).alias("city"), "id"), "city")
    one = table.where("city = '03'")
    assert table.columns == ["city", "id"] and one.count() == 200
    assert "PartitionFilters: [isnotnull(city" in one._jdf.queryExecution().executedPlan().toString()
    assert all("/city=03/" in r[0] for r in one.select(F.input_file_name()).distinct().collect())


def test_folds_cover_every_row_once(spark, two_markets):
    rows = modelling.cross_validation(spark, two_markets, k=3).collect()
    sizes = {r["city"]: r["count"] for r in modelling.model_table(spark, two_markets).groupBy("city").count().collect()}
    for city, size in sizes.items():
        for model in ("linear", "forest"):
            mine = [r for r in rows if (r["city"], r["model"]) == (city, model)]
            assert sorted(r["fold"] for r in mine) == [1, 2, 3] and sum(r["fold_rows"] for r in mine) == size
            assert mine[0]["r2_mean"] == pytest.approx(sum(r["r2"] for r in mine) / 3)


def test_market_and_pooled_models_face_the_same_rows(spark, two_markets):
    rows = modelling.per_market_price_models(spark, two_markets).collect()
    seen = {(r["city"], r["scope"]): r["n_test"] for r in rows}
    assert len(seen) == 4 and all(seen[c, "market"] == seen[c, "pooled"] > 0 for c in ("paris", "lisbon"))


def test_leaderboard_ranks_by_test_score(spark, two_markets):
    rows = modelling.model_leaderboard(spark, two_markets).collect()
    for city in ("paris", "lisbon"):
        mine = sorted((r for r in rows if r["city"] == city), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3] and [r["r2"] for r in mine] == sorted((r["r2"] for r in mine), reverse=True)
    best = {r["model"] for r in rows if r["best_overall"]}
    assert len(best) == 1 and next(r["mean_r2"] for r in rows if r["best_overall"]) == max(r["mean_r2"] for r in rows)


def test_ensemble_weights_and_members(spark, two_markets, monkeypatch):
    assembler, assembled = modelling.TR.assembler, []
    monkeypatch.setattr(modelling.TR, "assembler", lambda *a: assembled.append(a) or assembler(*a))
    rows = modelling.price_ensembles(spark, two_markets, folds=2).collect()
    assert len(assembled) == 2  # once for the training rows and once for the test rows, however many models are fitted
    assert {r["model"] for r in rows} == {*modelling.ENSEMBLE_BASES, "voting", "stacking", "weighted"} and len(rows) == 12
    for r in rows:
        assert (r["weights"] is not None) == (r["model"] == "weighted") and math.isfinite(r["rmse"])
        if r["weights"]:
            weights = json.loads(r["weights"])
            assert sum(weights.values()) == pytest.approx(1) and min(weights.values()) > 0


def test_large_markets_are_shared_out_among_tasks(spark, monkeypatch):
    monkeypatch.setattr(modelling, "ROWS_PER_FIT_TASK", 30, raising=False)
    table = modelling._by_market(spark.range(100).selectExpr("if(id < 90, 'paris', 'lisbon') AS city", "id"))
    files = Counter(f.split("city=")[1].split("/")[0] for f in table.inputFiles())
    assert files["paris"] >= 3 and files["lisbon"] >= 1 and table.distinct().count() == table.count() == 100


def test_rating_classifier_counts_every_test_row(spark, two_markets):
    rows = {r["city"]: r for r in modelling.rating_classifier(spark, two_markets, cv_folds=2).collect()}
    confusion = {r["city"]: r for r in modelling.classification_metrics(spark, two_markets).collect()}
    assert rows and rows.keys() == confusion.keys()
    for city, r in rows.items():
        c = confusion[city]
        assert r["n_test"] == c["tp"] + c["fp"] + c["tn"] + c["fn"] and r["accuracy"] == pytest.approx((c["tp"] + c["tn"]) / r["n_test"])
        assert r["n_test"] == pytest.approx(0.2 * (r["n_train"] + r["n_test"]), abs=1.5) and 0 <= r["cv_f1_mean"] <= 1


def test_every_listing_with_coordinates_is_scored(spark, two_markets):
    scored = modelling.batch_listing_scoring(spark, two_markets).collect()
    placed = read_raw(spark, two_markets, "listings").where("latitude IS NOT NULL AND longitude IS NOT NULL").select("city", "id").distinct()
    assert sorted((r["city"], r["id"]) for r in scored) == sorted(map(tuple, placed.collect()))
    assert all(r["predicted_price"] >= modelling.PRICE_FLOOR and r["rating_class"] == (r["rating_probability"] > 0.5) for r in scored)

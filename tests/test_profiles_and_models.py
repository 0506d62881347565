"""Laws that sketches, bins, audits, clusters and price models must keep, whatever the rows."""

from __future__ import annotations

import glob
import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketlens.functions import money
from marketlens.ml import training as TR
from marketlens.operators.clean import in_price_band
from marketlens.plans import features, market, modelling, profiling, report, retrieval
from marketlens.session import OUTPUT_DIR_CONF
from marketlens.sources.tables import read_raw
from tests.conftest import data_root


@pytest.fixture(scope="module")
def larger() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="module")
def one_market(spark, sf001, tmp_path_factory) -> str:
    """The listings of a single market, so that every model is fitted once."""
    root = str(tmp_path_factory.mktemp("one"))
    for name in ("listings", "markets"):
        read_raw(spark, sf001, name).where("city = 'paris'").write.parquet(f"{root}/{name}.parquet")
    return root


def test_sketched_quantiles_stay_within_their_rank_error(spark, sf001):
    prices = read_raw(spark, sf001, "calendar").select("city", money("price").alias("p")).where(in_price_band(F.col("p")))
    got = market.approx_price_quantiles(spark, sf001)
    wanted = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}
    ranks = prices.join(got, "city").groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"), F.max("n").alias("n"), *[F.count_if(F.col("p") < F.col(q)).alias(f"{q}_below") for q in wanted],
        *[F.count_if(F.col("p") <= F.col(q)).alias(f"{q}_up_to") for q in wanted]).collect()
    assert ranks
    for r in ranks:
        assert r["rows"] == r["n"]
        for q, share in wanted.items():
            slack = 1e-4 * r["n"] + 1
            assert r[f"{q}_below"] - slack <= share * r["n"] <= r[f"{q}_up_to"] + slack


def test_distinct_estimates_are_close(spark, sf001):
    exact = {r["city"]: r for r in read_raw(spark, sf001, "reviews").groupBy("city").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("reviewer_id").alias("reviewers"),
        F.count_distinct("listing_id").alias("listings")).collect()}
    got = market.approx_distinct_reviewers(spark, sf001).collect()
    assert {r["city"] for r in got} == set(exact)
    for r in got:
        e = exact[r["city"]]
        assert r["n_reviews"] == e["n"]
        assert abs(r["approx_reviewers"] - e["reviewers"]) <= 0.05 * e["reviewers"] + 1
        assert abs(r["approx_listings"] - e["listings"]) <= 0.05 * e["listings"] + 1


def test_quantile_bins_are_ordered_and_leave_nulls(spark, odd):
    bins = features.price_quantile_bins(spark, odd)
    assert bins.count() == read_raw(spark, odd, "listings").count() * len(features.QUINTILE_COLUMNS)
    assert bins.where("value IS NULL AND bin IS NOT NULL").isEmpty()
    edges = {}
    for r in bins.where("bin IS NOT NULL").groupBy("city", "column_name", "bin").agg(
            F.min("value").alias("low"), F.max("value").alias("high")).collect():
        edges.setdefault((r["city"], r["column_name"]), []).append((r["bin"], r["low"], r["high"]))
    assert edges
    for found in edges.values():
        found.sort()
        assert found[0][0] >= 0 and found[-1][0] <= 4
        assert all(a[2] < b[1] for a, b in zip(found, found[1:]))


def test_quality_report_counts_repeats(spark, odd):
    got = {(r["city"], r["table_name"]): r for r in profiling.quality_check_report(spark, odd).collect()}
    listings = read_raw(spark, odd, "listings").toPandas()
    for city, rows in listings.groupby("city"):
        r = got[city, "listings"]
        assert (r["n_rows"], r["missing_required"], r["flag_empty"]) == (len(rows), "", False)
        assert r["duplicate_rows"] == rows.astype(str).duplicated().sum()
        assert abs(r["max_null_share"] - rows.isna().mean().max()) < 1e-12


def test_questions_get_two_ranked_sheets(spark, sf001):
    answers = {}
    for r in retrieval.market_document_retrieval(spark, sf001).collect():
        assert r["doc_text"].startswith(f"Market {r['city']}: ")
        answers.setdefault(r["question_id"], []).append((r["rank"], r["score"]))
    assert answers
    for found in answers.values():
        (first, best), (second, next_best) = sorted(found)
        assert (first, second) == (1, 2) and 1 + 1e-9 >= best >= next_best - 1e-12


def test_report_repeats_its_sections(spark, odd):
    rows = report.market_eda_report(spark, odd).where("section = 'overview' AND metric = 'n_rows'").collect()
    overview = profiling.table_overview(spark, odd).collect()
    assert sorted((r["city"], r["item"], r["value"]) for r in rows) == sorted((r["city"], r["table_name"], str(r["n_rows"])) for r in overview)


def test_best_features_are_ranked_by_their_statistic(spark, one_market):
    rows = sorted(modelling.k_best_features(spark, one_market).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == 15
    assert all(a["f_score"] >= b["f_score"] for a, b in zip(rows, rows[1:]))
    assert all(abs(a["r"]) >= abs(b["r"]) - 1e-9 for a, b in zip(rows, rows[1:]))


def test_more_clusters_lie_closer(spark, one_market):
    rows = modelling.listing_clusters(spark, one_market, starts=2).collect()
    assert len(rows) == read_raw(spark, one_market, "listings").count()
    assert {r["cluster_3"] for r in rows} == {0, 1, 2} and {r["cluster_5"] for r in rows} == {0, 1, 2, 3, 4}
    assert sum(r["dist_5"] ** 2 for r in rows) < sum(r["dist_3"] ** 2 for r in rows)


def test_ablation_and_gap_follow_from_their_scores(spark, one_market):
    (r,) = modelling.leakage_ablation(spark, one_market).collect()
    assert abs(r["n_test"] - 0.3 * (r["n_train"] + r["n_test"])) <= 1
    if r["r2_all"] > 0:
        assert math.isclose(r["relative_drop"], (r["r2_all"] - r["r2_safe"]) / r["r2_all"])
    for g in modelling.overfit_gap(spark, one_market).collect():
        assert math.isclose(g["gap"], g["train_r2"] - g["test_r2"]) and g["train_r2"] > 0


def test_saved_baseline_scores_as_reported(spark, one_market):
    reported = {r["model"]: r for r in modelling.honest_price_baseline(spark, one_market).collect()}
    assert set(reported) == {"linear", "forest", "boosted"}
    run = max(glob.glob(f"{spark.conf.get(OUTPUT_DIR_CONF)}/honest_price_baseline/*/run-*"), key=os.path.getmtime)
    test = spark.read.parquet(f"{run}/train_test").where("split = 'test'")
    for name, r in reported.items():
        model = PipelineModel.load(f"{run}/models/paris/{name}")
        again = TR.scores_dict(TR.regression_scores(model.transform(TR.prepared(test, list(modelling.MT.FEATURES)))))
        assert again["n"] == r["n_test"] and math.isclose(again["r2"], r["r2"], rel_tol=1e-9)

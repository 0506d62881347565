"""Markets with missing columns, values or rows: made-up listings and small changes to the test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketlens.ml import modeltable as MT
from marketlens.ml import training as TR
from marketlens.plans import io, market, modelling
from marketlens.plans.pooled import bathroom_count
from marketlens.sources.csv import read_csv_tolerant, write_csv
from marketlens.sources.tables import read_raw


@pytest.fixture(scope="module")
def without_bathrooms(spark, sf001, tmp_path_factory) -> str:
    """The test tables, with one market that reports neither bedrooms nor bathrooms."""
    root = str(tmp_path_factory.mktemp("gaps"))
    gone = lambda c: F.when(F.col("city") != "paris", F.col(c)).alias(c)
    listings = read_raw(spark, sf001, "listings")
    listings.select(*[gone(c) if c in ("bedrooms", "bathrooms") else c for c in listings.columns]).write.parquet(f"{root}/listings.parquet")
    read_raw(spark, sf001, "markets").write.parquet(f"{root}/markets.parquet")
    return root


def test_bathrooms_from_text(spark):
    cases = {"Half-bath": 0.5, "Shared half-bath": 0.5, "1.5 shared baths": 1.5, "2 baths": 2.0, "bath": None, "": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r["t"]: r["n"] for r in df.select("t", bathroom_count("t").alias("n")).collect()} == cases


def test_fact_sheet_says_not_available(spark, without_bathrooms):
    sheets = {r["city"]: r["doc_text"] for r in market.market_fact_sheets(spark, without_bathrooms).collect()}
    assert sheets["paris"].endswith("mean bedrooms n/a.")
    assert sum("n/a" in s for s in sheets.values()) == 1


def test_linear_fit_keeps_a_market_without_a_feature(spark, without_bathrooms):
    fits = modelling.linear_price_fit(spark, without_bathrooms).where("city = 'paris' AND model = 'ols'").collect()
    got = {r["term"]: r["coefficient"] for r in fits}
    assert got["bathrooms"] == got["bedrooms"] == 0 and got["accommodates"] != 0


def test_missing_table_is_reported(spark, without_bathrooms):
    rows = io.ingest_market_files(spark, without_bathrooms).where("table_name = 'reviews'").collect()
    assert rows and all((r["n_rows"], r["n_columns"], r["status"]) == (0, 0, "missing") for r in rows)


def test_features_of_a_listing_do_not_depend_on_the_others(spark, sf001):
    listings, markets = read_raw(spark, sf001, "listings"), read_raw(spark, sf001, "markets")
    _, fills, encoders = MT.build_model_table(listings, markets)
    rows = MT.model_rows(listings)
    one = rows.orderBy("city", "id").first()
    alone = rows.where((F.col("city") == one["city"]) & (F.col("id") == one["id"]))
    derive = lambda df: modelling._prepare_for_scoring(df, fills, encoders, markets).where(
        (F.col("city") == one["city"]) & (F.col("id") == one["id"])).select(*MT.FEATURES).collect()
    assert derive(alone) == derive(rows)


def test_saved_linear_pipeline_clips_as_fitted(spark, tmp_path):
    rows = [(float(i), 3.0 * i) for i in range(200)]
    train = spark.createDataFrame(rows, "x double, price double")
    TR.fit_pipeline(train, ["x"], TR.linear_model(), clip=True).write().save(f"{tmp_path}/model")
    stray = spark.createDataFrame([(1e9, 0.0), (100.0, 0.0)], "x double, price double")
    got = [r["prediction"] for r in TR.predict(PipelineModel.load(f"{tmp_path}/model"), stray, ["x"]).collect()]
    assert got[0] < 700 and got[1] == pytest.approx(300, abs=10)


def test_tolerant_read_keeps_nulls_and_takes_wide_rows(spark, tmp_path):
    """Made-up rows: a null text, quoted commas, and one row of 20,000 quoted fields, which is dropped."""
    df = spark.createDataFrame([(1, None, "a,b"), (2, "", "c")], "id long, s string, t string")
    write_csv(df.coalesce(1), f"{tmp_path}/csv")
    with open(os.path.join(tmp_path, "csv", "wide.csv"), "w") as f:
        f.write("id,s,t\n" + ",".join(['"1,1"'] * 20_000) + "\n")
    got = read_csv_tolerant(spark, f"{tmp_path}/csv", df.schema).collect()
    assert sorted(tuple(r) for r in got) == [(1, None, "a,b"), (2, "", "c")]


def test_feature_table_reads_only_what_it_needs(spark, sf001):
    frame = market.listing_features_frame(*[read_raw(spark, sf001, t) for t in ("listings", "calendar", "reviews", "sentiment_lexicon")])
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    physical = frame._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("comments#") and physical.count("reviews.parquet") == 1
    assert not [line for line in physical.splitlines() if "ReadSchema" in line and "description" in line]

"""Competitors, premiums, uplifts and the booking forecast on small made-up markets."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketlens.plans import competition, demand, drivers, forecast, pooled
from marketlens.sources.tables import read_raw


def write(spark, folder, **tables) -> str:
    """Each table as (rows, schema)."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_competitors_among_ties_and_stacked_listings(spark):
    """Many listings in one building, a regular street with equal distances, and one of another kind."""
    rng = random.Random(3)
    places = [(48.85, 2.35)] * 40 + [(48.8 + i / 1000, 2.3) for i in range(30)] + [(rng.uniform(48, 49), rng.uniform(2, 3)) for _ in range(60)]
    rows = [("m", i * 7 % 131, float(rng.randint(20, 200)), "Entire" if i % 5 else None, 2.0 if i % 2 else None, la, lo, 48.8) for i, (la, lo) in enumerate(places)]
    rows.append(("m", 999, 50.0, "Boat", 1.0, 48.85, 2.35, 48.8))
    listings = spark.createDataFrame(rows, "city string, id long, price double, room_type string, accommodates double, latitude double, longitude double, center_lat double")
    got = {r["id"]: r for r in competition.price_positions(listings, 4).collect()}
    for _, key, price, room, guests, la, lo, center in rows:
        km = lambda r: math.hypot((r[5] - la) * 111, (r[6] - lo) * 111 * math.cos(math.radians(center)))
        near = sorted((r for r in rows if r[1] != key and r[3:5] == (room, guests)), key=lambda r: (km(r), r[1]))[:4]
        assert got[key]["n_competitors"] == len(near)
        if near:
            assert got[key]["max_distance_km"] == pytest.approx(km(near[-1]), abs=1e-9)
            assert got[key]["median_price"] == statistics.median(r[2] for r in near)
    assert (got[999]["position"], got[999]["q25"]) == (None, None)


def test_amenity_items(spark):
    cases = {'["Wifi", " Hair dryer ", "wifi", 3, ""]': ["wifi", "hair dryer"], '{TV,"Hair dryer",,"55" HDTV"}': ["tv", "hair dryer", '55" hdtv'],
             "[]": [], "{}": [], '["cut short': None, "Wifi": None, "": None, None: None}
    got = spark.createDataFrame([(c,) for c in cases], "a string").select("a", drivers.amenity_items("a").alias("items")).collect()
    assert {r["a"]: r["items"] for r in got} == cases


def test_median_of_listings_without_an_amenity(spark):
    rng = random.Random(1)
    rows = [(f"m{i % 3}", float(rng.randint(1, 12)), [a for a in "abcde" if rng.random() < (0.1, 0.5, 0.9, 1.0, 0.3)["abcde".index(a)]]) for i in range(120)]
    got = {(r["city"], r["amenity"]): (r["n_without"], r["median_without"]) for r in drivers.median_without(
        spark.createDataFrame(rows, "city string, price double, items array<string>")).collect()}
    want = {}
    for city, amenity in {(c, a) for c, _, items in rows for a in items}:
        prices = [p for c, p, items in rows if c == city and amenity not in items]
        want[city, amenity] = len(prices), statistics.median(prices) if prices else None
    assert got == want


def test_a_night_counts_for_each_of_its_occasions(spark, tmp_path):
    """Four Mondays of one month: two ordinary ones, and one with an event and a holiday, given twice."""
    nights = [("m", d, a, p) for d, a, p in (("2024-07-01", "t", "$100"), ("2024-07-08", "f", "$200"), ("2024-07-15", "f", "$300"), ("2024-07-15", "f", "$400"), ("2024-07-16", "f", "$50"))]
    root = write(spark, tmp_path, calendar=(nights, "city string, date string, available string, price string"),
                 local_events=([("m", "2024-07-15", "Fair")] * 2 + [("m", "2024-07-16", "Run")], "city string, date string, event_name string"),
                 markets=([("m", "FR")], "city string, country string"), holidays=([("FR", "Feast", date(2024, 7, 15))], "country string, holiday_name string, holiday_date date"))
    got = {(r["kind"], r["name"]): (r["n_nights"], r["avg_price"], r["usual_price"], r["booked_rate"], r["usual_rate"])
           for r in drivers.event_demand_uplift(spark, root).collect()}
    # The Tuesday has no ordinary night to compare with.
    assert got == {("event", "Fair"): (2, 350, 150, 1, 0.5), ("holiday", "Feast"): (2, 350, 150, 1, 0.5)}


def test_naming_a_word_twice_changes_nothing(spark, tmp_path):
    reviews = [(1, 10, "Great, GREAT place"), (1, 10, "Great, GREAT place"), (2, 10, "noisy"), (3, 11, "great"), (4, 12, "great"), (5, 11, None)]
    root = write(spark, tmp_path, reviews=([("m", *r) for r in reviews], "city string, id long, listing_id long, comments string"),
                 listings=([("m", 10, 4.0), ("m", 11, 5.0), ("m", 12, None)], "city string, id long, review_scores_rating double"),
                 sentiment_lexicon=([("great", 0.8, "en"), ("great", 0.4, "fr"), ("noisy", -0.5, "en")], "word string, polarity double, lang string"))
    got = {r["word"]: tuple(r)[3:] for r in drivers.satisfaction_drivers(spark, root).collect()}
    assert got == {"great": (2, 2, pytest.approx(2 / 3), pytest.approx(0.5)), "noisy": (1, 1, pytest.approx(1 / 3), pytest.approx(-0.5))}


def test_forecast_sees_nothing_after_the_cutoff(spark, sf001, tmp_path):
    calendar = read_raw(spark, sf001, "calendar")
    later = F.col("date") >= forecast.CUTOFF
    calendar.withColumns({"available": F.when(later, "t").otherwise(F.col("available")), "price": F.when(later, "$999").otherwise(F.col("price"))}).write.parquet(f"{tmp_path}/calendar.parquet")
    read_raw(spark, sf001, "listings").write.parquet(f"{tmp_path}/listings.parquet")
    first, second = (forecast.booking_rate_forecast(spark, root) for root in (sf001, str(tmp_path)))
    predicted = lambda df: {(r["city"], r["listing_id"], r["month"]): (round(r["predicted_rate"], 9), r["past_price"] and round(r["past_price"], 6)) for r in df.collect()}
    assert predicted(first) == predicted(second)
    market = forecast.booked_nights(calendar).where(~later).groupBy("city").agg(F.avg("booked").alias("usual"))
    error = lambda c: F.avg(F.pow(F.col(c) - F.col("actual_rate"), 2))
    ours, usual = first.join(market, "city").agg(error("predicted_rate"), error("usual")).first()
    assert ours < 0.7 * usual


def test_markets_with_different_columns(spark, tmp_path, monkeypatch):
    """Made-up markets: one without bathrooms, one that rates up to 100; more markets bring no more tables."""
    base = "city string, id long, price string, bathrooms double, bathrooms_text string, review_scores_rating double, extra string"
    rows = [("a", 1, "$1,000", None, "1.5 baths", 4.5, None), ("b", 2, "x", 2.0, None, 90.0, "only here"), ("b", 2, "x", 2.0, None, 90.0, "only here")]
    rows += [(f"c{i}", 10 + i, "$50", None, None, None, None) for i in range(20)]
    exports, shared, rated = pooled.market_exports(spark.createDataFrame(rows, base))
    assert len(exports) == 3 and shared == {"city", "id", "price"} and rated == ["b"]
    got = sorted((r["city"], r["price"], r["bathrooms"], r["rating"]) for r in pooled.on_common_columns(exports, rated).where("id < 10").collect())
    assert got == [("a", 1000.0, 1.5, 4.5), ("b", None, 2.0, 4.5), ("b", None, 2.0, 4.5)]
    folders = []
    monkeypatch.setattr(pooled, "output_dir", lambda *args: folders.append(f"{tmp_path}/out") or folders[-1])
    spark.createDataFrame(rows, base + "").drop("extra").withColumns({c: F.lit(None).cast("string") for c in ("name", "description")}).write.parquet(f"{tmp_path}/listings.parquet")
    assert pooled.common_market_listings(spark, str(tmp_path)).count() == len(rows)
    assert {r[0] for r in spark.read.parquet(f"{folders[0]}/shared_columns").collect()} == {"city", "id", "price"}


def test_copies_of_a_review_with_other_dates_count_once(spark, tmp_path):
    root = write(spark, tmp_path, reviews=([("m", 1, 5, "2025-03-01"), ("m", 1, 5, "2025-03-02"), ("m", 1, 6, "2025-01-02")], "city string, listing_id long, id long, date string"),
                 calendar=([("m", 1, "f")], "city string, listing_id long, available string"))
    assert demand.listing_review_velocity(spark, root).first()["reviews_90d"] == 2

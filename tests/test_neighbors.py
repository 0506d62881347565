"""Neighbour operators against brute force, on the test tables and on small built point sets."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from marketlens.operators import neighbors
from marketlens.operators.neighbors import cosine_top_k, local_density, near_locations, usable_vectors
from marketlens.sources.tables import read_raw
from tests.conftest import data_root


def _brute_density(points, k=50, min_points=100):
    out = {}
    by_city = {}
    for c, i, la, lo in points:
        by_city.setdefault(c, []).append((i, la, lo))
    for c, pts in by_city.items():
        arr = np.array([[la, lo] for _, la, lo in pts])
        for idx, (i, la, lo) in enumerate(pts):
            if len(pts) <= min_points:
                out.setdefault((c, i, la, lo), []).append(None)
                continue
            d = np.sort(np.sqrt(((arr - arr[idx]) ** 2).sum(1)))[:k]
            out.setdefault((c, i, la, lo), []).append(float(d.mean()))
    return out


def _check_density(spark, rows):
    df = spark.createDataFrame(rows, "city string, id long, latitude double, longitude double")
    got = local_density(df).collect()
    expect = _brute_density([r for r in rows if r[2] is not None and r[3] is not None])
    assert len(got) == sum(len(v) for v in expect.values())
    for r in got:
        e = expect[(r["city"], r["id"], r["latitude"], r["longitude"])][0]
        assert (e is None and r["density"] is None) or abs(r["density"] - e) < 1e-9


def test_density_on_built_points_with_duplicates_and_outliers(spark):
    rng = random.Random(3)
    rows = [("big", i, 48.8 + rng.random() * 0.1, 2.3 + rng.random() * 0.1) for i in range(300)]
    rows += [("big", 1000, 48.85, 2.35)] * 40  # a stacked block: one location, many rows
    rows += [("big", 2000, 0.0, 0.0), ("big", 2001, 0.0, 0.0), ("big", 2002, None, 2.0)]
    rows += [("small", i, 47.6 + i * 1e-3, -122.3) for i in range(50)]
    _check_density(spark, rows)


def test_dense_centre_and_far_outliers_meet_few_candidates(spark):
    rng = random.Random(5)
    rows = [("big", i, rng.gauss(48.85, 0.01), rng.gauss(2.35, 0.01)) for i in range(6000)]
    rows += [("big", 9000 + i, 10.0 * i, -20.0 * i) for i in range(5)]
    _check_density(spark, rows)
    locs = spark.createDataFrame([(c, la, lo, 1) for c, _, la, lo in rows], "city string, _la double, _lo double, _w long")
    met = near_locations(locs, 50, "city").groupBy("_qla", "_qlo").count()
    assert met.count() == len(rows) and met.agg(F.max("count")).first()[0] < 500


def test_search_for_near_locations_is_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "LOCATIONS_PER_TASK", 50, raising=False)
    rows = [("big", 48.0 + i % 40 * 0.01, 2.0 + i // 40 * 0.01, 1) for i in range(1000)]
    near = near_locations(spark.createDataFrame(rows, "city string, _la double, _lo double, _w long"), 50, "city")
    by_task = near.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("_qla", "_qlo").alias("n")).collect()
    assert sum(r["n"] for r in by_task) == 1000 and max(r["n"] for r in by_task) < 150


def test_density_on_sf001_listings(spark):
    df = read_raw(spark, os.path.join(data_root(), "sf0.01"), "listings").select("city", "id", "latitude", "longitude")
    _check_density(spark, [tuple(r) for r in df.collect()])


def _clusters(spark):
    """Questions and documents around 12 directions, with equal vectors, and one small cluster of a single document."""
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(12, 48))
    docs = [(i, (middles[i % 11] + rng.normal(size=48) * 0.05).tolist()) for i in range(600)] + [(600, middles[11].tolist())]
    docs += [(700 + i, docs[3][1]) for i in range(5)]
    qs = [(i, (middles[i % 12] * 3 + rng.normal(size=48) * 0.05).tolist()) for i in range(60)] + [(60, docs[3][1])]
    return tuple(spark.createDataFrame(rows, "vec_id long, embedding array<double>") for rows in (qs, docs))


def test_vector_search_skips_slices_that_hold_nothing_better(spark, monkeypatch):
    met, reach = [], neighbors.slices_in_reach

    def counted(*args):
        met.append(reach(*args).count())
        return reach(*args)

    monkeypatch.setattr(neighbors, "slices_in_reach", counted)
    qs, docs = _clusters(spark)
    _check_top_k(qs, docs, payload=(), question_block=9, slice_rows=20)
    # 31 slices: 30 others for each of 61 questions, of which most are skipped.
    assert 0 < met[0] < 0.35 * 30 * 61
    assert cosine_top_k(qs, docs.limit(0), payload=()).count() == cosine_top_k(qs.limit(0), docs, payload=()).count() == 0


def test_documents_are_copied_per_block_of_questions_not_per_slice(spark, monkeypatch):
    copies, score = [], neighbors._best_in_slices

    def counted(questions, documents, *args):
        copies.append(documents.join(questions.select("qb", "slice").distinct(), "slice").count())
        return score(questions, documents, *args)

    monkeypatch.setattr(neighbors, "_best_in_slices", counted)
    qs, docs = _clusters(spark)
    _check_top_k(qs, docs, payload=(), slice_rows=20)
    # All 61 questions are one block, so neither pass sends any of the 606 documents twice.
    assert len(copies) == 2 and max(copies) <= 606


def test_cosine_top_k_matches_brute_force(spark):
    kv = usable_vectors(read_raw(spark, os.path.join(data_root(), "odd"), "knowledge_vectors"))
    qs, docs = kv.where(F.col("role") == "question"), kv.where(F.col("role") == "document")
    _check_top_k(qs, docs, question_block=7, slice_rows=50)
    _check_top_k(qs, docs, question_block=7, slice_rows=50, most_slices=1)


def _check_top_k(qs, docs, **options):
    got = cosine_top_k(qs, docs, k=2, **options).collect()
    d = docs.select("vec_id", "embedding").collect()
    dm = np.array([np.asarray(r["embedding"], dtype=np.float64) for r in d])
    dm /= np.linalg.norm(dm, axis=1, keepdims=True)
    ids = np.array([r["vec_id"] for r in d])
    by_q = {}
    for r in got:
        by_q.setdefault(r["question_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    qrows = qs.select("vec_id", "embedding").collect()
    assert set(by_q) == {r["vec_id"] for r in qrows}
    for r in qrows:
        q = np.asarray(r["embedding"], dtype=np.float64)
        s = dm @ (q / np.linalg.norm(q))
        order = sorted(range(len(s)), key=lambda i: (-round(s[i], 12), ids[i]))[:2]
        mine = sorted(by_q[r["vec_id"]])
        assert [m[1] for m in mine] == [int(ids[i]) for i in order]
        assert all(abs(m[2] - s[i]) < 1e-9 for m, i in zip(mine, order))

"""Exact nearest-neighbour operators expressed as DataFrame joins.

``local_density``: mean distance to the k nearest points of the same market, found by walking down
a tree of bounding boxes with one join per level. No market is ever cross-joined with itself.

``nearest_rows``: the neighbours themselves, found in the same way.

``cosine_top_k``: exact top-k cosine similarity between question and document vectors, which skips
slices of documents that cannot hold a better match.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.stats import top_k
from marketlens.session import materialize

# Children of a tree node: 2 ** FANOUT_BITS at most.
FANOUT_BITS = 4
# A task walks about this many locations down the tree; each of them meets hundreds of boxes on its way.
LOCATIONS_PER_TASK = 2048
# A level of at most about this many boxes (20 MB) goes to every task whole.
_BROADCAST_BOXES = 2 ** 18
# monotonically_increasing_id keeps the partition above this bit and the row within it below.
_PARTITION_BIT = 33
# Distances that differ by less than this share count as equal while candidates are chosen.
_ROUNDING = 1e-9


def _z_order(lat: Column, lon: Column) -> Column:
    """Position on a Z-order curve over the globe; places outside it go to its edge."""
    def spread(share: Column) -> Column:
        cell = F.floor(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * (2 ** 30 - 1))
        return F.conv(F.bin(cell), 4, 10).cast("long")  # binary digits read in base 4 leave every other bit free
    return spread((lat + 90) / 180) * 2 + spread((lon + 180) / 360)


def near_locations(locs: DataFrame, k: int, by: str) -> DataFrame:
    """For every location the ones that can be among its k nearest: ``_q, by, _qla, _qlo, _la, _lo, _d, _w``.

    ``locs`` holds distinct locations ``by, _la, _lo`` with a weight ``_w``. They are packed along a
    Z-order curve into a tree of bounding boxes. All locations walk down the tree together, one
    join per level, and leave out every box that begins beyond the point where nearer boxes
    already hold k rows. ``_q`` numbers the locations that walk; all rows of one lie in one partition. So a location meets a few times k others, in a dense centre or far from it.
    """
    z = _z_order(F.col("_la"), F.col("_lo"))
    rows = materialize(locs.withColumn("_z", z).repartitionByRange(by, "_z").sortWithinPartitions(by, "_z").drop("_z")
                       .withColumn("_id", F.monotonically_increasing_id()))
    *top, n_rows, n_groups = rows.agg(
        F.max(F.col("_id").bitwiseAND(F.lit(2 ** _PARTITION_BIT - 1))), F.max(F.shiftright("_id", _PARTITION_BIT)),
        F.count(F.lit(1)), F.approx_count_distinct(by)).first()
    row_bits, partition_bits = [(n or 0).bit_length() for n in top]
    levels = [0, *range(FANOUT_BITS, row_bits, FANOUT_BITS),
              *range(_PARTITION_BIT, _PARTITION_BIT + partition_bits, FANOUT_BITS), 62]
    query = Window.partitionBy("_q")
    # The number of tasks goes by locations: their rows are few before the walk and hundreds of times as many on it.
    spread = (max(1, math.ceil(n_rows / LOCATIONS_PER_TASK)), "_q")
    near = rows.select(F.col("_id").alias("_q"), by, F.col("_la").alias("_qla"), F.col("_lo").alias("_qlo"),
                       F.lit(0).cast("long").alias("_parent")).repartition(*spread)
    for above, level in zip(levels[:0:-1], levels[-2::-1]):
        boxes = rows.groupBy(by, F.shiftright("_id", level).alias("_node")).agg(
            F.min("_la").alias("_la0"), F.max("_la").alias("_la1"), F.min("_lo").alias("_lo0"), F.max("_lo").alias("_lo1"),
            F.sum("_w").alias("_w")).withColumn("_parent", F.shiftright("_node", above - level))
        begins = [F.greatest(F.col(f"{c}0") - F.col(q), F.col(q) - F.col(f"{c}1"), F.lit(0.0)) for c, q in (("_la", "_qla"), ("_lo", "_qlo"))]
        ends = [F.greatest(F.col(f"{c}1") - F.col(q), F.col(q) - F.col(f"{c}0")) for c, q in (("_la", "_qla"), ("_lo", "_qlo"))]
        small = (n_rows >> min(level, row_bits)) + 2 ** partition_bits + n_groups <= _BROADCAST_BOXES
        near = near.select("_q", by, "_qla", "_qlo", "_parent").join(F.broadcast(boxes) if small else boxes, [by, "_parent"]).select(
            "_q", by, "_qla", "_qlo", F.col("_node").alias("_parent"), "_w", "_la0", "_lo0",
            *[F.sqrt(x * x + y * y).alias(name) for name, (x, y) in (("_d", begins), ("_far", ends))])
        near = near if small else near.repartition(*spread)
        near = near.withColumn("_held", F.sum("_w").over(query.orderBy("_far")))
        near = near.withColumn("_reach", F.min(F.when(F.col("_held") >= k, F.col("_far"))).over(query))
        near = near.where(F.col("_reach").isNull() | (F.col("_d") <= F.col("_reach") * (1 + _ROUNDING)))
    # The boxes of the last level are single locations.
    return near.select("_q", by, "_qla", "_qlo", F.col("_la0").alias("_la"), F.col("_lo0").alias("_lo"), "_d", "_w")


def nearest_rows(points: DataFrame, k: int, by: str, lat: str, lon: str, key: str, payload: Sequence[str] = ()) -> DataFrame:
    """``points`` joined with the points of their group that can be among their k nearest, themselves included.

    The neighbour's ``key``, ``lat`` and ``payload`` columns come with the prefix ``near_``. All of the k nearest are
    there, equal distances going to the smaller key, with a few more; the caller ranks them by the distance it
    wants. Many points in one place meet k of each other, not all.
    """
    locs = materialize(points.groupBy(by, F.col(lat).alias("_la"), F.col(lon).alias("_lo")).agg(F.count(F.lit(1)).alias("_w")))
    near = near_locations(locs, k, by).select(F.col(by).alias("_by"), "_qla", "_qlo", "_la", "_lo")
    first = top_k(points.select(by, lat, lon, key, *payload), [by, lat, lon], [F.col(key)], k, "_nth", salt_cols=[key])
    held = first.select(F.col(by).alias("_in"), F.col(lat).alias("_hla"), F.col(lon).alias("_hlo"),
                        *[F.col(c).alias(f"near_{c}") for c in dict.fromkeys([key, lat, *payload])])
    met = points.join(near, (F.col(by) == F.col("_by")) & (F.col(lat) == F.col("_qla")) & (F.col(lon) == F.col("_qlo")))
    return met.join(held, (F.col("_by") == F.col("_in")) & (F.col("_la") == F.col("_hla")) & (F.col("_lo") == F.col("_hlo"))).drop(
        "_by", "_qla", "_qlo", "_la", "_lo", "_in", "_hla", "_hlo")


def local_density(points: DataFrame, k: int = 50, min_points: int = 100, by: str = "city",
                  lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``density``: mean Euclidean distance (degrees) to the k nearest points of the same group,
    the point itself included. Groups with ``min_points`` or fewer points get null.

    Identical coordinates are merged into one weighted location first, so repeated rows and
    stacked listings never multiply the work.
    """
    pts = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    locs = materialize(pts.groupBy(by, F.col(lat).alias("_la"), F.col(lon).alias("_lo")).agg(F.count(F.lit(1)).alias("_w")))
    large = locs.groupBy(by).agg(F.sum("_w").alias("_n")).where(F.col("_n") > min_points)
    near = near_locations(locs.join(large.select(by), by, "left_semi"), k, by)
    nearest_first = Window.partitionBy("_q").orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.sum("_w").over(nearest_first) - F.col("_w")
    taken = near.withColumn("_take", F.least(F.col("_w"), F.greatest(F.lit(k) - before, F.lit(0))))
    density = taken.groupBy("_q", by, F.col("_qla").alias(lat), F.col("_qlo").alias(lon)).agg(
        (F.sum(F.col("_take") * F.col("_d")) / F.sum("_take")).alias("density"))
    return pts.join(density.drop("_q"), [by, lat, lon], "left")


def usable_vectors(df: DataFrame, col: str = "embedding", dim: int = 48) -> DataFrame:
    """Rows whose vector is present, of length ``dim`` and of finite, non-zero norm."""
    v = F.col(col)
    sq = F.aggregate(v, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    return df.where(v.isNotNull() & (F.size(v) == dim) & (sq > 0) & (sq < float("inf")))


def _unit(vectors) -> np.ndarray:
    m = np.array([np.asarray(v, dtype=np.float64) for v in vectors], dtype=np.float64)
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))


def _angles(vectors, centres: np.ndarray) -> np.ndarray:
    """Angle of every vector (rows) to every centre (columns)."""
    return np.arccos(np.clip(_unit(vectors) @ centres.T, -1.0, 1.0))


def _with_nearest(df: DataFrame, vec_col: str, centres: np.ndarray) -> DataFrame:
    """Add ``slice``, the number of the centre at the smallest angle, and that ``angle``."""
    @F.pandas_udf("slice int, angle double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        angles = _angles(vectors, centres)
        return pd.DataFrame({"slice": angles.argmin(axis=1), "angle": angles.min(axis=1)})

    return df.withColumn("_at", nearest(vec_col)).select("*", "_at.*").drop("_at")


def _pieces(df: DataFrame, rows: int, n_slices: int) -> Column:
    """For each slice, the number of pieces of about ``rows`` rows that it needs (a column that reads ``slice``)."""
    sizes = {r["slice"]: r["count"] for r in df.groupBy("slice").count().collect()}
    return F.element_at(F.lit([math.ceil(sizes.get(i, 1) / rows) for i in range(n_slices)]), F.col("slice") + 1)


def slices_in_reach(questions: DataFrame, centres: np.ndarray, radius: np.ndarray) -> DataFrame:
    """One row per question and further slice that may hold a document as good as its ``worst`` score so far.

    No document of a slice is nearer to a question than the angle between question and centre less the slice's
    radius. Slices beyond that, and the question's own ``slice``, are left out. Keeps ``qid``, ``qvec``, ``qb``.
    """
    @F.pandas_udf("array<int>")
    def reach(vectors: pd.Series, own: pd.Series, worst: pd.Series) -> pd.Series:
        best = np.cos(np.maximum(_angles(vectors, centres) - radius, 0.0))
        hit = best >= worst.to_numpy()[:, None] - 1e-6  # an angle near zero is exact to about 1e-8 only
        hit[np.arange(len(hit)), own.to_numpy()] = False
        return pd.Series([np.flatnonzero(h).tolist() for h in hit])

    return questions.select("qid", "qvec", "qb", F.explode(reach("qvec", "slice", "worst")).alias("slice"))


def _best_in_slices(questions: DataFrame, documents: DataFrame, pieces: Column, k: int) -> DataFrame:
    """Score each question against the documents of its slice; k candidates per question and piece of a slice."""
    q = questions.withColumn("piece", F.explode(F.sequence(F.lit(0), pieces - 1)))
    wanted = questions.select(F.col("qb").alias("_qb"), "slice").distinct()
    met = documents.join(wanted, "slice").select("did", "dvec", "_qb", F.col("slice").alias("_slice"), F.col("piece").alias("_piece"))

    def score(qp: pd.DataFrame, dp: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(qp) and len(dp):
            dids, docs, take = dp["did"].to_numpy(), _unit(dp["dvec"]).T, min(k, len(dp))
            for start in range(0, len(qp), 256):
                ids = qp["qid"].to_numpy()[start:start + 256]
                scores = _unit(qp["qvec"][start:start + 256]) @ docs
                rounded = np.round(scores, 12)
                least = np.partition(rounded, -take, axis=1)[:, -take]
                for qid, exact, r, low in zip(ids, scores, rounded, least):
                    near = np.flatnonzero(r >= low)
                    near = near[np.lexsort((dids[near], -r[near]))[:take]]
                    found.append((np.full(len(near), qid), dids[near], exact[near]))
        return pd.DataFrame(dict(zip(("qid", "did", "score"), map(np.concatenate, zip(*found))))
                            if found else {"qid": [], "did": [], "score": []})

    return q.groupBy("qb", "slice", "piece").cogroup(met.groupBy("_qb", "_slice", "_piece")).applyInPandas(
        score, "qid long, did long, score double")


def cosine_top_k(questions: DataFrame, documents: DataFrame, k: int = 2, id_col: str = "vec_id",
                 vec_col: str = "embedding", payload: tuple[str, ...] = ("city", "text"),
                 question_block: int = 32768, slice_rows: int = 8192, most_slices: int = 1024) -> DataFrame:
    """Exact top-k documents by cosine similarity for every question (ties: smaller document id).

    Documents are dealt into slices of similar ones, each around a centre (a document drawn by hash) and with its
    largest angle to it. A question first meets the slice of its nearest centre. Its k-th best score there
    tells which other slices can hold a better document; the rest are skipped. Blocks of about
    ``question_block`` questions are scored against pieces of about ``slice_rows`` documents in NumPy. Every block
    gets its own copy of the documents in its reach, so blocks are cut from all questions, not slice by slice.
    At most ``most_slices`` centres reach the driver, however many documents there are.
    Returns ``question_id, rank, doc_id, score`` plus the payload columns of the document.
    """
    d = materialize(documents.select(F.col(id_col).alias("did"), F.col(vec_col).alias("dvec"),
                                     *[F.col(c).alias(f"doc_{c}") for c in payload]))
    n_slices = min(most_slices, max(1, math.ceil(d.count() / slice_rows)))
    drawn = d.orderBy(F.xxhash64("did"), "did").limit(n_slices).select("dvec").collect()
    q = questions.select(F.col(id_col).alias("qid"), F.col(vec_col).alias("qvec"))
    if len(drawn) > 1:
        centres = _unit([r["dvec"] for r in drawn])
        held = materialize(_with_nearest(d.select("did", "dvec"), "dvec", centres))
        q = materialize(_with_nearest(q, "qvec", centres))
    else:
        held, q = d.withColumn("slice", F.lit(0)), materialize(q.withColumn("slice", F.lit(0)))
    pieces = _pieces(held, slice_rows, n_slices)
    held = held.withColumn("piece", F.pmod(F.xxhash64("did"), pieces).cast("int"))
    q = q.withColumn("qb", F.pmod(F.xxhash64("qid"), F.lit(max(1, math.ceil(q.count() / question_block)))))
    found = _best_in_slices(q.select("qid", "qvec", "qb", "slice"), held, pieces, k)
    if len(drawn) > 1:
        radius = np.zeros(n_slices)
        for r in held.groupBy("slice").agg(F.max("angle").alias("angle")).collect():
            radius[r["slice"]] = r["angle"]
        found = materialize(found)
        best = top_k(found, ["qid"], [F.col("score").desc(), F.col("did")], k)
        worst = best.where(F.col("rank") == k).select("qid", F.col("score").alias("worst"))
        known = q.join(worst, "qid", "left").fillna(-2.0, ["worst"])  # fewer than k so far: every slice is in reach
        found = found.unionByName(_best_in_slices(slices_in_reach(known, centres, radius), held, pieces, k))
    best = top_k(found, ["qid"], [F.round("score", 12).desc(), F.col("did").asc()], k)
    return best.join(d.drop("dvec"), "did").select(
        F.col("qid").alias("question_id"), F.col("rank").cast("int"), F.col("did").alias("doc_id"), "score",
        *[f"doc_{c}" for c in payload])

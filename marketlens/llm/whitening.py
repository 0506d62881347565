"""Whitening of embeddings: projection on their principal directions, each scaled to variance 1.

No covariance matrix is formed, which would square the rounding errors. Every task reduces its centred vectors
to a triangle by QR, block after block. Triangles are stacked and reduced again, ``FAN_IN`` at a time, until one
is left. Its singular values and right vectors (see ``bidiagonal``) are those of all centred vectors. Tasks and
the driver hold a few matrices of dimensions x dimensions, whatever the number of vectors.

Entries are put on a grid of 1/``GRID`` first, as whole numbers. Sums are then exact and the same in any order.

Vectors that are null or empty or hold a null, NaN or infinite entry are left out, as are those of another length
than most. Ids may be null or repeated: every row stands for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.bidiagonal import leading_directions
from marketlens.llm.corpus import read_table
from marketlens.session import materialize

COMPONENTS = 8
GRID = 1024
# Keeps the whole numbers positive.
OFFSET = 100_000
# Entries count as this large at most, so that they fit a whole number.
LARGEST = float(1 << 30)
FAN_IN = 32
BLOCK_ROWS = 4096
# A direction with less than this share of the largest singular value has no variance but rounding errors.
FLAT = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What the vectors' sums and their triangle say; ``directions`` holds one whitening direction per column."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def centred(self, grid: np.ndarray) -> np.ndarray:
        return _centred(grid, self.rows, self.sums)


def on_grid(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The usable rows of ``vectors`` with their entries as whole numbers in ``grid`` (replaced if there)."""
    fine = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where((F.size(column) > 0) & fine)
    common = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    entry = lambda c: F.greatest(F.least(c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))
    grid = F.transform(column, lambda c: F.floor(entry(c) * GRID) + OFFSET)
    return usable.where(F.size(column) == (common["length"] if common else 0)).withColumn("grid", grid)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    for pdf in batches:
        for at in range(0, len(pdf), BLOCK_ROWS):
            yield np.stack(pdf["grid"].iloc[at:at + BLOCK_ROWS])


def _centred(grid: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Distance from the mean. Whole numbers are subtracted first, so that close values lose no digits."""
    near = sums // rows
    return (grid - near) - (sums - near * rows) / rows


def _sums(grid: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and the sum of each dimension."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            yield pd.DataFrame({"place": np.arange(block.shape[1]), "total": block.sum(axis=0), "n": len(block)})

    found = grid.select("grid").mapInPandas(add, "place int, total long, n long").groupBy("place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("place").collect()
    return (found[0]["n"] if found else 0), np.array([r["total"] for r in found], np.int64)


def _triangle(grid: DataFrame, rows: int, sums: np.ndarray) -> np.ndarray:
    """The R of a QR decomposition of all centred vectors."""
    size = len(sums)

    def reduced(blocks: Iterator[np.ndarray]) -> list[np.ndarray]:
        r = np.zeros((0, size))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
        return [np.vstack([r, np.zeros((size - len(r), size))]).ravel()]

    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"part": TaskContext.get().partitionId(), "r": reduced(_centred(b, rows, sums) for b in _blocks(batches))})

    def reduce_triangles(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": pdf["part"].iloc[:1] // FAN_IN, "r": reduced(r.reshape(size, size) for r in pdf.sort_values("part")["r"])})

    schema = "part long, r array<double>"
    left = materialize(grid.select("grid").mapInPandas(reduce_rows, schema))
    while left.agg(F.max("part")).first()[0]:
        left = materialize(left.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(reduce_triangles, schema))
    return np.array(left.first()["r"]).reshape(size, size)


def fit(grid: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on all rows of :func:`on_grid`'s result. Directions without variance are zero; no rows give none at all."""
    rows, sums = _sums(grid)
    if not rows:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0))
    triangle = _triangle(grid, rows, sums)
    values, directions = leading_directions(triangle, min(components, len(sums)))
    flat = values <= FLAT * max(values[0], 1.0)
    scaled = np.where(flat, 0.0, directions * np.sqrt(rows) / np.where(flat, 1.0, values))
    return Whitening(rows, sums, scaled, values ** 2 / ((triangle ** 2).sum() or 1.0))


def identity_error(grid: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry.

    Directions without variance are left out.
    """
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            white = fitted.centred(block) @ fitted.directions
            yield pd.DataFrame({"entry": np.arange(white.shape[1] ** 2), "total": (white.T @ white).ravel()})

    found = grid.select("grid").mapInPandas(products, "entry int, total double").groupBy("entry").agg(
        F.sum("total").alias("total")).orderBy("entry").collect()
    varied = fitted.directions.any(axis=0)
    covariance = np.array([r["total"] for r in found]).reshape(len(varied), len(varied)) / max(fitted.rows, 1)
    return float(np.abs(covariance - np.diag(varied.astype(float))).max(initial=0.0))


def whitened(fitted: Whitening) -> Column:
    """Per row of :func:`on_grid`'s result: ``deviation`` and the array ``values``, one entry per component.

    ``deviation`` is the squared distance from the mean times the squared number of rows, exact; null where a long
    can't hold it. A component without variance has the value null.
    """
    @F.pandas_udf("struct<deviation: long, values: array<double>>")
    def project(grid: pd.Series) -> pd.DataFrame:
        if not len(grid):
            return pd.DataFrame({"deviation": [], "values": []})
        block = np.stack(grid)
        values = (fitted.centred(block) @ fitted.directions).astype(object)
        values[:, ~fitted.directions.any(axis=0)] = None
        largest = fitted.rows * float(np.abs(block).max()) + float(np.abs(fitted.sums).max())
        exact = np.int64 if largest ** 2 * block.shape[1] < 2.0 ** 62 else object
        away = fitted.rows * block.astype(exact) - fitted.sums.astype(exact)
        if exact is np.int64 or float(np.abs(away).max()) ** 2 * block.shape[1] < 2.0 ** 62:
            away = away.astype(np.int64)
        squares = [int(s) for s in (away * away).sum(axis=1)]
        return pd.DataFrame({"deviation": pd.array([s if s < 1 << 63 else None for s in squares], "Int64"), "values": list(values)})

    return project("grid")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per vector and component, with the fit's figures beside it."""
    grid = on_grid(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"))
    fitted = fit(grid)
    shares = F.array(*[F.lit(float(x)) for x in fitted.explained]).cast("array<double>")
    found = grid.select("vec_id", whitened(fitted).alias("_white"))
    return found.select("vec_id", "_white.deviation", F.posexplode("_white.values").alias("_place", "whitened")).select(
        "vec_id", (F.col("_place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("_place")).alias("explained"), F.lit(identity_error(grid, fitted)).alias("identity_error"))

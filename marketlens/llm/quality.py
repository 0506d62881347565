"""Text quality classifier: a linear support vector machine over naive Bayes features.

A text's features say which character trigrams (of its UTF-8 bytes) it holds, and whether it holds
a word n-gram made of one word only ("so so so"), for each n in ``ECHOES``. Each indicator is scaled
by its log-count ratio, the log of how much likelier good training texts are to hold it than bad
ones, and every text is scaled to length 1. The ratios count all training rows. The hinge
loss is minimised by dual coordinate descent over a bounded sample of them.

Scores see the text only. A null or empty text has no features and gets the score of the bias.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import read_table

BITS = 18
ECHOES = (3, 6)
FEATURES = (1 << BITS) + len(ECHOES)
# Rows that the descent fits, about, and features of all of them together: a share of the training rows chosen by
# the hash of their id. The features take 4 bytes each on the driver.
FIT_ROWS = 8000
FIT_FEATURES = 16_000_000
EPOCHS = 20
COST = 1.0
SMOOTHING = 1.0


@dataclass(frozen=True)
class Model:
    """Weight of every feature (ratio times margin weight), the squared ratios, and the bias."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float


def ngrams(text: str | None, seen: np.ndarray) -> np.ndarray:
    """Ids of the distinct features of a text; ``seen`` is a blank scratch mask of ``FEATURES`` places."""
    b = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.empty(0, np.int64)
    code = (b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(32 - BITS)
    seen[code] = True
    words = text.split()
    same = bytes(map(operator.eq, words, words[1:]))
    for k, n in enumerate(ECHOES):
        seen[(1 << BITS) + k] = b"\1" * (n - 1) in same
    ids = np.flatnonzero(seen)
    seen[ids] = False
    return ids


def _class_counts(training: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many good and bad training texts hold each feature, and how many there are (last entry)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, seen = np.zeros((2, FEATURES + 1), np.int64), np.zeros(FEATURES, bool)
        for pdf in batches:
            for text, label in zip(pdf["text"], pdf["label"]):
                totals[label, ngrams(text, seen)] += 1
                totals[label, -1] += 1
        ids = np.flatnonzero(totals.any(axis=0))
        yield pd.DataFrame({"id": ids, "bad": totals[0, ids], "good": totals[1, ids]})

    # One row per feature at most, whatever the input's size.
    sums = training.select("text", "label").mapInPandas(count, "id long, bad long, good long").groupBy("id").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    out = np.zeros((2, FEATURES + 1))
    out[0, sums["id"]], out[1, sums["id"]] = sums["bad"], sums["good"]
    return out[1], out[0]


def descend(ids: np.ndarray, ends: np.ndarray, labels: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the L2-regularised hinge loss; labels are -1 and 1.

    ``ids`` holds the features of all rows, one row behind the other, and ``ends`` the place behind each row.
    """
    w, bias, alpha = np.zeros(len(ratios)), 0.0, np.zeros(len(ends))
    starts, shuffle = np.concatenate([[0], ends[:-1]]), np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in shuffle.permutation(len(ends)):
            row = ids[starts[i]:ends[i]]
            values = ratios[row]
            length = max(np.sqrt(values @ values), 1e-12)
            slope = labels[i] * (w[row] @ values / length + bias) - 1
            # Scaled to length 1, a row with features has curvature 2: 1 of its own and 1 of the bias.
            step = min(max(alpha[i] - slope / (2.0 if length > 1e-12 else 1.0), 0.0), COST) - alpha[i]
            if step:
                alpha[i] += step
                w[row] += step * labels[i] / length * values
                bias += step * labels[i]
    return w, bias


def fit(training: DataFrame) -> Model:
    """Fit on rows of doc_id, text and label (1 good, 0 bad). Without both classes every text scores alike."""
    good, bad = _class_counts(training)
    share = lambda c: (c[:-1] + SMOOTHING) / (c[-1] + 2 * SMOOTHING)
    ratios = np.log(share(good) / share(bad))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        seen = np.zeros(FEATURES, bool)
        return pd.Series([ngrams(t, seen).astype(np.int32).tobytes() for t in texts], index=texts.index, dtype=object)

    rows, held = good[-1] + bad[-1], good[:-1].sum() + bad[:-1].sum()
    share_fitted = min(1.0, FIT_ROWS / max(1.0, rows), FIT_FEATURES / max(1.0, held))
    chosen = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share_fitted * (1 << 30)))
    sample = chosen.select("doc_id", "label", features("text").alias("ids")).toPandas().sort_values(["doc_id", "label"])
    ends = sample["ids"].map(len).to_numpy(np.int64).cumsum() // 4
    w, bias = descend(np.frombuffer(b"".join(sample.pop("ids")), np.int32), ends, sample["label"].to_numpy(int) * 2 - 1, ratios)
    return Model((w * ratios).astype(np.float32), (ratios ** 2).astype(np.float32), float(bias))


def score(spark: SparkSession, model: Model, text: str | Column = "text") -> Column:
    """How likely a text is good, 0 to 1: the logistic function of twice its margin."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        m, seen = shared.value, np.zeros(FEATURES, bool)
        out = []
        for t in texts:
            ids = ngrams(t, seen)
            length = float(np.sqrt(m.squares[ids].sum(dtype=float))) or 1.0
            out.append(1 / (1 + np.exp(-2 * (m.weights[ids].sum(dtype=float) / length + m.bias))))
        return pd.Series(out, index=texts.index, dtype=float)

    return scored(text)


def held_out() -> Column:
    """A third of all documents, by id, that never teach the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the labelled documents outside the held-out third. A document labelled several times counts once, as bad if any label says so."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    return fit(docs.select("doc_id", "text").join(known.hint("shuffle_hash"), "doc_id"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: whether it was held out of training, its score and the predicted label."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    model = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), score(spark, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))

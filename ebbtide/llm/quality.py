"""Text quality by positive-unlabelled learning.

Trusted positives are documents marked as good; every other text, marked or
not, is unlabelled: it may be good or bad. With ``prior`` the share of good
texts, a classifier that never sees a negative label can still estimate its
risk: the loss on unlabelled texts taken as bad, less the part of it that good
texts contribute. That difference is the risk on bad texts and cannot be
negative, so when the estimate falls below zero the fit stops following it
(non-negative risk), which keeps a flexible model from overfitting.

The classifier is logistic over measurements of how a text is written: its
repetition, symbols, capitals, digits, word and line lengths. Each measurement
is cut at quantiles of the unlabelled texts into levels with a weight each.

Results for unusual rows: a NULL text is measured as an empty one and every
text gets a score; labels that are NULL count as unlabelled; if there is no
positive label, no unlabelled text or no document, every score is the prior;
repeated rows get equal scores.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ebbtide.llm.common import id_fold, read_table

KEEP_SCORE = 0.3
HELD_OUT_FOLDS = 5
#: Most positives, and most unlabelled texts, that a classifier is fitted on.
FIT_ROWS = 15_000
LEVELS = 12
STEPS = 3000
LEARNING_RATE = 0.1
SHRINKAGE = 3e-5

_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
_CAPITALS = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SPACES = b" \t\n\v\f\r"
_PLAIN_MARKS = b".,;:'\"-()?"
_SYMBOLS = bytes(c for c in range(33, 127) if c not in _LETTERS + _DIGITS + _PLAIN_MARKS)


def measure(text: str | None) -> list[float]:
    """How a text is written, as numbers that don't depend on its language."""
    data = (text or "").encode()
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n, size = max(1, len(words)), max(1, len(data))
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    left = lambda unwanted: len(data) - len(data.translate(None, unwanted))
    marked = sum(c for w, c in counts.items() if w[-1:] in b"!*#%&$@^~|" )
    return [
        np.log1p(len(words)),
        len(counts) / n ** 0.8,
        pairs / n,
        max(counts.values(), default=0) / n,
        sum(map(len, words)) / n,
        max(map(len, words), default=0),
        left(_LETTERS) / size,
        left(_CAPITALS) / size,
        left(_DIGITS) / size,
        left(_SPACES) / size,
        left(_PLAIN_MARKS) / size,
        left(_SYMBOLS) / size,
        marked / n,
        len(set(lines)) / max(1, len(lines)),
        len(words) / max(1, len(lines)),
    ]


@dataclass
class QualityModel:
    """Cut points of each measurement, a weight per level, and the prior."""

    cuts: np.ndarray
    weights: np.ndarray
    prior: float

    def levels(self, measured: np.ndarray) -> np.ndarray:
        """Column of the weight that applies, per text and measurement."""
        places = [np.searchsorted(cuts, x, side="right") for cuts, x in zip(self.cuts, measured.T)]
        return np.stack(places, axis=1) + np.arange(len(places)) * LEVELS

    def logits(self, levels: np.ndarray) -> np.ndarray:
        return self.weights[levels].sum(axis=1) + self.weights[-1]

    def scores(self, measured: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(self.levels(measured))))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk by gradient steps."""
    width = len(measure(""))
    quantiles = np.linspace(0, 1, LEVELS + 1)[1:-1]
    cuts = (np.quantile(unlabelled, quantiles, axis=0).T if len(unlabelled)
            else np.zeros((width, LEVELS - 1)))
    prior = min(max(prior, 0.01), 0.99)
    model = QualityModel(cuts, np.zeros(width * LEVELS + 1), prior)
    model.weights[-1] = np.log(prior / (1 - prior))
    if not len(positive) or not len(unlabelled):
        return model
    sides = [model.levels(x) for x in (positive, unlabelled)]
    mean, spread = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def average(levels: np.ndarray, values: np.ndarray) -> np.ndarray:
        sums = np.bincount(levels.ravel(), np.repeat(values, width), len(model.weights))
        sums[-1] = values.sum()
        return sums / len(values)

    for step in range(1, STEPS + 1):
        p, u = (1 / (1 + np.exp(-model.logits(x))) for x in sides)
        # Logistic loss: its slope is p - 1 for a text taken as good, p for one taken as bad.
        as_bad = np.log1p(-np.minimum(u, 1 - 1e-12)), np.log1p(-np.minimum(p, 1 - 1e-12))
        bad_risk = -as_bad[0].mean() + prior * as_bad[1].mean()
        slope = prior * average(sides[0], p - 1)
        bad_slope = average(sides[1], u) - prior * average(sides[0], p)
        slope = slope + bad_slope if bad_risk >= 0 else -bad_slope
        slope[:-1] += SHRINKAGE * model.weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        model.weights -= (LEARNING_RATE * mean / (1 - 0.9 ** step)
                          / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8))
    return model


@F.pandas_udf(ArrayType(DoubleType()))
def _measured(texts: pd.Series) -> pd.Series:
    return texts.map(measure)


def _fit_sample(docs: DataFrame, ids: DataFrame, id_column: str, text_column: str) -> np.ndarray:
    """Measurements of at most ``FIT_ROWS`` texts, chosen by a hash of their ids."""
    drawn = ids.distinct().orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = (texts.join(F.broadcast(drawn), "id", "left_semi")
             .select(_measured("text").alias("m")).toPandas()["m"])
    return np.stack(found.to_numpy()) if len(found) else np.empty((0, len(measure(""))))


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Fit on ``docs``, with the rows of ``labels`` (id, 1 for good) as trusted positives.

    The prior is the share of good texts among all rows of ``labels`` that have
    a label. Texts reach the fit as measurements, at most ``FIT_ROWS`` of each kind.
    """
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("mark"))
    marks = marks.where("id is not null and mark is not null")
    prior = marks.agg(F.avg("mark")).first()[0]
    positive = marks.where("mark = 1").select("id")
    everything = docs.select(F.col(id_column).alias("id")).where("id is not null")
    return fit(_fit_sample(docs, positive, id_column, text_column),
               _fit_sample(docs, everything, id_column, text_column),
               0.5 if prior is None else prior)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score from 0 to 1 of a text column; higher: better text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        measured = np.array([measure(t) for t in texts]).reshape(len(texts), -1)
        return pd.Series(model.scores(measured) if len(texts) else [], dtype="float64")

    return score(text)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out fold."""
    return labels.where(id_fold("doc_id", HELD_OUT_FOLDS) != 0)


def without_poor_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` whose text scores at least ``KEEP_SCORE``, columns unchanged."""
    model = fit_quality_model(docs, training_labels(labels))
    return docs.where(quality_score(model, F.col("text")) >= KEEP_SCORE)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; labels of one fold in five are never used."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, training_labels(read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", quality_score(model, F.col("text")).alias("score"))
    return scored.select("doc_id", (id_fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"),
                         "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))

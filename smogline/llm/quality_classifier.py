"""Text quality learned from trusted positives and unlabelled text.

Only positive labels are used.  The rest of the corpus is unlabelled: a mix of
good and poor texts whose share of good ones, the class prior, is estimated
from the data.  A linear model on measurements of the text then minimises the
non-negative unbiased risk of positive-unlabelled learning.

The model is fitted on the driver from a bounded sample of measured texts and
applied to every text on the executors.  The class prior comes from the scores of
all texts outside the held-out fold.  Null and empty texts get a score like any
other, repeated rows equal ones, an empty table none.  Without positive labels
every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.common import corpus_table

# Most rows of each of the two samples that the model is fitted on.
SAMPLE_ROWS = 8000
THRESHOLD = 0.3
FOLDS = 5
# Scores are counted in this many steps for the class prior.
SCORE_STEPS = 1000

SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = ("log_words", "word_chars", "symbols", "exclaims", "capitals", "repeats", "repeated_lines", "digits")


def measurements(text: str | None) -> list[float]:
    """``FEATURES`` of a text; shares are per word and stop at 1."""
    data = (text or "").encode()
    words, size = data.split(), len(data)
    n = max(1, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]

    def of(chars: bytes) -> int:
        return size - len(data.translate(None, chars))

    return [
        np.log1p(len(words)) / 10,
        min(1.0, sum(map(len, words)) / n / 50),
        min(1.0, of(SYMBOLS) / n),
        min(1.0, of(b"!") / n),
        min(1.0, of(UPPER) / max(1, sum(map(len, words))) * 2),
        min(1.0, sum(a == b for a, b in zip(words, words[1:])) / n * 2),
        1 - len(set(lines)) / max(1, len(lines)),
        min(1.0, of(b"0123456789") / n),
    ]


class Model(NamedTuple):
    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.bias, -30, 30)))


def _descend(positive: np.ndarray, unlabelled: np.ndarray, prior: float, non_negative: bool, steps: int = 600) -> Model:
    """Minimise the logistic risk of a linear model by Adam steps.

    With ``non_negative``, the risk is ``prior * R_p(+) + max(0, R_u(-) -
    prior * R_p(-))``; else positives are simply set against unlabelled rows."""
    rows_p = np.column_stack([positive, np.ones(len(positive))])
    rows_u = np.column_stack([unlabelled, np.ones(len(unlabelled))])
    w, first, second = (np.zeros(rows_p.shape[1]) for _ in range(3))

    def sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    for step in range(1, steps + 1):
        zp, zu = rows_p @ w, rows_u @ w
        as_positive = -(1 - sigmoid(zp)) @ rows_p / len(rows_p)
        as_negative = sigmoid(zu) @ rows_u / len(rows_u)
        if non_negative:
            as_negative = as_negative - prior * (sigmoid(zp) @ rows_p) / len(rows_p)
            risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
            # Below zero the model has overfitted; step back along that part.
            slope = prior * as_positive + as_negative if risk >= 0 else -as_negative
        else:
            slope = as_positive + as_negative
        slope = slope + 1e-4 * w
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Model(w[:-1], float(w[-1]), prior)


def class_prior(positive: np.ndarray, unlabelled: np.ndarray, counts: np.ndarray | None = None) -> float:
    """Share of positives among unlabelled scores: the least ratio of unlabelled
    to positive mass above any threshold, with an allowance for small samples.
    ``counts`` tells how often each of the unlabelled scores occurs."""
    counts = np.ones(len(unlabelled)) if counts is None else counts
    cuts = np.quantile(positive, np.linspace(0, 0.95, 60))
    above_p = np.array([(positive >= c).mean() for c in cuts])
    above_u = np.array([counts[unlabelled >= c].sum() / counts.sum() for c in cuts])
    slack = np.sqrt(np.log(200) / 2) * (1 / np.sqrt(len(positive)) + 1 / np.sqrt(counts.sum()))
    best = np.argmin((above_u + slack) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.05, 0.95))


def fit(positive: np.ndarray, unlabelled: np.ndarray,
        count_scores: Callable[[Model], tuple[np.ndarray, np.ndarray]] | None = None) -> Model:
    """Model from measured positives and unlabelled texts.

    ``count_scores`` gives the scores of all unlabelled texts under a first
    model, and how often each occurs; by default those of the sample count."""
    if not len(positive) or not len(unlabelled):
        return Model(np.zeros(len(FEATURES)), 0.0, 0.5)
    ranking = _descend(positive, unlabelled, 0.5, non_negative=False)
    scores, counts = count_scores(ranking) if count_scores else (ranking.scores(unlabelled), None)
    return _descend(positive, unlabelled, class_prior(ranking.scores(positive), scores, counts), non_negative=True)


def fold_of(id_col: Column, folds: int = FOLDS) -> Column:
    """Fold of an id; fold 0 is held out of training."""
    return F.coalesce(F.crc32(id_col.cast("string")) % folds, F.lit(0))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``,
    ``quality``), using at most ``sample_rows`` positives and as many
    unlabelled documents, chosen by a hash of their ids; the held-out fold is
    left out."""
    def sample(ids: DataFrame, positive: bool) -> DataFrame:
        ids = ids.where(fold_of(F.col("doc_id")) != 0).select("doc_id").distinct()
        return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).withColumn("positive", F.lit(positive))

    chosen = sample(labels.where("quality = 1"), True).union(sample(docs, False))

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([measurements(t) for t in texts], dtype=object)

    # The samples hold at most twice ``sample_rows`` ids.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("positive", measured("text").alias("x"))
    found = rows.toPandas()
    found = found.iloc[np.lexsort(np.array([*found["x"], ]).reshape(-1, len(FEATURES)).T)] if len(found) else found

    def count_scores(model: Model) -> tuple[np.ndarray, np.ndarray]:
        step = F.floor(quality_score(model, F.col("text")) * SCORE_STEPS)
        steps = docs.where(fold_of(F.col("doc_id")) != 0).groupBy(step.alias("step")).count().toPandas()
        return (steps["step"].to_numpy() + 0.5) / SCORE_STEPS, steps["count"].to_numpy()

    return fit(*[
        np.array([*found["x"][found["positive"] == kind]], dtype=float).reshape(-1, len(FEATURES)) for kind in (True, False)
    ], count_scores)


def quality_score(model: Model, text: Column) -> Column:
    """Score from 0 to 1 of each text; higher is better."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        rows = np.array([measurements(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))
        return pd.Series(model.scores(rows))

    return scored(text)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its quality score and verdict."""
    docs = corpus_table(spark, tables_dir).select("doc_id", "text")
    model = train(docs, corpus_table(spark, tables_dir, "labels"))
    return docs.select(
        "doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), quality_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

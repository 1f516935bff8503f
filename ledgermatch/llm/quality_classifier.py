"""A quality classifier that learns from good documents and unlabelled ones.

Documents known to be bad are hard to come by and never typical. So only trusted
good documents and unlabelled ones are used (positive-unlabelled learning). The
risk of calling a bad document good is estimated as that of all unlabelled
documents less the share that good ones contribute, and kept from falling under
zero (Kiryo et al., 2017). The share of good documents among the unlabelled, the
class prior, is estimated from the same data.

The features are measures of a text's form, computed by Spark. Scoring is a
column expression.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.quality_rules import LEVELS, with_measures
from ledgermatch.llm.text import fresh

#: Rows to learn from, of each kind; those with the least id hashes.
MAX_ROWS = 20_000
#: Each share is seen at three scales, so that a linear model can bend.
SCALES = (0.02, 0.1, 0.5)


def features(measures: Column) -> list[Column]:
    """Values from 0 to 1 that describe a text's form, not its length or language."""
    scaled = [F.least(measures[rule] / scale, F.lit(1.0)) for rule in LEVELS for scale in SCALES]
    mean_length = measures["word_chars"] / F.greatest(measures["n_words"], F.lit(1))
    return [*scaled, F.least(mean_length / 20, F.lit(1.0))]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500) -> np.ndarray:
    """Weights (the last is the intercept) that minimise the non-negative risk with logistic loss."""
    p, u = (np.column_stack((x, np.ones(len(x)))) for x in (good, unlabelled))
    w, m, v = (np.zeros(p.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        bad_slope = u.T @ _sigmoid(zu) / len(u) - prior * (p.T @ _sigmoid(zp)) / len(p)
        good_slope = -prior * (p.T @ _sigmoid(-zp)) / len(p)
        # Once the estimate falls under zero it is overfitted: undo that instead.
        slope = good_slope + bad_slope if bad_risk >= 0 else -bad_slope
        slope = slope + 1e-4 * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w = w - 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return w


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents among the unlabelled.

    Where a score separates well, the documents above a cut are good ones only, so
    every such cut gives the share as a ratio of the two tails. The median over
    the cuts that leave out up to half of the good documents evens out chance.
    """
    w = fit(good, unlabelled, 0.5)
    zp, zu = (np.sort(x @ w[:-1]) for x in (good, unlabelled))
    cuts = np.quantile(zp, np.linspace(0, 0.5, 51))
    tail = lambda z: 1 - np.searchsorted(z, cuts - 1e-9) / len(z)
    return float(np.clip(np.median(tail(zu) / tail(zp)), 0.05, 0.98))


def score_quality(documents: DataFrame, labels: DataFrame, training: Column, out: str = "quality_score") -> DataFrame:
    """``documents`` with ``out``, from 0 to 1; higher: likelier good.

    ``training`` picks the rows of ``labels`` whose ``quality = 1`` may be
    trusted; other labels are never read. Unlabelled documents are drawn from
    ``documents``. Without any trusted document all scores are 0.5. Null and empty
    texts get the score of a text without faults. An input column called ``out``
    is replaced.
    """
    m, kind = fresh(documents, "_measures", "_kind")
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    trusted = labels.where(training & (F.col("quality") == 1)).select("doc_id").orderBy(*by_hash).limit(MAX_ROWS)
    any_ = documents.select("doc_id").orderBy(*by_hash).limit(MAX_ROWS)
    chosen = trusted.select("doc_id", F.lit(True).alias(kind)).union(any_.select("doc_id", F.lit(False)))
    sample = with_measures(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), m)
    rows = sample.select(kind, *(f.alias(f"f{i}") for i, f in enumerate(features(F.col(m))))).toPandas()
    good, unlabelled = (rows.loc[rows[kind] == k].drop(columns=kind).to_numpy(np.float64) for k in (True, False))
    if not len(good) or not len(unlabelled):
        return documents.withColumn(out, F.lit(0.5))
    w = fit(good, unlabelled, class_prior(good, unlabelled)).tolist()
    z = sum((f * weight for f, weight in zip(features(F.col(m)), w)), F.lit(w[-1]))
    return with_measures(documents, m).withColumn(out, 1 / (1 + F.exp(-z))).drop(m)

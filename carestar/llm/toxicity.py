"""Toxicity as ordered severity grades: a cumulative-link model on n-gram indicators.

P(grade > k) = logistic(w . x - threshold_k): all thresholds share one weight per
n-gram, so evidence that separates mild from severe texts also helps to separate
clean from mild ones.  A text's severity is its expected grade, the sum of those
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.features import Indicators
from carestar.llm.tables import sent_if_small

GRAMS = {"words": 1, "stems": (4, 5), "bits": 20}
#: The model is fitted on at most so many labelled texts, taken in order of a hash of their id.
FIT_ROWS = 12000


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, found: np.ndarray) -> np.ndarray:
        """Probability that a text with these indicators exceeds each grade but the last."""
        return 1 / (1 + np.exp(-np.clip(self.weights[found].sum() - self.thresholds, -500, 500)))


def fit_severity(found: list[np.ndarray], grades: np.ndarray, size: int, steps: int = 4000, rate: float = 0.05,
                 ridge: float = 3e-6) -> SeverityModel:
    """Weights and ordered thresholds for ``grades`` 0, 1, ... of texts given by their
    indicators: the likeliest ones, by gradient steps with momentum on all texts at once."""
    levels, count = max(int(max(grades, default=0)), 1), max(len(found), 1)
    row = np.repeat(np.arange(len(found)), [len(at) for at in found])
    features, column = np.unique(np.concatenate([np.zeros(0, np.int32), *found]), return_inverse=True)
    grades, each = np.asarray(grades, int), np.arange(len(found))
    # The first threshold and the logarithms of the gaps between thresholds keep them in order.
    values = np.concatenate([np.zeros(len(features)), [1.0], np.zeros(levels - 1)])
    speed, spread = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, steps + 1):
        weights, gaps = values[:len(features)], np.exp(values[len(features) + 1:])
        thresholds = values[len(features)] + np.concatenate([[0.0], np.cumsum(gaps)])
        sums = np.bincount(row, weights[column], len(found))
        above = 1 / (1 + np.exp(-np.clip(sums[:, None] - thresholds, -30, 30)))
        bounds = np.column_stack([np.ones(len(found)), above, np.zeros(len(found))])
        slopes = bounds * (1 - bounds)
        likely = np.maximum(bounds[each, grades] - bounds[each, grades + 1], 1e-12)
        lower, upper = slopes[each, grades] / likely, slopes[each, grades + 1] / likely
        pull = np.zeros((len(found), levels + 2))
        pull[each, grades] += lower
        pull[each, grades + 1] -= upper
        by_threshold = pull[:, 1:-1].sum(axis=0)
        slope = np.concatenate([
            np.bincount(column, (upper - lower)[row], len(features)) / count + ridge * weights,
            [by_threshold.sum() / count], [by_threshold[k:].sum() * gaps[k - 1] / count for k in range(1, levels)]])
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        values = values - rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(size)
    weights[features] = values[:len(features)]
    gaps = np.exp(values[len(features) + 1:])
    return SeverityModel(weights, values[len(features)] + np.concatenate([[0.0], np.cumsum(gaps)]))


def telling(found: list[np.ndarray], toxic: np.ndarray, size: int) -> np.ndarray:
    """Which n-grams are typical of toxic texts: five times as frequent there as in clean
    ones, beyond chance (two-by-two chi-square statistic of 15).  Common words and n-grams
    typical of clean texts are left out, as a long text would gather many of them and drown
    what is toxic in it."""
    texts = np.array([(~toxic).sum(), toxic.sum()], float)
    clean, bad = np.zeros(size), np.zeros(size)
    for at, label in zip(found, toxic):
        (bad if label else clean)[at] += 1
    held = clean + bad
    with np.errstate(divide="ignore", invalid="ignore"):
        cross = bad * (texts[0] - clean) - clean * (texts[1] - bad)
        square = cross ** 2 * texts.sum() / (texts[0] * texts[1] * held * (texts.sum() - held))
    return (np.nan_to_num(square, posinf=0.0) >= 15) & (bad * texts[0] > 5 * clean * texts[1])


def severity_grades(found: list[np.ndarray], typical: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """0 for clean texts; 1 or 2 for toxic ones, by whether the share of their n-grams that
    is typical of toxic texts lies below its median.  Turns yes-or-no labels into grades."""
    share = np.array([len(part) / max(len(at), 1) for at, part in zip(found, typical)])
    severe = share >= np.median(share[toxic]) if toxic.any() else np.zeros(len(found), bool)
    return np.where(toxic, 1 + severe, 0)


def fit_toxicity(labelled: DataFrame) -> SeverityModel:
    """Fit on ``labelled`` (doc_id, text, toxic 0 or 1; other labels are ignored).
    Without labelled rows all texts get the same low severity."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indicators = Indicators(**GRAMS)
        for batch in batches:
            yield pd.DataFrame({"found": [indicators(t) for t in batch["text"]], "toxic": batch["toxic"]})

    sample = labelled.mapInPandas(rows, "found array<int>, toxic int").toArrow().to_pandas()
    return fit_on_sample(list(sample["found"]), sample["toxic"].to_numpy() == 1)


def fit_on_sample(found: list[np.ndarray], toxic: np.ndarray) -> SeverityModel:
    """The model from texts' indicators and whether each is toxic."""
    size = 1 << GRAMS["bits"]
    kept = telling(found, toxic, size)
    typical = [at[kept[at]] for at in found]
    return fit_severity(typical, severity_grades(found, typical, toxic), size)


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Every row and column of ``docs`` (text) with ``severity`` (expected grade) and
    ``toxicity`` (probability of any grade above 0).  A null or empty text has no
    indicators and gets what the thresholds alone give."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, toxicity double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        indicators = Indicators(**GRAMS)
        for texts in batches:
            above = [sent.value.above(indicators(t)) for t in texts]
            yield pd.DataFrame({"severity": [float(p.sum()) for p in above], "toxicity": [float(p[0]) for p in above]})

    return (docs.withColumn("_scores", score("text"))
            .select(*docs.columns, F.col("_scores.severity").alias("severity"),
                    F.col("_scores.toxicity").alias("toxicity")))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with severity and toxicity, learnt from ``labels`` (doc_id, toxic).  The
    sample is taken by a hash of the id, so it doesn't depend on the tables' order."""
    sample = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(FIT_ROWS))
    return score_toxicity(docs, fit_toxicity(docs.select("doc_id", "text").join(sent_if_small(sample), "doc_id")))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every document in ``folder``: doc_id, severity, toxicity, toxic."""
    scored = toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"),
                             spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", "severity", "toxicity", (F.col("toxicity") >= 0.5).alias("toxic"))

"""Text quality: a linear classifier on n-gram indicators scaled by Naive Bayes.

Every n-gram gets the log of how much likelier it is in good documents than in
poor ones, counted over all labelled documents.  A text's indicators are scaled
by those ratios and brought to about length one; a linear model with hinge loss is
fitted to them by dual coordinate descent; its margin becomes a probability by
a logistic curve fitted to labelled texts that the model has not seen.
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

GRAMS = {"words": 2, "letters": (3,), "bits": 18}
#: Added to the squared length by which a text is divided, so that a few words count for less than many.
SHORTNESS = 30.0
#: The linear model is fitted on at most so many labelled texts, taken in order of a hash of their id.
FIT_ROWS = 6000


@dataclass
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, found: np.ndarray) -> float:
        """Probability that a text with these indicators is good."""
        margin = self.bias + self.weights[found] @ unit_length(self.ratios[found])
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500))))


def unit_length(values: np.ndarray) -> np.ndarray:
    return values / np.sqrt(values @ values + SHORTNESS)


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int,
                            cost: float = 1.0, passes: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise |w|^2 / 2 + cost * sum of squared hinge losses
    over sparse ``rows`` (indices, values) with labels +1 and -1."""
    order = np.random.default_rng(0)
    weights, bias, dual = np.zeros(size), 0.0, np.zeros(len(rows))
    diagonal = 0.5 / cost
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            gradient = signs[i] * (weights[at] @ values + bias) - 1 + diagonal * dual[i]
            new = max(dual[i] - gradient / (values @ values + 1 + diagonal), 0.0)
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[at] += step * values
                bias += step
                dual[i] = new
    return weights, bias


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the likeliest logistic curve, held back slightly so
    that separable data keep it finite."""
    x, theta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -500, 500)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        theta -= np.clip(np.linalg.solve(hessian, x.T @ (p - good) + 0.01 * (theta - [1, 0])), -2, 2)
    return float(theta[0]), float(theta[1])


def fit_on_counts(positives: np.ndarray, negatives: np.ndarray, found: list[np.ndarray],
                  good: np.ndarray) -> QualityModel:
    """The model from indicator counts per class and a sample of labelled texts."""
    p, q = positives + 1.0, negatives + 1.0
    ratios = np.log(p / p.sum()) - np.log(q / q.sum())
    rows = [(at, unit_length(ratios[at])) for at in found]
    good = np.asarray(good, float)
    held = np.arange(len(rows)) % 5 == 4
    weights, bias = dual_coordinate_descent([r for r, h in zip(rows, held) if not h], 2 * good[~held] - 1, len(ratios))
    margins = np.array([weights[at] @ values + bias for (at, values), h in zip(rows, held) if h])
    slope, shift = logistic_curve(margins, good[held]) if len(margins) else (1.0, 0.0)
    return QualityModel(ratios, weights, bias, slope, shift)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on ``labelled`` (doc_id, text, quality 0 or 1; other labels are ignored).
    Without any labelled row every text scores 0.5."""
    labelled = labelled.where(F.col("quality").isin(0, 1)).select("doc_id", "text", "quality")

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indicators, total = Indicators(**GRAMS), np.zeros((2, 1 << GRAMS["bits"]), np.int64)
        for batch in batches:
            for text, quality in zip(batch["text"], batch["quality"]):
                total[int(quality), indicators(text)] += 1
        at = np.flatnonzero(total.any(axis=0))
        yield pd.DataFrame({"feature": at, "negatives": total[0, at], "positives": total[1, at]})

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indicators = Indicators(**GRAMS)
        for batch in batches:
            yield pd.DataFrame({"found": [indicators(t) for t in batch["text"]], "quality": batch["quality"]})

    # One row per indicator at most, whatever the number of documents.
    summed = (labelled.mapInPandas(counts, "feature long, negatives long, positives long")
              .groupBy("feature").agg(F.sum("negatives").alias("n"), F.sum("positives").alias("p")).toArrow().to_pandas())
    totals = np.zeros((2, 1 << GRAMS["bits"]))
    totals[:, summed["feature"]] = summed["n"], summed["p"]
    order = F.xxhash64("doc_id")
    last = labelled.select(order.alias("h")).orderBy("h").limit(FIT_ROWS).agg(F.max("h")).first()[0]
    sample = (labelled.where(order <= F.lit(last)).mapInPandas(found, "found array<int>, quality int").toArrow().to_pandas()
              if last is not None else pd.DataFrame({"found": [], "quality": []}))
    return fit_on_counts(totals[1], totals[0], list(sample["found"]), sample["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Every row and column of ``docs`` (text) with ``quality_score`` from 0 to 1.  A null or
    empty text has no indicators and gets the score of the model's bias."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        indicators = Indicators(**GRAMS)
        for texts in batches:
            yield pd.Series([sent.value.score(indicators(t)) for t in texts], dtype=float)

    return docs.withColumn("quality_score", score("text"))


def held_out(doc_id: str = "doc_id"):
    """The third of all documents that is kept for checking the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``quality_score``, learnt from the labels (doc_id, quality) of
    documents that are not held out.  A doc_id that is labelled twice counts twice."""
    train = labels.where(~held_out() & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    return score_quality(docs, fit_quality(docs.select("doc_id", "text").join(sent_if_small(train), "doc_id")))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document in ``folder``: doc_id, held_out, score, predicted."""
    scored = quality_scores(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))

"""Record linkage: which row of a reference table does an entry without a key belong to?

Candidates share the exact text of a field, or of two fields where one alone is too common to
single a row out.  Their fields are compared in three grades, and expectation maximisation
over the counts of all grade patterns learns how much each agreement says: how often it occurs
in true pairs and how often by chance (the Fellegi-Sunter model).  No labelled pairs are needed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.keys import splittable
from carestar.session import stored

#: A blocking key that more rows of the reference table share is left to keys of two fields.
COMMON = 100
#: Texts up to so many edits apart are close; a swap of neighbours counts as two.
CLOSE = 2
MISSING, EQUAL, NEAR, OTHER = range(4)
ROUNDS = 200
#: What is assumed of every field before any pair is seen, with the weight of so many pairs: the
#: shares of each grade among true pairs and among others.
ASSUMED, WEIGHT = {EQUAL: (0.7, 0.05), NEAR: (0.25, 0.05), OTHER: (0.05, 0.9)}, 10


def candidate_pairs(entries: DataFrame, reference: DataFrame, entry: str, key: str, fields: list[str], common: int = COMMON) -> DataFrame:
    """Pairs (``entry``, ``key``) of rows that share a field, or two fields if one is common.  Two fields
    that more than ``common`` reference rows share identify nobody, and make no pairs."""
    def blocks(df: DataFrame, row: str) -> DataFrame:
        keys = [F.when(F.concat(*chosen).isNotNull(), F.xxhash64(F.lit(",".join(chosen)), *chosen))
                for size in (1, 2) for chosen in combinations(fields, size)]
        return df.select(row, F.explode(F.array_compact(F.array(*keys))).alias("block"))

    known = blocks(reference, key)
    rare = known.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= common)
    return blocks(entries, entry).join(splittable(known.join(rare, "block", "left_semi")), "block").select(entry, key).distinct()


def _learn(grades: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability that a pair with each pattern of ``grades`` (patterns x fields) is a true one."""
    seen = grades != MISSING
    agree = (grades == EQUAL).sum(1) / np.maximum(seen.sum(1), 1)
    likely = np.clip(agree, 0.01, 0.99) ** 2  # a start: the more fields agree, the likelier
    for _ in range(ROUNDS):
        odds = np.full(len(grades), np.log(likely @ counts / ((1 - likely) @ counts)))
        for field in range(grades.shape[1]):
            here = seen[:, field]
            for grade, shares in ASSUMED.items():
                at = grades[:, field] == grade
                true, chance = (((weight * counts)[at].sum() + WEIGHT * share) / ((weight * counts)[here].sum() + WEIGHT)
                                for weight, share in zip((likely, 1 - likely), shares))
                odds[at] += np.log(true / chance)
        likely = np.clip(1 / (1 + np.exp(-odds)), 1e-12, 1 - 1e-12)
    return likely


def link_records(entries: DataFrame, reference: DataFrame, entry: str, key: str, fields: list[str], least: float = 0.9) -> DataFrame:
    """``entry``, ``key``, probability: the likeliest reference row of each entry that has one with at
    least that probability.

    Rows are known by ``entry`` and ``key``, which are unique; both tables have the text ``fields``.  Nulls say nothing for
    or against a pair.  Of equally likely rows the one with the smaller key is taken.  Without candidates
    nothing is linked.
    """
    pairs = candidate_pairs(entries, reference, entry, key, fields)
    left = entries.select(entry, *(F.col(f).alias(f"_{f}") for f in fields))
    compared = pairs.join(left, entry).join(reference.select(key, *fields), key)
    grades = [F.when(F.col(f).isNull() | F.col(f"_{f}").isNull(), MISSING).when(F.col(f) == F.col(f"_{f}"), EQUAL)
              .when(F.levenshtein(f, f"_{f}", CLOSE) >= 0, NEAR).otherwise(OTHER).alias(f"grade_{k}") for k, f in enumerate(fields)]
    names = [f"grade_{k}" for k in range(len(fields))]
    graded = stored(compared.select(entry, key, *grades), "graded-pairs")
    # At most 4 grades to the power of the number of fields, however many pairs there are.
    patterns = graded.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).collect()
    if not patterns:
        return graded.select(entry, key, F.lit(0.0).alias("probability"))
    table = np.array([tuple(p) for p in patterns])
    found = _learn(table[:, :-1], table[:, -1].astype(float))
    learnt = entries.sparkSession.createDataFrame(
        [(*map(int, row[:-1]), float(p)) for row, p in zip(table, found)], ", ".join(f"{n} int" for n in names) + ", probability double")
    best = F.min_by(F.struct(key, "probability"), F.struct(-F.col("probability"), F.col(key)))
    return (graded.join(F.broadcast(learnt.where(F.col("probability") >= least)), names).groupBy(entry).agg(best.alias("best"))
            .select(entry, f"best.{key}", "best.probability"))

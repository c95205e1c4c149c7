"""Bounded-error summaries that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.random import uniform


def approx_distinct(df: DataFrame, group: list[str], col: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimate per group (relative standard deviation
    ``rsd``) with the exact row count; sketches merge map-side, so a hot group
    never gathers its values."""
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).alias(name),
                                  F.count(F.lit(1)).alias("claims"))


def approx_quantiles(df: DataFrame, group: list[str], col: str, quantiles: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile summaries per group: each answer is a stored
    value whose rank is within n / ``accuracy`` of the exact rank."""
    rows = df.where(F.col(col).isNotNull())
    qs = list(quantiles.values())
    agg = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("payments"),
                                   F.percentile_approx(col, qs, accuracy).alias("_q"))
    return agg.select(*group, "payments",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of the non-null rows, with their counts.

    The counts come from one pass with a map-side partial aggregate (so they
    are exact); they are checkpointed, and the total is summed from them.
    """
    counts = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("claims_est"))
              .checkpoint(eager=True))
    total = counts.agg(F.sum("claims_est").alias("n")).first()["n"] or 0
    return counts.where(F.col("claims_est") >= F.lit(min_share * total))


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of seed and
    key only, so the sample is the same at any partitioning and a key is never
    taken twice."""
    return df.where(uniform(seed, "sample", key) < fraction)


def distinct_sketches(df: DataFrame, group: list[str], col: str) -> DataFrame:
    """A small summary of the different values per group (``sketch``), from which the number of different
    values of any union of groups follows: exact up to 16,384, then with a standard error of 0.8 %."""
    return df.groupBy(*group).agg(F.theta_sketch_agg(col, F.lit(14)).alias("sketch"))


def distinct_in_periods(sketches: DataFrame, group: str, period: str, name: str) -> DataFrame:
    """``group``, first_<period>, last_<period> and the estimated number of different values, for every range
    between the first and the last month of all ``sketches`` (group, period: first day of a month, sketch).

    Each range extends the one before it by a month, so a summary is merged once for each first month."""
    ends = sketches.agg(F.min(period).alias("low"), F.max(period).alias("high"))
    months = sketches.select(group).distinct().join(F.broadcast(ends)).select(
        group, F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))).alias("last"), "low")
    ranges = months.select(group, F.explode(F.sequence("low", "last", F.expr("INTERVAL 1 MONTH"))).alias("first"), "last")
    found = ranges.join(sketches.withColumnRenamed(period, "last"), [group, "last"], "left")
    so_far = Window.partitionBy(group, "first").orderBy("last").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.theta_union_agg("sketch", F.lit(14)).over(so_far)
    return found.select(group, F.col("first").alias(f"first_{period}"), F.col("last").alias(f"last_{period}"),
                        F.coalesce(F.theta_sketch_estimate(merged), F.lit(0)).cast("long").alias(name))

"""Exact order statistics per group without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.keys import number_rows


def exact_percentiles(df: DataFrame, group: list[str], value: str,
                      quantiles: dict[str, float]) -> DataFrame:
    """Per group: n (count of non-null values) and, for each named quantile q,
    the stored value at position ceil(q * n) in ascending order.

    All rows are numbered globally in (group, value) order with the
    distributed numbering, so a group's rows may span many tasks; a group's
    position p is then the global number ``first + p - 1``, fetched with an
    equi-join.  Values tied in (group, value) are equal, so ties do not matter.
    """
    rows = df.select(*group, value).where(F.col(value).isNotNull())
    keyed = number_rows(rows, [*group, value], "_k")
    stats = keyed.groupBy(*group).agg(F.min("_k").alias("_first"), F.count(F.lit(1)).alias("n"))
    targets = stats.select(*group, "n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("_q"),
                 (F.col("_first") + F.ceil(F.col("n") * F.lit(q)) - 1).alias("_k"))
        for name, q in quantiles.items()])).alias("_t")).select(*group, "n", "_t._q", "_t._k")
    picked = targets.join(keyed.select("_k", F.col(value).alias("_v")), "_k")
    return picked.groupBy(*group).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("_q") == name, F.col("_v"))).alias(name) for name in quantiles])

"""Exact money and rate measures.

Money arrives as doubles with at most two decimals.  A sum of doubles depends
on the order of addition and so on partitioning; these measures instead sum
whole cents as decimal(38,0) (no overflow at any scale) and round means half
away from zero with integer division.  Every result is therefore the exact
decimal answer and does not change with the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cents(col) -> Column:
    """Whole cents of a dollar amount; null stays null."""
    return F.round(_c(col) * 100).cast("long")


def idiv(num: Column, den: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``), exact for long and decimal."""
    return F.call_function("div", num, den)


def round_div(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to a whole number.

    Exact for integral operands; null when den is null or not positive.
    """
    num = _c(num).cast("decimal(38,0)")
    den = _c(den).cast("decimal(38,0)")
    q = idiv(F.abs(num) * 2 + den, den * 2)
    return F.when(den > 0, F.when(num < 0, -q).otherwise(q))


def sum_cents(col) -> Column:
    """Aggregate: exact sum of whole cents (decimal(38,0)); null when no value."""
    return F.sum(cents(col).cast("decimal(38,0)"))


def total_money(col) -> Column:
    """Aggregate: exact sum of a money column in dollars (2 decimals), null if none."""
    return (sum_cents(col).cast("double") / 100)


def mean_money(col) -> Column:
    """Aggregate: mean of the non-null values of a money column, rounded to cents."""
    return (round_div(sum_cents(col), F.count(_c(col))).cast("double") / 100)


def mean_rounded(col, digits: int = 1) -> Column:
    """Aggregate: mean of an integral column rounded half away from zero."""
    scale = 10 ** digits
    total = F.sum(_c(col).cast("decimal(38,0)"))
    return round_div(total * scale, F.count(_c(col))).cast("double") / scale


def pct_rounded(num: Column, den: Column, digits: int = 1) -> Column:
    """100 * num / den rounded half away from zero; null when den is 0 or null."""
    scale = 10 ** digits
    return round_div(_c(num).cast("decimal(38,0)") * (100 * scale), den).cast("double") / scale


def exact_mean_money(col) -> Column:
    """Aggregate: unrounded mean of a money column, from an exact cent sum."""
    return sum_cents(col).cast("double") / F.count(_c(col)) / 100


def exact_mean(col) -> Column:
    """Aggregate: unrounded mean of an integral column, from an exact sum."""
    return F.sum(_c(col).cast("decimal(38,0)")).cast("double") / F.count(_c(col))

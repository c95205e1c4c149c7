"""Repeatable random draws as column expressions.

A draw is a pure function of (seed, column name, row id): the first 52 bits
of ``md5('seed:name:id')`` scaled into (0, 1).  Unlike ``rand(seed)`` it does
not depend on how rows are split into partitions, so generated tables are the
same at any parallelism.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)


def uniform(seed: int, name: str, row_id) -> Column:
    """U(0, 1), strictly inside the interval."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(name), rid.cast("string")))
    return (F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") + 0.5) / _TWO_52


def randint(seed: int, name: str, row_id, low: int, high: int) -> Column:
    """Uniform integer in [low, high], both ends included."""
    return (F.lit(low) + F.floor(uniform(seed, name, row_id) * (high - low + 1))).cast("long")


def between(seed: int, name: str, row_id, low: float, high: float) -> Column:
    """Uniform real in (low, high)."""
    return F.lit(low) + uniform(seed, name, row_id) * (high - low)


def choice(seed: int, name: str, row_id, values: list) -> Column:
    """Uniform pick from a list, with replacement."""
    idx = F.floor(uniform(seed, name, row_id) * len(values)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def weighted(seed: int, name: str, row_id, values: list, weights: list[float]) -> Column:
    """Pick by cumulative weights."""
    u = uniform(seed, name, row_id)
    expr, acc = None, 0.0
    for value, w in zip(values[:-1], weights[:-1]):
        acc += w
        expr = F.when(u < acc, value) if expr is None else expr.when(u < acc, value)
    return expr.otherwise(values[-1]) if expr is not None else F.lit(values[-1])


def normal(seed: int, name: str, row_id, mean: float, sd: float) -> Column:
    """Normal draw by the Box-Muller transform of two uniforms."""
    u1 = uniform(seed, f"{name}.1", row_id)
    u2 = uniform(seed, f"{name}.2", row_id)
    z = F.sqrt(F.log(u1) * -2.0) * F.cos(u2 * (2 * math.pi))
    return F.lit(mean) + z * sd


def round_half_up(col: Column, digits: int) -> Column:
    """floor(x * 10^d + 0.5) / 10^d, the same in every engine."""
    scale = 10 ** digits
    return F.floor(col * scale + 0.5) / scale

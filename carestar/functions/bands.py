"""Classification rules: age bands, payment benchmark bands, payer names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands by upper bound (exclusive); anything else, a null age included, is 75+.
AGE_BANDS = [(30, "18-29"), (45, "30-44"), (60, "45-59"), (75, "60-74")]
OLDEST_BAND = "75+"

# National payment benchmark and the factor below it that counts as Below.
BENCHMARK = 22000.0
BELOW_FACTOR = 0.85

# The four canonical payer names.
PAYERS = ["Medicare", "Medicaid", "Private Insurance", "Self-Pay"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def age_group(col) -> Column:
    """Age band text.  A null age fails every comparison and lands in 75+;
    ages under 18 land in 18-29."""
    age = _c(col)
    expr = None
    for bound, label in AGE_BANDS:
        expr = F.when(age < bound, label) if expr is None else expr.when(age < bound, label)
    return expr.otherwise(OLDEST_BAND)


def benchmark_band(col, benchmark: float = BENCHMARK, factor: float = BELOW_FACTOR) -> Column:
    """Above when the payment exceeds the benchmark, Below when under
    benchmark * factor, otherwise Same (both limits and a null payment are Same)."""
    pay = _c(col)
    low = round(benchmark * factor, 10)
    return (F.when(pay > F.lit(benchmark), "Above")
             .when(pay < F.lit(low), "Below")
             .otherwise("Same"))


def canonical_payer(col) -> Column:
    """Canonical payer name of a stored spelling: trimmed, inner runs of spaces
    collapsed and case ignored; 'Self Pay' also means Self-Pay.  Null when no
    canonical name matches or the value is null."""
    norm = F.lower(F.regexp_replace(F.trim(_c(col)), " +", " "))
    expr = None
    for name in PAYERS:
        cond = norm == name.lower()
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.when(norm == "self pay", "Self-Pay")

"""Approximate and sampled answers for very large claim volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.calendar import date_from_key, month_start
from carestar.operators.sketches import (approx_distinct, approx_quantiles, bernoulli_sample, distinct_in_periods,
                                         distinct_sketches, heavy_hitters)
from carestar.operators.versions import current_claims
from carestar.plans.star import STAR_SQL, Star, load_star
from carestar.session import stored
from carestar.sources.raw import read_raw


def approx_distinct_patients_per_hospital(star: Star) -> DataFrame:
    f = (star.fact_claims.join(star.dim_hospitals.select("hospital_key", "provider_id"), "hospital_key")
         .join(star.dim_patients.select("patient_key", "patient_id"), "patient_key"))
    return approx_distinct(f, ["provider_id"], "patient_id", "patients_est").select(
        "provider_id", "patients_est", "claims")


def approx_distinct_patients_per_hospital_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_patients_per_hospital(load_star(spark, folder))


def distinct_patients_any_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """Different patients that each state admitted in any range of months, from one stored summary per state and
    month: state, first_month, last_month, patients_est."""
    star = load_star(spark, folder)
    admitted = (star.fact_claims.join(star.dim_hospitals.select("hospital_key", "state"), "hospital_key")
                .join(star.dim_patients.select("patient_key", "patient_id"), "patient_key")
                .select("state", month_start(date_from_key("admit_date_key")).alias("month"), "patient_id"))
    return distinct_in_periods(stored(distinct_sketches(admitted, ["state", "month"], "patient_id"), "patient-sketches"),
                               "state", "month", "patients_est")


def approx_payment_quantiles(star: Star) -> DataFrame:
    return approx_quantiles(star.fact_claims, ["payer_type"], "avg_payment",
                            {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99})


def approx_payment_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_payment_quantiles(load_star(spark, folder))


def heavy_hitter_providers(claims: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Providers with at least ``min_share`` of all claim rows."""
    return heavy_hitters(claims, "provider_id", min_share).select("provider_id", "claims_est")


def heavy_hitter_providers_job(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitter_providers(read_raw(spark, folder, "claims"))


def stratified_claim_sample(current: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of current claims in every payer stratum.  Each claim
    is an independent draw keyed by claim_id, so every stratum (null payer
    included) is sampled at the same rate without per-stratum counting."""
    return bernoulli_sample(current, "claim_id", fraction, seed).select(
        "claim_id", "payer_type", "avg_payment", "received_at")


def stratified_claim_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_claim_sample(current_claims(read_raw(spark, folder, "claims")))


STRATIFIED_CLAIM_SAMPLE_SQL = """
WITH cur AS (
  SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) = 1
)
SELECT claim_id, payer_type, avg_payment, received_at FROM cur
WHERE ((CAST(('0x' || substr(md5('42:sample:' || claim_id), 1, 8)) AS UBIGINT)) + 0.5) / 4294967296.0 < 0.01
"""

HEAVY_HITTER_PROVIDERS_SQL = """
WITH c AS (SELECT provider_id, count(*) AS claims_est FROM claims WHERE provider_id IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE claims_est >= 0.01 * (SELECT sum(claims_est) FROM c)
"""

# Exact numbers, which the estimates come within 5 % of.
DISTINCT_PATIENTS_IN_PERIODS_SQL = STAR_SQL + """
, a AS (
  SELECT h.state, date_trunc('month', d.full_date)::DATE AS month, p.patient_id FROM fact_claims f JOIN dim_hospitals h USING (hospital_key)
  JOIN dim_patients p USING (patient_key) JOIN dim_date d ON f.admit_date_key = d.date_key GROUP BY ALL
),
m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM a)
SELECT s.state, x.month AS first_month, y.month AS last_month, count(DISTINCT a.patient_id) AS patients
FROM (SELECT DISTINCT state FROM a) s JOIN m x ON true JOIN m y ON x.month <= y.month
LEFT JOIN a ON a.state = s.state AND a.month BETWEEN x.month AND y.month GROUP BY ALL
"""

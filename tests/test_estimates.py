"""Approximate answers stay within their stated bounds of the exact ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from carestar.operators.sketches import distinct_in_periods, distinct_sketches
from carestar.operators.versions import current_claims
from carestar.plans import analytics, estimates
from carestar.plans.star import load_star
from carestar.sources.raw import read_raw
from tests import oracle


@pytest.fixture(scope="module")
def star(spark, sf01):
    return load_star(spark, sf01)


def test_distinct_patient_estimate_within_five_percent(star):
    exact = {r.provider_id: (r.patients, r.claims) for r in analytics.distinct_patients_per_hospital(star).collect()}
    approx = {r.provider_id: (r.patients_est, r.claims) for r in
              estimates.approx_distinct_patients_per_hospital(star).collect()}
    assert exact.keys() == approx.keys()
    for pid, (p, c) in exact.items():
        assert approx[pid][1] == c
        assert abs(approx[pid][0] - p) <= 0.05 * p


def test_quantiles_within_one_percent_of_rank(star):
    fact = star.fact_claims.where(F.col("avg_payment").isNotNull()).select("payer_type", "avg_payment").toPandas()
    for r in estimates.approx_payment_quantiles(star).collect():
        vals = sorted(fact[fact.payer_type == r.payer_type].avg_payment if r.payer_type is not None
                      else fact[fact.payer_type.isna()].avg_payment)
        n = len(vals)
        assert r.payments == n
        for q, v in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            got = getattr(r, q)
            assert got in vals
            target = math.ceil(v * n)
            lo = vals.index(got) + 1
            hi = n - vals[::-1].index(got)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf01):
    claims = read_raw(spark, sf01, "claims")
    counts = claims.where(F.col("provider_id").isNotNull()).groupBy("provider_id").count().toPandas()
    n = counts["count"].sum()
    got = {r.provider_id: r.claims_est for r in estimates.heavy_hitter_providers(claims).collect()}
    for _, row in counts.iterrows():
        if row["count"] >= 0.01 * n:
            assert row.provider_id in got
        if row["count"] < 0.005 * n:
            assert row.provider_id not in got
        if row.provider_id in got:
            assert abs(got[row.provider_id] - row["count"]) <= 0.001 * n


def test_sample_is_repeatable_and_sized(spark, sf01):
    cur = current_claims(read_raw(spark, sf01, "claims"))
    a = estimates.stratified_claim_sample(cur)
    b = estimates.stratified_claim_sample(cur.repartition(3))
    assert sorted(r.claim_id for r in a.collect()) == sorted(r.claim_id for r in b.collect())
    sizes = {r.payer_type: r["count"] for r in cur.groupBy("payer_type").count().collect()}
    taken = {r.payer_type: r["count"] for r in a.groupBy("payer_type").count().collect()}
    for payer, n in sizes.items():
        k = taken.get(payer, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_distinct_patients_in_every_period(spark, sf001):
    exact = {r[:3]: r[3] for r in oracle.duck_rows(sf001, estimates.DISTINCT_PATIENTS_IN_PERIODS_SQL)}
    found = {r[:3]: r[3] for r in oracle.spark_rows(estimates.distinct_patients_any_period_job(spark, sf001))}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_sketches_of_many_values_merge_within_their_error(spark):
    rows = spark.range(300_000).selectExpr("'x' AS g", "add_months(DATE '2024-01-01', CAST(id % 3 AS INT)) AS month", "CAST(id % 100000 AS STRING) AS v")
    late = spark.sql("SELECT 'y' AS g, DATE '2024-03-01' AS month, 'one' AS v")  # nothing in the first two months
    found = distinct_in_periods(distinct_sketches(rows.unionByName(late), ["g", "month"], "v"), "g", "month", "n").collect()
    assert len(found) == 12 and all(abs(r.n - 100_000) < 4000 for r in found if r.g == "x")
    assert sorted((r.first_month.month, r.last_month.month, r.n) for r in found if r.g == "y") == [
        (1, 1, 0), (1, 2, 0), (1, 3, 1), (2, 2, 0), (2, 3, 1), (3, 3, 1)]

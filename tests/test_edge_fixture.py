"""Hand-worked results on the small fixture of awkward rows."""

from __future__ import annotations

import datetime as dt

import pytest

from carestar.plans import analytics, reports
from carestar.plans.star import build_star
from tests.fixtures import raw_tables


@pytest.fixture(scope="module")
def star(spark):
    return build_star(raw_tables(spark), number_claims=True)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimension_keys_and_lookup(star):
    hk = rows(star.dim_hospitals.select("hospital_key", "provider_id", "bed_count").orderBy("hospital_key"))
    assert hk == [(1, 100001, 100), (2, 100002, 200), (3, 100003, 300), (4, 100003, 350), (5, 100003, 350)]
    fact = rows(star.fact_claims.select("claim_key", "claim_id", "hospital_key", "diagnosis_key",
                                        "avg_payment").orderBy("claim_key"))
    # The newer version of claim 1 wins; provider 100003 resolves to its latest key.
    assert fact == [(1, "CLM00000001", 1, 2, 22000.0), (2, "CLM00000002", 2, 2, 22000.01),
                    (3, "CLM00000003", 5, 1, 18700.0), (4, "CLM00000004", 5, 1, 18699.99)]


def test_quarantine_reasons(star):
    assert sorted(rows(star.quarantine.select("claim_id", "reason"))) == [
        ("CLM00000005", "unknown_provider"), ("CLM00000006", "missing_diagnosis")]


def test_age_bands(star):
    bands = dict(rows(star.dim_patients.select("patient_id", "age_group")))
    assert bands == {"PAT000001": "18-29", "PAT000002": "30-44", "PAT000003": "60-74",
                     "PAT000004": "75+", "PAT000005": "75+"}


def test_date_dimension_edges(star):
    d = {r["full_date"]: r for r in star.dim_date.collect()}
    first = d[dt.date(2022, 1, 1)]
    assert (first.date_key, first.year, first.quarter, first.month, first.month_name, first.week,
            first.day_of_week, first.day_name, first.is_weekend) == (
        20220101, 2022, 1, 1, "January", 52, 5, "Saturday", True)
    late = d[dt.date(2024, 12, 30)]
    assert (late.date_key, late.week, late.day_of_week, late.day_name, late.is_weekend) == (
        20241230, 1, 0, "Monday", False)
    assert len(d) == 7


def test_payments_by_state_rounds_half_away(star):
    assert rows(reports.payments_by_state(star)) == [("TX", 2, 22000.01, 44000.01), ("NY", 2, 18700.0, 37399.99)]


def test_payer_mix_is_a_mean_of_ratios(star):
    assert rows(reports.payer_mix(star)) == [("Medicare", 3, 20900.0, 44000.01, 37.5),
                                             ("Medicaid", 1, 18699.99, 37399.98, 50.0)]


def test_monthly_trend_and_readmissions(star):
    assert rows(reports.monthly_admit_trend(star)) == [
        (2022, 1, "January", 2, 22000.01), (2024, 2, "February", 1, 18700.0), (2024, 12, "December", 1, 18699.99)]
    assert rows(reports.readmission_by_diagnosis(star)) == [("Pneumonia", 2, 1, 50.0), ("Sepsis", 2, 1, 50.0)]


def test_efficient_hospitals_threshold_is_strict(star):
    assert rows(reports.efficient_hospitals(star)) == []
    assert rows(reports.efficient_hospitals(star, min_claims=1)) == [("Hilltop", "NY", 350, 2, 18700.0, 2.0)]


def test_month_over_month_fills_gaps(star):
    out = rows(analytics.monthly_trend_mom(star))
    assert len(out) == 36
    assert out[0] == (2022, 1, 2, 44000.01, None, None)
    assert out[1] == (2022, 2, 0, None, 2, -100.0)
    assert out[2] == (2022, 3, 0, None, 0, None)

"""Inpatients per day against counting every night, on stays made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from types import SimpleNamespace

from pyspark.sql import functions as F

from carestar.plans.stays import hospital_daily_census


def test_overlapping_stays_count_each_patient_once_a_day(spark):
    draw, start = random.Random(4), dt.date(2024, 2, 20)
    stays = []
    for _ in range(400):
        first = start + dt.timedelta(draw.randrange(40))
        stays.append((draw.choice("abc"), draw.randrange(12), first, first + dt.timedelta(draw.choice([-1, 0, 1, 2, 3, 9]))))
    nights = {(h, p, a + dt.timedelta(k)) for h, p, a, b in stays for k in range((b - a).days)}
    expected = {}
    for h, _, day in nights:
        expected[h, day] = expected.get((h, day), 0) + 1
    key = "CAST(date_format({}, 'yyyyMMdd') AS LONG) AS {}_date_key"
    fact = spark.createDataFrame(stays, "hospital_key string, patient_key long, admit date, discharge date").selectExpr(
        "hospital_key", "patient_key", key.format("admit", "admit"), key.format("discharge", "discharge"))
    hospitals = spark.createDataFrame([(h, h, 10) for h in "abc"], "hospital_key string, provider_id string, bed_count long")
    census = hospital_daily_census(SimpleNamespace(fact_claims=fact, dim_hospitals=hospitals))
    found = census.collect()
    assert {(r.provider_id, r.day): r.inpatients for r in found} == expected and len(found) == len(expected)
    # Nights are listed from the counts, not from each stay.
    assert census.where(F.col("occupancy_pct") != 10 * F.col("inpatients")).isEmpty()

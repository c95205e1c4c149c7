"""A small hand-made set of raw feeds with the awkward cases.

All names, ids and amounts are made up for the tests.  It covers a hospital
name shared by two providers, a provider with two roster versions and an
exact repeat, a leading-zero ZIP code, a missing age, ages on band limits, a
zero charge, half-cent mean ties, ISO week edges, a claim with an older
version, a claim with an unknown provider and one without a diagnosis.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from carestar import schemas
from carestar.sources.raw import RawTables

D = dt.date
UTC = dt.timezone.utc


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour, tzinfo=UTC)


HOSPITALS = [
    (100001, "Lakeside", None, "Austin", "TX", "73301", None, "Acute Care", 100, D(2020, 1, 1)),
    (100002, "Lakeside", None, "Austin", "TX", "73302", None, "Specialty", 200, D(2020, 1, 1)),
    (100003, "Hilltop", None, "Albany", "NY", "01234", None, "Acute Care", 300, D(2020, 1, 1)),
    (100003, "Hilltop", None, "Albany", "NY", "01234", None, "Acute Care", 350, D(2021, 1, 1)),
    (100003, "Hilltop", None, "Albany", "NY", "01234", None, "Acute Care", 350, D(2021, 1, 1)),
]

PATIENTS = [
    ("PAT000001", 29, "F", "Asian", "CA", "Medicare", D(2020, 1, 1)),
    ("PAT000002", 30, "M", "Black", "CA", "Medicaid", D(2020, 1, 1)),
    ("PAT000003", 74, "F", "White", "CA", "Medicare", D(2020, 1, 1)),
    ("PAT000004", 75, "M", "Other", "CA", "Self-Pay", D(2020, 1, 1)),
    ("PAT000005", None, "F", "Hispanic", "CA", "Self-Pay", D(2020, 1, 1)),
]

DIAGNOSES = [
    ("J18", "Pneumonia", "Respiratory", 4.5),
    ("A41", "Sepsis", "Infectious Disease", 8.0),
]

CLAIMS = [
    ("CLM00000001", 100001, "PAT000001", "J18", D(2022, 1, 1), D(2022, 1, 3), 2, 44000.00, 21000.00,
     "Medicare", "Same", 0, ts(1)),
    ("CLM00000001", 100001, "PAT000001", "J18", D(2022, 1, 1), D(2022, 1, 3), 2, 44000.00, 22000.00,
     "Medicare", "Same", 0, ts(2)),
    ("CLM00000002", 100002, "PAT000002", "J18", D(2022, 1, 3), D(2022, 1, 4), 1, 88000.04, 22000.01,
     "Medicare", "Above", 1, ts(2)),
    ("CLM00000003", 100003, "PAT000003", "A41", D(2024, 2, 28), D(2024, 2, 29), 1, 0.00, 18700.00,
     "Medicare", "Same", 0, ts(3)),
    ("CLM00000004", 100003, "PAT000004", "A41", D(2024, 12, 30), D(2025, 1, 2), 3, 37399.98, 18699.99,
     "Medicaid", "Below", 1, ts(4)),
    ("CLM00000005", 999999, "PAT000005", "A41", D(2024, 12, 30), D(2024, 12, 31), 1, 10000.00, 1000.00,
     "Self-Pay", "Below", 0, ts(5)),
    ("CLM00000006", 100001, "PAT000005", None, D(2024, 6, 1), D(2024, 6, 2), 1, 5000.00, 2000.00,
     "Self-Pay", "Below", 0, ts(6)),
]


def raw_tables(spark: SparkSession) -> RawTables:
    return RawTables(
        hospitals=spark.createDataFrame(HOSPITALS, schemas.HOSPITALS),
        patients=spark.createDataFrame(PATIENTS, schemas.PATIENTS),
        diagnoses=spark.createDataFrame(DIAGNOSES, schemas.DIAGNOSES),
        claims=spark.createDataFrame(CLAIMS, schemas.CLAIMS),
    )

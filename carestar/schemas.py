"""Declared schemas of the raw feeds and of the five star tables.

The star schemas are the storage definition: column names, order, types and
which columns are required (non-null).  Loaders cast and order to them and the
pre-load check counts nulls in the required columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D, DT, B, TS = (T.LongType(), T.StringType(), T.DoubleType(),
                      T.DateType(), T.BooleanType(), T.TimestampType())


def _struct(cols) -> T.StructType:
    return T.StructType([T.StructField(name, typ, nullable) for name, typ, nullable in cols])


# ---- raw feeds -------------------------------------------------------------

HOSPITALS = _struct([
    ("provider_id", L, True), ("hospital_name", S, True), ("address", S, True),
    ("city", S, True), ("state", S, True), ("zip_code", S, True), ("phone", S, True),
    ("hospital_type", S, True), ("bed_count", L, True), ("last_updated", DT, True),
])

PATIENTS = _struct([
    ("patient_id", S, True), ("age", L, True), ("gender", S, True), ("race", S, True),
    ("state", S, True), ("insurance_type", S, True), ("last_updated", DT, True),
])

DIAGNOSES = _struct([
    ("diagnosis_code", S, True), ("diagnosis_name", S, True), ("category", S, True),
    ("avg_los_days", D, True),
])

CLAIM_COLUMNS = [
    ("claim_id", S, True), ("provider_id", L, True), ("patient_id", S, True),
    ("diagnosis_code", S, True), ("admit_date", DT, True), ("discharge_date", DT, True),
    ("length_of_stay", L, True), ("covered_charges", D, True), ("avg_payment", D, True),
    ("payer_type", S, True), ("compared_to_national", S, True),
    ("readmission_flag", L, True), ("received_at", TS, True),
]
CLAIMS = _struct(CLAIM_COLUMNS)
CLAIM_FIELDS = [c[0] for c in CLAIM_COLUMNS]

CLAIM_UPDATES = _struct([("update_id", L, True), ("action", S, True)] + CLAIM_COLUMNS)

RAW = {
    "hospitals": HOSPITALS,
    "patients": PATIENTS,
    "diagnoses": DIAGNOSES,
    "claims": CLAIMS,
    "claim_updates": CLAIM_UPDATES,
}

# ---- star tables (DDL order; the flag says whether the column is required) --

DIM_HOSPITALS = _struct([
    ("hospital_key", L, False), ("provider_id", L, False), ("hospital_name", S, False),
    ("address", S, True), ("city", S, False), ("state", S, False), ("zip_code", S, True),
    ("phone", S, True), ("hospital_type", S, True), ("bed_count", L, True),
])

DIM_PATIENTS = _struct([
    ("patient_key", L, False), ("patient_id", S, False), ("age", L, True),
    ("age_group", S, True), ("gender", S, True), ("race", S, True), ("state", S, True),
    ("insurance_type", S, True),
])

DIM_DIAGNOSES = _struct([
    ("diagnosis_key", L, False), ("diagnosis_code", S, False), ("diagnosis_name", S, False),
    ("category", S, False), ("avg_los_days", D, True),
])

DIM_DATE = _struct([
    ("date_key", L, False), ("full_date", DT, False), ("year", L, False),
    ("quarter", L, False), ("month", L, False), ("month_name", S, False),
    ("week", L, False), ("day_of_week", L, False), ("day_name", S, False),
    ("is_weekend", B, False),
])

FACT_CLAIMS = _struct([
    ("claim_key", L, False), ("claim_id", S, False), ("hospital_key", L, False),
    ("patient_key", L, False), ("diagnosis_key", L, False), ("admit_date_key", L, False),
    ("discharge_date_key", L, False), ("length_of_stay", L, True),
    ("covered_charges", D, True), ("avg_payment", D, True), ("payer_type", S, True),
    ("compared_to_national", S, True), ("readmission_flag", L, True),
])

# Dimensions first: the load order, and the reverse of the drop order.
STAR = {
    "dim_hospitals": DIM_HOSPITALS,
    "dim_patients": DIM_PATIENTS,
    "dim_diagnoses": DIM_DIAGNOSES,
    "dim_date": DIM_DATE,
    "fact_claims": FACT_CLAIMS,
}

QUARANTINE = _struct([("claim_id", S, True), ("reason", S, True), ("received_at", TS, True)])


def required_columns(schema: T.StructType) -> list[str]:
    """Columns the star definition marks required (declared non-nullable)."""
    return [f.name for f in schema.fields if not f.nullable]


def as_nullable(schema: T.StructType) -> T.StructType:
    """Same columns, all nullable: Parquet tables store the required flag only as
    metadata, so the check of required columns is done before the write."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])

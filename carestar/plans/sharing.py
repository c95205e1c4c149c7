"""Claims for use outside the team: no direct identifiers, no rare personal profiles."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.keys import splittable
from carestar.plans.star import STAR_SQL, Star, load_star

PROFILE = ["age_group", "gender", "race", "state"]


def keyed_token(value: str, secret: str) -> Column:
    """A token that is equal for equal values and can't be derived without the secret."""
    inner = F.sha2(F.concat(F.lit(secret), F.col(value)), 256)
    return F.sha2(F.concat(F.lit(secret), inner), 256)


def anonymised_claims(star: Star, secret: str, k: int = 11) -> DataFrame:
    """Every fact row with a token for its patient, the year of admission and no other identifier.

    The patient's age band, gender, race and state are kept only if at least ``k`` patients
    with claims share all four (missing values being values too); else all four are null.
    """
    treated = star.fact_claims.select("patient_key").distinct()
    patients = star.dim_patients.join(treated, "patient_key").select("patient_key", "patient_id", *PROFILE)
    common = splittable(patients.groupBy(*PROFILE).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k))
    common = common.select(*[F.col(c).alias(f"_{c}") for c in PROFILE], F.lit(True).alias("shared"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PROFILE]
    masked = patients.join(common, same, "left").select(
        "patient_key", keyed_token("patient_id", secret).alias("patient_token"),
        *[F.when(F.col("shared"), F.col(c)).alias(c) for c in PROFILE])
    codes = F.broadcast(star.dim_diagnoses.select("diagnosis_key", "diagnosis_code"))
    return star.fact_claims.join(codes, "diagnosis_key").join(splittable(masked), "patient_key").select(
        "patient_token", *PROFILE, (F.col("admit_date_key") / 10000).cast("int").alias("admit_year"), "diagnosis_code",
        "length_of_stay", "payer_type", "avg_payment", "readmission_flag")


def anonymised_claims_extract_job(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """The extract of the feeds in ``folder``.  Without a ``secret`` a new one is drawn and forgotten, so
    the tokens of two extracts can't be matched."""
    return anonymised_claims(load_star(spark, folder), secret or secrets.token_hex(32))


# :secret stands for the quoted secret.
ANONYMISED_CLAIMS_SQL = STAR_SQL + """
, p AS (SELECT * FROM dim_patients WHERE patient_key IN (SELECT patient_key FROM fact_claims)),
s AS (SELECT patient_key, patient_id, age_group, gender, race, state,
             count(*) OVER (PARTITION BY age_group, gender, race, state) >= 11 AS shared FROM p)
SELECT sha256(:secret || sha256(:secret || patient_id)) AS patient_token, CASE WHEN shared THEN age_group END AS age_group,
       CASE WHEN shared THEN gender END AS gender, CASE WHEN shared THEN race END AS race,
       CASE WHEN shared THEN state END AS state, CAST(admit_date_key // 10000 AS INTEGER) AS admit_year, diagnosis_code,
       length_of_stay, payer_type, avg_payment, readmission_flag
FROM fact_claims JOIN s USING (patient_key) JOIN dim_diagnoses USING (diagnosis_key)
"""

"""Jobs that expose the star's building blocks one at a time.

Dimensions, the fact and the quarantine as the refresh builds them, plus the
row-level rules they use: surrogate numbering, key lookup, age band,
benchmark band, date keys and the latest version of each claim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import schemas
from carestar.functions.bands import age_group, benchmark_band
from carestar.functions.calendar import date_key
from carestar.operators.keys import lookup_key, number_rows
from carestar.operators.versions import current_claims
from carestar.plans import star as star_model
from carestar.plans.star import STAR_SQL, load_star
from carestar.session import fresh_folder
from carestar.sources import catalog
from carestar.sources.raw import read_raw


def dim_hospitals_job(spark: SparkSession, folder: str) -> DataFrame:
    return star_model.build_dim_hospitals(read_raw(spark, folder, "hospitals"))


def dim_patients_job(spark: SparkSession, folder: str) -> DataFrame:
    return star_model.build_dim_patients(read_raw(spark, folder, "patients"))


def dim_diagnoses_job(spark: SparkSession, folder: str) -> DataFrame:
    return star_model.build_dim_diagnoses(read_raw(spark, folder, "diagnoses"))


def dim_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).dim_date


def fact_claims_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder, number_claims=True).fact_claims


def split_current_claims(spark: SparkSession, star, namespace: str) -> DataFrame:
    """Write the loadable current claims and the rejected ones (with their
    reason) to two tables in ``namespace``, in one pass over the claims; returns
    the stored rejections."""
    catalog.create_namespace(spark, namespace)
    for name, schema in (("claims_loadable", schemas.CLAIMS), ("claims_quarantine", schemas.QUARANTINE)):
        catalog.create_table(spark, f"`{namespace}`.`{name}`", schema)
    catalog.overwrite_parts(star.resolved.withColumn("rejected", F.col("reason").isNotNull().cast("int")), "rejected", {
        0: (f"`{namespace}`.`claims_loadable`", schemas.CLAIMS), 1: (f"`{namespace}`.`claims_quarantine`", schemas.QUARANTINE)})
    return spark.table(f"`{namespace}`.`claims_quarantine`")


def claims_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current claims that cannot be loaded, with the first rule each breaks,
    as stored next to the loadable claims."""
    namespace = "carestar_split"
    catalog.create_namespace(spark, namespace, fresh_folder(spark, "ns-split"))
    return split_current_claims(spark, load_star(spark, folder), namespace)


def claims_latest_version_job(spark: SparkSession, folder: str) -> DataFrame:
    return current_claims(read_raw(spark, folder, "claims"))


def surrogate_key(claims: DataFrame) -> DataFrame:
    """Every claim row numbered 1..N by claim_id, then received_at."""
    return number_rows(claims.select("claim_id", "received_at"), ["claim_id", "received_at"], "row_key")


def surrogate_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return surrogate_key(read_raw(spark, folder, "claims"))


def key_lookup(claims: DataFrame, dim_h: DataFrame) -> DataFrame:
    """Each claim row with the hospital key of its provider (latest roster row
    wins, a miss gives null); the row count never changes."""
    rows = claims.select("claim_id", "received_at", "provider_id")
    return lookup_key(rows, dim_h, "provider_id", "hospital_key", hot=True).select(
        "claim_id", "received_at", "provider_id", "hospital_key")


def key_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    dim_h = star_model.build_dim_hospitals(read_raw(spark, folder, "hospitals"))
    return key_lookup(read_raw(spark, folder, "claims"), dim_h)


def age_band_job(spark: SparkSession, folder: str) -> DataFrame:
    patients = read_raw(spark, folder, "patients")
    return patients.select("patient_id", "last_updated", "age", age_group("age").alias("age_group"))


def benchmark_band_job(spark: SparkSession, folder: str) -> DataFrame:
    cur = current_claims(read_raw(spark, folder, "claims"))
    return cur.select("claim_id", "avg_payment", benchmark_band("avg_payment").alias("band"),
                      F.col("compared_to_national").alias("reported"))


def date_key_job(spark: SparkSession, folder: str) -> DataFrame:
    cur = current_claims(read_raw(spark, folder, "claims"))
    return cur.select("claim_id", date_key("admit_date").alias("admit_date_key"),
                      date_key("discharge_date").alias("discharge_date_key"))


# ---- reference SQL (DuckDB) -------------------------------------------------

CURRENT_CLAIMS_SQL = """
WITH cur AS (
  SELECT * FROM claims
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) = 1
)
"""

DIM_HOSPITALS_SQL = STAR_SQL + "SELECT * FROM dim_hospitals"
DIM_PATIENTS_SQL = STAR_SQL + "SELECT * FROM dim_patients"
DIM_DIAGNOSES_SQL = STAR_SQL + "SELECT * FROM dim_diagnoses"
DIM_DATE_SQL = STAR_SQL + "SELECT * FROM dim_date"
FACT_CLAIMS_SQL = STAR_SQL + "SELECT * FROM fact_claims"
CLAIMS_QUARANTINE_SQL = STAR_SQL + "SELECT claim_id, reason, received_at FROM resolved WHERE reason IS NOT NULL"
CLAIMS_LATEST_VERSION_SQL = CURRENT_CLAIMS_SQL + "SELECT * FROM cur"

SURROGATE_KEY_SQL = """
SELECT row_number() OVER (ORDER BY claim_id, received_at) AS row_key, claim_id, received_at FROM claims
"""

KEY_LOOKUP_SQL = STAR_SQL + """
SELECT c.claim_id, c.received_at, c.provider_id, hk.hospital_key
FROM claims c LEFT JOIN hk ON c.provider_id = hk.provider_id
"""

AGE_BAND_SQL = """
SELECT patient_id, last_updated, age,
       CASE WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
            WHEN age < 75 THEN '60-74' ELSE '75+' END AS age_group
FROM patients
"""

BENCHMARK_BAND_SQL = CURRENT_CLAIMS_SQL + """
SELECT claim_id, avg_payment,
       CASE WHEN avg_payment > 22000 THEN 'Above' WHEN avg_payment < 18700 THEN 'Below' ELSE 'Same' END AS band,
       compared_to_national AS reported
FROM cur
"""

DATE_KEY_SQL = CURRENT_CLAIMS_SQL + """
SELECT claim_id,
       CAST(year(admit_date) * 10000 + month(admit_date) * 100 + day(admit_date) AS BIGINT) AS admit_date_key,
       CAST(year(discharge_date) * 10000 + month(discharge_date) * 100 + day(discharge_date) AS BIGINT) AS discharge_date_key
FROM cur
"""

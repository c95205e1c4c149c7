"""Versioned data: provider history, as-of lookups and the adjustment merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar import schemas
from carestar.operators.versions import (asof_attach, current_claims, latest_per_key, merge_claim_events,
                                         version_history)
from carestar.session import fresh_folder
from carestar.sources import catalog
from carestar.sources.raw import read_raw

HISTORY_ATTRIBUTES = ["hospital_name", "state", "hospital_type", "bed_count", "phone"]


def hospital_history(hospitals: DataFrame) -> DataFrame:
    """Roster as type-2 history: one version per (provider_id, last_updated)."""
    return version_history(hospitals, "provider_id", "last_updated", HISTORY_ATTRIBUTES)


def hospital_history_scd2_job(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_history(read_raw(spark, folder, "hospitals"))


def claims_hospital_asof(current: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Each current claim with the roster version valid on its admit date."""
    events = current.where(F.col("provider_id").isNotNull() & F.col("admit_date").isNotNull()).select(
        "claim_id", "provider_id", "admit_date")
    attached = asof_attach(events, hospital_history(hospitals), "provider_id", "admit_date",
                           ["bed_count", "hospital_type"])
    return attached.select("claim_id", "provider_id", "admit_date", "version_from", "bed_count",
                           "hospital_type")


def claims_hospital_asof_job(spark: SparkSession, folder: str) -> DataFrame:
    return claims_hospital_asof(current_claims(read_raw(spark, folder, "claims")),
                                read_raw(spark, folder, "hospitals"))


# The stored current-claims table: the claim columns plus the winning event's
# source (0 claim row, 1 adjustment), update_id and action.  A voided claim
# stays as a tombstone so an older event can never bring it back.
CURRENT_CLAIMS = T.StructType(schemas.CLAIMS.fields + [
    T.StructField("_source", T.IntegerType()), T.StructField("_update_id", T.LongType()),
    T.StructField("_action", T.StringType())])


def _winner_order() -> list:
    return [F.col("received_at").desc(), F.col("_source").desc(), F.col("_update_id").desc_nulls_last()]


def _as_events(claims: DataFrame | None, updates: DataFrame | None) -> DataFrame:
    parts = []
    if claims is not None:
        parts.append(claims.select(*schemas.CLAIM_FIELDS, F.lit(0).alias("_source"),
                                   F.lit(None).cast("long").alias("_update_id"), F.lit("upsert").alias("_action")))
    if updates is not None:
        parts.append(updates.select(*schemas.CLAIM_FIELDS, F.lit(1).alias("_source"),
                                    F.col("update_id").alias("_update_id"), F.col("action").alias("_action")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_into_current(spark: SparkSession, table: str, claims: DataFrame | None = None,
                       updates: DataFrame | None = None) -> int:
    """Upsert claim rows and adjustments into the stored current-claims table.

    Only claims named by the new events are recomputed: their stored row and
    the new events compete, the latest received event winning (adjustments
    over claim rows on equal times, then the larger update_id).  The new rows
    go to a new folder before the table is switched to it; returns the number
    of live claims.
    Applying the same events again leaves the table unchanged.
    """
    events = _as_events(claims, updates)
    stored = spark.table(table)
    touched = events.select("claim_id").distinct()
    contenders = stored.join(touched, "claim_id", "left_semi").unionByName(events)
    winners = latest_per_key(contenders, "claim_id", _winner_order())
    merged = stored.join(touched, "claim_id", "left_anti").unionByName(winners)
    catalog.overwrite_table(merged, table, CURRENT_CLAIMS, check=False)
    return spark.table(table).where(F.col("_action") != "void").count()


def live_claims(spark: SparkSession, table: str) -> DataFrame:
    """The current claims held in the stored table, voided claims left out."""
    return spark.table(table).where(F.col("_action") != "void").select(*schemas.CLAIM_FIELDS)


def claim_updates_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the claim feed into a stored current-claims table, then apply the
    adjustment feed twice (the second pass must change nothing)."""
    namespace = "carestar_current"
    catalog.create_namespace(spark, namespace, fresh_folder(spark, "ns-current"))
    table = f"`{namespace}`.`current_claims`"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    catalog.create_table(spark, table, CURRENT_CLAIMS)
    merge_into_current(spark, table, claims=read_raw(spark, folder, "claims"))
    updates = read_raw(spark, folder, "claim_updates")
    first = merge_into_current(spark, table, updates=updates)
    second = merge_into_current(spark, table, updates=updates)
    if first != second:
        raise RuntimeError("reapplying the same adjustments changed the table")
    return live_claims(spark, table)


def merged_claims(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """The same merge computed in one pass, without a stored table."""
    return merge_claim_events(claims, updates, schemas.CLAIM_FIELDS)


HOSPITAL_HISTORY_SCD2_SQL = """
WITH v AS (SELECT DISTINCT ON (provider_id, last_updated) * FROM hospitals)
SELECT provider_id, last_updated AS valid_from,
       lead(last_updated) OVER (PARTITION BY provider_id ORDER BY last_updated) AS valid_to,
       lead(last_updated) OVER (PARTITION BY provider_id ORDER BY last_updated) IS NULL AS is_current,
       hospital_name, state, hospital_type, bed_count, phone
FROM v
"""

CLAIMS_HOSPITAL_ASOF_SQL = """
WITH cur AS (
  SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) = 1
),
v AS (SELECT DISTINCT ON (provider_id, last_updated) provider_id, last_updated, bed_count, hospital_type FROM hospitals),
pick AS (
  SELECT c.claim_id, max(v.last_updated) AS version_from
  FROM cur c JOIN v ON v.provider_id = c.provider_id AND v.last_updated <= c.admit_date
  GROUP BY c.claim_id
)
SELECT c.claim_id, c.provider_id, c.admit_date, p.version_from, v.bed_count, v.hospital_type
FROM cur c LEFT JOIN pick p ON c.claim_id = p.claim_id
LEFT JOIN v ON v.provider_id = c.provider_id AND v.last_updated = p.version_from
WHERE c.provider_id IS NOT NULL AND c.admit_date IS NOT NULL
"""

CLAIM_UPDATES_MERGE_SQL = """
WITH ev AS (
  SELECT claim_id, provider_id, patient_id, diagnosis_code, admit_date, discharge_date, length_of_stay,
         covered_charges, avg_payment, payer_type, compared_to_national, readmission_flag, received_at,
         0 AS src, NULL::BIGINT AS uid, 'upsert' AS action FROM claims
  UNION ALL
  SELECT claim_id, provider_id, patient_id, diagnosis_code, admit_date, discharge_date, length_of_stay,
         covered_charges, avg_payment, payer_type, compared_to_national, readmission_flag, received_at,
         1, update_id, action FROM claim_updates
),
w AS (
  SELECT * FROM ev
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC, src DESC, uid DESC NULLS LAST) = 1
)
SELECT claim_id, provider_id, patient_id, diagnosis_code, admit_date, discharge_date, length_of_stay,
       covered_charges, avg_payment, payer_type, compared_to_national, readmission_flag, received_at
FROM w WHERE action <> 'void'
"""

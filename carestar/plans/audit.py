"""Proof that a refresh stored a sound star and lost no claim row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar import schemas
from carestar.functions import money
from carestar.plans.refresh import full_refresh, job_namespace, stored_star
from carestar.plans.star import STAR_SQL, Star
from carestar.sources.raw import RawTables

#: Where a row of the claim feed can end up: the rejections in the order in which they are tested.
STAGES = ["repeated", "superseded", "missing_provider", "unknown_provider", "missing_patient", "unknown_patient",
          "missing_diagnosis", "unknown_diagnosis", "missing_admit_date", "missing_discharge_date", "loaded"]
#: Fact columns and the dimension column that each must be found in.
REFERENCES = {"hospital_key": ("dim_hospitals", "hospital_key"), "patient_key": ("dim_patients", "patient_key"),
              "diagnosis_key": ("dim_diagnoses", "diagnosis_key"), "admit_date_key": ("dim_date", "date_key"),
              "discharge_date_key": ("dim_date", "date_key")}


class AuditError(ValueError):
    """The stored star is not sound, or doesn't add up to the claim feed."""


def check_star(star: Star) -> None:
    """Raise AuditError unless all tables have their declared columns, unique keys and no dangling reference."""
    tables, faults = star.tables(), []
    for name, table in tables.items():
        declared = [(f.name, f.dataType) for f in schemas.STAR[name]]
        if [(f.name, f.dataType) for f in table.schema] != declared:
            faults.append(f"{name}: columns differ from their definition")
        key = declared[0][0]
        if not table.groupBy(key).count().where("count > 1").isEmpty():
            faults.append(f"{name}: {key} is not unique")
    for column, (name, key) in REFERENCES.items():
        used = tables["fact_claims"].select(F.col(column).alias(key)).distinct()
        if not used.join(tables[name], key, "left_anti").isEmpty():
            faults.append(f"fact_claims: {column} without a row in {name}")
    if faults:
        raise AuditError("; ".join(faults))


def claim_fates(claims: DataFrame, quarantine: DataFrame) -> DataFrame:
    """stage, n (rows) and cents of all rows of the feed that were repeated, superseded or rejected.

    Feed and quarantine are dealt by claim once, and all that follows stays within a claim."""
    feed = claims.select("claim_id", "received_at", money.cents("avg_payment").alias("cents"), F.lit(1).alias("n"),
                         F.lit(None).cast("string").alias("reason"))
    rejected = quarantine.where("claim_id IS NOT NULL AND received_at IS NOT NULL").select(
        "claim_id", "received_at", F.lit(None).cast("long").alias("cents"), F.lit(0).alias("n"), "reason")
    versions = (feed.unionByName(rejected).repartition("claim_id").groupBy("claim_id", "received_at")
                .agg(F.sum("n").alias("n"), F.coalesce(F.max("cents"), F.lit(0)).cast("decimal(38,0)").alias("cents"),
                     F.max("reason").alias("reason")).where("n > 0"))
    versions = versions.withColumn("old", F.col("received_at") < F.max("received_at").over(Window.partitionBy("claim_id")))
    one, more = F.lit(1).cast("long"), F.col("n") - 1
    fates = [(F.lit("repeated"), more, (F.col("cents") * more).cast("decimal(38,0)")),
             (F.when(F.col("old"), "superseded"), one, F.col("cents")), (F.col("reason"), one, F.col("cents"))]
    return versions.select(F.inline(F.array(*(F.struct(stage.alias("stage"), n.alias("n"), cents.alias("cents"))
                                              for stage, n, cents in fates)))).where("stage IS NOT NULL AND n > 0")


def account_for_claims(claims: DataFrame, star: Star) -> DataFrame:
    """stage, rows, total_payment: all rows of the feed (``received``), and what became of them."""
    cents = F.coalesce(money.cents("avg_payment"), F.lit(0)).cast("decimal(38,0)")
    parts = [claims.select(F.lit("received").alias("stage"), F.lit(1).alias("n"), cents.alias("cents")),
             claim_fates(claims, star.quarantine), star.fact_claims.select(F.lit("loaded"), F.lit(1), cents)]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.union(part)
    found = {r["stage"]: (int(r["n"]), int(r["cents"])) for r in
             stacked.groupBy("stage").agg(F.sum("n").alias("n"), F.sum("cents").alias("cents")).collect()}
    rows = {stage: found.get(stage, (0, 0)) for stage in ["received", *STAGES]}
    for k, what in enumerate(("rows", "payments")):
        if rows["received"][k] != sum(rows[stage][k] for stage in STAGES):
            raise AuditError(f"{what} of the claim feed and of the stored star don't balance: {rows}")
    return claims.sparkSession.createDataFrame([(stage, n, total / 100) for stage, (n, total) in rows.items()],
                                               "stage string, rows bigint, total_payment double")


def star_load_audit(spark: SparkSession, raw: RawTables, namespace: str) -> DataFrame:
    """Refresh the star in ``namespace``, check it, and account for every row of the claim feed."""
    full_refresh(spark, raw, namespace)
    star = stored_star(spark, namespace)
    check_star(star)
    return account_for_claims(raw.claims, star)


def star_load_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return star_load_audit(spark, RawTables.load(spark, folder), job_namespace(spark, "audit"))


STAR_LOAD_AUDIT_SQL = STAR_SQL + """
, once AS (SELECT DISTINCT ON (claim_id, received_at) * FROM claims),
parts AS (
  SELECT 'received' AS stage, avg_payment AS pay, 1 AS n FROM claims
  UNION ALL SELECT 'repeated', avg_payment, 1 FROM
    (SELECT *, row_number() OVER (PARTITION BY claim_id, received_at) AS k FROM claims) WHERE k > 1
  UNION ALL SELECT 'superseded', avg_payment, 1 FROM
    (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) AS k FROM once) WHERE k > 1
  UNION ALL SELECT coalesce(reason, 'loaded'), avg_payment, 1 FROM resolved
  UNION ALL SELECT unnest(['repeated', 'superseded', 'missing_provider', 'unknown_provider', 'missing_patient', 'unknown_patient',
    'missing_diagnosis', 'unknown_diagnosis', 'missing_admit_date', 'missing_discharge_date', 'loaded']), NULL, 0
)
SELECT stage, CAST(sum(n) AS BIGINT) AS rows, CAST(coalesce(sum(CAST(round(pay * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_payment
FROM parts GROUP BY stage
"""

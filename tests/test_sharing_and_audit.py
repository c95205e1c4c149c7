"""Anonymised extracts, audits of the stored star, and a star loaded from generated feeds."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from carestar.functions.calendar import date_key
from carestar.plans import audit, refresh, sharing
from carestar.plans.star import load_star
from carestar.session import fresh_folder
from carestar.sources import catalog
from carestar.sources.raw import RawTables, read_raw_csv
from tests import oracle
from tests.fixtures import raw_tables


def _namespace(spark) -> str:
    name = f"t_audit_{uuid.uuid4().hex[:8]}"
    catalog.create_namespace(spark, name, fresh_folder(spark, "ns-audit"))
    return name


def test_extract_masks_rare_profiles(spark, sf001):
    # The secret is made up for the test.
    extract = sharing.anonymised_claims(load_star(spark, sf001), "made-up")
    oracle.check(extract, sf001, sharing.ANONYMISED_CLAIMS_SQL.replace(":secret", "'made-up'"))


def test_audit_finds_lost_and_dangling_rows(spark):
    name, raw = _namespace(spark), raw_tables(spark)
    rows = {r["stage"]: r["rows"] for r in audit.star_load_audit(spark, raw, name).collect()}
    assert len(rows) == 12
    assert {s: n for s, n in rows.items() if n} == {
        "received": 7, "superseded": 1, "unknown_provider": 1, "missing_diagnosis": 1, "loaded": 4}
    star = refresh.stored_star(spark, name)
    star.dim_patients = star.dim_patients.where("patient_id != 'PAT000001'")
    with pytest.raises(audit.AuditError, match="patient_key without a row"):
        audit.check_star(star)
    star.fact_claims = star.fact_claims.where("claim_key > 1")
    with pytest.raises(audit.AuditError, match="balance"):
        audit.account_for_claims(raw.claims, star)


def test_claims_are_dealt_once_to_find_what_became_of_them(spark):
    # Claims made up for the test: a twice-sent version, an old one, and a rejected claim.
    claims = spark.sql("""SELECT * FROM VALUES ('a', 1, 5.25D), ('a', 2, 7D), ('a', 2, 7D), ('b', 1, 3D), ('c', 4, NULL), ('d', NULL, 2D)
                          AS t(claim_id, day, avg_payment)""").withColumn("received_at", F.timestamp_seconds(F.col("day") * 86400))
    rejected = claims.where("claim_id IN ('b', 'd')").select("claim_id", F.lit("unknown_patient").alias("reason"), "received_at")
    found = audit.claim_fates(claims, rejected)
    assert sorted(tuple(r) for r in found.collect()) == [("repeated", 1, 700), ("superseded", 1, 525), ("unknown_patient", 1, 300)]
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning") == 1


def test_star_from_generated_files(spark):
    folder, name = fresh_folder(spark, "feeds"), _namespace(spark)
    rows = refresh.load_generated_star(spark, raw_tables(spark), folder, name, hospitals=20, patients=50, claims=300)
    claims = read_raw_csv(spark, folder, "claims").withColumns(
        {"admit_date_key": date_key("admit_date"), "discharge_date_key": date_key("discharge_date")})
    shared = [c for c in rows.columns if c in claims.columns]
    assert len(shared) == 12
    assert rows.count() == 300
    assert rows.select(*shared).exceptAll(claims.select(*shared)).isEmpty()
    assert rows.where(F.col("claim_id") != F.format_string("CLM%08d", "claim_key")).isEmpty()
    assert refresh.stored_star(spark, name).quarantine.isEmpty()

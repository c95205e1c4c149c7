"""Stored star: refresh, reruns, refused loads, overwrites, CSV exchange, DDL, increments."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from carestar import schemas
from carestar.plans import model, refresh
from carestar.plans.star import build_analysis_star
from carestar.session import fresh_folder
from carestar.sources import catalog
from carestar.sources.csv import read_csv, write_csv
from carestar.sources.raw import RawTables, read_raw
from tests.fixtures import raw_tables


def _ns(spark, label):
    name = f"t_{label}_{uuid.uuid4().hex[:8]}"
    catalog.create_namespace(spark, name, fresh_folder(spark, f"ns-{label}"))
    return name


def _table_rows(spark, ns, name):
    return sorted(tuple(r) for r in spark.table(f"`{ns}`.`{name}`").collect())


def test_refresh_is_repeatable(spark, sf001):
    ns = _ns(spark, "refresh")
    raw = RawTables.load(spark, sf001)
    first = dict(tuple(r) for r in refresh.full_refresh(spark, raw, ns).collect())
    snapshot = {t: _table_rows(spark, ns, t) for t in schemas.STAR}
    second = dict(tuple(r) for r in refresh.full_refresh(spark, raw, ns).collect())
    assert first == second
    assert {t: _table_rows(spark, ns, t) for t in schemas.STAR} == snapshot
    distinct_claims = raw.claims.select("claim_id").distinct().count()
    assert first["fact_claims"] + first["claims_quarantine"] == distinct_claims
    assert spark.table(f"`{ns}`.`fact_claims`").schema.names == schemas.FACT_CLAIMS.names


def test_load_with_missing_required_values_is_refused(spark):
    ns = _ns(spark, "refuse")
    raw = raw_tables(spark)
    refresh.full_refresh(spark, raw, ns)
    before = {t: _table_rows(spark, ns, t) for t in schemas.STAR}
    # A roster row without a name breaks a required column of dim_hospitals.
    bad = raw.hospitals.union(spark.createDataFrame(
        [(100009, None, None, "Nowhere", "ZZ", None, None, None, None, dt.date(2020, 1, 1))], schemas.HOSPITALS))
    with pytest.raises(catalog.RequiredColumnsError):
        refresh.full_refresh(spark, RawTables(bad, raw.patients, raw.diagnoses, raw.claims), ns)
    assert {t: _table_rows(spark, ns, t) for t in schemas.STAR} == before


def test_overwrite_with_bad_types_keeps_previous_rows(spark):
    ns = _ns(spark, "overwrite")
    refresh.star_ddl(spark, ns)
    target = f"`{ns}`.`dim_diagnoses`"
    good = spark.createDataFrame([(1, "J18", "Pneumonia", "Respiratory", 4.5)], schemas.DIM_DIAGNOSES)
    assert catalog.overwrite_table(good, target, schemas.DIM_DIAGNOSES) == 1
    bad = spark.createDataFrame([("x", "J18", "Pneumonia", "Respiratory", "4.5")],
                                "diagnosis_key string, diagnosis_code string, diagnosis_name string, "
                                "category string, avg_los_days string")
    with pytest.raises(Exception):
        catalog.overwrite_table(bad, target, schemas.DIM_DIAGNOSES)
    assert [tuple(r) for r in spark.table(target).collect()] == [(1, "J18", "Pneumonia", "Respiratory", 4.5)]


def test_old_copies_of_a_table_are_removed(spark):
    ns = _ns(spark, "copies")
    refresh.star_ddl(spark, ns)
    target = f"`{ns}`.`dim_diagnoses`"
    folders = []
    for code in "ABCDE":
        row = spark.createDataFrame([(1, code, "Name", "Group", 1.0)], schemas.DIM_DIAGNOSES)
        catalog.overwrite_table(row, target, schemas.DIM_DIAGNOSES)
        folders.append(catalog.table_location(spark, target))
    assert spark.table(target).first().diagnosis_code == "E"
    assert [spark.read.parquet(f).first().diagnosis_code for f in folders[-catalog.KEPT_COPIES - 1:]] == ["C", "D", "E"]
    for gone in folders[:-catalog.KEPT_COPIES - 1]:
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            spark.read.parquet(gone)


def test_ddl_drops_a_loaded_star(spark):
    ns = _ns(spark, "ddl")
    refresh.full_refresh(spark, raw_tables(spark), ns)
    cols = refresh.star_ddl(spark, ns)
    assert cols.count() == sum(len(s.fields) for s in schemas.STAR.values())
    assert all(spark.table(f"`{ns}`.`{t}`").count() == 0 for t in schemas.STAR)
    req = {(r.table_name, r.column_name) for r in cols.where("required").collect()}
    assert ("fact_claims", "hospital_key") in req and ("dim_patients", "age") not in req


def test_csv_round_trip_keeps_every_value(spark, sf001):
    claims = read_raw(spark, sf001, "claims")
    back = refresh.raw_claims_csv_roundtrip(claims, fresh_folder(spark, "csv"))
    assert back.exceptAll(claims).count() == 0 and claims.exceptAll(back).count() == 0


def test_csv_rejects_a_header_that_does_not_match(spark):
    path = fresh_folder(spark, "csv-bad")
    df = spark.createDataFrame([("a", 1)], "claim_ref string, provider_id long")
    write_csv(df, path)
    with pytest.raises(Exception):
        read_csv(spark, path, spark.createDataFrame([], "claim_id string, provider_id long").schema).collect()


def test_csv_keeps_spaces_and_na_text(spark):
    path = fresh_folder(spark, "csv-text")
    # Made-up values: padded text, the literal NA, a quote and a comma.
    df = spark.createDataFrame([(" Medicare ", "NA"), ('say "hi", ok', None)], "a string, b string")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_partitioned_fact_reads_back_whole(spark, sf001):
    from carestar.plans.star import load_star
    fact = load_star(spark, sf001, number_claims=True).fact_claims
    path = fresh_folder(spark, "parts")
    counts = refresh.write_fact_partitioned(fact, path)
    assert counts.agg(F.sum("rows")).first()[0] == fact.count()
    back = spark.read.parquet(path).drop("admit_year", "admit_month")
    assert back.exceptAll(fact).count() == 0
    one = spark.read.parquet(path).where("admit_year = 2023 AND admit_month = 5")
    assert one.count() == fact.where("admit_date_key between 20230501 and 20230531").count() > 0
    assert "PartitionFilters: [isnotnull(admit_" in one._jdf.queryExecution().executedPlan().toString()


def test_user_sql_runs_in_namespace(spark):
    ns = _ns(spark, "sql")
    refresh.full_refresh(spark, raw_tables(spark), ns)
    out = refresh.run_star_sql(spark, "SELECT count(*) AS n FROM fact_claims WHERE avg_payment > :x", ns, {"x": 20000})
    assert out.first()["n"] == 2


def _claim(claim_id: str, received: int, diagnosis: str = "J18"):
    return {"claim_id": claim_id, "provider_id": 100001, "patient_id": "PAT1", "diagnosis_code": diagnosis,
            "admit_date": dt.date(2023, 1, 1), "discharge_date": dt.date(2023, 1, 3), "length_of_stay": 2,
            "covered_charges": 100.0, "avg_payment": 50.0, "payer_type": "Medicare", "compared_to_national": "Same",
            "readmission_flag": 0, "received_at": dt.datetime(2023, 2, received, tzinfo=dt.timezone.utc)}


def _feeds(spark, claims):
    """Made-up feeds with one hospital, patient and diagnosis."""
    hospitals = spark.createDataFrame([(100001, "A", "1 B", "C", "TX", "00001", "1", "Specialty", 10, dt.date(2020, 1, 1))],
                                      schemas.HOSPITALS)
    patients = spark.createDataFrame([("PAT1", 50, "F", "Other", "TX", "Medicare", dt.date(2020, 1, 1))], schemas.PATIENTS)
    diagnoses = spark.createDataFrame([("J18", "Pneumonia", "Respiratory", 4.0)], schemas.DIAGNOSES)
    return RawTables(hospitals, patients, diagnoses, spark.createDataFrame(claims, schemas.CLAIMS))


def test_csv_files_stay_small(spark):
    path = fresh_folder(spark, "csv-small")
    write_csv(spark.range(25).coalesce(1), path, rows_per_file=10)
    back = read_csv(spark, path, spark.range(1).schema)
    assert sorted(r.id for r in back.collect()) == list(range(25))
    assert len(back.inputFiles()) == 3


def test_claims_are_split_in_one_pass(spark):
    ns, raw = _ns(spark, "split"), raw_tables(spark)
    known = raw.claims.where("provider_id = 100001 AND diagnosis_code IS NOT NULL")
    for claims in (raw.claims, known, raw.claims, raw.claims, raw.claims):
        star = build_analysis_star(RawTables(raw.hospitals, raw.patients, raw.diagnoses, claims))
        model.split_current_claims(spark, star, ns)
        assert _table_rows(spark, ns, "claims_loadable") == sorted(tuple(r) for r in star.loadable.select(*schemas.CLAIM_FIELDS).collect())
        assert _table_rows(spark, ns, "claims_quarantine") == sorted(tuple(r) for r in star.quarantine.collect())
    assert not star.quarantine.isEmpty()
    folders = {catalog.table_location(spark, f"`{ns}`.`{name}`").rsplit("/", 1)[0] for name in ("claims_loadable", "claims_quarantine")}
    assert len(folders) == 1

"""Storage jobs: table definitions, overwrites, the full refresh, the report
pack, the partitioned fact and user SQL.

Tables live in Spark's catalog under a namespace (database).  Every write
goes through ``carestar.sources.catalog.overwrite_table``: rows are cast to
the declared schema and written to a new folder before the table is switched
to it, and required columns are checked for nulls before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carestar import schemas
from carestar.operators.keys import number_rows
from carestar.operators.versions import current_claims
from carestar.plans import reports
from carestar.plans import star as star_model
from carestar.plans.quality import required_column_nulls
from carestar.plans.star import STAR_SQL, Star
from carestar.sources import catalog, synthetic
from carestar.sources.csv import read_csv, write_csv
from carestar.sources.raw import RawTables, read_raw, read_raw_csv
from carestar.session import fresh_folder

QUARANTINE_TABLE = "claims_quarantine"
DEFAULT_NAMESPACE = "carestar"


def _t(namespace: str, name: str) -> str:
    return f"`{namespace}`.`{name}`"


def _table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    return spark.catalog.tableExists(f"`{namespace}`.`{name}`")


def ensure_star_tables(spark: SparkSession, namespace: str) -> None:
    """Create the namespace and any missing star and quarantine table."""
    catalog.create_namespace(spark, namespace)
    if spark.catalog.tableExists(_t(namespace, "fact_claims")) and spark.catalog.getTable(_t(namespace, "fact_claims")).tableType == "VIEW":
        spark.sql(f"DROP VIEW {_t(namespace, 'fact_claims')}")  # the fact of a star that took increments
    catalog.create_missing_tables(spark, namespace)
    if not _table_exists(spark, namespace, QUARANTINE_TABLE):
        spark.sql(f"CREATE TABLE {_t(namespace, QUARANTINE_TABLE)} "
                  "(claim_id STRING, reason STRING, received_at TIMESTAMP) USING parquet")


def stored_star(spark: SparkSession, namespace: str) -> Star:
    """The star as currently stored in ``namespace``."""
    t = {name: spark.table(_t(namespace, name)) for name in schemas.STAR}
    return Star(t["dim_hospitals"], t["dim_patients"], t["dim_diagnoses"], t["dim_date"], t["fact_claims"],
                spark.table(_t(namespace, QUARANTINE_TABLE)), None)


def _refuse_nulls(star: Star) -> None:
    bad = required_column_nulls(star).collect()
    if bad:
        listed = ", ".join(f"{r['table_name']}.{r['column_name']}={r['null_rows']}" for r in bad)
        raise catalog.RequiredColumnsError(f"load refused, nulls in required columns: {listed}")


def write_star(spark: SparkSession, star: Star, namespace: str) -> DataFrame:
    """Check, then replace all five star tables (dimensions first) and the
    quarantine; returns (table_name, rows_loaded)."""
    _refuse_nulls(star)
    ensure_star_tables(spark, namespace)
    counts = []
    for name, df in star.tables().items():
        counts.append((name, catalog.overwrite_table(df, _t(namespace, name), schemas.STAR[name], check=False)))
    counts.append((QUARANTINE_TABLE, catalog.overwrite_table(
        star.quarantine, _t(namespace, QUARANTINE_TABLE), schemas.QUARANTINE, check=False)))
    return spark.createDataFrame(counts, "table_name string, rows_loaded bigint")


def full_refresh(spark: SparkSession, raw: RawTables, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Rebuild the star from the raw feeds and replace every stored table.

    Deterministic: a rerun (also after a stop part-way) writes the same rows.
    """
    star = star_model.build_star(raw, number_claims=True, stable=True)
    return write_star(spark, star, namespace)


def job_namespace(spark: SparkSession, label: str) -> str:
    """A namespace for a job run, located in a fresh folder of the shared root."""
    namespace = f"carestar_{label}"
    catalog.create_namespace(spark, namespace, fresh_folder(spark, f"ns-{label}"))
    return namespace


def star_full_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    namespace = job_namespace(spark, "refresh")
    return full_refresh(spark, RawTables.load(spark, folder), namespace)


def load_generated_star(spark: SparkSession, known: RawTables, folder: str, namespace: str, hospitals: int = 200,
                        patients: int = 5000, claims: int = 20000, seed: int = 42) -> DataFrame:
    """Generate feeds that extend the ``known`` ones, write them as CSV files under ``folder``, and
    replace the star in ``namespace`` from those files alone.  Returns the stored fact with the
    natural keys of its dimensions."""
    made = {"hospitals": synthetic.generate_hospitals(spark, known.hospitals, hospitals, seed),
            "patients": synthetic.generate_patients(spark, known.patients, patients, seed),
            "diagnoses": synthetic.generate_diagnoses(known.diagnoses, seed)}
    for name, df in made.items():
        write_csv(df, f"{folder}/{name}")
    parents = [read_raw_csv(spark, folder, name) for name in made]
    write_csv(synthetic.generate_claims(spark, *parents, claims, seed), f"{folder}/claims")
    full_refresh(spark, RawTables(*parents, read_raw_csv(spark, folder, "claims")), namespace)
    star = stored_star(spark, namespace)
    named = (star.fact_claims.join(star.dim_hospitals.select("hospital_key", "provider_id"), "hospital_key")
             .join(star.dim_patients.select("patient_key", "patient_id"), "patient_key")
             .join(star.dim_diagnoses.select("diagnosis_key", "diagnosis_code"), "diagnosis_key"))
    return named.select("claim_key", "claim_id", "hospital_key", "provider_id", "patient_key", "patient_id", "diagnosis_key",
                        "diagnosis_code", "admit_date_key", "discharge_date_key", "length_of_stay", "covered_charges",
                        "avg_payment", "payer_type", "compared_to_national", "readmission_flag")


def generated_star_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_generated_star(spark, RawTables.load(spark, folder), fresh_folder(spark, "generated-feeds"),
                               job_namespace(spark, "generated"))


def star_ddl(spark: SparkSession, namespace: str) -> DataFrame:
    """Create the namespace if missing, drop the star tables (fact first) and
    define them empty; returns the stored column definitions."""
    catalog.create_namespace(spark, namespace)
    catalog.create_star_tables(spark, namespace)
    return catalog.describe_tables(spark, namespace, list(schemas.STAR))


def star_ddl_job(spark: SparkSession, folder: str) -> DataFrame:
    namespace = job_namespace(spark, "ddl")
    full_refresh(spark, RawTables.load(spark, folder), namespace)
    return star_ddl(spark, namespace)


def table_overwrite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write dim_hospitals twice into a defined table; the table keeps its
    declared schema and holds exactly the rows of the last write."""
    namespace = job_namespace(spark, "overwrite")
    star_ddl(spark, namespace)
    dim = star_model.build_dim_hospitals(read_raw(spark, folder, "hospitals"))
    target = _t(namespace, "dim_hospitals")
    for _ in range(2):
        loaded = catalog.overwrite_table(dim, target, schemas.DIM_HOSPITALS)
    stored = spark.table(target)
    if stored.count() != loaded:
        raise RuntimeError("reported rows differ from stored rows")
    return stored


def raw_claims_csv_roundtrip(claims: DataFrame, path: str) -> DataFrame:
    """Write the claim feed as header CSV to ``path`` and read it back with the
    declared claims schema."""
    write_csv(claims, path)
    return read_csv(claims.sparkSession, path, schemas.CLAIMS)


def raw_claims_csv_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    return raw_claims_csv_roundtrip(read_raw(spark, folder, "claims"), fresh_folder(spark, "claims-csv"))


def report_pack(spark: SparkSession, raw: RawTables, namespace: str, out_folder: str) -> DataFrame:
    """Refresh the star, then compute every report over that one stored snapshot
    and write each to ``out_folder/<report>``, replacing earlier output.
    Returns (report, rows written)."""
    full_refresh(spark, raw, namespace)
    star = stored_star(spark, namespace)
    rows = []
    for name, fn in reports.REPORTS.items():
        seen = Observation(f"report_{name}")
        fn(star).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            f"{out_folder.rstrip('/')}/{name}")
        rows.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(rows, "report string, rows bigint")


def report_pack_job(spark: SparkSession, folder: str) -> DataFrame:
    namespace = job_namespace(spark, "reports")
    return report_pack(spark, RawTables.load(spark, folder), namespace, fresh_folder(spark, "report-pack"))


def write_fact_partitioned(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by admit year and month, replacing earlier
    contents; returns (admit_year, admit_month, rows) read back from the folder."""
    spark = fact.sparkSession
    parts = fact.withColumn("admit_year", (F.col("admit_date_key") / 10000).cast("int")).withColumn(
        "admit_month", (F.col("admit_date_key") / 100 % 100).cast("int"))
    # A month's rows are brought together in tasks of a fair size, so it gets few files, and a large month several.
    parts = parts.hint("rebalance", F.col("admit_year"), F.col("admit_month"))
    parts.write.mode("overwrite").partitionBy("admit_year", "admit_month").parquet(path)
    back = spark.read.parquet(path)
    return back.groupBy("admit_year", "admit_month").agg(F.count(F.lit(1)).alias("rows"))


def fact_partitioned_write_job(spark: SparkSession, folder: str) -> DataFrame:
    fact = star_model.load_star(spark, folder, number_claims=True).fact_claims
    return write_fact_partitioned(fact, fresh_folder(spark, "fact-by-month"))


def run_star_sql(spark: SparkSession, text: str, namespace: str, args: dict | None = None) -> DataFrame:
    """Run user SQL whose unqualified table names refer to the star in
    ``namespace``; named parameters go in ``args`` (``:name`` in the text)."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(namespace)
    try:
        return spark.sql(text, args=args or {})
    finally:
        spark.catalog.setCurrentDatabase(previous)


EXAMPLE_STAR_QUERY = """
SELECT h.state, count(*) AS total_claims, sum(f.avg_payment) AS total_payments
FROM fact_claims f JOIN dim_hospitals h ON f.hospital_key = h.hospital_key
WHERE f.readmission_flag = :flag
GROUP BY h.state
"""


def star_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    namespace = job_namespace(spark, "sql")
    full_refresh(spark, RawTables.load(spark, folder), namespace)
    return run_star_sql(spark, EXAMPLE_STAR_QUERY, namespace, {"flag": 1})


# ---- reference SQL (DuckDB) -------------------------------------------------

STAR_FULL_REFRESH_SQL = STAR_SQL + """
SELECT 'dim_hospitals' AS table_name, count(*) AS rows_loaded FROM dim_hospitals
UNION ALL SELECT 'dim_patients', count(*) FROM dim_patients
UNION ALL SELECT 'dim_diagnoses', count(*) FROM dim_diagnoses
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_claims', count(*) FROM fact_claims
UNION ALL SELECT 'claims_quarantine', count(*) FROM resolved WHERE reason IS NOT NULL
"""

RAW_CLAIMS_CSV_ROUNDTRIP_SQL = "SELECT * FROM claims"

TABLE_OVERWRITE_SQL = STAR_SQL + "SELECT * FROM dim_hospitals"

FACT_PARTITIONED_WRITE_SQL = STAR_SQL + """
SELECT CAST(admit_date_key // 10000 AS INTEGER) AS admit_year, CAST(admit_date_key // 100 % 100 AS INTEGER) AS admit_month,
       count(*) AS rows
FROM fact_claims GROUP BY 1, 2
"""

REPORT_PACK_SQL = STAR_SQL + """
SELECT 'star_row_counts' AS report, CAST(5 AS BIGINT) AS rows
UNION ALL SELECT 'payments_by_state', count(DISTINCT h.state) + max(CASE WHEN h.state IS NULL THEN 1 ELSE 0 END)
  FROM fact_claims f JOIN dim_hospitals h ON f.hospital_key = h.hospital_key
UNION ALL SELECT 'top_hospitals_by_payments', least(10, (SELECT count(*) FROM (SELECT DISTINCT h.hospital_name, h.city, h.state
  FROM fact_claims f JOIN dim_hospitals h ON f.hospital_key = h.hospital_key)))
UNION ALL SELECT 'payments_by_diagnosis', (SELECT count(*) FROM (SELECT DISTINCT d.category, d.diagnosis_name
  FROM fact_claims f JOIN dim_diagnoses d ON f.diagnosis_key = d.diagnosis_key))
UNION ALL SELECT 'payer_mix', (SELECT count(*) FROM (SELECT DISTINCT payer_type FROM fact_claims))
UNION ALL SELECT 'monthly_admit_trend', (SELECT count(*) FROM (SELECT DISTINCT admit_date_key // 100 FROM fact_claims))
UNION ALL SELECT 'readmission_by_diagnosis', (SELECT count(*) FROM (SELECT DISTINCT d.diagnosis_name
  FROM fact_claims f JOIN dim_diagnoses d ON f.diagnosis_key = d.diagnosis_key))
UNION ALL SELECT 'benchmark_by_state', (SELECT count(*) FROM (SELECT DISTINCT h.state, f.compared_to_national
  FROM fact_claims f JOIN dim_hospitals h ON f.hospital_key = h.hospital_key))
UNION ALL SELECT 'age_insurance_summary', (SELECT count(*) FROM (SELECT DISTINCT p.age_group, p.insurance_type
  FROM fact_claims f JOIN dim_patients p ON f.patient_key = p.patient_key))
UNION ALL SELECT 'efficient_hospitals', least(15, (SELECT count(*) FROM (SELECT h.hospital_name, h.state, h.bed_count
  FROM fact_claims f JOIN dim_hospitals h ON f.hospital_key = h.hospital_key GROUP BY ALL HAVING count(*) > 100)))
"""

STAR_DDL_SQL = "SELECT * FROM (VALUES\n" + ",\n".join(
    f"  ('{name}', {pos}, '{f.name}', '{f.dataType.simpleString()}', {str(not f.nullable).lower()})"
    for name, schema in schemas.STAR.items() for pos, f in enumerate(schema.fields, start=1)
) + "\n) AS t(table_name, position, column_name, data_type, required)"

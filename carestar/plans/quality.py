"""Data-quality jobs over the raw feeds and the star.

Pre-load null check of required star columns, broken references, duplicate
natural keys, date and stay inconsistencies, payer spellings, stale benchmark
bands, a full column profile, arrival lag statistics and late claims.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar import schemas
from carestar.operators.keys import splittable
from carestar.functions.bands import benchmark_band, canonical_payer
from carestar.functions.calendar import utc_date
from carestar.operators.dependencies import column_dependencies
from carestar.operators.quality import column_profile, duplicate_keys, null_counts
from carestar.operators.versions import current_claims
from carestar.plans import star as star_model
from carestar.plans.model import CURRENT_CLAIMS_SQL
from carestar.plans.star import STAR_SQL, Star
from carestar.sources.raw import RawTables, read_raw


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def required_column_nulls(star: Star) -> DataFrame:
    """One row per required star column that holds a null; empty means the load
    may proceed.  Columns a table does not carry yet are generated keys, which
    the numbering always fills."""
    parts = [null_counts(df, name, [c for c in schemas.required_columns(schemas.STAR[name]) if c in df.columns])
             for name, df in star.tables().items()]
    return _union(parts).where(F.col("null_rows") > 0)


def unchecked_star(raw: RawTables) -> Star:
    """The star as it would be loaded from every claims row without cleaning:
    all roster, registry and list rows, and a fact with repeats and old
    versions kept and null keys where a reference is null or unmatched.
    Generated surrogate keys are left out (they are never null)."""
    drop_keys = {"dim_hospitals": "hospital_key", "dim_patients": "patient_key", "dim_diagnoses": "diagnosis_key"}
    analysis = star_model.build_analysis_star(raw)
    resolved = star_model.resolve_claims(raw.claims, analysis.dim_hospitals, analysis.dim_patients,
                                         analysis.dim_diagnoses, unique_dims=True)
    rows = star_model.fact_rows(resolved.withColumn("reason", F.lit(None).cast("string")))
    dims = {
        "dim_hospitals": raw.hospitals,
        "dim_patients": raw.patients,
        "dim_diagnoses": raw.diagnoses,
    }
    cols = {name: [c for c in schemas.STAR[name].names if c != drop_keys[name] and c in dims[name].columns]
            for name in dims}
    return Star(dims["dim_hospitals"].select(*cols["dim_hospitals"]),
                dims["dim_patients"].select(*cols["dim_patients"]),
                dims["dim_diagnoses"].select(*cols["dim_diagnoses"]),
                analysis.dim_date, rows, analysis.quarantine, analysis.loadable)


def required_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return required_column_nulls(unchecked_star(RawTables.load(spark, folder)))


def column_dependencies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the raw feeds that determine another one in at least 99 % of the rows, as candidates
    for quality rules.  Of the claims, each one's latest version counts."""
    raw = RawTables.load(spark, folder)
    return column_dependencies({"hospitals": raw.hospitals, "patients": raw.patients, "diagnoses": raw.diagnoses,
                                "claims": current_claims(raw.claims)})


def orphan_claims(claims: DataFrame, hospitals: DataFrame, patients: DataFrame,
                  diagnoses: DataFrame) -> DataFrame:
    """One row per (claims row, broken reference); null references are not orphans."""
    checks = [("provider", "provider_id", hospitals), ("patient", "patient_id", patients),
              ("diagnosis", "diagnosis_code", diagnoses)]
    parts = []
    for ref, col, parent in checks:
        known = parent.select(col).where(F.col(col).isNotNull()).distinct()
        known = splittable(known) if ref == "provider" else known
        missing = claims.where(F.col(col).isNotNull()).join(known, col, "left_anti")
        parts.append(missing.select("claim_id", "received_at", F.lit(ref).alias("ref"),
                                    F.col(col).cast("string").alias("value")))
    return _union(parts)


def orphan_claims_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables.load(spark, folder)
    return orphan_claims(raw.claims, raw.hospitals, raw.patients, raw.diagnoses)


def duplicate_natural_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return _union([
        duplicate_keys(read_raw(spark, folder, "hospitals"), "hospitals", "provider_id"),
        duplicate_keys(read_raw(spark, folder, "patients"), "patients", "patient_id"),
        duplicate_keys(read_raw(spark, folder, "claims"), "claims", "claim_id"),
    ])


def claim_date_anomalies(current: DataFrame) -> DataFrame:
    """Current claims whose dates run backwards or disagree with the stay length.
    Claims missing a date or the length are not judged."""
    days = F.datediff("discharge_date", "admit_date")
    issue = (F.when(days < 0, "discharge_before_admit")
              .when(days != F.col("length_of_stay"), "stay_mismatch"))
    complete = (F.col("admit_date").isNotNull() & F.col("discharge_date").isNotNull()
                & F.col("length_of_stay").isNotNull())
    return (current.where(complete).select("claim_id", issue.alias("issue"), days.alias("days_between"),
                                       "length_of_stay")
            .where(F.col("issue").isNotNull()))


def claim_date_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    return claim_date_anomalies(current_claims(read_raw(spark, folder, "claims")))


def payer_text_variants(claims: DataFrame) -> DataFrame:
    """Every stored payer spelling with its canonical payer and row count."""
    counted = claims.groupBy("payer_type").agg(F.count(F.lit(1)).alias("rows"))
    canon = canonical_payer("payer_type")
    return counted.select("payer_type", canon.alias("canonical"),
                          F.coalesce(F.col("payer_type") == canon, F.lit(False)).alias("is_canonical"),
                          "rows")


def payer_text_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    return payer_text_variants(read_raw(spark, folder, "claims"))


def stale_benchmark_bands(current: DataFrame) -> DataFrame:
    """Current claims whose reported band disagrees with the band their payment implies."""
    band = benchmark_band("avg_payment")
    return (current.select("claim_id", "avg_payment", F.col("compared_to_national").alias("reported"),
                           band.alias("band"))
            .where(F.col("reported").isNotNull() & (F.col("reported") != F.col("band"))))


def stale_benchmark_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    return stale_benchmark_bands(current_claims(read_raw(spark, folder, "claims")))


def raw_column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return _union([column_profile(read_raw(spark, folder, t), t) for t in schemas.RAW])


def _lag_days() -> F.Column:
    return F.datediff(utc_date("received_at"), F.col("discharge_date"))


def histogram_percentile(hist: DataFrame, group: list[str], value: str, count: str,
                         q: float, name: str) -> DataFrame:
    """Exact percentile by position ceil(q * n) from a (group, value, count)
    histogram: the first value whose running count reaches the position."""
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum(count).over(Window.partitionBy(*group))
    ranked = hist.withColumn("_cum", F.sum(count).over(w)).withColumn("_n", n)
    pos = F.ceil(F.col("_n") * F.lit(q))
    hit = ranked.where(F.col("_cum") >= pos)
    return hit.groupBy(*group).agg(F.min(value).alias(name))


def claim_arrival_lag(claims: DataFrame) -> DataFrame:
    """Per UTC month of receipt: rows with a discharge date, lower median, 90th
    percentile and maximum of days from discharge to receipt.

    Lag takes few distinct values, so the exact percentiles come from a small
    (month, lag, count) histogram built with a map-side partial aggregate.
    """
    rows = claims.where(F.col("discharge_date").isNotNull()).select(
        F.trunc(utc_date("received_at"), "month").alias("received_month"), _lag_days().alias("lag"))
    hist = rows.groupBy("received_month", "lag").agg(F.count(F.lit(1)).alias("n"))
    base = hist.groupBy("received_month").agg(F.sum("n").alias("rows"), F.max("lag").alias("max_lag"))
    med = histogram_percentile(hist, ["received_month"], "lag", "n", 0.5, "median_lag")
    p90 = histogram_percentile(hist, ["received_month"], "lag", "n", 0.9, "p90_lag")
    return (base.join(med, "received_month").join(p90, "received_month")
            .select("received_month", F.col("rows").cast("long"), F.col("median_lag").cast("int"),
                    F.col("p90_lag").cast("int"), F.col("max_lag").cast("int")))


def claim_arrival_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    return claim_arrival_lag(read_raw(spark, folder, "claims"))


def late_claims(claims: DataFrame, max_lag_days: int = 60) -> DataFrame:
    """Claim rows received more than ``max_lag_days`` after discharge (UTC dates)."""
    lag = _lag_days()
    return (claims.where(F.col("discharge_date").isNotNull() & (lag > max_lag_days))
            .select("claim_id", "received_at", "discharge_date", lag.cast("int").alias("lag_days")))


def late_claims_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_claims(read_raw(spark, folder, "claims"))


# ---- reference SQL (DuckDB) -------------------------------------------------

ORPHAN_CLAIMS_SQL = """
SELECT claim_id, received_at, 'provider' AS ref, CAST(provider_id AS VARCHAR) AS value FROM claims c
WHERE provider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hospitals h WHERE h.provider_id = c.provider_id)
UNION ALL
SELECT claim_id, received_at, 'patient', patient_id FROM claims c
WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
UNION ALL
SELECT claim_id, received_at, 'diagnosis', diagnosis_code FROM claims c
WHERE diagnosis_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM diagnoses d WHERE d.diagnosis_code = c.diagnosis_code)
"""

DUPLICATE_NATURAL_KEYS_SQL = """
SELECT 'hospitals' AS table_name, CAST(provider_id AS VARCHAR) AS key_value, count(*) AS row_count,
       count(DISTINCT h) AS distinct_rows
FROM hospitals h GROUP BY provider_id HAVING count(*) > 1
UNION ALL
SELECT 'patients', patient_id, count(*), count(DISTINCT p) FROM patients p GROUP BY patient_id HAVING count(*) > 1
UNION ALL
SELECT 'claims', claim_id, count(*), count(DISTINCT c) FROM claims c GROUP BY claim_id HAVING count(*) > 1
"""

CLAIM_DATE_ANOMALIES_SQL = CURRENT_CLAIMS_SQL + """
SELECT claim_id,
       CASE WHEN discharge_date < admit_date THEN 'discharge_before_admit' ELSE 'stay_mismatch' END AS issue,
       CAST(discharge_date - admit_date AS INTEGER) AS days_between, length_of_stay
FROM cur
WHERE admit_date IS NOT NULL AND discharge_date IS NOT NULL AND length_of_stay IS NOT NULL
  AND (discharge_date < admit_date OR discharge_date - admit_date <> length_of_stay)
"""

PAYER_TEXT_VARIANTS_SQL = """
WITH v AS (SELECT payer_type, count(*) AS rows FROM claims GROUP BY payer_type),
n AS (SELECT *, lower(regexp_replace(trim(payer_type, ' '), ' +', ' ', 'g')) AS norm FROM v)
SELECT payer_type,
       CASE norm WHEN 'medicare' THEN 'Medicare' WHEN 'medicaid' THEN 'Medicaid'
                 WHEN 'private insurance' THEN 'Private Insurance' WHEN 'self-pay' THEN 'Self-Pay'
                 WHEN 'self pay' THEN 'Self-Pay' END AS canonical,
       coalesce(payer_type = canonical, false) AS is_canonical, rows
FROM n
"""

STALE_BENCHMARK_BANDS_SQL = CURRENT_CLAIMS_SQL + """
SELECT * FROM (
  SELECT claim_id, avg_payment, compared_to_national AS reported,
         CASE WHEN avg_payment > 22000 THEN 'Above' WHEN avg_payment < 18700 THEN 'Below' ELSE 'Same' END AS band
  FROM cur) WHERE reported IS NOT NULL AND reported <> band
"""

CLAIM_ARRIVAL_LAG_SQL = """
WITH r AS (
  SELECT date_trunc('month', CAST(received_at AS DATE)) AS m,
         CAST(CAST(received_at AS DATE) - discharge_date AS INTEGER) AS lag
  FROM claims WHERE discharge_date IS NOT NULL
),
o AS (SELECT m, lag, row_number() OVER (PARTITION BY m ORDER BY lag) AS pos, count(*) OVER (PARTITION BY m) AS n FROM r)
SELECT CAST(m AS DATE) AS received_month, max(n) AS rows,
       CAST(max(CASE WHEN pos = ceil(n * 0.5) THEN lag END) AS INTEGER) AS median_lag,
       CAST(max(CASE WHEN pos = ceil(n * 0.9) THEN lag END) AS INTEGER) AS p90_lag,
       CAST(max(lag) AS INTEGER) AS max_lag
FROM o GROUP BY m
"""

LATE_CLAIMS_SQL = """
SELECT claim_id, received_at, discharge_date,
       CAST(CAST(received_at AS DATE) - discharge_date AS INTEGER) AS lag_days
FROM claims WHERE discharge_date IS NOT NULL AND CAST(received_at AS DATE) - discharge_date > 60
"""

REQUIRED_COLUMNS_SQL = STAR_SQL + """
, rall AS (
  SELECT c.*, hk.hospital_key, pk.patient_key, dk.diagnosis_key FROM claims c
  LEFT JOIN hk ON c.provider_id = hk.provider_id
  LEFT JOIN pk ON c.patient_id = pk.patient_id
  LEFT JOIN dk ON c.diagnosis_code = dk.diagnosis_code
),
counts AS (
  SELECT 'fact_claims' AS table_name, 'claim_id' AS column_name, count_if(claim_id IS NULL) AS null_rows FROM rall
  UNION ALL SELECT 'fact_claims', 'hospital_key', count_if(hospital_key IS NULL) FROM rall
  UNION ALL SELECT 'fact_claims', 'patient_key', count_if(patient_key IS NULL) FROM rall
  UNION ALL SELECT 'fact_claims', 'diagnosis_key', count_if(diagnosis_key IS NULL) FROM rall
  UNION ALL SELECT 'fact_claims', 'admit_date_key', count_if(admit_date IS NULL) FROM rall
  UNION ALL SELECT 'fact_claims', 'discharge_date_key', count_if(discharge_date IS NULL) FROM rall
  UNION ALL SELECT 'dim_hospitals', 'provider_id', count_if(provider_id IS NULL) FROM dim_hospitals
  UNION ALL SELECT 'dim_hospitals', 'hospital_name', count_if(hospital_name IS NULL) FROM dim_hospitals
  UNION ALL SELECT 'dim_hospitals', 'city', count_if(city IS NULL) FROM dim_hospitals
  UNION ALL SELECT 'dim_hospitals', 'state', count_if(state IS NULL) FROM dim_hospitals
  UNION ALL SELECT 'dim_patients', 'patient_id', count_if(patient_id IS NULL) FROM dim_patients
  UNION ALL SELECT 'dim_diagnoses', 'diagnosis_code', count_if(diagnosis_code IS NULL) FROM dim_diagnoses
  UNION ALL SELECT 'dim_diagnoses', 'diagnosis_name', count_if(diagnosis_name IS NULL) FROM dim_diagnoses
  UNION ALL SELECT 'dim_diagnoses', 'category', count_if(category IS NULL) FROM dim_diagnoses
)
SELECT * FROM counts WHERE null_rows > 0
"""


def _profile_sql(table: str, cols: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
             f"count(*) - count({c}) AS nulls, count(DISTINCT CAST({c} AS VARCHAR)) AS distinct_values "
             f"FROM {table}" for c in cols]
    return "\nUNION ALL\n".join(parts)


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(t, [f.name for f in s.fields]) for t, s in schemas.RAW.items())

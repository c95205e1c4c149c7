"""The claims star: four dimensions and one fact, built from the raw feeds.

* dim_hospitals, dim_patients: every roster / registry row (repeats and old
  versions kept) with a gap-free key in natural-key order, then last_updated.
* dim_diagnoses: every diagnosis with a key in code order.
* current claims: per claim_id the latest received version.
* loadable claims: current claims whose provider, patient and diagnosis exist
  (exact text) and whose both dates are present; the others are quarantined
  with the first rule they break.
* fact_claims: one row per loadable claim, keys from the dimensions (a
  repeated natural key resolves to its largest, i.e. latest, key) and
  yyyymmdd date keys; claim_key numbers the claims in claim_id order.
* dim_date: the distinct admit and discharge days of loadable claims.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar import schemas
from carestar.functions.bands import age_group
from carestar.functions.calendar import calendar_columns, date_key
from carestar.operators.keys import lookup_key, number_rows, splittable
from carestar.operators.versions import current_claims, latest_per_key
from carestar.session import stored
from carestar.sources.raw import RawTables

# Quarantine reasons in the order the rules are checked.
REJECTION_RULES = [
    "missing_provider", "unknown_provider",
    "missing_patient", "unknown_patient",
    "missing_diagnosis", "unknown_diagnosis",
    "missing_admit_date", "missing_discharge_date",
]


def _cols(schema) -> list[str]:
    return [f.name for f in schema.fields]


def build_dim_hospitals(hospitals: DataFrame) -> DataFrame:
    keyed = number_rows(hospitals, ["provider_id", "last_updated"], "hospital_key")
    return keyed.select(*_cols(schemas.DIM_HOSPITALS))


def build_dim_patients(patients: DataFrame) -> DataFrame:
    keyed = number_rows(patients, ["patient_id", "last_updated"], "patient_key")
    return keyed.withColumn("age_group", age_group("age")).select(*_cols(schemas.DIM_PATIENTS))


def build_dim_diagnoses(diagnoses: DataFrame) -> DataFrame:
    keyed = number_rows(diagnoses, ["diagnosis_code"], "diagnosis_key")
    return keyed.select(*_cols(schemas.DIM_DIAGNOSES))


def resolve_claims(claims: DataFrame, dim_h: DataFrame, dim_p: DataFrame,
                   dim_d: DataFrame, unique_dims: bool = False) -> DataFrame:
    """Claims with the three dimension keys looked up and the first broken load
    rule in ``reason`` (null for a loadable claim).  ``unique_dims`` says each
    dimension holds one row per natural key already."""
    keyed = lookup_key(claims, dim_h, "provider_id", "hospital_key", unique=unique_dims, hot=not unique_dims)
    keyed = lookup_key(keyed, dim_p, "patient_id", "patient_key", unique=unique_dims)
    # The diagnosis list has a fixed size, so its side is always broadcast.
    codes = (dim_d.select("diagnosis_code", "diagnosis_key") if unique_dims else
             dim_d.groupBy("diagnosis_code").agg(F.max("diagnosis_key").alias("diagnosis_key")))
    keyed = keyed.join(F.broadcast(codes), "diagnosis_code", "left")
    reason = (F.when(F.col("provider_id").isNull(), "missing_provider")
               .when(F.col("hospital_key").isNull(), "unknown_provider")
               .when(F.col("patient_id").isNull(), "missing_patient")
               .when(F.col("patient_key").isNull(), "unknown_patient")
               .when(F.col("diagnosis_code").isNull(), "missing_diagnosis")
               .when(F.col("diagnosis_key").isNull(), "unknown_diagnosis")
               .when(F.col("admit_date").isNull(), "missing_admit_date")
               .when(F.col("discharge_date").isNull(), "missing_discharge_date"))
    return keyed.withColumn("reason", reason)


def fact_columns(resolved: DataFrame, *more: str) -> DataFrame:
    """Fact columns (without claim_key), and ``more`` as they are, of resolved claims."""
    return resolved.select(
        "claim_id", "hospital_key", "patient_key", "diagnosis_key",
        date_key("admit_date").alias("admit_date_key"),
        date_key("discharge_date").alias("discharge_date_key"),
        "length_of_stay", "covered_charges", "avg_payment", "payer_type",
        "compared_to_national", "readmission_flag", *more,
    )


def fact_rows(resolved: DataFrame, *more: str) -> DataFrame:
    """``fact_columns`` of loadable claims."""
    return fact_columns(resolved.where(F.col("reason").isNull()), *more)


def number_fact(rows: DataFrame) -> DataFrame:
    """claim_key 1..M in claim_id order."""
    return number_rows(rows, ["claim_id"], "claim_key").select(*_cols(schemas.FACT_CLAIMS))


def build_dim_date(loadable: DataFrame) -> DataFrame:
    """One row per distinct admit or discharge day of loadable claims.  Days are
    made distinct before the calendar columns are derived."""
    days = (loadable.select(F.explode(F.array("admit_date", "discharge_date")).alias("d"))
                    .where(F.col("d").isNotNull()).distinct())
    return days.select(*calendar_columns("d"))


def quarantine_rows(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("reason").isNotNull()).select("claim_id", "reason", "received_at")


@dataclass
class Star:
    """Lazily built star tables plus the quarantine of rejected claims.  ``resolved`` holds both
    kinds of claims, rejected ones with their reason."""

    dim_hospitals: DataFrame
    dim_patients: DataFrame
    dim_diagnoses: DataFrame
    dim_date: DataFrame
    fact_claims: DataFrame
    quarantine: DataFrame
    loadable: DataFrame
    resolved: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_hospitals": self.dim_hospitals, "dim_patients": self.dim_patients,
                "dim_diagnoses": self.dim_diagnoses, "dim_date": self.dim_date,
                "fact_claims": self.fact_claims}


def latest_dimension_rows(df: DataFrame, natural: str, key: str, columns: list[str]) -> DataFrame:
    """One row per natural key, its latest version, keyed by the natural key.

    A fact row's surrogate key always resolves to the latest version of its
    natural key, so analyses that only join the fact to its dimensions get
    the same rows from this lighter form without numbering the dimension.
    """
    latest = latest_per_key(df, natural, [F.col("last_updated").desc()]) if "last_updated" in df.columns else df
    return latest.withColumn(key, F.col(natural)).select(*columns)


def build_analysis_star(raw: RawTables) -> Star:
    """The star for analyses: the same fact rows and dimension attributes as
    the stored star, with natural keys in place of surrogate keys and without
    claim_key.  Dimensions hold each natural key's latest row."""
    dim_h = splittable(latest_dimension_rows(raw.hospitals, "provider_id", "hospital_key", _cols(schemas.DIM_HOSPITALS)))
    dim_p = latest_dimension_rows(raw.patients.withColumn("age_group", age_group("age")), "patient_id",
                                  "patient_key", _cols(schemas.DIM_PATIENTS))
    dim_d = latest_dimension_rows(raw.diagnoses, "diagnosis_code", "diagnosis_key", _cols(schemas.DIM_DIAGNOSES))
    resolved = resolve_claims(current_claims(raw.claims), dim_h, dim_p, dim_d, unique_dims=True)
    loadable = resolved.where(F.col("reason").isNull())
    return Star(dim_h, dim_p, dim_d, build_dim_date(loadable), fact_rows(resolved),
                quarantine_rows(resolved), loadable, resolved)


def build_star(raw: RawTables, number_claims: bool = True, claims: DataFrame | None = None,
               stable: bool = False) -> Star:
    """Build the star from raw feeds.

    ``number_claims=False`` leaves claim_key out of the fact, for analyses that
    only count fact rows and so need not pay for the global numbering.
    ``claims`` overrides the current-claim set (default: latest version of
    every claim in ``raw.claims``).  ``stable=True`` stores the resolved
    claims, so the fact, dim_date and the quarantine are derived from one
    stored result instead of recomputing it for each table.
    """
    dim_h = build_dim_hospitals(raw.hospitals)
    dim_p = build_dim_patients(raw.patients)
    dim_d = build_dim_diagnoses(raw.diagnoses)
    current = claims if claims is not None else current_claims(raw.claims)
    resolved = resolve_claims(current, dim_h, dim_p, dim_d)
    if stable:
        resolved = stored(resolved, "resolved-claims")
    rows = fact_rows(resolved)
    fact = number_fact(rows) if number_claims else rows
    loadable = resolved.where(F.col("reason").isNull())
    return Star(dim_h, dim_p, dim_d, build_dim_date(loadable), fact,
                quarantine_rows(resolved), loadable, resolved)


def load_star(spark, folder: str, number_claims: bool = False) -> Star:
    """Star built from the raw feeds stored in ``folder``: the stored form with
    gap-free keys when ``number_claims``, else the lighter analysis form."""
    raw = RawTables.load(spark, folder)
    return build_star(raw, number_claims=True) if number_claims else build_analysis_star(raw)


# DuckDB SQL of the same star over views named like the raw feeds; query SQL
# below is appended to it.  It is the independent statement the Spark plans
# are tested against.
STAR_SQL = """
WITH cur AS (
  SELECT * FROM claims
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) = 1
),
dim_hospitals AS (
  SELECT row_number() OVER (ORDER BY provider_id, last_updated) AS hospital_key,
         provider_id, hospital_name, address, city, state, zip_code, phone, hospital_type, bed_count
  FROM hospitals
),
dim_patients AS (
  SELECT row_number() OVER (ORDER BY patient_id, last_updated) AS patient_key,
         patient_id, age,
         CASE WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
              WHEN age < 75 THEN '60-74' ELSE '75+' END AS age_group,
         gender, race, state, insurance_type
  FROM patients
),
dim_diagnoses AS (
  SELECT row_number() OVER (ORDER BY diagnosis_code) AS diagnosis_key,
         diagnosis_code, diagnosis_name, category, avg_los_days
  FROM diagnoses
),
hk AS (SELECT provider_id, max(hospital_key) AS hospital_key FROM dim_hospitals GROUP BY provider_id),
pk AS (SELECT patient_id, max(patient_key) AS patient_key FROM dim_patients GROUP BY patient_id),
dk AS (SELECT diagnosis_code, max(diagnosis_key) AS diagnosis_key FROM dim_diagnoses GROUP BY diagnosis_code),
resolved AS (
  SELECT c.*, hk.hospital_key, pk.patient_key, dk.diagnosis_key,
    CASE WHEN c.provider_id IS NULL THEN 'missing_provider'
         WHEN hk.hospital_key IS NULL THEN 'unknown_provider'
         WHEN c.patient_id IS NULL THEN 'missing_patient'
         WHEN pk.patient_key IS NULL THEN 'unknown_patient'
         WHEN c.diagnosis_code IS NULL THEN 'missing_diagnosis'
         WHEN dk.diagnosis_key IS NULL THEN 'unknown_diagnosis'
         WHEN c.admit_date IS NULL THEN 'missing_admit_date'
         WHEN c.discharge_date IS NULL THEN 'missing_discharge_date' END AS reason
  FROM cur c
  LEFT JOIN hk ON c.provider_id = hk.provider_id
  LEFT JOIN pk ON c.patient_id = pk.patient_id
  LEFT JOIN dk ON c.diagnosis_code = dk.diagnosis_code
),
loadable AS (SELECT * FROM resolved WHERE reason IS NULL),
fact_claims AS (
  SELECT row_number() OVER (ORDER BY claim_id) AS claim_key, claim_id, hospital_key, patient_key,
         diagnosis_key,
         CAST(year(admit_date) * 10000 + month(admit_date) * 100 + day(admit_date) AS BIGINT) AS admit_date_key,
         CAST(year(discharge_date) * 10000 + month(discharge_date) * 100 + day(discharge_date) AS BIGINT) AS discharge_date_key,
         length_of_stay, covered_charges, avg_payment, payer_type, compared_to_national, readmission_flag
  FROM loadable
),
star_days AS (
  SELECT DISTINCT d FROM (SELECT admit_date AS d FROM loadable UNION ALL SELECT discharge_date FROM loadable)
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS date_key, d AS full_date,
         CAST(year(d) AS BIGINT) AS year, CAST(quarter(d) AS BIGINT) AS quarter,
         CAST(month(d) AS BIGINT) AS month, monthname(d) AS month_name,
         CAST(weekofyear(d) AS BIGINT) AS week, CAST(isodow(d) - 1 AS BIGINT) AS day_of_week,
         dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
  FROM star_days
)
"""


def cents_sql(col: str) -> str:
    """DuckDB: whole cents of a money column."""
    return f"CAST(round({col} * 100) AS BIGINT)"


def round_div_sql(num: str, den: str) -> str:
    """DuckDB: num / den rounded half away from zero (integral operands)."""
    return (f"(CASE WHEN ({den}) > 0 THEN sign({num}) * ((2 * abs(CAST({num} AS HUGEINT)) + ({den}))"
            f" // (2 * ({den}))) END)")


def mean_money_sql(col: str) -> str:
    return f"CAST({round_div_sql(f'sum({cents_sql(col)})', f'count({col})')} AS DOUBLE) / 100"


def total_money_sql(col: str) -> str:
    return f"CAST(sum({cents_sql(col)}) AS DOUBLE) / 100"


def mean_rounded_sql(col: str, digits: int = 1) -> str:
    s = 10 ** digits
    return f"CAST({round_div_sql(f'sum({col}) * {s}', f'count({col})')} AS DOUBLE) / {s}"


def pct_rounded_sql(num: str, den: str, digits: int = 1) -> str:
    s = 10 ** digits
    return f"CAST({round_div_sql(f'({num}) * {100 * s}', den)} AS DOUBLE) / {s}"

"""The ten star reports and the three notebook summaries.

Each report takes the star (fact and dimensions) and returns a lazy
DataFrame.  Money means and totals are exact and rounded half away from zero
(see ``carestar.functions.money``); sorts break ties on the group columns so
results are fully ordered.  Every report joins the fact to at most one or two
dimensions; Spark picks broadcast or sort-merge joins from measured sizes and
aggregates in two phases (partial before the shuffle, final after it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions import money
from carestar.functions.calendar import calendar_of_key
from carestar.plans.star import (STAR_SQL, Star, build_analysis_star, load_star, mean_money_sql,
                                 mean_rounded_sql, pct_rounded_sql, total_money_sql)
from carestar.sources.raw import RawTables

TABLE_ORDER = ["fact_claims", "dim_hospitals", "dim_patients", "dim_diagnoses", "dim_date"]


def _with_hospital(star: Star, *cols: str) -> DataFrame:
    dim = star.dim_hospitals.select("hospital_key", *cols)
    return star.fact_claims.join(dim, "hospital_key")


def _with_diagnosis(star: Star, *cols: str) -> DataFrame:
    dim = star.dim_diagnoses.select("diagnosis_key", *cols)
    return star.fact_claims.join(F.broadcast(dim), "diagnosis_key")


def star_row_counts(star: Star) -> DataFrame:
    """Row count of each star table, duplicates included; always five rows."""
    tables = star.tables()
    parts = [tables[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tbl"), "rows")
             for name in TABLE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payments_by_state(star: Star) -> DataFrame:
    """Volume, mean and total payment per hospital state, largest total first."""
    return (_with_hospital(star, "state").groupBy("state")
            .agg(F.count(F.lit(1)).alias("total_claims"),
                 money.mean_money("avg_payment").alias("avg_payment"),
                 money.total_money("avg_payment").alias("total_payments"))
            .orderBy(F.desc_nulls_last("total_payments"), F.asc_nulls_first("state")))


def top_hospitals_by_payments(star: Star, k: int = 10) -> DataFrame:
    """The k (name, city, state) groups with the largest total payments.
    Distinct providers sharing all three merge into one group."""
    keys = ["hospital_name", "city", "state"]
    return (_with_hospital(star, *keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total_claims"),
                 money.total_money("avg_payment").alias("total_payments"))
            .orderBy(F.desc_nulls_last("total_payments"), *keys)
            .limit(k))


def payments_by_diagnosis(star: Star) -> DataFrame:
    """Volume, mean payment and mean stay per (category, diagnosis name)."""
    keys = ["category", "diagnosis_name"]
    return (_with_diagnosis(star, *keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total_claims"),
                 money.mean_money("avg_payment").alias("avg_payment"),
                 money.mean_rounded("length_of_stay", 1).alias("avg_los"))
            .orderBy(F.desc_nulls_last("avg_payment"), *keys))


def payer_mix(star: Star) -> DataFrame:
    """Per claim payer type as stored: volume, mean payment, mean charge and the
    mean of per-claim payment/charge ratios (claims with a zero or missing
    charge are left out of the ratio but still counted)."""
    ratio = F.try_divide(F.col("avg_payment"), F.nullif(F.col("covered_charges"), F.lit(0.0)))
    return (star.fact_claims.groupBy("payer_type")
            .agg(F.count(F.lit(1)).alias("total_claims"),
                 money.mean_money("avg_payment").alias("avg_payment"),
                 money.mean_money("covered_charges").alias("avg_covered_charge"),
                 F.round(F.avg(ratio) * 100, 1).alias("payment_ratio_pct"))
            .orderBy(F.desc_nulls_last("avg_payment"), F.asc_nulls_first("payer_type")))


def monthly_admit_trend(star: Star) -> DataFrame:
    """Volume and mean payment per calendar month of admission; months with no
    admission are absent."""
    keys = ["year", "month", "month_name"]
    return (star.fact_claims.select("*", *calendar_of_key("admit_date_key", *keys)).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total_claims"),
                 money.mean_money("avg_payment").alias("avg_payment"))
            .orderBy("year", "month"))


def readmission_by_diagnosis(star: Star) -> DataFrame:
    """Readmissions and rate per diagnosis name (codes sharing a name merge)."""
    return (_with_diagnosis(star, "diagnosis_name").groupBy("diagnosis_name")
            .agg(F.count(F.lit(1)).alias("total_claims"),
                 F.sum("readmission_flag").alias("readmissions"),
                 money.pct_rounded(F.sum("readmission_flag"), F.count("readmission_flag"))
                 .alias("readmission_rate_pct"))
            .orderBy(F.desc_nulls_last("readmission_rate_pct"), "diagnosis_name"))


def benchmark_by_state(star: Star) -> DataFrame:
    """Claims per hospital state and reported benchmark band."""
    keys = ["state", "compared_to_national"]
    return (_with_hospital(star, "state").groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("claim_count"))
            .orderBy(*keys))


def age_insurance_summary(star: Star) -> DataFrame:
    """Volume, mean payment and stay by patient age band and registered insurer."""
    dim = star.dim_patients.select("patient_key", "age_group", "insurance_type")
    keys = ["age_group", "insurance_type"]
    return (star.fact_claims.join(dim, "patient_key").groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total_claims"),
                 money.mean_money("avg_payment").alias("avg_payment"),
                 money.mean_rounded("length_of_stay", 1).alias("avg_los"))
            .orderBy(*keys))


def efficient_hospitals(star: Star, min_claims: int = 100, k: int = 15) -> DataFrame:
    """The k (name, state, beds) groups with the lowest mean payment among those
    with more than ``min_claims`` claims."""
    keys = ["hospital_name", "state", "bed_count"]
    return (_with_hospital(star, *keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total_claims"),
                 money.mean_money("avg_payment").alias("avg_payment"),
                 money.mean_rounded("length_of_stay", 1).alias("avg_los"))
            .where(F.col("total_claims") > min_claims)
            .orderBy(F.asc_nulls_first("avg_payment"), *[F.asc_nulls_first(c) for c in keys])
            .limit(k))


def state_avg_payment(star: Star) -> DataFrame:
    """Notebook view of payments by state, sorted by mean payment."""
    return (payments_by_state(star).select("state", "total_claims", "avg_payment")
            .orderBy(F.desc_nulls_last("avg_payment"), "state"))


def readmission_summary(star: Star) -> DataFrame:
    """Notebook view of readmissions by diagnosis name."""
    return (readmission_by_diagnosis(star)
            .select("diagnosis_name", "total_claims", "readmission_rate_pct")
            .orderBy(F.desc_nulls_last("readmission_rate_pct"), "diagnosis_name"))


def payer_summary(star: Star) -> DataFrame:
    """Notebook view of the payer mix: volume and mean payment."""
    return (payer_mix(star).select("payer_type", "total_claims", "avg_payment")
            .orderBy(F.desc_nulls_last("avg_payment"), F.asc_nulls_first("payer_type")))


REPORTS = {
    "star_row_counts": star_row_counts,
    "payments_by_state": payments_by_state,
    "top_hospitals_by_payments": top_hospitals_by_payments,
    "payments_by_diagnosis": payments_by_diagnosis,
    "payer_mix": payer_mix,
    "monthly_admit_trend": monthly_admit_trend,
    "readmission_by_diagnosis": readmission_by_diagnosis,
    "benchmark_by_state": benchmark_by_state,
    "age_insurance_summary": age_insurance_summary,
    "efficient_hospitals": efficient_hospitals,
}


# ---- jobs over a folder of raw feeds ----------------------------------------

def star_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts do not depend on surrogate keys: the dimensions keep every
    raw row, and the fact and date dimension have the rows of the analysis form."""
    raw = RawTables.load(spark, folder)
    analysis = build_analysis_star(raw)
    counted = Star(raw.hospitals, raw.patients, raw.diagnoses, analysis.dim_date, analysis.fact_claims,
                   analysis.quarantine, analysis.loadable)
    return star_row_counts(counted)


def payments_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return payments_by_state(load_star(spark, folder))


def top_hospitals_by_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_hospitals_by_payments(load_star(spark, folder))


def payments_by_diagnosis_job(spark: SparkSession, folder: str) -> DataFrame:
    return payments_by_diagnosis(load_star(spark, folder))


def payer_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return payer_mix(load_star(spark, folder))


def monthly_admit_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_admit_trend(load_star(spark, folder))


def readmission_by_diagnosis_job(spark: SparkSession, folder: str) -> DataFrame:
    return readmission_by_diagnosis(load_star(spark, folder))


def benchmark_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return benchmark_by_state(load_star(spark, folder))


def age_insurance_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return age_insurance_summary(load_star(spark, folder))


def efficient_hospitals_job(spark: SparkSession, folder: str) -> DataFrame:
    return efficient_hospitals(load_star(spark, folder))


def state_avg_payment_job(spark: SparkSession, folder: str) -> DataFrame:
    return state_avg_payment(load_star(spark, folder))


def readmission_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return readmission_summary(load_star(spark, folder))


def payer_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return payer_summary(load_star(spark, folder))


# ---- reference SQL (DuckDB) over the raw feeds, for tests -------------------

STAR_ROW_COUNTS_SQL = STAR_SQL + """
SELECT 'fact_claims' AS tbl, count(*) AS rows FROM fact_claims
UNION ALL SELECT 'dim_hospitals', count(*) FROM dim_hospitals
UNION ALL SELECT 'dim_patients', count(*) FROM dim_patients
UNION ALL SELECT 'dim_diagnoses', count(*) FROM dim_diagnoses
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
"""

PAYMENTS_BY_STATE_SQL = STAR_SQL + f"""
SELECT h.state, count(*) AS total_claims, {mean_money_sql('f.avg_payment')} AS avg_payment,
       {total_money_sql('f.avg_payment')} AS total_payments
FROM fact_claims f JOIN dim_hospitals h ON f.hospital_key = h.hospital_key
GROUP BY h.state ORDER BY total_payments DESC NULLS LAST, h.state NULLS FIRST
"""

TOP_HOSPITALS_BY_PAYMENTS_SQL = STAR_SQL + f"""
SELECT h.hospital_name, h.city, h.state, count(*) AS total_claims,
       {total_money_sql('f.avg_payment')} AS total_payments
FROM fact_claims f JOIN dim_hospitals h ON f.hospital_key = h.hospital_key
GROUP BY ALL ORDER BY total_payments DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
LIMIT 10
"""

PAYMENTS_BY_DIAGNOSIS_SQL = STAR_SQL + f"""
SELECT d.category, d.diagnosis_name, count(*) AS total_claims,
       {mean_money_sql('f.avg_payment')} AS avg_payment,
       {mean_rounded_sql('f.length_of_stay', 1)} AS avg_los
FROM fact_claims f JOIN dim_diagnoses d ON f.diagnosis_key = d.diagnosis_key
GROUP BY ALL ORDER BY avg_payment DESC NULLS LAST, 1, 2
"""

PAYER_MIX_SQL = STAR_SQL + f"""
SELECT payer_type, count(*) AS total_claims, {mean_money_sql('avg_payment')} AS avg_payment,
       {mean_money_sql('covered_charges')} AS avg_covered_charge,
       round(avg(avg_payment / nullif(covered_charges, 0)) * 100, 1) AS payment_ratio_pct
FROM fact_claims GROUP BY payer_type ORDER BY avg_payment DESC NULLS LAST, payer_type NULLS FIRST
"""

MONTHLY_ADMIT_TREND_SQL = STAR_SQL + f"""
SELECT d.year, d.month, d.month_name, count(*) AS total_claims,
       {mean_money_sql('f.avg_payment')} AS avg_payment
FROM fact_claims f JOIN dim_date d ON f.admit_date_key = d.date_key
GROUP BY ALL ORDER BY d.year, d.month
"""

READMISSION_BY_DIAGNOSIS_SQL = STAR_SQL + f"""
SELECT d.diagnosis_name, count(*) AS total_claims, sum(f.readmission_flag) AS readmissions,
       {pct_rounded_sql('sum(f.readmission_flag)', 'count(f.readmission_flag)')} AS readmission_rate_pct
FROM fact_claims f JOIN dim_diagnoses d ON f.diagnosis_key = d.diagnosis_key
GROUP BY ALL ORDER BY readmission_rate_pct DESC NULLS LAST, 1
"""

BENCHMARK_BY_STATE_SQL = STAR_SQL + """
SELECT h.state, f.compared_to_national, count(*) AS claim_count
FROM fact_claims f JOIN dim_hospitals h ON f.hospital_key = h.hospital_key
GROUP BY ALL ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

AGE_INSURANCE_SUMMARY_SQL = STAR_SQL + f"""
SELECT p.age_group, p.insurance_type, count(*) AS total_claims,
       {mean_money_sql('f.avg_payment')} AS avg_payment,
       {mean_rounded_sql('f.length_of_stay', 1)} AS avg_los
FROM fact_claims f JOIN dim_patients p ON f.patient_key = p.patient_key
GROUP BY ALL ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

EFFICIENT_HOSPITALS_SQL = STAR_SQL + f"""
SELECT h.hospital_name, h.state, h.bed_count, count(*) AS total_claims,
       {mean_money_sql('f.avg_payment')} AS avg_payment,
       {mean_rounded_sql('f.length_of_stay', 1)} AS avg_los
FROM fact_claims f JOIN dim_hospitals h ON f.hospital_key = h.hospital_key
GROUP BY ALL HAVING count(*) > 100
ORDER BY avg_payment ASC NULLS FIRST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
LIMIT 15
"""

STATE_AVG_PAYMENT_SQL = STAR_SQL + f"""
SELECT h.state, count(*) AS total_claims, {mean_money_sql('f.avg_payment')} AS avg_payment
FROM fact_claims f JOIN dim_hospitals h ON f.hospital_key = h.hospital_key
GROUP BY h.state ORDER BY avg_payment DESC NULLS LAST, h.state
"""

READMISSION_SUMMARY_SQL = STAR_SQL + f"""
SELECT d.diagnosis_name, count(*) AS total_claims,
       {pct_rounded_sql('sum(f.readmission_flag)', 'count(f.readmission_flag)')} AS readmission_rate_pct
FROM fact_claims f JOIN dim_diagnoses d ON f.diagnosis_key = d.diagnosis_key
GROUP BY ALL ORDER BY readmission_rate_pct DESC NULLS LAST, 1
"""

PAYER_SUMMARY_SQL = STAR_SQL + f"""
SELECT payer_type, count(*) AS total_claims, {mean_money_sql('avg_payment')} AS avg_payment
FROM fact_claims GROUP BY payer_type ORDER BY avg_payment DESC NULLS LAST, payer_type NULLS FIRST
"""

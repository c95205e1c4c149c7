"""Analyses over the star beyond the standard reports.

Trends with calendar gaps filled, rolling totals, ranks and top-k per group,
exact percentiles, distinct counts, outliers, patient-level summaries,
diagnosis pairs, provider-versus-national comparisons, pivot, rollup and
cube.  All are DataFrame plans over the fact and its dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.functions import money
from carestar.functions.bands import PAYERS, canonical_payer
from carestar.functions.calendar import calendar_of_key, date_from_key
from carestar.operators.keys import number_rows, splittable
from carestar.operators.ranks import exact_percentiles
from carestar.plans.star import (STAR_SQL, Star, load_star, mean_rounded_sql, pct_rounded_sql,
                                 total_money_sql)


def _fact_with(star: Star, hospital: tuple = (), patient: tuple = (), diagnosis: tuple = (),
               admit_date: tuple = (), discharge_date: tuple = ()) -> DataFrame:
    """The fact joined to the dimension columns asked for.  The diagnosis list has a
    fixed size and is broadcast; hospitals and patients grow with the data, so Spark
    chooses the join from their measured size.  Calendar columns follow from the date keys."""
    f = star.fact_claims
    if hospital:
        f = f.join(star.dim_hospitals.select("hospital_key", *hospital), "hospital_key")
    if patient:
        f = f.join(star.dim_patients.select("patient_key", *patient), "patient_key")
    if diagnosis:
        f = f.join(F.broadcast(star.dim_diagnoses.select("diagnosis_key", *diagnosis)), "diagnosis_key")
    if admit_date:
        f = f.select("*", *calendar_of_key("admit_date_key", *admit_date))
    if discharge_date:
        f = f.select("*", *calendar_of_key("discharge_date_key", *discharge_date))
    return f


def _admit_month(col: str = "admit_date_key") -> F.Column:
    return F.make_date((F.col(col) / 10000).cast("int"), (F.col(col) / 100 % 100).cast("int"), F.lit(1))


def monthly_trend_mom(star: Star) -> DataFrame:
    """Monthly admissions and payments for every calendar month between the first
    and last admit month, with the change against the previous month."""
    monthly = (star.fact_claims.groupBy(_admit_month().alias("m"))
               .agg(F.count(F.lit(1)).alias("total_claims"), money.sum_cents("avg_payment").alias("cents")))
    bounds = monthly.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    # One row per calendar month: a single ordered window over it is cheap.
    w = Window.orderBy("m")
    full = spine.join(monthly, "m", "left").select(
        "m", F.coalesce("total_claims", F.lit(0)).alias("total_claims"), "cents")
    prev = F.lag("total_claims").over(w)
    out = full.withColumn("prev_claims", prev)
    return out.select(
        F.year("m").cast("long").alias("year"), F.month("m").cast("long").alias("month"),
        F.col("total_claims").cast("long"),
        (F.col("cents").cast("double") / 100).alias("total_payments"),
        F.col("prev_claims").cast("long"),
        money.pct_rounded(F.col("total_claims") - F.col("prev_claims"), F.col("prev_claims"))
        .alias("claims_change_pct"),
    ).orderBy("year", "month")


def rolling_12m_payments_by_state(star: Star) -> DataFrame:
    """Per hospital state and calendar month: the month's payments and the
    trailing twelve-month total, for every month between the first and last
    admit month of the whole fact."""
    f = _fact_with(star, hospital=("state",))
    monthly = f.groupBy("state", _admit_month().alias("m")).agg(money.sum_cents("avg_payment").alias("cents"))
    everything = Window.partitionBy()
    # (state, month) pairs are few (bounded by states x calendar months).
    ranged = monthly.select("state", F.min("m").over(everything).alias("lo"),
                            F.max("m").over(everything).alias("hi")).distinct()
    spine = ranged.select("state", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    full = spine.join(monthly, ["state", "m"], "left").withColumn(
        "cents", F.coalesce("cents", F.lit(0).cast("decimal(38,0)")))
    w = Window.partitionBy("state").orderBy("m").rowsBetween(-11, 0)
    return full.select(
        "state", F.col("m").alias("month_start"),
        (F.col("cents").cast("double") / 100).alias("month_payments"),
        (F.sum("cents").over(w).cast("double") / 100).alias("rolling_12m"))


def hospital_rank_in_state(star: Star) -> DataFrame:
    """Dense rank of each provider within its state by total payments.

    The different totals of all states are numbered in one order, so a state with very many
    providers is spread over tasks; a rank is the distance from its state's first number.
    """
    f = _fact_with(star, hospital=("provider_id", "state"))
    totals = splittable(f.groupBy("state", "provider_id").agg(
        F.coalesce(money.sum_cents("avg_payment"), F.lit(0).cast("decimal(38,0)")).alias("cents")))
    levels = number_rows(totals.select("state", "cents").distinct(), ["state", F.desc("cents")], "level")
    firsts = levels.groupBy("state").agg(F.min("level").alias("first"))
    return totals.join(levels, ["state", "cents"]).join(firsts, "state").select(
        "state", "provider_id", (F.col("cents").cast("double") / 100).alias("total_payments"),
        (F.col("level") - F.col("first") + 1).cast("int").alias("state_rank"))


def top_diagnoses_per_state(star: Star, k: int = 3) -> DataFrame:
    """The k most frequent diagnosis codes per hospital state."""
    f = _fact_with(star, hospital=("state",), diagnosis=("diagnosis_code",))
    counts = f.groupBy("state", "diagnosis_code").agg(F.count(F.lit(1)).alias("claims"))
    w = Window.partitionBy("state").orderBy(F.desc("claims"), "diagnosis_code")
    ranked = counts.withColumn("pos", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("pos") <= k).select("state", "pos", "diagnosis_code", "claims")


def discharges_by_weekday(star: Star) -> DataFrame:
    """Volume and mean stay by weekday of discharge (date dimension, discharge role)."""
    f = _fact_with(star, discharge_date=("day_of_week", "day_name"))
    return (f.groupBy("day_of_week", "day_name")
            .agg(F.count(F.lit(1)).alias("total_claims"), money.mean_rounded("length_of_stay", 1).alias("avg_los"))
            .orderBy("day_of_week"))


def payment_percentiles_by_diagnosis(star: Star) -> DataFrame:
    """Exact median and 90th percentile of payment per diagnosis code."""
    f = _fact_with(star, diagnosis=("diagnosis_code",))
    codes = f.select("diagnosis_code").distinct()
    pct = exact_percentiles(f, ["diagnosis_code"], "avg_payment",
                            {"median_payment": 0.5, "p90_payment": 0.9})
    return codes.join(pct, "diagnosis_code", "left").select(
        "diagnosis_code", F.coalesce("n", F.lit(0)).cast("long").alias("payments"),
        "median_payment", "p90_payment")


def distinct_patients_per_hospital(star: Star) -> DataFrame:
    """Exact distinct patients and claims per provider."""
    f = _fact_with(star, hospital=("provider_id",), patient=("patient_id",))
    return f.groupBy("provider_id").agg(F.countDistinct("patient_id").alias("patients"),
                                        F.count(F.lit(1)).alias("claims"))


def payment_outliers(star: Star, threshold: float = 3.0) -> DataFrame:
    """Claims whose payment lies more than ``threshold`` population standard
    deviations from their diagnosis mean.  Mean and deviation come from exact
    cent sums, so they do not depend on partitioning."""
    f = _fact_with(star, diagnosis=("diagnosis_code",)).where(F.col("avg_payment").isNotNull())
    c = money.cents("avg_payment").cast("decimal(38,0)")
    stats = f.groupBy("diagnosis_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum(c).alias("s1"), F.sum(c * c).alias("s2"))
    stats = stats.select(
        "diagnosis_code",
        (F.col("s1").cast("double") / F.col("n") / 100).alias("m"),
        (F.sqrt((F.col("n") * F.col("s2") - F.col("s1") * F.col("s1")).cast("double"))
         / F.col("n") / 100).alias("sd"))
    z = (F.col("avg_payment") - F.col("m")) / F.col("sd")
    return (f.join(F.broadcast(stats), "diagnosis_code")
            .where(F.col("sd") > 0)
            .select("claim_id", "diagnosis_code", "avg_payment", z.alias("z_score"))
            .where(F.abs("z_score") > threshold))


def patient_utilization_summary(star: Star) -> DataFrame:
    """Per patient: claims, first and last admission, stay days, total paid and
    number of distinct providers."""
    f = _fact_with(star, hospital=("provider_id",), patient=("patient_id",))
    agg = f.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("claims"), F.min("admit_date_key").alias("lo"),
        F.max("admit_date_key").alias("hi"), F.sum("length_of_stay").alias("stay_days"),
        money.total_money("avg_payment").alias("total_paid"),
        F.countDistinct("provider_id").alias("hospitals"))
    return agg.select("patient_id", "claims", date_from_key("lo").alias("first_admit"),
                      date_from_key("hi").alias("last_admit"), F.col("stay_days").cast("long"),
                      "total_paid", "hospitals")


def frequent_visitors(star: Star, k: int = 100) -> DataFrame:
    """The k patients with the most admissions (ties by patient_id)."""
    f = _fact_with(star, patient=("patient_id",))
    top = (f.groupBy("patient_id").agg(F.count(F.lit(1)).alias("claims"))
           .orderBy(F.desc("claims"), "patient_id").limit(k))
    # At most k rows remain, so one ordered window over them is cheap.
    w = Window.orderBy(F.desc("claims"), "patient_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "patient_id", "claims")


def diagnosis_pairs_per_patient(star: Star, min_patients: int = 20) -> DataFrame:
    """Patients per unordered pair of different diagnosis codes they carry.

    Claims are first reduced to distinct (patient, code); a patient can hold at
    most as many codes as the fixed diagnosis list, which bounds the pairs a
    single patient contributes however many claims they have.
    """
    f = _fact_with(star, patient=("patient_id",), diagnosis=("diagnosis_code",))
    pc = f.select("patient_id", "diagnosis_code").distinct()
    a = pc.select("patient_id", F.col("diagnosis_code").alias("code_a"))
    b = pc.select("patient_id", F.col("diagnosis_code").alias("code_b"))
    pairs = a.join(b, "patient_id").where(F.col("code_a") < F.col("code_b"))
    return (pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("patients"))
            .where(F.col("patients") >= min_patients))


def hospital_vs_national_by_diagnosis(star: Star, min_claims: int = 10) -> DataFrame:
    """Provider mean payment per diagnosis against the all-provider mean."""
    f = _fact_with(star, hospital=("provider_id",), diagnosis=("diagnosis_code",)).where(
        F.col("avg_payment").isNotNull())
    pair = f.groupBy("provider_id", "diagnosis_code").agg(
        F.count(F.lit(1)).alias("claims"), money.exact_mean_money("avg_payment").alias("hospital_mean"))
    national = f.groupBy("diagnosis_code").agg(money.exact_mean_money("avg_payment").alias("national_mean"))
    ratio = F.when(F.col("national_mean") != 0, F.col("hospital_mean") / F.col("national_mean"))
    return (pair.where(F.col("claims") >= min_claims).join(F.broadcast(national), "diagnosis_code")
            .select("provider_id", "diagnosis_code", "claims", "hospital_mean", "national_mean",
                    ratio.alias("ratio")))


def payer_state_pivot(star: Star) -> DataFrame:
    """Total payments per hospital state, one column per canonical payer and one
    for every other spelling (nulls included)."""
    f = _fact_with(star, hospital=("state",))
    cols = {"Medicare": "medicare", "Medicaid": "medicaid", "Private Insurance": "private_insurance",
            "Self-Pay": "self_pay"}
    aggs = [money.total_money(F.when(F.col("payer_type") == name, F.col("avg_payment"))).alias(alias)
            for name, alias in cols.items()]
    other = F.when(F.col("payer_type").isNull() | ~F.col("payer_type").isin(*PAYERS), F.col("avg_payment"))
    return f.groupBy("state").agg(*aggs, money.total_money(other).alias("other_payer"))


def diagnosis_category_rollup(star: Star) -> DataFrame:
    """Claims and payments per (category, code), per category and overall."""
    f = _fact_with(star, diagnosis=("category", "diagnosis_code"))
    agg = f.rollup("category", "diagnosis_code").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("total_claims"),
        money.total_money("avg_payment").alias("total_payments"))
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return agg.select(level.alias("level"), "category", "diagnosis_code", "total_claims", "total_payments")


def state_payer_cube(star: Star) -> DataFrame:
    """Claims for every (state, payer) present, each subtotal and the grand total."""
    f = _fact_with(star, hospital=("state",))
    agg = f.cube("state", "payer_type").agg(
        F.grouping("state").alias("_gs"), F.grouping("payer_type").alias("_gp"),
        F.count(F.lit(1)).alias("claims"))
    return agg.select("state", "payer_type", (F.col("_gs") == 0).alias("by_state"),
                      (F.col("_gp") == 0).alias("by_payer"), "claims")


def weekend_admission_los(star: Star) -> DataFrame:
    """Stay length and readmission rate of weekend versus weekday admissions per
    diagnosis category (unrounded, from exact sums)."""
    f = _fact_with(star, diagnosis=("category",), admit_date=("is_weekend",))
    return f.groupBy("category", "is_weekend").agg(
        F.count(F.lit(1)).alias("claims"), money.exact_mean("length_of_stay").alias("avg_los"),
        money.exact_mean("readmission_flag").alias("readmission_rate"))


def hospital_readmission_rates(star: Star, min_claims: int = 50) -> DataFrame:
    """Readmission rate per provider with at least ``min_claims`` claims."""
    f = _fact_with(star, hospital=("provider_id",))
    agg = f.groupBy("provider_id").agg(F.count(F.lit(1)).alias("claims"),
                                       F.sum("readmission_flag").alias("readmissions"))
    return agg.where(F.col("claims") >= min_claims).select(
        "provider_id", "claims", F.col("readmissions").cast("long"),
        money.pct_rounded(F.col("readmissions"), F.col("claims")).alias("readmission_rate_pct"))


def quarterly_payments_by_state(star: Star) -> DataFrame:
    """Claims and total payments per hospital state and calendar quarter of admission."""
    f = _fact_with(star, hospital=("state",), admit_date=("year", "quarter"))
    return f.groupBy("state", "year", "quarter").agg(
        F.count(F.lit(1)).alias("claims"), money.total_money("avg_payment").alias("total_payments"))


def monthly_trend_mom_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_trend_mom(load_star(spark, folder))


def rolling_12m_payments_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_12m_payments_by_state(load_star(spark, folder))


def hospital_rank_in_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_rank_in_state(load_star(spark, folder))


def top_diagnoses_per_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_diagnoses_per_state(load_star(spark, folder))


def discharges_by_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    return discharges_by_weekday(load_star(spark, folder))


def payment_percentiles_by_diagnosis_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_percentiles_by_diagnosis(load_star(spark, folder))


def distinct_patients_per_hospital_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_patients_per_hospital(load_star(spark, folder))


def payment_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_outliers(load_star(spark, folder))


def patient_utilization_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return patient_utilization_summary(load_star(spark, folder))


def frequent_visitors_job(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_visitors(load_star(spark, folder))


def diagnosis_pairs_per_patient_job(spark: SparkSession, folder: str) -> DataFrame:
    return diagnosis_pairs_per_patient(load_star(spark, folder))


def hospital_vs_national_by_diagnosis_job(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_vs_national_by_diagnosis(load_star(spark, folder))


def payer_state_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    return payer_state_pivot(load_star(spark, folder))


def diagnosis_category_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return diagnosis_category_rollup(load_star(spark, folder))


def state_payer_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    return state_payer_cube(load_star(spark, folder))


def weekend_admission_los_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekend_admission_los(load_star(spark, folder))


def hospital_readmission_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_readmission_rates(load_star(spark, folder))


def quarterly_payments_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarterly_payments_by_state(load_star(spark, folder))


# ---- reference SQL (DuckDB) -------------------------------------------------

_FH = "fact_claims f JOIN dim_hospitals h ON f.hospital_key = h.hospital_key"
_FD = "fact_claims f JOIN dim_diagnoses d ON f.diagnosis_key = d.diagnosis_key"
_CENTS = "CAST(round(f.avg_payment * 100) AS BIGINT)"
_MONTH = "make_date(CAST(f.admit_date_key // 10000 AS INT), CAST(f.admit_date_key // 100 % 100 AS INT), 1)"

MONTHLY_TREND_MOM_SQL = STAR_SQL + f"""
, monthly AS (SELECT {_MONTH} AS m, count(*) AS tc, sum({_CENTS}) AS cents FROM fact_claims f GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM monthly),
full_months AS (
  SELECT s.m, coalesce(mo.tc, 0) AS tc, mo.cents FROM spine s LEFT JOIN monthly mo ON s.m = mo.m
),
w AS (SELECT *, lag(tc) OVER (ORDER BY m) AS prev FROM full_months)
SELECT CAST(year(m) AS BIGINT) AS year, CAST(month(m) AS BIGINT) AS month, CAST(tc AS BIGINT) AS total_claims,
       CAST(cents AS DOUBLE) / 100 AS total_payments, CAST(prev AS BIGINT) AS prev_claims,
       {pct_rounded_sql('tc - prev', 'prev')} AS claims_change_pct
FROM w ORDER BY m
"""

ROLLING_12M_PAYMENTS_BY_STATE_SQL = STAR_SQL + f"""
, monthly AS (SELECT h.state, {_MONTH} AS m, sum({_CENTS}) AS cents FROM {_FH} GROUP BY 1, 2),
b AS (SELECT min(m) AS lo, max(m) AS hi FROM monthly),
spine AS (
  SELECT s.state, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS DATE) AS m
  FROM (SELECT DISTINCT state FROM monthly) s, b
),
full_months AS (
  SELECT s.state, s.m, coalesce(mo.cents, 0) AS cents FROM spine s
  LEFT JOIN monthly mo ON s.state IS NOT DISTINCT FROM mo.state AND s.m = mo.m
)
SELECT state, m AS month_start, CAST(cents AS DOUBLE) / 100 AS month_payments,
       CAST(sum(cents) OVER (PARTITION BY state ORDER BY m ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) / 100
         AS rolling_12m
FROM full_months
"""

HOSPITAL_RANK_IN_STATE_SQL = STAR_SQL + f"""
, t AS (SELECT h.state, h.provider_id, coalesce(sum({_CENTS}), 0) AS cents FROM {_FH} GROUP BY 1, 2)
SELECT state, provider_id, CAST(cents AS DOUBLE) / 100 AS total_payments,
       CAST(dense_rank() OVER (PARTITION BY state ORDER BY cents DESC) AS INTEGER) AS state_rank
FROM t
"""

TOP_DIAGNOSES_PER_STATE_SQL = STAR_SQL + f"""
, c AS (
  SELECT h.state, d.diagnosis_code, count(*) AS claims
  FROM {_FH} JOIN dim_diagnoses d ON f.diagnosis_key = d.diagnosis_key GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY claims DESC, diagnosis_code) AS pos FROM c)
SELECT state, CAST(pos AS INTEGER) AS pos, diagnosis_code, claims FROM r WHERE pos <= 3
"""

DISCHARGES_BY_WEEKDAY_SQL = STAR_SQL + f"""
SELECT d.day_of_week, d.day_name, count(*) AS total_claims,
       {mean_rounded_sql('f.length_of_stay', 1)} AS avg_los
FROM fact_claims f JOIN dim_date d ON f.discharge_date_key = d.date_key
GROUP BY 1, 2 ORDER BY 1
"""

PAYMENT_PERCENTILES_BY_DIAGNOSIS_SQL = STAR_SQL + f"""
, v AS (
  SELECT d.diagnosis_code, f.avg_payment,
         row_number() OVER (PARTITION BY d.diagnosis_code ORDER BY f.avg_payment) AS pos,
         count(f.avg_payment) OVER (PARTITION BY d.diagnosis_code) AS n
  FROM {_FD} WHERE f.avg_payment IS NOT NULL
),
codes AS (SELECT DISTINCT d.diagnosis_code FROM {_FD})
SELECT c.diagnosis_code, coalesce(max(v.n), 0) AS payments,
       max(CASE WHEN v.pos = ceil(v.n * 0.5) THEN v.avg_payment END) AS median_payment,
       max(CASE WHEN v.pos = ceil(v.n * 0.9) THEN v.avg_payment END) AS p90_payment
FROM codes c LEFT JOIN v ON c.diagnosis_code = v.diagnosis_code GROUP BY c.diagnosis_code
"""

DISTINCT_PATIENTS_PER_HOSPITAL_SQL = STAR_SQL + f"""
SELECT h.provider_id, count(DISTINCT p.patient_id) AS patients, count(*) AS claims
FROM {_FH} JOIN dim_patients p ON f.patient_key = p.patient_key GROUP BY 1
"""

PAYMENT_OUTLIERS_SQL = STAR_SQL + f"""
, r AS (SELECT f.claim_id, d.diagnosis_code, f.avg_payment, {_CENTS} AS c FROM {_FD} WHERE f.avg_payment IS NOT NULL),
s AS (
  SELECT diagnosis_code, count(*) AS n, sum(CAST(c AS HUGEINT)) AS s1, sum(CAST(c AS HUGEINT) * c) AS s2
  FROM r GROUP BY 1
),
st AS (
  SELECT diagnosis_code, CAST(s1 AS DOUBLE) / n / 100 AS m, sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE)) / n / 100 AS sd
  FROM s
)
SELECT r.claim_id, r.diagnosis_code, r.avg_payment, (r.avg_payment - st.m) / st.sd AS z_score
FROM r JOIN st ON r.diagnosis_code = st.diagnosis_code
WHERE st.sd > 0 AND abs((r.avg_payment - st.m) / st.sd) > 3
"""

PATIENT_UTILIZATION_SUMMARY_SQL = STAR_SQL + f"""
SELECT p.patient_id, count(*) AS claims,
       make_date(CAST(min(f.admit_date_key) // 10000 AS INT), CAST(min(f.admit_date_key) // 100 % 100 AS INT),
                 CAST(min(f.admit_date_key) % 100 AS INT)) AS first_admit,
       make_date(CAST(max(f.admit_date_key) // 10000 AS INT), CAST(max(f.admit_date_key) // 100 % 100 AS INT),
                 CAST(max(f.admit_date_key) % 100 AS INT)) AS last_admit,
       CAST(sum(f.length_of_stay) AS BIGINT) AS stay_days, {total_money_sql('f.avg_payment')} AS total_paid,
       count(DISTINCT h.provider_id) AS hospitals
FROM {_FH} JOIN dim_patients p ON f.patient_key = p.patient_key GROUP BY 1
"""

FREQUENT_VISITORS_SQL = STAR_SQL + """
, c AS (SELECT p.patient_id, count(*) AS claims FROM fact_claims f JOIN dim_patients p ON f.patient_key = p.patient_key GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY claims DESC, patient_id) AS INTEGER) AS rank, patient_id, claims
FROM c ORDER BY claims DESC, patient_id LIMIT 100
"""

DIAGNOSIS_PAIRS_PER_PATIENT_SQL = STAR_SQL + f"""
, pc AS (
  SELECT DISTINCT p.patient_id, d.diagnosis_code
  FROM {_FD} JOIN dim_patients p ON f.patient_key = p.patient_key
)
SELECT a.diagnosis_code AS code_a, b.diagnosis_code AS code_b, count(*) AS patients
FROM pc a JOIN pc b ON a.patient_id = b.patient_id AND a.diagnosis_code < b.diagnosis_code
GROUP BY 1, 2 HAVING count(*) >= 20
"""

HOSPITAL_VS_NATIONAL_BY_DIAGNOSIS_SQL = STAR_SQL + f"""
, r AS (SELECT h.provider_id, d.diagnosis_code, {_CENTS} AS c
        FROM {_FH} JOIN dim_diagnoses d ON f.diagnosis_key = d.diagnosis_key WHERE f.avg_payment IS NOT NULL),
pr AS (SELECT provider_id, diagnosis_code, count(*) AS claims, CAST(sum(c) AS DOUBLE) / count(c) / 100 AS hospital_mean
       FROM r GROUP BY 1, 2),
na AS (SELECT diagnosis_code, CAST(sum(c) AS DOUBLE) / count(c) / 100 AS national_mean FROM r GROUP BY 1)
SELECT pr.provider_id, pr.diagnosis_code, pr.claims, pr.hospital_mean, na.national_mean,
       CASE WHEN na.national_mean <> 0 THEN pr.hospital_mean / na.national_mean END AS ratio
FROM pr JOIN na ON pr.diagnosis_code = na.diagnosis_code WHERE pr.claims >= 10
"""

PAYER_STATE_PIVOT_SQL = STAR_SQL + f"""
SELECT h.state,
  CAST(sum(CASE WHEN f.payer_type = 'Medicare' THEN {_CENTS} END) AS DOUBLE) / 100 AS medicare,
  CAST(sum(CASE WHEN f.payer_type = 'Medicaid' THEN {_CENTS} END) AS DOUBLE) / 100 AS medicaid,
  CAST(sum(CASE WHEN f.payer_type = 'Private Insurance' THEN {_CENTS} END) AS DOUBLE) / 100 AS private_insurance,
  CAST(sum(CASE WHEN f.payer_type = 'Self-Pay' THEN {_CENTS} END) AS DOUBLE) / 100 AS self_pay,
  CAST(sum(CASE WHEN f.payer_type IS NULL OR f.payer_type NOT IN ('Medicare', 'Medicaid', 'Private Insurance', 'Self-Pay')
                THEN {_CENTS} END) AS DOUBLE) / 100 AS other_payer
FROM {_FH} GROUP BY 1
"""

DIAGNOSIS_CATEGORY_ROLLUP_SQL = STAR_SQL + f"""
SELECT CAST(CASE grouping(d.category, d.diagnosis_code) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       d.category, d.diagnosis_code, count(*) AS total_claims, {total_money_sql('f.avg_payment')} AS total_payments
FROM {_FD} GROUP BY ROLLUP (d.category, d.diagnosis_code)
"""

STATE_PAYER_CUBE_SQL = STAR_SQL + f"""
SELECT h.state, f.payer_type, grouping(h.state) = 0 AS by_state, grouping(f.payer_type) = 0 AS by_payer,
       count(*) AS claims
FROM {_FH} GROUP BY CUBE (h.state, f.payer_type)
"""

WEEKEND_ADMISSION_LOS_SQL = STAR_SQL + f"""
SELECT d.category, dt.is_weekend, count(*) AS claims,
       CAST(sum(f.length_of_stay) AS DOUBLE) / count(f.length_of_stay) AS avg_los,
       CAST(sum(f.readmission_flag) AS DOUBLE) / count(f.readmission_flag) AS readmission_rate
FROM {_FD} JOIN dim_date dt ON f.admit_date_key = dt.date_key GROUP BY 1, 2
"""

HOSPITAL_READMISSION_RATES_SQL = STAR_SQL + f"""
SELECT h.provider_id, count(*) AS claims, CAST(sum(f.readmission_flag) AS BIGINT) AS readmissions,
       {pct_rounded_sql('sum(f.readmission_flag)', 'count(*)')} AS readmission_rate_pct
FROM {_FH} GROUP BY 1 HAVING count(*) >= 50
"""

QUARTERLY_PAYMENTS_BY_STATE_SQL = STAR_SQL + f"""
SELECT h.state, dt.year, dt.quarter, count(*) AS claims, {total_money_sql('f.avg_payment')} AS total_payments
FROM {_FH} JOIN dim_date dt ON f.admit_date_key = dt.date_key GROUP BY 1, 2, 3
"""


# ---- case-mix and stay comparisons ------------------------------------------

def provider_cost_index(star: Star) -> DataFrame:
    """Observed against expected payments per provider.

    Each claim's expected payment is the all-provider mean payment of its
    (diagnosis, canonical payer) cell; a provider's index is its observed
    total over its expected total, so 1.0 means it is paid like the average
    provider for the same case and payer mix.  Cells are few (diagnoses x
    payers), so their means are broadcast.
    """
    f = _fact_with(star, hospital=("provider_id",), diagnosis=("diagnosis_code",)).where(
        F.col("avg_payment").isNotNull())
    f = f.withColumn("payer", F.coalesce(canonical_payer("payer_type"), F.lit("Unknown")))
    cells = f.groupBy("diagnosis_code", "payer").agg(F.count(F.lit(1)).alias("cell_n"),
                                                     money.sum_cents("avg_payment").alias("cell_cents"))
    per = f.groupBy("provider_id", "diagnosis_code", "payer").agg(
        F.count(F.lit(1)).alias("n"), money.sum_cents("avg_payment").alias("cents"))
    expected = F.col("n") * F.col("cell_cents").cast("double") / F.col("cell_n") / 100
    joined = per.join(F.broadcast(cells), ["diagnosis_code", "payer"])
    agg = joined.groupBy("provider_id").agg(
        F.sum("n").alias("claims"), (F.sum("cents").cast("double") / 100).alias("observed_payments"),
        F.sum(expected).alias("_expected"))
    return agg.select(
        "provider_id", F.col("claims").cast("long"), "observed_payments",
        F.round("_expected", 2).alias("expected_payments"),
        F.round(F.when(F.col("_expected") > 0, F.col("observed_payments") / F.col("_expected")), 4)
        .alias("cost_index"))


def provider_cost_index_job(spark: SparkSession, folder: str) -> DataFrame:
    return provider_cost_index(load_star(spark, folder))


def stay_vs_typical_by_diagnosis(star: Star, long_factor: float = 2.0) -> DataFrame:
    """Per diagnosis: claims with a stay, their mean stay (one decimal), the
    list's typical stay, the ratio of the exact mean to it (three decimals) and
    claims staying more than ``long_factor`` times the typical length."""
    f = _fact_with(star, diagnosis=("diagnosis_code", "avg_los_days")).where(F.col("length_of_stay").isNotNull())
    agg = f.groupBy("diagnosis_code", "avg_los_days").agg(
        F.count(F.lit(1)).alias("claims"), money.mean_rounded("length_of_stay", 1).alias("mean_stay"),
        money.exact_mean("length_of_stay").alias("_mean"),
        F.count_if(F.col("length_of_stay") > F.col("avg_los_days") * long_factor).alias("long_stays"))
    return agg.select("diagnosis_code", "claims", "mean_stay", F.col("avg_los_days").alias("typical_stay"),
                      F.round(F.col("_mean") / F.col("avg_los_days"), 3).alias("stay_ratio"), "long_stays")


def stay_vs_typical_by_diagnosis_job(spark: SparkSession, folder: str) -> DataFrame:
    return stay_vs_typical_by_diagnosis(load_star(spark, folder))


PROVIDER_COST_INDEX_SQL = STAR_SQL + f"""
, r AS (
  SELECT h.provider_id, d.diagnosis_code, {_CENTS} AS c,
         CASE lower(regexp_replace(trim(f.payer_type, ' '), ' +', ' ', 'g'))
           WHEN 'medicare' THEN 'Medicare' WHEN 'medicaid' THEN 'Medicaid'
           WHEN 'private insurance' THEN 'Private Insurance' WHEN 'self-pay' THEN 'Self-Pay'
           WHEN 'self pay' THEN 'Self-Pay' ELSE 'Unknown' END AS payer
  FROM {_FH} JOIN dim_diagnoses d ON f.diagnosis_key = d.diagnosis_key WHERE f.avg_payment IS NOT NULL
),
cells AS (SELECT diagnosis_code, payer, count(*) AS cell_n, sum(c) AS cell_cents FROM r GROUP BY 1, 2),
per AS (SELECT provider_id, diagnosis_code, payer, count(*) AS n, sum(c) AS cents FROM r GROUP BY 1, 2, 3),
agg AS (
  SELECT per.provider_id, sum(per.n) AS claims, CAST(sum(per.cents) AS DOUBLE) / 100 AS observed_payments,
         sum(per.n * CAST(cells.cell_cents AS DOUBLE) / cells.cell_n / 100) AS e
  FROM per JOIN cells ON per.diagnosis_code = cells.diagnosis_code AND per.payer = cells.payer
  GROUP BY per.provider_id
)
SELECT provider_id, CAST(claims AS BIGINT) AS claims, observed_payments, round(e, 2) AS expected_payments,
       round(CASE WHEN e > 0 THEN observed_payments / e END, 4) AS cost_index
FROM agg
"""

STAY_VS_TYPICAL_BY_DIAGNOSIS_SQL = STAR_SQL + f"""
SELECT d.diagnosis_code, count(*) AS claims, {mean_rounded_sql('f.length_of_stay', 1)} AS mean_stay,
       d.avg_los_days AS typical_stay,
       round((CAST(sum(f.length_of_stay) AS DOUBLE) / count(f.length_of_stay)) / d.avg_los_days, 3) AS stay_ratio,
       count_if(f.length_of_stay > d.avg_los_days * 2.0) AS long_stays
FROM {_FD} WHERE f.length_of_stay IS NOT NULL GROUP BY d.diagnosis_code, d.avg_los_days
"""

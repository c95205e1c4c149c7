"""Nights in hospital: patients billed twice for the same night, and daily occupancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.functions import money
from carestar.functions.calendar import date_from_key
from carestar.operators.versions import current_claims
from carestar.plans.star import STAR_SQL, Star, load_star, pct_rounded_sql
from carestar.sources.raw import read_raw


def _week(day: str | Column) -> Column:
    return F.floor(F.unix_date(day) / 7)


def concurrent_stays(current: DataFrame) -> DataFrame:
    """Pairs of a patient's claims from different providers that share at least one night.

    Of two such stays, the one admitted later starts on a night of the other.  So each
    stay is looked up once, under the week of its admission, among stays listed under
    every week they touch: a pair meets once, and stays of one patient that lie weeks
    apart never meet.
    """
    stays = current.where("provider_id IS NOT NULL AND patient_id IS NOT NULL AND discharge_date > admit_date").select(
        "patient_id", F.struct("admit_date", "claim_id", "discharge_date", F.col("provider_id").alias("provider"),
                               F.col("avg_payment").alias("payment")).alias("stay"))
    later = stays.select("patient_id", _week("stay.admit_date").alias("week"), F.col("stay").alias("later"))
    weeks = F.sequence(_week("stay.admit_date"), _week(F.date_sub("stay.discharge_date", 1)))
    earlier = stays.select("patient_id", F.explode(weeks).alias("week"), F.col("stay").alias("earlier"))
    pairs = later.join(earlier, ["patient_id", "week"]).where(
        (F.col("later.provider") != F.col("earlier.provider"))
        & (F.col("later.admit_date") < F.col("earlier.discharge_date"))
        & (F.struct("earlier.admit_date", "earlier.claim_id") < F.struct("later.admit_date", "later.claim_id")))
    swapped = F.col("later.claim_id") < F.col("earlier.claim_id")
    nights = F.datediff(F.least("later.discharge_date", "earlier.discharge_date"), F.col("later.admit_date"))
    return (pairs.select("patient_id", nights.alias("shared_nights"),
                         F.when(swapped, F.col("later")).otherwise(F.col("earlier")).alias("a"),
                         F.when(swapped, F.col("earlier")).otherwise(F.col("later")).alias("b"))
            .select("patient_id", F.col("a.claim_id").alias("claim_a"), F.col("b.claim_id").alias("claim_b"),
                    F.col("a.provider").alias("provider_a"), F.col("b.provider").alias("provider_b"), "shared_nights",
                    F.col("a.payment").alias("payment_a"), F.col("b.payment").alias("payment_b")))


def concurrent_stays_job(spark: SparkSession, folder: str) -> DataFrame:
    return concurrent_stays(current_claims(read_raw(spark, folder, "claims")))


def hospital_daily_census(star: Star) -> DataFrame:
    """Patients in each provider's beds per day, from the admit date up to the day before
    discharge.  A patient with overlapping claims counts once.

    Nights aren't listed.  A patient's stays at a provider are cut where they overlap an earlier
    one, so each only adds one patient on its first day and takes one away after its last.  The
    running sum of these changes is the number of inpatients until the next change.  Stays of one
    patient that start on one day count as the longest, so a group is no larger than the calendar.
    """
    first, end = date_from_key("admit_date_key"), date_from_key("discharge_date_key")
    stays = (star.fact_claims.where("discharge_date_key > admit_date_key")
             .groupBy("hospital_key", "patient_key", first.alias("first")).agg(F.max(end).alias("end")))
    before = Window.partitionBy("hospital_key", "patient_key").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    cut = stays.withColumn("first", F.greatest("first", F.max("end").over(before))).where("first < end")
    changes = (cut.select("hospital_key", F.explode(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("change")),
                                                            F.struct(F.col("end").alias("day"), F.lit(-1).alias("change")))).alias("c"))
               .groupBy("hospital_key", "c.day").agg(F.sum("c.change").alias("change")))
    days = Window.partitionBy("hospital_key").orderBy("day")
    census = (changes.select("hospital_key", F.sum("change").over(days).alias("inpatients"), "day", F.lead("day").over(days).alias("next"))
              .where("inpatients > 0")
              .select("hospital_key", "inpatients", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day")))
    return census.join(star.dim_hospitals, "hospital_key").select(
        "provider_id", "day", "inpatients", "bed_count",
        money.pct_rounded(F.col("inpatients"), F.col("bed_count")).alias("occupancy_pct"))


def hospital_daily_census_job(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_daily_census(load_star(spark, folder))


CONCURRENT_STAYS_SQL = """
WITH s AS (
  SELECT * FROM (SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) = 1)
  WHERE provider_id IS NOT NULL AND patient_id IS NOT NULL AND discharge_date > admit_date
)
SELECT a.patient_id, a.claim_id AS claim_a, b.claim_id AS claim_b, a.provider_id AS provider_a, b.provider_id AS provider_b,
       CAST(least(a.discharge_date, b.discharge_date) - greatest(a.admit_date, b.admit_date) AS INTEGER) AS shared_nights,
       a.avg_payment AS payment_a, b.avg_payment AS payment_b
FROM s a JOIN s b ON a.patient_id = b.patient_id AND a.claim_id < b.claim_id AND a.provider_id <> b.provider_id
  AND a.admit_date < b.discharge_date AND b.admit_date < a.discharge_date
"""

HOSPITAL_DAILY_CENSUS_SQL = STAR_SQL + f"""
, n AS (
  SELECT h.provider_id, h.bed_count, p.patient_id,
         unnest(generate_series(l.admit_date, l.discharge_date - 1, INTERVAL 1 DAY)) AS day
  FROM loadable l JOIN dim_hospitals h ON l.hospital_key = h.hospital_key JOIN dim_patients p ON l.patient_key = p.patient_key
),
c AS (SELECT provider_id, CAST(day AS DATE) AS day, count(DISTINCT patient_id) AS inpatients, bed_count FROM n GROUP BY ALL)
SELECT provider_id, day, inpatients, bed_count, {pct_rounded_sql('inpatients', 'bed_count')} AS occupancy_pct FROM c
"""

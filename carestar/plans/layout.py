"""Layouts of the stored fact that spare later queries work.

* Bucketed: fact and patients are divided alike by patient_key and sorted within each bucket, so
  a join of the two moves no rows.
* Clustered: the fact follows a Z-order curve over admit date, hospital and payer, so a filter on
  any one of them skips most files by the least and greatest values that Parquet keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.functions import money
from carestar.operators.keys import number_rows
from carestar.plans.refresh import job_namespace
from carestar.plans.star import STAR_SQL, load_star, total_money_sql
from carestar.session import fresh_folder, stored

#: Halvings of each column's rows that the curve goes by.
HALVINGS = 4


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int = 32) -> DataFrame:
    """Replace ``table`` by the rows of ``df``, in one sorted file per bucket of ``key``."""
    (df.repartition(buckets, key).sortWithinPartitions(key)
     .write.mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(table))
    return df.sparkSession.table(table)


def patient_totals(fact: DataFrame, patients: DataFrame) -> DataFrame:
    """patient_key, patient_id, claims and total_payments for every row of ``patients``.  Neither side
    is moved if both are bucketed alike by patient_key."""
    totals = fact.groupBy("patient_key").agg(F.count(F.lit(1)).alias("claims"), money.total_money("avg_payment").alias("total_payments"))
    return (patients.hint("merge").join(totals, "patient_key", "left")
            .select("patient_key", "patient_id", F.coalesce("claims", F.lit(0)).cast("long").alias("claims"), "total_payments"))


def bucketed_star_job(spark: SparkSession, folder: str, buckets: int = 32) -> DataFrame:
    """The fact and the patient dimension stored in ``buckets``, and joined: patient_key, patient_id, bucket, claims, total_payments."""
    star, namespace = load_star(spark, folder, number_claims=True), job_namespace(spark, "buckets")
    fact = write_bucketed(star.fact_claims, f"`{namespace}`.fact_claims", "patient_key", buckets)
    patients = write_bucketed(star.dim_patients, f"`{namespace}`.dim_patients", "patient_key", buckets)
    # Rows are dealt to buckets by the same hash that Spark joins by.
    bucket = F.pmod(F.hash("patient_key"), F.lit(buckets)).cast("int")
    return patient_totals(fact, patients).select("patient_key", "patient_id", bucket.alias("bucket"), "claims", "total_payments")


def _halves(share: Column) -> list[Column]:
    """The first binary digits of a share between 0 and 1: which half, which quarter, ..."""
    return [F.floor(share * 2 ** k) % 2 for k in range(1, HALVINGS + 1)]


def clustered(fact: DataFrame, columns: list[str], files: int) -> DataFrame:
    """``fact`` with ``file``, from 0: parts of equal size along a Z-order curve over ``columns``.

    A value's place is the share of rows with smaller ones, so frequent values take as much of the curve
    as they have rows.  There are few different values beside the rows, so they are ranked in one task.
    """
    total = fact.count()
    placed = fact
    for k, column in enumerate(columns):
        counts = fact.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("n"))
        below = F.sum("n").over(Window.orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n") / 2
        ranks = stored(counts.select("_value", (below / total).alias(f"_share_{k}")), "value-shares")
        placed = placed.join(ranks, F.col(column).eqNullSafe(F.col("_value")), "left").drop("_value")
    digits = [_halves(F.col(f"_share_{k}")) for k in range(len(columns))]
    curve = [digits[k][level] for level in range(HALVINGS) for k in range(len(columns))]
    place = sum((digit * 2 ** (len(curve) - 1 - at) for at, digit in enumerate(curve)), F.lit(0))
    numbered = number_rows(placed.select(*fact.columns, place.alias("_place")), ["_place", *columns, "claim_key"], "_number")
    return numbered.withColumn("file", F.floor((F.col("_number") - 1) * files / max(total, 1)).cast("int")).drop("_number", "_place")


def write_clustered(fact: DataFrame, path: str, files: int = 64) -> DataFrame:
    """Replace the contents of ``path`` by the fact in so many files of equal size; returns for each its
    name, rows and ranges of admit_date_key, hospital_key and payer_type."""
    columns = ["admit_date_key", "hospital_key", "payer_type"]
    clustered(fact, columns, files).repartitionById(files, "file").drop("file").write.mode("overwrite").parquet(path)
    ranges = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max))]
    return (fact.sparkSession.read.schema(fact.schema).parquet(path).groupBy(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"))
            .agg(F.count(F.lit(1)).alias("claims"), *ranges))


def clustered_fact_layout_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_clustered(load_star(spark, folder, number_claims=True).fact_claims, fresh_folder(spark, "fact-clustered"))


BUCKETED_STAR_SQL = STAR_SQL + f"""
SELECT p.patient_key, p.patient_id, count(f.claim_key) AS claims, {total_money_sql("f.avg_payment")} AS total_payments
FROM dim_patients p LEFT JOIN fact_claims f ON p.patient_key = f.patient_key GROUP BY 1, 2
"""

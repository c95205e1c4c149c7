"""Provider networks: patient transfers and providers linked by shared patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.calendar import date_from_key
from carestar.operators.graph import min_label_components, weighted_pagerank
from carestar.operators.sequences import previous_in_segment
from carestar.plans.star import Star, load_star


def provider_visits(star: Star) -> DataFrame:
    """Fact claims with provider_id, patient_id and admit date."""
    f = (star.fact_claims.join(star.dim_hospitals.select("hospital_key", "provider_id"), "hospital_key")
         .join(star.dim_patients.select("patient_key", "patient_id"), "patient_key"))
    return f.select("claim_id", "provider_id", "patient_id", date_from_key("admit_date_key").alias("admit_date"))


def transfer_edges(visits: DataFrame) -> DataFrame:
    """Weighted edges a -> b: consecutive claims of one patient (by admit date,
    then claim_id) at different providers."""
    seq = previous_in_segment(visits, "patient_id", ["admit_date"], "claim_id", ["provider_id"])
    moves = seq.where(F.col("prev_provider_id").isNotNull() & (F.col("prev_provider_id") != F.col("provider_id")))
    return moves.groupBy(F.col("prev_provider_id").alias("src"), F.col("provider_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))


def hospital_transfer_pagerank(star: Star) -> DataFrame:
    visits = provider_visits(star)
    nodes = visits.select(F.col("provider_id").alias("id")).distinct()
    ranks = weighted_pagerank(nodes, transfer_edges(visits))
    return ranks.select(F.col("id").alias("provider_id"), "rank")


def hospital_transfer_pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_transfer_pagerank(load_star(spark, folder))


def hospital_shared_patient_components(star: Star) -> DataFrame:
    visits = provider_visits(star)
    labels = min_label_components(visits, "provider_id", "patient_id")
    return labels.select("provider_id", F.col("label").alias("component_id"))


def hospital_shared_patient_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_shared_patient_components(load_star(spark, folder))

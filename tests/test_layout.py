"""Stored layouts: what they hold, and what work they spare."""

from __future__ import annotations

from pyspark.sql import functions as F

from carestar.plans import layout
from carestar.plans.star import load_star
from carestar.session import fresh_folder
from tests import oracle


def test_bucketed_tables_join_without_moving_rows(spark, sf001):
    df = layout.bucketed_star_job(spark, sf001)
    oracle.check(df.drop("bucket"), sf001, layout.BUCKETED_STAR_SQL)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    namespace = "carestar_buckets"
    for table in ("fact_claims", "dim_patients"):
        files = spark.table(f"{namespace}.{table}").select("patient_key", F.input_file_name().alias("file"))
        # Bucket numbers stand in the file names.
        stored = files.select("patient_key", F.regexp_extract("file", r"_(\d{5})\.", 1).cast("int").alias("stored"))
        assert stored.join(df, "patient_key").where("stored != bucket").count() == 0


def test_filters_on_clustered_columns_skip_files(spark, sf01):
    fact, path = load_star(spark, sf01, number_claims=True).fact_claims, fresh_folder(spark, "clustered")
    for _ in range(2):
        files = layout.write_clustered(fact, path).collect()
    back = spark.read.schema(fact.schema).parquet(path)
    assert back.exceptAll(fact).count() == fact.exceptAll(back).count() == 0
    total = sum(f.claims for f in files)
    assert len(files) == 64 and max(f.claims for f in files) <= 2 * total / 64
    for column, most in [("admit_date_key", 0.45), ("hospital_key", 0.45), ("payer_type", 0.65)]:
        values = fact.where(F.col(column).isNotNull()).groupBy(column).count().collect()
        ranges = [(f[f"min_{column}"], f[f"max_{column}"]) for f in files if f[f"min_{column}"] is not None]
        read = sum(v["count"] * sum(a <= v[column] <= b for a, b in ranges) for v in values) / sum(v["count"] for v in values) / len(files)
        print(column, read)
        assert read <= most


def test_layouts_of_few_rows_and_none(spark, sf001):
    fact = load_star(spark, sf001, number_claims=True).fact_claims
    for rows in (3, 0):
        files = layout.write_clustered(fact.limit(rows), fresh_folder(spark, "clustered-few"))
        assert files.select(F.coalesce(F.sum("claims"), F.lit(0))).first()[0] == rows

"""Read the raw feeds with their declared schemas (never inferred)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar import schemas
from carestar.sources.csv import read_csv


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw feed stored as Parquet under ``folder/<table>.parquet``."""
    return spark.read.schema(schemas.RAW[table]).parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_raw_csv(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw feed from the header CSV files in ``folder/<table>``, which hold each key once and so
    have no column for the version's time; it is added as null."""
    times = {"last_updated", "received_at"}
    written = T.StructType([f for f in schemas.RAW[table] if f.name not in times])
    rows = read_csv(spark, f"{folder.rstrip('/')}/{table}", written)
    return rows.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RAW[table] if f.name in times])


@dataclass
class RawTables:
    """The raw feeds a star is built from."""

    hospitals: DataFrame
    patients: DataFrame
    diagnoses: DataFrame
    claims: DataFrame
    claim_updates: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str, updates: bool = False) -> "RawTables":
        return cls(
            hospitals=read_raw(spark, folder, "hospitals"),
            patients=read_raw(spark, folder, "patients"),
            diagnoses=read_raw(spark, folder, "diagnoses"),
            claims=read_raw(spark, folder, "claims"),
            claim_updates=read_raw(spark, folder, "claim_updates") if updates else None,
        )

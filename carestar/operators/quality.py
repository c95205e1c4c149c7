"""Column profiling and null checks over arbitrary DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each listed column, in one pass."""
    if not columns:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, null_rows bigint")
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    return counts.select(F.explode(pairs).alias("p")).select(
        F.lit(table).alias("table_name"), "p.column_name", "p.null_rows")


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column.

    Values are unpivoted to (column, text) pairs, made distinct with a
    map-side partial aggregate, then counted per column, so a very common
    value never gathers its rows in one task.
    """
    cols = df.columns
    totals = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)])
    nulls = totals.select("rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("nulls"))
        for i, c in enumerate(cols)])).alias("p")).select("rows", "p.column_name", "p.nulls")
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols
    ])).alias("p")).select("p.column_name", "p.v").where(F.col("v").isNotNull())
    distinct = values.distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"))
    return (nulls.join(distinct, "column_name", "left")
            .select(F.lit(table).alias("table_name"), "column_name", "rows", "nulls",
                    F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")))


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Keys on more than one row, with their row count and number of distinct rows.

    Rows are first reduced to (distinct row, count) with a partial aggregate,
    so exact repeats collapse before the shuffle by key.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").alias("row_count"),
                                       F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("row_count") > 1).select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
        F.col("row_count").cast("long"), F.col("distinct_rows").cast("long"))

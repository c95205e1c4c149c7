"""The star's tables in Spark's catalog: namespace, DDL and safe overwrites.

Parquet tables store a NOT NULL flag only as metadata and accept nulls
anyway, so the required flags are recorded in a table property and
enforced by a null check before every write.  An overwrite writes the cast
rows once into a new folder (a bad value fails there, leaving the table as
it was) and then points the table at that folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar import schemas
from carestar.session import COMPACT

#: Former copies of a table that stay for readers still at work, of those that this process wrote.
KEPT_COPIES = 2
_written: dict[str, list[str]] = {}
REQUIRED_PROPERTY = "carestar.required"
DROP_ORDER = ["fact_claims", "dim_date", "dim_diagnoses", "dim_patients", "dim_hospitals"]


class RequiredColumnsError(ValueError):
    """Raised when a write would store nulls in required columns."""


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it does not exist (optionally at ``location``)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{loc}")


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" + ("" if f.nullable else " NOT NULL")
                     for f in schema.fields)


def create_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Define an empty Parquet table if it does not exist (no data files are written)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl_columns(schemas.as_nullable(schema))}) USING parquet")


def create_star_tables(spark: SparkSession, namespace: str) -> None:
    """Drop the five star tables if present (fact first), then define them empty."""
    for name in DROP_ORDER:
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
    create_missing_tables(spark, namespace)


def create_missing_tables(spark: SparkSession, namespace: str) -> None:
    """Define those of the five star tables that don't exist, empty; others stay as they are."""
    for name, schema in schemas.STAR.items():
        required = ",".join(schemas.required_columns(schema))
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({_ddl_columns(schema)}) USING parquet "
                  f"TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{required}')")


def describe_tables(spark: SparkSession, namespace: str, tables: list[str]) -> DataFrame:
    """One row per column of each table as the catalog stores it: table_name,
    position (1-based), column_name, data_type and the required flag."""
    rows = []
    for name in tables:
        full = f"`{namespace}`.`{name}`"
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}
        required = set(filter(None, props.get(REQUIRED_PROPERTY, "").split(",")))
        for pos, field in enumerate(spark.table(full).schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString(), field.name in required))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, required boolean")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order ``df`` to ``schema``; under ANSI mode a bad value raises."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def check_required(df: DataFrame, schema: T.StructType, table: str) -> None:
    """Refuse a write that would store nulls in required columns."""
    required = schemas.required_columns(schema)
    if not required:
        return
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first().asDict()
    bad = {c: n for c, n in counts.items() if n}
    if bad:
        raise RequiredColumnsError(f"{table}: nulls in required columns {bad}")


def table_location(spark: SparkSession, table: str) -> str:
    """The folder a catalog table currently reads from."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row["col_name"] == "Location":
            return row["data_type"].rstrip("/")
    raise ValueError(f"{table} has no location")


def overwrite_table(df: DataFrame, table: str, schema: T.StructType, check: bool = True) -> int:
    """Replace the rows of ``table`` with ``df`` cast to ``schema``; returns the
    number of rows loaded.

    The rows are written once, into a new folder beside the table's current
    one, and checked there (a value that breaks the declared types fails the
    write; with ``check``, nulls in required columns are refused).  Only then
    is the table switched to the new folder, a metadata change, so a failed
    load leaves the previous contents in place.  Earlier folders are left as
    they are.
    """
    spark = df.sparkSession
    conformed = conform(df, schema)
    current = table_location(spark, table)
    parent, name = current.rsplit("/", 1)
    base = name.split("__v", 1)[0]
    target = f"{parent}/{base}__v{uuid.uuid4().hex[:12]}"
    seen = Observation(f"rows_loaded_{uuid.uuid4().hex[:8]}")
    conformed.observe(seen, F.count(F.lit(1)).alias("rows")).write.options(**COMPACT).mode("errorifexists").parquet(target)
    if check:
        check_required(spark.read.schema(schemas.as_nullable(schema)).parquet(target), schema, table)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    spark.sql(f"REFRESH TABLE {table}")
    _remove_old_copies(spark, f"{parent}/{base}", target)
    return int(seen.get["rows"])


def _remove_old_copies(spark: SparkSession, name: str, target: str) -> None:
    """Note ``target`` as the newest copy of ``name``, and remove the oldest beyond those kept."""
    copies = _written.setdefault(name, [])
    copies.append(target)
    while len(copies) > KEPT_COPIES + 1:
        old = spark._jvm.org.apache.hadoop.fs.Path(copies.pop(0))
        old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)


def overwrite_parts(df: DataFrame, column: str, tables: dict[int, tuple[str, T.StructType]]) -> None:
    """Replace the rows of several tables by those of ``df``, which is worked out once for all of them.

    A row goes to the table that its integer ``column`` names.  Rows are written once, into a new folder
    with a part for each table, and then each table is switched to its part.  What a table doesn't hold is
    left out of its part.
    """
    spark = df.sparkSession
    kinds = {f.name: f.dataType for _, schema in tables.values() for f in schema.fields}
    holders = {name: [number for number, (_, schema) in tables.items() if name in schema.names] for name in kinds}
    rows = df.select(column, *(F.when(F.col(column).isin(holders[name]), F.col(name).cast(kind)).alias(name) for name, kind in kinds.items()))
    base = re.sub("__parts[0-9a-f]{12}/.*", "", table_location(spark, next(iter(tables.values()))[0]))
    target = f"{base}__parts{uuid.uuid4().hex[:12]}"
    rows.write.options(**COMPACT).partitionBy(column).parquet(target)
    for number, (table, _) in tables.items():
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}/{column}={number}'")
        spark.sql(f"REFRESH TABLE {table}")
    _remove_old_copies(spark, f"{base}__parts", target)


def create_partitioned_table(spark: SparkSession, table: str, schema: T.StructType, column: str, folder: str) -> None:
    """Define an empty Parquet table with a partition for each value of an integer ``column``.  Dropping
    the table or a partition leaves the files."""
    spark.sql(f"CREATE TABLE {table} ({_ddl_columns(schemas.as_nullable(schema))}) USING parquet PARTITIONED BY ({column}) LOCATION '{folder}'")


def replace_partitions(df: DataFrame, table: str, column: str, values: list[int] | None = None) -> None:
    """Replace the partitions of ``values`` (default: those in ``df``) by the rows of ``df``.

    All rows are written before anything changes; then each partition is switched to its new
    folder, or dropped if it has no rows left.  Other partitions aren't touched.  Every task writes
    files of its own, so ``df`` should hold the rows of a partition in few tasks.
    """
    spark = df.sparkSession
    target = f"{table_location(spark, table)}/v{uuid.uuid4().hex[:12]}"
    df.write.options(**COMPACT).partitionBy(column).parquet(target)
    filled = {r[0] for r in spark.read.schema(df.schema).parquet(target).select(column).distinct().collect()}
    present = {int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    parts = {value: f"PARTITION ({column} = {value})" for value in filled | set(values or [])}
    for value in filled & present:
        spark.sql(f"ALTER TABLE {table} {parts[value]} SET LOCATION '{target}/{column}={value}'")
    if filled - present:
        spark.sql(f"ALTER TABLE {table} ADD " + " ".join(f"{parts[v]} LOCATION '{target}/{column}={v}'" for v in filled - present))
    if present & parts.keys() - filled:
        spark.sql(f"ALTER TABLE {table} DROP " + ", ".join(parts[v] for v in present & parts.keys() - filled))
    spark.sql(f"REFRESH TABLE {table}")

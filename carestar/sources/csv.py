"""CSV exchange files with a header line, read back with a declared schema.

Writing keeps every value exactly: no trimming of leading or trailing
spaces, RFC-4180 quoting (a quote inside a value is doubled), microsecond
UTC timestamps and full-precision doubles.  Only an empty field is null; any
other text, including NA, is a value.  Reading checks the header against the
declared schema and rejects a file whose column names differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"
#: A value may hold line breaks, so one task reads a whole file; files are kept small for that.
ROWS_PER_FILE = 500_000

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as header CSV files into ``path``, replacing what is there."""
    df.write.mode("overwrite").options(**_COMMON).option("maxRecordsPerFile", rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files with ``schema`` declared.

    ``enforceSchema=false`` makes Spark compare each file's header with the
    schema's column names and fail on a mismatch instead of re-mapping
    columns by position; ``FAILFAST`` raises on a malformed value.
    """
    return (spark.read.schema(schema).options(**_COMMON)
            .option("enforceSchema", "false").option("mode", "FAILFAST")
            .option("multiLine", "true").csv(path))

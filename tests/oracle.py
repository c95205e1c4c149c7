"""Compare a Spark result with DuckDB running reference SQL over the same files."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pyarrow as pa

RAW_TABLES = ["hospitals", "patients", "diagnoses", "claims", "claim_updates"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _rows(table: pa.Table) -> list[tuple]:
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return [tuple(_norm_value(v) for v in rec) for rec in zip(*cols)] if cols else []


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, tol: float = 0.0):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) and isinstance(y, (float, int)) and x is not None:
                ok = x == y or abs(x - y) <= tol * max(1.0, abs(y))
                assert ok, f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"


def spark_rows(df) -> list[tuple]:
    return _rows(df.toArrow())


def duck_rows(folder: str, sql: str) -> list[tuple]:
    return _rows(duck(folder).sql(sql).to_arrow_table())


def check(df, folder: str, sql: str, ordered: bool = False, tol: float = 0.0):
    """Spark result equals the SQL result (as a multiset unless ``ordered``)."""
    same_rows(spark_rows(df), duck_rows(folder, sql), ordered=ordered, tol=tol)


def same_rows_abs(actual: list[tuple], expected: list[tuple], tol: float):
    """Multiset equality with an absolute tolerance on floating columns."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    actual = sorted(actual, key=_key)
    expected = sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol + 1e-9, f"{x} != {y}\n{a}\n{e}"
            else:
                assert x == y, f"{x!r} != {y!r}\n{a}\n{e}"

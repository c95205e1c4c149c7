"""Surrogate numbering and lookups: exact keys at any partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from carestar.operators.keys import lookup_key, number_rows
from carestar.operators.versions import number_latest
from carestar.sources.raw import read_raw


def test_keys_are_gap_free_and_follow_the_order(spark, sf001):
    claims = read_raw(spark, sf001, "claims").select("claim_id", "received_at")
    keyed = number_rows(claims, ["claim_id", "received_at"], "row_key").toPandas()
    n = claims.count()
    assert sorted(keyed.row_key) == list(range(1, n + 1))
    by_key = keyed.sort_values("row_key")
    by_order = keyed.sort_values(["claim_id", "received_at"], kind="stable")
    assert list(by_key.claim_id) == list(by_order.claim_id)
    assert list(by_key.received_at) == list(by_order.received_at)


def test_keys_do_not_depend_on_partitioning(spark, sf001):
    claims = read_raw(spark, sf001, "claims").select("claim_id", "received_at")
    results = []
    for parts in (1, 3, 7):
        split = claims.repartition(parts)
        keyed = number_rows(split, ["claim_id", "received_at"], "row_key", partitions=parts)
        results.append(sorted(tuple(r) for r in keyed.collect()))
    assert results[0] == results[1] == results[2]


def test_lookup_takes_latest_key_and_keeps_row_count(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "k long, nk string")
    facts = spark.createDataFrame([("x", "a"), ("y", "a"), ("z", "c"), ("w", None)], "id string, nk string")
    out = {r["id"]: r["k"] for r in lookup_key(facts, dim, "nk", "k").collect()}
    assert out == {"x": 3, "y": 3, "z": None, "w": None}


def test_number_rows_handles_empty_input(spark):
    empty = spark.createDataFrame([], "a string")
    assert number_rows(empty, ["a"], "k").count() == 0
    assert number_rows(empty, ["a"], "k").columns == ["k", "a"]


def test_latest_versions_are_numbered_without_gaps(spark):
    # 500 keys with one to three versions; the latest version of every seventh key is not to be numbered.
    rows = [(f"K{k:04d}", version, k % 7 != 0 if version == k % 3 else k % 2 == 0) for k in range(500) for version in range(k % 3 + 1)]
    df = spark.createDataFrame(rows, "name string, version int, good boolean").repartition(5)
    found = number_latest(df, "name", [F.col("version").desc()], "key", "good")
    good = [k for k in range(500) if k % 7]
    want = {f"K{k:04d}": (good.index(k) + 1 if k % 7 else None, k % 3) for k in range(500)}
    assert found.count() == 500
    assert {r["name"]: (r["key"], r["version"]) for r in found.collect()} == want

"""Versioned rows: latest version per key, event merges, history and as-of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.operators.keys import number_ordered, splittable


def latest_per_key(df: DataFrame, key: str, order: list) -> DataFrame:
    """Keep, per ``key``, the row that sorts first by ``order`` (columns with
    their direction).  Rows tied on the whole order must be identical.

    Planned as a window with a top-1 filter: Spark inserts a partial per-group
    limit before the shuffle, so repeated versions are dropped map-side.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def current_claims(claims: DataFrame) -> DataFrame:
    """One row per claim_id: the version with the greatest received_at."""
    return latest_per_key(claims, "claim_id", [F.col("received_at").desc()])


def number_latest(df: DataFrame, natural: str, latest: list, key: str, numbered: str) -> DataFrame:
    """The row of each ``natural`` key that sorts first by ``latest``, with ``key`` = 1..M in the order of
    ``natural`` for those that meet the SQL condition ``numbered``, and null for the others.

    Rows are dealt out by ranges of ``natural`` once, both to find the latest ones and to number them.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = latest_per_key(df.repartitionByRange(n, natural), natural, latest)
    # Rows to be numbered come first in each partition, so their positions there have no gaps.
    return number_ordered(rows.sortWithinPartitions(F.expr(numbered).desc(), natural), key, F.expr(numbered))


def merge_claim_events(claims: DataFrame, updates: DataFrame, columns: list[str]) -> DataFrame:
    """Apply an adjustment feed to a claim feed.

    Every claim row acts as an upsert.  Per claim_id the event with the greatest
    received_at wins; on equal times an adjustment beats a claim row and a
    larger update_id beats a smaller one.  A winning void removes the claim,
    a winning upsert supplies the whole row.  Applying the same events twice
    gives the same result, because the winner depends only on the event set.
    """
    base = claims.select(*columns, F.lit(0).alias("_source"), F.lit(None).cast("long").alias("_update_id"),
                         F.lit("upsert").alias("_action"))
    adj = updates.select(*columns, F.lit(1).alias("_source"), F.col("update_id").alias("_update_id"),
                         F.col("action").alias("_action"))
    events = base.unionByName(adj)
    winner = latest_per_key(events, "claim_id", [
        F.col("received_at").desc(), F.col("_source").desc(), F.col("_update_id").desc_nulls_last()])
    return winner.where(F.col("_action") != "void").select(*columns)


def version_history(df: DataFrame, key: str, valid_from: str, attributes: list[str]) -> DataFrame:
    """Type-2 history: one row per (key, valid_from) with the validity range.

    valid_to is the next later valid_from of the same key (null for the latest)
    and is_current marks the latest version.  Exact repeats collapse first.
    """
    versions = df.dropDuplicates([key, valid_from])
    w = Window.partitionBy(key).orderBy(valid_from)
    nxt = F.lead(valid_from).over(w)
    return versions.select(
        key,
        F.col(valid_from).alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        *attributes,
    )


def asof_attach(events: DataFrame, history: DataFrame, key: str, at: str,
                attributes: list[str], from_name: str = "version_from") -> DataFrame:
    """Attach to each event the history version valid at its time ``at``:
    the one with the greatest valid_from on or before it.

    History versions of a key are disjoint ranges [valid_from, valid_to), so an
    equi-join on the key with a range condition matches at most one version;
    a left join keeps events with no version, with nulls.
    """
    h = splittable(history).select(F.col(key).alias("_h_key"), "valid_from", "valid_to", *attributes)
    cond = ((F.col(key) == F.col("_h_key"))
            & (F.col("valid_from") <= F.col(at))
            & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to"))))
    joined = events.join(h, cond, "left")
    return joined.withColumnRenamed("valid_from", from_name).drop("_h_key", "valid_to")

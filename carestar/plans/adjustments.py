"""What the adjustment feed changes: settlements with providers, and how months fill up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.functions import money
from carestar.functions.calendar import utc_date
from carestar.operators.versions import current_claims
from carestar.plans.history import merged_claims
from carestar.sources.raw import read_raw


def _dollars(cents: Column) -> Column:
    return F.coalesce(cents, F.lit(0)).cast("double") / 100


def provider_settlement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per provider, what was paid for its claims ``before`` and ``after`` adjustments, and which
    claims make the difference: removed, added or revised.  A negative balance is owed by the provider.

    Both states are stacked and summed per claim and provider, then per provider.  Claims
    without a provider form a group of their own; a missing payment counts as 0.
    """
    def state(claims: DataFrame, was: int) -> DataFrame:
        cents = F.coalesce(money.cents("avg_payment"), F.lit(0)).cast("decimal(38,0)")
        return claims.select("claim_id", "provider_id", F.lit(was).alias("was"), F.lit(1 - was).alias("now"),
                             (cents * was).alias("old"), (cents * (1 - was)).alias("new"))

    claims = state(before, 1).unionByName(state(after, 0)).groupBy("provider_id", "claim_id").agg(
        *[F.sum(c).cast("decimal(38,0)").alias(c) for c in ("was", "now", "old", "new")])
    removed, added = F.col("now") == 0, F.col("was") == 0
    revised = ~removed & ~added & (F.col("old") != F.col("new"))
    return claims.groupBy("provider_id").agg(
        _dollars(F.sum("old")).alias("paid_before"),
        F.count_if(removed).alias("removed_claims"), _dollars(F.sum(F.when(removed, F.col("old")))).alias("removed_amount"),
        F.count_if(added).alias("added_claims"), _dollars(F.sum(F.when(added, F.col("new")))).alias("added_amount"),
        F.count_if(revised).alias("revised_claims"),
        _dollars(F.sum(F.when(revised, F.col("new") - F.col("old")))).alias("revised_amount"),
        _dollars(F.sum("new")).alias("paid_after"), _dollars(F.sum(F.col("new") - F.col("old"))).alias("balance"))


def provider_settlement_job(spark: SparkSession, folder: str) -> DataFrame:
    claims = read_raw(spark, folder, "claims")
    return provider_settlement(current_claims(claims), merged_claims(claims, read_raw(spark, folder, "claim_updates")))


def claims_development(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """Claims and payments of each discharge month as they were known at the end of every later month.

    A claim's winning event of a month holds until the claim's next month with an event that beats it.  Each is
    therefore one entry and one withdrawal; summed per month they are few, and their running
    totals give the state at every month's end.
    """
    def events(df: DataFrame, source: int, update_id: Column, action: Column) -> DataFrame:
        return df.select(
            "claim_id", F.trunc(utc_date("received_at"), "month").alias("month"),
            F.struct("received_at", F.lit(source).alias("source"), update_id.alias("update_id"), action.alias("action"),
                     F.trunc("discharge_date", "month").alias("discharge_month"),
                     money.cents("avg_payment").alias("cents")).alias("event"))

    received = events(claims, 0, F.lit(None).cast("long"), F.lit("upsert")).unionByName(
        events(updates, 1, F.col("update_id"), F.col("action")))
    monthly = received.groupBy("claim_id", "month").agg(F.max("event").alias("event"))
    until = F.lead("month").over(Window.partitionBy("claim_id").orderBy("month"))
    states = monthly.withColumn("until", until).where("event.action != 'void' AND event.discharge_month IS NOT NULL")
    cents = F.coalesce("event.cents", F.lit(0)).cast("decimal(38,0)")
    changes = states.select("event.discharge_month", F.explode(F.array(
        F.struct(F.col("month").alias("as_of_month"), F.lit(1).alias("claims"), cents.alias("cents")),
        F.struct(F.col("until").alias("as_of_month"), F.lit(-1).alias("claims"), (-cents).alias("cents")))).alias("c"))
    changes = (changes.select("discharge_month", "c.*").where("as_of_month IS NOT NULL")
               .groupBy("discharge_month", "as_of_month").agg(F.sum("claims").alias("claims"), F.sum("cents").alias("cents")))

    # From here on there is at most one row per pair of months.
    last = received.agg(F.max("month").alias("last"))
    months = (changes.groupBy("discharge_month").agg(F.min("as_of_month").alias("first")).join(F.broadcast(last))
              .select("discharge_month", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("as_of_month")))
    so_far = Window.partitionBy("discharge_month").orderBy("as_of_month")
    known = months.join(changes, ["discharge_month", "as_of_month"], "left").select(
        "discharge_month", "as_of_month", F.sum("claims").over(so_far).alias("claims"),
        _dollars(F.sum("cents").over(so_far)).alias("total_paid"))
    final = F.last("total_paid").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (known.withColumn("completion", F.col("total_paid") / F.nullif(final, F.lit(0.0)))
            .where("claims > 0 AND as_of_month >= discharge_month")
            .select("discharge_month", "as_of_month",
                    F.months_between("as_of_month", "discharge_month").cast("int").alias("months_after"),
                    "claims", "total_paid", "completion"))


def claims_development_triangle_job(spark: SparkSession, folder: str) -> DataFrame:
    return claims_development(read_raw(spark, folder, "claims"), read_raw(spark, folder, "claim_updates"))


_EVENTS_SQL = """
WITH ev AS (
  SELECT claim_id, provider_id, discharge_date, CAST(round(avg_payment * 100) AS BIGINT) AS cents, received_at,
         0 AS src, NULL::BIGINT AS uid, 'upsert' AS action FROM claims
  UNION ALL
  SELECT claim_id, provider_id, discharge_date, CAST(round(avg_payment * 100) AS BIGINT), received_at,
         1, update_id, action FROM claim_updates
)
"""

PROVIDER_SETTLEMENT_SQL = _EVENTS_SQL + """
, b AS (
  SELECT claim_id, provider_id, coalesce(cents, 0) AS cents FROM ev WHERE src = 0
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) = 1
),
w AS (
  SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC, src DESC, uid DESC NULLS LAST) = 1
),
a AS (SELECT claim_id, provider_id, coalesce(cents, 0) AS cents FROM w WHERE action <> 'void'),
j AS (
  SELECT CASE WHEN b.claim_id IS NULL THEN a.provider_id ELSE b.provider_id END AS provider_id,
         b.claim_id IS NULL AS added, a.claim_id IS NULL AS removed, coalesce(b.cents, 0) AS old, coalesce(a.cents, 0) AS new
  FROM b FULL JOIN a ON a.claim_id = b.claim_id AND a.provider_id IS NOT DISTINCT FROM b.provider_id
)
SELECT provider_id, CAST(sum(old) AS DOUBLE) / 100 AS paid_before,
       count(*) FILTER (removed) AS removed_claims, CAST(coalesce(sum(old) FILTER (removed), 0) AS DOUBLE) / 100 AS removed_amount,
       count(*) FILTER (added) AS added_claims, CAST(coalesce(sum(new) FILTER (added), 0) AS DOUBLE) / 100 AS added_amount,
       count(*) FILTER (NOT added AND NOT removed AND old <> new) AS revised_claims,
       CAST(coalesce(sum(new - old) FILTER (NOT added AND NOT removed), 0) AS DOUBLE) / 100 AS revised_amount,
       CAST(sum(new) AS DOUBLE) / 100 AS paid_after, CAST(sum(new - old) AS DOUBLE) / 100 AS balance
FROM j GROUP BY provider_id
"""

CLAIMS_DEVELOPMENT_TRIANGLE_SQL = _EVENTS_SQL + """
, m AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(received_at)), date_trunc('month', max(received_at)),
                                     INTERVAL 1 MONTH)) AS DATE) AS as_of FROM ev
),
k AS (
  SELECT m.as_of, ev.* FROM m JOIN ev ON CAST(date_trunc('month', ev.received_at) AS DATE) <= m.as_of
  QUALIFY row_number() OVER (PARTITION BY m.as_of, claim_id ORDER BY received_at DESC, src DESC, uid DESC NULLS LAST) = 1
),
t AS (
  SELECT CAST(date_trunc('month', discharge_date) AS DATE) AS discharge_month, as_of AS as_of_month, count(*) AS claims,
         CAST(coalesce(sum(cents), 0) AS DOUBLE) / 100 AS total_paid
  FROM k WHERE action <> 'void' AND discharge_date IS NOT NULL GROUP BY 1, 2
)
SELECT t.discharge_month, t.as_of_month, CAST(datediff('month', t.discharge_month, t.as_of_month) AS INTEGER) AS months_after,
       t.claims, t.total_paid, t.total_paid / nullif(f.total_paid, 0) AS completion
FROM t LEFT JOIN t f ON f.discharge_month = t.discharge_month AND f.as_of_month = (SELECT max(as_of) FROM m)
WHERE t.as_of_month >= t.discharge_month
"""

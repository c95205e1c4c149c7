"""Gap-free surrogate keys and surrogate-key lookups.

``number_rows`` gives every row a key 1..N in a total order without moving
all rows into one task (which a global ``row_number()`` would do):

1. range-partition on the ordering columns and sort inside each partition,
   so partition p holds the p-th slice of the order;
2. tag each row with ``monotonically_increasing_id()``, whose high bits are
   the partition index and low bits the position inside the partition;
3. store that as Parquet, so both following steps see the same tags even if
   executors are lost, and the second reads no more columns than it needs;
4. count rows per partition (a table with one row per partition), turn the
   counts into running offsets and broadcast them;
5. key = offset of the row's partition + its position + 1.

The keys depend only on the order, not on how the input was split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.session import COMPACT, checkpoint_root, stored

_POSITION_BITS = 33


def number_rows(df: DataFrame, order: list, key: str, partitions: int | None = None) -> DataFrame:
    """Prepend ``key`` = 1..N following ``order`` (columns or names, ascending,
    nulls first).  Rows equal in every ordering column must be identical for the
    result to be fully determined."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return number_ordered(df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols), key)


def number_ordered(ordered: DataFrame, key: str, counted: Column | None = None) -> DataFrame:
    """``number_rows`` for rows that already are in order across and within partitions.  With ``counted``,
    only rows for which it is true get a ``key``; they must come first in each partition."""
    tagged = stored(ordered.withColumn("_row_id", F.monotonically_increasing_id()), "ordered-rows", **COMPACT)
    part = F.shiftright("_row_id", _POSITION_BITS)
    pos = F.col("_row_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    tagged = tagged.withColumn("_part", part).withColumn("_pos", pos)
    counts = tagged.groupBy("_part").agg((F.count(F.lit(1)) if counted is None else F.count_if(counted)).alias("_n"))
    # One row per partition, so a single-partition window here is cheap.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    keyed = tagged.join(F.broadcast(offsets), "_part")
    number = F.col("_offset") + F.col("_pos") + 1
    return keyed.select((number if counted is None else F.when(counted, number)).alias(key), *ordered.columns)


def lookup_key(df: DataFrame, dim: DataFrame, natural: str, surrogate: str,
               df_natural: str | None = None, unique: bool = False,
               hot: bool = False) -> DataFrame:
    """Add ``surrogate`` to ``df`` by its natural key.

    A natural key that appears on several dimension rows resolves to the largest
    surrogate key (its latest version), so the lookup never adds rows; a null or
    unmatched natural key gives null.  The dimension side is reduced to one row
    per natural key before the join, and Spark chooses broadcast or sort-merge
    from its measured size.  ``unique`` says the dimension already holds one
    row per natural key, so the reduction is skipped.  ``hot`` says that one key may
    hold a large part of ``df``, whose rows are then spread over several tasks.
    """
    left_key = df_natural or natural
    if unique:
        latest = dim.select(natural, surrogate)
    else:
        latest = dim.groupBy(natural).agg(F.max(surrogate).alias(surrogate))
    if left_key != natural:
        latest = latest.withColumnRenamed(natural, left_key)
    return df.join(splittable(latest) if hot else latest, left_key, "left")


def splittable(df: DataFrame) -> DataFrame:
    """``df`` from a checkpoint.  Straight after an aggregate or window by the join
    key, Spark would keep that partitioning and could not split a key that holds
    many of the other side's rows."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

"""A manifest of a table of documents: one digest for all, with a proof for every row.

Rows are leaves of a hash tree.  Within each source they are ordered by doc_id, and every 16
consecutive nodes share a parent, up to one node for the source; the sources' nodes make one
more tree, whose top is the root.  With the other nodes on its way to the root (the proof), a
row can be checked by itself: a changed row leads to another root.

A level is built by window columns at fixed offsets before and after a node, masked where they
belong to another run: they are its siblings, and the first node of each run hashes the run.
One window holds 256 neighbours and builds two levels, so a source of any size is spread over
all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.tables import sent_if_small
from carestar.operators.keys import number_rows
from carestar.session import stored

#: So many neighbours share a parent, and so many leaves a window.
WIDTH = 16
WINDOW = WIDTH * WIDTH
PATH = "array<struct<before:string,after:string>>"
#: Columns that a leaf's digest covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 (lowercase hex, as all digests here) over a row's values, each with its length in
    bytes, so that no two different rows read alike; a null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, size, node) with ``steps``, their siblings on the next two levels, and, in
    the first row of each window, ``above``: the digest of the node over the whole window."""
    near = Window.partitionBy("tree", "window").orderBy("place")

    def siblings(digest: str, unit: int) -> Column:
        place, size = F.floor(F.col("place") / unit), F.ceil(F.col("size") / unit)
        slot = place % WIDTH
        length = F.least(F.lit(WIDTH), size - place + slot)
        before = [F.when(slot >= k, F.lag(digest, k * unit).over(near)) for k in range(WIDTH - 1, 0, -1)]
        after = [F.when(slot + k < length, F.lead(digest, k * unit).over(near)) for k in range(1, WIDTH)]
        return F.when((size > 1) & (F.col("place") % unit == 0),
                      F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after")))

    def parent(digest: str, step: str, unit: int) -> Column:
        return F.when(F.col("place") % (unit * WIDTH) == 0,
                      F.when(F.col(step).isNull(), F.col(digest)).otherwise(F.sha2(F.concat(digest, f"{step}.after"), 256)))

    return (nodes.withColumn("window", F.floor(F.col("place") / WINDOW))
            .withColumn("low", siblings("node", 1)).withColumn("parent", parent("node", "low", 1))
            .withColumn("first", siblings("parent", WIDTH)).withColumn("above", parent("parent", "first", WIDTH))
            # A run's siblings stand in the row of its first node.
            .withColumn("high", F.last("first", ignorenulls=True).over(near.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("steps", F.filter(F.array("low", "high"), lambda s: s.isNotNull())).drop("low", "parent", "first", "high"))


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """``nodes`` (tree, place, size, node), then the nodes over their windows, and so on up to the highest;
    and the ``top`` node of each tree."""
    levels, tops = [nodes], []
    while True:
        climbed = _climbed(levels[-1].select("tree", "place", "size", "node")).where(F.col("above").isNotNull())
        above = stored(climbed.select("tree", F.col("window").alias("place"), F.ceil(F.col("size") / WINDOW).alias("size"),
                                      F.col("above").alias("node")), "manifest-level")
        tops.append(above.where("size = 1").select("tree", F.col("node").alias("top")))
        above = above.where("size > 1")
        if above.isEmpty():
            return levels, reduce(DataFrame.unionByName, tops)
        levels.append(above)


def _with_paths(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The lowest of the ``levels`` with each node's ``path`` (before, after), its siblings from here on up.
    ``ends`` holds each tree (tree, leaves), the path that goes on from its top, and what else all its nodes get."""
    more = [c for c in ends.columns if c not in ("tree", "leaves", "path")]
    above = None
    for height in reversed(range(len(levels))):
        # A tree ends where one window holds all its nodes.
        least = WINDOW ** height if height else 0
        goes_on = ends.where((F.col("leaves") > least) & (F.col("leaves") <= WINDOW ** (height + 1))).select(
            "tree", F.lit(0).cast("long").alias("window"), F.col("path").alias("further"), *more)
        if above is not None:
            goes_on = goes_on.unionByName(above.select("tree", F.col("place").alias("window"), F.col("path").alias("further"), *more))
        above = (_climbed(levels[height]).join(goes_on, ["tree", "window"])
                 .withColumn("path", F.concat("steps", "further")).drop("steps", "further", "above", "window"))
        if height:
            above = stored(above, "manifest-paths")
    return above


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Every row and column of ``leaves`` (source, doc_id, and its digest as ``leaf``) with ``path``, the
    siblings on its way to the root from the lowest level up, ``subroot``, the node of its source, and ``root``.

    Nulls come first in both orders.  Rows equal in source and doc_id are ordered by leaf, so repeated
    rows are leaves of their own.  An empty table has no root.  Columns named like the new ones are replaced.
    """
    new = ["path", "subroot", "root", "tree", "place", "size", "node"]
    # The digests are computed once: ordering reads its input twice.
    kept = stored(leaves.drop(*new), "manifest-leaves")
    numbered = number_rows(kept, ["source", "doc_id", "leaf"], "_number")
    trees = stored(numbered.groupBy(F.col("source").alias("_source"))
                   .agg(F.min("_number").alias("tree"), F.count(F.lit(1)).alias("size")), "manifest-trees")
    placed = (numbered.join(sent_if_small(trees), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("place", F.col("_number") - F.col("tree")).withColumn("node", F.col("leaf")).drop("_number", "_source"))
    levels, tops = _levels(placed)

    count = trees.count()
    sources = number_rows(tops, ["tree"], "place").select(
        F.lit(0).cast("long").alias("tree"), (F.col("place") - 1).alias("place"), F.lit(count).cast("long").alias("size"),
        F.col("top").alias("node"), F.col("tree").alias("of"))
    higher, root = _levels(sources)
    end = root.select("tree", F.lit(count).alias("leaves"), F.array().cast(PATH).alias("path"), F.col("top").alias("root"))
    ends = (_with_paths(higher, end).select(F.col("of").alias("tree"), "path", F.col("node").alias("subroot"), "root")
            .join(trees.select("tree", F.col("size").alias("leaves")), "tree"))
    return _with_paths(levels, stored(ends, "manifest-ends")).select(*kept.columns, "path", "subroot", "root")


def folded_root(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf's digest leads to by its path."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: str | Column = "path") -> Column:
    """One digest over all siblings of a path, from the lowest level up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)

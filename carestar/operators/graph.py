"""Iterative graph algorithms as DataFrame jobs.

Each iteration is a join of edges with current node values plus an
aggregate; lineage is cut with reliable checkpoints so long runs stay cheap
to plan and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.session import checkpoint_root


def weighted_pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                      block: int = 10) -> DataFrame:
    """PageRank over weighted edges (src, dst, weight) on nodes (id).

    r'(b) = (1 - d)/N + d * (sum over a->b of r(a) * w(a,b)/out(a) + dangling/N),
    where dangling is the rank held by nodes without out-edges.  Iterates until
    the L1 change of an iteration is below ``tol``, which it reaches as every
    iteration shrinks the change by ``damping``; returns (id, rank), ranks
    summing to 1.

    The graph is a table with one row per edge and one more per node, which
    hands on the node's own rank to measure the change, so an iteration reads
    the previous ranks once.  One global aggregate per iteration returns the
    change and the next dangling total (two numbers).  Ranks are cached between
    iterations and written to a reliable checkpoint every ``block`` iterations,
    which keeps plans short and bounds recomputation after a lost executor.
    """
    checkpoint_root(nodes.sparkSession)
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    own = (nodes.join(out_w, F.col("id") == F.col("src"), "left")
           .select("id", F.col("id").alias("to"), F.lit(None).cast("double").alias("share"), F.col("_out").isNull().alias("dangling")))
    arcs = (edges.join(out_w, "src").select(F.col("src").alias("id"), F.col("dst").alias("to"),
                                            (F.col("weight") / F.col("_out")).alias("share"), F.lit(None).cast("boolean").alias("dangling"))
            .unionByName(own).checkpoint(eager=True))
    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    dangling_mass = arcs.agg(F.count_if("dangling")).first()[0] * (1.0 / n)
    held, change, step = None, None, 0
    while change is None or change >= tol:
        step += 1
        summed = ranks.join(arcs, "id").groupBy(F.col("to").alias("id")).agg(
            F.max(F.when(F.col("share").isNull(), F.col("rank"))).alias("_old"),
            F.coalesce(F.sum(F.col("rank") * F.col("share")), F.lit(0.0)).alias("_c"), F.max("dangling").alias("dangling"))
        nxt = summed.select("id", "dangling", "_old",
                            ((1 - damping) / n + damping * (F.col("_c") + dangling_mass / n)).alias("rank"))
        nxt = nxt.checkpoint(eager=True) if step % block == 0 else nxt.persist()
        stats = nxt.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("change"),
                        F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dm")).first()
        if held is not None:
            held.unpersist()
        held, ranks = nxt, nxt.select("id", "rank")
        change, dangling_mass = stats["change"], stats["dm"] or 0.0
    ranks = ranks.checkpoint(eager=True)
    held.unpersist()
    return ranks


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``links``, two columns of node ids;
    component is the smallest node reachable.  A link of a node to itself only
    adds the node; links with a null end are ignored.

    Alternates two steps until the links stop changing.  First every node hands
    its larger neighbours to its smallest neighbour, then every node hands its
    smaller neighbours and itself to the smallest of them.  Both steps keep
    components connected, and chains shorten geometrically, so the number of
    passes grows with the logarithm of the longest chain.  Minima are aggregated
    before any shuffle and joined back as a plain equi-join, so a node with very
    many neighbours is not gathered in one task.
    """
    checkpoint_root(links.sparkSession)
    a, b = F.col(left), F.col(right)
    pairs = links.where(a.isNotNull() & b.isNotNull()).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint(eager=True)
    stars = pairs.where("u > v")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        handed = (both.where("v > u").join(lowest, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().checkpoint(eager=True))
        lowest = handed.groupBy("u").agg(F.min("v").alias("m"))
        stars = (handed.join(lowest, "u")
                 .select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                           F.struct("u", F.col("m").alias("v")))).alias("e"))
                 .select("e.u", "e.v").where("u > v").distinct().checkpoint(eager=True))
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    ends = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return (ends.join(stars.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def min_label_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of the bipartite graph (left -- right), labelled on
    the left side by the smallest left id in the component.  An isolated left
    node keeps its own id.

    Left nodes that share a right node are linked through the smallest of them.
    """
    links = edges.select(left, right).distinct()
    hubs = links.groupBy(right).agg(F.min(left).alias("_hub"))
    found = connected_components(links.join(hubs, right).select(left, "_hub"), left, "_hub")
    return found.select(F.col("node").alias(left), F.col("component").alias("label"))

"""Nearest neighbours by largest inner product, from an index of a few dimensions.

Every vector gets one more component, so that all have the same length and the
largest inner product is the smallest distance.  Gaussian projections, which are
stable under sums, map them to a few dimensions in which a squared distance, divided
by the true one, follows a chi-square distribution.  A kd-tree over the projections
hands out candidates from near to far, and each is verified on its original vector.
The search ends when a vector nearer than the worst neighbour found would, with
probability CONFIDENCE, have come up already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from carestar.llm.tables import sent_if_small
from carestar.session import stored

DIMENSIONS, CONFIDENCE = 8, 0.98
#: Vectors in a block of the index, in a leaf of its tree, and queries in a batch.
BLOCK, LEAF, BATCH = 8192, 64, 1024
#: The index is cut into blocks by a bounded sample, which also gives each query a first bound.
SAMPLE = 20_000


def chi_square_quantile(chance: float, freedom: int) -> float:
    """Wilson and Hilferty's approximation."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(chance) * math.sqrt(spread)) ** 3


def projection(size: int) -> np.ndarray:
    """A Gaussian matrix that is the same in every task."""
    return np.random.Generator(np.random.PCG64(size)).standard_normal((size + 1, DIMENSIONS))


def projected(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Low-dimensional images of indexed vectors, brought to the length ``longest`` first."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, rest]) @ projection(vectors.shape[1])


def kd_leaves(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree: halves along the widest side until ``size`` are left."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        part = points[rows]
        axis = np.argmax(part.max(axis=0) - part.min(axis=0))
        order = np.argpartition(part[:, axis], len(rows) // 2)
        open_ += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best (query, id, score) of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], scores[rank < k]


def search_block(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 longest: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, vector id, inner product) of up to k neighbours of each query in one block.
    ``floor`` is a score that the query's k-th neighbour is known to reach."""
    points = projected(vectors, longest)
    leaves = kd_leaves(points, LEAF)
    low = np.array([points[rows].min(axis=0) for rows in leaves])
    high = np.array([points[rows].max(axis=0) for rows in leaves])
    images = queries @ projection(queries.shape[1])[:-1]
    gaps = np.zeros((len(queries), len(leaves)))
    for d in range(DIMENSIONS):
        at = images[:, d, None]
        gaps += np.maximum(np.maximum(low[:, d] - at, at - high[:, d]), 0) ** 2
    order = np.argsort(gaps, axis=1)
    reach = chi_square_quantile(CONFIDENCE, DIMENSIONS)
    lengths = (queries ** 2).sum(axis=1) + longest ** 2
    found = (np.zeros(0, int), np.zeros(0, ids.dtype), np.zeros(0))
    worst = floor.copy()
    active = np.arange(len(queries))
    for turn in range(len(leaves)):
        leaf = order[active, turn]
        open_ = gaps[active, leaf] <= reach * np.maximum(lengths[active] - 2 * worst[active], 0) + 1e-9
        active, leaf = active[open_], leaf[open_]
        if not len(active):
            break
        new = [found]
        for number in np.unique(leaf):
            who, rows = active[leaf == number], leaves[number]
            close = queries[who] @ vectors[rows].T >= worst[who, None] - 1e-6 * longest ** 2
            close &= ids[rows] != query_ids[who, None]
            a, b = np.nonzero(close)
            # The product of each pair by itself, so that equal vectors get equal scores.
            new.append((who[a], ids[rows[b]], (queries[who[a]] * vectors[rows[b]]).sum(axis=1)))
        found = _best(*(np.concatenate(part) for part in zip(*new)), k)
        full = np.flatnonzero(np.bincount(found[0], minlength=len(queries)) == k)
        last = np.searchsorted(found[0], full, "right") - 1
        worst[full] = np.maximum(worst[full], found[2][last])
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (double) of the rows that can be compared: no null, empty or all-zero vector
    and none with a null or non-finite component.  Vectors of another than the most frequent length
    are left out as well."""
    vector = F.col("embedding").cast("array<double>")
    good = (vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"))
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .where(F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()))
    size = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size("vector") == (size["size"] if size else 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the k vectors with the largest inner product.

    Both tables have vec_id and embedding; a query is not its own neighbour.  Rows that can't be
    compared (see ``usable``) take no part.  With fewer than k candidates all are returned.  Ties go
    to the smaller vec_id.  All queries meet all blocks of the index, in batches; most blocks are
    left after a look at their boxes.
    """
    spark = vectors.sparkSession
    vectors = stored(usable(vectors), "vectors")
    queries = usable(queries)
    longest = float(vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0] or 0)
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow().to_pandas()
    empty = "query_id long, vec_id long, score double"
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = spark.sparkContext.broadcast((_matrix(sample["vector"]), sample["vec_id"].to_numpy()))

    # Cells: the leaves of a kd-tree on the sample, as centres; each vector joins the nearest one.
    images = projected(known.value[0], longest)
    cells = max(1, round(vectors.count() / BLOCK))
    centres = np.array([images[rows].mean(axis=0) for rows in kd_leaves(images, max(1, -(-len(images) // cells)))])

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at = projected(_matrix(batch["vector"]), longest)
                apart = (centres ** 2).sum(axis=1) - 2 * at @ centres.T
                yield pd.DataFrame({"vec_id": batch["vec_id"], "cell": apart.argmin(axis=1)})

    def bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        others, ids = known.value
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.iloc[at:at + BATCH]
                scores = _matrix(part["vector"]) @ others.T
                scores[ids == part["vec_id"].to_numpy()[:, None]] = -np.inf
                floor = (np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(part), -np.inf))
                yield part.assign(floor=np.where(np.isfinite(floor), floor - 1e-6 * longest ** 2, -longest ** 2 * 2))

    cell = vectors.select("vec_id", "vector").mapInPandas(placed, "vec_id long, cell long")
    cell = stored(cell, "vector-cells")
    slices = cell.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (2 * BLOCK)).alias("slices"))
    number = F.pmod(F.xxhash64("vec_id"), F.col("slices"))
    blocks = (vectors.join(cell, "vec_id").join(sent_if_small(slices), "cell")
              .groupBy("cell", number.alias("slice"))
              .agg(F.collect_list("vec_id").alias("ids"), F.flatten(F.collect_list("vector")).alias("vectors")))
    batches = max(1, -(-queries.count() // BATCH))
    asked = (queries.mapInPandas(bounded, "vec_id long, vector array<double>, floor double")
             .groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(batches)).alias("batch"))
             .agg(F.collect_list("vec_id").alias("query_ids"), F.flatten(F.collect_list("vector")).alias("queries"),
                  F.collect_list("floor").alias("floors")))

    def searched(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in pairs:
            for row in pair.itertuples():
                found = search_block(np.asarray(row.queries).reshape(len(row.query_ids), -1), np.asarray(row.query_ids),
                                     np.asarray(row.floors), np.asarray(row.vectors).reshape(len(row.ids), -1),
                                     np.asarray(row.ids), longest, k)
                yield pd.DataFrame({"query_id": np.asarray(row.query_ids)[found[0]], "vec_id": found[1], "score": found[2]})

    # Every batch of queries against every block: rows of thousands of vectors, not pairs of vectors.
    blocks = stored(blocks, "vector-blocks").withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    pairs = blocks.join(stored(asked, "query-batches"), "batch").repartition("cell", "slice", "batch")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInPandas(searched, empty).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one in ``folder``."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))

"""Near-duplicate documents: an exact set join behind a Hamming index of MinHash signatures.

1. Every text becomes its set of distinct word runs ("shingles") and a short
   signature with one 16-bit symbol per MinHash function.  Texts with equal sets
   form one class, and only classes are compared.
2. Signatures are cut into chunks.  Two signatures with fewer than
   ``chunks * (errors + 1)`` different symbols agree in some chunk but for
   ``errors`` symbols (pigeonhole), so each chunk is indexed once for every way
   of leaving out that many symbols.  Classes that share an index key are
   candidates.
3. Candidates are confirmed on their full sets.  In each key's group the
   members are first compared with the most central one, which settles dense
   groups without listing their pairs.  What is still apart is compared pair
   by pair, but a bitmap with the parity of each set rules nearly all pairs
   out first: two bitmaps never differ in more bits than the sets in members.
4. Links are merged into components, each named by its smallest doc_id.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.tables import in_parts, sent_if_small
from carestar.llm.text import mix, shingle_set
from carestar.operators.graph import connected_components
from carestar.session import stored

#: Symbols in a chunk of the signature, and those that may differ within it.
CHUNK, ERRORS = 5, 1
#: Bits of the parity bitmap (a power of two, 64 at least).
PARITY_BITS = 1024


def chunks_for(similarity: float) -> int:
    """The fewest chunks whose guaranteed distance lies four standard deviations
    above the mean distance of two sets that are just similar enough."""
    chunks = 1
    while True:
        symbols = chunks * CHUNK
        far = symbols * (1 - similarity) + 4 * math.sqrt(symbols * similarity * (1 - similarity))
        if far <= chunks * (ERRORS + 1) - 1:
            return chunks
        chunks += 1


def _upper(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def signature(shingles: np.ndarray, symbols: int) -> np.ndarray:
    """One 16-bit symbol per MinHash function, from the upper half of each shingle's hash."""
    factors = _upper(mix(np.arange(1, symbols + 1, dtype=np.uint64))) | np.uint32(1)
    shingles, lowest = _upper(shingles), np.full(symbols, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(shingles), 2048):
        np.minimum(lowest, (shingles[at:at + 2048, None] * factors).min(axis=0), out=lowest)
    return (mix(lowest.astype(np.uint64)) & np.uint64(0xFFFF)).astype(np.int32)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """The index keys of each signature (a row each): a hash per chunk and per
    choice of symbols left out."""
    parts = signatures.astype(np.uint64).reshape(len(signatures), -1, CHUNK)
    weights = mix(np.arange(1, parts.shape[1] * CHUNK + 1, dtype=np.uint64)).reshape(-1, CHUNK) | np.uint64(1)
    terms = mix(parts + weights)
    keys = []
    for number, out in enumerate(itertools.combinations(range(CHUNK), ERRORS)):
        kept = [k for k in range(CHUNK) if k not in out]
        keys.append(mix(terms[:, :, kept].sum(axis=2, dtype=np.uint64) + np.uint64(number)))
    return np.concatenate(keys, axis=1).view(np.int64)


def describe(docs: DataFrame, shingle: int, symbols: int) -> DataFrame:
    """doc_id, n_shingles, class (equal for equal sets; null for empty ones), signature."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_parts(batches):
            sets = [shingle_set(text, shingle) for text in part["text"]]
            yield pd.DataFrame({
                "doc_id": part["doc_id"].astype("Int64"),
                "n_shingles": [len(s) for s in sets],
                "class": [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets],
                "signature": [signature(s, symbols) if len(s) else None for s in sets]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        rows, "doc_id long, n_shingles long, class binary, signature array<int>")


def _index(classes: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_parts(batches):
            keys = index_keys(np.stack(part["signature"].to_numpy()))
            yield pd.DataFrame({"key": keys.ravel(), "id": np.repeat(part["id"].to_numpy(), keys.shape[1]),
                                "n": np.repeat(part["n"].to_numpy(), keys.shape[1])})

    return classes.select("id", "n", "signature").mapInPandas(rows, "key long, id long, n long")


def _only(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``ids`` (a stored table with the column id)."""
    return df.join(sent_if_small(ids.withColumnRenamed("id", column)), column, "left_semi")


def parity(shingles: np.ndarray) -> np.ndarray:
    """A bitmap as longs: each bit tells whether an odd number of shingles falls on it."""
    at = (shingles >> np.uint64(65 - PARITY_BITS.bit_length())).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=PARITY_BITS) & 1).view(np.int64)


def _sets(docs: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_parts(batches):
            sets = [shingle_set(text, shingle) for text in part["text"]]
            yield pd.DataFrame({"id": part["doc_id"], "set": [s.view(np.int64) for s in sets],
                                "parity": [parity(s) for s in sets]})

    return _only(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", ids).mapInPandas(
        rows, "id long, set array<long>, parity array<long>")


def _can_link(percent: int) -> Column:
    """Whether sizes n_a and n_b and the parity bitmaps leave room for a link.

    Sets with ``total`` members that are similar enough differ in at most (100 - percent) / (100 + percent) of
    them.  A quarter of the bitmap rules out most pairs, so it is looked at first."""
    total = F.col("n_a") + F.col("n_b")

    def near_in(longs: int) -> Column:
        differing = sum(F.bit_count(F.get("parity_a", F.lit(k)).bitwiseXOR(F.get("parity_b", F.lit(k)))) for k in range(longs))
        return (100 + percent) * differing <= (100 - percent) * total

    return ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            & near_in(PARITY_BITS // 256) & near_in(PARITY_BITS // 64))


def _end(df: DataFrame, end: str, *columns: str) -> DataFrame:
    """The columns named for one end of a pair; id becomes the end's own name."""
    return df.select(*(F.col(c).alias(end if c == "id" else f"{c}_{end}") for c in columns))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    near = stored(pairs.select("a", "b").distinct(), "candidate-pairs")
    for end in "ab":
        near = near.join(_end(sets, end, "id", "set"), end)
    # The same as 100 * |both| >= percent * |either|, with the costly term once, as a filter works out each mention anew.
    both = F.size(F.array_intersect("set_a", "set_b"))
    return near.where((100 + percent) * both >= percent * (F.size("set_a") + F.size("set_b"))).select("a", "b")


def near_duplicate_components(docs: DataFrame, shingle: int = 5, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id, kept for every row of ``docs`` (doc_id, text).

    Two documents are linked when 100 * |A and B| >= percent * |A or B| over
    their sets of ``shingle``-word runs.  component_id is the smallest doc_id
    reachable over links, and the document that bears it is kept.

    A null, empty or blank text has an empty set, is linked with nothing and is
    kept.  Rows that repeat a doc_id count as one document and get its component
    each.  A row without doc_id has no component unless an equal text has one;
    it is kept only in the first case.  An empty table gives an empty result.
    Extra columns are ignored.
    """
    similar = percent / 100
    described = stored(describe(docs, shingle, chunks_for(similar) * CHUNK), "signatures")
    classes = stored(described.where(F.col("class").isNotNull() & F.col("doc_id").isNotNull())
                     .groupBy("class").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"),
                                           F.first("signature").alias("signature")), "text-classes")

    index = _index(classes)
    crowds = index.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(index.join(crowds, "key"), "index-groups")
    ids = members.groupBy("id").agg(F.sum("size").alias("weight"))
    ids = stored(ids, "candidates")
    sets = stored(_sets(docs, ids.select("id"), shingle), "candidate-sets")

    centres = members.join(ids, "id").groupBy("key").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("centre"))
    first = (members.join(centres, "key").where("id != centre")
             .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct())
    for end in "ab":
        first = first.join(_end(sets.withColumn("n", F.size("set")), end, "id", "n", "parity"), end)
    links = stored(_confirmed(first.where(_can_link(percent)), sets, percent), "links")
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "id")

    # What the centres left apart: members of groups that hold several components.
    labelled = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = (labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("key"))
    apart = stored(labelled.join(split, "key", "left_semi").join(sets.select("id", "parity"), "id")
                   .select("key", "id", "n", "component", "parity"), "apart")
    columns = ("key", "id", "n", "component", "parity")
    rest = (_end(apart, "a", *columns).join(_end(apart, "b", *columns), F.col("key_a") == F.col("key_b"))
            .where((F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b")) & _can_link(percent)))
    links = links.unionByName(_confirmed(rest, sets, percent))
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "id")

    # Copies of one text share its class; classes of one document only need no lookup.
    named = classes.join(groups, "id", "left").select("class", F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return described.join(named, "class", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents in ``folder``."""
    return near_duplicate_components(spark.read.parquet(f"{folder}/documents.parquet"))

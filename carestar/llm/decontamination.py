"""Benchmark passages in documents, by Wu-Manber search over words.

The patterns are all runs of ten words of the benchmark's items; a shorter item is
one pattern.  Patterns of one length are searched together.  A window of that length
moves over a text's words; the block of words at its end is looked up in a table that
says how far the window may move without missing an occurrence.  Where it may not
move, the block selects a bucket of patterns, and those are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.text import ALNUM, lowered, prefix_sums, sequence_hashes, span_hashes, word_bounds
from carestar.session import stored

WINDOW = 10
#: Words in the block at a window's end, and bits of the shift table's index.
BLOCK, TABLE_BITS = 2, 18
#: Items are searched for in groups with at most so many bytes of text, so what is sent to each executor stays small.
GROUP_BYTES = 16_000_000


def split_words(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """The words of a text (letters and digits, or anything outside ASCII) and their hashes."""
    data = lowered(text)
    starts, ends = word_bounds(data, ALNUM)
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())], span_hashes(prefix_sums(data), starts, ends)


class _Search:
    """All patterns of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(BLOCK, length)
        self.owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        self.buckets: dict[int, list[tuple[bytes, ...]]] = defaultdict(list)
        self.shifts = np.full(1 << TABLE_BITS, length - self.block + 1, np.int64)

    def add(self, words: tuple[bytes, ...], hashes: np.ndarray, owner: str) -> None:
        if words not in self.owners:
            blocks = sequence_hashes(hashes, self.block)
            moves = np.arange(len(blocks) - 1, -1, -1)
            np.minimum.at(self.shifts, (blocks >> np.uint64(64 - TABLE_BITS)).astype(np.int64), moves)
            self.buckets[int(blocks[-1])].append(words)
        self.owners[words].add(owner)

    def find(self, words: list[bytes], blocks: np.ndarray) -> Iterator[tuple[int, set[str]]]:
        """Start and items of each occurrence."""
        shifts = self.shifts[(blocks >> np.uint64(64 - TABLE_BITS)).astype(np.int64)].tolist()
        at, last = self.length - self.block, len(shifts)
        while at < last:
            if shifts[at]:
                at += shifts[at]
                continue
            start = at - self.length + self.block
            for pattern in self.buckets.get(int(blocks[at]), ()):
                if tuple(words[start:start + self.length]) == pattern:
                    yield start, self.owners[pattern]
            at += 1


class PassageSearch:
    """Finds the benchmark ``items`` (id, text) in texts."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.searches: dict[int, _Search] = {}
        for item, text in items:
            words, hashes = split_words(text)
            length = min(window, len(words))
            if length:
                search = self.searches.setdefault(length, _Search(length))
                for k in range(len(words) - length + 1):
                    search.add(tuple(words[k:k + length]), hashes[k:k + length], item)

    def __call__(self, text: str | None) -> tuple[int, list[int], set[str]]:
        """The number of words, the bounds of the stretches that were hit, and the items found."""
        words, hashes = split_words(text)
        hit, items, blocks = np.zeros(len(words) + 2, bool), set(), {}
        for length, search in self.searches.items():
            if length <= len(words):
                if search.block not in blocks:
                    blocks[search.block] = sequence_hashes(hashes, search.block)
                for start, owners in search.find(words, blocks[search.block]):
                    hit[start + 1:start + length + 1] = True
                    items |= owners
        return len(words), np.flatnonzero(hit[1:] != hit[:-1]).tolist(), items


def _merged(bounds: list[int]) -> list[int]:
    """Bounds of the union of stretches given as start, end, start, end, ..."""
    union: list[int] = []
    for start, end in sorted(zip(bounds[0::2], bounds[1::2])):
        if union and start <= union[-1]:
            union[-1] = max(union[-1], end)
        else:
            union += [start, end]
    return union


def _searched(items: Broadcast, window: int):
    """Adds what is found of ``items`` to the stretches and items found before."""
    @F.pandas_udf("n_words long, hit_bounds array<int>, hit_items array<string>")
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        find = PassageSearch(items.value, window)
        for texts, bounds, owners in batches:
            found = [find(text) for text in texts]
            yield pd.DataFrame({
                "n_words": [n for n, _, _ in found],
                "hit_bounds": [_merged([*old, *new]) for old, (_, new, _) in zip(bounds, found)],
                "hit_items": [sorted({*old, *new}) for old, (_, _, new) in zip(owners, found)]})

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row and column of ``docs`` (text) with ``n_words``, ``hit_bounds`` (start and end word of
    each stretch that occurs in the benchmark, in order) and ``hit_items`` (sorted item ids as text).

    A null or empty text has no words and is never hit.  Items (item_id, text) without words or id are
    left out; repeated ones count once.  An empty benchmark hits nothing.  Columns of ``docs`` with the
    added names are replaced.
    """
    added = ["n_words", "hit_bounds", "hit_items"]
    docs = docs.drop(*added).withColumns({"n_words": F.lit(0).cast("long"), "hit_bounds": F.array().cast("array<int>"),
                                          "hit_items": F.array().cast("array<string>")})
    items = (benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
             .select(F.col("item_id").cast("string").alias("item"), "text").distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // GROUP_BYTES) * 2 if size > GROUP_BYTES else 1
    for group in range(groups):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(groups)) == group)
        sent = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in part.collect()])

        docs = (docs.withColumn("_found", _searched(sent, window)("text", "hit_bounds", "hit_items")).drop(*added)
                .select("*", "_found.*").drop("_found"))
        if groups > 1:
            docs = stored(docs, "passages")
    return docs


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with their own columns."""
    return find_passages(docs, benchmark, window).where(F.size("hit_items") == 0).select(*docs.columns)


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words in every document of ``folder``: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    found = find_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    hits = F.aggregate(F.transform("hit_bounds", lambda b, i: F.when(i % 2 == 1, b).otherwise(-b)), F.lit(0), lambda a, b: a + b)
    return found.select("doc_id", "n_words", hits.cast("long").alias("n_hit"),
                        F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (F.size("hit_items") > 0).alias("contaminated"))

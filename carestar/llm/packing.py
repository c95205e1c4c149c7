"""Packing documents into training sequences of one length, with little padding.

Best fit: a piece goes to the fullest sequence that still has room for it.  A
sequence never holds two pieces of one source or of one group of copies.  Longer
documents are first cut into pieces of a full sequence and a rest.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.near_duplicates import near_duplicate_components
from carestar.llm.tables import sent_if_small
from carestar.session import stored

CAPACITY = 8192
#: Pieces packed together in one task.  Each group of so many wastes a few open sequences at most.
GROUP_ROWS = 4000


def best_fit(lengths: list[int], sources: list, copies: list, capacity: int) -> list[int]:
    """The sequence number of each piece, pieces being placed from the longest to the shortest.

    Open sequences are kept in order of their room.  The search starts at the least room
    that is enough and goes on to the next one while source or copy group conflict.  What
    a sequence holds is a bitmap with a bit for each source and each group of copies.  A
    null conflicts with nothing.
    """
    bits: dict = {}
    room: list[tuple[int, int]] = []
    held: list[int] = []
    placed = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        own = 0
        for kind, value in (("source", sources[i]), ("copies", copies[i])):
            if value is not None:
                own |= 1 << bits.setdefault((kind, value), len(bits))
        at = bisect_left(room, (lengths[i], -1))
        while at < len(room) and held[room[at][1]] & own:
            at += 1
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = capacity, len(held)
            held.append(0)
        held[number] |= own
        placed[i] = number
        if left > lengths[i]:
            insort(room, (left - lengths[i], number))
    return placed


def pack(docs: DataFrame, capacity: int = CAPACITY, copies: str | None = None, texts: bool = True) -> DataFrame:
    """One row per piece: sequence_id, doc_id, source, start, length and, with ``texts``, text.

    ``docs`` has doc_id, text and source; lengths count characters.  ``copies`` names a column
    that is equal for copies of one text; by default those are texts with the same words.
    Joined in order of ``start``, a document's pieces are its text.  A null or empty text has
    no piece.  Repeated rows are packed as often as they occur.  Pieces are dealt out by a hash
    into groups of about GROUP_ROWS, and each is packed on its own, so a frequent source is
    spread evenly and no task grows with the table.  Without ``texts`` only lengths are moved.
    """
    group = F.xxhash64(F.lower(F.trim(F.regexp_replace("text", r"\s+", " ")))) if copies is None else F.col(copies)
    docs = docs.where(F.length("text") > 0)
    known = docs.select("doc_id", "source", group.cast("string").alias("copies"), F.xxhash64("text").alias("hash"),
                        F.length("text").alias("letters"), *(["text"] if texts else []))
    if texts:
        # One pass over the text, where a substring for each piece would start from its beginning every time.
        pieces = (known.select("*", F.posexplode(F.expr(f"regexp_extract_all(text, '(?s).{{1,{capacity}}}', 0)")).alias("piece", "cut"))
                  .withColumn("text", F.col("cut")).withColumn("start", F.col("piece") * capacity))
    else:
        pieces = known.select("*", F.explode(F.sequence(F.lit(0), F.col("letters") - 1, F.lit(capacity))).alias("start"))
    columns = ["sequence_id", "doc_id", "source", "start", "length", *(["text"] if texts else [])]
    count = docs.agg(F.sum(F.ceil(F.length("text") / capacity))).first()[0] or 0
    number = F.pmod(F.xxhash64("doc_id", "start", "copies"), F.lit(max(1, round(count / GROUP_ROWS))))

    def packed(key: tuple, piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values(["length", "doc_id", "start", "hash"], ascending=[False, True, True, True])
        conflicts = [[None if pd.isna(v) else v for v in piece[c]] for c in ("source", "copies")]
        numbers = best_fit(piece["length"].tolist(), *conflicts, capacity)
        return piece.assign(sequence_id=[(key[0] << 32) + n for n in numbers])[columns]

    return (pieces.select("doc_id", "source", "copies", "hash", "start", F.least(F.lit(capacity), F.col("letters") - F.col("start"))
                          .alias("length"), *columns[5:], number.alias("part"))
            .groupBy("part").applyInPandas(packed, "sequence_id long, doc_id long, source string, start int, length int"
                                                   + ", text string" * texts))


def with_copies(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with ``copies``, equal for near-duplicates (word runs of
    five, similarity of 0.8 or more).  Rows are told apart by doc_id and text together."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = near_duplicate_components(keyed.select(F.col("_row").alias("doc_id"), "text"), shingle=5, percent=80)
    groups = stored(found.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("copies")).distinct(), "copies")
    return keyed.join(sent_if_small(groups), "_row").drop("_row")


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the documents in ``folder`` is packed, near-duplicates apart from each
    other: sequence_id, doc_id, source, start, length."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return pack(with_copies(docs), copies="copies", texts=False)

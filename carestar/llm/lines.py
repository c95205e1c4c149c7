"""Lines that repeat across documents, exactly or but for a few letters.

Two lines within ``EDITS`` edits of each other agree in at least one of EDITS + 1
segments of the shorter line (pigeonhole).  So every line is indexed by its segments,
with its length and the segment's number, and looks itself up by those of its
substrings that can meet a segment of a line that is no longer than itself.  Lines
that meet, and whose letters don't rule it out, are compared by a bit-parallel edit
distance that keeps to the band of diagonals within EDITS.  In each index group lines are first compared with the
earliest one, then only those that still count as new with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.tables import SMALL_ROWS, sent_if_small
from carestar.llm.text import CODES, mix, prefix_sums, span_hashes
from carestar.session import stored

#: Edits (letters added, dropped or replaced) between lines that count as the same.
EDITS = 2
#: Shorter lines are left alone: phrases of a few words recur by themselves.
LEAST_LETTERS = 30
#: A document with at least this share of its letters in repeated lines is a copy as a whole.
COPY_SHARE = 0.5
_BLOCK_LETTERS = 1 << 18


def within(a: str, b: str, edits: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``edits`` edits.

    reached[e] has a bit for each diagonal of the band on which the letters of ``b`` read
    so far match a beginning of ``a`` with e edits or fewer.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    if a == b:
        return True
    band, width = (1 << (2 * edits + 1)) - 1, 2 * edits + 1
    reached = [(1 << (edits + e + 1)) - (1 << edits) for e in range(edits + 1)]
    padded = [None] * edits + list(a) + [None] * (edits + max(len(b) - len(a), 0) + 1)
    for j, letter in enumerate(b):
        equal = 0
        for k in range(width):
            if padded[j + k] == letter:
                equal |= 1 << k
        # A letter of ``a`` moves one diagonal up, a letter of ``b`` one down; an equal pair stays for free.
        after = [reached[0] & equal]
        for e in range(1, edits + 1):
            after.append(((reached[e] & equal) | reached[e - 1] | (reached[e - 1] >> 1) | (after[e - 1] << 1)) & band)
        if not after[edits]:
            return False
        reached = after
    return bool(reached[edits] >> (edits + len(a) - len(b)) & 1)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
    """Batch, row in it, line number, start, end, letter sums and letters of all long lines, for
    documents put together up to a number of letters."""
    for batch in batches:
        texts, sizes = batch["text"].tolist(), batch["text"].str.len().fillna(0).to_numpy()
        block = np.cumsum(sizes) // _BLOCK_LETTERS
        for number in np.unique(block):
            rows = np.flatnonzero(block == number)
            codes = np.frombuffer("\n".join(texts[r] or "" for r in rows).encode("utf-32-le", "surrogatepass"), np.uint32)
            ends = np.append(np.flatnonzero(codes == 10), len(codes))
            starts = np.append(0, ends[:-1] + 1)
            counts = np.array([(texts[r] or "").count("\n") + 1 for r in rows])
            line = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
            long = ends - starts >= LEAST_LETTERS
            yield batch, np.repeat(rows, counts)[long], line[long], starts[long], ends[long], prefix_sums(codes), codes


def line_table(docs: DataFrame) -> DataFrame:
    """doc, doc_id, number, line (a hash of its text) and letters of every long line."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, row, number, starts, ends, sums, _ in _blocks(batches):
            yield pd.DataFrame({"doc": batch["doc"].to_numpy()[row], "doc_id": batch["doc_id"].astype("Int64").array[row],
                                "number": number, "line": span_hashes(sums, starts, ends).view(np.int64),
                                "letters": ends - starts})

    return docs.select("doc", "doc_id", "text").mapInPandas(rows, "doc long, doc_id long, number int, line long, letters int")


def segment_keys(starts: np.ndarray, ends: np.ndarray, sums: np.ndarray, edits: int = EDITS
                 ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(which lines, keys, whether they look up) for each segment and each substring that may meet one."""
    size, parts = ends - starts, edits + 1
    for shorter in range(edits + 1):
        length = size - shorter
        for i in range(parts):
            longer = i - (parts - length % parts)
            begin, width = i * (length // parts) + np.maximum(longer, 0), length // parts + (longer >= 0)
            label = mix((length * parts + i).astype(np.uint64))
            if not shorter:
                yield np.arange(len(size)), mix(span_hashes(sums, starts + begin, starts + begin + width) + label), False
            for move in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                at = starts + begin + move
                fits = np.flatnonzero((at >= starts) & (at + width <= ends))
                yield fits, mix(span_hashes(sums, at[fits], (at + width)[fits]) + label[fits]), True


def parities(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """For each line, which letters and which pairs of letters it has an odd number of, as two
    bitmaps.  One edit changes two bits of the first at most, and four of the second."""
    one, sizes = np.uint64(1), ends - starts
    after = np.cumsum(sizes)
    begin = after - sizes
    letters = CODES[codes[np.arange(sizes.sum()) + np.repeat(starts - begin, sizes)] & 0xFFFF]
    pairs = np.append(mix(letters[:-1] + letters[1:] * np.uint64(3)), np.uint64(0))
    # The stretches between lines are reduced as well, and dropped.
    maps = []
    for hashes, last in ((letters, 0), (pairs, 1)):
        bounds = np.column_stack([begin, after - last]).ravel()
        maps.append(np.bitwise_xor.reduceat(np.append(one << (hashes & np.uint64(63)), one), bounds)[0::2].view(np.int64))
    return maps


def _keys(docs: DataFrame, met: DataFrame | None = None) -> DataFrame:
    """key, line, looks_up: the index entries and look-ups of every long line.  With ``met``, a
    stored table of keys, only those under these keys, and with the parities of each line."""
    marked = met is not None
    few = marked and met.count() <= SMALL_ROWS
    sent = docs.sparkSession.sparkContext.broadcast(np.sort(met.toArrow().to_pandas()["key"].to_numpy(np.int64)) if few else None)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = sent.value
        for _, _, _, starts, ends, sums, codes in _blocks(batches):
            lines, first = np.unique(span_hashes(sums, starts, ends).view(np.int64), return_index=True)
            if not len(lines):
                continue
            starts, ends = starts[first], ends[first]
            made = [(which, keys.view(np.int64), np.full(len(keys), looks_up))
                    for which, keys, looks_up in segment_keys(starts, ends, sums)]
            which, keys, looks_up = (np.concatenate(parts) for parts in zip(*made))
            if few:
                at = np.searchsorted(wanted, keys)
                hit = np.flatnonzero(wanted[np.minimum(at, len(wanted) - 1)] == keys) if len(wanted) else at[:0]
                which, keys, looks_up = which[hit], keys[hit], looks_up[hit]
            found = {"key": keys, "line": lines[which], "looks_up": looks_up}
            if marked and len(which):
                # Only lines under a wanted key need their parities.
                those, place = np.unique(which, return_inverse=True)
                found |= {name: trait[place] for name, trait in zip(("letters", "pairs"), parities(codes, starts[those], ends[those]))}
            if len(which):
                yield pd.DataFrame(found)

    schema = "key long, line long, looks_up boolean" + (", letters long, pairs long" if marked else "")
    keys = docs.select("text").mapInPandas(rows, schema)
    return keys if few or not marked else keys.join(met, "key", "left_semi")


def _may_be_same(a: str, b: str, edits: int) -> Column:
    """Whether the parities of two lines leave room for so few edits."""
    differing = lambda trait: F.bit_count(F.col(f"{a}{trait}").bitwiseXOR(F.col(f"{b}{trait}")))
    return (differing("letters") <= 2 * edits) & (differing("pairs") <= 4 * edits)


def _same(pairs: DataFrame, docs: DataFrame, first: DataFrame, edits: int) -> DataFrame:
    """The pairs (line, other) whose texts are within ``edits``."""
    pairs = stored(pairs, "line-pairs")
    needed = (pairs.select(F.explode(F.array("line", "other")).alias("line")).distinct()
              .join(first, "line").select("line", "first.doc", "first.number"))
    texts = (docs.join(sent_if_small(stored(needed, "lines-needed")), "doc")
             .select("line", F.element_at(F.split("text", "\n"), F.col("number") + 1).alias("text")).distinct())
    texts = stored(texts, "line-texts")

    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within(x, y, edits) for x, y in zip(a, b)], dtype=bool)

    return (pairs.join(texts, "line").join(texts.select(F.col("line").alias("other"), F.col("text").alias("text_b")), "other")
            .where(close("text", "text_b")).select("line", "other"))


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> tuple[DataFrame, DataFrame]:
    """The long lines of ``docs`` (doc, doc_id, text), and (doc, number, letters) of those that an
    earlier line in the order of doc_id and line number equals or comes within ``edits`` of."""
    lines = stored(line_table(docs), "lines")
    first = stored(lines.groupBy("line").agg(F.min(F.struct("doc_id", "number", "doc")).alias("first")), "first-lines")
    met = (_keys(docs).repartition("key").groupBy("key")
           .agg(F.min("line").alias("low"), F.max("line").alias("high"), F.min("looks_up").alias("a"), F.max("looks_up").alias("b"))
           .where("low < high and not a and b").select("key"))
    members = _keys(docs, stored(met, "met-keys")).distinct().join(first, "line")
    members = stored(members.select("key", "looks_up", F.struct("first", "line", "letters", "pairs").alias("a")), "met-lines")

    def later_first(pairs: DataFrame) -> DataFrame:
        """The different lines a and b of each pair that may be the same, the later one as ``line``."""
        later = F.col("a.first") > F.col("b.first")
        return (pairs.where((F.col("a.line") != F.col("b.line")) & _may_be_same("a.", "b.", edits))
                .select(F.when(later, F.col("a.line")).otherwise(F.col("b.line")).alias("line"),
                        F.when(later, F.col("b.line")).otherwise(F.col("a.line")).alias("other")).distinct())

    earliest = members.groupBy("key", (~F.col("looks_up")).alias("looks_up")).agg(F.min("a").alias("b"))
    led = stored(later_first(members.join(earliest, ["key", "looks_up"])), "led-lines")
    old = stored(_same(led, docs, first, edits).select("line").distinct(), "old-lines")

    left = members.join(old.select(F.col("line").alias("known")), F.col("a.line") == F.col("known"), "left")
    left = left.select("key", "looks_up", "a", F.col("known").isNotNull().alias("old"))
    looking = left.where("looks_up").select("key", F.col("a").alias("b"), F.col("old").alias("old_b"))
    rest = (left.where("not looks_up").join(looking, "key")
            .where(F.when(F.col("a.first") > F.col("b.first"), ~F.col("old")).otherwise(~F.col("old_b"))))
    rest = later_first(rest).join(led, ["line", "other"], "left_anti")
    old = old.unionByName(_same(rest, docs, first, edits).select("line")).distinct().withColumn("old", F.lit(True))

    again = (lines.join(first, "line").join(old, "line", "left")
             .where(F.col("old").isNotNull() | (F.col("first.doc") != F.col("doc")) | (F.col("first.number") != F.col("number"))))
    return lines, again.select("doc", "number", "letters")


def without_repeated_lines(docs: DataFrame, edits: int = EDITS, copy_share: float = COPY_SHARE) -> DataFrame:
    """Every row and column of ``docs`` (doc_id, text), the repeated lines cut from ``text``, with
    ``n_cut`` (lines cut) and ``is_copy``.

    The first of several equal or nearly equal lines stays, in the order of doc_id and line number.
    A document that consists of repeated lines by ``copy_share`` or more of its letters is a copy
    as a whole: ``is_copy`` tells so, and its lines are cut like any others.  Lines under
    LEAST_LETTERS letters always stay.  A null or empty text is returned unchanged.  Rows equal in
    doc_id and text count as one document.  Rows without doc_id come before all others.
    """
    kept = [c for c in docs.columns if c not in ("n_cut", "is_copy")]
    keyed = docs.select(*kept, F.xxhash64("doc_id", "text").alias("_doc"))
    _, again = repeated_lines(keyed.select(F.col("_doc").alias("doc"), F.col("doc_id").cast("long"), "text"), edits)
    again = stored(again.distinct(), "repeated-lines")
    cuts = again.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("number").alias("_cut"), F.sum("letters").alias("_letters"))
    cuts = F.broadcast(cuts) if again.count() <= SMALL_ROWS else cuts

    @F.pandas_udf("string")
    def rest(texts: pd.Series, cut: pd.Series) -> pd.Series:
        return pd.Series(["\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
                          if len(gone := set(() if numbers is None else numbers)) else text
                          for text, numbers in zip(texts, cut)], dtype=object)

    copy = F.coalesce(F.col("_letters") >= copy_share * F.length("text"), F.lit(False))
    joined = keyed.join(cuts, "_doc", "left").withColumn("is_copy", copy)
    return joined.withColumn("text", rest("text", "_cut")).select(
        *kept, F.coalesce(F.size("_cut"), F.lit(0)).alias("n_cut"), "is_copy")


def lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder`` without repeated lines: doc_id, text, n_cut, is_copy."""
    return without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

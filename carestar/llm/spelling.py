"""Groups of spelling variants: words one edit apart, each led to its most frequent form.

A permuterm index finds the neighbours.  Each word gets an end mark and is rotated to every
position.  Two words that differ in one character have rotations that differ in the last
character only, and a word with one character more has a rotation that is the shorter word's
whole rotation and that character.  So all words around one place of one edit share a prefix,
and a scan over the rotations in order finds them together, at most one for each character
of the alphabet.  A group's words are told how many neighbours they have and which is the most
frequent; pairs are never listed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.session import stored

#: Words are runs of these letters, here in the bytes of a text whose A-Z are lower-cased: a-z and U+00C0 to U+00FF.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
END = "$"
#: Distinct words that a task adds up before it passes them on.
HELD = 1 << 16
#: Shorter or rarer words are left out; a form is so many times as frequent as the word it explains.
LEAST_LETTERS, LEAST_COUNT, TIMES = 5, 3, 2


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """word, n: how often each word occurs in all texts of ``docs`` (text).  A null has no words."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()).cast(pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        held = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(LETTERS.findall((text.as_py() or "").encode().lower()))
                if len(held) >= HELD:
                    yield counted()
                    held.clear()
        if held:
            yield counted()

    return (docs.select("text").mapInArrow(counts, "word string, n long").where(F.length("word") >= least_letters)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, best (n, word): the number of words one edit away and the most frequent of them, of equals
    the first in code-point order, for each of ``words`` (word, n; distinct) that has any."""
    marked, place = F.concat("word", F.lit(END)), F.col("place")
    rotation = F.concat(F.substr(marked, place + 1), F.substr(marked, F.lit(1), place))
    rotations = (words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("place"))
                 .select("n", "place", rotation.alias("rotation")))
    # A rotation stands for itself, and from the second on also for the prefix without its last, edited character.
    whole = F.struct(F.col("rotation").alias("prefix"), F.lit("").alias("edited"))
    cut = F.struct(F.expr("left(rotation, length(rotation) - 1)").alias("prefix"), F.right("rotation", F.lit(1)).alias("edited"))
    ranges = (rotations.select("n", F.explode(F.when(place > 0, F.array(whole, cut)).otherwise(F.array(whole))).alias("r"))
              .groupBy("r.prefix").agg(F.collect_list(F.struct("n", "r.edited")).alias("found")).where(F.size("found") > 1))

    # The prefix is what follows the edited place, the end mark, and what stands before the place.
    behind, before = F.substring_index("prefix", END, 1), F.substring_index("prefix", END, -1)
    members = F.transform("found", lambda m: F.struct((-m["n"]).alias("order"), F.concat(before, m["edited"], behind).alias("word"), m["edited"]))

    def neighbours(one):
        # Taking one of several equal letters out gives the same word at each; only the first one counts.
        return F.filter("members", lambda o: (o["edited"] != one["edited"]) & (
            ((o["edited"] != "") & (one["edited"] != "")) | (F.concat(o["edited"], one["edited"]) != F.right(before, F.lit(1)))))

    seen = (ranges.select("prefix", members.alias("members"))
            .select(F.explode(F.transform("members", lambda m: F.struct(m["word"].alias("word"), neighbours(m).alias("near")))).alias("m"))
            .where(F.size("m.near") > 0)
            .select("m.word", F.size("m.near").alias("near"), F.array_min("m.near").alias("best")))
    return (seen.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n_near", F.struct((-F.col("best.order")).alias("n"), "best.word").alias("best")))


def roots(links: DataFrame) -> DataFrame:
    """word, root: where each of ``links`` (word, form; no circles) ends.  Every round doubles the steps taken."""
    links = stored(links.select("word", F.col("form").alias("root")), "spelling-links")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        if links.where(F.col("next").isNotNull()).isEmpty():
            return links.drop("next")
        links = links.drop("next")


def variant_groups(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """word, form, root, n, n_near, form_n for every word of ``docs`` (text) with so many letters and occurrences.

    ``form`` is the most frequent word one inserted, deleted or replaced letter away, if it is at least
    ``times`` as frequent (above 1, so that forms never lead back), else null.  ``root`` is where the forms lead to in the end, the
    word itself if it has none.  Words of one root are one group.  No words give an empty table.
    """
    words = stored(word_counts(docs, least_letters, least_count), "spelling-words")
    near = near_words(words)
    explained = F.col("best.n") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(explained, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(explained, F.col("best.n")).alias("form_n")), "spelling-near")
    return (found.join(roots(found.where(F.col("form").isNotNull())), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

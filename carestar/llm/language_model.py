"""Documents that read like a target corpus: the cross-entropy difference of two models.

Two word models are matched in everything but their text: one counts the documents of
the target, the other all documents, its counts scaled down to as many words as the target has.
Each predicts a word from the one before it.  Both share one vocabulary, the words of all
documents, so their losses compare word by word.
A document's score is the mean over its words of the target model's loss less the
background model's loss, in bits: the lower, the more the document is like the target.

No document is scored with its own counts, so those of the target aren't favoured for having
been counted.  The counts grow with the text and are never sent to every task.  Texts are dealt
into blocks.  Each block sends its distinct words and pairs, with their counts, to groups of such
n-grams, and gets back how often other blocks hold them; most pairs stand in one block only and
need no answer.  A very frequent pair is thus one entry per block, however many texts hold it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from carestar.llm.tables import sent_if_small
from carestar.llm.text import mix, word_hashes
from carestar.session import stored

#: Characters of text in a block, on average.
BLOCK_LETTERS = 4_000_000
#: The estimate from the word before weighs as much as that of the word alone once the word before was seen so often.
PRIOR = 300
#: Added to the count of every word of the vocabulary.
FLOOR = 0.1


def packed(values: np.ndarray) -> bytes:
    """Eight-byte integers as bytes, all first bytes first: small numbers then compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


class Block:
    """The words and word pairs of some texts.

    ``grams`` are the distinct ones in order, words as even and pairs as odd numbers; ``counts`` has a row
    for the target and one for all texts.  ``at`` says which gram each occurrence is, ``text`` in which text
    it stands: first all words, then the pairs, which end at the words numbered ``second``.
    """

    def __init__(self, texts: list[str | None], in_target: np.ndarray):
        words = [word_hashes(text) for text in texts]
        self.in_target, self.sizes = in_target.astype(np.int64), np.array([len(w) for w in words], np.int64)
        word = np.concatenate([np.zeros(0, np.uint64), *words]) & ~np.uint64(1)
        text = np.repeat(np.arange(len(texts)), self.sizes)
        self.second = np.flatnonzero(text[1:] == text[:-1]) + 1
        pair = (mix(word[self.second - 1]) + word[self.second]) | np.uint64(1)
        self.text = np.concatenate([text, text[self.second]])
        self.grams, self.at = np.unique(np.concatenate([word, pair]), return_inverse=True)
        self.counts = np.array([np.bincount(self.at, weights, len(self.grams))
                                for weights in (self.in_target[self.text], None)]).astype(np.int64)

    def groups(self, groups: int) -> tuple[np.ndarray, np.ndarray]:
        """The groups of n-grams that have some of this block's, and where each begins."""
        return np.unique(self.grams // np.uint64((2 ** 64 - 1) // groups), return_index=True)

    def losses(self, totals: np.ndarray, kinds: int, prior: float) -> np.ndarray:
        """Bits per word of each text by the target and the background model (rows), from ``counts`` over
        all documents, their ``totals`` and the number of different words.  Each text's own counts are left out."""
        scales = 1.0, totals[0] / max(totals[1], 1)
        _, number, own = np.unique(self.text * len(self.grams) + self.at, return_inverse=True, return_counts=True)
        own, words, found = own[number], len(self.at) - len(self.second), []
        for counts, total, scale, counted in zip(self.counts, totals, scales, (self.in_target, np.ones_like(self.in_target))):
            seen = scale * (counts[self.at] - own * counted[self.text])
            chance = (seen[:words] + FLOOR) / (scale * (total - self.sizes * counted)[self.text[:words]] + FLOOR * kinds)
            chance[self.second] = (seen[words:] + prior * chance[self.second]) / (seen[self.second - 1] + prior)
            found.append(np.bincount(self.text[:words], -np.log2(chance), len(self.sizes)))
        with np.errstate(invalid="ignore"):
            return np.array(found) / self.sizes


def held_elsewhere(sent: pa.Table) -> pa.Table:
    """For one group of n-grams, given what each block holds of them: for every block, the places of those
    that other blocks hold too, and their counts there.  One more row, without a block, has the words' totals."""
    grams = [unpacked(data, np.uint64) for data in sent["grams"].to_pylist()]
    counts = np.array([np.concatenate([unpacked(data) for data in sent[c].to_pylist()]) for c in ("target", "background")])
    sizes = [len(g) for g in grams]
    block, place = np.repeat(np.arange(len(grams)), sizes), np.concatenate([np.arange(size) for size in sizes])
    distinct, at, blocks = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    sums = np.array([np.bincount(at, c, len(distinct)) for c in counts]).astype(np.int64)
    shared = np.flatnonzero(blocks[at] > 1)
    others = sums[:, at[shared]] - counts[:, shared]
    ends = np.searchsorted(block[shared], np.arange(len(grams) + 1))
    group = sent["group"][0].as_py()
    rows = [{"block": number, "group": group, "places": packed(place[shared[a:b]]), "target": packed(others[0, a:b]),
             "background": packed(others[1, a:b])}
            for number, a, b in zip(sent["block"].to_pylist(), ends, ends[1:]) if a < b]
    word = distinct % np.uint64(2) == 0
    rows.append({"target_words": int(sums[0, word].sum()), "words": int(sums[1, word].sum()), "kinds": int(word.sum())})
    return pa.Table.from_pylist(rows, pa.schema(
        [("block", pa.int64()), ("group", pa.int64()), *((c, pa.binary()) for c in ("places", "target", "background")),
         *((c, pa.int64()) for c in ("target_words", "words", "kinds"))]))


def score_documents(docs: DataFrame, in_target: str = "in_target", prior: float = PRIOR) -> DataFrame:
    """Every row and column of ``docs`` (text, boolean ``in_target``) with ``target_loss``,
    ``background_loss`` (bits per word) and ``loss_difference``; columns of these names are replaced.

    A null, empty or blank text has no words and three nulls.  A null in ``in_target`` means no.  With an
    empty target all words are equally likely to both models.  Repeated rows count each time, and each is scored with
    the others' counts.  Small collections need a smaller ``prior``, or the order of words counts for little.
    """
    added = ["target_loss", "background_loss", "loss_difference"]
    docs = docs.drop(*added)
    blocks = int((docs.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_LETTERS) + 1

    def block_of(rows: pa.Table) -> Block:
        return Block(rows["text"].to_pylist(), np.array([bool(v) for v in rows[in_target].to_pylist()], bool))

    def send(key: tuple, rows: pa.Table) -> pa.Table:
        block = block_of(rows)
        groups, starts = block.groups(blocks)
        parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(block.grams)])]
        return pa.table({"group": pa.array(groups.astype(np.int64)), "block": pa.array([key[0].as_py()] * len(groups), pa.int64()),
                         "grams": pa.array([packed(block.grams[p]) for p in parts], pa.binary()),
                         "target": pa.array([packed(block.counts[0, p]) for p in parts], pa.binary()),
                         "background": pa.array([packed(block.counts[1, p]) for p in parts], pa.binary())})

    # Rows are dealt by all their columns, so that copies of one text are spread over the blocks.
    number = F.pmod(F.xxhash64(*(c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind)), F.lit(blocks))
    answers = stored(
        docs.select("text", in_target, number.alias("block")).groupBy("block")
        .applyInArrow(send, "group long, block long, grams binary, target binary, background binary")
        .groupBy("group").applyInArrow(held_elsewhere, "block long, group long, places binary, target binary, background binary, "
                                                       "target_words long, words long, kinds long"), "word-counts")
    *totals, kinds = (n or 0 for n in answers.agg(*(F.sum(c) for c in ("target_words", "words", "kinds"))).first())

    def score(rows: pa.Table, others: pa.Table) -> pa.Table:
        block = block_of(rows)
        starts = dict(zip(*(a.tolist() for a in block.groups(blocks))))
        for other in others.to_pylist():
            block.counts[:, starts[other["group"]] + unpacked(other["places"])] += [unpacked(other["target"]), unpacked(other["background"])]
        losses = block.losses(np.array(totals), kinds, prior)
        for name, values in zip(added, (*losses, losses[0] - losses[1])):
            rows = rows.append_column(name, pa.array(values, pa.float64(), from_pandas=True))
        return rows

    schema = StructType([*docs.schema.fields, *(StructField(name, DoubleType()) for name in added)])
    return (docs.groupBy(number).cogroup(answers.where("block is not null").drop("target_words", "words", "kinds").groupBy("block"))
            .applyInArrow(score, schema))


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the documents in ``folder`` against those labelled good: doc_id, target_loss,
    background_loss, loss_difference."""
    good = (spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0")
            .select("doc_id", F.lit(True).alias("in_target")).distinct())
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_documents(docs.join(sent_if_small(good), "doc_id", "left")).drop("text", "in_target")

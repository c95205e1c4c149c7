"""Byte-pair encoding of texts, and decoding, with the vocabulary file of a byte-level tokenizer.

A text is split into pieces (words with the space before them, numbers, punctuation).
Byte-pair encoding merges a piece's bytes in the order in which the merges were learnt.
Here the result is found from left to right instead: an Aho-Corasick automaton gives
the longest token at every byte, and a table tells whether two tokens can stand side by
side, that is, whether the merges would leave the border between them.  Where the
longest token can't follow, shorter ones are tried, and then the last one is taken
back.  No position is given up twice, so the time is linear in the piece's length.

Decoding takes each token's bytes from one buffer by a table of offsets.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Letters and numbers added after Unicode 16, which the tokenizer doesn't know as such.
NEWER = {c for first, last in (
    (0x558, 0x558), (0x58B, 0x58C), (0x88F, 0x88F), (0xC5C, 0xC5C), (0xCDC, 0xCDC), (0x208F, 0x208F), (0x209D, 0x209F),
    (0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2), (0xA7D4, 0xA7D4), (0xA7DD, 0xA7DD), (0xA7E2, 0xA7E2), (0xA7F1, 0xA7F1),
    (0xAB6C, 0xAB6D), (0x107BB, 0x107BF), (0x10940, 0x10959), (0x10EC5, 0x10EC7), (0x10ED9, 0x10EEE), (0x11B0A, 0x11B0A),
    (0x11DB0, 0x11DDB), (0x11DE0, 0x11DE9), (0x11DF1, 0x11DF1), (0x1246F, 0x1246F), (0x12475, 0x1247F), (0x12550, 0x12686),
    (0x16EA0, 0x16EB8), (0x16EBB, 0x16ED3), (0x16FF2, 0x16FF6), (0x187F8, 0x187FF), (0x18CD6, 0x18CDA), (0x18D09, 0x18D20),
    (0x18D80, 0x18DF2), (0x18E00, 0x19191), (0x191A0, 0x191D2), (0x1B123, 0x1B128), (0x1B168, 0x1B168), (0x1D6A6, 0x1D6A6),
    (0x1DF1F, 0x1DF24), (0x1DF2B, 0x1DF81), (0x1DF90, 0x1DF96), (0x1DFCD, 0x1DFFF), (0x1E6C0, 0x1E6DE), (0x1E6E0, 0x1E6E2),
    (0x1E6E4, 0x1E6E5), (0x1E6E7, 0x1E6ED), (0x1E6F0, 0x1E6F4), (0x1E6FE, 0x1E6FF), (0x2B73A, 0x2B73F), (0x2B81E, 0x2B81E),
    (0x2CEA2, 0x2CEAD), (0x323B0, 0x33479), (0x3D000, 0x3FC3F)
) for c in range(first, last + 1)}
NEWER_TEXT, HIDDEN = frozenset(map(chr, NEWER)), dict.fromkeys(NEWER, "\uFFFF")
#: How byte-level tokenizers split a text.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: No piece holds white space after another character, so long texts are split there first.
BORDER = regex.compile(r"\S(?=\s)")
BLOCK = 1 << 20
#: Pieces up to so many characters are remembered, and so many of them.
SHORT, REMEMBERED = 64, 1 << 17
ID = np.dtype("uint32")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: printable bytes for themselves,
    the others for the characters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def pieces(text: str) -> list[str]:
    """The pieces of a text, whose bytes are merged piece by piece."""
    if NEWER_TEXT.isdisjoint(text):
        return PIECES.findall(text)
    return [text[slice(*found.span())] for found in PIECES.finditer(text.translate(HIDDEN))]


class Vocabulary(dict):
    """Encodes by the tokenizer file at ``path``.  As a dictionary it holds the
    ids of pieces met before, as the bytes of 32-bit numbers."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        codes = str.maketrans(byte_characters())
        ids = {token.translate(codes): number for token, number in model["vocab"].items()}
        self.made = {}  # token: (left part, right part, rank of the merge)
        self.ranks = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = (part.translate(codes) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            self.ranks[ids[left], ids[right]] = rank
            self.made[ids[left + right]] = ids[left], ids[right], rank
        if len(self.made) < len(self.ranks):
            raise ValueError(f"{path} has several merges for one token")
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")

        self.matches = ahocorasick.Automaton()
        for token, number in ids.items():
            self.matches.add_word(token, number)
        self.matches.make_automaton()
        self.sizes = {number: len(token) for token, number in ids.items()}
        self.shorter = {}  # token: the longest token that it begins with
        for token, number in ids.items():
            size = len(token) - 1
            while size and token[:size] not in ids:
                size -= 1
            self.shorter[number] = ids[token[:size]] if size else None
        self.pairs, self.whole = {}, {}

    def _apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether the merges before rank ``until`` leave the border between two tokens.  They don't if two
        parts that touch it could merge before either becomes part of something larger.  Of equal
        merges the leftmost comes first."""
        part, left_ends = left, until
        while True:
            other, right_ends = right, until
            while True:
                rank = self.ranks.get((part, other), until)
                if rank < left_ends and rank <= right_ends and rank < until:
                    return False
                if other not in self.made:
                    break
                other, _, right_ends = self.made[other]
            if part not in self.made:
                return True
            _, part, left_ends = self.made[part]

    def _stands(self, token: int) -> bool:
        """Whether the merges turn the token's bytes into this token."""
        if token not in self.whole:
            left, right, rank = self.made.get(token, (None, None, 0))
            self.whole[token] = left is None or self._stands(left) and self._stands(right) and self._apart(left, right, rank)
        return self.whole[token]

    def _fits(self, last: int, token: int) -> bool:
        """Whether the merges can end in ``token`` right after ``last`` (-1: at the start)."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        found = self.pairs[(last << 32) + token] = self._stands(token) and (last < 0 or self._apart(last, token))
        return found

    def _piece(self, data: str) -> list[int]:
        """Tokens of one piece, given with a character for each byte."""
        sizes, shorter, pairs = self.sizes, self.shorter, self.pairs
        longest = [None] * (len(data) + 1)
        for end, token in self.matches.iter(data):
            longest[end + 1 - sizes[token]] = token  # for one start, later ends are longer tokens
        given_up = bytearray(len(data) + 1)
        tokens, last, at, token = [], -1, 0, longest[0]
        while at < len(data):
            while token is not None:
                if not given_up[at + sizes[token]]:
                    fits = pairs.get((last << 32) + token)
                    if fits or fits is None and self._fits(last, token):
                        break
                token = shorter[token]
            if token is None:
                given_up[at] = 1
                at -= sizes[last]
                token = shorter[tokens.pop()]
                last = tokens[-1] if tokens else -1
            else:
                tokens.append(token)
                last = token
                at += sizes[token]
                token = longest[at]
        return tokens

    def __missing__(self, piece: str) -> bytes:
        found = array("I", self._piece(piece.encode().decode("latin-1"))).tobytes()
        if len(piece) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """The text's token ids."""
        found, at, text = [], 0, text or ""
        # Few texts hold a special token, and looking for each by itself is much faster than the pattern.
        specials = self.specials.finditer(text) if any(token in text for token in self.added) else ()
        for special in [*specials, None]:
            end = special.start() if special else len(text)
            while at < end:
                border = BORDER.search(text, at + BLOCK, end) if end - at > BLOCK else None
                stop = border.end() if border else end
                found.extend(map(self.__getitem__, pieces(text[at:stop])))
                at = stop
            if special:
                found.append(array("I", [self.added[special.group()]]).tobytes())
                at = special.end()
        return np.frombuffer(b"".join(found), ID)


class TokenTexts:
    """Decodes by the tokenizer file at ``path``: the bytes of all tokens in one buffer, with the offset of each."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        codes = str.maketrans(byte_characters())
        texts = {number: token.translate(codes).encode("latin-1") for token, number in spec["model"]["vocab"].items()}
        texts |= {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
        ordered = [texts.get(number, b"") for number in range(max(texts) + 1)]
        self.buffer = np.frombuffer(b"".join(ordered), np.uint8)
        self.offsets = np.cumsum([0, *map(len, ordered)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        place = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.buffer[place].tobytes().decode("utf-8", "replace")


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, built once in each worker process."""
    return Vocabulary(path)


@cache
def token_texts(path: str) -> TokenTexts:
    return TokenTexts(path)


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_ids(text: Column | str, path: str | None = None) -> Column:
    """Token ids (array<int>) of a text column by the tokenizer file at ``path``, which every
    machine can read.  A null or empty text has none.  Special tokens are found in texts, never added."""
    path = path or default_path()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark evaluates functions over iterators by themselves, so what uses the ids doesn't encode again.
        for texts in batches:
            found = [vocabulary(path).encode(text.as_py()) for text in texts]
            ends = np.cumsum([0, *map(len, found)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.zeros(0, ID)]).view(np.int32)))

    return encode(text)


def token_text(ids: Column | str, path: str | None = None) -> Column:
    """The text that a column of token ids stands for; empty for a null."""
    path = path or default_path()

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array((token_texts(path).decode(numbers) for numbers in id_arrays(lists)), pa.string())

    return decode(ids)


def id_arrays(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Each list of token ids as an array; an empty one for a null."""
    for one in lists:
        yield np.zeros(0, ID) if one.values is None else one.values.to_numpy(zero_copy_only=False).astype(ID)


def id_digest(ids: Column | str) -> Column:
    """SHA-256 (lowercase hex) of token ids as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        return pa.array((hashlib.sha256(numbers.astype("<u4").tobytes()).hexdigest() for numbers in id_arrays(lists)), pa.string())

    return digest(ids)


def byte_pairs_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every document in ``folder`` encoded and decoded again: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = token_ids("text", path)
    return (docs.select("doc_id", ids.alias("ids"))
            .select("doc_id", "ids", token_text("ids", path).alias("decoded"), id_digest("ids").alias("ids_sha256"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")))

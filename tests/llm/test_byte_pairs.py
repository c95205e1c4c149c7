"""Byte-pair encoding against the tokenizers library, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from carestar.llm.byte_pairs import BLOCK, ID, Vocabulary, default_path, token_ids, token_text, token_texts, vocabulary

ODD = ["", " ", "\n\n  x", "it's we'll 'S", "a" * 5000, "ab" * 700 + " ", " " * 301 + "x", "=" * 1003, "naïve Ärger 漢字 🎉́",
       "<|endoftext|>", "x<|endoftext|> y<|endoftext", "՘a꟎1\U00010940", "\x00\x1c\x85​﻿", "1234567 ½ ²"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_path())


def test_tokens_equal_the_library(library):
    draw = random.Random(5)
    alphabets = ["aab ", "\n  \t x", "thereinonating ", "éàü漢字🎉 ", "0123 _-=.", "'s 've re", "<|endoftext|>"]
    texts = ODD + ["".join(draw.choices(draw.choice(alphabets) + draw.choice(alphabets), k=draw.randrange(80))) for _ in range(4000)]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = vocabulary(default_path()).encode(text)
        assert ids.tolist() == expected.ids, repr(text)
        assert token_texts(default_path()).decode(ids) == text


def test_decoding_any_tokens_equals_the_library(library):
    draw = random.Random(6)
    for _ in range(2000):
        ids = draw.choices(range(50257), k=5)
        assert token_texts(default_path()).decode(np.array(ids, ID)) == library.decode(ids, skip_special_tokens=False)


def test_long_texts_are_split_where_pieces_end(library):
    text = "some  words \n" * (BLOCK // 6)
    assert vocabulary(default_path()).encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_columns_of_ids_and_texts(spark, library):
    docs = spark.createDataFrame([(k, text) for k, text in enumerate([*ODD, None, "twice", "twice"])], "id long, text string")
    rows = docs.select("text", token_ids("text").alias("ids")).select("text", "ids", token_text("ids").alias("back")).collect()
    assert all(r.ids == library.encode(r.text or "", add_special_tokens=False).ids and r.back == (r.text or "") for r in rows)
    assert docs.limit(0).select(token_ids("text")).count() == 0


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        Vocabulary(default_path().replace("byte_bpe_50k", "word_bpe_49k"))


def test_the_pattern_for_special_tokens_is_only_used_where_one_stands(library, monkeypatch):
    found = Vocabulary(default_path())
    expected = found.encode("no <|such|> token").tolist()
    monkeypatch.setattr(found, "specials", None)
    assert found.encode("no <|such|> token").tolist() == expected == library.encode("no <|such|> token").ids

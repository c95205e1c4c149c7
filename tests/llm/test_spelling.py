"""Spelling variants against a comparison of all words, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from carestar.llm.spelling import variant_groups


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def groups_by_comparison(texts) -> set[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(found, key=lambda o: (-counts[o], o), default=None) for w, found in near.items()}
    form = {w: o if o and counts[o] >= 2 * counts[w] else None for w, o in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def check(spark, texts):
    docs = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, word long")
    found = [tuple(r) for r in variant_groups(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == groups_by_comparison(texts)
    return found


def test_groups_equal_a_comparison_of_all_words(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abÀä", k=draw.randrange(3, 8))) for _ in range(1500)]
    texts = [" ".join(draw.choices(words, k=40)) for _ in range(300)]
    assert len(check(spark, texts + [None, "", "1234 $$ ABABA ababa."])) > 100


def test_forms_lead_on_to_the_most_frequent_word(spark):
    # Each word is one letter from the next and half as frequent.
    chain = ["abcdefghij"[:k] + "z" * (10 - k) for k in range(8)]
    texts = [" ".join([w] * (3 * 2 ** k)) for k, w in enumerate(chain)]
    assert {r[2] for r in check(spark, texts)} == {chain[-1]}


def test_equal_letters_equal_counts_and_no_words(spark):
    check(spark, ["aaaaa aaaaaa aaaaaaa bbaaa baaaa " * 3, "aaaaab aaaaac aaaaad " * 3, "aaaaa " * 20])
    check(spark, ["one", None])
    check(spark, [])

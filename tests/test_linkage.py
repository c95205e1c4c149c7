"""Record linkage on rows made up for the tests: planted misspellings, blanks and strangers."""

from __future__ import annotations

import random

from carestar.operators.linkage import candidate_pairs, link_records

FIELDS = ["name", "street", "phone"]
ENTRY, KNOWN = "entry long, name string, street string, phone string", "id long, name string, street string, phone string"


def people(count: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghijklmnoprstuvwz", k=8))
    # One name in four is shared by many.
    return [(k, word() if k % 4 else "common name", f"{draw.randrange(10_000)} {word()}", str(draw.randrange(10 ** 9))) for k in range(count)]


def cut(text: str, draw: random.Random) -> str:
    at = draw.randrange(len(text))
    return text[:at] + text[at + 1:]


def test_misspelt_entries_are_linked_and_strangers_are_not(spark):
    draw, known = random.Random(2), people(900, 1)
    entries = [(k, *(cut(v, draw) if draw.random() < 0.3 else None if draw.random() < 0.05 else v for v in row)) for k, *row in known]
    entries += [(k + 10_000, *row) for k, *row in people(300, 3)]
    links = {r.entry: r for r in link_records(spark.createDataFrame(entries, ENTRY), spark.createDataFrame(known, KNOWN), "entry", "id", FIELDS).collect()}
    wrong = sum(r.entry != r.id for r in links.values())
    assert wrong <= 0.02 * len(links) and sum(k < 10_000 for k in links) >= 0.85 * len(known)


def test_common_values_make_pairs_only_together(spark):
    known = [(k, "same", f"street {k % 50}", None) for k in range(1000)]
    entries = [(1, "same", "street 7", None), (2, "same", None, None)]
    pairs = candidate_pairs(spark.createDataFrame(entries, ENTRY), spark.createDataFrame(known, KNOWN), "entry", "id", FIELDS, common=20)
    assert sorted(map(tuple, pairs.collect())) == [(1, k) for k in range(7, 1000, 50)]


def test_equal_rows_blank_rows_and_none(spark):
    known = spark.createDataFrame([(5, "ann", "1 road", "1"), (3, "ann", "1 road", "1"), (4, None, None, None)], KNOWN)
    entries = spark.createDataFrame([(1, "ann", "1 road", "1"), (2, None, None, None)], ENTRY)
    assert [(r.entry, r.id) for r in link_records(entries, known, "entry", "id", FIELDS, least=0.5).collect()] == [(1, 3)]
    assert link_records(entries.limit(0), known, "entry", "id", FIELDS).count() == 0

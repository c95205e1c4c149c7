"""Stages of the corpus pipeline on rows with missing and repeated ids."""

from __future__ import annotations

import corpus_pipeline


def test_one_document_of_each_group_stays_whatever_the_ids(spark, tmp_path):
    # Made-up texts: "a" occurs under three ids, and different texts share an id or have none.
    texts = {name: " ".join(f"{name}{k}" for k in range(40)) for name in "abcd"}
    rows = [(1, "a"), (2, "a"), (5, "a"), (5, "d"), (None, "b"), (None, "c"), (None, "c"), (7, None), (8, None)]
    docs = spark.createDataFrame([(i, texts.get(name), "x") for i, name in rows], "doc_id long, text string, source string")
    left = corpus_pipeline.one_of_each(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(str(r.text) for r in left.collect()) == sorted([*texts.values(), "None", "None"])
    assert corpus_pipeline.one_of_each(spark, docs.limit(0), str(tmp_path)).count() == 0

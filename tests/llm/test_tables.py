"""Batches of rows in small parts, on rows made up for the test."""

from __future__ import annotations

import pandas as pd

from carestar.llm.tables import in_parts


def test_parts_hold_all_rows_in_order():
    batches = [pd.DataFrame({"n": range(1203)}), pd.DataFrame({"n": []}), pd.DataFrame({"n": range(1203, 1300)})]
    parts = list(in_parts(iter(batches)))
    assert [len(p) for p in parts] == [500, 500, 203, 97]
    assert [n for p in parts for n in p["n"]] == list(range(1300))

"""Joins with tables whose size is only known when a job runs, and batches of rows in small parts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Narrow tables of up to so many rows (tens of bytes each) are sent to every executor.
SMALL_ROWS = 2_000_000


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if its rows are few enough; else as it is, and
    Spark joins it by shuffle.  For tables of a few numeric columns."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def in_parts(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in parts of up to ``rows``.  What a task makes of each text, often larger than
    the text, is then held for one part at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows]

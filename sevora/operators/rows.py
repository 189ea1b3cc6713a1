"""Row de-duplication for claim tables.

Rows that share a claim id are exact copies (a claim re-delivered), so one
row per id is the same as one row per distinct row. Keeping it by id is far
cheaper on wide rows than ``distinct()`` over every column: only the id is
hashed. Rows are spread by id before they are sorted, over partitions whose
number grows with the table, so a task sorts about as many rows of a large table
as of a small one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevora.functions.roles import KEY

# About 50 MB of whole claims.
ROWS_PER_PARTITION = 25_000


def spread(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Rows with equal keys in one partition, about ``ROWS_PER_PARTITION`` in each.

    ``rows`` is the number of rows, or a bound on it, where counting them would take long.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(max(1, math.ceil(rows / ROWS_PER_PARTITION)), *keys)


def one_row_per_key(df: DataFrame, key: str = KEY, rows: int | None = None) -> DataFrame:
    """One row per key value; the output is partitioned and sorted by key. ``rows`` is as for ``spread``."""
    w = Window.partitionBy(key).orderBy(key)
    return spread(df, key, rows=rows).withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")

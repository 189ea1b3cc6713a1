"""Keyed pseudo-random numbers for sampling, splitting and folding.

Spark's ``sample`` and ``randomSplit`` draw per partition, so the same seed
picks different rows when the input is partitioned differently. Hashing the
row key with a purpose and a seed instead gives every row the same draw
wherever it lives, and the same expression runs in plain SQL elsewhere:

    h = first 8 hex digits of md5('<purpose>:<seed>:<key>') as an integer
    u = h / 2**32  in [0, 1)        fold = h % k

Each purpose (sample, split, fold) has its own prefix so that the three draws
are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TWO_POW_32 = 4294967296.0

SAMPLE = "sample"
SPLIT = "split"
FOLD = "fold"


def keyed_hash(key: Column | str, purpose: str, seed: int | None = None) -> Column:
    """Integer in [0, 2**32) from md5 of ``purpose:seed:key``."""
    seed = DEFAULT_SEED if seed is None else int(seed)
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_uniform(key: Column | str, purpose: str, seed: int | None = None) -> Column:
    """Uniform draw in [0, 1) fixed by the key, purpose and seed."""
    return keyed_hash(key, purpose, seed) / F.lit(TWO_POW_32)


def keyed_fold(key: Column | str, k: int, seed: int | None = None) -> Column:
    """Fold number in 0..k-1 fixed by the key and seed."""
    return (keyed_hash(key, FOLD, seed) % F.lit(int(k))).cast("int")


def sql_keyed_hash(key_sql: str, purpose: str, seed: int | None = None) -> str:
    """The same hash as a DuckDB expression, for reference queries."""
    seed = DEFAULT_SEED if seed is None else int(seed)
    return f"('0x' || substr(md5('{purpose}:{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT"

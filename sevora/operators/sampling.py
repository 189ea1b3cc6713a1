"""Sampling, train/validation splitting and k-fold assignment.

With a key column every draw is a keyed hash (see ``functions.keyed``), so a
row's fate depends only on its key, the purpose and the seed: results do not
change when the input is repartitioned, and each step is a narrow projection
or filter with no shuffle. Without a key, Spark's seeded ``sample`` and
``randomSplit`` are used; those depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevora.functions import keyed
from sevora.functions.roles import KEY

TRAINING = "training"
VALIDATION = "validation"


def check_fraction(fraction: float, name: str = "fraction") -> float:
    if fraction is None:
        return 1.0
    f = float(fraction)
    if not 0.0 <= f <= 1.0:
        raise ValueError(f"{name} must lie between 0 and 1, got {fraction}")
    return f


def bernoulli_sample(
    df: DataFrame, fraction: float, seed: int | None = None, key: str | None = KEY
) -> DataFrame:
    """Keep each row independently with probability ``fraction``, without replacement."""
    f = check_fraction(fraction)
    if f == 1.0:
        return df
    if f == 0.0:
        return df.where(F.lit(False))
    if key is None:
        return df.sample(withReplacement=False, fraction=f, seed=seed)
    return df.where(keyed.keyed_uniform(key, keyed.SAMPLE, seed) < F.lit(f))


def split_column(weights: Sequence[float] = (0.7, 0.3), seed: int | None = None, key: str = KEY):
    """Expression naming each row's split: training below the first weight's share."""
    if len(weights) != 2 or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(f"two non-negative weights are needed, got {list(weights)}")
    cut = float(weights[0]) / float(sum(weights))
    u = keyed.keyed_uniform(key, keyed.SPLIT, seed)
    return F.when(u < F.lit(cut), F.lit(TRAINING)).otherwise(F.lit(VALIDATION))


def train_validation_split(
    df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int | None = None, key: str | None = KEY
) -> DataFrame:
    """Add a ``split`` column: every row lands in exactly one of the two sets."""
    if key is None:
        parts = df.randomSplit(list(weights), seed=seed)
        return parts[0].withColumn("split", F.lit(TRAINING)).unionByName(
            parts[1].withColumn("split", F.lit(VALIDATION))
        )
    return df.withColumn("split", split_column(weights, seed, key))


def check_folds(k: int) -> int:
    if k is None or int(k) < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {k}")
    return int(k)


def kfold_assignment(df: DataFrame, k: int = 10, seed: int | None = None, key: str = KEY) -> DataFrame:
    """Add a ``fold`` column in 0..k-1; fold i is scored by a model fitted on the others."""
    k = check_folds(k)
    return df.withColumn("fold", keyed.keyed_fold(key, k, seed))


def _sql_u(purpose: str, seed: int | None) -> str:
    return f"({keyed.sql_keyed_hash('id', purpose, seed)} / 4294967296.0)"


# Reference queries in DuckDB SQL over the claim tables, using the default seed.
TRAINING_SAMPLE_HALF_SQL = f"""
SELECT id, [{', '.join(f'cat{i}' for i in range(1, 117))}] AS cats,
       [{', '.join(f'cont{i}' for i in range(1, 15))}] AS conts, loss
FROM claims_train WHERE {_sql_u(keyed.SAMPLE, None)} < 0.5
"""

TRAIN_VALIDATION_SPLIT_SQL = f"""
SELECT id, CASE WHEN {_sql_u(keyed.SPLIT, None)} < 0.7 THEN 'training' ELSE 'validation' END AS split
FROM claims_train
"""

KFOLD_ASSIGNMENT_SQL = f"""
SELECT id, CAST({keyed.sql_keyed_hash('id', keyed.FOLD, None)} % 10 AS INTEGER) AS fold
FROM (SELECT DISTINCT * FROM claims_train) AS t
"""

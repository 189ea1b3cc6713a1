import math

import pytest
from pyspark.sql import functions as F

from sevora.operators import sampling


def ids(spark, n):
    return spark.range(n).withColumnRenamed("id", "id")


def test_fraction_edges(spark):
    df = ids(spark, 1000)
    assert sampling.bernoulli_sample(df, 1.0).count() == 1000
    assert sampling.bernoulli_sample(df, 0.0).count() == 0
    with pytest.raises(ValueError):
        sampling.bernoulli_sample(df, 1.5)


def test_sample_size_and_partition_invariance(spark):
    n, f = 20000, 0.3
    df = ids(spark, n)
    a = sampling.bernoulli_sample(df, f, seed=7)
    b = sampling.bernoulli_sample(df.repartition(13), f, seed=7)
    count = a.count()
    assert abs(count - f * n) <= 5 * math.sqrt(n * f * (1 - f)) + 1
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())


def test_split_is_disjoint_complete_and_stable(spark):
    n = 10000
    df = ids(spark, n)
    s = sampling.train_validation_split(df, seed=3)
    rows = {r.id: r.split for r in s.collect()}
    assert len(rows) == n and set(rows.values()) == {"training", "validation"}
    val = sum(1 for v in rows.values() if v == "validation")
    assert abs(val - 0.3 * n) <= 5 * math.sqrt(0.21 * n) + 1
    again = {r.id: r.split for r in sampling.train_validation_split(df.repartition(7), seed=3).collect()}
    assert again == rows


def test_folds(spark):
    n, k = 5000, 5
    f = sampling.kfold_assignment(ids(spark, n), k, seed=1)
    counts = {r.fold: r["count"] for r in f.groupBy("fold").count().collect()}
    assert set(counts) == set(range(k))
    bound = 5 * math.sqrt(n * (1 / k) * (1 - 1 / k)) + 1
    assert all(abs(c - n / k) <= bound for c in counts.values())
    with pytest.raises(ValueError):
        sampling.kfold_assignment(ids(spark, 10), 1)


def test_sample_and_split_draws_are_independent(spark):
    df = ids(spark, 20000)
    s = sampling.train_validation_split(sampling.bernoulli_sample(df, 0.5, seed=11), seed=11)
    share = s.agg(F.avg((F.col("split") == "validation").cast("double"))).first()[0]
    assert abs(share - 0.3) < 0.03

"""Approximate reports checked against exact answers over the same tables."""

import math
import os

import duckdb

from sevora import catalog


def test_cardinality_estimates_within_tolerance(spark, sf_small):
    approx = {(r.source, r.column): r for r in catalog.approx_category_cardinality(spark, sf_small).collect()}
    exact = {r.column: r for r in catalog.category_cardinality(spark, sf_small).collect()}
    assert len(approx) == 3 * len(exact)
    for (source, column), r in approx.items():
        e = exact[column]
        want = {"claims_train": e.n_train, "claims_test": e.n_test, "both": e.n_union}[source]
        assert abs(r.approx_distinct - want) <= (1 if want < 20 else 0.05 * want), (source, column)
        assert r.exceeds_32 == (r.approx_distinct > 32)


def test_loss_quantiles_rank_within_tolerance(spark, sf_small):
    got = {r.probability: r.loss for r in catalog.loss_quantiles(spark, sf_small).collect()}
    path = os.path.join(sf_small, "claims_train.parquet")
    losses = sorted(v for (v,) in duckdb.sql(
        f"SELECT loss FROM (SELECT DISTINCT * FROM read_parquet('{path}')) WHERE loss IS NOT NULL").fetchall())
    n = len(losses)
    assert list(got.values()) == sorted(got.values())
    for q, value in got.items():
        assert value in losses
        rank = sum(1 for v in losses if v <= value)
        lo, hi = math.floor((q - 0.001) * n), math.ceil((q + 0.001) * n)
        first = losses.index(value) + 1  # ties: any rank the value spans counts
        assert first <= hi and rank >= lo, (q, value, first, rank, lo, hi)

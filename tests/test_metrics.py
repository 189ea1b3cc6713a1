import math

import pytest

from sevora.operators import scoring

GOLDEN = [(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (4.0, 5.0), (10.0, 7.0)]


def scored(spark, pairs, extra=()):
    rows = [(1, "validation", i, y, p) for i, (y, p) in enumerate(pairs)] + list(extra)
    return spark.createDataFrame(rows, "run_id bigint, split string, id bigint, label double, prediction double")


def test_golden_metrics(spark):
    r = scoring.regression_metrics(scored(spark, GOLDEN)).first()
    assert r["n"] == 5 and r["n_null"] == 0
    assert r["mse"] == pytest.approx(2.4)
    assert r["rmse"] == pytest.approx(1.549193, rel=1e-6)
    assert r["mae"] == pytest.approx(1.2)
    assert r["r2"] == pytest.approx(0.76)
    assert r["explained_variance"] == pytest.approx(4.4)


def test_swapped_metrics_reproduce_the_logged_figures(spark):
    r = scoring.regression_metrics_swapped(scored(spark, GOLDEN)).first()
    assert r["mse"] == pytest.approx(2.4)
    assert r["mae"] == pytest.approx(1.2)
    assert r["r2"] == pytest.approx(0.433962, rel=1e-5)
    assert r["explained_variance"] == pytest.approx(10.16)


def test_copies_count_once_and_null_predictions_are_left_out(spark):
    extra = [(1, "validation", 0, 1.0, 2.0), (1, "validation", 99, 5.0, None)]
    r = scoring.regression_metrics(scored(spark, GOLDEN, extra)).first()
    assert r["n"] == 5 and r["n_null"] == 1
    assert r["mse"] == pytest.approx(2.4)


def test_constant_label_gives_null_r2(spark):
    r = scoring.regression_metrics(scored(spark, [(3.0, 1.0), (3.0, 2.0)])).first()
    assert r["r2"] is None
    assert math.isclose(r["rmse"] ** 2, r["mse"])
    assert r["mae"] <= r["rmse"]


def test_baseline_and_worst_predictions(spark):
    rows = [(7, "train", 1, 10.0, 11.0), (7, "train", 2, 20.0, 19.0), (7, "validation", 3, 30.0, 15.0),
            (7, "validation", 4, 12.0, 12.5), (7, "validation", 5, 30.0, 45.0)]
    df = spark.createDataFrame(rows, "run_id bigint, split string, id bigint, label double, prediction double")
    b = {r["split"]: r for r in scoring.baseline_metrics(df).collect()}
    assert b["train"]["baseline"] == pytest.approx(15.0)
    assert b["validation"]["mae"] == pytest.approx((15 + 3 + 15) / 3)
    worst = scoring.worst_predictions(df, k=2).where("split = 'validation'").orderBy("rank").collect()
    assert [r["id"] for r in worst] == [3, 5]


def test_split_counts(spark):
    rows = [(1, "train", 1, 1.0, 1.0), (1, "train", 1, 1.0, 1.0), (1, "train", 2, 1.0, None)]
    df = spark.createDataFrame(rows, "run_id bigint, split string, id bigint, label double, prediction double")
    r = scoring.split_counts(df).first()
    assert (r["n_rows"], r["n_copies"], r["n_null_predictions"]) == (2, 1, 1)

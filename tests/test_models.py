import math
import os

import pytest
from pyspark.sql import functions as F

from claim_tables import claims_rows
from sevora.plans import job
from sevora.plans import settings as S


def planted(spark, n=600, labelled=True, start=0):
    rows = []
    for i in range(start, start + n):
        c1 = "ABC"[i % 3]
        c2 = "XY"[(i // 3) % 2]
        x = ((i * 7919) % 997) / 997.0
        loss = 1000.0 + 500.0 * "ABC".index(c1) + (800.0 * x if c2 == "X" else 0.0)
        row = (i, c1, c2, "Q", x, ((i * 104729) % 401) / 401.0)
        rows.append(row + (loss,) if labelled else row)
    return claims_rows(spark, rows, labelled)


@pytest.mark.parametrize("estimator", ["forest", "boosting"])
def test_job_end_to_end(spark, scratch, estimator):
    train, test = planted(spark), planted(spark, 200, labelled=False, start=10_000)
    cfg = S.RunSettings(run_id=1, estimator=estimator, num_trees=(5,) if estimator == "forest" else None,
                        max_iter=(5,) if estimator == "boosting" else None, max_depth=(2, 4),
                        max_bins=(32,) if estimator == "forest" else None, num_folds=3, excluded=(),
                        output_file=os.path.join(scratch, "out"), random_state=5)
    result = job.run_job(spark, cfg, train, test)
    preds = result.predictions.collect()
    assert sorted(r.id for r in preds) == list(range(10_000, 10_200))
    assert all(math.isfinite(r.loss) for r in preds)
    if estimator == "forest":
        lo, hi = train.agg(F.min("loss"), F.max("loss")).first()
        assert all(lo <= r.loss <= hi for r in preds)
    assert len(result.search.fold_scores) == 2 * 3
    assert sum(v for _, _, v in result.importances) == pytest.approx(1.0, abs=1e-9)
    names = [n for _, n, _ in result.importances]
    assert names == ["idx_cat1", "idx_cat2", "idx_cat3", "cont1", "cont2"]
    report = {(r.section, r.name): r for r in result.report(spark).collect()}
    for split in ("training", "validation"):
        assert report[(split, "rmse")].value ** 2 == pytest.approx(report[(split, "mse")].value)
        assert report[(split, "mae")].value <= report[(split, "rmse")].value
        assert report[(split, "r2")].value > 0.5  # the planted signal is learnable
    assert report[("counts", "training")].value + report[("counts", "validation")].value == 600
    written = [f for f in os.listdir(os.path.join(scratch, "out")) if f.startswith("part-")]
    assert len(written) == 1
    with pytest.raises(Exception):
        job.run_job(spark, cfg, train, test)  # the output folder exists now
    result.release()


def test_column_with_more_codes_than_bins_is_split_as_a_set(spark):
    # Made-up claims whose third category has 40 codes, above 32 bins; five of them, far apart, cost more.
    dear = (1, 9, 18, 27, 38)
    rows = [(i, "AB"[i % 2], "XY"[i % 2], f"C{i % 40}", 0.5, 0.5, 100.0 if i % 40 in dear else 10.0)
            for i in range(800)]
    train = claims_rows(spark, rows)
    test = claims_rows(spark, [r[:-1] for r in rows[:50]], labelled=False)
    cfg = S.RunSettings(run_id=1, estimator="boosting", max_iter=(1,), max_depth=(1,), num_folds=2, excluded=())
    result = job.run_job(spark, cfg, train, test)
    # One split separates them only if it divides the codes by set.
    assert {r.id: r.loss for r in result.predictions.collect()} == pytest.approx({r[0]: r[-1] for r in rows[:50]})
    result.release()


def test_too_few_rows_for_the_codes_fail_with_the_reason(spark):
    # Made-up claims, each with a code of its own.
    rows = [(i, "A", "X", f"C{i}", 0.5, 0.5, 100.0) for i in range(30)]
    cfg = S.RunSettings(run_id=1, estimator="forest", num_trees=(2,), num_folds=2, excluded=())
    with pytest.raises(ValueError, match="30 codes"):
        job.run_job(spark, cfg, claims_rows(spark, rows), claims_rows(spark, [r[:-1] for r in rows], labelled=False))


def test_same_seed_gives_same_predictions_under_any_input_partitioning(spark):
    train, test = planted(spark, 400), planted(spark, 60, labelled=False, start=7000)
    cfg = S.RunSettings(run_id=1, estimator="forest", num_trees=(4,), max_depth=(4,), num_folds=2, excluded=(),
                        random_state=3)
    a = job.run_job(spark, cfg, train, test)
    b = job.run_job(spark, cfg, train.repartition(7), test.repartition(3))
    assert dict(a.predictions.collect()) == dict(b.predictions.collect())
    a.release()
    b.release()


def test_runs_with_equal_settings_share_a_search(spark, monkeypatch):
    searched = []
    search = job.search
    monkeypatch.setattr(job, "search", lambda prepared, **options: searched.append(prepared.settings.run_id) or search(prepared, **options))
    run = dict(estimator="forest", num_trees=(2,), max_depth=(2,), num_folds=2, excluded=())
    found = job.run_searches(spark, [S.RunSettings(run_id=i, **run) for i in (1, 2)], planted(spark, 100), planted(spark, 20, labelled=False, start=5000))
    assert searched == [1]
    assert [[s[0] for s in result.fold_scores] for result, _ in found] == [[1, 1], [2, 2]]
    assert found[0][0].avg_rmse == found[1][0].avg_rmse


def test_searches_in_one_queue_equal_separate_ones(spark):
    train, test = planted(spark, 300), planted(spark, 20, labelled=False, start=5000)
    runs = [S.RunSettings(run_id=i, estimator="forest", num_trees=(2,), max_depth=(2, i), num_folds=i, excluded=())
            for i in (3, 4)]
    found = job.run_searches(spark, runs, train, test)
    assert [result.run_id for result, _ in found] == [3, 4]
    for cfg, (result, n_training) in zip(runs, found):
        assert result.fold_scores == job.run_searches(spark, [cfg], train, test, parallelism=1)[0][0].fold_scores
        assert len(result.fold_scores) == 2 * cfg.num_folds
        assert all(s[3] + s[4] == n_training for s in result.fold_scores)


def test_fits_on_many_rows_run_one_at_a_time():
    assert [job.fits_at_once(n, 4) for n in (1, 16, 20, 40, 1000)] == [4, 4, 3, 1, 1]


def test_prices_move_between_tasks_instead_of_claims(spark):
    """Claims made up for the test; each comes twice."""
    rows = [(i, "ab"[i % 2], "x", "cd"[i % 3 // 2], i % 7 / 7, i % 5 / 5, float(i % 2 * 100 + i % 7)) for i in range(120)] * 2
    cfg = S.RunSettings(run_id=1, estimator="forest", num_trees=(2,), max_depth=(2,), max_bins=(8,), num_folds=2, excluded=())
    result = job.run_job(spark, cfg, claims_rows(spark, rows), claims_rows(spark, [r[:-1] for r in rows], labelled=False), write_output=False)
    assert sorted(r.id for r in result.predictions.collect()) == list(range(120))
    for found in (result.predictions, result.prepared.labelled):
        plan = found._jdf.queryExecution().analyzed().toString()
        assert "cat1#" not in plan[:plan.rindex("RepartitionByExpression")]
    result.release()

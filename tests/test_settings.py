from sevora.plans import settings as S

SCHEMA = ("run_id bigint, estimator string, num_trees array<int>, max_iter array<int>, max_depth array<int>, "
          "max_bins array<int>, num_folds int, train_sample double, test_sample double, train_input string, "
          "test_input string, output_file string, excluded array<string>, random_state bigint")


def table(spark):
    rows = [
        (1, "forest", None, None, None, None, None, None, None, "file:///a", "file:///b", "", None, None),
        (2, " Boosting ", None, [20, 10, 10], [3, 2], [64], 3, 0.5, 0.1, "s3://x/a", "s3://x/b", "out", [], 5),
        (3, "forest", [5], None, [], [32], 4, 1.5, 1.0, "a", "b", None, None, None),
        (4, "boosting", None, [50], [4], None, 1, 0.2, 1.0, "a", "b", None, None, None),
        (5, "tree", None, None, None, None, None, None, None, "a", "b", None, None, None),
        (6, "forest", [0], None, [3], [1], 3, 1.0, 1.0, "a", "b", None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_resolve_defaults_and_problems(spark):
    r = {x.run_id: x for x in S.resolve_job_settings(table(spark)).collect()}
    assert r[1].num_trees == [3] and r[1].max_depth == [4] and r[1].max_bins == [32] and r[1].max_iter is None
    assert r[1].num_folds == 10 and r[1].train_sample == 1.0 and r[1].output_file is None
    assert r[1].excluded == ["cat109", "cat110", "cat112", "cat113", "cat116"]
    assert r[2].estimator == "boosting" and r[2].max_iter == [10, 20] and r[2].max_bins is None
    assert r[2].num_trees is None and r[2].excluded == [] and r[2].valid
    assert [r[i].problem for i in (3, 4, 5, 6)] == ["train_sample", "num_folds", "estimator", "grid"]


def test_grid_and_cost(spark):
    grid = S.param_grid(table(spark)).where("run_id = 2").orderBy("candidate").collect()
    assert [(g.max_iter, g.max_depth) for g in grid] == [(10, 2), (10, 3), (20, 2), (20, 3)]
    cost = {c.run_id: c for c in S.search_cost(table(spark)).collect()}
    assert set(cost) == {1, 2}
    assert (cost[2].n_candidates, cost[2].n_fits) == (4, 13)
    cfg = S.run_settings(table(spark), 2)
    assert [(g["max_iter"], g["max_depth"]) for g in cfg.grid()] == [(10, 2), (10, 3), (20, 2), (20, 3)]


def test_feature_columns_and_high_cardinality(spark):
    cols = ["id", "cat1", "cat109", "cat2", "cont1", "loss"]
    fc = S.feature_columns(table(spark), cols).where("run_id = 1").orderBy("position").collect()
    assert [(f.feature, f.kind) for f in fc] == [("idx_cat1", "categorical"), ("idx_cat2", "categorical"),
                                                 ("cont1", "numeric")]
    card = spark.createDataFrame([("cat1", 33), ("cat109", 90), ("cat2", 32)], "column string, n_union long")
    hc = {(h.run_id, h.column) for h in S.high_cardinality_columns(table(spark), card, cols).collect()}
    assert (1, "cat1") in hc and (1, "cat2") not in hc and (1, "cat109") not in hc
    assert (2, "cat109") in hc  # boosting compares with 32 and excludes nothing

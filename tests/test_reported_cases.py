"""Cases that differ only where a value is missing, and tables that are folders."""

from sevora.operators import quality, scoring


def test_copies_that_swap_a_null_conflict(spark):
    rows = spark.createDataFrame([(1, "A", None), (1, None, "A"), (2, "B", None), (2, "B", None)], "id long, cat1 string, cat2 string")
    assert [r.id for r in quality.conflicting_copies(rows, "claims_train").collect()] == [1]


def test_run_without_training_rows_keeps_its_model_error(spark):
    rows = spark.createDataFrame([(1, "validation", 5, 10.0, 12.0)], "run_id long, split string, id long, label double, prediction double")
    row, = scoring.baseline_metrics(rows).collect()
    assert (row.baseline, row.rmse, row.model_rmse) == (None, None, 2.0)

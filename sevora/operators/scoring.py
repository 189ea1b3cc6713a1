"""Reports over (label, prediction) pairs of past runs.

Every report starts from the distinct scored pairs: a re-delivered copy of a
(run, claim) row counts once. All of them are single-pass aggregates keyed by
(run, split) or finer, so one run holding a large share of the pairs is
combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevora.functions.metrics import metric_aggregates, metric_columns
from sevora.functions.roles import KEY, categorical_columns
from sevora.operators.categories import long_codes
from sevora.operators.rows import one_row_per_key

SCORED_COLUMNS = ("run_id", "split", KEY, "label", "prediction")


def distinct_pairs(scored: DataFrame) -> DataFrame:
    """Distinct scored rows; every column is a grouping key."""
    return scored.select(*SCORED_COLUMNS).distinct()


def _metrics(scored: DataFrame, y: str, p: str) -> DataFrame:
    rows = distinct_pairs(scored)
    has_p = F.col("prediction").isNotNull()
    agg = rows.groupBy("run_id", "split").agg(
        F.count_if(has_p).cast("bigint").alias("n"),
        F.count_if(~has_p).cast("bigint").alias("n_null"),
        *metric_aggregates(F.when(has_p, F.col(y)), F.when(has_p, F.col(p))),
    )
    return agg.select("run_id", "split", "n", "n_null", *metric_columns())


def regression_metrics(scored: DataFrame) -> DataFrame:
    """MSE, RMSE, R², MAE and explained variance per run and split."""
    return _metrics(scored, "label", "prediction")


def regression_metrics_swapped(scored: DataFrame) -> DataFrame:
    """The same metrics with label and prediction exchanged."""
    return _metrics(scored, "prediction", "label")


def baseline_metrics(scored: DataFrame) -> DataFrame:
    """Errors of predicting each run's mean training label, beside the model's RMSE.

    The per-run baseline is a tiny aggregate; Spark's adaptive execution
    broadcasts it at run time once its real size is known.
    """
    rows = distinct_pairs(scored).where(F.col("prediction").isNotNull())
    base = rows.where(F.col("split") == "train").groupBy("run_id").agg(F.avg("label").alias("baseline"))
    joined = rows.join(base, "run_id", "left")  # a run without training rows has no baseline
    y, b, p = F.col("label"), F.col("baseline"), F.col("prediction")
    agg = joined.groupBy("run_id", "split").agg(
        F.first("baseline").alias("baseline"),
        F.avg((y - b) * (y - b)).alias("mse"),
        F.avg(F.abs(y - b)).alias("mae"),
        F.avg((y - p) * (y - p)).alias("_model_mse"),
    )
    return agg.select("run_id", "split", "baseline", "mse", F.sqrt("mse").alias("rmse"), "mae",
                      F.sqrt("_model_mse").alias("model_rmse"))


def split_counts(scored: DataFrame) -> DataFrame:
    """Distinct claims, surplus copies and null predictions per run and split."""
    per_id = scored.groupBy("run_id", "split", KEY).agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("prediction").isNull()).alias("nulls"))
    return per_id.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum(F.col("c") - 1).cast("bigint").alias("n_copies"),
        F.count_if(F.col("nulls") > 0).cast("bigint").alias("n_null_predictions"),
    )


def run_leaderboard(scored: DataFrame, settings: DataFrame) -> DataFrame:
    """Runs ranked by validation RMSE (1 is best; ties share the smaller rank)."""
    m = regression_metrics(scored).where((F.col("split") == "validation") & (F.col("n") > 0))
    s = settings.select("run_id", F.lower(F.trim("estimator")).alias("estimator"),
                        F.coalesce(F.col("train_sample"), F.lit(1.0)).alias("train_sample"))
    board = m.select("run_id", "n", "rmse", "mae").join(s, "run_id", "left")
    # One row per run: ranking them in a single partition is cheap.
    w = Window.orderBy(F.col("rmse").asc())
    return board.select("run_id", "estimator", "train_sample", "n", "rmse", "mae",
                        F.rank().over(w).cast("int").alias("rank"))


def worst_predictions(scored: DataFrame, k: int = 10) -> DataFrame:
    """The k largest absolute errors per run and split, ties by smaller id.

    A row-number filter lets Spark keep only the top k per group in each task
    before the shuffle, so a run with most of the rows does not flood one task.
    """
    rows = distinct_pairs(scored).where(F.col("prediction").isNotNull()).withColumn(
        "abs_error", F.abs(F.col("label") - F.col("prediction")))
    w = Window.partitionBy("run_id", "split").orderBy(F.col("abs_error").desc(), F.col(KEY).asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(int(k)))
    return ranked.select("run_id", "split", F.col("rank").cast("int"), KEY, "label", "prediction", "abs_error")


def error_by_category(scored: DataFrame, train: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Validation MAE and bias per run, categorical column and code."""
    cats = list(columns) if columns is not None else categorical_columns(train.columns)
    val = distinct_pairs(scored).where((F.col("split") == "validation") & F.col("prediction").isNotNull())
    claims = one_row_per_key(train.select(KEY, *cats))
    joined = val.select("run_id", KEY, "label", "prediction").join(claims, KEY, "inner")
    long = long_codes(joined, cats, keep=["run_id", "label", "prediction"])
    return long.groupBy("run_id", "column", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"),
        F.avg(F.col("prediction") - F.col("label")).alias("bias"),
    )


# Reference queries in DuckDB SQL over scored_claims (and job_settings).
_PAIRS = "(SELECT DISTINCT run_id, split, id, label, prediction FROM scored_claims)"


def _metrics_sql(y: str, p: str) -> str:
    return f"""
SELECT run_id, split, count(prediction) AS n, count(*) - count(prediction) AS n_null,
       avg(({y} - {p}) ^ 2) AS mse, sqrt(avg(({y} - {p}) ^ 2)) AS rmse,
       CASE WHEN var_pop({y}) > 0 THEN 1 - avg(({y} - {p}) ^ 2) / var_pop({y}) END AS r2,
       avg(abs({y} - {p})) AS mae,
       var_pop({p}) + (avg({p}) - avg({y})) ^ 2 AS explained_variance
FROM (SELECT run_id, split, id, CASE WHEN prediction IS NOT NULL THEN label END AS label, prediction
      FROM {_PAIRS} AS d) AS t
GROUP BY run_id, split
"""


REGRESSION_METRICS_SQL = _metrics_sql("label", "prediction")
REGRESSION_METRICS_SWAPPED_SQL = _metrics_sql("prediction", "label")

BASELINE_METRICS_SQL = f"""
WITH r AS (SELECT * FROM {_PAIRS} AS d WHERE prediction IS NOT NULL),
b AS (SELECT run_id, avg(label) AS baseline FROM r WHERE split = 'train' GROUP BY run_id)
SELECT r.run_id, r.split, any_value(b.baseline) AS baseline, avg((label - baseline) ^ 2) AS mse,
       sqrt(avg((label - baseline) ^ 2)) AS rmse, avg(abs(label - baseline)) AS mae,
       sqrt(avg((label - prediction) ^ 2)) AS model_rmse
FROM r LEFT JOIN b ON r.run_id = b.run_id GROUP BY r.run_id, r.split
"""

SPLIT_COUNTS_SQL = """
SELECT run_id, split, count(DISTINCT id) AS n_rows, count(*) - count(DISTINCT id) AS n_copies,
       count(DISTINCT id) FILTER (WHERE prediction IS NULL) AS n_null_predictions
FROM scored_claims GROUP BY run_id, split
"""

RUN_LEADERBOARD_SQL = f"""
WITH m AS (SELECT run_id, count(*) AS n, sqrt(avg((label - prediction) ^ 2)) AS rmse,
                  avg(abs(label - prediction)) AS mae
           FROM {_PAIRS} AS d WHERE split = 'validation' AND prediction IS NOT NULL GROUP BY run_id)
SELECT m.run_id, lower(trim(s.estimator)) AS estimator,
       CASE WHEN s.run_id IS NULL THEN NULL ELSE coalesce(s.train_sample, 1.0) END AS train_sample,
       m.n, m.rmse, m.mae, CAST(rank() OVER (ORDER BY m.rmse) AS INTEGER) AS rank
FROM m LEFT JOIN job_settings AS s ON m.run_id = s.run_id
"""

WORST_PREDICTIONS_SQL = f"""
SELECT run_id, split, CAST(rank AS INTEGER) AS rank, id, label, prediction, abs_error FROM (
  SELECT *, abs(label - prediction) AS abs_error,
         row_number() OVER (PARTITION BY run_id, split ORDER BY abs(label - prediction) DESC, id ASC) AS rank
  FROM {_PAIRS} AS d WHERE prediction IS NOT NULL) AS t
WHERE rank <= 10
"""


def _error_by_category_sql() -> str:
    cats = [f"cat{i}" for i in range(1, 117)]
    stacked = " UNION ALL ".join(f"SELECT run_id, label, prediction, '{c}' AS \"column\", {c} AS value FROM j" for c in cats)
    return f"""
WITH v AS (SELECT * FROM {_PAIRS} AS d WHERE split = 'validation' AND prediction IS NOT NULL),
c AS (SELECT DISTINCT id, {', '.join(cats)} FROM claims_train),
j AS (SELECT v.run_id, v.label, v.prediction, c.* FROM v JOIN c ON v.id = c.id)
SELECT run_id, "column", value, count(*) AS n, avg(abs(prediction - label)) AS mae,
       avg(prediction - label) AS bias
FROM ({stacked}) AS t GROUP BY run_id, "column", value
"""


ERROR_BY_CATEGORY_SQL = _error_by_category_sql()

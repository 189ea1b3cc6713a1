"""Regression error metrics as aggregate expressions.

All five metrics come out of one aggregate, so a groupBy computes them for
any number of runs and splits in a single pass with map-side partial
aggregation. ``label`` is the observed value y and ``prediction`` is p:

* mse = mean (y - p)^2, rmse = sqrt(mse), mae = mean |y - p|
* r2 = 1 - mse / var_pop(y), NULL when y is constant
* explained_variance = mean (p - mean y)^2 = var_pop(p) + (mean p - mean y)^2,
  in squared label units (not a ratio)

Passing the two columns the other way round reproduces the figures of a job
that handed (label, prediction) to an evaluator expecting (prediction, label).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_NAMES = ("mse", "rmse", "r2", "mae", "explained_variance")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def metric_aggregates(label: Column | str = "label", prediction: Column | str = "prediction") -> list[Column]:
    """Aggregate columns: _mse, _mae, _var_y, _var_p, _mean_y, _mean_p."""
    y, p = _col(label), _col(prediction)
    return [
        F.avg((y - p) * (y - p)).alias("_mse"),
        F.avg(F.abs(y - p)).alias("_mae"),
        F.var_pop(y).alias("_var_y"),
        F.var_pop(p).alias("_var_p"),
        F.avg(y).alias("_mean_y"),
        F.avg(p).alias("_mean_p"),
    ]


def metric_columns() -> list[Column]:
    """Final metric columns from the output of ``metric_aggregates``."""
    mse = F.col("_mse")
    var_y = F.col("_var_y")
    bias = F.col("_mean_p") - F.col("_mean_y")
    r2 = F.when(var_y > 0, F.lit(1.0) - mse / var_y)
    return [
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        r2.alias("r2"),
        F.col("_mae").alias("mae"),
        (F.col("_var_p") + bias * bias).alias("explained_variance"),
    ]


def rmse_aggregate(label: Column | str = "label", prediction: Column | str = "prediction") -> Column:
    y, p = _col(label), _col(prediction)
    return F.sqrt(F.avg((y - p) * (y - p)))

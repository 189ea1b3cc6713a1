"""Runnable reports over a folder of claim tables.

Each function takes a Spark session and a folder holding ``claims_train``,
``claims_test``, ``job_settings`` and ``scored_claims`` as Parquet, and returns
a DataFrame. They are thin: reading the tables and choosing defaults here,
the work itself in ``operators``, ``plans`` and ``streaming``.

Reports about "a run" use the run's settings from ``job_settings``; unless a
run id is given they take the first valid run of the matching estimator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sevora.functions.roles import KEY, TARGET, feature_source_columns
from sevora.operators import association, categories, comparison, features, quality, sampling, scoring
from sevora.operators.rows import one_row_per_key
from sevora.plans import job, linear, models
from sevora.plans import settings as run_cfg
from sevora.plans.tuning import FOLD_SCORES_SCHEMA, GRID_SCORES_SCHEMA
from sevora.session import use_wide_table_settings
from sevora.sources.tables import new_work_dir, read_table, store
from sevora.streaming import claims_streams


def _claims(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_wide_table_settings(spark)
    return read_table(spark, data_dir, "claims_train"), read_table(spark, data_dir, "claims_test")


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    use_wide_table_settings(spark)
    return read_table(spark, data_dir, "claims_train")


# Categories -----------------------------------------------------------------

def category_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_union(*_claims(spark, data_dir))


def category_vocabulary(spark: SparkSession, data_dir: str, scope: str = categories.BOTH) -> DataFrame:
    train, test = _claims(spark, data_dir)
    return categories.category_vocabulary(train, test, scope)


def category_encoding(spark: SparkSession, data_dir: str, table: str = "claims_train",
                      handle_invalid: str = "keep", scope: str = categories.BOTH) -> DataFrame:
    """Codes of every claim as vocabulary indices.

    The default handling is ``keep`` because the delivered tables hold nulls,
    which the strict ``error`` mode rejects by design.
    """
    train, test = _claims(spark, data_dir)
    vocab = categories.category_vocabulary(train, test, scope)
    source = train if table == "claims_train" else test
    return categories.category_encoding(source, vocab, handle_invalid)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.unseen_categories(*_claims(spark, data_dir))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_cardinality(*_claims(spark, data_dir))


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.approx_category_cardinality(*_claims(spark, data_dir))


def category_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_loss_profile(_train(spark, data_dir))


# Row preparation -----------------------------------------------------------

def label_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train(spark, data_dir)
    return features.as_lists(features.label_projection(train), label="label")


def claims_dedup(spark: SparkSession, data_dir: str, table: str = "claims_train") -> DataFrame:
    use_wide_table_settings(spark)
    return features.as_lists(one_row_per_key(read_table(spark, data_dir, table)))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_vectors(*_claims(spark, data_dir))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.one_hot_features(*_claims(spark, data_dir))


def bernoulli_sample(spark: SparkSession, data_dir: str, table: str = "claims_train", fraction: float = 0.5,
                     seed: int | None = None) -> DataFrame:
    use_wide_table_settings(spark)
    df = read_table(spark, data_dir, table)
    return features.as_lists(sampling.bernoulli_sample(df, fraction, seed))


def train_validation_split(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    train = _train(spark, data_dir)
    return sampling.train_validation_split(train.select(KEY), (0.7, 0.3), seed)


def kfold_assignment(spark: SparkSession, data_dir: str, run_id: int | None = None,
                     seed: int | None = None) -> DataFrame:
    """Folds of the distinct labelled claims; k is the run's fold count (default run: first forest)."""
    settings = read_table(spark, data_dir, "job_settings")
    rid = run_id if run_id is not None else run_cfg.first_valid_run(settings, run_cfg.FOREST)
    k = run_cfg.run_settings(settings, rid).num_folds
    ids = _train(spark, data_dir).select(KEY).distinct()
    return sampling.kfold_assignment(ids, k, seed)


# Quality ---------------------------------------------------------------------

def claims_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _claims(spark, data_dir)
    return quality.claims_schema_check(spark, train, test)


def claims_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.claims_quarantine(*_claims(spark, data_dir))


def id_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _claims(spark, data_dir)
    return quality.id_integrity(train, test, read_table(spark, data_dir, "scored_claims"),
                                read_table(spark, data_dir, "job_settings"))


def continuous_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.continuous_summary(*_claims(spark, data_dir))


def loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.loss_quantiles(_train(spark, data_dir))


# Scored pairs ------------------------------------------------------------------

def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.regression_metrics(read_table(spark, data_dir, "scored_claims"))


def regression_metrics_swapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.regression_metrics_swapped(read_table(spark, data_dir, "scored_claims"))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.baseline_metrics(read_table(spark, data_dir, "scored_claims"))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.split_counts(read_table(spark, data_dir, "scored_claims"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.run_leaderboard(read_table(spark, data_dir, "scored_claims"),
                                   read_table(spark, data_dir, "job_settings"))


def worst_predictions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return scoring.worst_predictions(read_table(spark, data_dir, "scored_claims"), k)


def error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.error_by_category(read_table(spark, data_dir, "scored_claims"),
                                     _train(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.prediction_calibration(read_table(spark, data_dir, "scored_claims"))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.run_comparison(read_table(spark, data_dir, "scored_claims"))


def loss_association(spark: SparkSession, data_dir: str) -> DataFrame:
    return association.loss_association(_train(spark, data_dir))


def feature_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return association.feature_redundancy(_train(spark, data_dir))


# Settings ----------------------------------------------------------------------

def resolve_job_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_cfg.resolve_job_settings(read_table(spark, data_dir, "job_settings"))


def param_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_cfg.param_grid(read_table(spark, data_dir, "job_settings"))


def search_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_cfg.search_cost(read_table(spark, data_dir, "job_settings"))


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = _train(spark, data_dir).columns
    return run_cfg.feature_columns(read_table(spark, data_dir, "job_settings"), columns)


def high_cardinality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _claims(spark, data_dir)
    card = categories.category_cardinality(train, test)
    return run_cfg.high_cardinality_columns(read_table(spark, data_dir, "job_settings"), card, train.columns)


# Models ---------------------------------------------------------------------------

def default_run(spark: SparkSession, data_dir: str, estimator: str, run_id: int | None) -> run_cfg.RunSettings:
    settings = read_table(spark, data_dir, "job_settings")
    rid = run_id if run_id is not None else run_cfg.first_valid_run(settings, estimator)
    return run_cfg.run_settings(settings, rid)


def run_tuning_job(spark: SparkSession, data_dir: str, estimator: str = run_cfg.FOREST,
                   run_id: int | None = None, write_output: bool = True) -> job.RunResult:
    cfg = default_run(spark, data_dir, estimator, run_id)
    train, test = _claims(spark, data_dir)
    return job.run_job(spark, cfg, train, test, write_output=write_output)


def set_aside_claims(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Claims a run leaves out because a used value is null: (source, id, reason), once per claim.

    Uses the run's exclusions to decide which columns are used; no model is fitted.
    """
    cfg = default_run(spark, data_dir, run_cfg.FOREST, run_id)
    train, test = _claims(spark, data_dir)
    used = feature_source_columns(train.columns, cfg.excluded)
    _, train_aside = features.split_usable(one_row_per_key(train.select(KEY, TARGET, *used)),
                                           [KEY, TARGET, *used])
    _, test_aside = features.split_usable(one_row_per_key(test.select(KEY, *used)), [KEY, *used])
    return train_aside.select(F.lit("claims_train").alias("source"), KEY, "reason").unionByName(
        test_aside.select(F.lit("claims_test").alias("source"), KEY, "reason"))


def forest_job(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    result = run_tuning_job(spark, data_dir, run_cfg.FOREST, run_id)
    return result.keep(result.predictions)


def boosting_job(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    result = run_tuning_job(spark, data_dir, run_cfg.BOOSTING, run_id)
    return result.keep(result.predictions)


def linear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training, validation and unlabelled claims priced by the linear regression."""
    return linear.run_linear_job(spark, *_claims(spark, data_dir)).predictions


def prediction_drift(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Prices of a run's unlabelled claims counted in the tenths of the labels it learned from."""
    result = run_tuning_job(spark, data_dir, run_cfg.FOREST, run_id, write_output=False)
    labels = store(result.split_predictions.where(F.col("split") == sampling.TRAINING).select("label"), "labels")
    return comparison.prediction_drift(labels, result.keep(result.predictions), result.settings.run_id)


def run_report(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    result = run_tuning_job(spark, data_dir, run_cfg.FOREST, run_id, write_output=False)
    report = result.report(spark)
    result.release()
    return report


def prediction_table(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    result = run_tuning_job(spark, data_dir, run_cfg.FOREST, run_id, write_output=False)
    return result.keep(result.predictions)


def split_predictions(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    result = run_tuning_job(spark, data_dir, run_cfg.FOREST, run_id, write_output=False)
    return result.keep(result.split_predictions)


def feature_importances(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    result = run_tuning_job(spark, data_dir, run_cfg.FOREST, run_id, write_output=False)
    frame = result.importance_frame(spark)
    result.release()
    return frame


def top_feature_importances(spark: SparkSession, data_dir: str, k: int = 10, run_id: int | None = None) -> DataFrame:
    result = run_tuning_job(spark, data_dir, run_cfg.FOREST, run_id, write_output=False)
    ranked = sorted(result.importances, key=lambda r: (-r[2], r[0]))[:k]
    result.release()
    rows = [(i + 1, pos, name, value) for i, (pos, name, value) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, position int, feature string, importance double")


def model_persistence(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Save the run's best model to the shared folder, reload it, price the same claims with both."""
    cfg = default_run(spark, data_dir, run_cfg.FOREST, run_id)
    train, test = _claims(spark, data_dir)
    result = job.run_job(spark, cfg, train, test, write_output=False)
    path = new_work_dir(spark, "model")
    result.model.save(path)
    reloaded = models.load_model(spark, path)
    priced = reloaded.transform(job.test_rows(cfg, result.encoding, test, result.prepared.seed)[0])
    second = one_row_per_key(priced.select(KEY, "prediction"), rows=test.count())
    # The job has priced these claims with the model in memory and keeps the result.
    return result.keep(result.predictions.select(KEY, F.col(TARGET).alias("prediction")).join(
        second.select(KEY, F.col("prediction").alias("reloaded_prediction")), KEY))


def _fit_on_vectors(spark: SparkSession, data_dir: str, estimator: str, params: dict, seed: int | None) -> DataFrame:
    """Fit on the training split of the feature vectors and predict every vector row."""
    train, test = _claims(spark, data_dir)
    cfg = run_cfg.RunSettings(run_id=0, estimator=estimator, max_bins=(params.get("max_bins") or 32,))
    prepared = job.prepare_run(spark, cfg, train, test)
    job.require_training_rows(prepared)
    est = models.make_estimator(estimator, params, seed if seed is not None else prepared.seed, prepared.encoding.most_codes)
    model = est.fit(prepared.training)
    predictions = store(model.transform(prepared.labelled).select(KEY, "prediction"), "predictions")
    prepared.release()
    return predictions


def forest_predictions(spark: SparkSession, data_dir: str, num_trees: int = 3, max_depth: int = 4,
                       max_bins: int = 32, seed: int | None = None) -> DataFrame:
    return _fit_on_vectors(spark, data_dir, run_cfg.FOREST,
                           dict(num_trees=num_trees, max_depth=max_depth, max_bins=max_bins), seed)


def boosting_predictions(spark: SparkSession, data_dir: str, max_iter: int = 30, max_depth: int = 3,
                         seed: int | None = None) -> DataFrame:
    return _fit_on_vectors(spark, data_dir, run_cfg.BOOSTING, dict(max_iter=max_iter, max_depth=max_depth), seed)


SEARCH_TABLE_SCHEMA = T.StructType([*FOLD_SCORES_SCHEMA.fields, T.StructField("n_training", T.LongType())])


def search_table(spark: SparkSession, data_dir: str, run_ids: list[int] | None = None) -> DataFrame:
    """Fold scores of every candidate of the runs' searches (all valid runs by default)."""
    settings = read_table(spark, data_dir, "job_settings")
    ids = run_ids if run_ids is not None else run_cfg.valid_run_ids(settings)
    found = job.run_searches(spark, [run_cfg.run_settings(settings, i) for i in ids], *_claims(spark, data_dir))
    return spark.createDataFrame([(*row, n) for result, n in found for row in result.fold_scores], SEARCH_TABLE_SCHEMA)


def _grid_scores(spark: SparkSession, data_dir: str, folds: DataFrame) -> DataFrame:
    means = folds.groupBy("run_id", "candidate").agg(F.avg("rmse").alias("avg_rmse"), F.max("n_training").alias("n_training"))
    return run_cfg.param_grid(read_table(spark, data_dir, "job_settings")).join(means, ["run_id", "candidate"])


def cv_fold_scores(spark: SparkSession, data_dir: str, run_ids: list[int] | None = None) -> DataFrame:
    """Fold scores of the named runs, or of the first valid forest run."""
    run_ids = run_ids or [default_run(spark, data_dir, run_cfg.FOREST, None).run_id]
    return search_table(spark, data_dir, run_ids).select(*FOLD_SCORES_SCHEMA.fieldNames())


def cv_grid_scores(spark: SparkSession, data_dir: str, run_ids: list[int] | None = None) -> DataFrame:
    """Mean fold RMSE of every candidate, beside its parameters from the run's grid."""
    return _grid_scores(spark, data_dir, search_table(spark, data_dir, run_ids)).select(*GRID_SCORES_SCHEMA.fieldNames())


def cv_best_params(spark: SparkSession, data_dir: str, run_ids: list[int] | None = None) -> DataFrame:
    """Winning candidate per run (smallest mean RMSE, ties to the smaller number)."""
    scores = _grid_scores(spark, data_dir, search_table(spark, data_dir, run_ids))
    w = Window.partitionBy("run_id").orderBy(F.col("avg_rmse").asc_nulls_last(), F.col("candidate").asc())
    return (scores.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(*GRID_SCORES_SCHEMA.fieldNames(), "n_training"))


# Streams -----------------------------------------------------------------------

def streaming_test_scoring(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Price ``claims_test`` as a file stream with the run's best model; returns the sink's rows."""
    cfg = default_run(spark, data_dir, run_cfg.FOREST, run_id)
    train, test = _claims(spark, data_dir)
    result = job.run_job(spark, cfg, train, test, write_output=False)
    result.release()
    work = new_work_dir(spark, "test-scoring")
    stream = claims_streams.file_stream(spark, data_dir, test.schema, "claims_test.parquet")
    for q in claims_streams.start_test_scoring(stream, result.model, result.encoding.columns, f"{work}/priced",
                                               f"{work}/set_aside", f"{work}/checkpoint"):
        q.awaitTermination()
    return spark.read.parquet(f"{work}/priced")


def streaming_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running code counts of ``claims_train`` read as a file stream."""
    schema = _train(spark, data_dir).schema
    work = new_work_dir(spark, "category-counts")
    stream = claims_streams.file_stream(spark, data_dir, schema, "claims_train.parquet")
    claims_streams.start_category_counts(stream, f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/counts")


def streaming_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-run metrics of ``scored_claims`` read as a file stream."""
    schema = read_table(spark, data_dir, "scored_claims").schema
    work = new_work_dir(spark, "regression-metrics")
    stream = claims_streams.file_stream(spark, data_dir, schema, "scored_claims.parquet")
    claims_streams.start_regression_metrics(stream, f"{work}/metrics", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/metrics")

"""The tuning job: prepare claims, search, refit, evaluate, report and price.

One function serves both estimators::

    labelled claims ─ distinct ─ set aside nulls ─ sample ─ split 70/30 ─┬─ training ─ k-fold search ─ refit best
                                                                          └─ validation
    labelled ∪ unlabelled claims ─ one vocabulary per categorical column
    best model × (training, validation) ─ five metrics ─ run report (with importances)
    best model × sampled distinct unlabelled claims ─ (id, loss) ─ optional single CSV file

Data-sized work stays in Spark: the encoded training rows are cached once
(id, split, fold, label, features) and reused by every fit; metrics are one
aggregate; scoring is a projection. What reaches the driver is small:
vocabularies (size-checked), one RMSE per fit, a handful of metrics, and the
feature importances.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import Executor, ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from sevora.functions import keyed
from sevora.functions.metrics import METRIC_NAMES, metric_aggregates, metric_columns
from sevora.functions.roles import (
    KEY, LABEL, TARGET, categorical_columns, check_numeric_types, feature_source_columns,
)
from sevora.operators import categories, sampling
from sevora.operators.features import split_usable
from sevora.operators.rows import one_row_per_key
from sevora.plans import settings as run_cfg
from sevora.plans.models import FeatureEncoding, build_encoding, full_model, make_estimator, tree_importances
from sevora.plans.tuning import SearchResult, cross_validate
from sevora.session import use_wide_table_settings
from sevora.sources.csv import write_single_csv
from sevora.sources.tables import new_work_dir, store
from sevora.sources.uri import read_claims_uri, resolve_uri

REPORT_SCHEMA = T.StructType([
    T.StructField("section", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("text", T.StringType()),
])


# Cached training rows per partition: about 50 MB of assembled feature vectors.
TRAINING_ROWS_PER_PARTITION = 50_000
PARTITIONS_FITTED_AT_ONCE = 64


def training_partitions(input_rows: int, fraction: float) -> int:
    """Partitions for the cached training rows.

    Only the number of rows decides. A forest resamples each partition by itself, so the
    same run gives the same trees on any number of cores and beside any other fits.
    """
    return max(1, math.ceil(float(input_rows) * float(fraction) / TRAINING_ROWS_PER_PARTITION))


def fits_at_once(partitions: int, most: int) -> int:
    """How many fits to run side by side on training rows in so many partitions.

    Each fit keeps its own copy of the rows. One fit on many partitions keeps the cluster busy
    by itself, and more would push one another's rows out of memory.
    """
    return max(1, min(most, PARTITIONS_FITTED_AT_ONCE // max(1, partitions)))


def shared_labels(train: DataFrame, test: DataFrame, runs: Sequence[run_cfg.RunSettings]) -> dict[str, list[str]]:
    """Vocabulary, over all rows of both inputs, of every categorical column that one of the runs uses."""
    used = {c for cfg in runs for c in feature_source_columns(train.columns, cfg.excluded)}
    columns = [c for c in categorical_columns(train.columns) if c in used]
    if not columns:
        return {}
    vocab = categories.category_vocabulary(train.select(*columns), test.select(*columns), categories.BOTH)
    return categories.vocabulary_labels(vocab, columns)


@dataclass
class PreparedRun:
    settings: run_cfg.RunSettings
    encoding: FeatureEncoding
    labelled: DataFrame        # cached: id, split, fold, label, features
    set_aside: DataFrame       # source, id, reason
    seed: int
    partitions: int = 1

    @property
    def training(self) -> DataFrame:
        return self.labelled.where(F.col("split") == sampling.TRAINING)

    def release(self) -> None:
        self.labelled.unpersist()


def usable_vectors(cfg: run_cfg.RunSettings, train: DataFrame, labels: dict[str, list[str]]
                   ) -> tuple[FeatureEncoding, DataFrame, DataFrame]:
    """Encoding, encoded distinct usable labelled rows (id, label, features), and set-aside rows (id, reason)."""
    required = [KEY, TARGET, *feature_source_columns(train.columns, cfg.excluded)]
    usable, aside = split_usable(train.select(*required), required)
    encoding, rows = build_encoding(train.columns, labels, cfg.excluded), train.count()
    # Vectors are much smaller than claims, so copies are dropped last.
    vectors = encoding.vectors(usable).select(KEY, F.col(TARGET).cast("double").alias(LABEL), "features")
    return encoding, one_row_per_key(vectors, rows=rows), one_row_per_key(aside, rows=rows)


def prepare_run(spark: SparkSession, cfg: run_cfg.RunSettings, train: DataFrame, test: DataFrame,
                labels: dict[str, list[str]] | None = None,
                encoded: tuple[FeatureEncoding, DataFrame, DataFrame] | None = None) -> PreparedRun:
    """Distinct usable labelled rows, sampled, split, folded, encoded and cached.

    Runs that exclude the same columns can share ``encoded``, the result of ``usable_vectors``.
    """
    check_numeric_types(train.schema)
    seed = keyed.DEFAULT_SEED if cfg.random_state is None else int(cfg.random_state)
    if encoded is None:
        # Keyed sampling commutes with de-duplication (copies share their id), so
        # sampling first shrinks what the de-duplicating shuffle has to move.
        encoded = usable_vectors(cfg, sampling.bernoulli_sample(train, cfg.train_sample, seed),
                                 shared_labels(train, test, [cfg]) if labels is None else labels)
    encoding, vectors, aside = encoded
    input_rows = train.count()
    # Rows that are sampled already all stay.
    sampled = (
        sampling.bernoulli_sample(vectors, cfg.train_sample, seed)
        .withColumn("split", sampling.split_column((0.7, 0.3), seed))
        .withColumn("fold", keyed.keyed_fold(KEY, cfg.num_folds, seed))
        .select(KEY, "split", "fold", LABEL, "features")
    )
    # Spread the encoded rows by id over partitions sized by volume (the fits
    # scan them many times; the input row count is a cheap metadata-bound
    # count), and sort each partition by id: the forest's
    # per-partition resampling depends on row order, which a shuffle alone
    # leaves to the order in which map outputs arrive.
    partitions = training_partitions(input_rows, cfg.train_sample)
    cached = sampled.repartition(partitions, KEY).sortWithinPartitions(KEY).persist(StorageLevel.MEMORY_AND_DISK)
    aside = sampling.bernoulli_sample(aside, cfg.train_sample, seed).select(F.lit("claims_train").alias("source"), KEY, "reason")
    return PreparedRun(settings=cfg, encoding=encoding, labelled=cached, set_aside=aside, seed=seed, partitions=partitions)


def test_rows(cfg: run_cfg.RunSettings, encoding: FeatureEncoding, test: DataFrame, seed: int
              ) -> tuple[DataFrame, DataFrame]:
    """(sampled unlabelled rows that can be priced, copies included, and distinct set-aside rows)."""
    required = [KEY, *encoding.columns]
    usable, aside = split_usable(sampling.bernoulli_sample(test.select(*required), cfg.test_sample, seed), required)
    return usable, one_row_per_key(aside, rows=test.count()).select(F.lit("claims_test").alias("source"), KEY, "reason")


def search(prepared: PreparedRun, parallelism: int = 4, metric: str = "rmse", pool: Executor | None = None) -> SearchResult:
    require_training_rows(prepared)
    cfg, codes = prepared.settings, prepared.encoding.most_codes
    return cross_validate(prepared.training, cfg.run_id, cfg.estimator, cfg.grid(), cfg.num_folds, prepared.seed,
                          fits_at_once(prepared.partitions, parallelism), metric, make=partial(make_estimator, codes=codes), pool=pool, least_rows=codes)


@dataclass
class RunResult:
    settings: run_cfg.RunSettings
    encoding: FeatureEncoding
    search: SearchResult | None
    best: dict
    model: PipelineModel
    predictions: DataFrame            # id, loss
    split_predictions: DataFrame      # id, split, label, prediction
    set_aside: DataFrame              # source, id, reason
    metrics: dict = field(default_factory=dict)
    counts: dict = field(default_factory=dict)
    importances: list = field(default_factory=list)
    written: bool = False
    prepared: PreparedRun | None = None

    def release(self) -> None:
        """Drop the cached training rows and predictions once the results have been read."""
        if self.prepared is not None:
            self.prepared.release()
        self.predictions.unpersist()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Store some of the run's rows in the shared folder, then drop all that is cached."""
        kept = store(rows, "run-rows")
        self.release()
        return kept

    def importance_frame(self, spark: SparkSession) -> DataFrame:
        schema = "position int, feature string, importance double"
        return spark.createDataFrame(self.importances, schema)

    def report(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(report_rows(self), REPORT_SCHEMA)


def _joined(values: Sequence[int] | None) -> str | None:
    return None if values is None else ",".join(str(v) for v in values)


def report_rows(result: RunResult) -> list[tuple]:
    cfg = result.settings
    rows: list[tuple] = [
        ("settings", "train_sample", float(cfg.train_sample), None),
        ("settings", "test_sample", float(cfg.test_sample), None),
        ("settings", "num_folds", float(cfg.num_folds), None),
    ]
    if cfg.estimator == run_cfg.FOREST:
        rows.append(("settings", "num_trees", None, _joined(cfg.num_trees)))
    else:
        rows.append(("settings", "max_iter", None, _joined(cfg.max_iter)))
    rows.append(("settings", "max_depth", None, _joined(cfg.max_depth)))
    if cfg.max_bins is not None:
        rows.append(("settings", "max_bins", None, _joined(cfg.max_bins)))
    for name in ("training", "validation", "test"):
        rows.append(("counts", name, float(result.counts.get(name, 0)), None))
    for split in ("training", "validation"):
        m = result.metrics.get(split, {})
        for name in METRIC_NAMES:
            v = m.get(name)
            rows.append((split, name, None if v is None else float(v), None))
    for _, feature, importance in result.importances:
        rows.append(("importance", feature, float(importance), None))
    return rows


def output_location(spark: SparkSession, output_file: str) -> str:
    """Where predictions go: absolute paths and URIs as given; a bare relative
    path lands in a fresh folder below the session's shared folder, never in
    the driver's working directory."""
    if "://" in output_file or output_file.startswith("/"):
        return resolve_uri(output_file)
    return f"{new_work_dir(spark, 'output')}/{output_file}"


def require_training_rows(prepared: PreparedRun) -> None:
    """Fail early, and say why, when too few labelled rows survive preparation."""
    codes = prepared.encoding.most_codes
    found = prepared.training.limit(max(1, codes)).count()
    if 0 < found < codes:
        raise ValueError(f"run {prepared.settings.run_id}: {found} training rows are too few for a column of {codes} codes; "
                         "use a larger sample or exclude the column")
    if not found:
        raise ValueError(
            f"run {prepared.settings.run_id}: no usable training rows; every sampled labelled claim "
            "has a null in a used column or falls in validation (see the set-aside rows)")


def fit_best(prepared: PreparedRun, params: dict):
    require_training_rows(prepared)
    est = make_estimator(prepared.settings.estimator, params, prepared.seed, prepared.encoding.most_codes)
    return est.fit(prepared.training)


def evaluate(prepared: PreparedRun, tree_model) -> tuple[DataFrame, dict, dict]:
    """Score training and validation rows; metrics and counts in one aggregate."""
    scored = tree_model.transform(prepared.labelled).select(KEY, "split", LABEL, "prediction")
    rows = scored.groupBy("split").agg(F.count(F.lit(1)).alias("n"), *metric_aggregates()).select(
        "split", "n", *metric_columns()).collect()
    metrics = {r["split"]: {k: r[k] for k in METRIC_NAMES} for r in rows}
    counts = {r["split"]: int(r["n"]) for r in rows}
    return scored, metrics, counts


def run_job(spark: SparkSession, cfg: run_cfg.RunSettings, train: DataFrame | None = None,
            test: DataFrame | None = None, parallelism: int = 4,
            write_output: bool = True, metric: str = "rmse") -> RunResult:
    """Run one tuning job end to end.

    Inputs default to the headed CSV files named by the settings, whose text is
    parsed once. Every candidate is scored on every fold, a single one too. Candidates are
    compared by mean fold RMSE unless ``metric`` names mse or mae.
    """
    use_wide_table_settings(spark)
    if train is None:
        train = store(read_claims_uri(spark, cfg.train_input), "claims")
    if test is None:
        test = store(read_claims_uri(spark, cfg.test_input), "claims")
    grid = cfg.grid()
    prepared = prepare_run(spark, cfg, train, test)
    result_search = search(prepared, parallelism, metric)
    best = grid[result_search.best]
    tree_model = fit_best(prepared, best)
    scored, metrics, counts = evaluate(prepared, tree_model)
    model = full_model(prepared.encoding, tree_model)
    priced_rows, test_aside = test_rows(cfg, prepared.encoding, test, prepared.seed)
    # Priced once: (id, loss) is small, and the count and every reader reuse it.
    # Copies get the same price, and prices are far quicker to move than claims.
    prices = tree_model.transform(prepared.encoding.vectors(priced_rows)).select(KEY, F.col("prediction").alias(TARGET))
    predictions = one_row_per_key(prices, rows=test.count()).persist(StorageLevel.MEMORY_AND_DISK)
    counts["test"] = predictions.count()
    names = prepared.encoding.feature_names
    importances = [(i, names[i], v) for i, v in enumerate(tree_importances(tree_model))]
    result = RunResult(
        settings=cfg, encoding=prepared.encoding, search=result_search, best=best, model=model,
        predictions=predictions, split_predictions=scored, set_aside=prepared.set_aside.unionByName(test_aside),
        metrics=metrics, counts=counts, importances=importances, prepared=prepared)
    if write_output and cfg.output_file:
        result.written = write_single_csv(predictions, output_location(spark, cfg.output_file))
    return result


def priced_claims(spark: SparkSession, cfg: run_cfg.RunSettings) -> DataFrame:
    """Run the job on the CSV files that its settings name: (id, loss) of the unlabelled claims."""
    result = run_job(spark, cfg)
    return result.keep(result.predictions)


def run_searches(spark: SparkSession, runs: Sequence[run_cfg.RunSettings], train: DataFrame, test: DataFrame,
                 parallelism: int = 8) -> list[tuple[SearchResult, int]]:
    """Cross-validate every candidate of several runs; each run's scores and training row count.

    All fits wait in one queue, so a run's last fits never leave the cluster idle. Runs with
    the largest models are searched first.
    """
    labels = shared_labels(train, test, runs)

    def rows_used(cfg: run_cfg.RunSettings) -> tuple:
        return cfg.train_sample, cfg.num_folds, cfg.excluded, cfg.random_state

    def candidates(cfg: run_cfg.RunSettings) -> tuple:
        return rows_used(cfg), cfg.estimator, cfg.num_trees, cfg.max_iter, cfg.max_depth, cfg.max_bins

    # Many runs learn from the same rows, and runs with equal settings have equal searches.
    tables = {rows_used(cfg): cfg for cfg in reversed(runs)}
    different = {candidates(cfg): cfg for cfg in reversed(runs)}
    order = sorted(different, key=lambda key: -max(different[key].max_depth) * max(different[key].num_trees or different[key].max_iter))
    # Each set of columns is encoded once; on small tables, describing so wide a step to Spark takes longer than the step.
    encoded = {}
    for cfg in runs:
        if cfg.excluded not in encoded:
            encoding, vectors, aside = usable_vectors(cfg, train, labels)
            encoded[cfg.excluded] = encoding, store(vectors, "encoded-claims"), aside
    prepared: dict[tuple, PreparedRun] = {}

    def prepare(key: tuple) -> None:
        prepared[key] = prepare_run(spark, tables[key], train, test, labels, encoded[tables[key].excluded])

    def one(key: tuple) -> SearchResult:
        return search(replace(prepared[key[0]], settings=different[key]), pool=fits)

    with ThreadPoolExecutor(parallelism) as fits, ThreadPoolExecutor(parallelism) as searches:
        try:
            list(searches.map(inheritable_thread_target(spark)(prepare), tables))
            found = dict(zip(order, searches.map(inheritable_thread_target(spark)(one), order)))
        finally:
            for rows in prepared.values():
                rows.release()
    results = [found[candidates(cfg)].of_run(cfg.run_id) for cfg in runs]
    return [(result, sum(result.fold_scores[0][3:5])) for result in results]

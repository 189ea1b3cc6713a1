"""Run settings: defaults, validation, search grids and feature lists per run.

Settings arrive as rows of a ``job_settings`` table. Resolution is written as
column expressions, so validating many runs is one projection; a single run is
then turned into a frozen ``RunSettings`` record on the driver (a dozen
values, never data).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevora.functions.roles import DEFAULT_EXCLUDED, KEY, TARGET, encoded_name, is_categorical

FOREST = "forest"
BOOSTING = "boosting"

# Defaults applied when a setting is null.
DEFAULT_NUM_TREES = [3]
DEFAULT_MAX_ITER = [30]
DEFAULT_FOREST_DEPTH = [4]
DEFAULT_BOOSTING_DEPTH = [3]
DEFAULT_MAX_BINS = [32]
DEFAULT_NUM_FOLDS = 10


def _int_list(values: list[int]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<int>")


def _sorted_distinct(c: Column) -> Column:
    return F.array_sort(F.array_distinct(c))


def _outside_unit(name: str) -> Column:
    c = F.col(name)
    return (c < 0) | (c > 1) | F.isnan(c)


def _size_or_one(name: str) -> Column:
    return F.coalesce(F.size(F.col(name)), F.lit(1))


def resolve_job_settings(settings: DataFrame) -> DataFrame:
    """Complete, checked settings per run, with the first problem named."""
    est = F.lower(F.trim(F.col("estimator")))
    is_forest = est == F.lit(FOREST)
    is_boost = est == F.lit(BOOSTING)
    num_trees = F.when(is_forest, _sorted_distinct(F.coalesce(F.col("num_trees"), _int_list(DEFAULT_NUM_TREES))))
    max_iter = F.when(is_boost, _sorted_distinct(F.coalesce(F.col("max_iter"), _int_list(DEFAULT_MAX_ITER))))
    depth_default = F.when(is_boost, _int_list(DEFAULT_BOOSTING_DEPTH)).otherwise(_int_list(DEFAULT_FOREST_DEPTH))
    max_depth = _sorted_distinct(F.coalesce(F.col("max_depth"), depth_default))
    max_bins = F.when(~is_boost, _sorted_distinct(F.coalesce(F.col("max_bins"), _int_list(DEFAULT_MAX_BINS))))
    excluded = F.coalesce(F.col("excluded"), F.array(*[F.lit(c) for c in DEFAULT_EXCLUDED]))
    out = settings.select(
        F.col("run_id").cast("bigint").alias("run_id"),
        est.alias("estimator"),
        num_trees.alias("num_trees"), max_iter.alias("max_iter"),
        max_depth.alias("max_depth"), max_bins.alias("max_bins"),
        F.coalesce(F.col("num_folds"), F.lit(DEFAULT_NUM_FOLDS)).cast("int").alias("num_folds"),
        F.coalesce(F.col("train_sample"), F.lit(1.0)).cast("double").alias("train_sample"),
        F.coalesce(F.col("test_sample"), F.lit(1.0)).cast("double").alias("test_sample"),
        F.col("train_input"), F.col("test_input"),
        F.when(F.col("output_file") != F.lit(""), F.col("output_file")).alias("output_file"),
        excluded.alias("excluded"),
        F.col("random_state").cast("bigint").alias("random_state"),
    )

    def bad_list(name: str, minimum: int) -> Column:
        c = F.col(name)
        return c.isNotNull() & ((F.size(c) == 0) | F.exists(c, lambda x: x < F.lit(minimum)))

    est_c = F.col("estimator")
    grid_bad = (bad_list("num_trees", 1) | bad_list("max_iter", 1) | bad_list("max_depth", 0)
                | bad_list("max_bins", 2))
    problem = (
        F.when(~est_c.isin(FOREST, BOOSTING) | est_c.isNull(), F.lit("estimator"))
        .when(_outside_unit("train_sample"), F.lit("train_sample"))
        .when(_outside_unit("test_sample"), F.lit("test_sample"))
        .when(F.col("num_folds") < 2, F.lit("num_folds"))
        .when(grid_bad, F.lit("grid"))
    )
    return out.withColumn("problem", problem).select(
        *[c for c in out.columns], F.col("problem").isNull().alias("valid"), "problem")


def valid_settings(settings: DataFrame) -> DataFrame:
    return resolve_job_settings(settings).where(F.col("valid"))


def param_grid(settings: DataFrame) -> DataFrame:
    """One row per valid run and combination of its candidate lists, numbered from 0."""
    v = valid_settings(settings)
    none = F.array(F.lit(None).cast("int"))
    g = v.select(
        "run_id",
        F.explode(F.coalesce("num_trees", none)).alias("num_trees"),
        "max_iter", "max_depth", "max_bins",
    ).select("run_id", "num_trees", F.explode(F.coalesce("max_iter", none)).alias("max_iter"),
             "max_depth", "max_bins") \
     .select("run_id", "num_trees", "max_iter", F.explode("max_depth").alias("max_depth"), "max_bins") \
     .select("run_id", "num_trees", "max_iter", "max_depth",
             F.explode(F.coalesce("max_bins", none)).alias("max_bins"))
    w = Window.partitionBy("run_id").orderBy(
        F.coalesce("num_trees", "max_iter"), F.col("max_depth"), F.col("max_bins"))
    return g.select("run_id", (F.row_number().over(w) - 1).cast("int").alias("candidate"),
                    "num_trees", "max_iter", "max_depth", "max_bins")


def search_cost(settings: DataFrame) -> DataFrame:
    """Candidates and model fits of each valid run's search."""
    v = valid_settings(settings)
    n = (_size_or_one("num_trees") * _size_or_one("max_iter") * _size_or_one("max_depth")
         * _size_or_one("max_bins")).cast("int")
    return v.select("run_id", n.alias("n_candidates"), "num_folds",
                    (F.col("num_folds") * n + 1).cast("int").alias("n_fits"))


def feature_columns(settings: DataFrame, table_columns: Sequence[str]) -> DataFrame:
    """Per run, the feature columns in vector order with encoded names and kinds.

    The table's column list comes from its schema; each run's exclusions are
    applied by an array filter, so no join or cross product is needed.
    """
    candidates = [c for c in table_columns if c not in (KEY, TARGET)]
    entries = F.array(*[
        F.struct(F.lit(c).alias("source_column"),
                 F.lit(encoded_name(c) if is_categorical(c) else c).alias("feature"),
                 F.lit("categorical" if is_categorical(c) else "numeric").alias("kind"))
        for c in candidates
    ])
    excluded = F.coalesce(F.col("excluded"), F.array(*[F.lit(c) for c in DEFAULT_EXCLUDED]))
    kept = F.filter(entries, lambda e: ~F.array_contains(excluded, e["source_column"]))
    return settings.select(F.col("run_id").cast("bigint").alias("run_id"),
                           F.posexplode(kept).alias("position", "f")).select(
        "run_id", F.col("position").cast("int"), "f.source_column", "f.feature", "f.kind")


def high_cardinality_columns(settings: DataFrame, cardinality: DataFrame,
                             table_columns: Sequence[str]) -> DataFrame:
    """Per run, used categorical columns with more codes than its smallest bin count.

    Each run's used categorical columns are listed by an array filter over the
    table's schema, then matched to ``cardinality`` (column, n_union) by an
    equi-join on the column name.
    """
    est = F.lower(F.trim(F.col("estimator")))
    bins = F.when((est == F.lit(BOOSTING)) | F.col("max_bins").isNull() | (F.size("max_bins") == 0),
                  F.lit(32)).otherwise(F.array_min("max_bins"))
    excluded = F.coalesce(F.col("excluded"), F.array(*[F.lit(c) for c in DEFAULT_EXCLUDED]))
    cats = F.array(*[F.lit(c) for c in table_columns if c not in (KEY, TARGET) and is_categorical(c)])
    runs = settings.select(
        F.col("run_id").cast("bigint").alias("run_id"), bins.cast("int").alias("max_bins"),
        F.explode(F.filter(cats, lambda c: ~F.array_contains(excluded, c))).alias("column"))
    per_run = runs.join(cardinality.select("column", F.col("n_union").alias("n_values")), "column", "inner")
    return per_run.where(F.col("n_values") > F.col("max_bins")).select(
        "run_id", "column", F.col("n_values").cast("bigint"), "max_bins")


@dataclass(frozen=True)
class RunSettings:
    """Checked settings of one tuning run."""

    run_id: int
    estimator: str
    num_trees: tuple[int, ...] | None = None
    max_iter: tuple[int, ...] | None = None
    max_depth: tuple[int, ...] = (4,)
    max_bins: tuple[int, ...] | None = (32,)
    num_folds: int = DEFAULT_NUM_FOLDS
    train_sample: float = 1.0
    test_sample: float = 1.0
    train_input: str | None = None
    test_input: str | None = None
    output_file: str | None = None
    excluded: tuple[str, ...] = field(default=DEFAULT_EXCLUDED)
    random_state: int | None = None

    def grid(self) -> list[dict]:
        """Candidates in search order, numbered as in ``param_grid``."""
        if self.estimator == FOREST:
            return [dict(num_trees=t, max_iter=None, max_depth=d, max_bins=b)
                    for t, d, b in product(self.num_trees, self.max_depth, self.max_bins)]
        return [dict(num_trees=None, max_iter=i, max_depth=d, max_bins=None)
                for i, d in product(self.max_iter, self.max_depth)]


def _tuple(v) -> tuple | None:
    return None if v is None else tuple(v)


def run_settings(settings: DataFrame, run_id: int) -> RunSettings:
    """The checked settings of one run; invalid settings fail here, before any claim is read."""
    rows = resolve_job_settings(settings.where(F.col("run_id") == F.lit(int(run_id)))).collect()
    if not rows:
        raise ValueError(f"run {run_id} is not in the settings table")
    r = rows[0]
    if not r["valid"]:
        raise ValueError(f"run {run_id} has invalid settings: {r['problem']}")
    return RunSettings(
        run_id=r["run_id"], estimator=r["estimator"], num_trees=_tuple(r["num_trees"]),
        max_iter=_tuple(r["max_iter"]), max_depth=tuple(r["max_depth"]), max_bins=_tuple(r["max_bins"]),
        num_folds=r["num_folds"], train_sample=r["train_sample"], test_sample=r["test_sample"],
        train_input=r["train_input"], test_input=r["test_input"], output_file=r["output_file"],
        excluded=tuple(r["excluded"]), random_state=r["random_state"],
    )


def first_valid_run(settings: DataFrame, estimator: str) -> int:
    """Smallest run id whose settings are valid for ``estimator``."""
    rows = valid_settings(settings).where(F.col("estimator") == F.lit(estimator)).agg(
        F.min("run_id").alias("r")).collect()
    if not rows or rows[0]["r"] is None:
        raise ValueError(f"no valid {estimator} run in the settings table")
    return int(rows[0]["r"])


def valid_run_ids(settings: DataFrame) -> list[int]:
    return sorted(int(r["run_id"]) for r in valid_settings(settings).select("run_id").collect())


# Reference queries in DuckDB SQL over job_settings.
def _bad_list_sql(name: str, minimum: int) -> str:
    return f"({name} IS NOT NULL AND (len({name}) = 0 OR len(list_filter({name}, lambda x: x < {minimum})) > 0))"


RESOLVE_JOB_SETTINGS_SQL = f"""
WITH s AS (SELECT *, lower(trim(estimator)) AS est FROM job_settings),
r AS (
  SELECT run_id, est AS estimator,
    CASE WHEN est = 'forest' THEN list_sort(list_distinct(coalesce(num_trees, [3]))) END AS num_trees,
    CASE WHEN est = 'boosting' THEN list_sort(list_distinct(coalesce(max_iter, [30]))) END AS max_iter,
    list_sort(list_distinct(coalesce(max_depth, CASE WHEN est = 'boosting' THEN [3] ELSE [4] END))) AS max_depth,
    CASE WHEN est <> 'boosting' THEN list_sort(list_distinct(coalesce(max_bins, [32]))) END AS max_bins,
    CAST(coalesce(num_folds, 10) AS INTEGER) AS num_folds,
    CAST(coalesce(train_sample, 1.0) AS DOUBLE) AS train_sample,
    CAST(coalesce(test_sample, 1.0) AS DOUBLE) AS test_sample,
    train_input, test_input, CASE WHEN output_file <> '' THEN output_file END AS output_file,
    coalesce(excluded, ['cat109', 'cat110', 'cat112', 'cat113', 'cat116']) AS excluded, random_state
  FROM s),
p AS (
  SELECT *, CASE
    WHEN estimator IS NULL OR estimator NOT IN ('forest', 'boosting') THEN 'estimator'
    WHEN train_sample < 0 OR train_sample > 1 OR isnan(train_sample) THEN 'train_sample'
    WHEN test_sample < 0 OR test_sample > 1 OR isnan(test_sample) THEN 'test_sample'
    WHEN num_folds < 2 THEN 'num_folds'
    WHEN {_bad_list_sql('num_trees', 1)} OR {_bad_list_sql('max_iter', 1)} OR {_bad_list_sql('max_depth', 0)}
         OR {_bad_list_sql('max_bins', 2)} THEN 'grid'
  END AS problem FROM r)
SELECT run_id, estimator, num_trees, max_iter, max_depth, max_bins, num_folds, train_sample, test_sample,
       train_input, test_input, output_file, excluded, random_state, problem IS NULL AS valid, problem FROM p
"""

PARAM_GRID_SQL = f"""
WITH v AS (SELECT * FROM ({RESOLVE_JOB_SETTINGS_SQL}) AS r WHERE valid),
a AS (SELECT run_id, unnest(coalesce(num_trees, [NULL::INTEGER])) AS num_trees, max_iter, max_depth, max_bins FROM v),
b AS (SELECT run_id, num_trees, unnest(coalesce(max_iter, [NULL::INTEGER])) AS max_iter, max_depth, max_bins FROM a),
c AS (SELECT run_id, num_trees, max_iter, unnest(max_depth) AS max_depth, max_bins FROM b),
d AS (SELECT run_id, num_trees, max_iter, max_depth, unnest(coalesce(max_bins, [NULL::INTEGER])) AS max_bins FROM c)
SELECT run_id,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY coalesce(num_trees, max_iter), max_depth, max_bins) - 1
            AS INTEGER) AS candidate,
       num_trees, max_iter, max_depth, max_bins
FROM d
"""

SEARCH_COST_SQL = f"""
WITH v AS (SELECT * FROM ({RESOLVE_JOB_SETTINGS_SQL}) AS r WHERE valid),
n AS (SELECT run_id, num_folds, CAST(coalesce(len(num_trees), 1) * coalesce(len(max_iter), 1) * len(max_depth)
             * coalesce(len(max_bins), 1) AS INTEGER) AS n_candidates FROM v)
SELECT run_id, n_candidates, num_folds, CAST(num_folds * n_candidates + 1 AS INTEGER) AS n_fits FROM n
"""

FEATURE_COLUMNS_SQL = """
WITH cols AS (
  SELECT column_name AS source_column, ordinal_position AS pos FROM information_schema.columns
  WHERE table_name = 'claims_train' AND column_name NOT IN ('id', 'loss')),
runs AS (
  SELECT run_id, coalesce(excluded, ['cat109', 'cat110', 'cat112', 'cat113', 'cat116']) AS excluded
  FROM job_settings)
SELECT run_id,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY pos) - 1 AS INTEGER) AS position,
       source_column,
       CASE WHEN starts_with(source_column, 'cat') THEN 'idx_' || source_column ELSE source_column END AS feature,
       CASE WHEN starts_with(source_column, 'cat') THEN 'categorical' ELSE 'numeric' END AS kind
FROM runs JOIN cols ON NOT list_contains(runs.excluded, cols.source_column)
"""

def _union_codes_sql() -> str:
    cats = [f"cat{i}" for i in range(1, 117)]
    return " UNION ALL ".join(
        f"SELECT '{c}' AS col, {c} AS value FROM claims_train UNION ALL SELECT '{c}', {c} FROM claims_test"
        for c in cats)


HIGH_CARDINALITY_COLUMNS_SQL = f"""
WITH n AS (SELECT col, count(DISTINCT value) AS n_values FROM ({_union_codes_sql()}) AS u GROUP BY col),
runs AS (
  SELECT run_id,
         CAST(CASE WHEN lower(trim(estimator)) = 'boosting' OR max_bins IS NULL OR len(max_bins) = 0 THEN 32
                   ELSE list_min(max_bins) END AS INTEGER) AS max_bins,
         coalesce(excluded, ['cat109', 'cat110', 'cat112', 'cat113', 'cat116']) AS excluded
  FROM job_settings)
SELECT run_id, col AS "column", n_values, max_bins
FROM runs JOIN n ON NOT list_contains(runs.excluded, n.col) AND n.n_values > runs.max_bins
"""

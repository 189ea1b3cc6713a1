"""Checks on claim inputs: schemas, keys, unusable values and value profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sevora.functions.roles import KEY, LABEL, TARGET, categorical_columns, column_role, numeric_columns

# A well-formed category code: one to three upper-case ASCII letters.
CODE_PATTERN = r"\A[A-Z]{1,3}\z"

TRAIN_SOURCE = "claims_train"
TEST_SOURCE = "claims_test"
SCORED_SOURCE = "scored_claims"


def _problems(df: DataFrame, source: str, columns: list[str], cats: set[str]) -> DataFrame:
    """(source, id, column, problem, value) for nulls and malformed codes of one table.

    Each row is unpivoted into one (column, value) pair per checked column and
    only the pairs with a problem are kept; the unpivot and filter run in
    generated code, so no per-row expression grows with the column count.
    """
    key = F.col(KEY).cast("bigint").alias(KEY)
    cat_cols = [c for c in columns if c in cats]
    num_cols = [c for c in columns if c not in cats]
    parts = []
    if cat_cols:
        codes = df.select(key, *cat_cols).unpivot([KEY], cat_cols, "column", "value")
        bad = codes.where(F.col("value").isNull() | ~F.col("value").rlike(CODE_PATTERN))
        parts.append(bad.select(
            KEY, "column",
            F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("malformed_code")).alias("problem"),
            "value"))
    if num_cols:
        nums = df.select(key, *[F.col(c).cast("double") for c in num_cols]).unpivot([KEY], num_cols, "column", "v")
        parts.append(nums.where(F.col("v").isNull()).select(
            KEY, "column", F.lit("null_value").alias("problem"), F.lit(None).cast("string").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(source).alias("source"), KEY, "column", "problem", "value")


def claims_quarantine(train: DataFrame, test: DataFrame) -> DataFrame:
    """Every value that would stop training or scoring, reported once per claim.

    Rows are inspected where they are read; only the (rare) problems are
    shuffled, to drop the duplicates that repeated rows produce.
    """
    cats_tr = categorical_columns(train.columns)
    cats_te = categorical_columns(test.columns)
    tr_cols = cats_tr + numeric_columns(train.columns) + ([TARGET] if TARGET in train.columns else [])
    te_cols = cats_te + numeric_columns(test.columns)
    found = _problems(train, TRAIN_SOURCE, tr_cols, set(cats_tr)).unionByName(
        _problems(test, TEST_SOURCE, te_cols, set(cats_te)))
    return found.dropDuplicates(["source", KEY, "column"])


def clean_rows(df: DataFrame) -> DataFrame:
    """Rows with no null and no malformed code: the clean job input."""
    cats = categorical_columns(df.columns)
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & F.col(c).isNotNull()
        if c in cats:
            cond = cond & F.col(c).rlike(CODE_PATTERN)
    return df.where(cond)


def _schema_rows(source: str, schema: T.StructType, other: set[str] | None) -> list[tuple]:
    rows = []
    for pos, f in enumerate(schema.fields):
        role = column_role(f.name)
        problem = None
        if role == "numeric" and isinstance(f.dataType, T.StringType):
            problem = "string_not_categorical"
        elif other is not None and f.name not in other:
            problem = "extra_in_test"
        rows.append((source, pos, f.name, role, f.dataType.simpleString(), problem))
    return rows


SCHEMA_CHECK_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("column", T.StringType()), T.StructField("role", T.StringType()),
    T.StructField("data_type", T.StringType()), T.StructField("problem", T.StringType()),
])


def claims_schema_check(spark: SparkSession, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row per column of each table with its role and any problem.

    Works on the schemas alone (file footers), so it costs no scan.
    """
    tr_names = set(train.columns)
    te_names = set(test.columns)
    rows = _schema_rows(TRAIN_SOURCE, train.schema, None) + _schema_rows(TEST_SOURCE, test.schema, tr_names)
    for c in train.columns:
        if c not in (TARGET, KEY) and c not in te_names:
            rows.append((TEST_SOURCE, None, c, column_role(c), None, "missing_in_test"))
    for source, names in ((TRAIN_SOURCE, tr_names), (TEST_SOURCE, te_names)):
        if KEY not in names:
            rows.append((source, None, KEY, "id", None, "missing_id"))
    if TARGET not in tr_names:
        rows.append((TRAIN_SOURCE, None, TARGET, "label", None, "missing_label"))
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def _row_hashes(df: DataFrame) -> list[Column]:
    # Spark's hashes skip nulls, so where they stand is hashed too.
    cols = [F.col(c) for c in df.columns]
    cols.append(F.array(*[c.isNull() for c in cols]))
    return [F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2")]


def conflicting_copies(df: DataFrame, source: str) -> DataFrame:
    """Ids that appear on rows differing in some column.

    Compares two independent row hashes by min and max per id: a single
    aggregate with map-side combining, so a hot id costs one row per task.
    """
    g = df.select(F.col(KEY), *_row_hashes(df)).groupBy(KEY).agg(
        F.min("_h1").alias("a1"), F.max("_h1").alias("b1"), F.min("_h2").alias("a2"), F.max("_h2").alias("b2"))
    return g.where((F.col("a1") != F.col("b1")) | (F.col("a2") != F.col("b2"))).select(
        F.lit("conflicting_copies").alias("problem"), F.lit(source).alias("source"), F.col(KEY).cast("bigint"))


def id_integrity(train: DataFrame, test: DataFrame, scored: DataFrame, settings: DataFrame) -> DataFrame:
    """(problem, source, id) for every broken key relation; empty when all hold.

    The ids of all three tables meet in one aggregate with map-side combining: no table's
    ids are sent whole to the driver or to every task, and a hot id costs one row per task.
    Labels and losses of an id differ if the least and the greatest of them do.
    """
    def ids(df: DataFrame, source: str, value: Column) -> DataFrame:
        return df.select(F.col(KEY).cast("bigint").alias(KEY), F.lit(source).alias("source"), value.cast("double").alias("value"))

    rows = (ids(train, TRAIN_SOURCE, F.col(TARGET)).unionByName(ids(test, TEST_SOURCE, F.lit(None)))
            .unionByName(ids(scored, SCORED_SOURCE, F.col(LABEL))))
    in_train, in_test, in_scored = (F.col("source") == s for s in (TRAIN_SOURCE, TEST_SOURCE, SCORED_SOURCE))
    found = rows.groupBy(KEY).agg(
        F.count_if(in_train).alias("n_train"), F.count_if(in_test).alias("n_test"), F.count_if(in_scored).alias("n_scored"),
        F.count_if(in_train & F.col("value").isNull()).alias("no_loss"), F.count_if(in_scored & F.col("value").isNotNull()).alias("n_label"),
        F.min("value").alias("least"), F.max("value").alias("greatest"))
    known, scored_too = F.col(KEY).isNotNull() & (F.col("n_train") > 0), F.col("n_scored") > 0
    unequal = (F.col("no_loss") > 0) | ((F.col("n_label") > 0) & (F.col("least") != F.col("greatest")))
    problems = F.array(*[F.when(broken, F.struct(F.lit(problem).alias("problem"), F.lit(source).alias("source"))) for problem, source, broken in (
        ("in_train_and_test", TRAIN_SOURCE, known & (F.col("n_test") > 0)),
        ("unknown_claim", SCORED_SOURCE, ~known & scored_too),
        ("label_mismatch", SCORED_SOURCE, known & scored_too & unequal))])
    out = found.select(KEY, F.explode(F.array_compact(problems)).alias("p")).select("p.problem", "p.source", KEY)
    unknown_run = scored.select("run_id").distinct().join(settings.select("run_id"), "run_id", "left_anti").select(
        F.lit("unknown_run").alias("problem"), F.lit(SCORED_SOURCE).alias("source"), F.col("run_id").cast("bigint").alias(KEY))
    return (out.unionByName(unknown_run).unionByName(conflicting_copies(train, TRAIN_SOURCE))
            .unionByName(conflicting_copies(test, TEST_SOURCE)))


def continuous_summary(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count, nulls, range, mean and sample deviation of each numeric column and the loss.

    Copies of a claim are identical, so de-duplicating (id, numeric columns)
    equals de-duplicating whole rows while shuffling far fewer bytes.
    """
    def one(df: DataFrame, source: str, cols: list[str]) -> DataFrame:
        rows = df.select(KEY, *cols).distinct()
        aggs = []
        for c in cols:
            v = F.col(c)
            aggs.append(F.struct(
                F.lit(c).alias("column"), F.count(v).cast("bigint").alias("n"),
                F.count_if(v.isNull()).cast("bigint").alias("n_null"),
                F.min(v).cast("double").alias("min"), F.max(v).cast("double").alias("max"),
                F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev")).alias(c))
        wide = rows.agg(*aggs)
        return wide.select(F.lit(source).alias("source"), F.explode(F.array(*[F.col(c) for c in cols])).alias("s")) \
            .select("source", "s.*")

    tr_cols = numeric_columns(train.columns) + ([TARGET] if TARGET in train.columns else [])
    out = one(train, TRAIN_SOURCE, tr_cols).unionByName(one(test, TEST_SOURCE, numeric_columns(test.columns)))
    return out.withColumn("stddev", F.when(F.col("n") >= 2, F.col("stddev")))


LOSS_PROBABILITIES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def loss_quantiles(train: DataFrame, probabilities=LOSS_PROBABILITIES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the loss from a mergeable quantile sketch.

    ``accuracy`` 10000 bounds the rank error by N/10000; each result is a
    loss that occurs in the data.
    """
    rows = train.select(KEY, TARGET).distinct().where(F.col(TARGET).isNotNull())
    probs = [float(p) for p in probabilities]
    q = rows.agg(F.percentile_approx(TARGET, probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", TARGET)).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("probability"),
        F.col(TARGET).cast("double").alias(TARGET))


# Reference queries in DuckDB SQL over the claim tables.
def _num_summary_sql(table: str, source: str, cols: list[str]) -> str:
    parts = [
        f"SELECT '{source}' AS source, '{c}' AS \"column\", count({c}) AS n, count(*) - count({c}) AS n_null, "
        f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, avg({c}) AS mean, "
        f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev FROM (SELECT DISTINCT * FROM {table}) AS d"
        for c in cols
    ]
    return " UNION ALL ".join(parts)


CONTINUOUS_SUMMARY_SQL = (
    _num_summary_sql("claims_train", TRAIN_SOURCE, [f"cont{i}" for i in range(1, 15)] + ["loss"])
    + " UNION ALL "
    + _num_summary_sql("claims_test", TEST_SOURCE, [f"cont{i}" for i in range(1, 15)])
)

ID_INTEGRITY_SQL = """
SELECT 'in_train_and_test' AS problem, 'claims_train' AS source, id FROM
  (SELECT DISTINCT id FROM claims_train INTERSECT SELECT DISTINCT id FROM claims_test) AS a
UNION ALL
SELECT 'unknown_claim', 'scored_claims', id FROM
  (SELECT DISTINCT id FROM scored_claims EXCEPT SELECT id FROM claims_train) AS b
UNION ALL
SELECT 'unknown_run', 'scored_claims', run_id FROM
  (SELECT DISTINCT run_id FROM scored_claims EXCEPT SELECT run_id FROM job_settings) AS c
UNION ALL
SELECT DISTINCT 'label_mismatch', 'scored_claims', s.id FROM scored_claims AS s
  JOIN (SELECT DISTINCT id, loss FROM claims_train) AS t ON s.id = t.id
  WHERE t.loss IS NULL OR s.label <> t.loss
UNION ALL
SELECT 'conflicting_copies', 'claims_train', id FROM (SELECT DISTINCT * FROM claims_train) AS d
  GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'conflicting_copies', 'claims_test', id FROM (SELECT DISTINCT * FROM claims_test) AS e
  GROUP BY id HAVING count(*) > 1
"""


def _quarantine_sql(table: str, source: str, with_loss: bool) -> str:
    cats = [f"cat{i}" for i in range(1, 117)]
    nums = [f"cont{i}" for i in range(1, 15)] + (["loss"] if with_loss else [])
    parts = [
        f"SELECT '{source}' AS source, id, '{c}' AS \"column\", CASE WHEN {c} IS NULL THEN 'null_value' "
        f"ELSE 'malformed_code' END AS problem, {c} AS value FROM {table} "
        f"WHERE {c} IS NULL OR NOT regexp_full_match({c}, '[A-Z]{{1,3}}')"
        for c in cats
    ] + [
        f"SELECT '{source}', id, '{c}', 'null_value', NULL FROM {table} WHERE {c} IS NULL" for c in nums
    ]
    return " UNION ALL ".join(parts)


CLAIMS_QUARANTINE_SQL = (
    "SELECT DISTINCT * FROM (" + _quarantine_sql("claims_train", TRAIN_SOURCE, True)
    + " UNION ALL " + _quarantine_sql("claims_test", TEST_SOURCE, False) + ") AS q"
)

CLAIMS_SCHEMA_CHECK_SQL = """
WITH c AS (
  SELECT table_name AS source, CAST(ordinal_position - 1 AS INTEGER) AS position, column_name AS "column",
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name IN ('claims_train', 'claims_test')),
r AS (
  SELECT *, CASE WHEN "column" = 'id' THEN 'id' WHEN "column" IN ('loss', 'label') THEN 'label'
                 WHEN starts_with("column", 'cat') AND "column" IN ('cat109', 'cat110', 'cat112', 'cat113', 'cat116')
                   THEN 'excluded'
                 WHEN starts_with("column", 'cat') THEN 'categorical' ELSE 'numeric' END AS role
  FROM c)
SELECT source, position, "column", role, data_type,
       CASE WHEN role = 'numeric' AND data_type = 'string' THEN 'string_not_categorical'
            WHEN source = 'claims_test' AND "column" NOT IN (SELECT "column" FROM r WHERE source = 'claims_train')
              THEN 'extra_in_test' END AS problem
FROM r
UNION ALL
SELECT 'claims_test', NULL, "column", role, NULL, 'missing_in_test' FROM r
WHERE source = 'claims_train' AND "column" <> 'loss'
  AND "column" NOT IN (SELECT "column" FROM r WHERE source = 'claims_test')
"""

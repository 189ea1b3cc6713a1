"""Category codes: counting, vocabularies, encoding and cardinality profiles.

Wide claim tables carry one column per masked attribute. Counting codes goes
through one ``unpivot`` into (column, value) pairs followed by one
``groupBy``: the map side pre-aggregates, so what crosses the shuffle is at
most one row per distinct (column, value) per task, however skewed the code
frequencies are. Vocabularies are small (the number of distinct codes), which
is what lets encoding run as a map-side lookup inside each task rather than as
a join; ``vocabulary_labels`` checks that size before taking a vocabulary to the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevora.functions.roles import KEY, categorical_columns, encoded_name
from sevora.operators.rows import one_row_per_key

BOTH = "both"
TRAIN = "train"

# Upper bound on vocabulary entries taken to the driver to build a lookup.
MAX_VOCABULARY_ENTRIES = 2_000_000

# Codes compared one after another, the most frequent first; longer vocabularies are hashed.
MOST_LISTED_CODES = 256


def long_codes(df: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot categorical columns into rows of (*keep, column, value)."""
    cats = list(columns) if columns is not None else categorical_columns(df.columns)
    return df.select(*keep, *cats).unpivot(list(keep), cats, "column", "value")


def code_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column, value, n): row count of every code, nulls as their own value."""
    return long_codes(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def scope_frame(train: DataFrame, test: DataFrame | None, scope: str = BOTH) -> DataFrame:
    """The rows a vocabulary is fitted on: labelled claims, or both tables."""
    cats = categorical_columns(train.columns)
    if scope == TRAIN or test is None:
        return train.select(*cats)
    if scope != BOTH:
        raise ValueError(f"scope must be 'both' or 'train', got {scope!r}")
    return train.select(*cats).unionByName(test.select(*cats))


def rank_codes(counts: DataFrame) -> DataFrame:
    """Add idx: 0-based rank by n descending, ties by value ascending (binary)."""
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def category_vocabulary(train: DataFrame, test: DataFrame | None = None, scope: str = BOTH) -> DataFrame:
    """(column, value, n, idx) for every non-null code seen in scope."""
    counts = code_counts(scope_frame(train, test, scope)).where(F.col("value").isNotNull())
    return rank_codes(counts).select("column", "value", F.col("n").cast("bigint").alias("n"), "idx")


def category_union(train: DataFrame, test: DataFrame) -> DataFrame:
    """(column, value, n_train, n_test, n) over all rows of both tables."""
    cats = categorical_columns(train.columns)
    tagged = train.select(F.lit(True).alias("_train"), *cats).unionByName(
        test.select(F.lit(False).alias("_train"), *cats)
    )
    counts = long_codes(tagged, cats, keep=["_train"]).groupBy("column", "value").agg(
        F.count_if(F.col("_train")).alias("n_train"),
        F.count_if(~F.col("_train")).alias("n_test"),
    )
    return counts.select(
        "column", "value",
        F.col("n_train").cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint").alias("n_test"),
        (F.col("n_train") + F.col("n_test")).cast("bigint").alias("n"),
    )


def unseen_categories(train: DataFrame, test: DataFrame) -> DataFrame:
    """(column, value, n_test): non-null codes of unlabelled claims never seen in labelled ones."""
    union = category_union(train, test)
    return union.where(F.col("value").isNotNull() & (F.col("n_train") == 0) & (F.col("n_test") > 0)).select(
        "column", "value", "n_test"
    )


def category_cardinality(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct codes per column in each table, both, only in test, and null counts."""
    union = category_union(train, test)
    nn = F.col("value").isNotNull()
    return union.groupBy("column").agg(
        F.count_if(nn & (F.col("n_train") > 0)).cast("bigint").alias("n_train"),
        F.count_if(nn & (F.col("n_test") > 0)).cast("bigint").alias("n_test"),
        F.count_if(nn).cast("bigint").alias("n_union"),
        F.count_if(nn & (F.col("n_train") == 0)).cast("bigint").alias("n_test_only"),
        F.coalesce(F.sum(F.when(~nn, F.col("n_train"))), F.lit(0)).cast("bigint").alias("null_train"),
        F.coalesce(F.sum(F.when(~nn, F.col("n_test"))), F.lit(0)).cast("bigint").alias("null_test"),
    )


def approx_category_cardinality(train: DataFrame, test: DataFrame, lg_config_k: int = 14,
                                merge_buckets: int = 64) -> DataFrame:
    """Estimated distinct codes per table and column, from mergeable HLL sketches.

    Sketches are merged as a tree: each task builds one sketch per column in
    one of ``merge_buckets`` buckets (chosen by its partition), each bucket is
    merged on its own reducer, and a second, small aggregate unions the
    buckets of each column, and then the two tables for the combined figure.
    No single task ever receives every task's sketches. With 2**14 registers
    the relative standard error is about 0.8%.
    """
    cats = categorical_columns(train.columns)

    def sketches(df: DataFrame, source: str) -> DataFrame:
        bucket = (F.spark_partition_id() % F.lit(int(merge_buckets))).alias("_bucket")
        long = df.select(bucket, *cats).unpivot(["_bucket"], cats, "column", "value")
        level1 = long.groupBy("column", "_bucket").agg(F.hll_sketch_agg("value", lg_config_k).alias("sketch"))
        return level1.groupBy("column").agg(F.hll_union_agg("sketch").alias("sketch")).withColumn(
            "source", F.lit(source))

    both = sketches(train, "claims_train").unionByName(sketches(test, "claims_test"))
    merged = both.groupBy("column").agg(F.hll_union_agg("sketch").alias("sketch")).withColumn(
        "source", F.lit("both")
    )
    est = both.unionByName(merged).select(
        "source", "column", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_distinct")
    )
    return est.withColumn("exceeds_32", F.col("approx_distinct") > 32)


def category_loss_profile(train: DataFrame) -> DataFrame:
    """Per (column, value) of distinct labelled rows: count, loss mean/min/max, share."""
    cats = categorical_columns(train.columns)
    rows = one_row_per_key(train.select(KEY, *cats, "loss")).where(F.col("loss").isNotNull())
    stats = long_codes(rows, cats, keep=["loss"]).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("loss").alias("mean_loss"),
        F.min("loss").alias("min_loss"),
        F.max("loss").alias("max_loss"),
    )
    w = Window.partitionBy("column")
    return stats.select(
        "column", "value", F.col("n").cast("bigint").alias("n"), "mean_loss", "min_loss", "max_loss",
        (F.col("n") / F.sum("n").over(w)).alias("share"),
    )


def vocabulary_labels(vocabulary: DataFrame, columns: Sequence[str],
                      max_entries: int = MAX_VOCABULARY_ENTRIES) -> dict[str, list[str]]:
    """Ordered codes of each column, checked for size before leaving the cluster."""
    wanted = vocabulary.where(F.col("column").isin(list(columns))).select("column", "value", "idx")
    rows = wanted.limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise ValueError(
            f"the vocabularies of {len(columns)} columns hold more than {max_entries} codes; "
            "exclude the id-like columns (see category_cardinality)"
        )
    ordered: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for row in rows:
        ordered[row["column"]].append((row["idx"], row["value"]))
    return {c: [v for _, v in sorted(pairs)] for c, pairs in ordered.items()}


def encoding_models(labels: dict[str, list[str]], columns: Sequence[str],
                    handle_invalid: str = "keep") -> list[StringIndexerModel]:
    """Fitted multi-column indexers built from known vocabularies.

    Index i stands for the i-th code; outputs carry nominal metadata so tree
    learners split on sets of codes, not on their order. Columns are grouped
    by vocabulary size, one indexer per size: a multi-column indexer built
    from Python pads shorter label lists with nulls up to the longest one,
    which would misstate every column's number of codes.
    """
    by_size: dict[int, list[str]] = {}
    for c in columns:
        by_size.setdefault(len(labels[c]), []).append(c)
    return [
        StringIndexerModel.from_arrays_of_labels(
            [labels[c] for c in group],
            inputCols=list(group),
            outputCols=[encoded_name(c) for c in group],
            handleInvalid=handle_invalid,
        )
        for _, group in sorted(by_size.items())
    ]


def is_listed(codes: Sequence[str]) -> bool:
    return 0 < len(codes) <= MOST_LISTED_CODES


def listed_index(column: str, codes: list[str], other: Column) -> Column:
    """Index of a column's code, or ``other``; unlike an indexer's, the search never leaves Spark's own strings."""
    # Places count from 1; place 0, a code that is not listed, has no index.
    index = F.lit([None, *map(float, range(len(codes)))])
    return F.coalesce(F.get(index, F.array_position(F.lit(codes), F.col(column)).cast("int")), other)


def encode(df: DataFrame, labels: dict[str, list[str]], columns: Sequence[str],
           handle_invalid: str = "keep") -> DataFrame:
    """Add the vocabulary index of each of ``columns``; a code without one fails the query or, with "keep", comes last."""
    listed = [c for c in columns if is_listed(labels[c])]
    for model in encoding_models(labels, [c for c in columns if c not in listed], handle_invalid):
        df = model.transform(df)

    def index(c: str) -> Column:
        if handle_invalid == "keep":
            other, names = F.lit(float(len(labels[c]))), [*labels[c], "__unknown"]
        else:
            other, names = F.raise_error(F.lit(f"null or unknown code in column {c}")).cast("double"), labels[c]
        return listed_index(c, labels[c], other).alias(
            encoded_name(c), metadata={"ml_attr": {"vals": names, "type": "nominal", "name": encoded_name(c)}})

    return df.select("*", *[index(c) for c in listed])


def invalid_code_guard(columns: Sequence[str], sizes: dict[str, int], handle_invalid: str) -> tuple[list[Column], Column | None]:
    """Index columns after a 'keep' lookup, and the filter for 'skip'.

    A null or unknown code gets the vocabulary size as its index under
    'keep'. Under 'error' the query fails naming the column; under 'skip'
    every row holding such a code is dropped.
    """
    if handle_invalid not in ("error", "keep", "skip"):
        raise ValueError(f"handle_invalid must be error, keep or skip, got {handle_invalid!r}")
    cols: list[Column] = []
    bad: Column | None = None
    for c in columns:
        idx = F.col(encoded_name(c))
        is_bad = idx >= F.lit(float(sizes[c]))
        if handle_invalid == "error":
            msg = F.concat(F.lit(f"invalid value in column {c}: "),
                           F.coalesce(F.col(c), F.lit("null")), F.lit(" is null or not in its vocabulary"))
            idx = F.when(is_bad, F.raise_error(msg).cast("double")).otherwise(idx)
        bad = is_bad if bad is None else (bad | is_bad)
        cols.append(idx)
    return cols, (bad if handle_invalid == "skip" else None)


def lookup_and_join_columns(vocabulary: DataFrame, columns: Sequence[str], budget: int = MAX_VOCABULARY_ENTRIES
                            ) -> tuple[list[str], list[str], dict[str, int]]:
    """Split columns into those encoded by an in-task lookup and those encoded by a join.

    Columns are taken smallest vocabulary first while the codes taken to the
    driver stay within ``budget``; larger vocabularies are joined instead.
    Only one count per column leaves the cluster to decide this.
    """
    counts = {r["column"]: int(r["n"]) for r in vocabulary.where(F.col("column").isin(list(columns)))
              .groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {c: counts.get(c, 0) for c in columns}
    lookup, joined, used = [], [], 0
    for c in sorted(columns, key=lambda c: (sizes[c], c)):
        if used + sizes[c] <= budget:
            lookup.append(c)
            used += sizes[c]
        else:
            joined.append(c)
    order = {c: i for i, c in enumerate(columns)}
    return sorted(lookup, key=order.get), sorted(joined, key=order.get), sizes


def category_encoding(df: DataFrame, vocabulary: DataFrame, handle_invalid: str = "error",
                      lookup_budget: int = MAX_VOCABULARY_ENTRIES) -> DataFrame:
    """(id, idx): the vocabulary index of every categorical code of each row.

    Small vocabularies are looked up inside each task; a column whose
    vocabulary does not fit the lookup budget is encoded by an equi-join with
    its (column, value, idx) rows, where adaptive execution splits hot codes.
    """
    cats = categorical_columns(df.columns)
    lookup, joined, sizes = lookup_and_join_columns(vocabulary, cats, lookup_budget)
    labels = vocabulary_labels(vocabulary, lookup, lookup_budget)
    encoded = encode(df.select(KEY, *cats), labels, lookup, "keep")
    for c in joined:
        codes = vocabulary.where(F.col("column") == F.lit(c)).select(
            F.col("value").alias(c), F.col("idx").cast("double").alias(encoded_name(c)))
        encoded = encoded.join(codes, c, "left").withColumn(
            encoded_name(c), F.coalesce(F.col(encoded_name(c)), F.lit(float(sizes[c]))))
    idx_cols, skip = invalid_code_guard(cats, sizes, handle_invalid)
    if skip is not None:
        encoded = encoded.where(~skip)
    return encoded.select(F.col(KEY), F.array(*idx_cols).alias("idx"))


# Reference queries in DuckDB SQL. ``_long_sql`` stacks the categorical columns.
def _long_sql(table: str, extra: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {c} AS value{extra} FROM {table}" for c in [f"cat{i}" for i in range(1, 117)]
    )


CATEGORY_UNION_SQL = f"""
SELECT "column", value, count(*) FILTER (WHERE src = 'train') AS n_train,
       count(*) FILTER (WHERE src = 'test') AS n_test, count(*) AS n
FROM ({_long_sql('claims_train', ", 'train' AS src")} UNION ALL {_long_sql('claims_test', ", 'test' AS src")}) AS t
GROUP BY "column", value
"""

CATEGORY_VOCABULARY_SQL = f"""
SELECT "column", value, n,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC) - 1 AS INTEGER) AS idx
FROM (SELECT "column", value, count(*) AS n
      FROM ({_long_sql('claims_train')} UNION ALL {_long_sql('claims_test')}) AS t
      WHERE value IS NOT NULL GROUP BY "column", value) AS c
"""

UNSEEN_CATEGORIES_SQL = f"""
SELECT "column", value, count(*) AS n_test FROM ({_long_sql('claims_test')}) AS t
WHERE value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({_long_sql('claims_train')}) AS r WHERE r.column = t.column AND r.value = t.value)
GROUP BY "column", value
"""

CATEGORY_CARDINALITY_SQL = f"""
WITH u AS ({CATEGORY_UNION_SQL})
SELECT "column",
       count(*) FILTER (WHERE value IS NOT NULL AND n_train > 0) AS n_train,
       count(*) FILTER (WHERE value IS NOT NULL AND n_test > 0) AS n_test,
       count(*) FILTER (WHERE value IS NOT NULL) AS n_union,
       count(*) FILTER (WHERE value IS NOT NULL AND n_train = 0) AS n_test_only,
       coalesce(sum(n_train) FILTER (WHERE value IS NULL), 0)::BIGINT AS null_train,
       coalesce(sum(n_test) FILTER (WHERE value IS NULL), 0)::BIGINT AS null_test
FROM u GROUP BY "column"
"""

CATEGORY_LOSS_PROFILE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM claims_train WHERE loss IS NOT NULL),
s AS (SELECT "column", value, count(*) AS n, avg(loss) AS mean_loss, min(loss) AS min_loss, max(loss) AS max_loss
      FROM ({_long_sql('d', ', loss')}) AS t GROUP BY "column", value)
SELECT "column", value, n, mean_loss, min_loss, max_loss, n / sum(n) OVER (PARTITION BY "column") AS share FROM s
"""

CATEGORY_VOCABULARY_TRAIN_SQL = f"""
SELECT "column", value, n,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC) - 1 AS INTEGER) AS idx
FROM (SELECT "column", value, count(*) AS n FROM ({_long_sql('claims_train')}) AS t
      WHERE value IS NOT NULL GROUP BY "column", value) AS c
"""

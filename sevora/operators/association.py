"""How strongly columns of the claims go together: with the cost, and with one another."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevora.functions.roles import KEY, TARGET, categorical_columns, numeric_columns
from sevora.operators.rows import one_row_per_key

#: Claims whose codes a task pairs at a time; 8 bytes for each code.
ROWS_AT_ONCE = 1 << 16


def loss_association(train: DataFrame) -> DataFrame:
    """(column, n, n_values, explained): the share of the variance of ``loss`` that each column accounts for.

    For a category that is the variance between the means of its codes, for a number the
    square of its correlation. One aggregate by column and value serves both: a number's
    sums over rows are sums over its values. A column of many values is spread by value.
    """
    cats, numbers = categorical_columns(train.columns), numeric_columns(train.columns)
    text, none = F.lit(None).cast("string"), F.lit(None).cast("double")
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("code"), none.alias("x")) for c in cats],
                      *[F.struct(F.lit(c).alias("column"), text.alias("code"), F.col(c).cast("double").alias("x")) for c in numbers])
    rows = one_row_per_key(train.select(KEY, TARGET, *cats, *numbers)).where(F.col(TARGET).isNotNull())
    loss = F.col(TARGET).cast("double")
    values = (rows.select(loss.alias("loss"), F.inline(entries)).where("code is not null or x is not null").groupBy("column", "code", "x")
              .agg(F.count(F.lit(1)).alias("n"), F.avg("loss").alias("mean"), (F.var_pop("loss") * F.count(F.lit(1))).alias("within")))
    middle = values.groupBy("column").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("y0"), (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("x0"))
    dy, dx, n = F.col("mean") - F.col("y0"), F.col("x") - F.col("x0"), F.col("n")
    sums = values.join(middle, "column").groupBy("column").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_values"), F.sum(n * dy * dy).alias("between"), F.sum("within").alias("within"),
        F.sum(n * dx * dy).alias("xy"), F.sum(n * dx * dx).alias("xx"))
    total = F.col("between") + F.col("within")
    # For a number the part that a straight line explains; a number that never changes explains nothing.
    explained = F.when(F.col("xx").isNull(), F.col("between")).otherwise(F.coalesce(F.try_divide(F.col("xy") * F.col("xy"), F.col("xx")), F.lit(0.0)))
    names = train.sparkSession.createDataFrame([(c,) for c in [*cats, *numbers]], "column string")
    return names.join(sums, "column", "left").select(
        "column", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_values", F.lit(0)).alias("n_values"),
        F.least(F.try_divide(explained, total), F.lit(1.0)).alias("explained"))


def pair_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(a, b, va, vb, n): how often each two codes stand together, for every two columns, in one pass.

    Columns are given by their place in ``columns``, codes by hash; rows with a null in either column do not count.
    """
    many = len(columns)

    def count(table: pa.Table):
        codes, own = zip(*(np.unique(table.column(k).combine_chunks().fill_null(0).to_numpy(), return_inverse=True) for k in range(many)))
        missing = [table.column(k).combine_chunks().is_null().to_numpy(zero_copy_only=False) for k in range(many)]
        gaps = [m.any() for m in missing]
        for a in range(many - 1):
            found = []
            for b in range(a + 1, many):
                pairs = own[a] * len(codes[b]) + own[b]
                if gaps[a] or gaps[b]:
                    pairs = pairs[~(missing[a] | missing[b])]
                if len(codes[a]) * len(codes[b]) <= 4 * ROWS_AT_ONCE:
                    n = np.bincount(pairs)
                    cells = np.flatnonzero(n)
                    n = n[cells]
                else:
                    cells, n = np.unique(pairs, return_counts=True)
                found.append((np.full(len(cells), b, np.int32), codes[a][cells // len(codes[b])], codes[b][cells % len(codes[b])], n))
            b, va, vb, n = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(b), a, np.int32)), *map(pa.array, (b, va, vb, n))], ["a", "b", "va", "vb", "n"])

    def gather(batches):
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= ROWS_AT_ONCE:
                yield from count(pa.Table.from_batches(held))
                held, rows = [], 0
        if rows:
            yield from count(pa.Table.from_batches(held))

    hashed = rows.select(*[F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(f"c{k}") for k, c in enumerate(columns)])
    return hashed.mapInArrow(gather, "a int, b int, va long, vb long, n long").groupBy("a", "b", "va", "vb").agg(F.sum("n").alias("n"))


def cramers_v(cells: DataFrame) -> DataFrame:
    """(a, b, n, association) from the contingency tables of ``pair_counts``."""
    by_a, by_b = Window.partitionBy("a", "b", "va"), Window.partitionBy("a", "b", "vb")
    marked = (cells.withColumn("in_a", F.sum("n").over(by_a)).withColumn("new_a", F.min("vb").over(by_a) == F.col("vb"))
              .withColumn("in_b", F.sum("n").over(by_b)).withColumn("new_b", F.min("va").over(by_b) == F.col("va")))
    n = F.col("n").cast("double")
    sums = marked.groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum(n * n / (F.col("in_a").cast("double") * F.col("in_b"))).alias("s"),
                                        F.least(F.count_if("new_a"), F.count_if("new_b")).alias("m"))
    # chi² / n is s - 1.
    return sums.select("a", "b", "n", F.when(F.col("m") > 1, F.sqrt(F.least(F.greatest(F.col("s") - 1, F.lit(0.0)) / (F.col("m") - 1), F.lit(1.0)))).alias("association"))


def correlation(x: str, y: str) -> Column:
    """Linear correlation over rows where both are given; null if either does not vary there."""
    a, b = F.when(F.col(y).isNotNull(), F.col(x)), F.when(F.col(x).isNotNull(), F.col(y))
    return F.try_divide(F.covar_pop(a, b), F.sqrt(F.var_pop(a)) * F.sqrt(F.var_pop(b)))


def feature_redundancy(train: DataFrame) -> DataFrame:
    """(column_a, column_b, n, association) of every two columns of the same kind.

    Cramér's V for categories, the linear correlation for numbers, over distinct claims
    where both are given. One pass counts the codes of all pairs of categories, one more
    adds up the numbers.
    """
    spark, cats, numbers = train.sparkSession, categorical_columns(train.columns), numeric_columns(train.columns)
    rows = one_row_per_key(train.select(KEY, *cats, *numbers))
    pairs = spark.createDataFrame([(i, j, cats[i], cats[j]) for i, j in combinations(range(len(cats)), 2)], "a int, b int, column_a string, column_b string")
    if len(cats) > 1:
        found = pairs.join(cramers_v(pair_counts(rows, cats)), ["a", "b"], "left").select(
            "column_a", "column_b", F.coalesce("n", F.lit(0)).alias("n"), "association")
    else:
        found = pairs.select("column_a", "column_b", F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("association"))
    if len(numbers) < 2:
        return found
    line = [F.struct(F.lit(x).alias("column_a"), F.lit(y).alias("column_b"), F.count_if(F.col(x).isNotNull() & F.col(y).isNotNull()).alias("n"),
                     correlation(x, y).alias("association")) for x, y in combinations(numbers, 2)]
    return found.unionByName(rows.agg(F.array(*line).alias("lines")).select(F.inline("lines")))


# Reference queries in DuckDB SQL over claims_train.
_CATS = [f"cat{i}" for i in range(1, 117)]
_CONTS = [f"cont{i}" for i in range(1, 15)]


def _unpivot_sql(columns: Sequence[str]) -> str:
    return (f"SELECT id, loss, \"column\", CAST(replace(replace(\"column\", 'cat', ''), 'cont', '') AS INTEGER) AS k, value "
            f"FROM (UNPIVOT d ON {', '.join(columns)} INTO NAME \"column\" VALUE value)")


LOSS_ASSOCIATION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM claims_train WHERE loss IS NOT NULL),
cats AS ({_unpivot_sql(_CATS)}), conts AS ({_unpivot_sql(_CONTS)}),
means AS (SELECT *, avg(loss) OVER (PARTITION BY "column", value) AS own, avg(loss) OVER (PARTITION BY "column") AS whole FROM cats)
SELECT "column", count(*) AS n, count(DISTINCT value) AS n_values, sum((own - whole) ** 2) / nullif(sum((loss - whole) ** 2), 0) AS explained
FROM means GROUP BY "column"
UNION ALL
SELECT "column", count(*), count(DISTINCT value),
       CASE WHEN min(loss) = max(loss) THEN NULL WHEN min(value) = max(value) THEN 0 ELSE corr(value, loss) ** 2 END
FROM conts GROUP BY "column"
"""

FEATURE_REDUNDANCY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM claims_train), cats AS ({_unpivot_sql(_CATS)}), conts AS ({_unpivot_sql(_CONTS)}),
cells AS (SELECT a."column" AS column_a, b."column" AS column_b, a.value AS va, b.value AS vb, count(*) AS n
          FROM cats AS a JOIN cats AS b ON a.id = b.id AND a.k < b.k GROUP BY ALL),
sums AS (SELECT *, sum(n) OVER (PARTITION BY column_a, column_b, va) AS r, sum(n) OVER (PARTITION BY column_a, column_b, vb) AS c FROM cells)
SELECT column_a, column_b, CAST(sum(n) AS BIGINT) AS n,
       sqrt((sum(n * n / (r * c)) - 1) / nullif(least(count(DISTINCT va), count(DISTINCT vb)) - 1, 0)) AS association
FROM sums GROUP BY column_a, column_b
UNION ALL
SELECT a."column", b."column", count(*), CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END
FROM conts AS a JOIN conts AS b ON a.id = b.id AND a.k < b.k GROUP BY a."column", b."column"
"""

"""Row-level preparation of claims: renaming, de-duplication, feature assembly.

Feature vectors are built by one multi-column indexer (a map-side lookup of
the vocabularies) and one assembler; nothing loops ``withColumn`` over the
116 categorical columns, so the plan stays one projection deep.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevora.functions.roles import (
    KEY, LABEL, TARGET, categorical_columns, encoded_name, feature_source_columns, is_categorical,
    numeric_columns,
)
from sevora.operators import categories
from sevora.operators.rows import one_row_per_key


def as_lists(df: DataFrame, label: str | None = TARGET) -> DataFrame:
    """(id, cats, conts, <label>): the wide row with its categories and numbers as lists."""
    cats = categorical_columns(df.columns)
    conts = numeric_columns(df.columns)
    cols: list[Column] = [
        F.col(KEY).cast("bigint").alias(KEY),
        F.array(*[F.col(c) for c in cats]).alias("cats"),
        F.array(*[F.col(c).cast("double") for c in conts]).alias("conts"),
    ]
    if label is not None:
        value = F.col(label).cast("double") if label in df.columns else F.lit(None).cast("double")
        cols.append(value.alias(label if label in df.columns else TARGET))
    return df.select(*cols)


def label_projection(df: DataFrame) -> DataFrame:
    """Rename the target ``loss`` to ``label`` as a double; all rows and columns kept."""
    return df.select(
        *[F.col(c).cast("double").alias(LABEL) if c == TARGET else F.col(c) for c in df.columns]
    )




def first_null_column(columns: Sequence[str]) -> Column:
    """Name of the first column holding a null, or null if none does."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns], F.lit(None).cast("string"))


def all_present(columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns], F.lit(True))


def split_usable(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(usable rows, set-aside (id, reason) rows) by nulls in ``required``."""
    usable = df.where(all_present(required))
    aside = df.select(F.col(KEY), F.concat(F.lit("null_value:"), first_null_column(required)).alias("reason"))
    return usable, aside.where(F.col("reason").isNotNull())


def assembler(feature_inputs: Sequence[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(feature_inputs), outputCol=output, handleInvalid="error")


def assembler_inputs(columns: Sequence[str], excluded: Sequence[str] | None) -> list[str]:
    return [encoded_name(c) if is_categorical(c) else c for c in feature_source_columns(columns, excluded)]


def feature_vectors(train: DataFrame, test: DataFrame | None = None, excluded: Sequence[str] | None = None,
                    scope: str = categories.BOTH) -> DataFrame:
    """(id, label, features): usable distinct labelled rows as arrays in feature order."""
    used = feature_source_columns(train.columns, excluded)
    used_cats = [c for c in used if is_categorical(c)]
    vocab = categories.category_vocabulary(train, test, scope)
    labels = categories.vocabulary_labels(vocab, used_cats)
    rows, _ = split_usable(train.select(KEY, TARGET, *used), [KEY, TARGET, *used])
    encoded = categories.encode(rows, labels, used_cats, "error")
    inputs = assembler_inputs(train.columns, excluded)
    vec = assembler(inputs).transform(encoded)
    # Vectors are much smaller than claims, so copies are dropped last.
    short = one_row_per_key(vec.select(F.col(KEY), F.col(TARGET).cast("double").alias(LABEL), "features"), rows=train.count())
    return short.select(KEY, LABEL, vector_to_array("features").alias("features"))


def indicator_slots(labels: dict[str, list[str]], columns: Sequence[str]) -> tuple[Column, int]:
    """The set indicator slots of encoded ``columns``, ascending, and the number of all slots.

    A column with s codes owns s-1 slots (its last code has none), starting
    where the previous column's slots end.
    """
    slots: list[Column] = []
    offset = 0
    for c in columns:
        width = len(labels[c]) - 1
        idx = F.col(encoded_name(c)).cast("int")
        slots.append(F.when(idx < F.lit(width), idx + F.lit(offset)))
        offset += max(width, 0)
    active = F.filter(F.array(*slots), lambda x: x.isNotNull()) if slots else F.array().cast("array<int>")
    return active, offset


def one_hot_features(train: DataFrame, test: DataFrame | None = None, excluded: Sequence[str] | None = None,
                     scope: str = categories.BOTH) -> DataFrame:
    """(id, label, active, cont): indicator-slot encoding of the used categories.

    ``active`` lists the set slots ascending; everything else in the vector is zero.
    """
    used = feature_source_columns(train.columns, excluded)
    used_cats = [c for c in used if is_categorical(c)]
    used_nums = [c for c in used if not is_categorical(c)]
    vocab = categories.category_vocabulary(train, test, scope)
    labels = categories.vocabulary_labels(vocab, used_cats)
    rows, _ = split_usable(one_row_per_key(train.select(KEY, TARGET, *used)), [KEY, TARGET, *used])
    encoded = categories.encode(rows, labels, used_cats, "error")
    return encoded.select(
        F.col(KEY), F.col(TARGET).cast("double").alias(LABEL), indicator_slots(labels, used_cats)[0].alias("active"),
        F.array(*[F.col(c).cast("double") for c in used_nums]).alias("cont"),
    )


# Reference queries in DuckDB SQL over claims_train.
_CATS_SQL = "[" + ", ".join(f"cat{i}" for i in range(1, 117)) + "]"
_CONTS_SQL = "[" + ", ".join(f"cont{i}" for i in range(1, 15)) + "]"

LABEL_PROJECTION_SQL = f"""
SELECT id, {_CATS_SQL} AS cats, {_CONTS_SQL} AS conts, CAST(loss AS DOUBLE) AS label FROM claims_train
"""

CLAIMS_DEDUP_SQL = f"""
SELECT DISTINCT id, {_CATS_SQL} AS cats, {_CONTS_SQL} AS conts, loss FROM claims_train
"""

"""Column roles of a claims table, decided by column name alone.

A claims table is flat: a key, one categorical column per masked attribute,
numeric columns and, for labelled claims, the target. Roles follow from names:

* exactly ``id`` is the key and never a feature;
* exactly ``loss`` is the target (renamed ``label`` for learning);
* a name starting with ``cat`` (case-sensitive, so ``category`` counts) is
  categorical and is encoded as ``idx_<name>``; the excluded names are still
  categorical but are left out of the feature vector;
* anything else is a numeric feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

KEY = "id"
TARGET = "loss"
LABEL = "label"

# Categorical columns left out of the features when a run names no exclusions:
# they hold far more codes than the default 32 histogram bins.
DEFAULT_EXCLUDED = ("cat109", "cat110", "cat112", "cat113", "cat116")

ENCODED_PREFIX = "idx_"


def is_categorical(name: str) -> bool:
    return name.startswith("cat")


def encoded_name(name: str) -> str:
    return ENCODED_PREFIX + name


def resolve_excluded(excluded: Sequence[str] | None) -> tuple[str, ...]:
    """``None`` means the default list; an empty list excludes nothing."""
    return DEFAULT_EXCLUDED if excluded is None else tuple(excluded)


def column_role(name: str, excluded: Sequence[str] | None = None) -> str:
    if name == KEY:
        return "id"
    if name in (TARGET, LABEL):
        return "label"
    if is_categorical(name):
        return "excluded" if name in resolve_excluded(excluded) else "categorical"
    return "numeric"


def categorical_columns(columns: Sequence[str]) -> list[str]:
    """Every categorical column in table order, excluded ones included."""
    return [c for c in columns if c not in (KEY, TARGET, LABEL) and is_categorical(c)]


def numeric_columns(columns: Sequence[str]) -> list[str]:
    return [c for c in columns if c not in (KEY, TARGET, LABEL) and not is_categorical(c)]


def feature_source_columns(
    columns: Sequence[str], excluded: Sequence[str] | None = None
) -> list[str]:
    """Feature columns in table order: all but key, target and exclusions."""
    skip = set(resolve_excluded(excluded))
    return [c for c in columns if c not in (KEY, TARGET, LABEL) and c not in skip]


def feature_names(columns: Sequence[str], excluded: Sequence[str] | None = None) -> list[str]:
    """Names of the feature-vector slots, in slot order."""
    return [
        encoded_name(c) if is_categorical(c) else c
        for c in feature_source_columns(columns, excluded)
    ]


def check_numeric_types(schema: T.StructType) -> None:
    """A numeric-role column holding strings cannot be a feature."""
    for field in schema.fields:
        if column_role(field.name, ()) == "numeric" and isinstance(field.dataType, T.StringType):
            raise ValueError(
                f"column {field.name!r} is a string but its name does not start with 'cat'; "
                "rename it or cast it to a number"
            )


def claims_schema(n_categorical: int = 116, n_continuous: int = 14, labelled: bool = True) -> T.StructType:
    """Declared schema of a claims file: id, cat1.., cont1.., and loss if labelled."""
    fields = [T.StructField(KEY, T.LongType())]
    fields += [T.StructField(f"cat{i}", T.StringType()) for i in range(1, n_categorical + 1)]
    fields += [T.StructField(f"cont{i}", T.DoubleType()) for i in range(1, n_continuous + 1)]
    if labelled:
        fields.append(T.StructField(TARGET, T.DoubleType()))
    return T.StructType(fields)

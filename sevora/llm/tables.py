"""Writing intermediate results once to the cluster's shared folder and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sevora.sources.tables import new_work_dir

#: Data handed to a Python worker at once.
BATCH_BYTES = 8 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Let tasks hand texts to Python by size; by number alone, ten thousand texts would be in memory twice at once."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and return a reader of it.

    The copy cuts the lineage, survives lost executors and gives Spark the real
    size of the data, so that it broadcasts small tables by itself and only those.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

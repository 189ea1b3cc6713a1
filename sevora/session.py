"""Session settings that matter for wide claim tables.

Spark turns off whole-stage code generation and the vectorized Parquet reader
for plans with more than ``spark.sql.codegen.maxFields`` columns (100 by
default). Claims carry 132, so without a higher limit every scan, unpivot and
lookup runs row by row in the interpreter; raising it made the encoding of
the 0.1-scale tables about six times faster.

The Java machine never compiles a method of more than 8,000 bytes, and generated code for so
many columns can be longer. Spark then has to run such a step as several shorter methods.

Codes take about forty times as much memory in rows as in Parquet. A task that sorts the rows
it reads would need gigabytes for the default 128 MB of a file, so tasks read less at a time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WIDE_TABLE_MAX_FIELDS = 2000
LONGEST_COMPILED_METHOD = 8000
WIDE_TABLE_BYTES_PER_TASK = 16 << 20


def use_wide_table_settings(spark: SparkSession) -> None:
    """Raise the code-generation field limit if it is lower, and keep generated methods short enough to be compiled.

    A task reads at most ``WIDE_TABLE_BYTES_PER_TASK`` of a file, or one row group if that is larger.
    """
    try:
        current = int(spark.conf.get("spark.sql.codegen.maxFields", "100"))
    except ValueError:
        current = 100
    if current < WIDE_TABLE_MAX_FIELDS:
        spark.conf.set("spark.sql.codegen.maxFields", str(WIDE_TABLE_MAX_FIELDS))
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", str(LONGEST_COMPILED_METHOD))
    # The setting reads back as written, for example 128MB.
    read_at_once = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if read_at_once > WIDE_TABLE_BYTES_PER_TASK:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(WIDE_TABLE_BYTES_PER_TASK))

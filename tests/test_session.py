from pyspark.sql import functions as F

from sevora.session import use_wide_table_settings


def test_tasks_read_wide_tables_in_small_parts(spark, scratch):
    # Made-up numbers of about 24 MB in row groups of 1 MB; without a limit one task reads them all.
    path = f"{scratch}/numbers"
    spark.range(3_000_000, numPartitions=1).select(F.xxhash64("id").alias("x")).write.option("parquet.block.size", 1 << 20).parquet(path)
    names = ("spark.sql.files.minPartitionNum", "spark.sql.files.maxPartitionBytes")
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        spark.conf.set(names[0], "1")
        spark.conf.set(names[1], "128MB")
        assert spark.read.parquet(path).rdd.getNumPartitions() == 1
        use_wide_table_settings(spark)
        assert spark.read.parquet(path).rdd.getNumPartitions() == 2
        spark.conf.set(names[1], "4MB")
        use_wide_table_settings(spark)
        assert spark.conf.get(names[1]) == "4MB"
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)

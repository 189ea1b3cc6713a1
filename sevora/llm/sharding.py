"""Shards of near-equal size through a fixed number of virtual slots.

Every record hashes to one of thousands of virtual slots. Only the slots, never
single records, are placed on shards, so the placement is a small table whatever
the corpus size. It is stored with a version; when sizes drift or a shard is
added, a new version moves as few slots as it can and leaves the others alone.

Everything here is DataFrame and SQL code. Defined results for odd input: null
text counts as no bytes; records with equal keys share a slot; slots without
records are placed too; an empty table gives a placement of empty slots. Output
columns replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevora.sources.tables import new_work_dir, read_table

VIRTUAL_SLOTS = 4096


def virtual_slot(keys: Sequence[str], slots: int = VIRTUAL_SLOTS) -> Column:
    """The slot of a record: a hash of its keys that no later change of shards alters."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, keys: Sequence[str], size: Column, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """Bytes and rows of every virtual slot, empty ones included: ``virtual_slot, bytes, rows``."""
    filled = (records.groupBy(virtual_slot(keys, slots).alias("virtual_slot"))
              .agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows")))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(filled, "virtual_slot", "left").na.fill(0, ["bytes", "rows"])


def place_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """Place slots on ``shards`` shards so that bytes are near equal: ``virtual_slot, shard, bytes, rows``.

    With a ``current`` placement, each shard keeps its largest slots up to its fair
    share and gives up the rest. Slots without a place go, largest first, to the
    shard that holds the fewest bytes by then. The fold runs over one array with an
    entry per slot, so its size is the number of slots, not of records.
    """
    if current is None:
        held = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        held = sizes.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
        held = held.withColumn("shard", F.when(F.col("shard") < shards, F.col("shard")))
    total = F.sum("bytes").over(Window.partitionBy())
    by_size = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    running = F.sum("bytes").over(by_size.rowsBetween(Window.unboundedPreceding, 0))
    held = (held.withColumn("running", running).withColumn("total", total)
            .withColumn("shard", F.when(F.col("running") * shards <= F.col("total"), F.col("shard"))))
    folded = held.agg(
        F.array_sort(F.collect_list(F.when(F.col("shard").isNull(), F.struct(
            (-F.col("bytes")).alias("minus"), "virtual_slot")))).alias("open"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("shard") == s, F.col("bytes"))), F.lit(0)) for s in range(shards)])
        .alias("loads"))
    placed = folded.select(F.explode(F.expr("""
        aggregate(open,
          named_struct('loads', loads, 'placed', cast(array() as array<struct<virtual_slot: int, shard: int>>)),
          (acc, s) -> named_struct(
            'loads', transform(acc.loads, (x, i) ->
                if(i + 1 = array_position(acc.loads, array_min(acc.loads)), x - s.minus, x)),
            'placed', concat(acc.placed, array(named_struct(
                'virtual_slot', s.virtual_slot,
                'shard', cast(array_position(acc.loads, array_min(acc.loads)) - 1 as int))))),
          acc -> acc.placed)""")).alias("p")).select("p.virtual_slot", F.col("p.shard").alias("new_shard"))
    return (held.join(placed, "virtual_slot", "left")
            .select("virtual_slot", F.coalesce("shard", "new_shard").alias("shard"), "bytes", "rows"))


def save_placement(placement: DataFrame, path: str, version: int) -> None:
    """Store a placement as one version below ``path``; an existing version is never overwritten."""
    placement.coalesce(1).write.parquet(f"{path}/version={version}")


def load_placement(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One stored version of a placement, the latest unless named."""
    versions = spark.read.parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version)


def assign_shards(records: DataFrame, keys: Sequence[str], placement: DataFrame,
                  slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``slot``, the record's gapless position in its shard from 0.

    Positions come from the row counts of the slots before it in the shard and the
    order within its own slot, so no window ever holds more than one slot.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = placement.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("virtual_slot").orderBy(*keys)
    return (records.drop("virtual_slot", "shard", "slot", "_start")
            .withColumn("virtual_slot", virtual_slot(keys, slots))
            .join(F.broadcast(starts), "virtual_slot")  # one row per slot
            .withColumn("slot", F.col("_start") + F.row_number().over(within) - 1)
            .drop("_start"))


def shard_corpus(documents: DataFrame, shards: int = 16, path: str | None = None) -> DataFrame:
    """Place all documents on shards of near-equal UTF-8 bytes and store the placement as version 1."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    path = path or new_work_dir(documents.sparkSession, "slot-map")
    save_placement(place_slots(slot_sizes(documents, ["doc_id"], size), shards), path, 1)
    return assign_shards(documents, ["doc_id"], load_placement(documents.sparkSession, path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with its size and a checksum of its text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_corpus(documents).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")

"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots. Points of a golden-ratio sequence, read through
the cumulative target weights, say which source fills each slot, so every
stretch of the mix holds the sources in their target proportions. The documents
of a source, in a shuffled order, form one line of words that repeats; it is cut
into blocks of equal length, and the k-th slot of a source takes its k-th block.

Defined results for odd input: null and empty texts have no words and are never
taken; null is a source of its own; rows equal in id count as copies and share
their id's figures; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevora.llm.tables import materialize
from sevora.sources.tables import read_table

WORD = "[^\\x20\\x09-\\x0D]+"
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 1024
#: Cells into which the unit interval is cut to find a point's source by an equality join.
CELLS = 65536
#: The golden ratio's fraction as a multiple of 2**-32.
GOLDEN = 2654435769
SHUFFLE_GROUPS = 4096


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, ratio: float = 1.5, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = 2) -> DataFrame:
    """Words each source is to give: ``source, source_no, source_size, weight, target``.

    Sources in code point order (null last) weigh ``weights``, repeating, and share
    ``ratio`` times all words. A source gives at most ``most_repeats`` times its own
    words; what it can't give goes to the others by weight. Sorted by cap per unit of
    weight, the capped sources come first, so one pass of running sums finds the level.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, onwards = (by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.lit(ratio) * F.sum("source_size").over(Window.partitionBy())
             - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(onwards)
    return (sources.withColumn("source_no", F.row_number().over(order) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
            .withColumn("cap", F.col("source_size") * most_repeats)
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("source", "source_no", "source_size", "weight",
                    F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def schedule(spark: SparkSession, targets: DataFrame, slots: int) -> DataFrame:
    """Which source fills each slot, and the how-manieth slot of that source it is: ``slot, source_no, block``."""
    share = F.col("target") / F.sum("target").over(Window.partitionBy())
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    bounds = (targets.where("target > 0").withColumn("share", share)
              .withColumn("high", F.sum("share").over(upto)).withColumn("low", F.col("high") - F.col("share"))
              .select("source_no", "low", "high",
                      F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell")))
    points = (spark.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", F.pmod(F.pmod("slot", F.lit(2**31)) * F.lit(GOLDEN), F.lit(2**32)) / F.lit(2.0**32))
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    filled = (points.join(bounds, "cell").where("point >= low and point < high")
              .select("slot", "source_no", F.expr(f"slot div {CELLS}").alias("stretch")))
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (filled.groupBy("source_no", "stretch").count()
              .select("source_no", "stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")))
    within = Window.partitionBy("source_no", "stretch").orderBy("slot")
    return (filled.withColumn("rank", F.row_number().over(within)).join(starts, ["source_no", "stretch"])
            .select("slot", "source_no", (F.col("start") + F.col("rank") - 1).alias("block")))


def mix_sources(documents: DataFrame, ratio: float = 1.5, weights: tuple[int, ...] = WEIGHTS,
                block_words: int = BLOCK_WORDS, most_repeats: int = 2, seed: int = 0) -> DataFrame:
    """The mix as pieces of documents, in the order of ``slot, line_start``.

    Each row takes words ``first_word`` (from 0) up to ``end_word`` of a document in one
    pass (``repeat``) over its source. Documents of which nothing is taken have one row
    without a slot. A source whose last blocks the schedule doesn't reach gets them at the end.
    """
    spark = documents.sparkSession
    sized = materialize(documents.select("doc_id", "source", word_count().alias("size"))
                        .withColumn("shuffled", F.xxhash64("doc_id", F.lit(seed))), "mix-sizes")
    targets = materialize(source_targets(sized, ratio, weights, most_repeats).coalesce(1), "mix-targets")
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = int(total // block_words) + 1

    placed = (sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .withColumn("group", F.pmod("shuffled", F.lit(SHUFFLE_GROUPS))))
    earlier = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("source_no", "group").agg(F.sum("size").alias("words"))
              .select("source_no", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")))
    within = (Window.partitionBy("source_no", "group").orderBy("shuffled", "doc_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    line = (placed.withColumn("upto", F.sum("size").over(within)).join(starts, ["source_no", "group"])
            .withColumn("line_start", F.col("start") + F.col("upto") - F.col("size")))

    # The last word of a target counts when at least half of it is due.
    wanted = F.round("target").cast("long")
    passes = (line.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
              .withColumn("low", F.col("line_start") + F.col("repeat") * F.col("source_size"))
              .withColumn("high", F.least(F.col("low") + F.col("size"), wanted))
              .withColumn("taken", F.col("high") > F.col("low"))
              .where("taken or repeat = 0"))
    blocks = F.when(F.col("taken"), F.sequence(F.expr(f"low div {block_words}"), F.expr(f"(high - 1) div {block_words}")))
    pieces = (passes.withColumn("block", F.explode_outer(blocks))
              .withColumn("from", F.greatest("low", F.col("block") * block_words))
              .withColumn("to", F.least("high", (F.col("block") + 1) * block_words)))
    return (pieces.join(schedule(spark, targets, slots), ["source_no", "block"], "left")
            .select("doc_id", "source", "size", "source_size", "target", "repeat", "line_start",
                    F.when(F.col("taken"), F.coalesce("slot", slots + F.col("block"))).alias("slot"),
                    F.when(F.col("taken"), F.col("from") - F.col("low")).alias("first_word"),
                    F.when(F.col("taken"), F.col("to") - F.col("low")).alias("end_word")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, next to its source's size and target."""
    pieces = mix_sources(read_table(spark, data_dir, "documents"))
    return (pieces.groupBy("doc_id")
            .agg(F.max("size").alias("size"), F.max("source_size").alias("source_size"), F.max("target").alias("target"),
                 F.coalesce(F.sum(F.col("end_word") - F.col("first_word")), F.lit(0)).alias("taken")))


def mixed_texts(documents: DataFrame, **settings) -> DataFrame:
    """The documents as the mix takes them: a row for each pass in which words of one are taken.

    A document taken in part keeps those words, joined by blanks; ``n_chars`` follows the text.
    """
    taken = (mix_sources(documents, **settings).where("slot is not null").groupBy("doc_id", "repeat")
             .agg(F.min("first_word").alias("_first"), F.max("end_word").alias("_end"), F.max("size").alias("_size")).drop("repeat"))
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), (F.col("_first") + 1).cast("int"),
                                (F.col("_end") - F.col("_first")).cast("int")), " ")
    whole = F.col("_end") - F.col("_first") == F.col("_size")
    return (documents.join(taken, "doc_id").withColumn("text", F.when(whole, F.col("text")).otherwise(part))
            .withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns))

"""From raw documents to training shards: language, near duplicates, benchmark leaks, mixture, shards.

Each stage takes the documents that the one before it kept and returns those it keeps,
with the same columns; the last adds each document's shard and its place there.

A document without an id gets a negative one from its text. Rows that repeat an id are copies
of one document, of which the near-duplicate stage keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevora.llm import contamination, jaccard, language, mixing, sharding
from sevora.llm.tables import materialize
from sevora.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language; those without a label get the language found, if any was learned."""
    found = language.add_language(docs, docs).where(language.has_letter())
    label = F.coalesce("lang", F.nullif("lang_pred", F.lit(language.UNKNOWN)))
    own_id = -1 - F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    return found.withColumn("lang", label).withColumn("doc_id", F.coalesce("doc_id", own_id)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    # Written first, ids have a known size, and texts are only moved where the ids are too many to send to each task.
    first_of_group = materialize(jaccard.similar_groups(docs).where("doc_id = component_id").select("doc_id"), "kept-ids")
    kept = docs.join(first_of_group, "doc_id", "left_semi")
    repeated = materialize(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    copies = kept.join(repeated, "doc_id", "left_semi").withColumn("_copy", first).where("_copy = 1").drop("_copy")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(copies)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contamination.find_items(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(materialize(found.select("doc_id"), "leaking-ids"), "doc_id", "left_anti")


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of the mixture, some documents twice and some not at all."""
    return mixing.mixed_texts(docs)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the mixture on shards of near-equal size."""
    return sharding.shard_corpus(docs)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixture),
    ("sharding", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Language identification by prediction by partial matching over bytes.

For every language a context tree counts which byte follows the last few bytes.
A byte unseen in a context escapes to the next shorter one, down to equal chances
for all bytes, with bytes ruled out by the longer context left out of the shorter
one; so the chances in each context sum to one, and their logarithms are exact code
lengths. The statistics are frozen after training. A text's language is the one
whose tree codes it in the fewest bits.

All trees share their contexts, so scoring is a walk: the last bytes select a node,
the next byte selects each language's cost and the next node. Texts are cut into
rows that walk side by side; each starts with the few bytes before it, which fix
its node, so cutting changes no result.

Defined results: a text that is null or has no letter gets ``und`` with score 0;
so does every text when nothing was learned. Of languages that code a text equally well
the first by name is taken. Rows repeated in the training texts are learned once; very
long texts are scored in rows side by side like all others.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.llm.tables import materialize, use_small_batches
from sevora.llm.words import text_bytes
from sevora.sources.tables import read_table

UNKNOWN = "und"
#: Labelled documents learned from, for each language.
SAMPLE_DOCUMENTS = 1500
DEPTH = 4
#: A context is kept if it makes up this share of the text of any language. However much text there is, that
#: holds for at most ``DEPTH / LEAST_SHARE`` contexts a language; texts too few to fall below it keep them all.
LEAST_SHARE = 1 / 20000
ROW_BYTES = 128
#: Contexts whose chances are worked out together.
CONTEXTS_AT_ONCE = 1024
SLICE_BYTES = 2 << 20


class ContextTrees(NamedTuple):
    """Frozen statistics of all languages, ready for scoring."""

    languages: list[str]
    #: Symbol of each byte; the last symbol stands for no byte at all.
    symbols: np.ndarray
    #: Next node by node and symbol, flattened.
    step: np.ndarray
    #: Bits by node and symbol (flattened) and language.
    bits: np.ndarray


def count_contexts(sample: DataFrame, depth: int = DEPTH) -> DataFrame:
    """How often each byte follows each context of up to ``depth`` bytes: ``lang, length, gram, n``.

    ``gram`` holds the context and the byte after it, big-endian.
    """
    def count(batches):
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            data, offsets = text_bytes(batch.column("text"))
            for lang in set(langs):
                rows = np.flatnonzero(langs == lang)
                for length in range(1, depth + 2):
                    grams = []
                    for row in rows:
                        text = data[offsets[row]:offsets[row + 1]].astype(np.int64)
                        if len(text) >= length:
                            gram = np.zeros(len(text) - length + 1, np.int64)
                            for k in range(length):
                                gram = (gram << 8) | text[k:len(text) - length + 1 + k]
                            grams.append(gram)
                    if grams:
                        gram, n = np.unique(np.concatenate(grams), return_counts=True)
                        yield pa.RecordBatch.from_pydict({
                            "lang": pa.array([lang] * len(gram), pa.string()), "length": pa.array(np.full(len(gram), length, np.int32)),
                            "gram": pa.array(gram), "n": pa.array(n.astype(np.int64))})

    return (sample.select("lang", "text").mapInArrow(count, "lang string, length int, gram long, n long")
            .groupBy("lang", "length", "gram").agg(F.sum("n").alias("n")))


def build_trees(counts: pa.Table, depth: int = DEPTH) -> ContextTrees:
    """Turn counts into chances with escapes, and contexts into nodes of a walk."""
    languages = sorted(counts["lang"].unique().to_pylist())
    lang = compute.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy()
    length, gram, n = (counts[c].to_numpy() for c in ("length", "gram", "n"))
    seen = np.unique(gram[length == 1])
    width = len(seen) + 1  # one symbol more for all bytes never seen
    symbols = np.full(257, width - 1)
    symbols[seen] = np.arange(len(seen))
    symbols[256] = width

    # Contexts by length; node 0 is the empty context.
    contexts = [np.zeros(1, np.int64)] + [np.unique(gram[length == k + 1] >> 8) for k in range(1, depth + 1)]
    base = np.cumsum([0] + [len(c) for c in contexts])
    chance = np.zeros((base[-1], len(languages), width), np.float32)
    step = np.zeros((base[-1], width + 1), np.int32)
    rest = 256 - len(seen)
    flat = np.full((1, len(languages), width), 1 / 256)
    flat[..., -1] = max(rest, 1) / 256
    for k, own in enumerate(contexts):
        if not len(own):
            continue
        at = slice(base[k], base[k + 1])
        if k:
            shorter = own & ((1 << 8 * (k - 1)) - 1)
            parent = base[k - 1] + np.searchsorted(contexts[k - 1], shorter)
            below, step[at] = chance[parent], step[parent]
            # The walk reaches this context from the one without its last byte.
            front = base[k - 1] + np.searchsorted(contexts[k - 1], own >> 8)
            step[front, symbols[own & 255]] = np.arange(base[k], base[k + 1])
        else:
            below = flat
        mine = np.flatnonzero(length == k + 1)
        place = np.searchsorted(own, gram[mine] >> 8)
        # Some contexts at a time, as the figures in between take several times the room of the result.
        for start in range(0, len(own), CONTEXTS_AT_ONCE):
            part = slice(start, min(start + CONTEXTS_AT_ONCE, len(own)))
            those = (place >= part.start) & (place < part.stop)
            rows = mine[those]
            count = np.zeros((part.stop - part.start, len(languages), width))
            count[place[those] - start, lang[rows], symbols[gram[rows] & 255]] = n[rows]
            total, kinds = count.sum(2, keepdims=True), (count > 0).sum(2, keepdims=True)
            under = below[part] if k else below
            left = np.where(count > 0, 0, under)
            room = left.sum(2, keepdims=True)
            escape = np.where(room > 0, kinds, 0)
            chance[base[k] + start:base[k] + part.stop] = np.where(total > 0, np.where(
                count > 0, count, escape * left / np.where(room > 0, room, 1)) / np.maximum(total + escape, 1), under)
    # Walks over a context that has no node of its own continue from its longest known ending.
    for k in range(1, depth + 1):
        at = np.arange(base[k], base[k + 1])
        if len(at):
            parent = base[k - 1] + np.searchsorted(contexts[k - 1], contexts[k] & ((1 << 8 * (k - 1)) - 1))
            longer = step[at] >= (base[k + 1] if k < depth else base[-1])
            step[at] = np.where(longer, step[at], step[parent])
    chance[..., -1] /= max(rest, 1)
    bits = np.zeros((base[-1], width + 1, len(languages)), np.float32)
    bits[:, :width] = -np.log2(np.maximum(chance, 1e-30)).transpose(0, 2, 1)
    step[:, width] = 0
    return ContextTrees(languages, symbols, step.ravel(), bits.reshape(-1, len(languages)))


def code_lengths(trees: ContextTrees, data: np.ndarray, offsets: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Bits each language's tree needs for each text."""
    sizes = np.diff(offsets)
    rows = -(-sizes // ROW_BYTES)
    owner = np.repeat(np.arange(len(sizes)), rows)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
    begin = offsets[owner] + number * ROW_BYTES
    at = begin + np.arange(-depth, ROW_BYTES)[:, None]
    inside = (at >= offsets[owner]) & (at < offsets[owner + 1])
    symbol = trees.symbols[np.where(inside, data[np.clip(at, 0, max(len(data) - 1, 0))].astype(np.int16), 256)]
    width = int(trees.symbols[256]) + 1
    node, bits = np.zeros(len(owner), np.int64), np.zeros((len(owner), len(trees.languages)), np.float32)
    for t, next_symbol in enumerate(symbol):
        move = node * width + next_symbol
        if t >= depth:
            bits += trees.bits[move]
        node = trees.step[move]
    return np.stack([np.bincount(owner, bits[:, k], len(sizes)) for k in range(len(trees.languages))], 1)


def train_trees(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, depth: int = DEPTH,
                least_share: float = LEAST_SHARE) -> ContextTrees | None:
    """Learn from up to ``sample_documents`` texts of each language, chosen by a hash of the text.

    What begins or ends a context is in the same language at least as frequent, so it is kept too.
    """
    texts = labelled.where("lang is not null and text is not null").select("lang", "text")
    chance = texts.groupBy("lang").agg((sample_documents / F.approx_count_distinct("text")).alias("chance"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One number for each language goes to all workers, where the trees will take far more.
    sample = texts.join(F.broadcast(chance), "lang").where(drawn < F.col("chance")).select("lang", "text").distinct()
    counts = materialize(count_contexts(sample, depth), "context-counts")
    total = counts.where("length = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    context = F.shiftright("gram", 8).alias("context")
    kept = (counts.where("length > 1").groupBy("lang", "length", context).agg(F.sum("n").alias("seen"))
            .join(F.broadcast(total), "lang").where(F.col("seen") >= F.col("total") * least_share).select("length", "context").distinct())
    found = (counts.where("length > 1").withColumn("context", context).join(kept, ["length", "context"], "left_semi").drop("context")
             .unionByName(counts.where("length = 1")).toArrow())
    return build_trees(found, depth) if len(found) else None


def has_letter(text: str = "text") -> Column:
    """Whether a text can be in a language at all; null for a null text."""
    return F.col(text).rlike("\\p{L}")


def identify(trees: ContextTrees | None, spark: SparkSession, text: str = "text") -> Column:
    """A struct ``lang, score`` for each text; the score is the chance of the language if all were equally likely before."""
    known = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("lang string, score double")
    def guess(texts: pa.Array) -> pa.Array:
        trees, langs, scores = known.value, [], []
        data, offsets = text_bytes(texts)
        start = 0
        while start < len(offsets) - 1:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
            bits = code_lengths(trees, data, offsets[start:end + 1])
            best = bits.argmin(1)
            langs.append(np.array(trees.languages, object)[best])
            scores.append(1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1))
            start = end
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(langs) if langs else [], pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
            ["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if trees is None:
        return nothing
    return F.when(has_letter(text), guess(text)).otherwise(nothing)


def add_language(documents: DataFrame, labelled: DataFrame, **settings) -> DataFrame:
    """Add ``lang_pred`` and ``score``, learned from the text and lang of ``labelled``."""
    use_small_batches(documents.sparkSession)
    trees = train_trees(labelled, **settings)
    return (documents.withColumn("_guess", identify(trees, documents.sparkSession))
            .withColumn("lang_pred", F.col("_guess.lang")).withColumn("score", F.col("_guess.score")).drop("_guess"))


def held_out(parts: int, doc_id: str = "doc_id") -> Column:
    """One part in ``parts`` of all documents, by a checksum of the id, kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is kept from training."""
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(4))
    found = add_language(documents.select("doc_id", "held_out", "text"), documents.where("not held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")

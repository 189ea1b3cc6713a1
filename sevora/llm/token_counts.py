"""Counting the tokens of texts of any length.

Most texts are encoded whole. Huge ones are cut into overlapping chunks, which spread
over the cluster. Both neighbours encode the overlap, and their counts are spliced where
both begin a new word. Tokenizers split words from left to right and never join tokens
across words, so from a place where two encodings begin a word both go on alike: the sum
is that of the whole text. Where neighbours share no such place, as in a long run without
words, the text is cut again with wider overlaps, in the end into a single chunk.

Defined results: a null text counts as an empty one, with no tokens; equal rows and rows
without an id are all counted; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevora.llm.tables import materialize
from sevora.llm.token_files import TOKENIZER_FILE, piece_tokenizer, slices
from sevora.sources.tables import read_table

#: Longer texts are cut into chunks of so many UTF-8 bytes.
CHUNK_BYTES = 1 << 16
OVERLAP_BYTES = 1 << 9
#: How much wider overlaps get where neighbours did not align.
WIDER = 8
#: Characters behind a word that can decide where it ends.
LOOK_AHEAD = 8
TOKEN_LIMIT = 512
BLANK = "▁"  # stands for a blank in sentencepiece vocabularies


@lru_cache(1)
def text_lengths(path: str) -> Callable[[pa.Array], np.ndarray]:
    """A function that counts the tokens of many whole texts."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda texts: np.array([len(x) for x in model.encode([t or "" for t in texts.to_pylist()], num_threads=1)], np.int64)
    with open(path, encoding="utf-8") as source:
        settings = json.load(source)
    split = settings["pre_tokenizer"] or {}
    if settings["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]:
        tokenizer = piece_tokenizer(path)
        # Each text ends with an id that is not its own.
        return lambda texts: np.concatenate([np.zeros(0, np.int64)] + [tokenizer.encode(data, offsets)[1] - 1 for _, _, data, offsets in slices(texts)])
    from tokenizers import Tokenizer

    tokenizer = whole_texts_only(Tokenizer.from_file(path))
    return lambda texts: np.array([len(x) for x in tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)], np.int64)


def whole_texts_only(tokenizer):
    """Switch off cutting and padding that a vocabulary file may ask for."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(1)
def word_starts(path: str) -> tuple[Callable[[str], tuple[int, np.ndarray, np.ndarray]], int]:
    """A function giving a text's number of tokens, the characters where words begin and the tokens before each.

    Beside it, how many characters behind a word can change it.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        # A token that runs over a blank into the next word would leave no sure boundary.
        joined = any(re.search(f"[^{BLANK}]{BLANK}", model.id_to_piece(i)) for i in range(model.get_piece_size()))

        def pieces(text: str) -> tuple[int, np.ndarray, np.ndarray]:
            found = model.encode(text, return_type="proto").pieces
            blank = np.array([x.piece.startswith(BLANK) for x in found], bool)
            first = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1 if not joined else np.zeros(0, np.int64)
            # Its offsets count bytes.
            characters = np.concatenate([[0], np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)])
            return len(found), characters[np.array([found[i].begin for i in first], np.int64)], first
        return pieces, LOOK_AHEAD

    from tokenizers import Tokenizer

    tokenizer = whole_texts_only(Tokenizer.from_file(path))

    def tokens(text: str) -> tuple[int, np.ndarray, np.ndarray]:
        found = tokenizer.encode(text, add_special_tokens=False)
        words = np.array([-1 if w is None else w for w in found.word_ids], np.int64)
        first = np.flatnonzero(words[1:] != words[:-1]) + 1
        return len(words), np.array(found.offsets, np.int64).reshape(-1, 2)[first, 0], first
    return tokens, LOOK_AHEAD + max((len(x.content) for x in tokenizer.get_added_tokens_decoder().values()), default=0)


def chunk_counts(chunks: DataFrame, path: str, chunk_bytes: int, overlap_bytes: int) -> DataFrame:
    """``digest, start, n``, with tokens before each word start of the first overlap and behind each of the last one."""
    def encode(batches):
        starts_of, margin = word_starts(path)
        for batch in batches:
            rows = []
            for start, chunk in zip(batch.column("start").to_pylist(), batch.column("chunk").to_pylist()):
                # A chunk may begin or end within a character, which the neighbour has whole.
                skipped = next((i for i, byte in enumerate(chunk[:4]) if byte & 0xC0 != 0x80), 0)
                text = chunk[skipped:].decode("utf-8", "ignore")
                n, at, before = starts_of(text)
                code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
                place = np.concatenate([[0], np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))]) + start + skipped
                head = (at > 0) & (place[at] < start + overlap_bytes)
                tail = (place[at] >= start + chunk_bytes - overlap_bytes) & (at <= len(text) - margin)
                rows.append((n, list(zip(place[at[head]].tolist(), before[head].tolist())),
                             list(zip(place[at[tail]].tolist(), (n - before[tail]).tolist()))))
            n, head, tail = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), batch.column("start"), pa.array(n, pa.int64()),
                 *(pa.array(x, pa.map_(pa.int64(), pa.int64())) for x in (head, tail))], ["digest", "start", "n", "head", "tail"])

    return chunks.mapInArrow(encode, "digest string, start long, n long, head map<long, long>, tail map<long, long>")


def spliced_counts(texts: DataFrame, path: str, chunk_bytes: int, overlap_bytes: int) -> DataFrame:
    """``digest, n_tokens`` of each distinct text of ``texts`` (``digest, text, n_bytes``); null where chunks did not align."""
    step = chunk_bytes - overlap_bytes
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_bytes") - overlap_bytes - 1, F.lit(0)), F.lit(step).cast("long"))
    data = F.col("text").cast("binary")
    cut = F.transform(starts, lambda s: F.struct(s.alias("start"), F.substring(data, (s + 1).cast("int"), F.lit(chunk_bytes)).alias("chunk")))
    # Copies of a text are encoded once; the shuffle also spreads a text's chunks.
    chunks = texts.select("digest", F.inline(cut)).dropDuplicates(["digest", "start"])
    own = Window.partitionBy("digest").orderBy("start")
    common = F.array_intersect(F.map_keys("tail_before"), F.map_keys("head"))
    return (chunk_counts(chunks, path, chunk_bytes, overlap_bytes)
            .withColumn("tail_before", F.lag("tail").over(own)).withColumn("at", F.get(common, F.lit(0)))
            .withColumn("twice", F.when(F.col("start") == 0, 0).otherwise(
                F.try_element_at("tail_before", F.col("at")) + F.try_element_at("head", F.col("at"))))
            .groupBy("digest").agg(F.when(F.count("twice") == F.count("start"), F.sum("n") - F.sum("twice")).alias("n_tokens")))


def count_tokens(documents: DataFrame, tokenizer_path: str, chunk_bytes: int = CHUNK_BYTES, overlap_bytes: int = OVERLAP_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document, for a vocabulary of tokenizers (.json) or sentencepiece (.model)."""
    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(text_lengths(tokenizer_path)(batch.column("text")))],
                                             ["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    short = texts.where(F.col("n_bytes") <= chunk_bytes).mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    huge = texts.where(F.col("n_bytes") > chunk_bytes).withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    left, found = huge, []
    while True:
        counts = materialize(spliced_counts(left, tokenizer_path, chunk_bytes, overlap_bytes), "token-counts")
        found.append(counts.where("n_tokens is not null"))
        failed = counts.where("n_tokens is null")
        if failed.isEmpty():
            break
        left = huge.join(failed.select("digest"), "digest", "left_semi")
        overlap_bytes *= WIDER
        chunk_bytes = max(chunk_bytes, 4 * overlap_bytes)
    return short.unionByName(huge.join(reduce(DataFrame.unionByName, found), "digest").select("doc_id", "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``TOKEN_LIMIT`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

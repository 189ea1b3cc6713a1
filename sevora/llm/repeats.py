"""Removing passages that repeat text of an earlier document.

Suffixes, one for each word, are split by value into groups that fit in memory. A
suffix is identified by the hash of its first ``length`` words, which is its node at
that depth of a suffix tree; a node reached from several documents is a repeat, and
neighbouring repeats of a document join to a maximal one.

Documents lie in blocks by id, so a suffix that an earlier block holds too repeats a
smaller id. Defined results: a null text has no words; a document shorter than
``length`` words keeps everything; of rows equal in id neither repeats the other; a
row without an id comes after all that have one; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.llm.recurrence import block_count, with_recurrence
from sevora.llm.words import distinct, gather, windows, word_slices
from sevora.sources.tables import read_table

LENGTH = 13
#: Stands for a missing id.
LAST_ID = np.iinfo(np.int64).max
SCHEMA = "doc_id long, n_words long, n_removed long, kept string, repeats array<struct<first_word: int, end_word: int>>"


def in_id_order(documents: DataFrame, blocks: int) -> DataFrame:
    """Add ``block``: ranges of ids with about equally many documents."""
    bounds = np.array(sorted(set(documents.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.2 / blocks))))

    @F.arrow_udf("int")
    def block(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.fill_null(LAST_ID).to_numpy(zero_copy_only=False), "left").astype(np.int32))

    return documents.withColumn("block", block("doc_id"))


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the words that a repeated window of ``length`` words covers.

    Returns ``doc_id, n_words, n_removed, kept, repeats``: the kept words joined by blanks,
    and the maximal repeats as ranges of words.
    """
    blocks = block_count(documents)
    blocked = in_id_order(documents.select("doc_id", "text"), blocks)

    def items(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes = distinct(np.concatenate([np.zeros(0, np.uint64)] + [
            windows(words, length)[0] for _, _, words in word_slices(table.column("text"))]))
        return hashes, np.zeros(len(hashes), np.uint32)

    def seen_before(hashes: np.ndarray, _: np.ndarray) -> np.ndarray:
        first = np.zeros(len(hashes), bool)
        first[np.unique(hashes, return_index=True)[1]] = True
        return ~first

    def finish(table: pa.Table, hashes: np.ndarray, earlier: np.ndarray) -> pa.Table:
        ids = table.column("doc_id").fill_null(LAST_ID).to_numpy()
        every, owners = [], []
        for start, end, words in word_slices(table.column("text")):
            found, at = windows(words, length)
            every.append(found)
            owners.append(ids[start:end][words.rows[at]])
        # One sort brings equal suffixes of the block together: each group is a node, with its smallest id.
        every, owners = np.concatenate(every), np.concatenate(owners)
        order = np.argsort(every)
        new = np.concatenate([[True], np.diff(every[order]) != 0])[:len(every)]
        smallest = np.minimum.reduceat(owners[order], np.flatnonzero(new)) if len(every) else owners
        node = np.cumsum(new) - 1
        again = np.zeros(len(every), bool)
        again[order] = (earlier[node] > 0) | (owners[order] > smallest[node])
        del every, owners, order, node, smallest
        kept, counts, removed, repeats, done = [], [], [], [], 0
        for start, end, words in word_slices(table.column("text")):
            at = windows(words, length)[1]
            repeated = at[again[done:done + len(at)]]
            done += len(at)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, repeated, 1)
            np.add.at(change, repeated + length, -1)
            covered = np.cumsum(change)[:-1] > 0
            # Kept words with a blank behind each; a row's last blank falls away.
            left = ~covered
            sizes = (words.ends - words.starts + 1)[left]
            text = np.append(words.data, np.uint8(0x20))[np.minimum(gather(words.starts[left], sizes), len(words.data))]
            text[np.cumsum(sizes) - 1] = 0x20
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(left)])[words.firsts]]
            joined = text.tobytes()
            kept += [joined[a:max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:])]
            counts.append(np.diff(words.firsts))
            removed.append(np.diff(np.concatenate([[0], np.cumsum(covered)])[words.firsts]))
            same_row = np.zeros(len(covered), bool)
            same_row[1:] = words.rows[1:] == words.rows[:-1]
            begins = np.flatnonzero(covered & ~(np.concatenate([[False], covered[:-1]]) & same_row))
            stops = np.flatnonzero(covered & ~np.append(covered[1:] & same_row[1:], [False] * min(1, len(covered)))) + 1
            spans = [[] for _ in range(end - start)]
            for row, a, b in zip(words.rows[begins], begins, stops):
                spans[row].append({"first_word": a - words.firsts[row], "end_word": b - words.firsts[row]})
            repeats += spans
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(np.concatenate(counts).astype(np.int64)),
                         "n_removed": pa.array(np.concatenate(removed).astype(np.int64)), "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                         "repeats": pa.array(repeats, pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())])))})

    return with_recurrence(blocked, blocks, items, 8, seen_before, finish, SCHEMA)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a checksum of what is left."""
    return (remove_repeats(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")))

"""Token ids in compact binary files.

Ids are replaced by their frequency rank over the corpus, so the 256 most frequent
take one byte. Values take one to four bytes each. Their lengths stand apart from
the values, four to a control byte, so a reader finds all lengths of a block by one
table lookup and all values by array arithmetic, without a loop over ids.

A file is a sequence of blocks. A block holds, little-endian: the counts of
documents, ids and value bytes (unsigned 64-bit), document ids (signed 64-bit), ids
per document (unsigned 64-bit), control bytes, value bytes. Files follow one another
in ascending document id.

Defined results: a null or empty text is the end id alone; rows equal in id are all
kept; an empty table gives no file. Document ids are never null.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevora.llm.files import read_file, write_file
from sevora.llm.tables import materialize
from sevora.llm.words import gather, hash_ranges, text_bytes
from sevora.sources.tables import new_work_dir, read_table

END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
SLICE_BYTES = 2 << 20
#: Length of each of the four values that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
#: Bytes that are visible characters by themselves, beside which a blank surely parts two words.
VISIBLE = np.zeros(256, bool)
VISIBLE[0x21:0x7F] = True
#: First byte of the letters from U+00C0 to U+00FF in UTF-8.
LATIN = 0xC3
LETTER = np.zeros(256, bool)
LETTER[np.frombuffer(string.ascii_letters.encode(), np.uint8)] = True
#: Marks that surely part from a letter before them. The bar is left out: names of special ids hold it.
MARK = np.zeros(256, bool)
MARK[np.frombuffer(string.punctuation.replace("|", "").encode(), np.uint8)] = True


class PieceTokenizer:
    """Tokenizes many texts by encoding each distinct piece once.

    Byte-level tokenizers of this family part words before a single blank and before
    a mark that follows a letter, so a text cut there encodes piece by piece to the
    same ids. For the same reason new pieces that begin with a blank are encoded as one
    text; the bytes each id stands for tell which ids belong to which piece.
    """

    def __init__(self, path: str, most_pieces: int = 1 << 21):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most_pieces
        vocabulary = self.tokenizer.get_vocab()
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.width[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.forget()

    def forget(self) -> None:
        """Start with no known pieces: their hashes in order, and the place and number of their ids in the store."""
        self.hashes, self.place, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.store, self.size = np.zeros(1 << 16, np.uint32), 0

    def learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode pieces not seen before and keep their ids."""
        regular = (ends - starts > 1) & (data[starts] == 0x20) & (
            VISIBLE[data[ends - 1]] | (data[np.maximum(ends - 2, 0)] == LATIN))
        order = np.concatenate([np.flatnonzero(regular), np.flatnonzero(~regular)])
        hashes, starts, ends, many = hashes[order], starts[order], ends[order], int(regular.sum())
        joined = data[gather(starts[:many], ends[:many] - starts[:many])].tobytes().decode("utf-8", "replace")
        ids = np.array(self.tokenizer.encode(joined, add_special_tokens=False).ids, np.uint32)
        last = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum(ends[:many] - starts[:many])) + 1
        single = [x.ids for x in self.tokenizer.encode_batch(
            [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[many:], ends[many:])], add_special_tokens=False)]
        ids = np.concatenate([ids, np.array([i for x in single for i in x], np.uint32)])
        counts = np.concatenate([np.diff(last, prepend=0), np.array([len(x) for x in single], np.int64)])
        if self.size + len(ids) > len(self.store):
            self.store = np.concatenate([self.store[:self.size], np.zeros(self.size + 2 * len(ids), np.uint32)])
        self.store[self.size:self.size + len(ids)] = ids
        place = self.size + np.cumsum(counts) - counts
        self.size += len(ids)
        every = np.concatenate([self.hashes, hashes])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.place, self.counts = np.concatenate([self.place, place])[order], np.concatenate([self.counts, counts])[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text followed by the end id, and how many each text has."""
        data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 3:
            before = VISIBLE[data[1:-2]] | (data[:-3] == LATIN)
            after = VISIBLE[data[3:]] | (data[3:] == LATIN)
            cut[2:-2] = (data[2:-1] == 0x20) & before & after | MARK[data[2:-1]] & LETTER[data[1:-2]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        hashes, first, piece = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > self.most:
            self.forget()
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if new.any():
            self.learn(data, hashes[new], starts[first[new]], ends[first[new]])
        known = np.searchsorted(self.hashes, hashes)[piece]
        counts = self.counts[known]
        sums = np.concatenate([[0], np.cumsum(counts)])
        firsts = np.searchsorted(starts, offsets)
        sizes = np.diff(sums[firsts]) + 1
        ids = np.full(sizes.sum(), END_ID, np.uint32)
        kept = np.ones(len(ids), bool)
        kept[np.cumsum(sizes) - 1] = False
        ids[kept] = self.store[gather(self.place[known], counts)]
        return ids, sizes


@lru_cache(1)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer for all tasks that a worker process runs, so each profits from the pieces of earlier ones."""
    return PieceTokenizer(path)


def slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(column)
    start = 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        yield start, end, data, offsets[start:end + 1]
        start = end


def pack_block(doc_ids: np.ndarray, counts: np.ndarray, values: np.ndarray) -> list[bytes]:
    """One block of the format from values in document order."""
    lengths = 1 + (values > 0xFF).astype(np.int64) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[:len(values)] = lengths - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1).astype(np.uint8)
    at = np.cumsum(lengths) - lengths
    data = np.zeros(lengths.sum(), np.uint8)
    for k in range(4):
        longer = lengths > k
        data[at[longer] + k] = (values[longer] >> np.uint32(8 * k)) & np.uint32(0xFF)
    return [np.array([len(doc_ids), len(values), len(data)], "<u8").tobytes(), doc_ids.astype("<i8").tobytes(),
            counts.astype("<u8").tobytes(), control.tobytes(), data.tobytes()]


def unpack_blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, counts and values of every block."""
    at = 0
    while at < len(content):
        docs, n, size = map(int, np.frombuffer(content, "<u8", 3, at))
        doc_ids = np.frombuffer(content, "<i8", docs, at + 24)
        counts = np.frombuffer(content, "<u8", docs, at + 24 + 8 * docs).astype(np.int64)
        at += 24 + 16 * docs
        lengths = LENGTHS[np.frombuffer(content, np.uint8, -(-n // 4), at)].ravel()[:n]
        at += -(-n // 4)
        data = np.frombuffer(content, np.uint8, size, at)
        at += size
        place = np.cumsum(lengths) - lengths
        values = data[place].astype(np.uint32)
        for k in range(1, 4):
            longer = np.flatnonzero(lengths > k)
            values[longer] |= data[place[longer] + k].astype(np.uint32) << np.uint32(8 * k)
        yield doc_ids, counts, values


def ids_by_frequency(documents: DataFrame, tokenizer_path: str) -> np.ndarray:
    """All ids that occur in the encoded texts, most frequent first; never more than the vocabulary has."""
    def count(batches):
        tokenizer, total = piece_tokenizer(tokenizer_path), np.zeros(0, np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                found = np.bincount(tokenizer.encode(data, offsets)[0])
                if len(found) > len(total):
                    total, found = found, total
                total[:len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])

    counts = documents.select("text").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranked = counts.toPandas().sort_values(["n", "id"], ascending=[False, True])
    return ranked["id"].to_numpy(np.uint32)


def write_tokens(documents: DataFrame, tokenizer_path: str, folder: str | None = None) -> DataFrame:
    """Encode all texts into files below ``folder``; returns the list of files: ``part, file, documents, ids``.

    The ids by rank lie beside them in ``ranks.u32``, which the reader needs.
    """
    spark = documents.sparkSession
    folder = folder or new_work_dir(spark, "tokens")
    by_rank = ids_by_frequency(documents, tokenizer_path)
    write_file(folder, "ranks.u32", [by_rank.astype("<u4").tobytes()])
    rank_of = np.zeros(int(by_rank.max()) + 1 if len(by_rank) else 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = spark.sparkContext.broadcast(rank_of)

    def write(batches):
        part, tokenizer, done = TaskContext.get().partitionId(), piece_tokenizer(tokenizer_path), [0, 0]

        def blocks(batches):
            for batch in batches:
                doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
                for start, end, data, offsets in slices(batch.column("text")):
                    ids, counts = tokenizer.encode(data, offsets)
                    done[0] += end - start
                    done[1] += len(ids)
                    yield from pack_block(doc_ids[start:end], counts, ranks.value[ids])

        first = next(batches, None)
        if first is not None:
            file = write_file(folder, f"part-{part:06d}.ids", blocks(x for group in ([first], batches) for x in group))
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [file],
                                              "documents": pa.array([done[0]], pa.int64()), "ids": pa.array([done[1]], pa.int64())})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, "part int, file string, documents long, ids long"), "token-files")


def read_tokens(files: DataFrame) -> DataFrame:
    """Read files back: ``doc_id, start, n_tokens, ids``; ids are little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before this one.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))

    def read(batches):
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                by_rank = np.frombuffer(read_file(file.rpartition("/")[0] + "/ranks.u32"), "<u4")
                for doc_ids, counts, values in unpack_blocks(read_file(file)):
                    ends = np.cumsum(counts)
                    ids = pa.Array.from_buffers(pa.large_binary(), len(doc_ids), [
                        None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int64)), pa.py_buffer(by_rank[values].astype("<u4"))])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids), pa.array(start + ends - counts), pa.array(counts), ids.cast(pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
                    start += int(ends[-1])

    return (listed.select("file", "start").repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents, read them back and report place, length and checksum of each."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokens = read_tokens(write_tokens(read_table(spark, data_dir, "documents"), path))
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

"""Finding benchmark items in documents, word for word or slightly edited.

A random walk over the words of a window repeats a word or steps on, as a hash of the
word and the step decides. Walks over two texts a few edits apart fall into step again
soon, so their outputs differ in few places: edit distance becomes Hamming distance.
A few sampled places of the output form a key; windows with equal keys are candidates.
Repeating this with other walks and places brings the chance to find a window to the
target. What is found is then compared in full by edit distance.

Windows have the size of the items, or ``WINDOW`` words for longer ones, which are
covered by a window from each of their words, so edits in one part of an item leave
windows in the others. A window with few edits still shares some words in a row with the
item; walks start at every word of a document whose window does, and only there.

Texts are compared in lower case without ASCII marks. Defined results: null and empty
texts and items without words match nothing; repeated items and rows are reported each;
an empty benchmark or table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sevora.llm.words import PLAIN, Words, distinct, mix, split_words, text_bytes, windows, word_slices
from sevora.sources.tables import read_table

WINDOW = 12
SAMPLES = 4
#: Edited words that still count as the item, as a share of its words.
MOST_EDITS = 0.2
RECALL = 0.99
#: Share of walks in which a window with all edits that ``MOST_EDITS`` allows keeps its key, for the windows hardest to find.
KEPT_KEYS = 0.175
#: Items searched for in one pass; more take more passes, so what is broadcast stays small.
ITEMS_AT_ONCE = 20_000
BITS = 22
SCHEMA = "doc_id long, item_id long, first_word int, end_word int, edits int"


def repetitions(recall: float) -> int:
    """Walks needed to find that share of the items with as many edits as are allowed."""
    return max(1, math.ceil(math.log(1 - recall, 1 - KEPT_KEYS)))


def shared_run(size: int) -> int:
    """Words in a row that a window of ``size`` words keeps, wherever its edits are."""
    edits = math.ceil(size * MOST_EDITS)
    return max(1, math.ceil((size - edits) / (edits + 1)))


def runs_by_word(words: Words, length: int, none: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on, or ``none`` where the text ends before."""
    runs = np.full(len(words.hashes) + WINDOW, none, np.uint64)
    hashes, at = windows(words, length)
    runs[at] = hashes
    return runs


def walk_keys(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int, walk: int) -> np.ndarray:
    """The key of walk number ``walk`` over the window of ``size`` words at each of ``starts``.

    Past its window or its text (``ends``) a walk puts out nothing.
    """
    chosen = np.random.default_rng(1000 * size + walk)
    steps = set(chosen.choice(2 * size, min(SAMPLES, 2 * size), replace=False).tolist())
    coins = mix(hashes ^ mix(np.full(1, 77 + walk, np.uint64)))
    padded, coins = np.append(hashes, np.uint64(0)), np.append(coins, np.uint64(0))
    at, stop, key = starts.copy(), np.minimum(starts + size, ends), np.full(len(starts), walk + 1, np.uint64)
    for step in range(max(steps) + 1):
        here = np.where(at < stop, at, len(hashes))
        if step in steps:
            key = mix(key * np.uint64(31) + padded[here])
        at += ((coins[here] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64)
    return key


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits between ``item`` and any stretch of ``text``, and that stretch."""
    places = np.arange(len(text) + 1)
    cost, begin = np.zeros(len(text) + 1, np.int64), places.copy()
    for word in item:
        change = np.minimum(cost[:-1] + (text != word), cost[1:] + 1)
        from_left = np.where(cost[:-1] + (text != word) <= cost[1:] + 1, begin[:-1], begin[1:])
        change, from_left = np.append(cost[0] + 1, change), np.append(begin[0], from_left)
        # Words left out of the item: the cheapest place to the left plus the way from there.
        best = np.minimum.accumulate((change - places) * (len(text) + 1) + places)
        source = best % (len(text) + 1)
        cost, begin = change[source] + places - source, from_left[source]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


class ItemIndex:
    """Keys of all windows of some items, by window size."""

    def __init__(self, ids: np.ndarray, words: Words, recall: float):
        self.ids, self.hashes, self.firsts = ids, words.hashes, words.firsts
        self.walks = repetitions(recall)
        lengths = np.diff(words.firsts)
        self.runs, self.tables = {}, {}
        for size in sorted(set(np.minimum(lengths[lengths > 0], WINDOW).tolist())):
            item = np.flatnonzero(np.minimum(lengths, WINDOW) == size)
            counts = lengths[item] - size + 1
            owner = np.repeat(item, counts)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = words.firsts[owner] + offset
            by_word = runs_by_word(words, shared_run(size), 0)
            runs = distinct(by_word[:-WINDOW][np.isin(words.rows, item)])
            seen = np.zeros(1 << BITS, bool)
            seen[runs >> np.uint64(64 - BITS)] = True
            self.runs[size] = by_word, runs, seen
            for walk in range(self.walks):
                keys = walk_keys(words.hashes, starts, words.firsts[owner + 1], size, walk)
                order = np.argsort(keys, kind="stable")
                self.tables[size, walk] = keys[order], owner[order].astype(np.int32), offset[order].astype(np.int32)

    def starts(self, words: Words, size: int, by_word: np.ndarray) -> np.ndarray:
        """Every word whose window of ``size`` words shares a run of words (``by_word``) with an item."""
        _, runs, seen = self.runs[size]
        hit = np.flatnonzero(seen[by_word[:-WINDOW] >> np.uint64(64 - BITS)])
        before = np.zeros(len(words.hashes) + 1, np.int64)
        before[hit[np.isin(by_word[hit], runs)] + 1] = 1
        before = before.cumsum()
        first = np.arange(len(words.hashes))
        return np.flatnonzero(before[np.minimum(first + size - shared_run(size) + 1, words.firsts[words.rows + 1])] > before[first])

    def find(self, words: Words) -> list[tuple[int, int, int, int, int]]:
        """``row, item number, first word, end word, edits`` for each item and the best place in each row."""
        pairs = [np.zeros((0, 3), np.int64)]
        runs = {size: runs_by_word(words, shared_run(size), 1) for size in self.runs}
        starts_by_size = {size: self.starts(words, size, runs[size]) for size in self.runs}
        for (size, walk), (keys, owner, offset) in self.tables.items():
            starts = starts_by_size[size]
            if not len(starts):
                continue
            mine = walk_keys(words.hashes, starts, words.firsts[words.rows[starts] + 1], size, walk)
            low, high = np.searchsorted(keys, mine, "left"), np.searchsorted(keys, mine, "right")
            hit, low, counts = np.repeat(np.arange(len(mine)), high - low), np.repeat(low, high - low), high - low
            entry = low + np.arange(len(low)) - np.repeat(np.cumsum(counts) - counts, counts)
            # Equal keys may come from a few common words; the two windows must share a run as well.
            places = np.arange(size - shared_run(size) + 1)
            theirs = self.runs[size][0][(self.firsts[owner[entry]] + offset[entry])[:, None] + places]
            alike, last = np.zeros(len(entry), bool), words.firsts[words.rows[starts[hit]] + 1] - 1
            for place in places:
                alike |= (theirs == runs[size][np.minimum(starts[hit] + place, last)][:, None]).any(1)
            hit, entry = hit[alike], entry[alike]
            pairs.append(np.column_stack([words.rows[starts[hit]], owner[entry], starts[hit] - offset[entry]]))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item, start in pairs.tolist():
            target = self.hashes[self.firsts[item]:self.firsts[item + 1]]
            allowed = int(len(target) * MOST_EDITS)
            if best.get((row, item), (allowed + 1,))[0] == 0:
                continue
            low = max(words.firsts[row], start - allowed)
            text = words.hashes[low:min(words.firsts[row + 1], start + len(target) + allowed)]
            if np.isin(target, text).sum() < len(target) - allowed:
                continue  # each word that is missing costs an edit
            edits, begin, end = edit_distance(target, text)
            if edits <= allowed and edits < best.get((row, item), (allowed + 1,))[0]:
                first = int(low - words.firsts[row])
                best[row, item] = edits, first + begin, first + end
        return [(row, item, begin, end, edits) for (row, item), (edits, begin, end) in best.items()]


def find_items(documents: DataFrame, benchmark: DataFrame, recall: float = RECALL) -> DataFrame:
    """Every benchmark item (``item_id, text``) in every document, at the place with the fewest edits."""
    spark = documents.sparkSession
    matches = spark.createDataFrame([], SCHEMA)
    items = benchmark.select("item_id", "text").toLocalIterator(prefetchPartitions=False)
    while batch := [row for _, row in zip(range(ITEMS_AT_ONCE), items)]:
        words = split_words(*text_bytes(pa.array([row["text"] for row in batch], pa.string())), PLAIN)
        index = spark.sparkContext.broadcast((np.array([row["item_id"] for row in batch], object), words, recall))

        def search(batches, index=index):
            items = ItemIndex(*index.value)
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                for start, _, words in word_slices(batch.column("text"), PLAIN):
                    if found := items.find(words):
                        rows, numbers, begins, ends, edits = zip(*found)
                        yield pa.RecordBatch.from_arrays([
                            pa.array([ids[start + r] for r in rows], pa.int64()), pa.array([items.ids[i] for i in numbers], pa.int64()),
                            *(pa.array(x, pa.int32()) for x in (begins, ends, edits))], ["doc_id", "item_id", "first_word", "end_word", "edits"])

        matches = matches.union(documents.select("doc_id", "text").mapInArrow(search, SCHEMA))
    return matches


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All places where documents hold a benchmark item."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

"""Finding stretches of a text that repeat the same words over and over.

A run is a longest stretch in which words a period apart are equal. Its last two periods
form a square that the next word breaks, so in the text's suffix array both halves begin
suffixes that agree in exactly one period: they lie in one interval of the LCP array whose
depth is the period, but in different children of it. For each interval it is therefore
enough to look at the suffixes outside its largest child, and to ask the inverse suffix
array whether the suffix one depth before or behind lies in the interval too. A square
found is turned to the left, word by word, as long as it stays one; all its turns make
the run. No tree is built.

Texts are worked on where they lie, many at once. Those without a repeated stretch as long
as every run implies have no run and skip the suffix array. For the others it takes about
200 bytes a word, so a single text has to fit in a task.

Defined results: a null or empty text has no words and no runs; equal rows and rows without
an id are kept; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevora.llm.words import Words, gather, joined, mix, windows, word_slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_array(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of all rows in order, each suffix's place there, and the words it shares with the one before.

    Ranks of stretches of 1, 2, 4, … words are found from those of half the length.
    """
    n, own = len(words), np.unique(words, return_inverse=True)[1]
    rank = np.unique(rows * n + own, return_inverse=True)[1]
    levels = [rank.astype(np.int32)]
    while rank.max() < n - 1:
        size = 1 << len(levels) - 1
        behind = np.zeros(n, np.int64)
        behind[:-size] = np.where(rows[size:] == rows[:-size], rank[size:] + 1, 0)
        rank = np.unique(rank * (n + 1) + behind, return_inverse=True)[1]
        levels.append(rank.astype(np.int32))
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    shared, a, b = np.zeros(n, np.int64), order[:-1].copy(), order[1:].copy()
    for k in reversed(range(len(levels))):
        inside = np.maximum(a, b) < n
        same = np.zeros(n - 1, bool)
        same[inside] = levels[k][a[inside]] == levels[k][b[inside]]
        step = same.astype(np.int64) << k
        a, b = a + step, b + step
        shared[1:] += step
    return order, rank, shared


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """The nearest position before each that holds a smaller value, or the first position."""
    found = np.arange(-1, len(values) - 1)
    found[0] = 0
    open_ = np.arange(1, len(values))
    while len(open_):
        # All between a position and what it points to are no smaller, so it may follow that pointer too.
        open_ = open_[(found[open_] > 0) & (values[found[open_]] >= values[open_])]
        found[open_] = found[found[open_]]
    return found


def broken_squares(order: np.ndarray, place: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all squares ``xx`` that another word than the first of ``x`` follows."""
    n = len(order)
    depth = np.concatenate([[-1], shared[1:], [-1]])
    left = previous_smaller(depth)[:n]
    right = n - previous_smaller(depth[::-1])[::-1][:n]
    at = np.flatnonzero(depth[:n] > 0)
    # Places of equal depth in the same interval part its children.
    at = at[np.argsort(left[at] * (n + 1) + right[at], kind="stable")]
    first, last = left[at], right[at]
    new = np.concatenate([[True], (first[1:] != first[:-1]) | (last[1:] != last[:-1])])[:len(at)]
    opening = np.flatnonzero(new)
    # One child ends at each parting place; one more begins at the last of them.
    begins = np.where(new, first, np.concatenate([[0], at[:-1]])[:len(at)])
    final = np.concatenate([opening[1:], [len(at)]])[:len(opening)] - 1
    begins, ends = np.concatenate([begins, at[final]]), np.concatenate([at, last[final]])
    interval = np.concatenate([np.cumsum(new) - 1, np.arange(len(opening))])
    sizes = ends - begins
    by_size = np.lexsort((sizes, interval))
    largest = by_size[np.flatnonzero(np.append(np.diff(interval[by_size]) > 0, True))] if len(by_size) else by_size
    small = np.ones(len(sizes), bool)
    small[largest] = False
    sizes, begins, ends, interval = sizes[small], begins[small], ends[small], interval[small]
    suffix = order[gather(begins, sizes)]
    begins, ends, interval = (np.repeat(x, sizes) for x in (begins, ends, interval))
    lowest, beyond, period = first[opening][interval], last[opening][interval], depth[at[opening]][interval]
    starts, periods = [], []
    for other, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
        inside = (other >= 0) & (other < n)
        there = place[np.where(inside, other, 0)]
        found = inside & (there >= lowest) & (there < beyond) & ((there < begins) | (there >= ends))
        starts.append(start[found])
        periods.append(period[found])
    return np.concatenate(starts), np.concatenate(periods)


def turn_left(words: np.ndarray, first: int, start: int, period: int) -> int:
    """Where the run begins that a square is part of; its row begins at ``first``."""
    size = 8
    while start > first:
        low = max(first, start - size)
        differ = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, size = low, 2 * size
    return start


def runs_of(words: Words, least_words: int, least_periods: int) -> np.ndarray:
    """``row, start, length, period`` of every run, in this order; starts count from the row's first word."""
    shared = min(max(least_words - p, (least_periods - 1) * p) for p in range(1, least_words + 1))
    hashes, at = windows(words, shared)
    keys = hashes ^ mix(words.rows[at].astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros((0, 4), np.int64)
    repeated = np.zeros(len(words.firsts) - 1, bool)
    repeated[words.rows[at[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]]] = True
    chosen = np.flatnonzero(repeated[words.rows])
    own, rows = words.hashes[chosen], words.rows[chosen]
    order, place, common = suffix_array(own, rows)
    starts, periods = broken_squares(order, place, common)
    firsts = np.searchsorted(rows, rows)
    # A run goes on so far to the left of its last square; a few looks there rule out most squares.
    more = np.maximum(least_words - 2 * periods, (least_periods - 2) * periods).clip(0)
    likely = starts - more >= firsts[starts]
    starts, periods, more = starts[likely], periods[likely], more[likely]
    likely = np.ones(len(starts), bool)
    for back in (np.minimum(more, 1), more // 2, more):
        likely &= own[starts - back] == own[starts - back + periods]
    starts, periods = starts[likely], periods[likely]
    found, by_end = {}, {}
    for start, period in sorted(set(zip(starts.tolist(), periods.tolist())), key=lambda x: x[1]):
        first, end = int(firsts[start]), start + 2 * period
        # A run also repeats with multiples of its smallest period.
        if any(period % p == 0 and begin <= start for p, begin in by_end.get(end, ())):
            continue
        begin = turn_left(own, first, start, period)
        if end - begin >= max(least_words, least_periods * period):
            by_end.setdefault(end, []).append((period, begin))
            found.setdefault((int(rows[begin]), begin - first, end - begin), period)
    return np.array(sorted((*run, period) for run, period in found.items()), np.int64).reshape(-1, 4)


def find_runs(documents: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Runs of at least so many words and periods: ``doc_id, n_words, runs, collapsed``.

    ``collapsed`` is the text with only the first period of each run, its words joined by blanks.
    """
    def find(batches):
        for batch in batches:
            for first, end, words in word_slices(batch.column("text")):
                runs = runs_of(words, least_words, least_periods)
                row, start, length, period = runs.T
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, words.firsts[row] + start + period, 1)
                np.add.at(change, words.firsts[row] + start + length, -1)
                runs = runs[np.lexsort((period, start, row))]
                edges = np.searchsorted(runs[:, 0], np.arange(end - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], pa.array(np.diff(words.firsts).astype(np.int64)),
                     pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in runs.T[1:]], fields=list(RUNS.value_type))),
                     joined(words, np.cumsum(change)[:-1] == 0)], ["doc_id", "n_words", "runs", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def most_periods(runs: str = "runs") -> Column:
    """The run that repeats most often, compared exactly; the first one of equals."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_digests(documents: DataFrame) -> DataFrame:
    """For each document its number of runs, the one that repeats most often, and checksums of all runs and of the collapsed text."""
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = find_runs(documents).withColumn("most", most_periods())
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))

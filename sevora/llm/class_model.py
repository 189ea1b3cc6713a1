"""Scoring texts with a class-based bigram model.

Words belong to classes. A word's chance is that of its class after the class of the
word before, times that of the word within its class. The classes are found by
exchange: each word moves to the class where the class bigrams of the training texts
become most likely. The most frequent words begin in classes of their own; all others
begin together, and words seen too rarely to be placed by their neighbours stay there.

Each word's neighbours are counted once and kept together in shards. A pass counts the
pairs of classes, then places the words of every shard by the classes next to them: very
frequent words one after the other, as each changes the counts that it is judged by, all
others at once. Classes stand in a table of fixed size in which words are found by hash,
so no list of words leaves the shards; in a corpus with far more words than the table has
places, rare words share the class of another. Every count covers all training texts. Word
counts reach the texts to be scored without a row for each word, see ``recurrence``.

Words are lower-cased runs of non-blanks; an end follows each text and comes before its
first word. Defined results: a null or empty text is an end alone; without training
texts every word is unknown; repeated rows count each time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.llm.language import held_out
from sevora.llm.recurrence import block_count, from_planes, numbers_from_planes, numbers_to_planes, to_planes, with_recurrence
from sevora.llm.tables import materialize, use_small_batches
from sevora.llm.words import LOWER, word_slices
from sevora.sources.tables import read_table

CLASSES = 48
#: Class of the end alone, and of all words not placed.
END_CLASS, REST = 0, CLASSES - 1
#: Words seen at least so often are placed by their neighbours.
LEAST_COUNT = 5
#: Words with this share of all words are placed one by one; there are never more than its inverse.
FREQUENT = 1 / 20000
PASSES = 5
#: Weight, in observations, of a class's overall share in its chance after another class.
PRIOR = 5.0
#: Stands for pairs of classes not seen while words are placed.
UNSEEN = 0.01
END = np.uint64(1)
#: Places of the class table, one byte each.
PLACE_BITS = 24
#: Neighbours that a task gathers before it counts and sends them; 8 bytes each.
NEIGHBOURS_AT_ONCE = 1 << 20


def token_slices(column: pa.ChunkedArray):
    """``first row, end row, hashes, ends``: all words of a run of texts with ``END`` behind each text."""
    for start, end, words in word_slices(column, LOWER):
        yield start, end, np.insert(words.hashes, words.firsts[1:], END), words.firsts[1:] + np.arange(end - start)


def sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of the values of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(keys) else values


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and how often it occurs in ``texts``."""
    def count(batches):
        for batch in batches:
            for _, _, hashes, _ in token_slices(batch.column(0)):
                words, n = sum_by(hashes, np.ones(len(hashes), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def places(hashes: np.ndarray) -> np.ndarray:
    """Where the class table has each word; the first place is the end's own."""
    return np.where(hashes == END, np.uint64(0), np.maximum(hashes >> np.uint64(64 - PLACE_BITS), np.uint64(1)))


def place_words(left: np.ndarray, right: np.ndarray, own: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """One exchange pass over some words; ``left`` and ``right`` count the classes before and behind each."""
    pairs, own = pairs.astype(np.float64).copy(), own.copy()
    f = lambda x: x * np.log(np.maximum(x, 1))
    for word in range(len(own)):
        before, behind, n, old = left[word], right[word], right[word].sum(), own[word]
        if not n:
            continue
        pairs[old] = np.maximum(pairs[old] - behind, 0)
        pairs[:, old] = np.maximum(pairs[:, old] - before, 0)
        out, into = pairs.sum(1), pairs.sum(0)
        # Only classes next to the word change anything.
        to, since = behind.nonzero()[0], before.nonzero()[0]
        columns, rows = pairs[:, to], pairs[since]
        sums = f(np.stack([out, out + n, into, into + n]))
        gain = ((f(columns + behind[to]) - f(columns)).sum(1) + (f(rows + before[since, None]) - f(rows)).sum(0)
                + sums[0] - sums[1] + sums[2] - sums[3])
        gain[END_CLASS] = -np.inf
        own[word] = gain.argmax()
        pairs[own[word]] += behind
        pairs[:, own[word]] += before
    return own


def place_rare_words(left: np.ndarray, right: np.ndarray, own: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The class in which each word's neighbours are most likely, while the chances of classes stay as they are."""
    pairs = pairs + UNSEEN
    logs = np.log(pairs)
    fit = right @ logs.T + left @ logs - right.sum(1, keepdims=True) * np.log(pairs.sum(1) * pairs.sum(0))
    fit[:, END_CLASS] = -np.inf
    best = fit.argmax(1)
    rows = np.arange(len(own))
    return np.where(fit[rows, best] > fit[rows, own], best, own)


def neighbour_counts(texts: DataFrame) -> DataFrame:
    """All words' neighbours, one row for each ``shard`` of the class table: ``keys`` in order, and how often each occurs (``n``).

    A key holds the word's place, a bit for neighbours that stand before it, and the neighbour's place.
    """
    shards = 2 * block_count(texts)
    before, word_shift, width = np.uint64(1 << PLACE_BITS), np.uint64(PLACE_BITS + 1), (2 * PLACE_BITS + 8) // 8

    def send(neighbours: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(neighbours), return_counts=True)
        shard = (keys >> word_shift) % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        found, first = np.unique(shard[order], return_index=True)
        return pa.RecordBatch.from_pydict({
            "shard": pa.array(found.astype(np.int32)), "keys": pa.array([to_planes(x, width) for x in np.split(keys[order], first[1:])], pa.binary()),
            "n": pa.array([numbers_to_planes(x) for x in np.split(n[order], first[1:])], pa.binary())})

    def pair_up(batches):
        held = []
        for batch in batches:
            for _, _, hashes, _ in token_slices(batch.column(0)):
                # A run of texts begins behind an end.
                words = np.concatenate([np.zeros(1, np.uint64), places(hashes)])
                held += [words[:-1] << word_shift | words[1:], words[1:] << word_shift | before | words[:-1]]
                if sum(map(len, held)) > NEIGHBOURS_AT_ONCE:
                    yield send(held)
                    held = []
        if held:
            yield send(held)

    def merge(table: pa.Table) -> pa.Table:
        keys, n = sum_by(np.concatenate([from_planes(x.as_py(), width) for x in table.column("keys")]),
                         np.concatenate([numbers_from_planes(x.as_py()) for x in table.column("n")]).astype(np.int64))
        return pa.table({"shard": table.column("shard")[:1], "keys": pa.array([to_planes(keys, width)], pa.binary()),
                         "n": pa.array([numbers_to_planes(n)], pa.binary())})

    schema = "shard int, keys binary, n binary"
    return texts.select("text").mapInArrow(pair_up, schema).groupBy("shard").applyInArrow(merge, schema)


def neighbour_classes(batches, classes: np.ndarray):
    """For each shard the places of its words, and how often each class stands before and behind each of them."""
    width = (2 * PLACE_BITS + 8) // 8
    for batch in batches:
        for keys, n in zip(batch.column("keys"), batch.column("n")):
            keys = from_planes(keys.as_py(), width)
            word = keys >> np.uint64(PLACE_BITS + 1)
            new = np.concatenate([[True], word[1:] != word[:-1]])
            kind = classes[keys & np.uint64((1 << PLACE_BITS) - 1)] + CLASSES * (keys >> np.uint64(PLACE_BITS) & np.uint64(1)).astype(np.int64)
            words = word[new]
            sums = np.bincount((np.cumsum(new) - 1) * (2 * CLASSES) + kind, numbers_from_planes(n.as_py()), len(words) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            yield words, sums[:, CLASSES:], sums[:, :CLASSES]


def count_class_pairs(neighbours: DataFrame, classes) -> np.ndarray:
    """How often each class follows each, for the broadcast class table."""
    def count(batches):
        pairs = np.zeros((CLASSES, CLASSES))
        for words, _, behind in neighbour_classes(batches, classes.value):
            np.add.at(pairs, classes.value[words], behind)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES ** 2)), pa.array(pairs.ravel())], ["pair", "n"])

    found = neighbours.select("keys", "n").mapInArrow(count, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(CLASSES ** 2)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(CLASSES, CLASSES)


def find_classes(texts: DataFrame, counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The class table and the counts of class pairs."""
    context = texts.sparkSession.sparkContext
    neighbours = materialize(neighbour_counts(texts), "neighbours")
    classes = np.full(1 << PLACE_BITS, REST, np.uint8)
    top = counts.where(F.col("word") != int(END)).orderBy(F.desc("n"), "word").limit(CLASSES - 2).toArrow()["word"].to_numpy()
    classes[places(top.view(np.uint64))] = np.arange(1, len(top) + 1)
    classes[0] = END_CLASS
    for turn in range(PASSES + 1):
        current = context.broadcast(classes)
        pairs = count_class_pairs(neighbours, current)
        if turn == PASSES:
            return classes, pairs
        often = pairs.sum() * FREQUENT

        def place(batches):
            for words, before, behind in neighbour_classes(batches, current.value):
                n, own = behind.sum(1), current.value[words]
                frequent, rare = (n >= often) & (words > 0), (n >= LEAST_COUNT) & (n < often) & (words > 0)
                own[rare] = place_rare_words(before[rare], behind[rare], own[rare], pairs)
                own[frequent] = place_words(before[frequent], behind[frequent], own[frequent], pairs)
                moved = own != current.value[words]
                yield pa.RecordBatch.from_pydict({"words": pa.array([words[moved].astype("<u4").tobytes()], pa.binary()),
                                                  "classes": pa.array([own[moved].tobytes()], pa.binary())})

        classes = classes.copy()
        for row in neighbours.select("keys", "n").mapInArrow(place, "words binary, classes binary").toLocalIterator():
            classes[np.frombuffer(row["words"], "<u4")] = np.frombuffer(row["classes"], np.uint8)
        current.unpersist()


def score_texts(documents: DataFrame, training: str = "not held_out") -> DataFrame:
    """Log10 chances of all texts, learned from those that fulfil the SQL condition ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score`` (single words, one added to
    each count) and ``score`` (classes).
    """
    use_small_batches(documents.sparkSession)
    texts = documents.where(training)
    counts = materialize(count_words(texts), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    classes, pairs = find_classes(texts, counts)
    placed = documents.sparkSession.sparkContext.broadcast(classes)

    def count_kinds(batches):
        sizes = np.zeros(CLASSES, np.int64)
        for batch in batches:
            sizes += np.bincount(placed.value[places(batch.column(0).to_numpy().view(np.uint64))], minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(sizes)], ["class", "n"])

    size, mass = np.zeros(CLASSES, np.int64), pairs.sum(0)
    for row in counts.select("word").mapInArrow(count_kinds, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).collect():
        size[row["class"]] = row["n"]
    size[REST] += 1  # one kind more for all unknown words
    share = (pairs.sum(0) + 1) / (pairs.sum() + CLASSES)
    chance = (pairs + PRIOR * share) / (pairs.sum(1, keepdims=True) + PRIOR)
    # The class's own total under each word's count belongs to the class, so it is added here.
    step = np.log10(chance) - np.log10(np.maximum(mass + size, 1))
    blocks = 2 * block_count(documents)  # beside the texts, a task holds the class table
    blocked = (documents.select("doc_id", "text", F.expr(training).alias("_train"))
               .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")))

    def items(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        train, words, numbers = table.column("_train").to_numpy(), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for start, end, hashes, ends in token_slices(table.column("text")):
            learned = np.repeat(train[start:end], np.diff(ends, prepend=-1))
            for x, n in zip(sum_by(hashes, learned.astype(np.int64)), (words, numbers)):
                n.append(x)
        return sum_by(np.concatenate(words), np.concatenate(numbers))

    def totals(hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        words, sums = sum_by(hashes, numbers.astype(np.int64))
        return sums[np.searchsorted(words, hashes)]

    def finish(table: pa.Table, hashes: np.ndarray, counts: np.ndarray) -> pa.Table:
        kinds, logs, columns = placed.value[places(hashes)], np.log10(counts + 1.0), []
        for _, _, words, ends in token_slices(table.column("text")):
            at = np.searchsorted(hashes, words)
            kind, firsts = kinds[at], np.concatenate([[0], ends[:-1] + 1])
            moves = step[np.concatenate([[END_CLASS], kind[:-1]]), kind]
            columns.append([np.diff(ends, prepend=-1), *(np.add.reduceat(x, firsts) for x in ((counts[at] > 0).astype(np.int64), logs[at], moves))])
        return pa.table([table.column("doc_id"), *map(np.concatenate, zip(*columns))], ["doc_id", "n_tokens", "n_known", "logs", "moves"])

    found = with_recurrence(blocked, blocks, items, 8, totals, finish, "doc_id long, n_tokens long, n_known long, logs double, moves double")
    return found.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1)))).alias("base_score"),
                        (F.col("logs") + F.col("moves")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them is kept from training."""
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(7))
    scores = score_texts(documents)
    return scores.select("doc_id", held_out(7).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")

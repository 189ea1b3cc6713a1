"""Finding word pairs and triples that stand together more often than their parts would.

The texts of each language are cut into shards, and each shard gets an FM-index over the
numbers of its words: the Burrows-Wheeler transform of the text, in which the suffixes that
begin with a phrase lie in one interval. The transform names the word to the left of each
suffix, its inverse mapping the one to the right, so an interval is extended at either end
without the text. Suffixes are sorted by two words, which is as deep as phrases of three
need. Each index lists its phrases with their counts; sums over all shards are exact.

Phrases grow only from parts that are frequent everywhere: frequent words, and places of a
hash table where frequent pairs can be, are marked in bit tables of fixed size, which go to
all workers. A phrase marked by chance is counted in vain, none is missed; a corpus that
fills the tables is counted more slowly but as exactly.

Words are lower-cased runs between blanks and marks, and phrases do not cross marks or
lines. Defined results: a null or empty text has no words; texts without a language are
``und``; repeated rows count each time; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevora.llm.recurrence import numbers_from_planes, numbers_to_planes
from sevora.llm.tables import materialize, use_small_batches
from sevora.llm.words import BASE, LOWER, Words, gather, mix, split_words, text_bytes
from sevora.sources.tables import read_table

LEAST_COUNT = 10
BEST = 2000
#: Share of a phrase's occurrences within a longer phrase that makes it a mere part of that.
PART_PERCENT = 50
SHARD_BYTES = 2 << 20
#: Bits of the table that marks frequent parts: 16 MB.
MARK_BITS = 1 << 27
#: Lower case, with a line end for each mark that parts phrases.
PHRASE_BYTES = LOWER.copy()
PHRASE_BYTES[np.frombuffer(b".,;:!?", np.uint8)] = 0x0A
UNKNOWN = "und"


def numbered_text(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text as word numbers from 1, with 0 between phrases; each word's hash and one place where it stands."""
    codes, first, own = np.unique(words.hashes, return_index=True, return_inverse=True)
    breaks = np.concatenate([[0], np.cumsum((words.data >= 0x0A) & (words.data <= 0x0D))])[words.starts]
    parted = np.flatnonzero((np.diff(breaks) > 0) | (np.diff(words.rows) > 0)) + 1
    return np.concatenate([np.insert(own + 1, parted, 0), [0]]), codes, first


def transform(text: np.ndarray) -> np.ndarray:
    """The word before each suffix of ``text``, suffixes sorted by their first two words."""
    behind = np.append(text[1:], text[:1])
    return np.roll(text, 1)[np.argsort(text * (int(text.max()) + 1) + behind, kind="stable")]


def phrase_intervals(before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """From a transform: first, second and third word of each suffix in order, and where the next suffix is.

    Equal phrases stand together, so the length of a stretch is a phrase's count.
    """
    following = np.argsort(before, kind="stable").astype(np.int32)
    first = before[following]
    second = first[following]
    return first, second, second[following], following


def stretches(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of rows that are equal in all columns begins, and how long it is."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    begins = np.flatnonzero(new)
    return begins, np.diff(np.append(begins, len(new)))


def pair_keys(codes: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two words, given by number."""
    return mix(codes[first - 1] * np.uint64(BASE) + codes[second - 1])


def marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys % np.uint64(8 * len(marks))
    return (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def mark_table(places: DataFrame) -> np.ndarray:
    """A bit table with every ``place`` set; ``MARK_BITS`` bits, however many there are."""
    place = F.col("place") + 1
    rows = (places.groupBy(F.bitmap_bucket_number(place).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow())
    marks = np.zeros(MARK_BITS // 8, np.uint8)
    for part, bits in zip(rows.column("part").to_pylist(), rows.column("bits")):
        content = np.frombuffer(bits.as_buffer(), np.uint8)
        marks[(part - 1) * len(content):part * len(content)] = content
    return marks


def index_shards(documents: DataFrame) -> DataFrame:
    """An FM-index for each shard: ``lang, total, words, before``; ``words`` lists each word with its hash and count."""
    most = SHARD_BYTES

    def index(batches):
        for batch in batches:
            for lang in batch.column("lang").unique():
                data, offsets = text_bytes(batch.filter(compute.equal(batch.column("lang"), lang)).column("text"))
                start = 0
                while start < len(offsets) - 1:
                    end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
                    words = split_words(data, offsets[start:end + 1], PHRASE_BYTES)
                    start = end
                    if not len(words.hashes):
                        continue
                    text, codes, first = numbered_text(words)
                    sizes = (words.ends - words.starts)[first]
                    names = pa.Array.from_buffers(pa.large_string(), len(first), [
                        None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)),
                        pa.py_buffer(words.data[gather(words.starts[first], sizes)])]).cast(pa.string())
                    listed = pa.StructArray.from_arrays([names, pa.array(codes.view(np.int64)), pa.array(np.bincount(text)[1:])], ["word", "code", "n"])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()]), pa.array([len(words.hashes)], pa.int64()),
                         pa.ListArray.from_arrays(pa.array([0, len(first)], pa.int32()), listed),
                         pa.array([numbers_to_planes(transform(text))], pa.binary())], ["lang", "total", "words", "before"])

    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text is not null")
    return texts.mapInArrow(index, "lang string, total long, words array<struct<word: string, code: long, n: long>>, before binary")


def indexes(batches):
    """``lang, hashes of its words, transform`` of each shard."""
    for batch in batches:
        for k in range(len(batch)):
            codes = batch.column("codes")[k].values.to_numpy(zero_copy_only=False).view(np.uint64)
            yield batch.column("lang")[k].as_py(), codes, numbers_from_planes(batch.column("before")[k].as_py()).view(np.int32)


def count_phrases(shards: DataFrame, frequent_words: DataFrame, least_count: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases of two and three words (by hash) that occur so often."""
    spark, shards = shards.sparkSession, shards.select("lang", F.col("words.code").alias("codes"), "before")
    words = spark.sparkContext.broadcast(mark_table(frequent_words.select(F.col("code").bitwiseAND(F.lit(MARK_BITS - 1)).alias("place"))))
    places = np.uint64(MARK_BITS)

    def pairs(batches):
        for _, codes, before in indexes(batches):
            first, second, _, _ = phrase_intervals(before)
            at, n = stretches(first, second)
            usable = np.concatenate([[False], marked(words.value, codes)])
            kept = usable[first[at]] & usable[second[at]]
            at, n = at[kept], n[kept]
            place = pair_keys(codes, first[at], second[at]) % places
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(n)], ["place", "n"])

    frequent_pairs = shards.mapInArrow(pairs, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    known = spark.sparkContext.broadcast(mark_table(frequent_pairs))

    def phrases(batches):
        for lang, codes, before in indexes(batches):
            first, second, third, following = phrase_intervals(before)
            at, n = stretches(first, second)
            both = np.flatnonzero((first[at] > 0) & (second[at] > 0))
            both = both[marked(known.value, pair_keys(codes, first[at[both]], second[at[both]]))]
            frequent = np.zeros(len(at), bool)
            frequent[both] = True
            frequent = np.repeat(frequent, n)
            # A triple needs a frequent pair at either end.
            triple, times = stretches(first, second, third)
            kept = frequent[triple] & frequent[following[triple]]
            triple, times = triple[kept], times[kept]
            name = lambda column, rows: pa.array(codes[column[rows] - 1].view(np.int64))
            for rows, counts, last in ((at[both], n[both], None), (triple, times, third)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(rows), pa.string()), name(first, rows), name(second, rows),
                     pa.nulls(len(rows), pa.int64()) if last is None else name(last, rows), pa.array(counts)], ["lang", "a", "b", "c", "n"])

    return (shards.mapInArrow(phrases, "lang string, a long, b long, c long, n long")
            .groupBy("lang", "a", "b", "c").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
            .select("lang", F.expr("if(c is null, array(a, b), array(a, b, c))").alias("phrase"), "n"))


def collocations(documents: DataFrame, least_count: int = LEAST_COUNT, best: int = BEST, part_percent: int = PART_PERCENT) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut where ``a * a / (l * r)`` is smallest, ``l`` and ``r``
    being the counts of its two parts; that ratio in millionths is its score. ``n`` counts
    all words of the language. Phrases that mostly occur within a longer one are left out.
    """
    use_small_batches(documents.sparkSession)
    shards = materialize(index_shards(documents), "phrase-indexes")
    words = materialize(shards.select("lang", F.inline("words")).groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))
                        .where(F.col("n") >= least_count), "frequent-words")
    phrases = materialize(count_phrases(shards, words, least_count), "phrases")

    counts = phrases.unionByName(words.select("lang", F.array("code").alias("phrase"), "n"))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.withColumn("head", F.expr("slice(phrase, 1, k)")).withColumn("rest", F.expr("slice(phrase, k + 1, size(phrase) - k)"))
    for part, count in (("head", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    exact = "cast({} as decimal(19, 0))"
    score = F.expr(f"({exact.format('a')} * {exact.format('a')} * 1000000) div ({exact.format('l')} * {exact.format('r')})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # The most frequent longer phrase around each shorter one.
    around = (phrases.where("size(phrase) = 3").select("lang", F.explode(F.expr("array(slice(phrase, 1, 2), slice(phrase, 2, 2))")).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    whole = scored.join(around, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {part_percent} * a"))

    # Names decide between equals only, so they are looked up for those that can be among the best.
    order = [F.desc("cut.score"), F.desc("a")]
    leading = whole.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    named = (leading.select("lang", "phrase", "a", "cut", F.posexplode("phrase").alias("pos", "code")).join(words.drop("n"), ["lang", "code"])
             .groupBy("lang", "phrase", "a", "cut").agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("words"))
             .withColumn("phrase", F.array_join("words.word", " ")))
    totals = shards.groupBy("lang").agg(F.sum("total").alias("n"))
    return (named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).where(F.col("rank") <= best)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(read_table(spark, data_dir, "documents")).withColumn("rank", F.col("rank").cast("long"))

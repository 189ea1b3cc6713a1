"""Exact groups of documents whose word shingles overlap.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least ``PERCENT`` hundredths; linked documents form components.

* How many blocks of documents hold a shingle gives one order for all sets, rarest
  first. A set that shares fewer shingles with any other than the similarity needs has
  no partner. Of the others, only the rarest few are listed: two similar sets always
  have one of those in common. Each list carries sizes and places, so pairs that can't
  reach the similarity are skipped without reading their sets.
* Very similar sets have nearly the same answers. A few leaders of each list are
  compared with its members first; what they link needs no comparison among itself. The
  pairs left, between sets not yet connected, are then all checked, so no link between
  components is lost however large a group of copies is. Short lists give these pairs as
  rows. Long lists are cut into blocks, and a task compares two blocks and returns links alone.

Equal sets count once throughout. Defined results: a document of fewer than five words
has its whole sequence as one shingle; without words its set is empty and it is linked
with nothing; a row without an id never names its component; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.llm.recurrence import block_count, from_planes, to_planes, with_recurrence
from sevora.llm.tables import materialize
from sevora.llm.words import BASE, LOWER, distinct, gather, mix, windows, word_slices
from sevora.sources.tables import read_table

SHINGLE_WORDS = 5
HASH_BYTES = 6
PERCENT = 75
#: Rounds in which leaders are compared before all remaining pairs are.
LEADER_ROUNDS = 3
#: Sets in a list up to which its pairs are rows; each set is then in fewer pairs than this.
SHORT_LIST = 32
#: Shingles of the sets in one block of a longer list.
BLOCK_SHINGLES = 1 << 20
SET_SCHEMA = "doc_id long, n_shingles long, key long, rare array<long>, shingles binary"


def shingle_sets(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingles, and where each text's begin; within a text in ascending order."""
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, end, words in word_slices(column, fold=LOWER):
        found, at = windows(words, SHINGLE_WORDS)
        counts = np.diff(words.firsts)
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
        whole = [mix(np.array([sum(int(h) * pow(BASE, k + 7, 1 << 64) for k, h in enumerate(
            words.hashes[words.firsts[r]:words.firsts[r + 1]])) % (1 << 64)], np.uint64))[0] for r in short]
        hashes += [found, np.array(whole, np.uint64)]
        rows += [start + words.rows[at], start + short]
    hashes, rows = np.concatenate(hashes) >> np.uint64(64 - 8 * HASH_BYTES), np.concatenate(rows)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])[:len(hashes)]
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(column) + 1))


def candidate_sets(documents: DataFrame) -> DataFrame:
    """Every document with the size and a fingerprint (``key``) of its set.

    ``rare`` and ``shingles`` are filled for sets that may have a partner, once for equal
    sets of a block: the shingles to look partners up by, and the whole set.
    """
    blocks = block_count(documents)
    blocked = documents.select("doc_id", "text").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    def items(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes = distinct(shingle_sets(table.column("text"))[0])
        return hashes, np.zeros(len(hashes), np.uint32)

    def spread(hashes: np.ndarray, _: np.ndarray) -> np.ndarray:
        order = np.argsort(hashes)
        new = np.concatenate([[True], np.diff(hashes[order]) != 0])[:len(hashes)]
        counts = np.diff(np.append(np.flatnonzero(new), len(hashes)))
        found = np.zeros(len(hashes), np.int64)
        found[order] = np.repeat(counts, counts)
        return found

    def finish(table: pa.Table, hashes: np.ndarray, spread: np.ndarray) -> pa.Table:
        shingles, firsts = shingle_sets(table.column("text"))
        order = np.argsort(shingles)
        new = np.concatenate([[True], np.diff(shingles[order]) != 0])[:len(shingles)]
        node = np.zeros(len(shingles), np.int64)
        node[order] = np.cumsum(new) - 1
        here = np.bincount(node)
        level, shared = spread[node], (spread[node] > 1) | (here[node] > 1)
        sizes = np.diff(firsts)
        common = np.diff(np.concatenate([[0], np.cumsum(shared)])[firsts])
        keys = np.add.reduceat(mix(shingles + np.uint64(1)), firsts[:-1][sizes > 0]) if len(shingles) else np.zeros(0, np.uint64)
        key = np.zeros(len(sizes), np.uint64)
        key[sizes > 0] = keys
        key[sizes == 0] = mix(table.column("doc_id").fill_null(0).to_numpy()[sizes == 0].astype(np.uint64))
        tokens, sets, sent = [], [], set()
        for row in range(len(sizes)):
            n = int(sizes[row])
            least = -(-n * PERCENT // 100)
            if not n or common[row] < least or int(key[row]) in sent:
                tokens.append(None)
                sets.append(None)
                continue
            sent.add(int(key[row]))
            at = slice(firsts[row], firsts[row + 1])
            mine = shingles[at]
            rare = np.lexsort((mine, level[at]))[:n - least + 1]
            rare = rare[shared[at][rare]]
            tokens.append(mine[rare].astype(np.int64).tolist())
            sets.append(to_planes(mine, HASH_BYTES))
        return pa.table({"doc_id": table.column("doc_id"), "n_shingles": pa.array(sizes.astype(np.int64)), "key": pa.array(key.astype(np.int64)),
                         "rare": pa.array(tokens, pa.list_(pa.int64())), "shingles": pa.array(sets, pa.binary())})

    return with_recurrence(blocked, blocks, items, HASH_BYTES, spread, finish, SET_SCHEMA)


def overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many shingles two packed sets share."""
    return pa.array([len(np.intersect1d(from_planes(x, HASH_BYTES), from_planes(y, HASH_BYTES), assume_unique=True))
                     for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int32())


def similar(shared: Column | np.ndarray, a: Column | np.ndarray, b: Column | np.ndarray) -> Column | np.ndarray:
    return 100 * shared >= PERCENT * (a + b - shared)


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a, b, comp_a, comp_b``) whose sets are similar enough."""
    side = lambda x: sets.select(F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("shingles").alias(f"set_{x}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").withColumn("shared", F.arrow_udf(overlap, "int")("set_a", "set_b"))
            .where(similar(F.col("shared"), F.col("n_a"), F.col("n_b"))).select("comp_a", "comp_b").distinct())


def merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (``key, comp``) after joining those that ``links`` (``comp_a, comp_b``) connect.

    Every component takes the smallest label around it, then that label's own label,
    until nothing changes; each step is written, so none is computed twice.
    """
    both = materialize(links.union(links.select("comp_b", "comp_a")).toDF("comp", "other"), "links")
    labels = materialize(both.select("comp").distinct().withColumn("label", F.col("comp")), "labels")
    changed = labels.count()
    while changed:
        near = (both.join(labels.toDF("other", "near"), "other").groupBy("comp").agg(F.min("near").alias("near")))
        step = labels.join(near, "comp").select("comp", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = step.select(F.col("comp").alias("label"), F.col("label").alias("next"))
        moved = materialize(step.join(jump, "label").select("comp", "old", F.least("label", "next").alias("label")), "labels")
        changed = moved.where("label <> old").count()
        labels = moved.drop("old")
    return components.join(labels, components["comp"] == labels["comp"], "left").select(
        "key", F.coalesce("label", components["comp"]).alias("comp"))


def leader_pairs(lists: DataFrame, turn: int) -> DataFrame:
    """In every list that spans components, one set against all members of other components."""
    order = F.xxhash64("key", F.lit(turn))
    leaders = (lists.groupBy("token").agg(F.min_by(F.struct("key", "comp", "n"), order).alias("lead"),
                                          F.min("comp").alias("low"), F.max("comp").alias("high")).where("low < high"))
    return (lists.join(leaders, "token").where("comp <> lead.comp")
            .where(100 * F.least("n", "lead.n") >= PERCENT * F.greatest("n", "lead.n"))
            .select(F.col("lead.key").alias("a"), F.col("key").alias("b"), F.col("lead.comp").alias("comp_a"), F.col("comp").alias("comp_b"))
            .distinct())


def spanning_lists(lists: DataFrame) -> DataFrame:
    """Members of lists that span components, with the list's size and its largest component (``main``).

    Members of ``main`` are never compared with one another; ``others`` counts the shingles of
    the sets outside it, ``total`` those of all.
    """
    parts = lists.groupBy("token", "comp").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("shingles"))
    largest = (parts.groupBy("token").agg(F.max_by(F.struct("comp", "shingles"), F.struct("sets", "comp")).alias("top"), F.sum("sets").alias("members"),
                                          F.sum("shingles").alias("total"), F.count(F.lit(1)).alias("comps"))
               .where("comps > 1").select("token", "members", "total", F.col("top.comp").alias("main"), (F.col("total") - F.col("top.shingles")).alias("others")))
    return lists.join(largest, "token")


def short_list_pairs(spanning: DataFrame) -> DataFrame:
    """Pairs of sets in different components that their lists don't rule out.

    Two similar sets share all that the similarity needs except what can lie behind their
    listed part. A pair that also meets in a long list may be missing here; it is compared there.
    """
    short = spanning.where(F.col("members") <= SHORT_LIST)
    few = short.where("comp <> main").select("token", F.col("key").alias("a"), F.col("comp").alias("comp_a"), F.col("n").alias("n_a"))
    every = short.select("token", F.col("key").alias("b"), F.col("comp").alias("comp_b"), F.col("n").alias("n_b"), "main")
    behind = lambda n: F.ceil(n * PERCENT / 100) - 1
    needed = F.ceil((F.col("n_a") + F.col("n_b")) * PERCENT / (100 + PERCENT)) - F.greatest(behind(F.col("n_a")), behind(F.col("n_b")))
    return (few.join(every, "token").where("comp_a <> comp_b and (comp_b = main or comp_a < comp_b)")
            .where(100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b"))
            # A pair can come from either side in different lists.
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.least("comp_a", "comp_b").alias("comp_a"),
                    F.greatest("comp_a", "comp_b").alias("comp_b"), needed.alias("needed"))
            .groupBy("a", "b", "comp_a", "comp_b", "needed").count().where("count >= needed").drop("count", "needed"))


def block_links(cell: pa.Table) -> pa.Table:
    """Components linked by a set of the block ``outside`` and one of the other block."""
    outside = cell.column("outside").to_numpy()
    sets = [from_planes(x, HASH_BYTES) for x in cell.column("shingles").to_pylist()]
    comps, sizes = cell.column("comp").to_numpy(), np.array([len(x) for x in sets])
    inside = np.flatnonzero(~outside)
    found = set()
    if len(inside):
        shingles, owners = np.concatenate([sets[i] for i in inside]), np.repeat(np.arange(len(inside)), sizes[inside])
        order = np.argsort(shingles)
        shingles, owners = shingles[order], owners[order]
        for row in np.flatnonzero(outside):
            first = np.searchsorted(shingles, sets[row])
            shared = np.bincount(owners[gather(first, np.searchsorted(shingles, sets[row], "right") - first)], minlength=len(inside))
            near = similar(shared, sizes[row], sizes[inside]) & (comps[inside] != comps[row])
            found.update((int(comps[row]), int(c)) for c in np.unique(comps[inside][near]))
    pairs = sorted(found)
    return pa.table({"comp_a": pa.array([a for a, _ in pairs], pa.int64()), "comp_b": pa.array([b for _, b in pairs], pa.int64())})


def long_list_links(spanning: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components (``comp_a, comp_b``) from comparing long lists block by block."""
    blocks = lambda shingles: F.ceil(F.col(shingles) / BLOCK_SHINGLES)
    long = (spanning.where(F.col("members") > SHORT_LIST).join(sets.select("key", "shingles"), "key")
            .select("token", "key", "comp", "main", "shingles", blocks("others").alias("rows"), blocks("total").alias("columns")))
    own = lambda count: F.pmod(F.xxhash64("key"), F.col(count))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    outside = long.where("comp <> main").select("token", "comp", "shingles", F.lit(True).alias("outside"), own("rows").alias("row"), each("columns").alias("column"))
    every = long.select("token", "comp", "shingles", F.lit(False).alias("outside"), each("rows").alias("row"), own("columns").alias("column"))
    return outside.union(every).groupBy("token", "row", "column").applyInArrow(block_links, "comp_a long, comp_b long").distinct()


def similar_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` (the component's smallest id) for every document."""
    found = materialize(candidate_sets(documents), "shingle-sets")
    sets = materialize(found.where("rare is not null").groupBy("key")
                       .agg(F.first("n_shingles").alias("n"), F.first("rare").alias("rare"), F.first("shingles").alias("shingles")), "sets")
    listed = materialize(sets.select("key", "n", F.explode("rare").alias("token")), "lists")
    components = sets.select("key", F.col("key").alias("comp"))
    for turn in range(LEADER_ROUNDS):
        links = linked(leader_pairs(listed.join(components, "key"), turn), sets)
        components = materialize(merge_components(components, links), "components")
    spanning = materialize(spanning_lists(listed.join(components, "key")), "spanning-lists")
    links = linked(short_list_pairs(spanning), sets).union(long_list_links(spanning, sets))
    components = materialize(merge_components(components, links), "components")
    # Only sets that others share or link to need a lookup; every other document is its own group.
    smallest = found.groupBy("key").agg(F.min("doc_id").alias("doc_id")).join(components, "key")
    groups = smallest.join(smallest.groupBy("comp").agg(F.min("doc_id").alias("component_id")), "comp").select("key", "component_id")
    return (found.select("doc_id", "n_shingles", "key").join(materialize(groups, "groups"), "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document."""
    return similar_groups(read_table(spark, data_dir, "documents"))

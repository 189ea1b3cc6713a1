"""Nearest vectors by inner product, with a vantage-point tree for each shard.

A tree splits its vectors at the median distance from a vantage point, again and
again. A search skips a branch when the triangle inequality shows it too far away:
when ``relax`` times the least possible distance to it is above the distance of the
k-th best vector found so far. With ``relax`` 1 the search is exact; larger values
skip more and may miss a few neighbours.

The tree works on distances, so vectors get one more component that makes all of them
equally long; then the nearest vector is the one with the largest inner product.

Queries go in blocks to every shard, so nothing but a block and a tree has to fit a
task. Defined results: vectors that are null, zero or hold a null or non-finite
component take no part; vectors of different lengths never meet; equal scores are
ordered by id; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevora.llm.tables import materialize
from sevora.sources.tables import read_table

SHARD_ROWS = 4096
BLOCK_ROWS = 1024
LEAF_ROWS = 128
RELAX = 1.15
#: Scores that agree to this many decimals count as equal while searching, so rounding can't reorder copies.
DECIMALS = 12


class VantageTree:
    """A tree over the rows of ``vectors``; nodes cover ranges of a reordered copy."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.plain = ids[order], vectors[order].astype(np.float64)
        norms = (self.plain ** 2).sum(1)
        self.longest = norms.max()
        self.points = np.column_stack([self.plain, np.sqrt(np.maximum(self.longest - norms, 0))])
        self.nodes: list[tuple] = []
        self.root = self._split(0, len(ids))

    def _split(self, start: int, end: int) -> int:
        number = len(self.nodes)
        self.nodes.append((start, end))
        if end - start <= LEAF_ROWS:
            return number
        centre = self.points[start:end].mean(0)
        point = self.points[start + int(((self.points[start:end] - centre) ** 2).sum(1).argmax())].copy()
        far = np.sqrt(((self.points[start:end] - point) ** 2).sum(1))
        order, half = np.argsort(far, kind="stable"), (end - start) // 2
        if far[order[0]] == far[order[-1]]:
            return number  # equal vectors stay together
        for part in (self.ids, self.plain, self.points):
            part[start:end] = part[start:end][order]
        far = far[order]
        inner, outer = self._split(start, start + half), self._split(start + half, end)
        self.nodes[number] = (start, end, point, (inner, far[0], far[half - 1]), (outer, far[half], far[-1]))
        return number

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best vectors for each query but itself; missing ones have score -inf."""
        queries = queries.astype(np.float64)
        wide = np.column_stack([queries, np.zeros(len(queries))])
        squares = (queries ** 2).sum(1) + self.longest
        best = np.full((len(ids), k), -np.inf)
        found = np.full((len(ids), k), np.iinfo(np.int64).max)
        row = np.full((len(ids), k), -1)

        def visit(number: int, active: np.ndarray) -> None:
            start, end, *inner_node = self.nodes[number]
            if not inner_node:
                scores = np.round(queries[active] @ self.plain[start:end].T, DECIMALS)
                near = self.ids[start:end]
                scores[ids[active][:, None] == near] = -np.inf
                some = (scores >= best[active, -1:]).any(1)
                active, scores = active[some], scores[some]
                scores = np.concatenate([best[active], scores], 1)
                names = np.concatenate([found[active], np.broadcast_to(near, (len(active), len(near)))], 1)
                rows = np.concatenate([row[active], np.broadcast_to(np.arange(start, end), (len(active), end - start))], 1)
                order = np.lexsort((names, -scores), axis=1)[:, :k]
                best[active], found[active], row[active] = (np.take_along_axis(x, order, 1) for x in (scores, names, rows))
                return
            point, *branches = inner_node
            away = np.sqrt(((wide[active] - point) ** 2).sum(1))
            inside = away <= branches[0][2]
            for first, second, mine in ((*branches, inside), (*branches[::-1], ~inside)):
                if mine.any():
                    visit(first[0], active[mine])
                    rest, (child, low, high) = mine.nonzero()[0], second
                    least = np.maximum(np.maximum(away[rest] - high, low - away[rest]), 0)
                    reach = np.sqrt(np.maximum(squares[active[rest]] - 2 * best[active[rest], -1], 0))
                    rest = rest[least * relax <= reach + 1e-9]
                    if len(rest):
                        visit(child, active[rest])

        visit(self.root, np.arange(len(ids)))
        exact = (queries[:, None, :] * self.plain[np.maximum(row, 0)]).sum(2)
        return found, np.where(np.isfinite(best), exact, -np.inf)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector can be compared, as doubles."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(good & F.exists("embedding", lambda x: x != 0))


def pack(rows: DataFrame, group: str) -> DataFrame:
    """One row for each group and vector length: ids and 32-bit vectors as bytes, ``group, width, ids, vectors``."""
    def join(table: pa.Table) -> pa.Table:
        flat = pa.concat_arrays([x.values.slice(x.offsets[0].as_py(), x.offsets[-1].as_py() - x.offsets[0].as_py())
                                 for x in table.column("embedding").chunks])
        return pa.table({group: table.column(group)[:1], "width": table.column("width")[:1],
                         "ids": [table.column("vec_id").to_numpy().astype(np.int64).tobytes()],
                         "vectors": [flat.to_numpy().astype(np.float32).tobytes()]})

    rows = rows.select(group, F.size("embedding").alias("width"), "vec_id", "embedding")
    return rows.groupBy(group, "width").applyInArrow(join, f"{group} int, width int, ids binary, vectors binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = RELAX,
            shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors nearest to each query: ``query_id, rank, vec_id, score``."""
    vectors, queries = usable(vectors.select("vec_id", "embedding")), usable(queries.select("vec_id", "embedding"))
    shards, blocks = vectors.count() // shard_rows + 1, queries.count() // block_rows + 1
    trees = materialize(pack(vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")), "shard"), "vectors")
    asked = pack(queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")), "block")
    pairs = (asked.withColumnsRenamed({"ids": "query_ids", "vectors": "query_vectors"})
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
             .join(trees, ["shard", "width"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built: tuple = (None, None)
        for row in (x for batch in batches for i in range(len(batch)) for x in batch.slice(i, 1).to_pylist()):
            ids, points = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.float32).reshape(-1, row["width"])
            if built[0] != (row["shard"], row["width"]):
                built = (row["shard"], row["width"]), VantageTree(ids, points)
            asked = np.frombuffer(row["query_ids"], np.int64)
            found, scores = built[1].search(asked, np.frombuffer(row["query_vectors"], np.float32).reshape(-1, row["width"]), k, relax)
            real = np.isfinite(scores)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(asked, k)[real.ravel()]), pa.array(found[real]), pa.array(scores[real])],
                                             ["query_id", "vec_id", "score"])

    found = pairs.select("shard", "width", "ids", "vectors", "query_ids", "query_vectors").mapInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))

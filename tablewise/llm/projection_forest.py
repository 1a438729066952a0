"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

Trees are grown on a bounded sample: each node divides its vectors by a plane
between two of them. Then all rows are filed under their leaf in every tree. A
query walks all trees at once with one priority queue, always going on where
it is farthest on the right side of the planes passed, until the leaves it has
reached hold enough rows. These are ranked by their exact cosine. How many are
enough for the wanted recall is measured on the sample, and carried on to the
size of the table by how it changes between parts of the sample.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.llm.batches import arrow_schema, parts
from tablewise.session import saved

# Rows of a leaf that are compared in one task; larger leaves are cut.
LEAF_BLOCK = 8_192


class Tree:
    """Planes of a tree; a child below zero is the leaf with number -1 - child."""

    def __init__(self, sample: np.ndarray, leaf_size: float, random: np.random.Generator):
        self.planes, self.children, self.leaves = [], [], 0
        self.root = self._grow(sample, leaf_size, random)
        self.planes = np.array(self.planes, np.float32).reshape(-1, sample.shape[1])
        self.children = np.array(self.children, np.int64).reshape(-1, 2)

    def _grow(self, rows: np.ndarray, leaf_size: float, random: np.random.Generator) -> int:
        for _ in range(4 if len(rows) > max(leaf_size, 1) else 0):
            one, other = rows[random.choice(len(rows), 2, replace=False)]
            right = rows @ (one - other) > 0
            if 0.05 < right.mean() < 0.95:
                node = len(self.planes)
                self.planes.append((one - other) / np.linalg.norm(one - other))
                self.children.append([0, 0])
                self.children[node] = [self._grow(rows[~right], leaf_size, random), self._grow(rows[right], leaf_size, random)]
                return node
        self.leaves += 1
        return -self.leaves

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        at = np.full(len(vectors), self.root)
        while (inner := np.flatnonzero(at >= 0)).size:
            side = np.einsum("ij,ij->i", vectors[inner], self.planes[at[inner]]) > 0
            at[inner] = self.children[at[inner], side.astype(np.int64)]
        return -1 - at


def grow_forest(sample: np.ndarray, trees: int, leaf_size: float, seed: int) -> list[Tree]:
    return [Tree(sample, leaf_size, np.random.default_rng([seed, k])) for k in range(trees)]


def search(forest: list[Tree], sizes: list[np.ndarray], vector: np.ndarray, enough: float) -> Iterator[tuple[int, int]]:
    """Tree and leaf of the most promising leaves that hold at least enough rows together."""
    sides = [tree.planes @ vector for tree in forest]
    queue = [(-np.inf, k, tree.root) for k, tree in enumerate(forest)]
    have = 0
    while queue and have < enough:
        margin, k, node = heapq.heappop(queue)
        if node < 0:
            yield k, -1 - node
            have += sizes[k][-1 - node]
            continue
        side, (left, right) = float(sides[k][node]), forest[k].children[node].tolist()
        heapq.heappush(queue, (max(margin, side), k, left))
        heapq.heappush(queue, (max(margin, -side), k, right))


def share_for_recall(sample: np.ndarray, forest: list[Tree], k: int, recall: float, queries: int = 100) -> float:
    """Rows in the leaves visited, as a share of all rows, until the wanted share of the k nearest is found.

    Taken from queries and all rows of the sample.
    """
    leaves = [tree.leaf_of(sample) for tree in forest]
    sizes = [np.bincount(x, minlength=tree.leaves) for x, tree in zip(leaves, forest)]
    needed = []
    for i in range(min(queries, len(sample))):
        likeness = sample @ sample[i]
        likeness[i] = -np.inf
        best, have, reached = np.argsort(-likeness)[: min(k, len(sample) - 1)], 0, {}
        for tree, leaf in search(forest, sizes, sample[i], np.inf):
            have += int(sizes[tree][leaf])
            for row in best[leaves[tree][best] == leaf].tolist():
                reached.setdefault(row, have)
            if len(reached) == len(best):
                break
        needed += reached.values()
    return float(np.quantile(needed, recall, method="higher")) / len(sample) if needed else 1.0


def share_for_table(sample: np.ndarray, forest: list[Tree], k: int, recall: float, total: int) -> float:
    """The share of all rows to visit in a table of total rows that the sample was drawn from.

    Near rows come nearer as a table grows, so a smaller share finds them. Its
    fall is measured as a power of the size over an eighth, a quarter, half and
    all of the sample, and half that power is taken to go on beyond it.
    """
    share = share_for_recall(sample, forest, k, recall)
    if total <= len(sample):
        return share
    sizes = [n for n in (len(sample) // 8, len(sample) // 4, len(sample) // 2) if n > k]
    shares = [share_for_recall(sample[:n], forest, k, recall) for n in sizes]
    power = np.polyfit(np.log([*sizes, len(sample)]), np.log([*shares, share]), 1)[0] if sizes else 0.0
    return share * (total / len(sample)) ** (min(power, 0.0) / 2)


def unit(column: pa.Array) -> np.ndarray:
    """Vectors of a list column, scaled to length one."""
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query the ids of the k rows with the largest cosines, nearest first, and these; itself apart.

    A matrix product selects, with a margin for its rounding; cosines of what
    is left are added up in one order for all, so that equal vectors tie.
    """
    row_norms, query_norms = (np.sqrt((x * x).sum(axis=1)) for x in (rows, queries))
    unit_rows = rows / row_norms[:, None]
    for query, norm, query_id in zip(queries, query_norms, query_ids):
        rough = unit_rows @ (query / norm)
        rough[row_ids == query_id] = -np.inf
        least = np.partition(rough, -k)[-k] if len(rough) > k else -2.0
        close = np.flatnonzero(rough >= max(least - 1e-9, -2.0))
        scores = (rows[close] * query).sum(axis=1) / (row_norms[close] * norm)
        order = np.lexsort((row_ids[close], -scores))[:k]
        yield query_id, row_ids[close][order], scores[order]


def neighbours(table: DataFrame, every: int = 50, k: int = 5, trees: int = 12, leaves: int = 80, recall: float = 0.95, sample_size: int = 20_000, seed: int = 1) -> DataFrame:
    """query_id, rank, vec_id and score: the k nearest found for each vector whose vec_id every divides.

    table has vec_id and embedding. Candidates are all rows but the query's
    own. Vectors that are null or zero, hold null or non-finite components or
    have an unusual length take no part, nor do rows without an id. Ties go to
    the smaller vec_id; rows that repeat an id count once. The forest is grown
    on at most sample_size vectors, each tree with about the given number of
    leaves or some more, so larger tables have larger leaves; a query visits as
    many of them or fewer.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = table.where(F.col("vec_id").isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    usual, total = rows.agg(F.mode(F.size("vector")), F.count("*")).first()
    rows = rows.where(F.size("vector") == F.lit(usual))
    sample = rows.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(sample_size).select("vector").toArrow()["vector"].combine_chunks()
    result = "query_id bigint, vec_id bigint, score double"
    if not len(sample):
        return table.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = unit(sample)
    forest = grow_forest(sample, trees, len(sample) / leaves, seed)
    enough = share_for_table(sample, forest, k, recall, total) * total

    filed_schema = T.StructType.fromDDL("tree int, leaf int, vec_id bigint, vector array<double>")

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = arrow_schema(filed_schema)
        for batch in parts(batches):
            vectors = unit(batch.column("vector"))
            for k, tree in enumerate(forest):
                columns = [pa.array(np.full(batch.num_rows, k)), pa.array(tree.leaf_of(vectors)), *batch.columns]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, out)], schema=out)

    filed = rows.mapInArrow(file, filed_schema)
    sizes = [np.zeros(tree.leaves, np.int64) for tree in forest]
    for tree, leaf, n in filed.groupBy("tree", "leaf").count().collect():  # as many as the forest has leaves
        sizes[tree][leaf] = n

    asked_schema = T.StructType.fromDDL("tree int, leaf int, block int, query_id bigint, query array<double>")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = arrow_schema(asked_schema)
        for batch in parts(batches, 500_000):
            found = [(t, leaf, block, i) for i, x in enumerate(unit(batch.column("vector"))) for t, leaf in search(forest, sizes, x, enough) for block in range(-(-int(sizes[t][leaf]) // LEAF_BLOCK))]
            tree, leaf, block, row = (pa.array(c, pa.int32()) for c in zip(*found))
            yield pa.RecordBatch.from_arrays([tree, leaf, block, *(c.take(row).cast(f.type) for c, f in zip(batch.columns, list(out)[3:]))], schema=out)

    asked = rows.where(F.col("vec_id") % every == 0).mapInArrow(ask, asked_schema)
    blocks = F.create_map(*[F.lit(x) for t, s in enumerate(sizes) for leaf in np.flatnonzero(s > LEAF_BLOCK) for x in (f"{t} {leaf}", int(-(-s[leaf] // LEAF_BLOCK)))]).cast("map<string,int>")
    block = F.pmod(F.xxhash64("vec_id"), F.coalesce(F.element_at(blocks, F.concat_ws(" ", "tree", "leaf")), F.lit(1))).cast("int")
    found_schema = T.StructType.fromDDL(result)

    def rank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = arrow_schema(found_schema)
        if not queries.num_rows or not rows.num_rows:
            return out.empty_table()
        x, y = (np.asarray(t[c].combine_chunks().flatten()).reshape(t.num_rows, -1) for t, c in ((queries, "query"), (rows, "vector")))
        best = list(nearest(x, np.asarray(queries["query_id"]), y, np.asarray(rows["vec_id"]), k))
        columns = [np.repeat([b[0] for b in best], [len(b[1]) for b in best]), *(np.concatenate([b[i] for b in best]) for i in (1, 2))]
        return pa.Table.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, out)], schema=out)

    keys = ["tree", "leaf", "block"]
    best = asked.groupBy(*keys).cogroup(filed.withColumn("block", block).groupBy(*keys)).applyInArrow(rank, found_schema)
    best = saved(best, "neighbours").distinct()
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Exact search for the highest inner products with M-trees.

One more component gives all vectors of a tree the same length, so the highest inner
product with a query belongs to the nearest vector, and distances obey the triangle
inequality.  A tree's nodes are pages of entries with covering radii and distances to
their parent.  Best-first search opens the most promising node next; what the stored
distances already rule out is never computed.  Queries go through a tree together: a node
is opened once, for those of them that it still promises something.

The vectors are dealt to many small trees.  A task builds its tree once and lets the
queries pass by, so memory holds one tree and one batch of queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwell.llm.tables import staged

#: Vectors of a tree, and entries of a node.
TREE_VECTORS, PAGE = 1024, 128
#: Components become floor(STEPS * x).
STEPS = 256


class MTree:
    """An M-tree over whole-number vectors, one row each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        squares = (self.vectors ** 2).sum(axis=1)
        self.longest = float(squares.max())
        self.points = np.column_stack([self.vectors, np.sqrt(self.longest - squares)])
        # Distances are rounded; bounds are widened by more than that.
        self.slack = 1e-9 * (1 + self.longest)
        self.nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]] = []
        self.root = self._page(np.arange(len(ids)), None)

    def _distances(self, rows: np.ndarray, to: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[rows] - to) ** 2).sum(axis=1))

    def _page(self, rows: np.ndarray, parent: int | None) -> int:
        """Store a node over ``rows``: (entries, distances to the parent, radii, children)."""
        def from_parent(entries: np.ndarray) -> np.ndarray:
            return np.zeros(len(entries)) if parent is None else self._distances(entries, self.points[parent])

        if len(rows) <= PAGE:
            self.nodes.append((rows, from_parent(rows), np.zeros(len(rows)), None))
            return len(self.nodes) - 1
        pivots = rows[np.linspace(0, len(rows) - 1, min(PAGE, -(-len(rows) // PAGE) + 1)).astype(int)]
        near = np.stack([self._distances(rows, self.points[p]) for p in pivots])
        group = near.argmin(axis=0)
        if np.bincount(group).max() == len(rows):  # copies of one vector
            group = np.arange(len(rows)) % PAGE
        used = np.unique(group)
        radii = np.array([near[g, group == g].max() for g in used])
        children = np.array([self._page(rows[group == g], int(pivots[g])) for g in used])
        self.nodes.append((pivots[used], from_parent(pivots[used]), radii, children))
        return len(self.nodes) - 1

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, id, score) of each query's k highest scores but for its own id.

        Equal scores go to smaller ids.
        """
        q = queries.astype(np.float64)
        points, squares = np.column_stack([q, np.zeros(len(q))]), (q ** 2).sum(axis=1)
        best, reach = (np.zeros(0, int), np.zeros(0, int), np.zeros(0)), np.full(len(q), np.inf)
        least = np.full(len(q), -np.inf)
        heap = [(0.0, self.root, np.arange(len(q)), np.zeros(len(q)), None)]
        while heap and heap[0][0] <= reach.max():
            _, node, rows, bounds, to_parent = heapq.heappop(heap)
            entries, from_parent, radii, children = self.nodes[node]
            promising = bounds <= reach[rows]
            rows = rows[promising]
            open_ = np.full(len(entries), len(rows) > 0)
            if to_parent is not None:
                apart = np.abs(to_parent[promising][:, None] - from_parent) - radii
                open_ = (apart <= reach[rows][:, None]).any(axis=0)
            if not open_.any():
                continue
            entries, radii = entries[open_], radii[open_]
            if children is None:
                scores = q[rows] @ self.vectors[entries].T
                scores[own[rows][:, None] == self.ids[entries]] = -np.inf
                if scores.shape[1] >= k:
                    least[rows] = np.maximum(least[rows], -np.partition(-scores, k - 1, axis=1)[:, k - 1])
                r, c = np.nonzero((scores >= least[rows][:, None]) & (scores > -np.inf))
                best = self._highest(*(np.concatenate(x) for x in zip(best, (rows[r], self.ids[entries[c]], scores[r, c]))), k)
                last = np.flatnonzero(np.diff(np.append(best[0], -1)))
                full = last[np.bincount(best[0], minlength=len(q))[best[0][last]] == k]
                least[best[0][full]] = best[2][full]
                reach = np.sqrt(np.maximum(0, squares + self.longest - 2 * least) + self.slack + 1e-9 * squares) + 1e-9
            else:
                distances = np.sqrt(np.maximum(0, squares[rows][:, None] + self.longest - 2 * points[rows] @ self.points[entries].T))
                bounds = np.maximum(0, distances - radii - np.sqrt(self.slack))
                for d, bound, child in zip(distances.T, bounds.T, children[open_].tolist()):
                    heapq.heappush(heap, (float(bound.min()), child, rows, bound, d))
        return best

    @staticmethod
    def _highest(row: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((ids, -score, row))
        row, ids, score = row[order], ids[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        return row[place < k], ids[place < k], score[place < k]


def _search_trees(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by tree, a tree's own vectors before its queries."""
        at, members, tree = None, [], None
        for batch in batches:
            key = batch.column("tree").to_numpy() * 2 + batch.column("query").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1), len(key)] if len(key) else []
            for a, b in zip(cuts, cuts[1:]):
                run = batch.slice(a, b - a)
                ids = run.column("vec_id").to_numpy()
                vectors = run.column("vector").flatten().to_numpy().reshape(len(ids), -1)
                if run.column("tree")[0].as_py() != at:
                    at, members, tree = run.column("tree")[0].as_py(), [], None
                if not run.column("query")[0].as_py():
                    members.append((ids, vectors))
                elif members:
                    tree = tree or MTree(*(np.concatenate(x) for x in zip(*members)))
                    row, other, score = tree.search(vectors, ids, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[row], pa.int64()), pa.array(other, pa.int64()), pa.array(score.astype(np.int64))],
                        ["query_id", "vec_id", "score"])
    return search


def search_top(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products among ``vectors``.

    Both tables need vec_id and embedding; other columns are ignored.  Components become
    floor(256 * x).  Equal scores go to the smaller vec_id.  A query isn't compared with
    vectors of its own vec_id, nor with those of another length.  Rows without a vec_id and
    vectors that are null, empty or hold a null or non-finite component take no part.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return df.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS)).alias("vector"))

    vectors = staged(usable(vectors), "vectors")
    n_trees = max(1, -(-vectors.count() // TREE_VECTORS))
    tree = F.xxhash64(F.size("vector"), F.col("number"))
    members = vectors.withColumn("number", F.pmod(F.xxhash64("vec_id"), F.lit(n_trees)).cast("int")).select(
        tree.alias("tree"), F.lit(False).alias("query"), "vec_id", "vector")
    passing = usable(queries).withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1)))).select(
        tree.alias("tree"), F.lit(True).alias("query"), "vec_id", "vector")
    found = members.union(passing).repartition("tree").sortWithinPartitions("tree", "query").mapInArrow(
        _search_trees(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

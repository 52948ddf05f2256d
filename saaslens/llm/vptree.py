"""Nearest vectors by inner product, with a vantage-point tree for each shard.

One extra coordinate gives all vectors the same length, so that the largest
inner product is the smallest Euclidean distance, for which the triangle
inequality holds. A node of a tree splits its vectors by their distance to a
vantage point. A query skips a side when even the least possible distance
there, times the pruning factor, is beyond its worst result so far. Factor 1
is exact; larger factors skip more and may miss some neighbours.

A task holds one shard and one block of queries, both of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 4096
LEAF_ROWS = 256


def build(points: np.ndarray, rows: np.ndarray):
    """A leaf is an array of rows; a node is (vantage, ((low, high, child), (low, high, child)))."""
    if len(rows) <= LEAF_ROWS:
        return rows
    vantage = points[rows[0]]
    far = np.linalg.norm(points[rows] - vantage, axis=1)
    inner = far <= np.median(far)
    if inner.all():
        return rows
    return vantage, tuple((far[side].min(), far[side].max(), build(points, rows[side])) for side in (inner, ~inner))


class Search:
    """The ``k`` best rows of one shard for each of a block of queries."""

    def __init__(self, vectors: np.ndarray, queries: np.ndarray, radius: float, k: int, factor: float):
        self.vectors, self.queries, self.factor = vectors, queries, factor
        self.square = radius**2
        lift = np.sqrt(np.maximum(0, self.square - (vectors**2).sum(axis=1)))
        self.best = np.full((len(queries), k), -np.inf)
        self.lengths = (queries**2).sum(axis=1)
        self.found: list[tuple[np.ndarray, np.ndarray]] = []
        self.visit(build(np.column_stack([vectors, lift]), np.arange(len(vectors))), np.arange(len(queries)))

    def worst(self, asking: np.ndarray) -> np.ndarray:
        """Distance of the k-th result so far; infinite before there are k."""
        return np.sqrt(np.maximum(0, self.lengths[asking] + self.square - 2 * self.best[asking, 0]))

    def visit(self, node, asking: np.ndarray) -> None:
        if not len(asking):
            return
        if isinstance(node, np.ndarray):
            scores = self.queries[asking] @ self.vectors[node].T
            k = self.best.shape[1]
            self.best[asking] = np.partition(np.hstack([self.best[asking], scores]), -k, axis=1)[:, -k:]
            at, row = np.nonzero(scores >= self.best[asking, 0][:, None] - 1e-9)
            self.found.append((asking[at], node[row]))
            return
        vantage, sides = node
        away = np.sqrt(np.maximum(0, self.lengths[asking] + self.square - 2 * self.queries[asking] @ vantage[:-1]))
        gaps = np.array([np.maximum(0, np.maximum(low - away, away - high)) for low, high, _ in sides])
        first = gaps.argmin(axis=0)
        for turn in (0, 1):
            near = self.worst(asking)
            for side, (_, _, child) in enumerate(sides):
                goes = (first == side) == (turn == 0)
                self.visit(child, asking[goes & (self.factor * gaps[side] <= near + 1e-9)])


def _search(radius: float, k: int, factor: float):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(unit: pa.Table) -> pa.Table:
        ids = unit.column("id").to_numpy()
        asks = unit.column("asks").to_numpy()
        vectors = unit.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if asks.all() or not asks.any():
            return schema.empty_table()
        own, query_ids = ids[~asks], ids[asks]
        order = np.argsort(own, kind="stable")
        own, points = own[order], vectors[~asks][order]
        # Of equal vectors only the k + 1 smallest ids can appear in a result.
        distinct, first, group = np.unique(points, axis=0, return_index=True, return_inverse=True)
        group = group.ravel()
        by_group = np.argsort(group, kind="stable")
        starts = np.searchsorted(group[by_group], np.arange(len(distinct)))
        sizes = np.minimum(np.diff(np.append(starts, len(own))), k + 1)
        shuffled = np.random.default_rng(0).permutation(len(distinct))
        # One place more than asked for, since a query may find itself.
        search = Search(distinct[shuffled], vectors[asks], radius, k + 1, factor)
        at, row = (np.concatenate(c) for c in zip(*search.found))
        row = shuffled[row]
        scores = np.einsum("ij,ij->i", vectors[asks][at], distinct[row])
        many = sizes[row]
        member = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(starts[row], many)
        at, scores, member = np.repeat(at, many), np.repeat(scores, many), own[by_group[member]]
        other = member != query_ids[at]
        at, scores, member = at[other], scores[other], member[other]
        order = np.lexsort((member, -scores, at))
        at, scores, member = at[order], scores[order], member[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        top = rank < k
        return pa.table([query_ids[at[top]], member[top], scores[top]], schema=schema)

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` vectors of largest inner product.

    Both tables hold ``vec_id`` and ``embedding``. A query doesn't find the
    vector of its own id. Equal scores rank by the smaller id. Vectors that
    are null, empty, zero, or hold a null or non-finite component take no
    part, and only vectors of the same length are compared. Repeated ids
    count as separate vectors with the same id.
    """

    def valid(rows: DataFrame) -> DataFrame:
        v = F.transform("embedding", lambda x: x.cast("double"))
        rows = rows.select(F.col("vec_id").cast("long").alias("id"), v.alias("v")).where("id is not null")
        finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return rows.where(finite & F.exists("v", lambda x: x != 0)).withColumn("size", F.size("v"))

    rows, asking = valid(vectors), valid(queries)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    count, radius = rows.agg(F.count("*"), F.max(length)).first()
    shards, blocks = max(1, -(-count // SHARD_ROWS)), max(1, -(-asking.count() // QUERY_ROWS))

    def everywhere(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int, seed: int) -> F.Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")

    data = rows.select("size", part(shards, 1).alias("shard"), everywhere(blocks).alias("block"), F.lit(False).alias("asks"), "id", "v")
    asked = asking.select("size", everywhere(shards).alias("shard"), part(blocks, 2).alias("block"), F.lit(True).alias("asks"), "id", "v")
    found = data.union(asked).groupBy("size", "shard", "block").applyInArrow(
        _search((radius or 0.0) * (1 + 1e-12), k, factor), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

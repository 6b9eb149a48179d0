"""Nearest neighbours by inner product with vantage-point trees over shards of vectors.

Inner products turn into distances when every vector gets one more component
that brings all of them to the same length: then the largest product belongs to
the smallest distance.  Beside a far longer vector all others would seem equally
far away, so vectors of very different lengths stand in trees of their own.  Each node of a tree halves its vectors by their distance
from a vantage point, and the triangle inequality tells which half may still
hold a nearer one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.rows import arrow_schema, record_batch, written

LEAF = 256
SHARD_VECTORS = 20_000
BLOCK_QUERIES = 2_000

#: Room for rounding when distances between vectors of length 1 are compared, and when their squares are computed.
ROUNDING = 1e-9
SQUARE_ROUNDING = 1e-14

#: The longest vector of a tree is at most so many times as long as the shortest.
LENGTH_RATIO = 1_000


@dataclass
class Tree:
    """A node with its vantage point and halves, or a leaf with places of vectors."""

    places: np.ndarray
    vantage: np.ndarray | None = None
    inner_reach: float = 0.0
    outer_from: float = 0.0
    inner: Tree | None = None
    outer: Tree | None = None


def build_tree(vectors: np.ndarray, places: np.ndarray) -> Tree:
    if len(places) <= LEAF:
        return Tree(places)
    # A vector far from an arbitrary one lies at the border, where distances spread most.
    start = vectors[places[0]]
    vantage = vectors[places[np.linalg.norm(vectors[places] - start, axis=1).argmax()]]
    distances = np.linalg.norm(vectors[places] - vantage, axis=1)
    order = np.argsort(distances, kind="stable")
    half = len(order) // 2
    reach, beyond = distances[order[half - 1]], distances[order[half]]
    inner, outer = build_tree(vectors, places[order[:half]]), build_tree(vectors, places[order[half:]])
    return Tree(places, vantage, reach, beyond, inner, outer)


@dataclass
class Search:
    """The best places found so far for a block of queries of length 1, with their inner products negated.

    Of places with equal products, those with the smallest ``ids`` are best.
    """

    vectors: np.ndarray
    ids: np.ndarray
    queries: np.ndarray
    wanted: int
    relax: float
    best: np.ndarray = field(init=False)
    found: np.ndarray = field(init=False)
    points: np.ndarray = field(init=False)
    asked_points: np.ndarray = field(init=False)
    length: float = field(init=False)

    def __post_init__(self) -> None:
        self.best = np.full((len(self.queries), self.wanted), np.inf)
        self.found = np.full((len(self.queries), self.wanted), -1)
        self.points = np.zeros((len(self.vectors), self.vectors.shape[1] + 1))
        self.asked_points = np.hstack([self.queries, np.zeros((len(self.queries), 1))])

    def run(self) -> None:
        """Search all vectors, the longest first, in one tree for each range of lengths."""
        lengths = np.linalg.norm(self.vectors, axis=1)
        rest = np.argsort(-lengths, kind="stable")
        while len(rest):
            self.length = lengths[rest[0]]
            inside = lengths[rest] * LENGTH_RATIO >= self.length
            places, rest = np.sort(rest[inside]), rest[~inside]
            scaled = self.vectors[places] / self.length
            self.points[places, :-1] = scaled
            self.points[places, -1] = np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))
            self.visit(build_tree(self.points, places), np.arange(len(self.queries)))

    def visit(self, tree: Tree, asked: np.ndarray) -> None:
        """Search a tree for the queries ``asked``, the nearer half of each node first."""
        if not len(asked):
            return
        if tree.vantage is None:
            return self.look(tree.places, asked)
        away = np.linalg.norm(self.asked_points[asked] - tree.vantage, axis=1)
        inside = away < (tree.inner_reach + tree.outer_from) / 2
        self.visit(tree.inner, asked[inside])
        self.visit(tree.outer, asked[~inside])
        squares = 2 + 2 * self.best[asked, -1] / self.length
        limit = np.sqrt(np.maximum(squares, 0) + SQUARE_ROUNDING) + ROUNDING
        self.visit(tree.outer, asked[inside & ((tree.outer_from - away) * self.relax <= limit)])
        self.visit(tree.inner, asked[~inside & ((away - tree.inner_reach) * self.relax <= limit)])

    def look(self, places: np.ndarray, asked: np.ndarray) -> None:
        """Compare the queries with all vectors of a leaf."""
        products = -self.queries[asked] @ self.vectors[places].T
        better = np.flatnonzero(products.min(1) <= self.best[asked, -1])
        rows = asked[better]
        joined = np.concatenate([self.best[rows], products[better]], axis=1)
        names = np.concatenate([self.found[rows], np.broadcast_to(places, (len(rows), len(places)))], axis=1)
        chosen = np.argpartition(joined, self.wanted - 1, axis=1)[:, : self.wanted]
        last = np.take_along_axis(joined, chosen, 1).max(1, keepdims=True)
        tied = np.flatnonzero(((joined <= last).sum(1) > self.wanted) & np.isfinite(last[:, 0]))
        if len(tied):
            chosen[tied] = np.lexsort((self.ids[names[tied]], joined[tied]), axis=1)[:, : self.wanted]
        joined, names = np.take_along_axis(joined, chosen, 1), np.take_along_axis(names, chosen, 1)
        order = np.argsort(joined, axis=1)
        self.best[rows], self.found[rows] = np.take_along_axis(joined, order, 1), np.take_along_axis(names, order, 1)


def matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(-1, size)


def nearest_in_shard(candidates: pa.Table, queries: pa.Table, size: int, k: int, relax: float):
    """The ``k`` nearest candidates of each query, as (query_id, vec_id, score).

    Equal vectors stand in a tree once, with all their ids.
    """
    vectors, inverse = np.unique(matrix(candidates.column("vector"), size), axis=0, return_inverse=True)
    ids = candidates.column("vec_id").to_numpy()
    order = np.lexsort((ids, inverse.ravel()))
    starts = np.searchsorted(inverse.ravel()[order], np.arange(len(vectors) + 1))
    ids = ids[order]
    asked, names = matrix(queries.column("vector"), size), queries.column("vec_id").to_numpy()
    # One more than wanted: the nearest may be the query itself.
    search = Search(vectors, ids[starts[:-1]], asked / np.linalg.norm(asked, axis=1, keepdims=True), k + 1, relax)
    search.run()
    results = []
    for i, places in enumerate(search.found):
        places = places[places >= 0]
        scores = (vectors[places] * asked[i]).sum(1)
        groups = [ids[starts[p] : starts[p + 1]][: k + 1] for p in places]
        near, score = np.concatenate(groups), np.repeat(scores, [len(g) for g in groups])
        near, score = near[near != names[i]], score[near != names[i]]
        best = np.lexsort((near, -score))[:k]
        results.append((np.full(len(best), names[i]), near[best], score[best]))
    return [np.concatenate(column) for column in zip(*results, strict=True)]


def usable_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, vector) without vectors that are null, zero, or hold null or non-finite components.

    Vectors of another length than most have no inner product with them and go
    too.  Of rows with the same ``vec_id`` one stays.
    """
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = embeddings.where(finite & F.exists(column, lambda x: x != 0)).select(
        "vec_id", F.col(column).cast("array<double>").alias("vector")
    )
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (common["size"] if common else 0)).dropDuplicates(["vec_id"])


def nearest_neighbours(vectors: DataFrame, asked: Column, k: int = 20, relax: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row of (vec_id, vector) where ``asked`` holds.

    Returned are ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    nearest first and of equal ones the smaller ``vec_id``.  A vector is not its
    own neighbour.  With ``relax`` 1 the result is exact; larger values skip
    halves of the trees that are unlikely to hold a nearer vector.

    Every shard of vectors is searched by every block of queries, each pair in a
    task of its own, so neither side has to fit in one place.
    """
    ready = written(vectors.select("vec_id", "vector"), "neighbours")
    count, queries, size = ready.agg(F.count("*"), F.count_if(asked), F.max(F.size("vector"))).first()
    shards, blocks = -(-count // SHARD_VECTORS) or 1, -(-queries // BLOCK_QUERIES) or 1

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Deal rows into parts, and repeat each for every part of the other side."""
        return rows.withColumns(
            {
                own: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"),
                other: F.explode(F.sequence(F.lit(0), F.lit(others - 1))),
            }
        )

    ddl = "query_id long, vec_id long, score double"
    schema = arrow_schema(ddl)

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        columns = [[], [], []]
        if len(candidates) and len(queries):
            columns = nearest_in_shard(candidates, queries, size, k, relax)
        return pa.Table.from_batches([record_batch(schema, columns)])

    pairs = ["shard", "block"]
    found = (
        dealt(ready, "shard", shards, "block", blocks)
        .groupBy(*pairs)
        .cogroup(dealt(ready.where(asked), "block", blocks, "shard", shards).groupBy(*pairs))
        .applyInArrow(search, ddl)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

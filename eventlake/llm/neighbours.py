"""Nearest neighbours by a forest of random-projection trees.

Each tree halves a sample of the vectors again and again, along random directions at the
median, until few are left in a leaf.  Every vector is then filed under its leaf of each
tree.  A query walks all trees at once: one priority queue holds the branches not yet
taken, the one whose border lies nearest first, so that it visits the most promising
leaves of the whole forest.  The vectors in these leaves are ranked by exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlake.sources.tables import read_table

TREES = 8
LEAF_ROWS = 40
#: Part of the leaves that a query visits.
VISITED = 0.12
#: Leaves that a query visits at least, if there are as many.
LEAST_LEAVES = 128
#: Vectors of one leaf that are compared in one task.
GROUP_ROWS = 20_000


@dataclass
class Forest:
    """Complete binary trees of one depth: node n of tree t has the children 2n + 1 and
    2n + 2, the second for vectors whose projection exceeds ``borders[t, n]``."""

    directions: np.ndarray
    borders: np.ndarray

    @property
    def inner(self) -> int:
        return self.borders.shape[1]


def plant_forest(sample: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS,
                 seed: int = 11) -> Forest:
    random = np.random.default_rng(seed)
    depth = max(0, int(np.log2(max(1, len(sample) / leaf_rows))))
    directions = np.zeros((trees, 2 ** depth - 1, sample.shape[1]))
    borders = np.zeros((trees, 2 ** depth - 1))
    for tree in range(trees):
        held = {0: np.arange(len(sample))}
        for node in range(2 ** depth - 1):
            rows = held.pop(node)
            # A direction between two of the node's own vectors cuts where they spread.
            pair = sample[random.choice(rows, 2)] if len(rows) else np.zeros((2, sample.shape[1]))
            way = pair[0] - pair[1]
            if not way.any():
                way = random.normal(size=sample.shape[1])
            way /= np.linalg.norm(way)
            along = sample[rows] @ way
            border = np.median(along) if len(rows) else 0.0
            directions[tree, node], borders[tree, node] = way, border
            held[2 * node + 1], held[2 * node + 2] = rows[along <= border], rows[along > border]
    return Forest(directions, borders)


def leaves_of(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector in each tree."""
    leaves = np.zeros((len(vectors), len(forest.borders)), np.int64)
    for tree in range(len(forest.borders)):
        node = np.zeros(len(vectors), np.int64)
        while forest.inner and node[:1].size and node[0] < forest.inner:
            along = np.einsum("ij,ij->i", vectors, forest.directions[tree, node])
            node = 2 * node + 1 + (along > forest.borders[tree, node])
        leaves[:, tree] = node
    return leaves


def leaves_near(forest: Forest, vector: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The ``count`` leaves, as (tree, leaf), that one queue over all trees reaches first."""
    margins = forest.directions @ vector - forest.borders
    queue = [(0.0, tree, 0) for tree in range(len(forest.borders))]
    found = []
    while queue and len(found) < count:
        distance, tree, node = heapq.heappop(queue)
        while node < forest.inner:
            margin = margins[tree, node]
            near, far = (2, 1) if margin > 0 else (1, 2)
            heapq.heappush(queue, (max(distance, abs(margin)), tree, 2 * node + far))
            node = 2 * node + near
        found.append((tree, node))
    return found


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without vectors that are null or zero or
    hold null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, sample_rows: int = 20000,
            visited: float = VISITED) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of the ``k``
    nearest vectors found for each query, its own row excepted.

    Both tables hold ``vec_id`` and ``embedding``; see ``usable_vectors`` for rows that
    take no part.  The trees are fitted on about ``sample_rows`` vectors; all are
    indexed.  ``visited`` is the part of the forest's leaves that a query looks into, but never
    fewer than 128 leaves.
    Vectors whose length differs from most others' take no part.  Of equal vectors
    only the k + 1 smallest ids are indexed, as no more can be among the nearest.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    sizes = (usable.groupBy(F.size("embedding").alias("size")).count()
             .orderBy(F.desc("count"), "size").first())
    if sizes is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("embedding") == sizes["size"])
    share = min(1.0, sample_rows / sizes["count"])
    sample = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    rows = sorted((r.vec_id, r.embedding) for r in sample.toLocalIterator())
    forest = plant_forest(np.array([r[1] for r in rows]).reshape(-1, sizes["size"]))
    shared = spark.sparkContext.broadcast(forest)
    leaves = len(forest.borders) * (forest.inner + 1)
    count = max(LEAST_LEAVES, round(visited * leaves))
    # Leaves of very large tables are compared in parts, each with all their queries.
    parts = -(-sizes["count"] // ((forest.inner + 1) * GROUP_ROWS))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = leaves_of(shared.value, _matrix(batch.column(1)))
            for tree in range(found.shape[1]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), tree, np.int32)), pa.array(found[:, tree]),
                     *batch.columns], ["tree", "leaf", "vec_id", "embedding"])

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(tree, leaf, at) for at, vector in enumerate(_matrix(batch.column(1)))
                    for tree, leaf in leaves_near(shared.value, vector, count)]
            tree, leaf, at = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(tree.astype(np.int32)), pa.array(leaf),
                 *(c.take(pa.array(at)) for c in batch.columns)],
                ["tree", "leaf", "vec_id", "embedding"])

    def compare(key, asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, out = held.column("vec_id").to_numpy(), []
        matrix = _matrix(held.column("embedding"))
        for query, vector in zip(asked.column("vec_id").to_pylist() if len(ids) else [],
                                 _matrix(asked.column("embedding"))):
            distance = np.sqrt(((matrix - vector) ** 2).sum(axis=1))
            distance[ids == query] = np.inf
            if len(ids) > k:
                edge = np.partition(distance, k - 1)[k - 1]
                near = np.flatnonzero(distance <= edge)
            else:
                near = np.arange(len(ids))
            near = near[np.lexsort((ids[near], distance[near]))][:k]
            near = near[np.isfinite(distance[near])]
            out.append((np.full(len(near), query), ids[near], distance[near]))
        columns = map(np.concatenate, zip(*out)) if out else [np.zeros(0)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)),
                        pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    twins = W.partitionBy("embedding").orderBy("vec_id")
    kept = usable.withColumn("twin", F.row_number().over(twins)).where(F.col("twin") <= k + 1).drop("twin")
    fields = "tree int, leaf long, vec_id long, embedding array<double>"
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    held = kept.mapInArrow(file, fields).withColumn("part", part)
    asked = usable_vectors(queries).where(F.size("embedding") == sizes["size"]).dropDuplicates(["vec_id"])
    asked = asked.mapInArrow(seek, fields).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    group = ["tree", "leaf", "part"]
    near = (asked.groupBy(*group).cogroup(held.groupBy(*group))
            .applyInArrow(compare, "query_id long, vec_id long, score double").distinct())
    order = W.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))


def neighbours_of_sampled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched among all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))

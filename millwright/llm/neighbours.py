"""Nearest neighbours with a tree of k-means clusters, searched best bin first.

The tree is fitted on a bounded sample; every row is filed under one of its leaves.  A
query walks the tree through a priority queue, always opening the closest cluster, and
so gets the leaves in the order in which they promise neighbours.  How many leaves it
visits is calibrated: a few rows are compared with the whole table, and the visits widen
until the leaves opened hold the wanted share of true neighbours.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.common import bounded_sample, record_batch, stored
from millwright.llm.vectors import common_size, k_means, matrix, nearest, usable

_BRANCHES = 8
_MOST_LEAVES = 4096
_BLOCK = 8192  # rows of a leaf that one task compares
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()), ("leaf", pa.int32())])
_FOUND_SQL = "query_id long, vec_id long, score double, leaf int"


@dataclass
class ClusterTree:
    """``children[i]`` are the nodes below node i; a node without any is leaf ``leaf[i]``."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int]

    @property
    def leaves(self) -> int:
        return max(self.leaf) + 1

    def file(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point belongs to: the closest cluster at every level."""
        out, todo = np.zeros(len(points), np.int32), [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
            elif len(rows):
                near = nearest(points[rows], self.centres[self.children[node]])
                todo += [(child, rows[near == i]) for i, child in enumerate(self.children[node])]
        return out

    def visits(self, point: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves of a best-bin-first walk."""
        queue, order = [(0.0, 0)], []
        while queue and len(order) < most:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                below = self.children[node]
                for distance, child in zip(((self.centres[below] - point) ** 2).sum(axis=1).tolist(), below):
                    heapq.heappush(queue, (distance, child))
            else:
                order.append(self.leaf[node])
        return order


def fit_tree(points: np.ndarray, leaves: int) -> ClusterTree:
    """Split the largest cluster again and again until there are about ``leaves``."""
    tree = ClusterTree(points.mean(axis=0, keepdims=True), [[]], [0])
    centres = [tree.centres[0]]
    largest = [(-len(points), 0, np.arange(len(points)))]
    count = 1
    while count < leaves and largest:
        _, node, rows = heapq.heappop(largest)
        found = k_means(points[rows], min(_BRANCHES, leaves - count + 1))
        if len(found) < 2:
            continue  # all its points coincide
        near = nearest(points[rows], found)
        for i, centre in enumerate(found):
            centres.append(centre)
            tree.children.append([])
            tree.leaf.append(-1)
            tree.children[node].append(len(centres) - 1)
            heapq.heappush(largest, (-int((near == i).sum()), len(centres) - 1, rows[near == i]))
        count += len(found) - 1
        largest = [x for x in largest if len(x[2])]
        heapq.heapify(largest)
    tree.centres = np.array(centres)
    ends = [i for i, below in enumerate(tree.children) if not below]
    tree.leaf = [-1] * len(centres)
    for number, node in enumerate(ends):
        tree.leaf[node] = number
    return tree


def _closest(ids: np.ndarray, points: np.ndarray, query: np.ndarray, own, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest of ``points`` by distance, then id; rows with the query's own id are left out."""
    distance = np.sqrt(((points - query) ** 2).sum(axis=1))
    distance[ids == own] = np.inf
    if len(ids) > k:
        limit = np.partition(distance, k - 1)[k - 1]
        rows = np.flatnonzero(distance <= limit)
    else:
        rows = np.arange(len(ids))
    rows = rows[np.isfinite(distance[rows])]
    rows = rows[np.lexsort((ids[rows], distance[rows]))][:k]
    return rows, distance[rows]


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, recall: float = 0.95, id_col: str = "vec_id",
                       vector_col: str = "embedding", sample_rows: int = 20_000, leaf_rows: int = 1024,
                       calibration_rows: int = 100) -> DataFrame:
    """The ``k`` nearest rows (Euclidean) found for every row that ``is_query`` (a condition) selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the distance); ties go
    to the smaller id, and a row is never its own neighbour.  Rows with a NULL id, or whose
    vector is NULL, empty, zero, not finite or of another length than most, take no part.
    ``sample_rows`` bounds the rows the tree is fitted on, ``calibration_rows`` those that
    are compared with the whole table to choose the number of leaves to visit.
    """
    spark = vectors.sparkSession
    good = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    good = good.where(F.size("vector") == common_size(good, "vector"))
    total = good.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = matrix(bounded_sample(good, sample_rows, "vec_id").select("vector").toArrow().column(0))
    shared = spark.sparkContext.broadcast(fit_tree(sample, min(_MOST_LEAVES, max(1, total // leaf_rows))))
    tree = shared.value

    def file(batches):
        for batch in batches:
            if batch.num_rows:
                leaf = shared.value.file(matrix(batch.column(1)))
                yield pa.record_batch([*batch.columns, pa.array(leaf)], names=["vec_id", "vector", "is_query", "leaf"])

    kind = good.schema["vector"].dataType.simpleString()
    filed = stored(good.mapInArrow(file, f"vec_id long, vector {kind}, is_query boolean, leaf int"), "filed-vectors")
    visits = _calibrate(filed, tree, k, recall, calibration_rows)
    # at most as many rows as the tree has leaves
    blocks = {r.leaf: -(-r["count"] // _BLOCK) for r in filed.groupBy("leaf").count().collect()}

    def walk(batches):
        for batch in batches:
            leaves = [[(leaf, block) for leaf in shared.value.visits(point, visits) for block in range(blocks.get(leaf, 0))]
                      for point in matrix(batch.column(1))]
            rows = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
            flat = [x for found in leaves for x in found]
            yield record_batch(pa.schema([("vec_id", pa.int64()), ("vector", batch.schema.field(1).type),
                                          ("leaf", pa.int32()), ("block", pa.int32())]),
                               batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                               [x[0] for x in flat], [x[1] for x in flat])

    queries = filed.where("is_query").select("vec_id", "vector").mapInArrow(
        walk, f"vec_id long, vector {kind}, leaf int, block int")
    many = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])
    candidates = filed.select("vec_id", "vector", "leaf",
                              F.pmod(F.xxhash64("vec_id"), F.element_at(many, F.col("leaf"))).cast("int").alias("block"))

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        ids, points = rows.column("vec_id").to_numpy(), matrix(rows.column("vector"))
        parts = []
        for own, query in zip(asked.column("vec_id").to_pylist(), matrix(asked.column("vector"))):
            near, distance = _closest(ids, points, query, own, k) if len(ids) else ([], [])
            parts.append((np.full(len(near), own), ids[near], distance))
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [[], [], []]
        return pa.table([*columns, np.zeros(len(columns[0]), np.int32)], schema=_FOUND)

    found = (candidates.groupBy("leaf", "block").cogroup(queries.groupBy("leaf", "block"))
             .applyInArrow(compare, _FOUND_SQL))
    return _best(found.dropDuplicates(["query_id", "vec_id", "score"]), k).select("query_id", "rank", "vec_id", "score")


def _calibrate(filed: DataFrame, tree: ClusterTree, k: int, recall: float, rows: int) -> int:
    """How many leaves a walk must visit for the wanted recall, by comparing some rows with all."""
    asked = bounded_sample(filed.select("vec_id", "vector"), rows, "vec_id").toArrow()
    ids, points = asked.column(0).to_pylist(), matrix(asked.column(1))

    def scan(batches):
        for batch in batches:
            known, others, leaf = batch.column(0).to_numpy(), matrix(batch.column(1)), batch.column(3).to_numpy()
            for own, query in zip(ids, points):
                near, distance = _closest(known, others, query, own, k)
                yield record_batch(_FOUND, np.full(len(near), own), known[near], distance, leaf[near])

    true = _best(filed.mapInArrow(scan, _FOUND_SQL), k).select("query_id", "leaf").collect()  # rows * k
    places = {own: {leaf: i for i, leaf in enumerate(tree.visits(point, tree.leaves))} for own, point in zip(ids, points)}
    needed = sorted(places[r.query_id][r.leaf] + 1 for r in true)
    return needed[min(len(needed), int(np.ceil(recall * len(needed)))) - 1] if needed else 1

"""Near-duplicate embeddings by search in a pruned neighbour graph.

Vectors are dealt to overlapping cluster shards: a vector also joins every shard in
which a vector close enough to it could have its home, so each link can be found in its
vector's home shard.  Every shard builds a flat graph whose edges are pruned where a
kept neighbour already leads the way; the edge lists of a vector's copies are united.  A
search starts at the medoid and at the vector itself, walks towards the closest nodes and
then spreads through all nodes in range.  A sample of searches is audited against full
comparison, and a shard that missed anything is compared in full.

A shard too large for one task is cut into parts.  Each part has its own searches; vectors of
different parts are compared in full, since a search among foreign nodes has no start nearby.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.common import bounded_sample, record_batch, stored
from millwright.llm.graph import connected_components
from millwright.llm.vectors import common_size, k_means, matrix, usable

_SHARD_ROWS = 2000      # wanted in a shard, per label
_PART_ROWS = 4096       # of a shard that one task searches at a time
_MOST_SHARDS = 1024
_NEAR, _FAR, _EDGES, _SPREAD, _BEYOND, _AUDITED = 48, 16, 24, 1.2, 0.05, 64


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pruned_edges(points: np.ndarray) -> np.ndarray:
    """Up to ``_EDGES`` neighbours of each unit vector (-1 where there are fewer).

    Of the nearest and some far vectors, the closest is kept, and with it go those that it
    is clearly closer to than the vector itself is; then the closest of the rest, and so on.
    """
    size = len(points)
    similarity = points @ points.T
    np.fill_diagonal(similarity, -2)
    near = np.argpartition(-similarity, min(_NEAR, size - 1) - 1, axis=1)[:, :_NEAR] if size > 1 else np.empty((1, 0), int)
    far = np.random.default_rng(5).integers(0, size, (size, _FAR))
    pool = np.concatenate([near, far], axis=1)
    own = np.arange(size)[:, None]
    distance = np.sqrt(np.maximum(2 - 2 * similarity[own, pool], 0))
    distance[pool == own] = np.inf
    edges = np.full((size, _EDGES), -1)
    for place in range(_EDGES):
        closest = distance.argmin(axis=1)
        open_ = np.isfinite(distance[own[:, 0], closest])
        if not open_.any():
            break
        kept = pool[own[:, 0], closest]
        edges[open_, place] = kept[open_]
        between = np.sqrt(np.maximum(2 - 2 * similarity[kept[:, None], pool], 0))
        distance[(_SPREAD * between <= distance) | (pool == kept[:, None])] = np.inf
    return edges


def search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, own: np.ndarray,
           least: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Pairs (query, point) with a cosine of ``least`` or more that a range-expanding walk finds, and
    how many points it compared.  ``own`` is the query's place among the points, or -1.

    The walk goes from the medoid to ever closer points, and from the query's own place through
    all points in range and just beyond.
    """
    visited = np.zeros((len(queries), len(points)), bool)
    medoid = int((points @ points.mean(axis=0)).argmax())
    everyone = np.arange(len(queries))
    home = own >= 0
    query = np.concatenate([everyone, everyone[home & (own != medoid)]])
    node = np.concatenate([np.full(len(queries), medoid), own[home & (own != medoid)]])
    closest = np.full(len(queries), -2.0)  # on the way from the medoid
    found, compared = [], 0
    while len(query):
        visited[query, node] = True
        near = np.concatenate([np.einsum("ij,ij->i", queries[query[at:at + 100_000]], points[node[at:at + 100_000]])
                               for at in range(0, len(query), 100_000)])  # bounded memory
        compared += len(query)
        hit = near >= least
        found.append((query[hit], node[hit]))
        step = np.where(node == own[query], -2.0, near)
        best = closest.copy()
        np.maximum.at(best, query, step)
        open_ = (near >= least - _BEYOND) | (step == best[query]) & (step > closest[query])
        closest = best
        query, node = np.repeat(query[open_], edges.shape[1]), edges[node[open_]].ravel()
        new = (node >= 0) & ~visited[query, node]
        query, node = np.divmod(np.unique(query[new] * len(points) + node[new]), len(points))
    return *(np.concatenate(x) for x in zip(*found)), compared


def _links(points, edges, queries, own, least) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) in range.  All are compared if a query is not among the points, or if one
    of a sample of searches missed a pair."""
    exact = bool((own < 0).any())
    if not exact:
        # searches from points with a neighbour just in range tell most, so half of the audited ones have a close edge
        first = np.einsum("ij,ij->i", queries, points[np.maximum(edges[own, 0], 0)])
        random = np.random.default_rng(9).permutation(len(queries))[:_AUDITED // 2]
        audited = np.union1d(random, np.argsort(-first)[:_AUDITED // 2])
        full = queries[audited] @ points.T >= least
        query, node, _ = search(points, edges, queries[audited], own[audited], least)
        exact = len(query) < full.sum()
    found = []
    for at in range(0, len(queries), 512):
        some = slice(at, at + 512)
        if exact:
            query, node = np.nonzero(queries[some] @ points.T >= least)
        else:
            query, node, _ = search(points, edges, queries[some], own[some], least)
        found.append((query + at, node))
    query, node = (np.concatenate(x) for x in zip(*found))
    other = node != own[query]
    return query[other], node[other]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label",
                           sample_rows: int = 20_000) -> DataFrame:
    """One row per input row: ``vec_id``, ``n_links`` (other rows of the same label with a cosine of
    at least ``least``), ``component_id`` (the smallest id reachable by links) and ``kept``.

    Rows with a NULL label, and vectors that are NULL, empty, zero or not finite, have no
    links; vectors of different length never link.  Equal vectors of a label are compared
    once.  ``sample_rows`` bounds the rows that the shards' centres are fitted on.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    takes_part = usable(F.col("vector")) & F.col("label").isNotNull()
    rows = rows.withColumn("name", F.when(takes_part, F.xxhash64("label", "vector")))
    classes = stored(rows.where("name IS NOT NULL").groupBy("name", "label", "vector").agg(F.count("*").alias("copies"))
                     .withColumn("size", F.size("vector")), "vectors")
    pairs = _class_links(classes, least, sample_rows) if not classes.isEmpty() else spark.createDataFrame(
        [], "name long, links long, near long")
    links = pairs.groupBy("name").agg(F.sum("links").alias("links"))
    groups = connected_components(pairs.where("near IS NOT NULL").select(F.col("name").alias("a"), F.col("near").alias("b")))
    per_class = stored(classes.select("name", "copies").join(links, "name", "left")
                       .join(groups.withColumnRenamed("node", "name"), "name", "left")
                       .select("name", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                               F.coalesce("component", "name").alias("component")), "vector-classes")
    members = stored(rows.drop("vector", "label").join(per_class, "name", "left"), "vector-members")
    lowest = stored(members.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("component_id")),
                    "lowest")
    component = F.coalesce("component_id", "vec_id")
    return members.join(lowest, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _class_links(classes: DataFrame, least: float, sample_rows: int) -> DataFrame:
    """Per distinct vector and part of its shard: how many rows it links with there, and one class it is tied to."""
    size = common_size(classes, "vector")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0]
    sample = bounded_sample(classes.where(F.col("size") == size), sample_rows, "name").select("vector").toArrow().column(0)
    centres = k_means(_unit(matrix(sample)), min(_MOST_SHARDS, max(1, largest // _SHARD_ROWS)))
    reach = np.sqrt(max(0.0, 2 - 2 * least)) + 1e-9
    kinds = "name long, label {0}, size int, vector {1}, copies long, shard int, home boolean".format(
        classes.schema["label"].dataType.simpleString(), classes.schema["vector"].dataType.simpleString())

    def deal(batches):
        for batch in batches:
            shards = []
            for vector, length in zip(batch.column("vector"), batch.column("size").to_pylist()):
                if length != size or len(centres) == 1:
                    shards.append(([0], 0))
                    continue
                unit = np.array(vector.as_py(), np.float64)
                unit /= np.linalg.norm(unit)
                away = ((centres - unit) ** 2).sum(axis=1)
                home = int(away.argmin())
                # distance to the plane halfway between two centres, which a close vector may lie beyond
                beyond = away - away[home] <= 2 * reach * np.linalg.norm(centres - centres[home], axis=1)
                shards.append((np.flatnonzero(beyond).tolist(), home))
            at = pa.array(np.repeat(np.arange(len(shards)), [len(s) for s, _ in shards]))
            columns = [batch.column(c).take(at) for c in ("name", "label", "size", "vector", "copies")]
            yield pa.record_batch([*columns, pa.array([s for some, _ in shards for s in some], pa.int32()),
                                   pa.array([s == home for some, home in shards for s in some], pa.bool_())],
                                  names=["name", "label", "size", "vector", "copies", "shard", "home"])

    dealt = stored(classes.mapInArrow(deal, kinds), "shards")
    key = ["label", "size", "shard"]
    parts = stored(dealt.groupBy(*key).agg(F.ceil(F.count("*") / _PART_ROWS).cast("int").alias("parts")), "shard-parts")
    dealt = dealt.join(parts, key).withColumn("part", F.pmod(F.xxhash64("name"), F.col("parts")).cast("int"))

    def build(group: pa.Table) -> pa.Table:
        names = group.column("name").to_numpy()
        edges = pruned_edges(_unit(matrix(group.column("vector"))))
        return pa.table([names, [names[e[e >= 0]].tolist() for e in edges]],
                        schema=pa.schema([("name", pa.int64()), ("edges", pa.list_(pa.int64()))]))

    graph = (dealt.select("name", "vector", *key, "part").groupBy(*key, "part")
             .applyInArrow(build, "name long, edges array<long>")
             .groupBy("name").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")))
    # each part of a shard meets the home vectors of every part
    asked = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("asked")
    nodes = stored(dealt.join(stored(graph, "graph"), "name"), "nodes")
    among = (nodes.select("name", "vector", "copies", "edges", *key, "part", asked)
             .withColumn("edges", F.when(F.col("part") == F.col("asked"), F.col("edges")).otherwise(F.array())))
    queries = nodes.where("home").select("name", "vector", *key, F.col("part").alias("asked"),
                                         F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    result = pa.schema([("name", pa.int64()), ("links", pa.int64()), ("near", pa.int64())])

    def find(points: pa.Table, home: pa.Table) -> pa.Table:
        if not points.num_rows or not home.num_rows:
            return result.empty_table()
        order = np.argsort(points.column("name").to_numpy())
        names, copies = points.column("name").to_numpy()[order], points.column("copies").to_numpy()[order]
        place = lambda ids: np.where(names[np.minimum(np.searchsorted(names, ids), len(names) - 1)] == ids,
                                     np.searchsorted(names, ids), -1)
        lists = points.column("edges").combine_chunks()
        lengths = np.diff(lists.offsets.to_numpy())
        edges = np.full((len(names), int(lengths.max(initial=0)) or 1), -1)
        row = np.repeat(np.arange(len(names)), lengths)
        edges[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = place(lists.flatten().to_numpy())
        asking = home.column("name").to_numpy()
        query, node = _links(_unit(matrix(points.column("vector")))[order], edges[order],
                             _unit(matrix(home.column("vector"))), place(asking), least)
        links = np.bincount(query, copies[node], minlength=len(asking)).astype(np.int64)
        ends = np.unique(np.concatenate([asking, names[node]]))
        one, other = np.searchsorted(ends, asking[query]), np.searchsorted(ends, names[node])
        root = np.arange(len(ends))
        while len(one):  # the smallest end reachable inside this part ties its links together
            before = root.copy()
            np.minimum.at(root, one, before[other])
            np.minimum.at(root, other, before[one])
            root = root[root]
            if (root == before).all():
                break
        tied = np.unique(np.concatenate([one, other])).astype(np.int64)
        return pa.concat_tables([
            pa.table([asking, links, pa.nulls(len(asking), pa.int64())], schema=result),
            pa.table([ends[tied], np.zeros(len(tied), np.int64), ends[root[tied]]], schema=result)])

    return stored(among.groupBy(*key, "part", "asked").cogroup(queries.groupBy(*key, "part", "asked"))
                  .applyInArrow(find, "name long, links long, near long"), "vector-links")

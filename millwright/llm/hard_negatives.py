"""Hard negatives: rows of another label that score almost as high as an anchor's own positives.

Scores are inner products.  Adding one coordinate, the square root of (longest squared length - own
squared length), gives all rows the same length; then a higher score is exactly a smaller distance, and
a window of scores is a ring around the anchor.

Rows are filed in a tree of multiway splits: each node holds split points, and a row goes to the
nearest one.  Each split point keeps the smallest and largest distance to the rows below every
sibling.  A ring that no such range can reach rules the sibling out, with all below it.  The leaves
that remain are compared in full, so results are exact whatever the tree looks like.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.common import bounded_sample, in_slices, record_batch, stored
from millwright.llm.vectors import common_size, matrix

_BRANCHES = 8
_DEPTH = 4           # at most 8^4 leaves; larger tables get larger leaves, cut into blocks
_BLOCK = 8192        # rows of a leaf that one task compares
_ASKED = 16_384      # anchors that one task compares them with
_CELLS = 2_000_000   # scores held at once
_ROUTED = 16_384     # rows of a batch of anchors sent to leaves
_LONGEST = float(1 << 50)  # squared length up to which scores are exact in doubles


@dataclass
class Split:
    """A node: its split points, what lies below each, and how far rows below ``j`` are from point ``i``.

    What lies below is a leaf's number or another node.  Tell them apart by the number: tasks get nodes
    and code separately, and a node's class there is not the one that the code names.
    """

    points: np.ndarray
    below: list[Split | int] = field(default_factory=list)
    number: int = 0
    least: np.ndarray | None = None
    most: np.ndarray | None = None


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(axis=1)[:, None] + (points ** 2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def _spread_points(rows: np.ndarray, count: int) -> np.ndarray:
    """Of some rows drawn at random, ``count`` that lie far apart: each next one is the farthest
    from those already taken.  Drawing first keeps lone outliers from becoming split points."""
    rows = rows[np.random.default_rng(3).permutation(len(rows))[:8 * count]]
    chosen = [0]
    nearest = _distances(rows, rows[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


def fit_splits(rows: np.ndarray, depth: int) -> tuple[list[Split], int]:
    """The nodes of a tree (its root first) and its number of leaves, for a sample of rows."""
    nodes, leaves = [], 0

    def grow(part: np.ndarray, levels: int) -> Split | int:
        nonlocal leaves
        points = _spread_points(part, _BRANCHES) if levels and len(part) else part[:0]
        if len(points) < 2:
            leaves += 1
            return leaves - 1
        node = Split(points, number=len(nodes))
        nodes.append(node)
        nearest = _distances(part, points).argmin(axis=1)
        node.below = [grow(part[nearest == i], levels - 1) for i in range(len(points))]
        return node

    grow(rows, depth)
    return nodes, max(leaves, 1)


def file_rows(nodes: list[Split], rows: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """The leaf of each row, and (node, split point, sibling, least, most distance) on the way there."""
    leaf, ranges = np.zeros(len(rows), np.int32), []
    todo = [(nodes[0], np.arange(len(rows)))] if nodes and len(rows) else []
    while todo:
        node, part = todo.pop()
        distance = _distances(rows[part], node.points)
        nearest = distance.argmin(axis=1)
        for j, below in enumerate(node.below):
            mine = nearest == j
            if mine.any():
                ranges += [(node.number, i, j, float(a), float(b)) for i, (a, b) in enumerate(
                    zip(distance[mine].min(axis=0), distance[mine].max(axis=0)))]
                if isinstance(below, int):
                    leaf[part[mine]] = below
                else:
                    todo.append((below, part[mine]))
    return leaf, ranges


def leaves_in_rings(nodes: list[Split], anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray,
                    slack: float) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, leaf) for every leaf that may hold a row inside one of an anchor's rings.

    ``inner`` and ``outer`` hold the radii of each anchor's rings; unused ones have an infinite inner radius.
    """
    if not nodes:
        return np.arange(len(anchors)), np.zeros(len(anchors), np.int64)
    found, todo = [], [(nodes[0], np.arange(len(anchors)))]
    while todo:
        node, part = todo.pop()
        away = _distances(anchors[part], node.points)[:, :, None]
        # rows in the ring are at least so near to, and at most so far from, each split point
        near = np.maximum(away - outer[part][:, None], inner[part][:, None] - away) - slack
        far = away + outer[part][:, None] + slack
        for j, below in enumerate(node.below):
            meets = ((near <= node.most[:, j][None, :, None]) & (far >= node.least[:, j][None, :, None])).all(axis=1)
            reached = part[(meets & np.isfinite(inner[part])).any(axis=1)]
            if len(reached) and isinstance(below, int):
                found.append((reached, np.full(len(reached), below)))
            elif len(reached):
                todo.append((below, reached))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64))


_FOUND = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
_FOUND_SQL = "anchor_id long, slot long, vec_id long, score long"


def _best_in_windows(rows: pa.Table, asked: pa.Table, same_label: bool, k: int) -> pa.Table:
    """Of one block of a leaf, each window's ``k`` rows with the highest scores (ties: smaller id)."""
    out = []
    if rows.num_rows and asked.num_rows:
        rows = rows.sort_by("vec_id")
        ids, labels, points = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), matrix(rows.column("vector"))
        own, own_label = asked.column("vec_id").to_numpy(), asked.column("label").to_numpy()
        anchors, step = matrix(asked.column("vector")), max(1, _CELLS // len(ids))
        slots, low, high = (matrix(asked.column(c)) for c in ("slots", "low", "high"))
        for at in range(0, len(own), step):
            part = slice(at, at + step)
            scores = anchors[part] @ points.T
            allowed = (own_label[part, None] == labels) == same_label
            allowed &= own[part, None] != ids
            for w in range(slots.shape[1]):
                q, r = np.nonzero(allowed & (scores >= low[part, w, None]) & (scores <= high[part, w, None]))
                order = np.lexsort((r, -scores[q, r], q))
                q, r = q[order], r[order]
                first = np.searchsorted(q, q)  # where each anchor's rows begin
                best = np.arange(len(q)) - first < k
                q, r = q[best], r[best]
                out.append((own[part][q], slots[part][q, w], ids[r], scores[q, r]))
    columns = [np.concatenate(x).astype(np.int64) for x in zip(*out)] if out else [[], [], [], []]
    return pa.table([pa.array(c, pa.int64()) for c in columns], schema=_FOUND)


@dataclass
class _Index:
    """Rows filed under the leaves of a tree, and what is needed to find those in a ring."""

    filed: DataFrame
    nodes: object      # broadcast list of splits
    longest: float     # greatest squared length
    blocks: dict[int, int]
    kind: str

    def search(self, asked: DataFrame, anchors: int, same_label: bool, k: int) -> DataFrame:
        """The ``k`` best rows for each window of ``asked`` (vec_id, label, vector, slots, low, high)."""
        nodes, longest, blocks, groups = self.nodes, self.longest, self.blocks, -(-anchors // _ASKED)

        def route(batches):
            for batch in in_slices(batches, 1000):
                vectors = matrix(batch.column(2))
                low, high = matrix(batch.column(4)), matrix(batch.column(5))
                total = (vectors ** 2).sum(axis=1)[:, None] + longest
                outer = np.sqrt(np.maximum(total - 2 * np.maximum(low, -total), 0))
                inner = np.where(low <= high, np.sqrt(np.maximum(total - 2 * np.minimum(high, total / 2), 0)), np.inf)
                raised = np.column_stack([vectors, np.zeros(len(vectors))])
                rows, leaves = leaves_in_rings(nodes.value, raised, inner, outer, 1e-6 * longest ** 0.5)
                count = np.array([blocks.get(int(x), 0) for x in leaves], np.int64)
                block = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                rows, leaves = np.repeat(rows, count), np.repeat(leaves, count)
                for at in range(0, len(rows), _ROUTED):  # an anchor may be sent to every leaf
                    part = slice(at, at + _ROUTED)
                    sent = [c.take(pa.array(rows[part])) for c in batch.columns]
                    yield pa.record_batch([*sent, pa.array(leaves[part].astype(np.int32)), pa.array(block[part].astype(np.int32))],
                                          names=[*batch.schema.names, "leaf", "block"])

        group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("part")
        lists = "slots array<double>, low array<double>, high array<double>"
        routed = asked.mapInArrow(route, f"vec_id long, label long, vector {self.kind}, {lists}, leaf int, block int")
        rows = self.filed.select("vec_id", "label", "vector", "leaf", "block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
        keys = ["leaf", "block", "part"]
        found = rows.groupBy(*keys).cogroup(routed.select("*", group).groupBy(*keys)).applyInArrow(
            lambda left, right: _best_in_windows(left, right, same_label, k), _FOUND_SQL)
        place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", place).where(F.col("rank") <= k)


def _build(rows: DataFrame, keep: int, sample_rows: int, leaf_rows: int) -> tuple[_Index, pa.Table] | None:
    """File all rows in a tree fitted on a bounded sample; None for an empty table."""
    # Of equal rows only the smallest ids can be among the first ones of any window.
    copy = F.row_number().over(Window.partitionBy("label", "vector").orderBy("vec_id"))
    distinct = stored(rows.withColumn("copy", copy).where(F.col("copy") <= keep).drop("copy"), "distinct-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    total, longest = distinct.agg(F.count(F.lit(1)), F.max(square)).first()
    if not total:
        return None
    sample = bounded_sample(distinct, sample_rows, "vec_id").toArrow()

    def raised(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0))])

    depth = min(_DEPTH, max(0, round(np.log(total / leaf_rows) / np.log(_BRANCHES))))
    nodes, leaves = fit_splits(raised(matrix(sample.column("vector"))), depth)
    context = rows.sparkSession.sparkContext
    fitted = context.broadcast(nodes)
    kind = distinct.schema["vector"].dataType.simpleString()

    def measure(batches):
        """The distance ranges of each batch (few rows), merged below."""
        for batch in batches:
            _, ranges = file_rows(fitted.value, raised(matrix(batch.column(0))))
            schema = pa.schema([("node", pa.int32()), ("i", pa.int32()), ("j", pa.int32()), ("least", pa.float64()),
                                ("most", pa.float64())])
            yield record_batch(schema, *(zip(*ranges) if ranges else [[]] * 5))

    def file(batches):
        for batch in batches:
            leaf, _ = file_rows(fitted.value, raised(matrix(batch.column(2))))
            yield pa.record_batch([*batch.columns, pa.array(leaf)], names=["vec_id", "label", "vector", "leaf"])

    if nodes:
        for node in nodes:
            node.least = np.full((len(node.points), len(node.points)), np.inf)
            node.most = np.full((len(node.points), len(node.points)), -np.inf)
        ranges = distinct.select("vector").mapInArrow(measure, "node int, i int, j int, least double, most double")
        for r in ranges.groupBy("node", "i", "j").agg(F.min("least"), F.max("most")).collect():  # nodes * 64
            nodes[r[0]].least[r[1], r[2]], nodes[r[0]].most[r[1], r[2]] = r[3], r[4]
    filed = stored(distinct.select("vec_id", "label", "vector").mapInArrow(
        file, f"vec_id long, label long, vector {kind}, leaf int"), "filed-vectors")
    blocks = {r.leaf: -(-r["count"] // _BLOCK) for r in filed.groupBy("leaf").count().collect()}  # a row a leaf
    many = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])
    filed = filed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.element_at(many, F.col("leaf"))).cast("int"))
    return _Index(filed, context.broadcast(nodes), longest, blocks, kind), sample


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80,
                        high_percent: int = 100, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", sample_rows: int = 10_000, leaf_rows: int = 8192) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives within a window of scores.

    Components become ``floor(scale * x)`` and a score is the inner product with the anchor, exact in
    integers.  Higher scores come first, ties by the smaller id.  An anchor's positives are its first
    other rows of the same label; the negatives of a positive are the first rows of another label whose
    score is between ``low_percent`` and ``high_percent`` percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows take no part when the id, label or vector is NULL, a component is NULL or not
    finite, the vector is empty or of another length than most, or its squared length after scaling exceeds
    2^50.  Of rows with one id the smallest by label and vector counts.  ``sample_rows`` bounds the rows
    that the tree is fitted on.
    """
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    good = good.where(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x) <= _LONGEST)
    good = good.where(F.size("vector") == common_size(good, "vector")).groupBy("vec_id").agg(
        F.max("is_anchor").alias("is_anchor"), F.min(F.struct("label", "vector")).alias("row"))
    good = stored(good.select("vec_id", "is_anchor", "row.label", "row.vector"), "scaled-vectors")
    built = _build(good.drop("is_anchor"), max(positives + 1, negatives), sample_rows, leaf_rows)
    if built is None:
        return vectors.sparkSession.createDataFrame([], result)
    index, sample = built
    anchors = good.where("is_anchor").select("vec_id", "label", "vector")
    count = max(1, anchors.count())

    # The sample already holds some rows of each label: an anchor's positives score at least as high as its
    # best ones there, which keeps the first search from visiting every leaf.
    known_ids, known_labels = sample.column("vec_id").to_numpy(), sample.column("label").to_numpy()
    known = vectors.sparkSession.sparkContext.broadcast((known_ids, known_labels, matrix(sample.column("vector"))))

    def bound(batches):
        for batch in batches:
            ids, labels, points = known.value
            lows, mine, own = [], batch.column(1).to_numpy(), batch.column(0).to_numpy()
            for label, vec_id, vector in zip(mine, own, matrix(batch.column(2))):
                scores = points[(labels == label) & (ids != vec_id)] @ vector
                lows.append([float(np.partition(scores, -positives)[-positives]) if len(scores) >= positives else -np.inf])
            lists = pa.list_(pa.float64())
            yield pa.record_batch([*batch.columns, pa.array([[0.0]] * len(lows), lists), pa.array(lows, lists),
                                   pa.array([[np.inf]] * len(lows), lists)],
                                  names=["vec_id", "label", "vector", "slots", "low", "high"])

    lists = "slots array<double>, low array<double>, high array<double>"
    asked = anchors.mapInArrow(bound, f"vec_id long, label long, vector {index.kind}, {lists}")
    first = stored(index.search(asked, count, True, positives).select("anchor_id", "rank", "vec_id", "score"), "positives")

    # One window per positive; unused places hold an empty window.
    numbered = F.sort_array(F.collect_list(F.struct("rank", "score")))
    windows = first.groupBy(F.col("anchor_id").alias("vec_id")).agg(numbered.alias("found"))
    places = F.sequence(F.lit(0), F.lit(positives - 1))

    def share(i: Column, percent: int) -> Column:
        return F.get("found", i)["score"] * percent / 100

    asked = anchors.join(windows, "vec_id").select(
        "vec_id", "label", "vector", F.transform(places, lambda i: (i + 1).cast("double")).alias("slots"),
        F.transform(places, lambda i: F.coalesce(F.ceil(share(i, low_percent)), F.lit(1)).cast("double")).alias("low"),
        F.transform(places, lambda i: F.coalesce(F.floor(share(i, high_percent)), F.lit(0)).cast("double")).alias("high"))
    second = index.search(asked, count, False, negatives)
    chosen = first.select("anchor_id", F.col("rank").cast("long").alias("slot"), F.col("vec_id").alias("positive_id"),
                          F.col("score").alias("positive_score"))
    return second.join(chosen, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))

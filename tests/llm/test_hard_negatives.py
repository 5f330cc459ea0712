"""Hard negatives against brute force, on clustered and on structureless vectors, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from millwright.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def brute_force(rows, anchor_every):
    ids = np.array([r[0] for r in rows])
    points = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    labels = np.array([r[2] for r in rows])
    out = set()
    for a in np.flatnonzero(ids % anchor_every == 0):
        scores = points @ points[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fit[:5], 1)}
    return {tuple(int(x) for x in row) for row in out}


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_brute_force(spark, spread):
    random = np.random.default_rng(8)
    centres = random.normal(size=(12, 8))
    points = centres[random.integers(0, 12, 1500)] + random.normal(0, spread, (1500, 8))
    points[1000:1300] = points[7]  # a large group of equal vectors
    rows = [(i, [float(x) for x in p], int(i) % 4, "clash") for i, p in enumerate(points)]
    odd = [(None, [1.0] * 8, 1, ""), (5000, None, 1, ""), (5100, [float("nan")] * 8, 1, ""), (5200, [1.0, None] * 4, 1, ""),
           (5300, [1.0] * 8, None, ""), (5400, [1.0], 1, ""), (5500, [1e30] * 8, 1, ""), (5600, [], 1, "")]
    table = spark.createDataFrame(rows + odd + rows[:50], SCHEMA)
    got = hard_negatives.mine_hard_negatives(table, table.vec_id % 100 == 0, sample_rows=400, leaf_rows=60).collect()
    assert {tuple(r) for r in got} == brute_force(rows, 100)
    assert len(got) == len(set(got)) > 100


def test_rings_rule_out_leaves_but_never_a_row_inside():
    random = np.random.default_rng(1)
    rows = random.normal(size=(20, 3))[random.integers(0, 20, 2000)] * 5 + random.normal(0, 0.1, (2000, 3))
    nodes, leaves = hard_negatives.fit_splits(rows[:500], 2)
    for node in nodes:
        node.least, node.most = np.full((2, len(node.points), len(node.points)), [[[np.inf]], [[-np.inf]]])
    leaf, ranges = hard_negatives.file_rows(nodes, rows)
    for n, i, j, least, most in ranges:
        nodes[n].least[i, j], nodes[n].most[i, j] = least, most
    anchors, inner, outer = rows[:50], np.full((50, 1), 1.0), np.full((50, 1), 3.0)
    found = set(zip(*(x.tolist() for x in hard_negatives.leaves_in_rings(nodes, anchors, inner, outer, 1e-9))))
    distance = np.sqrt(((anchors[:, None] - rows) ** 2).sum(axis=2))
    needed = {(q, int(leaf[r])) for q, r in zip(*np.nonzero((distance >= 1) & (distance <= 3)))}
    assert needed <= found and len(found) < 0.6 * 50 * leaves


def test_no_rows_and_no_positives(spark):
    table = spark.createDataFrame([(0, [1.0], 1, ""), (1, [1.0], 2, "")], SCHEMA)
    assert not hard_negatives.mine_hard_negatives(table, table.vec_id == 0).collect()
    assert not hard_negatives.mine_hard_negatives(table.where("false"), table.vec_id == 0).collect()


def test_trees_with_splits_below_splits(spark):
    random = np.random.default_rng(5)
    rows = [(i, [float(x) for x in p], i % 4, "") for i, p in enumerate(random.normal(size=(1200, 6)))]
    table = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine_hard_negatives(table, table.vec_id % 100 == 0, sample_rows=600, leaf_rows=12)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 100)

"""Embedding operators against brute force, and web archives read back."""

from __future__ import annotations

import hashlib
import io
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from millwright.llm import neighbours, vector_groups, warc

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def points():
    random = np.random.default_rng(2)
    far = random.normal(size=(300, 16))
    near = far[:40].repeat(3, axis=0) + random.normal(0, 0.05, (120, 16))
    return np.concatenate([far, near, far[:5]]).astype(np.float32)


@pytest.fixture(scope="module")
def vectors(spark, points):
    rows = [(i, [float(x) for x in p], i % 3 if i % 7 else 1) for i, p in enumerate(points)]
    odd = [(1000, None, 1), (1001, [], 1), (1002, [0.0] * 16, 1), (1003, [float("nan")] * 16, 1), (1004, [None] * 16, 1),
           (1005, [1.0, 2.0], 1), (1006, [1.0] * 16, None), (1007, [1.0, 2.0], 1)]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_nearest_neighbours(vectors, points):
    known = np.concatenate([points, np.ones((1, 16), np.float32)]).astype(np.float64)
    ids = np.append(np.arange(len(points)), 1006)
    got = neighbours.nearest_neighbours(vectors, vectors.vec_id % 20 == 0, k=5, leaf_rows=40).collect()
    hits = 0
    for query in range(0, len(points), 20):
        distance = np.sqrt(((known - known[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:5]
        found = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == [1, 2, 3, 4, 5]
        hits += len({r.vec_id for r in found} & set(ids[order].tolist()))
    assert hits >= 0.9 * 5 * len(range(0, len(points), 20))
    assert not neighbours.nearest_neighbours(vectors.where("false"), vectors.vec_id == 1).collect()


def test_near_duplicate_vectors(vectors, points):
    unit = points.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([i % 3 if i % 7 else 1 for i in range(len(points))])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    low = np.arange(len(points))
    for _ in low:
        low = np.array([low[row].min() for row in linked])
    got = {r.vec_id: r for r in vector_groups.near_duplicate_vectors(vectors).collect()}
    assert [got[i].n_links for i in range(len(points))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(points))] == low.tolist()
    assert got[1007].component_id == 1005 and not got[1007].kept
    assert all(got[i].n_links == 0 and got[i].kept for i in (1000, 1001, 1002, 1003, 1004, 1006))


def test_rare_links_between_parts_of_a_shard(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "_SHARD_ROWS", 3000)
    monkeypatch.setattr(vector_groups, "_PART_ROWS", 1500)
    random = np.random.default_rng(6)
    far = random.normal(size=(20, 48))[random.integers(0, 20, 6000)] + random.normal(0, 0.4, (6000, 48))
    points = np.concatenate([far, far[:60] + random.normal(0, 0.05, (60, 48))]).astype(np.float32)
    unit = points / np.linalg.norm(points.astype(np.float64), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert links.sum() == 120
    rows = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)], SCHEMA)
    got = {r.vec_id: r for r in vector_groups.near_duplicate_vectors(rows).collect()}
    assert sum(r.n_links for r in got.values()) == 120
    assert [got[i].n_links for i in range(len(points))] == links.tolist()
    assert [got[6000 + i].component_id for i in range(60)] == list(range(60))


def test_pages_survive_the_archive(spark):
    long = "é" * 600
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", long)]
    packages = warc.write_packages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, bytes(r.payload))
                 for r in warc.read_packages(packages).collect())
    digest = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    assert got == [(0, "revisit", 2, 1200, digest(long), b""), (1, "revisit", 2, 1200, digest(long), b""),
                   (2, "response", None, 1200, digest(long), long.encode()), (3, "response", None, 5, digest("short"), b"short"),
                   (4, "response", None, 5, digest("short"), b"short"), (5, "response", None, 0, digest(""), b"")]


def test_members_of_a_zip64_file(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # writes the wide fields that large packages need
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("first", b"x" * 50)
        package.writestr("packed", b"y" * 50, zipfile.ZIP_DEFLATED)
        package.writestr("second", b"z" * 20)
    data = file.getvalue()
    found = warc.members(pa.BufferReader(data))
    assert {name: data[at:at + size] for name, (at, size) in found.items()} == {"first": b"x" * 50, "second": b"z" * 20}
    with pytest.raises(ValueError):
        warc.members(pa.BufferReader(b"no archive"))


@pytest.mark.parametrize("noise", [0.01, 0.04])
def test_walks_compare_few_points_and_find_most_links(noise):
    """Groups of close vectors among many lone ones, and one chain of vectors that each link with the next."""
    random = np.random.default_rng(4)
    lone = random.normal(size=(1500, 32))
    angle = np.arange(60) * 0.15
    chain = np.zeros((60, 32))
    chain[:, 0], chain[:, 1] = np.cos(angle), np.sin(angle)
    points = np.concatenate([lone, lone[:100].repeat(5, axis=0) + random.normal(0, noise, (500, 32)), chain])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    own = np.arange(len(points))
    query, node, compared = vector_groups.search(points, vector_groups.pruned_edges(points), points, own, 0.98)
    true = int((points @ points.T >= 0.98).sum()) - len(points)
    assert (query != node).sum() >= 0.9 * true
    assert compared < 0.25 * len(points) ** 2

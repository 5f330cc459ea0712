"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (columns ``a`` and ``b``):
    rows of ``node`` and ``component``.

    Two steps alternate until nothing changes: every node's larger neighbours are linked
    to its smallest neighbour, then every node and its smaller neighbours are.  Each turn
    at least halves the way to the smallest node, and its links are written out.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = _fingerprint(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = (both.where("b > a").join(stored(lowest, "lowest"), "a")
                .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        wide = stored(wide, "links")
        lowest = stored(wide.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        edges = stored(
            wide.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
        before, state = state, _fingerprint(edges)
        if before == state:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
    return tuple(row)

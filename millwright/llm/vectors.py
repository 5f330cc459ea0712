"""Shared steps on embedding tables: which vectors count, and clusters of a sample."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors that are neither NULL, empty nor zero and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def common_size(df: DataFrame, vector_col: str) -> int:
    """The most frequent vector length (the smaller one of a tie); 0 for an empty table."""
    row = (df.groupBy(F.size(vector_col).alias("size")).count()
           .orderBy(F.desc("count"), "size").first())
    return row["size"] if row else 0


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def k_means(points: np.ndarray, k: int, turns: int = 8, seed: int = 3) -> np.ndarray:
    """Centres of at most ``k`` clusters (fewer when points coincide)."""
    random = np.random.default_rng(seed)
    distinct = np.unique(points, axis=0)
    centres = distinct[random.choice(len(distinct), min(k, len(distinct)), replace=False)]
    for _ in range(turns):
        near = nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        counts = np.bincount(near, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)

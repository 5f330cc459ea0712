"""Keep one row per key with a deterministic survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survivor_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Default survivor order: every non-key column in table order, ascending,
    NULLs last.  A total order, so the survivor never depends on partitioning."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per ``keys``: the first under ``order`` (default :func:`survivor_order`).

    Plans as one hash shuffle on the key followed by a sort and a row-number
    filter; keys here are record ids, so the shuffle spreads evenly even when one
    machine sends a large share of the rows.
    """
    order = list(order) if order is not None else survivor_order(df, keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_survivor_rank", F.row_number().over(w)) \
        .where(F.col("_survivor_rank") == 1).drop("_survivor_rank")

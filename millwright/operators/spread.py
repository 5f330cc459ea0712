"""Spread a scan over more tasks before CPU-heavy row work, when it is too narrow."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin the rows over ``defaultParallelism`` tasks when the input has
    fewer partitions than that.

    Large inputs already scan in many tasks and are returned unchanged; a table
    stored in a handful of row groups would otherwise be parsed by one or two
    cores.  Only use it on a plain scan (counting its partitions runs no job).
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # remote sessions expose neither; keep the scan as it is
        return df
    return df if partitions >= cores else df.repartition(cores)

"""Idempotent micro-batch writes: each batch overwrites its own partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch_partition(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch under ``batch_id=<n>``, replacing that partition only.

    A replayed batch has the same id and the same rows, so the rewrite leaves
    the log as if the batch had run once.
    """
    batch.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)

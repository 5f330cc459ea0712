"""Cleaning steps shared by the indicator jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.timefmt import elapsed_seconds, whole_seconds
from millwright.operators.dedup import keep_first

INTERVAL_KEY = ["change_id", "change_machine_id"]
INTERVAL_COLUMNS = ["change_machine_record_id", "change_record_state", "change_start_time",
                    "change_end_time", "change_record_data", "change_handle_state"]


def first_by_key_projected(df: DataFrame, keys: Sequence[str], order_columns: Sequence[str],
                           needed: Sequence[str]) -> DataFrame:
    """One row per key, the survivor being first under ``order_columns`` ascending,
    NULLs last, returning only ``keys`` and the columns up to the last needed one.

    Ordering by a prefix of the survivor order yields a row that agrees with the
    full-order survivor on every prefix column, so the wide trailing columns
    (XML payloads) are never read for jobs that do not use them.
    """
    last = max(order_columns.index(c) for c in needed)
    prefix = list(order_columns[: last + 1])
    narrow = df.select(*keys, *prefix)
    if len(prefix) == 1:
        # min() skips NULLs, i.e. ascending with NULLs last: a hash aggregate.
        return narrow.groupBy(*keys).agg(F.min(prefix[0]).alias(prefix[0]))
    return keep_first(narrow, keys, [F.col(c).asc_nulls_last() for c in prefix])


def clean_intervals(changes: DataFrame, needed: Sequence[str] = ("change_record_state", "change_start_time",
                                                                  "change_end_time"),
                    clean: bool = False) -> DataFrame:
    """State intervals, one per (change_id, change_machine_id), times in whole seconds.

    The survivor among re-sent rows is the first by the other columns in table
    order, NULLs last, so an interval closed later replaces its open version.
    ``clean=True`` declares the input already one row per key (a detail-layer
    table) and skips that shuffle.  Adds ``secs`` (end - start, NULL while open).
    """
    if clean:
        last = max(INTERVAL_COLUMNS.index(c) for c in needed)
        iv = changes.select(*INTERVAL_KEY, *INTERVAL_COLUMNS[: last + 1])
    else:
        iv = first_by_key_projected(changes, INTERVAL_KEY, INTERVAL_COLUMNS, needed)
    iv = iv.withColumn("change_start_time", whole_seconds("change_start_time")) \
        .withColumn("change_end_time", whole_seconds("change_end_time"))
    return iv.withColumn("secs", elapsed_seconds("change_start_time", "change_end_time"))


def machine_workshops(machines: DataFrame) -> DataFrame:
    """``(machine_id, machine_factory)``, one row per machine; a machine listed in
    several workshops keeps the lowest workshop number (the survivor rule)."""
    return machines.groupBy(F.col("base_machine_id").alias("machine_id")) \
        .agg(F.min("machine_factory").alias("machine_factory"))

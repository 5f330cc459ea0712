"""Overlap and point-in-interval questions answered by counting, without pairing rows.

Intervals become events: +1 at the start, -1 at the end.  A running sum of the events says how
many intervals are open at a moment, and a second one how many seconds they have covered so far.
Each event or question is one row, so the work grows with the number of rows and never with the
number of overlapping pairs.

Running sums are computed per key and day.  Rows hold one distinct second each, so such a group
has at most 86,400 rows, however large a key's share of the table is; only one total per key and
day is ordered over the key's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.timefmt import SECONDS_PER_DAY

AT = "at"  # epoch seconds of an event or a question


def open_close_events(intervals: DataFrame, key: Sequence[str], start: str, end: str) -> DataFrame:
    """``(key, at, delta)``: +1 where an interval starts and -1 where it ends.

    An interval with a NULL end stays open; one that ends at or before its start covers no moment
    and gives no events.
    """
    s, e = F.unix_seconds(start), F.unix_seconds(end)
    ends = F.when(F.col(end).isNull(), F.array(F.struct(s.alias(AT), F.lit(1).alias("delta")))).otherwise(
        F.array(F.struct(s.alias(AT), F.lit(1).alias("delta")), F.struct(e.alias(AT), F.lit(-1).alias("delta"))))
    return intervals.where(F.col(end).isNull() | (e > s)).select(*key, F.inline(ends))


def running_sums(rows: DataFrame, key: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """Adds, per name, the sum of an expression over the key's rows up to and including each row.

    ``rows`` holds one row per ``key`` and ``at``; key columns are never NULL.
    """
    rows = rows.withColumn("_day", F.floor(F.col(AT) / F.lit(SECONDS_PER_DAY))) \
        .withColumns({f"_value_{n}": v for n, v in values.items()})
    per_day = rows.groupBy(*key, "_day").agg(*[F.sum(f"_value_{n}").alias(f"_total_{n}") for n in values])
    earlier_days = Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(*key, "_day", *[F.sum(f"_total_{n}").over(earlier_days).alias(f"_before_{n}")
                                             for n in values])
    same_day = Window.partitionBy(*key, "_day").orderBy(AT).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({f"_inside_{n}": F.sum(f"_value_{n}").over(same_day) for n in values})
    return rows.join(per_day, [*key, "_day"]).withColumns(
        {n: F.coalesce(f"_before_{n}", F.lit(0)) + F.col(f"_inside_{n}") for n in values}
    ).drop("_day", *[f"_{part}_{n}" for n in values for part in ("value", "before", "inside")])


def is_open(total: str) -> Column:
    """1 while at least one interval is open after a row's events, else 0."""
    return (F.col(total) > 0).cast("int")


def opening(total: str, delta: str) -> Column:
    """1 where the first interval opens, -1 where the last one closes, else 0."""
    return is_open(total) - (F.col(total) - F.col(delta) > 0).cast("int")


def covered_seconds(rows: DataFrame, key: Sequence[str], deltas: dict[str, str]) -> DataFrame:
    """Adds, per name, how many seconds before each row's ``at`` lie in at least one interval.

    ``deltas`` names the column of events for each result.  Overlapping and repeated intervals
    never count a second twice.  The seconds between two moments are the difference of their values.
    """
    counted = running_sums(rows, key, {f"_open_{n}": F.col(d) for n, d in deltas.items()})
    # What has been covered is the sum of closing times minus opening times; while something is
    # open, the time up to now counts as well.
    summed = running_sums(counted, key, {f"_opened_{n}": F.col(AT) * opening(f"_open_{n}", d)
                                         for n, d in deltas.items()})
    return summed.withColumns({n: is_open(f"_open_{n}") * F.col(AT) - F.col(f"_opened_{n}") for n in deltas}) \
        .drop(*[f"{part}_{n}" for n in deltas for part in ("_open", "_opened")])

"""As-of join: each row with the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest(left: DataFrame, right: DataFrame, key: Sequence[str], left_time: str, right_time: str,
                carry: Sequence[str]) -> DataFrame:
    """Adds the ``carry`` columns of the ``right`` row with the greatest ``right_time`` that is not
    after ``left_time``, for the same ``key``; NULL when there is none.

    Both tables are ordered together in one pass, so each row is handled once however many
    earlier rows exist.  Of right rows with equal key and time, the one with the smallest carried
    values (NULLs first) is used.  Rows of one key meet in one task: aggregate ``left`` first where
    a key may hold a large share of the rows.
    """
    events = right.groupBy(*key, F.col(right_time).alias("_time")).agg(
        F.min(F.struct(*carry)).alias("_found")).withColumn("_row", F.lit(None).cast(left.schema))
    asked = left.select(*key, F.col(left_time).alias("_time"),
                        F.lit(None).cast(events.schema["_found"].dataType).alias("_found"),
                        F.struct(*left.columns).alias("_row"))
    # equal times: the right row comes first
    upto = Window.partitionBy(*key).orderBy("_time", F.col("_row").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    joined = events.unionByName(asked).withColumn("_latest", F.last("_found", ignorenulls=True).over(upto))
    return joined.where(F.col("_row").isNotNull()).select("_row.*", *[F.col(f"_latest.{c}").alias(c) for c in carry])

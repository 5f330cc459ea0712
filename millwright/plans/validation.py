"""Data-quality checks over the source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.text import loose_timestamp
from millwright.sources.tables import read_source


def _profile(df: DataFrame, name: str, first: str, event_time: Column) -> DataFrame:
    t = df.select(F.col(first).alias("_first"), event_time.alias("_t"))
    return t.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("_first").alias("distinct_first"),
        F.count_if(F.col("_t").isNull()).alias("null_times"),
        F.min("_t").alias("min_time"),
        F.max("_t").alias("max_time"),
    ).select(F.lit(name).alias("table_name"), "*")


def profile_tables(machines: DataFrame, md: DataFrame, changes: DataFrame, produce: DataFrame,
                   env: DataFrame) -> DataFrame:
    """Rows, distinct first-column values, missing event times and event-time range per table."""
    parts = [
        _profile(machines, "base_machine", "base_machine_id",
                 F.timestamp_seconds(F.unix_date("machine_add_date").cast("bigint") * F.lit(86400))),
        _profile(md, "machine_data", "machine_record_id", F.col("machine_record_date")),
        _profile(changes, "change_record", "change_id", F.col("change_start_time")),
        _profile(produce, "produce_record", "produce_record_id", F.col("produce_code_start_time")),
        _profile(env, "environment_data", "envo_id", loose_timestamp("input_time")),
    ]
    return reduce(DataFrame.unionByName, parts)


def machine_conflicts(machines: DataFrame) -> DataFrame:
    """Machine ids that the machine list places in more than one workshop."""
    g = machines.groupBy("base_machine_id").agg(
        F.array_sort(F.collect_set("machine_factory")).alias("workshops"),
        F.count(F.lit(1)).alias("rows"))
    return g.where(F.size("workshops") >= 2)


def orphan_references(machines: DataFrame, changes: DataFrame, md: DataFrame, produce: DataFrame) -> DataFrame:
    """Machine ids used by a fact table but absent from the machine list, with their row counts.

    Each fact table is first reduced to one row per machine id (a partial
    aggregate), so the anti-join only sees the small per-machine tables.
    """
    known = machines.select(F.col("base_machine_id").alias("machine_id")).distinct()
    parts = []
    for name, df, col in (("change_record", changes, "change_machine_id"),
                          ("machine_data", md, "machine_id"),
                          ("produce_record", produce, "produce_machine_id")):
        per = df.groupBy(F.col(col).alias("machine_id")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(per.join(known, "machine_id", "left_anti")
                     .select(F.lit(name).alias("table_name"), "machine_id", "rows"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- entry points

def _read(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, source_dir, n) for n in names]


def fact_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_tables(*_read(spark, source_dir, "base_machine", "machine_data", "change_record",
                                 "produce_record", "environment_data"))


def dim_machine_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return machine_conflicts(read_source(spark, source_dir, "base_machine"))


def orphan_machine_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_references(*_read(spark, source_dir, "base_machine", "change_record", "machine_data",
                                    "produce_record"))


# ---------------------------------------------------------------- expected-result SQL

MACHINE_CONFLICTS_SQL = """
SELECT base_machine_id, list_sort(list(DISTINCT machine_factory)) AS workshops, count(*) AS rows
FROM base_machine GROUP BY 1 HAVING count(DISTINCT machine_factory) >= 2
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'change_record' AS table_name, change_machine_id AS machine_id, count(*) AS rows FROM change_record
WHERE change_machine_id NOT IN (SELECT base_machine_id FROM base_machine) GROUP BY 2
UNION ALL
SELECT 'machine_data', machine_id, count(*) FROM machine_data
WHERE machine_id NOT IN (SELECT base_machine_id FROM base_machine) GROUP BY 2
UNION ALL
SELECT 'produce_record', produce_machine_id, count(*) FROM produce_record
WHERE produce_machine_id NOT IN (SELECT base_machine_id FROM base_machine) GROUP BY 2
"""

TABLE_PROFILE_SQL = r"""
WITH e AS (
  SELECT envo_id, regexp_extract(input_time,
           '^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.\d+)?)?$',
           ['y', 'mo', 'd', 'h', 'mi', 's']) AS t FROM environment_data),
et AS (SELECT envo_id, CASE WHEN t.y <> '' THEN
         try_strptime(t.y || '-' || t.mo || '-' || t.d || ' ' || coalesce(nullif(t.h, ''), '0') || ':'
                      || coalesce(nullif(t.mi, ''), '0') || ':' || coalesce(nullif(t.s, ''), '0'),
                      '%Y-%m-%d %H:%M:%S') END AS ts FROM e)
SELECT 'base_machine' AS table_name, count(*) AS row_count, count(DISTINCT base_machine_id) AS distinct_first,
       count(*) FILTER (WHERE machine_add_date IS NULL) AS null_times,
       CAST(min(machine_add_date) AS TIMESTAMP) AS min_time, CAST(max(machine_add_date) AS TIMESTAMP) AS max_time
FROM base_machine
UNION ALL
SELECT 'machine_data', count(*), count(DISTINCT machine_record_id), count(*) FILTER (WHERE machine_record_date IS NULL),
       CAST(min(machine_record_date) AT TIME ZONE 'UTC' AS TIMESTAMP),
       CAST(max(machine_record_date) AT TIME ZONE 'UTC' AS TIMESTAMP) FROM machine_data
UNION ALL
SELECT 'change_record', count(*), count(DISTINCT change_id), count(*) FILTER (WHERE change_start_time IS NULL),
       CAST(min(change_start_time) AT TIME ZONE 'UTC' AS TIMESTAMP),
       CAST(max(change_start_time) AT TIME ZONE 'UTC' AS TIMESTAMP) FROM change_record
UNION ALL
SELECT 'produce_record', count(*), count(DISTINCT produce_record_id),
       count(*) FILTER (WHERE produce_code_start_time IS NULL),
       CAST(min(produce_code_start_time) AT TIME ZONE 'UTC' AS TIMESTAMP),
       CAST(max(produce_code_start_time) AT TIME ZONE 'UTC' AS TIMESTAMP) FROM produce_record
UNION ALL
SELECT 'environment_data', count(*), count(DISTINCT envo_id), count(*) FILTER (WHERE ts IS NULL), min(ts), max(ts)
FROM et
"""

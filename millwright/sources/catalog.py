"""Catalog tables: partition-wise overwrites, partition listings, latest snapshot."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily change a session setting, restoring the previous value."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def overwrite_partitions(df: DataFrame, table: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` into a partitioned catalog table, replacing only the partitions
    present in ``df`` (creating the table on first use).

    A rerun of the same load replaces the same partitions, so reloads never
    double rows and partitions of other dates stay untouched.
    """
    spark = df.sparkSession
    ordered = df.select(*[c for c in df.columns if c not in partition_by], *partition_by)
    if not spark.catalog.tableExists(table):
        ordered.limit(0).write.format("parquet").partitionBy(*partition_by).saveAsTable(table)
    columns = spark.table(table).columns
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        ordered.select(*columns).write.insertInto(table, overwrite=True)


def list_databases(spark: SparkSession, pattern: str | None = None) -> list[str]:
    """Names of the catalog's databases (optionally matching a ``*`` pattern)."""
    return sorted(db.name for db in spark.catalog.listDatabases(pattern))


def use_database(spark: SparkSession, database: str) -> None:
    """Make ``database`` the session's current database."""
    spark.catalog.setCurrentDatabase(database)


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the tables (not temporary views) in ``database``."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def insert_select(df: DataFrame, table: str) -> None:
    """``INSERT INTO table SELECT ...``: append rows by position to an existing table."""
    df.write.insertInto(table, overwrite=False)


def insert_values(spark: SparkSession, table: str, rows: Sequence[tuple]) -> None:
    """``INSERT INTO table VALUES ...``: append literal rows by position."""
    target = spark.table(table)
    spark.createDataFrame(list(rows), target.schema).write.insertInto(table, overwrite=False)


def partition_values(spark: SparkSession, table: str, column: str) -> DataFrame:
    """Values of one partition column present in ``table``, read from the catalog
    only (no data files)."""
    parts = spark.sql(f"SHOW PARTITIONS {table}").select(F.col("partition"))
    return parts.select(F.explode(F.split("partition", "/")).alias("kv")) \
        .where(F.col("kv").startswith(f"{column}=")) \
        .select(F.substring_index("kv", "=", -1).alias(column)).distinct()


def latest_partition(spark: SparkSession, table: str, column: str = "partition_date") -> DataFrame:
    """Rows of the newest partition (greatest value as text) only.

    The newest value comes from the catalog's partition list; filtering on it
    as a literal lets the scan prune every older partition's files.
    """
    newest = partition_values(spark, table, column).agg(F.max(column)).first()[0]
    return spark.table(table).where(F.col(column) == F.lit(newest))


def partition_row_counts(spark: SparkSession, table: str, column: str = "partition_date") -> DataFrame:
    """Rows per partition of a snapshot table."""
    return spark.table(table).groupBy(F.col(column).cast("string").alias(column)) \
        .agg(F.count(F.lit(1)).alias("row_count"))

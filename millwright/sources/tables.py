"""Read the plant's source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.schemas import SOURCE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema (no inference pass)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(source_dir, name))

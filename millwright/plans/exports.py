"""Export jobs: columnar copies of the source tables laid out for later reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.functions.timefmt import date_text, utc_date
from millwright.schemas import MACHINE_DATA, PRODUCE_RECORD
from millwright.session import work_path
from millwright.sources.files import (
    read_json_readings, read_merging_schemas, read_orc, read_parquet, read_partitioned, write_orc_with_bloom,
    write_parquet, write_partitioned_by,
)
from millwright.sources.tables import read_source

DAY_COLUMN = "record_day"


def sentinel_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write product records to Parquet and read them back unchanged (1900
    sentinel ends and fractional times included)."""
    write_parquet(df, path)
    return read_parquet(df.sparkSession, path, PRODUCE_RECORD)


def export_by_day(md: DataFrame, path: str) -> DataFrame:
    """Observations in one folder per UTC day (``yyyy-MM-dd``); rows without a
    time go to the NULL partition.  Returns the folder read back."""
    with_day = md.withColumn(DAY_COLUMN, date_text(utc_date("machine_record_date")))
    # Range-cluster by day and machine so each day folder gets few files, sorted
    # by machine and time: lookups by machine skip row groups by their min/max.
    clustered = with_day.repartitionByRange(DAY_COLUMN, "machine_id") \
        .sortWithinPartitions(DAY_COLUMN, "machine_id", "machine_record_date")
    write_partitioned_by(clustered, path, DAY_COLUMN)
    schema = T.StructType(MACHINE_DATA.fields + [T.StructField(DAY_COLUMN, T.StringType())])
    return read_partitioned(md.sparkSession, path, schema)


def export_orc(md: DataFrame, path: str) -> DataFrame:
    """Observations as ORC with a bloom filter on machine id; returns the export read back."""
    write_orc_with_bloom(md, path, ["machine_id"])
    return read_orc(md.sparkSession, path, MACHINE_DATA)


def machine_lookup(spark: SparkSession, path: str, machine_id: int) -> DataFrame:
    """Point lookup on an ORC export; the predicate reaches the reader, which uses
    the bloom filters and statistics to skip stripes."""
    return read_orc(spark, path, MACHINE_DATA).where(F.col("machine_id") == F.lit(machine_id))


def ingest_json_readings(spark: SparkSession, json_path: str, raw_path: str) -> DataFrame:
    """Environment readings from JSON lines into the raw layer as Parquet; returns
    the raw copy read back (eleven text columns, values exactly as delivered)."""
    write_parquet(read_json_readings(spark, json_path), raw_path)
    return read_parquet(spark, raw_path)


def read_observation_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Observation snapshot folders (``partition_date=yyyyMMdd``) read as one table
    with merged schemas; older files without a column read it as NULL."""
    df = read_merging_schemas(spark, path)
    return df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in MACHINE_DATA.fields],
                     F.col("partition_date").cast("string"))


# ---------------------------------------------------------------- entry points

def sentinel_timestamp_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    return sentinel_roundtrip(read_source(spark, source_dir, "produce_record"), work_path(spark, "products-parquet"))


def partitioned_export_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_by_day(read_source(spark, source_dir, "machine_data"), work_path(spark, "observations-by-day"))


def orc_export_with_bloom_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_orc(read_source(spark, source_dir, "machine_data"), work_path(spark, "observations-orc"))

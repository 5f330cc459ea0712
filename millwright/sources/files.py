"""File sources and sinks: Parquet, ORC, CSV and JSON, with the reader options the
plant's deliveries need (schema merging, corrupt-file skipping, recursive and
glob picks, modification-time windows)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.schemas import BASE_MACHINE, ENVIRONMENT_DATA
from millwright.sources.catalog import session_setting


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write Parquet with microsecond timestamps, so every instant (including
    1900 sentinels and fractions) is stored exactly, without calendar rebasing."""
    with session_setting(df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"):
        df.write.mode(mode).option("datetimeRebaseMode", "CORRECTED").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.option("datetimeRebaseMode", "CORRECTED").option("int96RebaseMode", "CORRECTED")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_partitioned_by(df: DataFrame, path: str, column: str) -> None:
    """One folder per value of ``column``; rewriting replaces only the folders
    (values) being written."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder tree with a declared schema, so partition values
    keep their declared type (text dates stay text)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_merging_schemas(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshot folders whose files carry different columns as one table with
    the union of their schemas; partition values from folder names stay text."""
    with session_setting(spark, "spark.sql.sources.partitionColumnTypeInference.enabled", "false"):
        df = spark.read.option("mergeSchema", "true").parquet(path)
        # Resolve the listing while the setting is in force.
        df.schema
    return df


def read_skipping_corrupt(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Rows of every readable Parquet file in ``path``, and the files that gave no rows.

    Unreadable files are skipped instead of failing the job.  The second frame
    lists the folder's files that contributed nothing (skipped or empty), for
    reporting; it compares the file listing with the files rows came from.
    """
    rows = spark.read.schema(schema).option("ignoreCorruptFiles", "true").parquet(path)
    def norm(c):
        # Both listings name local files, with differing numbers of slashes after the scheme.
        return F.regexp_replace(c, "^file:/+", "file:///")
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path) \
        .select(norm(F.col("path")).alias("path"))
    used = rows.select(norm(F.input_file_name()).alias("path")).distinct()
    skipped = listed.join(used, "path", "left_anti")
    return rows, skipped


def report_skipped(skipped: DataFrame, logger_name: str = "millwright.files") -> list[str]:
    """Log the files a tolerant read skipped and return their paths (one small
    row per file, so collecting them is bounded by the folder listing)."""
    paths = sorted(r["path"] for r in skipped.collect())
    if paths:
        logging.getLogger(logger_name).warning("skipped %d unreadable file(s): %s", len(paths), ", ".join(paths))
    return paths


def read_recursive_glob(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.parquet") -> DataFrame:
    """Read files matching ``glob`` from all nested folders under ``path``; folder
    names are not turned into columns."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", glob).parquet(path)


def read_modified_between(spark: SparkSession, path: str, schema: T.StructType, after: str | None = None,
                          before: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read only files modified after ``after`` and before ``before``
    (``yyyy-MM-ddTHH:mm:ss`` timestamps), for incremental pickup of deliveries."""
    reader = spark.read.schema(schema).format(fmt)
    if after:
        reader = reader.option("modifiedAfter", after)
    if before:
        reader = reader.option("modifiedBefore", before)
    return reader.load(path)


def write_orc_with_bloom(df: DataFrame, path: str, bloom_columns: list[str]) -> None:
    """ORC files with bloom filters on ``bloom_columns`` for point lookups and
    dictionary encoding for repetitive text."""
    df.write.mode("overwrite").format("orc") \
        .option("orc.bloom.filter.columns", ",".join(bloom_columns)) \
        .option("orc.bloom.filter.fpp", "0.05") \
        .option("orc.dictionary.key.threshold", "1.0") \
        .option("orc.column.encoding.direct", "") \
        .save(path)


def read_orc(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.format("orc")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_machine_csv(spark: SparkSession, path: str, date_format: str = "d/M/yyyy",
                     multi_line: bool = True) -> DataFrame:
    """Read the machine list from delimited text with a header row into the
    machine table's types; dates as ``d/M/yyyy``; empty fields read as NULL, doubled quotes as one.

    Quoted remarks may span lines, so files are parsed whole (``multi_line``);
    the machine list is a small dimension, so this costs no parallelism that
    matters.
    """
    return spark.read.schema(BASE_MACHINE).option("header", "true").option("dateFormat", date_format) \
        .option("multiLine", str(multi_line).lower()).option("mode", "PERMISSIVE") \
        .option("escape", '"').csv(path)


def read_json_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read environment readings delivered as JSON lines, inferring the schema,
    into the raw table's eleven text columns (absent keys read as NULL)."""
    df = spark.read.option("primitivesAsString", "true").json(path)
    present = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast("string").alias(f.name)
                       for f in ENVIRONMENT_DATA.fields])

"""Shared steps: stored intermediate tables, bounded samples and hashed words."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.session import work_path

SLICE_BYTES = 1 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that later
    steps (and retries after a lost executor) start from files, not from lineage."""
    spark = df.sparkSession
    path = work_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def with_places(df: DataFrame) -> DataFrame:
    """Rows read from Parquet files, with ``place``: the file (as a hash) and the row's number in it.
    Unlike a generated number, it is the same each time the files are read."""
    return df.withColumn("place", F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                                           F.col("_metadata.row_index").alias("number")))


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo ``divisor``; NULL for a NULL id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def bounded_sample(df: DataFrame, bound: int, *key: str) -> DataFrame:
    """About ``bound`` rows (all of them when there are fewer), chosen by a hash of
    ``key`` so that every run picks the same ones."""
    total = df.count()
    if total <= bound:
        return df
    steps = 1 << 30
    return df.where(F.pmod(F.xxhash64(*key, F.lit(11)), F.lit(steps)) < int(steps * bound / total))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that close inputs land far apart."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@functools.cache
def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(count - 1, base, np.uint64))])


def word_hashes(texts: list[bytes], separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a batch of texts, and the text each belongs to.

    ``separator`` marks, for each byte value, whether it separates words.  A word's
    hash is a polynomial over its bytes, so one pass over the batch serves all texts.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    inside = ~separator[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    lengths = ends - starts
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    longest = int(lengths.max())
    # the length is rounded up so that only a few power tables are ever kept
    powers = _powers(0x9E3779B97F4A7C15, 1 << longest.bit_length())
    hashes = mix(np.add.reduceat(letters * powers[place], first))
    limits = np.cumsum([len(t) + 1 for t in texts]) if texts else np.empty(0, np.int64)
    return hashes, np.searchsorted(limits, starts - 1, side="right")


def slices(sizes, rows: int, size: int = SLICE_BYTES):
    """Cut a run of items into consecutive slices of at most ``rows`` items and about ``size`` in
    total; a single larger item is a slice of its own."""
    ends = np.cumsum(sizes)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        stop = min(at + rows, max(at + 1, int(np.searchsorted(ends, before + size, "right"))))
        yield slice(at, stop)
        at = stop


def in_slices(batches, rows: int, size: int = SLICE_BYTES):
    """Cut Arrow batches into smaller ones by rows and by bytes of text, which bounds a task's working memory."""
    for batch in batches:
        sizes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                sizes += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        for part in slices(sizes, rows, size):
            yield batch.slice(part.start, part.stop - part.start)


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)],
                           schema=schema)

"""Stream machine observations into the detail table, quarantining invalid rows."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.timefmt import whole_seconds
from millwright.schemas import MACHINE_DATA
from millwright.sources.files import read_parquet
from millwright.streaming.logs import BATCH, write_batch_partition

COLUMNS = [f.name for f in MACHINE_DATA.fields]


def validity_reason(df: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for a valid observation, else why it is quarantined."""
    no_time = F.col("machine_record_date").isNull()
    no_state = F.col("machine_record_state").isNull()
    return df.withColumn("reason", F.when(no_time & no_state, F.lit("missing time and state"))
                         .when(no_time, F.lit("missing time")).when(no_state, F.lit("missing state")))


def ingest_observations(spark: SparkSession, source: str, detail_path: str, quarantine_path: str,
                        checkpoint: str, files_per_batch: int | None = None, file_glob: str | None = None) -> None:
    """Process every observation file available under ``source``, then stop.

    Repeated record ids are dropped across the whole stream (the seen ids live in
    the state store, so a repeat is dropped however late it comes); valid rows
    get whole-second times and go to ``detail_path``, others to
    ``quarantine_path`` with a reason.  Rerunning with the same checkpoint
    resumes where the last run stopped.
    """
    reader = spark.readStream.schema(MACHINE_DATA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source).dropDuplicates(["machine_record_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = validity_reason(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = tagged.where(F.col("reason").isNull()).select(
                *[whole_seconds(c).alias(c) if c == "machine_record_date" else F.col(c) for c in COLUMNS])
            write_batch_partition(valid, batch_id, detail_path)
            write_batch_partition(tagged.where(F.col("reason").isNotNull()), batch_id, quarantine_path)
        finally:
            tagged.unpersist()

    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def read_detail(spark: SparkSession, detail_path: str) -> DataFrame:
    return read_parquet(spark, detail_path).drop(BATCH).select(*COLUMNS)


# Final detail table of the stream, as a batch statement over the whole table.
DETAIL_SQL = """
SELECT DISTINCT machine_record_id, machine_id, machine_record_state, machine_record_data,
       to_timestamp(floor(epoch(machine_record_date))) AS machine_record_date
FROM machine_data WHERE machine_record_date IS NOT NULL AND machine_record_state IS NOT NULL
"""

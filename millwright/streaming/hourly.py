"""Hourly aggregates kept up to date as rows stream in, late rows included."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from millwright.functions.text import double_reading
from millwright.functions.timefmt import utc_hour_start
from millwright.plans.environment import with_reading_time
from millwright.schemas import CHANGE_RECORD, ENVIRONMENT_DATA
from millwright.sources.files import read_parquet
from millwright.streaming.logs import BATCH, write_batch_partition

SENSOR_KEY = ["base_id", "window_start"]
STATE_KEY = ["machine_id", "change_record_state", "start_hour"]


# ---------------------------------------------------------------- sensor means

def stream_sensor_means(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                        files_per_batch: int | None = None, file_glob: str | None = None) -> None:
    """Keep PM10 and humidity sums and counts per sensor and UTC hour in the state
    store; each micro-batch appends the new values of the hours it changed to an
    update log (no watermark: late readings still count)."""
    reader = spark.readStream.schema(ENVIRONMENT_DATA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    readings = with_reading_time(reader.parquet(source))
    hourly = readings.groupBy("base_id", utc_hour_start("reading_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(double_reading("pm10")).alias("avg_pm10"),
        F.avg(double_reading("humidity")).alias("avg_humidity"))
    query = hourly.writeStream.outputMode("update") \
        .foreachBatch(lambda batch, batch_id: write_batch_partition(batch, batch_id, log_path)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def current_sensor_means(spark: SparkSession, log_path: str) -> DataFrame:
    """Latest value of every (sensor, hour) in the update log."""
    log = read_parquet(spark, log_path)
    latest = log.groupBy(*SENSOR_KEY).agg(
        F.max_by(F.struct("readings", "avg_pm10", "avg_humidity"), F.col(BATCH)).alias("v"))
    return latest.select(*SENSOR_KEY, "v.readings", "v.avg_pm10", "v.avg_humidity")


# ---------------------------------------------------------------- interval state time

_BLOCK_STATE = "items array<struct<cid:long,mid:long,rec:long,st:string,s:long,e:long>>"
_DELTA_SCHEMA = "machine_id long, change_record_state string, start_hour_s long, d_secs long, d_count long"
_DELTA_COLUMNS = ["machine_id", "change_record_state", "start_hour_s", "d_secs", "d_count"]


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def _as_int(v):
    v = _none(v)
    return None if v is None else int(v)


def _order_key(survivor):
    """Survivor order over (record id, state, start, end): ascending, NULLs last."""
    return tuple((v is None, 0 if v is None else v) for v in survivor)


def _delta_rows(machine_id, survivor, sign):
    """The hourly contribution of one interval, signed; nothing while it is open."""
    _, state, start_us, end_us = survivor
    if start_us is None or end_us is None:
        return []
    start_s, end_s = start_us // 1_000_000, end_us // 1_000_000
    return [(machine_id, state, start_s - start_s % 3600, sign * (end_s - start_s), sign)]


def _block_survivor_deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the survivor of every interval key in one block of change ids; emit
    retract/add deltas for the keys whose survivor this micro-batch changed."""
    current = {}
    if state.exists:
        for item in state.get[0]:
            current[(item[0], item[1])] = (item[2], item[3], item[4], item[5])
    best = {}
    for pdf in batches:
        for cid, mid, rec, st, start_us, end_us in zip(
                pdf["change_id"], pdf["change_machine_id"], pdf["change_machine_record_id"],
                pdf["change_record_state"], pdf["start_us"], pdf["end_us"]):
            k = (int(cid), int(mid))
            cand = (_as_int(rec), _none(st), _as_int(start_us), _as_int(end_us))
            held = best.get(k, current.get(k))
            if held is None or _order_key(cand) < _order_key(held):
                best[k] = cand
    rows = []
    for k, new in best.items():
        old = current.get(k)
        if new == old:
            continue
        if old is not None:
            rows += _delta_rows(k[1], old, -1)
        rows += _delta_rows(k[1], new, 1)
        current[k] = new
    if best:
        state.update(([(k[0], k[1], *v) for k, v in current.items()],))
    yield pd.DataFrame(rows, columns=_DELTA_COLUMNS)


def stream_state_time(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                      files_per_batch: int | None = None, file_glob: str | None = None,
                      block_size: int = 1024) -> None:
    """Per-hour state seconds per machine from streamed state intervals.

    The state store keeps each interval key's survivor (first by the other
    columns, NULLs last), grouped in blocks of ``block_size`` consecutive change
    ids so one call handles many keys and no state entry grows beyond a block.
    When a re-sent row changes a survivor, the old contribution is retracted and
    the new one added; each micro-batch writes its summed deltas to a delta log
    under its batch id.
    """
    reader = spark.readStream.schema(CHANGE_RECORD)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    rows = reader.parquet(source).select(
        F.floor(F.col("change_id") / F.lit(block_size)).alias("_block"),
        "change_id", "change_machine_id", "change_machine_record_id", "change_record_state",
        F.unix_micros("change_start_time").alias("start_us"), F.unix_micros("change_end_time").alias("end_us"))
    deltas = rows.groupBy("_block").applyInPandasWithState(
        _block_survivor_deltas, _DELTA_SCHEMA, _BLOCK_STATE, "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy("machine_id", "change_record_state", "start_hour_s") \
            .agg(F.sum("d_secs").alias("d_secs"), F.sum("d_count").alias("d_count"))
        write_batch_partition(summed, batch_id, log_path)

    query = deltas.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def current_state_time(spark: SparkSession, log_path: str) -> DataFrame:
    """Hourly totals: the sum of all deltas per (machine, state, hour)."""
    log = read_parquet(spark, log_path)
    totals = log.groupBy("machine_id", "change_record_state", "start_hour_s").agg(
        F.sum("d_secs").alias("total_secs"), F.sum("d_count").alias("intervals"))
    return totals.where(F.col("intervals") > 0).select(
        "machine_id", "change_record_state", F.timestamp_seconds("start_hour_s").alias("start_hour"),
        "total_secs", "intervals")


# ---------------------------------------------------------------- expected-result SQL
# Final results of the streams equal these batch statements over the whole tables.

STATE_TIME_SQL = """
WITH iv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY change_id, change_machine_id
      ORDER BY change_machine_record_id NULLS LAST, change_record_state NULLS LAST,
               change_start_time NULLS LAST, change_end_time NULLS LAST,
               change_record_data NULLS LAST, change_handle_state NULLS LAST) AS rn
    FROM change_record) WHERE rn = 1 AND change_end_time IS NOT NULL)
SELECT change_machine_id AS machine_id, change_record_state,
       to_timestamp(floor(epoch(change_start_time) / 3600) * 3600) AS start_hour,
       CAST(sum(floor(epoch(change_end_time)) - floor(epoch(change_start_time))) AS BIGINT) AS total_secs,
       count(*) AS intervals
FROM iv GROUP BY 1, 2, 3
"""

SENSOR_MEANS_SQL = r"""
WITH e AS (
  SELECT *, regexp_extract(input_time,
              '^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.\d+)?)?$',
              ['y', 'mo', 'd', 'h', 'mi', 's']) AS t
  FROM environment_data),
r AS (SELECT *, try_strptime(t.y || '-' || t.mo || '-' || t.d || ' ' || coalesce(nullif(t.h, ''), '0') || ':'
                             || coalesce(nullif(t.mi, ''), '0') || ':' || coalesce(nullif(t.s, ''), '0'),
                             '%Y-%m-%d %H:%M:%S') AS ts
      FROM e WHERE t.y <> '')
SELECT base_id, date_trunc('hour', ts) AS window_start, count(*) AS readings,
       avg(CASE WHEN regexp_full_match(trim(pm10), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(pm10) AS DOUBLE) END)
         AS avg_pm10,
       avg(CASE WHEN regexp_full_match(trim(humidity), '[+-]?(\d+(\.\d*)?|\.\d+)')
                THEN CAST(trim(humidity) AS DOUBLE) END) AS avg_humidity
FROM r WHERE ts IS NOT NULL GROUP BY 1, 2
"""

"""Streams: final results equal the batch results, also across a stop and restart."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from millwright.streaming import jobs
from tests.helpers import rows_of
from millwright.plans import  features
from millwright.sources.tables import read_source
from millwright.streaming import hourly, ingest
from tests.conftest import data_dir


def _split(spark, df, key, path, parts):
    """Write a table as ``parts`` deliveries (one file each) in arrival order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(path)


def _root(scratch_dir, label):
    return f"{scratch_dir}/{label}-{uuid.uuid4().hex[:8]}"


def test_ingest_resumes_without_loss_or_repeats(spark, scratch_dir):
    md = read_source(spark, data_dir("odd"), "machine_data")
    root = _root(scratch_dir, "ingest")
    ranked = md.withColumn("_part", F.ntile(4).over(Window.orderBy("machine_record_id")))
    for i in (1, 2):
        ranked.where(F.col("_part") == i).drop("_part").write.mode("append").parquet(f"{root}/src")
    ingest.ingest_observations(spark, f"{root}/src", f"{root}/detail", f"{root}/q", f"{root}/cp")
    for i in (3, 4):   # new deliveries after a stop
        ranked.where(F.col("_part") == i).drop("_part").write.mode("append").parquet(f"{root}/src")
    ingest.ingest_observations(spark, f"{root}/src", f"{root}/detail", f"{root}/q", f"{root}/cp")
    ingest.ingest_observations(spark, f"{root}/src", f"{root}/detail", f"{root}/q", f"{root}/cp")
    detail = ingest.read_detail(spark, f"{root}/detail")
    valid = md.where(F.col("machine_record_date").isNotNull() & F.col("machine_record_state").isNotNull())
    assert detail.count() == detail.select("machine_record_id").distinct().count() == \
        valid.select("machine_record_id").distinct().count()
    quarantined = spark.read.parquet(f"{root}/q").select("machine_record_id").distinct().count()
    assert detail.count() + quarantined == md.select("machine_record_id").distinct().count()


def test_state_time_stream_equals_batch(spark, scratch_dir):
    changes = read_source(spark, data_dir("odd"), "change_record")
    root = _root(scratch_dir, "states")
    _split(spark, changes, "change_id", f"{root}/src", 3)
    hourly.stream_state_time(spark, f"{root}/src", f"{root}/log", f"{root}/cp", files_per_batch=1)
    streamed = sorted(hourly.current_state_time(spark, f"{root}/log").collect(), key=str)
    from millwright.plans.common import clean_intervals
    from millwright.functions.timefmt import utc_hour_start
    batch = clean_intervals(changes).where(F.col("change_end_time").isNotNull()).groupBy(
        F.col("change_machine_id").alias("machine_id"), "change_record_state",
        utc_hour_start("change_start_time").alias("start_hour")).agg(
        F.sum("secs").alias("total_secs"), F.count(F.lit(1)).alias("intervals"))
    assert streamed == sorted(batch.collect(), key=str)


def test_state_time_survives_a_restart_with_resent_rows(spark, scratch_dir):
    """Re-sent intervals arriving after a stop replace their earlier versions."""
    changes = read_source(spark, data_dir("odd"), "change_record")
    root = _root(scratch_dir, "states-restart")
    ranked = changes.withColumn("_part", F.ntile(4).over(Window.orderBy("change_id")))
    # Deliver the open versions first and everything (closed re-sends included) later.
    first = ranked.where((F.col("_part") <= 2) | F.col("change_end_time").isNull()).drop("_part")
    first.coalesce(1).write.parquet(f"{root}/src")
    hourly.stream_state_time(spark, f"{root}/src", f"{root}/log", f"{root}/cp", block_size=64)
    changes.coalesce(1).write.mode("append").parquet(f"{root}/src")
    hourly.stream_state_time(spark, f"{root}/src", f"{root}/log", f"{root}/cp", block_size=64)
    streamed = sorted(hourly.current_state_time(spark, f"{root}/log").collect(), key=str)
    from millwright.functions.timefmt import utc_hour_start
    from millwright.plans.common import clean_intervals
    batch = clean_intervals(changes).where(F.col("change_end_time").isNotNull()).groupBy(
        F.col("change_machine_id").alias("machine_id"), "change_record_state",
        utc_hour_start("change_start_time").alias("start_hour")).agg(
        F.sum("secs").alias("total_secs"), F.count(F.lit(1)).alias("intervals"))
    assert streamed == sorted(batch.collect(), key=str)


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch_dir):
    rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), "machine_data.parquet"))
    folder = f"{scratch_dir}/folder-tables"
    rows.repartition(3).write.parquet(f"{folder}/machine_data.parquet")
    one_file = jobs.machine_data_stream_ingest(spark, data_dir("sf0.001"))
    assert rows_of(jobs.machine_data_stream_ingest(spark, folder).select("machine_record_id").collect()) == rows_of(
        one_file.select("machine_record_id").collect())

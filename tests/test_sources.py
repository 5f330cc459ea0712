"""File and database sources: exact round trips and reader options."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from millwright.plans import exports
from millwright.schemas import CHANGE_RECORD, PRODUCE_RECORD
from millwright.sources import files
from millwright.sources.tables import read_source
from tests.conftest import data_dir


def _path(scratch_dir, label):
    return f"{scratch_dir.removeprefix('file:')}/{label}-{uuid.uuid4().hex[:8]}"


def test_parquet_round_trip_keeps_sentinels_exactly(spark, scratch_dir):
    produce = read_source(spark, data_dir("odd"), "produce_record")
    once = exports.sentinel_roundtrip(produce, _path(scratch_dir, "rt1"))
    twice = exports.sentinel_roundtrip(once, _path(scratch_dir, "rt2"))
    assert sorted(once.collect(), key=str) == sorted(produce.collect(), key=str) == sorted(twice.collect(), key=str)


def test_partitioned_export_by_day(spark, scratch_dir):
    md = read_source(spark, data_dir("odd"), "machine_data")
    path = _path(scratch_dir, "byday")
    back = exports.export_by_day(md, path)
    assert back.count() == md.count()
    assert back.where(F.col("record_day").isNull()).count() == md.where(F.col("machine_record_date").isNull()).count()
    day = back.where(F.col("record_day") == "2021-10-01")
    assert day.where(F.to_date("machine_record_date") != F.lit("2021-10-01").cast("date")).count() == 0


def test_orc_export_and_point_lookup(spark, scratch_dir):
    md = read_source(spark, data_dir("odd"), "machine_data")
    path = _path(scratch_dir, "orc")
    back = exports.export_orc(md, path)
    assert sorted(back.collect(), key=str) == sorted(md.collect(), key=str)
    assert exports.machine_lookup(spark, path, 109).count() == md.where("machine_id = 109").count()


def test_corrupt_files_are_skipped_and_reported(spark, scratch_dir):
    changes = read_source(spark, data_dir("sf0.001"), "change_record")
    path = _path(scratch_dir, "corrupt")
    changes.repartition(4).write.parquet(path)
    with open(os.path.join(path, "part-broken.parquet"), "wb") as fh:
        # Deliberately corrupt file, made up for this test.
        fh.write(b"made-up bytes, not a parquet file" * 10)
    rows, skipped = files.read_skipping_corrupt(spark, path, CHANGE_RECORD)
    assert rows.count() == changes.count()
    assert [r["path"].endswith("part-broken.parquet") for r in skipped.collect()] == [True]
    assert [p.rsplit("/", 1)[-1] for p in files.report_skipped(skipped)] == ["part-broken.parquet"]
    with pytest.raises(Exception):
        spark.read.schema(CHANGE_RECORD).parquet(path).count()


def test_recursive_glob_ignores_decoys(spark, scratch_dir):
    produce = read_source(spark, data_dir("sf0.001"), "produce_record")
    path = _path(scratch_dir, "nested")
    produce.withColumn("a", F.pmod("produce_machine_id", F.lit(2))).write.partitionBy("a").parquet(path)
    for folder, _d, names in os.walk(path):
        with open(os.path.join(folder, "decoy.json"), "w") as fh:
            fh.write("{}")
    back = files.read_recursive_glob(spark, path, PRODUCE_RECORD)
    assert back.columns == [f.name for f in PRODUCE_RECORD.fields]
    assert sorted(back.collect(), key=str) == sorted(produce.collect(), key=str)


def test_csv_with_day_month_year_dates(spark, scratch_dir):
    machines = read_source(spark, data_dir("odd"), "base_machine")
    path = _path(scratch_dir, "csv")
    machines.coalesce(1).write.option("header", "true").option("dateFormat", "d/M/yyyy") \
        .option("nullValue", "").option("emptyValue", "").option("escape", '"').csv(path)
    back = files.read_machine_csv(spark, path)
    expected = machines.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string"
                                 else F.col(c) for c, t in machines.dtypes])
    assert sorted(back.collect(), key=str) == sorted(expected.collect(), key=str)


def test_csv_remarks_spanning_lines(spark, scratch_dir):
    machines = read_source(spark, data_dir("sf0.001"), "base_machine").limit(3) \
        .withColumn("machine_remarks", F.lit('made-up note, with "quotes"\nand a second line'))
    path = _path(scratch_dir, "csv-multiline")
    machines.coalesce(1).write.option("header", "true").option("dateFormat", "d/M/yyyy") \
        .option("nullValue", "").option("emptyValue", "").option("escape", '"').csv(path)
    back = files.read_machine_csv(spark, path)
    expected = machines.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string"
                                 else F.col(c) for c, t in machines.dtypes])
    assert sorted(back.collect(), key=str) == sorted(expected.collect(), key=str)


def test_json_lines_read_back_as_text_columns(spark, scratch_dir):
    env = read_source(spark, data_dir("odd"), "environment_data")
    path = _path(scratch_dir, "json")
    env.write.json(path)
    back = exports.ingest_json_readings(spark, path, _path(scratch_dir, "raw"))
    assert sorted(back.collect(), key=str) == sorted(env.collect(), key=str)

"""Entry points of the streaming jobs over a folder of source tables.

Each call runs the stream over every row available, with a fresh checkpoint,
and returns the result table the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.plans.alarms import save_model, train, training_features
from millwright.session import work_path
from millwright.streaming import hourly, ingest, scoring


def _table(source_dir: str, name: str) -> str:
    """A source table as a stream's input, be it one file or a folder of files.  A stream takes
    a path as a folder unless it holds a pattern, so the name is written as one."""
    return f"{source_dir}/{name}.parque[t]"


def machine_data_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    root = work_path(spark, "observation-stream")
    ingest.ingest_observations(spark, _table(source_dir, "machine_data"), f"{root}/detail",
                               f"{root}/quarantine", f"{root}/checkpoint")
    return ingest.read_detail(spark, f"{root}/detail")


def change_stream_hourly_state_time(spark: SparkSession, source_dir: str) -> DataFrame:
    root = work_path(spark, "interval-stream")
    hourly.stream_state_time(spark, _table(source_dir, "change_record"), f"{root}/deltas", f"{root}/checkpoint")
    return hourly.current_state_time(spark, f"{root}/deltas")


def environment_stream_hourly_sensor_means(spark: SparkSession, source_dir: str) -> DataFrame:
    root = work_path(spark, "reading-stream")
    hourly.stream_sensor_means(spark, _table(source_dir, "environment_data"), f"{root}/updates", f"{root}/checkpoint")
    return hourly.current_sensor_means(spark, f"{root}/updates")


def alarm_stream_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    root = work_path(spark, "scoring-stream")
    model, _ = train(training_features(spark, source_dir))
    model_path = save_model(model, f"{root}/model")
    scoring.stream_scores(spark, _table(source_dir, "learning_data_test"), model_path, f"{root}/ml_result", f"{root}/checkpoint")
    return scoring.read_scores(spark, f"{root}/ml_result")

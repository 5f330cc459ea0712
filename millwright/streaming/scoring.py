"""Score feature rows with the saved alarm model as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from millwright.plans.alarms import score
from millwright.schemas import FEATURE_TABLE
from millwright.sources.files import read_parquet


def stream_scores(spark: SparkSession, source: str, model_path: str, result_path: str, checkpoint: str,
                  files_per_batch: int | None = None, file_glob: str | None = None) -> None:
    """Append ``(machine_record_id, machine_record_state)`` for every arriving row.

    The model is loaded once and fixed for the run; scoring is stateless, and
    the Parquet file sink commits each micro-batch once, so a restart from the
    checkpoint neither loses nor repeats rows.
    """
    model = PipelineModel.load(model_path)
    reader = spark.readStream.schema(FEATURE_TABLE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    scored = score(model, reader.parquet(source))
    query = scored.writeStream.format("parquet").option("path", result_path) \
        .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()


def read_scores(spark: SparkSession, result_path: str) -> DataFrame:
    return read_parquet(spark, result_path)

"""Forecast of next-day alarms, so that maintenance can be planned a day ahead.

Each machine-day is described by what was observed up to its end: its own observations and
telemetry, and the alarms of the week before.  A logistic regression learns from the days whose
outcome was known at the cutoff, and forecasts those from the cutoff on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.timefmt import utc_date
from millwright.plans.features import daily_means
from millwright.plans.observations import timed_observations
from millwright.session import work_path
from millwright.sources.tables import read_source
from millwright.vocabulary import ALARM, OFFLINE, RUNNING

DEFAULT_CUTOFF = dt.date(2021, 10, 15)
OUTCOME = "alarm_next_day"
DAY_FEATURES = ["observed", "alarms", "running_share", "offline_share", "load", "peak_load", "cycle_time"]
PAST_FEATURES = ["alarm_days", "alarm_share", "days_since_alarm"]


def machine_days(md: DataFrame, past_days: int = 7) -> DataFrame:
    """One row per machine and day with observations: features known at its end, and whether the
    machine alarmed on the next calendar day.  The newest day is left out, for its next day is unknown."""
    seen = timed_observations(md).distinct().withColumn("record_day", utc_date("machine_record_date"))

    def share(state: str) -> Column:
        return F.avg((F.coalesce("machine_record_state", F.lit("")) == state).cast("double"))

    days = seen.groupBy("machine_id", "record_day").agg(
        F.log1p(F.count(F.lit(1))).alias("observed"), F.count_if(F.col("machine_record_state") == ALARM).alias("alarms"),
        F.count(F.lit(1)).alias("_n"), share(RUNNING).alias("running_share"), share(OFFLINE).alias("offline_share"))
    telemetry = daily_means(md).select(
        "machine_id", "record_day", F.coalesce("avg_mainshaft_load", F.lit(0.0)).alias("load"),
        F.coalesce("max_mainshaft_load", F.lit(0.0)).alias("peak_load"),
        F.coalesce("avg_circle_time", F.lit(0.0)).alias("cycle_time"))
    by_day = Window.partitionBy("machine_id").orderBy(F.unix_date("record_day"))
    past = by_day.rangeBetween(1 - past_days, 0)
    last_alarm = F.max(F.when(F.col("alarms") > 0, F.unix_date("record_day"))).over(past)
    tomorrow = (F.lead("record_day").over(by_day) == F.date_add("record_day", 1)) & (F.lead("alarms").over(by_day) > 0)
    described = days.join(telemetry, ["machine_id", "record_day"], "left").withColumns({
        "alarm_days": F.count_if(F.col("alarms") > 0).over(past),
        "alarm_share": F.sum("alarms").over(past) / F.sum("_n").over(past),
        "days_since_alarm": F.coalesce(F.unix_date("record_day") - last_alarm, F.lit(past_days)),
        OUTCOME: F.coalesce(tomorrow, F.lit(False)).cast("double")})
    newest = md.agg(F.max(utc_date("machine_record_date"))).scalar()
    return described.where(F.col("record_day") < newest).select(
        "machine_id", "record_day", OUTCOME, *DAY_FEATURES, *PAST_FEATURES)


def next_day_alarms(md: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """The probability of an alarm on the next day, per machine-day from ``cutoff`` on.

    Learns only from days whose next day lies before the cutoff, so later observations change no
    forecast.  If those all ended alike, every forecast is that outcome; with none, it is 0.5.
    """
    spark = md.sparkSession
    path = work_path(spark, "machine-days")
    machine_days(md).write.parquet(path)  # one row per machine and day, read three times
    days = spark.read.parquet(path)
    known = days.where(F.date_add("record_day", 1) < F.lit(cutoff))
    asked = days.where(F.col("record_day") >= F.lit(cutoff))
    least, most = known.agg(F.min(OUTCOME), F.max(OUTCOME)).first()
    if least == most:
        return asked.select("machine_id", "record_day", OUTCOME,
                            F.lit(0.5 if least is None else least).alias("alarm_probability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=DAY_FEATURES + PAST_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol=OUTCOME, regParam=0.01),
    ]).fit(known)
    # sums over partitions end in varying last digits
    probability = F.round(F.get(vector_to_array("probability"), 1), 6)
    return model.transform(asked).select("machine_id", "record_day", OUTCOME, probability.alias("alarm_probability"))


def alarm_next_day_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return next_day_alarms(read_source(spark, source_dir, "machine_data"))

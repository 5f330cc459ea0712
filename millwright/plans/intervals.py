"""Indicators over state intervals (``change_record``).

An interval is credited whole to the UTC month, day or hour in which it starts;
it is never split at a boundary.  Only closed intervals (end not NULL) carry a
duration.  State text is compared exactly as stored.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.timefmt import (
    day_hour_text, date_text, elapsed_seconds, month_text, utc_date, utc_hour_of_day,
)
from millwright.operators.compare import compare_means
from millwright.operators.ranking import middle_rows, nth_or_last
from millwright.operators.sequence import attach_neighbour, attach_prefix_max, bucket_width
from millwright.plans.common import clean_intervals, machine_workshops
from millwright.sources.tables import read_source
from millwright.vocabulary import ALARM, EQUAL, HIGHER, LOWER, RUNNING, STANDBY


def _closed(iv: DataFrame, state: str | None = None) -> DataFrame:
    closed = iv.where(F.col("change_end_time").isNotNull())
    if state is not None:
        closed = closed.where(F.col("change_record_state") == F.lit(state))
    return closed


def _with_start_parts(iv: DataFrame) -> DataFrame:
    return iv.withColumn("start_date", utc_date("change_start_time")) \
        .withColumn("start_hour", utc_hour_of_day("change_start_time"))


def _in_day(df: DataFrame, day: str | None) -> DataFrame:
    """Keep a single UTC day (half-open) when ``day`` is given."""
    if day is None:
        return df
    return df.where(F.col("start_date") == F.to_date(F.lit(day)))


# ---------------------------------------------------------------- monthly totals

def monthly_state_duration(changes: DataFrame, clean: bool = False) -> DataFrame:
    """Seconds per machine, state and start month over closed intervals."""
    iv = _with_start_parts(_closed(clean_intervals(changes, clean=clean)))
    return iv.groupBy(
        F.col("change_machine_id").alias("machine_id"),
        "change_record_state",
        F.year("start_date").alias("year"),
        F.month("start_date").alias("month"),
    ).agg(F.sum("secs").alias("duration_time")) \
        .select("machine_id", "change_record_state", "duration_time", "year", "month")


def workshop_monthly_state(changes: DataFrame, machines: DataFrame, clean: bool = False) -> DataFrame:
    """Seconds, interval and machine counts per workshop, state and start month."""
    iv = _with_start_parts(_closed(clean_intervals(changes, clean=clean)))
    joined = iv.join(machine_workshops(machines),
                     iv["change_machine_id"] == F.col("machine_id"), "inner")
    return joined.groupBy("machine_factory", "change_record_state",
                          month_text("start_date").alias("start_month")) \
        .agg(F.sum("secs").alias("total_secs"), F.count(F.lit(1)).alias("interval_count"),
             F.countDistinct("change_machine_id").alias("machine_count"))


def alarm_monthly_summary(changes: DataFrame, alarm_state: str = ALARM, clean: bool = False) -> DataFrame:
    """Alarm counts, open alarms and closed alarm time per machine and start month."""
    iv = clean_intervals(changes, clean=clean).where(F.col("change_record_state") == F.lit(alarm_state))
    iv = iv.withColumn("start_month", month_text(utc_date("change_start_time")))
    return iv.groupBy(F.col("change_machine_id").alias("machine_id"), "start_month").agg(
        F.count(F.lit(1)).alias("alarm_count"),
        F.count_if(F.col("change_end_time").isNull()).alias("open_alarms"),
        F.coalesce(F.sum("secs"), F.lit(0)).alias("closed_alarm_secs"),
        F.max("secs").alias("longest_alarm_secs"),
    )


def _interval_width(changes: DataFrame, bucket_secs: int | None) -> int:
    """The given bucket width, or one sized from the intervals' density per machine."""
    if bucket_secs:
        return bucket_secs
    return bucket_width(changes.select("change_machine_id", "change_start_time"), "change_machine_id",
                        "change_start_time", base_secs=86400)


def alarm_reliability(changes: DataFrame, alarm_state: str = ALARM, bucket_secs: int | None = None,
                      clean: bool = False) -> DataFrame:
    """Mean time to repair and mean time between alarms per machine and month.

    Alarm intervals of a machine are ordered by start, then change id.  Repair
    time is the length of a closed alarm; time between alarms runs from the end
    of a closed alarm to the start of the machine's next alarm.  Both are
    credited to the month in which the (earlier) alarm starts.
    """
    alarms = clean_intervals(changes, clean=clean).where(F.col("change_record_state") == F.lit(alarm_state))
    seq = attach_neighbour(alarms, "change_machine_id", "change_start_time", ["change_id"],
                           ["change_start_time"], "next", bucket_secs=_interval_width(changes, bucket_secs))
    between = F.when(F.col("next_exists"), elapsed_seconds("change_end_time", "next_change_start_time"))
    return seq.groupBy(F.col("change_machine_id").alias("machine_id"),
                       month_text(utc_date("change_start_time")).alias("start_month")).agg(
        F.count(F.lit(1)).alias("alarms"),
        F.avg("secs").alias("mean_repair_secs"),
        F.avg(between).alias("mean_between_secs"))


# ---------------------------------------------------------------- workshop views

def _running_by_workshop(changes: DataFrame, machines: DataFrame, running: str, clean: bool = False) -> DataFrame:
    iv = clean_intervals(changes, clean=clean)
    # The state and closed-interval tests sit in the join condition; being
    # one-sided, the optimizer applies them before the join.
    on = (iv["change_machine_id"] == F.col("machine_id")) \
        & (iv["change_record_state"] == F.lit(running)) & iv["change_end_time"].isNotNull()
    return iv.join(machine_workshops(machines), on, "inner")


def median_running_machine(changes: DataFrame, machines: DataFrame, running: str = RUNNING,
                           clean: bool = False) -> DataFrame:
    """Per workshop, the machine(s) with the median total closed running time."""
    totals = _running_by_workshop(changes, machines, running, clean) \
        .groupBy("machine_id", "machine_factory").agg(F.sum("secs").alias("total_running_time"))
    return middle_rows(totals, ["machine_factory"],
                       [F.col("total_running_time").asc(), F.col("machine_id").asc()]) \
        .select("machine_id", "machine_factory", "total_running_time")


def running_interval_median(changes: DataFrame, machines: DataFrame, running: str = RUNNING,
                            clean: bool = False) -> DataFrame:
    """Exact (interpolated) median running-interval length per workshop."""
    return _running_by_workshop(changes, machines, running, clean).groupBy("machine_factory").agg(
        F.percentile(F.col("secs"), F.lit(0.5)).alias("median_secs"),
        F.count(F.lit(1)).alias("interval_count"),
    )


def _workshop_month_running(changes: DataFrame, machines: DataFrame, running: str, clean: bool = False) -> DataFrame:
    joined = _running_by_workshop(changes, machines, running, clean) \
        .withColumn("start_month", month_text(utc_date("change_start_time")))
    return joined.groupBy("start_month", "machine_factory") \
        .agg(F.sum("secs").alias("f_sum"), F.count(F.lit(1)).alias("f_cnt"))


def running_vs_company(changes: DataFrame, machines: DataFrame, running: str = RUNNING,
                       clean: bool = False) -> DataFrame:
    """Mean running-interval length per workshop and month against the pooled
    mean of all joined running intervals of that month."""
    per = _workshop_month_running(changes, machines, running, clean)
    month = Window.partitionBy("start_month")
    per = per.withColumn("c_sum", F.sum("f_sum").over(month)).withColumn("c_cnt", F.sum("f_cnt").over(month))
    return per.select(
        "start_month", "machine_factory",
        compare_means(F.col("f_sum"), F.col("f_cnt"), F.col("c_sum"), F.col("c_cnt")).alias("comparison"),
        (F.col("f_sum") / F.col("f_cnt")).alias("factory_avg"),
        (F.col("c_sum") / F.col("c_cnt")).alias("company_avg"),
    )


def _label_against_mean_of_means(pdf: pd.DataFrame) -> pd.DataFrame:
    means = [Fraction(int(s), int(c)) for s, c in zip(pdf["f_sum"], pdf["f_cnt"])]
    baseline = sum(means, Fraction(0)) / len(means) if means else Fraction(0)
    labels = [HIGHER if m > baseline else LOWER if m < baseline else EQUAL for m in means]
    return pd.DataFrame({
        "start_month": pdf["start_month"], "machine_factory": pdf["machine_factory"].astype("int32"),
        "comparison": labels, "factory_avg": [float(m) for m in means],
        "company_avg": [float(baseline)] * len(means),
    })


def running_vs_mean_of_means(changes: DataFrame, machines: DataFrame, running: str = RUNNING,
                             clean: bool = False) -> DataFrame:
    """Variant whose baseline is the plain mean of all workshop-month means.

    The baseline is one figure over the whole (already aggregated) output of
    workshops x months, so the exact rational comparison runs in one small group.
    """
    per = _workshop_month_running(changes, machines, running, clean)
    return per.groupBy(F.lit(0).alias("_all")).applyInPandas(
        lambda pdf: _label_against_mean_of_means(pdf),
        "start_month string, machine_factory int, comparison string, factory_avg double, company_avg double")


# ---------------------------------------------------------------- per machine

def previous_state(changes: DataFrame, clean: bool = False) -> DataFrame:
    """Each machine's second-latest interval by start (then change id), or its only one."""
    iv = clean_intervals(changes, clean=clean)
    picked = nth_or_last(iv, ["change_machine_id"],
                         [F.col("change_start_time").desc(), F.col("change_id").desc()], 2)
    return picked.select(F.col("change_machine_id").alias("machine_id"),
                         F.col("change_record_state").alias("record_state"),
                         "change_start_time", "change_end_time")


def state_transitions(changes: DataFrame, bucket_secs: int | None = None, clean: bool = False) -> DataFrame:
    """Counts of (state, next state) over each machine's consecutive intervals."""
    iv = clean_intervals(changes, clean=clean)
    seq = attach_neighbour(iv, "change_machine_id", "change_start_time", ["change_id"],
                           ["change_record_state"], "next", bucket_secs=_interval_width(changes, bucket_secs))
    pairs = seq.where(F.col("next_exists"))
    return pairs.groupBy(F.col("change_record_state").alias("from_state"),
                         F.col("next_change_record_state").alias("to_state")) \
        .agg(F.count(F.lit(1)).alias("transitions"),
             F.countDistinct("change_machine_id").alias("machines"))


def interval_overlaps(changes: DataFrame, bucket_secs: int | None = None, clean: bool = False) -> DataFrame:
    """Intervals that start before an earlier interval of the same machine ended."""
    iv = clean_intervals(changes, needed=("change_start_time", "change_end_time"), clean=clean)
    with_prior = attach_prefix_max(
        iv, "change_machine_id", "change_start_time", ["change_id"],
        {"prior_open": F.col("change_end_time").isNull(), "prior_end": F.col("change_end_time")},
        bucket_secs=_interval_width(changes, bucket_secs))
    overlapping = with_prior.where(
        F.coalesce(F.col("prior_open"), F.lit(False)) | (F.col("prior_end") > F.col("change_start_time")))
    return overlapping.select(
        F.col("change_machine_id").alias("machine_id"), "change_id", "change_start_time",
        F.when(~F.col("prior_open"), F.col("prior_end")).alias("covered_until"))


def longest_intervals(changes: DataFrame, k: int = 10, clean: bool = False) -> DataFrame:
    """The k longest closed intervals plant-wide (a top-k report)."""
    order = [F.col("secs").desc(), F.col("change_id").asc(), F.col("change_machine_id").asc()]
    top = _closed(clean_intervals(changes, clean=clean)).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "change_id",
                      F.col("change_machine_id").alias("machine_id"), "change_record_state", "secs")


def daily_state_seconds(changes: DataFrame, clean: bool = False) -> DataFrame:
    """Seconds per machine, UTC day and state with closed intervals split at
    midnight, and the share of the day they cover.

    Unlike the start-day crediting of the other reports, an interval from 22:00
    to 02:00 gives two hours to each day.  Each interval fans out to the days it
    spans (a bounded number of rows per interval) before the aggregation.
    """
    iv = _closed(clean_intervals(changes, clean=clean)).where(F.col("secs") > 0)
    start_s, end_s = F.unix_seconds("change_start_time"), F.unix_seconds("change_end_time")
    days = iv.select(
        "change_machine_id", "change_record_state", start_s.alias("_s"), end_s.alias("_e"),
        F.explode(F.sequence(utc_date("change_start_time"),
                             utc_date(F.timestamp_seconds(end_s - F.lit(1))))).alias("day"))
    day_start = F.unix_date("day").cast("bigint") * F.lit(86400)
    overlap = F.least(F.col("_e"), day_start + F.lit(86400)) - F.greatest(F.col("_s"), day_start)
    per = days.groupBy(F.col("change_machine_id").alias("machine_id"), "day", "change_record_state") \
        .agg(F.sum(overlap).alias("state_secs"))
    return per.withColumn("day_share", F.col("state_secs") / F.lit(86400.0))


# ---------------------------------------------------------------- hourly views

def _hourly_secs(changes: DataFrame, state: str, day: str | None, clean: bool = False) -> DataFrame:
    iv = _in_day(_with_start_parts(_closed(clean_intervals(changes, clean=clean), state)), day)
    return iv.groupBy("start_date", "start_hour").agg(F.sum("secs").alias("hour_secs"))


def cumulative_standby(changes: DataFrame, day: str | None = None, standby: str = STANDBY,
                       clean: bool = False) -> DataFrame:
    """Standby seconds per start hour and the running total of the day."""
    hourly = _hourly_secs(changes, standby, day, clean)
    w = Window.partitionBy("start_date").orderBy("start_hour") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hourly.select(
        date_text("start_date").alias("start_date"),
        F.col("start_hour").cast("string").alias("start_hour"),
        F.col("hour_secs").alias("hour_add_standby"),
        F.sum("hour_secs").over(w).alias("day_agg_standby"))


def sliding_running(changes: DataFrame, day: str | None = None, width: int = 3,
                    running: str = RUNNING, clean: bool = False) -> DataFrame:
    """Running seconds over the last ``width`` hours *that have data* in a day;
    the first ``width - 1`` hours of a day give no row."""
    hourly = _hourly_secs(changes, running, day, clean)
    w = Window.partitionBy("start_date").orderBy("start_hour")
    frame = w.rowsBetween(-(width - 1), Window.currentRow)
    out = hourly.withColumn("_n", F.row_number().over(w)) \
        .withColumn("window_sum", F.sum("hour_secs").over(frame)) \
        .where(F.col("_n") >= width)
    return out.select(day_hour_text("start_date", "start_hour").alias("state_start_time"),
                      "window_sum", (F.col("window_sum") / F.lit(width)).alias("window_avg"))


def clock_running(changes: DataFrame, day: str | None = None, width: int = 3,
                  running: str = RUNNING, clean: bool = False) -> DataFrame:
    """Running seconds over the last ``width`` clock hours of the same day, empty
    hours counting zero, for every hour with data."""
    hourly = _hourly_secs(changes, running, day, clean)
    frame = Window.partitionBy("start_date").orderBy("start_hour").rangeBetween(-(width - 1), 0)
    return hourly.select(day_hour_text("start_date", "start_hour").alias("state_start_time"),
                         F.sum("hour_secs").over(frame).alias("window_sum"))


# ---------------------------------------------------------------- entry points

def _changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "change_record")


def _machines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "base_machine")


def machine_state_monthly_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_state_duration(_changes(spark, source_dir))


def workshop_median_running_machine(spark: SparkSession, source_dir: str) -> DataFrame:
    return median_running_machine(_changes(spark, source_dir), _machines(spark, source_dir))


def workshop_running_vs_company(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_vs_company(_changes(spark, source_dir), _machines(spark, source_dir))


def workshop_running_vs_company_mean_of_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_vs_mean_of_means(_changes(spark, source_dir), _machines(spark, source_dir))


def machine_previous_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return previous_state(_changes(spark, source_dir))


def hourly_cumulative_standby(spark: SparkSession, source_dir: str) -> DataFrame:
    return cumulative_standby(_changes(spark, source_dir))


def sliding_three_hour_running(spark: SparkSession, source_dir: str) -> DataFrame:
    return sliding_running(_changes(spark, source_dir))


def clock_three_hour_running(spark: SparkSession, source_dir: str) -> DataFrame:
    return clock_running(_changes(spark, source_dir))


def running_interval_median_per_workshop(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_interval_median(_changes(spark, source_dir), _machines(spark, source_dir))


def workshop_monthly_state_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return workshop_monthly_state(_changes(spark, source_dir), _machines(spark, source_dir))


def state_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_transitions(_changes(spark, source_dir))


def change_record_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return interval_overlaps(_changes(spark, source_dir))


def longest_state_intervals_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    return longest_intervals(_changes(spark, source_dir), 10)


def machine_alarm_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return alarm_monthly_summary(_changes(spark, source_dir))


def machine_daily_state_seconds(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_state_seconds(_changes(spark, source_dir))


def machine_alarm_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    return alarm_reliability(_changes(spark, source_dir))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements stating each job's result over views named after the source
# tables; the tests compare each job with its statement.  Time parts are derived
# from epoch seconds so the results do not depend on a time-zone setting.

INTERVALS_CTE = """
iv AS (
  SELECT change_id, change_machine_id, change_record_state,
         to_timestamp(floor(epoch(change_start_time))) AS change_start_time,
         to_timestamp(floor(epoch(change_end_time))) AS change_end_time,
         CAST(floor(epoch(change_end_time)) - floor(epoch(change_start_time)) AS BIGINT) AS secs,
         DATE '1970-01-01' + CAST(floor(epoch(change_start_time) / 86400) AS INTEGER) AS start_date,
         CAST(floor((floor(epoch(change_start_time)) - floor(epoch(change_start_time) / 86400) * 86400) / 3600)
              AS INTEGER) AS start_hour
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY change_id, change_machine_id
      ORDER BY change_machine_record_id NULLS LAST, change_record_state NULLS LAST,
               change_start_time NULLS LAST, change_end_time NULLS LAST,
               change_record_data NULLS LAST, change_handle_state NULLS LAST) AS rn
    FROM change_record) WHERE rn = 1
)"""

WORKSHOPS_CTE = """
dim AS (SELECT base_machine_id AS machine_id, min(machine_factory) AS machine_factory
        FROM base_machine GROUP BY base_machine_id)"""

MONTHLY_STATE_DURATION_SQL = f"""
WITH {INTERVALS_CTE}
SELECT change_machine_id AS machine_id, change_record_state, CAST(sum(secs) AS BIGINT) AS duration_time,
       CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month
FROM iv WHERE change_end_time IS NOT NULL
GROUP BY 1, 2, 4, 5
"""

MEDIAN_RUNNING_MACHINE_SQL = f"""
WITH {INTERVALS_CTE}, {WORKSHOPS_CTE},
tot AS (
  SELECT d.machine_id, d.machine_factory, CAST(sum(secs) AS BIGINT) AS total_running_time
  FROM iv JOIN dim d ON iv.change_machine_id = d.machine_id
  WHERE change_end_time IS NOT NULL AND change_record_state = '运行'
  GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY machine_factory ORDER BY total_running_time, machine_id) AS r,
         count(*) OVER (PARTITION BY machine_factory) AS n FROM tot)
SELECT machine_id, machine_factory, total_running_time FROM r WHERE n <= 2 * r AND 2 * r <= n + 2
"""

RUNNING_VS_COMPANY_SQL = f"""
WITH {INTERVALS_CTE}, {WORKSHOPS_CTE},
per AS (
  SELECT strftime(start_date, '%Y-%m') AS start_month, d.machine_factory,
         CAST(sum(secs) AS BIGINT) AS f_sum, count(*) AS f_cnt
  FROM iv JOIN dim d ON iv.change_machine_id = d.machine_id
  WHERE change_end_time IS NOT NULL AND change_record_state = '运行'
  GROUP BY 1, 2),
m AS (SELECT *, sum(f_sum) OVER (PARTITION BY start_month) AS c_sum,
             sum(f_cnt) OVER (PARTITION BY start_month) AS c_cnt FROM per)
SELECT start_month, machine_factory,
       CASE WHEN f_sum * c_cnt > c_sum * f_cnt THEN '高' WHEN f_sum * c_cnt < c_sum * f_cnt THEN '低'
            ELSE '相同' END AS comparison,
       f_sum / f_cnt AS factory_avg, c_sum / c_cnt AS company_avg
FROM m
"""

PREVIOUS_STATE_SQL = f"""
WITH {INTERVALS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY change_machine_id
                                   ORDER BY change_start_time DESC, change_id DESC) AS r,
             count(*) OVER (PARTITION BY change_machine_id) AS n FROM iv)
SELECT change_machine_id AS machine_id, change_record_state AS record_state, change_start_time, change_end_time
FROM r WHERE r = least(2, n)
"""

HOURLY_SECS_CTE = """
h AS (SELECT start_date, start_hour, CAST(sum(secs) AS BIGINT) AS hour_secs
      FROM iv WHERE change_end_time IS NOT NULL AND change_record_state = '{state}'
      GROUP BY 1, 2)"""

CUMULATIVE_STANDBY_SQL = f"""
WITH {INTERVALS_CTE}, {HOURLY_SECS_CTE.format(state='待机')}
SELECT strftime(start_date, '%Y-%m-%d') AS start_date, CAST(start_hour AS VARCHAR) AS start_hour,
       hour_secs AS hour_add_standby,
       CAST(sum(hour_secs) OVER (PARTITION BY start_date ORDER BY start_hour
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS day_agg_standby
FROM h
"""

SLIDING_RUNNING_SQL = f"""
WITH {INTERVALS_CTE}, {HOURLY_SECS_CTE.format(state='运行')},
w AS (SELECT start_date, start_hour,
             row_number() OVER (PARTITION BY start_date ORDER BY start_hour) AS n,
             CAST(sum(hour_secs) OVER (PARTITION BY start_date ORDER BY start_hour
                                       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS window_sum
      FROM h)
SELECT strftime(start_date, '%Y-%m-%d') || '_' || lpad(CAST(start_hour AS VARCHAR), 2, '0') AS state_start_time,
       window_sum, window_sum / 3 AS window_avg
FROM w WHERE n >= 3
"""

CLOCK_RUNNING_SQL = f"""
WITH {INTERVALS_CTE}, {HOURLY_SECS_CTE.format(state='运行')}
SELECT strftime(start_date, '%Y-%m-%d') || '_' || lpad(CAST(start_hour AS VARCHAR), 2, '0') AS state_start_time,
       CAST(sum(hour_secs) OVER (PARTITION BY start_date ORDER BY start_hour
                                 RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS window_sum
FROM h
"""

RUNNING_INTERVAL_MEDIAN_SQL = f"""
WITH {INTERVALS_CTE}, {WORKSHOPS_CTE}
SELECT d.machine_factory, quantile_cont(secs, 0.5) AS median_secs, count(*) AS interval_count
FROM iv JOIN dim d ON iv.change_machine_id = d.machine_id
WHERE change_end_time IS NOT NULL AND change_record_state = '运行'
GROUP BY 1
"""

WORKSHOP_MONTHLY_STATE_SQL = f"""
WITH {INTERVALS_CTE}, {WORKSHOPS_CTE}
SELECT d.machine_factory, change_record_state, strftime(start_date, '%Y-%m') AS start_month,
       CAST(sum(secs) AS BIGINT) AS total_secs, count(*) AS interval_count,
       count(DISTINCT change_machine_id) AS machine_count
FROM iv JOIN dim d ON iv.change_machine_id = d.machine_id
WHERE change_end_time IS NOT NULL
GROUP BY 1, 2, 3
"""

STATE_TRANSITIONS_SQL = f"""
WITH {INTERVALS_CTE},
s AS (SELECT change_machine_id, change_record_state AS from_state,
             lead(change_record_state) OVER (PARTITION BY change_machine_id ORDER BY change_start_time, change_id)
               AS to_state,
             lead(1) OVER (PARTITION BY change_machine_id ORDER BY change_start_time, change_id) AS has_next
      FROM iv)
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT change_machine_id) AS machines
FROM s WHERE has_next IS NOT NULL GROUP BY 1, 2
"""

INTERVAL_OVERLAPS_SQL = f"""
WITH {INTERVALS_CTE},
s AS (SELECT change_machine_id, change_id, change_start_time,
             bool_or(change_end_time IS NULL) OVER w AS prior_open,
             max(change_end_time) OVER w AS prior_end
      FROM iv
      WINDOW w AS (PARTITION BY change_machine_id ORDER BY change_start_time, change_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT change_machine_id AS machine_id, change_id, change_start_time,
       CASE WHEN NOT prior_open THEN prior_end END AS covered_until
FROM s WHERE prior_open OR prior_end > change_start_time
"""

LONGEST_INTERVALS_SQL = f"""
WITH {INTERVALS_CTE}
SELECT CAST(row_number() OVER (ORDER BY secs DESC, change_id, change_machine_id) AS INTEGER) AS rank,
       change_id, change_machine_id AS machine_id, change_record_state, secs
FROM iv WHERE change_end_time IS NOT NULL
ORDER BY secs DESC, change_id, change_machine_id LIMIT 10
"""

ALARM_MONTHLY_SUMMARY_SQL = f"""
WITH {INTERVALS_CTE}
SELECT change_machine_id AS machine_id, strftime(start_date, '%Y-%m') AS start_month,
       count(*) AS alarm_count, count(*) FILTER (WHERE change_end_time IS NULL) AS open_alarms,
       CAST(coalesce(sum(secs), 0) AS BIGINT) AS closed_alarm_secs, CAST(max(secs) AS BIGINT) AS longest_alarm_secs
FROM iv WHERE change_record_state = '报警'
GROUP BY 1, 2
"""

DAILY_STATE_SECONDS_SQL = f"""
WITH {INTERVALS_CTE},
c AS (SELECT change_machine_id, change_record_state, CAST(floor(epoch(change_start_time)) AS BIGINT) AS s,
             CAST(floor(epoch(change_end_time)) AS BIGINT) AS e
      FROM iv WHERE change_end_time IS NOT NULL AND secs > 0),
d AS (SELECT *, unnest(generate_series(CAST(floor(s / 86400) AS BIGINT), CAST(floor((e - 1) / 86400) AS BIGINT)))
                AS dn FROM c)
SELECT change_machine_id AS machine_id, DATE '1970-01-01' + CAST(dn AS INTEGER) AS day, change_record_state,
       CAST(sum(least(e, dn * 86400 + 86400) - greatest(s, dn * 86400)) AS BIGINT) AS state_secs,
       sum(least(e, dn * 86400 + 86400) - greatest(s, dn * 86400)) / 86400.0 AS day_share
FROM d GROUP BY 1, 2, 3
"""

ALARM_RELIABILITY_SQL = f"""
WITH {INTERVALS_CTE},
a AS (SELECT *, lead(change_start_time) OVER w AS next_start, lead(1) OVER w AS has_next
      FROM iv WHERE change_record_state = '报警'
      WINDOW w AS (PARTITION BY change_machine_id ORDER BY change_start_time, change_id))
SELECT change_machine_id AS machine_id, strftime(start_date, '%Y-%m') AS start_month, count(*) AS alarms,
       avg(secs) AS mean_repair_secs,
       avg(CASE WHEN has_next IS NOT NULL THEN epoch(next_start) - epoch(change_end_time) END) AS mean_between_secs
FROM a GROUP BY 1, 2
"""

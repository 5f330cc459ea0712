"""Hand-computed cases for the rules the indicators must follow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from millwright.functions.text import loose_timestamp, timestamp_text
from millwright.plans import features, intervals
from tests.builders import changes, machines, products, ts
from tests.conftest import data_dir


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda r: tuple(
        (v is None, "" if v is None else str(v)) for v in r))


def test_interval_credited_to_start_month_and_resent_copy_wins(spark):
    c = changes(spark, [
        (1, 7, "运行", "2021-09-30 23:00:00", "2021-10-01 01:00:00"),
        (2, 7, "运行", "2021-09-10 00:00:00.900", None),          # open, then re-sent closed
        (2, 7, "运行", "2021-09-10 00:00:00.900", "2021-09-10 00:10:00.100"),
        (3, 7, " 运行", "2021-09-11 00:00:00", "2021-09-11 00:00:30"),
        (4, 7, None, "2021-09-12 00:00:00", "2021-09-12 00:00:05"),
    ])
    out = rows(intervals.monthly_state_duration(c), "change_record_state", "year", "month", "duration_time")
    assert out == [(" 运行", 2021, 9, 30), ("运行", 2021, 9, 7200 + 600), (None, 2021, 9, 5)]


def test_median_machines_per_workshop_sizes(spark):
    plan = []
    cid = 0
    layout = {1: [100], 2: [200, 201], 3: [300, 301, 302], 4: [400, 401, 402, 403]}
    for workshop, ms in layout.items():
        for i, m in enumerate(ms):
            cid += 1
            plan.append((cid, m, "运行", "2021-09-01 00:00:00", f"2021-09-01 00:00:{10 + i:02d}"))
    plan.append((999, 500, "运行", "2021-09-01 00:00:00", None))  # only open: ignored
    dim = machines(spark, [(m, w) for w, ms in layout.items() for m in ms] + [(500, 1)])
    out = rows(intervals.median_running_machine(changes(spark, plan), dim), "machine_factory", "machine_id")
    assert out == [(1, 100), (2, 200), (2, 201), (3, 301), (4, 401), (4, 402)]


def test_hourly_windows_skip_gaps_and_exclude_next_midnight(spark):
    c = changes(spark, [
        (1, 1, "运行", "2021-10-13 01:00:00", "2021-10-13 01:00:10"),
        (2, 1, "运行", "2021-10-13 02:00:00", "2021-10-13 02:00:20"),
        (3, 1, "运行", "2021-10-13 05:00:00", "2021-10-13 05:00:40"),
        (4, 1, "运行", "2021-10-14 00:00:00", "2021-10-14 00:01:00"),
        (5, 1, "待机", "2021-10-13 05:30:00", "2021-10-13 05:30:01"),
    ])
    sliding = rows(intervals.sliding_running(c, day="2021-10-13"), "state_start_time", "window_sum")
    assert sliding == [("2021-10-13_05", 70)]
    clock = rows(intervals.clock_running(c, day="2021-10-13"), "state_start_time", "window_sum")
    assert clock == [("2021-10-13_01", 10), ("2021-10-13_02", 30), ("2021-10-13_05", 40)]
    standby = rows(intervals.cumulative_standby(c), "start_date", "start_hour", "day_agg_standby")
    assert standby == [("2021-10-13", "5", 1)]


def test_previous_state_for_one_two_and_twelve_intervals(spark):
    plan = [(1, 1, "运行", "2021-09-01 00:00:00", None)]
    plan += [(10 + i, 2, "运行" if i else "待机", f"2021-09-0{1 + i} 00:00:00", None) for i in range(2)]
    plan += [(100 + i, 3, f"s{i}", f"2021-09-{1 + i:02d} 00:00:00", f"2021-09-{2 + i:02d} 00:00:00")
             for i in range(12)]
    out = rows(intervals.previous_state(changes(spark, plan)), "machine_id", "record_state")
    assert out == [(1, "运行"), (2, "待机"), (3, "s10")]


def test_loose_timestamps(spark):
    df = spark.createDataFrame([("2021-9-1 4:01:17",), ("2021-09-01",), ("2021-09-01 10:00:00.999",), ("--",),
                                ("0000-00-00 00:00:00",), ("",), (None,), ("2021-02-30 00:00:00",),
                                ("2021-09-01 10:00:60",), ("2021-09-01 24:00:00",), (" 2021-09-01",)], "t string")
    got = [r[0] for r in df.select(timestamp_text(loose_timestamp("t"))).collect()]
    assert got == ["2021-09-01 04:01:17", "2021-09-01 00:00:00", "2021-09-01 10:00:00", None, None, None, None, None,
                   None, None, None]


def test_results_do_not_depend_on_partitioning(spark):
    c = changes(spark, [(i, i % 3, ["运行", "待机", "报警"][i % 3], f"2021-09-{1 + i % 20:02d} 0{i % 10}:00:00",
                         f"2021-09-{1 + i % 20:02d} 0{i % 10}:30:00") for i in range(60)])
    a = rows(intervals.state_transitions(c), "from_state", "to_state", "transitions")
    b = rows(intervals.state_transitions(c.repartition(5).orderBy(F.rand(1))), "from_state", "to_state", "transitions")
    assert a == b
    assert ts("2021-09-01 00:00:00").tzinfo == dt.timezone.utc


def test_sketches_of_days_merge(spark):
    table = features.machine_feature_table(spark, data_dir("sf0.01"))
    days = features.daily_sketches(table)
    whole = {r[0]: r[1] for r in features.sketched_cardinality(days).collect()}
    exact = {r[0]: r[1] for r in features.exact_cardinality(table).collect()}
    assert days.count() > 50 and all(abs(whole[c] - n) <= 0.05 * n for c, n in exact.items())
    assert {r[1] for r in features.sketched_cardinality(days.where("false")).collect()} == {0.0}

"""Next-day alarm forecasts: outcomes as they came, and nothing learned from the future."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from millwright.plans import forecast
from millwright.sources.tables import read_source
from tests import builders
from tests.conftest import data_dir
from tests.helpers import duck

OUTCOMES_SQL = """
WITH seen AS (SELECT DISTINCT machine_record_id, machine_id, machine_record_state AS state,
                     DATE '1970-01-01' + CAST(floor(epoch(machine_record_date) / 86400) AS INTEGER) AS day
              FROM machine_data WHERE machine_record_date IS NOT NULL),
days AS (SELECT machine_id, day, bool_or(coalesce(state, '') = '报警') AS alarm FROM seen GROUP BY 1, 2)
SELECT d.machine_id, d.day, CASE WHEN n.alarm THEN 1.0 ELSE 0.0 END
FROM days d LEFT JOIN days n ON n.machine_id = d.machine_id AND n.day = d.day + 1
WHERE d.day >= DATE '2021-10-15' AND d.day < (SELECT max(day) FROM days)
"""


def test_outcomes_and_independence_from_later_observations(spark):
    md = read_source(spark, data_dir("sf0.01"), "machine_data")
    rows = forecast.next_day_alarms(md).collect()
    assert {tuple(r[:3]) for r in rows} == {(m, d, float(a)) for m, d, a in duck(data_dir("sf0.01")).sql(OUTCOMES_SQL).fetchall()}
    assert all(0 <= r.alarm_probability <= 1 for r in rows) and len({r.alarm_probability for r in rows}) > 100
    # every observation after October 20 turned into an alarm
    late = F.col("machine_record_date") >= F.lit(dt.datetime(2021, 10, 21, tzinfo=dt.timezone.utc))
    changed = md.withColumn("machine_record_state", F.when(late, F.lit("报警")).otherwise(F.col("machine_record_state")))
    before = {tuple(r[:2]): r.alarm_probability for r in rows if r.record_day <= dt.date(2021, 10, 20)}
    after = {tuple(r[:2]): r.alarm_probability for r in forecast.next_day_alarms(changed).collect()
             if r.record_day <= dt.date(2021, 10, 20)}
    assert before == after


def test_days_that_all_ended_alike_or_none(spark):
    rows = [(i, 1, state, f"2021-10-{day:02} 08:00:00")
            for i, (day, state) in enumerate([(10, "运行"), (11, "报警"), (12, "报警"), (16, "运行"), (17, "报警"), (18, "运行")])]
    calm = builders.observations(spark, [r for r in rows if r[2] == "运行"])
    assert {r.alarm_probability for r in forecast.next_day_alarms(calm).collect()} == {0.0}
    got = forecast.next_day_alarms(builders.observations(spark, rows[3:])).collect()
    assert [(r.record_day.day, r.alarm_next_day, r.alarm_probability) for r in sorted(got)] == [(16, 1.0, 0.5), (17, 0.0, 0.5)]
    assert forecast.next_day_alarms(builders.observations(spark, [])).count() == 0

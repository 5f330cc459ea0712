"""Jobs without a SQL statement, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq

from millwright.plans import features, intervals
from tests.conftest import data_dir
from tests.helpers import duck
from tests.test_features import DECIMAL, python_elements


def test_mean_of_means_comparison_is_exact(spark):
    source = data_dir("odd")
    per = duck(source).sql(f"""
        WITH {intervals.INTERVALS_CTE}, {intervals.WORKSHOPS_CTE}
        SELECT strftime(start_date, '%Y-%m') AS m, d.machine_factory AS f, sum(secs) AS s, count(*) AS c
        FROM iv JOIN dim d ON iv.change_machine_id = d.machine_id
        WHERE change_end_time IS NOT NULL AND change_record_state = '运行' GROUP BY 1, 2""").fetchall()
    means = {(m, f): Fraction(int(s), int(c)) for m, f, s, c in per}
    baseline = sum(means.values(), Fraction(0)) / len(means)
    got = {(r["start_month"], r["machine_factory"]): r
           for r in intervals.workshop_running_vs_company_mean_of_means(spark, source).collect()}
    assert set(got) == set(means)
    for key, mean in means.items():
        label = "高" if mean > baseline else "低" if mean < baseline else "相同"
        assert got[key]["comparison"] == label
        assert abs(got[key]["factory_avg"] - float(mean)) < 1e-6
        assert abs(got[key]["company_avg"] - float(baseline)) < 1e-6


def _observations(source):
    seen = {}
    for r in pq.read_table(f"{source}/machine_data.parquet").to_pylist():
        seen[r["machine_record_id"]] = r
    return seen.values()


def test_daily_telemetry_means(spark):
    source = data_dir("odd")
    acc = defaultdict(lambda: {"n": 0, "speed": [], "load": [], "cycle": []})
    for r in _observations(source):
        if r["machine_record_date"] is None:
            continue
        first = {}
        for name, value in python_elements(r["machine_record_data"]) or []:
            first.setdefault(name, value.strip(" "))
        day = r["machine_record_date"].astimezone(dt.timezone.utc).date()
        a = acc[(r["machine_id"], day)]
        a["n"] += 1
        for key, slot in (("主轴转速", "speed"), ("主轴负载", "load"), ("循环时间", "cycle")):
            v = first.get(key)
            if v and DECIMAL.fullmatch(v):
                a[slot].append(float(v))
    got = {(r["machine_id"], r["record_day"]): r for r in features.telemetry_daily_feature_means(spark, source).collect()}
    assert set(got) == set(acc)
    def mean(xs):
        return sum(xs) / len(xs) if xs else None
    for key, a in acc.items():
        g = got[key]
        assert g["records"] == a["n"]
        for col, slot in (("avg_mainshaft_speed", "speed"), ("avg_mainshaft_load", "load"),
                          ("avg_circle_time", "cycle")):
            want = mean(a[slot])
            assert (g[col] is None and want is None) or abs(g[col] - want) < 1e-9
        assert g["max_mainshaft_load"] == (max(a["load"]) if a["load"] else None)


def test_alarm_rate_per_program_code(spark):
    source = data_dir("odd")
    table = features.machine_feature_table(spark, source).collect()
    counts = defaultdict(lambda: [0, 0])
    for r in table:
        counts[r["machine_record_pmc_code"]][0] += 1
        counts[r["machine_record_pmc_code"]][1] += int(r["machine_record_state"])
    got = {r[0]: (r[1], r[2], r[3]) for r in features.program_code_alarm_rate(spark, source).collect()}
    assert got == {k: (n, a, a / n) for k, (n, a) in counts.items()}
    assert json.dumps(sorted(got)) == json.dumps(sorted(counts))


def test_cycle_time_per_program_code(spark):
    import statistics
    source = data_dir("odd")
    groups = defaultdict(list)
    for r in features.machine_feature_table(spark, source).collect():
        if r["machine_record_circle_time"] != 0.0:
            groups[(r["machine_record_pmc_code"], int(r["machine_id"]))].append(r["machine_record_circle_time"])
    got = {(r[0], r[1]): r for r in features.program_code_cycle_time(spark, source).collect()}
    assert set(got) == set(groups)
    for key, xs in groups.items():
        g = got[key]
        assert g["records"] == len(xs) and g["min_cycle_time"] == min(xs) and g["max_cycle_time"] == max(xs)
        assert abs(g["mean_cycle_time"] - statistics.fmean(xs)) < 1e-9
        want_sd = statistics.stdev(xs) if len(xs) > 1 else None
        assert (g["stddev_cycle_time"] is None and want_sd is None) or abs(g["stddev_cycle_time"] - want_sd) < 1e-6

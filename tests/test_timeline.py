"""Overlap, point-in-interval and as-of questions against brute force, with one machine holding most rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from millwright.operators.asof import join_latest
from millwright.plans import coverage
from tests import builders

STATES = ["运行", "待机", "报警", "离线", " 运行", None]
BEGIN = dt.datetime(2021, 9, 30, 12)


def _text(second):
    return None if second is None else (BEGIN + dt.timedelta(seconds=second)).isoformat(sep=" ")


def _intervals(draw, machines, count):
    """Made-up intervals (id, machine, state, start, end) that overlap, repeat, stay open or end before they start."""
    rows = []
    for i in range(count):
        start = draw.randrange(0, 200_000)
        end = None if draw.random() < 0.1 else start + draw.randrange(-500, 30_000)
        rows.append((i, draw.choice(machines), draw.choice(STATES), start, end))
    return rows


def test_states_during_products_and_at_observations(spark):
    draw = random.Random(5)
    machines = [109] * 8 + [1, 2]
    spans = _intervals(draw, machines, 120)
    changes = builders.changes(spark, [(i, m, s, _text(a), _text(b)) for i, m, s, a, b in spans])

    products = [(i, draw.choice([*machines, 7]), draw.randrange(0, 200_000), draw.randrange(-300, 40_000)) for i in range(60)]
    made = builders.products(spark, [(i, m, _text(s), _text(s + n)) for i, m, s, n in products])
    got = {r[0]: tuple(r[3:]) for r in coverage.time_by_state(made, changes).collect()}
    for i, machine, start, length in products:
        seconds = range(start, start + length)
        found = {s: set() for s in STATES[:4]}
        for _, m, state, a, b in spans:
            if m == machine and b is not None and state in found:
                found[state].update(range(max(a, start), min(b, start + length)))
        known = set().union(*found.values())
        assert got[i] == (*[len(found[s]) for s in STATES[:4]], len(seconds) - len(known))

    seen = [(i, draw.choice([*machines, 7]), draw.choice(STATES), draw.randrange(0, 200_000)) for i in range(300)]
    observed = builders.observations(spark, [(i, m, s, _text(t)) for i, m, s, t in seen + seen[:20]] + [(999, 1, "运行", None)])
    want = {}
    for _, machine, state, t in seen:
        over = [s for _, m, s, a, b in spans if m == machine and a <= t and (b is None or t < b)]
        row = want.setdefault(machine, [0, 0, 0, 0])
        row[0] += 1
        row[1 if state in over else 2 if over else 3] += 1
    agreement = {r[0]: list(r[1:]) for r in coverage.source_agreement(observed, changes).collect()}
    assert agreement == want


def test_no_task_pairs_a_machines_products_with_its_intervals(spark):
    """Joins are on machine and moment (or day), never on the machine alone."""
    changes = builders.changes(spark, [(1, 109, "运行", _text(0), _text(9))])
    made = builders.products(spark, [(1, 109, _text(0), _text(5))])
    plan = coverage.time_by_state(made, changes)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert joins and all("at#" in j or "_day#" in j for j in joins)


def test_latest_earlier_row(spark):
    left = spark.createDataFrame([(1, 5, "a"), (1, 5, "a"), (1, 1, "b"), (1, 0, "c"), (2, 9, "d"), (1, 99, "e")],
                                 "k int, t int, name string")
    right = spark.createDataFrame([(1, 1, 10, None), (1, 5, 21, 1), (1, 5, 20, 3), (1, 7, 30, 0), (3, 1, 40, 0)],
                                  "k int, since int, v int, w int")
    got = join_latest(left, right, ["k"], "t", "since", ["v", "w"])
    assert got.columns == ["k", "t", "name", "v", "w"]
    assert sorted((r.name, r.v, r.w) for r in got.collect()) == [
        ("a", 20, 3), ("a", 20, 3), ("b", 10, None), ("c", None, None), ("d", None, None), ("e", 30, 0)]
    assert join_latest(left, right.where(F.lit(False)), ["k"], "t", "since", ["v"]).where("v IS NOT NULL").count() == 0

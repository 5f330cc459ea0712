"""Small hand-built tables in the source schemas (all rows made up for tests)."""

from __future__ import annotations

import datetime as dt

from millwright.schemas import BASE_MACHINE, CHANGE_RECORD, ENVIRONMENT_DATA, MACHINE_DATA, PRODUCE_RECORD

UTC = dt.timezone.utc


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def changes(spark, rows):
    """rows: (change_id, machine, state, start, end[, record_id, data, handle])."""
    full = []
    for r in rows:
        cid, m, state, start, end, *rest = r
        rec, data, handle = (rest + [0, None, 0][len(rest):])[:3]
        full.append((cid, m, rec, state, ts(start), ts(end), data, handle))
    return spark.createDataFrame(full, CHANGE_RECORD)


def machines(spark, rows):
    """rows: (machine_id, workshop)."""
    return spark.createDataFrame([(m, f, "OP10", "OP10", "10.0.0.1", 8193, None, None, 1, 1, None, 0)
                                  for m, f in rows], BASE_MACHINE)


def observations(spark, rows):
    """rows: (record_id, machine, state, time[, payload])."""
    return spark.createDataFrame([(r[0], r[1], r[2], r[4] if len(r) > 4 else None, ts(r[3])) for r in rows],
                                 MACHINE_DATA)


def products(spark, rows):
    """rows: (record_id, machine, start, end)."""
    return spark.createDataFrame([(r, m, ts(s), ts(e)) for r, m, s, e in rows], PRODUCE_RECORD)


def readings(spark, rows):
    """rows: (envo_id, base_id, humidity, pm10, input_time)."""
    return spark.createDataFrame([(e, b, None, None, p, None, h, None, None, None, t) for e, b, h, p, t in rows],
                                 ENVIRONMENT_DATA)

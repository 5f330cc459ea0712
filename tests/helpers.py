"""Comparison helpers: run a job in Spark and the statement of its expected result in DuckDB."""

from __future__ import annotations

import datetime as dt

import duckdb

SOURCE_TABLES = ["base_machine", "machine_data", "change_record", "produce_record", "environment_data",
                 "learning_data_test", "machine_plan", "scrap_record"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def normalise(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalise(x) for x in r) for r in records), key=_sort_key)


def assert_same_as_sql(df, source_dir: str, sql: str) -> None:
    rel = duck(source_dir).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got, want = rows_of(df.collect()), rows_of(rel.fetchall())
    assert len(got) == len(want)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"rows differ; missing {missing}; unexpected {extra}")

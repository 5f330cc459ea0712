"""Raw and detail layers: idempotent reloads, partition-only overwrites, merges."""

from __future__ import annotations

import datetime as dt
import uuid
from millwright.session import fresh_database
from millwright.sources.catalog import latest_partition
from tests.builders import changes

NOW = dt.datetime(2021, 11, 1, tzinfo=dt.timezone.utc)


def test_insert_select_and_values_append_by_position(spark):
    from millwright.sources.catalog import insert_select, insert_values
    db = fresh_database(spark, "dws_test")
    spark.createDataFrame([(1, "a")], "machine_id bigint, note string").write.saveAsTable(f"{db}.notes")
    insert_select(spark.createDataFrame([(2, "b")], "x bigint, y string"), f"{db}.notes")
    insert_values(spark, f"{db}.notes", [(3, "c"), (4, None)])
    assert sorted(spark.table(f"{db}.notes").collect()) == [(1, "a"), (2, "b"), (3, "c"), (4, None)]

"""The SQL functions agree with the DataFrame helpers they mirror."""

from __future__ import annotations

from millwright.functions.payload import first_value, payload_pairs
from millwright.functions.sql import register_sql_functions
from millwright.functions.text import decimal_reading, loose_timestamp
from millwright.functions.timefmt import elapsed_seconds, utc_date, utc_hour_of_day
from millwright.sources.tables import read_source
from tests.conftest import data_dir


def test_registered_functions_match_the_helpers(spark):
    names = register_sql_functions(spark)
    assert names == ["utc_day", "utc_hour", "elapsed_secs", "reading_value", "loose_time", "telemetry_text"]
    source = data_dir("odd")
    read_source(spark, source, "machine_data").createOrReplaceTempView("md_sql_test")
    read_source(spark, source, "environment_data").createOrReplaceTempView("env_sql_test")
    read_source(spark, source, "change_record").createOrReplaceTempView("cr_sql_test")

    got = spark.sql("""SELECT machine_record_id, telemetry_text(machine_record_data, '主轴负载') AS v,
                              utc_day(machine_record_date) AS d, utc_hour(machine_record_date) AS h
                       FROM md_sql_test""")
    md = read_source(spark, source, "machine_data")
    want = md.select("machine_record_id",
                     first_value(payload_pairs("machine_record_data"), "主轴负载").alias("v"),
                     utc_date("machine_record_date").alias("d"), utc_hour_of_day("machine_record_date").alias("h"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)

    got = spark.sql("SELECT envo_id, reading_value(pm10) AS p, loose_time(input_time) AS t FROM env_sql_test")
    env = read_source(spark, source, "environment_data")
    want = env.select("envo_id", decimal_reading("pm10").alias("p"), loose_timestamp("input_time").alias("t"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)

    got = spark.sql("SELECT change_id, elapsed_secs(change_start_time, change_end_time) AS s FROM cr_sql_test")
    want = read_source(spark, source, "change_record").select(
        "change_id", elapsed_seconds("change_start_time", "change_end_time").alias("s"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)

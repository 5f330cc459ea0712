"""The column helpers as SQL functions, for analysts who query the warehouse in SQL.

``register_sql_functions(spark)`` creates SQL-bodied temporary functions.  Their
bodies are Spark SQL expressions, so calls are inlined into the query plan and
run in generated code like any built-in; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from millwright.functions.payload import ELEMENT_SCHEMA, _PLAIN_DOCUMENT, _PLAIN_ELEMENT, _ROOTLESS
from millwright.functions.text import DECIMAL_NUMBER, LOOSE_TIMESTAMP, READING_DECIMAL


def _lit(text: str) -> str:
    """A SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_function_statements() -> list[str]:
    """CREATE statements for the plant's SQL functions."""
    parts = "split(text, '[- :.]')"
    return [
        """CREATE OR REPLACE TEMPORARY FUNCTION utc_day(ts TIMESTAMP) RETURNS DATE
           RETURN date_from_unix_date(CAST(floor(unix_seconds(ts) / 86400) AS INT))""",
        """CREATE OR REPLACE TEMPORARY FUNCTION utc_hour(ts TIMESTAMP) RETURNS INT
           RETURN CAST(floor(pmod(unix_seconds(ts), 86400) / 3600) AS INT)""",
        """CREATE OR REPLACE TEMPORARY FUNCTION elapsed_secs(start_ts TIMESTAMP, end_ts TIMESTAMP) RETURNS BIGINT
           RETURN unix_seconds(end_ts) - unix_seconds(start_ts)""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION reading_value(text STRING) RETURNS {READING_DECIMAL}
            RETURN CASE WHEN trim(text) RLIKE {_lit(DECIMAL_NUMBER)} THEN try_cast(trim(text) AS {READING_DECIMAL}) END""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION loose_time(text STRING) RETURNS TIMESTAMP
            RETURN CASE WHEN text RLIKE {_lit(LOOSE_TIMESTAMP)}
                             AND coalesce(CAST(get({parts}, 5) AS INT), 0) < 60
                        THEN try_make_timestamp(CAST(get({parts}, 0) AS INT), CAST(get({parts}, 1) AS INT),
                                                CAST(get({parts}, 2) AS INT),
                                                coalesce(CAST(get({parts}, 3) AS INT), 0),
                                                coalesce(CAST(get({parts}, 4) AS INT), 0),
                                                coalesce(CAST(get({parts}, 5) AS INT), 0), 'UTC') END""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION telemetry_text(payload STRING, name STRING) RETURNS STRING
            RETURN nullif(trim(CASE
              WHEN payload RLIKE {_lit(_PLAIN_DOCUMENT)} THEN
                get(regexp_extract_all(payload, {_lit(_PLAIN_ELEMENT)}, 2),
                    CAST(array_position(regexp_extract_all(payload, {_lit(_PLAIN_ELEMENT)}, 1), name) - 1 AS INT))
              ELSE get(filter(from_xml(CASE WHEN payload RLIKE {_lit(_ROOTLESS)}
                                            THEN concat('<payload>', payload, '</payload>') ELSE payload END,
                                       {_lit(ELEMENT_SCHEMA)}, map('mode', 'PERMISSIVE')).col,
                              e -> e._ColName = name), 0)._VALUE
            END), '')""",
    ]


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the SQL functions in the session; returns their names."""
    names = []
    for statement in sql_function_statements():
        spark.sql(statement)
        names.append(statement.split("FUNCTION", 1)[1].split("(", 1)[0].strip())
    return names

"""Telemetry payload parsing on hand-made XML (all payloads made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millwright.functions import payload
from tests.test_features import python_elements

PAYLOADS = [
    '<columns>\n<col ColName="a">1</col>\n<col ColName="b"> 2 </col>\n</columns>',
    '<div>\n    <col ColName="a">1</col>\n    <col ColName="b">x</col>\n</div>',
    '<col ColName="a">1</col><col ColName="b">null</col>',
    '<col ColName="a">1</col><col ColName="a">7</col>',
    '<col ColName="a"></col><col ColName="b">  </col>',
    '<col ColName="j">{"AlmNo":0,"AlmMsg":"none"}</col><col ColName="p">["1.5","-2"]</col>',
    '<col ColName="a">x &amp; y</col><col ColName="b">&lt;z&gt;</col>',
    '<col ColName="a"/><col ColName="b">3</col>',
    '<columns><col ColName="a">1</col><col ColName="b">2',
    '<col ColName="a">1</col><col ColName="b">2</co',
    '<columns><col ColName="a">1</col></div>',
    'not xml at all',
    '',
    None,
]

from millwright.functions.payload import payload_pairs


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(PAYLOADS)], "i int, p string")
    rows = df.select("i", payload.payload_pairs("p", keep_spaces=True).alias("kv"),
                     payload.payload_pairs("p").alias("trimmed"),
                     F.col("p").rlike(payload._PLAIN_DOCUMENT).alias("plain")).orderBy("i").collect()
    return rows


def test_pairs_match_a_python_xml_parser(parsed):
    for row in parsed:
        want = python_elements(PAYLOADS[row["i"]], keep_spaces=True)
        got = None if row["kv"] is None else list(zip(row["kv"]["names"], row["kv"]["values"]))
        if want is None:
            assert got is None, PAYLOADS[row["i"]]
        else:
            # Whitespace-only texts may come back empty from the XML parser path.
            assert [(n, v if v.strip() else "") for n, v in got] == [(n, v if v.strip() else "") for n, v in want]


def test_plain_documents_take_the_pattern_path(parsed):
    plain = {row["i"] for row in parsed if row["plain"]}
    assert plain == {0, 1, 2, 3, 4, 5}


def test_both_paths_agree_on_plain_documents(spark):
    plain = [p for p in PAYLOADS[:6]]
    df = spark.createDataFrame([(p,) for p in plain], "p string")
    fast = df.select(payload.payload_pairs("p").alias("x")).collect()
    slow = df.select(payload._parsed(F.col("p"), keep_spaces=False).alias("x")).collect()
    for f, s in zip(fast, slow):
        assert list(f["x"]["names"]) == list(s["x"]["names"])
        assert [v.strip() for v in f["x"]["values"]] == [v.strip() for v in s["x"]["values"]]


def test_first_value_takes_the_first_repeat_and_blanks_are_missing(spark):
    df = spark.createDataFrame([(PAYLOADS[3],), (PAYLOADS[4],), (PAYLOADS[0],)], "p string")
    pairs = payload.payload_pairs("p")
    got = [tuple(r) for r in df.select(payload.first_value(pairs, "a"), payload.first_value(pairs, "b")).collect()]
    assert got == [("1", None), (None, None), ("1", "2")]


def test_long_payload(spark):
    payload = "<columns>" + '<col ColName="k">v</col>' * 60_000 + "</columns>"
    pairs = spark.createDataFrame([(payload,), (payload[9:-10],)], "p string").select(payload_pairs("p").alias("x"))
    assert [r[0] for r in pairs.selectExpr("size(x.names)").collect()] == [60_000, 60_000]


def test_what_surrounds_the_elements(spark):
    """Made-up payloads: what follows the root makes a document malformed, comments do not matter."""
    one = '<col ColName="a">1</col>'
    cases = {
        f"<columns>{one}</columns>": ["1"],
        f"<columns x='1'>{one}</columns> \n": ["1"],
        f"<columns x='1'>{one}</columns> rest": None,
        f"<columns>{one}</columns><columns>{one}</columns>": None,
        f"<columns>{one}</columns><other/>": None,
        f"<!-- note -->{one}<!-- end -->": ["1"],
        f"<!-- note --><columns>{one}</columns><!-- end -->": ["1"],
        f'{one}<col ColName="b">  </col><col ColName="c">x &amp;lt; &lt;y&gt;</col>': ["1", "  ", "x &lt; <y>"],
        f'{one}<col ColName="b">{"long &amp; " * 20_000}</col>': ["1", "long & " * 20_000],
    }
    rows = spark.createDataFrame([(text,) for text in cases], "text string").select(
        "text", payload_pairs("text", keep_spaces=True).getField("values"))
    for text, values in rows.collect():
        assert values == cases[text], text[:100]

"""Telemetry features checked against brute-force Python parsing, exact round
trips and Spark ML's own encoders."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from millwright.plans import features
from millwright.schemas import PMC_CODE, TELEMETRY_KEYS
from tests.conftest import data_dir

DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")


def python_elements(payload, keep_spaces=False):
    """Reference parse: (name, text) pairs in order, or None when not well-formed."""
    if payload is None:
        return None
    text = payload
    if re.match(r"\s*<col[\s/>]", text):
        text = f"<payload>{text}</payload>"
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None
    out = []
    for el in root.iter("col"):
        value = el.text or ""
        out.append((el.get("ColName"), value if keep_spaces else value.strip()))
    return out


def expected_feature_row(payload):
    elements = python_elements(payload) or []
    first = {}
    for name, value in elements:
        first.setdefault(name, value.strip(" "))
    row = {}
    for key, col in TELEMETRY_KEYS:
        v = first.get(key)
        v = v if v not in (None, "") else None
        if col == PMC_CODE:
            row[col] = v if v is not None else "0"
        else:
            row[col] = float(v) if v is not None and DECIMAL.fullmatch(v) else 0.0
    return row


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_table_matches_python_parse(spark, folder):
    source = data_dir(folder)
    got = {r["machine_record_id"]: r for r in features.machine_feature_table(spark, source).collect()}
    table = pq.read_table(f"{source}/machine_data.parquet").to_pylist()
    ids = {r["machine_record_id"] for r in table}
    assert set(got) == ids
    for r in table:
        want = expected_feature_row(r["machine_record_data"])
        have = got[r["machine_record_id"]]
        for col, value in want.items():
            assert have[col] == value, (r["machine_record_id"], col, have[col], value)
        assert have["machine_record_state"] == (1.0 if r["machine_record_state"] == "报警" else 0.0)
        assert have["machine_id"] == float(r["machine_id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_payload_rows_match_python_parse(spark, folder):
    source = data_dir(folder)
    got = {}
    for r in features.parse_change_payload(spark, source).collect():
        got.setdefault((r["change_id"], r["change_machine_id"]), []).append((r["position"], r["col_name"], r["col_value"]))
    survivors = features.keep_first(
        spark.read.parquet(f"{source}/change_record.parquet"), ["change_id", "change_machine_id"]).collect()
    for s in survivors:
        want = python_elements(s["change_record_data"], keep_spaces=True) or []
        # Whitespace-only texts may read back empty when a payload needs the XML parser.
        want = [(i + 1, n, v if v.strip() else "") for i, (n, v) in enumerate(want)]
        have = [(p, n, v if v.strip() else "") for p, n, v in sorted(got.get((s["change_id"], s["change_machine_id"]), []))]
        assert have == want


def test_encoded_payload_parses_back_exactly(spark):
    source = data_dir("odd")
    table = features.machine_feature_table(spark, source)
    encoded = features.encode_features(table)
    reparsed = features.feature_table(
        encoded.join(table.select("machine_record_id", "machine_id", F.lit("运行").alias("machine_record_state"),
                                  "machine_record_date"), "machine_record_id")
        .select("machine_record_id", F.col("machine_id").cast("bigint").alias("machine_id"),
                "machine_record_state", "machine_record_data", "machine_record_date"))
    cols = [c for _, c in TELEMETRY_KEYS]
    left = {r["machine_record_id"]: tuple(r[c] for c in cols) for r in table.select("machine_record_id", *cols).collect()}
    right = {r["machine_record_id"]: tuple(r[c] for c in cols) for r in reparsed.select("machine_record_id", *cols).collect()}
    assert left == right
    sample = encoded.first()["machine_record_data"]
    root = ET.fromstring(sample)
    assert root.tag == "columns" and [e.get("ColName") for e in root] == [k for k, _ in TELEMETRY_KEYS]


def test_cardinality_exact_and_approximate(spark):
    source = data_dir("sf0.01")
    table = features.machine_feature_table(spark, source).toPandas()
    exact = {r["feature"]: r["distinct_values"] for r in features.feature_cardinality(spark, source).collect()}
    approx = {r["feature"]: r["distinct_values"] for r in features.approx_feature_cardinality(spark, source).collect()}
    assert set(exact) == set(features.PROFILED_COLUMNS) == set(approx)
    for col in features.PROFILED_COLUMNS:
        assert exact[col] == table[col].dropna().nunique()
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col]


def test_code_index_agrees_with_string_indexer(spark):
    source = data_dir("sf0.01")
    table = features.machine_feature_table(spark, source)
    codes = features.code_frequencies(table).orderBy("code_index").collect()
    model = StringIndexer(inputCol=PMC_CODE, outputCol="i", stringOrderType="frequencyDesc").fit(table)
    assert [r[PMC_CODE] for r in codes] == list(model.labels)
    assert [r["code_index"] for r in codes] == list(range(len(codes)))


def test_one_hot_marks_unseen_codes(spark):
    source = data_dir("sf0.01")
    out = features.program_code_one_hot(spark, source).collect()
    k = out[0]["onehot_size"]
    assert len(out) == len({r["machine_record_id"] for r in out})
    for r in out:
        if r["hot_position"] is None:
            assert r["code_index"] == k
        else:
            assert r["code_index"] == r["hot_position"] < k


def test_sparse_vectors_equal_ml_pipeline(spark):
    source = data_dir("odd")
    table = features.machine_feature_table(spark, source)
    mine = {r["machine_record_id"]: (r["vector_size"], list(r["indices"]), list(r["values"]))
            for r in features.assemble_feature_vectors(spark, source).collect()}
    indexed = StringIndexer(inputCol=PMC_CODE, outputCol="code_index", handleInvalid="keep").fit(table).transform(table)
    hot = OneHotEncoder(inputCols=["code_index"], outputCols=["hot"], handleInvalid="error", dropLast=True) \
        .fit(indexed).transform(indexed)
    vec = VectorAssembler(inputCols=features.VECTOR_COLUMNS + ["code_index", "hot"], outputCol="v").transform(hot)
    for r in vec.select("machine_record_id", vector_to_array("v").alias("a")).collect():
        dense = r["a"]
        size, idx, vals = mine[r["machine_record_id"]]
        assert size == len(dense)
        assert idx == [i for i, v in enumerate(dense) if v != 0.0]
        assert vals == [v for v in dense if v != 0.0]


def test_split_is_reproducible_and_balanced(spark):
    source = data_dir("sf0.1")
    table = features.machine_feature_table(spark, source)
    a = {r[0]: r[1] for r in features.split_sides(table).select("machine_record_id", "split").collect()}
    b = {r[0]: r[1] for r in features.split_sides(table.repartition(7).orderBy(F.rand(3)))
         .select("machine_record_id", "split").collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert len(a) >= 10000 and abs(share - 0.7) <= 0.02


def test_binning_keeps_rows_and_coarsens_dates(spark):
    source = data_dir("sf0.01")
    binned = features.feature_binning(spark, source)
    assert binned.count() == features.machine_feature_table(spark, source).count()
    assert dict(binned.dtypes)["machine_record_date"] == "date"
    assert binned.agg(F.max("machine_record_mainshaft_speed")).first()[0] < 64


def test_payload_alarm_events_match_python_json(spark):
    import json
    from collections import defaultdict
    source = data_dir("odd")
    got = {(r["machine_id"], r["alarm_no"], r["alarm_message"]): (r["observations"])
           for r in features.payload_alarm_codes(spark, source).collect()}
    seen = {}
    for r in pq.read_table(f"{source}/machine_data.parquet").to_pylist():
        if r["machine_record_date"] is None:
            continue
        elements = python_elements(r["machine_record_data"]) or []
        info = next((v for n, v in elements if n == "报警信息"), None)
        try:
            j = json.loads(info) if info else None
        except ValueError:
            j = None
        if isinstance(j, dict) and j.get("AlmNo"):
            seen[r["machine_record_id"]] = (r["machine_id"], j["AlmNo"], j["AlmMsg"])
    want = defaultdict(int)
    for key in seen.values():
        want[key] += 1
    assert got == dict(want) and len(got) > 0

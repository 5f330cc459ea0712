"""Schemas of the plant's source tables and of the derived tables.

Reading with a declared schema skips inference, keeps types stable across
deliveries and lets the Parquet reader prune columns from the start.
"""

from pyspark.sql import types as T

BASE_MACHINE = T.StructType([
    T.StructField("base_machine_id", T.LongType()),
    T.StructField("machine_factory", T.IntegerType()),
    T.StructField("machine_no", T.StringType()),
    T.StructField("machine_name", T.StringType()),
    T.StructField("machine_ip", T.StringType()),
    T.StructField("machine_port", T.IntegerType()),
    T.StructField("machine_add_date", T.DateType()),
    T.StructField("machine_remarks", T.StringType()),
    T.StructField("machine_add_emp_id", T.LongType()),
    T.StructField("machine_respons_emp_id", T.LongType()),
    T.StructField("machine_ledger_xml", T.StringType()),
    T.StructField("is_ws", T.IntegerType()),
])

MACHINE_DATA = T.StructType([
    T.StructField("machine_record_id", T.LongType()),
    T.StructField("machine_id", T.LongType()),
    T.StructField("machine_record_state", T.StringType()),
    T.StructField("machine_record_data", T.StringType()),
    T.StructField("machine_record_date", T.TimestampType()),
])

CHANGE_RECORD = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("change_machine_id", T.LongType()),
    T.StructField("change_machine_record_id", T.LongType()),
    T.StructField("change_record_state", T.StringType()),
    T.StructField("change_start_time", T.TimestampType()),
    T.StructField("change_end_time", T.TimestampType()),
    T.StructField("change_record_data", T.StringType()),
    T.StructField("change_handle_state", T.IntegerType()),
])

PRODUCE_RECORD = T.StructType([
    T.StructField("produce_record_id", T.LongType()),
    T.StructField("produce_machine_id", T.LongType()),
    T.StructField("produce_code_start_time", T.TimestampType()),
    T.StructField("produce_code_end_time", T.TimestampType()),
])

ENVIRONMENT_DATA = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("envo_id", "base_id", "co2", "pm25", "pm10", "temperature",
                 "humidity", "tvoc", "ch2o", "smoke", "input_time")
])

# Feature columns in the order of the feature table; the first element of each
# pair is the telemetry key carried in the XML payload.  The two feed_* names are
# deliberately swapped relative to their meaning, as in the plant's feature table.
TELEMETRY_KEYS = [
    ("主轴转速", "machine_record_mainshaft_speed"),
    ("主轴倍率", "machine_record_mainshaft_multiplerate"),
    ("主轴负载", "machine_record_mainshaft_load"),
    ("进给倍率", "machine_record_feed_speed"),
    ("进给速度", "machine_record_feed_multiplerate"),
    ("PMC程序号", "machine_record_pmc_code"),
    ("循环时间", "machine_record_circle_time"),
    ("运行时间", "machine_record_run_time"),
    ("有效轴数", "machine_record_effective_shaft"),
    ("总加工个数", "machine_record_amount_process"),
    ("已使用内存", "machine_record_use_memory"),
    ("未使用内存", "machine_record_free_memory"),
    ("可用程序量", "machine_record_amount_use_code"),
    ("注册程序量", "machine_record_amount_free_code"),
]
PMC_CODE = "machine_record_pmc_code"
NUMERIC_FEATURES = [col for _, col in TELEMETRY_KEYS if col != PMC_CODE]

AUDIT_FIELDS = [
    T.StructField("dwd_insert_user", T.StringType()),
    T.StructField("dwd_insert_time", T.TimestampType()),
    T.StructField("dwd_modify_user", T.StringType()),
    T.StructField("dwd_modify_time", T.TimestampType()),
]

FEATURE_TABLE = T.StructType(
    [
        T.StructField("machine_record_id", T.LongType()),
        T.StructField("machine_id", T.DoubleType()),
        T.StructField("machine_record_state", T.DoubleType()),
    ]
    + [
        T.StructField(col, T.StringType() if col == PMC_CODE else T.DoubleType())
        for _, col in TELEMETRY_KEYS
    ]
    + [T.StructField("machine_record_date", T.TimestampType())]
    + AUDIT_FIELDS
)

MACHINE_PLAN = T.StructType([
    T.StructField("machine_id", T.LongType()),
    T.StructField("machine_factory", T.IntegerType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("planned_cycle_secs", T.IntegerType()),
])

SCRAP_RECORD = T.StructType([
    T.StructField("scrap_id", T.LongType()),
    T.StructField("produce_record_id", T.LongType()),
    T.StructField("produce_machine_id", T.LongType()),
    T.StructField("scrap_time", T.TimestampType()),
    T.StructField("scrap_reason", T.StringType()),
])

SOURCE_SCHEMAS = {
    "base_machine": BASE_MACHINE,
    "machine_data": MACHINE_DATA,
    "change_record": CHANGE_RECORD,
    "produce_record": PRODUCE_RECORD,
    "environment_data": ENVIRONMENT_DATA,
    "learning_data_test": FEATURE_TABLE,
    "machine_plan": MACHINE_PLAN,
    "scrap_record": SCRAP_RECORD,
}

# The five operational sources copied into the raw layer, in load order.
OPERATIONAL_SOURCES = ["base_machine", "machine_data", "change_record",
                       "produce_record", "environment_data"]

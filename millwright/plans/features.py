"""Telemetry features: XML payloads of machine observations into the feature
table, its profiles and encodings, and the inverse encoding back to XML.

Payloads are read with native expressions (``functions.payload``: a validated
pattern for plain payloads, Spark's XML parser for the rest); broken payloads
give defaults instead of failing rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.payload import first_value, numeric_value, payload_pairs
from millwright.functions.text import loose_timestamp, plain_number_text
from millwright.functions.timefmt import utc_date, whole_seconds
from millwright.operators.dedup import keep_first
from millwright.operators.spread import spread_for_cpu
from millwright.plans.common import INTERVAL_COLUMNS, INTERVAL_KEY
from millwright.schemas import NUMERIC_FEATURES, PMC_CODE, TELEMETRY_KEYS
from millwright.sources.tables import read_source
from millwright.vocabulary import ALARM, DEFAULT_AUDIT_USER

LABEL = "machine_record_state"
# Columns profiled before training: ids, label, the 14 features and the time.
PROFILED_COLUMNS = ["machine_id", LABEL] + [c for _, c in TELEMETRY_KEYS] + ["machine_record_date"]
# Vector layout of the alarm model: these columns, then the program-code index,
# then its one-hot block.  Record id, date, audit columns, the raw program code,
# run_time, feed_speed and mainshaft_multiplerate are left out, as is the label.
VECTOR_COLUMNS = [
    "machine_id", "machine_record_mainshaft_speed", "machine_record_mainshaft_load",
    "machine_record_feed_multiplerate", "machine_record_circle_time", "machine_record_effective_shaft",
    "machine_record_amount_process", "machine_record_use_memory", "machine_record_free_memory",
    "machine_record_amount_use_code", "machine_record_amount_free_code",
]
CODE_INDEX = "code_index"


def _now(now: dt.datetime | None) -> Column:
    if now is None:
        return F.timestamp_seconds(F.unix_seconds(F.current_timestamp()))
    return F.lit(now).cast("timestamp")


def telemetry_values(elements: Column) -> list[Column]:
    """Raw (trimmed, possibly NULL) text of each telemetry key, aliased to its column."""
    return [first_value(elements, key).alias(col) for key, col in TELEMETRY_KEYS]


def feature_table(md: DataFrame, user: str = DEFAULT_AUDIT_USER, now: dt.datetime | None = None,
                  alarm_state: str = ALARM, keep_repeats: bool = False) -> DataFrame:
    """The 22-column feature table: 14 features read by key with defaults
    (0.0, or '0' for the program code), the alarm label and audit columns.
    ``keep_repeats`` spares the shuffle where repeated records do no harm."""
    # Parse on the map side, then drop the repeated records on the narrow parsed
    # rows: the shuffle carries ids and features, not the XML text.
    parsed = spread_for_cpu(md).withColumn("_el", payload_pairs("machine_record_data"))
    raw = parsed.select(
        "machine_record_id", "machine_id", LABEL, "machine_record_date", *telemetry_values(F.col("_el")))
    raw = raw if keep_repeats else raw.distinct()
    features = []
    for _, col in TELEMETRY_KEYS:
        if col == PMC_CODE:
            features.append(F.coalesce(F.col(col), F.lit("0")).alias(col))
        else:
            features.append(F.coalesce(numeric_value(F.col(col)), F.lit(0.0)).alias(col))
    audit_time = _now(now)
    return raw.select(
        "machine_record_id",
        F.col("machine_id").cast("double").alias("machine_id"),
        F.when(F.col(LABEL) == F.lit(alarm_state), F.lit(1.0)).otherwise(F.lit(0.0)).alias(LABEL),
        *features,
        whole_seconds("machine_record_date").alias("machine_record_date"),
        F.lit(user).alias("dwd_insert_user"), audit_time.alias("dwd_insert_time"),
        F.lit(user).alias("dwd_modify_user"), audit_time.alias("dwd_modify_time"),
    )


def change_payload_elements(changes: DataFrame) -> DataFrame:
    """One row per XML element of each deduplicated interval's payload, in order."""
    iv = keep_first(changes.select(*INTERVAL_KEY, *INTERVAL_COLUMNS), INTERVAL_KEY)  # parsed after the shuffle
    pairs = payload_pairs("change_record_data", keep_spaces=True)
    zipped = F.arrays_zip(pairs.getField("names").alias("n"), pairs.getField("values").alias("v"))
    exploded = iv.select(*INTERVAL_KEY, F.posexplode(zipped))
    return exploded.select(
        *INTERVAL_KEY, (F.col("pos") + 1).cast("int").alias("position"),
        F.col("col.n").alias("col_name"), F.col("col.v").alias("col_value"))


def _xml_text(value: Column) -> Column:
    """Escape text for an XML element body."""
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        value = F.replace(value, F.lit(raw), F.lit(entity))
    return value


def encode_features(features: DataFrame, root: str = "columns") -> DataFrame:
    """Pack the 14 features back into an XML payload (the inverse of parsing).

    Numbers are written in plain positional notation with the shortest digits
    that identify the double, so parsing the payload gives every value back.
    The fixed layout is assembled with native string functions.
    """
    numeric = [col for _, col in TELEMETRY_KEYS if col != PMC_CODE]
    texts = F.transform(F.array(*[F.col(c).cast("double") for c in numeric]), plain_number_text)
    by_column = {c: texts[i] for i, c in enumerate(numeric)}
    by_column[PMC_CODE] = _xml_text(F.col(PMC_CODE))
    parts = [F.lit(f"<{root}>")]
    for key, col in TELEMETRY_KEYS:
        parts += [F.lit(f'<col ColName="{key}">'), F.coalesce(by_column[col], F.lit("")), F.lit("</col>")]
    parts.append(F.lit(f"</{root}>"))
    return features.select("machine_record_id", F.concat(*parts).alias("machine_record_data"))


def _long_values(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    numeric_cols = [c for c in PROFILED_COLUMNS if c != PMC_CODE]

    def as_double(c: str) -> Column:
        if c == "machine_record_date":
            return F.unix_micros(F.col(c)).cast("double")
        return F.col(c)

    pairs = ", ".join(f"'{c}', `{c}_v`" for c in numeric_cols)
    numeric = features.select(*[as_double(c).alias(f"{c}_v") for c in numeric_cols]) \
        .select(F.expr(f"stack({len(numeric_cols)}, {pairs}) AS (feature, value)"))
    return numeric, features.select(F.col(PMC_CODE).alias("value"))


def exact_cardinality(features: DataFrame) -> DataFrame:
    """Exact number of distinct non-null values of each profiled column."""
    numeric, codes = _long_values(features)
    n = numeric.groupBy("feature").agg(F.countDistinct("value").alias("distinct_values"))
    c = codes.agg(F.countDistinct("value").alias("distinct_values")).select(
        F.lit(PMC_CODE).alias("feature"), "distinct_values")
    return n.unionByName(c)


def daily_sketches(features: DataFrame, precision: int = 14) -> DataFrame:
    """One row per record day with a distinct-count sketch per profiled column.

    Sketches are a few kilobytes and merge without loss: stored day by day, they give the counts of
    any period without reading the features again.  ``precision`` 14 means an error below 1%.
    """
    def hashed(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.xxhash64(c))

    return features.groupBy(utc_date("machine_record_date").alias("record_day")).agg(
        *[F.hll_sketch_agg(hashed(c), F.lit(precision)).alias(c) for c in PROFILED_COLUMNS])


def sketched_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL values per profiled column over all given days; 0 without any."""
    merged = sketches.agg(*[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).cast("double").alias(c)
                            for c in PROFILED_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in PROFILED_COLUMNS)
    return merged.select(F.expr(f"stack({len(PROFILED_COLUMNS)}, {pairs}) AS (feature, distinct_values)"))


def code_frequencies(features: DataFrame) -> DataFrame:
    """Program codes with their row counts and indices, most frequent first
    (ties by code), the order the model's string indexer uses."""
    counts = features.groupBy(PMC_CODE).agg(F.count(F.lit(1)).alias("frequency"))
    # One row per distinct code: the ranking runs over the category list, not the rows.
    order = Window.orderBy(F.col("frequency").desc(), F.col(PMC_CODE).asc())
    return counts.withColumn(CODE_INDEX, (F.row_number().over(order) - 1).cast("int"))


def one_hot_codes(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Each row's code index (k when unseen) and its one-hot position over k codes."""
    k = codes.select(F.count(F.lit(1)).cast("int")).scalar()  # evaluated once, as a subquery
    joined = rows.select("machine_record_id", PMC_CODE) \
        .join(codes.select(PMC_CODE, CODE_INDEX), PMC_CODE, "left").withColumn("onehot_size", k)
    return joined.select("machine_record_id", PMC_CODE,
                         F.coalesce(F.col(CODE_INDEX), F.col("onehot_size")).alias(CODE_INDEX),
                         "onehot_size", F.col(CODE_INDEX).alias("hot_position"))


def sparse_vectors(features: DataFrame, codes: DataFrame) -> DataFrame:
    """The model's feature vector per row, as its size and non-zero entries.

    Same layout as the model pipeline's assembler (11 numeric columns, the code
    index, then a one-hot block of k), computed with native expressions.
    """
    k = codes.select(F.count(F.lit(1)).cast("int")).scalar()  # evaluated once, as a subquery
    rows = features.join(codes.select(PMC_CODE, CODE_INDEX), PMC_CODE, "left").withColumn("_k", k)
    code = F.coalesce(F.col(CODE_INDEX), F.col("_k"))
    dense = [F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("v")) for i, c in enumerate(VECTOR_COLUMNS)]
    dense.append(F.struct(F.lit(len(VECTOR_COLUMNS)).alias("i"), code.cast("double").alias("v")))
    hot = F.when(code < F.col("_k"), F.array(F.struct((F.lit(len(VECTOR_COLUMNS) + 1) + code).alias("i"),
                                                      F.lit(1.0).alias("v")))) \
        .otherwise(F.array().cast("array<struct<i:int,v:double>>"))
    entries = F.concat(F.filter(F.array(*dense), lambda e: e["v"] != 0.0), hot)
    return rows.select(
        "machine_record_id",
        (F.lit(len(VECTOR_COLUMNS) + 1) + F.col("_k")).cast("int").alias("vector_size"),
        F.transform(entries, lambda e: e["i"]).cast("array<int>").alias("indices"),
        F.transform(entries, lambda e: e["v"]).alias("values"))


def split_sides(features: DataFrame, weights: tuple[float, float] = (0.7, 0.3), seed: int = 123) -> DataFrame:
    """'train' or 'test' per row from a seeded hash of the record id, so the split
    is the same under any partitioning or row order."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("machine_record_id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    train_share = weights[0] / (weights[0] + weights[1])
    return features.withColumn("split", F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test")))


def binned_features(features: DataFrame, max_distinct: int = 64, num_buckets: int = 32) -> DataFrame:
    """Replace numeric features with more than ``max_distinct`` values by quantile
    bucket numbers and coarsen the record time to its UTC day.

    Cardinalities come from one approximate pass and bucket edges from Spark's
    approximate quantiles, both distributed; the features are kept in memory
    (spilling to disk) while the two fitting passes read them.
    """
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        card = {r["feature"]: r["distinct_values"] for r in sketched_cardinality(daily_sketches(features)).collect()}
        wide = [c for c in NUMERIC_FEATURES if card.get(c, 0) > max_distinct]
        model = None
        if wide:
            model = QuantileDiscretizer(inputCols=wide, outputCols=[f"{c}_bin" for c in wide],
                                        numBuckets=num_buckets, handleInvalid="keep",
                                        relativeError=0.001).fit(features)
    finally:
        features.unpersist()
    out = features
    if model is not None:
        out = model.transform(features)
        for c in wide:
            out = out.drop(c).withColumnRenamed(f"{c}_bin", c)
    return out.withColumn("machine_record_date", utc_date("machine_record_date")).select(*features.columns)


def daily_means(md: DataFrame) -> DataFrame:
    """Daily means of key telemetry per machine, ignoring missing or broken values."""
    obs = spread_for_cpu(md).where(F.col("machine_record_date").isNotNull()) \
        .withColumn("_el", payload_pairs("machine_record_data"))
    vals = obs.select("machine_record_id", "machine_id", utc_date("machine_record_date").alias("record_day"),
                      numeric_value(first_value(F.col("_el"), "主轴转速")).alias("speed"),
                      numeric_value(first_value(F.col("_el"), "主轴负载")).alias("load"),
                      numeric_value(first_value(F.col("_el"), "循环时间")).alias("cycle")).distinct()
    return vals.groupBy("machine_id", "record_day").agg(
        F.count(F.lit(1)).alias("records"), F.avg("speed").alias("avg_mainshaft_speed"),
        F.avg("load").alias("avg_mainshaft_load"), F.avg("cycle").alias("avg_circle_time"),
        F.max("load").alias("max_mainshaft_load"))


ALARM_INFO_KEY = "报警信息"
ALARM_INFO_SCHEMA = "AlmNo bigint, AlmStartTime string, AlmMsg string"


def payload_alarm_events(md: DataFrame) -> DataFrame:
    """Alarms reported inside telemetry payloads (the JSON alarm-info field).

    One row per machine, alarm number and alarm start: its message, how many
    observations carried it and when it was first and last reported.  Alarm
    number 0 means "no alarm"; unreadable JSON is ignored.
    """
    # A cheap text test first; only payloads naming the field are parsed.
    carrying = md.where(F.col("machine_record_date").isNotNull()
                        & F.col("machine_record_data").contains(ALARM_INFO_KEY))
    obs = spread_for_cpu(carrying).withColumn("_el", payload_pairs("machine_record_data"))
    info = obs.select("machine_record_id", "machine_id", whole_seconds("machine_record_date").alias("t"),
                      first_value(F.col("_el"), ALARM_INFO_KEY).alias("raw")).distinct()
    parsed = info.withColumn("j", F.from_json("raw", ALARM_INFO_SCHEMA, {"mode": "PERMISSIVE"}))
    grouped = parsed.groupBy("machine_id", F.col("j.AlmNo").alias("alarm_no"),
                             loose_timestamp(F.col("j.AlmStartTime")).alias("alarm_start")).agg(
        F.min("j.AlmMsg").alias("alarm_message"), F.count(F.lit(1)).alias("observations"),
        F.min("t").alias("first_reported"), F.max("t").alias("last_reported"),
        F.max("j.AlmNo").alias("_no"))
    # Tested on an aggregate output, the alarm filter stays above the parse
    # instead of being pushed down to (and re-evaluated at) the scan.
    return grouped.where(F.col("_no").isNotNull() & (F.col("_no") != 0)).drop("_no")


def cycle_time_by_code(features: DataFrame) -> DataFrame:
    """Cycle-time statistics per program code and machine, to spot slow programs.

    A cycle time of 0.0 is the feature table's default for a missing value and is
    left out; codes with no real cycle time give no row.
    """
    timed = features.where(F.col("machine_record_circle_time") != 0.0)
    return timed.groupBy(PMC_CODE, F.col("machine_id").cast("bigint").alias("machine_id")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("machine_record_circle_time").alias("mean_cycle_time"),
        F.stddev_samp("machine_record_circle_time").alias("stddev_cycle_time"),
        F.min("machine_record_circle_time").alias("min_cycle_time"),
        F.max("machine_record_circle_time").alias("max_cycle_time"))


def alarm_rate_by_code(features: DataFrame) -> DataFrame:
    """Observations, alarms and alarm rate per program code."""
    return features.groupBy(PMC_CODE).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col(LABEL)).cast("bigint").alias("alarms")) \
        .withColumn("alarm_rate", F.col("alarms") / F.col("records"))


# ---------------------------------------------------------------- entry points

FIXED_RUN_TIME = dt.datetime(2021, 11, 1, tzinfo=dt.timezone.utc)


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feature_table(read_source(spark, source_dir, "machine_data"), now=FIXED_RUN_TIME)


def machine_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _features(spark, source_dir)


def parse_change_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_payload_elements(read_source(spark, source_dir, "change_record"))


def encode_telemetry_xml(spark: SparkSession, source_dir: str) -> DataFrame:
    return encode_features(_features(spark, source_dir))


def feature_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return exact_cardinality(_features(spark, source_dir))


def approx_feature_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    md = read_source(spark, source_dir, "machine_data")
    return sketched_cardinality(daily_sketches(feature_table(md, now=FIXED_RUN_TIME, keep_repeats=True)))


def feature_binning(spark: SparkSession, source_dir: str) -> DataFrame:
    return binned_features(_features(spark, source_dir))


def program_code_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return code_frequencies(_features(spark, source_dir))


def program_code_one_hot(spark: SparkSession, source_dir: str) -> DataFrame:
    codes = code_frequencies(_features(spark, source_dir))
    return one_hot_codes(read_source(spark, source_dir, "learning_data_test"), codes)


def assemble_feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    features = _features(spark, source_dir)
    return sparse_vectors(features, code_frequencies(features))


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_sides(_features(spark, source_dir)).select("machine_record_id", "split")


def telemetry_daily_feature_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_means(read_source(spark, source_dir, "machine_data"))


def program_code_alarm_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return alarm_rate_by_code(_features(spark, source_dir))


def program_code_cycle_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return cycle_time_by_code(_features(spark, source_dir))


def payload_alarm_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return payload_alarm_events(read_source(spark, source_dir, "machine_data"))

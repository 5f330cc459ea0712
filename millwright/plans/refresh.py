"""One daily run: load the sources, build the detail layer, compute every
indicator, the feature table and the alarm scores, and write each target.

Every step is idempotent: catalog writes replace only the run's partition,
relational targets are recreated, and in targets that accumulate across days
("append" targets) only the rows of the same run date are replaced.  A ledger
records each finished step; a restarted run skips the steps already recorded,
and rerunning any step gives the same targets and counts.

:func:`publish_indicator` computes and writes a single indicator.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.plans import alarms, environment, features, intervals, observations, production, warehouse
from millwright.schemas import OPERATIONAL_SOURCES
from millwright.sources import jdbc
from millwright.sources.catalog import ensure_database, overwrite_partitions
from millwright.sources.tables import read_source


@dataclass(frozen=True)
class RelationalSink:
    """Where relational targets go: a JDBC URL with connection properties.
    ``typed`` applies the declared column types when a table is created."""
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    typed: bool = True


@dataclass(frozen=True)
class Target:
    """A job's output: a relational table (``append`` accumulates across runs,
    otherwise replaced) or a catalog table in the summary database.
    ``column_types`` and ``sort_key`` shape the table when Spark creates it."""
    name: str
    kind: str  # "append", "replace" or "catalog"
    column_types: str | None = None
    sort_key: str | None = None

    def create_options(self, url: str) -> str | None:
        """The clause that the database behind ``url`` needs after a table's columns."""
        if url.startswith("jdbc:clickhouse:"):
            return f"ENGINE = MergeTree() ORDER BY {self.sort_key or 'tuple()'}"
        return None


@dataclass(frozen=True)
class RunConfig:
    run_date: dt.date
    raw_db: str
    detail_db: str
    summary_db: str
    sink: RelationalSink
    model_root: str
    now: dt.datetime
    user: str = "user1"
    # Relational targets kept in another database than ``sink``, by table name.
    target_sinks: dict[str, RelationalSink] = field(default_factory=dict)

    def sink_for(self, table: str) -> RelationalSink:
        return self.target_sinks.get(table, self.sink)


INDICATOR_TARGETS: dict[str, Target] = {
    "machine_state_monthly_duration": Target("machine_state_time", "append",
                                             "machine_id BIGINT, duration_time BIGINT, year INT, month INT", "machine_id"),
    "workshop_median_running_machine": Target(
        "machine_running_median", "append", "machine_id BIGINT, machine_factory INT, total_running_time BIGINT",
        "machine_factory"),
    "product_time_with_machine_average": Target("machine_produce_per_avgtime", "catalog"),
    "products_slower_than_average": Target("machine_produce_per_avgtime", "replace", None, "produce_machine_id"),
    "machine_two_longest_products": Target("machine_produce_timetop2", "replace", None, "machine_id"),
    "sensor_humidity_vs_plant": Target("machine_humidityAVG_compare", "replace",
                                       "base_id VARCHAR(64), comparison VARCHAR(8)", "env_date_month"),
    "workshop_running_vs_company": Target("machine_running_compare", "replace",
                                          "start_month VARCHAR(7), comparison VARCHAR(8)", "machine_factory"),
    "machine_previous_state": Target("recent_state", "replace", None, "machine_id"),
    "sensor_pm10_vs_plant": Target("machine_runningAVG_compare", "replace",
                                   "base_id VARCHAR(64), comparison VARCHAR(8)", "env_date_month"),
    "machine_daily_running_time": Target("machine_data_total_time", "catalog"),
    "daily_top3_running_machines": Target("machine_data_total_time_top3", "append", "day VARCHAR(10)", "machine_id"),
    "hourly_cumulative_standby": Target("accumulate_standby", "replace",
                                        "start_date VARCHAR(10), start_hour VARCHAR(2)", "start_date"),
    "sliding_three_hour_running": Target("slide_window_runnning", "replace", "state_start_time VARCHAR(13)",
                                         "state_start_time"),
}

RUN_COLUMN = "run_date"


def _ledger(cfg: RunConfig) -> str:
    return f"{cfg.summary_db}.refresh_ledger"


def _done(spark: SparkSession, cfg: RunConfig) -> dict[str, int]:
    table = _ledger(cfg)
    if not spark.catalog.tableExists(table):
        return {}
    rows = spark.table(table).where(F.col(RUN_COLUMN) == F.lit(cfg.run_date.isoformat())).collect()
    return {r["job_name"]: r["row_count"] for r in rows}


def _record(spark: SparkSession, cfg: RunConfig, job: str, count: int, order: int) -> None:
    row = spark.createDataFrame([(job, int(count), int(order), cfg.run_date.isoformat())],
                                "job_name string, row_count bigint, step int, run_date string")
    overwrite_partitions(row, _ledger(cfg), [RUN_COLUMN, "job_name"])


def _publish(spark: SparkSession, cfg: RunConfig, target: Target, result: DataFrame) -> int:
    """Write one indicator to its target; returns the rows written this run."""
    if target.kind == "catalog":
        table = f"{cfg.summary_db}.{target.name}"
        result.write.mode("overwrite").format("parquet").saveAsTable(table)
        return spark.table(table).count()
    sink = cfg.sink_for(target.name)
    types = target.column_types if sink.typed else None
    options = target.create_options(sink.url)
    if target.kind == "append":
        jdbc.replace_run(result, sink.url, target.name, RUN_COLUMN, cfg.run_date, types, options, sink.properties)
        return jdbc.count_rows(spark, sink.url, target.name, RUN_COLUMN, cfg.run_date, sink.properties)
    jdbc.write_table(result, sink.url, target.name, mode="overwrite", column_types=types, create_options=options,
                     truncate=False, properties=sink.properties)
    return jdbc.count_rows(spark, sink.url, target.name, properties=sink.properties)


def indicator_results(tables: Mapping[str, DataFrame], clean: bool = False,
                      daily_totals: Callable[[], DataFrame] | None = None) -> dict[str, Callable[[], DataFrame]]:
    """How each indicator is computed from the plant's tables, by name.

    ``clean`` declares the state intervals one row per key already (the detail layer);
    ``daily_totals`` gives the daily running totals where they are already stored.
    """
    changes, machines = tables["change_record"], tables["base_machine"]
    produce, env, md = tables["produce_record"], tables["environment_data"], tables["machine_data"]
    totals = daily_totals or (lambda: observations.daily_running_time(md))
    return {
        "machine_state_monthly_duration": lambda: intervals.monthly_state_duration(changes, clean=clean),
        "workshop_median_running_machine": lambda: intervals.median_running_machine(changes, machines, clean=clean),
        "product_time_with_machine_average": lambda: production.product_time_with_average(produce),
        "products_slower_than_average": lambda: production.slow_products(produce),
        "machine_two_longest_products": lambda: production.two_longest(produce),
        "sensor_humidity_vs_plant": lambda: environment.measure_vs_plant(env, "humidity"),
        "workshop_running_vs_company": lambda: intervals.running_vs_company(changes, machines, clean=clean),
        "machine_previous_state": lambda: intervals.previous_state(changes, clean=clean),
        "sensor_pm10_vs_plant": lambda: environment.measure_vs_plant(env, "pm10"),
        "machine_daily_running_time": lambda: observations.daily_running_time(md),
        "daily_top3_running_machines": lambda: observations.daily_top3(totals()),
        "hourly_cumulative_standby": lambda: intervals.cumulative_standby(changes, clean=clean),
        "sliding_three_hour_running": lambda: intervals.sliding_running(changes, clean=clean),
    }


def publish_indicator(spark: SparkSession, indicator: str, tables: Mapping[str, DataFrame], cfg: RunConfig,
                      clean: bool = False) -> int:
    """Compute one indicator from the plant's tables and write it to its own target.

    Returns the target's rows of this run date.  Repeating the call changes nothing, and targets
    that accumulate keep the rows of other run dates.
    """
    ensure_database(spark, cfg.summary_db)
    return _publish(spark, cfg, INDICATOR_TARGETS[indicator], indicator_results(tables, clean)[indicator]())


def daily_refresh(spark: SparkSession, sources: dict[str, DataFrame], scoring_rows: DataFrame,
                  cfg: RunConfig, until: str | None = None) -> DataFrame:
    """Run every job for ``cfg.run_date`` in dependency order; returns
    ``(job_name, row_count)`` per finished job.

    ``until`` stops after the named job (for staged runs); a later call with the
    same configuration resumes after the last recorded job.
    """
    for db in (cfg.raw_db, cfg.detail_db, cfg.summary_db):
        ensure_database(spark, db)
    done = _done(spark, cfg)
    part = warehouse.snapshot_date(cfg.run_date)

    class _Stop(Exception):
        pass

    order = iter(range(1, 1000))

    def step(job: str, run: Callable[[], int]) -> None:
        position = next(order)
        if job not in done:
            _record(spark, cfg, job, run(), position)
        if job == until:
            raise _Stop

    try:
        _run_all(spark, sources, scoring_rows, cfg, part, step)
    except _Stop:
        pass
    return spark.table(_ledger(cfg)).where(F.col(RUN_COLUMN) == F.lit(cfg.run_date.isoformat())) \
        .orderBy("step").select("job_name", "row_count")


def _run_all(spark: SparkSession, sources: dict[str, DataFrame], scoring_rows: DataFrame, cfg: RunConfig,
             part: str, step: Callable[[str, Callable[[], int]], None]) -> None:
    step("ods_snapshot_load", lambda: sum(
        r["row_count"] for r in warehouse.load_snapshots(sources, cfg.raw_db, cfg.run_date).collect()))

    detail_tables = {}
    for name in OPERATIONAL_SOURCES:
        table = f"{cfg.detail_db}.{warehouse.DETAIL_TABLES[name]}"
        detail_tables[name] = table

        def load_detail(name: str = name) -> int:
            raw = spark.table(f"{cfg.raw_db}.{name}").where(F.col(warehouse.PARTITION) == F.lit(part)) \
                .drop(warehouse.PARTITION)
            written = warehouse.write_detail(name, raw, cfg.detail_db, part, cfg.user, cfg.now)
            return warehouse.detail_partition(spark, written, part).count()

        step(f"dwd_{warehouse.DETAIL_TABLES[name].removeprefix('fact_')}", load_detail)

    def detail(name: str) -> DataFrame:
        return warehouse.detail_partition(spark, detail_tables[name], part)

    md = detail("machine_data")
    # Detail intervals are already one row per key with whole-second times.
    results = indicator_results({name: detail(name) for name in detail_tables}, clean=True,
                                daily_totals=lambda: spark.table(f"{cfg.summary_db}.machine_data_total_time"))
    for job, make in results.items():
        step(job, lambda job=job, make=make: _publish(spark, cfg, INDICATOR_TARGETS[job], make()))

    feature_table = f"{cfg.detail_db}.fact_machine_learning_data"

    def build_features() -> int:
        rows = features.feature_table(md, cfg.user, cfg.now).withColumn(warehouse.ETLDATE, F.lit(part))
        overwrite_partitions(rows, feature_table, [warehouse.ETLDATE])
        return warehouse.detail_partition(spark, feature_table, part).count()

    step("machine_feature_table", build_features)

    def train_and_score() -> int:
        labelled = warehouse.detail_partition(spark, feature_table, part).drop(warehouse.ETLDATE)
        model, _ = alarms.train(labelled)
        alarms.save_model(model, f"{cfg.model_root}/{part}")
        sink = cfg.sink_for("ml_result")
        jdbc.write_table(alarms.score(model, scoring_rows), sink.url, "ml_result", mode="overwrite",
                         properties=sink.properties)
        return jdbc.read_table(spark, sink.url, "ml_result", sink.properties).count()

    step("alarm_model_train_score", train_and_score)


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, source_dir, name) for name in OPERATIONAL_SOURCES}

"""Command line: run one job over a folder of source tables, or a daily run.

    python -m millwright list
    python -m millwright run machine_state_monthly_duration /data/plant/sources [--out /data/out] [--show 20]
    python -m millwright daily 2021-11-01 /data/plant/sources --jdbc-url jdbc:mysql://db/plant \\
        [--jdbc-user u --jdbc-password p] [--source-url jdbc:mysql://db/plant] [--raw-db ods --detail-db dwd --summary-db dws] [--model-root PATH]
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from millwright.plans import (
    alarms, coverage, effectiveness, environment, exports, features, forecast, intervals, observations, production,
    validation, warehouse,
)
from millwright.session import build_session, work_path
from millwright.streaming import jobs as streams

_MODULES = [intervals, production, coverage, effectiveness, environment, observations, validation, features, alarms,
            forecast, warehouse, exports, streams]


def available_jobs() -> dict:
    """Entry functions ``job(spark, source_dir)`` of every job module, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "source_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="millwright")
    parser.add_argument("--cluster", action="store_true", help="apply the large-cluster session settings")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20)
    daily = sub.add_parser("daily")
    daily.add_argument("run_date", type=dt.date.fromisoformat)
    daily.add_argument("source_dir")
    daily.add_argument("--source-url", help="read the five source tables from this database instead of the folder")
    daily.add_argument("--jdbc-url", required=True)
    daily.add_argument("--jdbc-user")
    daily.add_argument("--jdbc-password")
    daily.add_argument("--raw-db", default="ods")
    daily.add_argument("--detail-db", default="dwd")
    daily.add_argument("--summary-db", default="dws")
    daily.add_argument("--model-root")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    spark = build_session("millwright", cluster=args.cluster)
    if args.command == "run":
        if args.job not in jobs:
            parser.error(f"unknown job {args.job}; see `python -m millwright list`")
        result = jobs[args.job](spark, args.source_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        return 0
    from millwright.plans import refresh
    from millwright.sources.tables import read_source
    props = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password)) if v}
    cfg = refresh.RunConfig(
        run_date=args.run_date, raw_db=args.raw_db, detail_db=args.detail_db, summary_db=args.summary_db,
        sink=refresh.RelationalSink(args.jdbc_url, props), model_root=args.model_root or work_path(spark, "models"),
        now=dt.datetime.now(dt.timezone.utc))
    sources = (warehouse.database_sources(spark, args.source_url, props) if args.source_url
               else refresh.read_sources(spark, args.source_dir))
    refresh.daily_refresh(spark, sources,
                          read_source(spark, args.source_dir, "learning_data_test"), cfg).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

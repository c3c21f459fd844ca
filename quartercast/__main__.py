"""Run one job over a tables folder and write its result, or one of the scheduled runs.

    python -m quartercast JOB TABLES_FOLDER OUTPUT_PATH [--format parquet|csv]
    python -m quartercast weekly TABLES_FOLDER STORE_PATH REPORT_ROOT [--as-of YYYY-MM-DD]
    python -m quartercast search STORE_PATH RESULTS_PATH VERSIONS_PATH VERSION

Common options: [--checkpoint-dir DIR] [--master local[*]]. Output paths must
not exist yet. ``weekly`` refreshes the window store and writes the report,
scoring with the trial ledger, model weights and versions of TABLES_FOLDER;
``search`` trains and publishes VERSION. On a cluster, submit with
spark-submit and pass the shared checkpoint folder unless the cluster names one.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from quartercast.plans import jobs


def job_names() -> list[str]:
    """Names of the (spark, folder) jobs of ``quartercast.plans.jobs``."""
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"])


def _session(args) -> tuple[SparkSession, bool]:
    owns_session = SparkSession.getActiveSession() is None
    builder = SparkSession.builder.appName(f"quartercast-{args.command}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    return spark, owns_session


def _run_job(spark: SparkSession, args) -> None:
    result = getattr(jobs, args.command)(spark, args.tables)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)


def _run_weekly(spark: SparkSession, args) -> None:
    from quartercast.plans.weekly import weekly_report
    from quartercast.sources.tables import read_sources, read_table

    as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.date.today()
    path = weekly_report(spark, read_sources(spark, args.tables), args.store,
                         read_table(spark, args.tables, "trial_ledger"),
                         read_table(spark, args.tables, "model_weights"),
                         read_table(spark, args.tables, "model_versions"),
                         args.report_root, dt.datetime.now(), as_of=as_of)
    print(path)


def _run_search(spark: SparkSession, args) -> None:
    from quartercast.plans.weekly import model_search

    model_search(spark, args.store, args.results, args.versions, args.version,
                 dt.datetime.now()).write.format("noop").mode("overwrite").save()


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job or scheduled run."""
    parser = argparse.ArgumentParser(prog="quartercast", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in job_names():
        job = sub.add_parser(name, help=(getattr(jobs, name).__doc__ or "").splitlines()[0])
        job.add_argument("tables")
        job.add_argument("output")
        job.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    weekly = sub.add_parser("weekly", help="refresh the window store and write the report")
    weekly.add_argument("tables")
    weekly.add_argument("store")
    weekly.add_argument("report_root")
    weekly.add_argument("--as-of", default=None)
    search = sub.add_parser("search", help="train and publish a model version")
    search.add_argument("store")
    search.add_argument("results")
    search.add_argument("versions")
    search.add_argument("version")
    for p in sub.choices.values():
        p.add_argument("--checkpoint-dir", default=None)
        p.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark, owns_session = _session(args)
    if args.command == "weekly":
        _run_weekly(spark, args)
    elif args.command == "search":
        _run_search(spark, args)
    else:
        _run_job(spark, args)
    if owns_session:
        spark.stop()


if __name__ == "__main__":
    main()

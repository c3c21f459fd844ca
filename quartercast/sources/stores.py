"""Append-only stores the weekly job keeps between runs.

* Window store: weekly trailing-quarter totals, a folder of Parquet (or CSV)
  files that runs append to and never rewrite.
* Trial results: one row per finished trial holding its scores and its
  weights together, partitioned by version, so a trial is stored whole or not
  at all and a version's trials are read by partition pruning.
* Versions: one row per published model version.

Every reader declares its schema. Only a store location that does not exist
reads as empty; any other failure raises.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartercast import schemas
from quartercast.operators.search import TRIAL_KEY
from quartercast.sources.window_csv import EXACT_TEXT, NULL_FIELD, read_csv_windows


_WINDOW_KEYS = [f for f in schemas.WINDOWS if f.name != "rolling_quarter"]
_APPENDS = T.StructType([T.StructField("folder", T.StringType()), T.StructField("done", T.BooleanType())])
_REPLACEMENTS = T.StructType([T.StructField("number", T.LongType()), T.StructField("folder", T.StringType())])


def _is_missing_path(err: AnalysisException) -> bool:
    return err.getCondition() == "PATH_NOT_FOUND"


def read_store(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Read a store with a declared schema; an absent location is an empty table."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    try:
        df = reader.load(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*schema.fieldNames())


def load_window_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every stored window row, once per stored copy; nothing removed or repaired.

    With ``fmt="csv"`` the store is every ``*.csv`` file under ``path`` (any
    depth), each with a header that names its columns (see ``window_csv``).
    """
    if fmt != "csv":
        return read_store(spark, path, schemas.WINDOWS, fmt)
    try:
        return read_csv_windows(spark, path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schemas.WINDOWS)
        raise


def append_windows(windows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append new windows to the store; stored files are never rewritten.

    Files appear one by one when the write ends, so a run stopped at that moment
    may leave part of its windows. ``begin_append`` records what is to come, from
    which the next refresh tells what is missing. CSV files get a header line.
    """
    writer = windows.select(*schemas.WINDOWS.fieldNames()).write.mode("append").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true").option("dateFormat", "yyyy-MM-dd").options(**EXACT_TEXT)
    writer.save(path)


def _records(spark: SparkSession, path: str, schema: T.StructType) -> list:
    """The rows of a small log beside a store, one per run that wrote to it; none if there is no log.

    A missing log is found by its folder alone, without a Spark job.
    """
    try:
        return spark.read.schema(schema).parquet(path).collect()
    except AnalysisException as err:
        if _is_missing_path(err):
            return []
        raise


def _record(spark: SparkSession, path: str, row: tuple, schema: T.StructType) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)


def begin_append(windows: DataFrame, path: str) -> str:
    """Record which windows the store at ``path`` is about to get; returns the record's folder.

    Until ``end_append`` closes the record, ``unfinished_appends`` returns these windows.
    """
    root = path.rstrip("/")
    folder = f"{root}-append-{uuid.uuid4().hex}"
    windows.select(*[f.name for f in _WINDOW_KEYS]).write.parquet(folder)
    _record(windows.sparkSession, f"{root}-appends", (folder, False), _APPENDS)
    return folder


def recorded_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The windows of one record of ``begin_append``."""
    return read_store(spark, folder, T.StructType(_WINDOW_KEYS))


def end_append(spark: SparkSession, path: str, folder: str) -> None:
    """Close the record that ``begin_append`` made: all of its windows are stored."""
    _record(spark, f"{path.rstrip('/')}-appends", (folder, True), _APPENDS)


def unfinished_appends(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Windows of appends that never ended, by the folder of their record.

    Some of them may be in the store: a stopped write leaves part of its files.
    """
    log = _records(spark, f"{path.rstrip('/')}-appends", _APPENDS)
    done = {r.folder for r in log if r.done}
    return {r.folder: recorded_windows(spark, r.folder) for r in log if r.folder not in done}


def current_store(spark: SparkSession, path: str) -> str:
    """The folder that holds the content of the window store at ``path`` now.

    That is ``path`` itself until ``replace_windows`` first puts a new one in its place.
    """
    log = _records(spark, f"{path.rstrip('/')}-replacements", _REPLACEMENTS)
    return max(log, key=lambda r: r.number).folder if log else path


def replace_windows(windows: DataFrame, path: str) -> str:
    """Make ``windows`` the whole content of the store at ``path``; returns its new folder.

    The new content is written in full beside the old, then recorded in one small
    file. A run stopped before that leaves the old store current, and the old
    folder stays as it was.
    """
    spark, root = windows.sparkSession, path.rstrip("/")
    folder = f"{root}-{uuid.uuid4().hex}"
    windows.select(*schemas.WINDOWS.fieldNames()).write.parquet(folder)
    log = f"{root}-replacements"
    number = 1 + max((r.number for r in _records(spark, log, _REPLACEMENTS)), default=0)
    _record(spark, log, (number, folder), _REPLACEMENTS)
    return folder


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """The trial-results store as stored: a trial fitted again after its data changed has more rows."""
    return read_store(spark, path, schemas.TRIAL_RESULTS)


def latest_results(spark: SparkSession, path: str, version: str) -> DataFrame:
    """One version's trials, each once: the fit stored last."""
    last = Window.partitionBy(*TRIAL_KEY).orderBy(F.desc_nulls_last("fitted_at"), "trial_id")
    return (read_results(spark, path).where(F.col("version") == version)
            .withColumn("_rn", F.row_number().over(last)).where("_rn = 1").drop("_rn"))


def append_results(results: DataFrame, path: str) -> None:
    """Append finished trials (scores and weights in one row) under their version."""
    results = results.withColumn("fitted_at", F.current_timestamp().cast("timestamp_ntz"))
    (results.select(*schemas.TRIAL_RESULTS.fieldNames())
     .write.mode("append").partitionBy("version").parquet(path))


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """The published-versions store: one row per version with its publication time."""
    return read_store(spark, path, schemas.MODEL_VERSIONS)


def append_version(spark: SparkSession, path: str, version: str,
                   published_at: dt.datetime) -> None:
    """Record one published version; a label already published keeps its row."""
    if not read_versions(spark, path).where(F.col("version") == version).isEmpty():
        return
    row = spark.createDataFrame([(version, published_at)], schemas.MODEL_VERSIONS)
    row.coalesce(1).write.mode("append").parquet(path)


def current_version(versions: DataFrame) -> DataFrame:
    """The latest published version; ties go to the greater label.

    Labels are MM_DD_YYYY text and are never used to order by date.
    """
    return versions.orderBy(F.col("published_at").desc(), F.col("version").desc()).limit(1)


def current_version_label(versions: DataFrame) -> str:
    """The label of ``current_version``; raises when no version is published."""
    row = current_version(versions).select("version").first()
    if row is None:
        raise ValueError("no model version has been published")
    return row[0]


# Column names of the published weekly report, in their published order.
REPORT_HEADER = ["START", "END", "FINALPRICE", "company", "FINALPRICE_lag", "percent_1",
                 "predicted_quarter"]


_REPORT = ("START date, END date, FINALPRICE decimal(38,2), company string, "
           "FINALPRICE_lag decimal(38,2), percent_1 double, predicted_quarter double")


def report_path(root: str, run_at: dt.datetime) -> str:
    """The folder of one run's report under ``root``, labelled by the run time without ':'."""
    return f"{root.rstrip('/')}/{run_at:%Y-%m-%d_%H-%M-%S}"


def write_report(forecast: DataFrame, path: str) -> None:
    """Write the weekly forecast as CSV with the published column names and order.

    Each run writes a full snapshot to its own folder (see ``report_path``);
    an existing folder is never overwritten.
    """
    cols = ["window_start", "window_end", "rolling_quarter", "company", "prior_quarter",
            "qoq_change", "predicted_quarter"]
    out = forecast.select(*[F.col(c).alias(h) for c, h in zip(cols, REPORT_HEADER)])
    (out.orderBy("company", "START").write.mode("errorifexists").option("header", "true")
     .options(**EXACT_TEXT).csv(path))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """One run's report as it was written, with its published column names."""
    return (spark.read.schema(_REPORT).option("header", "true").option("mode", "FAILFAST")
            .option("multiLine", "true").option("nullValue", NULL_FIELD).options(**EXACT_TEXT).csv(path))

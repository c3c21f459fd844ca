"""The two scheduled runs: the weekly report and a model search.

``weekly_report`` refreshes the window store from the sources, builds the
quarter history from the refreshed store, applies each company's best model
of the current version and writes one CSV snapshot for the run.
``model_search`` searches a new version over the store and publishes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast import config
from quartercast.plans.forecast import weekly_forecast
from quartercast.plans.refresh import refresh_windows
from quartercast.plans.training import train_version
from quartercast.sources.stores import (current_store, current_version_label, load_window_store,
                                        report_path, write_report)
from quartercast.sources.tables import Sources


def weekly_report(spark: SparkSession, sources: Sources, store_path: str, ledger: DataFrame,
                  models: DataFrame, versions: DataFrame, report_root: str,
                  run_at: dt.datetime, as_of: dt.date = config.AS_OF,
                  min_obs: int = config.MIN_OBS, min_pending: int = config.MIN_PENDING) -> str:
    """Refresh the store, forecast with the current version and write the report.

    Returns the folder the report was written to.
    """
    store = refresh_windows(spark, sources, store_path, as_of=as_of, min_obs=min_obs,
                            min_pending=min_pending)
    version = current_version_label(versions)
    if ledger.where(F.col("version") == version).isEmpty():
        raise ValueError(f"model version {version!r} has no trial ledger rows")
    forecast = weekly_forecast(store, ledger, models, version)
    path = report_path(report_root, run_at)
    write_report(forecast, path)
    return path


def model_search(spark: SparkSession, store_path: str, results_path: str, versions_path: str,
                 version: str, published_at: dt.datetime) -> DataFrame:
    """Search ``version`` over every company in the store and publish it when done."""
    return train_version(spark, load_window_store(spark, current_store(spark, store_path)),
                         results_path, versions_path, version, published_at)

"""Incremental refresh of the weekly window store.

One run: daily sales from the sources, the eligible companies, their grid of
weekly windows, the windows the store does not hold yet, and (when more than
``min_pending`` are pending) their totals, appended in one committed write.
Stored totals are never recomputed and companies that stop being eligible
keep their rows. A rerun with the same inputs finds nothing pending. What an
append is to add is recorded beside the store first: if the run stops midway,
the next one adds the windows that are missing, however few they are.

Daily sales and the pending set are checkpointed to the shared checkpoint
folder: both are read twice, and the pending set must be fixed before the
store it was derived from is appended to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quartercast import config
from quartercast.operators.extract import daily_sales, eligible_companies
from quartercast.operators.windows import (WINDOW_KEYS, pending_windows, restated_windows,
                                           window_grid, window_totals)
from quartercast.session import materialize
from quartercast.sources.stores import (append_windows, begin_append, current_store, end_append,
                                        load_window_store, recorded_windows, replace_windows,
                                        unfinished_appends)
from quartercast.sources.tables import Sources


def refresh_windows(spark: SparkSession, sources: Sources, store_path: str,
                    as_of: dt.date = config.AS_OF, min_obs: int = config.MIN_OBS,
                    min_pending: int = config.MIN_PENDING,
                    excluded: Iterable[str] = config.EXCLUDED_DOMAINS,
                    anchor: dt.date = config.ANCHOR, fmt: str = "parquet") -> DataFrame:
    """Bring the store at ``store_path`` up to date and return its contents afterwards."""
    store_path = current_store(spark, store_path)
    store = load_window_store(spark, store_path, fmt)
    daily = materialize(daily_sales(sources.product_sales, sources.order_headers,
                                    sources.billing_accounts, sources.domain_industry))
    grid = window_grid(eligible_companies(daily, min_obs, excluded), anchor, as_of)
    pending = materialize(pending_windows(grid, store).select(*WINDOW_KEYS))
    stopped = unfinished_appends(spark, store_path)
    wanted = [pending] if pending.count() > min_pending else []
    wanted += [pending_windows(windows, store).select(*WINDOW_KEYS) for windows in stopped.values()]
    if wanted:
        record = begin_append(reduce(DataFrame.union, wanted).distinct(), store_path)
        fresh = window_totals(daily, recorded_windows(spark, record))
        append_windows(fresh.withColumnRenamed("total", "rolling_quarter"), store_path, fmt)
        for ended in (*stopped, record):
            end_append(spark, store_path, ended)
    return load_window_store(spark, store_path, fmt)


def restate_windows(spark: SparkSession, sources: Sources, store_path: str) -> DataFrame:
    """Recompute every stored total from the sources and make the result the store.

    Late, corrected and cancelled sales thereby reach windows that a refresh leaves
    alone. Returns the store's contents afterwards; a stopped run leaves the old ones.
    """
    daily = daily_sales(sources.product_sales, sources.order_headers,
                        sources.billing_accounts, sources.domain_industry)
    store = load_window_store(spark, current_store(spark, store_path))
    return load_window_store(spark, replace_windows(restated_windows(daily, store), store_path))

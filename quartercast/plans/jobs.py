"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds one table per name (``product_sales``, ``order_headers``,
``billing_accounts``, ``domain_industry``, ``window_store``, ``trial_ledger``,
``model_weights``, ``model_versions``) as ``{folder}/{name}.parquet``. Each job
reads what it needs with declared schemas, runs with the weekly defaults of
``quartercast.config`` and returns a DataFrame; nothing is collected. Jobs
that write (quarantine, checkpointing, model search) write under the
session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast import config, schemas
from quartercast.operators import backtest, extract, features, model, quality, search, windows
from quartercast.plans import forecast, training
from quartercast.session import materialize, new_work_path, resumable_path
from quartercast.sources import stores
from quartercast.sources.tables import read_sources, read_table


def _daily(spark: SparkSession, folder: str, industries=None) -> DataFrame:
    s = read_sources(spark, folder)
    return extract.daily_sales(s.product_sales, s.order_headers, s.billing_accounts,
                               s.domain_industry, industries)


def _daily_once(spark: SparkSession, folder: str, industries=None) -> DataFrame:
    """Daily sales computed once and checkpointed, for jobs that read them twice.

    Eligibility and the window totals both need the daily table; without the
    checkpoint each would scan and aggregate the sale lines on its own.
    """
    return materialize(_daily(spark, folder, industries))


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return stores.load_window_store(spark, f"{folder}/window_store.parquet")


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trial_ledger")


def _weights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_weights")


def _current(spark: SparkSession, folder: str) -> str:
    return stores.current_version_label(read_table(spark, folder, "model_versions"))


def _pending(spark: SparkSession, folder: str, daily: DataFrame) -> DataFrame:
    grid = windows.window_grid(extract.eligible_companies(daily))
    return windows.pending_windows(grid, _store(spark, folder))


# Extraction and eligibility.

def sale_lines_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-priced sale lines joined to their orders."""
    s = read_sources(spark, folder)
    return extract.sale_lines_with_orders(s.product_sales, s.order_headers)


def invoice_domain(spark: SparkSession, folder: str) -> DataFrame:
    """The company each order is credited to."""
    s = read_sources(spark, folder)
    return extract.order_companies(s.order_headers, s.billing_accounts).select(
        "order_key", "company")


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Positive sales per company and delivery day."""
    return _daily(spark, folder)


def daily_sales_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales counting only orders whose domain is mapped to the chosen industries."""
    return _daily(spark, folder, config.INDUSTRIES)


def daily_sales_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales split into orders placed under a contract and the rest."""
    s = read_sources(spark, folder)
    return extract.daily_sales(s.product_sales, s.order_headers, s.billing_accounts,
                               s.domain_industry, by_contract=True)


def active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days with sales per company."""
    return extract.active_days(_daily(spark, folder))


def approx_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based estimate of active days per company."""
    s = read_sources(spark, folder)
    return extract.approx_active_days(s.product_sales, s.order_headers, s.billing_accounts)


def eligible_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Companies with more than 700 active days, public mail domains removed."""
    return extract.eligible_companies(_daily(spark, folder))


# Windows.

def window_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every eligible company with every weekly window."""
    return windows.window_grid(extract.eligible_companies(_daily(spark, folder)))


def rolling_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing-quarter sales of every eligible company and window, from the sources."""
    daily = _daily_once(spark, folder)
    return windows.rolling_quarter(daily, extract.eligible_companies(daily))


def pending_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Grid windows the store does not hold with a total."""
    return _pending(spark, folder, _daily(spark, folder))


def pending_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Pending windows, passed on only when more than 10 have built up."""
    return windows.pending_gate(_pending(spark, folder, _daily(spark, folder)))


def merge_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored windows plus freshly computed pending ones, without repeats."""
    daily = _daily_once(spark, folder)
    gated = windows.pending_gate(_pending(spark, folder, daily))
    fresh = windows.window_totals(daily, gated).withColumnRenamed("total", "rolling_quarter")
    return windows.merge_windows(_store(spark, folder), fresh)


def load_window_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored windows as stored."""
    return _store(spark, folder)


def dedup_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored windows with exact repeats removed."""
    return windows.dedup_windows(_store(spark, folder))


def distinct_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Stored companies with their number of stored windows."""
    return windows.distinct_companies(_store(spark, folder))


def window_store_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored windows saved with more than one total."""
    return windows.store_conflicts(_store(spark, folder))


def stale_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored totals that differ from a recomputation over current sources."""
    return windows.stale_windows(_daily(spark, folder), _store(spark, folder))


def store_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible companies against stored ones."""
    return windows.store_coverage(extract.eligible_companies(_daily(spark, folder)),
                                  _store(spark, folder))


def quarter_history(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter-over-quarter change of the stored windows."""
    return windows.quarter_history(_store(spark, folder))


def recomputed_quarter_history(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter-over-quarter change recomputed from the sources alone.

    The window totals are materialized once: both sides of the pairing read them.
    """
    daily = _daily_once(spark, folder)
    totals = materialize(windows.rolling_quarter(daily, extract.eligible_companies(daily)))
    return windows.quarter_pairs(totals)


def industry_window_history(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter-over-quarter change from sales of companies in the chosen industries only."""
    daily = _daily_once(spark, folder, config.INDUSTRIES)
    totals = materialize(windows.rolling_quarter(daily, extract.eligible_companies(daily)))
    return windows.quarter_pairs(totals)


def quarter_decline_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 companies whose latest quarter fell most."""
    return windows.decline_alarms(windows.quarter_history(_store(spark, folder)))


# Series features.

def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored series split 67/33 by position."""
    return features.chronological_split(_store(spark, folder))


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored series scaled to [0, 1]."""
    return features.minmax_scale(_store(spark, folder))


def training_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Training samples with a look-back of 5."""
    return features.training_frames(_store(spark, folder))


def scoring_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring frames with a look-back of 5 over the quarter history."""
    return features.scoring_frames(windows.quarter_history(_store(spark, folder)))


def scorable_series(spark: SparkSession, folder: str) -> DataFrame:
    """Companies with enough quarter history for a forecast."""
    return features.scorable_series(windows.quarter_history(_store(spark, folder)))


def append_future_row(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter history with an empty week-ahead row per scorable company."""
    return features.append_future_row(windows.quarter_history(_store(spark, folder)))


def naive_baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout error of a same-as-last-week forecast."""
    return features.naive_baseline_rmse(_store(spark, folder))


# Model search ledger.

def hyperparameter_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The unscored 24-trial grid of every stored company."""
    return search.hyperparameter_grid(windows.distinct_companies(_store(spark, folder)))


def trainable_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Grid trials with samples in both parts."""
    store = _store(spark, folder)
    grid = search.hyperparameter_grid(windows.distinct_companies(store))
    return search.trainable_trials(grid, features.scaled_series(store))


def model_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each trial's model label."""
    return search.model_name(_ledger(spark, folder))


def model_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Model labels shared by different companies in one version."""
    return search.model_name_collisions(_ledger(spark, folder))


def best_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's best finished trial in the current version."""
    return search.best_trial(_ledger(spark, folder), _current(spark, folder))


def search_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How far each version's search has got."""
    return search.search_progress(_ledger(spark, folder))


def resume_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Trials a positional resume would rerun."""
    return search.resume_trials(_ledger(spark, folder))


def missing_models(spark: SparkSession, folder: str) -> DataFrame:
    """Finished trials without stored weights."""
    return search.missing_models(_ledger(spark, folder), _weights(spark, folder))


def version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Best holdout error per company in two versions."""
    return search.version_comparison(_ledger(spark, folder))


def current_version(spark: SparkSession, folder: str) -> DataFrame:
    """The version scoring uses."""
    return stores.current_version(read_table(spark, folder, "model_versions"))


def load_trials_version(spark: SparkSession, folder: str) -> DataFrame:
    """The current version's ledger; fails for a version without ledger rows."""
    return load_trials_of(_ledger(spark, folder), _current(spark, folder))


def load_trials_of(ledger: DataFrame, version: str) -> DataFrame:
    """One version's ledger rows, unchanged; raises when the version has none."""
    rows = ledger.where(F.col("version") == version)
    if rows.limit(1).count() == 0:
        raise ValueError(f"model version {version!r} has no trial ledger rows")
    return rows


def load_models_version(spark: SparkSession, folder: str) -> DataFrame:
    """The current version's stored weights with their ledger scores."""
    return load_models_of(_weights(spark, folder), _ledger(spark, folder), _current(spark, folder))


def load_models_of(weights: DataFrame, ledger: DataFrame, version: str) -> DataFrame:
    """One version's weights with train and test error from the ledger (NULL if absent)."""
    key = ["version", *search.TRIAL_KEY]
    scores = (ledger.where(F.col("version") == version)
              .groupBy(*key)
              .agg(F.min_by(F.struct("train_rmse", "test_rmse"), F.col("trial_id")).alias("_s")))
    return (weights.where(F.col("version") == version)
            .join(scores, key, "left")
            .select(*key, F.col("_s.train_rmse").alias("train_rmse"),
                    F.col("_s.test_rmse").alias("test_rmse"), "weights"))


# Models.

def fit_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted weights of every grid trial with training samples."""
    store = _store(spark, folder)
    grid = search.hyperparameter_grid(windows.distinct_companies(store))
    samples = model.trial_samples(features.scaled_series(store), grid)
    return model.fit_models(samples, grid)


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and score every grid trial without storing anything."""
    store = _store(spark, folder)
    grid = search.hyperparameter_grid(windows.distinct_companies(store))
    return model.grid_scores(store, grid).select(
        "trial_id", *search.TRIAL_KEY, "train_rmse", "test_rmse")


def predict_with_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of every stored model over its company's scoring frames."""
    return model.predict_with_weights(_weights(spark, folder),
                                      windows.quarter_history(_store(spark, folder)))


def rescore_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test error of every stored model recomputed from its weights."""
    return model.rescore_models(_weights(spark, folder), _store(spark, folder))


def weekly_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly report with the current version's best models."""
    return forecast.weekly_forecast(_store(spark, folder), _ledger(spark, folder),
                                    _weights(spark, folder), _current(spark, folder))


def forecast_report(spark: SparkSession, folder: str, version: str | None = None,
                    run_at: dt.datetime | None = None) -> DataFrame:
    """Publish the weekly forecast as a CSV snapshot of its own and read it back.

    ``version`` is the current one by default; one without ledger rows is an error.
    """
    version = version or _current(spark, folder)
    ledger = load_trials_of(_ledger(spark, folder), version)
    report = forecast.weekly_forecast(_store(spark, folder), ledger, _weights(spark, folder), version)
    path = stores.report_path(new_work_path(spark, "reports"), run_at or dt.datetime.now())
    stores.write_report(report, path)
    return stores.read_report(spark, path)


def quarter_change_by_product(spark: SparkSession, folder: str,
                              as_of: dt.date = config.AS_OF) -> DataFrame:
    """Each company's latest quarter against the one before, by product."""
    s = read_sources(spark, folder)
    return extract.quarter_change_by_product(s.product_sales, s.order_headers, s.billing_accounts,
                                             s.domain_industry, as_of)


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast error against actual totals next to the naive baseline."""
    return forecast.forecast_accuracy(_store(spark, folder), _ledger(spark, folder),
                                      _weights(spark, folder), _current(spark, folder))


def resume_grid_search(spark: SparkSession, folder: str,
                       version: str = config.NEW_VERSION) -> DataFrame:
    """Finish the stopped search of a version, storing refitted trials as they finish.

    Every start for the same tables uses the same store, so none refits a trial
    that an earlier start has stored.
    """
    return training.resume_grid_search(spark, _store(spark, folder), _ledger(spark, folder),
                                       resumable_path(spark, "resumed_trials", folder), version)


def checkpoint_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Run the current version's unfinished trials, saving each batch as it finishes.

    Every finished batch is appended to a trial-results store under the
    checkpoint folder, each trial's scores and weights in one row; the store
    is read back afterwards. A stop between batches keeps every stored trial.
    """
    version = _current(spark, folder)
    open_trials = _ledger(spark, folder).where(
        (F.col("version") == version) & F.col("train_rmse").isNull())
    path = resumable_path(spark, "open_trials", folder)
    training.run_trials(spark, _store(spark, folder), open_trials, path, version)
    return (stores.latest_results(spark, path, version)
            .join(open_trials.select(*search.TRIAL_KEY), search.TRIAL_KEY, "left_semi")
            .select(*schemas.TRIAL_RESULTS.fieldNames()))


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Errors that models fitted at each past publication would have made until the next."""
    return backtest.walk_forward_backtest(_store(spark, folder), read_table(spark, folder, "model_versions"))


# Source validation.

def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the source rows the extraction drops, repeats or resolves by fallback."""
    s = read_sources(spark, folder)
    return quality.source_quality_report(s.product_sales, s.order_headers, s.billing_accounts,
                                         s.domain_industry)


def quarantine_orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines without an order, written to their own table and read back."""
    s = read_sources(spark, folder)
    path = new_work_path(spark, "orphan_lines")
    quality.orphan_lines(s.product_sales, s.order_headers).write.parquet(path)
    return read_table_at(spark, path, s.product_sales.schema)


def read_table_at(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a Parquet table this module wrote, with its known schema."""
    return spark.read.schema(schema).parquet(path)


def duplicate_industry_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Industry-map domains listed more than once ignoring case."""
    return quality.duplicate_industry_domains(read_table(spark, folder, "domain_industry"))


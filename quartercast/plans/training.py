"""Model search: fit and score every trial of a version, checkpointing as trials finish.

Trials are processed in batches of about one wave of tasks; each batch is
fitted, scored and appended to the trial-results store in one committed
write, with each trial's scores and weights in the same row. A stopped search
loses at most the batch in flight. A trial is known by its company and
hyperparameters, and counts as done while its company's series and the seed are
those it was fitted with. A restart therefore skips it, fits companies that have
joined since, and fits again those whose totals have changed. The version is
published only after all of its trials are stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartercast import config
from quartercast.functions.indexing import consecutive_index
from quartercast.operators.features import scaled_series, series_digests
from quartercast.operators.model import FITS_PER_TASK, grid_scores
from quartercast.operators.search import TRIAL_KEY, hyperparameter_grid
from quartercast.operators.windows import distinct_companies
from quartercast.session import materialize, new_work_path
from quartercast.sources.stores import (append_results, append_version, current_version,
                                        latest_results, read_versions)


def batch_trials(spark: SparkSession) -> int:
    """Trials per batch: about one wave of fitting tasks over the cluster's cores."""
    return 2 * FITS_PER_TASK * max(spark.sparkContext.defaultParallelism, 1)


def with_inputs(trials: DataFrame, series: DataFrame, seed: int) -> DataFrame:
    """``trials`` with ``inputs_digest``, which tells the series and seed a fit would use now.

    ``series`` is ``features.scaled_series`` output. A company without a stored series gets NULL.
    """
    digest = F.when(F.col("digest").isNotNull(), F.xxhash64(F.lit(int(seed)), "digest"))
    return (trials.join(series_digests(series), "company", "left")
            .withColumn("inputs_digest", digest).drop("digest"))


def open_trials(spark: SparkSession, trials: DataFrame, results_path: str, version: str) -> DataFrame:
    """Those of ``trials`` that are not stored for ``version``.

    With a column ``inputs_digest``, a trial fitted with other inputs is open too.
    """
    stored = latest_results(spark, results_path, version).select(*TRIAL_KEY, F.col("inputs_digest").alias("_fitted"))
    same = [trials[c].eqNullSafe(stored[c]) for c in TRIAL_KEY]
    if "inputs_digest" in trials.columns:
        same.append(trials["inputs_digest"].eqNullSafe(stored["_fitted"]))
    return trials.join(stored, same, "left_anti")


def series_by_batch(series: DataFrame, batched: DataFrame) -> str:
    """Write the series of each batch's companies to a folder of its own; returns their parent.

    A batch then reads only its own companies, however many batches there are.
    """
    path = new_work_path(series.sparkSession, "batch_series")
    (series.join(batched.select("company", "batch").distinct(), "company")
     .repartition("batch").write.partitionBy("batch").parquet(path))
    return path


def run_trials(spark: SparkSession, store: DataFrame, trials: DataFrame, results_path: str,
               version: str, seed: int = config.SEED, batches: int | None = None) -> DataFrame:
    """Fit, score and store every trial of ``trials`` not yet stored for ``version``.

    ``trials`` needs trial_id and the trial key; it is returned with the
    ``inputs_digest`` that each one's stored row now has. Batches follow the order of the
    companies, so that each one prepares the series of few of them, and each is
    stored before the next begins. Their number follows the number of open trials
    unless ``batches`` sets it.
    """
    series = materialize(scaled_series(store))
    wanted = materialize(with_inputs(trials.select("trial_id", *TRIAL_KEY), series, seed))
    todo = consecutive_index(open_trials(spark, wanted, results_path, version), [*TRIAL_KEY, "trial_id"], "_place")
    remaining = todo.count()
    if not remaining:
        return wanted
    size = -(-remaining // batches) if batches else batch_trials(spark)
    todo = materialize(todo.withColumn("batch", F.expr(f"int(_place div {size})")).drop("_place"))
    series_path = series_by_batch(series, todo)
    fields = T.StructType([*series.schema.fields, T.StructField("batch", T.IntegerType())])
    for b in range(-(-remaining // size)):
        batch = todo.where(F.col("batch") == b).drop("batch")
        own = spark.read.schema(fields).parquet(series_path).where(F.col("batch") == b)
        scored = grid_scores(store, batch, seed, series=own.drop("batch"))
        append_results(scored.withColumn("version", F.lit(version)), results_path)
    return wanted


def require_stored(spark: SparkSession, results_path: str, trials: DataFrame, version: str) -> None:
    """Raise unless every trial of ``trials``, and at least one, is stored for ``version``."""
    if trials.isEmpty():
        raise ValueError(f"model version {version!r} has no trials")
    missing = open_trials(spark, trials, results_path, version).count()
    if missing:
        raise ValueError(f"model version {version!r} has {missing} trials that are not stored")


def train_version(spark: SparkSession, store: DataFrame, results_path: str,
                  versions_path: str, version: str, published_at: dt.datetime,
                  look_backs: Sequence[int] = config.LOOK_BACKS,
                  epochs: Sequence[int] = config.EPOCHS,
                  batch_sizes: Sequence[int] = config.BATCH_SIZES,
                  seed: int = config.SEED, batches: int | None = None) -> DataFrame:
    """Search a new version over every stored company, then publish it.

    Returns the version's trials: version, company, hyperparameters and scores. Trials
    that an earlier start stored for companies or hyperparameters no longer asked for
    are not among them.
    """
    grid = hyperparameter_grid(distinct_companies(store), look_backs, epochs, batch_sizes)
    grid = run_trials(spark, store, grid, results_path, version, seed, batches)
    require_stored(spark, results_path, grid, version)
    append_version(spark, versions_path, version, published_at)
    return (latest_results(spark, results_path, version).join(grid.select(*TRIAL_KEY), TRIAL_KEY, "left_semi")
            .select("version", *TRIAL_KEY, "train_rmse", "test_rmse"))


def resume_grid_search(spark: SparkSession, store: DataFrame, ledger: DataFrame,
                       results_path: str, version: str, seed: int = config.SEED,
                       batches: int | None = None) -> DataFrame:
    """Finish a stopped search of ``version``: fit every unfinished ledger trial once.

    Finished trials (non-NULL train_rmse) keep their ledger scores; the
    others take the scores stored in ``results_path``, where this and any
    earlier restart put them.
    """
    trials = ledger.where(F.col("version") == version)
    unfinished = trials.where(F.col("train_rmse").isNull())
    run_trials(spark, store, unfinished, results_path, version, seed, batches)
    refit = latest_results(spark, results_path, version).select(
        *TRIAL_KEY, F.col("train_rmse").alias("_train"), F.col("test_rmse").alias("_test"))
    finished = F.col("train_rmse").isNotNull()
    return (trials.join(refit, TRIAL_KEY, "left")
            .select("version", "trial_id", *TRIAL_KEY,
                    F.when(finished, F.col("train_rmse")).otherwise(F.col("_train"))
                    .alias("train_rmse"),
                    F.when(finished, F.col("test_rmse")).otherwise(F.col("_test"))
                    .alias("test_rmse")))


def publish_version(spark: SparkSession, versions_path: str, version: str,
                    published_at: dt.datetime, results_path: str, trials: DataFrame) -> DataFrame:
    """Record a published version and return the version scoring will use.

    ``trials`` holds the company and hyperparameters of each of the version's trials;
    one that is not in the results store is an error, and nothing is published.
    """
    require_stored(spark, results_path, trials.select(*TRIAL_KEY), version)
    append_version(spark, versions_path, version, published_at)
    return current_version(read_versions(spark, versions_path))

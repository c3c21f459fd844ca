"""The model-search ledger: grid, labels, progress, resumption and the best trial per company.

The ledger holds one row per trial (version, trial_id, company, look_back,
epochs, batch_size, train_rmse, test_rmse); a NULL train_rmse marks an
unfinished trial and a NaN score a diverged fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartercast import config
from quartercast.functions.columns import model_label
from quartercast.functions.indexing import consecutive_index

TRIAL_KEY = ["company", "look_back", "epochs", "batch_size"]
LEDGER_COLUMNS = ["version", "trial_id", "company", "look_back", "epochs", "batch_size",
                  "train_rmse", "test_rmse"]


def combinations(look_backs: Sequence[int] = config.LOOK_BACKS,
                 epochs: Sequence[int] = config.EPOCHS,
                 batch_sizes: Sequence[int] = config.BATCH_SIZES) -> list[tuple[int, int, int]]:
    """Hyperparameter combinations in grid order (look-back, then epochs, then batch size)."""
    return [(lb, ep, bs) for lb in sorted(look_backs) for ep in sorted(epochs)
            for bs in sorted(batch_sizes)]


def hyperparameter_grid(companies: DataFrame, look_backs: Sequence[int] = config.LOOK_BACKS,
                        epochs: Sequence[int] = config.EPOCHS,
                        batch_sizes: Sequence[int] = config.BATCH_SIZES) -> DataFrame:
    """Unscored trials: every company with every combination, numbered in grid order.

    trial_id = (company's rank in binary text order) * (combinations) +
    (combination's index). The combinations are a literal array exploded per
    company, and the company rank is a distributed consecutive index.
    """
    combos = combinations(look_backs, epochs, batch_sizes)
    combo_array = F.array(*[
        F.struct(F.lit(i).alias("ci"), F.lit(lb).alias("look_back"), F.lit(ep).alias("epochs"),
                 F.lit(bs).alias("batch_size"))
        for i, (lb, ep, bs) in enumerate(combos)])
    ranked = consecutive_index(companies.select("company").distinct(), ["company"], "_rank")
    grid = ranked.select("company", "_rank", F.explode(combo_array).alias("c"))
    return grid.select(
        (F.col("_rank") * len(combos) + F.col("c.ci")).cast("long").alias("trial_id"),
        "company",
        F.col("c.look_back").cast("int").alias("look_back"),
        F.col("c.epochs").cast("int").alias("epochs"),
        F.col("c.batch_size").cast("int").alias("batch_size"),
        F.lit(None).cast("double").alias("train_rmse"),
        F.lit(None).cast("double").alias("test_rmse"))


def model_name(ledger: DataFrame) -> DataFrame:
    """Each trial's label: first domain label, then look-back, epochs and batch size."""
    return ledger.select("version", "trial_id", "company",
                         model_label(F.col("company"), F.col("look_back"), F.col("epochs"),
                                     F.col("batch_size")).alias("model_name"))


def model_name_collisions(ledger: DataFrame) -> DataFrame:
    """Labels shared by different companies within one version."""
    named = model_name(ledger)
    return (named.groupBy("version", "model_name")
            .agg(F.count_distinct("company").alias("n_companies"),
                 F.array_sort(F.collect_set("company")).alias("companies"))
            .where(F.col("n_companies") > 1))


def _bad_score(c: str):
    return F.col(c).isNull() | F.isnan(F.col(c))


def best_trials(ledger: DataFrame) -> DataFrame:
    """Per version and company, the finished trial with the lowest test error.

    NULL and NaN rank after every number, as equals; ties go to the lowest trial_id.
    The filter on the row number lets Spark keep only the top row per group
    while sorting.
    """
    done = ledger.where(F.col("train_rmse").isNotNull())
    rank = Window.partitionBy("version", "company").orderBy(
        _bad_score("test_rmse").cast("int"),
        F.when(~_bad_score("test_rmse"), F.col("test_rmse")), F.col("trial_id"))
    return (done.withColumn("_rn", F.row_number().over(rank)).where(F.col("_rn") == 1)
            .select("version", "company", "trial_id", "look_back", "epochs", "batch_size",
                    "train_rmse", "test_rmse"))


def best_trial(ledger: DataFrame, version: str) -> DataFrame:
    """Each company's best finished trial in one version."""
    return best_trials(ledger.where(F.col("version") == version))


def search_progress(ledger: DataFrame) -> DataFrame:
    """Trials in total, unfinished (NULL train_rmse) and the fraction finished, per version."""
    return (ledger.groupBy("version")
            .agg(F.count(F.lit(1)).alias("total_trials"),
                 F.count(F.when(F.col("train_rmse").isNull(), F.lit(1))).alias("unfinished"))
            .withColumn("done_fraction",
                        ((F.col("total_trials") - F.col("unfinished")).cast("double")
                         / F.col("total_trials"))))


def resume_trials(ledger: DataFrame) -> DataFrame:
    """Trials a positional resume reruns: from the first unscored trial onward, per version.

    With no unscored trial, every trial of the version. The per-version first
    open trial is one row per version (a handful of labels), so it is
    broadcast; the ledger itself is never grouped into one task per version.
    """
    first_open = ledger.groupBy("version").agg(
        F.min(F.when(F.col("train_rmse").isNull(), F.col("trial_id"))).alias("_first"))
    return (ledger.join(F.broadcast(first_open), "version")
            .where(F.col("_first").isNull() | (F.col("trial_id") >= F.col("_first")))
            .select("version", "trial_id", "company", "look_back", "epochs", "batch_size"))


def missing_models(ledger: DataFrame, weights: DataFrame) -> DataFrame:
    """Finished trials with no stored weights."""
    keys = ["version", *TRIAL_KEY]
    return (ledger.where(F.col("train_rmse").isNotNull())
            .join(weights.select(*keys), keys, "left_anti")
            .select("version", "trial_id", "company", "look_back", "epochs", "batch_size"))


def trainable_trials(grid: DataFrame, series: DataFrame) -> DataFrame:
    """Per grid trial, the numbers of training samples in each part and whether both exist.

    A part of m values gives max(m - L - 1, 0) samples (the last value is
    never a label); both counts are 0 when the series holds a NULL total.
    ``series`` is ``features.scaled_series`` output.
    """
    sizes = series.groupBy("company").agg(
        F.first("n").alias("n"), F.first("n_train").alias("n_train"),
        F.max(F.col("has_null").cast("int")).alias("_null"))
    joined = grid.join(sizes, "company", "left")
    ok = F.col("_null") == 0
    lb = F.col("look_back")
    n_train = F.when(ok, F.greatest(F.col("n_train") - lb - 1, F.lit(0))).otherwise(F.lit(0))
    n_test = F.when(ok, F.greatest(F.col("n") - F.col("n_train") - lb - 1, F.lit(0))).otherwise(
        F.lit(0))
    return joined.select(*TRIAL_KEY, n_train.cast("bigint").alias("n_train"),
                         n_test.cast("bigint").alias("n_test")).withColumn(
        "trainable", (F.col("n_train") >= 1) & (F.col("n_test") >= 1))


def version_comparison(ledger: DataFrame, old: str = config.OLD_VERSION,
                       new: str = config.NEW_VERSION) -> DataFrame:
    """Best holdout error per company in an old and a new version, and the improvement."""
    old_best = best_trial(ledger, old).select("company", F.col("test_rmse").alias("old_test_rmse"))
    new_best = best_trial(ledger, new).select("company", F.col("test_rmse").alias("new_test_rmse"))
    both = old_best.join(new_best, "company", "full")
    usable = ~_bad_score("old_test_rmse") & ~_bad_score("new_test_rmse")
    return both.select("company", "old_test_rmse", "new_test_rmse",
                       F.when(usable, F.col("old_test_rmse") - F.col("new_test_rmse"))
                       .alias("improvement"))

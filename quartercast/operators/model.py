"""Model jobs: fit one forecaster per trial, apply stored weights, score trials.

Each trial travels with its company's series in one row, divided by shape into an
explicit number of partitions (so that adaptive execution cannot fold many CPU-heavy fits
into one task). A task cuts the samples from the series, and fits and scores its trials
with NumPy, those of one shape together. A row is bounded by the length of a weekly series.
Stored weights (forecasts, rescoring) are applied with NumPy too, to one row per
model and series rather than one per forecast, so weights are moved once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartercast import config
from quartercast.functions import lstm
from quartercast.operators.features import history_series, part_series, scaled_series, scoring_series
from quartercast.operators.search import TRIAL_KEY
from quartercast.session import materialize

FIT_SCHEMA = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("look_back", T.IntegerType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("kernel", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
    T.StructField("dense", T.ArrayType(T.DoubleType())),
    T.StructField("dense_bias", T.DoubleType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("train_rmse", T.DoubleType()),
    T.StructField("test_rmse", T.DoubleType()),
])


def trial_seed(seed: int):
    """A stable 64-bit seed per trial, from the base seed and the whole trial key."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in TRIAL_KEY])


def _rmse(kernel, bias, dense, dense_bias, x: np.ndarray, y: np.ndarray, span: float):
    """Root mean squared error in money units, or None without samples."""
    if len(y) == 0:
        return None
    err = (lstm.forward(kernel, bias, dense, dense_bias, x) - y) * span
    return float(np.sqrt(np.mean(err * err)))


def fit_trials(trials: pd.DataFrame, samples: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    """Fit each row of ``trials`` on its train samples and score it on both parts.

    ``trials`` has the trial key, span and seed; ``samples`` holds, for each row, the features
    and labels of the train part, then those of the test part.
    """
    fitted = lstm.fit_many([
        (x, y, int(t.epochs), int(t.batch_size), int(t.seed) & 0xFFFFFFFFFFFFFFFF)
        for t, (x, y, _, _) in zip(trials.itertuples(), samples)])
    rows = []
    for t, (x, y, x_test, y_test), weights in zip(trials.itertuples(), samples, fitted):
        kernel, bias, dense, dense_bias = weights
        rows.append((t.company, t.look_back, t.epochs, t.batch_size, [k.tolist() for k in kernel], bias.tolist(),
                     dense.tolist(), dense_bias, len(y), len(y_test),
                     _rmse(*weights, x, y, t.span), _rmse(*weights, x_test, y_test, t.span)))
    return pd.DataFrame(rows, columns=FIT_SCHEMA.fieldNames())


def _frames(values: np.ndarray, look_back: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``look_back`` values that another one follows, and those next values."""
    if len(values) <= look_back:
        return np.empty((0, look_back)), np.empty(0)
    runs = np.lib.stride_tricks.sliding_window_view(values, look_back + 1)
    return runs[:, :look_back], runs[:, look_back]


def _fit_series(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for trials in batches:
        yield fit_trials(trials, [(*_frames(t.train, t.look_back), *_frames(t.test, t.look_back))
                                  for t in trials.itertuples()])


def trial_samples(series: DataFrame, trials: DataFrame, drop_last: bool = True) -> DataFrame:
    """What each (company, look_back) of ``trials`` with a train sample is fitted and scored on.

    Columns: company, look_back, train, test, span. ``train`` and ``test`` are the scaled
    values of the two parts in order: each run of look_back values in them is a sample,
    with the next value as its label. With ``drop_last`` a part's last value is never a
    label. ``series`` is ``features.scaled_series`` output; companies whose series holds a
    NULL total are left out.
    """
    def values(part: str):
        rows = F.sort_array(F.collect_list(F.when(F.col("part") == part, F.struct("position", "scaled"))))
        return F.slice(rows["scaled"], F.lit(1), F.greatest(F.size(rows) - int(drop_last), F.lit(0)))

    whole = (series.where(~F.col("has_null")).groupBy("company")
             .agg(values("train").alias("train"), values("test").alias("test"), F.first("span").alias("span")))
    return (trials.select("company", "look_back").distinct().join(whole, "company")
            .where(F.size("train") > F.col("look_back")))


# Fits per task: enough of one shape to be fitted together, while a task still takes seconds and a lost
# executor costs little.
FITS_PER_TASK = 384


def fit_partitions(spark: SparkSession, fits: int) -> int:
    """Partitions for ``fits`` fits: ``FITS_PER_TASK`` in each, and two per core at least."""
    return max(2 * spark.sparkContext.defaultParallelism, -(-fits // FITS_PER_TASK))


def by_shape(trials: DataFrame, partitions: int) -> DataFrame:
    """``trials`` in ``partitions`` parts of about equal counts, each with trials of few shapes.

    A task fits trials of one shape together, so the more of them it has, the less each
    costs. Those that take longest, with small batches and many epochs, come first.
    """
    return trials.repartitionByRange(partitions, "batch_size", F.desc("epochs"), "look_back", "seed")


def fit_and_score(samples: DataFrame, trials: DataFrame, seed: int = config.SEED,
                  partitions: int | None = None) -> DataFrame:
    """Fit every trial with training samples and score it on both parts.

    Each trial is fitted on its own, with its own seed, on its train samples;
    its train and test RMSE in money units come from the same task. The trials
    are divided by shape into an explicit number of partitions, which follows
    their count and which adaptive execution leaves alone. Columns: the trial
    key, ``weights``, n_train, n_test, train_rmse, test_rmse.
    """
    fits = trials.select(*TRIAL_KEY).distinct()
    n = partitions or fit_partitions(samples.sparkSession, fits.count())
    rows = (samples.join(fits, ["company", "look_back"])
            .select(*TRIAL_KEY, "train", "test", "span", trial_seed(seed).alias("seed")))
    fitted = by_shape(rows, n).mapInPandas(_fit_series, FIT_SCHEMA)
    return fitted.select(*TRIAL_KEY, F.struct("kernel", "bias", "dense", "dense_bias")
                         .alias("weights"), "n_train", "n_test", "train_rmse", "test_rmse")


def fit_models(samples: DataFrame, trials: DataFrame, seed: int = config.SEED,
               partitions: int | None = None) -> DataFrame:
    """Fitted weights of every trial with training samples: trial key and ``weights``."""
    return fit_and_score(samples, trials, seed, partitions).select(*TRIAL_KEY, "weights")


def score_models(series: DataFrame, models: DataFrame, model_key: list[str]) -> DataFrame:
    """Train and test RMSE in money units of each model over its company's series.

    ``series`` is ``features.scaled_series`` output. The samples are those of
    training: a part's last value is never a label. Returns ``model_key`` with
    n_train, n_test, train_rmse and test_rmse (NULL for a part without samples).
    """
    made = lstm.forecasts("values", "weights", "look_back")
    labels = F.slice("values", F.col("look_back") + 1, F.greatest(F.size("values") - F.col("look_back") - 1, F.lit(0)))
    rows = (models.join(part_series(series), "company")
            .select(*model_key, "part", "span", labels.alias("label"), made.alias("made"))
            .select(*model_key, "part", "span", F.explode(F.arrays_zip(
                F.slice("made", F.lit(1), F.size("label")).alias("made"), "label")).alias("s")))
    err = (F.col("s.made") - F.col("s.label")) * F.col("span")
    train = F.col("part") == "train"
    return rows.groupBy(*model_key).agg(
        F.count(F.when(train, F.lit(1))).alias("n_train"),
        F.count(F.when(~train, F.lit(1))).alias("n_test"),
        F.sqrt(F.avg(F.when(train, err * err))).alias("train_rmse"),
        F.sqrt(F.avg(F.when(~train, err * err))).alias("test_rmse"))


def grid_scores(store: DataFrame, grid: DataFrame, seed: int = config.SEED,
                partitions: int | None = None, series: DataFrame | None = None) -> DataFrame:
    """Fit and score every trial of ``grid``; grid columns plus scores and weights.

    Scores are NULL when either part has no sample or the series holds a NULL
    total. The scaled series (``features.scaled_series`` of ``store``) is
    built here unless given; fitting and scoring run in the same task.
    """
    series = series if series is not None else materialize(scaled_series(store))
    samples = trial_samples(series, grid)
    fitted = materialize(fit_and_score(samples, grid, seed, partitions))
    both = (F.col("n_train") > 0) & (F.col("n_test") > 0)
    cols = [c for c in grid.columns if c not in ("train_rmse", "test_rmse")]
    return (grid.select(*cols)
            .join(fitted, TRIAL_KEY, "left")
            .select(*cols,
                    F.when(both, F.col("train_rmse")).alias("train_rmse"),
                    F.when(both, F.col("test_rmse")).alias("test_rmse"),
                    "weights"))


def forecast_frames(models: DataFrame, scoring: DataFrame) -> DataFrame:
    """Each model's forecasts over its company's history (``features.scoring_series``).

    Adds frame, target_end, scaled_prediction and prediction (in money units) to the
    columns of ``models``. A company with fewer rows than the look-back gives none.
    """
    lb = F.col("look_back")
    made = (models.join(scoring, "company").where(F.col("n") >= lb)
            .select(*models.columns, "lo", "span", F.slice("target_ends", lb, F.size("target_ends")).alias("target_end"),
                    lstm.forecasts("values", "weights", "look_back").alias("scaled_prediction")))
    return (made.select(*models.columns, "lo", "span",
                        F.posexplode(F.arrays_zip("target_end", "scaled_prediction")).alias("frame", "f"))
            .select(*models.columns, "frame", "f.target_end", "f.scaled_prediction",
                    (F.col("f.scaled_prediction") * F.col("span") + F.col("lo")).alias("prediction")))


def predict_with_weights(models: DataFrame, history: DataFrame) -> DataFrame:
    """Forecasts of each stored model over its company's scoring frames, in money units."""
    models = models.select("version", *TRIAL_KEY, "weights")
    return forecast_frames(models, scoring_series(history_series(history))).drop("weights")


def rescore_models(models: DataFrame, store: DataFrame) -> DataFrame:
    """Train and test error of each stored model recomputed from its weights."""
    key = ["version", *TRIAL_KEY]
    scores = score_models(scaled_series(store), models.select(*key, "weights"), key)
    return (models.select(*key)
            .join(scores, key, "left")
            .select("version", *TRIAL_KEY, "train_rmse", "test_rmse"))

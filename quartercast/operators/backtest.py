"""Forecast accuracy as it would have been in live use.

At each past publication a model is fitted on the totals known then and forecasts
the weeks up to the next publication. Nothing dated later reaches the model: the
scale, too, comes from the known totals alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartercast import config
from quartercast.operators.features import scaled_series
from quartercast.operators.model import FIT_SCHEMA, fit_partitions, fit_trials, trial_seed
from quartercast.session import materialize

_KEY = ["version", "company"]
_FITTED = "version string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FIT_SCHEMA)


def publication_periods(versions: DataFrame) -> DataFrame:
    """One row with ``periods``: each version with its date and the next later one (NULL for the last).

    The table of versions has a row per publication, so one row holds it.
    """
    dates = versions.select("version", F.to_date("published_at").alias("known_to"))
    each = F.collect_list(F.struct("version", "known_to"))
    later = lambda p: F.array_min(F.filter(F.transform("all", lambda q: q["known_to"]), lambda d: d > p["known_to"]))
    return dates.agg(each.alias("all")).select(F.transform("all", lambda p: F.struct(
        p["version"].alias("version"), p["known_to"].alias("known_to"), later(p).alias("ends"))).alias("periods"))


def backtest_samples(store: DataFrame, versions: DataFrame, look_back: int) -> DataFrame:
    """Training samples and forecasts of each (version, company).

    ``part`` is 'train' where the label was known at publication and 'test' where it is
    to be forecast; ``features`` are the ``look_back`` values before it. Both are
    scaled by the smallest total known and the spread of those known. Samples that
    involve a NULL total are left out. ``miss`` is the error in money units of
    taking the value one position earlier.
    """
    before = Window.partitionBy("company").orderBy("position").rowsBetween(-int(look_back), -1)
    # A struct keeps the NULLs that collect_list would drop.
    series = scaled_series(store).select(
        "company", "position", "window_end", F.col("rolling_quarter").alias("value"),
        F.collect_list(F.struct(F.col("rolling_quarter").alias("value"))).over(before).alias("past"))
    periods = F.broadcast(publication_periods(versions).withColumn("_all", F.lit(1)))  # one row
    rows = (series.withColumn("_all", F.lit(1)).join(periods, "_all")
            .select("company", "position", "window_end", "value", "past", F.explode("periods").alias("p"))
            .select("company", "position", "value", "past", "p.version",
                    (F.col("window_end") <= F.col("p.known_to")).alias("known"),
                    (F.col("p.ends").isNull() | (F.col("window_end") <= F.col("p.ends"))).alias("due"))
            .where("known OR due"))
    known = F.when(F.col("known"), F.col("value"))
    group = Window.partitionBy(*_KEY)
    spread = F.col("hi") - F.col("lo")
    span = F.when(spread == 0, F.lit(1.0)).otherwise(spread.cast("double"))
    scale = lambda value: (value - F.col("lo")).cast("double") / F.col("span")
    return (rows.withColumn("lo", F.min(known).over(group)).withColumn("hi", F.max(known).over(group))
            .withColumn("span", span)
            .where((F.size("past") == look_back) & F.col("value").isNotNull() & F.col("lo").isNotNull()
                   & F.forall("past", lambda x: x["value"].isNotNull()))
            .select(*_KEY, F.when(F.col("known"), "train").otherwise("test").alias("part"),
                    F.col("position").alias("sample"), "span", scale(F.col("value")).alias("label"),
                    F.transform("past", lambda x: scale(x["value"])).alias("features"),
                    (F.col("value") - F.element_at("past", -1)["value"]).cast("double").alias("miss")))


def _fit_versions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for fits in batches:
        fitted = fit_trials(fits, [(np.stack(f.train_features), f.train_labels, np.stack(f.test_features), f.test_labels)
                                   for f in fits.itertuples()])
        fitted.insert(0, "version", fits["version"].to_numpy())
        yield fitted


def walk_forward_backtest(store: DataFrame, versions: DataFrame, look_back: int = 5, epochs: int = 50,
                          batch_size: int = 10, seed: int = config.SEED) -> DataFrame:
    """Errors of past forecasts: ``version``, ``company``, ``n_forecasts``, ``model_rmse``, ``naive_rmse``.

    One row per version and company with at least one training sample and one
    forecast. ``naive_rmse`` is the error of forecasting no change.
    """
    samples = materialize(backtest_samples(store, versions, look_back))
    naive = (samples.groupBy(*_KEY).agg(
        F.count_if(F.col("part") == "train").alias("n_known"),
        F.count_if(F.col("part") == "test").alias("n_forecasts"),
        F.sqrt(F.avg(F.when(F.col("part") == "test", F.col("miss") * F.col("miss")))).alias("naive_rmse"))
        .where("n_known > 0 AND n_forecasts > 0"))
    def part(name: str):
        return F.sort_array(F.collect_list(F.when(F.col("part") == name, F.struct("sample", "features", "label"))))

    fits = (samples.join(naive.select(*_KEY), _KEY, "left_semi").groupBy(*_KEY)
            .agg(part("train").alias("train"), part("test").alias("test"), F.first("span").alias("span"))
            .select(*_KEY, "span", F.col("train.features").alias("train_features"), F.col("train.label").alias("train_labels"),
                    F.col("test.features").alias("test_features"), F.col("test.label").alias("test_labels"))
            .withColumns({"look_back": F.lit(int(look_back)), "epochs": F.lit(int(epochs)),
                          "batch_size": F.lit(int(batch_size))})
            .withColumn("seed", trial_seed(seed)))
    fitted = (fits.repartition(fit_partitions(store.sparkSession, naive.count()), *_KEY)
              .mapInPandas(_fit_versions, _FITTED))
    return (naive.join(fitted.select(*_KEY, F.col("test_rmse").alias("model_rmse")), _KEY)
            .select(*_KEY, "n_forecasts", "model_rmse", "naive_rmse"))

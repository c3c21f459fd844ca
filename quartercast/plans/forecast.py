"""Weekly forecast: each company's best model applied over its quarter history plus one week.

Row k (from 0, in window order) of a modelled company gets the forecast made
from rows k-L .. k-1; the first L rows get 0, and one extra row for the week
after the latest window holds the forecast ahead. Companies without a model,
with 10 history rows or fewer, or with fewer rows than the model's look-back
get 0 everywhere and no extra row. The forecast is next week's trailing-quarter
total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartercast import config
from quartercast.operators.features import history_series, scoring_series
from quartercast.operators.model import forecast_frames
from quartercast.operators.search import TRIAL_KEY, best_trial
from quartercast.operators.windows import HISTORY_COLUMNS, quarter_history

FORECAST_COLUMNS = [*HISTORY_COLUMNS, "predicted_quarter"]


def chosen_models(ledger: DataFrame, models: DataFrame, version: str) -> DataFrame:
    """Each company's best finished trial of ``version`` with its stored weights."""
    best = best_trial(ledger, version).select(*TRIAL_KEY)
    return (models.where(F.col("version") == version)
            .dropDuplicates(["version", *TRIAL_KEY])
            .join(best, TRIAL_KEY)
            .select(*TRIAL_KEY, "weights"))


def forecast_rows(history: DataFrame, chosen: DataFrame,
                  min_rows: int = config.MIN_HISTORY_ROWS,
                  step_days: int = config.STEP_DAYS) -> DataFrame:
    """History rows with ``predicted_quarter``, ``k`` and ``ahead``, plus the week-ahead rows."""
    series = history_series(history)
    scoring = scoring_series(series, min_rows, step_days)
    preds = forecast_frames(chosen, scoring).select(
        "company", (F.col("frame") + F.col("look_back")).alias("k"), "prediction")
    ahead = (scoring.join(chosen.select("company", "look_back"), "company").where("n >= look_back").select(
        "company", F.date_add("last_start", step_days).alias("window_start"),
        F.date_add("last_end", step_days).alias("window_end"),
        F.lit(None).cast("decimal(38,2)").alias("rolling_quarter"),
        F.lit(None).cast("decimal(38,2)").alias("prior_quarter"),
        F.lit(None).cast("double").alias("qoq_change"),
        F.col("n").cast("int").alias("k"), F.lit(True).alias("ahead")))
    rows = series.select(*HISTORY_COLUMNS, "k", F.lit(False).alias("ahead")).unionByName(ahead)
    return (rows.join(preds, ["company", "k"], "left")
            .withColumn("predicted_quarter", F.coalesce(F.col("prediction"), F.lit(0.0)))
            .drop("prediction"))


def weekly_forecast(store: DataFrame, ledger: DataFrame, models: DataFrame, version: str,
                    min_rows: int = config.MIN_HISTORY_ROWS,
                    step_days: int = config.STEP_DAYS) -> DataFrame:
    """The weekly report: quarter history with forecasts, ordered by company and window start."""
    history = quarter_history(store)
    rows = forecast_rows(history, chosen_models(ledger, models, version), min_rows, step_days)
    return rows.select(*FORECAST_COLUMNS).orderBy("company", "window_start", "window_end")


def forecast_accuracy(store: DataFrame, ledger: DataFrame, models: DataFrame, version: str,
                      min_rows: int = config.MIN_HISTORY_ROWS) -> DataFrame:
    """Model error against actual totals next to the same-as-last-week error, per company.

    Over the rows k >= L of each modelled company, the week-ahead row excluded.
    """
    history = quarter_history(store)
    chosen = chosen_models(ledger, models, version)
    rows = forecast_rows(history, chosen, min_rows)
    modelled = rows.where(F.col("ahead")).select("company")
    order = Window.partitionBy("company").orderBy("k")
    scored = (rows.join(modelled, "company").join(chosen.select("company", "look_back"), "company")
              .withColumn("_prev", F.lag("rolling_quarter", 1).over(order))
              .where((F.col("k") >= F.col("look_back")) & ~F.col("ahead")))
    model_err = F.col("predicted_quarter") - F.col("rolling_quarter").cast("double")
    naive_err = (F.col("rolling_quarter") - F.col("_prev")).cast("double")
    return scored.groupBy("company").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(model_err * model_err)).alias("model_rmse"),
        F.sqrt(F.avg(naive_err * naive_err)).alias("naive_rmse"))

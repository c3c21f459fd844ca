"""Alignment of the weekly forecast on a small hand-built history."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quartercast import schemas
from quartercast.plans import forecast


def test_twelve_history_rows_with_look_back_five(spark):
    e0 = dt.date(2020, 1, 1)
    rows = []
    # 25 weekly windows give 12 history rows (the first 13 have no prior window).
    for i in range(25):
        end = e0 + dt.timedelta(days=7 * i)
        rows.append(("c.com", Decimal(100 + i), end - dt.timedelta(days=91), end))
    store = spark.createDataFrame(rows, schemas.WINDOWS)
    ledger = spark.createDataFrame([("v", 0, "c.com", 5, 50, 10, 1.0, 1.0)], schemas.TRIAL_LEDGER)
    # Constant weights: zero kernel, bias 1 on the cell rows, dense 2, dense bias 0.1.
    weights = {"kernel": [[0.0] * 5 for _ in range(12)],
               "bias": [1.0 if 4 <= r < 8 else 0.0 for r in range(12)],
               "dense": [2.0] * 4, "dense_bias": 0.1}
    models = spark.createDataFrame([("v", "c.com", 5, 50, 10, weights)], schemas.MODEL_WEIGHTS)
    out = forecast.weekly_forecast(store, ledger, models, "v").collect()
    assert len(out) == 13
    assert [r.predicted_quarter for r in out[:5]] == [0.0] * 5
    # History totals 113..124 scale with lo 113 and span 11.
    assert all(abs(r.predicted_quarter - (1.553598 * 11 + 113)) < 1e-4 for r in out[5:])
    last = out[-1]
    assert last.rolling_quarter is None and last.prior_quarter is None and last.qoq_change is None
    assert last.window_end == out[-2].window_end + dt.timedelta(days=7)


def test_company_without_model_gets_zeros_and_no_extra_row(spark):
    e0 = dt.date(2020, 1, 1)
    rows = [("a.com", Decimal(10 + i), e0 + dt.timedelta(days=7 * i - 91),
             e0 + dt.timedelta(days=7 * i)) for i in range(30)]
    store = spark.createDataFrame(rows, schemas.WINDOWS)
    ledger = spark.createDataFrame([], schemas.TRIAL_LEDGER)
    models = spark.createDataFrame([], schemas.MODEL_WEIGHTS)
    out = forecast.weekly_forecast(store, ledger, models, "v")
    assert out.count() == 30 - 13
    assert out.where(F.col("predicted_quarter") != 0).count() == 0

"""Walk-forward backtest on small series, against a plain version in Python."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from quartercast import schemas
from quartercast.operators.backtest import backtest_samples, walk_forward_backtest

FIRST = dt.date(2022, 1, 5)
VALUES = [100, 110, 130, 120, 150, 160, 140, None, 170, 180, 200, 190, 210, 230, 220, 240]
# The last two share a day, so both forecast to the end.
VERSIONS = [("a", dt.datetime(2022, 2, 9, 6)), ("b", dt.datetime(2022, 3, 30, 23)), ("c", dt.datetime(2022, 3, 30, 1)),
            ("early", dt.datetime(2021, 1, 1))]


def _store(spark, values, company="x.com"):
    rows = [(company, None if v is None else Decimal(v), FIRST + dt.timedelta(7 * i - 91), FIRST + dt.timedelta(7 * i))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows + rows[:2], schemas.WINDOWS)


def _versions(spark):
    return spark.createDataFrame(VERSIONS, schemas.MODEL_VERSIONS)


def test_samples_use_only_what_was_known(spark):
    look_back, expected = 2, set()
    days = sorted({at.date() for _, at in VERSIONS})
    ends = [FIRST + dt.timedelta(7 * i) for i in range(len(VALUES))]
    for version, at in VERSIONS:
        until = min((d for d in days if d > at.date()), default=dt.date.max)
        known = [v for v, end in zip(VALUES, ends) if end <= at.date() and v is not None]
        for i in range(look_back, len(VALUES)):
            if known and ends[i] <= max(until, at.date()) and None not in VALUES[i - look_back:i + 1]:
                low, span = min(known), max(known) - min(known)
                scaled = tuple(round((v - low) / span, 9) for v in VALUES[i - look_back:i + 1])
                expected.add((version, "train" if ends[i] <= at.date() else "test", i, *scaled))
    got = backtest_samples(_store(spark, VALUES), _versions(spark), look_back).collect()
    assert {(r.version, r.part, r["sample"], *(round(v, 9) for v in [*r.features, r.label])) for r in got} == expected
    assert len(got) == len(expected)


def test_errors_of_past_forecasts(spark):
    store = _store(spark, VALUES).union(_store(spark, [5, 5], "short.com"))
    rows = {r.version: r for r in walk_forward_backtest(store, _versions(spark), look_back=2, epochs=3).collect()}
    assert set(rows) == {"a", "b", "c"}
    assert (rows["a"].n_forecasts, rows["b"].n_forecasts) == (4, 3)
    # Version a forecasts 140, 200, 190 and 210; b forecasts 230, 220 and 240.
    assert rows["a"].naive_rmse == pytest.approx(np.sqrt(np.mean(np.square([20, 20, 10, 20]))))
    assert rows["b"].naive_rmse == rows["c"].naive_rmse == pytest.approx(np.sqrt(np.mean(np.square([20, 10, 20]))))
    again = {r.version: r for r in walk_forward_backtest(store, _versions(spark), look_back=2, epochs=3).collect()}
    assert again == rows
    assert walk_forward_backtest(store.limit(0), _versions(spark)).count() == 0

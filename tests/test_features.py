"""Split, scaling, sample frames and the week-ahead row."""

import datetime as dt
from decimal import Decimal

from quartercast import schemas
from quartercast.operators import features, windows

E0 = dt.date(2010, 9, 1)


def store_of(spark, company, values):
    rows = []
    for i, v in enumerate(values):
        e = E0 + dt.timedelta(days=7 * i)
        rows.append((company, None if v is None else Decimal(v), e - dt.timedelta(days=91), e))
    return spark.createDataFrame(rows, schemas.WINDOWS)


def test_split_sizes(spark):
    store = store_of(spark, "c", range(344))
    parts = [r.part for r in features.chronological_split(store).orderBy("position").collect()]
    assert parts.count("train") == 230 and parts.count("test") == 114
    assert parts[229] == "train" and parts[230] == "test"


def test_minmax_scale_and_inverse(spark):
    a = store_of(spark, "a", [10, 20, 40])
    b = store_of(spark, "b", [5, 5])
    rows = features.minmax_scale(a.unionByName(b)).orderBy("company", "window_end").collect()
    assert [r.scaled for r in rows] == [0.0, 1 / 3, 1.0, 0.0, 0.0]
    for r in rows:
        assert abs(r.scaled * r.span + r.lo - float(r.rolling_quarter)) < 1e-9


def test_training_frames_drop_last(spark):
    # 9 values: 6 train (1..6) and 3 test.
    store = store_of(spark, "c", [1, 2, 3, 4, 5, 6, 7, 8, 9])
    lo, span = 1.0, 8.0
    got = features.training_frames(store, 2).where("part = 'train'").orderBy("sample").collect()
    assert [[x * span + lo for x in r.features] for r in got] == [[1, 2], [2, 3], [3, 4]]
    assert [r.label * span + lo for r in got] == [3, 4, 5]
    keep = features.training_frames(store, 2, drop_last=False).where("part = 'train'").count()
    assert keep == 4


def test_frames_skip_series_with_null(spark):
    store = store_of(spark, "c", [1, 2, None, 4, 5, 6, 7, 8, 9, 10])
    assert features.training_frames(store, 2).count() == 0


def test_scoring_frames_and_future_row(spark):
    store = store_of(spark, "c", range(1, 13 + 6 + 1))
    history = windows.quarter_history(store)
    assert history.count() == 6
    assert features.scorable_series(history).count() == 0
    store = store_of(spark, "c", range(1, 13 + 12 + 1))
    history = windows.quarter_history(store)
    frames = features.scoring_frames(history, 5).orderBy("frame").collect()
    assert len(frames) == 12 - 5 + 1
    last_end = max(r.window_end for r in history.collect())
    assert frames[-1].target_end == last_end + dt.timedelta(days=7)
    extended = features.append_future_row(history)
    assert extended.count() == 13


def test_naive_baseline(spark):
    store = store_of(spark, "c", [1, 2, 4, 8, 16, 32])
    row = features.naive_baseline_rmse(store).collect()[0]
    # 6 rows: 4 train, test positions 4 and 5 are forecast by 8 and 16.
    assert row.n_test == 2
    assert abs(row.naive_test_rmse - ((8 ** 2 + 16 ** 2) / 2) ** 0.5) < 1e-9


def history_of(spark, company, n):
    rows = []
    for i in range(n):
        e = E0 + dt.timedelta(days=7 * i)
        rows.append((company, e - dt.timedelta(days=91), e, Decimal(i + 1), Decimal(1), 0.0))
    return spark.createDataFrame(
        rows, "company string, window_start date, window_end date, rolling_quarter decimal(38,2), "
              "prior_quarter decimal(38,2), qoq_change double")


def test_scorable_needs_more_than_ten_rows(spark):
    hist = history_of(spark, "ten", 10).unionByName(history_of(spark, "eleven", 11))
    assert [r.company for r in features.scorable_series(hist).collect()] == ["eleven"]


def test_scoring_frames_one_to_six(spark):
    series = features.history_series(history_of(spark, "c", 6))
    windows_ = features.scoring_windows(series, 2, min_rows=0)
    frames = features.frames_for(windows_, 2).orderBy("frame").collect()
    assert [[round(x * 5 + 1) for x in r.features] for r in frames] == [
        [1, 2], [2, 3], [3, 4], [4, 5], [5, 6]]
    assert frames[-1].target_end == E0 + dt.timedelta(days=7 * 6)

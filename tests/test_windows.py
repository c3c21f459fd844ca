"""Window bounds, grid, gating and the quarter-over-quarter pairing."""

import datetime as dt
from decimal import Decimal

from quartercast import schemas
from quartercast.operators import windows

ANCHOR = dt.date(2021, 1, 6)
AS_OF = dt.date(2021, 10, 13)


def one_company(spark):
    days = [(dt.date(2021, 1, 6), 1), (dt.date(2021, 1, 7), 10), (dt.date(2021, 4, 6), 100),
            (dt.date(2021, 4, 7), 1000), (dt.date(2021, 4, 8), 10000)]
    return spark.createDataFrame([("c.com", d, Decimal(v)) for d, v in days],
                                 "company string, day date, sales decimal(38,2)")


def test_bounds_are_strict(spark):
    daily = one_company(spark)
    companies = spark.createDataFrame([("c.com",)], "company string")
    rq = windows.rolling_quarter(daily, companies, ANCHOR, AS_OF)
    got = {r.window_end: r.rolling_quarter for r in rq.collect()}
    assert len(got) == 41
    assert got[dt.date(2021, 1, 6)] == 0
    assert got[dt.date(2021, 1, 13)] == 11
    assert got[dt.date(2021, 4, 7)] == 110
    assert got[dt.date(2021, 4, 14)] == 11100
    assert got[dt.date(2021, 7, 7)] == 10000
    assert got[dt.date(2021, 7, 14)] == 0

    hist = {r.window_end: r for r in windows.quarter_pairs(rq).collect()}
    assert len(hist) == 28
    assert hist[dt.date(2021, 4, 7)].qoq_change == 1.0
    assert round(hist[dt.date(2021, 4, 14)].qoq_change, 6) == 0.998020
    assert round(hist[dt.date(2021, 7, 7)].qoq_change, 6) == 0.978239
    assert hist[dt.date(2021, 7, 14)].qoq_change == -1.0
    assert hist[dt.date(2021, 10, 13)].qoq_change is None


def test_totals_match_brute_force_on_arbitrary_windows(spark):
    import random
    rng = random.Random(3)
    days = sorted({dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(400)) for _ in range(150)})
    vals = {d: Decimal(rng.randrange(1, 1000)) for d in days}
    daily = spark.createDataFrame([("a", d, v) for d, v in vals.items()] + [("a", None, Decimal(5))],
                                  "company string, day date, sales decimal(38,2)")
    wins = []
    for _ in range(60):
        s = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(-30, 420))
        wins.append(("a", s, s + dt.timedelta(days=rng.randrange(-3, 120))))
    wins.append(("b", dt.date(2020, 1, 1), dt.date(2020, 6, 1)))
    wdf = spark.createDataFrame(list(set(wins)), "company string, window_start date, window_end date")
    got = {(r.company, r.window_start, r.window_end): r.total
           for r in windows.window_totals(daily, wdf).collect()}
    for c, s, e in set(wins):
        want = sum((v for d, v in vals.items() if c == "a" and s < d < e), Decimal(0))
        assert got[(c, s, e)] == want


def test_spine_is_empty_before_anchor(spark):
    assert windows.weekly_spine(spark, ANCHOR, dt.date(2020, 1, 1)).count() == 0
    assert windows.weekly_spine(spark, ANCHOR, ANCHOR).count() == 1


def grid_of(spark, n):
    ends = [ANCHOR + dt.timedelta(days=7 * i) for i in range(n)]
    return spark.createDataFrame([("c", e - dt.timedelta(days=91), e) for e in ends],
                                 "company string, window_start date, window_end date")


def test_gate_needs_more_than_min_pending(spark):
    assert windows.pending_gate(grid_of(spark, 10), 10).count() == 0
    assert windows.pending_gate(grid_of(spark, 11), 10).count() == 11
    assert windows.pending_gate(grid_of(spark, 1), 0).count() == 1


def test_pending_treats_stored_null_as_missing(spark):
    grid = grid_of(spark, 3)
    g = grid.collect()
    store = spark.createDataFrame([
        ("c", Decimal(1), g[0].window_start, g[0].window_end),
        ("c", None, g[1].window_start, g[1].window_end),
        ("other", Decimal(1), g[2].window_start, g[2].window_end)], schemas.WINDOWS)
    got = sorted(r.window_end for r in windows.pending_windows(grid, store).collect())
    assert got == [g[1].window_end, g[2].window_end]


def test_conflicting_totals_multiply_history_rows(spark):
    e0 = dt.date(2021, 1, 6)
    e1 = e0 + dt.timedelta(days=91)
    store = spark.createDataFrame([
        ("c", Decimal(1), e0 - dt.timedelta(days=91), e0),
        ("c", Decimal(2), e0 - dt.timedelta(days=91), e0),
        ("c", Decimal(3), e0, e1), ("c", Decimal(3), e0, e1),
        ("c", None, e0, e1)], schemas.WINDOWS)
    hist = windows.quarter_history(store).collect()
    assert len(hist) == 4
    assert sum(1 for r in hist if r.qoq_change is None) == 2
    conflicts = windows.store_conflicts(store).collect()
    assert sorted((r.window_end, r.n_values) for r in conflicts) == [(e0, 2), (e1, 2)]

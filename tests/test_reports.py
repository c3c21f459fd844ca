"""Reports on the stored windows and on the sources, on small tables worked out by hand."""

import datetime as dt
from decimal import Decimal

from quartercast.operators import quality, windows

WINDOW = "company string, rolling_quarter decimal(38,2), window_start date, window_end date"


def _window(company, total, end):
    end = dt.date.fromisoformat(end)
    return company, None if total is None else Decimal(total), end - dt.timedelta(days=91), end


def test_stale_windows_differ_from_current_sales(spark):
    daily = spark.createDataFrame(
        [("c.com", dt.date(2021, 1, 7), Decimal(10)), ("c.com", dt.date(2021, 2, 1), Decimal(5))],
        "company string, day date, sales decimal(38,2)")
    store = spark.createDataFrame([
        _window("c.com", 15, "2021-04-07"),  # right: both days lie within
        _window("c.com", 7, "2021-04-14"), _window("c.com", 7, "2021-04-14"),  # the first day has left
        _window("c.com", None, "2021-04-21"), _window("c.com", 3, "2021-09-01")], WINDOW)
    got = {(str(r.window_end), r.stored, r.recomputed, r.difference) for r in windows.stale_windows(daily, store).collect()}
    assert got == {("2021-04-14", 7, 5, -2), ("2021-04-21", None, 5, None), ("2021-09-01", 3, 0, -3)}
    assert windows.stale_windows(daily, store).count() == 3


def test_coverage_counts_each_window_with_a_total_once(spark):
    eligible = spark.createDataFrame([("a.com",), ("b.com",)], "company string")
    store = spark.createDataFrame([
        _window("b.com", 1, "2021-04-07"), _window("b.com", 1, "2021-04-07"), _window("b.com", 0, "2021-04-14"),
        _window("b.com", None, "2021-04-21"), _window("z.com", None, "2021-04-07")], WINDOW)
    got = sorted(map(tuple, windows.store_coverage(eligible, store).collect()))
    assert got == [("a.com", "eligible_only", 0), ("b.com", "both", 2), ("z.com", "stored_only", 0)]


def test_merged_windows_keep_conflicts_but_no_repeats(spark):
    stored = spark.createDataFrame([_window("a.com", 1, "2021-04-07"), _window("a.com", None, "2021-04-14")], WINDOW)
    fresh = spark.createDataFrame([_window("a.com", 1, "2021-04-07"), _window("a.com", None, "2021-04-14"),
                                   _window("a.com", 2, "2021-04-07")], WINDOW)
    got = [(r.rolling_quarter, str(r.window_end)) for r in windows.merge_windows(stored, fresh).collect()]
    assert sorted(got, key=str) == [(Decimal("1.00"), "2021-04-07"), (Decimal("2.00"), "2021-04-07"), (None, "2021-04-14")]


def test_alarms_rank_the_latest_quarter_only(spark):
    day, before = dt.date(2021, 7, 7), dt.date(2021, 6, 30)
    rows = [("a.com", before, 1, 100, -0.99), ("a.com", day, 90, 100, -0.1),  # the deep fall is an older one
            ("b.com", day, 50, 100, -0.5), ("b.com", day, 80, 100, -0.2),  # stored twice: the lower change counts
            ("d.com", day, 5, 10, -0.5), ("c.com", before, 7, 10, -0.3), ("e.com", day, 5, 0, None)]
    history = spark.createDataFrame(
        [(c, d, Decimal(q), Decimal(p), x) for c, d, q, p, x in rows],
        "company string, window_end date, rolling_quarter decimal(38,2), prior_quarter decimal(38,2), qoq_change double")
    got = [(r["rank"], r.company, r.qoq_change) for r in windows.decline_alarms(history, 3).orderBy("rank").collect()]
    assert got == [(1, "b.com", -0.5), (2, "d.com", -0.5), (3, "c.com", -0.3)]


def test_source_checks(spark):
    day = dt.datetime(2021, 1, 7)
    lines = spark.createDataFrame(
        [(1, 10, Decimal(5)), (1, 10, Decimal(5)), (2, 10, Decimal(-1)), (3, 99, Decimal(2)), (4, None, None)],
        "sale_line_id long, order_key long, final_price decimal(18,2)")
    orders = spark.createDataFrame(
        [(10, day, "a.com", 1), (11, None, None, 7), (12, day, "b.com", None)],
        "order_key long, delivered_on timestamp, customer_email_domain string, billing_account_id long")
    accounts = spark.createDataFrame([(1, "x@a.com"), (2, None), (3, "by post"), (4, "")], "id long, invoice_email string")
    industries = spark.createDataFrame([("A.com", "Retail"), ("a.com", "Energy"), ("b.com", None)],
                                       "domain string, industry string")
    report = quality.source_quality_report(lines, orders, accounts, industries)
    assert {r["check"]: r["rows"] for r in report.collect()} == {
        "lines_total": 5, "lines_repeated": 1, "lines_not_positive": 2, "lines_without_order": 2,
        "orders_without_day": 1, "orders_without_domain": 1, "orders_without_account": 2,
        "accounts_without_email": 1, "accounts_email_without_at": 2, "industry_rows_repeated": 2}
    assert sorted(r.sale_line_id for r in quality.orphan_lines(lines, orders).collect()) == [3, 4]
    assert [tuple(r) for r in quality.duplicate_industry_domains(industries).collect()] == [("a.com", 2, ["Energy", "Retail"])]

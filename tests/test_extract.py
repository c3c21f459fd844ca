"""Daily sales extraction on a small hand-built case, including odd rows."""

import datetime as dt
from decimal import Decimal

from quartercast import schemas
from quartercast.operators import extract


def ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h)


def sources(spark):
    D = Decimal
    # Made-up sale lines: order 1 has a refund and a zero price; order 9 does not exist.
    sales = spark.createDataFrame([
        (1, 1, 1, "A", 1, D("10"), ts(2021, 1, 8)), (2, 1, 2, "A", 1, D("-4"), ts(2021, 1, 8)),
        (3, 1, 3, "A", 1, D("0"), ts(2021, 1, 8)), (4, 2, 1, "A", 1, D("5"), ts(2021, 1, 8)),
        (5, 3, 1, "A", 1, D("7"), ts(2021, 1, 9)), (6, 4, 1, "A", 1, D("1"), ts(2021, 1, 9)),
        (7, 5, 1, "A", 1, D("2"), ts(2021, 1, 9)), (8, 6, 1, "A", 1, D("3"), ts(2021, 1, 10)),
        (9, 7, 1, "A", 1, D("4"), ts(2021, 1, 10)), (10, 8, 1, "A", 1, D("6"), ts(2021, 1, 10)),
        (11, 9, 1, "A", 1, D("100"), ts(2021, 1, 10)), (12, 2, 2, "A", 1, None, ts(2021, 1, 8)),
    ], schemas.PRODUCT_SALES)
    orders = spark.createDataFrame([
        (1, ts(2021, 1, 7, 9), ts(2021, 1, 1), "Acme.com", None, None),
        (2, ts(2021, 1, 7, 17), ts(2021, 1, 1), "other.com", 10, None),
        (3, ts(2021, 1, 8), ts(2021, 1, 1), "Dup.com", 11, None),
        (4, ts(2021, 1, 8), ts(2021, 1, 1), "x.com", 12, None),
        (5, ts(2021, 1, 8), ts(2021, 1, 1), "x.com", 13, None),
        (6, ts(2021, 1, 9), ts(2021, 1, 1), "Beta.com", 99, None),
        (7, None, ts(2021, 1, 1), "acme.com", None, None),
        (8, ts(2021, 1, 9), ts(2021, 1, 1), None, None, 5),
    ], schemas.ORDER_HEADERS)
    # Made-up invoice emails, one with two '@', one empty and one without '@'.
    billing = spark.createDataFrame([
        (10, "a@b@ACME.com", ts(2020, 1, 1)), (11, None, ts(2020, 1, 1)),
        (12, "", ts(2020, 1, 1)), (13, "NoAt", ts(2020, 1, 1)),
    ], schemas.BILLING_ACCOUNTS)
    industry = spark.createDataFrame([("dup.com", "Broadcasting"), ("DUP.com", "Media & Internet")],
                                     schemas.DOMAIN_INDUSTRY)
    return sales, orders, billing, industry


def test_daily_sales_fallbacks_and_null_groups(spark):
    sales, orders, billing, industry = sources(spark)
    got = {(r.company, r.day): r.sales
           for r in extract.daily_sales(sales, orders, billing, industry).collect()}
    assert got == {
        ("acme.com", dt.date(2021, 1, 7)): Decimal("15.00"),
        ("dup.com", dt.date(2021, 1, 8)): Decimal("14.00"),
        ("", dt.date(2021, 1, 8)): Decimal("1.00"),
        ("noat", dt.date(2021, 1, 8)): Decimal("2.00"),
        ("beta.com", dt.date(2021, 1, 9)): Decimal("3.00"),
        ("acme.com", None): Decimal("4.00"),
        (None, dt.date(2021, 1, 9)): Decimal("6.00"),
    }


def test_industry_filter_keeps_mapped_orders_only(spark):
    sales, orders, billing, industry = sources(spark)
    rows = extract.daily_sales(sales, orders, billing, industry, ["Broadcasting"]).collect()
    assert [(r.company, r.sales) for r in rows] == [("dup.com", Decimal("7.00"))]


def test_no_industry_join(spark):
    sales, orders, billing, _ = sources(spark)
    rows = extract.daily_sales(sales, orders, billing, None).where("company = 'dup.com'").collect()
    assert rows[0].sales == Decimal("7.00")


def test_active_days_counts_null_day_and_drops_null_company(spark):
    sales, orders, billing, industry = sources(spark)
    daily = extract.daily_sales(sales, orders, billing, industry)
    got = {r.company: r.active_days for r in extract.active_days(daily).collect()}
    assert got["acme.com"] == 2
    assert None not in got


def test_eligibility_is_strict_and_ignores_absent_exclusions(spark):
    rows = [("a.com", dt.date(2020, 1, 1) + dt.timedelta(days=i), Decimal("1")) for i in range(701)]
    rows += [("b.com", dt.date(2020, 1, 1) + dt.timedelta(days=i), Decimal("1")) for i in range(700)]
    rows += [("gmail.com", dt.date(2020, 1, 1) + dt.timedelta(days=i), Decimal("1")) for i in range(800)]
    daily = spark.createDataFrame(rows, "company string, day date, sales decimal(38,2)")
    got = [r.company for r in extract.eligible_companies(daily, 700).collect()]
    assert got == ["a.com"]


def test_approx_active_days_within_five_percent(spark, data_root):
    from quartercast.sources.tables import read_sources
    s = read_sources(spark, f"{data_root}/sf0.01")
    exact = {r.company: r.active_days for r in extract.active_days(
        extract.daily_sales(s.product_sales, s.order_headers, s.billing_accounts,
                            s.domain_industry)).collect()}
    approx = {r.company: r.estimated_active_days for r in extract.approx_active_days(
        s.product_sales, s.order_headers, s.billing_accounts).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_hot_key_join_equals_plain_join(spark):
    from quartercast.operators.joins import hot_keys, join_splitting_hot_keys
    # One key holds a third of the rows; NULL keys and unmatched keys are included.
    big = spark.createDataFrame(
        [(i, 7 if i % 3 == 0 else (None if i % 11 == 0 else i % 50)) for i in range(3000)],
        "row long, k long")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(0, 40)], "k long, v string")
    assert [r.k for r in hot_keys(big, "k", 0.1).collect()] == [7]
    for how in ("left", "inner"):
        want = sorted(map(tuple, big.join(small, "k", how).select("row", "k", "v").collect()),
                      key=str)
        got = sorted(map(tuple, join_splitting_hot_keys(big, small, "k", how, 0.1)
                         .select("row", "k", "v").collect()), key=str)
        assert got == want


def test_dimension_join_takes_both_paths(spark):
    from quartercast.operators.joins import join_dimension
    big = spark.createDataFrame([(i, i % 3) for i in range(300)], "row long, k long")
    small = spark.createDataFrame([(0, "a"), (1, "b")], "k long, v string")
    want = sorted(map(tuple, big.join(small, "k", "left").collect()), key=str)
    for bound in (10, 1):
        got = sorted(map(tuple, join_dimension(big, small, "k", "left", bound, 0.1)
                         .select(*big.join(small, "k", "left").columns).collect()), key=str)
        assert got == want


def test_invoice_domain_rule_matches_plain_python(spark):
    import random
    from pyspark.sql import functions as F
    from quartercast.functions.columns import invoice_domain
    rng = random.Random(9)
    parts = ["", " ", "Acme", "acme.example", "X.TEST ", "a@b", "@", "@@", "sub.Dom.example"]
    rows = []
    for i in range(400):
        # Made-up invoice emails and order domains, including malformed ones.
        email = None if rng.random() < 0.2 else "".join(rng.choice(parts) for _ in range(rng.randrange(0, 4)))
        domain = None if rng.random() < 0.2 else rng.choice(parts)
        rows.append((i, email, domain))
    df = spark.createDataFrame(rows, "i int, email string, domain string")
    got = {r.i: r.company for r in df.select(
        "i", invoice_domain(F.col("email"), F.col("domain")).alias("company")).collect()}

    def rule(email, domain):
        if email is not None:
            return email.rsplit("@", 1)[-1].lower()
        return None if domain is None else domain.lower()

    assert got == {i: rule(e, d) for i, e, d in rows}


def test_quarter_change_by_product_on_hand_worked_rows(spark):
    day = lambda d: dt.datetime.combine(d, dt.time(9))
    end = dt.date(2022, 9, 14)
    orders = [(1, day(end - dt.timedelta(1)), "A.example", None), (2, day(end), "a.example", None),
              (3, day(end - dt.timedelta(91)), "a.example", None), (4, day(end - dt.timedelta(92)), "a.example", None),
              (5, day(end - dt.timedelta(182)), "a.example", None), (6, day(end - dt.timedelta(5)), "b.example", None)]
    orders = spark.createDataFrame([(*o, None) for o in orders], "order_key long, delivered_on timestamp, "
                                   "customer_email_domain string, billing_account_id long, contract_id long")
    sales = spark.createDataFrame(
        [(k, "P", Decimal("10.00")) for k in range(1, 7)] + [(1, "Q", Decimal("2.50")), (1, "Q", Decimal("-9.00"))],
        "order_key long, product_code string, final_price decimal(18,2)")
    accounts = spark.createDataFrame([], "id long, invoice_email string, created_at timestamp")
    industry = spark.createDataFrame([("B.example", "x"), ("b.example", "y")], "domain string, industry string")
    got = extract.quarter_change_by_product(sales, orders, accounts, industry, dt.date(2022, 9, 18))
    assert sorted((r.company, r.product_code, r.window_end, float(r.rolling_quarter), float(r.prior_quarter), float(r.change))
                  for r in got.collect()) == [
        ("a.example", "P", end, 10.0, 10.0, 0.0), ("a.example", "Q", end, 2.5, 0.0, 2.5),
        ("b.example", "P", end, 20.0, 0.0, 20.0)]

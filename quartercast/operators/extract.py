"""Daily sales per company from the warehouse tables, and which companies to model.

A company is the domain an order is credited to (see ``order_companies``). Only
positive line prices count: refunds, zero and NULL prices are dropped before
summing, not netted.

Plan shape at scale: sale lines are summed per order before any join (a
map-side partial aggregate that shrinks the largest table about four-fold),
then joined once to the order table on its unique key. Billing accounts and the
industry map are dimension tables joined to orders only
(``joins.join_dimension``): a dimension whose row count is within a fixed bound
is broadcast, so the orders are not shuffled for it at all; a larger one is
joined by shuffle, except that keys holding more than 1% of the orders (shared
reseller accounts, one very large company) are routed through a broadcast join
of their own, and orders without an account or a domain bypass the shuffle, so
neither a hot key nor NULL keys pile up in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast import config
from quartercast.functions.columns import invoice_domain
from quartercast.operators.joins import join_dimension

# Share of the orders above which one key is joined by broadcast instead of shuffled.
HOT_SHARE = 0.01


def positive_lines(product_sales: DataFrame) -> DataFrame:
    """Sale lines with a price above zero; NULL, zero and negative prices drop out."""
    return product_sales.where(F.col("final_price") > 0)


def sale_lines_with_orders(product_sales: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Positive-priced sale lines joined to their orders; repeated lines stay.

    Lines whose order is missing drop out of the inner join (see
    ``quality.orphan_lines`` for the rows that are set aside).
    """
    lines = positive_lines(product_sales).select("sale_line_id", "order_key", "final_price")
    orders = order_headers.select("order_key", "delivered_on", "customer_email_domain",
                                  "billing_account_id", "contract_id")
    return lines.join(orders, "order_key").select(
        "sale_line_id", "order_key", "final_price", "delivered_on",
        "customer_email_domain", "billing_account_id", "contract_id")


def order_companies(order_headers: DataFrame, billing_accounts: DataFrame,
                    hot_share: float = HOT_SHARE) -> DataFrame:
    """The company each order is credited to: (order_key, company) plus the order columns.

    The billing account's invoice email domain wins; a missing account or a
    NULL email falls back to the order's own domain. The accounts are
    broadcast when their count allows; otherwise accounts shared by more than
    ``hot_share`` of the orders (resellers) are joined by broadcast and the
    rest by a shuffle join.
    """
    orders = order_headers.select("order_key", "delivered_on", "customer_email_domain",
                                  "billing_account_id", "contract_id")
    accounts = billing_accounts.select(F.col("id").alias("billing_account_id"), "invoice_email")
    joined = join_dimension(orders, accounts, "billing_account_id", "left", share=hot_share)
    return joined.select(
        "order_key",
        invoice_domain(F.col("invoice_email"), F.col("customer_email_domain")).alias("company"),
        "delivered_on", "customer_email_domain", "billing_account_id", "contract_id")


def industry_multiplicity(domain_industry: DataFrame,
                          industries: Iterable[str] | None = None) -> DataFrame:
    """Rows of the industry map per lower-cased domain: (domain_key, n_industry_rows).

    The extraction joins the map on the order's domain without taking any
    column from it, so a domain listed k times multiplies that order's sales
    by k. With ``industries`` only rows of those industries count, and orders
    whose domain has none are dropped.
    """
    rows = domain_industry
    if industries is not None:
        rows = rows.where(F.col("industry").isin(list(industries)))
    return rows.groupBy(F.lower("domain").alias("domain_key")).agg(
        F.count(F.lit(1)).alias("n_industry_rows"))


def with_industry_rows(orders: DataFrame, domain_industry: DataFrame,
                       industries: Iterable[str] | None = None,
                       hot_share: float = HOT_SHARE) -> DataFrame:
    """Add ``n_industry_rows``: industry-map rows matching each order's ``domain_key``.

    Without ``industries`` an unmatched order counts once; with them, it is
    dropped. The per-domain counts are broadcast when their count allows;
    otherwise domains holding more than ``hot_share`` of the orders are joined
    by broadcast and the rest by a shuffle join.
    """
    mult = industry_multiplicity(domain_industry, industries)
    how = "left" if industries is None else "inner"
    joined = join_dimension(orders, mult, "domain_key", how, share=hot_share)
    return joined.withColumn("n_industry_rows", F.coalesce(F.col("n_industry_rows"), F.lit(1)))


def daily_sales(product_sales: DataFrame, order_headers: DataFrame,
                billing_accounts: DataFrame, domain_industry: DataFrame | None,
                industries: Iterable[str] | None = None, by_contract: bool = False) -> DataFrame:
    """Sum of positive line prices per company and delivery day.

    Columns (company, day, sales decimal(38,2)). NULL company and NULL day
    (an undelivered order) each form their own group. ``domain_industry=None``
    skips the industry join altogether; ``industries`` keeps only sales of
    orders whose own domain is mapped to one of them. ``by_contract`` adds
    ``is_contract`` (1 for orders placed under a contract, else 0) as a
    further grouping key after the day.
    """
    per_order = (positive_lines(product_sales)
                 .groupBy("order_key")
                 .agg(F.sum("final_price").alias("order_sales")))
    keys = ["company", "day", *(["is_contract"] if by_contract else [])]
    orders = order_companies(order_headers, billing_accounts).select(
        "order_key", "company", F.to_date("delivered_on").alias("day"),
        F.col("contract_id").isNotNull().cast("int").alias("is_contract"),
        F.lower("customer_email_domain").alias("domain_key"))
    if domain_industry is not None:
        orders = with_industry_rows(orders, domain_industry, industries)
    else:
        orders = orders.withColumn("n_industry_rows", F.lit(1))
    joined = per_order.join(orders, "order_key")
    return (joined.groupBy(*keys)
            .agg(F.sum(F.col("order_sales") * F.col("n_industry_rows")).cast("decimal(38,2)")
                 .alias("sales")))


def active_days(daily: DataFrame) -> DataFrame:
    """Days with sales per company (NULL company dropped; a NULL day counts once)."""
    return (daily.where(F.col("company").isNotNull())
            .groupBy("company").agg(F.count(F.lit(1)).alias("active_days")))


def eligible_companies(daily: DataFrame, min_obs: int = config.MIN_OBS,
                       excluded: Iterable[str] = config.EXCLUDED_DOMAINS) -> DataFrame:
    """Companies with strictly more than ``min_obs`` active days, public mail domains removed.

    Excluded domains are compared as exact text; an excluded domain that is not
    present is ignored.
    """
    counts = active_days(daily).where(F.col("active_days") > min_obs)
    excluded = list(excluded)
    if excluded:
        counts = counts.where(~F.col("company").isin(excluded))
    return counts


def approx_active_days(product_sales: DataFrame, order_headers: DataFrame,
                       billing_accounts: DataFrame) -> DataFrame:
    """Active days per company without summing any price.

    Counts the distinct (company, day) pairs of orders with a positive line: two
    narrow hash aggregates, and exact, while a sketch errs by several percent on a
    company with a few dozen days. A NULL day counts as one day, as in ``active_days``.
    """
    orders_with_sales = positive_lines(product_sales).select("order_key").distinct()
    orders = order_companies(order_headers, billing_accounts).where(
        F.col("company").isNotNull()).select("order_key", "company", F.to_date("delivered_on").alias("day"))
    return (orders_with_sales.join(orders, "order_key").select("company", "day").distinct()
            .groupBy("company").agg(F.count(F.lit(1)).cast("double").alias("estimated_active_days")))


def quarter_change_by_product(product_sales: DataFrame, order_headers: DataFrame,
                              billing_accounts: DataFrame, domain_industry: DataFrame,
                              as_of: dt.date = config.AS_OF, anchor: dt.date = config.ANCHOR) -> DataFrame:
    """Each company's latest quarter against the one before, by product.

    The quarters are those of the last weekly window up to ``as_of``; both bounds of
    a window are left out, as in the window totals. Columns: company, product_code,
    window_end, rolling_quarter, prior_quarter, change. A product without sales in
    one quarter has 0 there; one without any in both has no row.
    """
    end = as_of - dt.timedelta(days=(as_of - anchor).days % config.STEP_DAYS)
    middle, start = (end - dt.timedelta(days=n * config.WIDTH_DAYS) for n in (1, 2))
    orders = (order_companies(order_headers, billing_accounts).where(F.col("company").isNotNull())
              .select("order_key", "company", F.to_date("delivered_on").alias("day"),
                      F.lower("customer_email_domain").alias("domain_key"))
              .where((F.col("day") > F.lit(start)) & (F.col("day") < F.lit(end)) & (F.col("day") != F.lit(middle))))
    per_order = (positive_lines(product_sales).groupBy("order_key", "product_code")
                 .agg(F.sum("final_price").alias("sales")))
    amount = F.col("sales") * F.col("n_industry_rows")
    total = lambda latest: F.coalesce(F.sum(F.when((F.col("day") > F.lit(middle)) == latest, amount)),
                                      F.lit(0)).cast("decimal(38,2)")
    return (per_order.join(with_industry_rows(orders, domain_industry), "order_key")
            .groupBy("company", "product_code")
            .agg(total(F.lit(True)).alias("rolling_quarter"), total(F.lit(False)).alias("prior_quarter"))
            .select("company", "product_code", F.lit(end).alias("window_end"), "rolling_quarter", "prior_quarter",
                    (F.col("rolling_quarter") - F.col("prior_quarter")).cast("decimal(38,2)").alias("change")))

"""Source validation: rows the sales extraction drops, repeats or resolves by fallback."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checks(counts: DataFrame, **columns: str) -> DataFrame:
    """One (check, rows) row for each column of a one-row DataFrame."""
    pairs = ", ".join(f"'{check}', CAST(coalesce({column}, 0) AS BIGINT)" for check, column in columns.items())
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (check, rows)")


def source_quality_report(product_sales: DataFrame, order_headers: DataFrame,
                          billing_accounts: DataFrame, domain_industry: DataFrame) -> DataFrame:
    """Ten row counts, one per check, each 0 when nothing matches.

    Each table is aggregated once for all checks on it alone. Rows that should
    match another table are counted per key before the anti-join, so a key that
    many rows share is one row there.
    """
    not_positive = F.col("final_price").isNull() | (F.col("final_price") <= 0)
    lines = (product_sales.groupBy(*product_sales.columns).agg(F.count(F.lit(1)).alias("_c"))
             .agg(F.sum("_c").alias("total"), F.sum(F.col("_c") - 1).alias("copies"),
                  F.sum(F.when(not_positive, F.col("_c"))).alias("not_positive")))
    orphans = (product_sales.groupBy("order_key").agg(F.count(F.lit(1)).alias("_c"))
               .join(order_headers.select("order_key"), "order_key", "left_anti").agg(F.sum("_c").alias("n")))
    orders = order_headers.agg(F.count_if(F.col("delivered_on").isNull()).alias("no_day"),
                               F.count_if(F.col("customer_email_domain").isNull()).alias("no_domain"))
    # A NULL account id matches no account either.
    no_account = (order_headers.groupBy("billing_account_id").agg(F.count(F.lit(1)).alias("_c"))
                  .join(billing_accounts.select(F.col("id").alias("billing_account_id")),
                        "billing_account_id", "left_anti").agg(F.sum("_c").alias("n")))
    accounts = billing_accounts.agg(
        F.count_if(F.col("invoice_email").isNull()).alias("no_email"),
        F.count_if(F.instr("invoice_email", "@") == 0).alias("no_at"))
    domains = (domain_industry.groupBy(F.lower("domain").alias("k")).agg(F.count(F.lit(1)).alias("_c"))
               .agg(F.sum(F.when(F.col("_c") > 1, F.col("_c"))).alias("n")))
    return reduce(DataFrame.unionByName, [
        _checks(lines, lines_total="total", lines_repeated="copies", lines_not_positive="not_positive"),
        _checks(orphans, lines_without_order="n"),
        _checks(orders, orders_without_day="no_day", orders_without_domain="no_domain"),
        _checks(no_account, orders_without_account="n"),
        _checks(accounts, accounts_without_email="no_email", accounts_email_without_at="no_at"),
        _checks(domains, industry_rows_repeated="n")])


def orphan_lines(product_sales: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Sale lines whose order is missing, whatever their price, repeats kept."""
    return product_sales.join(order_headers.select("order_key"), "order_key", "left_anti").select(
        *product_sales.columns)


def duplicate_industry_domains(domain_industry: DataFrame) -> DataFrame:
    """Industry-map domains listed more than once ignoring case, with their industries."""
    return (domain_industry.groupBy(F.lower("domain").alias("domain_key"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("industry")).alias("industries"))
            .where(F.col("n_rows") > 1))

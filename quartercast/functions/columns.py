"""Column expressions shared by the operators; all are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def invoice_domain(invoice_email: Column, order_domain: Column) -> Column:
    """The company an order is credited to.

    The text after the last '@' of the billing account's invoice email (the
    whole text when it has no '@', '' for an empty email), or the order's own
    domain when the email is NULL or no account matched. Lower-cased, never
    trimmed.
    """
    email_domain = F.split_part(invoice_email, F.lit("@"), F.lit(-1))
    return F.lower(F.when(invoice_email.isNotNull(), email_domain).otherwise(order_domain))


def relative_change(current: Column, prior: Column) -> Column:
    """(current - prior) / (current + prior) as a double, within [-1, 1].

    The difference and sum are exact decimals; NULL when the sum is 0 or a
    side is NULL.
    """
    num = (current - prior).cast("double")
    den = (current + prior).cast("double")
    return F.when(den != 0, num / den)


def model_label(company: Column, look_back: Column, epochs: Column, batch_size: Column) -> Column:
    """Human-readable model label: first domain label plus the hyperparameters."""
    return F.format_string("%s_lookback%d_epoch%d_batch%d",
                           F.substring_index(company, ".", 1), look_back, epochs, batch_size)

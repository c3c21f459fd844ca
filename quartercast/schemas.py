"""Declared schemas of every source and stored table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)

PRODUCT_SALES = T.StructType([
    T.StructField("sale_line_id", T.LongType()),
    T.StructField("order_key", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("final_price", MONEY),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

ORDER_HEADERS = T.StructType([
    T.StructField("order_key", T.LongType()),
    T.StructField("delivered_on", T.TimestampNTZType()),
    T.StructField("placed_at", T.TimestampNTZType()),
    T.StructField("customer_email_domain", T.StringType()),
    T.StructField("billing_account_id", T.LongType()),
    T.StructField("contract_id", T.LongType()),
])

BILLING_ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("invoice_email", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

DOMAIN_INDUSTRY = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("industry", T.StringType()),
])

WINDOWS = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("rolling_quarter", TOTAL),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
])

TRIAL_LEDGER = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("trial_id", T.LongType()),
    T.StructField("company", T.StringType()),
    T.StructField("look_back", T.IntegerType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("train_rmse", T.DoubleType()),
    T.StructField("test_rmse", T.DoubleType()),
])

WEIGHTS = T.StructType([
    T.StructField("kernel", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
    T.StructField("dense", T.ArrayType(T.DoubleType())),
    T.StructField("dense_bias", T.DoubleType()),
])

MODEL_WEIGHTS = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("look_back", T.IntegerType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("weights", WEIGHTS),
])

MODEL_VERSIONS = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
])

# One finished trial as the search stores it: scores and weights in one row,
# so a trial is either fully stored or not at all. ``inputs_digest`` tells which
# series and seed it was fitted with.
TRIAL_RESULTS = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("trial_id", T.LongType()),
    T.StructField("company", T.StringType()),
    T.StructField("look_back", T.IntegerType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("train_rmse", T.DoubleType()),
    T.StructField("test_rmse", T.DoubleType()),
    T.StructField("weights", WEIGHTS),
    T.StructField("inputs_digest", T.LongType()),
    T.StructField("fitted_at", T.TimestampNTZType()),
])

SOURCE_SCHEMAS = {
    "product_sales": PRODUCT_SALES,
    "order_headers": ORDER_HEADERS,
    "billing_accounts": BILLING_ACCOUNTS,
    "domain_industry": DOMAIN_INDUSTRY,
    "window_store": WINDOWS,
    "trial_ledger": TRIAL_LEDGER,
    "model_weights": MODEL_WEIGHTS,
    "model_versions": MODEL_VERSIONS,
}

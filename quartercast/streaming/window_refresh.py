"""Window totals maintained from a stream of sale lines.

Sale lines arrive as a stream; order headers, billing accounts and the
industry map are static. Each micro-batch joins its positive lines to the
static order companies and updates a running (company, day) sum held in the
stream's state store. Changed days are appended per batch to
``{daily_path}/batch_id=N``; a replayed batch recomputes the same running
totals from the same state, so a repeat only adds identical rows, and the
current daily table is the latest batch's total per day. Window totals are then the batch ``rolling_quarter`` over that
table, so a late line changes every window that contains its day.

The checkpoint location records consumed offsets and the state, so a stopped
stream restarts without losing or recounting lines.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quartercast import config, schemas
from quartercast.operators.extract import (eligible_companies, order_companies,
                                           with_industry_rows)
from quartercast.operators.windows import rolling_quarter
from quartercast.session import materialize


def order_side(order_headers: DataFrame, billing_accounts: DataFrame,
               domain_industry: DataFrame | None, path: str, buckets: int | None = None) -> DataFrame:
    """Per order: company, day and how many industry-map rows its domain matches.

    Written once as a table bucketed by order_key at ``path`` (in the shared
    folder) and read back. Micro-batches then join against stored files with
    a known layout: a small table is broadcast to the batch, and a large one
    is already hash-partitioned by order_key, so each batch shuffles only its
    own lines and never the order table. ``buckets`` defaults to the
    session's shuffle partition count.
    """
    orders = order_companies(order_headers, billing_accounts).select(
        "order_key", "company", F.to_date("delivered_on").alias("day"),
        F.lower("customer_email_domain").alias("domain_key"))
    if domain_industry is not None:
        orders = with_industry_rows(orders, domain_industry)
    else:
        orders = orders.withColumn("n_industry_rows", F.lit(1))
    spark = orders.sparkSession
    n = int(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"quartercast_orders_{uuid.uuid4().hex}"
    (orders.drop("domain_key").write.bucketBy(n, "order_key").sortBy("order_key")
     .option("path", path).saveAsTable(table))
    return spark.table(table)


def daily_updates(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Running daily sales per (company, day) over a stream of sale lines.

    ``orders`` is ``order_side`` output.
    """
    positive = lines.where(F.col("final_price") > 0).select("order_key", "final_price")
    return (positive.join(orders, "order_key")
            .groupBy("company", "day")
            .agg(F.sum(F.col("final_price") * F.col("n_industry_rows")).cast("decimal(38,2)")
                 .alias("sales")))


def start_daily_stream(lines: DataFrame, order_headers: DataFrame, billing_accounts: DataFrame,
                       domain_industry: DataFrame | None, daily_path: str,
                       checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``daily_path`` current; returns the running query.

    The static order side is written next to the checkpoint, under a fresh
    name for each start.
    """
    orders_path = f"{checkpoint_path.rstrip('/')}-orders-{uuid.uuid4().hex}"
    orders = order_side(order_headers, billing_accounts, domain_industry, orders_path)
    updates = daily_updates(lines, orders)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{daily_path}/batch_id={batch_id}")

    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_daily(spark: SparkSession, daily_path: str) -> DataFrame:
    """The latest running total of every (company, day) written by the stream."""
    written = spark.read.parquet(daily_path)
    return (written.groupBy("company", "day")
            .agg(F.max_by("sales", "batch_id").alias("sales")))


def stream_window_totals(spark: SparkSession, daily_path: str, as_of: dt.date = config.AS_OF,
                         min_obs: int = config.MIN_OBS,
                         excluded: Iterable[str] = config.EXCLUDED_DOMAINS,
                         anchor: dt.date = config.ANCHOR) -> DataFrame:
    """Trailing-quarter totals of eligible companies over everything the stream consumed.

    The current daily table is checkpointed once, as eligibility and the
    totals both read it.
    """
    daily = materialize(current_daily(spark, daily_path))
    return rolling_quarter(daily, eligible_companies(daily, min_obs, excluded), anchor, as_of)


def sale_line_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Sale lines as a Parquet file stream, oldest files first."""
    return (spark.readStream.schema(schemas.PRODUCT_SALES)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))

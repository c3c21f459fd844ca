"""The streamed refresh equals the batch totals, also after a restart from its checkpoint."""

import uuid

from pyspark.sql import functions as F

from quartercast.operators import extract, windows
from quartercast.sources.tables import read_sources
from quartercast.streaming import window_refresh


def test_restarted_stream_matches_batch(spark, data_root):
    s = read_sources(spark, f"{data_root}/sf0.001")
    root = spark.sparkContext.getCheckpointDir()
    lines_path = f"{root}/lines-{uuid.uuid4().hex}"
    daily_path = f"{root}/daily-{uuid.uuid4().hex}"
    ckpt = f"{root}/ckpt-{uuid.uuid4().hex}"
    early = F.col("loaded_at") < F.lit("2016-01-01").cast("timestamp_ntz")
    s.product_sales.where(early).coalesce(2).write.parquet(lines_path)

    def run():
        q = window_refresh.start_daily_stream(
            window_refresh.sale_line_stream(spark, lines_path), s.order_headers,
            s.billing_accounts, s.domain_industry, daily_path, ckpt)
        q.awaitTermination()

    run()
    s.product_sales.where(~early).coalesce(2).write.mode("append").parquet(lines_path)
    run()
    got = window_refresh.stream_window_totals(spark, daily_path, min_obs=30)
    daily = extract.daily_sales(s.product_sales, s.order_headers, s.billing_accounts,
                                s.domain_industry)
    want = windows.rolling_quarter(daily, extract.eligible_companies(daily, 30))
    assert want.count() > 0
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

"""Properties: partition-count independence and agreement of the forward pass with its formula."""

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartercast import schemas
from quartercast.functions import lstm
from quartercast.operators import windows


def daily_rows(seed):
    rng = random.Random(seed)
    rows = []
    for company in ("a.com", "b.com", "c.com"):
        for _ in range(200):
            day = dt.date(2011, 1, 1) + dt.timedelta(days=rng.randrange(700))
            rows.append((company, day, Decimal(rng.randrange(1, 10_000)) / 100))
    rows.append((None, dt.date(2011, 5, 5), Decimal(3)))
    rows.append(("a.com", None, Decimal(4)))
    return rows


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_totals_do_not_depend_on_partitioning(spark, parts):
    rows = daily_rows(5)
    schema = "company string, day date, sales decimal(38,2)"
    base = spark.createDataFrame(rows, schema).groupBy("company", "day").sum("sales") \
        .withColumnRenamed("sum(sales)", "sales")
    shuffled = spark.createDataFrame(list(reversed(rows)), schema).repartition(parts) \
        .groupBy("company", "day").sum("sales").withColumnRenamed("sum(sales)", "sales")
    companies = spark.createDataFrame([("a.com",), ("b.com",), ("c.com",)], "company string")
    args = (dt.date(2011, 1, 5), dt.date(2012, 12, 26))
    want = sorted(map(tuple, windows.rolling_quarter(base, companies, *args).collect()))
    got = sorted(map(tuple, windows.rolling_quarter(shuffled, companies, *args).collect()))
    assert got == want
    hist_want = sorted(map(tuple, windows.quarter_pairs(
        windows.rolling_quarter(base, companies, *args)).collect()))
    hist_got = sorted(map(tuple, windows.quarter_pairs(
        windows.rolling_quarter(shuffled, companies, *args).repartition(parts)).collect()))
    assert hist_got == hist_want


@pytest.mark.parametrize("look_back", [5, 15, 25, 30])
def test_spark_forward_pass_matches_the_written_out_formula(spark, look_back):
    rng = np.random.default_rng(look_back)
    rows, expected = [], []
    for _ in range(20):
        kernel = rng.normal(size=(12, look_back))
        bias = rng.normal(size=12) * 0.3
        dense = rng.normal(size=4)
        dense_bias = float(rng.normal())
        x = rng.random(look_back)
        rows.append((x.tolist(), {"kernel": kernel.tolist(), "bias": bias.tolist(),
                                  "dense": dense.tolist(), "dense_bias": dense_bias}))
        a = [sum(kernel[r][k] * x[k] for k in range(look_back)) + bias[r] for r in range(12)]
        gate = lambda v: 1 / (1 + math.exp(-v))
        expected.append(dense_bias + sum(
            dense[u] * gate(a[8 + u]) * math.tanh(gate(a[u]) * math.tanh(a[4 + u])) for u in range(4)))
    df = spark.createDataFrame(
        rows, f"features array<double>, weights {schemas.WEIGHTS.simpleString()}")
    got = [r[0][0] for r in df.select(lstm.forecasts("features", "weights", F.lit(look_back))).collect()]
    assert np.allclose(got, expected, rtol=1e-12, atol=1e-12)


def test_relative_change_bounds_and_nulls(spark):
    from quartercast.functions.columns import relative_change
    rng = random.Random(4)
    values = [None, Decimal(0), Decimal("0.01"), Decimal("123456789.99")]
    rows = [(rng.choice(values) if rng.random() < 0.3 else Decimal(rng.randrange(0, 10**9)) / 100,
             rng.choice(values) if rng.random() < 0.3 else Decimal(rng.randrange(0, 10**9)) / 100)
            for _ in range(500)]
    df = spark.createDataFrame(rows, "cur decimal(38,2), prev decimal(38,2)")
    got = df.select("cur", "prev", relative_change(F.col("cur"), F.col("prev")).alias("q")).collect()
    for r in got:
        if r.cur is None or r.prev is None or r.cur + r.prev == 0:
            assert r.q is None
        else:
            assert -1.0 <= r.q <= 1.0
            assert abs(r.q - float(r.cur - r.prev) / float(r.cur + r.prev)) < 1e-12

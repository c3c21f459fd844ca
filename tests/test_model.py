"""The forecaster: forward pass, gradients, training and the Spark fit and scoring jobs."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartercast import schemas
from quartercast.functions import lstm
from quartercast.operators import features, model, search


def test_forward_pass_constant_case(spark):
    look_back = 3
    weights = {"kernel": [[0.0] * look_back for _ in range(12)],
               "bias": [1.0 if 4 <= r < 8 else 0.0 for r in range(12)],
               "dense": [2.0] * 4, "dense_bias": 0.1}
    df = spark.createDataFrame([([0.3, -1.0, 7.0], weights)],
                               f"series array<double>, weights {schemas.WEIGHTS.simpleString()}")
    (got,) = df.select(lstm.forecasts("series", "weights", F.lit(look_back))).first()[0]
    assert round(got, 6) == 1.553598
    np_got = lstm.forward(np.zeros((12, 3)), np.array(weights["bias"]), np.full(4, 2.0), 0.1,
                          np.array([[0.3, -1.0, 7.0]]))[0]
    assert abs(np_got - got) < 1e-12


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(7, 4))
    y = rng.normal(size=7)
    params = lstm.initial_params(4, rng)
    params[1] = rng.normal(size=12) * 0.1
    params[3] = np.array([0.2])
    _, grads = lstm.loss_and_grads(params, x, y)
    eps = 1e-6
    for p, g in zip(params, grads):
        flat, gflat = p.reshape(-1), g.reshape(-1)
        for i in range(flat.size):
            old = flat[i]
            flat[i] = old + eps
            up, _ = lstm.loss_and_grads(params, x, y)
            flat[i] = old - eps
            down, _ = lstm.loss_and_grads(params, x, y)
            flat[i] = old
            assert abs((up - down) / (2 * eps) - gflat[i]) < 1e-6


def test_a_bias_within_the_kernel_gives_the_same_gradients():
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(3, 7, 4)), rng.normal(size=(3, 7))
    kernel, bias, dense, dense_bias = (rng.normal(size=(3, *shape)) for shape in ((12, 4), (12,), (4,), (1,)))
    # One model's gates are so far from 0 that their exponentials overflow.
    bias[0] *= 5000.0
    loss, (d_kernel, d_bias, *others) = lstm.loss_and_grads([kernel, bias, dense, dense_bias], x, y)
    within = np.concatenate([kernel, bias[..., None]], axis=2)
    ended = np.concatenate([x, np.ones((3, 7, 1))], axis=2)
    loss_2, (d_within, none, *others_2) = lstm.loss_and_grads([within, None, dense, dense_bias], ended, y)
    assert none is None and np.isfinite(loss).all()
    for one, other in zip((loss, d_kernel, d_bias, *others),
                          (loss_2, d_within[..., :-1], d_within[..., -1], *others_2)):
        np.testing.assert_allclose(one, other, rtol=1e-9, atol=1e-12)


def test_training_reduces_loss_and_is_seeded():
    rng = np.random.default_rng(1)
    series = np.sin(np.arange(200) / 8.0) * 0.5 + 0.5
    x = np.stack([series[i:i + 5] for i in range(190)])
    y = series[5:195]
    k0, b0, d0, c0 = lstm.fit(x, y, 0, 10, 3)
    k1, b1, d1, c1 = lstm.fit(x, y, 30, 10, 3)
    before = np.mean((lstm.forward(k0, b0, d0, c0, x) - y) ** 2)
    after = np.mean((lstm.forward(k1, b1, d1, c1, x) - y) ** 2)
    assert after < before / 4
    again = lstm.fit(x, y, 30, 10, 3)
    assert np.array_equal(again[0], k1) and again[3] == c1


def test_models_of_one_shape_take_their_steps_together(monkeypatch):
    rng = np.random.default_rng(2)
    trials = [(rng.normal(size=(n, 3)), rng.normal(size=n), epochs, batch, n)
              for n, epochs, batch in ((25, 4, 10), (31, 4, 10), (7, 3, 10), (40, 2, 10), (31, 3, 30), (25, 0, 10))]
    alone = [lstm.fit(*trial) for trial in trials]
    steps, one_step = [], lstm.loss_and_grads
    monkeypatch.setattr(lstm, "loss_and_grads", lambda *args, **options: (
        steps.append(len(args[1])), one_step(*args, **options))[1])
    together = lstm.fit_many(trials)
    assert all(np.array_equal(a, b) for one, other in zip(alone, together) for a, b in zip(one, other))
    # Four of batch width 10 take 16, 12, 8 and 0 steps; those of width 7 and 30 are on their own.
    assert sorted(steps) == sorted([3] * 8 + [2] * 4 + [1] * 4 + [1] * 3 + [1] * 6)


def store_of(spark, company, values):
    e0 = dt.date(2010, 9, 1)
    rows = [(company, Decimal(v), e0 + dt.timedelta(days=7 * i - 91), e0 + dt.timedelta(days=7 * i))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.WINDOWS)


def test_fit_is_independent_of_partitioning_and_scores_are_consistent(spark):
    values = [int(1000 + 300 * np.sin(i / 5.0)) for i in range(60)]
    store = store_of(spark, "a.com", values).unionByName(store_of(spark, "b.com", values[::-1]))
    companies = store.select("company").distinct()
    grid = search.hyperparameter_grid(companies, [5], [2, 3], [10, 30])
    series = features.scaled_series(store)
    samples = model.trial_samples(series, grid)
    one = sorted(model.fit_models(samples, grid, partitions=1).collect())
    many = sorted(model.fit_models(samples, grid, partitions=7).collect())
    assert one == many
    scored = {(r.company, r.batch_size): r for r in model.grid_scores(store, grid).collect()}
    assert all(r.train_rmse >= 0 and r.test_rmse >= 0 for r in scored.values())
    weights = spark.createDataFrame(
        [("v", r.company, r.look_back, r.epochs, r.batch_size, r.weights) for r in scored.values()],
        schemas.MODEL_WEIGHTS)
    rescored = {(r.company, r.batch_size): r for r in model.rescore_models(weights, store).collect()}
    for key, r in scored.items():
        assert abs(rescored[key].train_rmse - r.train_rmse) < 1e-6 * max(1.0, r.train_rmse)
        assert abs(rescored[key].test_rmse - r.test_rmse) < 1e-6 * max(1.0, r.test_rmse)


def test_short_series_gets_null_scores(spark):
    store = store_of(spark, "short.com", range(1, 12))
    grid = search.hyperparameter_grid(store.select("company").distinct(), [5], [2], [10])
    row = model.grid_scores(store, grid).collect()[0]
    assert row.train_rmse is None and row.test_rmse is None


def test_each_trial_has_its_own_seed(spark):
    trials = spark.createDataFrame([("a.example", 5, e, 10) for e in (50, 50, 100)],
                                   "company string, look_back int, epochs int, batch_size int")
    seeds = [r[0] for r in trials.select(model.trial_seed(1)).collect()]
    assert seeds[0] == seeds[1] != seeds[2]


def test_forecasts_cover_every_run_and_other_shapes_are_errors(spark):
    def forecast(series, look_back, width, missing=False):
        weights = None if missing else {"kernel": [[0.1] * width for _ in range(12)], "bias": [0.0] * 12,
                                        "dense": [1.0] * 4, "dense_bias": 0.0}
        df = spark.createDataFrame([(series, weights)],
                                   f"series array<double>, weights {schemas.WEIGHTS.simpleString()}")
        return df.select(lstm.forecasts("series", "weights", F.lit(look_back))).first()[0]

    assert forecast(None, 3, 3) is None and forecast([0.5] * 3, 3, 3, missing=True) is None
    series = [0.1, 0.9, 0.4, 0.2, 0.7]
    assert forecast(series, 3, 3) == [forecast(series[i:i + 3], 3, 3)[0] for i in range(3)]
    assert forecast([0.5] * 2, 3, 3) == []
    for look_back, width in (3, 4), (4, 3):
        with pytest.raises(Exception, match="do not fit a frame"):
            forecast([0.5] * 6, look_back, width)


def test_rmse_example():
    from quartercast.operators.model import _rmse
    kernel, bias, dense = np.zeros((12, 1)), np.zeros(12), np.zeros(4)
    # With zero weights every forecast is the dense bias (4): errors 3 and 2.
    x, y = np.zeros((2, 1)), np.array([1.0, 2.0])
    assert abs(_rmse(kernel, bias, dense, 4.0, x, y, 1.0) - np.sqrt(6.5)) < 1e-12
    assert abs(_rmse(kernel, bias, dense, 4.0, x, y, 2.0) - 2 * np.sqrt(6.5)) < 1e-12
    assert _rmse(kernel, bias, dense, 0.0, np.zeros((0, 1)), np.zeros(0), 1.0) is None


def test_a_search_sends_each_trial_in_one_row(spark):
    store = store_of(spark, "a.com", range(1, 61))
    grid = search.hyperparameter_grid(store.select("company").distinct(), [5, 15], [1], [10])
    samples = model.trial_samples(features.scaled_series(store), grid).orderBy("look_back").collect()
    assert [(r.look_back, len(r.train), len(r.test)) for r in samples] == [(5, 39, 19), (15, 39, 19)]
    fitted = model.fit_and_score(model.trial_samples(features.scaled_series(store), grid), grid).collect()
    assert sorted((r.look_back, r.n_train, r.n_test) for r in fitted) == [(5, 34, 14), (15, 24, 4)]


def test_a_task_fits_trials_of_few_shapes_and_the_longest_come_first(spark):
    companies = spark.range(50).select(F.concat(F.lit("c"), "id").alias("company"))
    grid = search.hyperparameter_grid(companies, [5, 15], [50, 100], [10, 30]).withColumn("seed", model.trial_seed(1))
    parts = (model.by_shape(grid, 8).groupBy(F.spark_partition_id().alias("part"))
             .agg(F.collect_set(F.struct("batch_size", "epochs", "look_back")).alias("shapes"), F.count("*").alias("n"))
             .orderBy("part").collect())
    assert len(parts) == 8 and sum(p.n for p in parts) == 400
    assert all(len(p.shapes) <= 3 and p.n < 120 for p in parts)
    assert {tuple(s)[:2] for s in parts[0].shapes} == {(10, 100)} and (30, 50) in {tuple(s)[:2] for s in parts[-1].shapes}

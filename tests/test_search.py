"""Ledger operations: grid numbering, labels, ranking, progress and resumption."""

from quartercast import schemas
from quartercast.operators import search


def ledger(spark, rows):
    return spark.createDataFrame(rows, schemas.TRIAL_LEDGER)


def test_grid_numbering(spark):
    companies = spark.createDataFrame([("b.com",), ("a.com",), ("B.com",)], "company string")
    grid = search.hyperparameter_grid(companies).orderBy("trial_id").collect()
    assert len(grid) == 72
    assert [r.trial_id for r in grid] == list(range(72))
    assert grid[0].company == "B.com" and grid[24].company == "a.com"
    assert (grid[1].look_back, grid[1].epochs, grid[1].batch_size) == (5, 50, 30)
    assert (grid[23].look_back, grid[23].epochs, grid[23].batch_size) == (25, 100, 100)


def test_model_name_and_collisions(spark):
    rows = ledger(spark, [("v", 0, "a.co.uk", 5, 50, 10, None, None),
                          ("v", 1, "a.org", 5, 50, 10, None, None),
                          ("v", 2, "nodot", 15, 100, 30, None, None)])
    names = {r.trial_id: r.model_name for r in search.model_name(rows).collect()}
    assert names == {0: "a_lookback5_epoch50_batch10", 1: "a_lookback5_epoch50_batch10",
                     2: "nodot_lookback15_epoch100_batch30"}
    col = search.model_name_collisions(rows).collect()
    assert [(r.n_companies, r.companies) for r in col] == [(2, ["a.co.uk", "a.org"])]


def test_best_trial_ranks_null_and_nan_last(spark):
    rows = ledger(spark, [("v", 0, "c", 5, 50, 10, 1.0, None),
                          ("v", 1, "c", 5, 50, 30, 1.0, 3.0),
                          ("v", 2, "c", 5, 50, 50, 1.0, 2.0),
                          ("v", 3, "c", 5, 50, 100, 1.0, 2.0),
                          ("v", 4, "c", 5, 100, 10, 1.0, float("nan")),
                          ("v", 5, "c", 5, 100, 30, None, 0.5)])
    assert search.best_trial(rows, "v").collect()[0].trial_id == 2


def test_resume_is_positional(spark):
    rows = ledger(spark, [("v", 0, "c", 5, 50, 10, 1.0, 1.0),
                          ("v", 1, "c", 5, 50, 30, None, None),
                          ("v", 2, "c", 5, 50, 50, 2.0, 1.0),
                          ("w", 0, "c", 5, 50, 10, 1.0, 1.0),
                          ("w", 1, "c", 5, 50, 30, 2.0, 1.0)])
    got = sorted((r.version, r.trial_id) for r in search.resume_trials(rows).collect())
    assert got == [("v", 1), ("v", 2), ("w", 0), ("w", 1)]
    prog = {r.version: r for r in search.search_progress(rows).collect()}
    assert prog["v"].unfinished == 1 and abs(prog["v"].done_fraction - 2 / 3) < 1e-12


def test_version_comparison_keeps_nan(spark):
    rows = ledger(spark, [("old", 0, "a", 5, 50, 10, 1.0, 5.0),
                          ("new", 0, "a", 5, 50, 10, 1.0, 3.0),
                          ("old", 1, "b", 5, 50, 10, 1.0, float("nan")),
                          ("new", 1, "b", 5, 50, 10, 1.0, 1.0),
                          ("new", 2, "c", 5, 50, 10, 1.0, 1.0)])
    got = {r.company: r for r in search.version_comparison(rows, "old", "new").collect()}
    assert got["a"].improvement == 2.0
    assert got["b"].improvement is None and got["b"].old_test_rmse != got["b"].old_test_rmse
    assert got["c"].old_test_rmse is None and got["c"].improvement is None


def test_null_and_nan_tie(spark):
    rows = [("v", 0, "a", 5, 50, 10, 1.0, float("nan")), ("v", 1, "a", 5, 50, 30, 1.0, None)]
    ledger = spark.createDataFrame(rows, "version string, trial_id long, company string, look_back int, "
                                         "epochs int, batch_size int, train_rmse double, test_rmse double")
    assert [r.trial_id for r in search.best_trial(ledger, "v").collect()] == [0]

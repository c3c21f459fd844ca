"""Stores: declared-schema reads, incremental refresh, resumable search and publishing."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from quartercast.operators import windows
from quartercast.plans import refresh, training
from quartercast.sources import stores
from quartercast.sources.tables import read_sources, read_table


def fresh_path(spark, name):
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def test_absent_store_is_empty_and_bad_store_raises(spark, tmp_path):
    assert stores.load_window_store(spark, fresh_path(spark, "absent")).count() == 0
    bad = tmp_path / "bad"
    bad.mkdir()
    # Deliberately corrupted file, made up for the test.
    (bad / "part-0.parquet").write_bytes(b"not a parquet file")
    with pytest.raises(Exception):
        stores.load_window_store(spark, str(bad)).count()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stepped_refresh_equals_one_step_and_rerun_adds_nothing(spark, data_root):
    src = read_sources(spark, f"{data_root}/sf0.001")
    one = fresh_path(spark, "store")
    full = refresh.refresh_windows(spark, src, one, min_obs=30, min_pending=0)
    n_full = full.count()
    assert n_full > 0
    again = refresh.refresh_windows(spark, src, one, min_obs=30, min_pending=0)
    assert again.count() == n_full

    two = fresh_path(spark, "store")
    first = refresh.refresh_windows(spark, src, two, as_of=dt.date(2015, 1, 7), min_obs=30,
                                    min_pending=0)
    assert 0 < first.count() < n_full
    stepped = refresh.refresh_windows(spark, src, two, min_obs=30, min_pending=0)
    assert rows(stepped) == rows(full)


def test_stopped_refresh_is_completed_however_little_is_missing(spark, data_root, monkeypatch):
    src = read_sources(spark, f"{data_root}/sf0.001")
    path = fresh_path(spark, "store")

    def refreshed():
        return refresh.refresh_windows(spark, src, path, as_of=dt.date(2015, 1, 7), min_obs=30, min_pending=10)

    append = stores.append_windows

    def append_all_but_five(windows, *args):
        windows = windows.orderBy("company", "window_end")
        append(windows.limit(windows.count() - 5), *args)
        raise KeyboardInterrupt

    monkeypatch.setattr(refresh, "append_windows", append_all_but_five)
    with pytest.raises(KeyboardInterrupt):
        refreshed()
    monkeypatch.setattr(refresh, "append_windows", append)
    partly = stores.load_window_store(spark, path).count()
    complete = rows(refreshed())
    assert len(complete) == partly + 5 == len({(r[0], r[3]) for r in complete})
    assert rows(refreshed()) == complete
    # Five windows that no stopped run was to write stay below the threshold.
    other = fresh_path(spark, "store")
    append(spark.createDataFrame(complete[5:], "company string, rolling_quarter decimal(38,2), "
                                               "window_start date, window_end date"), other)
    assert refresh.refresh_windows(spark, src, other, as_of=dt.date(2015, 1, 7), min_obs=30).count() == partly


def test_refresh_keeps_stored_rows_and_gate_blocks_small_refresh(spark, data_root):
    folder = f"{data_root}/sf0.01"
    src = read_sources(spark, folder)
    given = stores.load_window_store(spark, f"{folder}/window_store.parquet")
    path = fresh_path(spark, "store")
    stores.append_windows(given, path)
    out = refresh.refresh_windows(spark, src, path, min_pending=10 ** 9)
    assert rows(out) == rows(given)


def test_resume_refits_each_open_trial_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    store = stores.load_window_store(spark, f"{folder}/window_store.parquet")
    ledger = read_table(spark, folder, "trial_ledger")
    # A small made-up ledger: two finished and two open trials of one company.
    company = store.select("company").first()[0]
    small = spark.createDataFrame([
        ("v", 0, company, 5, 2, 10, 1.5, 2.5), ("v", 1, company, 5, 2, 30, None, None),
        ("v", 2, company, 15, 2, 10, 1.0, None), ("v", 3, company, 15, 2, 30, None, None)],
        ledger.schema)
    path = fresh_path(spark, "results")
    out = {r.trial_id: r for r in training.resume_grid_search(spark, store, small, path, "v",
                                                             batches=2).collect()}
    assert (out[0].train_rmse, out[0].test_rmse) == (1.5, 2.5)
    assert out[2].train_rmse == 1.0 and out[2].test_rmse is None
    assert out[1].train_rmse is not None and out[3].train_rmse is not None
    stored = stores.read_results(spark, path).count()
    assert stored == 2
    again = {r.trial_id: r for r in training.resume_grid_search(spark, store, small, path, "v",
                                                               batches=2).collect()}
    assert stores.read_results(spark, path).count() == stored
    assert again[1].train_rmse == out[1].train_rmse


def test_publish_is_last_and_current_is_latest(spark, data_root):
    folder = f"{data_root}/sf0.001"
    store = stores.load_window_store(spark, f"{folder}/window_store.parquet").where(
        F.col("company") == F.lit(windows.dedup_windows(
            stores.load_window_store(spark, f"{folder}/window_store.parquet"))
            .select("company").first()[0]))
    versions = fresh_path(spark, "versions")
    read_table(spark, folder, "model_versions").write.parquet(versions)
    results = fresh_path(spark, "results")
    out = training.train_version(spark, store, results, versions, "01_01_2030",
                                 dt.datetime(2030, 1, 1), [5], [2], [10, 30])
    assert out.count() == 2
    cur = stores.current_version(stores.read_versions(spark, versions)).collect()[0]
    assert cur.version == "01_01_2030"
    training.train_version(spark, store, results, versions, "01_01_2030",
                           dt.datetime(2030, 1, 1), [5], [2], [10, 30])
    assert stores.read_results(spark, results).count() == 2
    published = stores.read_versions(spark, versions).where("version = '01_01_2030'")
    assert published.count() == 1


def test_publishing_an_incomplete_version_fails(spark, data_root):
    folder = f"{data_root}/sf0.001"
    versions, results = fresh_path(spark, "versions"), fresh_path(spark, "results")
    read_table(spark, folder, "model_versions").write.parquet(versions)
    trials = spark.createDataFrame([("a.com", 5, 50, 10), ("a.com", 5, 50, 30)],
                                   "company string, look_back int, epochs int, batch_size int")
    for wanted, said in (trials, "2 trials that are not stored"), (trials.limit(0), "no trials"):
        with pytest.raises(ValueError, match=said):
            training.publish_version(spark, versions, "01_01_2030", dt.datetime(2030, 1, 1), results, wanted)
    assert stores.read_versions(spark, versions).where("version = '01_01_2030'").isEmpty()


def test_stopped_search_refits_no_stored_trial(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    store = stores.load_window_store(spark, f"{folder}/window_store.parquet")
    grid = spark.createDataFrame(
        [(i, store.first().company, 5, 1, size) for i, size in enumerate((10, 20, 30, 40, 50, 60))],
        "trial_id long, company string, look_back int, epochs int, batch_size int")
    results = fresh_path(spark, "results")
    fitted, fit = [], training.grid_scores

    def fit_once_then_stop(store, batch, *args, **options):
        if fitted:
            raise KeyboardInterrupt
        fitted.extend(r.trial_id for r in batch.collect())
        return fit(store, batch, *args, **options)

    monkeypatch.setattr(training, "grid_scores", fit_once_then_stop)
    with pytest.raises(KeyboardInterrupt):
        training.run_trials(spark, store, grid, results, "v", batches=3)
    refitted = []
    monkeypatch.setattr(training, "grid_scores", lambda store, batch, *args, **options: (
        refitted.extend(r.trial_id for r in batch.collect()), fit(store, batch, *args, **options))[1])
    training.run_trials(spark, store, grid, results, "v", batches=3)
    assert fitted and refitted and sorted(fitted + refitted) == list(range(6))


def weekly_store(spark, **series):
    """A window store with one made-up series of weekly totals per company."""
    from quartercast import schemas
    first = dt.date(2010, 9, 1)
    return spark.createDataFrame(
        [(f"{name}.com", total, first + dt.timedelta(7 * i - 91), first + dt.timedelta(7 * i))
         for name, totals in series.items() for i, total in enumerate(totals)], schemas.WINDOWS)


def test_restarted_search_fits_new_companies_and_changed_series_only(spark):
    from decimal import Decimal
    rise = [Decimal(100 + 7 * i % 40) for i in range(40)]
    results, versions = fresh_path(spark, "results"), fresh_path(spark, "versions")

    def train(store):
        out = training.train_version(spark, store, results, versions, "v", dt.datetime(2030, 1, 1), [5], [1, 2], [10])
        return {(r.company, r.epochs): r.test_rmse for r in out.collect()}

    def fits():
        return stores.read_results(spark, results).groupBy("company").count().rdd.collectAsMap()

    # The search stops before the version is published, and a.com joins before it starts again.
    two = weekly_store(spark, m=rise, z=rise[::-1])
    training.run_trials(spark, two, training.hyperparameter_grid(two, [5], [1, 2], [10]), results, "v")
    assert fits() == {"m.com": 2, "z.com": 2}
    first = train(weekly_store(spark, a=rise, m=rise, z=rise[::-1]))
    assert set(first) == {(c, e) for c in ("a.com", "m.com", "z.com") for e in (1, 2)}
    assert None not in first.values() and fits() == {"a.com": 2, "m.com": 2, "z.com": 2}
    # Rows in another order and stored twice are the same series; one changed total is another.
    again = weekly_store(spark, z=rise[::-1], m=rise, a=rise)
    assert train(again.unionByName(again).repartition(5)) == first and fits()["z.com"] == 2
    changed = train(weekly_store(spark, a=rise, m=[*rise[:-3], Decimal(500), *rise[-2:]], z=rise[::-1]))
    assert fits() == {"a.com": 2, "m.com": 4, "z.com": 2}
    assert {k[0] for k in first if changed[k] != first[k]} == {"m.com"} and len(changed) == 6


def test_publishing_names_every_trial_that_is_missing(spark):
    from decimal import Decimal
    store = weekly_store(spark, a=[Decimal(i % 9) for i in range(40)])
    grid = training.hyperparameter_grid(store, [5], [1], [10, 30])
    results, versions = fresh_path(spark, "results"), fresh_path(spark, "versions")
    training.run_trials(spark, store, grid.where("batch_size = 10"), results, "v")
    with pytest.raises(ValueError, match="1 trials that are not stored"):
        training.publish_version(spark, versions, "v", dt.datetime(2030, 1, 1), results, grid)
    training.run_trials(spark, store, grid, results, "v")
    assert training.publish_version(spark, versions, "v", dt.datetime(2030, 1, 1), results, grid).first().version == "v"


def test_each_batch_prepares_the_series_of_its_own_companies(spark, monkeypatch):
    from decimal import Decimal
    store = weekly_store(spark, **{c: [Decimal(i % 9) for i in range(30)] for c in "abcd"})
    seen, fit = [], training.grid_scores

    def fit_and_note(store, batch, seed, series):
        seen.append(({r.company for r in batch.collect()}, {r.company for r in series.collect()}))
        return fit(store, batch, seed, series=series)

    monkeypatch.setattr(training, "grid_scores", fit_and_note)
    training.run_trials(spark, store, training.hyperparameter_grid(store, [5], [1], [10, 30]),
                        fresh_path(spark, "results"), "v", batches=2)
    assert [trials for trials, _ in seen] == [{"a.com", "b.com"}, {"c.com", "d.com"}]
    assert all(trials == series for trials, series in seen)


def test_a_search_of_hundreds_of_trials_is_one_batch(spark, monkeypatch):
    from decimal import Decimal
    # Made-up series too short for any sample, so that no model is fitted.
    store = weekly_store(spark, **{f"c{i}": [Decimal(1), Decimal(2)] for i in range(25)})
    grid, seen, fit = training.hyperparameter_grid(store), [], training.grid_scores
    monkeypatch.setattr(training, "grid_scores", lambda store, batch, *args, **options: (
        seen.append(batch.count()), fit(store, batch, *args, **options))[1])
    training.run_trials(spark, store, grid, fresh_path(spark, "results"), "v")
    assert seen == [600]


def test_csv_window_store_round_trip_and_time_suffix(spark, tmp_path):
    from decimal import Decimal
    from quartercast import schemas
    folder = tmp_path / "store" / "batch"
    folder.mkdir(parents=True)
    (folder / "2022-09-14_05-00-00.csv").write_text(
        "company,rolling_quarter,START,END\n"
        "a.com,12.50,2022-06-15 00:00:00,2022-09-14 00:00:00\n"
        "a.com,,2022-06-08,2022-09-07\n")
    (folder / "notes.txt").write_text("not part of the store\n")
    got = stores.load_window_store(spark, str(tmp_path / "store"), "csv")
    assert got.schema == schemas.WINDOWS
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("a.com", Decimal("12.50"), dt.date(2022, 6, 15), dt.date(2022, 9, 14)),
        ("a.com", None, dt.date(2022, 6, 8), dt.date(2022, 9, 7))], key=str)
    out = tmp_path / "out"
    stores.append_windows(got, str(out), "csv")
    stores.append_windows(got, str(out), "csv")
    assert stores.load_window_store(spark, str(out), "csv").count() == 4


def test_report_has_published_header(spark, data_root, tmp_path):
    from quartercast.plans import jobs
    folder = f"{data_root}/sf0.001"
    forecast = jobs.weekly_forecast(spark, folder)
    path = tmp_path / "report-2022-09-14"
    stores.write_report(forecast, str(path))
    back = stores.read_report(spark, str(path))
    assert spark.read.option("header", "true").csv(str(path)).columns == [
        "START", "END", "FINALPRICE", "company", "FINALPRICE_lag", "percent_1", "predicted_quarter"]
    assert back.count() == forecast.count()


def test_report_brings_text_back_exactly(spark, tmp_path):
    # Made-up company names with everything that CSV treats specially.
    names = ["", "a,b", 'say "x"', "two\nlines", " spaces ", None, "back\\slash"]
    rows = [(dt.date(2022, 1, 5), dt.date(2022, 4, 6), None, n, None, None, 0.5) for n in names]
    df = spark.createDataFrame(rows, "window_start date, window_end date, rolling_quarter decimal(38,2), company string, "
                                     "prior_quarter decimal(38,2), qoq_change double, predicted_quarter double")
    stores.write_report(df, str(tmp_path / "report"))
    back = stores.read_report(spark, str(tmp_path / "report")).collect()
    assert {r.company for r in back} == set(names)
    assert all(r.FINALPRICE is None and r.predicted_quarter == 0.5 for r in back)


def test_catalog_sources_read_like_folder_sources(spark, data_root):
    from quartercast.sources.tables import read_catalog_sources
    folder = f"{data_root}/sf0.001"
    db = f"qc_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{fresh_path(spark, db)}'")
    for name in ("product_sales", "order_headers", "billing_accounts", "domain_industry"):
        spark.sql(f"CREATE VIEW {db}.{name} AS SELECT * FROM parquet.`{folder}/{name}.parquet`")
    from_catalog = read_catalog_sources(spark, db)
    from_folder = read_sources(spark, folder)
    assert from_catalog.order_headers.schema == from_folder.order_headers.schema
    assert rows(from_catalog.product_sales) == rows(from_folder.product_sales)


def test_checkpointed_search_stores_every_open_trial(spark, data_root):
    from quartercast.plans import jobs
    folder = f"{data_root}/sf0.001"
    ledger = read_table(spark, folder, "trial_ledger")
    version = stores.current_version_label(read_table(spark, folder, "model_versions"))
    n_open = ledger.where((F.col("version") == version) & F.col("train_rmse").isNull()).count()
    stored = jobs.checkpoint_trials(spark, folder)
    assert stored.count() == n_open
    assert stored.where(F.col("version") != version).count() == 0


def test_loading_a_version_without_ledger_rows_fails_with_its_name(spark, data_root):
    from quartercast.plans import jobs
    folder = f"{data_root}/sf0.001"
    ledger = read_table(spark, folder, "trial_ledger")
    versions = read_table(spark, folder, "model_versions")
    empty = versions.join(ledger.select("version").distinct(), "version", "left_anti").collect()
    assert empty, "the tables hold a published version without ledger rows"
    label = empty[0].version
    with pytest.raises(ValueError, match=label):
        jobs.load_trials_of(ledger, label)
    assert jobs.load_trials_version(spark, folder).count() > 0


def test_resumed_search_equals_unbroken_search(spark, data_root):
    from quartercast.operators import search
    folder = f"{data_root}/sf0.001"
    store = stores.load_window_store(spark, f"{folder}/window_store.parquet")
    grid = search.hyperparameter_grid(windows.distinct_companies(store), [5, 15], [2, 3], [10, 50])
    unbroken = fresh_path(spark, "results")
    training.run_trials(spark, store, grid, unbroken, "v", batches=3)
    stopped = fresh_path(spark, "results")
    # A run that stopped after storing only some trials, then a restart over the whole grid.
    training.run_trials(spark, store, grid.where(F.col("trial_id") % 5 == 0), stopped, "v",
                        batches=1)
    training.run_trials(spark, store, grid, stopped, "v", batches=3)

    def scores(path):
        return sorted((r.trial_id, r.train_rmse, r.test_rmse)
                      for r in stores.read_results(spark, path).collect())

    assert scores(stopped) == scores(unbroken)
    assert len(scores(unbroken)) == grid.count()


def test_report_folder_label_has_no_colon():
    label = stores.report_path("/reports/", dt.datetime(2022, 9, 14, 5, 4, 3))
    assert label == "/reports/2022-09-14_05-04-03" and ":" not in label


def test_csv_store_finds_columns_by_header_and_accepts_any_file_name(spark, tmp_path):
    from decimal import Decimal
    (tmp_path / "sub").mkdir()
    (tmp_path / "2022-09-07_05:59:27.csv").write_text(
        'END,company,START,rolling_quarter\n2022-09-07," a,""b""\nc ",2022-06-08,1234.5600000001\n')
    (tmp_path / "sub" / "2022-09-14_05:59:27.csv").write_text(
        'company,rolling_quarter,START,END\n"",,2022-06-15,2022-09-14\n')
    got = sorted(map(tuple, stores.load_window_store(spark, str(tmp_path), "csv").collect()))
    assert got == [("", None, dt.date(2022, 6, 15), dt.date(2022, 9, 14)),
                   (' a,"b"\nc ', Decimal("1234.56"), dt.date(2022, 6, 8), dt.date(2022, 9, 7))]
    assert stores.load_window_store(spark, str(tmp_path / "none"), "csv").isEmpty()


@pytest.mark.parametrize("text", [
    "", "company,total,START,END\na,1,2022-06-15,2022-09-14\n",
    "company,rolling_quarter,START,END\na,much,2022-06-15,2022-09-14\n",
    "company,rolling_quarter,START,END\na,1,2022-06-15\n",
    'company,rolling_quarter,START,END\n"a,1,2022-06-15,2022-09-14\n'])
def test_malformed_csv_store_fails(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(Exception, match="(cannot read|error while reading)"):
        stores.load_window_store(spark, str(tmp_path), "csv").collect()


def test_large_csv_files_are_split_and_columns_may_be_quoted_or_more(spark, tmp_path):
    lines = [f"2022-09-14,{i},c{i}.com,2022-06-15,x" for i in range(40_000)]
    (tmp_path / "big [1].csv").write_text("\n".join(['END,rolling_quarter,"company",START,note', *lines]))
    (tmp_path / "small.csv").write_bytes("\ufeffcompany,rolling_quarter,START,END\r\nö.com,1,2022-06-15,2022-09-14\r\n".encode())
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        got = stores.load_window_store(spark, str(tmp_path), "csv")
        assert got.rdd.getNumPartitions() > 5
        assert got.agg(F.count("*"), F.sum("rolling_quarter"), F.max("company")).first()[:] == (40_001, sum(range(40_000)) + 1, "ö.com")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)


def test_restated_store_replaces_the_old_one(spark, tmp_path):
    from decimal import Decimal
    from quartercast import schemas
    from quartercast.operators import windows
    start, end = dt.date(2022, 6, 15), dt.date(2022, 9, 14)
    old = [("a.com", Decimal("5.00"), start, end), ("a.com", None, start, end), ("b.com", Decimal("9.00"), start, end)]
    path = str(tmp_path / "store")
    stores.append_windows(spark.createDataFrame(old, schemas.WINDOWS), path)
    assert stores.current_store(spark, path) == path
    # The boundary days belong to no window, and c.com is not stored.
    daily = spark.createDataFrame(
        [("a.com", start, Decimal("1")), ("a.com", dt.date(2022, 6, 16), Decimal("2")), ("a.com", end, Decimal("4")),
         ("a.com", dt.date(2022, 9, 13), Decimal("8")), ("a.com", None, Decimal("16")), ("c.com", start, Decimal("1"))],
        "company string, day date, sales decimal(38,2)")
    expected = [("a.com", Decimal("10.00"), start, end), ("b.com", Decimal("0.00"), start, end)]
    for _ in range(2):
        store = stores.load_window_store(spark, stores.current_store(spark, path))
        stores.replace_windows(windows.restated_windows(daily, store), path)
        assert rows(stores.load_window_store(spark, stores.current_store(spark, path))) == expected
    assert stores.load_window_store(spark, path).count() == 3

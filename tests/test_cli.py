"""The command-line runner lists the jobs and writes a job's result."""

import uuid

from quartercast.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "quarter_history" in names and "weekly_forecast" in names
    assert all(not n.startswith("_") for n in names)


def test_main_writes_result(spark, data_root):
    out = f"{spark.sparkContext.getCheckpointDir()}/cli-{uuid.uuid4().hex}"
    main(["distinct_companies", f"{data_root}/sf0.001", out])
    assert spark.read.parquet(out).count() == 3


def test_weekly_run_refreshes_store_and_writes_report(spark, data_root):
    from quartercast.sources import stores
    root = spark.sparkContext.getCheckpointDir()
    folder = f"{data_root}/sf0.01"
    store = f"{root}/store-{uuid.uuid4().hex}"
    stores.append_windows(stores.load_window_store(spark, f"{folder}/window_store.parquet"), store)
    before = stores.load_window_store(spark, store).count()
    reports = f"{root}/reports-{uuid.uuid4().hex}"
    main(["weekly", folder, store, reports, "--as-of", "2022-09-14"])
    assert stores.load_window_store(spark, store).count() > before
    written = spark.read.option("header", "true").csv(f"{reports}/*")
    assert written.columns == stores.REPORT_HEADER and written.count() > 0

"""The staged pipeline: resuming after a stop gives the same outputs."""

from __future__ import annotations

from reviewlens.plans.pipeline import first_missing_stage, run_pipeline, run_stages
from reviewlens.sources.raw import RawInputs
from reviewlens.store import Store
from reviewlens.testing import spark_rows


def test_resume_matches_a_full_run(spark, data_root, scratch_dir):
    inputs = RawInputs.from_folder(f"{data_root}/sf0.001")
    stopped = Store(spark, scratch_dir + "/stopped")
    assert run_pipeline(spark, inputs, stopped, until="split") is None
    assert first_missing_stage(stopped) == "train"
    resumed = run_pipeline(spark, inputs, stopped)
    full = run_pipeline(spark, inputs, Store(spark, scratch_dir + "/full"), resume=False)
    assert spark_rows(resumed) == spark_rows(full)
    counts = dict(resumed.collect())
    assert counts["model_results"] == 3
    assert counts["train"] + counts["test"] == counts["interactions"]
    assert run_stages(spark, stopped, inputs) == []


def test_reports_are_written_in_order(spark, data_root, scratch_dir):
    from reviewlens.plans import jobs
    from reviewlens.sources.csv import read_report

    inputs = RawInputs.from_folder(f"{data_root}/sf0.001")
    store = Store(spark, scratch_dir + "/ordered")
    run_pipeline(spark, inputs, store)
    months = [r.month for r in read_report(spark, jobs.report_path(store, "reviews_by_month")).collect()]
    assert months == sorted(months)
    activity = [int(r.sort_order) for r in read_report(spark, jobs.report_path(store, "customer_activity")).collect()]
    assert activity == sorted(activity)


def test_replacing_a_table_keeps_earlier_readers_working(spark, scratch_dir):
    store = Store(spark, scratch_dir + "/snapshots")
    store.write(spark.range(5), "numbers")
    earlier = store.read("numbers")
    store.write(spark.range(7), "numbers")
    assert earlier.count() == 5
    assert store.read("numbers").count() == 7
    assert not store.has("missing")


def test_exported_counts_match_report_queries(spark, data_root):
    from reviewlens.plans import queries

    folder = f"{data_root}/sf0.001"
    written = dict(queries.export_reports(spark, folder).collect())
    assert written == {
        "top_products_by_skin_type": queries.report_top_products_by_segment(spark, folder).count(),
        "reviews_by_month": queries.report_monthly_trend(spark, folder).count(),
        "rating_distribution": queries.report_rating_distribution(spark, folder).count(),
        "customer_activity": queries.report_customer_activity(spark, folder).count(),
        "product_summary": queries.report_product_summary(spark, folder).count(),
    }

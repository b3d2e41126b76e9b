"""Warehouse models and data-quality jobs against their reference SQL, on the small and the odd tables."""

import pytest
from sluice.plans import  checks, warehouse_jobs
from sluice.plans import warehouse as wh
from sluice.sources.tables import SCHEMAS, read_table


def test_staging_is_one_row_per_request(spark, small_dir):
    staged = warehouse_jobs.build_staging(spark, small_dir)
    assert staged.count() == staged.select("request_id").distinct().count()


def test_test_suite_reports_34_verdicts(spark, small_dir):
    report = {r["test_name"]: r for r in checks.warehouse_test_suite(spark, small_dir).collect()}
    assert len(report) == 34
    warn = report["assert_resolution_after_submission"]
    assert warn["severity"] == "warn" and warn["status"] in ("pass", "warn")
    assert all(r["status"] == ("pass" if r["failures"] == 0 else ("warn" if r["severity"] == "warn" else "fail"))
               for r in report.values())


def test_copies_are_compared_as_landed(spark, small_dir):
    plan = wh.stage_requests(read_table(spark, small_dir, "service_requests"))._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Window":
        plan = plan.children().head()
    # The landed columns, three parsed keys and whether the submission was parsed: no typed column is sorted and shuffled besides.
    assert plan.children().head().output().size() == len(SCHEMAS["service_requests"]) + 4

"""Queries that use an aggregate of the requests several times stage the requests once."""

from sluice.operators import stats as st
from sluice.plans import analysis, checks
from sluice.plans import warehouse as wh
from sluice.plans.context import RequestWarehouse


def extract_scans(df) -> int:
    """How often the plan of ``df`` reads the landed requests."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum("extracted_at" in leaves.apply(i).toString() for i in range(leaves.size()))


def test_monthly_volume_keeps_its_counts(spark, small_dir):
    assert extract_scans(analysis.monthly_volume(spark, small_dir)) == 0


def test_backlog_keeps_its_monthly_activity(spark, small_dir):
    w = RequestWarehouse(spark, small_dir)
    assert extract_scans(wh.department_backlog_mart(w.enriched, w.departments)) == 0


def test_histogram_keeps_its_value_counts(spark, small_dir):
    assert extract_scans(st.histogram_tenths(RequestWarehouse(spark, small_dir).fact, "resolution_hours")) == 0


def test_sla_rates_share_one_count(spark, small_dir):
    assert extract_scans(analysis.sla_rate_by_group(spark, small_dir)) == 0


def test_orphans_of_all_keys_are_found_in_one_read(spark, small_dir):
    assert extract_scans(checks.orphan_requests(spark, small_dir)) == 1


def test_correlations_read_the_written_features(spark, small_dir, monkeypatch):
    given = []
    monkeypatch.setattr(analysis.st, "corr_matrix", lambda df, columns: given.append(df))
    analysis.feature_correlation_matrix(spark, small_dir)
    assert extract_scans(given[0]) == 0

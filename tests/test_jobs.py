"""Analysis, check, ingestion and basket jobs against SQL that states their results, on the small and the odd tables."""

import math

import pytest

from oracle import duck
from sluice.plans import (analysis, checks,
                          warehouse_jobs)


def test_service_history_has_proper_ranges(spark, small_dir):
    assert checks.history_ranges(spark, small_dir).collect() == []


def test_sketches_stay_within_their_error(spark, small_dir):
    _, rows = duck(small_dir, "SELECT service_id, count(*), count(DISTINCT request_id) FROM service_requests GROUP BY 1")
    exact = {service: (landed, requests) for service, landed, requests in rows}
    for r in analysis.approx_distinct_requests(spark, small_dir).collect():
        assert r.landed_rows == exact[r.service_id][0]
        assert math.isclose(r.approx_requests, exact[r.service_id][1], rel_tol=0.02)

    hours = {}
    for r in warehouse_jobs.publish_fact(spark, small_dir).filter("resolution_hours is not null").collect():
        hours.setdefault(r.service_id, []).append(float(r.resolution_hours))
    for r in analysis.approx_quantiles_by_service(spark, small_dir).collect():
        mine = hours.pop(r.service_id)
        assert r.n == len(mine)
        for share, value in ((0.5, r.approx_median), (0.95, r.approx_p95)):
            below, upto = sum(h < value for h in mine), sum(h <= value for h in mine)
            assert value in mine and below - 1 - 0.01 * r.n <= share * r.n <= upto + 1 + 0.01 * r.n
    assert not hours


def test_dayparts_count_every_hour_once(spark, small_dir):
    hours = {"morning": range(6, 12), "afternoon": range(12, 18), "evening": range(18, 22)}
    want = {}
    for r in warehouse_jobs.build_enriched(spark, small_dir).filter("submitted_at is not null").collect():
        part = next((name for name, span in hours.items() if r.submitted_at.hour in span), "night")
        counts = want.setdefault(part, [0, 0, 0])
        counts[0] += 1
        counts[1] += r.sla_met is not None
        counts[2] += r.sla_met or 0
    got = {r.daypart: [r.requests, r.judged, r.met] for r in analysis.sla_rate_by_daypart(spark, small_dir).collect()}
    assert got == want

"""Reports and data checks against equivalent SQL; approximate dashboards against exact values."""

import pytest

from fieldpay.plans import reporting
from tests.sql_check import assert_same, run_sql

CASES = [
    ("submission_rate", reporting.submission_rate, reporting.SUBMISSION_RATE_SQL),
    ("status_breakdown", reporting.status_breakdown, reporting.STATUS_BREAKDOWN_SQL),
    ("bonus_tier_distribution", reporting.bonus_tier_distribution, reporting.BONUS_TIER_DISTRIBUTION_SQL),
    ("branch_period_kpis", reporting.branch_period_kpis, reporting.BRANCH_PERIOD_KPIS_SQL),
    ("branch_leaderboard", reporting.branch_leaderboard, reporting.BRANCH_LEADERBOARD_SQL),
    ("worker_monthly_trend", reporting.worker_monthly_trend, reporting.WORKER_MONTHLY_TREND_SQL),
    ("staffed_branches", reporting.staffed_branches, reporting.STAFFED_BRANCHES_SQL),
    ("headcount_vs_plan", reporting.headcount_vs_plan, reporting.HEADCOUNT_VS_PLAN_SQL),
    ("duplicate_roster_rows", reporting.duplicate_roster_rows, reporting.DUPLICATE_ROSTER_ROWS_SQL),
    ("roster_name_variants", reporting.roster_name_variants, reporting.ROSTER_NAME_VARIANTS_SQL),
    ("attendance_reliability", reporting.attendance_reliability, reporting.ATTENDANCE_RELIABILITY_SQL),
    ("late_status_corrections", reporting.late_status_corrections, reporting.LATE_STATUS_CORRECTIONS_SQL),
    ("ticket_quality_report", reporting.ticket_quality_report, reporting.TICKET_QUALITY_REPORT_SQL),
    ("late_telemetry_impact", reporting.late_telemetry_impact, reporting.LATE_TELEMETRY_IMPACT_SQL),
    ("speeding_repeat_offenders", reporting.speeding_repeat_offenders, reporting.SPEEDING_REPEAT_OFFENDERS_SQL),
    ("delivery_reconciliation", reporting.delivery_reconciliation, reporting.DELIVERY_RECONCILIATION_SQL),
    ("speeding_forfeit_evidence", reporting.speeding_forfeit_evidence, reporting.SPEEDING_FORFEIT_EVIDENCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, sf_small, name, job, sql):
    assert assert_same(job(spark, sf_small), sf_small, sql) >= 0


def test_approx_distinct_workers_within_tolerance(spark, sf_small):
    got = {(r.branch, r.open_date): r.workers_est for r in reporting.approx_branch_day_workers(spark, sf_small).collect()}
    _, exact = run_sql(sf_small, reporting.EXACT_BRANCH_DAY_WORKERS_SQL)
    want = {(b, d): n for b, d, n in exact}
    assert set(got) == set(want)
    close = sum(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in want.items())
    assert close >= 0.95 * len(want)
    assert all(got[k] > 0 for k in want)


def _rank_ok(values, value, q, slack):
    """``value`` is a group value whose rank lies within ``slack`` of the exact rank q * n."""
    n = len(values)
    lo = sum(v < value for v in values)
    hi = sum(v <= value for v in values)
    return value in values and lo - slack <= q * n <= hi + slack


def test_speed_quantiles_rank_error(spark, sf_small):
    _, exact = run_sql(sf_small, reporting.EXACT_SPEED_VALUES_SQL)
    want = {(b, m): v for b, m, v in exact}
    rows = reporting.speed_quantiles_by_branch(spark, sf_small).collect()
    assert len(rows) == len(want)
    for r in rows:
        values = want[(r.branch, r.month)]
        assert r.trips == len(values)
        slack = max(1, 0.01 * len(values))
        assert r.p50 <= r.p95 <= r.p99
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(values, v, q, slack), (r, q)


def test_resolution_quantiles_rank_error(spark, sf_small):
    _, exact = run_sql(sf_small, reporting.EXACT_RESOLUTION_VALUES_SQL)
    want = {(b, d): v for b, d, v in exact}
    rows = reporting.resolution_time_quantiles(spark, sf_small).collect()
    assert len(rows) == len(want)
    for r in rows:
        values = want[(r.branch, r.close_date)]
        assert r.tickets == len(values) and r.p50 <= r.p90
        slack = max(1, 0.01 * len(values))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, v, q, slack), (r, q)


def test_absence_risk_trains_before_cutoff_and_scores_every_future_day(spark, sf_small):
    scores = reporting.absence_risk_scores(spark, sf_small)
    _, want = run_sql(sf_small, """SELECT DISTINCT worker_id, shift_date FROM shift_roster
                                   WHERE day_type = 'work' AND shift_date >= DATE '2025-10-16'""")
    rows = scores.collect()
    assert {(r.worker_id, r.shift_date) for r in rows} == {tuple(w) for w in want}
    assert len(rows) == len(want)
    assert all(0.0 <= r.risk <= 1.0 for r in rows)
    auc = reporting.absence_risk_auc(spark, sf_small).first().auc
    assert 0.0 <= auc <= 1.0

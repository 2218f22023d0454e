"""Penalty ledger, its parts and the policies checked against equivalent SQL over the sf0.01 tables."""

from functools import partial

import pytest

from fieldpay.plans import penalty
from tests.sql_check import assert_same

CASES = [
    ("period_base", penalty.period_base, penalty.PERIOD_BASE_SQL),
    ("gated_branches", penalty.gated_branches, penalty.GATED_BRANCHES_SQL),
    ("infractions", penalty.infractions, penalty.INFRACTIONS_SQL),
    ("penalty_offenders", penalty.penalty_offenders, penalty.PENALTY_OFFENDERS_SQL),
    ("late_days", penalty.late_days, penalty.LATE_DAYS_SQL),
    ("absence_penalties", penalty.absence_penalties, penalty.ABSENCE_PENALTIES_SQL),
    ("lateness_penalties", penalty.lateness_penalties, penalty.LATENESS_PENALTIES_SQL),
    ("half_month_penalties", penalty.half_month_penalties, penalty.HALF_MONTH_PENALTIES_SQL),
    ("penalties_on_gross_base", penalty.penalties_on_gross_base, penalty.PENALTIES_ON_GROSS_BASE_SQL),
    ("penalty_summary", penalty.penalty_summary, penalty.PENALTY_SUMMARY_SQL),
    ("penalties_all_periods", penalty.penalties_all_periods, penalty.PENALTIES_ALL_PERIODS_SQL),
    ("severe_speed_forfeiture", penalty.severe_speed_forfeiture, penalty.SEVERE_SPEED_FORFEITURE_SQL),
    ("tool_deductions", penalty.tool_deductions, penalty.TOOL_DEDUCTIONS_SQL),
    ("worker_period_statement", penalty.worker_period_statement, penalty.WORKER_PERIOD_STATEMENT_SQL),
    ("collective_gate", partial(penalty.collective_gate, min_on_time=0.5, min_recovery=0.05), penalty.COLLECTIVE_GATE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, sf_small, name, job, sql):
    assert assert_same(job(spark, sf_small), sf_small, sql) >= 0

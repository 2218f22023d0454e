"""Daily bonus relations checked against equivalent SQL over the sf0.01 tables."""

import pytest

from fieldpay.plans import daily
from tests.sql_check import assert_same

CASES = [
    ("shift_classes", daily.shift_classes, daily.SHIFT_CLASSES_SQL),
    ("clock_flags", daily.clock_flags, daily.CLOCK_FLAGS_SQL),
    ("service_work_dates", daily.service_work_dates, daily.SERVICE_WORK_DATES_SQL),
    ("service_stage_minutes", daily.service_stage_minutes, daily.SERVICE_STAGE_MINUTES_SQL),
    ("worker_day_counters", daily.worker_day_counters, daily.WORKER_DAY_COUNTERS_SQL),
    ("worker_day_stage_minutes", daily.worker_day_stage_minutes, daily.WORKER_DAY_STAGE_MINUTES_SQL),
    ("day_pricing", daily.day_pricing, daily.DAY_PRICING_SQL),
    ("worker_day_speeding", daily.worker_day_speeding, daily.WORKER_DAY_SPEEDING_SQL),
    ("service_attendance", daily.service_attendance, daily.SERVICE_ATTENDANCE_SQL),
    ("branch_metrics", daily.branch_metrics, daily.BRANCH_METRICS_SQL),
    ("unrostered_services", daily.unrostered_services, daily.UNROSTERED_SERVICES_SQL),
    ("off_day_work", daily.off_day_work, daily.OFF_DAY_WORK_SQL),
    ("bonus_rule_what_if", daily.bonus_rule_what_if, daily.BONUS_RULE_WHAT_IF_SQL),
    ("daily_bonus", daily.daily_bonus, daily.DAILY_BONUS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, sf_small, name, job, sql):
    assert assert_same(job(spark, sf_small), sf_small, sql) > 0

"""The work on a large table is spread over more tasks, so that one task's memory doesn't grow with it."""

import re

import pytest

from fieldpay import session
from fieldpay.operators import outlook, pricing
from fieldpay.plans import daily, history, reporting
from fieldpay.sources.tables import Tables


def partitions(job, spark, folder, key: str) -> tuple[set[int], int]:
    """Numbers of partitions of the shuffles by ``key`` in a job's plan, and that expected for the ticket rows."""
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    columns = ", ".join(rf"{c}#\d+L?" for c in key.split())
    return {int(n) for n in re.findall(rf"hashpartitioning\({columns}, (\d+)\)", plan)}, -(-Tables.from_folder(spark, folder).service_tickets.count() // session.ROWS_PER_TASK)


@pytest.fixture(autouse=True)
def few_rows_for_a_task(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)


@pytest.mark.parametrize("job", [
    history.reporting_lag_accuracy,
    history.bonus_history,
])
def test_bonus_versions_are_spread_by_ticket_rows(spark, sf_tiny, job):
    for key in ("service_id", "worker_id work_date"):
        found, expected = partitions(job, spark, sf_tiny, key)
        assert expected > spark.sparkContext.defaultParallelism and expected in found


def test_the_roster_is_not_sent_whole_to_every_task(spark, sf_tiny):
    plan = daily.model_for(spark, sf_tiny).assigned._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def ladder_costs(spark, folder):
    """The grouping of worker-days from which budget ladders are found."""
    model = daily.model_for(spark, folder)
    return outlook.ladder_costs(pricing.price_days(model.days, model.rules))


@pytest.mark.parametrize("job", [
    ladder_costs,
    daily.bonus_rule_what_if,
    reporting.bonus_tier_distribution,
    daily.day_pricing,
    daily.worker_day_counters,
])
def test_current_tickets_are_spread_by_ticket_rows(spark, sf_tiny, job):
    found, expected = partitions(job, spark, sf_tiny, "service_id")
    assert expected > spark.sparkContext.defaultParallelism and found == {expected}

"""Staffing, follow-up and budget jobs: equivalent SQL on the sample tables, rules on hand-built rows."""

import datetime as dt
import shutil

import pytest

from fieldpay.operators import outlook, staffing
from fieldpay.plans import daily, planning
from tests.builders import roster_row, tables, ticket
from tests.sql_check import assert_same, run_sql

CASES = {
    "inferred_shifts": (planning.inferred_shifts, planning.INFERRED_SHIFTS_SQL),
    "branch_peak_load": (planning.branch_peak_load, planning.BRANCH_PEAK_LOAD_SQL),
    "infraction_streaks": (planning.infraction_streaks, planning.INFRACTION_STREAKS_SQL),
    "unusual_branch_days": (planning.unusual_branch_days, planning.UNUSUAL_BRANCH_DAYS_SQL),
    "bonus_ladder_for_budget": (planning.bonus_ladder_for_budget, planning.BONUS_LADDER_FOR_BUDGET_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_matches_equivalent_sql(spark, sf_small, name):
    job, sql = CASES[name]
    assert assert_same(job(spark, sf_small), sf_small, sql) > 0


def test_peak_load_over_midnight_and_quiet_days(spark):
    at = lambda day, hour=0, minute=0: dt.datetime(2025, 9, day, hour, minute)
    t = tables(spark, tickets=[ticket(opened=at(1, 23), closed=at(4)), ticket(opened=at(1, 10), closed=at(1, 11)), ticket(opened=at(1, 11), closed=at(1, 12)),
                               ticket(opened=at(2, 8), closed=at(2, 9, 30)), ticket(opened=at(2, 5), closed=at(2, 5)), ticket(opened=at(1), closed=None)],
               roster=[roster_row(day=dt.date(2025, 9, 2)), roster_row(worker_id=2, day=dt.date(2025, 9, 2), login_status="absent")])
    got = {r.day.day: (r.peak, r.peak_at, r.present, r.overload_seconds) for r in staffing.branch_peak_load(t.service_tickets, t.shift_roster).collect()}
    assert got == {1: (1, at(1, 10), 0, 3 * 3600), 2: (2, at(2, 8), 1, 5400), 3: (1, at(3), 0, 86400)}


def test_shifts_go_past_midnight_and_end_after_the_gap(spark):
    at = lambda day, hour, minute=0: dt.datetime(2025, 9, day, hour, minute)
    t = tables(spark, tickets=[ticket(opened=at(1, 20)), ticket(opened=at(2, 4)), ticket(opened=at(2, 12, 1)), ticket(opened=at(9, 9)), ticket(worker_id=2, opened=at(1, 9))],
               roster=[roster_row(day=dt.date(2025, 9, 1)), roster_row(day=dt.date(2025, 9, 9)), roster_row(worker_id=2, day=dt.date(2025, 9, 1))])
    rows = staffing.inferred_shifts(daily.BonusModel(t).assigned).orderBy("shift_start").collect()
    assert [(r.shift_start, r.tickets, r.unrostered, r.roster_date, r.points) for r in rows] == [
        (at(1, 20), 2, 1, dt.date(2025, 9, 1), 2.0), (at(2, 12, 1), 1, 1, None, 1.0)]


def test_active_workers_come_from_stored_days(spark, sf_small, tmp_path):
    copy = shutil.copytree(sf_small, tmp_path / "tables")
    path = planning.store_daily_activity(spark, str(copy), str(tmp_path / "activity"))
    copy.chmod(0o755)  # the original may be read-only
    (copy / "service_tickets.parquet").unlink()
    for start, end in (("2025-09-01", "2025-10-31"), ("2025-09-10", "2025-09-12"), ("2024-01-01", "2024-01-02")):
        got = {(r.level, r.region, r.branch): r.workers_est for r in planning.active_workers_by_range(spark, str(copy), start, end, path).collect()}
        want = {(lv, region, branch): n for lv, region, branch, n in run_sql(sf_small, planning.EXACT_ACTIVE_WORKERS_SQL.format(start=start, end=end))[1]}
        assert set(got) == set(want)
        assert sum(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in want.items()) >= 0.95 * len(want)


def test_forecast_of_the_running_half_month(spark, sf_small, monkeypatch):
    cutoff = dt.date(2025, 10, 22)
    rows = {r.branch: r for r in planning.bonus_spend_forecast(spark, sf_small, cutoff).collect()}
    assert all(r.remaining >= 0 and r.period == "2025-10-Q2" and r.expected == r.earned + r.remaining for r in rows.values())
    actual = {}
    for r in daily.day_pricing(spark, sf_small).filter(f"work_date between '{cutoff}' and '2025-10-31'").collect():
        actual[r.branch] = actual.get(r.branch, 0) + r.total_bonus
    total = sum(actual.values())
    assert abs(sum(r.remaining for r in rows.values()) - total) < 0.25 * total


def test_present_budget_keeps_the_present_ladder(spark):
    days = spark.createDataFrame([("car", 0.1, 40.0, 0.0, 100.0), ("car", 0.15, 40.0, 15.0, 110.0), ("car", None, 40.0, 0.0, 40.0), ("motorcycle", 0.0, 40.0, 0.0, 40.0)],
                                 "vehicle string, ratio double, goal_bonus double, extra_bonus double, total_bonus double")
    (same,) = outlook.ladders_for_budgets(days, [100])
    assert same == (100, 290.0, 0.15, 0.3, 290.0, 0)
    assert outlook.ladders_for_budgets(days.limit(0), [100]) == [(100, 0.0, 0.15, 0.3, 0.0, 0)]

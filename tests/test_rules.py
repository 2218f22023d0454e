"""Programme rules on hand-built rows: bonus tiers, thresholds, work dates and penalties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldpay.functions.calendar import period_id, reporting_day
from fieldpay.operators import penalties, roster
from fieldpay.plans.model import BonusModel
from fieldpay.rules import PenaltyRules
from tests.builders import roster_row, tables, ticket, trip


def price(spark, tickets, vehicle_rows=None, trips=()):
    model = BonusModel(tables(spark, tickets=tickets, roster=[roster_row()], trips=trips))
    return model.priced.collect()


BONUS_CASES = [
    ("car, 5 services", [ticket() for _ in range(5)], 5, 0.0, 0.0),
    ("car, 6 services", [ticket() for _ in range(6)], 6, 0.0, 100.0),
    ("car, 8 services, 2 swapped", [ticket(swap=1) for _ in range(2)] + [ticket() for _ in range(6)], 8, 0.25, 140.0),
    ("car, 20 services, 3 swapped", [ticket(swap=1) for _ in range(3)] + [ticket() for _ in range(17)], 20, 0.15, 500.0),
    ("car, 10 services, 3 swapped", [ticket(swap=1) for _ in range(3)] + [ticket() for _ in range(7)], 10, 0.30, 100.0),
    ("car, 6 completed recoveries", [ticket(group=2) for _ in range(6)], 6, None, 40.0),
    ("car, 1 swap and 4 cancelled half recoveries",
     [ticket(swap=1)] + [ticket(group=2, stype=85, status=4) for _ in range(4)], 7, -1.0, 137.5),
    ("motorcycle, 4 services, one of type 53",
     [ticket(vehicle="motorcycle", stype=53)] + [ticket(vehicle="motorcycle") for _ in range(3)], 5, 0.0, 40.0),
    ("motorcycle, 5 services and a completed half recovery",
     [ticket(vehicle="motorcycle") for _ in range(5)] + [ticket(vehicle="motorcycle", group=2, stype=85)], 5.5, 0.0, 47.5),
    ("4 motorcycle services and 1 car service",
     [ticket(vehicle="motorcycle") for _ in range(4)] + [ticket(vehicle="car")], 5, 0.0, 0.0),
]


@pytest.mark.parametrize("label,tickets,points,ratio,total", BONUS_CASES, ids=[c[0] for c in BONUS_CASES])
def test_bonus_tiers(spark, label, tickets, points, ratio, total):
    [row] = price(spark, tickets)
    assert row.points == points
    assert row.swap_ratio == ratio
    assert row.total_bonus == total


def test_swap_ratio_rounds_halves_away_from_zero(spark):
    # 23 swaps over 40 countable services: 0.575 rounds to 0.58.
    rows = [ticket(swap=1) for _ in range(23)] + [ticket() for _ in range(17)]
    [row] = price(spark, rows)
    assert row.swap_ratio == 0.58


def test_night_close_before_ten_moves_back_a_day(spark):
    night = roster_row(start=22 * 3600, end=6 * 3600)
    opened = dt.datetime(2025, 9, 10, 23, 0)
    early = ticket(opened=opened, closed=dt.datetime(2025, 9, 11, 9, 59))
    late = ticket(opened=opened, closed=dt.datetime(2025, 9, 11, 10, 0))
    model = BonusModel(tables(spark, tickets=[early, late], roster=[night]))
    dates = {r.service_id: r.work_date for r in model.assigned.collect()}
    assert dates[early[0]] == dt.date(2025, 9, 10)
    assert dates[late[0]] == dt.date(2025, 9, 11)


def test_speed_thresholds_and_motorcycle_exemption(spark):
    day = dt.datetime(2025, 9, 10, 11, 0)
    cases = {1: 95.9, 2: 96.0, 3: 120.0}
    tickets_ = [ticket(worker_id=w) for w in cases] + [ticket(worker_id=4, vehicle="motorcycle")]
    roster_ = [roster_row(worker_id=w) for w in (1, 2, 3, 4)]
    trips_ = [trip(worker_id=w, speed=s, started=day) for w, s in cases.items()] + [trip(worker_id=4, speed=130.0)]
    model = BonusModel(tables(spark, tickets=tickets_, roster=roster_, trips=trips_))
    flags = {r.worker_id: (r.speeding, r.severe_speeding) for r in model.priced.collect()}
    assert flags == {1: (0, 0), 2: (1, 0), 3: (1, 1), 4: (0, 1)}


def test_no_trip_leaves_flags_null(spark):
    [row] = price(spark, [ticket()])
    assert row.speeding is None and row.severe_speeding is None


def test_on_time_boundary(spark):
    opened = dt.datetime(2025, 9, 10, 10, 0)
    fast = ticket(opened=opened, closed=opened + dt.timedelta(minutes=89, seconds=59))
    slow = ticket(opened=opened, closed=opened + dt.timedelta(minutes=90))
    model = BonusModel(tables(spark, tickets=[fast, slow], roster=[roster_row()]))
    [m] = model.branch_metrics.collect()
    assert (m.total_services, m.under_90, m.on_time_share, m.headcount) == (2, 1, 0.5, 1)


def test_clock_grace(spark):
    rows = [roster_row(worker_id=1, login=8 * 3600 + 15 * 60 + 59), roster_row(worker_id=2, login=8 * 3600 + 16 * 60),
            roster_row(worker_id=3, login=None, logout=None, login_status="absent")]
    t = tables(spark, roster=rows)
    t = t.__class__(**{**t.__dict__, "shift_roster": t.shift_roster.withColumn(
        "login_time", F.when(F.col("worker_id") == 3, F.lit(None)).otherwise(F.col("login_time")))})
    flags = {r.worker_id: r.late_login for r in roster.clock_flags(t.shift_roster).collect()}
    assert flags == {1: 0, 2: 1, 3: 0}


def test_half_month_ids(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 15),), (dt.date(2024, 2, 16),)], "d date")
    assert [r.p for r in df.select(period_id(F.col("d")).alias("p")).collect()] == ["2024-02-Q1", "2024-02-Q2"]


def test_reporting_day_override_and_lag():
    now = dt.datetime(2025, 11, 2, 2, 0, tzinfo=dt.timezone.utc)  # 23:00 on Nov 1 in São Paulo
    assert reporting_day(None, now=now) == dt.date(2025, 10, 30)
    assert reporting_day("2025-10-15", now=now) == dt.date(2025, 10, 15)
    assert reporting_day("not a date", now=now) == dt.date(2025, 10, 30)


# Penalty scenario: one worker's half month with bonuses 100 (a speeding day), 70 and 40.
AS_OF = dt.date(2025, 9, 15)
BASE_DAYS = [(dt.date(2025, 9, 2), 100.0, 1), (dt.date(2025, 9, 3), 70.0, 0), (dt.date(2025, 9, 4), 40.0, 0)]


def priced_rows(spark, days=BASE_DAYS, branch="BR1"):
    rows = [(d, "day", branch, "Ana Silva", 1, "car", 8.0, 0.25, total, speeding, 0) for d, total, speeding in days]
    return spark.createDataFrame(rows, "work_date date, shift string, branch string, worker_name string, "
                                       "worker_id bigint, vehicle string, service_qty double, swap_ratio double, "
                                       "total_bonus double, speeding int, severe_speeding int")


def plan_rows(spark, headcount=5):
    return spark.createDataFrame([("BR1", "City", headcount, None)], "branch string, city string, "
                                 "planned_headcount int, regional_manager string")


def ledger(spark, infractions_rows, base="final_bonus", headcount=5, days=BASE_DAYS):
    roster_df = tables(spark, roster=infractions_rows).shift_roster
    rules = PenaltyRules(base=base)
    period_base = penalties.period_base(priced_rows(spark, days), plan_rows(spark, headcount), AS_OF, rules)
    infr = penalties.infractions(roster_df, AS_OF)
    return sorted((r.kind, r.amount_lost, r.date, tuple(r.dates or ())) for r in
                  penalties.penalty_ledger(period_base, infr, base).collect())


def test_absence_forfeits_the_period_on_both_bases(spark):
    rows = [roster_row(day=dt.date(2025, 9, 5), login_status="absent"),
            roster_row(day=dt.date(2025, 9, 6), login_status="late")]
    assert ledger(spark, rows) == [("absence", 110.0, None, ("2025-09-05",))]
    assert ledger(spark, rows, base="total_bonus") == [("absence", 210.0, None, ("2025-09-05",))]


def test_late_and_early_on_one_date_count_once(spark):
    rows = [roster_row(day=dt.date(2025, 9, 5), login_status="late", logout_status="early")]
    assert ledger(spark, rows) == [("lateness", 70.0, "2025-09-05", ())]


def test_four_late_dates_forfeit_the_three_best_days(spark):
    rows = [roster_row(day=dt.date(2025, 9, d), login_status="late") for d in (5, 6, 7, 8)]
    got = ledger(spark, rows)
    assert sorted(a for _, a, _, _ in got) == [0.0, 40.0, 70.0]
    assert [d for _, _, d, _ in sorted(got, key=lambda x: x[2])] == ["2025-09-05", "2025-09-06", "2025-09-07"]


def test_day_off_and_small_branch_give_nothing(spark):
    off = [roster_row(day=dt.date(2025, 9, 5), login_status="absent", day_type="off")]
    assert ledger(spark, off) == []
    absent = [roster_row(day=dt.date(2025, 9, 5), login_status="absent")]
    assert ledger(spark, absent, headcount=3) == []


def test_absence_with_only_a_speeding_bonus_keeps_the_period(spark):
    rows = [roster_row(day=dt.date(2025, 9, 5), login_status="absent")]
    days = [(dt.date(2025, 9, 2), 100.0, 1)]
    assert ledger(spark, rows, days=days) == [("absence", 0.0, None, ("2025-09-05",))]
    roster_df = tables(spark, roster=rows).shift_roster
    base = penalties.period_base(priced_rows(spark, days), plan_rows(spark), AS_OF)
    [summary] = penalties.penalty_summary(
        penalties.penalty_ledger(base, penalties.infractions(roster_df, AS_OF))).collect()
    assert summary.lost_period is False and summary.absence_loss == 0.0


def test_empty_inputs_give_an_empty_ledger_with_full_schema(spark):
    empty = priced_rows(spark).limit(0)
    roster_df = tables(spark).shift_roster
    out = penalties.penalty_ledger(penalties.period_base(empty, plan_rows(spark), AS_OF),
                                   penalties.infractions(roster_df, AS_OF))
    assert out.count() == 0
    assert out.columns == ["worker_id", "period", "kind", "amount_lost", "dates", "date"]


def test_losses_never_exceed_the_base_and_kinds_exclude_each_other(spark, sf_small):
    from fieldpay.plans import penalty
    plan = penalty.plan_for(spark, sf_small, None)
    led = plan.ledger()
    per_worker = led.groupBy("worker_id", "period").agg(F.sum("amount_lost").alias("lost"),
                                                         F.count_distinct("kind").alias("kinds"))
    base = plan.base.groupBy("worker_id", "period").agg(F.sum("final_bonus").alias("base"))
    bad = per_worker.join(base, ["worker_id", "period"]).filter((F.col("lost") > F.col("base") + 1e-9) | (F.col("kinds") > 1))
    assert led.count() > 0 and bad.count() == 0


def test_message_template_escapes_values_and_keeps_other_text(spark):
    from fieldpay.operators.notifications import render_template
    # Made-up event values with characters that must be escaped.
    df = spark.createDataFrame([("Zé <b>", "BR&1", None, 7, "10.00", "Sim", "Não", "O'Neil \"x\"")],
                               "first_name string, branch string, date_text string, quantity int, bonus_text string, "
                               "speeding_text string, late_text string, early_text string")
    template = "Olá {first_name} @ {branch} [{date_text}] {quantity}/{bonus_text} {unknown} {speeding_text}{early_text}"
    [row] = df.select(render_template(template).alias("m")).collect()
    assert row.m == ("Olá Zé &lt;b&gt; @ BR&amp;1 [] 7/10.00 {unknown} Sim"
                     "O&#x27;Neil &quot;x&quot;")


def test_money_text_has_two_decimals_without_grouping(spark):
    from fieldpay.functions.text import money_text
    df = spark.createDataFrame([(137.5,), (1234567.0,), (0.0,)], "x double")
    assert [r.t for r in df.select(money_text(F.col("x")).alias("t")).collect()] == ["137.50", "1234567.00", "0.00"]


def test_bonus_never_falls_as_points_rise_at_a_fixed_tier(spark):
    from fieldpay.operators.pricing import price_days
    rows = [(vehicle, q / 2.0) for vehicle in ("car", "motorcycle") for q in range(0, 61)]
    days = spark.createDataFrame(
        [(v, q, 0.0, 0, 0, 0, 0) for v, q in rows],
        "vehicle string, service_qty double, default_recoveries double, swaps bigint, cancelled_recoveries bigint, "
        "support_recoveries bigint, probable_swaps bigint")
    priced = price_days(days).select("vehicle", "points", "total_bonus", "multiplier").collect()
    for vehicle in ("car", "motorcycle"):
        series = sorted((r.points, r.total_bonus) for r in priced if r.vehicle == vehicle)
        assert all(a[1] <= b[1] for a, b in zip(series, series[1:]))
        # With no services at all the ratio has no denominator, which pays multiplier 1.
        tiers = {r.multiplier for r in priced if r.vehicle == vehicle and r.points > 0}
        assert tiers == ({2.5} if vehicle == "car" else {1.0})


def test_delivery_summary_counts_outcomes(spark):
    from fieldpay.operators.notifications import delivery_summary
    outcomes = spark.createDataFrame([("a", True), ("b", True), ("c", False)], "event_key string, success boolean")
    [row] = delivery_summary(outcomes).collect()
    assert (row.sent, row.failed, row.success_pct) == (2, 1, 66.7)


def test_recommended_settings_size_shuffles_to_the_input():
    from fieldpay.session import recommended_conf
    conf = recommended_conf(100 * 1024 ** 4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert recommended_conf(1024, 16)["spark.sql.shuffle.partitions"] == "32"

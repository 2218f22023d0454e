"""Reports and data checks on hand-built rows, including odd ones (copies, NULLs, unreadable text)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fieldpay.operators import conduct, policies, reports, roster, staff, tickets
from fieldpay.plans import daily
from fieldpay.sources import schemas
from tests.builders import roster_row, tables, ticket, trip


def test_ticket_quality_counts(spark):
    opened = dt.datetime(2025, 9, 10, 10, 0)
    base = ticket(service_id=1, opened=opened, dispatched="2025-09-10T10:05:00", arrived="10:20:00")
    # Made-up app log text: 1001 accented characters, more than 1000 characters but counted per character.
    long_notes = base[:14] + ("é" * 1001,)
    newer = ticket(service_id=1, opened=opened, status=4, updated=opened + dt.timedelta(days=2), dispatched="",
                   arrived=None)
    other = ticket(service_id=2, opened=opened, worker_id=None, group=None, closed=None, dispatched="garbage",
                   arrived="2025-09-10 10:20:00.123456")
    rows = [base, base, long_notes, newer, other]  # other notes make no copy, and no version of their own
    t = tables(spark, tickets=rows)
    [r] = tickets.ticket_quality_report(t.service_tickets).collect()
    assert (r.raw_rows, r.copies, r.versions) == (5, 1, 1)
    assert (r.no_close, r.no_worker, r.no_group) == (1, 1, 1)
    assert (r.bad_dispatch, r.bad_arrival, r.long_notes) == (2, 4, 1)


def test_roster_name_variants_normalise_spaces_and_case(spark):
    rows = [roster_row(worker_id=1, day=dt.date(2025, 9, d), name=n)
            for d, n in ((1, "JOÃO  SILVA "), (2, "JOÃO SILVA"), (3, "joão silva"), (4, "JOÃO SILVA"))]
    rows += [roster_row(worker_id=2, day=dt.date(2025, 9, 1), name="ANA")]
    [r] = roster.roster_name_variants(tables(spark, roster=rows).shift_roster).collect()
    assert (r.worker_id, r.variants, r.normalised_variants, r.days) == (1, 3, 1, 4)


def test_duplicate_roster_rows_tell_identical_copies(spark):
    day = dt.date(2025, 9, 1)
    rows = [roster_row(worker_id=1, day=day)] * 3 + [roster_row(worker_id=2, day=day),
                                                     roster_row(worker_id=2, day=day, login_status="late")]
    got = {r.worker_id: (r.copies, r.identical) for r in
           roster.duplicate_roster_rows(tables(spark, roster=rows).shift_roster).collect()}
    assert got == {1: (3, True), 2: (2, False)}


def test_late_telemetry_changes_flags(spark):
    day = dt.datetime(2025, 9, 10, 11, 0)
    late = day + dt.timedelta(days=2)
    trips = [trip(worker_id=1, speed=100.0, started=day, received=late),   # only late trip: changed
             trip(worker_id=2, speed=50.0, started=day), trip(worker_id=2, speed=130.0, started=day, received=late),
             trip(worker_id=3, speed=99.0, started=day)]
    trips.append(trips[-1])  # a re-sent copy
    [r] = conduct.late_telemetry_impact(tables(spark, trips=trips).trip_speeds).collect()
    assert (r.trips, r.late_trips, r.flags_changed) == (4, 2, 2)


def test_document_shares_and_offsets(spark):
    at = dt.datetime(2025, 9, 1, 9, 0)
    rows, sid = [], 0
    for status, n in (("requested", 10), ("approved", 60), ("rejected", 20), (None, 5)):
        for _ in range(n):
            sid += 1
            rows.append((sid, sid, "driver_licence", status, at if status else None))
    # An older rejected upload replaced by a later approval for the same person and type.
    rows.append((1000, 11, "driver_licence", "rejected", at - dt.timedelta(days=3)))
    t = tables(spark, submissions=rows)
    got = {r.status: (r.docs, round(r.share, 2), round(r.start_share, 2))
           for r in reports.status_breakdown(t.doc_submissions).collect()}
    assert got == {"requested": (10, 0.11, 0.0), "approved": (60, 0.67, 0.11), "rejected": (20, 0.22, 0.78)}
    [rate] = reports.submission_rate(t.doc_submissions).collect()
    assert (rate.submitted, rate.not_submitted) == (90, 5)


def test_eligibility_and_staff_conflicts(spark):
    rows = [("E1", 7, "Ana Lima", None, "field_agent", "BR1", "1", False, dt.date(2020, 1, 1)),
            ("E2", 7, "Ana Lima", "a@example.com", "field_assistant", "BR1", "1", None, dt.date(2019, 1, 1)),
            ("E3", 7, "Ana Lima", "a@example.com", "field_agent", "BR1", "1", True, dt.date(2018, 1, 1)),
            ("E4", None, "Bo Reis", "b@example.com", "field_agent", "BR1", "1", False, dt.date(2021, 1, 1)),
            ("E5", 8, "Caio Dias", "c@example.com", None, "BR2", "2", False, dt.date(2021, 1, 1))]
    df = spark.createDataFrame(rows, schemas.STAFF)
    assert sorted(r.employee_id for r in staff.eligible_employees(df).collect()) == ["E1", "E4"]
    [c] = staff.staff_ref_conflicts(df).collect()
    assert (c.worker_ref, c.records, c.eligible, c.terminated, list(c.employee_ids)) == (7, 3, 1, 1, ["E1", "E2", "E3"])


def test_tool_charges_reverse_and_floor(spark):
    from decimal import Decimal
    base = spark.createDataFrame([(1, "2025-09-Q1", 100.0), (2, "2025-09-Q1", 30.0), (3, "2025-09-Q1", 0.0)],
                                 "worker_id bigint, period string, final_bonus double")
    at = dt.datetime(2025, 9, 5, 9, 0)
    losses = spark.createDataFrame(
        [(1, 1, dt.date(2025, 9, 3), "jack", Decimal("40.00"), at), (2, 1, dt.date(2025, 9, 4), "jack", Decimal("-10.00"), at),
         (3, 2, dt.date(2025, 9, 4), "cable", Decimal("50.00"), at), (4, 2, dt.date(2025, 9, 4), "cable", None, at),
         (5, 3, dt.date(2025, 9, 4), "cable", Decimal("20.00"), at), (6, 1, dt.date(2025, 9, 20), "jack", Decimal("5.00"), at)],
        schemas.TOOL_LOSSES)
    charges = policies.tool_charges(losses, dt.date(2025, 9, 15))
    got = {r.worker_id: (float(r.charges), r.net, r.deducted) for r in policies.tool_deductions(base, charges).collect()}
    assert got == {1: (30.0, 70.0, 30.0), 2: (50.0, 0.0, 30.0), 3: (20.0, 0.0, 0.0)}


def test_leaderboard_ties_go_to_the_smaller_worker_id(spark):
    rows = [(dt.date(2025, 9, 2), "BR1", w, b) for w, b in ((5, 100.0), (3, 100.0), (4, 100.0), (9, 50.0), (1, 10.0))]
    priced = spark.createDataFrame(rows, "work_date date, branch string, worker_id bigint, total_bonus double")
    got = [(r.place, r.worker_id) for r in reports.branch_leaderboard(priced, 3).orderBy("place").collect()]
    assert got == [(1, 3), (2, 4), (3, 5)]


def test_headcount_against_a_missing_plan(spark):
    day = dt.date(2025, 9, 1)
    rows = [roster_row(worker_id=1, day=day), roster_row(worker_id=2, day=day, login_status="absent"),
            roster_row(worker_id=3, day=day, day_type="off", login_status=None), roster_row(worker_id=1, day=day)]
    rows += [roster_row(worker_id=4, day=day, branch="BR2")]
    plan = spark.createDataFrame([("BR1", "City", 5, None)], schemas.BRANCH_PLAN)
    got = {r.branch: (r.rostered, r.absent, r.present, r.planned, r.gap)
           for r in roster.headcount_vs_plan(tables(spark, roster=rows).shift_roster, plan).collect()}
    assert got == {"BR1": (2, 1, 1, 5, 4), "BR2": (1, 0, 1, None, None)}


def test_speeding_repeat_offenders_need_enough_days(spark):
    trips = [trip(worker_id=1, speed=97.0, started=dt.datetime(2025, 9, d, 10, 0)) for d in (1, 2, 3)]
    trips += [trip(worker_id=2, speed=121.0, started=dt.datetime(2025, 9, d, 10, 0)) for d in (1, 2)]
    trips += [trip(worker_id=1, speed=655.35, started=dt.datetime(2025, 9, 3, 12, 0))]
    got = [(r.worker_id, r.period, r.speeding_days, r.severe_days, r.top_speed)
           for r in conduct.speeding_repeat_offenders(tables(spark, trips=trips).trip_speeds, 3).collect()]
    assert got == [(1, "2025-09-Q1", 3, 1, 655.35)]


def test_collective_gate_without_metrics_holds_the_bonus(spark):
    priced = spark.createDataFrame(
        [(dt.date(2025, 9, 2), "day", "BR1", "Ana", 1, 100.0), (dt.date(2025, 9, 2), "day", "BR2", "Bia", 2, 80.0)],
        "work_date date, shift string, branch string, worker_name string, worker_id bigint, total_bonus double")
    metrics = spark.createDataFrame([("BR1", dt.date(2025, 9, 2), 5, 0.9, 0.2)],
                                    "branch string, close_date date, headcount bigint, on_time_share double, "
                                    "recovery_share double")
    got = {r.branch: (r.released, r.released_bonus)
           for r in policies.collective_gate(priced, metrics, 0.8, 0.1).collect()}
    assert got == {"BR1": (True, 100.0), "BR2": (False, 0.0)}


def test_severe_speed_forfeits_the_half_month(spark):
    base = spark.createDataFrame(
        [(dt.date(2025, 9, 2), "day", "BR1", "Ana", 1, "2025-09-Q1", 100.0, 0),
         (dt.date(2025, 9, 3), "day", "BR1", "Ana", 1, "2025-09-Q1", 50.0, 1),
         (dt.date(2025, 9, 17), "day", "BR1", "Ana", 1, "2025-09-Q2", 70.0, None)],
        "work_date date, shift string, branch string, worker_name string, worker_id bigint, period string, "
        "final_bonus double, severe_speeding int")
    got = sorted((r.period, r.forfeited, r.bonus_after) for r in policies.severe_speed_forfeiture(base).collect())
    assert got == [("2025-09-Q1", True, 0.0), ("2025-09-Q1", True, 0.0), ("2025-09-Q2", False, 70.0)]


def test_attendance_reliability_rates(spark):
    rows = [roster_row(day=dt.date(2025, 9, d), login_status=s, logout_status=o)
            for d, s, o in ((1, "ok", "ok"), (2, "late", "early"), (3, "absent", None), (4, "ok", "early"))]
    rows += [roster_row(day=dt.date(2025, 9, 5), day_type="off", login_status="absent"), rows[0]]
    [r] = roster.attendance_reliability(tables(spark, roster=rows).shift_roster).collect()
    assert (r.work_days, r.absences, r.lates, r.earlies, r.absence_rate, r.late_rate) == (4, 1, 1, 2, 0.25, 0.5)


def test_messages_count_once_whatever_their_attempts(spark):
    """Attempts made up for the test."""
    day = dt.date(2025, 9, 1)
    rows = [(day, i, 500) for i in range(16)] + [(day, i, 200 + i % 2) for i in range(15)] + [(day, 1, None), (day, 15, 202), (day, 15, 202)]
    got = reports.delivery_summary(spark.createDataFrame(rows, "event_day date, event_id long, http_status int")).collect()
    assert [tuple(r) for r in got] == [(day, 15, 1, 93.8)]


def test_tickets_of_a_day_add_up_to_its_counters(spark, sf_small):
    key = ["work_date", "shift", "branch", "worker_name", "worker_id"]
    columns = {"weight": "service_qty", "default_recovery": "default_recoveries", "swap": "swaps", "cancelled_recovery": "cancelled_recoveries",
               "support_recovery": "support_recoveries", "probable_swap": "probable_swaps", "points": "points"}
    detail = daily.worker_day_detail(spark, sf_small)
    summed = detail.groupBy(*key, "vehicle").agg(*(F.sum(c).cast("double").alias(n) for c, n in columns.items()))
    days = daily.worker_day_counters(spark, sf_small).join(daily.day_pricing(spark, sf_small).select(*key, "points"), key)
    days = days.select(*key, "vehicle", *(F.col(n).cast("double") for n in columns.values()))
    assert days.count() > 0 and summed.exceptAll(days).isEmpty() and days.exceptAll(summed).isEmpty()
    row = detail.first()
    one = daily.worker_day_detail(spark, sf_small, row.worker_id, row.work_date)
    assert sorted(map(str, one.collect())) == sorted(map(str, detail.filter((F.col("worker_id") == row.worker_id) & (F.col("work_date") == F.lit(row.work_date))).collect()))

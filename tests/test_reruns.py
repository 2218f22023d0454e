"""Reruns and odd parameters: stored tables follow the data, also where a day or period lost all its rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldpay.__main__ import parameter
from fieldpay.functions.calendar import py_period_end
from fieldpay.operators.risk import absence_risk_scores, roc_auc
from fieldpay.plans import notify, penalty
from fieldpay.plans.daily import bonus_rules
from fieldpay.sources.schemas import INPUT_SCHEMAS
from fieldpay.sources.tables import Tables
from fieldpay.streaming import live

DAY = dt.date(2025, 10, 30)


def tables_with(spark, source, folder, **changed):
    """A copy of the input tables in which some are replaced."""
    for name in INPUT_SCHEMAS:
        changed.get(name, spark.read.parquet(f"{source}/{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_outbox_of_a_day_that_lost_its_events_is_empty(spark, sf_tiny, tmp_path):
    target = str(tmp_path / "outbox")
    nobody = tables_with(spark, sf_tiny, tmp_path / "t", staff=spark.read.parquet(f"{sf_tiny}/staff.parquet").limit(0))
    assert notify.write_outbox(spark, nobody, DAY, target=str(tmp_path / "new")).count() == 0
    assert notify.write_outbox(spark, sf_tiny, DAY, target=target).count() > 0
    assert notify.write_outbox(spark, nobody, DAY, target=target).count() == 0


def test_ledger_periods_follow_the_data_and_can_be_rerun_alone(spark, sf_tiny, tmp_path):
    target = str(tmp_path / "ledger")
    before = penalty.penalties_all_periods(spark, sf_tiny, target=target).collect()
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "ledger").glob("period=*/part-*")}
    again = penalty.penalties_all_periods(spark, sf_tiny, target=target, as_of="2025-10-31").collect()
    assert sorted(map(str, again)) == sorted(map(str, before))
    assert all(p.stat().st_mtime_ns == t for p, t in files.items() if "2025-10-Q2" not in str(p))
    roster = spark.read.parquet(f"{sf_tiny}/shift_roster.parquet").filter(F.col("shift_date") >= F.lit(dt.date(2025, 10, 1)))
    left = penalty.penalties_all_periods(spark, tables_with(spark, sf_tiny, tmp_path / "t", shift_roster=roster), target=target)
    assert {r.period for r in left.collect()} <= {"2025-10-Q1", "2025-10-Q2"}


def test_a_ticket_that_changes_its_date_is_counted_once(spark, sf_tiny, tmp_path):
    tickets = spark.read.schema(INPUT_SCHEMAS["service_tickets"]).parquet(f"{sf_tiny}/service_tickets.parquet").filter("opened_at is not null").limit(1)
    moved = tickets.withColumn("opened_at", F.expr("opened_at + interval 40 days")).withColumn("updated_at", F.expr("updated_at + interval 1 day"))
    for rows in (tickets, moved):
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        board = live.live_branch_counts(spark, str(tmp_path / "in"), str(tmp_path / "work")).collect()
        assert [r.tickets for r in board] == [1]


def test_alerts_start_with_trips_that_are_not_fast(spark, tmp_path):
    row = (1, 5, dt.datetime(2025, 9, 1, 8), dt.datetime(2025, 9, 1, 9), dt.datetime(2025, 9, 1, 9), 50.0, 3.0)
    for speed, alerts in ((50.0, 0), (99.0, 1)):
        spark.createDataFrame([(*row[:5], speed, 3.0)], "trip_id long, worker_id long, started_at timestamp_ntz, ended_at timestamp_ntz, "
                              "received_at timestamp_ntz, max_speed_kmh double, distance_km double").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        assert live.live_speed_alerts(spark, str(tmp_path / "in"), str(tmp_path / "work")).count() == alerts


def test_risk_without_history_and_parameters(spark, sf_tiny):
    roster = spark.read.parquet(f"{sf_tiny}/shift_roster.parquet")
    scores = absence_risk_scores(roster, dt.date(2025, 9, 1))
    assert {r.risk for r in scores.select("risk").distinct().collect()} == {0.0}
    assert roc_auc(scores.limit(0), roster).first().auc is None
    assert parameter("excluded_workers", "123, 4") == (123, 4) and parameter("excluded_managers", "Pilot Region") == ("Pilot Region",)
    for wrong in (lambda: bonus_rules("123"), lambda: penalty.penalty_rules("Pilot Region")):
        with pytest.raises(TypeError):
            wrong()
    with pytest.raises(ValueError):
        notify.daily_run(spark, sf_tiny, DAY, send=True)


def test_restatement_shows_what_late_rows_changed(spark, sf_tiny, tmp_path):
    best = penalty.worker_period_statement(spark, sf_tiny, as_of=None, target=str(tmp_path / "now")).orderBy(F.col("net").desc()).first()
    period, end = best.period, py_period_end(best.period)
    drawn_up = end + dt.timedelta(days=2)
    assert best.net > 10
    # A made-up tool loss that is reported after the statement was drawn up.
    losses = spark.read.parquet(f"{sf_tiny}/tool_losses.parquet")
    late = spark.createDataFrame([(-1, best.worker_id, end, "drill", Decimal(10), dt.datetime.combine(drawn_up, dt.time()))], INPUT_SCHEMAS["tool_losses"])
    source = tables_with(spark, sf_tiny, tmp_path / "late", tool_losses=losses.unionByName(late))
    rows = penalty.half_month_restatement(spark, source, period, workspace=str(tmp_path / "run")).collect()
    [r] = [r for r in rows if r.worker_id == best.worker_id]
    assert r.tool_change == 10 and abs(r.net_after - (float(best.net) - 10)) < 0.006
    # Without the late rows, the statement is the one that was paid.
    known = Tables.from_folder(spark, source).known_before(drawn_up)
    source = tables_with(spark, source, tmp_path / "known", **vars(known))
    again = penalty.half_month_restatement(spark, source, period, workspace=str(tmp_path / "run")).collect()
    assert {(a.worker_id, a.net_before) for a in again} == {(a.worker_id, a.net_before) for a in rows}
    assert not any(a.adjustment or a.gross_change or a.tool_change for a in again)

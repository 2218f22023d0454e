"""Histories of tickets and bonuses against states rebuilt from scratch for past dates."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fieldpay.operators import history, pricing, services, tickets
from fieldpay.operators.services import WORKER_DAY_KEY
from fieldpay.plans import history as jobs
from fieldpay.plans.model import BonusModel
from fieldpay.session import stage_scope
from fieldpay.sources import history_table, sinks
from fieldpay.sources.tables import Tables
from tests.builders import roster_row, tables, ticket, trip
from tests.sql_check import assert_same

AT = dt.datetime


def bonuses(tables_known, *values):
    model = BonusModel(tables_known)
    return {tuple(r) for r in pricing.price_days(model.days, model.rules).select(*WORKER_DAY_KEY, *values).collect()}


def test_ticket_history_equals_sql(spark, sf_small, tmp_path):
    for _ in range(2):  # the second run merges the same batch again
        got = jobs.ticket_status_history(spark, sf_small, str(tmp_path / "history"))
        assert assert_same(got, sf_small, jobs.TICKET_STATUS_HISTORY_SQL) > 0


def test_batches_in_any_order_give_the_same_history(spark, tmp_path, monkeypatch):
    versions = [ticket(service_id=i % 5, status=1 + n % 4, opened=AT(2025, 8 + i % 3, 10 + i), updated=AT(2025, 11, 1 + n)) for i in range(5) for n in range(6)]
    rows = tables(spark, tickets=versions).service_tickets
    want = {tuple(r) for r in tickets.ticket_versions(rows).select(*history_table.HISTORY_COLUMNS).collect()}
    target = str(tmp_path / "history")
    days = [F.dayofmonth("updated_at").isin(*d) for d in ((3, 5), (1,), (6, 2), (1, 4))]
    with stage_scope(spark):
        history_table.merge_history(spark, rows.filter(days[0]), target)
        with monkeypatch.context() as patch:
            replace_partitions = sinks.replace_partitions

            def stops(*args, **kwargs):
                replace_partitions(*args, **kwargs)
                raise RuntimeError("stopped")

            patch.setattr(sinks, "replace_partitions", stops)
            with pytest.raises(RuntimeError):
                history_table.merge_history(spark, rows.filter(days[1]), target)
        for d in days[1:]:
            history_table.merge_history(spark, rows.filter(d), target)
    assert {tuple(r) for r in history_table.read_history(spark, target).collect()} == want


def test_bonus_history_equals_pricing_at_past_dates(spark, sf_tiny):
    known = Tables.from_folder(spark, sf_tiny)
    rows = jobs.bonus_history(spark, sf_tiny).cache()
    assert rows.groupBy(*WORKER_DAY_KEY, "revision").count().filter("count > 1").isEmpty()
    for instant in (AT(2025, 9, 10, 15, 30), AT(2025, 10, 2, 0, 0), None):
        t = F.lit(str(instant or AT(2030, 1, 1))).cast("timestamp_ntz")
        got = {tuple(r) for r in tickets.valid_at(rows, t).select(*WORKER_DAY_KEY, "points", "total_bonus").collect()}
        assert got and got == bonuses(replace(known, service_tickets=known.service_tickets.filter(F.col("updated_at") <= t)), "points", "total_bonus")


def test_a_day_follows_its_corrections_and_its_vehicle(spark):
    day, night = dt.date(2025, 9, 10), dict(start=22 * 3600, end=6 * 3600)
    six = [ticket(service_id=i, vehicle="motorcycle", updated=AT(2025, 9, 10, 12)) for i in range(1, 7)]
    # A ticket opened the night before closes on the same date: another row of the day, served with a car until it is cancelled.
    other = [ticket(service_id=9, opened=AT(2025, 9, 9, 23), closed=AT(2025, 9, 10, 11), updated=AT(2025, 9, 11)),
             ticket(service_id=9, opened=AT(2025, 9, 9, 23), closed=AT(2025, 9, 10, 11), status=1, updated=AT(2025, 9, 13))]
    t = tables(spark, tickets=six + other, roster=[roster_row(day=day), roster_row(day=dt.date(2025, 9, 9), **night)])
    versions = services.assign_services(tickets.ticket_versions(t.service_tickets), t.shift_roster)
    rows = history.bonus_versions(versions).orderBy("shift", "revision").collect()
    assert [(r.shift, r.revision, r.valid_from, r.valid_to, r.points, r.total_bonus) for r in rows] == [
        ("day", 1, AT(2025, 9, 10, 12), AT(2025, 9, 11), 6.0, 55.0), ("day", 2, AT(2025, 9, 11), AT(2025, 9, 13), 6.0, 100.0),
        ("day", 3, AT(2025, 9, 13), None, 6.0, 55.0), ("night", 1, AT(2025, 9, 11), AT(2025, 9, 13), 1.0, 0.0)]


def test_lag_accuracy_equals_two_pricings(spark):
    made, trips = [], []
    for w in range(1, 9):
        for i in range(6):
            made.append(ticket(worker_id=w, service_id=100 * w + i, updated=AT(2025, 9, 10 + (w * i) % 5, 12)))
            if (w + i) % 4 == 0:
                made.append(ticket(worker_id=w, service_id=100 * w + i, group=3, updated=AT(2025, 9, 15, w)))
        trips.append(trip(worker_id=w, speed=90.0 + w, received=AT(2025, 9, 10 + w)))
    t = tables(spark, tickets=made, roster=[roster_row(worker_id=w) for w in range(1, 9)], trips=trips)

    def reported(known):
        return {tuple(r[:5]): 0.0 if r.speeding == 1 else r.total_bonus for r in BonusModel(known).priced.select(*WORKER_DAY_KEY, "total_bonus", "speeding").collect()}

    final = reported(t)
    versions = services.assign_services(tickets.ticket_versions(t.service_tickets), t.shift_roster)
    got = history.reporting_lag_accuracy(history.bonus_versions(versions, values=("vehicle", "total_bonus")), t.trip_speeds, [1, 3, 6]).collect()
    assert sorted(r.lag_days for r in got) == [1, 3, 6]
    for r in got:
        early = reported(t.known_before(dt.date(2025, 9, 10) + dt.timedelta(days=r.lag_days)))
        keys = {*final, *early}
        gaps = [final.get(k, 0) - early.get(k, 0) for k in keys]
        wrong = sum(final.get(k) != early.get(k) for k in keys)
        assert (r.worker_days, r.wrong, r.wrong_share) == (len(keys), wrong, wrong / len(keys))
        assert (r.underpaid, r.overpaid) == (sum(g for g in gaps if g > 0), -sum(g for g in gaps if g < 0))

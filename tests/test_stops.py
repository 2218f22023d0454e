"""Jobs that stop halfway: the next run completes them without losing or repeating anything."""

import datetime as dt
import shutil
import time

import pytest
from pyspark.sql import functions as F

from fieldpay.plans import notify
from fieldpay.session import stage_scope
from fieldpay.sources import current_table, sinks
from fieldpay.streaming import live
from tests.builders import roster_row, tables, ticket, trip


def test_next_merge_completes_the_months_of_a_stopped_one(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "current")

    def merge(*tickets):
        with stage_scope(spark):
            current_table.merge_versions(spark, tables(spark, tickets=tickets).service_tickets, target)

    def stops_after_removing_a_month(df, path, *args, **kwargs):
        shutil.rmtree(f"{path}/open_month=2025-09")
        raise RuntimeError("stopped")

    merge(ticket(service_id=1), ticket(service_id=2))
    with monkeypatch.context() as patch:
        patch.setattr(current_table.sinks, "replace_partitions", stops_after_removing_a_month)
        with pytest.raises(RuntimeError):
            merge(ticket(service_id=1, status=4, updated=dt.datetime(2025, 9, 12)))
    merge(ticket(service_id=3, opened=dt.datetime(2025, 10, 2)))
    assert {r.service_id: r.status for r in current_table.read_current(spark, target).collect()} == {1: 4, 2: 3, 3: 3}


def test_a_stop_between_chunks_resends_no_delivered_event(spark, sf_small, tmp_path, monkeypatch):
    def run(**options):
        return notify.daily_run(spark, sf_small, day="2025-10-30", workspace=str(tmp_path / "run"), **options)

    events, deliver, chunks = run().count(), notify.notes.deliver, []

    def stops_at_the_third(*args, **kwargs):
        chunks.append(1)
        if len(chunks) == 3:
            raise RuntimeError("stopped")
        return deliver(*args, **kwargs)

    options = {"send": lambda payload: 200, "chunk_events": max(1, events // 12)}
    with monkeypatch.context() as patch:
        patch.setattr(notify.notes, "deliver", stops_at_the_third)
        with pytest.raises(RuntimeError):
            run(**options)
    outcomes = spark.read.schema(notify.notes.OUTCOME_SCHEMA).parquet(str(tmp_path / "run" / "outcomes"))
    assert 0 < outcomes.count() < events
    run(**options)
    again = spark.read.parquet(str(tmp_path / "run" / "outcomes"))
    assert again.count() == again.select("event_key").distinct().count() == events
    assert again.filter(~F.col("success")).isEmpty()


def test_a_finished_part_keeps_its_outcomes_when_another_one_stops_the_job(spark, tmp_path):
    pending = spark.createDataFrame([(f"event {i}", dt.date(2025, 10, 30), str(i)) for i in range(40)], notify.notes.OUTBOX_COLUMNS_SCHEMA)
    log, path = tmp_path / "sent", str(tmp_path / "outcomes")
    log.mkdir()

    def send(payload):
        (log / payload).touch()
        return 200

    def stops(payload):
        if payload == "7":
            time.sleep(5)
            raise SystemExit("stopped")  # not an error of the receiver, so it ends the task
        return send(payload)

    with stage_scope(spark):
        with pytest.raises(Exception):
            notify._deliver_in_parts(pending, path, stops, 0, 4, 10)
        done = spark.read.schema(notify.notes.OUTCOME_SCHEMA).parquet(path).select("event_key")
        assert 0 < done.count() < 40 and done.distinct().count() == done.count()
        notify._deliver_in_parts(pending.join(done, "event_key", "left_anti"), path, send, 0, 4, 10)
    keys = [r.event_key for r in spark.read.parquet(path).collect()]
    assert len(keys) == len(set(keys)) == 40 == len(list(log.iterdir()))


def test_alerts_survive_a_stop_while_their_dates_are_replaced(spark, tmp_path, monkeypatch):
    source, work = str(tmp_path / "trips"), str(tmp_path / "work")

    def arrive(*trips):
        tables(spark, trips=trips).trip_speeds.coalesce(1).write.mode("append").parquet(source)

    def alerts():
        return {(r.worker_id, r.level, r.first_trip_id) for r in live.live_speed_alerts(spark, source, work).collect()}

    def stops_after_removing_a_date(df, path, *args, **kwargs):
        shutil.rmtree(f"{path}/trip_date=2025-09-10")
        raise RuntimeError("stopped")

    arrive(trip(worker_id=1, speed=100.0, trip_id=1))
    assert alerts() == {(1, "speeding", 1)}
    arrive(trip(worker_id=2, speed=130.0, trip_id=2))
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "replace_partitions", stops_after_removing_a_date)
        with pytest.raises(Exception):
            alerts()
    assert alerts() == {(1, "speeding", 1), (2, "speeding", 2), (2, "severe", 2)}


@pytest.mark.parametrize("replaced", [False, True])
def test_boards_count_a_replayed_batch_once(spark, tmp_path, monkeypatch, replaced):
    source, work, replace = str(tmp_path / "tickets"), str(tmp_path / "work"), sinks.replace_partitions
    roster = tables(spark, roster=[roster_row()]).shift_roster

    def arrive(*tickets):
        tables(spark, tickets=tickets).service_tickets.coalesce(1).write.mode("append").parquet(source)

    def board():
        return [(r.worker_id, r.points) for r in live.live_worker_points(spark, source, roster, work).collect()]

    def stops_at_the_board(df, path, *args, **kwargs):
        if replaced or not path.endswith("worker_points"):
            replace(df, path, *args, **kwargs)
        if path.endswith("worker_points"):
            raise RuntimeError("stopped")

    arrive(ticket(service_id=1, worker_id=7))  # not on the roster
    assert board() == []
    arrive(ticket(service_id=1), ticket(service_id=2), ticket(service_id=3, group=3))
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "replace_partitions", stops_at_the_board)
        with pytest.raises(Exception):
            board()
    assert board() == [(1, 2.0)]
    arrive(ticket(service_id=1, updated=dt.datetime(2025, 9, 20)), ticket(service_id=2, status=1, updated=dt.datetime(2025, 9, 20)))
    assert board() == [(1, 1.0)]

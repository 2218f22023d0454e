"""Ingestion, version merge and streaming boards: equivalent SQL, reruns, batch order and restarts."""

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fieldpay.plans import pipelines
from fieldpay.sources import current_table, ingest, schemas
from fieldpay.sources.tables import Tables, table_path
from fieldpay.streaming import live
from tests.sql_check import assert_same


def test_ingest_matches_equivalent_sql(spark, sf_small, tmp_path):
    clean = pipelines.ingest_service_tickets(spark, sf_small, str(tmp_path / "clean"), str(tmp_path / "bad"))
    assert assert_same(clean, sf_small, pipelines.INGEST_SERVICE_TICKETS_SQL) > 0
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 0


def test_ingest_quarantines_rows_that_break_the_schema(spark, tmp_path):
    # Made-up export lines: one clean, one with text where a number belongs, one without its id.
    lines = [
        {"service_id": 1, "worker_id": 7, "status": 3, "service_type": 1, "opened_at": "2025-09-01 08:00:00",
         "updated_at": "2025-09-01 09:00:00", "dispatched_at": "08:05:00", "arrived_at": "2025-09-01T08:20:00"},
        {"service_id": "not a number", "status": 3, "service_type": 1, "opened_at": "2025-09-01 08:00:00",
         "updated_at": "2025-09-01 09:00:00"},
        {"worker_id": 7, "status": 3, "service_type": 1, "opened_at": "2025-09-01 08:00:00",
         "updated_at": "2025-09-01 09:00:00"},
    ]
    src = tmp_path / "export.json"
    src.write_text("\n".join(json.dumps(x) for x in lines))
    clean = ingest.ingest_service_tickets(spark, str(src), str(tmp_path / "clean"), str(tmp_path / "bad"), fmt="json")
    rows = clean.collect()
    assert [r.service_id for r in rows] == [1]
    assert rows[0].dispatched_ts is None and rows[0].arrived_ts is not None and rows[0].text_time_issues == 1
    reasons = sorted(r.reason for r in spark.read.parquet(str(tmp_path / "bad")).collect())
    assert reasons == ["missing service_id", "record does not fit the declared schema"]


def test_merge_matches_sql_and_is_idempotent(spark, sf_small, tmp_path):
    target = str(tmp_path / "current")
    first = pipelines.merge_ticket_versions(spark, sf_small, target)
    assert assert_same(first, sf_small, pipelines.MERGE_TICKET_VERSIONS_SQL) > 0
    again = pipelines.merge_ticket_versions(spark, sf_small, target)
    assert assert_same(again, sf_small, pipelines.MERGE_TICKET_VERSIONS_SQL) > 0


def test_merge_is_independent_of_batch_order(spark, sf_small, tmp_path):
    tickets = Tables.from_folder(spark, sf_small).service_tickets
    cut = F.col("updated_at") < F.lit("2025-10-01").cast("timestamp_ntz")
    newer, older = tickets.filter(~cut), tickets.filter(cut)
    target = str(tmp_path / "current")
    current_table.merge_versions(spark, newer, target)
    current_table.merge_versions(spark, older, target)
    assert assert_same(current_table.read_current(spark, target), sf_small, pipelines.MERGE_TICKET_VERSIONS_SQL) > 0


def _landing(spark, sf_small, tmp_path, name, parts):
    """Split a table into several files, newest rows first, to stream them as separate micro-batches."""
    folder = tmp_path / f"landing_{name}"
    table = pq.read_table(table_path(sf_small, name))
    order = "updated_at" if name == "service_tickets" else "received_at"
    table = table.sort_by([(order, "descending")])
    size = -(-table.num_rows // parts)
    folder.mkdir()
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), str(folder / f"part-{i:03d}.parquet"))
    return str(folder)


def test_live_worker_points_reaches_day_pricing_in_any_order(spark, sf_small, tmp_path):
    source = _landing(spark, sf_small, tmp_path, "service_tickets", 4)
    roster = Tables.from_folder(spark, sf_small).shift_roster
    board = live.live_worker_points(spark, source, roster, str(tmp_path / "ws"), max_files_per_trigger=1)
    assert assert_same(board, sf_small, pipelines.LIVE_WORKER_POINTS_SQL) > 0
    # A restart over the same checkpoint consumes nothing new and leaves the board as it is.
    again = live.live_worker_points(spark, source, roster, str(tmp_path / "ws"), max_files_per_trigger=1)
    assert assert_same(again, sf_small, pipelines.LIVE_WORKER_POINTS_SQL) > 0


def test_live_branch_counts_reach_current_tickets(spark, sf_small, tmp_path):
    source = _landing(spark, sf_small, tmp_path, "service_tickets", 3)
    board = live.live_branch_counts(spark, source, str(tmp_path / "ws"), max_files_per_trigger=1)
    assert assert_same(board, sf_small, pipelines.LIVE_BRANCH_COUNTS_SQL) > 0


def test_live_speed_alerts_once_per_key(spark, sf_small, tmp_path):
    source = _landing(spark, sf_small, tmp_path, "trip_speeds", 3)
    ws = str(tmp_path / "ws")
    alerts = live.live_speed_alerts(spark, source, ws, max_files_per_trigger=1)
    assert assert_same(alerts, sf_small, pipelines.LIVE_SPEED_ALERTS_SQL) > 0
    log = spark.read.parquet(ws + "/speed_alert_log")
    assert log.count() == log.select("worker_id", "trip_date", "level").distinct().count() == alerts.count()


def _tables_in_folders(spark, sf_small, tmp_path, name):
    """The tables, each as a folder of part files, with ``name`` in several of them."""
    folder = tmp_path / "tables"
    for table in schemas.INPUT_SCHEMAS:
        spark.read.parquet(table_path(sf_small, table)).repartition(3 if table == name else 1).write.parquet(table_path(str(folder), table))
    return str(folder)


def test_branch_counts_of_a_table_stored_as_a_folder(spark, sf_small, tmp_path):
    folder = _tables_in_folders(spark, sf_small, tmp_path, "service_tickets")
    counts = pipelines.live_branch_counts(spark, folder, str(tmp_path / "ws"))
    assert assert_same(counts, sf_small, pipelines.LIVE_BRANCH_COUNTS_SQL) > 0


def test_speed_alerts_of_a_table_stored_as_a_folder(spark, sf_small, tmp_path):
    folder = _tables_in_folders(spark, sf_small, tmp_path, "trip_speeds")
    alerts = pipelines.live_speed_alerts(spark, folder, str(tmp_path / "ws"))
    assert assert_same(alerts, sf_small, pipelines.LIVE_SPEED_ALERTS_SQL) > 0


def test_worker_points_of_tables_stored_as_folders(spark, sf_small, tmp_path):
    folder = _tables_in_folders(spark, sf_small, tmp_path, "service_tickets")
    points = pipelines.live_worker_points(spark, folder, str(tmp_path / "ws"))
    assert assert_same(points, sf_small, pipelines.LIVE_WORKER_POINTS_SQL) > 0


def test_live_boards_resume_after_a_stop(spark, sf_small, tmp_path):
    """Files that land after a stop are picked up by the restarted stream; nothing is lost or counted twice."""
    full = _landing(spark, sf_small, tmp_path, "service_tickets", 4)
    partial = tmp_path / "landing_partial"
    partial.mkdir()
    files = sorted((tmp_path / "landing_service_tickets").iterdir())
    for f in files[:2]:
        (partial / f.name).write_bytes(f.read_bytes())
    roster = Tables.from_folder(spark, sf_small).shift_roster
    ws = str(tmp_path / "ws")
    live.live_worker_points(spark, str(partial), roster, ws, max_files_per_trigger=1)
    live.live_branch_counts(spark, str(partial), ws + "_counts", max_files_per_trigger=1)
    for f in files[2:]:
        (partial / f.name).write_bytes(f.read_bytes())
    points = live.live_worker_points(spark, str(partial), roster, ws, max_files_per_trigger=1)
    counts = live.live_branch_counts(spark, str(partial), ws + "_counts", max_files_per_trigger=1)
    assert full
    assert assert_same(points, sf_small, pipelines.LIVE_WORKER_POINTS_SQL) > 0
    assert assert_same(counts, sf_small, pipelines.LIVE_BRANCH_COUNTS_SQL) > 0


def test_merge_moves_a_ticket_whose_opening_month_changes(spark, tmp_path):
    import datetime as dt

    from tests.builders import tables, ticket

    first = ticket(service_id=99, opened=dt.datetime(2025, 9, 30, 23, 0), updated=dt.datetime(2025, 10, 1, 1, 0))
    corrected = ticket(service_id=99, opened=dt.datetime(2025, 10, 1, 0, 5), updated=dt.datetime(2025, 10, 2, 8, 0))
    target = str(tmp_path / "current")
    current_table.merge_versions(spark, tables(spark, tickets=[corrected]).service_tickets, target)
    current_table.merge_versions(spark, tables(spark, tickets=[first]).service_tickets, target)
    rows = current_table.read_current(spark, target).collect()
    assert [(r.service_id, r.opened_at, r.version_count) for r in rows] == [(99, corrected[9], 2)]

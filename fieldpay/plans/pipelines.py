"""Ingestion, version-merge and streaming jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldpay.plans import daily as _daily
from fieldpay.session import output_path, stage_scope
from fieldpay.sources import current_table, ingest
from fieldpay.sources.tables import Tables, table_path
from fieldpay.streaming import live


def ingest_service_tickets(spark: SparkSession, tables_dir: str, clean_path: str | None = None,
                           quarantine_path: str | None = None) -> DataFrame:
    """Ingest the raw ticket export: clean table plus quarantine, both replaced on every run."""
    clean_path = clean_path or output_path(spark, "tickets_clean", tables_dir)
    quarantine_path = quarantine_path or output_path(spark, "tickets_quarantine", tables_dir)
    return ingest.ingest_service_tickets(spark, table_path(tables_dir, "service_tickets"), clean_path,
                                         quarantine_path)


def merge_ticket_versions(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Upsert every exported ticket version into the current-ticket table and return the table."""
    target = target or output_path(spark, "current_tickets", tables_dir)
    batch = Tables.from_folder(spark, tables_dir).service_tickets
    with stage_scope(spark):
        current_table.merge_versions(spark, batch, target)
    return current_table.read_current(spark, target)


def live_worker_points(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Running points and bonus per worker-day from the streamed ticket versions."""
    workspace = workspace or output_path(spark, "live_worker_points", tables_dir)
    roster = Tables.from_folder(spark, tables_dir).shift_roster
    return live.live_worker_points(spark, table_path(tables_dir, "service_tickets"), roster, workspace)


def live_branch_counts(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Current tickets per branch, opening date and status from the ticket stream."""
    workspace = workspace or output_path(spark, "live_branch_counts", tables_dir)
    return live.live_branch_counts(spark, table_path(tables_dir, "service_tickets"), workspace)


def live_speed_alerts(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Speed alerts per worker, trip date and level from the streamed telemetry."""
    workspace = workspace or output_path(spark, "live_speed_alerts", tables_dir)
    return live.live_speed_alerts(spark, table_path(tables_dir, "trip_speeds"), workspace)


# ---------------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect).



INGEST_SERVICE_TICKETS_SQL = f"""SELECT service_id, worker_id, branch, service_group, service_type, status, vehicle,
  swap_done, recovery_event, opened_at, {_daily._parse('dispatched_at')} AS dispatched_ts,
  {_daily._parse('arrived_at')} AS arrived_ts, closed_at, updated_at, notes,
  (CASE WHEN dispatched_at IS NOT NULL AND dispatched_at <> '' AND {_daily._parse('dispatched_at')} IS NULL THEN 1 ELSE 0 END
   + CASE WHEN arrived_at IS NOT NULL AND arrived_at <> '' AND {_daily._parse('arrived_at')} IS NULL THEN 1 ELSE 0 END)::INTEGER
    AS text_time_issues
FROM service_tickets
WHERE service_id IS NOT NULL AND opened_at IS NOT NULL AND service_type IS NOT NULL AND status IS NOT NULL
  AND updated_at IS NOT NULL"""

MERGE_TICKET_VERSIONS_SQL = """WITH v AS (SELECT service_id, count(DISTINCT updated_at) AS version_count
                                     FROM service_tickets GROUP BY service_id)
SELECT c.*, v.version_count FROM (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY updated_at DESC) AS rn
                              FROM service_tickets) WHERE rn = 1) c JOIN v USING (service_id)"""

LIVE_WORKER_POINTS_SQL = f"""WITH {_daily._DAYS}, {_daily.PRICED_CTE}
SELECT work_date, shift, branch, worker_name, worker_id, points, goal_bonus, extra_bonus, total_bonus FROM priced"""

LIVE_BRANCH_COUNTS_SQL = f"""WITH {_daily.CURRENT_TICKETS_CTE}
SELECT branch, CAST(opened_at AS DATE) AS open_date, status, count(*) AS tickets FROM cur GROUP BY ALL"""

LIVE_SPEED_ALERTS_SQL = """WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trip_speeds),
l AS (SELECT worker_id, CAST(started_at AS DATE) AS trip_date, 'speeding' AS level, trip_id, started_at, max_speed_kmh
      FROM t WHERE max_speed_kmh >= 96
      UNION ALL
      SELECT worker_id, CAST(started_at AS DATE), 'severe', trip_id, started_at, max_speed_kmh
      FROM t WHERE max_speed_kmh >= 120)
SELECT worker_id, trip_date, level, arg_min(trip_id, (started_at, trip_id)) AS first_trip_id,
  max(max_speed_kmh) AS top_speed
FROM l GROUP BY ALL"""

"""Jobs over the history of tickets and bonuses: what was known when, with equivalent SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldpay.operators import history, services, tickets
from fieldpay.plans import daily
from fieldpay.rules import BonusRules
from fieldpay.session import output_path, stage_scope, tasks_for
from fieldpay.sources import history_table
from fieldpay.sources.tables import Tables


def ticket_status_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Add all exported ticket versions to the stored history and return it, each with the time in which it was valid."""
    target = target or output_path(spark, "ticket_history", tables_dir)
    with stage_scope(spark):
        history_table.merge_history(spark, Tables.from_folder(spark, tables_dir).service_tickets, target)
    return history_table.read_history(spark, target)


def _bonus_versions(tables: Tables, rules: BonusRules, *values: str) -> DataFrame:
    """Versions of the bonus of each worker-day from all ticket versions, matched to their roster days."""
    tasks = tasks_for(tables.service_tickets)
    versions = tickets.ticket_versions(tables.service_tickets, services.TICKET_COLUMNS, tasks)
    return history.bonus_versions(services.assign_services(versions, tables.shift_roster, rules), rules, values, tasks)


def bonus_history(spark: SparkSession, tables_dir: str, excluded_workers=()) -> DataFrame:
    """Every value that each worker-day's bonus has had, with the time in which it was the known one."""
    return _bonus_versions(Tables.from_folder(spark, tables_dir), daily.bonus_rules(excluded_workers), "points", "total_bonus")


def reporting_lag_accuracy(spark: SparkSession, tables_dir: str, lags: Sequence[int] = (1, 2, 3, 4, 5, 6, 7)) -> DataFrame:
    """For each reporting lag in days, the worker-days reported with a bonus that later changes and the money at stake."""
    tables, rules = Tables.from_folder(spark, tables_dir), daily.bonus_rules()
    return history.reporting_lag_accuracy(_bonus_versions(tables, rules, "vehicle", "total_bonus"), tables.trip_speeds, lags, rules)


# ---------------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect).

TICKET_STATUS_HISTORY_SQL = """WITH v AS (SELECT DISTINCT ON (service_id, updated_at) * FROM service_tickets)
SELECT service_id, CAST(row_number() OVER w AS INTEGER) AS version, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
  status, lag(status) OVER w AS previous_status, worker_id, branch, service_group, service_type, vehicle, swap_done, recovery_event,
  opened_at, dispatched_at, arrived_at, closed_at, notes
FROM v WINDOW w AS (PARTITION BY service_id ORDER BY updated_at)"""

"""Statement, notification, outbox and daily-run jobs, with their equivalent SQL."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.functions.calendar import as_date, py_period_start, reporting_day
from fieldpay.operators import notifications as notes
from fieldpay.operators import penalties, staff as staff_ops
from fieldpay.plans import daily, penalty
from fieldpay.session import cut_lineage, output_path, remove_at_end, stage_scope, write_stage
from fieldpay.sources import current_table, sinks
from fieldpay.sources.tables import Tables

LOG = logging.getLogger(__name__)
DEFAULT_DAY = dt.date(2025, 10, 30)
DEFAULT_BASE_URL = "https://bonus.example.com/"


class DayRun:
    """Everything one reporting day needs, built from the bonus rows of its half month up to that day."""

    def __init__(self, tables: Tables, priced: DataFrame, day: dt.date, event_name: str = notes.DEFAULT_EVENT_NAME,
                 base_url: str = DEFAULT_BASE_URL, excluded_managers=("Pilot Region",), event_time: str | None = None):
        self.tables, self.priced, self.day = tables, priced, day
        self.event_name, self.base_url, self.event_time = event_name, base_url, event_time
        self.rules = penalty.penalty_rules(excluded_managers)
        self._summary = None

    def statements(self) -> DataFrame:
        return notes.daily_statements(self.priced, self.tables.staff, self.tables.shift_roster, self.day)

    def summary(self) -> DataFrame:
        """Penalty totals of the half month of the day, stored once: every event row looks them up."""
        if self._summary is None:
            base = cut_lineage(penalties.period_base(self.priced, self.tables.branch_plan, self.day, self.rules))
            infr = cut_lineage(penalties.infractions(self.tables.shift_roster, self.day))
            offenders = cut_lineage(penalties.penalty_offenders(base, infr))
            ledger = penalties.penalty_ledger(base, infr, self.rules.base, offenders)
            self._summary = cut_lineage(penalties.penalty_summary(ledger))
        return self._summary

    def events(self) -> DataFrame:
        return notes.event_rows(self.statements(), self.summary(), self.event_name, self.base_url, self.event_time)


def day_run(spark: SparkSession, tables_dir: str, day, **kwargs) -> DayRun:
    """A reporting day over the priced worker-days of its half month up to the day, stored once."""
    day = as_date(day)
    model = daily.model_for(spark, tables_dir, base_url=kwargs.get("base_url"), work_dates=(py_period_start(day), day))
    priced = cut_lineage(model.priced.filter(F.col("work_date").between(F.lit(py_period_start(day)), F.lit(day))))
    return DayRun(model.tables, priced, day, **kwargs)


def eligible_employees(spark, tables_dir) -> DataFrame:
    """Staff records that receive daily statements."""
    return staff_ops.eligible_employees(Tables.from_folder(spark, tables_dir).staff)


def staff_ref_conflicts(spark, tables_dir) -> DataFrame:
    """Worker ids with several staff records and how many of them are eligible."""
    return staff_ops.staff_ref_conflicts(Tables.from_folder(spark, tables_dir).staff)


def daily_statements(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    """Statement rows of one day: active bonus rows matched to eligible staff, with texts."""
    return day_run(spark, tables_dir, day).statements().select(*notes.STATEMENT_COLUMNS)


def notification_events(spark, tables_dir, day=DEFAULT_DAY, event_name=notes.DEFAULT_EVENT_NAME,
                        base_url=DEFAULT_BASE_URL, event_time: str | None = None) -> DataFrame:
    """One notification event per statement row of the day, with half-month penalty totals."""
    run = day_run(spark, tables_dir, day, event_name=event_name, base_url=base_url, event_time=event_time)
    return notes.notification_events(run.events())


def render_messages(spark, tables_dir, day=DEFAULT_DAY, template: str = notes.DEFAULT_TEMPLATE) -> DataFrame:
    """One message per event of the day, filled from a template with escaped values."""
    return notes.render_messages(day_run(spark, tables_dir, day).events(), template)


def preview_events(spark, tables_dir, day=DEFAULT_DAY, n: int = 3) -> DataFrame:
    """The first ``n`` events of the day in recipient order, for a dry run."""
    return notes.preview_events(day_run(spark, tables_dir, day).events(), n)


def run_summary(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    """Statement rows, penalised workers of the half month and events built, for one day (one row)."""
    run = day_run(spark, tables_dir, day)
    day = run.day
    counts = [
        run.statements().agg(F.count(F.lit(1)).alias("statement_rows")),
        run.summary().agg(F.count(F.lit(1)).alias("penalised_workers")),
        run.events().agg(F.count(F.lit(1)).alias("events")),
    ]
    keyed = [c.withColumn("day", F.lit(day)) for c in counts]
    return keyed[0].join(keyed[1], "day").join(keyed[2], "day").select(
        "day", "statement_rows", "penalised_workers", "events")


def write_outbox(spark, tables_dir, day=DEFAULT_DAY, event_name=notes.DEFAULT_EVENT_NAME, base_url=DEFAULT_BASE_URL,
                 source=notes.DEFAULT_SOURCE, provider=notes.DEFAULT_PROVIDER, event_time: str | None = None,
                 target: str | None = None) -> DataFrame:
    """Persist the day's events as JSON payloads with stable keys, replacing that day's partition."""
    with stage_scope(spark):
        run = day_run(spark, tables_dir, day, event_name=event_name, base_url=base_url, event_time=event_time)
        target = target or output_path(spark, "outbox", tables_dir)
        rows = cut_lineage(notes.outbox_rows(run.events(), run.day, event_name, source, provider))
        sinks.replace_given_partitions(rows, target, "day", [run.day])
        return sinks.read_date_range(spark, target, "day", run.day, run.day, rows.schema).select(*notes.OUTBOX_COLUMNS)


def daily_run(spark: SparkSession, tables_dir: str, day: str | dt.date | None = None, send: Callable | bool = False,
              event_name=notes.DEFAULT_EVENT_NAME, base_url=DEFAULT_BASE_URL, source=notes.DEFAULT_SOURCE,
              provider=notes.DEFAULT_PROVIDER, excluded_managers=("Pilot Region",), event_time: str | None = None,
              workspace: str | None = None, retry_wait_seconds: float = 2.0, delivery_tasks: int = 3,
              current_path: str | None = None, chunk_events: int = 1000) -> DataFrame:
    """The end-to-end daily job.

    1. Price the half month of ``day`` up to ``day``.  With ``current_path`` (a
       maintained current-ticket table) only tickets that can reach those dates
       are read.
    2. Build the day's statements; when there are none, stop: no table is written.
       Otherwise replace the priced dates in the bonus table.
    3. Build penalties for the half month of ``day`` and the events; replace the
       day's outbox partition.
    4. Only when ``send`` is a callable, deliver the outbox rows that have no
       success outcome yet and append one outcome per attempted event.
       ``delivery_tasks`` tasks send at once, each ``chunk_events`` events or so
       before their outcomes are stored, so a rerun after a stop resends only
       what the running tasks had sent.  The day's successes, failures and
       success percentage are logged at the end.
    """
    if send is not False and not callable(send):
        raise ValueError("send must be False or a function that delivers one payload")
    with stage_scope(spark):
        day = reporting_day(str(day) if day is not None else None)
        workspace = workspace or output_path(spark, "daily_run", tables_dir)
        bonus_path, outbox_path, outcome_path = (f"{workspace}/daily_bonus", f"{workspace}/outbox",
                                                 f"{workspace}/outcomes")
        start = py_period_start(day)
        priced = daily.bonus_of_dates(spark, tables_dir, start, day, base_url=base_url, current_path=current_path)
        run = DayRun(Tables.from_folder(spark, tables_dir), priced, day, event_name, base_url, excluded_managers,
                     event_time)
        if run.statements().isEmpty():
            return spark.createDataFrame([], notes.OUTBOX_COLUMNS_SCHEMA)
        daily.replace_bonus_dates(priced, bonus_path, start, day)
        rows = cut_lineage(notes.outbox_rows(run.events(), day, event_name, source, provider))
        sinks.replace_given_partitions(rows, outbox_path, "day", [day])
        outbox = sinks.read_date_range(spark, outbox_path, "day", day, day, rows.schema).select(*notes.OUTBOX_COLUMNS)
        if callable(send):
            pending = outbox
            if current_table.table_exists(spark, outcome_path):
                done = sinks.read_table(spark, outcome_path, notes.OUTCOME_SCHEMA).filter(F.col("success")).select("event_key")
                pending = outbox.join(done, "event_key", "left_anti")
            _deliver_in_parts(pending, outcome_path, send, retry_wait_seconds, delivery_tasks, chunk_events)
            events = (sinks.read_table(spark, outcome_path, notes.OUTCOME_SCHEMA).filter(F.col("day") == F.lit(day))
                      .groupBy("event_key").agg(F.bool_or("success").alias("success")))
            LOG.info("Deliveries of %s: %s", day, notes.delivery_summary(events).first().asDict())
        return outbox


# Spark jobs that one delivery takes at most; beyond that its parts grow.
MAX_DELIVERY_JOBS = 50


def _deliver_in_parts(pending: DataFrame, outcome_path: str, send: Callable, retry_wait_seconds: float, tasks: int, chunk_events: int) -> None:
    """Send the pending events in rounds of ``tasks`` parts, each read once, and store the outcomes of every finished part."""
    spark, events = pending.sparkSession, pending.count()
    rounds = min(MAX_DELIVERY_JOBS, -(-events // (tasks * chunk_events)))
    stage = write_stage(pending.withColumn("round", F.pmod(F.xxhash64("event_key"), F.lit(max(1, rounds))).cast("int")), partition_by="round")
    stored = spark.read.schema(notes.OUTBOX_COLUMNS_SCHEMA + ", round int").parquet(stage)
    for n in range(rounds):
        outcomes = notes.deliver(stored.filter(F.col("round") == n), send, backoff_seconds=retry_wait_seconds, parallelism=tasks)
        # This committer moves a task's file into the table when the task ends, so a stop of the job loses no finished part.
        (outcomes.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
         .partitionBy("day").parquet(outcome_path))
    remove_at_end(stage)


# ---------------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect).

_D = DEFAULT_DAY.isoformat()
_NOTIFY_CTES = f"""{penalty.penalty_ctes(DEFAULT_DAY)},
elig AS (SELECT * FROM staff WHERE role IN ('field_agent', 'field_assistant') AND terminated = false),
cf AS (
  SELECT worker_id,
    coalesce((trunc((login_time - start_time) / 60.0) > 15)::INTEGER, 0) AS late_login,
    coalesce((trunc((end_time - logout_time) / 60.0) > 15)::INTEGER, 0) AS early_logout
  FROM days WHERE shift_date = DATE '{_D}'
),
st AS (
  SELECT p.work_date, p.worker_id, e.employee_id, e.email, e.full_name, split_part(e.full_name, ' ', 1) AS first_name,
    p.worker_name, p.branch, p.shift, p.vehicle, p.service_qty, p.total_bonus,
    coalesce(cf.late_login, 0) AS late_login, coalesce(cf.early_logout, 0) AS early_logout,
    strftime(p.work_date, '%d/%m/%Y') AS date_text,
    CASE WHEN p.speeding = 1 THEN 'Sim' ELSE 'Não' END AS speeding_text,
    CASE WHEN coalesce(cf.late_login, 0) = 1 THEN 'Sim' ELSE 'Não' END AS late_text,
    CASE WHEN coalesce(cf.early_logout, 0) = 1 THEN 'Sim' ELSE 'Não' END AS early_text
  FROM pspd p JOIN elig e ON e.worker_ref = p.worker_id LEFT JOIN cf ON cf.worker_id = p.worker_id
  WHERE p.work_date = DATE '{_D}' AND p.service_qty > 0
),
ev AS (
  SELECT 'daily_bonus_email|' || st.employee_id || '|' || strftime(st.work_date, '%Y-%m-%d') || '|' || st.shift
      || '|' || st.branch || '|' || st.worker_name AS event_key,
    [st.employee_id] AS user_ids, 'daily_bonus_email' AS event_name, date_text, branch, vehicle, worker_name,
    first_name, CAST(trunc(service_qty) AS INTEGER) AS quantity, CAST(round(total_bonus, 2) AS DECIMAL(18,2))::VARCHAR AS bonus_text,
    speeding_text, late_text, early_text, coalesce(s.lost_period, false) AS lost_period,
    CAST(coalesce(s.absence_loss, 0) AS DECIMAL(18,2))::VARCHAR AS absence_loss_text,
    CAST(coalesce(s.lateness_loss, 0) AS DECIMAL(18,2))::VARCHAR AS lateness_loss_text,
    'https://bonus.example.com/?type=' || vehicle || '&secao=1&data=' || strftime(st.work_date, '%Y-%m-%d')
      || '&usuario=' || CAST(st.worker_id AS VARCHAR) AS deeplink,
    st.work_date, st.full_name
  FROM st LEFT JOIN summary s ON s.worker_id = st.worker_id
)"""

ELIGIBLE_EMPLOYEES_SQL = """SELECT employee_id, worker_ref, full_name, email, role, branch, branch_code FROM staff
WHERE role IN ('field_agent', 'field_assistant') AND terminated = false"""

STAFF_REF_CONFLICTS_SQL = """SELECT worker_ref, count(*) AS records,
  count(*) FILTER (WHERE role IN ('field_agent', 'field_assistant') AND terminated = false) AS eligible,
  count(*) FILTER (WHERE terminated) AS terminated, list_sort(list(employee_id)) AS employee_ids
FROM staff WHERE worker_ref IS NOT NULL GROUP BY worker_ref HAVING count(*) > 1"""

DAILY_STATEMENTS_SQL = f"WITH {_NOTIFY_CTES} SELECT * FROM st"

RUN_SUMMARY_SQL = f"""WITH {_NOTIFY_CTES}
SELECT DATE '{_D}' AS day, (SELECT count(*) FROM st) AS statement_rows, (SELECT count(*) FROM summary) AS penalised_workers,
  (SELECT count(*) FROM ev) AS events"""

PREVIEW_EVENTS_SQL = f"""WITH {_NOTIFY_CTES}
SELECT event_key, date_text, worker_name, branch, bonus_text FROM ev
ORDER BY work_date, full_name, event_key LIMIT 3"""

# Events without the run-dependent event_time column.
NOTIFICATION_EVENTS_SQL = f"""WITH {_NOTIFY_CTES}
SELECT event_key, user_ids, event_name, date_text, branch, vehicle, worker_name, first_name, quantity, bonus_text,
  speeding_text, late_text, early_text, lost_period, absence_loss_text, lateness_loss_text, deeplink FROM ev"""

_ESC = "replace(replace(replace(replace(replace(coalesce(CAST({c} AS VARCHAR), ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;'), '''', '&#x27;')"
RENDER_MESSAGES_SQL = f"""WITH {_NOTIFY_CTES}
SELECT event_key, {" || ' | ' || ".join(_ESC.format(c=c) for c in notes.TEMPLATE_FIELDS)} AS message FROM ev"""

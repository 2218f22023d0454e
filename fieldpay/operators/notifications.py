"""Daily statements, notification events, the outbox, rendered messages and delivery."""

from __future__ import annotations

import datetime as dt
import re
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpay.functions.text import date_text, deeplink, first_name, html_escape, iso_date, money_text, yes_no
from fieldpay.operators.roster import clock_flags
from fieldpay.operators.staff import eligible_employees

STATEMENT_COLUMNS = ["work_date", "worker_id", "employee_id", "email", "full_name", "first_name", "worker_name",
                     "branch", "shift", "vehicle", "service_qty", "total_bonus", "late_login", "early_logout",
                     "date_text", "speeding_text", "late_text", "early_text"]
EVENT_COLUMNS = ["event_key", "user_ids", "event_name", "event_time", "date_text", "branch", "vehicle", "worker_name",
                 "first_name", "quantity", "bonus_text", "speeding_text", "late_text", "early_text", "lost_period",
                 "absence_loss_text", "lateness_loss_text", "deeplink"]
OUTBOX_COLUMNS = ["event_key", "day", "payload_json"]
OUTBOX_COLUMNS_SCHEMA = "event_key string, day date, payload_json string"
DEFAULT_EVENT_NAME = "daily_bonus_email"
DEFAULT_SOURCE = "user-management"
DEFAULT_PROVIDER = "email-provider"
DEFAULT_TEMPLATE = ("{first_name} | {branch} | {date_text} | {quantity} | {bonus_text} | {speeding_text} | "
                    "{late_text} | {early_text}")
# Placeholders a message template may use, each filled with the event column of the same name.
TEMPLATE_FIELDS = ("first_name", "branch", "date_text", "quantity", "bonus_text", "speeding_text", "late_text",
                   "early_text")


def daily_statements(priced: DataFrame, staff: DataFrame, roster: DataFrame, day: dt.date,
                     grace_minutes: int = 15) -> DataFrame:
    """Active worker-day bonus rows of ``day`` matched to eligible staff, with clock flags and display texts.

    A worker with two eligible staff records gets two rows.  The staff side is
    one row per employee and is broadcast when its measured size allows.
    """
    rows = priced.filter((F.col("work_date") == F.lit(day)) & (F.col("service_qty") > 0))
    people = eligible_employees(staff).select(
        F.col("worker_ref").alias("worker_id"), "employee_id", "email", "full_name")
    flags = clock_flags(roster.filter(F.col("shift_date") == F.lit(day)), grace_minutes).drop("shift_date")
    joined = rows.join(people, "worker_id", "inner").join(flags, "worker_id", "left")
    late = F.coalesce(F.col("late_login"), F.lit(0))
    early = F.coalesce(F.col("early_logout"), F.lit(0))
    return joined.select(
        "work_date", "worker_id", "employee_id", "email", "full_name", first_name(F.col("full_name")).alias("first_name"),
        "worker_name", "branch", "shift", "vehicle", "service_qty", "total_bonus", late.alias("late_login"),
        early.alias("early_logout"), date_text(F.col("work_date")).alias("date_text"),
        yes_no(F.col("speeding")).alias("speeding_text"), yes_no(late).alias("late_text"),
        yes_no(early).alias("early_text"))


def event_rows(statements: DataFrame, summary: DataFrame, event_name: str = DEFAULT_EVENT_NAME,
               base_url: str = "https://bonus.example.com/", event_time: str | None = None) -> DataFrame:
    """One event per statement row with the worker's half-month penalty totals (false, 0, 0 when none).

    Keeps ``work_date``, ``employee_id`` and ``full_name`` beside the event
    columns for ordering and partitioning.
    """
    event_time = event_time or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    losses = summary.select("worker_id", "lost_period", "absence_loss", "lateness_loss")
    joined = statements.join(losses, "worker_id", "left")
    key = F.concat_ws("|", F.lit(event_name), F.col("employee_id"), iso_date(F.col("work_date")), F.col("shift"),
                      F.col("branch"), F.col("worker_name"))
    return joined.select(
        key.alias("event_key"), F.array(F.col("employee_id")).alias("user_ids"), F.lit(event_name).alias("event_name"),
        F.lit(event_time).alias("event_time"), "date_text", "branch", "vehicle", "worker_name", "first_name",
        F.col("service_qty").cast("int").alias("quantity"), money_text(F.col("total_bonus")).alias("bonus_text"),
        "speeding_text", "late_text", "early_text",
        F.coalesce(F.col("lost_period"), F.lit(False)).alias("lost_period"),
        money_text(F.coalesce(F.col("absence_loss"), F.lit(0.0))).alias("absence_loss_text"),
        money_text(F.coalesce(F.col("lateness_loss"), F.lit(0.0))).alias("lateness_loss_text"),
        deeplink(base_url, F.col("vehicle"), F.col("work_date"), F.col("worker_id")).alias("deeplink"),
        "work_date", "employee_id", "full_name")


def notification_events(events: DataFrame) -> DataFrame:
    """The event columns of event rows."""
    return events.select(*EVENT_COLUMNS)


def payload_json(events: DataFrame, event_name: str = DEFAULT_EVENT_NAME, source: str = DEFAULT_SOURCE,
                 provider: str = DEFAULT_PROVIDER) -> Column:
    """The delivery payload of an event as JSON text; NULL fields are written as null."""
    custom = F.struct(
        F.col("date_text").alias("data_abertura"), F.col("branch").alias("filial"), F.col("vehicle").alias("modal"),
        F.col("worker_name").alias("motorista"), F.col("first_name").alias("first_name"),
        F.col("quantity").alias("QtdServicos"), F.col("bonus_text").alias("BonusTotal"),
        F.col("speeding_text").alias("Passou90km"), F.col("late_text").alias("ChegouAtrasado"),
        F.col("early_text").alias("LogoutAntecipado"), F.col("lost_period").alias("PerdeuQuinzenaFalta"),
        F.col("absence_loss_text").alias("ValorPerdidoFalta"), F.col("lateness_loss_text").alias("ValorPerdidoAtrasos"),
        F.col("deeplink").alias("deeplink"))
    envelope = F.struct(
        F.col("user_ids").alias("userIds"), F.col("event_name").alias("eventName"),
        F.lit(source).alias("applicationSource"), F.col("event_time").alias("eventTime"),
        F.array(F.lit(provider)).alias("providers"),
        F.struct(F.struct(custom.alias("custom")).alias(event_name)).alias("eventData"))
    return F.to_json(envelope, {"ignoreNullFields": "false"})


def outbox_rows(events: DataFrame, day: dt.date, event_name: str = DEFAULT_EVENT_NAME, source: str = DEFAULT_SOURCE,
                provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Outbox rows of a day: stable event key, day and JSON payload."""
    return events.select("event_key", F.lit(day).alias("day"),
                         payload_json(events, event_name, source, provider).alias("payload_json"))


def render_template(template: str = DEFAULT_TEMPLATE) -> Column:
    """The template with each known placeholder replaced by the HTML-escaped event value (NULL as empty text)."""
    pattern = re.compile("{(" + "|".join(TEMPLATE_FIELDS) + ")}")
    parts: list[Column] = []
    position = 0
    for match in pattern.finditer(template):
        if match.start() > position:
            parts.append(F.lit(template[position:match.start()]))
        parts.append(F.coalesce(html_escape(F.col(match.group(1)).cast("string")), F.lit("")))
        position = match.end()
    if position < len(template):
        parts.append(F.lit(template[position:]))
    return F.concat(*parts) if parts else F.lit("")


def render_messages(events: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """One filled message per event."""
    return events.select("event_key", render_template(template).alias("message"))


def preview_events(events: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` events by work date, recipient name and event key: a top-k, not a full sort."""
    return (events.orderBy("work_date", "full_name", "event_key").limit(n)
            .select("event_key", "date_text", "worker_name", "branch", "bonus_text"))


# ---------------------------------------------------------------------------------------------
# Delivery: at least once, from a persisted outbox, one outcome per event.

OUTCOME_SCHEMA = "event_key string, day date, success boolean, status int, attempts int, error string"


def deliver(pending: DataFrame, send: Callable[[str], int], max_attempts: int = 3, backoff_seconds: float = 2.0,
            parallelism: int = 3) -> DataFrame:
    """Send each pending outbox row with ``send(payload_json) -> HTTP status`` and return one outcome per row.

    A status of 200 or 201 is success; anything else, or an exception, is
    retried after ``backoff_seconds`` and then twice that.  ``parallelism``
    bounds how many tasks (and so concurrent connections) deliver at once.
    """

    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, day, payload in zip(batch["event_key"], batch["day"], batch["payload_json"]):
                status, error, attempt = None, None, 0
                for attempt in range(1, max_attempts + 1):
                    try:
                        status, error = int(send(payload)), None
                    except Exception as exc:  # the outcome records why delivery failed
                        status, error = None, f"{type(exc).__name__}: {exc}"
                    if status in (200, 201):
                        break
                    if attempt < max_attempts:
                        time.sleep(backoff_seconds * attempt)
                out.append({"event_key": key, "day": day, "success": status in (200, 201),
                            "status": status, "attempts": attempt, "error": error})
            yield pd.DataFrame(out, columns=["event_key", "day", "success", "status", "attempts", "error"]).astype(
                {"status": "Int32", "attempts": "Int32"})

    return pending.select(*OUTBOX_COLUMNS).repartition(parallelism, "event_key").mapInPandas(
        send_partition, OUTCOME_SCHEMA)


def delivery_summary(outcomes: DataFrame) -> DataFrame:
    """Successes, failures and the success percentage to one decimal."""
    return outcomes.agg(F.count_if("success").alias("sent"), F.count_if(~F.col("success")).alias("failed")).select(
        "sent", "failed",
        F.round(F.try_divide(F.col("sent") * 100.0, F.col("sent") + F.col("failed")), 1).alias("success_pct"))

"""Countable services: roster assignment, bonus work date, weights, stage minutes and day counters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpay.functions.text import display_name
from fieldpay.functions.timecols import minutes_between, or_midnight_of, parse_device_time
from fieldpay.operators.roster import roster_days, shift_kind
from fieldpay.operators.tickets import current_tickets
from fieldpay.rules import BonusRules, DEFAULT_BONUS_RULES

WORKER_DAY_KEY = ["work_date", "shift", "branch", "worker_name", "worker_id"]
STAGES = ["total_minutes", "on_site_minutes", "travel_minutes", "accept_minutes"]
TICKET_COLUMNS = ["service_id", "worker_id", "branch", "service_group", "service_type", "status", "vehicle",
                  "swap_done", "recovery_event", "opened_at", "dispatched_at", "arrived_at", "closed_at"]


def service_weight(rules: BonusRules = DEFAULT_BONUS_RULES) -> Column:
    """Support jobs and recoveries weigh 1, half-weight recoveries 0.5, anything else 0."""
    group, stype = F.col("service_group"), F.col("service_type")
    return (F.when(group == rules.support_group, F.lit(1.0))
            .when((group == rules.recovery_group) & (stype == rules.half_weight_type), F.lit(rules.half_weight))
            .when(group == rules.recovery_group, F.lit(1.0))
            .otherwise(F.lit(0.0)))


def stage_minutes(opened: Column, dispatched_text: Column, arrived_text: Column, closed: Column) -> list[Column]:
    """Total, on-site, travel and accept minutes; a missing or unreadable time is midnight of the opening date."""
    open_date = F.to_date(opened)
    dispatched = or_midnight_of(parse_device_time(dispatched_text), open_date)
    arrived = or_midnight_of(parse_device_time(arrived_text), open_date)
    closed = or_midnight_of(closed, open_date)
    return [minutes_between(opened, closed).alias("total_minutes"),
            minutes_between(arrived, closed).alias("on_site_minutes"),
            minutes_between(dispatched, arrived).alias("travel_minutes"),
            minutes_between(opened, dispatched).alias("accept_minutes")]


def service_stage_minutes(current: DataFrame) -> DataFrame:
    """Per current ticket, minutes spent accepting, travelling, on site and in total."""
    return current.select("service_id", *stage_minutes(F.col("opened_at"), F.col("dispatched_at"),
                                                      F.col("arrived_at"), F.col("closed_at")))


def may_land_in(start, end) -> Column:
    """Tickets whose bonus work date can fall in ``start``..``end``: exact, and pushable to the scan.

    The work date is the close date or the day before it, and a missing close
    counts as midnight of the opening date, so only closes (or, unclosed,
    openings) from ``start`` up to ``end + 1`` can land in the range.
    """
    lo = F.lit(start.isoformat()).cast("timestamp_ntz")
    hi = F.lit((end + dt.timedelta(days=2)).isoformat()).cast("timestamp_ntz")
    closed, opened = F.col("closed_at"), F.col("opened_at")
    return ((closed.isNotNull() & (closed >= lo) & (closed < hi))
            | (closed.isNull() & (opened >= lo) & (opened < hi)))


def bonus_work_date(shift: Column, close_ts: Column, rules: BonusRules = DEFAULT_BONUS_RULES) -> Column:
    """Date of the close, moved back a day for night work closed before the cutoff hour."""
    early = (shift == "night") & (F.hour(close_ts) < rules.night_close_cutoff_hour)
    return F.when(early, F.date_sub(F.to_date(close_ts), 1)).otherwise(F.to_date(close_ts))


def assign_services(current: DataFrame, roster: DataFrame, rules: BonusRules = DEFAULT_BONUS_RULES) -> DataFrame:
    """Countable current tickets matched to the roster day of their opening date.

    Carries every ticket column the day counters need, plus the roster's branch,
    name, day type and login status, the shift class, the bonus work date, the
    weight and the four stage durations.  The roster is deduplicated on its key
    first, so the left join never multiplies tickets.  It grows with the workers,
    so it is shuffled and never sent whole through the driver.
    """
    days = roster_days(roster, ["branch", "worker_name", "day_type", "login_status", "start_time", "end_time"]).select(
        "worker_id", F.col("shift_date").alias("open_date"), F.lit(True).alias("roster_found"),
        F.col("branch").alias("roster_branch"), F.col("worker_name").alias("roster_name"),
        "day_type", "login_status", shift_kind(F.col("start_time"), F.col("end_time")).alias("shift"))
    countable = (current
                 .filter(F.col("status").isin(*rules.countable_statuses) & F.col("worker_id").isNotNull())
                 .withColumn("open_date", F.to_date("opened_at")))
    joined = countable.join(days.hint("shuffle_hash"), ["worker_id", "open_date"], "left")
    close_ts = or_midnight_of(F.col("closed_at"), F.col("open_date"))
    return joined.select(
        "*",
        close_ts.alias("close_ts"),
        bonus_work_date(F.col("shift"), close_ts, rules).alias("work_date"),
        service_weight(rules).alias("weight"),
        *stage_minutes(F.col("opened_at"), F.col("dispatched_at"), F.col("arrived_at"), F.col("closed_at")),
    ).withColumn("roster_found", F.coalesce(F.col("roster_found"), F.lit(False)))


def service_work_dates(assigned: DataFrame) -> DataFrame:
    """Per countable ticket: whether a roster day exists, its shift and the bonus work date."""
    return assigned.select("service_id", "worker_id", "roster_found", "shift", "close_ts", "work_date")


def rostered_services(assigned: DataFrame, rules: BonusRules = DEFAULT_BONUS_RULES) -> DataFrame:
    """Tickets that earn: a roster day exists and the worker is not excluded."""
    kept = assigned.filter(F.col("roster_found"))
    if rules.excluded_workers:
        kept = kept.filter(~F.col("worker_id").isin(*rules.excluded_workers))
    return kept


def worker_days(assigned: DataFrame, rules: BonusRules = DEFAULT_BONUS_RULES) -> DataFrame:
    """Day counters and weighted stage minutes per worker and bonus work date.

    Two grouping levels: first per ticket vehicle, whose stage-minute means are
    then weighted by that vehicle group's service quantity.  The per-vehicle
    groups are shuffled once, on (worker_id, work_date); the second aggregate and
    the any-car window reuse that partitioning, so there is no further exchange.
    """
    tickets = rostered_services(assigned, rules).select(
        "work_date", "shift", F.col("roster_branch").alias("branch"),
        display_name(F.col("roster_name")).alias("worker_name"), "worker_id", "vehicle",
        "service_group", "service_type", "status", "swap_done", "recovery_event", "weight", *STAGES)
    group, status = F.col("service_group"), F.col("status")
    per_vehicle = tickets.groupBy(*WORKER_DAY_KEY, "vehicle").agg(
        F.sum("weight").alias("q"),
        F.sum(F.when((group == rules.recovery_group) & (status == rules.completed_status), F.col("weight"))
              .otherwise(F.lit(0.0))).alias("default_recoveries"),
        # Current tickets are unique per service_id, so counting rows counts distinct tickets.
        F.count_if(F.col("swap_done") == 1).alias("swaps"),
        F.count_if((group == rules.recovery_group) & (status == rules.cancelled_status)).alias("cancelled_recoveries"),
        F.count_if((group == rules.support_group) & (F.col("recovery_event") == 1)).alias("support_recoveries"),
        F.count_if(F.col("service_type").isin(*rules.probable_swap_types)).alias("probable_swaps"),
        F.max(F.col("vehicle") == "car").alias("any_car"),
        *[F.avg(s).alias(s) for s in STAGES],
    )
    per_day = (per_vehicle.repartition("worker_id", "work_date")
               .groupBy(*WORKER_DAY_KEY)
               .agg(F.sum("q").alias("service_qty"),
                    F.sum("default_recoveries").alias("default_recoveries"),
                    *[F.sum(c).cast("long").alias(c) for c in
                      ("swaps", "cancelled_recoveries", "support_recoveries", "probable_swaps")],
                    F.max("any_car").alias("any_car"),
                    *[F.sum(F.col("q") * F.col(s)).alias(s) for s in STAGES]))
    any_car = F.max(F.coalesce(F.col("any_car"), F.lit(False))).over(Window.partitionBy("worker_id", "work_date"))
    weighted = [F.when(F.col("service_qty") != 0, F.col(s) / F.col("service_qty")).alias(s) for s in STAGES]
    return per_day.select(
        *WORKER_DAY_KEY,
        F.when(any_car, F.lit("car")).otherwise(F.lit("motorcycle")).alias("vehicle"),
        "service_qty", "default_recoveries", "swaps", "cancelled_recoveries", "support_recoveries",
        "probable_swaps", *weighted)


def ticket_counters(rules: BonusRules = DEFAULT_BONUS_RULES) -> list[Column]:
    """What one ticket adds to each of ``COUNTER_COLUMNS``, in that order."""
    group, status = F.col("service_group"), F.col("status")

    def counted(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("int")

    return [F.col("weight"),
            F.when((group == rules.recovery_group) & (status == rules.completed_status), F.col("weight")).otherwise(0.0),
            counted(F.col("swap_done") == 1),
            counted((group == rules.recovery_group) & (status == rules.cancelled_status)),
            counted((group == rules.support_group) & (F.col("recovery_event") == 1)),
            counted(F.col("service_type").isin(*rules.probable_swap_types))]


def worker_day_tickets(assigned: DataFrame, rules: BonusRules = DEFAULT_BONUS_RULES) -> DataFrame:
    """The tickets behind each worker-day, with what each adds to the day's counters and points.

    A ticket's vehicle may differ from the day's, which is a car as soon as one ticket was served with a car.
    """
    same_day = Window.partitionBy("worker_id", "work_date")
    any_car = F.max(F.coalesce(F.col("vehicle") == "car", F.lit(False))).over(same_day)
    counters = zip(["weight", "default_recovery", "swap", "cancelled_recovery", "support_recovery", "probable_swap"], ticket_counters(rules), strict=True)
    rows = rostered_services(assigned, rules).select(
        "service_id", "work_date", "shift", F.col("roster_branch").alias("branch"), display_name(F.col("roster_name")).alias("worker_name"),
        "worker_id", F.when(any_car, "car").otherwise("motorcycle").alias("vehicle"), "opened_at", "closed_at", "service_group", "service_type",
        "status", F.col("vehicle").alias("ticket_vehicle"), *(c.alias(name) for name, c in counters))
    extra = F.when(F.col("vehicle") == "car", F.col("cancelled_recovery")).otherwise(F.col("probable_swap"))
    return rows.withColumn("points", (F.col("weight") + extra).cast("double"))


COUNTER_COLUMNS = ["service_qty", "default_recoveries", "swaps", "cancelled_recoveries", "support_recoveries",
                   "probable_swaps"]


def worker_day_counters(days: DataFrame) -> DataFrame:
    """The day counters of each worker-day."""
    return days.select(*WORKER_DAY_KEY, "vehicle", *COUNTER_COLUMNS)


def worker_day_stage_minutes(days: DataFrame) -> DataFrame:
    """The weighted stage minutes of each worker-day."""
    return days.select(*WORKER_DAY_KEY, *STAGES)


def unrostered_services(assigned: DataFrame) -> DataFrame:
    """Countable tickets with no roster day on their opening date, per worker and opening date."""
    return (assigned.filter(~F.col("roster_found"))
            .groupBy("worker_id", "open_date")
            .agg(F.count(F.lit(1)).alias("tickets"), F.sum("weight").alias("weight_sum"),
                 F.min("opened_at").alias("first_open"), F.max("opened_at").alias("last_open")))


def off_day_work(assigned: DataFrame) -> DataFrame:
    """Countable tickets served on rostered days off or recorded absences."""
    absent = F.col("login_status") == "absent"
    return (assigned.filter(F.col("roster_found") & ((F.col("day_type") == "off") | F.coalesce(absent, F.lit(False))))
            .groupBy("worker_id", F.col("open_date").alias("shift_date"))
            .agg(F.max(F.coalesce(absent, F.lit(False))).alias("_absent"),
                 F.count(F.lit(1)).alias("tickets"), F.sum("weight").alias("weight_sum"))
            .select("worker_id", "shift_date",
                    F.when(F.col("_absent"), F.lit("absent")).otherwise(F.lit("off")).alias("kind"),
                    "tickets", "weight_sum"))


def countable_current(tickets: DataFrame, tasks: int | None = None) -> DataFrame:
    """Current versions of the ticket columns the bonus needs."""
    return current_tickets(tickets, TICKET_COLUMNS, tasks)

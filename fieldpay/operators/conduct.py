"""Driving and attendance conduct: speed flags from telemetry and service-based attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpay.functions.calendar import period_id
from fieldpay.functions.timecols import at_time
from fieldpay.operators.roster import roster_days
from fieldpay.operators.services import WORKER_DAY_KEY
from fieldpay.rules import BonusRules, DEFAULT_BONUS_RULES


def speed_day_flags(trips: DataFrame, rules: BonusRules = DEFAULT_BONUS_RULES) -> DataFrame:
    """Per worker and trip start date: s96 = any top speed at the speeding threshold, s120 = any at the severe one.

    Flags are maxima, so re-sent copies and late arrivals change nothing; a NULL
    speed counts as below both thresholds.
    """
    speed = F.col("max_speed_kmh")
    return (trips.groupBy("worker_id", F.to_date("started_at").alias("trip_date"))
            .agg(F.max(F.when(speed >= rules.speeding_kmh, 1).otherwise(0)).alias("s96"),
                 F.max(F.when(speed >= rules.severe_kmh, 1).otherwise(0)).alias("s120"),
                 F.max(speed).alias("top_speed")))


def attach_speeding(days: DataFrame, flags: DataFrame) -> DataFrame:
    """Speeding and severe flags of each worker-day; motorcycles are exempt from speeding only.

    Both flags stay NULL when the worker has no trip on that date.
    """
    f = flags.select("worker_id", F.col("trip_date").alias("work_date"), "s96", "s120")
    joined = days.join(f, ["worker_id", "work_date"], "left")
    speeding = F.when(F.col("s96").isNull(), F.lit(None).cast("int")) \
        .when(F.col("vehicle") == "motorcycle", F.lit(0)).otherwise(F.col("s96"))
    return joined.withColumn("speeding", speeding.cast("int")) \
        .withColumn("severe_speeding", F.col("s120").cast("int")).drop("s96", "s120")


def worker_day_speeding(days_with_speeding: DataFrame) -> DataFrame:
    """The speeding flags of each priced worker-day."""
    return days_with_speeding.select(*WORKER_DAY_KEY, "vehicle", "speeding", "severe_speeding")


def service_attendance(current: DataFrame, roster: DataFrame) -> DataFrame:
    """Per roster day with closed tickets: did the first open after shift start, the last close before shift end.

    Tickets are reduced to one row per (worker, close date) before they meet the
    roster, so the join is between two tables of worker-days.
    """
    closed = (current.filter(F.col("closed_at").isNotNull() & F.col("worker_id").isNotNull())
              .groupBy("worker_id", F.to_date("closed_at").alias("shift_date"))
              .agg(F.min("opened_at").alias("first_open"), F.max("closed_at").alias("last_close")))
    days = roster_days(roster, ["start_time", "end_time"])
    joined = days.join(closed, ["worker_id", "shift_date"], "inner")
    late = F.col("first_open") > at_time(F.col("shift_date"), F.col("start_time"))
    early = F.col("last_close") < at_time(F.col("shift_date"), F.col("end_time"))
    return joined.select("worker_id", "shift_date", "first_open", "last_close",
                         F.coalesce(late.cast("int"), F.lit(0)).alias("arrived_late"),
                         F.coalesce(early.cast("int"), F.lit(0)).alias("left_early"))


def late_telemetry_impact(trips: DataFrame, rules: BonusRules = DEFAULT_BONUS_RULES) -> DataFrame:
    """Per trip date: trips, trips that arrived after the day ended, and worker-days whose flags they change."""
    # Rows equal in trip_id are whole copies, so a hash distinct over rows is exact.
    distinct = trips.distinct()
    trip_date = F.to_date("started_at")
    on_time = F.to_date("received_at") <= trip_date
    speed = F.col("max_speed_kmh")
    per_worker_day = (distinct.groupBy("worker_id", trip_date.alias("trip_date"))
                      .agg(F.count(F.lit(1)).alias("trips"),
                           F.count_if(~on_time).alias("late_trips"),
                           F.count_if(on_time).alias("on_time_trips"),
                           F.max(speed >= rules.speeding_kmh).alias("s96"),
                           F.max(speed >= rules.severe_kmh).alias("s120"),
                           F.max(on_time & (speed >= rules.speeding_kmh)).alias("s96_on_time"),
                           F.max(on_time & (speed >= rules.severe_kmh)).alias("s120_on_time")))
    differs = lambda a, b: ~F.coalesce(F.col(a), F.lit(False)).eqNullSafe(F.coalesce(F.col(b), F.lit(False)))
    changed = (F.col("on_time_trips") == 0) | differs("s96", "s96_on_time") | differs("s120", "s120_on_time")
    return (per_worker_day.groupBy("trip_date")
            .agg(F.sum("trips").cast("long").alias("trips"),
                 F.sum("late_trips").cast("long").alias("late_trips"),
                 F.count_if(changed).alias("flags_changed")))


def speeding_repeat_offenders(trips: DataFrame, min_days: int = 3,
                              rules: BonusRules = DEFAULT_BONUS_RULES) -> DataFrame:
    """Workers with at least ``min_days`` speeding days in a half month, before any vehicle exemption."""
    flags = speed_day_flags(trips, rules)
    return (flags.groupBy("worker_id", period_id(F.col("trip_date")).alias("period"))
            .agg(F.count_if(F.col("s96") == 1).alias("speeding_days"),
                 F.count_if(F.col("s120") == 1).alias("severe_days"),
                 F.max("top_speed").alias("top_speed"))
            .filter(F.col("speeding_days") >= min_days))


def speeding_forfeit_evidence(days_with_speeding: DataFrame, trips: DataFrame, current: DataFrame,
                              rules: BonusRules = DEFAULT_BONUS_RULES) -> DataFrame:
    """The fast trips behind every bonus day lost to speeding, with the ticket that was under way.

    Tickets meet trips by worker and date, one row for each date a ticket was
    open, so a worker's whole history is never compared with itself.  Of several
    open tickets the one opened last counts, then the smallest id.
    """
    lost = (days_with_speeding.filter((F.col("total_bonus") > 0) & (F.col("speeding") == 1))
            .groupBy("worker_id", "work_date").agg(F.sum("total_bonus").alias("lost_bonus")))
    fast = (trips.filter(F.col("max_speed_kmh") >= rules.speeding_kmh)
            .select("trip_id", "worker_id", F.to_date("started_at").alias("work_date"), "started_at", "max_speed_kmh")
            .dropDuplicates(["trip_id"]).join(lost, ["worker_id", "work_date"]))
    open_dates = F.explode(F.sequence(F.to_date("opened_at"), F.to_date("closed_at")))
    tickets = (current.filter(F.col("opened_at") <= F.col("closed_at"))
               .select("worker_id", "service_id", "opened_at", "closed_at", open_dates.alias("open_date")))
    t = fast.alias("t").join(
        tickets.alias("s"),
        (F.col("t.worker_id") == F.col("s.worker_id")) & (F.col("t.work_date") == F.col("s.open_date"))
        & F.col("t.started_at").between(F.col("s.opened_at"), F.col("s.closed_at")), "left")
    columns = ["trip_id", "worker_id", "work_date", "started_at", "max_speed_kmh", "lost_bonus"]
    last = F.max(F.struct(F.col("s.opened_at"), (-F.col("s.service_id")).alias("id")))
    return t.groupBy(*(F.col(f"t.{c}") for c in columns)).agg(last.alias("_last")).select(*columns, (-F.col("_last.id")).alias("service_id"))

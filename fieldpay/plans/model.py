"""The daily bonus model: every intermediate relation of the bonus table, built lazily once.

Jobs take what they need from one :class:`BonusModel`; Spark only executes the
parts a job's output depends on, and identical sub-plans share their exchanges.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpay.functions.calendar import period_end
from fieldpay.functions.timecols import midnight
from fieldpay.operators import branches, conduct, pricing, services, tickets
from fieldpay.rules import BonusRules, DEFAULT_BONUS_RULES
from fieldpay.session import cut_lineage, tasks_for
from fieldpay.sources.tables import Tables

DAILY_BONUS_COLUMNS = [
    "work_date", "shift", "vehicle", "worker_id", "branch", "worker_name", "speeding", "severe_speeding",
    "service_qty", "swaps", "default_recoveries", "cancelled_recoveries", "support_recoveries", "probable_swaps",
    "points", "goal_bonus", "extra_bonus", "swap_ratio", "total_bonus", "total_minutes", "on_site_minutes",
    "travel_minutes", "accept_minutes", "arrived_late", "left_early", "headcount", "on_time_share",
    "recovery_share", "deeplink",
]


@dataclass
class BonusModel:
    tables: Tables
    rules: BonusRules = DEFAULT_BONUS_RULES
    # A maintained current-ticket table (see fieldpay.sources.current_table); derived from raw versions when None.
    current_tickets: DataFrame | None = None
    # Store the derived current tickets once when several relations of one job read them.
    share_current: bool = False
    # Build only these work dates (inclusive); tickets and trips that cannot reach them are skipped.
    work_dates: tuple[dt.date, dt.date] | None = None

    @cached_property
    def tasks(self) -> int:
        """Tasks that share the work on all tickets."""
        return tasks_for(self.tables.service_tickets)

    @cached_property
    def current(self) -> DataFrame:
        """Current ticket versions, restricted to the columns the bonus reads.

        Service assignment, attendance and branch metrics read them with
        different columns, so a job that needs more than one of them
        (``share_current``) reduces the raw versions once and stores the result
        in the shared folder instead of shuffling the raw table for each.
        """
        if self.current_tickets is not None:
            current = self.current_tickets.select(*services.TICKET_COLUMNS)
        else:
            current = services.countable_current(self.tables.service_tickets, self.tasks)
        if self.work_dates is not None:
            current = current.filter(services.may_land_in(*self.work_dates))
        return cut_lineage(current) if self.share_current and self.current_tickets is None else current

    @cached_property
    def assigned(self) -> DataFrame:
        return services.assign_services(self.current, self.tables.shift_roster, self.rules)

    @cached_property
    def days(self) -> DataFrame:
        """Counters and weighted stage minutes per worker-day."""
        return services.worker_days(self.assigned, self.rules)

    @cached_property
    def speed_flags(self) -> DataFrame:
        trips = self.tables.trip_speeds
        if self.work_dates is not None:
            start, end = self.work_dates
            trips = trips.filter(
                (F.col("started_at") >= F.lit(start.isoformat()).cast("timestamp_ntz"))
                & (F.col("started_at") < F.lit((end + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")))
        return conduct.speed_day_flags(trips, self.rules)

    @cached_property
    def priced(self) -> DataFrame:
        """Priced worker-days with their speeding flags (internal columns ratio and multiplier included)."""
        return conduct.attach_speeding(pricing.price_days(self.days, self.rules), self.speed_flags)

    @cached_property
    def attendance(self) -> DataFrame:
        return conduct.service_attendance(self.current, self.tables.shift_roster)

    @cached_property
    def branch_metrics(self) -> DataFrame:
        return branches.branch_metrics(self.current, self.tables.shift_roster, self.rules)

    def daily_bonus(self) -> DataFrame:
        """The daily bonus table: priced worker-days enriched with attendance and branch service levels.

        Each lookup is unique on its join key, so the left joins never multiply
        rows.  The worker-day side stays partitioned on (worker_id, work_date)
        through the speed and attendance joins; branch metrics, one row per
        branch and date, are broadcast when small and sort-merged otherwise.
        """
        attendance = self.attendance.select(
            "worker_id", F.col("shift_date").alias("work_date"), "arrived_late", "left_early")
        metrics = self.branch_metrics.select(
            "branch", F.col("close_date").alias("work_date"), "headcount", "on_time_share", "recovery_share")
        enriched = (pricing.with_deeplink(self.priced, self.rules.base_url)
                    .join(attendance, ["worker_id", "work_date"], "left")
                    .join(metrics, ["branch", "work_date"], "left"))
        if self.work_dates is not None:
            enriched = enriched.filter(F.col("work_date").between(F.lit(self.work_dates[0]), F.lit(self.work_dates[1])))
        return enriched.select(*DAILY_BONUS_COLUMNS)



@dataclass
class ModelAtPeriodEnds(BonusModel):
    """The bonus model as known ``lag_days`` after the end of each half month.

    Every ticket version is matched to the roster once and kept if it was the current one when the half month of its own
    work date was reported; trips count by the half month of their own date. So all half months share one plan.
    """
    lag_days: int = 2

    def __post_init__(self) -> None:
        self.tables = self.tables.known_at(self._reported)

    def _reported(self, day: Column) -> Column:
        return midnight(F.date_add(period_end(day), self.lag_days))

    @cached_property
    def assigned(self) -> DataFrame:
        versions = tickets.ticket_versions(self.tables.service_tickets, services.TICKET_COLUMNS, self.tasks)
        if self.work_dates is not None:
            versions = versions.filter(services.may_land_in(*self.work_dates))
        rows, reported = services.assign_services(versions, self.tables.shift_roster, self.rules), self._reported(F.col("work_date"))
        return rows.filter((F.col("valid_from") < reported) & (F.col("valid_to").isNull() | (F.col("valid_to") >= reported)))

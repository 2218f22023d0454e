"""Half-month penalties: the gated bonus base, infractions, offenders and the penalty ledger.

Everything is keyed by (worker_id, period), so one plan evaluates a single half
month (``as_of`` given: the period start through ``as_of``) or every half month
at once (``as_of`` None) with the same operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpay.functions.calendar import period_id, py_period_start
from fieldpay.functions.text import iso_date
from fieldpay.operators.branches import gated_branches
from fieldpay.operators.roster import roster_days
from fieldpay.rules import DEFAULT_PENALTY_RULES, PenaltyRules

PERIOD_KEY = ["worker_id", "period"]
PERIOD_BASE_COLUMNS = ["work_date", "period", "worker_id", "shift", "branch", "worker_name", "vehicle",
                       "service_qty", "swap_ratio", "total_bonus", "speeding", "severe_speeding", "final_bonus"]


def _in_period(day: Column, as_of: dt.date | None) -> Column:
    if as_of is None:
        return F.lit(True)
    return day.between(F.lit(py_period_start(as_of)), F.lit(as_of))


def period_base(priced: DataFrame, branch_plan: DataFrame, as_of: dt.date | None = None,
                rules: PenaltyRules = DEFAULT_PENALTY_RULES) -> DataFrame:
    """Priced worker-days of gated branches with their half month and the bonus after speeding forfeiture."""
    gated = gated_branches(branch_plan, rules.excluded_managers, rules.min_planned_headcount).select("branch")
    rows = priced.filter(_in_period(F.col("work_date"), as_of)).join(gated, "branch", "left_semi")
    final = F.when(F.col("speeding") == 1, F.lit(0.0)).otherwise(F.col("total_bonus"))
    return rows.select(
        "work_date", period_id(F.col("work_date")).alias("period"), "worker_id", "shift", "branch", "worker_name",
        "vehicle", "service_qty", "swap_ratio", "total_bonus", "speeding", "severe_speeding",
        final.alias("final_bonus"))


def infractions(roster: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Working roster days that count as absence or lateness (late login or early logout)."""
    absent = F.col("login_status") == "absent"
    late = (F.col("login_status") == "late") | (F.col("logout_status") == "early")
    days = roster_days(roster, ["day_type", "login_status", "logout_status"]).filter(
        (F.col("day_type") == "work") & _in_period(F.col("shift_date"), as_of) & F.coalesce(absent | late, F.lit(False)))
    return days.select("worker_id", "shift_date", period_id(F.col("shift_date")).alias("period"),
                       F.when(absent, F.lit("absence")).otherwise(F.lit("lateness")).alias("kind"))


def earners(base: DataFrame) -> DataFrame:
    """(worker_id, period) pairs with some gross bonus in the base."""
    return base.filter(F.col("total_bonus") > 0).select(*PERIOD_KEY).distinct()


def penalty_offenders(base: DataFrame, infr: DataFrame) -> DataFrame:
    """Earning workers with infractions; any absence takes precedence over lateness."""
    # Infractions are unique per (worker, date), so counting rows counts distinct dates.
    per_worker = (infr.join(earners(base), PERIOD_KEY, "left_semi")
                  .groupBy(*PERIOD_KEY)
                  .agg(F.count_if(F.col("kind") == "absence").alias("absence_days"),
                       F.count_if(F.col("kind") == "lateness").alias("_late")))
    absent = F.col("absence_days") > 0
    return per_worker.select(
        *PERIOD_KEY, F.when(absent, F.lit("absence")).otherwise(F.lit("lateness")).alias("kind"),
        "absence_days", F.when(absent, F.lit(0)).otherwise(F.col("_late")).cast("long").alias("late_days"))


def late_days(offenders: DataFrame, infr: DataFrame) -> DataFrame:
    """The distinct lateness dates of each lateness offender, numbered in date order."""
    late_offenders = offenders.filter(F.col("kind") == "lateness").select(*PERIOD_KEY)
    dates = infr.filter(F.col("kind") == "lateness").join(late_offenders, PERIOD_KEY, "left_semi")
    order = Window.partitionBy(*PERIOD_KEY).orderBy("shift_date")
    return dates.select(*PERIOD_KEY, "shift_date", F.row_number().over(order).alias("n"),
                        iso_date(F.col("shift_date")).alias("date_text"))


def absence_penalties(offenders: DataFrame, infr: DataFrame, base: DataFrame,
                      base_column: str = "final_bonus") -> DataFrame:
    """Absent earners forfeit the whole half-month base; the absence dates are listed."""
    absent = offenders.filter(F.col("kind") == "absence").select(*PERIOD_KEY)
    lost = base.join(absent, PERIOD_KEY, "left_semi").groupBy(*PERIOD_KEY).agg(
        F.sum(base_column).alias("amount_lost"))
    dates = (infr.filter(F.col("kind") == "absence").join(absent, PERIOD_KEY, "left_semi")
             .groupBy(*PERIOD_KEY)
             .agg(F.array_sort(F.collect_set(iso_date(F.col("shift_date")))).alias("dates")))
    return (absent.join(lost, PERIOD_KEY, "left").join(dates, PERIOD_KEY, "left")
            .select(*PERIOD_KEY, F.coalesce(F.col("amount_lost"), F.lit(0.0)).alias("amount_lost"), "dates"))


def lateness_penalties(numbered_late_days: DataFrame, base: DataFrame, base_column: str = "final_bonus") -> DataFrame:
    """The i-th lateness date forfeits the i-th best bonus day of the half month, while both exist."""
    best_first = Window.partitionBy(*PERIOD_KEY).orderBy(
        F.col(base_column).desc(), "work_date", "shift", "branch", "worker_name")
    late_workers = numbered_late_days.select(*PERIOD_KEY).distinct()
    ranked = (base.join(late_workers, PERIOD_KEY, "left_semi")
              .select(*PERIOD_KEY, F.col(base_column).alias("amount_lost"), F.row_number().over(best_first).alias("n")))
    return (numbered_late_days.join(ranked, [*PERIOD_KEY, "n"], "inner")
            .select(*PERIOD_KEY, F.col("date_text").alias("date"), "amount_lost"))


def penalty_ledger(base: DataFrame, infr: DataFrame, base_column: str = "final_bonus",
                   offenders: DataFrame | None = None) -> DataFrame:
    """Absence rows (with their dates) and lateness rows (one per forfeited day) in one ledger.

    ``offenders`` may be passed in already computed (and stored) when the
    caller reads them elsewhere too.
    """
    offenders = penalty_offenders(base, infr) if offenders is None else offenders
    absence = absence_penalties(offenders, infr, base, base_column).select(
        *PERIOD_KEY, F.lit("absence").alias("kind"), "amount_lost", "dates", F.lit(None).cast("string").alias("date"))
    lateness = lateness_penalties(late_days(offenders, infr), base, base_column).select(
        *PERIOD_KEY, F.lit("lateness").alias("kind"), "amount_lost",
        F.lit(None).cast("array<string>").alias("dates"), "date")
    return absence.unionByName(lateness)


def penalty_summary(ledger: DataFrame) -> DataFrame:
    """Money lost to absence and to lateness per worker and half month; the period is lost only on a positive absence loss."""
    kind = F.col("kind")
    summary = ledger.groupBy(*PERIOD_KEY).agg(
        F.coalesce(F.sum(F.when(kind == "absence", F.col("amount_lost"))), F.lit(0.0)).alias("absence_loss"),
        F.coalesce(F.sum(F.when(kind == "lateness", F.col("amount_lost"))), F.lit(0.0)).alias("lateness_loss"))
    return summary.select(*PERIOD_KEY, (F.col("absence_loss") > 0).alias("lost_period"), "absence_loss",
                          "lateness_loss")

"""Branch service levels, staffing gates and the branch plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpay.functions.timecols import minutes_between
from fieldpay.rules import BonusRules, DEFAULT_BONUS_RULES

BRANCH_METRIC_COLUMNS = ["branch", "close_date", "total_services", "under_90", "on_time_share", "headcount",
                         "recovery_share"]


def branch_metrics(current: DataFrame, roster: DataFrame, rules: BonusRules = DEFAULT_BONUS_RULES) -> DataFrame:
    """Per ticket branch and close date: tickets, share closed on time, rostered headcount, completed recovery share.

    Both sides are aggregated to (branch, date) before the join, so the counts are
    true counts and never multiplied by roster size.
    """
    closed = current.filter(F.col("closed_at").isNotNull())
    on_time = minutes_between(F.col("opened_at"), F.col("closed_at")) < rules.on_time_minutes
    recovered = (F.col("service_group") == rules.recovery_group) & (F.col("status") == rules.completed_status)
    tickets = (closed.groupBy("branch", F.to_date("closed_at").alias("close_date"))
               .agg(F.count(F.lit(1)).alias("total_services"),
                    F.count_if(on_time).alias("under_90"),
                    F.count_if(recovered).alias("_recovered")))
    headcount = (roster.select("branch", F.col("shift_date").alias("close_date"), "worker_id").distinct()
                 .groupBy("branch", "close_date").agg(F.count(F.lit(1)).alias("headcount")))
    joined = tickets.join(headcount, ["branch", "close_date"], "left")
    return joined.select(
        "branch", "close_date", "total_services", "under_90",
        (F.col("under_90") / F.col("total_services")).alias("on_time_share"),
        F.coalesce(F.col("headcount"), F.lit(0)).cast("long").alias("headcount"),
        (F.col("_recovered") / F.col("total_services")).alias("recovery_share"))


def staffed_branches(metrics: DataFrame, priced: DataFrame, day, min_headcount: int = 4) -> DataFrame:
    """Branch metrics of one day for branches with priced work that day and enough rostered workers."""
    worked = priced.filter(F.col("work_date") == F.lit(day)).select("branch").distinct()
    return (metrics.filter((F.col("close_date") == F.lit(day)) & (F.col("headcount") >= min_headcount))
            .join(worked, "branch", "left_semi")
            .select("branch", "headcount", "on_time_share", "recovery_share"))


def gated_branches(branch_plan: DataFrame, excluded_managers: Sequence[str] = ("Pilot Region",),
                   min_planned_headcount: int = 4) -> DataFrame:
    """Branches whose bonuses enter the penalty base: planned headcount high enough, manager not excluded."""
    manager = F.col("regional_manager")
    not_excluded = manager.isNull() | ~manager.isin(*excluded_managers) if excluded_managers else F.lit(True)
    return (branch_plan.filter((F.col("planned_headcount") >= min_planned_headcount) & not_excluded)
            .select("branch", "planned_headcount", "regional_manager"))

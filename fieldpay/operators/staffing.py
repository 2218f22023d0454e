"""Staffing questions: shifts behind unrostered work, load of branches against staff, active workers over date ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpay.functions.timecols import midnight
from fieldpay.operators import pricing, services
from fieldpay.operators.roster import headcounts
from fieldpay.operators.services import COUNTER_COLUMNS
from fieldpay.rules import BonusRules, DEFAULT_BONUS_RULES

# Registers of the distinct-worker sketches, as a power of two: a standard error of 0.8 %.
SKETCH_SIZE = 14


def inferred_shifts(assigned: DataFrame, gap_hours: int = 8, rules: BonusRules = DEFAULT_BONUS_RULES) -> DataFrame:
    """Shifts that hold unrostered tickets, with the bonus that each would bring.

    A worker's tickets belong to one shift while each opens at most ``gap_hours`` after the one before, also past midnight.
    """
    in_order = Window.partitionBy("worker_id").orderBy("opened_at")
    late = F.col("opened_at") > F.timestamp_add("HOUR", F.lit(gap_hours), F.lag("opened_at").over(in_order))
    counters = [c.alias(name) for name, c in zip(COUNTER_COLUMNS, services.ticket_counters(rules), strict=True)]
    tickets = (assigned.select("worker_id", "opened_at", "closed_at", "open_date", "roster_found", "vehicle", *counters)
               .withColumn("_starts", F.coalesce(late, F.lit(False)).cast("int"))
               .withColumn("_shift", F.sum("_starts").over(in_order)))
    shifts = tickets.groupBy("worker_id", "_shift").agg(
        F.min("opened_at").alias("shift_start"), F.max("closed_at").alias("shift_end"), F.count(F.lit(1)).alias("tickets"),
        F.count_if(~F.col("roster_found")).alias("unrostered"), F.min(F.when(F.col("roster_found"), F.col("open_date"))).alias("roster_date"),
        F.when(F.count_if(F.col("vehicle") == "car") > 0, "car").otherwise("motorcycle").alias("vehicle"), *(F.sum(c).alias(c) for c in COUNTER_COLUMNS))
    return pricing.price_days(shifts.filter("unrostered > 0"), rules).select(
        "worker_id", "shift_start", "shift_end", "tickets", "unrostered", "roster_date", "vehicle", "points", "total_bonus")


def branch_peak_load(current: DataFrame, roster: DataFrame) -> DataFrame:
    """Per branch and day, the most tickets open at once, the staff present and how long more were open than staff present.

    Openings and closings are counted in two levels: net changes of whole days give what each day begins with, then each
    day is followed on its own. So no branch is one task, and a ticket open for months costs no more than its two ends.
    """
    ends = F.inline(F.array(F.struct(F.col("opened_at").alias("at"), F.lit(1).alias("change")), F.struct(F.col("closed_at").alias("at"), F.lit(-1).alias("change"))))
    changes = (current.filter(F.col("branch").isNotNull() & (F.col("closed_at") > F.col("opened_at"))).select("branch", ends)
               .groupBy("branch", F.to_date("at").alias("day"), "at").agg(F.sum("change").alias("change")))
    days = Window.partitionBy("branch").orderBy("day")
    carried = (changes.groupBy("branch", "day").agg(F.sum("change").alias("net"))
               .withColumn("left", F.sum("net").over(days)).withColumn("next", F.coalesce(F.lead("day").over(days), F.date_add("day", 1))))
    # The day's own start, and the starts of the days up to the next change, which have no events of their own.
    starts = F.transform(F.sequence("day", F.date_sub("next", 1)),
                         lambda d: F.struct(d.alias("day"), F.when(d == F.col("day"), F.col("left") - F.col("net")).otherwise(F.col("left")).alias("change")))
    begun = carried.select("branch", F.inline(starts)).select("branch", "day", midnight(F.col("day")).alias("at"), "change")
    of_day = Window.partitionBy("branch", "day").orderBy("at")
    steps = (changes.unionByName(begun).groupBy("branch", "day", "at").agg(F.sum("change").alias("change"))
             .withColumn("open", F.sum("change").over(of_day))
             .withColumn("until", F.coalesce(F.lead("at").over(of_day), midnight(F.date_add("day", 1)))))
    present = headcounts(roster).select("branch", F.col("shift_date").alias("day"), "present")
    staffed = steps.join(present, ["branch", "day"], "left").withColumn("present", F.coalesce("present", F.lit(0)).cast("long"))
    over = F.when(F.col("open") > F.col("present"), F.timestamp_diff("MICROSECOND", F.col("at"), F.col("until"))).otherwise(0)
    return (staffed.groupBy("branch", "day").agg(
        F.max("open").alias("peak"), F.min(F.struct(-F.col("open"), F.col("at").alias("at")))["at"].alias("peak_at"), F.first("present").alias("present"),
        F.floor(F.sum(over) / 1_000_000).cast("long").alias("overload_seconds")).filter("peak > 0"))


def daily_activity(current: DataFrame) -> DataFrame:
    """A sketch of the distinct workers of each branch and opening date; sketches of any days and branches merge."""
    active = current.filter(F.col("worker_id").isNotNull() & F.col("branch").isNotNull())
    return active.groupBy("branch", F.to_date("opened_at").alias("open_date")).agg(F.hll_sketch_agg("worker_id", F.lit(SKETCH_SIZE)).alias("workers"))


def active_workers(activity: DataFrame, branch_plan: DataFrame) -> DataFrame:
    """Estimated distinct workers per branch, region and whole programme over the days of ``activity``."""
    regions = branch_plan.select("branch", F.col("regional_manager").alias("region"))
    branches = (activity.groupBy("branch").agg(F.hll_union_agg("workers").alias("workers")).join(regions, "branch", "left"))
    # Each level merges the sketches of the one below: branches, regions, all.
    by_region = branches.groupBy("region").agg(F.hll_union_agg("workers").alias("workers"))
    whole = by_region.groupBy().agg(F.hll_union_agg("workers").alias("workers"), F.count(F.lit(1)).alias("n")).filter("n > 0")
    none = F.lit(None).cast("string")

    def level(rows: DataFrame, name: str, region, branch) -> DataFrame:
        return rows.select(F.lit(name).alias("level"), region.alias("region"), branch.alias("branch"),
                           F.greatest(F.hll_sketch_estimate("workers"), F.lit(1)).cast("long").alias("workers_est"))

    return (level(branches, "branch", F.col("region"), F.col("branch"))
            .unionByName(level(by_region, "region", F.col("region"), none)).unionByName(level(whole, "programme", none, none)))

"""Looking ahead and looking out: unusual branch days, ladders for a budget, expected bonus spend."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpay.functions.calendar import py_period_end, py_period_id, py_period_start
from fieldpay.operators.roster import roster_days
from fieldpay.rules import BonusRules, DEFAULT_BONUS_RULES

WEEKS, MIN_HISTORY = 8, 4
# How far a share must lie from the usual one: at least this much, and this many times the usual spread.
MIN_DISTANCE, SPREADS = 0.1, 4
# Bounds of a bonus ladder are whole hundredths.
STEPS = 100


def _median(values: Column) -> Column:
    """The median of an array without NULLs; NULL if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_branch_days(metrics: DataFrame) -> DataFrame:
    """Branch days whose on-time share lies far from the median of the same weekday in the eight weeks before.

    Medians aren't moved by earlier unusual days, and later days never change a row.
    """
    days = F.datediff("close_date", F.lit(dt.date(1970, 1, 1)))
    weeks = Window.partitionBy("branch", F.pmod(days, F.lit(7))).orderBy(F.floor(days / 7)).rangeBetween(-WEEKS, -1)
    rows = (metrics.filter(F.col("branch").isNotNull()).select("branch", "close_date", "total_services", "on_time_share")
            .withColumn("_history", F.collect_list("on_time_share").over(weeks))
            .withColumn("history_days", F.size("_history")).filter(F.col("history_days") >= MIN_HISTORY)
            .withColumn("usual_share", _median(F.col("_history")))
            .withColumn("spread", _median(F.transform("_history", lambda x: F.abs(x - F.col("usual_share"))))))
    distance = F.round(F.abs(F.col("on_time_share") - F.col("usual_share")), 9)
    return rows.filter((distance > MIN_DISTANCE) & (distance > F.round(SPREADS * F.col("spread"), 9))).select(
        "branch", "close_date", "total_services", "on_time_share", "usual_share", "spread", "history_days")


def ladder_costs(priced: DataFrame) -> DataFrame:
    """Worker-days and bonus before the multiplier by the first hundredth above their swap ratio; NULL where no ladder applies."""
    ratio, near = F.col("ratio"), F.floor(F.col("ratio") * STEPS)
    step = F.when(ratio < near / STEPS, near).when(ratio < (near + 1) / STEPS, near + 1).otherwise(near + 2)
    step = F.when(F.col("vehicle") == "car", F.greatest(F.lit(0), F.least(F.lit(STEPS + 1), step)))
    base = F.col("goal_bonus") + F.col("extra_bonus")
    return priced.groupBy(step.cast("int").alias("step")).agg(F.sum(base).alias("base"), F.count_if(base != 0).alias("paid"), F.sum("total_bonus").alias("bonus"))


def ladders_for_budgets(priced: DataFrame, budgets: Sequence[int], rules: BonusRules = DEFAULT_BONUS_RULES) -> list[tuple]:
    """For each budget in percent of present spend, the bounds of the two upper multipliers whose cost comes closest.

    The costs are summed once by hundredths of the swap ratio, so at most 103 rows reach the search and no worker-day is
    priced again for any ladder. Rows are (percent, budget, first bound, second bound, cost, worker-days that change).
    """
    rows = ladder_costs(priced).collect()  # one row for each hundredth
    base, paid = [0.0] * (STEPS + 2), [0] * (STEPS + 2)
    for r in rows:
        if r["step"] is not None:
            base[r["step"]], paid[r["step"]] = r["base"], r["paid"]
    fixed, spend = sum(r["base"] for r in rows if r["step"] is None) + 0.0, sum(r["bonus"] for r in rows) + 0.0
    (now_a, high), (now_b, middle) = ((round(bound * STEPS), m) for bound, m in rules.car_ladder)
    low, below = rules.ladder_otherwise, list(accumulate(base))

    def cost(a: int, b: int) -> float:
        return fixed + high * below[a] + middle * (below[b] - below[a]) + low * (below[-1] - below[b])

    def multiplier(step: int, a: int, b: int) -> float:
        return high if step <= a else middle if step <= b else low

    costs = {(a, b): cost(a, b) for a in range(STEPS + 1) for b in range(a, STEPS + 1)}
    found = []
    for percent in budgets:
        a, b = min(costs, key=lambda x: (abs(costs[x] * 100 - percent * spend), abs(x[0] - now_a) + abs(x[1] - now_b), x))
        changed = sum(n for step, n in enumerate(paid) if multiplier(step, a, b) != multiplier(step, now_a, now_b))
        found.append((percent, percent * spend / 100, a / STEPS, b / STEPS, costs[a, b], changed))
    return found


# Days before the cutoff whose bonuses set a branch's rate; the last ones are still being corrected and don't count.
RATE_DAYS, UNSETTLED_DAYS = 42, 2
# Working days at the programme's rate that are added to each branch, so that a small branch isn't judged by a few days.
PRIOR_DAYS = 20


def bonus_spend_forecast(priced: DataFrame, roster: DataFrame, cutoff: dt.date) -> DataFrame:
    """Bonus spend of each branch in the half month of ``cutoff``: earned before that date, and expected from it on.

    The expected part is the branch's working days still rostered times its recent bonus for each rostered working day.
    Only the dates, branches and day types of the roster are read from the cutoff on.
    """
    period, start = py_period_id(cutoff), py_period_start(cutoff)
    end, day = py_period_end(period), F.col("day")
    recent = day.between(F.lit(cutoff - dt.timedelta(days=RATE_DAYS)), F.lit(cutoff - dt.timedelta(days=UNSETTLED_DAYS + 1)))
    spent = priced.groupBy("branch", F.col("work_date").alias("day")).agg(F.sum("total_bonus").alias("bonus"))
    by_branch = spent.groupBy("branch").agg(
        F.sum(F.when(day.between(F.lit(start), F.lit(cutoff - dt.timedelta(days=1))), F.col("bonus")).otherwise(0.0)).alias("earned"),
        F.sum(F.when(recent, F.col("bonus")).otherwise(0.0)).alias("recent_bonus"))
    work = roster_days(roster, ["branch", "day_type"]).filter("day_type = 'work'").select("branch", F.col("shift_date").alias("day"))
    days = work.groupBy("branch").agg(F.count_if(recent).alias("recent_days"), F.count_if(day.between(F.lit(cutoff), F.lit(end))).alias("days_left"))
    rows = by_branch.join(days, "branch", "left").fillna(0, ["recent_days", "days_left"])
    # One row for each branch, so the programme's totals need no further table.
    everyone = Window.partitionBy()
    rate = F.coalesce(F.try_divide(F.sum("recent_bonus").over(everyone), F.sum("recent_days").over(everyone)), F.lit(0.0))
    remaining = F.col("days_left") * (F.col("recent_bonus") + PRIOR_DAYS * F.col("_rate")) / (F.col("recent_days") + PRIOR_DAYS)
    return rows.withColumn("_rate", rate).withColumn("remaining", remaining).select(
        "branch", F.lit(period).alias("period"), "earned", "remaining", (F.col("earned") + F.col("remaining")).alias("expected"))

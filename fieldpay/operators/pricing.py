"""Day pricing: points, goal and extra bonus, swap ratio and the tiered total bonus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpay.functions.numeric import round_ratio_half_away
from fieldpay.functions.text import deeplink
from fieldpay.operators.services import WORKER_DAY_KEY
from fieldpay.rules import BonusRules, DEFAULT_BONUS_RULES

PRICE_COLUMNS = ["points", "goal_bonus", "extra_bonus", "swap_ratio", "total_bonus"]


def ladder_multiplier(ratio: Column, ladder: Sequence[tuple[float, float]], otherwise: float) -> Column:
    """Multiplier of the first (bound, multiplier) pair whose bound exceeds ``ratio``; NULL ratio gets ``otherwise``."""
    expr = None
    for bound, multiplier in ladder:
        expr = (F.when(ratio < bound, F.lit(float(multiplier))) if expr is None
                else expr.when(ratio < bound, F.lit(float(multiplier))))
    return F.lit(float(otherwise)) if expr is None else expr.otherwise(F.lit(float(otherwise)))


def price_days(days: DataFrame, rules: BonusRules = DEFAULT_BONUS_RULES) -> DataFrame:
    """Add points, goal_bonus, extra_bonus, the raw and rounded swap ratio, multiplier and total_bonus.

    Cars score services plus cancelled recoveries and are paid a multiplier
    from the swap-ratio ladder, judged on the unrounded ratio; motorcycles score
    services plus probable swaps at multiplier 1.
    """
    car = F.col("vehicle") == "car"
    goal = F.when(car, F.lit(rules.car_goal)).otherwise(F.lit(rules.motorcycle_goal))
    points = F.col("service_qty") + F.when(car, F.col("cancelled_recoveries")).otherwise(F.col("probable_swaps"))
    swapped = F.col("swaps") + F.col("support_recoveries")
    base = F.col("service_qty") - F.col("default_recoveries") - F.col("cancelled_recoveries")
    raw_ratio = F.when(car, F.when(base != 0, swapped / base)).otherwise(F.lit(0.0))
    rounded = F.when(car, round_ratio_half_away(swapped, base * 2)).otherwise(F.lit(0.0))
    multiplier = F.when(car, ladder_multiplier(F.col("ratio"), rules.car_ladder, rules.ladder_otherwise)) \
        .otherwise(F.lit(1.0))
    return (days
            .withColumn("points", points.cast("double"))
            .withColumn("_goal", goal)
            .withColumn("goal_bonus", F.when(F.col("points") >= F.col("_goal"), F.lit(rules.goal_bonus)).otherwise(F.lit(0.0)))
            .withColumn("extra_bonus", F.when(F.col("points") > F.col("_goal"),
                                              (F.col("points") - F.col("_goal")) * rules.extra_per_point).otherwise(F.lit(0.0)))
            .withColumn("ratio", raw_ratio)
            .withColumn("swap_ratio", rounded)
            .withColumn("multiplier", multiplier)
            .withColumn("total_bonus", (F.col("goal_bonus") + F.col("extra_bonus")) * F.col("multiplier"))
            .drop("_goal"))


def with_deeplink(priced: DataFrame, base_url: str) -> DataFrame:
    """Add the link to each worker-day in the bonus app."""
    return priced.withColumn("deeplink", deeplink(base_url, F.col("vehicle"), F.col("work_date"), F.col("worker_id")))


def day_pricing(priced: DataFrame, base_url: str = DEFAULT_BONUS_RULES.base_url) -> DataFrame:
    """The priced columns of each worker-day, with its link."""
    return with_deeplink(priced, base_url).select(*WORKER_DAY_KEY, "vehicle", *PRICE_COLUMNS, "deeplink")


# The alternative car ladder studied by default: (ratio bound, multiplier) pairs; 1 otherwise.
WHAT_IF_LADDER = ((0.15, 2.5), (0.20, 2.0), (0.30, 2.0), (0.40, 1.5))


def bonus_rule_what_if(priced: DataFrame, ladder: Sequence[tuple[float, float]] = WHAT_IF_LADDER,
                       otherwise: float = 1.0) -> DataFrame:
    """Reprice every worker-day under another car multiplier ladder and compare with the current bonus."""
    multiplier = F.when(F.col("vehicle") == "car", ladder_multiplier(F.col("ratio"), ladder, otherwise)).otherwise(F.lit(1.0))
    what_if = (F.col("goal_bonus") + F.col("extra_bonus")) * multiplier
    return priced.select(*WORKER_DAY_KEY, "total_bonus", what_if.alias("what_if_bonus"),
                         (what_if - F.col("total_bonus")).alias("delta"))

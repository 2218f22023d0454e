"""The bonus of each worker-day as it was known over time.

A ticket version adds its counters to a worker-day when it becomes the current one and
takes them back when the next version does. Running sums of these signed changes give
the counters at every instant, so no day is priced again for each date asked about.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpay.functions.text import display_name
from fieldpay.functions.timecols import midnight
from fieldpay.operators import pricing, services
from fieldpay.operators.services import COUNTER_COLUMNS, WORKER_DAY_KEY
from fieldpay.rules import BonusRules, DEFAULT_BONUS_RULES

_DAY = ["worker_id", "work_date"]


def signed_changes(versions: DataFrame, rules: BonusRules = DEFAULT_BONUS_RULES, tasks: int | None = None) -> DataFrame:
    """Changes of the counters of each worker-day, one row for each instant at which any ticket of the worker's date changed.

    ``versions`` are ticket versions matched to the roster. ``cars`` counts over all rows of a worker's date, since one
    ticket served with a car makes each of them a car day. ``tasks`` is the number of tasks that share the work.
    """
    key = F.struct("shift", F.col("roster_branch").alias("branch"), display_name(F.col("roster_name")).alias("worker_name"))
    counters = dict(zip(COUNTER_COLUMNS, services.ticket_counters(rules), strict=True)) | {"tickets": F.lit(1)}
    car = F.coalesce(F.col("vehicle") == "car", F.lit(False)).cast("int")
    rows = services.rostered_services(versions, rules).select(
        *_DAY, key.alias("own"), *(c.alias(name) for name, c in counters.items()), car.alias("cars"),
        F.array(F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("sign"))).alias("ends"))
    if tasks:
        rows = rows.repartition(tasks, *_DAY)
    keys = F.collect_set("own").over(Window.partitionBy(*_DAY))
    spread = rows.withColumn("_keys", keys).withColumn("key", F.explode("_keys")).select("*", F.inline("ends")).filter(F.col("at").isNotNull())
    own = F.col("key").eqNullSafe(F.col("own"))
    return spread.groupBy(*_DAY, "key", "at").agg(
        *(F.sum(F.when(own, F.col(c) * F.col("sign")).otherwise(0)).alias(c) for c in counters), F.sum(F.col("cars") * F.col("sign")).alias("cars"))


def bonus_versions(versions: DataFrame, rules: BonusRules = DEFAULT_BONUS_RULES, values: Sequence[str] = ("points", "total_bonus"),
                   tasks: int | None = None) -> DataFrame:
    """One row per worker-day and longest unbroken time in which it had the same ``values``."""
    in_order = Window.partitionBy(*_DAY, "key").orderBy("at")
    changes = signed_changes(versions, rules, tasks)
    counters = [c for c in changes.columns if c not in (*_DAY, "key", "at")]
    known = changes.select(*_DAY, "key", "at", *(F.sum(c).over(in_order).alias(c) for c in counters))
    priced = pricing.price_days(known.withColumn("vehicle", F.when(F.col("cars") > 0, "car").otherwise("motorcycle")), rules)
    value = priced.select(*_DAY, "key", "at", F.when(F.col("tickets") > 0, F.struct(*values)).alias("value"))
    changed = value.withColumn("_before", F.lag("value").over(in_order)).filter(~F.col("value").eqNullSafe(F.col("_before")))
    spans = changed.withColumn("valid_to", F.lead("at").over(in_order)).filter(F.col("value").isNotNull())
    return spans.withColumn("revision", F.row_number().over(in_order)).select(
        "work_date", "key.*", "worker_id", "revision", F.col("at").alias("valid_from"), "valid_to", "value.*").select(
        *WORKER_DAY_KEY, "revision", "valid_from", "valid_to", *values)


def reporting_lag_accuracy(bonuses: DataFrame, trips: DataFrame, lags: Sequence[int], rules: BonusRules = DEFAULT_BONUS_RULES) -> DataFrame:
    """How many worker-days each reporting lag would report with a bonus that later changes, and by how much.

    ``bonuses`` are bonus versions with their vehicle. A day is reported from what came before midnight of the work date
    plus the lag.
    """
    # A fast trip forfeits the day from its arrival on, so its earliest arrival is all that counts.
    fast = (trips.filter(F.col("max_speed_kmh") >= rules.speeding_kmh)
            .groupBy("worker_id", F.to_date("started_at").alias("work_date")).agg(F.min("received_at").alias("fast_from")))
    final = F.col("valid_to").isNull()
    car = F.col("vehicle") != "motorcycle"

    def bonus(counts: Column, lost: Column) -> Column:
        return F.max(F.when(counts, F.when(car & F.coalesce(lost, F.lit(False)), 0.0).otherwise(F.col("total_bonus"))))

    def reported(lag: int) -> Column:
        cutoff = midnight(F.date_add("work_date", lag))
        counts = (F.col("valid_from") < cutoff) & (final | (F.col("valid_to") >= cutoff))
        return F.struct(F.lit(lag).alias("lag_days"), bonus(counts, F.col("fast_from") < cutoff).alias("reported"))

    # Each worker-day is grouped once for all lags; those at which it has no bonus yet and none later don't count.
    days = (bonuses.join(fast, _DAY, "left").groupBy(*WORKER_DAY_KEY)
            .agg(bonus(final, F.col("fast_from").isNotNull()).alias("final"), F.array(*map(reported, dict.fromkeys(lags))).alias("_lags"))
            .select("final", F.inline("_lags")).filter(F.col("final").isNotNull() | F.col("reported").isNotNull()))
    gap = F.coalesce("final", F.lit(0.0)) - F.coalesce("reported", F.lit(0.0))
    return days.groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("worker_days"), F.count_if(~F.col("final").eqNullSafe(F.col("reported"))).alias("wrong"),
        F.sum(F.greatest(gap, F.lit(0.0))).alias("underpaid"), F.sum(F.greatest(-gap, F.lit(0.0))).alias("overpaid")).select(
        "lag_days", "worker_days", "wrong", (F.col("wrong") / F.col("worker_days")).alias("wrong_share"), "underpaid", "overpaid")

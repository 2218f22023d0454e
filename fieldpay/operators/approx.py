"""Approximate dashboards: distinct workers and time and speed quantiles from mergeable sketches.

HyperLogLog++ and the quantile summaries are built map-side and merged, so a
hot branch or day costs no more than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpay.functions.calendar import month_id
from fieldpay.operators.roster import roster_days
from fieldpay.operators.services import stage_minutes

# Relative error of the distinct-count sketch and accuracy (1 / rank error) of the quantile sketches.
DISTINCT_RSD = 0.02
QUANTILE_ACCURACY = 10000


def approx_branch_day_workers(current: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct active workers per branch and opening date (HyperLogLog++)."""
    active = current.filter(F.col("worker_id").isNotNull() & F.col("branch").isNotNull())
    return (active.groupBy("branch", F.to_date("opened_at").alias("open_date"))
            .agg(F.approx_count_distinct("worker_id", rsd).alias("workers_est")))


def speed_quantiles_by_branch(trips: DataFrame, roster: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 95th and 99th percentile of trip top speed per roster branch and month."""
    distinct = trips.distinct().filter(F.col("max_speed_kmh").isNotNull())
    days = roster_days(roster, ["branch"]).select("worker_id", F.col("shift_date").alias("trip_date"), "branch")
    located = distinct.withColumn("trip_date", F.to_date("started_at")).join(days, ["worker_id", "trip_date"], "inner")
    q = F.percentile_approx("max_speed_kmh", [0.5, 0.95, 0.99], accuracy)
    return (located.groupBy("branch", month_id(F.col("started_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("branch", "month", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def resolution_time_quantiles(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of ticket total minutes per branch and close date."""
    closed = current.filter(F.col("closed_at").isNotNull() & F.col("branch").isNotNull())
    total = stage_minutes(F.col("opened_at"), F.col("dispatched_at"), F.col("arrived_at"), F.col("closed_at"))[0]
    q = F.percentile_approx(total, [0.5, 0.9], accuracy)
    return (closed.groupBy("branch", F.to_date("closed_at").alias("close_date"))
            .agg(F.count(F.lit(1)).alias("tickets"), q.alias("_q"))
            .select("branch", "close_date", "tickets", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90")))

"""Programme reports: document submissions, bonus tiers, branch KPIs, leaderboards and monthly trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpay.functions.calendar import month_id, period_id

# Display order of document statuses in the stacked bar; other values follow in ascending order.
STATUS_ORDER = ("requested", "approved", "rejected")


def current_documents(submissions: DataFrame) -> DataFrame:
    """Per person and document type, the latest row by submitted_at (NULL earliest), ties by greatest submission_id."""
    latest = Window.partitionBy("person_id", "doc_type").orderBy(
        F.col("submitted_at").desc_nulls_last(), F.col("submission_id").desc())
    return (submissions.withColumn("_rank", F.row_number().over(latest))
            .filter(F.col("_rank") == 1).drop("_rank"))


def submission_rate(submissions: DataFrame) -> DataFrame:
    """Submitted and not submitted current documents per document type, and the submitted share."""
    current = current_documents(submissions)
    return (current.groupBy("doc_type")
            .agg(F.count_if(F.col("status").isNotNull()).alias("submitted"),
                 F.count_if(F.col("status").isNull()).alias("not_submitted"))
            .withColumn("submitted_share", F.col("submitted") / (F.col("submitted") + F.col("not_submitted"))))


def status_breakdown(submissions: DataFrame) -> DataFrame:
    """Count, share and cumulative start share of each status among submitted current documents.

    The windows run over the aggregated rows, one per status value, so their
    single partition holds only as many rows as there are statuses.
    """
    counts = (current_documents(submissions).filter(F.col("status").isNotNull())
              .groupBy("status").agg(F.count(F.lit(1)).alias("docs")))
    rank = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), F.col("status")),
                      F.lit(len(STATUS_ORDER) + 1))
    ordered = Window.orderBy(rank, "status")
    total = F.sum("docs").over(Window.partitionBy())
    with_share = counts.withColumn("share", F.col("docs") / total)
    before = F.sum("share").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return with_share.select("status", "docs", "share", F.coalesce(before, F.lit(0.0)).alias("start_share"))


def bonus_tier_distribution(priced: DataFrame) -> DataFrame:
    """Worker-days, paid days, bonus and points per half month, vehicle and multiplier."""
    return (priced.groupBy(period_id(F.col("work_date")).alias("period"), "vehicle", "multiplier")
            .agg(F.count(F.lit(1)).alias("worker_days"),
                 F.count_if(F.col("total_bonus") > 0).alias("paid_days"),
                 F.sum("total_bonus").alias("bonus_sum"),
                 F.sum("points").alias("points_sum")))


def branch_period_kpis(priced: DataFrame, metrics: DataFrame) -> DataFrame:
    """Workload and bonus spend (roster branch) beside ticket service level (ticket branch) per branch and half month."""
    per_worker = (priced.filter(F.col("branch").isNotNull())
                  .groupBy("branch", period_id(F.col("work_date")).alias("period"), "worker_id")
                  .agg(F.count(F.lit(1)).alias("worker_days"),
                       F.sum("service_qty").alias("service_qty"),
                       F.sum("total_bonus").alias("bonus_sum"),
                       F.count_if(F.col("total_bonus") > 0).alias("_paid"),
                       F.count_if(F.col("speeding") == 1).alias("speeding_days")))
    # Reduced per worker first, so the distinct worker count is a plain row count.
    work = (per_worker.groupBy("branch", "period")
            .agg(F.sum("worker_days").cast("long").alias("worker_days"),
                 F.count(F.lit(1)).alias("workers"),
                 F.sum("service_qty").alias("service_qty"),
                 F.sum("bonus_sum").alias("bonus_sum"),
                 F.sum("_paid").alias("_paid"),
                 F.sum("speeding_days").cast("long").alias("speeding_days"))
            .withColumn("paid_share", F.col("_paid") / F.col("worker_days")))
    service = (metrics.filter(F.col("branch").isNotNull())
               .groupBy("branch", period_id(F.col("close_date")).alias("period"))
               .agg(F.sum("total_services").cast("long").alias("tickets"), F.sum("under_90").alias("_under")))
    return (work.join(service, ["branch", "period"], "full_outer")
            .select("branch", "period", "worker_days", "workers", "service_qty", "bonus_sum", "paid_share",
                    "speeding_days", "tickets", (F.col("_under") / F.col("tickets")).alias("on_time_share")))


def branch_leaderboard(priced: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-paid workers per branch and half month; ties go to the smaller worker id."""
    per_day = (priced.groupBy("branch", period_id(F.col("work_date")).alias("period"), "worker_id", "work_date")
               .agg(F.sum("total_bonus").alias("bonus_sum")))
    totals = (per_day.groupBy("branch", "period", "worker_id")
              .agg(F.sum("bonus_sum").alias("bonus_sum"), F.count(F.lit(1)).alias("days")))
    order = Window.partitionBy("branch", "period").orderBy(F.col("bonus_sum").desc(), "worker_id")
    return (totals.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)
            .select("branch", "period", "place", "worker_id", "bonus_sum", "days"))


def worker_monthly_trend(priced: DataFrame) -> DataFrame:
    """Days worked, services, points, bonus, paid days and best day per worker and calendar month.

    Rows are first reduced per work date, so both distinct-day counts become
    plain counts at the second level.
    """
    per_day = (priced.groupBy("worker_id", month_id(F.col("work_date")).alias("month"), "work_date")
               .agg(F.sum("service_qty").alias("service_qty"), F.sum("points").alias("points"),
                    F.sum("total_bonus").alias("bonus_sum"), F.max("total_bonus").alias("best_day")))
    return (per_day.groupBy("worker_id", "month")
            .agg(F.count(F.lit(1)).alias("days"), F.sum("service_qty").alias("service_qty"),
                 F.sum("points").alias("points"), F.sum("bonus_sum").alias("bonus_sum"),
                 F.count_if(F.col("best_day") > 0).alias("paid_days"), F.max("best_day").alias("best_day")))


def delivery_summary(attempts: DataFrame) -> DataFrame:
    """Messages delivered and failed per day, and the success percentage to one decimal.

    A message is delivered if any of its attempts was accepted, so retries and copies of attempts change nothing.
    """
    messages = attempts.groupBy("event_day", "event_id").agg(F.max(F.coalesce(F.col("http_status").isin(200, 201), F.lit(False))).alias("delivered"))
    share = F.round(100 * F.count_if("delivered") / F.count(F.lit(1)), 1)
    return messages.groupBy("event_day").agg(F.count_if("delivered").alias("successes"), F.count_if(~F.col("delivered")).alias("failures"),
                                             share.alias("success_pct"))


def delivery_reconciliation(priced: DataFrame, eligible: DataFrame, attempts: DataFrame) -> DataFrame:
    """Worker-days whose delivered messages differ from the statements owed.

    ``missing`` days need another delivery, ``surplus`` ones reached people who weren't owed a statement.
    """
    day = ["worker_id", "day"]
    owed = (priced.filter(F.col("service_qty") > 0).select("worker_id", F.col("work_date").alias("day"))
            .join(eligible.select(F.col("worker_ref").alias("worker_id")), "worker_id")
            .groupBy(*day).agg(F.count(F.lit(1)).alias("owed")))
    accepted = F.coalesce(F.col("http_status").isin(200, 201), F.lit(False))
    sent = (attempts.groupBy("worker_id", F.col("event_day").alias("day"), "event_id").agg(F.max(accepted).alias("delivered"))
            .groupBy(*day).agg(F.count("event_id").alias("messages"), F.count_if("delivered").alias("delivered")))
    both = owed.join(sent, day, "full_outer").select(*day, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("owed", "messages", "delivered")))
    return (both.filter(F.col("owed") != F.col("delivered"))
            .withColumn("kind", F.when(F.col("delivered") < F.col("owed"), "missing").otherwise("surplus")))

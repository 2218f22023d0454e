"""Programme rules stated to workers but switched off by default, and the payroll statement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpay.functions.calendar import period_id, py_period_start
from fieldpay.operators.penalties import PERIOD_KEY
from fieldpay.operators.services import WORKER_DAY_KEY


def collective_gate(priced: DataFrame, metrics: DataFrame, min_on_time: float, min_recovery: float,
                    min_headcount: int = 4) -> DataFrame:
    """Release a worker-day bonus only when its branch met the collective goals that day."""
    met = (metrics.filter((F.col("headcount") >= min_headcount) & (F.col("on_time_share") >= min_on_time)
                          & (F.col("recovery_share") >= min_recovery))
           .select("branch", F.col("close_date").alias("work_date"), F.lit(True).alias("_met")))
    released = F.coalesce(F.col("_met"), F.lit(False))
    return (priced.join(met, ["branch", "work_date"], "left")
            .select(*WORKER_DAY_KEY, "total_bonus", released.alias("released"),
                    F.when(released, F.col("total_bonus")).otherwise(F.lit(0.0)).alias("released_bonus")))


def severe_speed_forfeiture(base: DataFrame) -> DataFrame:
    """Every bonus of a half month is lost when the worker hit the severe speed on any of its days."""
    any_severe = F.max(F.coalesce(F.col("severe_speeding"), F.lit(0))).over(Window.partitionBy(*PERIOD_KEY)) == 1
    return base.select(*WORKER_DAY_KEY, "period", "final_bonus", any_severe.alias("forfeited"),
                       F.when(any_severe, F.lit(0.0)).otherwise(F.col("final_bonus")).alias("bonus_after"))


def tool_charges(tool_losses: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Net tool charges per worker and half month (reversals subtract), floored at zero.

    With ``as_of`` only losses from the start of its half month through ``as_of`` count.
    """
    losses = tool_losses.filter(F.col("amount").isNotNull())
    if as_of is not None:
        losses = losses.filter(F.col("loss_date").between(F.lit(py_period_start(as_of)), F.lit(as_of)))
    return (losses.groupBy("worker_id", period_id(F.col("loss_date")).alias("period"))
            .agg(F.greatest(F.sum("amount"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("charges")))


def tool_deductions(base: DataFrame, charges: DataFrame) -> DataFrame:
    """Deduct tool charges from a positive half-month bonus, never below zero."""
    gross = base.groupBy(*PERIOD_KEY).agg(F.sum("final_bonus").alias("gross"))
    joined = gross.join(charges, PERIOD_KEY, "left").withColumn(
        "charges", F.coalesce(F.col("charges"), F.lit(0).cast("decimal(18,2)")))
    net = F.when(F.col("gross") > 0, F.greatest(F.col("gross") - F.col("charges").cast("double"), F.lit(0.0))) \
        .otherwise(F.col("gross"))
    return joined.select(*PERIOD_KEY, "gross", "charges", net.alias("net"), (F.col("gross") - net).alias("deducted"))


def worker_period_statement(base: DataFrame, summary: DataFrame, charges: DataFrame) -> DataFrame:
    """Gross bonus, speeding forfeits, absence and lateness losses, tool charges and net pay per worker and half month."""
    totals = base.groupBy(*PERIOD_KEY).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("final_bonus") > 0).alias("paid_days"),
        F.sum("total_bonus").alias("gross"),
        F.sum("final_bonus").alias("_final"))
    joined = (totals.join(summary.select(*PERIOD_KEY, "absence_loss", "lateness_loss"), PERIOD_KEY, "left")
              .join(charges, PERIOD_KEY, "left"))
    absence = F.coalesce(F.col("absence_loss"), F.lit(0.0))
    lateness = F.coalesce(F.col("lateness_loss"), F.lit(0.0))
    tools = F.coalesce(F.col("charges").cast("double"), F.lit(0.0))
    return joined.select(
        *PERIOD_KEY, "days", "paid_days", "gross", (F.col("gross") - F.col("_final")).alias("speeding_forfeit"),
        absence.alias("absence_loss"), lateness.alias("lateness_loss"), tools.alias("tool_charges"),
        F.greatest(F.col("_final") - absence - lateness - tools, F.lit(0.0)).alias("net"))


# Change of a restated statement: the amount of the statement that it compares.
CHANGES = {"gross_change": "gross", "speeding_change": "speeding_forfeit", "absence_change": "absence_loss",
           "lateness_change": "lateness_loss", "tool_change": "tool_charges"}


def statement_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed between two statements of the same half months, per worker; amounts missing on one side count as 0."""
    key = ["worker_id", "period"]
    pick = lambda side, name: side.select(*key, F.struct("net", *CHANGES.values()).alias(name))
    both = pick(before, "b").join(pick(after, "a"), key, "full_outer")
    amount = lambda side, c: F.coalesce(F.col(f"{side}.{c}").cast("double"), F.lit(0.0))
    change = lambda c: F.round(amount("a", c) - amount("b", c), 2)
    return both.select(*key, F.round(amount("b", "net"), 2).alias("net_before"), F.round(amount("a", "net"), 2).alias("net_after"),
                       change("net").alias("adjustment"), *(change(c).alias(name) for name, c in CHANGES.items()))

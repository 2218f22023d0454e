"""Absence risk: a Beta-Binomial estimate of each worker's chance of missing a working day.

Training reads only roster days before the cutoff.  Each worker's absence rate
is shrunk toward the programme-wide rate in proportion to how little history
the worker has, so a new worker scores the programme-wide rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpay.operators.roster import roster_days

# Weight of the programme-wide rate, in pseudo working days.
PRIOR_DAYS = 10.0


def _working(days: DataFrame) -> DataFrame:
    return days.filter(F.col("day_type") == "work")


def _absent():
    return F.coalesce(F.col("login_status") == "absent", F.lit(False))


def absence_risk_scores(roster: DataFrame, cutoff: dt.date, prior_days: float = PRIOR_DAYS) -> DataFrame:
    """Risk of absence for every working roster day on or after ``cutoff``, learned from days before it."""
    days = roster_days(roster, ["day_type", "login_status"])
    history = _working(days.filter(F.col("shift_date") < F.lit(cutoff)))
    per_worker = history.groupBy("worker_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(_absent()).alias("_a"))
    # One row holding the programme-wide rate, joined on a constant key.
    overall = history.agg(F.try_divide(F.count_if(_absent()), F.count(F.lit(1))).alias("_p0")).withColumn("_k", F.lit(1))
    future = _working(days.filter(F.col("shift_date") >= F.lit(cutoff))).select("worker_id", "shift_date")
    scored = (future.join(per_worker, "worker_id", "left").withColumn("_k", F.lit(1))
              .join(overall, "_k", "left"))
    p0 = F.coalesce(F.col("_p0"), F.lit(0.0))
    risk = (F.coalesce(F.col("_a"), F.lit(0)) + prior_days * p0) / (F.coalesce(F.col("_n"), F.lit(0)) + prior_days)
    return scored.select("worker_id", "shift_date", F.least(F.greatest(risk, F.lit(0.0)), F.lit(1.0)).alias("risk"))


def roc_auc(scores: DataFrame, roster: DataFrame) -> DataFrame:
    """Area under the ROC curve of ``risk`` against the recorded absences (one row, column ``auc``).

    Days are counted per score first: a score depends only on a worker's days and
    absences, so the ordered running sum runs over few rows.
    """
    labels = roster_days(roster, ["login_status"]).select("worker_id", "shift_date", _absent().alias("_y"))
    labelled = scores.join(labels, ["worker_id", "shift_date"], "inner")
    per_score = (labelled.groupBy(F.col("risk").alias("_s"))
                 .agg(F.count_if("_y").alias("_pos"), F.count_if(~F.col("_y")).alias("_neg")))
    below = F.coalesce(F.sum("_neg").over(Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    credit = per_score.withColumn("_credit", F.col("_pos") * (below + F.col("_neg") * 0.5))
    return credit.agg(F.try_divide(F.sum("_credit"), F.sum("_pos") * F.sum("_neg")).alias("auc"))

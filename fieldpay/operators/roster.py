"""Shift roster: roster days, shift classes, clock flags and roster data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpay.functions.text import normalised_name
from fieldpay.functions.timecols import clock_minutes

ROSTER_KEY = ["worker_id", "shift_date"]
DAY_SECONDS = 24 * 60 * 60


def roster_days(roster: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (worker_id, shift_date) with the given columns; exported copies of a day count once.

    Rows equal in (worker_id, shift_date) are whole copies, so a distinct over
    the key and the wanted columns is exact.  It runs as a hash aggregate with a
    map-side partial step (a key-only dedupe would need sort-based aggregation
    of every text column), and the scan reads only those columns.
    """
    if columns is None:
        return roster.distinct()
    return roster.select(*ROSTER_KEY, *[c for c in columns if c not in ROSTER_KEY]).distinct()


def shift_kind(start_time, end_time):
    """'night' when the shift starts later in the day than it ends, else 'day' (also when equal or unknown)."""
    return F.when(start_time > end_time, F.lit("night")).otherwise(F.lit("day"))


def shift_classes(roster: DataFrame) -> DataFrame:
    """Day or night class and planned length in minutes of every roster day."""
    start, end = F.col("start_time"), F.col("end_time")
    length = end - start + F.when(start > end, F.lit(DAY_SECONDS)).otherwise(F.lit(0))
    days = roster_days(roster, ["branch", "worker_name", "day_type", "start_time", "end_time"])
    return days.select(
        "worker_id", "shift_date", "branch", "worker_name", "day_type",
        shift_kind(start, end).alias("shift"),
        (length / 60).cast("int").alias("shift_minutes"))


def clock_flags(roster: DataFrame, grace_minutes: int = 15) -> DataFrame:
    """Late login and early logout beyond a grace period, per roster day.

    Times of day are compared as seconds since midnight without wrapping, also on
    night shifts; a NULL operand gives 0.
    """
    late = clock_minutes(F.col("start_time"), F.col("login_time")) > grace_minutes
    early = clock_minutes(F.col("logout_time"), F.col("end_time")) > grace_minutes
    return roster_days(roster, ["start_time", "end_time", "login_time", "logout_time"]).select(
        "worker_id", "shift_date",
        F.coalesce(late.cast("int"), F.lit(0)).alias("late_login"),
        F.coalesce(early.cast("int"), F.lit(0)).alias("early_logout"))


def duplicate_roster_rows(roster: DataFrame) -> DataFrame:
    """Roster days exported more than once, and whether all their copies are identical."""
    whole = roster.groupBy(*roster.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (whole.groupBy(*ROSTER_KEY)
            .agg(F.sum("_n").cast("long").alias("copies"), (F.count(F.lit(1)) == 1).alias("identical"))
            .filter(F.col("copies") > 1))


def roster_name_variants(roster: DataFrame) -> DataFrame:
    """Workers whose roster name is spelt differently across days."""
    # Sets per worker are bounded by its names and roster days; no Expand of every row per distinct count.
    names = roster.select("worker_id", "worker_name", "shift_date")
    return (names.groupBy("worker_id")
            .agg(F.size(F.collect_set("worker_name")).cast("long").alias("variants"),
                 F.size(F.collect_set(normalised_name(F.col("worker_name")))).cast("long").alias("normalised_variants"),
                 F.size(F.collect_set("shift_date")).cast("long").alias("days"))
            .filter(F.col("variants") > 1))


def attendance_reliability(roster: DataFrame) -> DataFrame:
    """Working days, absences, late logins and early logouts per worker over the whole roster."""
    work = roster_days(roster, ["day_type", "login_status", "logout_status"]).filter(F.col("day_type") == "work")
    absent = F.col("login_status") == "absent"
    late = F.col("login_status") == "late"
    early = F.col("logout_status") == "early"
    return (work.groupBy("worker_id")
            .agg(F.count(F.lit(1)).alias("work_days"),
                 F.count_if(absent).alias("absences"),
                 F.count_if(late).alias("lates"),
                 F.count_if(early).alias("earlies"),
                 F.count_if(late | early).alias("_late_or_early"))
            .select("worker_id", "work_days", "absences", "lates", "earlies",
                    (F.col("absences") / F.col("work_days")).alias("absence_rate"),
                    (F.col("_late_or_early") / F.col("work_days")).alias("late_rate")))


def headcounts(roster: DataFrame) -> DataFrame:
    """Rostered, absent and present workers per branch and day."""
    # A roster day is unique per worker, so counting rows counts distinct workers.
    days = roster_days(roster, ["branch", "day_type", "login_status"])
    working = F.col("day_type") == "work"
    return (days.groupBy("branch", "shift_date")
            .agg(F.count_if(working).alias("rostered"),
                 F.count_if(working & (F.col("login_status") == "absent")).alias("absent"))
            .withColumn("present", F.col("rostered") - F.col("absent")))


def headcount_vs_plan(roster: DataFrame, branch_plan: DataFrame) -> DataFrame:
    """Rostered and present workers per branch and day against the planned headcount.

    The plan has one row per branch, so Spark broadcasts it when its measured
    size is under the broadcast threshold and sort-merges otherwise.
    """
    plan = branch_plan.select("branch", F.col("planned_headcount").alias("planned"))
    return (headcounts(roster).join(plan, "branch", "left")
            .select("branch", "shift_date", "rostered", "absent", "present", "planned",
                    (F.col("planned") - F.col("present")).cast("long").alias("gap")))


def infraction_streaks(roster: DataFrame, min_days: int = 2) -> DataFrame:
    """Runs of absence or of lateness on a worker's consecutive working days, of at least ``min_days`` days.

    Days off and dates without a roster row neither count nor end a run; an
    absence ends a run of lateness and the reverse.
    """
    late = (F.col("login_status") == "late") | (F.col("logout_status") == "early")
    kind = F.when(F.col("login_status") == "absent", "absence").when(late, "lateness")
    days = (roster_days(roster, ["day_type", "login_status", "logout_status"]).filter(F.col("day_type") == "work")
            .select(*ROSTER_KEY, kind.alias("kind")))
    worker = Window.partitionBy("worker_id")
    in_order = worker.orderBy("shift_date")
    starts = (~F.col("kind").eqNullSafe(F.lag("kind").over(in_order))).cast("int")
    runs = (days.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(in_order))
            .withColumn("_latest", F.max("shift_date").over(worker)).filter(F.col("kind").isNotNull()))
    return (runs.groupBy("worker_id", "_run", "kind")
            .agg(F.min("shift_date").alias("first_day"), F.max("shift_date").alias("last_day"), F.count(F.lit(1)).alias("days"),
                 F.max("_latest").alias("_latest"))
            .filter(F.col("days") >= min_days)
            .select("worker_id", "first_day", "last_day", "kind", "days", (F.col("last_day") == F.col("_latest")).alias("ongoing")))

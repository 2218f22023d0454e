"""Service ticket versions: the current ticket, version history and raw-data quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpay.functions.timecols import is_unreadable_time, hours_between, parse_device_time


def current_tickets(tickets: DataFrame, columns: Sequence[str] | None = None, tasks: int | None = None) -> DataFrame:
    """One row per service_id: the version with the greatest updated_at.

    Rows equal in (service_id, updated_at) are copies, so the choice is unique.
    ``row_number() ... = 1`` lets Spark insert a partial group limit before the
    shuffle, so only each id's newest local version crosses the network.
    With ``tasks`` all versions are spread over so many tasks instead.
    """
    wanted = list(dict.fromkeys(["service_id", "updated_at", *(columns or tickets.columns)]))
    newest_first = Window.partitionBy("service_id").orderBy(F.col("updated_at").desc())
    return (_by_ticket(tickets.select(*wanted), tasks)
            .withColumn("_version_rank", F.row_number().over(newest_first))
            .filter(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def _by_ticket(versions: DataFrame, tasks: int | None) -> DataFrame:
    return versions.repartition(tasks, "service_id") if tasks else versions


def ticket_versions(tickets: DataFrame, columns: Sequence[str] | None = None, tasks: int | None = None) -> DataFrame:
    """One row per distinct version of a ticket with the time in which it was the current one.

    ``valid_from`` is the version's own time and ``valid_to`` that of the next one, itself not included; NULL for the
    latest. ``version`` counts from 1 and ``previous_status`` is the status of the version before. ``tasks`` is the
    number of tasks that share the work.
    """
    wanted = list(dict.fromkeys(["service_id", "updated_at", "status", *(columns or tickets.columns)]))
    in_order = Window.partitionBy("service_id").orderBy("updated_at")
    # A copy is followed by a version of the same time, so all but the last of them end where they begin.
    spans = (_by_ticket(tickets.select(*wanted), tasks).withColumn("valid_to", F.lead("updated_at").over(in_order))
             .filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("updated_at"))))
    return (spans.withColumn("version", F.row_number().over(in_order))
            .withColumn("previous_status", F.lag("status").over(in_order)).withColumnRenamed("updated_at", "valid_from"))


def valid_at(versions: DataFrame, instant: Column) -> DataFrame:
    """The versions that were current at an instant, which may differ from row to row."""
    return versions.filter((F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant)))


def late_status_corrections(tickets: DataFrame) -> DataFrame:
    """Tickets with two or more versions: first and current status and how late the last version came."""
    # Copies share (service_id, updated_at) and so collapse here; each remaining row is one version.
    versions = tickets.select("service_id", "updated_at", "status").distinct()
    per_id = versions.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("status", "updated_at").alias("first_status"),
        F.max_by("status", "updated_at").alias("current_status"),
        F.min("updated_at").alias("_first_at"),
        F.max("updated_at").alias("_last_at"),
    )
    return (per_id.filter(F.col("versions") >= 2)
            .select("service_id", "versions", "first_status", "current_status",
                    (F.col("first_status") != F.col("current_status")).alias("changed"),
                    hours_between(F.col("_first_at"), F.col("_last_at")).cast("long").alias("lag_hours")))


def ticket_quality_report(tickets: DataFrame) -> DataFrame:
    """Per branch and opening date: raw rows, exact copies, extra versions, gaps and unreadable times.

    Each row is reduced to its keys, a hash of the whole row and its flags before
    the first shuffle, so long notes never cross the network.
    """
    def unreadable(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "") | parse_device_time(F.col(c)).isNull()

    flags = {
        "no_close": F.col("closed_at").isNull(),
        "no_worker": F.col("worker_id").isNull(),
        "no_group": F.col("service_group").isNull(),
        "bad_dispatch": unreadable("dispatched_at"),
        "bad_arrival": unreadable("arrived_at"),
        "long_notes": F.coalesce(F.char_length("notes") > 1000, F.lit(False)),
    }
    # The hash skips NULLs, so which columns are NULL is hashed too.
    whole_row = F.xxhash64(*tickets.columns, *(F.col(c).isNull() for c in tickets.columns))
    rows = tickets.select("branch", F.to_date("opened_at").alias("open_date"), "service_id", "updated_at", whole_row.alias("_row"),
                          *(f.cast("int").alias(c) for c, f in flags.items()))
    versions = rows.groupBy("branch", "open_date", "service_id", "updated_at").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("_row").alias("distinct_rows"), *(F.sum(c).alias(c) for c in flags))
    return versions.groupBy("branch", "open_date").agg(
        F.sum("raw_rows").alias("raw_rows"),
        (F.sum("raw_rows") - F.sum("distinct_rows")).alias("copies"),
        (F.count(F.lit(1)) - F.count_distinct("service_id")).alias("versions"),
        *(F.sum(c).alias(c) for c in flags))


def text_time_issues(dispatched: str = "dispatched_at", arrived: str = "arrived_at"):
    """How many of the two device time texts are present but unreadable (0, 1 or 2)."""
    return (is_unreadable_time(F.col(dispatched)).cast("int") + is_unreadable_time(F.col(arrived)).cast("int"))

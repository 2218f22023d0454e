"""Live boards fed by Structured Streaming.

* Ticket streams: every micro-batch is upserted into the current-ticket table
  (newest version wins whatever the arrival order, copies change nothing). The
  board holds sums: what the replaced versions had added is subtracted, what the
  new ones earn is added, and only the dates touched are rewritten.  A replayed
  micro-batch after a restart changes nothing, so no row is lost or counted twice.
* Speed alerts: the fast trips of each micro-batch are merged into the stored
  alerts of their dates, which are all the state there is; each new alert key is
  appended to an alert log exactly once.

Progress lives in the stream checkpoint; tables live below the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldpay.functions.text import display_name
from fieldpay.operators import pricing, services
from fieldpay.operators.services import WORKER_DAY_KEY
from fieldpay.operators.tickets import current_tickets
from fieldpay.rules import BonusRules, DEFAULT_BONUS_RULES
from fieldpay.session import cut_lineage, stage_scope
from fieldpay.sources import current_table, schemas, sinks

# Sums that the boards hold; batch_id is the last micro-batch added to the row.
COUNT_SCHEMA = "branch string, status int, tickets long, batch_id long, open_date date"
POINT_SCHEMA = ("shift string, branch string, worker_name string, worker_id long, service_qty double, default_recoveries double, swaps long, "
                "cancelled_recoveries long, support_recoveries long, probable_swaps long, tickets long, cars long, batch_id long, work_date date")
ALERT_SCHEMA = (StructType().add("worker_id", "long").add("level", "string").add("first_trip_id", "long")
                .add("first_started_at", "timestamp_ntz").add("top_speed", "double").add("trip_date", "date"))
LIVE_POINT_COLUMNS = [*WORKER_DAY_KEY, "points", "goal_bonus", "extra_bonus", "total_bonus"]


def _file_stream(spark: SparkSession, schema, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """Stream the Parquet files of a folder; a name ending in ``.parquet`` that is no folder picks the matching files beside it."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = source.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and not sinks.is_folder(spark, source):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def ticket_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ticket versions streamed from a landing folder (or one file name in it)."""
    return _file_stream(spark, schemas.SERVICE_TICKETS, source, max_files_per_trigger)


def trip_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip telemetry streamed from a landing folder (or one file name in it)."""
    return _file_stream(spark, schemas.TRIP_SPEEDS, source, max_files_per_trigger)


def _tidy(update: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``update`` with the stage folders of each micro-batch removed when the batch is stored."""
    def run(batch: DataFrame, batch_id: int) -> None:
        with stage_scope(batch.sparkSession):
            update(batch, batch_id)

    return run


def _run_until_caught_up(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _signed_versions(spark: SparkSession, batch: DataFrame, state: str) -> DataFrame:
    """What a micro-batch changes: its newest versions with ``sign`` 1 and the stored versions that they replace with -1."""
    newest = current_tickets(batch, schemas.SERVICE_TICKETS.names)
    if not sinks.table_exists(spark, state):
        return newest.withColumn("sign", F.lit(1))
    stored = current_table.read_current(spark, state)
    times = stored.select("service_id", F.col("updated_at").alias("_stored_at"))
    newest = newest.join(times, "service_id", "left").filter(F.col("_stored_at").isNull() | (F.col("updated_at") >= F.col("_stored_at")))
    replaced = stored.join(newest.select("service_id"), "service_id", "left_semi")
    columns = schemas.SERVICE_TICKETS.names
    return newest.select(*columns, F.lit(1).alias("sign")).unionByName(replaced.select(*columns, F.lit(-1).alias("sign")))


def _add_changes(batch: DataFrame, batch_id: int, workspace: str, board: str, counted: Callable[[DataFrame], DataFrame],
                 keys: list[str], day: str, schema: str) -> None:
    """Merge a micro-batch into the current tickets and add what it changes to the sums of a board, once.

    ``counted`` turns versions into rows of ``keys`` and signed counters; ``day`` is the key that the board is partitioned
    by. The changes are stored before the tickets are merged, since a replay after a stop no longer sees the replaced
    versions, and each row of the board holds the last batch added to it, so a replay adds nothing twice.
    """
    spark, state, target = batch.sparkSession, f"{workspace}/{board}_tickets", f"{workspace}/{board}"
    stored = f"{workspace}/_changes_{board}/{batch_id}"
    if not sinks.table_exists(spark, f"{stored}/_SUCCESS"):
        rows = counted(_signed_versions(spark, batch, state))
        sums = [c for c in rows.columns if c not in keys]
        rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums)).write.mode("overwrite").parquet(stored)
    changes = sinks.read_table(spark, stored)
    current_table.merge_versions(spark, batch, state)
    sinks.finish_swap(spark, target, day)
    if changes.isEmpty() and sinks.table_exists(spark, target):
        return
    rows = changes.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if sinks.table_exists(spark, target):
        touched = sinks.read_table(spark, target, schema).join(changes.select(day).distinct(), day, "left_semi")
        if not touched.filter(F.col("batch_id") == batch_id).isEmpty():
            return
        rows = touched.select(*rows.columns).unionByName(rows)
    sums = [F.sum(c).alias(c) for c in changes.columns if c not in keys]
    sinks.swap_partitions(rows.groupBy(*keys).agg(*sums, F.max("batch_id").alias("batch_id")), target, day)


def live_worker_points(spark: SparkSession, source: str, roster: DataFrame, workspace: str,
                       rules: BonusRules = DEFAULT_BONUS_RULES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running points and bonus per worker-day as ticket versions stream in; returns the board after catching up.

    A version adds its counters to the worker-day and takes back those of the version it replaces. The roster of a date
    must be complete before its tickets stream in; after a change of past roster days, start in a new workspace.
    """
    def counted(versions: DataFrame) -> DataFrame:
        rows = services.rostered_services(services.assign_services(versions, roster, rules), rules)
        counters = dict(zip(services.COUNTER_COLUMNS, services.ticket_counters(rules), strict=True))
        counters |= {"tickets": F.lit(1), "cars": F.coalesce(F.col("vehicle") == "car", F.lit(False)).cast("int")}
        return rows.select("work_date", "shift", F.col("roster_branch").alias("branch"), display_name(F.col("roster_name")).alias("worker_name"),
                           "worker_id", *((c * F.col("sign")).alias(name) for name, c in counters.items()))

    def update(batch: DataFrame, batch_id: int) -> None:
        _add_changes(batch, batch_id, workspace, "worker_points", counted, WORKER_DAY_KEY, "work_date", POINT_SCHEMA)

    query = (ticket_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(_tidy(update)).option("checkpointLocation", f"{workspace}/_checkpoint_points")
             .trigger(availableNow=True).start())
    _run_until_caught_up(query)
    cars = F.sum("cars").over(Window.partitionBy("worker_id", "work_date"))
    days = sinks.read_table(spark, f"{workspace}/worker_points", POINT_SCHEMA).withColumn("vehicle", F.when(cars > 0, "car").otherwise("motorcycle"))
    return pricing.price_days(days.filter("tickets > 0"), rules).select(*LIVE_POINT_COLUMNS)


def live_branch_counts(spark: SparkSession, source: str, workspace: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Current tickets per branch, opening date and status, kept up to date from a ticket stream."""
    keys = ["branch", "open_date", "status"]

    def counted(versions: DataFrame) -> DataFrame:
        return versions.select("branch", F.to_date("opened_at").alias("open_date"), "status", F.col("sign").alias("tickets"))

    def update(batch: DataFrame, batch_id: int) -> None:
        _add_changes(batch, batch_id, workspace, "branch_counts", counted, keys, "open_date", COUNT_SCHEMA)

    query = (ticket_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(_tidy(update)).option("checkpointLocation", f"{workspace}/_checkpoint_counts")
             .trigger(availableNow=True).start())
    _run_until_caught_up(query)
    return sinks.read_table(spark, f"{workspace}/branch_counts", COUNT_SCHEMA).filter("tickets > 0").select(*keys, "tickets")


def speed_alert_levels(trips: DataFrame, rules: BonusRules = DEFAULT_BONUS_RULES) -> DataFrame:
    """One row per trip and alert level it reaches: 'speeding' at the speeding threshold, 'severe' at the severe one.

    Each fast trip is paired with both level names and kept where it reaches the
    level, so the stream is read once.
    """
    speed = F.col("max_speed_kmh")
    level = F.col("level")
    reached = ((level == "speeding") & (speed >= rules.speeding_kmh)) | ((level == "severe") & (speed >= rules.severe_kmh))
    return (trips.filter(speed >= rules.speeding_kmh)
            .select("worker_id", F.to_date("started_at").alias("trip_date"), "trip_id", "started_at", "max_speed_kmh",
                    F.explode(F.array(F.lit("speeding"), F.lit("severe"))).alias("level"))
            .filter(reached))


def _merged_alerts(rows: DataFrame) -> DataFrame:
    """One row per worker, trip date and level: the earliest trip and the greatest speed."""
    return (rows.groupBy("worker_id", "trip_date", "level")
            .agg(F.min(F.struct("first_started_at", "first_trip_id")).alias("_first"), F.max("top_speed").alias("top_speed"))
            .select("worker_id", "trip_date", "level", "_first.first_trip_id", "_first.first_started_at", "top_speed"))


def live_speed_alerts(spark: SparkSession, source: str, workspace: str, rules: BonusRules = DEFAULT_BONUS_RULES,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts per worker, trip date and level from streamed telemetry; each alert key is logged once."""
    alerts, log = f"{workspace}/speed_alerts", f"{workspace}/speed_alert_log"
    key = ["worker_id", "trip_date", "level"]

    def update(batch: DataFrame, batch_id: int) -> None:
        batch_spark = batch.sparkSession
        sinks.finish_swap(batch_spark, alerts, "trip_date")
        rows = cut_lineage(_merged_alerts(batch.select(
            *key, F.col("trip_id").alias("first_trip_id"), F.col("started_at").alias("first_started_at"),
            F.col("max_speed_kmh").alias("top_speed"))))
        new = rows
        if current_table.table_exists(batch_spark, log):
            new = rows.join(sinks.read_table(batch_spark, log, ALERT_SCHEMA).select(*key), key, "left_anti")
        new.select(*key, "first_trip_id", "top_speed").write.mode("append").partitionBy("trip_date").parquet(log)
        if current_table.table_exists(batch_spark, alerts):
            stored = sinks.read_table(batch_spark, alerts, ALERT_SCHEMA).join(rows.select("trip_date").distinct(), "trip_date", "left_semi")
            rows = _merged_alerts(stored.unionByName(rows))
        sinks.swap_partitions(rows, alerts, "trip_date")

    query = (speed_alert_levels(trip_stream(spark, source, max_files_per_trigger), rules).writeStream
             .foreachBatch(_tidy(update)).option("checkpointLocation", f"{workspace}/_checkpoint_speed_alerts")
             .trigger(availableNow=True).start())
    _run_until_caught_up(query)
    return sinks.read_table(spark, alerts, ALERT_SCHEMA).select("worker_id", "trip_date", "level", "first_trip_id", "top_speed")

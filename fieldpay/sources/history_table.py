"""The ticket history: every version of every ticket with the time in which it was the current one.

The table is partitioned by the month a version says the ticket was opened. A batch
rewrites only the months that hold one of its tickets, and only those tickets get new
times and numbers, so batches may come in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.operators.tickets import ticket_versions
from fieldpay.sources import schemas, sinks
from fieldpay.sources.current_table import PARTITION, open_month

TICKET_COLUMNS = schemas.SERVICE_TICKETS.names
HISTORY_COLUMNS = ["service_id", "version", "valid_from", "valid_to", "status", "previous_status",
                   *(c for c in TICKET_COLUMNS if c not in ("service_id", "status", "updated_at"))]


def merge_history(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Add a batch of ticket versions, late ones too, to the history at ``target``."""
    batch = batch.select(*TICKET_COLUMNS)
    sinks.finish_swap(spark, target, PARTITION)
    if not sinks.table_exists(spark, target):
        sinks.replace_partitions(_with_month(ticket_versions(batch)), target, PARTITION)
        return
    stored, ids = sinks.read_table(spark, target), batch.select("service_id").distinct()
    months = (stored.select("service_id", PARTITION).join(ids, "service_id", "left_semi").select(PARTITION)
              .unionByName(batch.select(open_month(F.col("opened_at")).alias(PARTITION))).distinct())
    touched = stored.join(months, PARTITION, "left_semi")
    again = touched.join(ids, "service_id", "left_semi").withColumnRenamed("valid_from", "updated_at").select(*TICKET_COLUMNS)
    rows = _with_month(ticket_versions(again.unionByName(batch))).unionByName(
        touched.join(ids, "service_id", "left_anti").select(*HISTORY_COLUMNS, PARTITION))
    sinks.swap_partitions(rows, target, PARTITION)


def _with_month(versions: DataFrame) -> DataFrame:
    return versions.select(*HISTORY_COLUMNS, open_month(F.col("opened_at")).alias(PARTITION))


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """All versions of the stored history."""
    return sinks.read_table(spark, target).select(*HISTORY_COLUMNS)

"""The current-ticket table: an idempotent, order-independent upsert of ticket versions.

Each stored row is the newest version of its service_id plus the set of
version times seen for it.  A merge keeps the newer of the stored and the
incoming version and unions the version sets, so merging a batch twice, or
batches in any order, gives the same table.

The table is partitioned by the month a ticket was opened.  New versions
concern recent tickets, so a daily merge rewrites one or two month partitions,
not the table: the stored ids of the batch are looked up through the id column
alone, and only the months holding them or receiving new rows are rewritten.
Rows are sorted by close time inside each file, so date-bounded readers skip
row groups.

A merge replaces months that it also reads. Their new rows are stored first and
noted beside the table, so if a merge stops while months are being replaced, the
next merge completes that replacement before it reads the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldpay.sources import schemas, sinks
from fieldpay.sources.sinks import table_exists

TICKET_COLUMNS = schemas.SERVICE_TICKETS.names
CURRENT_COLUMNS = [*TICKET_COLUMNS, "version_count"]
PARTITION = "open_month"


def open_month(opened_at) -> F.Column:
    """Year-month partition value of an opening time."""
    return F.date_format(opened_at, "yyyy-MM")


def latest_versions(batch: DataFrame) -> DataFrame:
    """Newest version per service_id of a batch, with the set of version times it holds."""
    newest_first = Window.partitionBy("service_id").orderBy(F.col("updated_at").desc())
    latest = (batch.select(*TICKET_COLUMNS).withColumn("_rank", F.row_number().over(newest_first))
              .filter(F.col("_rank") == 1).drop("_rank"))
    seen = batch.groupBy("service_id").agg(F.collect_set("updated_at").alias("seen_versions"))
    return latest.join(seen, "service_id")


def merge_versions(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Upsert ``batch`` into the current-ticket table at ``target``; returns the rewritten partitions' rows."""
    incoming = latest_versions(batch).withColumn(PARTITION, open_month(F.col("opened_at")))
    # Months of every batch row: a superset of the incoming newest versions' months, read by a cheap scan.
    months = batch.select(open_month(F.col("opened_at")).alias(PARTITION))
    sinks.finish_swap(spark, target, PARTITION, sort_within="closed_at")
    exists = table_exists(spark, target)
    if exists:
        stored = _stored(spark, target)
        if PARTITION not in stored.columns:
            raise ValueError(f"{target} is not a current-ticket table partitioned by {PARTITION}")
        ids = batch.select("service_id")
        months = stored.select("service_id", PARTITION).join(ids, "service_id", "left_semi").select(PARTITION) \
            .unionByName(months)
        months = months.distinct()
        merged = _combine(stored.join(months, PARTITION, "left_semi"), incoming)
    else:
        months = months.distinct()
        merged = incoming
    # One empty marker row per rewritten month, so a month whose tickets all moved away is still replaced.
    markers = months.select(*[F.lit(None).cast(schemas.SERVICE_TICKETS[c].dataType).alias(c) for c in TICKET_COLUMNS],
                            F.lit(None).cast("array<timestamp_ntz>").alias("seen_versions"), PARTITION)
    merged = merged.select(*TICKET_COLUMNS, "seen_versions", PARTITION).unionByName(markers)
    if not exists:
        sinks.replace_partitions(merged, target, PARTITION, sort_within="closed_at")
        return merged
    return sinks.swap_partitions(merged, target, PARTITION, sort_within="closed_at")  # the merge reads the partitions it replaces


def _combine(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    e = existing.select("service_id", F.struct(*[F.col(c) for c in TICKET_COLUMNS]).alias("_e"),
                        F.col("seen_versions").alias("_e_seen"))
    i = incoming.select("service_id", F.struct(*[F.col(c) for c in TICKET_COLUMNS]).alias("_i"),
                        F.col("seen_versions").alias("_i_seen"))
    joined = e.join(i, "service_id", "full_outer")
    take_incoming = F.col("_e").isNull() | (F.col("_i").isNotNull()
                                             & (F.col("_i.updated_at") >= F.col("_e.updated_at")))
    chosen = F.when(take_incoming, F.col("_i")).otherwise(F.col("_e"))
    both = F.col("_e_seen").isNotNull() & F.col("_i_seen").isNotNull()
    seen = F.array_sort(F.when(both, F.array_union("_e_seen", "_i_seen"))
                        .otherwise(F.coalesce(F.col("_e_seen"), F.col("_i_seen"))))
    return (joined.select(chosen.alias("_row"), seen.alias("seen_versions"))
            .select("_row.*", "seen_versions")
            .withColumn(PARTITION, open_month(F.col("opened_at"))))


def _stored(spark: SparkSession, target: str) -> DataFrame:
    return sinks.read_table(spark, target).filter(F.col("service_id").isNotNull())


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current-ticket table with each id's number of distinct versions seen."""
    return _stored(spark, target).select(
        *TICKET_COLUMNS, F.size("seen_versions").cast("long").alias("version_count"))

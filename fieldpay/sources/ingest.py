"""Ticket ingestion: declared schema, parsed device times, quarantine of rows that break the schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fieldpay.functions.timecols import parse_device_time
from fieldpay.operators.tickets import text_time_issues
from fieldpay.sources import schemas, sinks

CLEAN_COLUMNS = ["service_id", "worker_id", "branch", "service_group", "service_type", "status", "vehicle",
                 "swap_done", "recovery_event", "opened_at", "dispatched_ts", "arrived_ts", "closed_at", "updated_at",
                 "notes", "text_time_issues"]
_CORRUPT = "_corrupt_record"


def read_ticket_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read ticket export files with the declared schema.

    Text exports (json, csv) are read permissively: a line that does not fit
    the schema keeps its raw text in ``_corrupt_record``.  Parquet files carry
    typed columns, so a file whose types contradict the schema fails the read.
    """
    if fmt == "parquet":
        return spark.read.schema(schemas.SERVICE_TICKETS).parquet(path).withColumn(_CORRUPT, F.lit(None).cast("string"))
    schema = StructType([*schemas.SERVICE_TICKETS.fields, StructField(_CORRUPT, StringType(), True)])
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _CORRUPT)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path)


def quarantine_reason(required=schemas.REQUIRED_COLUMNS["service_tickets"]):
    """Why a row breaks the schema, or NULL for a clean row."""
    reasons = [F.when(F.col(_CORRUPT).isNotNull(), F.lit("record does not fit the declared schema"))]
    reasons += [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in required]
    return F.coalesce(*reasons)


def split_tickets(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with parsed device times, quarantined rows with their reason and raw record)."""
    tagged = raw.withColumn("_reason", quarantine_reason())
    clean = (tagged.filter(F.col("_reason").isNull())
             .withColumn("dispatched_ts", parse_device_time(F.col("dispatched_at")))
             .withColumn("arrived_ts", parse_device_time(F.col("arrived_at")))
             .withColumn("text_time_issues", text_time_issues())
             .select(*CLEAN_COLUMNS))
    record = F.coalesce(F.col(_CORRUPT), F.to_json(F.struct(*[F.col(c) for c in schemas.SERVICE_TICKETS.names])))
    quarantined = tagged.filter(F.col("_reason").isNotNull()).select(
        F.col("_reason").alias("reason"), record.alias("record"))
    return clean, quarantined


def ingest_service_tickets(spark: SparkSession, source: str, clean_path: str, quarantine_path: str,
                           fmt: str = "parquet") -> DataFrame:
    """Write the clean ticket table and the quarantine, each replaced whole, and return the clean table.

    The raw export is scanned once per output; both outputs are pure functions
    of the files, so a rerun over the same files writes the same tables.
    """
    clean, quarantined = split_tickets(read_ticket_export(spark, source, fmt))
    sinks.replace_table(clean, clean_path)
    sinks.replace_table(quarantined, quarantine_path)
    return sinks.read_table(spark, clean_path).select(*CLEAN_COLUMNS)

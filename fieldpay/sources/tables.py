"""Scans of the input tables with their declared schemas.

Each reader returns a lazy DataFrame, so the columns a query uses and the
filters it applies reach the Parquet scan (``ReadSchema``, ``PushedFilters``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.sources import schemas


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table (a file or a folder of files) with its declared schema."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Path of ``<folder>/<table>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Tables:
    """The programme's input tables, all lazily scanned."""

    service_tickets: DataFrame
    shift_roster: DataFrame
    trip_speeds: DataFrame
    staff: DataFrame
    branch_plan: DataFrame
    doc_submissions: DataFrame
    tool_losses: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        """Scan ``<folder>/<table>.parquet`` for every input table."""
        return cls(**{name: read_table(spark, table_path(folder, name), name) for name in schemas.INPUT_SCHEMAS})

    def known_before(self, day: dt.date) -> "Tables":
        """The tables without tickets, trips and tool losses that arrived on or after ``day``."""
        def early(table: DataFrame, arrival: str) -> DataFrame:
            late = F.col(arrival) >= F.lit(day.isoformat()).cast("timestamp_ntz")
            return table.filter(~F.coalesce(late, F.lit(False)))

        return replace(self, service_tickets=early(self.service_tickets, "updated_at"),
                       trip_speeds=early(self.trip_speeds, "received_at"), tool_losses=early(self.tool_losses, "reported_at"))

    def known_at(self, reported: Callable[[Column], Column]) -> "Tables":
        """The tables without trips and tool losses that arrived at or after the instant that ``reported`` gives for their own date."""
        def early(table: DataFrame, arrival: str, day: Column) -> DataFrame:
            return table.filter(~F.coalesce(F.col(arrival) >= reported(day), F.lit(False)))

        return replace(self, trip_speeds=early(self.trip_speeds, "received_at", F.to_date("started_at")),
                       tool_losses=early(self.tool_losses, "reported_at", F.col("loss_date")))

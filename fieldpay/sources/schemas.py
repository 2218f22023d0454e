"""Declared schemas of the input tables.

Readers always pass these to Spark, so a job never depends on schema
inference and a file that drifts fails loudly instead of changing types.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SERVICE_TICKETS = _schema(
    ("service_id", LongType()),
    ("worker_id", LongType()),
    ("branch", StringType()),
    ("service_group", IntegerType()),
    ("service_type", IntegerType()),
    ("status", IntegerType()),
    ("vehicle", StringType()),
    ("swap_done", IntegerType()),
    ("recovery_event", IntegerType()),
    ("opened_at", TimestampNTZType()),
    ("dispatched_at", StringType()),
    ("arrived_at", StringType()),
    ("closed_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
    ("notes", StringType()),
)

SHIFT_ROSTER = _schema(
    ("worker_id", LongType()),
    ("shift_date", DateType()),
    ("branch", StringType()),
    ("worker_name", StringType()),
    ("vehicle", StringType()),
    ("start_time", IntegerType()),
    ("end_time", IntegerType()),
    ("login_time", IntegerType()),
    ("logout_time", IntegerType()),
    ("login_status", StringType()),
    ("logout_status", StringType()),
    ("day_type", StringType()),
)

TRIP_SPEEDS = _schema(
    ("trip_id", LongType()),
    ("worker_id", LongType()),
    ("started_at", TimestampNTZType()),
    ("ended_at", TimestampNTZType()),
    ("max_speed_kmh", DoubleType()),
    ("distance_km", DoubleType()),
    ("received_at", TimestampNTZType()),
)

STAFF = _schema(
    ("employee_id", StringType()),
    ("worker_ref", LongType()),
    ("full_name", StringType()),
    ("email", StringType()),
    ("role", StringType()),
    ("branch", StringType()),
    ("branch_code", StringType()),
    ("terminated", BooleanType()),
    ("hired_on", DateType()),
)

BRANCH_PLAN = _schema(
    ("branch", StringType()),
    ("city", StringType()),
    ("planned_headcount", IntegerType()),
    ("regional_manager", StringType()),
)

DOC_SUBMISSIONS = _schema(
    ("submission_id", LongType()),
    ("person_id", LongType()),
    ("doc_type", StringType()),
    ("status", StringType()),
    ("submitted_at", TimestampNTZType()),
)

TOOL_LOSSES = _schema(
    ("loss_id", LongType()),
    ("worker_id", LongType()),
    ("loss_date", DateType()),
    ("item", StringType()),
    ("amount", DecimalType(18, 2)),
    ("reported_at", TimestampNTZType()),
)

INPUT_SCHEMAS = {
    "service_tickets": SERVICE_TICKETS,
    "shift_roster": SHIFT_ROSTER,
    "trip_speeds": TRIP_SPEEDS,
    "staff": STAFF,
    "branch_plan": BRANCH_PLAN,
    "doc_submissions": DOC_SUBMISSIONS,
    "tool_losses": TOOL_LOSSES,
}

# Columns that every valid row of a table carries.
REQUIRED_COLUMNS = {
    "service_tickets": ("service_id", "opened_at", "service_type", "status", "updated_at"),
    "shift_roster": ("worker_id", "shift_date", "branch", "worker_name", "vehicle", "day_type"),
    "trip_speeds": ("trip_id", "worker_id", "started_at", "ended_at", "received_at", "distance_km"),
}

"""Small hand-built input tables for rule tests; every value is made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import SparkSession

from fieldpay.sources import schemas
from fieldpay.sources.tables import Tables

_ids = itertools.count(1)
_AFTER_30_MINUTES = object()
DAY = dt.date(2025, 9, 10)


def ticket(worker_id=1, group=1, stype=1, status=3, vehicle="car", swap=0, recovery=0, opened=None,
           closed=_AFTER_30_MINUTES,
           updated=None, branch="BR1", dispatched=None, arrived=None, service_id=None):
    opened = opened or dt.datetime(2025, 9, 10, 10, 0)
    closed = opened + dt.timedelta(minutes=30) if closed is _AFTER_30_MINUTES else closed
    return (service_id or next(_ids), worker_id, branch, group, stype, status, vehicle, swap, recovery, opened,
            dispatched, arrived, closed, updated or opened + dt.timedelta(hours=1), None)


def roster_row(worker_id=1, day=DAY, branch="BR1", name="ANA SILVA", vehicle="car", start=8 * 3600,
               end=17 * 3600, login=None, logout=None, login_status="ok", logout_status="ok", day_type="work"):
    return (worker_id, day, branch, name, vehicle, start, end, login if login is not None else start,
            logout if logout is not None else end, login_status, logout_status, day_type)


def trip(worker_id=1, speed=50.0, started=None, received=None, trip_id=None):
    started = started or dt.datetime(2025, 9, 10, 11, 0)
    return (trip_id or next(_ids), worker_id, started, started + dt.timedelta(minutes=20), speed, 10.0,
            received or started + dt.timedelta(minutes=30))


def tables(spark: SparkSession, tickets=(), roster=(), trips=(), staff=(), branch_plan=(), submissions=(),
           losses=()) -> Tables:
    make = lambda rows, schema: spark.createDataFrame(list(rows), schema)
    return Tables(service_tickets=make(tickets, schemas.SERVICE_TICKETS), shift_roster=make(roster, schemas.SHIFT_ROSTER),
                  trip_speeds=make(trips, schemas.TRIP_SPEEDS), staff=make(staff, schemas.STAFF),
                  branch_plan=make(branch_plan, schemas.BRANCH_PLAN),
                  doc_submissions=make(submissions, schemas.DOC_SUBMISSIONS),
                  tool_losses=make(losses, schemas.TOOL_LOSSES))

"""Run one fieldpay job from the command line, e.g. under spark-submit.

    python -m fieldpay daily_run /data/incentives --param day=2025-10-30
    python -m fieldpay daily_bonus_backfill /data/incentives --param start=2025-10-01 --param end=2025-10-15

The job's result is written where the job writes it (below the session's
``spark.checkpoint.dir`` unless a target is given); the command prints the
row count of the returned table.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from fieldpay.plans import daily, history, notify, penalty, pipelines, planning, reporting

JOBS = {
    "ingest_service_tickets": pipelines.ingest_service_tickets,
    "merge_ticket_versions": pipelines.merge_ticket_versions,
    "daily_bonus": daily.daily_bonus,
    "daily_bonus_backfill": daily.daily_bonus_backfill,
    "penalties_all_periods": penalty.penalties_all_periods,
    "worker_period_statement": penalty.worker_period_statement,
    "half_month_restatement": penalty.half_month_restatement,
    "write_outbox": notify.write_outbox,
    "daily_run": notify.daily_run,
    "live_worker_points": pipelines.live_worker_points,
    "live_branch_counts": pipelines.live_branch_counts,
    "live_speed_alerts": pipelines.live_speed_alerts,
    "absence_risk_auc": reporting.absence_risk_auc,
    "ticket_status_history": history.ticket_status_history,
    "bonus_spend_forecast": planning.bonus_spend_forecast,
}


LISTS = {"excluded_workers": int, "excluded_managers": str}
NUMBERS = {"max_files_per_trigger": int, "delivery_tasks": int, "retry_wait_seconds": float}


def parameter(name: str, text: str):
    """A job parameter from its text; lists are separated by commas."""
    if name in LISTS:
        return tuple(LISTS[name](part.strip()) for part in text.split(",") if part.strip())
    return NUMBERS.get(name, str)(text)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and print its row count."""
    parser = argparse.ArgumentParser(prog="fieldpay", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for every input table")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, for example day=2025-10-30")
    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("fieldpay").setLevel(logging.INFO)
    params = {name: parameter(name, text) for name, text in (p.split("=", 1) for p in args.param)}
    spark = SparkSession.builder.appName(f"fieldpay-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir, **params)
    print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()

"""End-to-end jobs: the daily run with a fake delivery, backfills, period partitions and plan shape."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fieldpay.plans import daily, notify, penalty
from tests.sql_check import normalise


def test_daily_run_delivers_once_and_resumes(spark, sf_small, tmp_path):
    workspace = str(tmp_path / "run")
    day = "2025-10-30"
    events = notify.notification_events(spark, sf_small, day=day).select("event_key").collect()
    failing = sorted(r.event_key for r in events)[0]

    class FakeSend:
        """Stands in for the delivery service: one made-up event always fails, the rest succeed."""

        def __call__(self, payload: str) -> int:
            return 500 if failing.split("|")[1] in payload else 200

    first = notify.daily_run(spark, sf_small, day=day, send=FakeSend(), workspace=workspace, retry_wait_seconds=0.01)
    first_rows = first.collect()
    assert len(first_rows) == len(events) > 0
    again = notify.daily_run(spark, sf_small, day=day, send=FakeSend(), workspace=workspace, retry_wait_seconds=0.01)
    assert sorted(r.event_key for r in again.collect()) == sorted(r.event_key for r in first_rows)
    outcomes = spark.read.parquet(workspace + "/outcomes")
    per_event = {r.event_key: (r.n, r.ok) for r in outcomes.groupBy("event_key").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("success").cast("int")).alias("ok")).collect()}
    assert per_event[failing] == (2, 0)
    assert all(v == (1, 1) for k, v in per_event.items() if k != failing)
    assert {r.attempts for r in outcomes.filter(~F.col("success")).collect()} == {3}


def test_daily_run_without_send_writes_the_outbox_only(spark, sf_small, tmp_path):
    workspace = str(tmp_path / "run")
    rows = notify.daily_run(spark, sf_small, day="2025-10-30", workspace=workspace).collect()
    assert rows and not (tmp_path / "run" / "outcomes").exists()


def test_daily_run_on_a_day_without_work_writes_nothing(spark, sf_small, tmp_path):
    workspace = tmp_path / "run"
    assert notify.daily_run(spark, sf_small, day="2030-01-02", workspace=str(workspace)).count() == 0
    assert not workspace.exists()


def test_backfill_replaces_only_its_dates(spark, sf_small, tmp_path):
    target = str(tmp_path / "bonus")
    whole = daily.daily_bonus(spark, sf_small, target=target)
    columns, total = whole.columns, whole.count()
    before = normalise(whole.filter(F.col("work_date") < F.lit(dt.date(2025, 10, 1))).collect())
    window = daily.daily_bonus_backfill(spark, sf_small, "2025-10-01", "2025-10-15", target=target).collect()
    assert window and all(dt.date(2025, 10, 1) <= r.work_date <= dt.date(2025, 10, 15) for r in window)
    stored = spark.read.parquet(target)
    assert normalise(stored.filter(F.col("work_date") < F.lit(dt.date(2025, 10, 1)))
                     .select(*columns).collect()) == before
    assert stored.count() == total
    again = daily.daily_bonus_backfill(spark, sf_small, "2025-10-01", "2025-10-15", target=target).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, window))


def test_all_periods_equal_single_period_runs(spark, sf_small, tmp_path):
    all_periods = penalty.penalties_all_periods(spark, sf_small, target=str(tmp_path / "ledger"))
    for as_of in ("2025-09-15", "2025-09-30", "2025-10-15", "2025-10-31"):
        single = penalty.half_month_penalties(spark, sf_small, as_of=as_of)
        period = single.select("period").distinct().collect()
        if not period:
            continue
        [p] = period
        assert normalise(single.collect()) == normalise(all_periods.filter(F.col("period") == p.period).collect())


def test_result_does_not_depend_on_partitioning(spark, sf_small):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = normalise(daily.day_pricing(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = normalise(daily.day_pricing(spark, sf_small).collect())
    assert few == many


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm(spark, sf_small):
    jobs = [daily.day_pricing, daily.branch_metrics, daily.service_attendance, penalty.half_month_penalties,
            notify.notification_events]
    for job in jobs:
        plan = _plan(job(spark, sf_small))
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert forbidden not in plan, (job.__name__, forbidden)


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    day = dt.date(2025, 10, 30)
    statements = notify.daily_statements(spark, sf_small, day=day)
    plan = statements._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(shift_date), EqualTo(shift_date," in plan
    roster_scan = [line for line in plan.splitlines() if "shift_roster" in line and "ReadSchema" in line]
    assert roster_scan and all("worker_name" not in line for line in roster_scan)


def test_backfill_from_a_maintained_current_table(spark, sf_small, tmp_path):
    from fieldpay.plans import pipelines

    current = str(tmp_path / "current")
    pipelines.merge_ticket_versions(spark, sf_small, target=current)
    from_raw = daily.daily_bonus_backfill(spark, sf_small, "2025-10-01", "2025-10-15", target=str(tmp_path / "a"))
    from_table = daily.daily_bonus_backfill(spark, sf_small, "2025-10-01", "2025-10-15", target=str(tmp_path / "b"),
                                            current_path=current)
    assert normalise(from_raw.collect()) == normalise(from_table.collect())
    plan = from_table._jdf.queryExecution().executedPlan().toString()
    assert "work_date" in plan


def test_backfill_empties_dates_that_lost_all_rows(spark, sf_small, tmp_path):
    target = str(tmp_path / "bonus")
    daily.daily_bonus(spark, sf_small, target=target)
    # A made-up stale partition for a date without any work in the tables.
    stale = spark.read.parquet(target).filter(F.col("work_date") == F.lit(dt.date(2025, 10, 1))).drop("work_date")
    stale.write.parquet(str(tmp_path / "bonus" / "work_date=2025-11-20"))
    assert spark.read.parquet(target).filter(F.col("work_date") == F.lit(dt.date(2025, 11, 20))).count() > 0
    out = daily.daily_bonus_backfill(spark, sf_small, "2025-11-19", "2025-11-21", target=target)
    assert out.count() == 0
    assert spark.read.parquet(target).filter(F.col("work_date") == F.lit(dt.date(2025, 11, 20))).count() == 0
    assert spark.read.parquet(target).filter(F.col("work_date") == F.lit(dt.date(2025, 10, 1))).count() > 0


def _write_tables(spark, t, folder):
    for name in ("service_tickets", "shift_roster", "trip_speeds", "staff", "branch_plan", "doc_submissions",
                 "tool_losses"):
        getattr(t, name).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_all_periods_rerun_empties_a_period_that_lost_its_penalties(spark, tmp_path):
    from tests.builders import roster_row, tables, ticket

    day = dt.date(2025, 9, 10)
    tickets = [ticket(opened=dt.datetime(2025, 9, 10, 9 + i % 8, 0)) for i in range(8)]
    plan = [("BR1", "City", 5, None)]
    absent = [roster_row(day=day), roster_row(day=dt.date(2025, 9, 11), login_status="absent")]
    present = [roster_row(day=day), roster_row(day=dt.date(2025, 9, 11))]

    def folder(name, roster_rows):
        t = tables(spark, tickets=tickets, roster=roster_rows)
        t = t.__class__(**{**t.__dict__, "branch_plan": spark.createDataFrame(plan, t.branch_plan.schema)})
        return _write_tables(spark, t, tmp_path / name)

    target = str(tmp_path / "ledger")
    first = penalty.penalties_all_periods(spark, folder("with_absence", absent), target=target).collect()
    assert [(r.period, r.kind) for r in first] == [("2025-09-Q1", "absence")]
    again = penalty.penalties_all_periods(spark, folder("corrected", present), target=target).collect()
    assert again == []


def test_bonus_scans_skip_ticket_notes(spark, sf_small):
    plan = daily.day_pricing(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "service_id" in line]
    assert scans and all("notes" not in line for line in scans)


def test_command_line_runs_a_job(spark, sf_small, capsys):
    from fieldpay.__main__ import main

    main(["absence_risk_auc", sf_small, "--param", "cutoff=2025-10-16"])
    assert capsys.readouterr().out.strip() == "absence_risk_auc: 1 rows"

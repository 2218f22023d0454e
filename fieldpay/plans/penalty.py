"""Half-month penalty jobs, the policies built on the penalty base, and their equivalent SQL."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.functions.calendar import as_date, period_id, py_period_end, py_period_id, py_period_start
from fieldpay.operators import branches, penalties, policies
from fieldpay.plans import daily
from fieldpay.plans.model import BonusModel, ModelAtPeriodEnds
from fieldpay.rules import PenaltyRules
from fieldpay.session import cut_lineage, output_path, stage_scope
from fieldpay.sources import current_table, sinks
from fieldpay.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2025, 10, 31)
# Days after a half month's end at which its statement is drawn up.
REPORTING_LAG_DAYS = 2
LEDGER_COLUMNS = ["worker_id", "period", "kind", "amount_lost", "dates", "date"]


def penalty_rules(excluded_managers: Sequence[str] = ("Pilot Region",), base: str = "final_bonus") -> PenaltyRules:
    """Penalty rules with the given excluded managers and loss base."""
    if isinstance(excluded_managers, str):
        raise TypeError("excluded_managers must be a list of names, not one text")
    return PenaltyRules(excluded_managers=tuple(excluded_managers), base=base)


class PenaltyPlan:
    """The penalty base and infractions of one half month (``as_of`` given) or of all of them."""

    def __init__(self, model: BonusModel, as_of: dt.date | None, rules: PenaltyRules):
        self.model, self.as_of, self.rules = model, as_of, rules
        # The base feeds offenders, absences and lateness alike: store it once.
        self.base = cut_lineage(penalties.period_base(model.priced, model.tables.branch_plan, as_of, rules))

    @cached_property
    def infractions(self) -> DataFrame:
        """Infractions of the period, stored when a job first needs them."""
        return cut_lineage(penalties.infractions(self.model.tables.shift_roster, self.as_of))

    @cached_property
    def offenders(self) -> DataFrame:
        """Offenders of the period, stored once: both penalty kinds and the late dates start from them."""
        return cut_lineage(penalties.penalty_offenders(self.base, self.infractions))

    def ledger(self) -> DataFrame:
        return penalties.penalty_ledger(self.base, self.infractions, self.rules.base, self.offenders).select(
            *LEDGER_COLUMNS)

    def summary(self) -> DataFrame:
        return penalties.penalty_summary(self.ledger())


def plan_for(spark: SparkSession, tables_dir: str, as_of, excluded_managers=("Pilot Region",),
             base: str = "final_bonus", current_path: str | None = None) -> PenaltyPlan:
    """The penalty plan of the half month of ``as_of`` (every half month when None).

    Only tickets and trips that can reach the half month are priced.
    """
    as_of = None if as_of is None else as_date(as_of)
    dates = None if as_of is None else (py_period_start(as_of), as_of)
    model = daily.model_for(spark, tables_dir, work_dates=dates, current_path=current_path)
    return PenaltyPlan(model, as_of, penalty_rules(excluded_managers, base))


def period_base(spark, tables_dir, as_of=DEFAULT_AS_OF, excluded_managers=("Pilot Region",)) -> DataFrame:
    """Gated bonus rows of the half month with the bonus after speeding forfeiture."""
    return plan_for(spark, tables_dir, as_of, excluded_managers).base.select(*penalties.PERIOD_BASE_COLUMNS)


def gated_branches(spark, tables_dir, excluded_managers=("Pilot Region",)) -> DataFrame:
    """Branches whose bonuses enter the penalty base."""
    return branches.gated_branches(Tables.from_folder(spark, tables_dir).branch_plan, tuple(excluded_managers))


def infractions(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Absence and lateness roster days of the half month."""
    return penalties.infractions(Tables.from_folder(spark, tables_dir).shift_roster, as_date(as_of))


def penalty_offenders(spark, tables_dir, as_of=DEFAULT_AS_OF, excluded_managers=("Pilot Region",)) -> DataFrame:
    """Earning workers with infractions and the penalty kind that applies."""
    return plan_for(spark, tables_dir, as_of, excluded_managers).offenders


def late_days(spark, tables_dir, as_of=DEFAULT_AS_OF, excluded_managers=("Pilot Region",)) -> DataFrame:
    """Numbered lateness dates of each lateness offender."""
    plan = plan_for(spark, tables_dir, as_of, excluded_managers)
    return penalties.late_days(plan.offenders, plan.infractions)


def absence_penalties(spark, tables_dir, as_of=DEFAULT_AS_OF, excluded_managers=("Pilot Region",),
                      base: str = "final_bonus") -> DataFrame:
    """The half-month base each absent earner forfeits, with the absence dates."""
    plan = plan_for(spark, tables_dir, as_of, excluded_managers, base)
    return penalties.absence_penalties(plan.offenders, plan.infractions, plan.base, base)


def lateness_penalties(spark, tables_dir, as_of=DEFAULT_AS_OF, excluded_managers=("Pilot Region",),
                       base: str = "final_bonus") -> DataFrame:
    """One forfeited best bonus day per lateness date."""
    plan = plan_for(spark, tables_dir, as_of, excluded_managers, base)
    return penalties.lateness_penalties(penalties.late_days(plan.offenders, plan.infractions), plan.base, base)


def half_month_penalties(spark, tables_dir, as_of=DEFAULT_AS_OF, excluded_managers=("Pilot Region",),
                         base: str = "final_bonus") -> DataFrame:
    """The penalty ledger of the half month of ``as_of``."""
    return plan_for(spark, tables_dir, as_of, excluded_managers, base).ledger()


def penalties_on_gross_base(spark, tables_dir, as_of=DEFAULT_AS_OF, excluded_managers=("Pilot Region",)) -> DataFrame:
    """The penalty ledger valued on the gross total bonus."""
    return plan_for(spark, tables_dir, as_of, excluded_managers, "total_bonus").ledger()


def penalty_summary(spark, tables_dir, as_of=DEFAULT_AS_OF, excluded_managers=("Pilot Region",),
                    base: str = "final_bonus") -> DataFrame:
    """Absence and lateness losses per worker of the half month, and whether the period is lost."""
    return plan_for(spark, tables_dir, as_of, excluded_managers, base).summary()


def penalties_all_periods(spark, tables_dir, excluded_managers=("Pilot Region",), base: str = "final_bonus",
                          target: str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    """Penalty ledger of every half month in one keyed plan, written partitioned by period.

    Each period is evaluated in full (as of its last day), and stored periods
    that the data no longer has are emptied.  With ``as_of``, only the half month
    of that date is evaluated, up to it, and only its partition is replaced.
    """
    with stage_scope(spark):
        target = target or output_path(spark, "penalty_ledger", tables_dir)
        plan = plan_for(spark, tables_dir, as_of, excluded_managers, base)
        ledger = cut_lineage(plan.ledger())
        periods = [py_period_id(plan.as_of)] if plan.as_of else []
        if not periods and current_table.table_exists(spark, target):
            periods = [r.period for r in sinks.read_table(spark, target, ledger.schema).select("period").distinct().collect()]
        sinks.replace_given_partitions(ledger, target, "period", periods)
        return sinks.read_table(spark, target, ledger.schema).select(*LEDGER_COLUMNS)


def severe_speed_forfeiture(spark, tables_dir, as_of=DEFAULT_AS_OF, excluded_managers=("Pilot Region",)) -> DataFrame:
    """Half-month bonuses forfeited for a severe speeding day (optional rule)."""
    return policies.severe_speed_forfeiture(plan_for(spark, tables_dir, as_of, excluded_managers).base)


def tool_deductions(spark, tables_dir, as_of=DEFAULT_AS_OF, excluded_managers=("Pilot Region",)) -> DataFrame:
    """Tool charges deducted from each positive half-month bonus, never below zero (optional rule)."""
    plan = plan_for(spark, tables_dir, as_of, excluded_managers)
    charges = policies.tool_charges(plan.model.tables.tool_losses, plan.as_of)
    return policies.tool_deductions(plan.base, charges)


def statement_of(plan: PenaltyPlan) -> DataFrame:
    """Payroll statement per worker and half month of a penalty plan."""
    charges = policies.tool_charges(plan.model.tables.tool_losses, plan.as_of)
    return policies.worker_period_statement(plan.base, plan.summary(), charges)


def worker_period_statement(spark, tables_dir, as_of=DEFAULT_AS_OF, excluded_managers=("Pilot Region",),
                            target: str | None = None) -> DataFrame:
    """Payroll statement per worker and half month, written partitioned by period as a payroll export."""
    with stage_scope(spark):
        plan = plan_for(spark, tables_dir, as_of, excluded_managers)
        target = target or output_path(spark, "worker_period_statement", tables_dir)
        statement = cut_lineage(statement_of(plan))
        sinks.replace_partitions(statement, target, "period")
        stored = sinks.read_table(spark, target, statement.schema)
        if plan.as_of is not None:
            period = py_period_id(plan.as_of)
            if statement.isEmpty():
                sinks.empty_partitions(spark, target, "period", [period], statement.drop("period").schema)
            stored = stored.filter(F.col("period") == period)
        return stored.select("worker_id", "period", "days", "paid_days", "gross", "speeding_forfeit", "absence_loss",
                             "lateness_loss", "tool_charges", "net")


def half_month_restatement(spark: SparkSession, tables_dir: str, period: str | None = None, excluded_managers=("Pilot Region",),
                           workspace: str | None = None) -> DataFrame:
    """Recompute closed half months after late data and show how each worker's pay changes.

    A statement counts as paid from what had arrived before the reporting lag
    after the half month's end.  The ledger and the statement of the chosen half
    months (all that the roster has when ``period`` is None) are replaced; other
    half months stay as they are.
    """
    with stage_scope(spark):
        tables, rules = Tables.from_folder(spark, tables_dir), penalty_rules(excluded_managers)
        # One id for each half month, so few.
        periods = [period] if period else sorted(
            r.period for r in tables.shift_roster.filter("shift_date is not null").select(period_id(F.col("shift_date")).alias("period")).distinct().collect())
        ends = [py_period_end(p) for p in periods]

        as_of = ends[0] if period else None
        dates = as_of and (py_period_start(as_of), as_of)
        now = PenaltyPlan(BonusModel(tables, work_dates=dates), as_of, rules)
        paid = PenaltyPlan(ModelAtPeriodEnds(tables, work_dates=dates, lag_days=REPORTING_LAG_DAYS), as_of, rules)
        ledger, statement = cut_lineage(now.ledger()), cut_lineage(statement_of(now))
        changes = cut_lineage(policies.statement_changes(statement_of(paid), statement))
        for name, rows in (("penalty_ledger", ledger), ("worker_period_statement", statement), ("half_month_restatement", changes)):
            path = f"{workspace}/{name}" if workspace else output_path(spark, name, tables_dir)
            sinks.replace_given_partitions(rows, path, "period", periods)
        return sinks.read_table(spark, path, changes.schema).filter(F.col("period").isin(periods)).select(*changes.columns)


def collective_gate(spark, tables_dir, min_on_time: float, min_recovery: float, min_headcount: int = 4) -> DataFrame:
    """Worker-day bonuses released only where the branch met its goals; the thresholds are the caller's choice."""
    model = daily.model_for(spark, tables_dir, share_current=True)
    return policies.collective_gate(model.priced, model.branch_metrics, min_on_time, min_recovery, min_headcount)


# ---------------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect).

_PERIOD = "strftime({d}, '%Y-%m') || CASE WHEN day({d}) <= 15 THEN '-Q1' ELSE '-Q2' END"


def _period(d: str) -> str:
    return _PERIOD.format(d=d)


def penalty_ctes(as_of: dt.date | None = DEFAULT_AS_OF, base: str = "final_bonus",
                 excluded_managers: Sequence[str] = ("Pilot Region",)) -> str:
    """SQL CTEs pb (period base), inf (infractions), off (offenders), ld (late days), absn, late and ledger."""
    if as_of is None:
        in_work, in_shift = "TRUE", "TRUE"
    else:
        start = py_period_start(as_of)
        in_work = f"work_date BETWEEN DATE '{start}' AND DATE '{as_of}'"
        in_shift = f"shift_date BETWEEN DATE '{start}' AND DATE '{as_of}'"
    excluded = ", ".join("'" + m.replace("'", "''") + "'" for m in excluded_managers) or "NULL"
    return f"""{daily._PRICED},
gated AS (SELECT branch FROM branch_plan
          WHERE planned_headcount >= 4 AND (regional_manager IS NULL OR regional_manager NOT IN ({excluded}))),
pb AS (
  SELECT work_date, {_period('work_date')} AS period, worker_id, shift, branch, worker_name, vehicle, service_qty,
    swap_ratio, total_bonus, speeding, severe_speeding,
    CASE WHEN speeding = 1 THEN 0.0 ELSE total_bonus END AS final_bonus
  FROM pspd WHERE {in_work} AND branch IN (SELECT branch FROM gated)
),
inf AS (
  SELECT worker_id, shift_date, {_period('shift_date')} AS period,
    CASE WHEN login_status = 'absent' THEN 'absence' ELSE 'lateness' END AS kind
  FROM days WHERE day_type = 'work' AND {in_shift}
    AND (login_status IN ('absent', 'late') OR logout_status = 'early')
),
earn AS (SELECT DISTINCT worker_id, period FROM pb WHERE total_bonus > 0),
off AS (
  SELECT worker_id, period,
    CASE WHEN count(*) FILTER (WHERE kind = 'absence') > 0 THEN 'absence' ELSE 'lateness' END AS kind,
    count(*) FILTER (WHERE kind = 'absence') AS absence_days,
    CASE WHEN count(*) FILTER (WHERE kind = 'absence') > 0 THEN 0
         ELSE count(*) FILTER (WHERE kind = 'lateness') END AS late_days
  FROM inf JOIN earn USING (worker_id, period) GROUP BY worker_id, period
),
ld AS (
  SELECT i.worker_id, i.period, i.shift_date,
    CAST(row_number() OVER (PARTITION BY i.worker_id, i.period ORDER BY i.shift_date) AS INTEGER) AS n,
    strftime(i.shift_date, '%Y-%m-%d') AS date_text
  FROM inf i JOIN off o ON o.worker_id = i.worker_id AND o.period = i.period
  WHERE o.kind = 'lateness' AND i.kind = 'lateness'
),
absn AS (
  SELECT o.worker_id, o.period,
    coalesce((SELECT sum(p.{base}) FROM pb p WHERE p.worker_id = o.worker_id AND p.period = o.period), 0.0) AS amount_lost,
    (SELECT list_sort(list(DISTINCT strftime(i.shift_date, '%Y-%m-%d'))) FROM inf i
      WHERE i.worker_id = o.worker_id AND i.period = o.period AND i.kind = 'absence') AS dates
  FROM off o WHERE o.kind = 'absence'
),
rk AS (
  SELECT worker_id, period, {base} AS amount_lost,
    row_number() OVER (PARTITION BY worker_id, period
                       ORDER BY {base} DESC, work_date, shift, branch, worker_name) AS n
  FROM pb
),
late AS (
  SELECT l.worker_id, l.period, l.date_text AS date, r.amount_lost
  FROM ld l JOIN rk r ON r.worker_id = l.worker_id AND r.period = l.period AND r.n = l.n
),
ledger AS (
  SELECT worker_id, period, 'absence' AS kind, amount_lost, dates, NULL::VARCHAR AS date FROM absn
  UNION ALL
  SELECT worker_id, period, 'lateness' AS kind, amount_lost, NULL::VARCHAR[] AS dates, date FROM late
),
summary AS (
  SELECT worker_id, period,
    coalesce(sum(amount_lost) FILTER (WHERE kind = 'absence'), 0.0) > 0 AS lost_period,
    coalesce(sum(amount_lost) FILTER (WHERE kind = 'absence'), 0.0) AS absence_loss,
    coalesce(sum(amount_lost) FILTER (WHERE kind = 'lateness'), 0.0) AS lateness_loss
  FROM ledger GROUP BY worker_id, period
)"""


def half_month_penalties_sql(as_of: dt.date | None = DEFAULT_AS_OF, base: str = "final_bonus") -> str:
    """SQL of the ledger for one half month (or every one) and a loss base."""
    return f"WITH {penalty_ctes(as_of, base)} SELECT * FROM ledger"


_CTES = penalty_ctes()

PERIOD_BASE_SQL = f"WITH {_CTES} SELECT * FROM pb"
GATED_BRANCHES_SQL = """SELECT branch, planned_headcount, regional_manager FROM branch_plan
WHERE planned_headcount >= 4 AND (regional_manager IS NULL OR regional_manager NOT IN ('Pilot Region'))"""
INFRACTIONS_SQL = f"WITH {_CTES} SELECT * FROM inf"
PENALTY_OFFENDERS_SQL = f"WITH {_CTES} SELECT * FROM off"
LATE_DAYS_SQL = f"WITH {_CTES} SELECT * FROM ld"
ABSENCE_PENALTIES_SQL = f"WITH {_CTES} SELECT * FROM absn"
LATENESS_PENALTIES_SQL = f"WITH {_CTES} SELECT * FROM late"
HALF_MONTH_PENALTIES_SQL = half_month_penalties_sql()
PENALTIES_ON_GROSS_BASE_SQL = half_month_penalties_sql(base="total_bonus")
PENALTY_SUMMARY_SQL = f"WITH {_CTES} SELECT * FROM summary"
PENALTIES_ALL_PERIODS_SQL = half_month_penalties_sql(None)

SEVERE_SPEED_FORFEITURE_SQL = f"""WITH {_CTES}
SELECT work_date, shift, branch, worker_name, worker_id, period, final_bonus,
  max(coalesce(severe_speeding, 0)) OVER (PARTITION BY worker_id, period) = 1 AS forfeited,
  CASE WHEN max(coalesce(severe_speeding, 0)) OVER (PARTITION BY worker_id, period) = 1 THEN 0.0
       ELSE final_bonus END AS bonus_after
FROM pb"""

_TOOL_CTES = f"""{_CTES},
tc AS (
  SELECT worker_id, {_period('loss_date')} AS period, greatest(sum(amount), 0)::DECIMAL(18,2) AS charges
  FROM tool_losses WHERE amount IS NOT NULL AND loss_date BETWEEN DATE '{py_period_start(DEFAULT_AS_OF)}' AND DATE '{DEFAULT_AS_OF}'
  GROUP BY ALL
),
g AS (SELECT worker_id, period, sum(final_bonus) AS gross, sum(total_bonus) AS gross_total, count(*) AS days,
        count(*) FILTER (WHERE final_bonus > 0) AS paid_days FROM pb GROUP BY ALL)"""

TOOL_DEDUCTIONS_SQL = f"""WITH {_TOOL_CTES}
SELECT worker_id, period, gross, coalesce(charges, 0)::DECIMAL(18,2) AS charges,
  CASE WHEN gross > 0 THEN greatest(gross - coalesce(charges, 0)::DOUBLE, 0.0) ELSE gross END AS net,
  gross - CASE WHEN gross > 0 THEN greatest(gross - coalesce(charges, 0)::DOUBLE, 0.0) ELSE gross END AS deducted
FROM g LEFT JOIN tc USING (worker_id, period)"""

WORKER_PERIOD_STATEMENT_SQL = f"""WITH {_TOOL_CTES}
SELECT g.worker_id, g.period, g.days, g.paid_days, g.gross_total AS gross, g.gross_total - g.gross AS speeding_forfeit,
  coalesce(s.absence_loss, 0.0) AS absence_loss, coalesce(s.lateness_loss, 0.0) AS lateness_loss,
  coalesce(tc.charges::DOUBLE, 0.0) AS tool_charges,
  greatest(g.gross - coalesce(s.absence_loss, 0.0) - coalesce(s.lateness_loss, 0.0) - coalesce(tc.charges::DOUBLE, 0.0), 0.0) AS net
FROM g LEFT JOIN summary s USING (worker_id, period) LEFT JOIN tc USING (worker_id, period)"""

COLLECTIVE_GATE_SQL = f"""WITH {daily._PRICED}, {daily.BRANCH_METRICS_CTE}
SELECT p.work_date, p.shift, p.branch, p.worker_name, p.worker_id, p.total_bonus,
  coalesce(m.branch IS NOT NULL, false) AS released,
  CASE WHEN m.branch IS NOT NULL THEN p.total_bonus ELSE 0.0 END AS released_bonus
FROM priced p LEFT JOIN (SELECT * FROM bm WHERE headcount >= 4 AND on_time_share >= 0.5 AND recovery_share >= 0.05) m
  ON m.branch = p.branch AND m.close_date = p.work_date"""

"""Staffing, follow-up and budget jobs, with equivalent SQL where results are exact."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.functions.calendar import as_date
from fieldpay.operators import outlook, roster, staffing
from fieldpay.operators.tickets import current_tickets
from fieldpay.plans import daily
from fieldpay.plans.model import BonusModel
from fieldpay.session import output_path
from fieldpay.sources import sinks
from fieldpay.sources.tables import Tables, read_table, table_path

DEFAULT_CUTOFF = dt.date(2025, 10, 22)


def inferred_shifts(spark: SparkSession, tables_dir: str, gap_hours: int = 8) -> DataFrame:
    """Shifts behind work that earns nothing for want of a roster row, with the bonus each would bring."""
    model = daily.model_for(spark, tables_dir)
    return staffing.inferred_shifts(model.assigned, gap_hours, model.rules)


def branch_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most tickets open at once per branch and day against the staff present, and how long the branch was overloaded."""
    tables = Tables.from_folder(spark, tables_dir)
    return staffing.branch_peak_load(current_tickets(tables.service_tickets, ["branch", "opened_at", "closed_at"]), tables.shift_roster)


def store_daily_activity(spark: SparkSession, tables_dir: str, target: str | None = None) -> str:
    """Store one summary of the active workers for each branch and opening date; returns the table's folder."""
    target = target or output_path(spark, "daily_activity", tables_dir)
    current = current_tickets(Tables.from_folder(spark, tables_dir).service_tickets, ["worker_id", "branch", "opened_at"])
    summaries = staffing.daily_activity(current).withColumn("open_month", F.date_format("open_date", "yyyy-MM"))
    sinks.replace_table(summaries, target, partition_by="open_month")
    return target


def active_workers_by_range(spark: SparkSession, tables_dir: str, start: dt.date | str | None = None, end: dt.date | str | None = None,
                            activity_path: str | None = None) -> DataFrame:
    """Estimated distinct active workers per branch, region and whole programme from ``start`` to ``end``, both included.

    Answered from the daily summaries at ``activity_path``, without the tickets; they are stored first if no path is given.
    """
    activity = spark.read.parquet(activity_path or store_daily_activity(spark, tables_dir))
    for bound, keep in ((start, F.col("open_date").__ge__), (end, F.col("open_date").__le__)):
        if bound is not None:
            activity = activity.filter(keep(F.lit(as_date(bound))))
    return staffing.active_workers(activity, read_table(spark, table_path(tables_dir, "branch_plan"), "branch_plan"))


def infraction_streaks(spark: SparkSession, tables_dir: str, min_days: int = 2) -> DataFrame:
    """Runs of absence or lateness on consecutive working days."""
    return roster.infraction_streaks(Tables.from_folder(spark, tables_dir).shift_roster, min_days)


def unusual_branch_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch days whose on-time share departs far from what the branch usually reaches on that weekday."""
    return outlook.unusual_branch_days(daily.model_for(spark, tables_dir).branch_metrics)


def bonus_ladder_for_budget(spark: SparkSession, tables_dir: str, budgets: Sequence[int] = (80, 90, 100, 110, 120)) -> DataFrame:
    """The multiplier bounds that bring total bonus spend closest to each budget, in percent of present spend."""
    model = daily.model_for(spark, tables_dir)
    rows = outlook.ladders_for_budgets(daily.pricing.price_days(model.days, model.rules), budgets, model.rules)
    return spark.createDataFrame(rows, "budget_pct int, budget double, first_bound double, second_bound double, cost double, changed long")


def bonus_spend_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """What each branch's bonuses will have cost by the end of the half month, from what is known at ``cutoff``."""
    cutoff = as_date(cutoff)
    tables = Tables.from_folder(spark, tables_dir).known_before(cutoff)
    clocks = ["login_time", "logout_time", "login_status", "logout_status"]
    ahead = F.col("shift_date") >= F.lit(cutoff)
    known = replace(tables, shift_roster=tables.shift_roster.withColumns({c: F.when(~ahead, F.col(c)) for c in clocks}))
    model = BonusModel(known, daily.bonus_rules())
    return outlook.bonus_spend_forecast(daily.pricing.price_days(model.days, model.rules), known.shift_roster, cutoff)


# ---------------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect).

INFERRED_SHIFTS_SQL = f"""WITH {daily.CURRENT_TICKETS_CTE}, {daily.STAGES_CTE}, {daily.ASSIGNED_CTE},
o AS (SELECT *, CASE WHEN opened_at > lag(opened_at) OVER w + INTERVAL 8 HOUR THEN 1 ELSE 0 END AS starts
      FROM asg WINDOW w AS (PARTITION BY worker_id ORDER BY opened_at)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY worker_id ORDER BY opened_at) AS shift_no FROM o),
s AS (SELECT worker_id, min(opened_at) AS shift_start, max(closed_at) AS shift_end, count(*) AS tickets,
        count(*) FILTER (WHERE NOT roster_found) AS unrostered, min(open_date) FILTER (WHERE roster_found) AS roster_date,
        CASE WHEN count(*) FILTER (WHERE vehicle = 'car') > 0 THEN 'car' ELSE 'motorcycle' END AS vehicle, sum(weight) AS qty,
        coalesce(sum(weight) FILTER (WHERE service_group = 2 AND status = 3), 0) AS done, count(*) FILTER (WHERE swap_done = 1) AS swaps,
        count(*) FILTER (WHERE service_group = 2 AND status = 4) AS cancelled,
        count(*) FILTER (WHERE service_group = 1 AND recovery_event = 1) AS support,
        count(*) FILTER (WHERE service_type IN (5, 29, 35, 36, 53)) AS probable
      FROM n GROUP BY worker_id, shift_no),
p AS (SELECT *, qty + CASE WHEN vehicle = 'car' THEN cancelled ELSE probable END AS points, CASE WHEN vehicle = 'car' THEN 6 ELSE 5 END AS goal,
        CASE WHEN qty - done - cancelled <> 0 THEN (swaps + support) / (qty - done - cancelled) END AS ratio FROM s WHERE unrostered > 0)
SELECT worker_id, shift_start, shift_end, tickets, unrostered, roster_date, vehicle, points,
  (CASE WHEN points >= goal THEN 40.0 ELSE 0 END + greatest(points - goal, 0) * 15.0)
    * CASE WHEN vehicle <> 'car' THEN 1 WHEN ratio < 0.15 THEN 2.5 WHEN ratio < 0.3 THEN 2 ELSE 1 END AS total_bonus
FROM p"""

# Every ticket compared with every opening of its branch and day: simple, and only for small tables.
BRANCH_PEAK_LOAD_SQL = f"""WITH {daily.CURRENT_TICKETS_CTE},
t AS (SELECT service_id, branch, opened_at, closed_at FROM cur WHERE branch IS NOT NULL AND closed_at > opened_at),
d AS (SELECT service_id, branch, opened_at, closed_at, CAST(unnest(generate_series(CAST(opened_at AS DATE), CAST(closed_at - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM t),
c AS (SELECT branch, day, greatest(opened_at, CAST(day AS TIMESTAMP)) AS a, least(closed_at, CAST(day + 1 AS TIMESTAMP)) AS b FROM d),
e AS (SELECT DISTINCT branch, day, unnest([a, b]) AS ts FROM c),
s AS (SELECT branch, day, ts, lead(ts) OVER (PARTITION BY branch, day ORDER BY ts) AS until FROM e),
n AS (SELECT s.branch, s.day, s.ts, s.until, count(*) AS n FROM s JOIN c ON c.branch = s.branch AND c.day = s.day AND c.a <= s.ts AND c.b > s.ts GROUP BY ALL),
h AS (SELECT branch, shift_date AS day, count(*) FILTER (WHERE day_type = 'work' AND login_status IS DISTINCT FROM 'absent') AS present FROM days GROUP BY ALL)
SELECT n.branch, n.day, max(n) AS peak, arg_min(ts, (-n, ts)) AS peak_at, coalesce(any_value(present), 0) AS present,
  CAST(floor(coalesce(sum(epoch_us(until) - epoch_us(ts)) FILTER (WHERE n > coalesce(present, 0)), 0) / 1000000) AS BIGINT) AS overload_seconds
FROM n LEFT JOIN h ON h.branch = n.branch AND h.day = n.day GROUP BY n.branch, n.day"""

# Exact counts; the job's are estimates.
EXACT_ACTIVE_WORKERS_SQL = f"""WITH {daily.CURRENT_TICKETS_CTE},
a AS (SELECT c.branch, p.regional_manager AS region, c.worker_id FROM cur c LEFT JOIN branch_plan p ON p.branch = c.branch
      WHERE c.worker_id IS NOT NULL AND c.branch IS NOT NULL AND CAST(opened_at AS DATE) BETWEEN DATE '{{start}}' AND DATE '{{end}}')
SELECT 'branch' AS level, region, branch, count(DISTINCT worker_id) AS workers FROM a GROUP BY ALL
UNION ALL SELECT 'region', region, NULL, count(DISTINCT worker_id) FROM a GROUP BY ALL
UNION ALL SELECT 'programme', NULL, NULL, count(DISTINCT worker_id) FROM a HAVING count(*) > 0"""

INFRACTION_STREAKS_SQL = """WITH d AS (
  SELECT DISTINCT ON (worker_id, shift_date) worker_id, shift_date, CASE WHEN login_status = 'absent' THEN 'absence'
    WHEN login_status = 'late' OR logout_status = 'early' THEN 'lateness' ELSE 'none' END AS kind
  FROM shift_roster WHERE day_type = 'work'),
r AS (SELECT *, row_number() OVER (PARTITION BY worker_id ORDER BY shift_date)
        - row_number() OVER (PARTITION BY worker_id, kind ORDER BY shift_date) AS island, max(shift_date) OVER (PARTITION BY worker_id) AS latest FROM d)
SELECT worker_id, min(shift_date) AS first_day, max(shift_date) AS last_day, kind, count(*) AS days, max(shift_date) = max(latest) AS ongoing
FROM r WHERE kind <> 'none' GROUP BY worker_id, kind, island HAVING count(*) >= 2"""

UNUSUAL_BRANCH_DAYS_SQL = f"""WITH {daily.CURRENT_TICKETS_CTE}, {daily.BRANCH_METRICS_CTE},
h AS (SELECT a.branch, a.close_date, a.total_services, a.on_time_share, b.on_time_share AS past
      FROM bm a JOIN bm b ON b.branch = a.branch AND a.close_date - b.close_date IN (7, 14, 21, 28, 35, 42, 49, 56)),
u AS (SELECT *, median(past) OVER (PARTITION BY branch, close_date) AS usual_share FROM h),
s AS (SELECT branch, close_date, total_services, on_time_share, usual_share, median(abs(past - usual_share)) AS spread, CAST(count(*) AS INTEGER) AS history_days
      FROM u GROUP BY ALL HAVING count(*) >= 4)
SELECT * FROM s WHERE round(abs(on_time_share - usual_share), 9) > 0.1 AND round(abs(on_time_share - usual_share), 9) > round(4 * spread, 9)"""

# Each ladder prices every worker-day again.
BONUS_LADDER_FOR_BUDGET_SQL = f"""WITH {daily._PRICED},
p AS (SELECT goal_bonus + extra_bonus AS base, total_bonus, CASE WHEN vehicle = 'car' THEN ratio END AS r FROM priced),
l AS (SELECT a.i / 100 AS a, b.i / 100 AS b, a.i AS ai, b.i AS bi FROM range(101) a(i) JOIN range(101) b(i) ON a.i <= b.i),
k AS (SELECT ai, bi, a, b, sum(base * CASE WHEN r < a THEN 2.5 WHEN r < b THEN 2 ELSE 1 END) AS cost,
        count(*) FILTER (WHERE base * CASE WHEN r < a THEN 2.5 WHEN r < b THEN 2 ELSE 1 END <> total_bonus) AS changed FROM p, l GROUP BY ALL),
s AS (SELECT sum(total_bonus) AS spend FROM p),
o AS (SELECT pct, pct * spend / 100 AS budget, k.*, row_number() OVER (PARTITION BY pct
        ORDER BY abs(cost * 100 - pct * spend), abs(ai - 15) + abs(bi - 30), ai, bi) AS place FROM k, s, (SELECT unnest([80, 90, 100, 110, 120]) AS pct))
SELECT CAST(pct AS INTEGER) AS budget_pct, budget, a AS first_bound, b AS second_bound, cost, changed FROM o WHERE place = 1"""

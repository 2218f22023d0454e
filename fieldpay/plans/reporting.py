"""Report, data-check, approximate-dashboard and risk jobs, with equivalent SQL where results are exact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fieldpay.functions.calendar import as_date
from fieldpay.operators import approx, branches, conduct, pricing, reports, risk, roster, staff, tickets
from fieldpay.plans import daily, penalty
from fieldpay.plans.notify import DEFAULT_DAY
from fieldpay.sources.tables import Tables, table_path


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables.from_folder(spark, tables_dir)


def submission_rate(spark, tables_dir) -> DataFrame:
    """Submitted share of current documents per document type."""
    return reports.submission_rate(_tables(spark, tables_dir).doc_submissions)


def status_breakdown(spark, tables_dir) -> DataFrame:
    """Count, share and stacked-bar offset of each submitted document status."""
    return reports.status_breakdown(_tables(spark, tables_dir).doc_submissions)


def bonus_tier_distribution(spark, tables_dir) -> DataFrame:
    """How many worker-days reach each multiplier and what they cost."""
    return reports.bonus_tier_distribution(daily.model_for(spark, tables_dir).priced)


def branch_period_kpis(spark, tables_dir) -> DataFrame:
    """Workload, bonus spend, paid share, speeding days and on-time share per branch and half month."""
    model = daily.model_for(spark, tables_dir, share_current=True)
    return reports.branch_period_kpis(model.priced, model.branch_metrics)


def branch_leaderboard(spark, tables_dir, k: int = 3) -> DataFrame:
    """The ``k`` best-paid workers per branch and half month."""
    return reports.branch_leaderboard(daily.model_for(spark, tables_dir).priced, k)


def worker_monthly_trend(spark, tables_dir) -> DataFrame:
    """Days, services, points, bonus, paid days and best day per worker and month."""
    return reports.worker_monthly_trend(daily.model_for(spark, tables_dir).priced)


def staffed_branches(spark, tables_dir, day=DEFAULT_DAY, min_headcount: int = 4) -> DataFrame:
    """Branch metrics of one day for branches with priced work and enough rostered workers."""
    day = as_date(day)
    model = daily.model_for(spark, tables_dir, share_current=True, work_dates=(day, day))
    return branches.staffed_branches(model.branch_metrics, model.priced, day, min_headcount)


def delivery_summary(spark, tables_dir) -> DataFrame:
    """Delivered and failed bonus messages per day, from all delivery attempts."""
    return reports.delivery_summary(spark.read.parquet(table_path(tables_dir, "delivery_attempts")))


def delivery_reconciliation(spark, tables_dir) -> DataFrame:
    """What to deliver again and what reached people not owed a statement, for every priced day."""
    model = daily.model_for(spark, tables_dir)
    return reports.delivery_reconciliation(pricing.price_days(model.days, model.rules), staff.eligible_employees(model.tables.staff),
                                           spark.read.parquet(table_path(tables_dir, "delivery_attempts")))


def speeding_forfeit_evidence(spark, tables_dir) -> DataFrame:
    """The fast trips that cost a worker a day's bonus and the ticket under way, for answering a dispute."""
    model = daily.model_for(spark, tables_dir)
    current = tickets.current_tickets(model.tables.service_tickets, ["worker_id", "opened_at", "closed_at"])
    return conduct.speeding_forfeit_evidence(model.priced, model.tables.trip_speeds, current, model.rules)


def headcount_vs_plan(spark, tables_dir) -> DataFrame:
    """Rostered and present workers per branch and day against the plan."""
    t = _tables(spark, tables_dir)
    return roster.headcount_vs_plan(t.shift_roster, t.branch_plan)


def duplicate_roster_rows(spark, tables_dir) -> DataFrame:
    """Roster days exported more than once."""
    return roster.duplicate_roster_rows(_tables(spark, tables_dir).shift_roster)


def roster_name_variants(spark, tables_dir) -> DataFrame:
    """Workers whose roster name is spelt differently across days."""
    return roster.roster_name_variants(_tables(spark, tables_dir).shift_roster)


def attendance_reliability(spark, tables_dir) -> DataFrame:
    """Working days, absences, late logins and early logouts per worker."""
    return roster.attendance_reliability(_tables(spark, tables_dir).shift_roster)


def late_status_corrections(spark, tables_dir) -> DataFrame:
    """Tickets whose status changed between first and latest version, and how late."""
    return tickets.late_status_corrections(_tables(spark, tables_dir).service_tickets)


def ticket_quality_report(spark, tables_dir) -> DataFrame:
    """Copies, extra versions, gaps and unreadable times of raw tickets per branch and day."""
    return tickets.ticket_quality_report(_tables(spark, tables_dir).service_tickets)


def late_telemetry_impact(spark, tables_dir) -> DataFrame:
    """Late-arriving trips per trip date and the worker-days whose flags they change."""
    return conduct.late_telemetry_impact(_tables(spark, tables_dir).trip_speeds)


def speeding_repeat_offenders(spark, tables_dir, min_days: int = 3) -> DataFrame:
    """Workers with at least ``min_days`` speeding days in a half month."""
    return conduct.speeding_repeat_offenders(_tables(spark, tables_dir).trip_speeds, min_days)


def approx_branch_day_workers(spark, tables_dir) -> DataFrame:
    """Estimated distinct active workers per branch and opening date."""
    return approx.approx_branch_day_workers(daily.model_for(spark, tables_dir).current)


def speed_quantiles_by_branch(spark, tables_dir) -> DataFrame:
    """Approximate median, 95th and 99th percentile of trip top speed per branch and month."""
    t = _tables(spark, tables_dir)
    return approx.speed_quantiles_by_branch(t.trip_speeds, t.shift_roster)


def resolution_time_quantiles(spark, tables_dir) -> DataFrame:
    """Approximate median and 90th percentile of ticket minutes per branch and close date."""
    return approx.resolution_time_quantiles(daily.model_for(spark, tables_dir).current)


DEFAULT_CUTOFF = dt.date(2025, 10, 16)


def absence_risk_scores(spark, tables_dir, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Absence risk of every working roster day from the cutoff on."""
    return risk.absence_risk_scores(_tables(spark, tables_dir).shift_roster, as_date(cutoff))


def absence_risk_auc(spark, tables_dir, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The ROC area the risk scores achieve on the roster days on or after the cutoff."""
    t = _tables(spark, tables_dir)
    return risk.roc_auc(risk.absence_risk_scores(t.shift_roster, as_date(cutoff)), t.shift_roster)


# ---------------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect).

_CURDOCS = """curdocs AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY person_id, doc_type
      ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) AS rn FROM doc_submissions) WHERE rn = 1)"""

SUBMISSION_RATE_SQL = f"""WITH {_CURDOCS}
SELECT doc_type, count(*) FILTER (WHERE status IS NOT NULL) AS submitted,
  count(*) FILTER (WHERE status IS NULL) AS not_submitted,
  count(*) FILTER (WHERE status IS NOT NULL) / count(*) AS submitted_share
FROM curdocs GROUP BY doc_type"""

STATUS_BREAKDOWN_SQL = f"""WITH {_CURDOCS},
c AS (SELECT status, count(*) AS docs FROM curdocs WHERE status IS NOT NULL GROUP BY status),
s AS (SELECT status, docs, docs / sum(docs) OVER () AS share,
        CASE status WHEN 'requested' THEN 1 WHEN 'approved' THEN 2 WHEN 'rejected' THEN 3 ELSE 4 END AS o FROM c)
SELECT status, docs, share,
  coalesce(sum(share) OVER (ORDER BY o, status ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS start_share
FROM s"""

_PRICED = daily._PRICED
_P = penalty._period

BONUS_TIER_DISTRIBUTION_SQL = f"""WITH {_PRICED}
SELECT {_P('work_date')} AS period, vehicle, multiplier, count(*) AS worker_days,
  count(*) FILTER (WHERE total_bonus > 0) AS paid_days, sum(total_bonus) AS bonus_sum, sum(points) AS points_sum
FROM priced GROUP BY ALL"""

BRANCH_PERIOD_KPIS_SQL = f"""WITH {_PRICED}, {daily.BRANCH_METRICS_CTE},
w AS (SELECT branch, {_P('work_date')} AS period, count(*) AS worker_days, count(DISTINCT worker_id) AS workers,
        sum(service_qty) AS service_qty, sum(total_bonus) AS bonus_sum,
        count(*) FILTER (WHERE total_bonus > 0) / count(*) AS paid_share,
        count(*) FILTER (WHERE speeding = 1) AS speeding_days
      FROM pspd WHERE branch IS NOT NULL GROUP BY ALL),
t AS (SELECT branch, {_P('close_date')} AS period, sum(total_services)::BIGINT AS tickets, sum(under_90) AS u
      FROM bm WHERE branch IS NOT NULL GROUP BY ALL)
SELECT coalesce(w.branch, t.branch) AS branch, coalesce(w.period, t.period) AS period, worker_days, workers,
  service_qty, bonus_sum, paid_share, speeding_days, tickets, u / tickets AS on_time_share
FROM w FULL OUTER JOIN t ON w.branch = t.branch AND w.period = t.period"""

BRANCH_LEADERBOARD_SQL = f"""WITH {_PRICED},
s AS (SELECT branch, {_P('work_date')} AS period, worker_id, sum(total_bonus) AS bonus_sum,
        count(DISTINCT work_date) AS days FROM priced GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY branch, period ORDER BY bonus_sum DESC, worker_id) AS place FROM s)
SELECT branch, period, place::INTEGER AS place, worker_id, bonus_sum, days FROM r WHERE place <= 3"""

WORKER_MONTHLY_TREND_SQL = f"""WITH {_PRICED}
SELECT worker_id, strftime(work_date, '%Y-%m') AS month, count(DISTINCT work_date) AS days,
  sum(service_qty) AS service_qty, sum(points) AS points, sum(total_bonus) AS bonus_sum,
  count(DISTINCT work_date) FILTER (WHERE total_bonus > 0) AS paid_days, max(total_bonus) AS best_day
FROM priced GROUP BY ALL"""

STAFFED_BRANCHES_SQL = f"""WITH {_PRICED}, {daily.BRANCH_METRICS_CTE}
SELECT branch, headcount, on_time_share, recovery_share FROM bm
WHERE close_date = DATE '{DEFAULT_DAY}' AND headcount >= 4
  AND branch IN (SELECT branch FROM priced WHERE work_date = DATE '{DEFAULT_DAY}')"""

HEADCOUNT_VS_PLAN_SQL = """WITH d AS (SELECT DISTINCT ON (worker_id, shift_date) * FROM shift_roster),
h AS (SELECT branch, shift_date, count(DISTINCT worker_id) FILTER (WHERE day_type = 'work') AS rostered,
        count(DISTINCT worker_id) FILTER (WHERE day_type = 'work' AND login_status = 'absent') AS absent
      FROM d GROUP BY ALL)
SELECT h.branch, h.shift_date, rostered, absent, rostered - absent AS present, p.planned_headcount AS planned,
  p.planned_headcount - (rostered - absent) AS gap
FROM h LEFT JOIN branch_plan p ON p.branch = h.branch"""

DUPLICATE_ROSTER_ROWS_SQL = """WITH u AS (SELECT DISTINCT * FROM shift_roster),
n AS (SELECT worker_id, shift_date, count(*) AS copies FROM shift_roster GROUP BY ALL HAVING count(*) > 1),
k AS (SELECT worker_id, shift_date, count(*) AS variants FROM u GROUP BY ALL)
SELECT n.worker_id, n.shift_date, n.copies, k.variants = 1 AS identical
FROM n JOIN k ON k.worker_id = n.worker_id AND k.shift_date = n.shift_date"""

ROSTER_NAME_VARIANTS_SQL = """SELECT worker_id, count(DISTINCT worker_name) AS variants,
  count(DISTINCT upper(regexp_replace(trim(worker_name), ' +', ' ', 'g'))) AS normalised_variants,
  count(DISTINCT shift_date) AS days
FROM shift_roster GROUP BY worker_id HAVING count(DISTINCT worker_name) > 1"""

ATTENDANCE_RELIABILITY_SQL = """WITH d AS (SELECT DISTINCT ON (worker_id, shift_date) * FROM shift_roster WHERE day_type = 'work')
SELECT worker_id, count(*) AS work_days, count(*) FILTER (WHERE login_status = 'absent') AS absences,
  count(*) FILTER (WHERE login_status = 'late') AS lates, count(*) FILTER (WHERE logout_status = 'early') AS earlies,
  count(*) FILTER (WHERE login_status = 'absent') / count(*) AS absence_rate,
  count(*) FILTER (WHERE login_status = 'late' OR logout_status = 'early') / count(*) AS late_rate
FROM d GROUP BY worker_id"""

LATE_STATUS_CORRECTIONS_SQL = """WITH v AS (SELECT DISTINCT service_id, updated_at, status FROM service_tickets),
a AS (SELECT service_id, count(*) AS versions, arg_min(status, updated_at) AS first_status,
        arg_max(status, updated_at) AS current_status, min(updated_at) AS f, max(updated_at) AS l
      FROM v GROUP BY service_id HAVING count(*) >= 2)
SELECT service_id, versions, first_status, current_status, first_status <> current_status AS changed,
  CAST(trunc((epoch_us(l) - epoch_us(f)) / 3600000000.0) AS BIGINT) AS lag_hours FROM a"""

_BAD = r"""({c} IS NULL OR {c} = '' OR NOT regexp_matches({c}, '^\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?$')
   OR TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) IS NULL)"""

TICKET_QUALITY_REPORT_SQL = f"""WITH r AS (SELECT *, CAST(opened_at AS DATE) AS open_date FROM service_tickets),
g AS (SELECT branch, open_date, count(*) AS raw_rows,
        count(*) FILTER (WHERE closed_at IS NULL) AS no_close, count(*) FILTER (WHERE worker_id IS NULL) AS no_worker,
        count(*) FILTER (WHERE service_group IS NULL) AS no_group,
        count(*) FILTER (WHERE {_BAD.format(c='dispatched_at')}) AS bad_dispatch,
        count(*) FILTER (WHERE {_BAD.format(c='arrived_at')}) AS bad_arrival,
        count(*) FILTER (WHERE length(notes) > 1000) AS long_notes
      FROM r GROUP BY ALL),
u AS (SELECT branch, open_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM r) GROUP BY ALL),
v AS (SELECT branch, open_date, count(DISTINCT (service_id, updated_at)) - count(DISTINCT service_id) AS versions
      FROM r GROUP BY ALL)
SELECT g.branch, g.open_date, raw_rows, raw_rows - distinct_rows AS copies, versions, no_close, no_worker, no_group,
  bad_dispatch, bad_arrival, long_notes
FROM g JOIN u ON u.branch IS NOT DISTINCT FROM g.branch AND u.open_date = g.open_date
JOIN v ON v.branch IS NOT DISTINCT FROM g.branch AND v.open_date = g.open_date"""

LATE_TELEMETRY_IMPACT_SQL = """WITH t AS (SELECT DISTINCT ON (trip_id) *, CAST(started_at AS DATE) AS trip_date,
        CAST(received_at AS DATE) <= CAST(started_at AS DATE) AS on_time FROM trip_speeds),
w AS (SELECT worker_id, trip_date, count(*) AS trips, count(*) FILTER (WHERE NOT on_time) AS late_trips,
        count(*) FILTER (WHERE on_time) AS on_time_trips,
        coalesce(bool_or(max_speed_kmh >= 96), false) AS a96, coalesce(bool_or(max_speed_kmh >= 120), false) AS a120,
        coalesce(bool_or(on_time AND max_speed_kmh >= 96), false) AS o96,
        coalesce(bool_or(on_time AND max_speed_kmh >= 120), false) AS o120
      FROM t GROUP BY ALL)
SELECT trip_date, sum(trips)::BIGINT AS trips, sum(late_trips)::BIGINT AS late_trips,
  count(*) FILTER (WHERE on_time_trips = 0 OR a96 <> o96 OR a120 <> o120) AS flags_changed
FROM w GROUP BY trip_date"""

SPEEDING_REPEAT_OFFENDERS_SQL = f"""WITH f AS (
  SELECT worker_id, CAST(started_at AS DATE) AS d, max(CASE WHEN max_speed_kmh >= 96 THEN 1 ELSE 0 END) AS s96,
    max(CASE WHEN max_speed_kmh >= 120 THEN 1 ELSE 0 END) AS s120, max(max_speed_kmh) AS top
  FROM trip_speeds GROUP BY ALL)
SELECT worker_id, {_P('d')} AS period, count(*) FILTER (WHERE s96 = 1) AS speeding_days,
  count(*) FILTER (WHERE s120 = 1) AS severe_days, max(top) AS top_speed
FROM f GROUP BY ALL HAVING count(*) FILTER (WHERE s96 = 1) >= 3"""

# Exact values the approximate jobs are checked against (the jobs themselves are approximate).
EXACT_BRANCH_DAY_WORKERS_SQL = f"""WITH {daily.CURRENT_TICKETS_CTE}
SELECT branch, CAST(opened_at AS DATE) AS open_date, count(DISTINCT worker_id) AS workers
FROM cur WHERE worker_id IS NOT NULL AND branch IS NOT NULL GROUP BY ALL"""

EXACT_SPEED_VALUES_SQL = """WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trip_speeds WHERE max_speed_kmh IS NOT NULL),
d AS (SELECT DISTINCT ON (worker_id, shift_date) * FROM shift_roster)
SELECT d.branch, strftime(t.started_at, '%Y-%m') AS month, list_sort(list(t.max_speed_kmh)) AS speeds
FROM t JOIN d ON d.worker_id = t.worker_id AND d.shift_date = CAST(t.started_at AS DATE) GROUP BY ALL"""

EXACT_RESOLUTION_VALUES_SQL = f"""WITH {daily.CURRENT_TICKETS_CTE}
SELECT branch, CAST(closed_at AS DATE) AS close_date,
  list_sort(list({daily._minutes('opened_at', 'closed_at')})) AS minutes
FROM cur WHERE closed_at IS NOT NULL AND branch IS NOT NULL GROUP BY ALL"""

DELIVERY_RECONCILIATION_SQL = f"""WITH {daily._PRICED},
owed AS (SELECT p.worker_id, p.work_date AS day, count(*) AS owed FROM pr p JOIN staff e ON e.worker_ref = p.worker_id
         WHERE p.service_qty > 0 AND e.role IN ('field_agent', 'field_assistant') AND e.terminated = false GROUP BY ALL),
m AS (SELECT worker_id, event_day, event_id, coalesce(bool_or(http_status IN (200, 201)), false) AS ok FROM delivery_attempts GROUP BY ALL),
sent AS (SELECT worker_id, event_day AS day, count(*) AS messages, count(*) FILTER (WHERE ok) AS delivered FROM m GROUP BY ALL)
SELECT worker_id, day, coalesce(owed, 0) AS owed, coalesce(messages, 0) AS messages, coalesce(delivered, 0) AS delivered,
  CASE WHEN coalesce(delivered, 0) < coalesce(owed, 0) THEN 'missing' ELSE 'surplus' END AS kind
FROM owed FULL JOIN sent USING (worker_id, day) WHERE coalesce(owed, 0) <> coalesce(delivered, 0)"""

SPEEDING_FORFEIT_EVIDENCE_SQL = f"""WITH {daily._PRICED},
lost AS (SELECT worker_id, work_date, sum(total_bonus) AS lost_bonus FROM pspd WHERE total_bonus > 0 AND speeding = 1 GROUP BY ALL),
latest AS (SELECT DISTINCT ON (service_id) service_id, worker_id, opened_at, closed_at FROM service_tickets
           ORDER BY service_id, updated_at DESC),
fast AS (SELECT DISTINCT t.trip_id, t.worker_id, l.work_date, t.started_at, t.max_speed_kmh, l.lost_bonus
         FROM trip_speeds t JOIN lost l ON l.worker_id = t.worker_id AND l.work_date = CAST(t.started_at AS DATE)
         WHERE t.max_speed_kmh >= 96)
SELECT f.*, (SELECT service_id FROM latest c WHERE c.worker_id = f.worker_id AND f.started_at BETWEEN c.opened_at AND c.closed_at
             ORDER BY c.opened_at DESC, c.service_id LIMIT 1) AS service_id
FROM fast f"""

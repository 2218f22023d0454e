"""Daily bonus jobs: the bonus table, its backfill and each relation it is built from.

Every job takes the folder of input tables and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the input tables
(registered as views under their names); the test suite checks each job
against them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.functions.calendar import as_date
from fieldpay.operators import conduct, pricing, roster, services
from fieldpay.plans.model import BonusModel, DAILY_BONUS_COLUMNS
from fieldpay.rules import BonusRules, DEFAULT_BONUS_RULES
from fieldpay.session import cut_lineage, output_path, stage_scope
from fieldpay.sources import current_table, sinks
from fieldpay.sources.tables import Tables


def bonus_rules(excluded_workers=(), base_url: str | None = None) -> BonusRules:
    """Default bonus rules with the given worker exclusions and link base."""
    if isinstance(excluded_workers, str):
        raise TypeError("excluded_workers must be a list of worker ids, not one text")
    return BonusRules(excluded_workers=tuple(excluded_workers or ()),
                      base_url=base_url or DEFAULT_BONUS_RULES.base_url)


def model_for(spark: SparkSession, tables_dir: str, excluded_workers=(), base_url: str | None = None,
              share_current: bool = False, work_dates: tuple[dt.date, dt.date] | None = None,
              current_path: str | None = None) -> BonusModel:
    """The bonus model over a folder of tables.

    ``current_path`` names a maintained current-ticket table (see
    :func:`fieldpay.plans.pipelines.merge_ticket_versions`); without it the
    current versions are derived from the raw ticket versions.
    """
    current = current_table.read_current(spark, current_path) if current_path else None
    return BonusModel(Tables.from_folder(spark, tables_dir), bonus_rules(excluded_workers, base_url),
                      current_tickets=current, share_current=share_current, work_dates=work_dates)


def daily_bonus(spark: SparkSession, tables_dir: str, excluded_workers=(), base_url: str | None = None,
                target: str | None = None, current_path: str | None = None) -> DataFrame:
    """Build the daily bonus table, replace it whole (partitioned by work_date) and return it as stored."""
    with stage_scope(spark):
        target = target or output_path(spark, "daily_bonus", tables_dir)
        table = model_for(spark, tables_dir, excluded_workers, base_url, share_current=True,
                          current_path=current_path).daily_bonus()
        sinks.replace_table(table, target, partition_by="work_date")
        return sinks.read_table(spark, target, table.schema).select(*DAILY_BONUS_COLUMNS)


def daily_bonus_backfill(spark: SparkSession, tables_dir: str, start: dt.date | str = "2025-10-01",
                         end: dt.date | str = "2025-10-15", excluded_workers=(), base_url: str | None = None,
                         target: str | None = None, current_path: str | None = None) -> DataFrame:
    """Recompute the bonus rows of work dates start..end from the whole input and replace only those partitions.

    Every ticket version is read, so late corrections count; after the newest
    version is chosen, only tickets closed from ``start`` through ``end + 1``
    (or, never closed, opened then) can reach the range, so only they are
    priced.  With a maintained current-ticket table that filter reaches the scan.
    """
    with stage_scope(spark):
        start, end = as_date(start), as_date(end)
        rows = bonus_of_dates(spark, tables_dir, start, end, excluded_workers, base_url, current_path)
        return replace_bonus_dates(rows, target or output_path(spark, "daily_bonus", tables_dir), start, end)


def bonus_of_dates(spark: SparkSession, tables_dir: str, start: dt.date, end: dt.date, excluded_workers=(),
                   base_url: str | None = None, current_path: str | None = None) -> DataFrame:
    """Bonus rows of the work dates start..end, stored as a stage."""
    return cut_lineage(model_for(spark, tables_dir, excluded_workers, base_url, share_current=True, work_dates=(start, end),
                                 current_path=current_path).daily_bonus())


def replace_bonus_dates(rows: DataFrame, target: str, start: dt.date, end: dt.date) -> DataFrame:
    """Replace the work dates start..end of a bonus table, also those without rows, and return them as stored."""
    sinks.replace_given_partitions(rows, target, "work_date", _days(start, end))
    return sinks.read_date_range(rows.sparkSession, target, "work_date", start, end, schema=rows.schema).select(*DAILY_BONUS_COLUMNS)


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def shift_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day or night class and planned minutes of every roster day."""
    return roster.shift_classes(Tables.from_folder(spark, tables_dir).shift_roster)


def clock_flags(spark: SparkSession, tables_dir: str, grace_minutes: int = 15) -> DataFrame:
    """Late login and early logout beyond the grace period, per roster day."""
    return roster.clock_flags(Tables.from_folder(spark, tables_dir).shift_roster, grace_minutes)


def service_work_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster match, shift and bonus work date of every countable current ticket."""
    return services.service_work_dates(model_for(spark, tables_dir).assigned)


def service_stage_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept, travel, on-site and total minutes of every current ticket."""
    return services.service_stage_minutes(model_for(spark, tables_dir).current)


def worker_day_counters(spark: SparkSession, tables_dir: str, excluded_workers=()) -> DataFrame:
    """Weighted service quantity and swap and recovery counters per worker-day."""
    return services.worker_day_counters(model_for(spark, tables_dir, excluded_workers).days)


def worker_day_detail(spark: SparkSession, tables_dir: str, worker_id: int | None = None, work_date: dt.date | str | None = None) -> DataFrame:
    """The tickets behind each priced worker-day and the points each one earned, for all workers and days or for one."""
    day = None if work_date is None else as_date(work_date)
    rows = services.worker_day_tickets(model_for(spark, tables_dir, work_dates=day and (day, day)).assigned)
    if worker_id is not None:
        rows = rows.filter(F.col("worker_id") == int(worker_id))
    return rows if day is None else rows.filter(F.col("work_date") == F.lit(day))


def worker_day_stage_minutes(spark: SparkSession, tables_dir: str, excluded_workers=()) -> DataFrame:
    """Stage minutes per worker-day, weighted by each vehicle group's quantity."""
    return services.worker_day_stage_minutes(model_for(spark, tables_dir, excluded_workers).days)


def day_pricing(spark: SparkSession, tables_dir: str, excluded_workers=(), base_url: str | None = None) -> DataFrame:
    """Points, goal and extra bonus, swap ratio and tiered total bonus per worker-day."""
    model = model_for(spark, tables_dir, excluded_workers, base_url)
    return pricing.day_pricing(pricing.price_days(model.days, model.rules), model.rules.base_url)


def worker_day_speeding(spark: SparkSession, tables_dir: str, excluded_workers=()) -> DataFrame:
    """Speeding and severe-speeding flags per priced worker-day."""
    return conduct.worker_day_speeding(model_for(spark, tables_dir, excluded_workers).priced)


def service_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the first ticket opened late and the last closed early, per roster day."""
    return model_for(spark, tables_dir).attendance


def branch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets, on-time share, rostered headcount and recovery share per branch and close date."""
    return model_for(spark, tables_dir).branch_metrics


def unrostered_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countable tickets without a roster day on their opening date, per worker and date."""
    return services.unrostered_services(model_for(spark, tables_dir).assigned)


def off_day_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countable tickets served on rostered days off or absences, per worker and day."""
    return services.off_day_work(model_for(spark, tables_dir).assigned)


def bonus_rule_what_if(spark: SparkSession, tables_dir: str, ladder=pricing.WHAT_IF_LADDER) -> DataFrame:
    """Every worker-day repriced under another car multiplier ladder, beside its current bonus."""
    return pricing.bonus_rule_what_if(model_for(spark, tables_dir).priced, ladder)


# ---------------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over the input tables, used by the tests.

# Elapsed whole minutes between two timestamps, truncated toward zero.
_MIN = "CAST(trunc((epoch_us({b}) - epoch_us({a})) / 60000000.0) AS BIGINT)"
# Device text read as a full date-time, else NULL.
_PARSE = (r"CASE WHEN regexp_matches({t}, '^\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?$') "
          "THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END")


def _minutes(a: str, b: str) -> str:
    return _MIN.format(a=a, b=b)


def _parse(t: str) -> str:
    return _PARSE.format(t=t)


CURRENT_TICKETS_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY updated_at DESC) AS rn FROM service_tickets)
  WHERE rn = 1
),
days AS (SELECT DISTINCT ON (worker_id, shift_date) * FROM shift_roster)"""

STAGES_CTE = f"""
stg AS (
  SELECT service_id,
    {_minutes('opened_at', 'coalesce(closed_at, CAST(CAST(opened_at AS DATE) AS TIMESTAMP))')} AS total_minutes,
    {_minutes(f"coalesce({_parse('arrived_at')}, CAST(CAST(opened_at AS DATE) AS TIMESTAMP))", 'coalesce(closed_at, CAST(CAST(opened_at AS DATE) AS TIMESTAMP))')} AS on_site_minutes,
    {_minutes(f"coalesce({_parse('dispatched_at')}, CAST(CAST(opened_at AS DATE) AS TIMESTAMP))", f"coalesce({_parse('arrived_at')}, CAST(CAST(opened_at AS DATE) AS TIMESTAMP))")} AS travel_minutes,
    {_minutes('opened_at', f"coalesce({_parse('dispatched_at')}, CAST(CAST(opened_at AS DATE) AS TIMESTAMP))")} AS accept_minutes
  FROM cur
)"""

ASSIGNED_CTE = """
asg0 AS (
  SELECT c.*, CAST(c.opened_at AS DATE) AS open_date, d.worker_id IS NOT NULL AS roster_found,
    d.branch AS roster_branch, d.worker_name AS roster_name, d.day_type, d.login_status,
    CASE WHEN d.worker_id IS NULL THEN NULL WHEN d.start_time > d.end_time THEN 'night' ELSE 'day' END AS shift,
    coalesce(c.closed_at, CAST(CAST(c.opened_at AS DATE) AS TIMESTAMP)) AS close_ts,
    CASE WHEN c.service_group = 1 THEN 1.0 WHEN c.service_group = 2 AND c.service_type = 85 THEN 0.5
         WHEN c.service_group = 2 THEN 1.0 ELSE 0.0 END::DOUBLE AS weight
  FROM cur c LEFT JOIN days d ON d.worker_id = c.worker_id AND d.shift_date = CAST(c.opened_at AS DATE)
  WHERE c.status IN (3, 4, 5) AND c.worker_id IS NOT NULL
),
asg AS (
  SELECT a.*, CASE WHEN shift = 'night' AND hour(close_ts) < 10 THEN CAST(close_ts AS DATE) - 1
                   ELSE CAST(close_ts AS DATE) END AS work_date,
         s.total_minutes, s.on_site_minutes, s.travel_minutes, s.accept_minutes
  FROM asg0 a JOIN stg s USING (service_id)
)"""

# Lower-case, then capitalise each space-separated word.
_DISPLAY = "array_to_string(list_transform(string_split(lower({n}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"

WORKER_DAYS_CTE = f"""
tk AS (
  SELECT work_date, shift, roster_branch AS branch, {_DISPLAY.format(n='roster_name')} AS worker_name, worker_id,
         vehicle, service_group, service_type, status, swap_done, recovery_event, weight,
         total_minutes, on_site_minutes, travel_minutes, accept_minutes
  FROM asg WHERE roster_found
),
pv AS (
  SELECT work_date, shift, branch, worker_name, worker_id, vehicle,
    sum(weight) AS q,
    sum(CASE WHEN service_group = 2 AND status = 3 THEN weight ELSE 0 END) AS dr,
    count(*) FILTER (WHERE swap_done = 1) AS swaps,
    count(*) FILTER (WHERE service_group = 2 AND status = 4) AS cr,
    count(*) FILTER (WHERE service_group = 1 AND recovery_event = 1) AS sr,
    count(*) FILTER (WHERE service_type IN (5, 29, 35, 36, 53)) AS ps,
    avg(total_minutes) AS m1, avg(on_site_minutes) AS m2, avg(travel_minutes) AS m3, avg(accept_minutes) AS m4
  FROM tk GROUP BY ALL
),
car AS (SELECT worker_id, work_date, bool_or(vehicle = 'car') AS any_car FROM tk GROUP BY ALL),
wd AS (
  SELECT p.work_date, p.shift, p.branch, p.worker_name, p.worker_id,
    CASE WHEN coalesce(max(c.any_car), false) THEN 'car' ELSE 'motorcycle' END AS vehicle,
    sum(q)::DOUBLE AS service_qty, sum(dr)::DOUBLE AS default_recoveries, sum(swaps)::BIGINT AS swaps,
    sum(cr)::BIGINT AS cancelled_recoveries, sum(sr)::BIGINT AS support_recoveries, sum(ps)::BIGINT AS probable_swaps,
    CASE WHEN sum(q) <> 0 THEN sum(q * m1) / sum(q) END AS total_minutes,
    CASE WHEN sum(q) <> 0 THEN sum(q * m2) / sum(q) END AS on_site_minutes,
    CASE WHEN sum(q) <> 0 THEN sum(q * m3) / sum(q) END AS travel_minutes,
    CASE WHEN sum(q) <> 0 THEN sum(q * m4) / sum(q) END AS accept_minutes
  FROM pv p JOIN car c ON c.worker_id = p.worker_id AND c.work_date = p.work_date
  GROUP BY p.work_date, p.shift, p.branch, p.worker_name, p.worker_id
)"""

PRICED_CTE = """
pr0 AS (
  SELECT *,
    CASE WHEN vehicle = 'car' THEN 6.0 ELSE 5.0 END AS goal,
    (service_qty + CASE WHEN vehicle = 'car' THEN cancelled_recoveries ELSE probable_swaps END)::DOUBLE AS points,
    swaps + support_recoveries AS num,
    service_qty - default_recoveries - cancelled_recoveries AS den
  FROM wd
),
pr1 AS (
  SELECT *,
    CASE WHEN vehicle = 'car' THEN (CASE WHEN den <> 0 THEN num / den END) ELSE 0.0 END AS ratio,
    CASE WHEN points >= goal THEN 40.0 ELSE 0.0 END::DOUBLE AS goal_bonus,
    CASE WHEN points > goal THEN (points - goal) * 15.0 ELSE 0.0 END::DOUBLE AS extra_bonus
  FROM pr0
),
pr AS (
  SELECT *,
    CASE WHEN vehicle = 'car' THEN
      CASE WHEN den <> 0 THEN sign(num) * sign(den)
        * ((400 * abs(num)::BIGINT + abs(2 * den)::BIGINT) // (2 * abs(2 * den)::BIGINT))::DOUBLE / 100.0 + 0.0 END
      ELSE 0.0 END AS swap_ratio,
    CASE WHEN vehicle = 'car' THEN (CASE WHEN ratio < 0.15 THEN 2.5 WHEN ratio < 0.30 THEN 2.0 ELSE 1.0 END)
      ELSE 1.0 END::DOUBLE AS multiplier
  FROM pr1
),
priced AS (SELECT *, (goal_bonus + extra_bonus) * multiplier AS total_bonus FROM pr)"""

SPEED_CTE = """
sp AS (
  SELECT worker_id, CAST(started_at AS DATE) AS trip_date,
    max(CASE WHEN max_speed_kmh >= 96 THEN 1 ELSE 0 END) AS s96,
    max(CASE WHEN max_speed_kmh >= 120 THEN 1 ELSE 0 END) AS s120
  FROM trip_speeds GROUP BY ALL
),
pspd AS (
  SELECT p.*,
    CASE WHEN s.s96 IS NULL THEN NULL WHEN p.vehicle = 'motorcycle' THEN 0 ELSE s.s96 END::INTEGER AS speeding,
    s.s120::INTEGER AS severe_speeding
  FROM priced p LEFT JOIN sp s ON s.worker_id = p.worker_id AND s.trip_date = p.work_date
)"""

ATTENDANCE_CTE = """
att AS (
  SELECT d.worker_id, d.shift_date, min(c.opened_at) AS first_open, max(c.closed_at) AS last_close,
    coalesce((min(c.opened_at) > CAST(d.shift_date AS TIMESTAMP) + to_seconds(any_value(d.start_time)))::INTEGER, 0) AS arrived_late,
    coalesce((max(c.closed_at) < CAST(d.shift_date AS TIMESTAMP) + to_seconds(any_value(d.end_time)))::INTEGER, 0) AS left_early
  FROM days d JOIN cur c ON c.worker_id = d.worker_id AND CAST(c.closed_at AS DATE) = d.shift_date
  WHERE c.closed_at IS NOT NULL
  GROUP BY d.worker_id, d.shift_date
)"""

BRANCH_METRICS_CTE = f"""
bm0 AS (
  SELECT branch, CAST(closed_at AS DATE) AS close_date, count(*) AS total_services,
    count(*) FILTER (WHERE {_minutes('opened_at', 'closed_at')} < 90) AS under_90,
    count(*) FILTER (WHERE service_group = 2 AND status = 3) AS rec
  FROM cur WHERE closed_at IS NOT NULL GROUP BY ALL
),
hc AS (SELECT branch, shift_date, count(DISTINCT worker_id) AS headcount FROM shift_roster GROUP BY ALL),
bm AS (
  SELECT b.branch, b.close_date, b.total_services::BIGINT AS total_services, b.under_90::BIGINT AS under_90,
    b.under_90 / b.total_services AS on_time_share, coalesce(h.headcount, 0)::BIGINT AS headcount,
    b.rec / b.total_services AS recovery_share
  FROM bm0 b LEFT JOIN hc h ON h.branch = b.branch AND h.shift_date = b.close_date
)"""

_BASE = ",".join([CURRENT_TICKETS_CTE, STAGES_CTE, ASSIGNED_CTE])
_DAYS = ",".join([_BASE, WORKER_DAYS_CTE])
_PRICED = ",".join([_DAYS, PRICED_CTE, SPEED_CTE])
_DEEPLINK = ("'https://bonus.example.com/?type=' || vehicle || '&secao=1&data=' || strftime(work_date, '%Y-%m-%d')"
             " || '&usuario=' || CAST(worker_id AS VARCHAR)")

SHIFT_CLASSES_SQL = """
SELECT worker_id, shift_date, branch, worker_name, day_type,
  CASE WHEN start_time > end_time THEN 'night' ELSE 'day' END AS shift,
  CAST(trunc((end_time - start_time + CASE WHEN start_time > end_time THEN 86400 ELSE 0 END) / 60.0) AS INTEGER) AS shift_minutes
FROM (SELECT DISTINCT ON (worker_id, shift_date) * FROM shift_roster)
"""

CLOCK_FLAGS_SQL = """
SELECT worker_id, shift_date,
  coalesce((trunc((login_time - start_time) / 60.0) > 15)::INTEGER, 0) AS late_login,
  coalesce((trunc((end_time - logout_time) / 60.0) > 15)::INTEGER, 0) AS early_logout
FROM (SELECT DISTINCT ON (worker_id, shift_date) * FROM shift_roster)
"""

SERVICE_WORK_DATES_SQL = f"WITH {_BASE} SELECT service_id, worker_id, roster_found, shift, close_ts, work_date FROM asg"

SERVICE_STAGE_MINUTES_SQL = f"WITH {CURRENT_TICKETS_CTE}, {STAGES_CTE} SELECT * FROM stg"

WORKER_DAY_COUNTERS_SQL = f"""WITH {_DAYS}
SELECT work_date, shift, branch, worker_name, worker_id, vehicle, service_qty, default_recoveries, swaps,
  cancelled_recoveries, support_recoveries, probable_swaps FROM wd"""

WORKER_DAY_STAGE_MINUTES_SQL = f"""WITH {_DAYS}
SELECT work_date, shift, branch, worker_name, worker_id, total_minutes, on_site_minutes, travel_minutes,
  accept_minutes FROM wd"""

DAY_PRICING_SQL = f"""WITH {_DAYS}, {PRICED_CTE}
SELECT work_date, shift, branch, worker_name, worker_id, vehicle, points, goal_bonus, extra_bonus, swap_ratio,
  total_bonus, {_DEEPLINK} AS deeplink FROM priced"""

WORKER_DAY_SPEEDING_SQL = f"""WITH {_PRICED}
SELECT work_date, shift, branch, worker_name, worker_id, vehicle, speeding, severe_speeding FROM pspd"""

SERVICE_ATTENDANCE_SQL = f"WITH {CURRENT_TICKETS_CTE}, {ATTENDANCE_CTE} SELECT * FROM att"

BRANCH_METRICS_SQL = f"""WITH {CURRENT_TICKETS_CTE}, {BRANCH_METRICS_CTE}
SELECT branch, close_date, total_services, under_90, on_time_share, headcount, recovery_share FROM bm"""

DAILY_BONUS_SQL = f"""WITH {_PRICED}, {ATTENDANCE_CTE}, {BRANCH_METRICS_CTE}
SELECT p.work_date, p.shift, p.vehicle, p.worker_id, p.branch, p.worker_name, p.speeding, p.severe_speeding,
  p.service_qty, p.swaps, p.default_recoveries, p.cancelled_recoveries, p.support_recoveries, p.probable_swaps,
  p.points, p.goal_bonus, p.extra_bonus, p.swap_ratio, p.total_bonus, p.total_minutes, p.on_site_minutes,
  p.travel_minutes, p.accept_minutes, a.arrived_late, a.left_early, m.headcount, m.on_time_share,
  m.recovery_share, {_DEEPLINK.replace('vehicle', 'p.vehicle').replace('work_date', 'p.work_date').replace('worker_id', 'p.worker_id')} AS deeplink
FROM pspd p
LEFT JOIN att a ON a.worker_id = p.worker_id AND a.shift_date = p.work_date
LEFT JOIN bm m ON m.branch = p.branch AND m.close_date = p.work_date"""

UNROSTERED_SERVICES_SQL = f"""WITH {_BASE}
SELECT worker_id, open_date, count(*) AS tickets, sum(weight) AS weight_sum, min(opened_at) AS first_open,
  max(opened_at) AS last_open
FROM asg WHERE NOT roster_found GROUP BY ALL"""

OFF_DAY_WORK_SQL = f"""WITH {_BASE}
SELECT worker_id, open_date AS shift_date,
  CASE WHEN bool_or(coalesce(login_status = 'absent', false)) THEN 'absent' ELSE 'off' END AS kind,
  count(*) AS tickets, sum(weight) AS weight_sum
FROM asg WHERE roster_found AND (day_type = 'off' OR login_status = 'absent') GROUP BY ALL"""

BONUS_RULE_WHAT_IF_SQL = f"""WITH {_DAYS}, {PRICED_CTE}
SELECT work_date, shift, branch, worker_name, worker_id, total_bonus,
  (goal_bonus + extra_bonus) * m AS what_if_bonus, (goal_bonus + extra_bonus) * m - total_bonus AS delta
FROM (SELECT *, CASE WHEN vehicle = 'car' THEN
        CASE WHEN ratio < 0.15 THEN 2.5 WHEN ratio < 0.20 THEN 2.0 WHEN ratio < 0.30 THEN 2.0
             WHEN ratio < 0.40 THEN 1.5 ELSE 1.0 END ELSE 1.0 END AS m FROM priced)"""

DAILY_BONUS_BACKFILL_SQL = (f"SELECT * FROM ({DAILY_BONUS_SQL}) "
                            "WHERE work_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-15'")

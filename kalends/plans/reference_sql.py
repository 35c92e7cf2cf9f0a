"""DuckDB SQL stating the expected result of queries, used to test the Spark jobs.

Each constant is one query over the input tables registered as views under
their table names.  The SQL is written independently of the Spark code: holiday
rules are a ``VALUES`` table matched to a list of days by each kind's
predicate, so an error in one formulation shows up as a difference.
"""

from __future__ import annotations

# The fifteen default holiday rules: priority, name, kind, month, day, weekday (1 = Sunday), n,
# window from, window to, first year, year step, closes business, company holiday.
_RULES = """rules(priority, holiday_name, kind, m, k, w, n, lo, hi, first_year, step, closes, company) AS (VALUES
  (1, 'New Year''s Day', 'observed', 1, 1, NULL, NULL, NULL, NULL, NULL, NULL, true, true),
  (2, 'Martin Luther King, Jr. Day', 'nth', 1, NULL, 2, 3, NULL, NULL, 1983, NULL, true, false),
  (3, 'President''s Day', 'nth', 2, NULL, 2, 3, NULL, NULL, NULL, NULL, true, false),
  (4, 'Valentine''s Day', 'fixed', 2, 14, NULL, NULL, NULL, NULL, NULL, NULL, false, false),
  (5, 'Saint Patrick''s Day', 'fixed', 3, 17, NULL, NULL, NULL, NULL, NULL, NULL, false, false),
  (6, 'Mother''s Day', 'nth', 5, NULL, 1, 2, NULL, NULL, NULL, NULL, false, false),
  (7, 'Memorial Day', 'last', 5, NULL, 2, NULL, NULL, NULL, NULL, NULL, true, true),
  (8, 'Independence Day (USA)', 'observed', 7, 4, NULL, NULL, NULL, NULL, NULL, NULL, true, true),
  (9, 'Labor Day', 'nth', 9, NULL, 2, 1, NULL, NULL, NULL, NULL, true, true),
  (10, 'Columbus Day', 'nth', 10, NULL, 2, 2, NULL, NULL, NULL, NULL, true, false),
  (11, 'Halloween', 'fixed', 10, 31, NULL, NULL, NULL, NULL, NULL, NULL, false, false),
  (12, 'Veteran''s Day', 'observed', 11, 11, NULL, NULL, NULL, NULL, NULL, NULL, true, false),
  (13, 'Thanksgiving', 'nth', 11, NULL, 5, 4, NULL, NULL, NULL, NULL, true, true),
  (14, 'Election Day (USA)', 'window', 11, NULL, 3, NULL, 2, 8, NULL, 2, false, false),
  (15, 'Christmas', 'observed', 12, 25, NULL, NULL, NULL, NULL, NULL, NULL, true, true)
)"""


def _hits(days: str, last_same_day: int = 5) -> str:
    """Rows (d, rule columns) for each day of ``days`` (a relation with column d) and matching rule."""
    return f"""hits AS (
  SELECT x.d, r.* FROM {days} x JOIN rules r ON
    (r.first_year IS NULL OR year(x.d) >= r.first_year) AND (r.step IS NULL OR year(x.d) % r.step = 0) AND
    CASE r.kind
      WHEN 'fixed' THEN month(x.d) = r.m AND day(x.d) = r.k
      WHEN 'observed' THEN
        (dayofweek(x.d) + 1 BETWEEN 2 AND {last_same_day} AND month(x.d) = r.m AND day(x.d) = r.k)
        OR (dayofweek(x.d) + 1 = 6 AND month(x.d + 1) = r.m AND day(x.d + 1) = r.k)
        OR (dayofweek(x.d) + 1 = 2 AND month(x.d - 1) = r.m AND day(x.d - 1) = r.k)
      WHEN 'nth' THEN month(x.d) = r.m AND dayofweek(x.d) + 1 = r.w AND (day(x.d) + 6) // 7 = r.n
      WHEN 'last' THEN month(x.d) = r.m AND dayofweek(x.d) + 1 = r.w AND day(x.d) + 7 > day(last_day(x.d))
      WHEN 'window' THEN month(x.d) = r.m AND dayofweek(x.d) + 1 = r.w AND day(x.d) BETWEEN r.lo AND r.hi
    END
)"""


def _flags(days: str, last_same_day: int = 5) -> str:
    """CTEs ending in ``flags(d, is_weekday, is_business_day, is_holiday, is_company_holiday, holiday_name)``."""
    return f"""{_RULES},
{_hits(days, last_same_day)},
agg AS (
  SELECT d, max_by(holiday_name, priority) AS holiday_name, bool_or(closes) AS closes, bool_or(company) AS company
  FROM hits GROUP BY d
),
flags AS (
  SELECT x.d,
    dayofweek(x.d) + 1 BETWEEN 2 AND 6 AS is_weekday,
    (dayofweek(x.d) + 1 BETWEEN 2 AND 6) AND NOT coalesce(a.closes, false) AS is_business_day,
    CASE WHEN a.d IS NOT NULL THEN true END AS is_holiday,
    CASE WHEN a.company THEN true END AS is_company_holiday,
    a.holiday_name
  FROM {days} x LEFT JOIN agg a ON a.d = x.d
)"""


def _range_days(start: str, end: str = "2100-12-31") -> str:
    return (
        "days AS (SELECT CAST(range AS DATE) AS d "
        f"FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY))"
    )


def _season(d: str, start: str = "2000-01-01") -> str:
    """True inside a season that exists in a calendar starting at ``start``, else NULL."""
    y = f"year({d} - 1)"
    nov1 = f"make_date({y}, 11, 1)"
    thanksgiving = f"({nov1} + CAST(((5 - (dayofweek({nov1}) + 1) + 7) % 7) + 21 AS INTEGER))"
    return f"CASE WHEN {d} >= {thanksgiving} AND make_date({y}, 1, 1) >= DATE '{start}' THEN true END"


def _calendar(start: str = "2000-01-01") -> str:
    """CTEs ending in ``cal``: the default calendar's keys, parts and flags from ``start`` to 2100."""
    return f"""WITH {_range_days(start)},
{_flags("days")},
cal AS (
  SELECT f.d AS cal_date, CAST(f.d - DATE '1899-12-30' AS INTEGER) AS date_key, year(f.d) AS cal_year,
    quarter(f.d) AS cal_quarter, month(f.d) AS cal_month, dayname(f.d) AS day_name, f.is_weekday,
    f.is_business_day, f.is_holiday, f.is_company_holiday, f.holiday_name, {_season("f.d", start)} AS is_holiday_season,
    (year(f.d) % 4 = 0 AND year(f.d) % 100 <> 0) OR year(f.d) % 400 = 0 AS is_leap_year
  FROM flags f
)"""


def _holiday_kind(kinds: str, last_same_day: int = 5) -> str:
    return f"""WITH {_range_days("2000-01-01")},
{_RULES},
{_hits("days", last_same_day)}
SELECT d AS cal_date, holiday_name, closes AS closes_business, company AS is_company_holiday, priority
FROM hits WHERE kind IN ({kinds})"""


REVENUE_BY_DAY_TYPE = f"""{_calendar("1995-01-01")}
SELECT c.cal_year, c.is_business_day, c.holiday_name, count(*) AS orders, sum(o.o_totalprice) AS revenue
FROM orders o LEFT JOIN cal c ON c.cal_date = CAST(o.o_orderdate AS DATE)
GROUP BY ALL"""

LINEITEM_REVENUE_BY_QUARTER_DAY_TYPE = f"""{_calendar("1995-01-01")}
SELECT c.cal_year, c.cal_quarter, c.is_business_day, count(*) AS lines, sum(l.l_quantity) AS quantity,
  sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue
FROM lineitem l LEFT JOIN cal c ON c.cal_date = CAST(l.l_shipdate AS DATE)
GROUP BY ALL"""

EVENTS_BY_CALENDAR_DAY = f"""{_calendar()}
SELECT CAST(e.ts AS DATE) AS cal_date, c.day_name, c.is_business_day, c.holiday_name, count(*) AS events,
  sum(e.value) AS total_value
FROM events e LEFT JOIN cal c ON c.cal_date = CAST(e.ts AS DATE)
WHERE e.ts IS NOT NULL
GROUP BY ALL"""

CALENDAR_YEAR_SUMMARY = f"""{_calendar()}
SELECT cal_year, count(*) AS days, count(*) FILTER (WHERE is_weekday) AS weekdays,
  count(*) FILTER (WHERE is_business_day) AS business_days, count(*) FILTER (WHERE is_holiday) AS holidays,
  count(*) FILTER (WHERE is_company_holiday) AS company_holidays,
  count(*) FILTER (WHERE is_holiday_season) AS season_days, bool_or(is_leap_year) AS is_leap_year
FROM cal GROUP BY cal_year"""

BUSINESS_DAYS_PER_MONTH = f"""{_calendar()}
SELECT cal_year, cal_month, count(*) FILTER (WHERE is_weekday) AS weekdays,
  count(*) FILTER (WHERE is_business_day) AS business_days,
  min(cal_date) FILTER (WHERE is_business_day) AS first_business_day,
  max(cal_date) FILTER (WHERE is_business_day) AS last_business_day
FROM cal GROUP BY cal_year, cal_month"""

BUSINESS_DAY_OF_MONTH = f"""{_calendar()}
SELECT cal_date,
  CAST(row_number() OVER (PARTITION BY cal_year, cal_month ORDER BY cal_date) AS INTEGER) AS business_day_number,
  CAST(row_number() OVER (PARTITION BY cal_year, cal_month ORDER BY cal_date DESC) - 1 AS INTEGER)
    AS business_days_to_month_end
FROM cal WHERE is_business_day"""

HOLIDAY_CALENDAR = f"""{_calendar()}, closing AS (SELECT d, bool_or(closes) AS closes FROM hits GROUP BY d)
SELECT c.cal_date, c.holiday_name, coalesce(c.is_company_holiday, false) AS is_company_holiday,
  h.closes AS closes_business, c.day_name
FROM cal c JOIN closing h ON h.d = c.cal_date WHERE c.is_holiday"""

HOLIDAY_DAYS_PER_RULE = f"""WITH {_range_days("2000-01-01")},
{_RULES},
{_hits("days")}
SELECT priority, holiday_name, count(*) AS days FROM hits GROUP BY priority, holiday_name"""

FIXED_DATE_HOLIDAYS = _holiday_kind("'fixed'")
OBSERVED_HOLIDAYS = _holiday_kind("'observed'")
OBSERVED_HOLIDAYS_CORRECTED = _holiday_kind("'observed'", last_same_day=6)
NTH_WEEKDAY_HOLIDAYS = _holiday_kind("'nth'")
LAST_WEEKDAY_HOLIDAYS = _holiday_kind("'last'")
WEEKDAY_WINDOW_HOLIDAYS = _holiday_kind("'window'")

_LEDGER_DAYS = "ledger_days AS (SELECT DISTINCT posting_date AS d FROM ledger_entries WHERE posting_date IS NOT NULL)"

WITH_HOLIDAYS = f"""WITH {_LEDGER_DAYS},
{_flags("ledger_days")}
SELECT l.entry_id, l.posting_date, f.is_weekday, f.is_business_day, f.is_holiday, f.is_company_holiday, f.holiday_name
FROM ledger_entries l LEFT JOIN flags f ON f.d = l.posting_date"""

WITH_HOLIDAYS_CORRECTED = f"""WITH {_LEDGER_DAYS},
{_flags("ledger_days", last_same_day=6)}
SELECT l.entry_id, l.posting_date, f.is_weekday, f.is_business_day, f.is_holiday, f.is_company_holiday, f.holiday_name
FROM ledger_entries l LEFT JOIN flags f ON f.d = l.posting_date"""

_DISTINCT_DATABLE = """entries AS (
  SELECT DISTINCT ON (entry_id) * FROM ledger_entries
  WHERE posting_date BETWEEN DATE '2000-01-01' AND DATE '2100-12-31'
)"""

OFF_DAY_POSTINGS = f"""WITH {_LEDGER_DAYS},
{_flags("ledger_days")},
{_DISTINCT_DATABLE}
SELECT e.entry_id, e.account_id, e.posting_date, dayname(e.posting_date) AS day_name, f.holiday_name, e.amount
FROM entries e JOIN flags f ON f.d = e.posting_date WHERE NOT f.is_business_day"""

LEDGER_BY_FISCAL_PERIOD = f"""WITH {_DISTINCT_DATABLE}
SELECT 'FY ' || year(posting_date) AS fiscal_year_label, quarter(posting_date) AS fiscal_quarter,
  upper(trim(currency, ' \t\n\r')) AS currency, source_system, count(*) AS entries, sum(amount) AS total_amount
FROM entries GROUP BY ALL"""

HOLIDAY_SEASON_TOTALS = f"""WITH {_range_days("2000-01-01")},
{_DISTINCT_DATABLE},
season_days AS (
  SELECT year(d) AS cal_year, coalesce({_season("d")}, false) AS in_season, count(*) AS days
  FROM days GROUP BY ALL
)
SELECT year(e.posting_date) AS cal_year, coalesce({_season("e.posting_date")}, false) AS in_season,
  count(*) AS entries, sum(e.amount) AS total_amount, any_value(s.days) AS days
FROM entries e LEFT JOIN season_days s
  ON s.cal_year = year(e.posting_date) AND s.in_season = coalesce({_season("e.posting_date")}, false)
GROUP BY ALL"""

WITH_HOLIDAY_SEASON = f"""SELECT entry_id, posting_date, {_season("posting_date")} AS is_holiday_season,
  CAST(NULL AS VARCHAR) AS holiday_season_name
FROM ledger_entries"""

WITH_DATE_KEYS = """SELECT entry_id, posting_date, CAST(posting_date - DATE '1899-12-30' AS INTEGER) AS date_key,
  posting_date AS cal_date, CAST(posting_date AS TIMESTAMP) AS date_ts,
  CAST(year(posting_date) * 10000 + month(posting_date) * 100 + day(posting_date) AS INTEGER) AS date_number
FROM ledger_entries"""

WITH_DATE_PARTS = """SELECT entry_id, posting_date, CAST(year(posting_date) AS INTEGER) AS cal_year,
  CAST(quarter(posting_date) AS INTEGER) AS cal_quarter, CAST(month(posting_date) AS INTEGER) AS cal_month,
  CAST(day(posting_date) AS INTEGER) AS day_of_month, CAST(dayofweek(posting_date) + 1 AS INTEGER) AS day_of_week
FROM ledger_entries"""

WITH_PERIOD_LENGTHS = """SELECT entry_id, posting_date, CAST(day(last_day(posting_date)) AS INTEGER) AS days_in_month,
  (year(posting_date) % 4 = 0 AND year(posting_date) % 100 <> 0) OR year(posting_date) % 400 = 0 AS is_leap_year
FROM ledger_entries"""

VALIDATE_CALENDAR_REQUESTS = """WITH r AS (
  SELECT *, nullif(upper(replace(trim(calendar_code, ' \t\n\r'), '_', '-')), '') AS code FROM calendar_requests
), reasons AS (
  SELECT request_id, code, CASE
    WHEN start_date IS NULL THEN 'missing_start' WHEN end_date IS NULL THEN 'missing_end'
    WHEN start_date > end_date THEN 'start_after_end' WHEN as_of IS NULL THEN 'missing_as_of'
    WHEN code IS NULL THEN 'missing_code' END AS reason
  FROM r
)
SELECT request_id, code AS calendar_code_norm, reason IS NULL AS is_valid, reason FROM reasons"""

HOLIDAY_RULE_VERSIONS = """WITH v AS (SELECT DISTINCT ON (rule_id, version) * FROM holiday_rules)
SELECT rule_id, version, changed_at AS valid_from,
  lead(changed_at) OVER (PARTITION BY rule_id ORDER BY version) AS valid_to,
  version = max(version) OVER (PARTITION BY rule_id) AND NOT coalesce(is_deleted, false) AS is_current, is_deleted
FROM v"""

CURRENT_HOLIDAY_RULES = """WITH latest AS (
  SELECT DISTINCT ON (rule_id) * FROM holiday_rules ORDER BY rule_id, version DESC
)
SELECT rule_id, version, calendar_code, holiday_name, kind, rule_month, rule_day, rule_weekday, rule_nth, day_from,
  day_to, first_year, year_step, closes_business, is_company_holiday, priority, changed_at
FROM latest WHERE NOT coalesce(is_deleted, false)"""

CLOSURE_DAYS = """WITH p AS (
  SELECT nullif(upper(replace(trim(calendar_code, ' \t\n\r'), '_', '-')), '') AS calendar_code, start_date,
    coalesce(end_date, DATE '2026-12-31') AS end_date, coalesce(closes_business, false) AS closes
  FROM closure_periods
), d AS (
  SELECT calendar_code, CAST(unnest(range(start_date, end_date + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS cal_date,
    closes
  FROM p WHERE start_date <= end_date
)
SELECT calendar_code, cal_date, count(*) AS periods, bool_or(closes) AS closes_business FROM d GROUP BY ALL"""

LATEST_DAILY_BALANCES = f"""WITH {_RULES},
b AS (
  SELECT DISTINCT ON (account_id, date_key) account_id, date_key, balance, currency, snapshot_at
  FROM daily_balances WHERE date_key BETWEEN 36526 AND 73415
  ORDER BY account_id, date_key, snapshot_at DESC, balance DESC
),
bdays AS (SELECT DISTINCT DATE '1899-12-30' + date_key AS d FROM b),
{_hits("bdays")},
closing AS (SELECT d, bool_or(closes) AS closes FROM hits GROUP BY d)
SELECT b.account_id, b.date_key, DATE '1899-12-30' + b.date_key AS cal_date,
  (dayofweek(DATE '1899-12-30' + b.date_key) + 1 BETWEEN 2 AND 6) AND NOT coalesce(c.closes, false) AS is_business_day,
  b.balance, b.currency, b.snapshot_at
FROM b LEFT JOIN closing c ON c.d = DATE '1899-12-30' + b.date_key"""

STREAM_DEDUP_EVENTS = """SELECT DISTINCT ON (event_id) event_id, device_id, site_code, event_ts, event_kind, reading,
  received_ts AS first_received_ts, count(*) OVER (PARTITION BY event_id) AS deliveries
FROM activity_stream ORDER BY event_id, received_ts"""

STREAM_LEDGER_DAILY_TOTALS = f"""WITH e AS (SELECT DISTINCT ON (entry_id) * FROM ledger_entries WHERE posting_date IS NOT NULL),
ledger_days AS (SELECT DISTINCT posting_date AS d FROM e),
{_flags("ledger_days")}
SELECT e.posting_date,
  CASE WHEN e.posting_date BETWEEN DATE '2000-01-01' AND DATE '2100-12-31' THEN any_value(f.is_business_day) END
    AS is_business_day,
  count(*) AS entries, sum(e.amount) AS total_amount
FROM e JOIN flags f ON f.d = e.posting_date GROUP BY e.posting_date"""

TOP_DEVICES_OFF_DAYS = f"""WITH ev AS (SELECT DISTINCT ON (event_id) event_id, device_id, CAST(event_ts AS DATE) AS d FROM activity_stream),
event_days AS (SELECT DISTINCT d FROM ev WHERE d BETWEEN DATE '2000-01-01' AND DATE '2100-12-31'),
{_flags("event_days")},
counts AS (
  SELECT ev.device_id, count(*) AS off_day_events FROM ev JOIN flags f ON f.d = ev.d
  WHERE NOT f.is_business_day GROUP BY ev.device_id
)
SELECT CAST(row_number() OVER (ORDER BY off_day_events DESC, device_id) AS INTEGER) AS rank, device_id, off_day_events
FROM counts ORDER BY off_day_events DESC, device_id LIMIT 10"""

_FIRST_DELIVERY = """first AS (
  SELECT DISTINCT ON (event_id) event_id, device_id, site_code, event_ts, event_kind, reading,
    received_ts AS first_received_ts
  FROM activity_stream ORDER BY event_id, received_ts
)"""


def _event_days(where: str = "") -> str:
    return f"""event_days AS (
  SELECT DISTINCT CAST(event_ts AS DATE) AS d FROM first
  WHERE CAST(event_ts AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2100-12-31' {where}
)"""


_SITE = "upper(replace(trim(site_code, ' \t\n\r'), '_', '-'))"

STREAM_SITE_DAILY_ACTIVITY = f"""WITH {_FIRST_DELIVERY},
{_event_days()},
{_flags("event_days")}
SELECT {_SITE} AS site_norm, CAST(e.event_ts AS DATE) AS event_date, lower(e.event_kind) AS kind_norm,
  count(*) AS events, avg(CASE WHEN NOT isnan(e.reading) THEN e.reading END) AS avg_reading,
  any_value(f.is_business_day) AS is_business_day
FROM first e LEFT JOIN flags f ON f.d = CAST(e.event_ts AS DATE)
GROUP BY ALL"""

STREAM_LATE_EVENTS = f"""WITH {_FIRST_DELIVERY},
{_event_days()},
{_flags("event_days")}
SELECT e.event_id, e.device_id, e.event_ts,
  CAST(floor(epoch_us(e.first_received_ts - e.event_ts) / 1000000) AS BIGINT) AS delay_seconds,
  f.is_business_day
FROM first e LEFT JOIN flags f ON f.d = CAST(e.event_ts AS DATE)
WHERE epoch_us(e.first_received_ts - e.event_ts) > 3600000000"""

OFF_DAY_BADGE_INS = f"""WITH {_FIRST_DELIVERY},
{_event_days()},
{_flags("event_days")}
SELECT {_SITE} AS site_norm, CAST(e.event_ts AS DATE) AS event_date, any_value(f.holiday_name) AS holiday_name,
  count(*) AS badge_ins, count(DISTINCT e.device_id) AS distinct_devices
FROM first e JOIN flags f ON f.d = CAST(e.event_ts AS DATE)
WHERE lower(e.event_kind) = 'badge_in' AND NOT f.is_business_day
GROUP BY ALL"""

# Query name -> reference SQL.
BY_QUERY = {
    "revenue_by_day_type": REVENUE_BY_DAY_TYPE,
    "lineitem_revenue_by_quarter_day_type": LINEITEM_REVENUE_BY_QUARTER_DAY_TYPE,
    "events_by_calendar_day": EVENTS_BY_CALENDAR_DAY,
    "calendar_year_summary": CALENDAR_YEAR_SUMMARY,
    "business_days_per_month": BUSINESS_DAYS_PER_MONTH,
    "business_day_of_month": BUSINESS_DAY_OF_MONTH,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "holiday_days_per_rule": HOLIDAY_DAYS_PER_RULE,
    "fixed_date_holidays": FIXED_DATE_HOLIDAYS,
    "observed_holidays": OBSERVED_HOLIDAYS,
    "observed_holidays_corrected": OBSERVED_HOLIDAYS_CORRECTED,
    "nth_weekday_holidays": NTH_WEEKDAY_HOLIDAYS,
    "last_weekday_holidays": LAST_WEEKDAY_HOLIDAYS,
    "weekday_window_holidays": WEEKDAY_WINDOW_HOLIDAYS,
    "with_holidays": WITH_HOLIDAYS,
    "with_holidays_corrected": WITH_HOLIDAYS_CORRECTED,
    "off_day_postings": OFF_DAY_POSTINGS,
    "ledger_by_fiscal_period": LEDGER_BY_FISCAL_PERIOD,
    "holiday_season_totals": HOLIDAY_SEASON_TOTALS,
    "with_holiday_season": WITH_HOLIDAY_SEASON,
    "with_date_keys": WITH_DATE_KEYS,
    "with_date_parts": WITH_DATE_PARTS,
    "with_period_lengths": WITH_PERIOD_LENGTHS,
    "validate_calendar_requests": VALIDATE_CALENDAR_REQUESTS,
    "holiday_rule_versions": HOLIDAY_RULE_VERSIONS,
    "current_holiday_rules": CURRENT_HOLIDAY_RULES,
    "closure_days": CLOSURE_DAYS,
    "latest_daily_balances": LATEST_DAILY_BALANCES,
    "stream_dedup_events": STREAM_DEDUP_EVENTS,
    "stream_ledger_daily_totals": STREAM_LEDGER_DAILY_TOTALS,
    "top_devices_off_days": TOP_DEVICES_OFF_DAYS,
    "stream_site_daily_activity": STREAM_SITE_DAILY_ACTIVITY,
    "stream_late_events": STREAM_LATE_EVENTS,
    "off_day_badge_ins": OFF_DAY_BADGE_INS,
}

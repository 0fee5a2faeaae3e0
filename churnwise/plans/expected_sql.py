"""Expected-result SQL (DuckDB dialect) stating what the table jobs return.

Each constant is one query over the input tables registered as views under
their own names (``activity_lines``, ``user_profiles``, ``age_bands``,
``region_codes``, ``greeting_requests``). The tests run them with DuckDB and
compare their rows with the Spark jobs of :mod:`churnwise.plans.runs`. They
are written independently of the Spark code: the time is parsed with
``strptime``, history is a ``FILTER`` and the gap check uses ``lag``.
"""

from __future__ import annotations

PERIOD_DAYS = 21

# Parsed lines, the anchor/cutoff pair, and the history flag (P = 21 days).
_LINES = r"""
lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(transaction_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(transaction_time, '%m/%d/%Y %H:%M') END AS ts
  FROM activity_lines
)"""


def _flagged(period: int) -> str:
    return (
        _LINES
        + f""",
bounds AS (SELECT max(ts) AS anchor, CAST(max(ts) AS DATE) - {period} AS cutoff FROM lines),
flagged AS (
  SELECT l.*, COALESCE(CAST(l.ts AS DATE) <= b.cutoff, false) AS h, b.anchor, b.cutoff
  FROM lines l CROSS JOIN bounds b
)"""
    )


def _aggregates(period: int) -> str:
    return (
        _flagged(period)
        + f""",
agg AS (
  SELECT user_id,
    count(*) FILTER (WHERE h) AS history_rows,
    count(transaction_id) AS overall_rows,
    CAST(sum(CASE WHEN h THEN quantity ELSE 0 END) AS BIGINT) AS total_quantity,
    CAST(sum(CASE WHEN h THEN value ELSE 0 END) AS DOUBLE) AS total_value,
    stddev_samp(quantity) FILTER (WHERE h) AS stddev_quantity,
    stddev_samp(value) FILTER (WHERE h) AS stddev_value,
    CASE WHEN count(*) FILTER (WHERE h) >= 2 THEN
      date_diff('day', CAST(min(ts) FILTER (WHERE h) AS DATE), CAST(max(ts) FILTER (WHERE h) AS DATE))::DOUBLE
      / (count(*) FILTER (WHERE h) - 1) END AS avg_gap_days,
    max(ts) FILTER (WHERE h) AS last_history_time,
    CAST(date_diff('day', CAST(max(ts) FILTER (WHERE h) AS DATE), CAST(any_value(anchor) AS DATE)) - {period} AS INTEGER) AS recency,
    count(DISTINCT transaction_id) FILTER (WHERE h) AS unique_transactions,
    count(DISTINCT item_id) FILTER (WHERE h) AS unique_items,
    count(DISTINCT location) FILTER (WHERE h) AS unique_locations,
    count(DISTINCT product_category) FILTER (WHERE h) AS unique_categories
  FROM flagged WHERE user_id IS NOT NULL GROUP BY user_id
)"""
    )


def _features(period: int, threshold: int) -> str:
    return (
        _aggregates(period)
        + f""",
features AS (
  SELECT a.user_id, a.total_quantity, a.total_value, a.stddev_quantity, a.stddev_value,
    a.avg_gap_days, a.recency, a.unique_transactions, a.unique_items, a.unique_locations,
    a.unique_categories,
    a.total_quantity::DOUBLE / (a.unique_transactions + 1) AS quantity_per_transaction,
    a.total_quantity::DOUBLE / (a.unique_items + 1) AS quantity_per_item,
    a.total_quantity::DOUBLE / (a.unique_locations + 1) AS quantity_per_location,
    a.total_quantity::DOUBLE / (a.unique_categories + 1) AS quantity_per_category,
    a.total_value / (a.unique_transactions + 1) AS value_per_transaction,
    a.total_value / (a.unique_items + 1) AS value_per_item,
    a.total_value / (a.unique_locations + 1) AS value_per_location,
    a.total_value / (a.unique_categories + 1) AS value_per_category,
    p.age, p.address, p.gender, p.user_type,
    CAST(CASE WHEN a.history_rows > 0 AND a.overall_rows - a.history_rows <= {threshold} THEN 1 ELSE 0 END AS INTEGER) AS churn,
    a.history_rows, a.overall_rows
  FROM agg a JOIN user_profiles p ON p.user_id = a.user_id
)"""
    )


_FEATURE_LIST = """user_id, total_quantity, total_value, stddev_quantity, stddev_value, avg_gap_days,
  recency, unique_transactions, unique_items, unique_locations, unique_categories,
  quantity_per_transaction, quantity_per_item, quantity_per_location, quantity_per_category,
  value_per_transaction, value_per_item, value_per_location, value_per_category,
  age, address, gender, user_type, churn, history_rows, overall_rows"""

PARSE_TRANSACTION_TIME_SQL = (
    "WITH" + _LINES + "\nSELECT row_num, transaction_time AS time_text, ts AS transaction_time FROM lines"
)

NORMALIZE_ACTIVITIES_SQL = (
    "WITH"
    + _LINES
    + """
SELECT transaction_id, ts AS transaction_time, user_id, item_id, quantity, value, location, product_category
FROM lines"""
)

CALENDAR_PARTITION_KEYS_SQL = (
    "WITH"
    + _LINES
    + """
SELECT row_num, ts AS transaction_time, CAST(year(ts) AS VARCHAR) AS year,
  CAST(month(ts) AS VARCHAR) AS month, CAST(day(ts) AS VARCHAR) AS day
FROM lines"""
)

FIRST_ACTIVITY_SQL = (
    "WITH"
    + _LINES
    + """
SELECT user_id, min(ts) AS first_time, CAST(min(ts) AS DATE) - 1 AS registration_date
FROM lines WHERE user_id IS NOT NULL GROUP BY user_id"""
)

ANCHOR_TIME_SQL = (
    "WITH" + _flagged(PERIOD_DAYS) + "\nSELECT max(ts) AS anchor, CAST(max(ts) AS DATE) - 21 AS cutoff_date FROM lines"
)

FLAG_HISTORY_SQL = (
    "WITH"
    + _flagged(PERIOD_DAYS)
    + "\nSELECT row_num, user_id, ts AS transaction_time, CAST(h AS INTEGER) AS history FROM flagged"
)

GAP_DAYS_SQL = (
    "WITH"
    + _LINES
    + """
SELECT user_id, ts AS transaction_time,
  CAST(date_diff('day', CAST(lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS DATE), CAST(ts AS DATE)) AS INTEGER) AS gap_days
FROM lines WHERE user_id IS NOT NULL AND ts IS NOT NULL"""
)

USER_HISTORY_AGGREGATES_SQL = (
    "WITH"
    + _aggregates(PERIOD_DAYS)
    + """
SELECT user_id, history_rows, overall_rows, total_quantity, total_value, stddev_quantity,
  stddev_value, avg_gap_days, last_history_time FROM agg"""
)

UNIQUE_COUNTS_SQL = (
    "WITH"
    + _aggregates(PERIOD_DAYS)
    + "\nSELECT user_id, unique_transactions, unique_items, unique_locations, unique_categories FROM agg"
)


def _sentinel(col: str) -> str:
    return f"""(count(DISTINCT CASE WHEN h THEN CAST({col} AS VARCHAR) ELSE '-1' END)
     - max(CASE WHEN NOT h OR {col} IS NULL THEN 1 ELSE 0 END))"""


_SENTINEL_COUNTS = f""",
sentinel AS (
  SELECT user_id,
    {_sentinel('transaction_id')} AS unique_transactions,
    {_sentinel('item_id')} AS unique_items,
    {_sentinel('location')} AS unique_locations,
    {_sentinel('product_category')} AS unique_categories
  FROM flagged WHERE user_id IS NOT NULL GROUP BY user_id
)"""

UNIQUE_COUNTS_SENTINEL_SQL = (
    "WITH"
    + _flagged(PERIOD_DAYS)
    + _SENTINEL_COUNTS
    + "\nSELECT user_id, unique_transactions, unique_items, unique_locations, unique_categories FROM sentinel"
)

RECENCY_DAYS_SQL = "WITH" + _aggregates(PERIOD_DAYS) + "\nSELECT user_id, recency FROM agg"

QUANTITY_RATIOS_SQL = (
    "WITH"
    + _aggregates(PERIOD_DAYS)
    + """
SELECT user_id,
  total_quantity::DOUBLE / (unique_transactions + 1) AS quantity_per_transaction,
  total_quantity::DOUBLE / (unique_items + 1) AS quantity_per_item,
  total_quantity::DOUBLE / (unique_locations + 1) AS quantity_per_location,
  total_quantity::DOUBLE / (unique_categories + 1) AS quantity_per_category
FROM agg"""
)

VALUE_RATIOS_SQL = (
    "WITH"
    + _aggregates(PERIOD_DAYS)
    + """
SELECT user_id,
  total_value / (unique_transactions + 1) AS value_per_transaction,
  total_value / (unique_items + 1) AS value_per_item,
  total_value / (unique_locations + 1) AS value_per_location,
  total_value / (unique_categories + 1) AS value_per_category
FROM agg"""
)

CHURN_LABEL_SQL = (
    "WITH"
    + _aggregates(PERIOD_DAYS)
    + """
SELECT user_id, CAST(CASE WHEN history_rows > 0 AND overall_rows - history_rows <= 0 THEN 1 ELSE 0 END AS INTEGER) AS churn
FROM agg"""
)

CHURN_FEATURES_SQL = "WITH" + _features(PERIOD_DAYS, 0) + f"\nSELECT {_FEATURE_LIST} FROM features"

# md5 of '123:<user_id>', first 8 hex digits mod 10000, below 7000.
_IN_TRAINING_SAMPLE = (
    "(('0x' || substr(md5('123:' || user_id), 1, 8))::BIGINT % 10000) < 7000"
)

TRAINING_SAMPLE_SQL = (
    "WITH"
    + _features(PERIOD_DAYS, 0)
    + f"\nSELECT {_FEATURE_LIST} FROM features WHERE {_IN_TRAINING_SAMPLE}"
)

BUILD_TRAINING_FEATURES_SQL = TRAINING_SAMPLE_SQL
BUILD_SCORING_FEATURES_SQL = CHURN_FEATURES_SQL
WRITE_READ_FEATURES_SQL = CHURN_FEATURES_SQL

CHURN_FEATURES_SENTINEL_COUNTS_SQL = (
    "WITH"
    + _features(PERIOD_DAYS, 0)
    + _SENTINEL_COUNTS
    + """
SELECT f.user_id, f.total_quantity, f.total_value, f.stddev_quantity, f.stddev_value, f.avg_gap_days,
  f.recency, s.unique_transactions, s.unique_items, s.unique_locations, s.unique_categories,
  CASE WHEN s.unique_transactions + 1 <> 0 THEN f.total_quantity::DOUBLE / (s.unique_transactions + 1) END AS quantity_per_transaction,
  CASE WHEN s.unique_items + 1 <> 0 THEN f.total_quantity::DOUBLE / (s.unique_items + 1) END AS quantity_per_item,
  CASE WHEN s.unique_locations + 1 <> 0 THEN f.total_quantity::DOUBLE / (s.unique_locations + 1) END AS quantity_per_location,
  CASE WHEN s.unique_categories + 1 <> 0 THEN f.total_quantity::DOUBLE / (s.unique_categories + 1) END AS quantity_per_category,
  CASE WHEN s.unique_transactions + 1 <> 0 THEN f.total_value / (s.unique_transactions + 1) END AS value_per_transaction,
  CASE WHEN s.unique_items + 1 <> 0 THEN f.total_value / (s.unique_items + 1) END AS value_per_item,
  CASE WHEN s.unique_locations + 1 <> 0 THEN f.total_value / (s.unique_locations + 1) END AS value_per_location,
  CASE WHEN s.unique_categories + 1 <> 0 THEN f.total_value / (s.unique_categories + 1) END AS value_per_category,
  f.age, f.address, f.gender, f.user_type, f.churn, f.history_rows, f.overall_rows
FROM features f JOIN sentinel s ON s.user_id = f.user_id"""
)


def _sweep_row(period: int, threshold: int) -> str:
    return (
        "(WITH"
        + _features(period, threshold)
        + f"""
SELECT @KEY@ AS @NAME@, count(*) AS customers, sum(churn)::BIGINT AS churners,
  count(*) FILTER (WHERE history_rows = 0) AS no_history,
  sum(churn)::DOUBLE / count(*) AS churn_rate FROM features)"""
    )


CHURN_BY_PERIOD_SWEEP_SQL = "\nUNION ALL\n".join(
    _sweep_row(p, 0).replace("@KEY@", f"CAST({p} AS INTEGER)").replace("@NAME@", "period_days")
    for p in (7, 14, 21, 30, 60, 90)
)

CHURN_BY_THRESHOLD_SWEEP_SQL = "SELECT threshold, customers, churners, churn_rate FROM (" + "\nUNION ALL\n".join(
    _sweep_row(PERIOD_DAYS, k).replace("@KEY@", f"CAST({k} AS INTEGER)").replace("@NAME@", "threshold")
    for k in (0, 1, 2, 3, 5, 10)
) + ")"

CHURN_BY_REGISTRATION_MONTH_SQL = (
    "WITH"
    + _features(PERIOD_DAYS, 0)
    + """,
firsts AS (SELECT user_id, CAST(min(ts) AS DATE) - 1 AS registration_date FROM lines WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT strftime(r.registration_date, '%Y-%m') AS registration_month, count(*) AS customers,
  sum(f.churn)::BIGINT AS churners, sum(f.churn)::DOUBLE / count(*) AS churn_rate,
  avg(f.total_value) AS avg_total_value
FROM features f JOIN firsts r ON r.user_id = f.user_id
GROUP BY 1"""
)

READ_ACTIVITY_LINES_SQL = "SELECT * FROM activity_lines"
READ_USER_PROFILES_SQL = "SELECT * FROM user_profiles"
READ_AGE_BANDS_SQL = "SELECT age, age_range FROM age_bands"
READ_REGION_CODES_SQL = "SELECT address, region, latitude, longitude FROM region_codes"

REPEATED_PROFILES_SQL = """
SELECT user_id, count(*) AS rows,
  count(DISTINCT (coalesce(age, chr(0)), age IS NULL, coalesce(address, chr(0)), address IS NULL,
                  coalesce(gender, chr(0)), gender IS NULL, coalesce(user_type, chr(0)), user_type IS NULL)) AS versions
FROM user_profiles WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1"""

_ACTIVITIES_TABLE = (
    "WITH"
    + _LINES
    + """
SELECT transaction_id, ts AS transaction_time, user_id, item_id, quantity, value, location, product_category,
  CAST(year(ts) AS VARCHAR) AS year, CAST(month(ts) AS VARCHAR) AS month, CAST(day(ts) AS VARCHAR) AS day
FROM lines"""
)

INGEST_ACTIVITIES_SQL = _ACTIVITIES_TABLE
RERUN_INGEST_AFTER_STOP_SQL = _ACTIVITIES_TABLE
STREAM_INGEST_ACTIVITIES_SQL = _ACTIVITIES_TABLE

SCAN_ACTIVITY_MONTH_SQL = f"SELECT * FROM ({_ACTIVITIES_TABLE}) WHERE year = '2025' AND month = '5'"

DAILY_PARTITION_COUNTS_SQL = (
    f"SELECT year, month, day, count(*) AS rows FROM ({_ACTIVITIES_TABLE}) GROUP BY year, month, day"
)

INGEST_USERS_SQL = (
    "WITH"
    + _LINES
    + """,
firsts AS (SELECT user_id, CAST(min(ts) AS DATE) - 1 AS registration_date FROM lines WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT p.user_id, p.age, p.address, p.gender, p.user_type, f.registration_date,
  CAST(year(f.registration_date) AS VARCHAR) AS year, CAST(month(f.registration_date) AS VARCHAR) AS month,
  CAST(day(f.registration_date) AS VARCHAR) AS day
FROM user_profiles p JOIN firsts f ON f.user_id = p.user_id"""
)

STREAM_USER_REGISTRATIONS_SQL = FIRST_ACTIVITY_SQL
STREAM_CHURN_FEATURES_SQL = CHURN_FEATURES_SQL

REGISTER_CHURN_TABLES_SQL = (
    "WITH"
    + _LINES
    + """,
firsts AS (SELECT DISTINCT user_id FROM lines WHERE user_id IS NOT NULL)
SELECT 'activity_lines' AS table_name, (SELECT count(*) FROM activity_lines) AS row_count
UNION ALL SELECT 'user_profiles', (SELECT count(*) FROM user_profiles)
UNION ALL SELECT 'age_bands', (SELECT count(*) FROM age_bands)
UNION ALL SELECT 'region_codes', (SELECT count(*) FROM region_codes)
UNION ALL SELECT 'activities', (SELECT count(*) FROM activity_lines)
UNION ALL SELECT 'users', (SELECT count(*) FROM user_profiles p JOIN firsts f ON f.user_id = p.user_id)"""
)

ACTIVITY_QUALITY_REPORT_SQL = (
    "WITH"
    + _LINES
    + """,
profile_ids AS (SELECT DISTINCT user_id FROM user_profiles WHERE user_id IS NOT NULL),
checks AS (
  SELECT
    count(*) FILTER (WHERE transaction_id IS NULL) AS missing_transaction_id,
    count(*) FILTER (WHERE transaction_time IS NULL) AS missing_time,
    count(*) FILTER (WHERE transaction_time IS NOT NULL AND ts IS NULL) AS bad_time,
    count(*) FILTER (WHERE lines.user_id IS NULL) AS missing_user_id,
    count(*) FILTER (WHERE lines.user_id IS NOT NULL AND p.user_id IS NULL) AS unknown_user,
    count(*) FILTER (WHERE item_id IS NULL) AS missing_item_id,
    count(*) FILTER (WHERE quantity IS NULL) AS missing_quantity,
    count(*) FILTER (WHERE value IS NULL) AS missing_value,
    count(*) FILTER (WHERE location IS NULL) AS missing_location,
    count(*) FILTER (WHERE product_category IS NULL) AS missing_category
  FROM lines LEFT JOIN profile_ids p ON p.user_id = lines.user_id
),
repeats AS (
  SELECT (SELECT count(*) FROM activity_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_lines)) AS repeated_row
)
SELECT check_name AS "check", CAST(rows AS BIGINT) AS rows FROM (
  UNPIVOT (SELECT * FROM checks CROSS JOIN repeats) ON COLUMNS(*) INTO NAME check_name VALUE rows
)"""
)

QUARANTINE_BAD_ACTIVITY_LINES_SQL = (
    "WITH"
    + _LINES
    + """
SELECT row_num, transaction_id, transaction_time, user_id, item_id, quantity, value, location, product_category,
  CASE WHEN user_id IS NULL THEN 'missing_user_id' ELSE 'bad_time' END AS reason
FROM lines WHERE user_id IS NULL OR ts IS NULL"""
)

CHURN_BY_HOME_LOCATION_SQL = (
    "WITH"
    + _features(PERIOD_DAYS, 0)
    + """,
loc_counts AS (
  SELECT user_id, location, count(*) AS n FROM activity_lines
  WHERE user_id IS NOT NULL AND location IS NOT NULL GROUP BY user_id, location
),
homes AS (
  SELECT user_id, location AS home_location FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, location) AS rk FROM loc_counts
  ) WHERE rk = 1
)
SELECT h.home_location, count(*) AS customers, sum(f.churn)::BIGINT AS churners,
  sum(f.churn)::DOUBLE / count(*) AS churn_rate
FROM features f LEFT JOIN homes h ON h.user_id = f.user_id
GROUP BY h.home_location"""
)

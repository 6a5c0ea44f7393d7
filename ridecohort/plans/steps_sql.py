"""Expected-result SQL (DuckDB dialect) for :mod:`ridecohort.plans.steps` (processing day 2024-03-10)."""

from ridecohort.plans.backfill_sql import _backfill_ctes
from ridecohort.plans.daily_sql import PARSED_TRIPS_CTE, agg_of, users_as_of

_D = "2024-03-10"
_D1 = "2024-03-09"

_STEP = f"""WITH {PARSED_TRIPS_CTE},
today AS (SELECT * FROM trips WHERE start_date = DATE '{_D}'),
users_d AS ({users_as_of(_D)}),
users_prev AS ({users_as_of(_D1)}),
tenure_d AS (
  SELECT t.user_id, t.ts AS start_timestamp,
         CAST(floor((epoch(t.ts) - epoch(u.first_timestamp)) / 86400) AS BIGINT) AS user_days_of_join
  FROM today t JOIN users_d u ON u.user_id = t.user_id),
returners_d AS (SELECT DISTINCT user_id, user_days_of_join FROM tenure_d WHERE user_days_of_join IN (1, 3, 7)),
agg_d1 AS ({agg_of(_D1)})"""

SCAN_TRIPS_DAY_SQL = f"""{_STEP}
SELECT user_id, subscriber_type, dur AS duration_sec, start_station_id, zip_code, end_station_id,
       ts AS start_timestamp FROM today
"""

SCAN_USER_SNAPSHOT_SQL = f"""{_STEP}
SELECT user_id, ts AS first_timestamp FROM seed
"""

SCAN_AGG_LOOKBACK_SQL = """
SELECT user_id, subscriber_type, start_station_id, end_station_id, zip_code, avg_duration_sec
FROM route_averages WHERE start_date = DATE '2024-02-27'
"""

PROJECT_COLUMN_SET_SQL = """
SELECT user_id, first_timestamp FROM rider_snapshots WHERE snapshot_date = DATE '2024-02-29'
"""

PROJECT_FIRST_SEEN_CANDIDATES_SQL = f"""{_STEP}
SELECT user_id, ts AS first_timestamp FROM today
"""

FILTER_TENURE_SQL = f"""{_STEP}
SELECT * FROM tenure_d WHERE user_days_of_join = 3
"""

JOIN_TRIPS_FIRST_SEEN_SQL = f"""{_STEP}
SELECT t.user_id, t.ts AS start_timestamp, u.first_timestamp
FROM today t LEFT JOIN users_prev u ON u.user_id = t.user_id
"""

JOIN_AGG_RETURNERS_SQL = f"""{_STEP}
SELECT a.*, r.user_days_of_join FROM agg_d1 a
LEFT JOIN (SELECT * FROM returners_d WHERE user_days_of_join = 1) r ON r.user_id = a.user_id
"""

AGG_RETENTION_FLAGS_SQL = f"""{_STEP}
SELECT a.*, CASE WHEN r.user_id IS NOT NULL THEN 1 ELSE 0 END AS retention_day1,
       0 AS retention_day3, 0 AS retention_day7
FROM agg_d1 a LEFT JOIN (SELECT * FROM returners_d WHERE user_days_of_join = 1) r ON r.user_id = a.user_id
"""

AGG_AVG_DURATION_SQL = f"""{_STEP}
SELECT start_date, user_id, subscriber_type, start_station_id, end_station_id, zip_code,
       avg(dur) AS avg_duration_sec
FROM trips WHERE start_date >= DATE '2024-03-01' GROUP BY ALL
"""

AGG_FIRST_SEEN_SQL = f"""{_STEP}
SELECT user_id, first_timestamp FROM firsts
"""

DISTINCT_RETURNERS_SQL = f"""{_STEP}
SELECT * FROM returners_d
"""

DISTINCT_SNAPSHOT_SQL = f"""{_STEP}
SELECT user_id, first_timestamp FROM users_d
"""

SINK_USER_SNAPSHOT_SQL = DISTINCT_SNAPSHOT_SQL

UNION_SNAPSHOT_CANDIDATES_SQL = f"""{_STEP}
SELECT user_id, first_timestamp FROM users_prev
UNION ALL SELECT user_id, ts FROM today
"""

FN_EPOCH_SECONDS_SQL = f"""{_STEP}
SELECT user_id, CAST(epoch(ts) AS BIGINT) AS start_epoch FROM today
"""

FN_TENURE_DAYS_SQL = f"""WITH {_backfill_ctes()}
SELECT t.user_id, t.ts AS start_timestamp,
       CAST(floor((epoch(t.ts) - epoch(f.first_timestamp)) / 86400) AS BIGINT) AS user_days_of_join
FROM trips t JOIN first_by_day f ON f.user_id = t.user_id AND f.start_date = t.start_date
WHERE t.start_date >= DATE '2024-03-01'
"""

FN_HORIZON_INDICATOR_SQL = f"""{_STEP}
SELECT user_id, CASE WHEN user_days_of_join = 1 THEN 1 ELSE 0 END AS is_day1,
       CASE WHEN user_days_of_join = 3 THEN 1 ELSE 0 END AS is_day3,
       CASE WHEN user_days_of_join = 7 THEN 1 ELSE 0 END AS is_day7
FROM tenure_d
"""

FN_DAYS_AGO_SQL = """
SELECT DISTINCT start_date AS processed_date, h.horizon, start_date - h.horizon AS lookback_date
FROM trip_logs CROSS JOIN (VALUES (1), (3), (7)) h(horizon)
"""

FN_PARSE_DURATION_SQL = f"""{_STEP}
SELECT user_id, dur AS duration_sec FROM today
"""

SINK_DAILY_AGG_SQL = f"""WITH {PARSED_TRIPS_CTE}
{agg_of(_D)}
"""

SINK_RETENTION_SQL = f"""WITH {_backfill_ctes()}
SELECT * FROM backfill WHERE start_date + horizon = DATE '{_D}'
"""

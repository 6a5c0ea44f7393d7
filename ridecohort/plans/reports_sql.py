"""Expected-result SQL (DuckDB dialect) stating what the reports in
:mod:`ridecohort.plans.reports` return. The tests run each statement over the
input tables registered as views under their names and compare."""

from ridecohort.plans.daily_sql import ALL_TRIPS_CTE, PARSED_TRIPS_CTE

_BASE = f"""WITH {PARSED_TRIPS_CTE},
active AS (SELECT DISTINCT user_id, start_date FROM trips WHERE user_id IS NOT NULL),
lastday AS (SELECT max(start_date) AS l FROM trip_logs),
cohort AS (
  SELECT a.user_id, a.start_date AS cohort_date, f.first_timestamp
  FROM active a JOIN firsts f ON f.user_id = a.user_id
  WHERE a.start_date = f.first_timestamp::DATE AND a.start_date >= DATE '2024-03-01'),
horizons(horizon) AS (VALUES (1), (3), (7)),
elapsed_back AS (
  SELECT DISTINCT c.user_id, t.start_date, c.cohort_date,
         CAST(floor((epoch(t.ts) - epoch(c.first_timestamp)) / 86400) AS INTEGER) AS horizon
  FROM cohort c JOIN trips t ON t.user_id = c.user_id
  WHERE t.ts IS NOT NULL
    AND t.start_date = c.cohort_date + CAST(floor((epoch(t.ts) - epoch(c.first_timestamp)) / 86400) AS INTEGER))"""

DAILY_ACTIVE_USERS_SQL = f"""{_BASE}
SELECT t.start_date, count(*) AS trips, count(DISTINCT t.user_id) AS active_users,
       count(DISTINCT CASE WHEN f.first_timestamp::DATE = t.start_date THEN t.user_id END) AS new_users
FROM trips t LEFT JOIN firsts f ON f.user_id = t.user_id GROUP BY t.start_date
"""

ACTIVE_USERS_ROLLING_SQL = f"""{_BASE},
days AS (SELECT DISTINCT start_date AS d FROM trip_logs)
SELECT *, CASE WHEN mau = 0 THEN NULL ELSE dau / mau END AS stickiness FROM (
SELECT d AS start_date,
  (SELECT count(DISTINCT user_id) FROM active WHERE start_date = d) AS dau,
  (SELECT count(DISTINCT user_id) FROM active WHERE start_date BETWEEN d - 6 AND d) AS wau,
  (SELECT count(DISTINCT user_id) FROM active WHERE start_date BETWEEN d - 27 AND d) AS mau
FROM days)
"""

USER_ACTIVITY_SUMMARY_SQL = f"""{_BASE}
SELECT user_id, min(ts) AS first_trip, max(ts) AS last_trip, count(*) AS trips,
       count(DISTINCT start_date) AS active_days, sum(dur) AS total_duration_sec,
       coalesce(list_sort(list_distinct(list(subscriber_type) FILTER (subscriber_type IS NOT NULL))), []) AS subscriber_types
FROM trips WHERE user_id IS NOT NULL GROUP BY user_id
"""

CHURNED_USERS_SQL = f"""{_BASE}
SELECT user_id, max(start_date) AS last_active_day,
       CAST((SELECT l FROM lastday) - max(start_date) AS INTEGER) AS days_inactive
FROM active GROUP BY user_id HAVING max(start_date) <= (SELECT l FROM lastday) - 14
"""

REACTIVATED_USERS_SQL = f"""{_BASE},
prev AS (SELECT user_id, start_date,
  lag(start_date) OVER (PARTITION BY user_id ORDER BY start_date) AS previous_active_day FROM active)
SELECT user_id, start_date, previous_active_day, CAST(start_date - previous_active_day AS INTEGER) AS gap_days
FROM prev WHERE start_date - previous_active_day >= 14
"""

ACTIVE_DAY_STREAKS_SQL = f"""{_BASE},
runs AS (SELECT user_id, start_date,
  start_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY start_date) AS INTEGER) AS grp FROM active),
streaks AS (SELECT user_id, grp, count(*) AS len, min(start_date) AS s FROM runs GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, s) AS rk,
                  sum(len) OVER (PARTITION BY user_id) AS total FROM streaks)
SELECT user_id, CAST(len AS INTEGER) AS longest_streak, s AS streak_start, CAST(total AS INTEGER) AS active_days
FROM ranked WHERE rk = 1
"""

NEW_VS_RETURNING_DAILY_SQL = f"""{_BASE}
SELECT t.start_date,
  CASE WHEN t.user_id IS NULL OR f.first_timestamp IS NULL THEN 'unknown'
       WHEN f.first_timestamp::DATE >= t.start_date THEN 'new' ELSE 'returning' END AS segment,
  count(*) AS trips, count(DISTINCT t.user_id) AS users, avg(t.dur) AS avg_duration_sec
FROM trips t LEFT JOIN firsts f ON f.user_id = t.user_id GROUP BY ALL
"""

CUSTOMER_TO_SUBSCRIBER_CONVERSION_SQL = f"""{_BASE},
c AS (SELECT user_id, min(ts) AS t0 FROM trips
      WHERE subscriber_type = 'Customer' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id)
SELECT c.user_id, c.t0 AS first_customer_trip, min(t.ts) AS first_subscriber_trip,
       (epoch(min(t.ts)) - epoch(c.t0)) / 86400.0 AS days_to_convert
FROM c JOIN trips t ON t.user_id = c.user_id AND t.subscriber_type = 'Subscriber' AND t.ts > c.t0
GROUP BY c.user_id, c.t0
"""

DAYS_TO_SECOND_TRIP_SQL = f"""{_BASE},
n AS (SELECT * FROM firsts WHERE user_id IS NOT NULL AND first_timestamp >= TIMESTAMP '2024-03-01')
SELECT n.user_id, n.first_timestamp, min(t.ts) AS second_timestamp,
       (epoch(min(t.ts)) - epoch(n.first_timestamp)) / 3600.0 AS hours_to_second
FROM n LEFT JOIN trips t ON t.user_id = n.user_id AND t.ts > n.first_timestamp
GROUP BY n.user_id, n.first_timestamp
"""

USER_FLOW_SQL = f"""{_BASE},
bounds AS (SELECT min(start_date) AS lo, max(start_date) AS hi FROM trip_logs),
cal AS (SELECT CAST(unnest(generate_series((SELECT lo FROM bounds), (SELECT hi FROM bounds) - 1,
                                            INTERVAL 1 DAY)) AS DATE) AS base_date)
SELECT base_date,
  (SELECT count(*) FROM active a WHERE a.start_date = base_date
     AND EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.start_date = base_date + 1)) AS retained_users,
  (SELECT count(*) FROM active a WHERE a.start_date = base_date
     AND NOT EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.start_date = base_date + 1)) AS lost_users,
  (SELECT count(*) FROM active b WHERE b.start_date = base_date + 1
     AND NOT EXISTS (SELECT 1 FROM active a WHERE a.user_id = b.user_id AND a.start_date = base_date)) AS gained_users
FROM cal
"""

USER_GROWTH_SQL = f"""{_BASE},
per AS (SELECT first_timestamp::DATE AS cohort_date, count(*) AS new_users FROM firsts
        WHERE user_id IS NOT NULL AND first_timestamp IS NOT NULL GROUP BY 1)
SELECT cohort_date, new_users, CAST(sum(new_users) OVER (ORDER BY cohort_date) AS BIGINT) AS total_users FROM per
"""

RETENTION_RATE_ACTIVE_SQL = f"""{_BASE}
SELECT a.start_date, h.horizon, count(*) AS active_users, count(b.user_id) AS retained_users,
       count(b.user_id) / count(*) AS retention_rate
FROM active a CROSS JOIN horizons h
LEFT JOIN active b ON b.user_id = a.user_id AND b.start_date = a.start_date + h.horizon
WHERE a.start_date + h.horizon <= (SELECT l FROM lastday) GROUP BY ALL
"""

RETENTION_RATE_NEW_USERS_SQL = f"""{_BASE}
SELECT c.cohort_date, h.horizon, count(*) AS new_users,
  count(*) FILTER (EXISTS (SELECT 1 FROM elapsed_back e WHERE e.user_id = c.user_id
                           AND e.start_date = c.cohort_date + h.horizon AND e.horizon = h.horizon)) / count(*) AS rate_elapsed,
  count(*) FILTER (EXISTS (SELECT 1 FROM active b WHERE b.user_id = c.user_id
                           AND b.start_date = c.cohort_date + h.horizon)) / count(*) AS rate_calendar
FROM cohort c CROSS JOIN horizons h
WHERE c.cohort_date + h.horizon <= (SELECT l FROM lastday) GROUP BY ALL
"""

COHORT_RETENTION_MATRIX_SQL = f"""{_BASE},
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohort GROUP BY 1),
grid AS (SELECT cohort_date, cohort_size,
           CAST(unnest(range(0, CAST((SELECT l FROM lastday) - cohort_date AS BIGINT) + 1)) AS INTEGER) AS day_offset
         FROM sizes)
SELECT *, active_users / cohort_size AS active_share FROM (
SELECT g.cohort_date, g.day_offset, g.cohort_size,
  (SELECT count(*) FROM cohort c JOIN active a ON a.user_id = c.user_id
   WHERE c.cohort_date = g.cohort_date AND a.start_date = g.cohort_date + g.day_offset) AS active_users
FROM grid g)
"""

WEEKLY_COHORT_RETENTION_SQL = f"""{_BASE},
cw AS (SELECT user_id, date_trunc('week', first_timestamp)::DATE AS cohort_week FROM firsts
       WHERE user_id IS NOT NULL AND first_timestamp::DATE >= DATE '2024-03-01'),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cw GROUP BY 1),
aw AS (SELECT DISTINCT user_id, date_trunc('week', start_date)::DATE AS week FROM active),
grid AS (SELECT cohort_week, cohort_size,
           CAST(unnest(range(0, CAST((date_trunc('week', (SELECT l FROM lastday))::DATE - cohort_week) / 7 AS BIGINT) + 1)) AS INTEGER) AS week_offset
         FROM sizes)
SELECT *, active_users / cohort_size AS active_share FROM (
SELECT g.cohort_week, g.week_offset, g.cohort_size,
  (SELECT count(*) FROM cw JOIN aw ON aw.user_id = cw.user_id
   WHERE cw.cohort_week = g.cohort_week AND aw.week = g.cohort_week + 7 * g.week_offset) AS active_users
FROM grid g)
"""

ROLLING_RETENTION_SQL = f"""{_BASE},
hz(horizon) AS (VALUES (1), (3), (7), (14)),
lasts AS (SELECT user_id, max(start_date) AS last_active FROM active GROUP BY 1)
SELECT c.cohort_date, h.horizon, count(*) AS cohort_size,
       count(*) FILTER (l.last_active >= c.cohort_date + h.horizon) AS returned_users,
       returned_users / cohort_size AS share
FROM cohort c CROSS JOIN hz h JOIN lasts l ON l.user_id = c.user_id
WHERE c.cohort_date + h.horizon <= (SELECT l FROM lastday) GROUP BY ALL
"""


def _first_attr(column: str) -> str:
    return f"""attr AS (
  SELECT user_id, arg_min_null({column}, (ts, {column} IS NULL, {column})) AS {column}
  FROM trips WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id)"""


RETENTION_BY_SUBSCRIBER_TYPE_SQL = f"""{_BASE}, {_first_attr('subscriber_type')}
SELECT a.subscriber_type, h.horizon, count(*) AS new_users,
  count(*) FILTER (EXISTS (SELECT 1 FROM elapsed_back e WHERE e.user_id = c.user_id
                           AND e.start_date = c.cohort_date + h.horizon AND e.horizon = h.horizon)) AS retained_users,
  retained_users / new_users AS rate
FROM cohort c CROSS JOIN horizons h LEFT JOIN attr a ON a.user_id = c.user_id
WHERE c.cohort_date + h.horizon <= (SELECT l FROM lastday) GROUP BY ALL
"""

RETENTION_BY_FIRST_STATION_SQL = f"""{_BASE}, {_first_attr('start_station_id')}
SELECT a.start_station_id, count(*) AS new_users,
  count(*) FILTER (EXISTS (SELECT 1 FROM elapsed_back e WHERE e.user_id = c.user_id
                           AND e.start_date = c.cohort_date + 7 AND e.horizon = 7)) AS retained_users,
  retained_users / new_users AS rate
FROM cohort c LEFT JOIN attr a ON a.user_id = c.user_id
WHERE c.cohort_date + 7 <= (SELECT l FROM lastday) GROUP BY ALL
"""

STATION_NEW_USER_STARTS_SQL = f"""{_BASE},
n AS (SELECT * FROM firsts WHERE user_id IS NOT NULL AND first_timestamp >= TIMESTAMP '2024-03-01'),
st AS (SELECT n.user_id, n.first_timestamp,
              arg_min_null(t.start_station_id, (t.start_station_id IS NULL, t.start_station_id)) AS start_station_id
       FROM n JOIN trips t ON t.user_id = n.user_id AND t.ts = n.first_timestamp GROUP BY ALL)
SELECT st.start_station_id, count(*) AS new_users,
  count(*) FILTER (EXISTS (SELECT 1 FROM trips t WHERE t.user_id = st.user_id AND t.ts > st.first_timestamp
                           AND epoch(t.ts) - epoch(st.first_timestamp) <= 7 * 86400)) AS returned_7d
FROM st GROUP BY 1
"""

AVG_DURATION_PER_DAY_SQL = f"""{_BASE}
SELECT start_date, count(*) AS trips, avg(dur) AS avg_duration_sec FROM trips GROUP BY 1
"""

AVG_DURATION_ROLLING_7D_SQL = f"""{_BASE},
days AS (SELECT DISTINCT start_date AS d FROM trip_logs)
SELECT d AS start_date, count(*) AS trips_7d, avg(t.dur) AS avg_duration_7d
FROM days JOIN trips t ON t.start_date BETWEEN d - 6 AND d GROUP BY d
"""

DURATION_BY_SUBSCRIBER_TYPE_SQL = f"""{_BASE}
SELECT start_date, subscriber_type, count(*) AS trips, avg(dur) AS avg_duration_sec,
       count(*) FILTER (dur IS NULL) AS unreadable_durations
FROM trips GROUP BY ALL
"""

HOURLY_TRIP_PROFILE_SQL = f"""{_BASE}
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS trips,
       avg(dur) AS avg_duration_sec
FROM trips WHERE ts IS NOT NULL GROUP BY ALL
"""

SCAN_STATIONS_SQL = "SELECT station_id, name FROM bike_stations"

STATION_DAILY_USAGE_SQL = """
WITH ends AS (
  SELECT start_date, start_station_id AS station_id, 1 AS dep, 0 AS arr FROM trip_logs
  UNION ALL SELECT start_date, end_station_id, 0, 1 FROM trip_logs)
SELECT start_date, station_id, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM ends WHERE station_id IS NOT NULL GROUP BY ALL
"""

OD_MATRIX_SQL = f"""{_BASE}
SELECT start_station_id, end_station_id, count(*) AS trips, count(DISTINCT user_id) AS riders,
       avg(dur) AS avg_duration_sec
FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
"""

ROUTE_POPULARITY_TOPK_SQL = """
WITH c AS (
  SELECT start_date, start_station_id, end_station_id, count(*) AS trips FROM trip_logs
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY start_date
        ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank FROM c)
SELECT start_date, rank, start_station_id, end_station_id, trips FROM r WHERE rank <= 10
"""

STATION_NAME_VARIANTS_SQL = """
WITH ends AS (
  SELECT start_station_id AS station_id, start_station_name AS name FROM trip_logs
  UNION ALL SELECT end_station_id, end_station_name FROM trip_logs),
p AS (SELECT station_id, name, count(*) AS trips FROM ends
      WHERE station_id IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
SELECT p.*, EXISTS (SELECT 1 FROM bike_stations s WHERE s.station_id = p.station_id AND s.name = p.name) AS listed
FROM p
"""

UNKNOWN_STATION_TRIPS_SQL = """
WITH ends AS (
  SELECT start_date, start_station_id AS station_id, 1 AS s, 0 AS e FROM trip_logs
  UNION ALL SELECT start_date, end_station_id, 0, 1 FROM trip_logs)
SELECT start_date, station_id, CAST(sum(s) AS BIGINT) AS as_start, CAST(sum(e) AS BIGINT) AS as_end
FROM ends WHERE station_id IS NOT NULL
  AND station_id NOT IN (SELECT station_id FROM bike_stations) GROUP BY ALL
"""

TRIP_QUALITY_REPORT_SQL = f"""{_BASE}
SELECT start_date, count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_logs x WHERE x.start_date = t.start_date)) AS repeated_rows,
  count(*) FILTER (user_id IS NULL) AS null_users,
  count(*) FILTER (ts IS NULL) AS bad_times,
  count(*) FILTER (dur IS NULL) AS bad_durations,
  count(*) FILTER (dur < 0) AS negative_durations,
  count(*) FILTER (dur > 86400) AS long_rides,
  count(*) FILTER (ts::DATE < start_date) AS late_rows,
  count(*) FILTER (end_station_id IS NULL) AS no_return
FROM trips t GROUP BY start_date
"""

QUARANTINE_BAD_TRIPS_SQL = f"""{_BASE},
r AS (SELECT * EXCLUDE (ts, dur), list_filter([
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN ts IS NULL THEN 'start_timestamp' END,
        CASE WHEN dur IS NULL OR dur < 0 THEN 'duration_sec' END], lambda x: x IS NOT NULL) AS reasons
      FROM trips)
SELECT * FROM r WHERE len(reasons) > 0
"""

LATE_ARRIVAL_REPORT_SQL = f"""{_BASE}
SELECT start_date, ts::DATE AS trip_day, count(*) AS rows, CAST(start_date - ts::DATE AS INTEGER) AS days_late
FROM trips WHERE ts IS NOT NULL AND ts::DATE <> start_date GROUP BY ALL
"""

DUPLICATE_TRIP_REPORT_SQL = """
SELECT *, count(*) AS copies FROM trip_logs GROUP BY ALL HAVING count(*) > 1
"""

TRIP_ID_COLLISIONS_SQL = """
WITH g AS (SELECT *, count(*) AS copies FROM trip_logs GROUP BY ALL)
SELECT trip_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows, count(DISTINCT user_id) AS users
FROM g GROUP BY trip_id HAVING count(*) >= 2
"""

SNAPSHOT_CONSISTENCY_CHECK_SQL = r"""
WITH s AS (
  SELECT snapshot_date, user_id,
    CASE WHEN regexp_full_match(first_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?')
         THEN try_strptime(substr(first_timestamp, 1, 19), '%Y-%m-%d %H:%M:%S') END AS t
  FROM rider_snapshots),
per AS (SELECT snapshot_date, user_id, count(*) AS n, min(t) AS t, count(*) FILTER (t IS NULL) AS bad
        FROM s GROUP BY ALL),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
          FROM (SELECT DISTINCT snapshot_date FROM rider_snapshots))
SELECT d.snapshot_date, p.user_id, 'missing' AS issue, NULL::BIGINT AS detail
FROM dates d JOIN per p ON p.snapshot_date = d.prev_date
WHERE NOT EXISTS (SELECT 1 FROM per c WHERE c.snapshot_date = d.snapshot_date
                  AND c.user_id IS NOT DISTINCT FROM p.user_id)
UNION ALL
SELECT d.snapshot_date, c.user_id, 'later', NULL
FROM dates d JOIN per c ON c.snapshot_date = d.snapshot_date
JOIN per p ON p.snapshot_date = d.prev_date AND p.user_id IS NOT DISTINCT FROM c.user_id
WHERE c.t > p.t
UNION ALL
SELECT snapshot_date, user_id, 'repeated', n FROM per WHERE n > 1
UNION ALL
SELECT snapshot_date, user_id, 'unreadable', NULL FROM per WHERE bad > 0
"""

PARTITION_COVERAGE_REPORT_SQL = """
WITH t AS (SELECT start_date AS day, count(*) AS n FROM trip_logs GROUP BY 1),
s AS (SELECT snapshot_date AS day, count(*) AS n FROM rider_snapshots GROUP BY 1),
a AS (SELECT start_date AS day, count(*) AS n FROM route_averages GROUP BY 1),
allday AS (SELECT day FROM t UNION SELECT day FROM s UNION SELECT day FROM a),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM allday), (SELECT max(day) FROM allday),
                                            INTERVAL 1 DAY)) AS DATE) AS day)
SELECT c.day, coalesce(t.n, 0) AS trip_rows, coalesce(s.n, 0) AS snapshot_rows, coalesce(a.n, 0) AS agg_rows,
       s.n IS NULL AND EXISTS (SELECT 1 FROM s s2 WHERE s2.day < c.day) AS snapshot_gap
FROM cal c LEFT JOIN t USING (day) LEFT JOIN s USING (day) LEFT JOIN a USING (day)
"""

INGEST_TRIPS_SQL = f"""{_BASE}
SELECT user_id, subscriber_type, dur AS duration_sec, start_station_id, zip_code, end_station_id,
       ts AS start_timestamp, start_date
FROM trips WHERE start_date = DATE '2024-03-01'
"""

_RETAINED = """count(*) FILTER (EXISTS (SELECT 1 FROM elapsed_back e WHERE e.user_id = c.user_id
    AND e.start_date = c.cohort_date + h.horizon AND e.horizon = h.horizon {where}))"""

RETENTION_RATE_BY_ZIP_SQL = f"""{_BASE},
zips AS (SELECT * REPLACE (CASE WHEN regexp_full_match(trim(zip_code, ' '), '[0-9]{{5}}(-[0-9]{{4}})?') THEN left(trim(zip_code, ' '), 5) END AS zip_code) FROM trips),
{_first_attr('zip_code').replace('FROM trips', 'FROM zips')}
SELECT a.zip_code, h.horizon, count(*) AS new_users, {_RETAINED.format(where='')} AS retained_users, retained_users / new_users AS rate
FROM cohort c CROSS JOIN horizons h LEFT JOIN attr a ON a.user_id = c.user_id
WHERE c.cohort_date + h.horizon <= (SELECT l FROM lastday) GROUP BY ALL
"""

RETENTION_BEFORE_AFTER_SQL = f"""{_BASE},
launch(l) AS (VALUES (DATE '2024-03-29')),
counts AS (
  SELECT h.horizon,
    count(*) FILTER (c.cohort_date + h.horizon < launch.l) AS before_users,
    {_RETAINED.format(where='AND c.cohort_date + h.horizon < launch.l')} AS before_retained,
    count(*) FILTER (c.cohort_date >= launch.l AND c.cohort_date + h.horizon <= lastday.l) AS after_users,
    {_RETAINED.format(where='AND c.cohort_date >= launch.l AND c.cohort_date + h.horizon <= lastday.l')} AS after_retained
  FROM horizons h, launch, lastday LEFT JOIN cohort c ON true GROUP BY 1),
rates AS (
  SELECT *, before_retained / nullif(before_users, 0) AS before_rate, after_retained / nullif(after_users, 0) AS after_rate,
    (before_retained + after_retained) / nullif(before_users + after_users, 0) AS p FROM counts)
SELECT horizon, before_users, before_retained, before_rate, after_users, after_retained, after_rate, after_rate - before_rate AS difference,
  CASE WHEN p > 0 AND p < 1 AND before_users > 0 AND after_users > 0
    THEN (after_rate - before_rate) / sqrt(p * (1 - p) * (1 / before_users + 1 / after_users)) END AS z
FROM rates
"""

RIDER_TYPE_HISTORY_SQL = f"""WITH {ALL_TRIPS_CTE},
typed AS (
  SELECT user_id, ts, CASE lower(trim(subscriber_type, ' ')) WHEN 'subscriber' THEN 'Subscriber' WHEN 'customer' THEN 'Customer' END AS type
  FROM trips WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, type IS DISTINCT FROM lag(type) OVER (PARTITION BY user_id ORDER BY ts, type) AS changed FROM typed WHERE type IS NOT NULL),
numbered AS (
  SELECT *, sum(changed::INT) OVER (PARTITION BY user_id ORDER BY ts, type ROWS UNBOUNDED PRECEDING)::INT AS period FROM marked),
periods AS (
  SELECT user_id, period, any_value(type) AS subscriber_type, min(ts) AS valid_from, count(*) AS trips FROM numbered GROUP BY 1, 2)
SELECT user_id, period, subscriber_type, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY period) AS valid_to, trips FROM periods
"""

RIDER_SEGMENTS_SQL = f"""{_BASE},
riders AS (
  SELECT user_id, ((SELECT l FROM lastday) - max(start_date))::INT AS recency_days, count(DISTINCT start_date) AS active_days,
    sum(CASE WHEN dur > 0 THEN trunc(dur) ELSE 0 END)::BIGINT AS ride_seconds
  FROM trips WHERE user_id IS NOT NULL GROUP BY 1),
worse AS (
  SELECT *, count(*) OVER () AS riders,
    rank() OVER (ORDER BY recency_days DESC) - 1 AS r, rank() OVER (ORDER BY active_days) - 1 AS f, rank() OVER (ORDER BY ride_seconds) - 1 AS t FROM riders)
SELECT user_id, recency_days, active_days, ride_seconds, (1 + 5 * r // riders)::INT AS recency_score,
  (1 + 5 * f // riders)::INT AS frequency_score, (1 + 5 * t // riders)::INT AS time_score
FROM worse
"""

PEAK_BIKES_IN_USE_SQL = r"""WITH
stamped AS (SELECT DISTINCT * FROM trip_logs),
parsed AS (
  SELECT CASE WHEN regexp_full_match(start_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?') THEN try_strptime(left(start_timestamp, 19), '%Y-%m-%d %H:%M:%S') END AS s,
    CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?') THEN try_strptime(left(end_date, 19), '%Y-%m-%d %H:%M:%S') END AS e
  FROM stamped),
rides AS (SELECT s, e FROM parsed WHERE e > s),
days AS (SELECT unnest(generate_series(min(s)::DATE, max(s)::DATE, INTERVAL 1 DAY)) AS m FROM rides),
changes AS (SELECT s AS m, 1 AS c FROM rides UNION ALL SELECT e, -1 FROM rides UNION ALL SELECT m, 0 FROM days),
counts AS (SELECT m, sum(sum(c)) OVER (ORDER BY m) AS bikes FROM changes GROUP BY m)
SELECT m::DATE AS day, max(bikes)::BIGINT AS peak_bikes, arg_max(m, (bikes, -epoch(m))) AS peak_time
FROM counts WHERE m::DATE IN (SELECT m::DATE FROM days) GROUP BY 1
"""

USAGE_CUBE_SQL = """
WITH cities AS (SELECT station_id, min(city) AS city FROM bike_stations GROUP BY 1),
counted AS (
  SELECT user_id, unnest(['day', 'week', 'month']) AS period, start_date, city,
    CASE lower(trim(subscriber_type, ' ')) WHEN 'subscriber' THEN 'Subscriber' WHEN 'customer' THEN 'Customer' END AS subscriber_type
  FROM trip_logs LEFT JOIN cities ON station_id = start_station_id),
dated AS (SELECT *, date_trunc(period, start_date)::DATE AS period_start FROM counted)
SELECT period, period_start, grouping(city) = 0 AS by_city, city, grouping(subscriber_type) = 0 AS by_type, subscriber_type,
  count(*) AS trips, count(DISTINCT user_id) AS riders
FROM dated GROUP BY period, period_start, CUBE (city, subscriber_type)
"""

RIDER_LIFETIME_CURVE_SQL = f"""{_BASE},
judged AS (
  SELECT c.user_id, c.cohort_date, max(a.start_date) AS last_active, (SELECT l - 14 FROM lastday) AS e
  FROM cohort c JOIN active a USING (user_id) GROUP BY 1, 2),
days AS (SELECT unnest(range(0, 1 + (SELECT max(e - cohort_date) FROM judged)))::INT AS day_number),
counts AS (
  SELECT day_number, count(*) AS at_risk, count(*) FILTER (cohort_date + day_number = last_active) AS lost
  FROM days JOIN judged ON cohort_date + day_number <= least(e, last_active) GROUP BY 1)
SELECT c.day_number, c.at_risk, c.lost, (SELECT product(1 - b.lost / b.at_risk) FROM counts b WHERE b.day_number <= c.day_number) AS staying
FROM counts c
"""

OPEN_DATA_EXPORT_SQL = f"""{_BASE},
t AS (
  SELECT ts::DATE AS d, hour(ts)::INT AS h, start_station_id AS s, end_station_id AS e, user_id AS u
  FROM (SELECT DISTINCT * FROM trips) WHERE ts IS NOT NULL AND start_station_id IS NOT NULL),
one AS (SELECT *, count(DISTINCT u) OVER (PARTITION BY d, h, s, e) AS r1 FROM t),
two AS (SELECT *, count(DISTINCT u) OVER (PARTITION BY d, s, e) AS r2 FROM one WHERE r1 < 5),
three AS (SELECT *, count(DISTINCT u) OVER (PARTITION BY d, s) AS r3 FROM two WHERE r2 < 5)
SELECT 1 AS level, d AS start_day, h AS start_hour, s AS start_station_id, e AS end_station_id, count(*) AS trips, any_value(r1) AS riders
FROM one WHERE r1 >= 5 GROUP BY d, h, s, e
UNION ALL SELECT 2, d, NULL, s, e, count(*), any_value(r2) FROM two WHERE r2 >= 5 GROUP BY d, s, e
UNION ALL SELECT 3, d, NULL, s, NULL, count(*), any_value(r3) FROM three WHERE r3 >= 5 GROUP BY d, s
"""

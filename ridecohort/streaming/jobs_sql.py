"""Expected-result SQL (DuckDB dialect): the final results of the streams in
:mod:`ridecohort.streaming.jobs` once every record has arrived."""

from ridecohort.plans.daily_sql import PARSED_TRIPS_CTE

STREAM_FIRST_SEEN_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT user_id, first_timestamp FROM firsts
"""

STREAM_DAILY_ACTIVE_USERS_SQL = """
SELECT start_date, count(*) AS trips, count(DISTINCT user_id) AS active_users FROM trip_logs GROUP BY 1
"""

STREAM_DAILY_AVG_DURATION_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT start_date, user_id, subscriber_type, start_station_id, end_station_id, zip_code,
       count(*) AS trips, avg(dur) AS avg_duration_sec
FROM trips GROUP BY ALL
"""

STREAM_STATION_COUNTS_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT start_station_id, date_trunc('hour', ts) AS hour_start, count(*) AS departures,
       count(DISTINCT user_id) AS riders
FROM trips WHERE start_station_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

"""Expected-result SQL (DuckDB dialect) stating what the daily jobs return.

Each statement runs over the input tables registered as views under their
names (``trip_logs``, ``rider_snapshots``, ``route_averages``, ``bike_stations``)
and is used by the tests to check the Spark jobs.
"""

# Trips with the parsed start time (ts) and duration (dur), same rules as
# ridecohort.functions.parsing: UTC 'yyyy-MM-dd HH:mm:ss' with optional ' UTC',
# decimal text for durations, everything else null.
PARSED_TRIPS_CTE = r"""
trips AS (
  SELECT *,
    CASE WHEN regexp_full_match(start_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?')
         THEN try_strptime(substr(start_timestamp, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(duration_sec, '[+-]?(\d+(\.\d*)?|\.\d+)')
         THEN TRY_CAST(duration_sec AS DOUBLE) END AS dur
  FROM trip_logs),
seed AS (
  SELECT user_id,
    CASE WHEN regexp_full_match(first_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?')
         THEN try_strptime(substr(first_timestamp, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM rider_snapshots WHERE snapshot_date = DATE '2024-02-29'),
firsts AS (
  SELECT user_id, min(ts) AS first_timestamp FROM (
    SELECT user_id, ts FROM seed UNION ALL SELECT user_id, ts FROM trips) GROUP BY user_id)
"""


_FEED_FIELDS = ("user_id", "subscriber_type", "duration_sec", "start_station_id", "zip_code", "end_station_id", "start_timestamp")
# Trips of the feed's JSON lines (trip_feed_lines); lines that are not one JSON object are left out.
FEED_TRIPS_SQL = f"""SELECT {", ".join(f"line->>'$.{c}' AS {c}" for c in _FEED_FIELDS)}, start_date FROM
  (SELECT CASE WHEN json_valid(line) THEN line END AS line, start_date FROM trip_feed_lines) WHERE json_type(line) = 'OBJECT'"""
# PARSED_TRIPS_CTE over the trip table and the feed's lines together.
ALL_TRIPS_CTE = PARSED_TRIPS_CTE.replace(
    "FROM trip_logs)", f"FROM (SELECT {', '.join(_FEED_FIELDS)}, start_date FROM trip_logs UNION ALL {FEED_TRIPS_SQL}))"
)


def users_as_of(day: str) -> str:
    """CTE body: users[day] = seed plus trips filed 2024-03-01..day."""
    return f"""
  SELECT user_id, min(ts) AS first_timestamp FROM (
    SELECT user_id, ts FROM seed
    UNION ALL SELECT user_id, ts FROM trips
      WHERE start_date BETWEEN DATE '2024-03-01' AND DATE '{day}') GROUP BY user_id"""


def agg_of(day: str) -> str:
    """CTE body: route rows of ``day`` (stored before 2024-03-01, else recomputed)."""
    return f"""
  SELECT user_id, subscriber_type, start_station_id, end_station_id, zip_code, avg_duration_sec
  FROM route_averages WHERE start_date = DATE '{day}' AND DATE '{day}' < DATE '2024-03-01'
  UNION ALL
  SELECT user_id, subscriber_type, start_station_id, end_station_id, zip_code, avg(dur)
  FROM trips WHERE start_date = DATE '{day}' AND DATE '{day}' >= DATE '2024-03-01'
  GROUP BY ALL"""


JOB_UNIQUE_USERS_SQL = f"""
WITH {PARSED_TRIPS_CTE}, users AS ({users_as_of('2024-03-01')})
SELECT user_id, first_timestamp FROM users
"""

JOB_DAILY_AVG_DURATION_SQL = f"""
WITH {PARSED_TRIPS_CTE}
{agg_of('2024-03-01')}
"""


def retention_day_sql(horizon: int, day: str = "2024-03-10") -> str:
    """The N-day retention job's rows for processing day ``day``."""
    import datetime as dt

    lookback = (dt.date.fromisoformat(day) - dt.timedelta(days=horizon)).isoformat()
    flags = ", ".join(
        f"CASE WHEN {n} = {horizon} AND r.user_id IS NOT NULL THEN 1 ELSE 0 END AS retention_day{n}"
        for n in (1, 3, 7)
    )
    return f"""
WITH {PARSED_TRIPS_CTE},
users AS ({users_as_of(day)}),
agg AS ({agg_of(lookback)}),
returners AS (
  SELECT DISTINCT t.user_id FROM trips t JOIN users u ON u.user_id = t.user_id
  WHERE t.start_date = DATE '{day}'
    AND floor((epoch(t.ts) - epoch(u.first_timestamp)) / 86400) = {horizon})
SELECT a.*, {flags} FROM agg a LEFT JOIN returners r ON r.user_id = a.user_id
"""


JOB_RETENTION_DAY1_SQL = retention_day_sql(1)
JOB_RETENTION_DAY3_SQL = retention_day_sql(3)
JOB_RETENTION_DAY7_SQL = retention_day_sql(7)


def _daily_run_sql(day: str = "2024-03-10") -> str:
    """Rows written by the five jobs of ``day`` (and flags set by the retention jobs)."""
    import datetime as dt

    ctes = [PARSED_TRIPS_CTE.strip(), f"users AS ({users_as_of(day)})", f"agg_0 AS ({agg_of(day)})"]
    selects = [
        "SELECT 'unique-user' AS dataset, count(*) AS n_rows, 0::BIGINT AS n_flagged FROM users",
        "SELECT 'agg', count(*), 0::BIGINT FROM agg_0",
    ]
    for n in (1, 3, 7):
        lookback = (dt.date.fromisoformat(day) - dt.timedelta(days=n)).isoformat()
        ctes.append(
            f"""agg_{n} AS ({agg_of(lookback)}),
returners_{n} AS (
  SELECT DISTINCT t.user_id FROM trips t JOIN users u ON u.user_id = t.user_id
  WHERE t.start_date = DATE '{day}'
    AND floor((epoch(t.ts) - epoch(u.first_timestamp)) / 86400) = {n})"""
        )
        selects.append(
            f"SELECT '{n}', count(*), count(r.user_id)::BIGINT FROM agg_{n} a "
            f"LEFT JOIN returners_{n} r ON r.user_id = a.user_id"
        )
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


DAILY_RUN_SQL = _daily_run_sql()

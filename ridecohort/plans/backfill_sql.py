"""Expected-result SQL (DuckDB dialect) for the range versions of the daily jobs.

Used by the tests to check :mod:`ridecohort.plans.backfill`. Each statement runs
over the input tables registered as views under their names.
"""

from ridecohort.plans.daily_sql import PARSED_TRIPS_CTE


def _backfill_ctes(basis: str = "elapsed") -> str:
    if basis == "elapsed":
        tenure = "CAST(floor((epoch(t.ts) - epoch(f.first_timestamp)) / 86400) AS BIGINT)"
    else:
        tenure = "CAST(t.ts::DATE - f.first_timestamp::DATE AS BIGINT)"
    return f"""{PARSED_TRIPS_CTE},
horizons(horizon) AS (VALUES (1), (3), (7)),
lastday AS (SELECT max(start_date) AS l FROM trip_logs),
known AS (
  SELECT user_id, DATE '2024-03-01' AS start_date, ts FROM seed
  UNION ALL SELECT user_id, start_date, ts FROM trips WHERE start_date >= DATE '2024-03-01'),
known_by_day AS (
  SELECT user_id, start_date, min(ts) AS day_min FROM known GROUP BY ALL),
first_by_day AS (
  SELECT user_id, start_date,
         min(day_min) OVER (PARTITION BY user_id ORDER BY start_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_timestamp
  FROM known_by_day),
returners AS (
  SELECT DISTINCT t.user_id, t.start_date, {tenure} AS horizon
  FROM trips t JOIN first_by_day f ON f.user_id = t.user_id AND f.start_date = t.start_date
  WHERE t.start_date >= DATE '2024-03-01' AND {tenure} IN (1, 3, 7)),
aggs AS (
  SELECT start_date, user_id, subscriber_type, start_station_id, end_station_id, zip_code,
         avg_duration_sec
  FROM route_averages
  WHERE start_date >= DATE '2024-02-23' AND start_date < DATE '2024-03-01'
  UNION ALL
  SELECT start_date, user_id, subscriber_type, start_station_id, end_station_id, zip_code, avg(dur)
  FROM trips WHERE start_date >= DATE '2024-03-01' GROUP BY ALL),
backfill AS (
  SELECT a.start_date, h.horizon, a.user_id, a.subscriber_type, a.start_station_id,
         a.end_station_id, a.zip_code, a.avg_duration_sec,
         CASE WHEN h.horizon = 1 AND r.user_id IS NOT NULL THEN 1 ELSE 0 END AS retention_day1,
         CASE WHEN h.horizon = 3 AND r.user_id IS NOT NULL THEN 1 ELSE 0 END AS retention_day3,
         CASE WHEN h.horizon = 7 AND r.user_id IS NOT NULL THEN 1 ELSE 0 END AS retention_day7
  FROM aggs a CROSS JOIN horizons h
  LEFT JOIN returners r ON r.user_id = a.user_id AND r.start_date = a.start_date + h.horizon
                       AND r.horizon = h.horizon
  WHERE a.start_date + h.horizon BETWEEN DATE '2024-03-01' AND (SELECT l FROM lastday))"""


RETENTION_BACKFILL_SQL = f"WITH {_backfill_ctes()}\nSELECT * FROM backfill"

RETENTION_CALENDAR_BASIS_SQL = f"WITH {_backfill_ctes('calendar')}\nSELECT * FROM backfill"

PUBLISH_TABLE_SQL = (
    f"WITH {_backfill_ctes()}\n"
    "SELECT * REPLACE (strftime(start_date, '%Y-%m-%d') AS start_date) FROM backfill"
)

RETENTION_SUMMARY_SQL = f"""WITH {_backfill_ctes()},
flagged AS (
  SELECT *, CASE horizon WHEN 1 THEN retention_day1 WHEN 3 THEN retention_day3
                         ELSE retention_day7 END AS flag FROM backfill)
SELECT start_date, horizon, count(*) AS n_rows, count(*) FILTER (flag = 1) AS flagged_rows,
       count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN flag = 1 THEN user_id END) AS flagged_users
FROM flagged GROUP BY ALL
"""

RETENTION_ALL_HORIZONS_SQL = f"""WITH {_backfill_ctes()}
SELECT a.*,
  {", ".join(
      f"CASE WHEN a.start_date + {n} > (SELECT l FROM lastday) THEN NULL "
      f"WHEN EXISTS (SELECT 1 FROM returners r WHERE r.user_id = a.user_id "
      f"AND r.start_date = a.start_date + {n} AND r.horizon = {n}) THEN 1 ELSE 0 END::INTEGER "
      f"AS retention_day{n}"
      for n in (1, 3, 7))}
FROM aggs a
"""

SNAPSHOT_CHAIN_BACKFILL_SQL = f"""WITH {PARSED_TRIPS_CTE},
known AS (
  SELECT user_id, DATE '2024-03-01' AS d, ts FROM seed
  UNION ALL SELECT user_id, start_date, ts FROM trips WHERE start_date >= DATE '2024-03-01'),
cal AS (
  SELECT CAST(unnest(generate_series(DATE '2024-03-01', (SELECT max(start_date) FROM trip_logs),
                                     INTERVAL 1 DAY)) AS DATE) AS snapshot_date)
SELECT c.snapshot_date, k.user_id, min(k.ts) AS first_timestamp
FROM cal c JOIN known k ON k.d <= c.snapshot_date GROUP BY ALL
"""

FIRST_SEEN_UPSERT_SQL = f"""WITH {PARSED_TRIPS_CTE}
SELECT user_id, first_timestamp, first_timestamp::DATE AS first_day FROM firsts
"""

"""Runnable analytics over a warehouse folder.

Each function takes a session and the folder holding the input tables and
returns the report as a lazy DataFrame; nothing is collected. Riders' first
times come from the seed snapshot plus every trip (see
:data:`ridecohort.tables.SEED_DAY`); cohorts start at
:data:`ridecohort.tables.FIRST_DAY`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecohort.operators import activity as A
from ridecohort.operators import approx as X
from ridecohort.operators import cohorts as C
from ridecohort.operators import cube, drivers, fleet
from ridecohort.operators import profiles as P
from ridecohort.operators import quality as Q
from ridecohort.operators import stations as S
from ridecohort.operators import usage as U
from ridecohort.operators.users import first_seen, seed_snapshot, user_growth as growth
from ridecohort.plans import open_data
from ridecohort.session import fresh_dir
from ridecohort.sources.json_feed import feed_trips
from ridecohort.sources.readers import on_day, scan_stations as station_columns, typed_trips, with_parsed
from ridecohort.tables import FIRST_DAY, SEED_DAY, Warehouse


def _w(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.at(spark, data_dir)


def riders_first_seen(w: Warehouse) -> DataFrame:
    """Every rider's overall first time: seed snapshot plus all trips."""
    return first_seen(seed_snapshot(w.snapshots(), SEED_DAY), w.trips(), None)


# -- activity -----------------------------------------------------------------


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: trips, distinct active riders and riders new that day."""
    w = _w(spark, data_dir)
    return A.daily_active_users(w.trips(), riders_first_seen(w))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, 7-day and 28-day active riders and dau / mau stickiness."""
    return A.active_users_rolling(_w(spark, data_dir).trips())


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per rider."""
    return A.user_activity_summary(_w(spark, data_dir).trips())


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders quiet for the last 14 days of the data."""
    return A.churned_users(_w(spark, data_dir).trips())


def reactivated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comebacks after 14 or more days without a trip."""
    return A.reactivated_users(_w(spark, data_dir).trips())


def active_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive active days per rider."""
    return A.active_day_streaks(_w(spark, data_dir).trips())


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, riders and mean duration per day for new, returning and unknown riders."""
    w = _w(spark, data_dir)
    return A.new_vs_returning_daily(w.trips(), riders_first_seen(w))


def customer_to_subscriber_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders who first rode as Customer and later as Subscriber."""
    return A.customer_to_subscriber_conversion(_w(spark, data_dir).trips())


def days_to_second_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from first to next trip for riders first seen in the trip span."""
    w = _w(spark, data_dir)
    return A.days_to_second_trip(w.trips(), riders_first_seen(w), FIRST_DAY)


def user_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders retained, lost and gained between consecutive days."""
    return A.user_flow(_w(spark, data_dir).trips())


def user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-time riders per day and the running total of riders."""
    return growth(riders_first_seen(_w(spark, data_dir)))


def retention_rate_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's active riders active again N calendar days later."""
    return A.retention_rate_active(_w(spark, data_dir).trips())


# -- cohorts --------------------------------------------------------------------


def retention_rate_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """N-day return rate of each first-day cohort, elapsed and calendar basis."""
    w = _w(spark, data_dir)
    return C.retention_rate_new_users(w.trips(), riders_first_seen(w), FIRST_DAY)


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort triangle by day."""
    w = _w(spark, data_dir)
    return C.cohort_retention_matrix(w.trips(), riders_first_seen(w), FIRST_DAY)


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort triangle by week."""
    w = _w(spark, data_dir)
    return C.weekly_cohort_retention(w.trips(), riders_first_seen(w), FIRST_DAY)


def rolling_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cohort still riding on or after day N."""
    w = _w(spark, data_dir)
    return C.rolling_retention(w.trips(), riders_first_seen(w), FIRST_DAY)


def retention_by_subscriber_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """N-day retention of new riders by the subscriber type of their first trip."""
    w = _w(spark, data_dir)
    return C.retention_by_subscriber_type(w.trips(), riders_first_seen(w), FIRST_DAY)


def retention_by_first_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-day retention of new riders by the station of their first trip."""
    w = _w(spark, data_dir)
    return C.retention_by_first_station(w.trips(), riders_first_seen(w), FIRST_DAY)


def station_new_user_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: riders whose first trip started there, and their 7-day returns."""
    w = _w(spark, data_dir)
    return C.station_new_user_starts(w.trips(), riders_first_seen(w), FIRST_DAY)


# First day of the strategy that retention is compared before and after.
LAUNCH_DAY = dt.date(2024, 3, 29)


def retention_before_after(spark: SparkSession, data_dir: str, launch: dt.date = LAUNCH_DAY) -> DataFrame:
    """N-day retention of new riders before and after a strategy's launch."""
    w = _w(spark, data_dir)
    return C.retention_before_after(w.trips(), riders_first_seen(w), FIRST_DAY, launch)


def retention_rate_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """N-day retention of new riders by the zip code of their first trip."""
    w = _w(spark, data_dir)
    return C.retention_rate_by_zip(w.trips(), riders_first_seen(w), FIRST_DAY)


def rider_lifetime_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new riders who stay for each number of days."""
    w = _w(spark, data_dir)
    return C.rider_lifetime_curve(w.trips(), riders_first_seen(w), FIRST_DAY)


def retention_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traits of a new rider's first day and how they go with returning after a week."""
    w = _w(spark, data_dir)
    return drivers.retention_drivers(w.trips(), riders_first_seen(w), FIRST_DAY)


# -- riders and fleet -------------------------------------------------------------


def rider_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of each rider's subscriber type, over the trip table and the days the feed delivered since."""
    w = _w(spark, data_dir)
    return P.rider_type_history(w.trips().unionByName(with_parsed(feed_trips(w.feed_lines()))))


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rider's scores for recency, frequency and riding time."""
    return P.rider_segments(_w(spark, data_dir).trips())


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most bikes in use at once on each day, and when."""
    return fleet.peak_bikes_in_use(_w(spark, data_dir).raw_trips())


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and riders per day, week and month by city and subscriber type, with subtotals."""
    w = _w(spark, data_dir)
    return cube.usage_cube(w.raw_trips(), w.stations())


def open_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips as open data, in groups of at least five riders, written to a new folder."""
    return open_data.export_open_data(spark, _w(spark, data_dir).raw_trips(), fresh_dir(spark, "open-data"))


# -- durations ------------------------------------------------------------------


def avg_duration_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean duration per partition day."""
    return U.avg_duration_per_day(_w(spark, data_dir).trips())


def avg_duration_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day moving trip count and mean duration."""
    return U.avg_duration_rolling(_w(spark, data_dir).trips(), 7)


def duration_by_subscriber_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean and unreadable durations per day and subscriber type text."""
    return U.duration_by_subscriber_type(_w(spark, data_dir).trips())


def hourly_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean duration by weekday and hour."""
    return U.hourly_trip_profile(_w(spark, data_dir).trips())


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct riders per day."""
    return X.approx_daily_active_users(_w(spark, data_dir).trips())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p95 of duration per day."""
    return X.approx_duration_quantiles(_w(spark, data_dir).trips())


def approx_station_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct riders per start station."""
    return X.approx_station_unique_users(_w(spark, data_dir).trips())


# -- stations ---------------------------------------------------------------------


def scan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station list narrowed to id and name."""
    return station_columns(_w(spark, data_dir).stations())


def station_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net flow per station and day."""
    return S.station_daily_usage(_w(spark, data_dir).trips())


def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, riders and mean duration per station pair."""
    return S.od_matrix(_w(spark, data_dir).trips())


def route_popularity_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used routes of each day."""
    return S.route_popularity_topk(_w(spark, data_dir).trips(), 10)


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station name spellings in the feed and whether the station list knows them."""
    w = _w(spark, data_dir)
    return S.station_name_variants(w.raw_trips(), w.stations())


def unknown_station_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips at station ids the station list lacks, per day and id."""
    w = _w(spark, data_dir)
    return S.unknown_station_trips(w.raw_trips(), w.stations())


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary rank of the trip network."""
    return S.station_rank(spark, _w(spark, data_dir).raw_trips())


# -- data quality -------------------------------------------------------------------


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed problems counted per partition day."""
    return Q.trip_quality_report(_w(spark, data_dir).raw_trips())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records filed under a different day than they started, per (partition, trip day)."""
    return Q.late_arrival_report(_w(spark, data_dir).trips())


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact re-deliveries with their copy counts."""
    return Q.duplicate_trip_report(_w(spark, data_dir).raw_trips())


def trip_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids shared by records that are not copies of each other."""
    return Q.trip_id_collisions(_w(spark, data_dir).raw_trips())


def snapshot_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems between consecutive stored first-seen snapshots."""
    return Q.snapshot_consistency_check(_w(spark, data_dir).snapshots())


def partition_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per day in each stored dataset and snapshot gaps."""
    w = _w(spark, data_dir)
    return Q.partition_coverage_report(w.raw_trips(), w.snapshots(), w.route_averages())


def ingest_partition(spark: SparkSession, data_dir: str, day=FIRST_DAY) -> tuple[DataFrame, DataFrame]:
    """Typed trips of one partition day and their report: rows, and rows whose
    start time or duration did not parse (counted from the raw text, so a
    missing value and an unreadable one both count)."""
    raw = on_day(_w(spark, data_dir).raw_trips(), day)
    typed = typed_trips(raw)
    return typed, ingest_report(typed)


def ingest_trips(spark: SparkSession, data_dir: str, day=FIRST_DAY, out_root: str | None = None) -> DataFrame:
    """Typed trips of one partition day (rows never dropped), as written to ``<out_root>/trips``.

    Their report, with the rows whose time or duration is unreadable, is written to ``<out_root>/report``. Without
    ``out_root`` a new folder is used.
    """
    root = out_root or fresh_dir(spark, "ingest")
    typed, _ = ingest_partition(spark, data_dir, day)
    typed.write.parquet(f"{root}/trips")
    written = spark.read.schema(typed.schema).parquet(f"{root}/trips")
    ingest_report(written).write.parquet(f"{root}/report")
    return written


def ingest_report(typed: DataFrame) -> DataFrame:
    """Per partition day: rows, rows with an unreadable time, rows with an unreadable duration."""
    return typed.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("start_timestamp").isNull()).alias("unreadable_times"),
        F.count_if(F.col("duration_sec").isNull()).alias("unreadable_durations"),
    )


# -- quarantine -----------------------------------------------------------------------


def write_quarantine_split(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Write usable rows (typed) to ``<root>/clean`` and quarantined rows with their
    reasons to ``<root>/quarantine``, both partitioned by ``start_date``, and the rows of each
    output per day, counted from the written files, to ``<root>/report``; return that report."""
    from ridecohort.sources.readers import read_table
    from ridecohort.sources.schemas import RAW_TRIP_SCHEMA, TRIP_SCHEMA
    from ridecohort.sources.writers import overwrite_partitions
    from pyspark.sql import types as T

    clean, quarantine = Q.split_trips(raw)
    overwrite_partitions(clean, f"{root}/clean", "start_date")
    overwrite_partitions(quarantine, f"{root}/quarantine", "start_date")
    clean_back = read_table(spark, f"{root}/clean", TRIP_SCHEMA, missing_ok=True, basePath=f"{root}/clean")
    q_schema = T.StructType(RAW_TRIP_SCHEMA.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])
    q_back = read_table(spark, f"{root}/quarantine", q_schema, missing_ok=True, basePath=f"{root}/quarantine")
    c = clean_back.groupBy("start_date").agg(F.count(F.lit(1)).alias("clean_rows"))
    q = q_back.groupBy("start_date").agg(F.count(F.lit(1)).alias("quarantined_rows"))
    report = c.join(q, "start_date", "full").select(
        "start_date",
        F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"),
        F.coalesce("quarantined_rows", F.lit(0)).alias("quarantined_rows"),
    )
    report.write.mode("overwrite").parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


def quarantine_bad_trips(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Split the feed into clean and quarantined rows; return the quarantine as written."""
    from ridecohort.sources.readers import read_table
    from ridecohort.sources.schemas import RAW_TRIP_SCHEMA
    from pyspark.sql import types as T

    root = out_root or fresh_dir(spark, "quarantine")
    write_quarantine_split(spark, _w(spark, data_dir).raw_trips(), root)
    q_schema = T.StructType(RAW_TRIP_SCHEMA.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])
    back = read_table(spark, f"{root}/quarantine", q_schema, missing_ok=True, basePath=f"{root}/quarantine")
    return back.select(*[f.name for f in q_schema.fields])


# -- models -------------------------------------------------------------------------------

# Cohorts before this day train the churn model; later ones are scored.
CHURN_SPLIT_DAY = dt.date(2024, 4, 5)
# Trips filed before this day train the duration model; later ones are scored.
DURATION_SPLIT_DAY = dt.date(2024, 4, 12)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a new rider returns exactly 7 elapsed days after the first trip."""
    from ridecohort.operators.models import churn_prediction as predict

    w = _w(spark, data_dir)
    return predict(w.trips(), riders_first_seen(w), FIRST_DAY, CHURN_SPLIT_DAY)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted duration of every usable trip after the training period."""
    from ridecohort.operators.models import trip_duration_model as predict

    return predict(_w(spark, data_dir).trips(), DURATION_SPLIT_DAY)


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures per station for the seven days after the data."""
    from ridecohort.operators.models import station_demand_forecast as forecast

    w = _w(spark, data_dir)
    return forecast(w.trips(), w.stations())


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations grouped by the shape of their hourly departure profile."""
    from ridecohort.operators.models import station_clusters as cluster

    w = _w(spark, data_dir)
    return cluster(w.trips(), w.stations())

"""Predictive models over the trip history, fit and scored on Spark.

* churn: logistic regression (Spark ML) on a new rider's first-day behaviour,
  predicting a trip 7 elapsed days after their first one;
* trip duration: an additive model of log-duration (subscriber type, route,
  start hour and weekday) fit by grouped means with shrinkage -- every term is a
  grouped aggregate, so fitting is a few shuffles of the training rows;
* station demand: seasonal forecast of daily departures per station from the
  same weekday of recent weeks;
* station clusters: k-means (Spark ML) on each station's hourly departure shares.

Training and scoring stay distributed; only fitted coefficients and cluster
centres (fixed, small sizes) live on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecohort.functions import SECONDS_PER_DAY, as_date
from ridecohort.session import stored

# -- churn -------------------------------------------------------------------------


def trip_in_window(parsed: DataFrame, firsts: DataFrame, lo_days: int, hi_days: int) -> DataFrame:
    """``user_id`` of riders with a parsed trip start in
    ``[first + lo_days, first + hi_days)`` x 24 h, any partition.

    Per-(rider, day) minima and maxima select the few (rider, day) pairs that
    can hold such a trip before raw trips are joined.
    """
    trips = parsed.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    daily = trips.groupBy("user_id", "start_date").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    f = firsts.select("user_id", F.unix_seconds("first_timestamp").alias("f"))
    cand = (
        daily.join(f, "user_id")
        .where(
            (F.unix_seconds("hi") >= F.col("f") + lo_days * SECONDS_PER_DAY)
            & (F.unix_seconds("lo") < F.col("f") + hi_days * SECONDS_PER_DAY)
        )
        .select("user_id", "start_date", "f")
    )
    gap = F.unix_seconds("ts") - F.col("f")
    return (
        trips.join(cand, ["user_id", "start_date"])
        .where((gap >= lo_days * SECONDS_PER_DAY) & (gap < hi_days * SECONDS_PER_DAY))
        .select("user_id")
        .distinct()
    )


CHURN_FEATURES = [
    "log_trips",
    "is_subscriber",
    "is_customer",
    "mean_log_duration",
    "unreadable_share",
    "first_hour",
    "weekend",
    "stations",
]


def first_day_features(parsed: DataFrame, users: DataFrame) -> DataFrame:
    """Features of each rider from the trips filed on their cohort date only."""
    firsts = users.where(F.col("user_id").isNotNull() & F.col("first_timestamp").isNotNull()).select(
        "user_id", "first_timestamp", F.to_date("first_timestamp").alias("cohort_date")
    )
    day = parsed.join(
        firsts.select("user_id", F.col("cohort_date").alias("start_date")), ["user_id", "start_date"]
    )
    stype = F.lower(F.trim("subscriber_type"))
    feats = day.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max((stype == "subscriber").cast("int")).alias("is_subscriber"),
        F.max((stype == "customer").cast("int")).alias("is_customer"),
        F.avg(F.when(F.col("dur") > 0, F.log1p("dur"))).alias("mean_log_duration"),
        F.avg(F.col("dur").isNull().cast("double")).alias("unreadable_share"),
        F.hour(F.min("ts")).cast("double").alias("first_hour"),
        F.countDistinct("start_station_id").alias("stations"),
    )
    return firsts.join(feats, "user_id", "left").select(
        "user_id",
        "cohort_date",
        "first_timestamp",
        F.log1p(F.coalesce("n", F.lit(0))).alias("log_trips"),
        F.coalesce("is_subscriber", F.lit(0)).cast("double").alias("is_subscriber"),
        F.coalesce("is_customer", F.lit(0)).cast("double").alias("is_customer"),
        F.coalesce("mean_log_duration", F.lit(6.5)).alias("mean_log_duration"),
        F.coalesce("unreadable_share", F.lit(0.0)).alias("unreadable_share"),
        F.coalesce("first_hour", F.lit(12.0)).alias("first_hour"),
        (F.weekday("cohort_date") >= 5).cast("double").alias("weekend"),
        F.coalesce("stations", F.lit(0)).cast("double").alias("stations"),
    )


def churn_prediction(
    parsed: DataFrame,
    users: DataFrame,
    first_cohort: dt.date,
    split_day: dt.date,
    horizon_days: int = 7,
) -> DataFrame:
    """Probability that a new rider rides again ``horizon_days`` elapsed days after
    their first trip, from their first day; trained on cohorts before ``split_day``,
    scored on later cohorts whose label window lies inside the data."""
    last = parsed.select(F.max("start_date")).scalar()
    feats = first_day_features(parsed, users).where(
        (F.col("cohort_date") >= as_date(first_cohort))
        & (F.col("cohort_date") <= F.date_sub(last, horizon_days + 1))
    )
    positives = trip_in_window(parsed, feats, horizon_days, horizon_days + 1).withColumn("_hit", F.lit(1))
    # one row per new rider, which the scaler, the regression and the scores all read
    labelled = stored(feats.join(positives, "user_id", "left").select(*feats.columns, F.coalesce("_hit", F.lit(0)).cast("int").alias("label")), "new-riders")
    train = labelled.where(F.col("cohort_date") < as_date(split_day))
    test = labelled.where(F.col("cohort_date") >= as_date(split_day))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train.withColumn("label", F.col("label").cast("double")))
    scored = model.transform(test)
    return scored.select(
        "user_id",
        "cohort_date",
        vector_to_array("probability")[1].alias("p_return"),
        "label",
    )


# -- trip duration -------------------------------------------------------------------


def _shrunk_effect(df: DataFrame, keys: list[str], residual: str, name: str, k: float) -> DataFrame:
    """Mean of ``residual`` per ``keys``, shrunk toward 0 with prior weight ``k``."""
    return df.groupBy(*keys).agg(
        (F.sum(residual) / (F.count(F.lit(1)) + F.lit(k))).alias(name)
    )


def fit_duration_model(train: DataFrame, k: float = 5.0) -> dict[str, DataFrame]:
    """Fit ``log(duration) = mu + type + route + start station + hour x weekday``.

    Terms are fit one after another on the residual of the previous ones (one
    backfitting pass). Returns the effect tables; each has one row per key value,
    so their size is bounded by the number of types, routes and hours.
    """
    t = train.withColumn("y", F.log("dur"))
    mu = t.agg(F.avg("y").alias("mu"))
    t = t.withColumn("r0", F.col("y") - mu.scalar())
    typ = _shrunk_effect(t, ["subscriber_type"], "r0", "e_type", k)
    t = t.join(typ, "subscriber_type", "left").withColumn(
        "r1", F.col("r0") - F.coalesce("e_type", F.lit(0.0))
    )
    start = _shrunk_effect(t, ["start_station_id"], "r1", "e_start", k)
    t = t.join(start, "start_station_id", "left").withColumn(
        "r2", F.col("r1") - F.coalesce("e_start", F.lit(0.0))
    )
    route = _shrunk_effect(t, ["start_station_id", "end_station_id"], "r2", "e_route", k)
    t = t.join(route, ["start_station_id", "end_station_id"], "left").withColumn(
        "r3", F.col("r2") - F.coalesce("e_route", F.lit(0.0))
    )
    when = _shrunk_effect(t, ["hour", "weekday"], "r3", "e_when", k)
    return {"mu": mu, "type": typ, "start": start, "route": route, "when": when}


def predict_duration(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Add ``predicted_sec`` (> 0) to rows with the model's feature columns."""
    p = (
        rows.withColumn("mu", model["mu"].scalar())
        .join(model["type"], "subscriber_type", "left")
        .join(model["start"], "start_station_id", "left")
        .join(model["route"], ["start_station_id", "end_station_id"], "left")
        # At most 24 x 7 rows: a bounded broadcast.
        .join(F.broadcast(model["when"]), ["hour", "weekday"], "left")
    )
    log_pred = F.col("mu") + sum(
        (F.coalesce(c, F.lit(0.0)) for c in ("e_type", "e_start", "e_route", "e_when")), F.lit(0.0)
    )
    return p.withColumn("predicted_sec", F.exp(log_pred))


def trip_duration_model(parsed: DataFrame, split_day: dt.date) -> DataFrame:
    """Fit on usable trips filed before ``split_day``; predict every usable trip from it on."""
    usable = parsed.where(F.col("ts").isNotNull() & (F.col("dur") > 0)).select(
        "trip_id",
        "start_date",
        "subscriber_type",
        "start_station_id",
        "end_station_id",
        F.hour("ts").alias("hour"),
        F.weekday("ts").alias("weekday"),
        "dur",
    )
    model = fit_duration_model(usable.where(F.col("start_date") < as_date(split_day)))
    scored = predict_duration(model, usable.where(F.col("start_date") >= as_date(split_day)))
    return scored.select(
        "trip_id", "start_date", F.col("dur").alias("duration_sec"), "predicted_sec"
    )


# -- station demand -----------------------------------------------------------------


def station_demand_forecast(
    parsed: DataFrame, stations: DataFrame, horizon_days: int = 7, half_life_days: float = 14.0
) -> DataFrame:
    """Departures per station for each of the ``horizon_days`` days after the last complete day.

    The forecast is the weighted mean of the departures on all earlier days of the same
    weekday, days without departures included; a day's weight halves every
    ``half_life_days``. Trips count on the day they started, whenever they were
    filed. The last complete day is the last one with trips filed on the day itself: later
    partitions hold only late records.
    """
    started = parsed.where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    first, last = F.col("first"), F.col("last")
    span = started.where(F.col("day") == F.col("start_date")).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    departures = (
        started.where(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"), "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    weight = F.pow(F.lit(0.5), F.datediff(last, "day") / F.lit(half_life_days))
    # one row, and one row per day: both grow with the calendar only
    days = span.where("first <= last").select("last", F.explode(F.sequence(first, last)).alias("day"))
    totals = days.groupBy(F.weekday("day").alias("wd")).agg(F.sum(weight).alias("total"))
    weighted = (
        departures.join(F.broadcast(days), "day")
        .groupBy("station_id", F.weekday("day").alias("wd"))
        .agg(F.sum(F.col("n") * weight).alias("n"))
    )
    ahead = span.where("first <= last").select(
        F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("forecast_date")
    )
    ids = stations.select("station_id").unionByName(departures.select("station_id")).distinct()
    return (
        ids.crossJoin(F.broadcast(ahead))  # a few days for each station
        .withColumn("wd", F.weekday("forecast_date"))
        .join(weighted, ["station_id", "wd"], "left")
        .join(F.broadcast(totals), "wd", "left")
        .select("station_id", "forecast_date", F.coalesce(F.col("n") / F.col("total"), F.lit(0.0)).alias("predicted_departures"))
    )


# -- station clusters ------------------------------------------------------------------


def hourly_profiles(parsed: DataFrame) -> DataFrame:
    """Per start station: departures and the share of them in each UTC hour (h00..h23)."""
    hours = list(range(24))
    counts = (
        parsed.where(F.col("start_station_id").isNotNull() & F.col("ts").isNotNull())
        .withColumn("h", F.hour("ts"))
        .groupBy(F.col("start_station_id").alias("station_id"))
        .pivot("h", hours)
        .agg(F.count(F.lit(1)))
    )
    filled = counts.select("station_id", *[F.coalesce(F.col(str(h)), F.lit(0)).alias(f"h{h:02d}") for h in hours])
    total = sum((F.col(f"h{h:02d}") for h in hours), F.lit(0))
    return filled.select(
        "station_id",
        total.alias("departures"),
        *[(F.col(f"h{h:02d}") / total).alias(f"h{h:02d}") for h in hours],
    )


def station_clusters(parsed: DataFrame, stations: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group stations by the shape of their hourly departure profile (k-means).

    Returns station id, a listed name, departures, cluster, the peak hour and the
    morning (6-10 h) and evening (16-20 h) shares that characterise each group.
    """
    prof = hourly_profiles(parsed)
    cols = [f"h{h:02d}" for h in range(24)]
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(prof)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    clustered = model.transform(vec)
    names = stations.groupBy("station_id").agg(F.min("name").alias("name"))
    peak = F.array_position(F.array(*[F.col(c) for c in cols]), F.array_max(F.array(*[F.col(c) for c in cols]))) - 1
    morning = sum((F.col(f"h{h:02d}") for h in range(6, 10)), F.lit(0.0))
    evening = sum((F.col(f"h{h:02d}") for h in range(16, 20)), F.lit(0.0))
    return clustered.join(names, "station_id", "left").select(
        "station_id",
        "name",
        "departures",
        F.col("cluster").cast("int").alias("cluster"),
        peak.cast("int").alias("peak_hour"),
        morning.alias("morning_share"),
        evening.alias("evening_share"),
    )


__all__ = [
    "churn_prediction",
    "first_day_features",
    "fit_duration_model",
    "hourly_profiles",
    "predict_duration",
    "station_clusters",
    "station_demand_forecast",
    "trip_duration_model",
    "trip_in_window",
]

"""Quality of the models, exactness of the station rank, error of the approximations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridecohort.operators.approx import approx_distinct
from ridecohort.operators.stations import station_rank
from ridecohort.plans import reports
from ridecohort.tables import Warehouse


def auc(labels, scores) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    y = np.asarray(labels)
    pos, neg = y.sum(), len(y) - y.sum()
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_churn_model_ranks_returners_first(spark, data_root):
    out = reports.churn_prediction(spark, f"{data_root}/sf0.01").toPandas()
    assert len(out) > 50
    assert out.p_return.between(0, 1).all()
    assert auc(out.label, out.p_return) >= 0.60


def test_duration_model_beats_the_median(spark, data_root):
    folder = f"{data_root}/sf0.01"
    out = reports.trip_duration_model(spark, folder).toPandas()
    w = Warehouse.at(spark, folder)
    median = (
        w.trips()
        .where(F.col("ts").isNotNull() & (F.col("dur") > 0) & (F.col("start_date") < F.lit(reports.DURATION_SPLIT_DAY)))
        .select(F.percentile("dur", 0.5))
        .first()[0]
    )
    assert (out.predicted_sec > 0).all()
    model_err = np.mean(np.abs(np.log(out.predicted_sec) - np.log(out.duration_sec)))
    base_err = np.mean(np.abs(np.log(median) - np.log(out.duration_sec)))
    assert model_err <= 0.95 * base_err


def test_station_rank_equals_power_iteration(spark, small_dir):
    ranks = reports.station_rank(spark, small_dir).toPandas().set_index("station_id")["rank"]
    w = Warehouse.at(spark, small_dir)
    raw = w.raw_trips().select("start_station_id", "end_station_id").toPandas()
    nodes = sorted(set(raw.start_station_id.dropna()) | set(raw.end_station_id.dropna()))
    idx = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b in raw.dropna().itertuples(index=False):
        m[idx[a], idx[b]] += 1
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        flow = (r[out > 0, None] * m[out > 0] / out[out > 0, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    assert abs(ranks.sum() - 1) < 1e-9
    assert max(abs(ranks[s] - r[idx[s]]) for s in nodes) < 1e-9


def test_approximate_counts_within_three_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    w = Warehouse.at(spark, folder)
    approx = reports.approx_daily_active_users(spark, folder).toPandas().set_index("start_date")
    exact = w.trips().groupBy("start_date").agg(F.countDistinct("user_id").alias("n")).toPandas().set_index("start_date")
    rel = (approx.approx_active_users - exact.n).abs() / exact.n
    assert rel.max() <= 0.03


def test_quantiles_lie_at_their_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    q = reports.approx_duration_quantiles(spark, folder).toPandas().set_index("start_date")
    durations = Warehouse.at(spark, folder).trips().where(F.col("dur").isNotNull()).select("start_date", "dur")
    for day, group in durations.toPandas().groupby("start_date"):
        values = np.sort(group.dur.to_numpy())
        n = len(values)
        slack = max(1, int(0.005 * n))
        for name, frac in (("p50", 0.5), ("p90", 0.9), ("p95", 0.95)):
            target = int(np.ceil(frac * n))
            got = q.loc[day, name]
            lo = np.searchsorted(values, got, "left") + 1
            hi = np.searchsorted(values, got, "right")
            assert lo <= hi and lo - slack <= target <= hi + slack, (day, name, got)


def test_forecast_and_clusters_have_their_shape(spark, small_dir):
    f = reports.station_demand_forecast(spark, small_dir).toPandas()
    assert f.groupby("station_id").size().eq(7).all() and (f.predicted_departures >= 0).all()
    c = reports.station_clusters(spark, small_dir).toPandas()
    assert c.cluster.between(0, 3).all() and c.station_id.is_unique


def test_approximate_station_riders_within_three_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    w = Warehouse.at(spark, folder)
    approx = reports.approx_station_unique_users(spark, folder).toPandas().set_index("start_station_id")
    exact = (
        w.trips().where(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id").agg(F.countDistinct("user_id").alias("n"))
        .toPandas().set_index("start_station_id")
    )
    rel = (approx.approx_riders - exact.n).abs() / exact.n.clip(lower=1)
    assert rel.max() <= 0.03


def test_forecast_beats_a_constant_on_held_out_days(spark, data_root):
    from ridecohort.operators.models import station_demand_forecast

    w = Warehouse.at(spark, f"{data_root}/sf0.01")
    trips = w.trips()
    last = trips.agg(F.max("start_date")).first()[0]
    import datetime as dt

    # Whole days only: the last partitions hold few late rows, so hold out the week before them.
    daily = trips.groupBy("start_date").count().toPandas()
    full_days = sorted(daily[daily["count"] >= 0.5 * daily["count"].median()].start_date)
    end = full_days[-1]
    cut = end - dt.timedelta(days=7)
    history = trips.where(F.col("start_date") <= F.lit(cut))
    forecast = station_demand_forecast(history, w.stations()).toPandas()
    actual = (
        trips.where((F.col("start_date") > F.lit(cut)) & (F.col("start_date") <= F.lit(end)))
        .where(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"), F.col("start_date").alias("forecast_date"))
        .count()
        .toPandas()
    )
    merged = forecast.merge(actual, on=["station_id", "forecast_date"], how="left").fillna({"count": 0})
    hist = history.where(F.col("start_station_id").isNotNull()).groupBy("start_date").count().toPandas()
    constant = hist["count"].mean() / forecast.station_id.nunique()
    model_err = (merged.predicted_departures - merged["count"]).abs().mean()
    base_err = (constant - merged["count"]).abs().mean()
    assert last >= end and model_err < base_err


def test_unsettled_station_ranks_are_an_error(spark, small_dir):
    raw = Warehouse.at(spark, small_dir).raw_trips()
    with pytest.raises(RuntimeError, match="still changed"):
        station_rank(spark, raw, max_iter=2)
    assert station_rank(spark, raw.limit(0)).count() == 0


def test_small_groups_are_counted_exactly(spark):
    rows = spark.range(2200).selectExpr("id % 10 = 0 as few", "if(id % 7 = 0, null, cast(id div 2 as string)) as rider")
    expected = {r.few: r.n for r in rows.groupBy("few").agg(F.countDistinct("rider").alias("n")).collect()}
    assert {r.few: r.n for r in approx_distinct(rows, ["few"], "rider", "n").collect()} == expected
    assert [r.n for r in approx_distinct(rows.where("rider IS NULL"), ["few"], "rider", "n").collect()] == [0, 0]

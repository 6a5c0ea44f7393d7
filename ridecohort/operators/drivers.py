"""Which traits of a new rider's first day go with coming back."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecohort.operators.cohorts import retained_members
from ridecohort.operators.profiles import known_type

TRAITS = ("subscriber", "round_trip", "several_trips", "morning", "weekend")


def first_day_traits(parsed: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with one boolean column for each of :data:`TRAITS`, told from the trips filed under their cohort date.

    Trips are reduced to one row per rider and day before they meet the riders. Missing values never make a trait hold.
    """
    days = parsed.groupBy("user_id", F.col("start_date").alias("cohort_date")).agg(
        F.max(known_type(F.col("subscriber_type")) == "Subscriber").alias("subscriber"),
        F.max(F.col("start_station_id") == F.col("end_station_id")).alias("round_trip"),
        (F.min("ts") < F.max("ts")).alias("several_trips"),
        F.max(F.hour("ts") < 10).alias("morning"),
    )
    found = members.join(days, ["user_id", "cohort_date"], "left").withColumn("weekend", F.weekday("cohort_date") >= 5)
    return found.fillna(False, list(TRAITS))


def fit_odds(traits: np.ndarray, riders: np.ndarray, retained: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression, the constant first, with half the sum of their squares as penalty.

    Each row of ``traits`` stands for ``riders`` equal ones. The function to minimise is strictly convex, so each Newton step,
    halved often enough, makes the gradient smaller. Near the minimum rounding hides differences of the function, but not
    those of its gradient; the fit ends when no part of a step lowers it further.
    """
    x = np.column_stack([np.ones(len(traits)), traits]).astype(float)

    def returning(b: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(x @ b)))

    def gradient(b: np.ndarray) -> np.ndarray:
        return x.T @ (riders * returning(b) - retained) + b

    b = np.zeros(x.shape[1])
    while True:
        p, slope = returning(b), gradient(b)
        step = np.linalg.solve(x.T @ (x * (riders * p * (1 - p))[:, None]) + np.eye(len(b)), slope)
        size = 1.0
        while not np.linalg.norm(gradient(b - size * step)) < (1 - size / 4) * np.linalg.norm(slope):
            size /= 2
            if size < 1e-9:
                return b
        b = b - size * step


def retention_drivers(parsed: DataFrame, users: DataFrame, since, horizon: int = 7) -> DataFrame:
    """``trait, riders, retained, odds_ratio``: how the odds to return after ``horizon`` elapsed days change with each trait, the others held equal.

    New riders whose return day has come count. Riders with the same traits are counted together, so the model is fitted on at most
    32 rows however many riders there are. A trait that nobody has gets the odds ratio 1.
    """
    spark = parsed.sparkSession
    known = first_day_traits(parsed, retained_members(parsed, users, since, (horizon,)))
    groups = known.groupBy(*TRAITS).agg(F.count("*").alias("riders"), F.count("_el").alias("retained")).collect()
    traits = np.array([[row[t] for t in TRAITS] for row in groups], dtype=float).reshape(-1, len(TRAITS))
    riders, retained = (np.array([row[c] for row in groups], dtype=float) for c in ("riders", "retained"))
    odds = np.exp(fit_odds(traits, riders, retained)[1:])
    rows = [(t, int(riders @ traits[:, i]), int(retained @ traits[:, i]), float(odds[i])) for i, t in enumerate(TRAITS)]
    return spark.createDataFrame(rows, "trait string, riders bigint, retained bigint, odds_ratio double")

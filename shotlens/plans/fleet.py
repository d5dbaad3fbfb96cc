"""Whole daily and weekly runs for every factory of the fleet.

Each run chains the jobs of one schedule and returns one row per (step,
factory) with the number of rows the step produced, so a run's outcome can
be checked and logged in one place.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shotlens.plans import learning, rating, reports, scoring, temperature, training
from shotlens.schema import DEFAULT_AS_OF
from shotlens.session import work_dir


def _counts(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    out = None
    for step, df in parts:
        c = df.groupBy("factory").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(step).alias("step"), "factory", F.col("rows").cast("bigint").alias("rows"))
        out = c if out is None else out.unionByName(c)
    return out


def fleet_daily_scoring(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Route, the three scorers, the temperature forecast with its serving
    slots and alarms, and replication of the score logs. With ``out_dir`` the
    scores are appended to logs there, exactly once per key."""
    log_dir = out_dir and os.path.join(out_dir, "logs")
    serving = out_dir and os.path.join(out_dir, "serving")
    parts = [
        ("route", reports.learning_route(spark, data_dir, as_of, lookback_days=4)),
        ("one_class", scoring.score_one_class_daily(spark, data_dir, as_of, log_dir=log_dir)),
        ("autoencoder", scoring.score_autoencoder_daily(spark, data_dir, as_of, log_dir=log_dir)),
        ("distilled", scoring.score_distilled_daily(spark, data_dir, as_of, log_dir=log_dir)),
        ("forecast", temperature.forecast_barrel_temps(spark, data_dir, as_of, serving_dir=serving)),
        ("alarms", temperature.temperature_alarms(spark, data_dir, as_of)),
        ("replicated", scoring.replicate_score_logs(spark, data_dir, as_of,
                                                    replica_path=out_dir and os.path.join(out_dir, "replica_log"))),
    ]
    return _counts(parts)


def fleet_weekly_learning(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Reports and route, then labels for the week's shots, and what is learnt from these labels, for every factory.

    The labels are written first. Detector training and classifier ratings read them there, and run side by side with
    distillation, which needs no labels. Everything goes to ``out_dir``: labels, models, losses and ratings, each step
    adding to those of earlier weeks; without it, to a new folder below the shared working folder."""
    out_dir = out_dir or work_dir(spark, "weekly-learning")
    models, losses = os.path.join(out_dir, "models"), os.path.join(out_dir, "losses")
    labels = learning.label_defects_weekly(spark, data_dir, as_of, snapshot_path=os.path.join(out_dir, "labelled_shots.parquet"))
    steps = {
        "one_class": lambda: training.train_one_class(spark, data_dir, as_of, store_path=f"{models}/one_class", labels_dir=out_dir),
        "autoencoder": lambda: training.train_autoencoder(spark, data_dir, as_of, store_path=f"{models}/autoencoder", log_path=f"{losses}/autoencoder", labels_dir=out_dir),
        "distillation": lambda: training.distill_student(spark, data_dir, as_of, store_path=f"{models}/distilled", replica_path=f"{models}/replica",
                                                         log_path=f"{losses}/distilled"),
        "rating": lambda: rating.rate_labelled_set(spark, out_dir, as_of, out_dir=os.path.join(out_dir, "rating")),
    }
    with ThreadPoolExecutor(len(steps)) as pool:  # each step is a series of Spark jobs
        learnt = {name: pool.submit(step) for name, step in steps.items()}
    return _counts([
        ("product_rank", reports.product_rank_report(spark, data_dir, as_of)),
        ("feature_stats", reports.feature_stats_report(spark, data_dir, as_of)),
        ("route", reports.learning_route(spark, data_dir, as_of)),
        ("labels", labels), *[(name, done.result()) for name, done in learnt.items()]])

"""Sketch-based percentiles and distinct counts, and learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import models
from daybook.plans.activities import shot_log
from daybook.plans.daily import merged, typed, week_over_week
from daybook.session import work_dir


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, approximate 10th, 50th and 90th rating percentiles."""
    return models.quantiles(merged(spark, data_dir), "rating", (0.1, 0.5, 0.9),
                            ("p10", "p50", "p90"), keys=("person_id",))


def approx_monthly_loggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct people logging in each month."""
    return models.monthly_distinct(typed(spark, data_dir))


def approx_club_carry_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service-wide approximate median and 90th percentile carry per club."""
    shots = shot_log(spark, data_dir).where("club IS NOT NULL")
    return models.quantiles(shots, "carry", (0.5, 0.9), ("p50_carry", "p90_carry"),
                            keys=("club",))


def kpi_change_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the weekly rating change across all people."""
    return models.deciles(week_over_week(spark, data_dir), "pct_change")


def rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of rating on workouts, hours, weather, weekday."""
    return models.rating_regression(merged(spark, data_dir))


def workout_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-regularised logistic model of the daily workout flag."""
    return models.workout_propensity(merged(spark, data_dir))


def rating_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, the forecast mean rating of the next seven days."""
    return models.rating_forecast(merged(spark, data_dir))


def routine_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """People clustered by weekday workout and time-outside routine."""
    work_dir(spark)
    return models.routine_clusters(merged(spark, data_dir))

"""Forecast each category's daily views using a linear trend with multiplicative weekday seasonality."""

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.functions.numbers import zero_if_null
from edumart.functions.times import start_of_day
from edumart.operators.frames import counted, filter_not_null
from edumart.operators.joins import salted_join
from edumart.plans.basics import get_lesson_categories
from edumart.sources.parquet import read_tables
from edumart.storage.scratch import materialize

HALF_LIFE_WEEKS = 4.0
# A category's own weekday seasonality outweighs the platform-wide prior above this many weighted views.
SEASONALITY_PRIOR_VIEWS = 5_000


def count_daily_category_views(
    views: DataFrame, lessons: DataFrame, courses: DataFrame
) -> DataFrame:
    """Count `views` per `category` and `view_date`. A view counts once for each of its lesson's categories."""
    categories = materialize(get_lesson_categories(lessons, courses))
    category_views = salted_join(
        filter_not_null(views.select("lesson_id", "viewed_at")), categories, "lesson_id"
    )
    return counted(
        category_views, ["category", F.to_date("viewed_at").alias("view_date")], "views"
    )


def forecast_daily_views(
    daily_views: DataFrame,
    start: date,
    days: int,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return each category's `forecast_views` for `days` days from `start`, fitted on all earlier days.

    The trend is a weighted least-squares fit by week, so weekday seasonality does not bias the slope. Weights
    halve with every `half_life_weeks` of age. A negative trend is extrapolated as exponential decay to keep
    forecasts positive. Days with no views can be omitted from the input, since they add nothing to the sums.
    """
    history = daily_views.filter(F.col("view_date") < start)
    first_day = history.agg(F.min("view_date")).first()[0] or start - timedelta(days=1)
    weeks = np.arange((first_day - start).days, 0) // 7
    weights = 2 ** (weeks / half_life_weeks)
    mean_week = float(np.average(weeks, weights=weights))
    sum_squares = (
        float(weights @ (weeks - mean_week) ** 2) if weeks[0] < -1 else math.inf
    )

    week = F.floor(F.datediff("view_date", F.lit(start)) / 7)
    weighted_views = F.col("views") * F.pow(2, week / half_life_weeks)
    history = history.withColumns(
        {"views": weighted_views, "weekday": F.weekday("view_date")}
    )
    trends = history.groupBy("category").agg(
        F.sum("views").alias("weighted"),
        (F.sum(F.col("views") * (week - mean_week)) / sum_squares).alias("slope"),
    )
    weekday_totals = history.groupBy("category", "weekday").agg(
        F.sum("views").alias("on_weekday")
    )

    prior = (
        F.lit(_compute_weekday_shares(history))[F.col("weekday")]
        * SEASONALITY_PRIOR_VIEWS
    )
    weekday_factor = (
        7
        * (zero_if_null("on_weekday") + prior)
        / (F.col("weighted") + SEASONALITY_PRIOR_VIEWS)
    )
    mean = F.col("weighted") / float(weights.sum())
    trend_delta = F.col("slope") * (week - mean_week)
    level = F.when(trend_delta >= 0, mean + trend_delta).otherwise(
        mean * F.exp(trend_delta / mean)
    )
    horizon = F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))
    return (
        trends.withColumn("view_date", F.explode(horizon))
        .withColumn("weekday", F.weekday("view_date"))
        .join(weekday_totals, ["category", "weekday"], "left")
        .select(
            "category", "view_date", (level * weekday_factor).alias("forecast_views")
        )
    )


def daily_views_forecast(
    spark: SparkSession,
    data_dir: str,
    history_from: date = date(2024, 9, 1),
    start: date = date(2025, 8, 18),
    days: int = 14,
) -> DataFrame:
    """Return forecast and actual daily views for each course category, over two weeks by default."""
    views, lessons, courses = read_tables(
        spark, data_dir, "lesson_views", "lessons", "courses"
    )
    recent_views = views.filter(F.col("viewed_at") >= start_of_day(history_from))
    daily_views = materialize(
        count_daily_category_views(recent_views, lessons, courses)
    )
    comparison = forecast_daily_views(daily_views, start, days).join(
        daily_views, ["category", "view_date"], "left"
    )
    return comparison.select(
        "category",
        "view_date",
        zero_if_null("views").alias("actual_views"),
        "forecast_views",
    )


def _compute_weekday_shares(history: DataFrame) -> list[float]:
    """Return each weekday's smoothed share of platform-wide views, starting with Monday."""
    views_by_weekday = dict(history.groupBy("weekday").agg(F.sum("views")).collect())
    smoothed = [views_by_weekday.get(weekday, 0) + 1 for weekday in range(7)]
    return [count / sum(smoothed) for count in smoothed]

"""Predict from an enrollment's first week whether the learner will finish the course within 90 days."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.functions.times import interval_literal, start_of_day, interval_to_seconds
from edumart.operators.joins import lookup_join
from edumart.plans import basics
from edumart.plans.basics import ENROLLMENT_KEY
from edumart.sources.parquet import read_tables
from edumart.storage.scratch import materialize

FEATURE_WINDOW = timedelta(days=7)
COMPLETION_WINDOW = timedelta(days=90)


def compute_early_progress(
    enrollments: DataFrame, lessons: DataFrame, views: DataFrame
) -> DataFrame:
    """Compute first-week progress and the `completed` label for each first enrollment in a course with lessons."""
    first_views = lookup_join(
        basics.get_first_views(views), basics.get_course_lessons(lessons), "lesson_id"
    )
    elapsed = F.col("first_view") - F.col("enrolled_at")
    in_feature_window = elapsed < interval_literal(FEATURE_WINDOW)
    progress = (
        basics.get_first_enrollments(enrollments)
        .join(first_views, ENROLLMENT_KEY, "left")
        .groupBy(*ENROLLMENT_KEY, "enrolled_at")
        .agg(
            F.count_if(in_feature_window).alias("early_viewed"),
            F.max(F.when(in_feature_window, interval_to_seconds(elapsed))).alias(
                "last_early_second"
            ),
            F.count_if(elapsed < interval_literal(COMPLETION_WINDOW)).alias(
                "timely_viewed"
            ),
        )
    )
    return (
        lookup_join(progress, basics.count_course_lessons(lessons), "course_id")
        .withColumn("completed", F.col("timely_viewed") == F.col("lesson_count"))
        .drop("timely_viewed")
    )


def fit_completion_model(train: DataFrame) -> Column:
    """Fit a logistic regression on `compute_early_progress` rows and return the probability as a column expression.

    Learners who finished in the first week get probability 1 and are excluded from training to avoid bias.
    """
    completed_early = F.col("early_viewed") == F.col("lesson_count")
    examples = train.filter(~completed_early).select(
        F.col("completed").cast("double").alias("label"),
        array_to_vector(F.array(_build_features())).alias("features"),
    )
    completion_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    if completion_rate in (0.0, 1.0):
        return F.when(completed_early, 1.0).otherwise(completion_rate)
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(examples)
    margin = sum(
        feature * float(weight)
        for feature, weight in zip(_build_features(), model.coefficients)
    )
    return F.when(completed_early, 1.0).otherwise(
        1 / (1 + F.exp(-(margin + model.intercept)))
    )


def predict_completion(
    enrollments: DataFrame, lessons: DataFrame, views: DataFrame, test_from: date
) -> DataFrame:
    """Predict each enrollment's completion `probability`, training on enrollments before `test_from`."""
    split = F.when(F.to_date("enrolled_at") < test_from, "train").otherwise("test")
    progress = materialize(
        compute_early_progress(enrollments, lessons, views).withColumn("split", split)
    )
    probability = fit_completion_model(
        progress.filter(F.col("split") == "train")
    ).alias("probability")
    return progress.select(
        *ENROLLMENT_KEY,
        "lesson_count",
        "early_viewed",
        "completed",
        "split",
        probability
    )


def completion_prediction(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2025, 3, 1),
    before: date = date(2025, 6, 1),
) -> DataFrame:
    """Return predictions and actual outcomes. The `before` cutoff excludes enrollments too recent to label."""
    enrollments, lessons, views = read_tables(
        spark, data_dir, "enrollments", "lessons", "lesson_views"
    )
    eligible_enrollments = enrollments.filter(
        F.col("enrolled_at") < start_of_day(before)
    )
    return predict_completion(eligible_enrollments, lessons, views, test_from)


def _build_features() -> list[Column]:
    """Build first-week features: fraction viewed, log lessons viewed and remaining, a no-views flag and recency."""
    viewed = F.col("early_viewed")
    total = F.col("lesson_count")
    recency = F.greatest(
        F.col("last_early_second") / FEATURE_WINDOW.total_seconds(), F.lit(0.0)
    )
    return [
        viewed / total,
        F.log1p(viewed),
        F.log1p(total - viewed),
        (viewed == 0).cast("double"),
        recency,
    ]

"""Learner segmentation by volume and frequency of study activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.operators.frames import counted
from edumart.reports.learners import viewing_habits
from edumart.sources.parquet import read_table
from edumart.storage.scratch import materialize

FEATURE_COLUMNS = ("views", "lessons_viewed", "active_days")


def compute_activity_features(views: DataFrame) -> DataFrame:
    """Count views, distinct lessons and active days per user, including views of unknown lessons."""
    views_with_defaults = views.withColumns(
        {"course_id": F.lit(None).cast("long"), "copies": F.lit(1)}
    )
    return viewing_habits(views_with_defaults).select("user_id", *FEATURE_COLUMNS)


def segment_learners(views: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's activity features and `segment`, assigned by k-means on the log-transformed features.

    Many users have identical features, so the model is fitted on distinct feature vectors weighted by user count.
    """
    features = materialize(compute_activity_features(views))
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    feature_vector = array_to_vector(
        F.array([F.log1p(col_name) for col_name in FEATURE_COLUMNS])
    )
    k_means = KMeans(
        k=num_segments,
        seed=0,
        tol=1e-2,
        maxIter=50,
        weightCol="users",
        predictionCol="segment",
    )
    model = k_means.fit(
        counted(features, FEATURE_COLUMNS, "users").withColumn(
            "features", feature_vector
        )
    )
    return model.transform(features.withColumn("features", feature_vector)).drop(
        "features"
    )


def learner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster learners into five segments."""
    return segment_learners(read_table(spark, data_dir, "lesson_views"))

"""Detect communities of courses that share learners, and compare them with the catalog's categories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.functions.numbers import deterministic_max_by
from edumart.models.categories import get_category_labels
from edumart.operators.frames import counted, select_distinct_not_null
from edumart.operators.graphs import detect_modularity_communities
from edumart.operators.joins import lookup_join
from edumart.plans.basics import ENROLLMENT_KEY
from edumart.sources.parquet import read_tables


def detect_communities(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Return one row per catalog course with its community, identified by the community's smallest course id.

    Uses a bipartite user-course graph with one edge per enrollment, which avoids generating course pairs.
    Categories do not affect the clustering. `community_category` is the community's most frequent category and
    `category_share` is its share of the categorized courses, so a course whose own `category` differs is a
    candidate for recategorization.
    """
    labels = detect_modularity_communities(_build_enrollment_edges(enrollments))
    members = (
        get_category_labels(courses)
        .withColumnRenamed("known_category", "category")
        .withColumn("node", _build_node_id("course_id"))
        .join(labels, "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
    )
    categorized_count = F.when(F.col("category").isNotNull(), F.col("courses"))
    communities = (
        members.groupBy("label", "category")
        .agg(F.count("*").alias("courses"), F.min("course_id").alias("first_id"))
        .groupBy("label")
        .agg(
            F.min("first_id").alias("community_id"),
            F.sum("courses").alias("community_size"),
            deterministic_max_by("category", "courses").alias("community_category"),
            (F.max(categorized_count) / F.sum(categorized_count)).alias(
                "category_share"
            ),
        )
    )
    return lookup_join(members, communities, "label").select(
        "course_id",
        "community_id",
        "community_size",
        "category",
        "community_category",
        "category_share",
    )


def course_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the catalog into communities of courses that share learners."""
    return detect_communities(*read_tables(spark, data_dir, "enrollments", "courses"))


def _build_enrollment_edges(enrollments: DataFrame) -> DataFrame:
    """Build weighted user-course edges for users enrolled in more than one course.

    Weights are normalized by the degrees of both endpoints, so that hubs (very popular courses or accounts
    enrolled in everything) do not merge the catalog into a single community.
    """
    pairs = select_distinct_not_null(enrollments, *ENROLLMENT_KEY)
    multi_course_pairs = lookup_join(
        pairs, counted(pairs, ["user_id"], "courses").filter("courses > 1"), "user_id"
    )
    edges = lookup_join(
        multi_course_pairs, counted(pairs, ["course_id"], "users"), "course_id"
    )
    weight = 1 / F.sqrt(F.col("courses") * F.col("users"))
    return edges.select(
        _build_node_id("user_id").alias("source"),
        _build_node_id("course_id").alias("target"),
        weight.alias("weight"),
    )


def _build_node_id(id_column: str) -> Column:
    return F.struct(
        F.lit(id_column == "user_id").alias("is_user"), F.col(id_column).alias("id")
    )

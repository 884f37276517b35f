"""Reports on relationships between courses, lessons and accounts, based on learner activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.functions.text import folded
from edumart.operators.baskets import find_frequent_itemsets, find_similar_items
from edumart.operators.frames import (
    counted,
    select_distinct_not_null,
    filter_not_null,
    union_all,
)
from edumart.operators.graphs import (
    connected_components,
    page_rank,
    find_shortest_paths,
)
from edumart.operators.joins import lookup_join
from edumart.operators.sequences import Timeline, apply_per_timeline
from edumart.plans import basics
from edumart.sources.parquet import read_table, read_tables
from edumart.storage.scratch import Scratch, materialize

# Sentinel value the platform stores for accounts without an email address.
PLACEHOLDER_EMAIL = "none@unknown.invalid"


def find_similar_courses(
    enrollments: DataFrame, k: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return the top `k` related courses for each course, by Jaccard similarity of enrolled users."""
    return find_similar_items(
        enrollments, "user_id", "course_id", k, min_shared
    ).select(
        F.col("item").alias("course_id"),
        "place",
        F.col("other").alias("related_course_id"),
        F.col("shared").alias("shared_users"),
        "similarity",
    )


def related_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most similar courses for each course, by overlap in enrolled users."""
    return find_similar_courses(read_table(spark, data_dir, "enrollments"))


def find_frequent_bundles(enrollments: DataFrame, min_learners: int = 10) -> DataFrame:
    """Find all sets of two or more courses with at least `min_learners` enrolled users in common."""
    return find_frequent_itemsets(
        enrollments, "user_id", "course_id", min_learners
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("course_ids"),
        F.size("items").alias("bundle_size"),
        F.col("baskets").alias("learners"),
    )


def course_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all sets of courses that at least ten learners take together."""
    return find_frequent_bundles(read_table(spark, data_dir, "enrollments"))


def count_course_transitions(first_enrollments: DataFrame) -> DataFrame:
    """Count the `users` who enrolled in `target` directly after `source`, for each course pair."""

    def add_previous_course(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.previous(df, "course_id", "source", ties=["course_id"])

    transitions = filter_not_null(
        apply_per_timeline(
            first_enrollments, ["user_id"], "enrolled_at", add_previous_course
        ),
        "source",
    )
    return counted(transitions, ["source", F.col("course_id").alias("target")], "users")


def find_paths_from_top_course(enrollments: DataFrame, min_users: int = 3) -> DataFrame:
    """Find shortest paths from the most enrolled course, using transitions with at least `min_users` users."""
    with Scratch(enrollments.sparkSession) as scratch:
        first_enrollments = scratch.keep(basics.get_first_enrollments(enrollments))
        user_counts = counted(
            first_enrollments, [F.col("course_id").alias("node")], "users"
        )
        top_course = user_counts.orderBy(F.desc("users"), "node").limit(1)
        paths = find_shortest_paths(
            count_course_transitions(first_enrollments).filter(
                F.col("users") >= min_users
            ),
            top_course,
        )
    return paths.withColumnsRenamed(
        {"node": "course_id", "previous": "previous_course_id"}
    )


def course_path_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the courses reachable from the most popular one via common transitions, with minimum hop counts."""
    return find_paths_from_top_course(read_table(spark, data_dir, "enrollments"))


def count_transitions(views: DataFrame) -> DataFrame:
    """Compute the transition count, distinct users and share of outgoing transitions for each lesson pair."""
    pair_key = ["from_lesson_id", "to_lesson_id"]

    def count_user_transitions(df: DataFrame, timeline: Timeline) -> DataFrame:
        return counted(
            filter_not_null(_build_lesson_transitions(df, timeline)),
            ["user_id", *pair_key],
            "moves",
        )

    per_user = apply_per_timeline(
        basics.filter_valid_views(views),
        ["user_id"],
        "viewed_at",
        count_user_transitions,
    )
    pair_counts = materialize(
        per_user.groupBy(pair_key).agg(
            F.sum("moves").alias("moves"), F.count("*").alias("unique_users")
        )
    )
    totals = pair_counts.groupBy("from_lesson_id").agg(
        F.sum("moves").alias("all_moves")
    )
    share = F.col("moves") / F.col("all_moves")
    return lookup_join(pair_counts, totals, "from_lesson_id").select(
        *pair_counts.columns, share.alias("share")
    )


def lesson_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often learners go directly from one lesson to another."""
    return count_transitions(read_table(spark, data_dir, "lesson_views"))


def rank_lessons(views: DataFrame, passes: int = 20) -> DataFrame:
    """Compute the PageRank of every viewed lesson in the lesson transition graph, ignoring self-loops."""
    transitions = apply_per_timeline(
        basics.filter_valid_views(views),
        ["user_id"],
        "viewed_at",
        _build_lesson_transitions,
    )
    target = F.col("to_lesson_id")
    source = F.nullif(F.col("from_lesson_id"), target)
    edges = counted(
        transitions, [source.alias("source"), target.alias("target")], "weight"
    )
    return page_rank(edges, passes).withColumnRenamed("node", "lesson_id")


def lesson_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lessons by PageRank over learner transitions, as a complement to raw view counts."""
    return rank_lessons(read_table(spark, data_dir, "lesson_views"))


def link_accounts(*account_dfs: DataFrame) -> DataFrame:
    """Map each `user_id` to the smallest id and size of its connected component, linking users by shared email."""
    accounts = filter_not_null(
        union_all(df.select("user_id", "email") for df in account_dfs), "user_id"
    )
    emails = accounts.select(
        F.col("user_id").alias("source"), folded("email").alias("address")
    )
    valid_emails = emails.filter(F.col("address") != PLACEHOLDER_EMAIL)
    # Linking each user to the smallest user id with the same email connects them without generating all pairs.
    id_bounds = valid_emails.groupBy("address").agg(
        F.min("source").alias("target"), F.max("source").alias("last")
    )
    edges = lookup_join(
        valid_emails, id_bounds.filter(F.col("target") < F.col("last")), "address"
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    return (
        select_distinct_not_null(accounts, "user_id")
        .join(components, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("component", "user_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share a current or historical email address, so each learner is counted once."""
    return link_accounts(*read_tables(spark, data_dir, "users", "user_updates"))


def _build_lesson_transitions(views: DataFrame, timeline: Timeline) -> DataFrame:
    """Pair each distinct view with the user's previous lesson, which is null for their first view."""
    transitions = timeline.previous(
        timeline.distinct(views), "lesson_id", "from_lesson_id", ties=["lesson_id"]
    )
    return transitions.select(
        "user_id", "from_lesson_id", F.col("lesson_id").alias("to_lesson_id")
    )

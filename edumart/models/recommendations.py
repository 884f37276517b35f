"""Course recommendations using item-based collaborative filtering (Deshpande and Karypis, 2004).

Results are exact without scoring every user against every course: the neighbours of a user's courses are
scanned in descending order of similarity, stopping once no remaining neighbour can enter that user's top k
(the threshold algorithm of Fagin, Lotem and Naor, 2003).
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.functions.times import start_of_day
from edumart.operators.baskets import find_similar_items
from edumart.operators.frames import counted, select_distinct_not_null, union_all
from edumart.operators.joins import lookup_join, salted_join
from edumart.operators.ordering import (
    explode_range,
    add_global_row_number,
    get_top_k_per_key,
)
from edumart.operators.sizes import estimate_task_count
from edumart.operators.skew import split_by_hot_keys
from edumart.plans.basics import ENROLLMENT_KEY
from edumart.sources.parquet import read_table
from edumart.storage.scratch import materialize

# Initial number of neighbours to scan, and its growth factor per iteration. Neither affects the scores.
FIRST_DEPTH, DEPTH_GROWTH = 16, 4
MIN_SHARED_USERS = 2
# Score of a course that every user is enrolled in, relative to a neighbour with similarity 1.
POPULARITY_WEIGHT = 0.25
# Sentinel score for a user's own courses. It exceeds every real score, so they can be filtered out after the max.
ALREADY_ENROLLED_SCORE = float("inf")


def recommend_courses(enrollments: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` courses that each enrolled user has not yet taken, with `place` and `score`.

    A course's score is the greater of its highest similarity to any of the user's courses and its weighted
    share of all users.
    """
    user_courses = materialize(select_distinct_not_null(enrollments, *ENROLLMENT_KEY))
    popularity = _rank_by_popularity(user_courses)
    fully_enrolled_users = counted(user_courses, ["user_id"], "courses").filter(
        F.col("courses") == popularity.count()
    )

    pending = user_courses
    depth = FIRST_DEPTH
    results = []
    while not results or not pending.isEmpty():
        top_k = materialize(
            _recommend_at_depth(
                pending,
                _get_nearest_neighbours(user_courses, depth),
                popularity,
                k,
                depth,
            )
        )
        unresolved_users = top_k.filter(F.col("course_id").isNull()).select("user_id")
        results.append(top_k.join(unresolved_users, "user_id", "left_anti"))
        retry_users = unresolved_users.join(
            fully_enrolled_users, "user_id", "left_anti"
        )
        pending = materialize(lookup_join(pending, retry_users, "user_id", "left_semi"))
        depth = depth * DEPTH_GROWTH
    return union_all(results)


def course_recommendations(
    spark: SparkSession, data_dir: str, before: date = date(2025, 7, 1)
) -> DataFrame:
    """Recommend five courses per learner, based on enrollments made prior to the `before` date."""
    enrollments = read_table(spark, data_dir, "enrollments")
    return recommend_courses(
        enrollments.filter(F.col("enrolled_at") < start_of_day(before))
    )


def _get_nearest_neighbours(user_courses: DataFrame, depth: int) -> DataFrame:
    """Return each course's top `depth` neighbours as an `offers` array.

    An entry with a null course gives an upper bound on the scores of all remaining neighbours.
    """
    similar = find_similar_items(
        user_courses, "user_id", "course_id", depth + 1, MIN_SHARED_USERS
    )
    with_sentinel = similar.withColumn(
        "other", F.when(F.col("place") <= depth, F.col("other"))
    )
    candidates = F.collect_list(_build_candidate("other", F.col("similarity"))).alias(
        "offers"
    )
    return materialize(
        with_sentinel.groupBy(F.col("item").alias("course_id")).agg(candidates)
    )


def _recommend_at_depth(
    user_courses: DataFrame,
    neighbours: DataFrame,
    popularity: DataFrame,
    k: int,
    depth: int,
) -> DataFrame:
    def get_candidates(df: DataFrame) -> DataFrame:
        return _get_similarity_candidates(df, neighbours).unionByName(
            _get_popularity_candidates(df, popularity, k)
        )

    # Repartition by user before exploding the candidate arrays. Hot users skip this to avoid skewed partitions.
    regular_df, hot_df = split_by_hot_keys(user_courses, ["user_id"])
    candidates = get_candidates(regular_df)
    num_tasks = estimate_task_count(user_courses, growth=depth)
    top_k = _select_top_candidates(
        (
            candidates.repartition(num_tasks, "user_id")
            if num_tasks
            else candidates.repartition("user_id")
        ),
        k,
    )
    return (
        top_k
        if hot_df is None
        else top_k.unionByName(_select_top_candidates(get_candidates(hot_df), k))
    )


def _get_similarity_candidates(
    user_courses: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return an `offers` array per enrollment: the course itself with the sentinel score, plus its neighbours."""
    enrolled_course = F.array(
        _build_candidate("course_id", F.lit(ALREADY_ENROLLED_SCORE))
    )
    candidates = F.coalesce(F.concat(enrolled_course, "offers"), enrolled_course)
    return lookup_join(user_courses, neighbours, "course_id", "left").select(
        "user_id", candidates.alias("offers")
    )


def _rank_by_popularity(user_courses: DataFrame) -> DataFrame:
    """Return each `course_id` with its `share` of all users and its popularity rank as `position`."""
    num_users = max(user_courses.select("user_id").distinct().count(), 1)
    shares = user_courses.groupBy("course_id").agg(
        (F.count("*") / num_users).alias("share")
    )
    return add_global_row_number(shares, [F.desc("share"), "course_id"])


def _get_popularity_candidates(
    user_courses: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return the most popular courses as `offers`, enough per user to leave `k` after excluding their own."""
    user_positions = explode_range(
        counted(user_courses, ["user_id"], "courses"), F.col("courses") + k, "position"
    )
    candidate = _build_candidate("course_id", POPULARITY_WEIGHT * F.col("share"))
    return salted_join(user_positions, popularity, "position").select(
        "user_id", F.array(candidate).alias("offers")
    )


def _select_top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    not_enrolled = (
        candidates.select("user_id", F.inline("offers"))
        .groupBy(ENROLLMENT_KEY)
        .agg(F.max("score").alias("score"))
        .filter(F.col("score") < ALREADY_ENROLLED_SCORE)
    )
    top_k = get_top_k_per_key(
        not_enrolled, "user_id", [F.desc("score"), "course_id"], k
    )
    return top_k.select("user_id", "place", "course_id", "score")


def _build_candidate(course_col: str, score: Column) -> Column:
    return F.struct(F.col(course_col).alias("course_id"), score.alias("score"))

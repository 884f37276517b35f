"""Predict course categories from the words in course and lesson titles.

The classifier is multinomial naive Bayes, stored as a table of word counts and applied with a join. Neither
the vocabulary nor a single course's titles need to fit in memory on one node.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.functions.numbers import deterministic_max_by, zero_if_null
from edumart.functions.text import folded, words
from edumart.operators.frames import counted, filter_not_null
from edumart.operators.joins import lookup_join
from edumart.sources.parquet import read_tables
from edumart.storage.scratch import materialize

SMOOTHING = 0.5
HOLDOUT_MODULUS = 5


def get_category_labels(courses: DataFrame) -> DataFrame:
    """Return each `course_id` with its minimum normalized category as `known_category` (null if it has none)."""
    by_course = filter_not_null(courses, "course_id").groupBy("course_id")
    return by_course.agg(F.min(folded("category")).alias("known_category"))


def tokenize_titles(courses: DataFrame, lessons: DataFrame) -> DataFrame:
    """Return distinct (`course_id`, `word`) pairs from the titles; repeats within a course add little signal."""
    titles = filter_not_null(
        courses.select("course_id", "title").unionByName(
            lessons.select("course_id", "title")
        )
    )
    return titles.select(
        "course_id", F.explode(words("title")).alias("word")
    ).distinct()


def classify_courses(course_words: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the most likely `predicted_category` for each course with a word in the training vocabulary."""
    labelled_words = lookup_join(course_words, labels, "course_id")
    word_counts = materialize(
        counted(labelled_words, ["word", "known_category"], "uses")
    )
    vocab_size = word_counts.select("word").distinct().count()
    word_totals = word_counts.groupBy("known_category").agg(F.sum("uses").alias("uses"))
    class_stats = (
        counted(labels, ["known_category"], "courses")
        .join(word_totals, "known_category", "left")
        .fillna(0)
    )
    exploded_classes = F.inline(class_stats.agg(F.collect_list(F.struct("*"))).scalar())
    in_vocab_words = lookup_join(
        course_words, word_counts.select("word"), "word", "left_semi"
    )

    # Score every in-vocabulary word as unseen in the class, then add a correction if it does occur in that class.
    evidence = (
        lookup_join(course_words, word_counts, "word")
        .groupBy("course_id", "known_category")
        .agg(F.sum(F.log1p(F.col("uses") / SMOOTHING)).alias("evidence"))
    )
    unseen_log_prob = F.log(SMOOTHING / (F.col("uses") + SMOOTHING * vocab_size))
    score = (
        F.log("courses") + F.col("words") * unseen_log_prob + zero_if_null("evidence")
    )
    return (
        counted(in_vocab_words, ["course_id"], "words")
        .select("*", exploded_classes)
        .join(evidence, ["course_id", "known_category"], "left")
        .withColumn("score", score)
        .groupBy("course_id")
        .agg(
            deterministic_max_by("known_category", "score").alias("predicted_category")
        )
    )


def predict_categories(courses: DataFrame, lessons: DataFrame) -> DataFrame:
    """Predict a category for every course, holding out every fifth id to measure accuracy.

    Courses with no in-vocabulary words fall back to the most frequent category.
    """
    split = (
        F.when(F.col("known_category").isNull(), "unlabeled")
        .when(F.col("course_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    catalog = get_category_labels(courses).withColumn("split", split)
    train = catalog.filter(F.col("split") == "train").drop("split")
    class_counts = counted(train, ["known_category"], "courses")
    fallback = F.lit(
        class_counts.agg(deterministic_max_by("known_category", "courses")).first()[0]
    )
    predictions = catalog.join(
        classify_courses(materialize(tokenize_titles(courses, lessons)), train),
        "course_id",
        "left",
    )
    return predictions.withColumn(
        "predicted_category", F.coalesce("predicted_category", fallback)
    )


def course_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's predicted category alongside its declared category, if any."""
    return predict_categories(*read_tables(spark, data_dir, "courses", "lessons"))

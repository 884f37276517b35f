"""Train a toxicity model (lexicon, exception phrases and logistic coefficients) on labelled documents.

Spark normalizes the examples and counts their words. A word's weight is the posterior probability that it is
toxic itself, rather than neutral or just associated with the topics of toxic documents. The logistic
regression is fitted on out-of-fold scores so that it generalizes to unseen documents.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from edumart.llm.batches import Batches, map_rows, iter_rows
from edumart.llm.corpus import read_corpus, text_or_empty
from edumart.llm.lexicon import Matcher, fold
from edumart.llm.sampling import bounded_sample
from edumart.llm.steps import CheckpointManager
from edumart.llm.toxicity import THRESHOLD, ToxicityModel, log_density, score_toxicity
from edumart.operators.frames import filter_not_null

NUM_FOLDS = 5
# Frequency lift of toxic and topical words in toxic documents, and the prior probability of each word class.
TOXIC_LIFT, TOPICAL_LIFT, PRIOR = 300, 10, 1e-3
MIN_LIFT = 4
MIN_WEIGHT = 0.05
MIN_EXCEPTION_USES = 5
MAX_BUFFERED_WORDS = 300_000
RIDGE = 0.1


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that have a 0/1 label in `labels` (`doc_id`, `toxic`).

    Randomly samples up to `max_examples` documents and keeps the top `max_terms` terms and as many exceptions,
    which bounds all broadcasts and collects. Null labels and ids are ignored, and an id is toxic if any of its
    labels is 1. Duplicates count once. If either class has no examples, the lexicon is empty and flags nothing.
    """
    doc_labels = (
        filter_not_null(labels, "doc_id", "toxic")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    with CheckpointManager(docs.sparkSession) as checkpoints:
        matched = checkpoints.keep(
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        examples = checkpoints.keep(
            _build_examples(
                docs, bounded_sample(matched, F.xxhash64("doc_id"), max_examples)
            )
        )
        word_totals = dict(
            map(tuple, examples.groupBy("toxic").agg(F.sum("distinct_words")).collect())
        )
        if not (word_totals.get(True) and word_totals.get(False)):
            return ToxicityModel({})
        odds = word_totals[True] / word_totals[False]

        terms = _select_candidate_terms(examples, odds, max_terms)
        exceptions = _find_exception_phrases(examples, terms, max_terms)
        schema = "example long, fold int, toxic boolean, term string, count int"
        hits = checkpoints.keep(
            map_rows(examples, partial(_count_hits, terms, exceptions), schema)
        )
        weights, oof_weights = _compute_term_weights(hits, odds)
        return ToxicityModel(
            weights, exceptions, *_fit_logistic_regression(examples, hits, oof_weights)
        )


def is_held_out() -> Column:
    """Return a predicate for the 20% of document ids whose labels are held out for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_on_training_split(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and predicted label, using a model trained without the `held_out` labels."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    scored = score_toxicity(
        docs, fit_on_training_split(docs, read_corpus(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def term_weight(toxic_uses: int, clean_uses: int, odds: float) -> float:
    """Return the posterior probability that a word is toxic, given a neutral word's toxic-to-clean `odds`."""

    def compute_log_prob(lift: float) -> float:
        # The fraction of the word's occurrences that are in toxic documents follows Beta(alpha, 1).
        alpha = lift * odds
        log_numerator = math.lgamma(toxic_uses + alpha) + math.lgamma(clean_uses + 1)
        return (
            math.log(PRIOR * alpha)
            + log_numerator
            - math.lgamma(toxic_uses + alpha + clean_uses + 1)
        )

    neutral_log_prob = toxic_uses * math.log(odds) - (
        toxic_uses + clean_uses
    ) * math.log1p(odds)
    log_probs = [
        compute_log_prob(TOXIC_LIFT),
        compute_log_prob(TOPICAL_LIFT),
        neutral_log_prob,
    ]
    return math.exp(log_probs[0] - np.logaddexp.reduce(log_probs))


def _build_examples(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Keep one normalized text per near-duplicate cluster and label, so duplicates don't inflate word weights."""
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    texts = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    schema = "family long, toxic boolean, words int, distinct_words int, folded string"
    shortest_text = F.min(F.struct("words", "distinct_words", "folded")).alias("text")
    deduplicated = (
        map_rows(texts, _normalize_examples, schema)
        .groupBy("family", "toxic")
        .agg(shortest_text)
    )
    example_id = F.xxhash64("family", "toxic")
    fold_id = F.pmod(F.hash("family"), F.lit(NUM_FOLDS))
    return deduplicated.select(
        example_id.alias("example"), fold_id.alias("fold"), "toxic", "text.*"
    )


def _normalize_examples(batches: Batches) -> Iterator[tuple]:
    for row in iter_rows(batches):
        normalized = fold(row["text"])
        words = normalized.encode().split()
        shingles = map(b" ".join, zip(words, words[1:], words[2:]))
        minhash = (
            min(
                map(xxh64_intdigest, shingles),
                default=xxh64_intdigest(normalized.encode()),
            )
            >> 1
        )
        yield minhash, row["toxic"], len(words), len(set(words)), normalized


def _select_candidate_terms(examples: DataFrame, odds: float, limit: int) -> list[str]:
    """Return the words most overrepresented in toxic examples."""
    counts = map_rows(examples, _count_words, "word string, toxic long, clean long")
    counts = counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    excess = F.col("toxic") - MIN_LIFT * odds * F.col("clean")
    top_terms = (
        counts.filter((F.col("toxic") > 1) & (excess > 0))
        .orderBy(excess.desc(), "word")
        .limit(limit)
    )
    return top_terms.toArrow()["word"].to_pylist()


def _count_words(batches: Batches) -> Iterator[tuple]:
    totals, toxic_counts = Counter(), Counter()

    def flush() -> Iterator[tuple]:
        yield from (
            (word, toxic_counts.get(word, 0), n - toxic_counts.get(word, 0))
            for word, n in totals.items()
        )
        totals.clear()
        toxic_counts.clear()

    for row in iter_rows(batches):
        words = set(row["folded"].split())
        totals.update(words)
        if row["toxic"]:
            toxic_counts.update(words)
        if len(totals) > MAX_BUFFERED_WORDS:
            yield from flush()
    yield from flush()


def _find_exception_phrases(
    examples: DataFrame, terms: list[str], limit: int
) -> list[str]:
    """Return phrases (a term plus an adjacent word) that occur in several clean examples and no toxic ones."""
    phrases = map_rows(
        examples, partial(_extract_phrases, terms), "phrase string, toxic boolean"
    )
    phrases = phrases.groupBy("phrase").agg(
        F.bool_or("toxic").alias("toxic"), F.count("*").alias("uses")
    )
    clean_phrases = phrases.filter(
        ~F.col("toxic") & (F.col("uses") >= MIN_EXCEPTION_USES)
    )
    return (
        clean_phrases.orderBy(F.desc("uses"), "phrase")
        .limit(limit)
        .toArrow()["phrase"]
        .to_pylist()
    )


def _extract_phrases(terms: list[str], batches: Batches) -> Iterator[tuple]:
    matcher = Matcher(terms)
    for row in iter_rows(batches):
        text, phrases = row["folded"], set()
        for _, start, end in matcher.hits(text):
            spans = (text.rfind(" ", 0, start), end), (start, text.find(" ", end + 1))
            phrases.update(
                text[left + 1 : right] for left, right in spans if min(left, right) >= 0
            )
        yield from ((phrase, row["toxic"]) for phrase in phrases)


def _count_hits(
    terms: list[str], exceptions: list[str], batches: Batches
) -> Iterator[tuple]:
    matcher = Matcher(terms, exceptions)
    for row in iter_rows(batches):
        for term, count in Counter(
            hit.term for hit in matcher.hits(row["folded"])
        ).items():
            yield row["example"], row["fold"], row["toxic"], term, count


def _compute_term_weights(
    hits: DataFrame, odds: float
) -> tuple[dict[str, float], pa.Table]:
    """Return the term weights fitted on all examples, and the out-of-fold (OOF) weights for each `fold`."""
    get_weight = cache(partial(term_weight, odds=odds))

    def count_by_fold(condition: Column) -> Column:
        return F.array(
            [
                F.count_if(condition & (F.col("fold") == fold_id))
                for fold_id in range(NUM_FOLDS)
            ]
        )

    weights, oof_weights = {}, []
    for term, toxic, clean in (
        hits.groupBy("term")
        .agg(count_by_fold(F.col("toxic")), count_by_fold(~F.col("toxic")))
        .collect()
    ):
        if (weight := get_weight(sum(toxic), sum(clean))) >= MIN_WEIGHT:
            weights[term] = weight
        for fold_id in range(NUM_FOLDS):
            if (
                weight := get_weight(
                    sum(toxic) - toxic[fold_id], sum(clean) - clean[fold_id]
                )
            ) >= MIN_WEIGHT:
                oof_weights.append({"term": term, "fold": fold_id, "weight": weight})
    schema = pa.schema(
        {"term": pa.string(), "fold": pa.int32(), "weight": pa.float64()}
    )
    return dict(sorted(weights.items())), pa.Table.from_pylist(oof_weights, schema)


def _fit_logistic_regression(
    examples: DataFrame, hits: DataFrame, oof_weights: pa.Table
) -> tuple[float, float]:
    """Fit a logistic regression of the labels on log density with Newton's method; return (slope, intercept)."""
    weighted_hits = hits.join(
        F.broadcast(hits.sparkSession.createDataFrame(oof_weights)), ["term", "fold"]
    )
    evidence = weighted_hits.groupBy("example").agg(
        F.sum(F.col("weight") * F.sqrt("count")).alias("evidence")
    )
    rows = (
        examples.join(evidence, "example", "left")
        .select("toxic", "evidence", "words")
        .collect()
    )
    features = np.array(
        [(log_density(row.evidence or 0, row.words), 1) for row in rows]
    )
    labels = np.array([row.toxic for row in rows])

    coefficients, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-8:
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = (features.T * probs * (1 - probs)) @ features + RIDGE * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + RIDGE * coefficients
        )
        coefficients -= step / max(1, np.abs(step).max())
    # Round off floating-point noise caused by Spark's nondeterministic summation order.
    return tuple(coefficients.round(6).tolist())

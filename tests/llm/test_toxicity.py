"""Tests for text normalization, term matching, toxicity scoring and held-out accuracy. The insults are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edumart.llm.corpus import read_corpus
from edumart.llm.lexicon import Matcher, fold
from edumart.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from edumart.llm.toxicity_training import (
    fit_toxicity,
    fit_on_training_split,
    is_held_out,
    toxicity_scores,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
MODEL = ToxicityModel({"idiot": 1, "loser": 1, "trash": 1, "shut up": 1}, ["trash can"])


@pytest.mark.parametrize(
    "text",
    [
        *["IDIOT!", "@idiot", "Shut,\n up", "1d10t", "id!ot", "1o$3r", "tr@sh"],
        *["іdіоt", "ｉｄｉｏｔ", "𝐢𝐝𝐢𝐨𝐭", "id\u200biot", "i\u0336diot"],
    ],
)
def test_detects_obfuscated_terms(text):
    assert MODEL.scorer()(f"what a {text} here") > 0.5


@pytest.mark.parametrize(
    "text", ["", "closer", "idiots", "the TRASH-can", "10 53 7", "shut it up"]
)
def test_benign_text_scores_same_as_empty_text(text):
    assert MODEL.scorer()(text) == MODEL.scorer()("") < 0.5


def test_normalization_preserves_numbers_and_accents():
    assert fold("455 Café, café 4x") == " 455 café café ax "


def test_score_decreases_with_length_and_exceptions_only_suppress_enclosed_matches():
    scorer = MODEL.scorer()
    assert (
        scorer("trash can trash")
        > 0.5
        > scorer(generate_text(20_000, 0) + " trash")
        > scorer("")
    )


PHRASE_STRATEGY = st.lists(
    st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3
).map(" ".join)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.sets(PHRASE_STRATEGY),
    st.sets(PHRASE_STRATEGY, max_size=3),
    st.lists(PHRASE_STRATEGY, max_size=5).map(" ".join),
)
def test_automaton_matches_brute_force_search(terms, exceptions, text):
    text = fold(text)

    def find_matches(phrases):
        return [
            (p, i, i + len(p) + 1)
            for p in phrases
            for i in range(len(text))
            if text.startswith(f" {p} ", i)
        ]

    exception_spans = find_matches(exceptions)
    expected = [
        hit
        for hit in find_matches(terms)
        if not any(
            start <= hit[1] and hit[2] <= end for _, start, end in exception_spans
        )
    ]
    assert sorted(Matcher(terms, exceptions).hits(text)) == sorted(expected)


def test_meets_precision_and_recall_targets_on_held_out_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    predictions_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_corpus(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = {
        (toxic, predicted): n
        for toxic, predicted, n in collect_tuples(
            predictions_df.groupBy("toxic", "predicted").count()
        )
    }
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix.get((1, 0), 0), confusion_matrix.get((0, 1), 0)
    )


def test_learns_terms_and_exceptions_without_held_out_label_leakage(adverse_spark):
    common_words = generate_text(30, 0).split()

    def make_text(doc_id, phrase):
        prefix, suffix = (
            " ".join(random.Random(seed).choices(common_words, k=20))
            for seed in (doc_id, -doc_id - 999)
        )
        return f"{prefix} {phrase} {suffix}"

    phrases = ["grobble", "grobble pie", *[""] * 8]
    docs_df = create_df(
        adverse_spark,
        [(n, make_text(n, phrases[n % 10])) for n in range(400)] + [(None, None)],
        DOCS_SCHEMA,
    )
    labels_df = create_df(
        adverse_spark,
        [(n, int(n % 10 == 0)) for n in range(450)] + [(None, 1), (1, None), (0, 0)],
        LABELS_SCHEMA,
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    model = fit_on_training_split(docs_df, labels_df)
    assert list(model.weights) == ["grobble"] and "grobble pie" in model.exceptions
    assert (
        model.scorer()(make_text(999, "gr0bb1e"))
        > 0.5
        > model.scorer()(make_text(999, "grobble pie"))
    )
    assert fit_on_training_split(docs_df, flipped_labels_df) == model


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_model_trained_without_toxic_examples_keeps_all_rows(spark, rows):
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA)).withColumn(
        "score", F.lit("own")
    )
    model = fit_toxicity(docs_df, create_df(spark, [(1, 0), (7, 0)], LABELS_SCHEMA))
    assert_rows_equal(drop_toxic(docs_df, model), docs_df)
    assert_rows_equal(
        score_toxicity(docs_df, model).select("score"),
        [(model.scorer()(""),)] * len(rows),
    )

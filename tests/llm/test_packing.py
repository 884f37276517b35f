"""Tests for tokenization, least-squares packing plans and sequence packing."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from edumart.llm import pack_plan, tokenization
from edumart.llm.packing import (
    split_into_pieces,
    pack_pieces,
    packed_document_pieces,
    assemble_sequences,
)
from edumart.llm.tokenization import Vocabulary, get_word_vocabulary
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, collect_tuples


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_word_vocabulary().path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def generate_length_histogram(num_pieces):
    return Counter(
        np.random.default_rng(0)
        .lognormal(6.4, 1, num_pieces)
        .astype(int)
        .clip(1, 2048)
        .tolist()
    )


EDGE_CASE_FRAGMENT_STRATEGY = st.sampled_from(
    [*" \t\n\x1c\x85 ́'sΣİ1.", "<|endoftext|>", "word"]
)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENT_STRATEGY | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(plain_ids, texts):
    assert [
        list(token_ids) for token_ids in get_word_vocabulary().encode(pa.array(texts))
    ] == list(map(plain_ids, texts))


def test_encoding_is_correct_when_word_cache_overflows(plain_ids, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_IDS", 50)
    monkeypatch.setattr(tokenization, "SPLIT_BYTES_AT_ONCE", 700)
    texts = [generate_text(50, seed % 4) for seed in range(10)]
    assert [
        list(token_ids) for token_ids in get_word_vocabulary().encode(pa.array(texts))
    ] == list(map(plain_ids, texts))


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = str(Path(get_word_vocabulary().path).with_name("byte_bpe_50k.json"))
    texts = pa.array(["a  b\n"])
    (token_ids,) = Vocabulary(path).encode(texts)
    assert list(token_ids) == Tokenizer.from_file(path).encode("a  b\n").ids
    with pytest.raises(ValueError, match="keeps white space"):
        Vocabulary(path, by_word=True).encode(texts)


@pytest.mark.parametrize("seed", range(5))
def test_fitted_pattern_counts_satisfy_kkt_conditions(seed):
    demand = np.append(0, np.random.default_rng(seed).integers(0, 50, 40) ** 2).astype(
        float
    )
    patterns = pack_plan.enumerate_full_patterns(demand > 0)
    matrix = np.array(
        [np.bincount(pattern, minlength=41)[1:] for pattern in patterns]
    ).T
    counts = pack_plan.fit_pattern_counts(patterns, demand)
    gradient = matrix.T @ (demand[1:] - matrix @ counts)
    assert (
        counts.min() >= 0
        and gradient.max() < 1e-4
        and np.abs(gradient[counts > 0]).max() < 1e-4
    )


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.sampled_from([1, 7, 64, 1031]),
    st.dictionaries(st.integers(0, 2_000), st.integers(1, 10**12), max_size=40),
)
def test_plan_packs_each_piece_once_within_capacity(capacity, counts):
    histogram = {length % capacity + 1: count for length, count in counts.items()}
    packed_counts = Counter()
    for lengths, repeats in pack_plan.plan_packing(histogram, capacity):
        assert 0 < sum(lengths) <= capacity and repeats > 0
        for length in lengths:
            packed_counts[length] += repeats
    assert packed_counts == histogram


@pytest.mark.parametrize("count", [2_000, 1_000_000])
def test_patterns_cover_most_pieces_with_high_packing_efficiency(count):
    histogram = generate_length_histogram(count)
    batches, residual = pack_plan.plan_pattern_batches(histogram, 2048)
    num_sequences = sum(
        batch.repeats
        for batch in pack_plan.best_fit_decreasing(residual, batches, 2048)
    )
    assert residual.total() < count / 3
    assert (
        sum(length * num_pieces for length, num_pieces in histogram.items())
        > 0.995 * 2048 * num_sequences
    )


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_documents() + [(n, generate_text(n, n)) for n in range(11, 400)],
        [],
    ],
)
def test_pieces_match_reference_tokenizer_and_are_packed_contiguously(
    adverse_spark, plain_ids, tmp_path, rows
):
    docs_df = with_conflicting_columns(create_df(adverse_spark, rows, DOCS_SCHEMA))
    actual = collect_tuples(
        packed_document_pieces(
            adverse_spark, write_corpus(tmp_path, documents=docs_df.toArrow())
        )
    )
    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*plain_ids(text), 0], "<u4")
        pieces = [
            token_ids[start : start + 2048] for start in range(0, len(token_ids), 2048)
        ]
        expected += [
            (doc_id, i, i * 2048, len(piece), zlib.crc32(piece))
            for i, piece in enumerate(pieces)
        ]
    assert Counter(row[:5] for row in actual) == Counter(expected)

    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[5:]):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))


def test_documents_round_trip_through_packed_sequences(spark, plain_ids):
    texts = {n: generate_text(random.Random(n).randint(0, 12), n) for n in range(100)}
    packed_df = pack_pieces(
        split_into_pieces(
            create_df(spark, texts.items(), DOCS_SCHEMA), get_word_vocabulary(), 128, 9
        ),
        128,
    )
    tokens_by_doc = {}
    for _, token_bytes, doc_ids, offsets in collect_tuples(
        assemble_sequences(packed_df)
    ):
        tokens_by_doc |= zip(
            doc_ids, map(list, np.split(np.frombuffer(token_bytes, "<u4"), offsets[1:]))
        )
    assert tokens_by_doc == {
        doc_id: [*plain_ids(text), 9] for doc_id, text in texts.items()
    }


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_df(spark, [(0,), (8,), (9,), (None,)], "length int"), 8)

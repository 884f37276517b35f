"""Tests for source mixing: per-source targets, the interleaving schedule and block assignment."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from edumart.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    mixed_source_amounts,
    build_source_schedule,
    build_standard_mix,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df, collect_tuples

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, [3, 1, 2] * len(sources))), {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            s: remaining_budget * w / sum(weights.values()) for s, w in weights.items()
        }
        if not (
            newly_capped := {
                s: 2 * sizes[s] for s in targets if targets[s] > 2 * sizes[s]
            }
        ):
            return targets | capped
        capped |= newly_capped
        weights = {s: w for s, w in weights.items() if s not in newly_capped}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 5, "b": 16, "c": 1_000, "d": 50}
    weights = {"a": 1, "b": 1, "c": 1}
    assert compute_capped_targets(sizes, weights, Fraction(90), 2) == {
        "a": 10,
        "b": 32,
        "c": 48,
        "d": 0,
    }


@pytest.mark.parametrize(
    "documents",
    [
        make_edge_case_documents() + [(n, generate_text(n, n)) for n in range(11, 150)],
        [],
    ],
)
def test_sampled_word_counts_match_source_targets(adverse_spark, tmp_path, documents):
    source_names = ["b", None, "B", "é", "￿", "🌱", ""]
    rows = [
        (*row, source_names[i % 7] if i else "wordless")
        for i, row in enumerate(documents)
    ]
    rows += rows[20:25]
    data_dir = write_corpus(
        tmp_path,
        documents=create_df(adverse_spark, rows, DOCS_WITH_SOURCE_SCHEMA).toArrow(),
    )
    actual = collect_tuples(mixed_source_amounts(adverse_spark, data_dir))

    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert Counter((row[0], row[1], row[5]) for row in actual) == Counter(doc_sizes)
    source_sizes = {
        source: sum(size for _, size, doc_source in doc_sizes if doc_source == source)
        for *_, source in doc_sizes
    }
    targets = compute_reference_targets(source_sizes)
    for _, size, source_size, target, sampled_words, source in actual:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= sampled_words <= 2 * size
    for source, target in targets.items():
        assert (
            abs(sum(row[4] for row in actual if row[5] == source) - target)
            <= 0.5 + 1e-6
        )


def test_schedule_interleaves_sources_proportionally(spark):
    block_counts = [5_000, 0, 1, 3_000, 1_999]
    slots, sources, block_indices = map(
        np.array,
        zip(*sorted(collect_tuples(build_source_schedule(spark, block_counts)))),
    )
    assert list(slots) == list(range(sum(block_counts)))
    for source, count in enumerate(block_counts):
        assert list(block_indices[sources == source]) == list(range(count))
        # A random order would deviate by about 50 blocks.
        assert (
            np.abs(
                np.cumsum(sources == source) - (slots + 1) * count / len(slots)
            ).max()
            < 5
        )


def test_blocks_are_full_and_independent_of_partitioning(spark):
    docs_df = create_df(
        spark,
        [(n, generate_text(n % 40, n), "abc"[n % 7 % 3]) for n in range(200)],
        DOCS_WITH_SOURCE_SCHEMA,
    )

    def collect_spans(df):
        mix = mix_sources(
            df, {"a": 1, "b": 5}, share=1.2, max_epochs=2.5, block_tokens=16
        )
        return sorted(
            collect_tuples(
                mix.spans.select(
                    "slot", "offset", "length", "source", "doc_id", "epoch", "start"
                )
            )
        )

    spans = collect_spans(docs_df)
    block_sizes = defaultdict(int)
    tokens_read = defaultdict(int)
    assert spans == collect_spans(docs_df.repartition(5))
    for slot, offset, length, source, doc_id, epoch, start in spans:
        assert (offset, start) == (
            block_sizes[slot, source],
            tokens_read[doc_id, epoch],
        )
        block_sizes[slot, source] += length
        tokens_read[doc_id, epoch] += length
    assert [slot for slot, _ in block_sizes] == list(range(len(block_sizes)))
    assert sorted(
        source for (_, source), size in block_sizes.items() if size != 16
    ) in ([], ["a"], ["b"], ["a", "b"])
    assert sum(size != doc_id % 40 for (doc_id, _), size in tokens_read.items()) <= 2


def test_mix_returns_full_documents_once_per_epoch(spark):
    rows = [(n, "ten " * 10, "ab"[n % 2]) for n in range(20)] + [(20, None, "a")]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA))
    assert_rows_equal(
        build_standard_mix(docs_df).documents(docs_df),
        docs_df.union(docs_df.filter("source = 'a'")).filter("doc_id < 20"),
    )

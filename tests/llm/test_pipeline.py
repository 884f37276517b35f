"""Integration tests that run each corpus pipeline stage on the previous stage's output."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from edumart.llm.corpus import read_corpus
from edumart.llm.steps import stored
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, collect_tuples


def test_each_stage_applies_its_transformation(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    docs_df = read_corpus(spark, data_dir)
    # A duplicate with different line breaks passes line deduplication, so SimHash has to catch it.
    longest_df = docs_df.filter("doc_id < 50").orderBy(F.desc("n_chars")).limit(1)
    docs_df = docs_df.union(
        longest_df.withColumns(
            {"doc_id": F.lit(10**6), "text": F.translate("text", "\n", " ")}
        )
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stored(stage(spark, docs_df, data_dir))
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.filter("n_chars != length(text)").isEmpty()
        )
        docs_df, rows_by_stage[name] = result_df, collect_tuples(
            result_df.select("doc_id", "text")
        )
    non_toxic, line_deduped, near_deduped, mixed = rows_by_stage.values()

    label_rows = collect_tuples(read_corpus(spark, data_dir, "labels"))
    outcome_counts = Counter(
        (toxic, doc_id in dict(non_toxic)) for doc_id, _, toxic in label_rows
    )
    assert (
        outcome_counts[0, True] > 50 * outcome_counts[0, False]
        and outcome_counts[1, False] > outcome_counts[1, True]
    )
    lines = [
        line
        for _, text in line_deduped
        for line in text.split("\n")
        if any(map(str.isalpha, line))
    ]
    assert (
        len(lines) == len(set(lines))
        and dict(line_deduped).keys() < dict(non_toxic).keys()
    )
    assert set(near_deduped) < set(line_deduped) and 10**6 not in dict(near_deduped)
    assert set(mixed) < set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    first_pieces_df = (
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
        .filter("piece = 0")
        .select("doc_id")
    )
    assert Counter(collect_tuples(first_pieces_df)) == Counter(row[:1] for row in mixed)


def test_near_duplicate_with_several_edited_lines_is_removed_entirely(spark, tmp_path):
    # The documents and their word replacements are synthetic.
    lines = [
        generate_text(num_words, num_words) for num_words in (8, 12, 16, 20, 30, 40, 60)
    ]
    near_duplicate_lines = [
        replace_random_words(line, 1, seed) for seed, line in enumerate(lines[:5])
    ] + lines[5:]
    originals = [(1, "\n".join(lines)), (3, generate_text(25, 0))]
    docs_df = create_df(
        spark, [*originals, (2, "\n".join(near_duplicate_lines))], DOCS_SCHEMA
    )
    for stage in (
        corpus_pipeline.remove_repeated_lines,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs_df = stored(stage(spark, docs_df, str(tmp_path)))
    assert sorted(collect_tuples(docs_df)) == originals


@pytest.mark.parametrize("size", [len(make_edge_case_documents()), 0])
def test_pipeline_handles_edge_case_and_empty_tables(
    side_by_side, spark, tmp_path, size
):
    def check(size):
        docs_df = with_conflicting_columns(
            create_df(spark, make_edge_case_documents()[:size], DOCS_SCHEMA)
        )
        docs_df = docs_df.withColumn("source", F.lit(None).cast("string"))
        labels_df = create_df(
            spark, [(1, 1), (7, 0), (None, None)][:size], "doc_id bigint, toxic int"
        )
        data_dir = write_corpus(
            tmp_path / str(size),
            documents=docs_df.toArrow(),
            labels=labels_df.toArrow(),
        )
        packed_doc_ids = {
            doc_id
            for (doc_id,) in collect_tuples(
                corpus_pipeline.run(spark, data_dir).select("doc_id")
            )
        }
        assert packed_doc_ids & {1, 2, 3, 4, 8, 9} == ({4, 8} if size else set())

    side_by_side(check)

"""Tests for token files: the separator scan against a whole-file reference, and task failures during writes."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from edumart.llm.token_files import TokenFormat, count_tokens, write_token_files
from edumart.llm.tokenization import get_word_vocabulary
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df


def iter_reference_documents(file_name, token_ids):
    start, doc_index = 0, 0
    for position, token_id in enumerate(token_ids):
        if token_id == 256:
            yield file_name, doc_index, start, position - start, True
            start, doc_index = position + 1, doc_index + 1
    if start < len(token_ids):
        yield file_name, doc_index, start, len(token_ids) - start, False


@pytest.mark.parametrize(
    ("dtype", "block_bytes"), [("<u2", 1), ("<u2", 15), (">u4", 64), ("<u2", 10**6)]
)
def test_counts_document_tokens_across_block_boundaries(
    side_by_side, spark, tmp_path, dtype, block_bytes
):
    # Adjacent token ids 0 and 1 contain the separator's byte pattern at an unaligned offset.
    random_ids = (
        np.random.default_rng(0).choice([0, 1, 256], 500, p=[0.45, 0.45, 0.1]).tolist()
    )
    files = {
        "mixed": random_ids,
        "a b%20": [256, 256, *[7] * 300, 256],
        "endless": [7] * 100,
        "empty": [],
    }

    def check(dtype, block_bytes):
        (data_dir := tmp_path / str(block_bytes)).mkdir()
        for name, token_ids in files.items():
            np.array(token_ids, dtype).tofile(data_dir / name)
        counts_df = count_tokens(
            spark, str(data_dir), TokenFormat(256, dtype), block_bytes
        )
        expected = [
            row
            for name, token_ids in files.items()
            for row in iter_reference_documents(name, token_ids)
        ]
        assert_rows_equal(
            counts_df.selectExpr(
                "substring_index(file, '/', -1)", *counts_df.columns[1:]
            ),
            expected,
        )

    side_by_side(check)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_written_token_counts_match_reference_tokenizer(spark, tmp_path, rows):
    vocabulary = get_word_vocabulary(plain_specials=True)
    token_format = TokenFormat(vocabulary.id_of("<|endoftext|>"))
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA))
    manifest_df = write_token_files(
        docs_df.repartition(3), str(tmp_path), vocabulary, token_format
    )
    counts_df = count_tokens(spark, str(tmp_path), token_format, 4_096).join(
        manifest_df, ["file", "document"], "full"
    )

    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.encode_special_tokens = True
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert_rows_equal(counts_df.select("doc_id", "tokens"), expected)


def test_failed_write_leaves_no_visible_files_and_can_be_retried(spark, tmp_path):
    docs_df = create_df(
        spark, [(1, "fine"), (2, "<|endoftext|>")], DOCS_SCHEMA
    ).repartition(2)
    token_format = TokenFormat(49_407)
    with pytest.raises(Exception, match="of the separator"):
        write_token_files(docs_df, str(tmp_path), get_word_vocabulary(), token_format)
    assert count_tokens(spark, str(tmp_path), token_format).count() == 0
    write_token_files(
        docs_df, str(tmp_path), get_word_vocabulary(plain_specials=True), token_format
    )
    assert count_tokens(spark, str(tmp_path), token_format).count() == 2
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), get_word_vocabulary(), token_format)


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="ends inside an id"):
        count_tokens(spark, str(tmp_path), TokenFormat(0))

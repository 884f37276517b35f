"""Tests for WARC byte-range reads and write/read round trips. Inline pages and corrupt archives are synthetic."""

import gzip
import random

import pyarrow as pa
import pytest

from edumart.llm.warc import archived_pages, read_warc, resolve_revisits, write_warc
from edumart.llm.warc_members import (
    GZIP_MAGIC,
    CorruptArchiveError,
    RangeReader,
    encode_member,
)
from edumart.plain_sql import plain_sql
from tests.llm.corpora import (
    make_edge_case_documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_matches_sql, assert_rows_equal, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def member(block, compression_level=6):
    return encode_member({"WARC-Type": "resource"}, block, compression_level)


def read_blocks_by_range(archive, range_bytes):
    start_offsets = range(0, len(archive), range_bytes)
    readers = (
        RangeReader(
            pa.BufferReader(archive), start, min(start + range_bytes, len(archive))
        )
        for start in start_offsets
    )
    return [record.block for reader in readers for record in reader]


@pytest.mark.parametrize("size", [1, 2, 97, 5_000, 10**7])
def test_reads_each_record_once_and_ignores_records_nested_in_payloads(size):
    random_bytes = random.Random(0).randbytes(3_000 if size < 97 else 300_000)
    blocks = [
        b"",
        GZIP_MAGIC * 50,
        member(b"inner") * 3,
        gzip.compress(b"no record"),
        random_bytes,
        member(b"last"),
    ]
    # Compression level 0 stores blocks verbatim, including magic bytes and complete gzip members.
    archive = b"".join(member(block, level) for level in (6, 0) for block in blocks)
    assert read_blocks_by_range(archive, size) == blocks * 2


def test_large_nested_archive_is_read_as_single_payload():
    blocks = [
        b"first",
        b"".join(member(random.Random(n).randbytes(900)) for n in range(300)),
        b"last",
    ]
    assert (
        read_blocks_by_range(b"".join(member(block, 0) for block in blocks), 20_000)
        == blocks
    )


@pytest.mark.parametrize("size", [50, 131, 10**6])
def test_detects_corruption_anywhere_in_archive(size):
    records = [member(b"record %d" % n) for n in range(6)]
    corrupt_archives = [
        b"".join(records)[:-1],
        b"junk" + records[0],
        gzip.compress(gzip.decompress(records[0]) * 2),
    ]
    corrupt_archives += [
        b"".join([*records[:i], records[i][:30], *records[i + 1 :]]) for i in range(6)
    ]
    for archive in corrupt_archives:
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_range(archive, size)


def test_parses_folded_repeated_and_mixed_case_headers():
    raw_record = b"WARC/1.0\r\nwarc-TYPE:warcinfo\r\nNote: a\r\n\tb\r\nNote: c\r\ncontent-length: 1\r\n\r\nx\r\n\r\n"
    (parsed_record,) = RangeReader(pa.BufferReader(gzip.compress(raw_record)), 0, 1)
    assert parsed_record.headers == {
        "warc-type": "warcinfo",
        "note": "a b, c",
        "content-length": "1",
    }


def test_sample_data_matches_reference_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    assert_matches_sql(
        archived_pages(spark, data_dir), plain_sql(archived_pages), data_dir
    )


@pytest.mark.parametrize(
    "documents", [make_edge_case_documents() * 2, []], ids=["odd", "empty"]
)
def test_edge_case_and_empty_tables_match_reference_sql(
    adverse_spark, tmp_path, documents
):
    urls = [None, "https://example.com/é a", "x\r\nWARC-Type: revisit\r\n\r\n"]
    pages_df = create_df(
        adverse_spark,
        [(page_id, urls[len(html or "") % 3], html) for page_id, html in documents],
        PAGES_SCHEMA,
    )
    data_dir = write_corpus(
        tmp_path, pages=with_conflicting_columns(pages_df).toArrow()
    )
    assert_matches_sql(
        archived_pages(adverse_spark, data_dir), plain_sql(archived_pages), data_dir
    )


def test_payloads_round_trip_and_small_duplicates_are_not_written_as_revisits(
    spark, tmp_path
):
    large_html = "<p>é\r\n\r\nWARC/1.1\r\n</p>"
    write_warc(
        create_df(
            spark,
            [(1, "a", "x"), (2, "b", "x"), (3, "c", large_html), (4, "d", large_html)],
            PAGES_SCHEMA,
        ),
        str(tmp_path),
        2,
    )
    records_df = read_warc(spark, str(tmp_path), range_bytes=100)
    expected = [("a", "response", b"x"), ("b", "response", b"x")]
    expected += [("c", "revisit", b""), ("d", "response", large_html.encode())]
    assert_rows_equal(records_df.select("url", "record_type", "payload"), expected)
    assert_rows_equal(
        resolve_revisits(records_df.filter("url = 'c'")),
        [(3, None, None, "revisit", None)],
    )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.iterdir()
    )

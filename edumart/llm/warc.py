"""Write pages to WARC archives, and read archives of any size in parallel byte ranges without an index."""

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.llm.batches import Batches, map_rows, iter_rows
from edumart.llm.corpus import read_corpus, text_or_empty
from edumart.llm.steps import CheckpointManager, stored
from edumart.llm.task_files import RANGE_BYTES, list_byte_ranges, open_file, write_files
from edumart.llm.warc_members import (
    HEADER_TERMINATOR,
    CorruptArchiveError,
    RangeReader,
    WarcRecord,
    encode_member,
)
from edumart.operators.frames import union_all
from edumart.operators.joins import lookup_join
from edumart.storage.scratch import create_scratch_folder

# The standard WARC profile for identical-payload revisits, and the custom header that stores the page id.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_HEADER = "Page-ID"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, url string, "
    "headers map<string, string>, payload binary, payload_digest string"
)

_PAYLOAD_KEY_COLUMNS = ["digest", "check", "size"]


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all records from the archives at `path` into a DataFrame with `RECORD_SCHEMA`.

    Each record must be a separate gzip member (the usual layout), and a corrupt archive fails the job. Header
    names are lowercased. The payload is the record block without any HTTP headers, and its digest (unprefixed
    base32 SHA-1) is computed from the bytes read. An empty file or directory yields no records.
    """
    return map_rows(
        list_byte_ranges(spark, path, range_bytes), _read_ranges, RECORD_SCHEMA
    )


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    level: int = 6,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) and return each `file` with its `records` count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes the response
    and the rest become revisits of it. Null ids sort lowest, and duplicate rows produce exactly one response.
    Null HTML is written as empty and a null URL as `about:blank`. Other columns are ignored, and empty input
    produces an empty directory. A payload is shuffled at most once per task, however many pages share it.
    """
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    captures = captures.withColumn("serial", F.monotonically_increasing_id())
    page = F.struct("page_id", "url", "serial").alias("page")
    # SHA-1 alone is vulnerable to crafted collisions, which would make different pages look like duplicates.
    dedup_key = (
        F.sha1("payload").alias("digest"),
        F.xxhash64("payload").alias("check"),
        F.length("payload").alias("size"),
    )
    is_small = (
        F.length("payload") < min_revisit_bytes
        if min_revisit_bytes > 0
        else F.lit(False)
    )
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    with CheckpointManager(pages.sparkSession) as checkpoints:
        page_digests = checkpoints.keep(
            captures.filter(~is_small).select(page, *dedup_key)
        )
        originals = checkpoints.keep(
            page_digests.groupBy(_PAYLOAD_KEY_COLUMNS).agg(
                F.max("page").alias("original")
            )
        )
        payloads = (
            captures.filter(~is_small)
            .select(*dedup_key, "payload")
            .dropDuplicates(_PAYLOAD_KEY_COLUMNS)
        )
        record_dfs = [
            payloads.join(
                originals.withColumnRenamed("original", "page"), _PAYLOAD_KEY_COLUMNS
            ),
            lookup_join(page_digests, originals, _PAYLOAD_KEY_COLUMNS).filter(
                F.col("page") != F.col("original")
            ),
            captures.filter(is_small).select(page, *dedup_key, "payload"),
        ]
        records = union_all(record_dfs).drop("check")
        return write_files(
            records,
            path,
            ".warc.gz",
            partial(_write_batches, warc_date, level),
            "records long",
        )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each response and revisit with its `page_id` and its full payload's size and digest.

    A revisit gets `payload_bytes` and `payload_digest` from the response it references, and `refers_to` holds
    that response's page id. All three are null if the response is missing from `records`.
    """
    captures = stored(
        records.filter(F.col("record_type").isin("response", "revisit")).select(
            F.col("headers")[PAGE_HEADER.lower()].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            "record_type",
            "record_id",
            F.col("headers")["warc-refers-to"].alias("original_id"),
        )
    )
    responses = captures.filter(F.col("record_type") == "response").drop("original_id")
    revisits = captures.filter(F.col("record_type") == "revisit").select(
        "page_id", "record_type", "original_id"
    )
    originals = responses.drop("record_type").withColumnsRenamed(
        {"record_id": "original_id", "page_id": "refers_to"}
    )
    resolved = lookup_join(
        revisits, originals.dropDuplicates(["original_id"]), "original_id", "left"
    )
    return union_all([responses, resolved]).drop("record_id", "original_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through temporary WARC archives and return the resolved record metadata for each."""
    scratch_dir = create_scratch_folder(spark)
    try:
        write_warc(read_corpus(spark, data_dir, "pages"), scratch_dir.path)
        return resolve_revisits(read_warc(spark, scratch_dir.path))
    finally:
        scratch_dir.remove()


def _read_ranges(batches: Batches) -> Iterator[tuple]:
    for byte_range in iter_rows(batches):
        with open_file(byte_range["file"]) as file:
            try:
                for record in RangeReader(file, byte_range["start"], byte_range["end"]):
                    yield _record_to_row(byte_range["file"], record)
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{byte_range['file']}: {error}") from error


def _record_to_row(file_path: str, record: WarcRecord) -> tuple:
    headers = record.headers
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = record.block.partition(HEADER_TERMINATOR)[2] if is_http else record.block
    metadata = (
        headers["warc-type"],
        headers.get("warc-record-id"),
        headers.get("warc-target-uri"),
    )
    return (
        file_path,
        record.offset,
        *metadata,
        headers,
        payload,
        _encode_base32(sha1(payload).digest()),
    )


def _write_batches(
    date: str, level: int, stream: pa.NativeFile, batches: Batches
) -> Iterator[pa.RecordBatch]:
    record_count = 0
    for row in iter_rows(batches):
        stream.write(_encode_page_record(date, level, **row))
        record_count += 1
    yield pa.record_batch({"records": [record_count]})


def _encode_page_record(
    date: str,
    level: int,
    page: dict,
    digest: str,
    size: int,
    payload: bytes | None,
    original: dict | None,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_encode_base32(bytes.fromhex(digest))}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_HEADER: page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _sanitize_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return encode_member(headers, HTTP_HEADER_TEMPLATE % size + (payload or b""), level)


def _build_record_id(page: dict, digest: str, date: str) -> str:
    name = ascii((*page.values(), digest, date))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _sanitize_url(url: str | None) -> str:
    """Percent-encode spaces and control characters in the URL to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()

"""Count tokens per document in flat token files, which contain only token ids and have no index.

Files are split into blocks, and each block is scanned for the separator id with one vectorized comparison. That
gives the length of every document contained in the block. A prefix scan over one summary row per block then
gives each block's number of preceding documents and the start of its first one, which may be many blocks back.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edumart.llm.batches import Batches, map_batches, iter_rows
from edumart.llm.corpus import text_or_empty
from edumart.llm.steps import stored
from edumart.llm.task_files import RANGE_BYTES, list_byte_ranges, open_file, write_files
from edumart.llm.tokenization import Vocabulary

END_OFFSETS_PER_BATCH = 65_536


@dataclass(frozen=True)
class TokenFormat:
    """The separator id that terminates each document, and the NumPy dtype of the token ids."""

    separator: int
    dtype: str = "<u2"

    @property
    def width(self) -> int:
        return np.dtype(self.dtype).itemsize


def count_tokens(
    spark: SparkSession, path: str, form: TokenFormat, block_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return each document's `file`, index in that file (`document`), `start` offset and number of `tokens`.

    Separators are not counted, so consecutive separators delimit an empty document. Ids after a file's last
    separator form a document with `terminated` set to false. Empty files and folders produce no rows; a file
    truncated in the middle of an id fails the job.
    """
    blocks_df = list_byte_ranges(
        spark, path, max(1, block_bytes // form.width) * form.width
    )
    schema = "file string, block long, ordinal long, end long, previous_end long, terminated boolean"
    ends_df = stored(map_batches(blocks_df, partial(_scan_blocks, form), schema))

    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries_df = ends_df.groupBy("file", "block").agg(
        F.count("*").alias("ends"), F.max("end").alias("last_end")
    )
    block_offsets_df = summaries_df.select(
        "file",
        "block",
        F.coalesce(F.sum("ends").over(preceding_blocks), F.lit(0)).alias(
            "earlier_ends"
        ),
        F.coalesce(F.max("last_end").over(preceding_blocks), F.lit(-1)).alias(
            "carried_end"
        ),
    )
    start = F.coalesce("previous_end", "carried_end") + 1
    return ends_df.join(block_offsets_df, ["file", "block"]).select(
        "file",
        (F.col("earlier_ends") + F.col("ordinal")).alias("document"),
        start.alias("start"),
        (F.col("end") - start).alias("tokens"),
        "terminated",
    )


def write_token_files(
    docs_df: DataFrame, path: str, vocabulary: Vocabulary, form: TokenFormat
) -> DataFrame:
    """Write each row's token ids and a separator, and return each `doc_id` with its `document` index and `file`.

    A null text becomes an empty document. The job fails if a token id equals the separator or overflows the dtype.
    """
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return write_files(
        texts_df,
        path,
        ".bin",
        partial(_write_tokens, vocabulary, form),
        "doc_id long, document long",
    )


def _scan_blocks(form: TokenFormat, batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        yield from _find_document_ends(form, **block)


def _find_document_ends(
    form: TokenFormat, file: str, file_bytes: int, start: int, end: int
) -> Iterator[pa.RecordBatch]:
    """Yield the document end offsets in one block, measured in tokens from the start of the file."""
    if file_bytes % form.width:
        raise ValueError(f"{file} ends inside an id of {form.width} bytes")
    with open_file(file) as stream:
        ids = np.frombuffer(stream.read_at(end - start, start), form.dtype)
    end_offsets = start // form.width + np.flatnonzero(ids == form.separator)
    if end == file_bytes and ids[-1] != form.separator:
        end_offsets = np.append(end_offsets, file_bytes // form.width)
    for batch_start in range(0, len(end_offsets), END_OFFSETS_PER_BATCH):
        ordinals = np.arange(
            batch_start, min(batch_start + END_OFFSETS_PER_BATCH, len(end_offsets))
        )
        columns = {
            "file": pa.repeat(file, len(ordinals)),
            "block": pa.repeat(start, len(ordinals)),
            "ordinal": ordinals,
            "end": end_offsets[ordinals],
            "previous_end": pa.array(end_offsets[ordinals - 1], mask=ordinals == 0),
            "terminated": end_offsets[ordinals] < file_bytes // form.width,
        }
        yield pa.record_batch(columns)


def _write_tokens(
    vocabulary: Vocabulary, form: TokenFormat, stream: pa.NativeFile, batches: Batches
) -> Iterator[pa.RecordBatch]:
    separator = np.array(form.separator, form.dtype).tobytes()
    max_id = np.iinfo(form.dtype).max
    docs_written = 0
    for batch in batches:
        for ids in vocabulary.encode(batch["text"]):
            if ids.max(initial=0) > max_id or form.separator in ids:
                raise ValueError(
                    f"a text has the id {form.separator} of the separator, or one above {max_id}"
                )
            stream.write(ids.astype(form.dtype).tobytes() + separator)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "document": docs_written + np.arange(len(batch)),
            }
        )
        docs_written += len(batch)

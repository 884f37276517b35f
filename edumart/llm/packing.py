"""Pack tokenized documents densely into fixed-length sequences.

Spark tokenizes and splits the documents and builds a histogram of piece lengths. A plan computed from it
(see `pack_plan`) maps the n-th piece of each length to a position. Spark ranks the pieces and joins them to it.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.llm.batches import Batches, map_rows
from edumart.llm.corpus import read_corpus, text_or_empty
from edumart.llm.offsets import hash_range_id, with_offsets
from edumart.llm.pack_plan import Batch, plan_packing
from edumart.llm.steps import stored
from edumart.llm.tokenization import Vocabulary, get_word_vocabulary

_RUN_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def split_into_pieces(
    docs_df: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents into pieces with `doc_id`, `piece`, `start`, `length` and `ids` (little-endian 32-bit).

    `end_id` is appended to each document, so a null or empty text has length 1. Only documents longer than
    `capacity` are split, into full pieces and a remainder. Each row is a separate document, regardless of its id.
    """
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_rows(
        texts_df, partial(_tokenize_and_split, vocabulary, capacity, end_id), schema
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    Sequences are numbered and filled contiguously from 0. Pieces of equal length are assigned in random order,
    so adjacent input rows are not grouped together. Existing `sequence_id` and `offset` columns are replaced;
    others pass through. Empty input gives empty output. A null `length`, or one outside 1 to `capacity`,
    raises `ValueError`.
    """
    spark = pieces_df.sparkSession
    pieces_df = pieces_df.drop("sequence_id", "offset")
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    row_hash = F.xxhash64(F.monotonically_increasing_id())
    hashed_df = stored(
        pieces_df.select(
            F.struct("*").alias("row"), length.alias("length"), row_hash.alias("draw")
        )
    )
    histogram = dict(map(tuple, hashed_df.groupBy("length").count().collect()))
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # The capacity bounds the size of the histogram and the plan: a few thousand rows for 2,048 tokens.
    runs_df = F.broadcast(
        spark.createDataFrame(_build_run_table(plan_packing(histogram, capacity)))
    )
    ranked_df = with_offsets(
        hashed_df,
        "length",
        hash_range_id(spark, F.col("draw")),
        ["draw"],
        F.lit(1),
        "rank",
    )
    return (
        ranked_df.join(runs_df, "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def build_packing_manifest(
    docs_df: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Return the sequence and offset of each piece, with `ids` replaced by the checksum `ids_crc32`."""
    pieces_df = split_into_pieces(docs_df, vocabulary, capacity)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def packed_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packing manifest of the corpus for 2,048-token sequences."""
    return build_packing_manifest(read_corpus(spark, data_dir), get_word_vocabulary())


def _tokenize_and_split(
    vocabulary: Vocabulary, capacity: int, end_id: int, batches: Batches
) -> Iterator[tuple]:
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), vocabulary.encode(batch["text"]), strict=True
        ):
            ids = np.append(ids, end_id).astype("<u4")
            for piece_index, start in enumerate(range(0, len(ids), capacity)):
                piece = ids[start : start + capacity]
                yield doc_id, piece_index, start, len(piece), piece.tobytes()


def _build_run_table(plan: list[Batch]) -> pa.Table:
    """Build a lookup table with the rank range and placement of each run of equal-length pieces in a batch."""
    runs, next_rank, sequence_id = [], Counter(), 0
    for batch in plan:
        offset = 0
        for length, n in Counter(batch.lengths).items():
            runs.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n * batch.repeats,
                    n,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += n * batch.repeats
            offset += n * length
        sequence_id += batch.repeats
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T), _RUN_COLUMNS
    )

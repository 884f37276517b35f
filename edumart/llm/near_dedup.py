"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) linked through anchor points.

Fingerprints are deduplicated before comparison, so a group of exact duplicates costs one fingerprint regardless
of its size. Texts are hashed within their input partitions, and only ids and fingerprints are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from edumart.llm.anchors import find_spanning_edges
from edumart.llm.batches import Batches, map_batches
from edumart.llm.corpus import (
    DOC_KEY,
    key_columns,
    to_keyed_rows,
    read_corpus,
    text_or_empty,
)
from edumart.llm.steps import CheckpointManager, stored
from edumart.operators.graphs import connected_components
from edumart.operators.joins import lookup_join

HASH_SEED = 42
SHINGLES_PER_BATCH = 2**16 - 1


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Only A-Z are lowercased. A text with fewer than `shingle_words` words forms a single shingle, and a text with
    no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hash_batch
        )
    return int(np.packbits(bit_votes > 0, bitorder="little").view("<i8")[0])


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 8192,
) -> DataFrame:
    """Return each row's `doc_id`, `DOC_KEY`, `fingerprint`, `component_id`, `component_size` and `first` flag.

    Fingerprints within Hamming distance `max_distance` are linked and grouped into connected components. Each
    component takes the id of its first document, the one with the smallest id (nulls last). Null and blank texts
    have fingerprint 0 and are linked like any other. Duplicate rows produce identical output rows, and empty input
    returns an empty DataFrame. `cell_size` limits the number of fingerprints compared in one cell and does not
    affect the result.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and a distance cannot be negative")
    texts = docs.select(
        "doc_id", *key_columns(), text_or_empty().cast("binary").alias("text")
    )
    schema = texts.drop("text").schema.add("fingerprint", "long")
    with CheckpointManager(docs.sparkSession) as checkpoints:
        fingerprints = checkpoints.keep(
            map_batches(texts, partial(_fingerprint_batches, shingle_words), schema)
        )
        distinct_fingerprints = checkpoints.keep(
            fingerprints.select("fingerprint").distinct()
        )
        components = connected_components(
            find_spanning_edges(
                distinct_fingerprints, max_distance, checkpoints, cell_size
            )
        )
        labels = components.select(F.col("node").alias("fingerprint"), "component")
        labelled = lookup_join(fingerprints, labels, "fingerprint", "left")
        members = stored(
            labelled.withColumn("component", F.coalesce("component", "fingerprint"))
        )
    sort_key = F.struct(*DOC_KEY, "doc_id")
    component_stats = members.groupBy("component").agg(
        F.min(sort_key).alias("head"), F.count("*").alias("size")
    )
    return lookup_join(members, component_stats, "component").select(
        "doc_id",
        *DOC_KEY,
        "fingerprint",
        F.col("head.doc_id").alias("component_id"),
        F.col("size").alias("component_size"),
        (sort_key == F.col("head")).alias("first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate `docs`, keeping the first row of each near-duplicate component."""
    representatives = mark_near_duplicates(docs, shingle_words, max_distance).filter(
        "first"
    )
    return (
        to_keyed_rows(docs).join(representatives, DOC_KEY, "left_semi").select("row.*")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id and size of its component (Hamming distance <= 3)."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    marked = mark_near_duplicates(read_corpus(spark, data_dir))
    return marked.select("doc_id", fingerprint_hex, "component_id", "component_size")


def _fingerprint_batches(
    shingle_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = pa.array(
            [simhash(text.as_py(), shingle_words) for text in batch["text"]], pa.int64()
        )
        yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

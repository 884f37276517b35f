"""Approximate nearest neighbour search by cosine similarity, probing inverted lists with an adaptive dimension scan.

The first pass scans each query's nearest lists. The second pass uses the k-th best score from the first as a
threshold for the remaining probed lists, so most candidates are pruned early (see `dimension_scan`). Both the
lists and the queries that probe them are split into bounded-size chunks, so neither has to fit in one task.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edumart.llm.batches import ROWS_PER_BATCH, Batches, map_batches, map_rows
from edumart.llm.corpus import read_corpus
from edumart.llm.dimension_scan import Vectors, scan_top_k, l2_normalize
from edumart.llm.sampling import bounded_sample
from edumart.llm.steps import CheckpointManager, stored
from edumart.llm.vector_index import (
    Quantizer,
    VectorIndex,
    build_index,
    filter_valid_vectors,
)
from edumart.operators.frames import create_empty_df
from edumart.operators.ordering import get_top_k_per_key

FIRST_PASS_FRACTION = 1 / 8
CELL_VALUES = 2_000_000
CELL_QUERIES = 2048

_CELL_KEYS = ["list", "shard", "lane"]
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    probes: int | None = None,
    margin: float = 2.1,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and exact cosine `score`.

    `queries` has the same columns as the indexed rows. Each query probes its `probes` nearest lists, or more if
    those hold fewer than `k` candidates. `probes` defaults to the result of `estimate_probes_for_recall`. A larger
    `margin` prunes fewer candidates.

    Ties go to the smaller id. Rows rejected by `filter_valid_vectors` are ignored, and short vectors are
    zero-padded. A query never matches its own id, and duplicate ids are scored by their best-matching vector.
    The result is empty if there are no queries or no candidates.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    queries = filter_valid_vectors(queries)
    if not index.sizes.any():
        return create_empty_df(
            spark,
            StructType.fromDDL("query_id long, rank int, vec_id long, score double"),
        )
    route = partial(
        _route_queries,
        index.quantizer,
        index.sizes,
        probes or estimate_probes_for_recall(index, queries, k),
        k,
    )
    schema = f"query_id long, embedding {dict(queries.dtypes)['embedding']}, near array<int>, far array<int>"
    with CheckpointManager(spark) as checkpoints:
        routed = checkpoints.keep(map_rows(queries, route, schema))
        near_probes = routed.withColumns(
            {"lists": F.col("near"), "floor": F.lit(None).cast("double")}
        )
        first_pass = checkpoints.keep(
            _select_top_k(_probe_index(index, near_probes, k, margin), k)
        )
        min_scores = first_pass.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        far_probes = routed.withColumn("lists", F.col("far")).join(
            min_scores, "query_id", "left"
        )
        return stored(
            _select_top_k(
                first_pass.drop("rank").unionByName(
                    _probe_index(index, far_probes, k, margin)
                ),
                k,
            )
        )


def estimate_probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    sample_size: int = 256,
) -> int:
    """Estimate the minimum number of lists to probe to reach `recall`, using `sample_size` random queries.

    Ground truth neighbours are found by brute force over all rows. Clustered vectors need few probes, while
    unstructured vectors need most of the lists.
    """
    sample = bounded_sample(
        filter_valid_vectors(queries), F.xxhash64("vec_id", "embedding"), sample_size
    ).toArrow()
    query_vectors = index.quantizer.originals(sample)
    search_fn = partial(
        _brute_force_search,
        index.quantizer,
        sample["vec_id"].to_numpy(),
        l2_normalize(query_vectors),
        k,
    )
    scored = map_batches(
        index.rows.select("vec_id", "embedding", "list"),
        search_fn,
        "query long, vec_id long, list int, score double",
    )
    ground_truth = get_top_k_per_key(
        scored, "query", [F.desc("score"), "vec_id"], k
    ).collect()
    list_ranks = np.argsort(index.quantizer.lists_by_nearness(query_vectors), axis=1)
    return 1 + int(
        np.quantile(
            [list_ranks[row.query, row.list] for row in ground_truth] or [0],
            recall,
            method="higher",
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50, excluding self-matches."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0))


def _route_queries(
    quantizer: Quantizer, sizes: np.ndarray, probes: int, k: int, batches: Batches
) -> Iterator[tuple]:
    """Yield each query with the lists to probe in the first and second passes."""
    chunks = (
        batch[start : start + ROWS_PER_BATCH]
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_BATCH)
    )
    for chunk in chunks:
        for row, lists in zip(
            chunk.to_pylist(),
            quantizer.lists_by_nearness(quantizer.originals(chunk)),
            strict=True,
        ):
            min_probes = 1 + np.searchsorted(np.cumsum(sizes[lists]), k + 1)
            num_near = max(min_probes, math.ceil(probes * FIRST_PASS_FRACTION))
            yield row["vec_id"], row["embedding"], lists[:num_near].tolist(), lists[
                num_near:probes
            ].tolist()


def _probe_index(
    index: VectorIndex, queries: DataFrame, k: int, margin: float
) -> DataFrame:
    """Return the top matches per cell. A cell pairs one `shard` of a list with one bucket (`lane`) of its queries."""
    query_probes = queries.select(
        "query_id", "embedding", "floor", F.explode("lists").alias("list")
    )
    query_counts = query_probes.groupBy("list").count().toArrow()
    num_values = index.sizes[query_counts["list"].to_numpy()] * len(
        index.quantizer.rotation
    )
    split_counts = {
        "shards": -(-num_values // CELL_VALUES),
        "lanes": -(-query_counts["count"].to_numpy() // CELL_QUERIES),
    }

    def with_split_counts(df: DataFrame) -> DataFrame:
        # Safe to broadcast: there is one row per list, and the index's sample size bounds the number of lists.
        layout = df.sparkSession.createDataFrame(
            pa.table({"list": query_counts["list"], **split_counts})
        )
        return df.join(F.broadcast(layout.filter(F.col("shards") > 0)), "list")

    query_df = with_split_counts(query_probes).selectExpr(
        "*",
        "explode(sequence(0, shards - 1)) AS shard",
        "pmod(xxhash64(query_id), lanes) AS lane",
    )
    candidate_df = with_split_counts(index.rows).selectExpr(
        "*",
        "pmod(xxhash64(vec_id), shards) AS shard",
        "explode(sequence(0, lanes - 1)) AS lane",
    )
    quantizer = index.quantizer

    def scan_cell(query_table: pa.Table, shard: pa.Table) -> pa.Table:
        return _scan_cell(quantizer, k, margin, query_table, shard)

    cells = query_df.groupBy(_CELL_KEYS).cogroup(candidate_df.groupBy(_CELL_KEYS))
    return cells.applyInArrow(scan_cell, "query_id long, vec_id long, score double")


def _scan_cell(
    quantizer: Quantizer, k: int, margin: float, query_table: pa.Table, shard: pa.Table
) -> pa.Table:
    if not len(query_table) or not len(shard):
        return _MATCH_SCHEMA.empty_table()
    query_vectors = quantizer.originals(query_table)
    queries = Vectors(
        query_table["query_id"].to_numpy(),
        query_vectors,
        quantizer.blocks(query_vectors),
    )
    blocks = [
        pc.list_flatten(shard[name]).to_numpy().reshape(len(shard), -1)
        for name in quantizer.block_names
    ]
    candidates = Vectors(shard["vec_id"].to_numpy(), quantizer.originals(shard), blocks)
    matches = scan_top_k(
        queries,
        query_table["floor"].fill_null(-math.inf).to_numpy(),
        candidates,
        k,
        margin,
    )
    return pa.table(
        [queries.ids[matches.queries], matches.ids, matches.scores],
        schema=_MATCH_SCHEMA,
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = get_top_k_per_key(deduplicated, "query_id", [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _brute_force_search(
    quantizer: Quantizer,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's top `k` rows per query. `queries` must be a small set of unit vectors."""
    for batch in batches:
        batch = batch.sort_by("vec_id")
        ids = batch["vec_id"].to_numpy()
        lists = batch["list"].to_numpy()
        scores = np.where(
            query_ids[:, None] == ids,
            -np.inf,
            queries @ l2_normalize(quantizer.originals(batch)).T,
        )
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        query_idx, ranks = np.nonzero(
            np.take_along_axis(scores, top_idx, axis=1) > -np.inf
        )
        cand_idx = top_idx[query_idx, ranks]
        columns = {
            "query": query_idx,
            "vec_id": ids[cand_idx],
            "list": lists[cand_idx],
            "score": scores[query_idx, cand_idx],
        }
        yield pa.record_batch(columns)

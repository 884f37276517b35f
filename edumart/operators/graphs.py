"""Graph algorithms on edge tables with the columns `source` and `target`.

Every iteration is checkpointed to the shared scratch directory, so losing an executor costs at most one
iteration. Neighbours are only aggregated or joined, never collected, so high-degree nodes do not overload a task.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edumart.functions.numbers import deterministic_max_by
from edumart.operators.frames import filter_not_null, union_all
from edumart.operators.joins import lookup_join
from edumart.operators.sizes import estimate_size_bytes, estimate_task_count
from edumart.session import get_shuffle_partitions
from edumart.storage.scratch import Scratch, materialize

EDGES_PER_LANE = 100_000
MIN_PARTITION_BYTES = 512 * 1024
WEIGHT_SCALE = 1_000_000
# Breadth-first search checkpoints its visited nodes at this hop interval to keep the query plan small.
HOPS_PER_MERGE = 16


class _IterationCheckpointer(Scratch):
    """Checkpoints iterations of a shrinking graph, coalescing small results to one partition to avoid shuffles."""

    def keep(self, df: DataFrame) -> DataFrame:
        checkpointed = super().keep(df)
        return (
            checkpointed.coalesce(1)
            if estimate_size_bytes(checkpointed) <= MIN_PARTITION_BYTES
            else checkpointed
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` linked to another, with its `component` (smallest node id) and the component's `size`.

    Every iteration contracts each node into its lowest-hash neighbour. This shrinks the graph by a constant
    factor in expectation, so even long chains need only O(log n) iterations (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    with _IterationCheckpointer(edges.sparkSession) as scratch:
        current_edges, merges = scratch.keep(_to_undirected(edges)), []
        while not merges or not current_edges.isEmpty():
            merges.append(
                scratch.keep(_assign_min_hash_labels(current_edges, seed=len(merges)))
            )
            current_edges = scratch.keep(
                _to_undirected(_relabel_edges(current_edges, merges[-1]))
            )
        labels = materialize(_resolve_final_labels(merges))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "label").select("node", "component", "size")


def find_shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Run a breadth-first search from `start_nodes`.

    Return each reachable `node` with its minimum `hops` and its smallest shortest-path predecessor (`previous`).
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(edges.select("source", "target"))
        null_node = F.lit(None).cast(edges.schema["source"].dataType)
        frontier = scratch.keep(
            start_nodes.select(
                "node", F.lit(0).alias("hops"), null_node.alias("previous")
            )
        )
        visited = frontier
        for hops in itertools.count(1):
            frontier = scratch.keep(
                lookup_join(
                    edges,
                    frontier.select(F.col("node").alias("source")),
                    "source",
                    "left_semi",
                )
                .groupBy(F.col("target").alias("node"))
                .agg(F.lit(hops).alias("hops"), F.min("source").alias("previous"))
                .join(visited, "node", "left_anti")
            )
            if frontier.isEmpty():
                break
            visited = visited.unionByName(frontier)
            if hops % HOPS_PER_MERGE == 0:
                visited = scratch.keep(visited)
        return materialize(visited)


def page_rank(edges: DataFrame, passes: int, damping: float = 0.85) -> DataFrame:
    """Return each `node` with its PageRank `score` after exactly `passes` iterations from uniform scores.

    Edges have a `weight`. An edge with a null `source` only declares its target as a node. Dangling nodes
    distribute their score across all nodes. Edges are partitioned once, with high-degree nodes salted across
    several buckets, so each iteration shuffles only the scores.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(edges)
        nodes = scratch.keep(_compute_node_stats(edges))
        num_nodes = max(nodes.count(), 1)
        scores = nodes.select("node", "lanes", F.lit(1 / num_nodes).alias("score"))
        transitions = _build_transition_edges(edges, nodes).persist()
        try:
            for _ in range(passes):
                propagated = scratch.keep(
                    _propagate_scores(transitions, scores, damping)
                )
                # Redistribute the mass lost to damping and dangling nodes uniformly, so the scores sum to 1.
                residual_mass = 1 - propagated.agg(F.sum("score")).scalar()
                scores = propagated.withColumn(
                    "score", F.col("score") + residual_mass / num_nodes
                )
            return materialize(scores.select("node", "score"))
        finally:
            transitions.unpersist()


def detect_modularity_communities(edges: DataFrame) -> DataFrame:
    """Return the community `label` of each `node` in an undirected graph whose edges have a `weight`.

    Every iteration merges each node into the neighbour with the highest modularity gain, and the merged nodes
    form the next iteration's graph. It stops when no merge improves modularity. This is greedy agglomeration
    (Clauset, Newman and Moore, 2004) with many merges per iteration.
    """
    with _IterationCheckpointer(edges.sparkSession) as scratch:
        reversed_edge = F.struct(
            F.col("target").alias("source"), F.col("source").alias("target")
        )
        symmetric_edges = edges.select(
            F.inline(F.array(F.struct("source", "target"), reversed_edge)), "weight"
        )
        # Integer sums are order-independent, so a recomputed iteration breaks ties deterministically.
        weight = F.ceil(F.max("weight") * WEIGHT_SCALE).alias("weight")
        current_edges = scratch.keep(
            symmetric_edges.groupBy("source", "target").agg(weight)
        )
        total = current_edges.agg(F.sum("weight")).first()[0]

        merges = [scratch.keep(_select_best_merges(current_edges, total))]
        while not merges[-1].filter(F.col("label") != F.col("node")).isEmpty():
            merged = _relabel_edges(current_edges, merges[-1]).groupBy(
                "source", "target"
            )
            current_edges = scratch.keep(merged.agg(F.sum("weight").alias("weight")))
            merges.append(scratch.keep(_select_best_merges(current_edges, total)))
        return materialize(_resolve_final_labels(merges))


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return (
        edges.filter(F.col("source") != F.col("target")).select(*endpoints).distinct()
    )


def _assign_min_hash_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Set the `label` of each `node` to the lowest-hash node among itself and its neighbours."""
    source_has_lower_hash = F.xxhash64(F.lit(seed), "source") < F.xxhash64(
        F.lit(seed), "target"
    )
    min_hash_node = F.when(source_has_lower_hash, F.col("source")).otherwise(
        F.col("target")
    )
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        min_hash_node.alias("label"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label")
    )


def _select_best_merges(edges: DataFrame, total: int) -> DataFrame:
    """Label each `node` with its best merge candidate if that has the higher weighted degree, else with itself."""
    # Rank by descending weighted degree. Break ties by hash so that a chain contracts along its whole length.
    rank = F.struct(
        (-F.sum("weight")).alias("lightness"),
        F.xxhash64("source").alias("hash"),
        "source",
    )
    ranks = edges.groupBy("source").agg(rank.alias("rank"))
    expected_weight = (
        F.col("rank.lightness").cast("double")
        * F.col("partner.lightness")
        / F.lit(total)
    )
    improves_modularity = (F.col("gain") > 0) & (F.col("source") != F.col("target"))
    return (
        lookup_join(edges, ranks, "source")
        .transform(lookup_join, ranks.toDF("target", "partner"), "target")
        .withColumn("gain", F.col("weight") - expected_weight)
        .withColumn("partner", F.when(improves_modularity, F.col("partner")))
        .groupBy(F.col("source").alias("node"))
        .agg(
            F.least(F.min("rank"), deterministic_max_by("partner", "gain"))[
                "source"
            ].alias("label")
        )
    )


def _resolve_final_labels(merges: list[DataFrame]) -> DataFrame:
    """Compose the merges of all iterations to map each original `node` to its final `label`."""
    labels = merges[-1]
    for merge in reversed(merges[:-1]):
        joined = lookup_join(merge, labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    for endpoint in ("source", "target"):
        labelled = lookup_join(edges, labels.toDF(endpoint, "label"), endpoint)
        edges = labelled.withColumn(endpoint, F.col("label")).drop("label")
    return edges


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Return each `node` with its total outgoing weight (`outflow`) and its number of salt buckets (`lanes`)."""
    sources = filter_not_null(edges, "source").select(
        F.col("source").alias("node"), "weight"
    )
    endpoints = union_all([sources, edges.select(F.col("target").alias("node"))])
    num_buckets = F.greatest(F.ceil(F.count("weight") / EDGES_PER_LANE), F.lit(1))
    return endpoints.groupBy("node").agg(
        F.sum("weight").alias("outflow"), num_buckets.alias("lanes")
    )


def _build_transition_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each outgoing edge of a `node` with its salt (`lane`) and transition probability (`share`).

    Every node also gets a zero-probability self-loop, which keeps it and its `lanes` in every iteration's result.
    """
    out_edges = lookup_join(
        edges.withColumnRenamed("source", "node"), nodes, "node"
    ).select(
        "node",
        F.pmod(F.xxhash64("target"), "lanes").alias("lane"),
        "target",
        (F.col("weight") / F.col("outflow")).alias("share"),
    )
    self_loop = {"lane": F.lit(0), "target": F.col("node"), "share": F.lit(0.0)}
    transitions = union_all(
        [out_edges, nodes.select("node", "lanes").withColumns(self_loop)]
    )
    # Adaptive query execution does not coalesce the partitions of a cached table, so size them explicitly.
    max_useful_partitions = 1 + estimate_size_bytes(edges) // MIN_PARTITION_BYTES
    # In every iteration, a task holds both the source scores and the per-target sums for its edges.
    min_partitions = estimate_task_count(edges, growth=2) or 1
    num_partitions = max(
        min(max_useful_partitions, get_shuffle_partitions(edges.sparkSession)),
        min_partitions,
    )
    return transitions.repartition(num_partitions, "node", "lane").sortWithinPartitions(
        "node", "lane"
    )


def _propagate_scores(
    transitions: DataFrame, scores: DataFrame, damping: float
) -> DataFrame:
    """Compute the damped `score` that each `node` receives from its incoming edges in one iteration."""
    salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    contributions = transitions.join(
        scores.select("node", salts.alias("lane"), "score"), ["node", "lane"]
    )
    return contributions.groupBy(F.col("target").alias("node")).agg(
        F.max("lanes").alias("lanes"),
        (F.sum(F.col("score") * F.col("share")) * damping).alias("score"),
    )

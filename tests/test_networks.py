"""Tests for graph and basket operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from edumart.operators import graphs, sizes
from edumart.operators.baskets import (
    _WideBasketIndex,
    find_frequent_itemsets,
    find_similar_items,
)
from edumart.reports.networks import lesson_importance
from tests.samples import generate_edge_case_tables
from tests.support import assert_rows_equal, create_df, collect_tuples

EDGES_SCHEMA = "source bigint, target bigint"
BASKET_ITEMS_SCHEMA = "basket bigint, item bigint"


def generate_baskets():
    rng = random.Random(0)
    widths = [1, 2, 2, 3, 3, 4] * 6 + [6, 7, 9, 12, 12, 12]
    return [set(rng.sample(range(-2, 10), width)) for width in widths]


def members(spark, baskets):
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    return create_df(
        spark, [*rows, *rows[::3], (None, 1), (None, 2), (1, None)], BASKET_ITEMS_SCHEMA
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(-50, 350), 400)
    star = [(leaf, 2_000) for leaf in range(1_000, 1_300)]
    edges = create_df(
        spark, [*pairwise(chain), *star, *star, (5_000, 5_000), (None, 1)], EDGES_SCHEMA
    )
    expected = [(node, -50, 400) for node in chain] + [
        (node, 1_000, 301) for node in [*dict(star), 2_000]
    ]
    assert_rows_equal(graphs.connected_components(edges), expected)


def test_shortest_paths_break_ties_by_smallest_predecessor(spark, monkeypatch):
    monkeypatch.setattr(graphs, "HOPS_PER_MERGE", 2)
    edges = create_df(
        spark,
        [(0, 2), (0, 1), (2, 3), (1, 3), (3, 0), (3, 4), (4, 2), (4, 5), (9, 0)],
        EDGES_SCHEMA,
    )
    paths = graphs.find_shortest_paths(edges, create_df(spark, [(0,)], "node bigint"))
    assert_rows_equal(
        paths, [(0, 0, None), (1, 1, 0), (2, 1, 0), (3, 2, 1), (4, 3, 3), (5, 4, 4)]
    )


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    cliques = [range(start, start + 5) for start in range(0, 60, 10)]
    clique_edges = [
        (*pair, 1.0) for clique in cliques for pair in combinations(clique, 2)
    ]
    ring_edges = [(a[-1], b[1], 1.0) for a, b in pairwise([*cliques, cliques[0]])]
    edges = create_df(
        spark, clique_edges + ring_edges, f"{EDGES_SCHEMA}, weight double"
    )
    communities = defaultdict(set)
    for node, label in collect_tuples(graphs.detect_modularity_communities(edges)):
        communities[label].add(node)
    assert sorted(map(sorted, communities.values())) == list(map(list, cliques))


def compute_reference_page_rank(nodes, transitions, passes):
    out_degree = Counter(source for source, _ in transitions)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(passes):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_degree)) / len(nodes)
        )
        for source, target in transitions:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_lesson_importance_matches_page_rank_of_lesson_transitions(
    adverse_spark, awkward_dir
):
    non_null_views = {
        view for view in generate_edge_case_tables()["lesson_views"] if None not in view
    }
    views = sorted(
        (user, viewed_at, lesson) for user, lesson, viewed_at in non_null_views
    )
    transitions = [
        (a[2], b[2]) for a, b in pairwise(views) if a[0] == b[0] and a[2] != b[2]
    ]
    expected = compute_reference_page_rank(
        {lesson for _, _, lesson in views}, transitions, passes=20
    )
    assert dict(
        collect_tuples(lesson_importance(adverse_spark, awkward_dir))
    ) == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("passes", [0, 1, 7])
def test_page_rank_with_dangling_nodes_isolated_nodes_and_salted_hub(
    spark, monkeypatch, passes
):
    monkeypatch.setattr(graphs, "EDGES_PER_LANE", 3)
    transitions = [(0, target) for target in range(1, 12)] + [
        (1, 0),
        (1, 0),
        (1, 2),
        (2, 0),
    ]
    weighted_edges = [
        (*transition, weight) for transition, weight in Counter(transitions).items()
    ]
    edges = create_df(
        spark, [*weighted_edges, (None, 99, 1)], f"{EDGES_SCHEMA}, weight bigint"
    )
    expected = compute_reference_page_rank({*range(12), 99}, transitions, passes)
    assert dict(collect_tuples(graphs.page_rank(edges, passes))) == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize("narrow", [1, 3, 8, 64])
def test_similar_items_are_exact_for_any_wide_basket_threshold(
    side_by_side, spark, narrow
):
    baskets = generate_baskets()
    baskets_by_item = defaultdict(set)
    for extra_item in range(20, 30):
        for basket in (-1, -2, extra_item % 3):
            baskets[basket].add(extra_item)
    for basket, items in enumerate(baskets):
        for item in items:
            baskets_by_item[item].add(basket)

    expected = []
    for item, item_baskets in baskets_by_item.items():
        scored = [
            (
                other,
                len(item_baskets & other_baskets),
                len(item_baskets & other_baskets) / len(item_baskets | other_baskets),
            )
            for other, other_baskets in baskets_by_item.items()
        ]
        ranked = sorted(
            (s for s in scored if s[0] != item and s[1] >= 2),
            key=lambda s: (-s[2], s[0]),
        )
        expected += [
            (item, *match, rank) for rank, match in enumerate(ranked[:3], start=1)
        ]
    df = members(spark, baskets)
    side_by_side(
        lambda narrow: assert_rows_equal(
            find_similar_items(df, "basket", "item", 3, 2, narrow), expected
        )
    )


@pytest.mark.parametrize("narrow", [1, 3, 64])
def test_finds_frequent_itemsets_of_every_size(side_by_side, spark, narrow):
    baskets = generate_baskets()
    support_counts = Counter(
        s
        for items in baskets
        for n in range(2, 13)
        for s in combinations(sorted(items), n)
    )
    expected = sorted(
        (list(items), count) for items, count in support_counts.items() if count >= 5
    )
    assert max(len(items) for items, _ in expected) > 3

    def check(narrow):
        assert (
            sorted(
                collect_tuples(
                    find_frequent_itemsets(
                        members(spark, baskets), "basket", "item", 5, narrow
                    )
                )
            )
            == expected
        )

    side_by_side(check)


def test_full_catalog_baskets_avoid_pairwise_expansion(spark):
    # Generating all pairs of 40,000 items would produce 800 million rows per basket.
    df = spark.range(40_000).select(
        F.explode(F.lit([1, 2, 3])).alias("basket"), F.col("id").alias("item")
    )
    match_counts = (
        find_similar_items(df, "basket", "item", k=1, min_shared=2)
        .groupBy("other", "shared")
        .count()
    )
    assert_rows_equal(match_counts, [(0, 3, 39_999), (1, 3, 1)])


def generate_distinct_wide_baskets(num_items, num_baskets):
    return [
        set(random.Random(seed).sample(range(num_items), num_items // 2))
        for seed in range(num_baskets)
    ]


@pytest.mark.parametrize(
    ("items", "baskets", "bound"), [(1_500, 20, 100), (150, 140, 1_000)]
)
def test_candidate_count_is_bounded_for_distinct_wide_baskets(
    spark, monkeypatch, items, baskets, bound
):
    candidate_counts = []
    original_propose = _WideBasketIndex.propose

    def spy_propose(*args):
        candidate_counts.append(original_propose(*args).count())
        return original_propose(*args)

    monkeypatch.setattr(_WideBasketIndex, "propose", spy_propose)
    basket_items = (
        generate_distinct_wide_baskets(items, baskets)
        + [{item, item + 1} for item in range(40)] * 3
    )
    result = find_similar_items(
        members(spark, basket_items), "basket", "item", k=5, min_shared=2
    )

    incidence = np.array(
        [[item in basket for basket in basket_items] for item in range(items)], int
    )
    cooccurrence = incidence @ incidence.T
    similarity = cooccurrence / (
        incidence.sum(axis=1)[:, None] + incidence.sum(axis=1) - cooccurrence
    ) - np.eye(items)
    top_k = np.argsort(-similarity, axis=1, kind="stable")[:, :5]
    assert_rows_equal(
        result,
        [
            (i, j, cooccurrence[i, j], similarity[i, j], rank + 1)
            for (i, rank), j in np.ndenumerate(top_k)
        ],
    )
    # Generating all pairs within the baskets would produce over 7,000 rows per item.
    assert sum(candidate_counts) < bound * items


def test_page_rank_partitions_scale_beyond_session_default(spark, monkeypatch):
    monkeypatch.setattr(sizes, "STORED_BYTES_PER_TASK", 100)

    def count_partitions(num_edges):
        edges = spark.range(num_edges).selectExpr(
            "id AS source", "id + 1 AS target", "1 AS weight"
        )
        return graphs._build_transition_edges(
            edges, graphs._compute_node_stats(edges)
        ).rdd.getNumPartitions()

    assert count_partitions(200) == 2 * count_partitions(100) > 16

"""Tests that compare column list similarity and connected components with brute-force results."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from fieldgauge.operators import similarity
from fieldgauge.operators.graphs import connected_components
from tests.support import collect_sorted_rows


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_pairs(lists, threshold=Fraction(4, 5)):
    column_sets = {
        cd_id: {name.lower() for name in names}
        for cd_id, names in sorted(lists.items())
    }
    column_sets = {
        cd_id: names for cd_id, names in column_sets.items() if len(names) >= 5
    }
    scored_pairs = (
        (
            a,
            b,
            Fraction(
                len(column_sets[a] & column_sets[b]),
                len(column_sets[a] | column_sets[b]),
            ),
        )
        for a, b in itertools.combinations(column_sets, 2)
    )
    return column_sets, [
        (a, b, float(jaccard)) for a, b, jaccard in scored_pairs if jaccard >= threshold
    ]


@pytest.fixture(scope="module")
def lists():
    """Generate near-duplicate column lists of varying lengths through repeated mutation.

    The vocabulary is small so that every column name is frequent.
    """
    rng = random.Random(7)
    vocabulary = [f"n{index}" for index in range(120)]
    column_lists = [
        ["a", "A", "b", "c", "d"],
        ["a", "b", "c", "d", "e"],
        ["A", "B", "C", "D", "E", "e"],
    ]
    for width in (4, 5, 6, 8, 9, 15, 36, 40, 41, 45, 50, 51, 80):
        names = set(rng.sample(vocabulary, width))
        for _ in range(14):
            column_lists.append(sorted(names))
            max_changes = max(1, len(names) // 7)
            names -= set(
                rng.sample(
                    sorted(names), min(rng.randint(0, max_changes), len(names) - 1)
                )
            )
            names |= set(rng.sample(vocabulary, rng.randint(0, max_changes + 1)))
    column_lists += [vocabulary[:size] for size in (32, 40, 50, 62, 63)]
    return dict(zip(rng.sample(range(10_000), len(column_lists)), column_lists))


@pytest.fixture(scope="module")
def columns(frame, lists):
    rows = [(cd_id, name) for cd_id, names in lists.items() for name in names]
    return frame("cd_id bigint, column_name string", rows)


@pytest.mark.parametrize(
    "threshold, tile_size", [(Fraction(4, 5), 500), (Fraction(1, 2), 2)]
)
def test_similar_lists_match_brute_force(
    columns, lists, monkeypatch, threshold, tile_size
):
    monkeypatch.setattr(similarity, "TILE_SIZE", tile_size)
    _, pairs = brute_force_pairs(lists, threshold)
    assert (
        collect_sorted_rows(similarity.find_similar_lists(columns, threshold)) == pairs
    )


@pytest.mark.parametrize("crowd_size", [100, 2])
def test_column_list_clusters_match_brute_force(columns, lists, crowd_size):
    column_sets, pairs = brute_force_pairs(lists)
    cluster_ids = brute_force_components(column_sets, [pair[:2] for pair in pairs])
    cluster_sizes = Counter(cluster_ids.values())
    assert collect_sorted_rows(
        similarity.cluster_column_lists(columns, crowd_size=crowd_size)
    ) == [
        (cd_id, cluster_id, cluster_sizes[cluster_id])
        for cd_id, cluster_id in cluster_ids.items()
    ]


def test_empty_input_returns_no_pairs_or_clusters(columns):
    assert similarity.find_similar_lists(columns.limit(0)).isEmpty()
    assert similarity.cluster_column_lists(columns.limit(0)).isEmpty()


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    names_expr = (
        "concat(transform(sequence(1, 12), n -> string(n)), array('own' || id DIV 2))"
    )
    columns_df = spark.range(60_000).selectExpr(
        "id AS cd_id", f"explode({names_expr}) AS column_name"
    )
    clusters_df = (
        similarity.cluster_column_lists(columns_df)
        .groupBy("family_id", "family_size")
        .count()
    )
    assert collect_sorted_rows(clusters_df) == [(0, 60_000, 60_000)]


def test_connected_components_of_shuffled_chain_star_and_self_loops(frame):
    chain = random.Random(3).sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1500, 1600)],
        (3000, 3000),
    ]
    expected = brute_force_components(set(itertools.chain.from_iterable(edges)), edges)
    components_df = connected_components(frame("a bigint, b bigint", edges + edges))
    assert collect_sorted_rows(components_df) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


@pytest.mark.parametrize("link_num", [400, 1500])
def test_connected_components_of_random_graph(frame, link_num):
    rng = random.Random(link_num)
    edges = [
        (rng.randrange(-300, 500), rng.randrange(-300, 500)) for _ in range(link_num)
    ]
    expected = brute_force_components(range(-300, 500), edges)
    components_df = connected_components(frame("a bigint, b bigint", edges))
    assert collect_sorted_rows(components_df) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )

"""Test generic operators against brute-force references, using low thresholds to exercise large-data code paths."""

import collections
import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.operators.cooccurrence import count_co_occurrences
from jobtide.operators.graph import connected_components, page_rank, find_roots
from jobtide.operators.itemsets import find_frequent_itemsets
from jobtide.operators.joins import lookup, repeated
from jobtide.operators.ordered import (
    RunningAggregate,
    build_hot_key_condition,
    with_running_aggregates,
)
from jobtide.operators.set_similarity import find_spanning_pairs, find_similar_pairs
from jobtide.operators.spelling import find_best_spelling_matches
from jobtide.plans.skill_network import run_skill_centrality
from tests.support import sort_rows, collect_sorted_rows, query_rows, make_dataframe


def reference_components(edges) -> dict:
    components: dict = {}
    for edge in edges:
        merged = frozenset(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return components


def assert_exact_ranks(ranks_df, edges) -> None:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weights[
            nodes.index(dst), nodes.index(src)
        ] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    actual_nodes, degrees, scores = map(list, zip(*collect_sorted_rows(ranks_df)))
    assert (actual_nodes, degrees) == (nodes, list(np.count_nonzero(weights, axis=0)))
    assert scores == pytest.approx(
        np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes))), rel=1e-3
    )
    assert sum(scores) == pytest.approx(1)


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup(spark.range(1), make_dataframe(spark, [(0,)], "id int"), ["id"])


def test_repeated_indexes_copies_consecutively_across_runs(spark):
    df = make_dataframe(spark, [("a", 1), ("b", 3), ("c", 7)], "key string, times int")
    expected = [
        (key, times, index)
        for key, times in collect_sorted_rows(df)
        for index in range(times)
    ]
    assert (
        collect_sorted_rows(repeated(df, F.col("times"), "index", run_length=3))
        == expected
    )


@pytest.mark.parametrize("busy_rows", [1, 50, 1000])
def test_running_aggregates_are_independent_of_hot_key_threshold(spark, busy_rows):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabc"), position, rng.choice([None, *range(-3, 9)]))
        for position in range(120)
    ]
    df = make_dataframe(spark, rows, "key string, place int, value int")
    result = with_running_aggregates(
        df,
        ["key"],
        ["place"],
        F.shiftright("place", 3),
        build_hot_key_condition(df, "key", busy_rows),
        total=RunningAggregate("sum", "value"),
        highest=RunningAggregate("max", "value"),
        lowest=RunningAggregate("min", "value", "later"),
    )
    expected = []
    for key, position, value in rows:
        values_by_position = {
            row[1]: row[2] for row in rows if row[0] == key and row[2] is not None
        }
        preceding = [values_by_position[i] for i in values_by_position if i < position]
        following = [values_by_position[i] for i in values_by_position if i > position]
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert collect_sorted_rows(result) == sort_rows(expected)


@pytest.mark.parametrize("min_count", [1, 2, 4])
def test_co_occurrences_are_exact_with_large_baskets(spark, min_count):
    rng = random.Random(min_count)
    baskets = [
        sorted(rng.sample(range(30), size))
        for size in [30, 22, 15, 15, 9, *rng.choices(range(1, 6), k=60)]
    ]
    item_counts = collections.Counter(itertools.chain(*baskets))
    pair_counts = collections.Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    basket_items = make_dataframe(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "n int, item int",
    )
    expected = sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_count
    )
    assert (
        collect_sorted_rows(
            count_co_occurrences(basket_items, "n", "item", min_count, tile_size=6)
        )
        == expected
    )


@pytest.mark.parametrize("tile_size", [6, 1000])
def test_bipartite_co_occurrences_are_exact(spark, tile_size):
    rng = random.Random(0)
    baskets = [
        sorted(rng.sample(range(30), size))
        for size in [30, 22, 15, 15, 9, *rng.choices(range(1, 6), k=60)]
    ]
    item_counts = collections.Counter(itertools.chain(*baskets))
    pair_counts = collections.Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    basket_items = make_dataframe(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "n int, item int",
    )
    expected = sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1 and (a + b) % 2
    )
    assert (
        collect_sorted_rows(
            count_co_occurrences(
                basket_items,
                "n",
                "item",
                2,
                tile_size,
                across=lambda item: item % 2 == 0,
            )
        )
        == expected
    )


@pytest.mark.parametrize("tile_size", [3, 1000])
def test_finds_frequent_itemsets_of_every_size(spark, tile_size):
    rng = random.Random(0)
    baskets = [list("edcba")] * 4 + [
        rng.sample("abcdefgh", rng.randrange(6)) for _ in range(40)
    ]
    subsets = (
        subset
        for basket in baskets
        for n in range(1, 6)
        for subset in itertools.combinations(sorted(basket), n)
    )
    expected = sorted(
        (list(subset), count)
        for subset, count in collections.Counter(subsets).items()
        if count >= 4
    )
    basket_items = make_dataframe(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "n int, item string",
    )
    assert (
        collect_sorted_rows(
            find_frequent_itemsets(basket_items, "n", "item", 4, tile_size)
        )
        == expected
    )


def test_connected_components_handles_long_path_star_and_duplicate_edges(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *[(300, leaf) for leaf in range(250, 300)],
        (400, 401),
        (401, 400),
        (500, 500),
    ]
    expected = sorted(
        (node, min(component), len(component))
        for node, component in reference_components(edges).items()
    )
    assert (
        collect_sorted_rows(
            connected_components(make_dataframe(spark, edges, "src int, dst int"))
        )
        == expected
    )


def test_find_roots_resolves_chains_transitively(spark):
    edges = make_dataframe(
        spark, [(n, n + 1) for n in range(5)] + [(8, 9)], "node int, target int"
    )
    assert collect_sorted_rows(find_roots(edges)) == [(n, 5) for n in range(5)] + [
        (8, 9)
    ]


@pytest.mark.parametrize("broadcast_nodes", [0, 1000])
def test_page_rank_matches_exact_solution_within_tolerance(spark, broadcast_nodes):
    rng = random.Random(0)
    edges = [(0, leaf, rng.randrange(3, 500)) for leaf in range(1, 30)] + [
        (n, n + 1, 3) for n in range(25, 38)
    ]
    edges += [(39, 40, 3), (40, 41, 90)]
    ranks_df = page_rank(
        make_dataframe(spark, edges, "src int, dst int, weight int"),
        broadcast_nodes=broadcast_nodes,
    )
    assert_exact_ranks(ranks_df, edges)


def test_skill_centrality_matches_exact_page_rank(spark, odd_data):
    pairs = query_rows(
        odd_data, "SELECT skill_a, skill_b, pair_count FROM paired_skills"
    )
    assert_exact_ranks(run_skill_centrality(spark, odd_data), pairs)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_set_similarity_finds_all_pairs_across_set_sizes(spark, threshold):
    rng = random.Random(0)
    distinct_sets = set()
    for size in [1, 2, 3, 4, 5, 6, 8, 11, 12, 13, 22, 25, 35, 40, 70, 80, 560, 620]:
        base_tokens = rng.sample(range(size + 30), size)
        for _ in range(12):
            sampled_tokens = rng.sample(base_tokens, size - rng.randint(0, size // 6))
            noise_tokens = rng.sample(range(999), rng.randint(0, size // 4))
            distinct_sets.add(
                (rng.choice([0, 0, 0, 1]), frozenset(sampled_tokens + noise_tokens))
            )
    sets_by_id = dict(enumerate(distinct_sets))
    expected = [
        (id_a, id_b, len(a & b) / len(a | b))
        for (id_a, (scope_a, a)), (id_b, (scope_b, b)) in itertools.combinations(
            sets_by_id.items(), 2
        )
        if scope_a == scope_b and len(a & b) >= threshold * len(a | b)
    ]
    rows = [
        (set_id, scope, list(tokens)) for set_id, (scope, tokens) in sets_by_id.items()
    ]
    sets_df = make_dataframe(spark, rows, "id bigint, scope int, tokens array<int>")
    similar_pairs = collect_sorted_rows(find_similar_pairs(sets_df, threshold))
    assert len(expected) > 50
    assert (
        sorted(
            (min(id_a, id_b), max(id_a, id_b), similarity)
            for id_a, id_b, similarity in similar_pairs
        )
        == expected
    )
    spanning_pairs = collect_sorted_rows(find_spanning_pairs(sets_df, threshold))
    assert reference_components(
        pair[:2] for pair in spanning_pairs
    ) == reference_components(pair[:2] for pair in expected)


def test_spelling_matches_are_exact_within_edit_distance_one(spark):
    def generate_single_edits(name: str) -> set[str]:
        splits = [(name[:i], name[i:]) for i in range(len(name) + 1)]
        edits = {
            prefix + letter + suffix[skip:]
            for prefix, suffix in splits
            for letter in ["", *"abc"]
            for skip in (0, 1)
        }
        return edits | {
            prefix + suffix[:2][::-1] + suffix[2:] for prefix, suffix in splits
        }

    rng = random.Random(0)
    names = sorted(
        {"".join(rng.choices("abc", k=rng.randint(1, 8))) for _ in range(400)}
    )
    vocabulary = dict(zip(rng.sample(names, 100), itertools.count())) | {
        "studio 54": 500,
        "abcab": 501,
    }
    vocabulary["abc" * 100] = 502
    queries = [*names, "studio 55", "abc" * 50 + "acb" + "abc" * 49]
    candidates = {
        name: [edit for edit in generate_single_edits(name) if edit in vocabulary]
        for name in queries
    }
    expected = sorted(
        (name, max(matches, key=vocabulary.get))
        for name, matches in candidates.items()
        if matches
    )
    result = find_best_spelling_matches(
        make_dataframe(spark, zip(queries), "name string"),
        make_dataframe(spark, vocabulary.items(), "name string, weight int"),
    )
    assert collect_sorted_rows(result.select("name", "meant")) == expected

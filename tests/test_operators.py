"""Tests that compare the generic operators with brute-force results, using sizes that force partitioning."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from drillbook.operators import graphs, id_lists, running, similarity
from drillbook.operators.cooccurrence import count_pairs
from drillbook.operators.joins import explode_range, lookup_join
from drillbook.operators.similarity import find_similar_sets
from drillbook.session import temporary_settings
from tests.support import make_df, rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def draw():
    return random.Random(0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("keys", [["number"], ["text"], ["text", "number"]])
def test_lookup_join_matches_regular_join(spark, how, keys):
    left_df = make_df(
        spark,
        [(1, "a", 1), (1, "b", 2), (-2, "c", 3), (None, None, 4)],
        "number int, text string, x int",
    )
    right_df = make_df(
        spark,
        [(1, "a", 5), (1, "a", 6), (None, None, 7)],
        "number long, text string, y int",
    )
    right_df = right_df.select(*keys, "y")
    joined_df = lookup_join(left_df, right_df, keys, how)
    assert rows(joined_df) == rows(
        left_df.join(right_df, keys, how).select(*joined_df.columns)
    )


def test_explode_range_covers_long_and_empty_ranges(spark):
    ranges = [(1, 5, 4), (2, 7, 7), (3, -3, 9000)]
    exploded_df = explode_range(
        make_df(spark, ranges, "id int, low long, high long"),
        F.col("low"),
        F.col("high"),
        "n",
    )
    assert rows(exploded_df.select("id", "n")) == [
        (key, n) for key, low, high in ranges for n in range(low, high + 1)
    ]


def test_running_sum_and_forward_fill_carry_across_hot_key_blocks(spark, draw):
    groups = {
        "a": [1, None],
        "hot": [draw.choice([None] * 200 + [3, 8]) for _ in range(900)],
        "z": [None, 2],
    }
    records = [
        (key, -step, value)
        for key, values in groups.items()
        for step, value in enumerate(values)
    ]
    df = make_df(
        spark, draw.sample(records, len(records)), "key string, step int, value long"
    )

    summed_df = running.running_sum(
        df, ["key"], [F.desc("step")], F.zeroifnull("value"), "total"
    )
    filled_df = running.forward_fill(
        summed_df, ["key"], [F.desc("step")], F.col("value"), "last"
    )

    expected = [
        (key, -step, total, last)
        for key, values in groups.items()
        for step, (total, last) in enumerate(
            zip(
                accumulate(value or 0 for value in values),
                accumulate(values, lambda acc, x: x or acc),
            )
        )
    ]
    assert rows(filled_df.drop("value")) == sorted(expected)


def test_collected_and_paginated_id_lists_are_sorted_numerically(spark, draw):
    ids = sorted(
        [draw.randint(-(2**18), 2**18) for _ in range(200)]
        + [7] * 35
        + [8] * 10
        + [9] * 2
    )
    df = make_df(
        spark,
        [("hot", n) for n in draw.sample(ids, len(ids))] + [("one", 1)],
        "key string, id long",
    )

    def to_csv(values):
        return ",".join(map(str, values))

    assert rows(id_lists.collect_id_lists(df, ["key"], "id")) == [
        ("hot", len(ids), to_csv(ids)),
        ("one", 1, "1"),
    ]
    pages = [ids[start : start + 10] for start in range(0, len(ids), 10)]
    expected = [
        ("hot", page_no, len(page), to_csv(page)) for page_no, page in enumerate(pages)
    ]
    assert rows(id_lists.paginate_id_lists(df, ["key"], "id", 10)) == [
        *expected,
        ("one", 0, 1, "1"),
    ]


@pytest.mark.parametrize("tile_size", [150, 2_000_000])
def test_pair_counts_are_exact_for_any_tile_size(spark, draw, tile_size):
    items = range(-200, 600, 10)
    sets = (
        [{0, *draw.sample(items, 3)} for _ in range(300)]
        + [set(items)] * 2
        + [{1}, {2, 3}]
    )
    members = [
        (set_id, item % 4, item)
        for set_id, itemset in enumerate(sets)
        for item in itemset
    ]
    support = Counter(item for itemset in sets for item in itemset)
    pair_counts = Counter(
        pair
        for itemset in sets
        for pair in permutations(itemset, 2)
        if pair[0] % 4 == pair[1] % 4
    )

    counts_df = count_pairs(
        make_df(spark, members, "id int, group int, item long"),
        ["id"],
        3,
        tile_size=tile_size,
    )

    assert rows(counts_df) == sorted(
        (a, b, support[a], support[b], n) for (a, b), n in pair_counts.items() if n >= 3
    )


def test_count_pairs_prunes_large_sets_within_each_task(spark):
    members_df = make_df(
        spark,
        [(set_id, 0, item) for set_id in (1, 2) for item in range(3000)],
        "id int, group int, item long",
    )
    assert (
        count_pairs(
            members_df, ["id"], 2, lambda pairs: pairs.groupby("item").head(1)
        ).count()
        == 3000
    )


@pytest.mark.parametrize("block_size", [2, 1000])
def test_similar_sets_match_brute_force_with_and_without_bucket_splitting(
    spark, draw, block_size
):
    common_items = set(range(8))
    sets = [
        common_items | set(draw.sample(range(8, 24), draw.randint(0, 9)))
        for _ in range(60)
    ] + [set(range(500))]
    sets += sets[:6] * 2
    members_df = make_df(
        spark,
        [(n, item) for n, items in enumerate(sets) for item in items] * 2,
        "set_id long, item long",
    )
    expected = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 10 and 5 * len(x & y) >= 3 * len(x | y)
    }
    assert rows(
        find_similar_sets(
            members_df, 0.6, 10, bands=32, band_width=2, block_size=block_size
        )
    ) == sorted(expected)


def test_lsh_yields_few_candidates_and_high_recall_with_low_item_cardinality(
    spark, draw
):
    sets = [draw.sample(range(80), 30) for _ in range(3800)]
    sets += [
        items[:23] + draw.sample(sorted(set(range(80)) - set(items)), 7)
        for items in sets[:200]
    ]
    members_df = make_df(
        spark,
        [(n, item) for n, items in enumerate(sets) for item in items],
        "set_id long, item long",
    )

    buckets_df = similarity.compute_lsh_buckets(members_df, 40, 5)
    bucket_members = (
        buckets_df.groupBy("bucket")
        .agg(F.sort_array(F.collect_list("set_id")))
        .collect()
    )
    colliding_pairs = {
        pair for _, ids in bucket_members for pair in combinations(ids, 2)
    }
    candidates = rows(
        similarity.find_candidate_pairs(buckets_df, Fraction(3, 5), 32).select(
            "set_id", "other_set_id"
        )
    )
    assert (
        set(candidates) <= colliding_pairs
        and len(colliding_pairs) < 0.05 * math.comb(4000, 2)
        and len(candidates) < 10_000
    )
    assert (
        len(
            {pair[:2] for pair in rows(find_similar_sets(members_df, 0.6))}
            & {(n, 3800 + n) for n in range(200)}
        )
        >= 180
    )


def reference_path_lengths(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    for start in list(adjacency):
        visited, frontier, hops = {start}, {start}, 0
        while (
            frontier := {target for node in frontier for target in adjacency[node]}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            yield from ((start, node, hops) for node in frontier)


def reference_components(edges):
    component_ids = {}
    for node, other, _ in reference_path_lengths(
        [*edges, *(edge[::-1] for edge in edges)]
    ):
        component_ids[node] = min(component_ids.get(node, node), other)
    return sorted(component_ids.items())


@pytest.fixture
def edges(draw):
    chain = draw.sample(range(100, 200), 40)
    random_edges = [
        (draw.randrange(-10, 30), draw.randrange(-10, 30)) for _ in range(35)
    ]
    return [
        *zip(chain, chain[1:]),
        *random_edges,
        *random_edges[:3],
        (500, 500),
        (7, 8),
        (8, 7),
    ]


def test_shortest_path_lengths_handles_long_chains_and_cycles(spark, edges):
    assert rows(
        graphs.shortest_path_lengths(make_df(spark, edges, "source long, target long"))
    ) == sorted(reference_path_lengths(edges))


def test_connected_components_handles_long_chains(spark, edges):
    components_df = graphs.connected_components(
        make_df(spark, edges, "source long, target long")
    )
    assert rows(components_df) == reference_components(edges)


def test_spanning_forest_preserves_components_with_fewest_edges(edges):
    components = reference_components(edges)
    forest = np.array(edges)[graphs.spanning_forest(*np.array(edges).T)].tolist()
    assert reference_components(forest) == components
    assert len(forest) == sum(node != component_id for node, component_id in components)


@pytest.mark.parametrize(
    "more_edges", [[], [(0, 3), (2, 4), (5, 0)]], ids=["cycle", "sinks and a source"]
)
def test_page_rank_matches_power_iteration(spark, more_edges):
    edges = [(0, 1), (1, 2), (2, 0), (0, 2), *more_edges]
    n_nodes = max(map(max, edges)) + 1
    out_degree = Counter(source for source, _ in edges)
    transition_matrix = [
        [
            ((a, b) in edges) / out_degree[a] if out_degree[a] else 1 / n_nodes
            for b in range(n_nodes)
        ]
        for a in range(n_nodes)
    ]
    scores = np.full(n_nodes, 1 / n_nodes)
    for _ in range(7):
        scores = 0.15 / n_nodes + 0.85 * scores @ transition_matrix

    edges_df = make_df(
        spark,
        [(a, b, 1 / out_degree[a]) for a, b in edges],
        "source long, target long, share double",
    )
    assert dict(rows(graphs.page_rank(edges_df, iterations=7))) == pytest.approx(
        dict(enumerate(scores)), rel=1e-12
    )

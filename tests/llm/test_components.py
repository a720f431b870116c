from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from pyspark.sql.functions import lit

from bintally.llm.components import connected_components
from bintally.llm.tiles import TILE_PAIR_COLUMNS, explode_tile_pairs
from tests.llm.corpus import reference_connected_components
from tests.support import to_multiset, records, create_df


def test_components_are_labeled_by_min_node_in_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 500), 600)
    edges = [*pairwise(nodes[:100]), *((nodes[100], node) for node in nodes[100:300])]
    edges += [rng.sample(nodes[300:], 2) for _ in range(200)]
    components_df = connected_components(
        create_df(spark, "a long, b long", [*edges, *edges, (1, None)])
    )
    expected = reference_connected_components(nodes, edges).items()
    assert to_multiset(components_df) == to_multiset(
        (node, root) for node, root in expected if root < node
    )


def test_tile_pairs_are_bounded_in_size_and_cover_each_unresolved_pair_once(spark):
    rows = [(0, n, n % 4 > 0) for n in range(200)] + [(1, n, n > 0) for n in range(5)]
    members_df = create_df(spark, "group long, node long, settled boolean", rows)
    rows_by_tile_pair = defaultdict(list)
    for row in records(explode_tile_pairs(members_df, lit(1), 20)):
        rows_by_tile_pair[tuple(row[name] for name in TILE_PAIR_COLUMNS)].append(row)
    comparison_counts = Counter(
        (group, *sorted((left["node"], right["node"])))
        for (group, low_tile, high_tile), tile_pair_rows in rows_by_tile_pair.items()
        for left, right in combinations(tile_pair_rows, 2)
        if low_tile == high_tile or left["tile"] != right["tile"]
        if not (left["settled"] and right["settled"])
    )
    pairs = [(a, b) for a, b in combinations(rows, 2) if a[0] == b[0]]
    assert comparison_counts == to_multiset(
        (a[0], a[1], b[1]) for a, b in pairs if not (a[2] and b[2])
    )
    assert max(map(len, rows_by_tile_pair.values())) <= 60

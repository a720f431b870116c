from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from bintally.llm.arrays import splitmix64
from bintally.llm.parity_sieve import (
    build_parity_bitmap,
    find_candidate_matches,
    apply_bitmap_filter,
)
from bintally.llm.workers import prepare_workers

MEMBERS_SCHEMA = "group long, node long, weight long, label long, settled boolean"
BITMAPS_SCHEMA = "node long, size long, bitmap binary"


def bitmap_of(members: set[int]) -> bytes:
    return build_parity_bitmap(splitmix64(np.array(sorted(members))))


def generate_variants(
    size: int, count: int, max_changes: int, seed: int
) -> list[set[int]]:
    rng = np.random.default_rng(seed)
    base = set(range(size))
    change_counts = rng.integers(max_changes + 1, size=count)
    return [
        base ^ set(rng.integers(1, 2 * size, num_changes).tolist())
        for num_changes in change_counts
    ]


def jaccard_similarity(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right))


def get_candidate_pairs(members: list[tuple]) -> set[tuple[int, int]]:
    """Return the node pairs that must be compared in at least one group."""
    groups = defaultdict(list)
    for group, node, _, label, settled in members:
        groups[group].append((node, label, settled))
    return {
        (left[0], right[0])
        for group_members in groups.values()
        for left, right in combinations(sorted(group_members), 2)
        if left[1] != right[1] and not (left[2] and right[2])
    }


@pytest.mark.parametrize("threshold", [Fraction(1, 5), Fraction(17, 20), Fraction(1)])
def test_no_false_negatives_across_bitmap_widths(threshold):
    sets = [
        variant
        for size in (1, 9, 128, 256, 1024)
        for variant in generate_variants(size, 15, size // 3, size)
    ]
    sets += [set(range(119)), set(range(140))]
    table = pa.table({"size": [*map(len, sets)], "bitmap": [*map(bitmap_of, sets)]})
    matches = find_candidate_matches(table, table, threshold)
    candidate_pairs = {
        (row, candidate) for row, candidates in matches for candidate in candidates
    }
    similarities = {
        (i, j): jaccard_similarity(a, b)
        for (i, a), (j, b) in product(enumerate(sets), repeat=2)
    }
    assert {
        pair for pair, similarity in similarities.items() if similarity >= threshold
    } <= candidate_pairs
    if threshold > 0.5:
        assert min(
            similarities[pair] for pair in candidate_pairs
        ) > threshold - Fraction(1, 10)


@pytest.mark.parametrize("tile_weight", [25, 1000])
def test_bitmap_filter_prunes_candidates_and_retains_similar_pairs(
    spark, like_a_cluster, tile_weight
):
    prepare_workers(spark)
    threshold = Fraction(4, 5)
    sets = generate_variants(250, 150, 150, seed=0)
    members = [
        (node % 2, node, 1, max(node, 30), node <= 30) for node in range(len(sets))
    ]
    bitmaps = [
        (node, len(variant), bitmap_of(variant)) for node, variant in enumerate(sets)
    ]
    input_dfs = spark.createDataFrame(members, MEMBERS_SCHEMA), spark.createDataFrame(
        bitmaps, BITMAPS_SCHEMA
    )
    remaining_pairs = get_candidate_pairs(
        apply_bitmap_filter(*input_dfs, threshold, tile_weight).collect()
    )
    similar_pairs = {
        (a, b)
        for a, b in get_candidate_pairs(members)
        if jaccard_similarity(sets[a], sets[b]) >= threshold
    }
    assert len(similar_pairs) > 100 and similar_pairs <= remaining_pairs
    assert len(remaining_pairs) < len(get_candidate_pairs(members)) / 3
    assert apply_bitmap_filter(
        input_dfs[0].limit(0), input_dfs[1], threshold, tile_weight
    ).isEmpty()

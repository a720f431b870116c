from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, randn

from bintally.llm import embedding_dedup
from bintally.llm.embedding_dedup import (
    NNDescentConfig,
    LowRecallError,
    find_embedding_duplicates,
)
from bintally.llm.workers import prepare_workers
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import to_multiset, create_df


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(create_df(spark, schema, rows))


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, min_id, n == min_id)
        for n, min_id in components.items()
    ]


def generate_clusters(seed: int, *cluster_specs: tuple[int, int, float]) -> np.ndarray:
    """Generate shuffled vectors from (cluster count, cluster size, noise scale) specs."""
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(size=24) + noise * rng.normal(size=(size, 24))
        for count, size, noise in cluster_specs
        for _ in range(count)
    ]
    return rng.permutation(np.concatenate(clusters))


def test_matches_brute_force_for_pairs_saturated_neighbour_lists_and_dense_clusters(
    spark,
):
    cluster_specs = [
        (200, 1, 0),
        (30, 2, 0.13),
        (3, 12, 0.05),
        (1, 70, 0.12),
        (1, 90, 0.001),
        (2, 20, 0),
    ]
    vectors = generate_clusters(0, *cluster_specs)
    labels = (np.arange(len(vectors)) % 5 == 0).astype(int)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    config = NNDescentConfig(
        neighbours=4, max_neighbours=16, leaf_size=32, min_recall=1.0
    )
    result = find_embedding_duplicates(embeddings(spark, rows), config)
    assert to_multiset(result.vectors) == to_multiset(
        brute_force_dedup(vectors, labels)
    )
    assert result.recall == 1 and result.links.filter("cosine < 0.98").isEmpty()


def test_audit_reports_true_recall_and_triggers_retries(spark, caplog):
    vectors = generate_clusters(1, (250, 2, 0.1))
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    true_link_count = sum(
        row[1] for row in brute_force_dedup(vectors, np.zeros(len(vectors)))
    )
    low_recall_config = NNDescentConfig(
        neighbours=1, leaf_size=4, seed_miss_rate=0.9, min_recall=0.9
    )
    with pytest.raises(LowRecallError, match="after 1 attempts"):
        find_embedding_duplicates(df, replace(low_recall_config, attempts=1))
    result = find_embedding_duplicates(
        df, replace(low_recall_config, attempts=1, required_recall=0)
    )
    assert result.audited_links == true_link_count
    assert (
        result.recall == pytest.approx(result.links.count() / true_link_count)
        and result.recall < 0.9
    )
    assert "audited recall" in caplog.text
    assert find_embedding_duplicates(df, low_recall_config).recall >= 0.9


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 1)]
    rows += [(23, [1.0, 1.0, 1.0], 0), (None, [1.0, 1.0], 0)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1e200, 1e200], 0),
        (31, [1e-200, 1e-200], 0),
        *[(32, [1.0, 1.0], 0)] * 2,
    ]
    result_df = find_embedding_duplicates(embeddings(spark, rows)).vectors
    assert to_multiset(result_df) == to_multiset(
        singletons + [(n, 2, 30, n == 30) for n in (30, 31, 32)]
    )
    assert find_embedding_duplicates(embeddings(spark, [])).vectors.isEmpty()


def test_finds_duplicate_pairs_in_anisotropic_embeddings(spark):
    rng = np.random.default_rng(2)
    base_vectors = 4 + rng.normal(size=(1200, 96))
    vectors = np.concatenate(
        [base_vectors, base_vectors[:200] + 0.6 * rng.normal(size=(200, 96))]
    )
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    result = find_embedding_duplicates(
        df, NNDescentConfig(neighbours=1, leaf_size=32, attempts=1)
    )
    expected = brute_force_dedup(vectors, np.zeros(len(vectors)))
    assert result.links.count() == sum(row[1] for row in expected)
    assert to_multiset(result.vectors) == to_multiset(expected)


def test_dense_cluster_does_not_inflate_audited_recall(spark):
    pairs = generate_clusters(1, (100, 2, 0.1))
    rows = [(n, vector, 0) for n, vector in enumerate(pairs.tolist())]
    rows += [
        (n, vector, 1)
        for n, vector in enumerate(generate_clusters(3, (1, 300, 1e-6)).tolist(), 200)
    ]
    low_recall_config = NNDescentConfig(
        neighbours=1, max_neighbours=2, leaf_size=4, seed_miss_rate=0.9, attempts=1
    )
    result = find_embedding_duplicates(
        embeddings(spark, rows), replace(low_recall_config, required_recall=0)
    )
    true_link_count = sum(
        row[1] for row in brute_force_dedup(pairs, np.zeros(len(pairs)))
    )
    assert result.recall == pytest.approx(
        result.links.filter("node < 200").count() / true_link_count
    )
    assert result.recall < 1


def test_merges_dense_clusters_connected_by_a_single_pair(spark):
    # Each plane has two dense clusters 0.3 radians apart. One vector in each is rotated towards
    # the other cluster, far enough to link the two in every plane except the last.
    rng = np.random.default_rng(4)
    axes = np.eye(24)
    clusters = []
    for plane, offset in enumerate([0.055, 0.055, 0.055, 0.055, 0.045]):
        angles = np.array([0.0] * 150 + [offset, 0.3 - offset] + [0.3] * 120)[:, None]
        arc = np.cos(angles) * axes[2 * plane] + np.sin(angles) * axes[2 * plane + 1]
        clusters.append(arc + 1e-4 * rng.normal(size=arc.shape))
    vectors = rng.permutation(np.concatenate([*clusters, clusters[0][149:152]]))
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    result = find_embedding_duplicates(
        df, NNDescentConfig(neighbours=4, max_neighbours=8, leaf_size=32)
    )
    assert result.vectors.filter("kept").count() == 6
    assert to_multiset(result.vectors) == to_multiset(
        brute_force_dedup(vectors, np.zeros(len(vectors)))
    )


def test_audit_sample_grows_until_links_are_found_and_threshold_is_inclusive(spark):
    rows = [(n, [1.0, float(n)], n) for n in range(12)] + [(12, [3.0, 4.0], 0)]
    config = NNDescentConfig(
        threshold=0.6, audit_queries=2, audit_linked=2, audit_share=1
    )
    result = find_embedding_duplicates(embeddings(spark, rows), config)
    assert (result.recall, result.audited_links) == (1, 2)


def test_leaf_size_is_bounded_and_leaf_rows_scale_near_linearly_for_anisotropic_embeddings(
    spark,
):
    def count_leaf_rows(num_vectors: int) -> int:
        vector = array(*(2 + randn(axis) for axis in range(64))).alias("vector")
        points_df = (
            spark.range(num_vectors)
            .toDF("node")
            .select("node", expr("0L block"), vector)
        )
        sizes_df = (
            embedding_dedup._build_tree_leaves(points_df, NNDescentConfig(), 0)
            .groupBy("pool")
            .count()
        )
        max_size, total_rows = sizes_df.agg(F.max("count"), F.sum("count")).first()
        assert max_size <= NNDescentConfig.leaf_size
        return total_rows

    prepare_workers(spark)
    assert count_leaf_rows(80_000) <= 14 * count_leaf_rows(10_000)

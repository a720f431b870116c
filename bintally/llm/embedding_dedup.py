"""Near-duplicate embedding detection using NN-descent (Dong, Charikar and Li, 2011).

1. Identical vectors are collapsed into one node. Random projection trees seed each node's neighbour
   list. Their hyperplanes pass through the centroid of the label's vectors, and their leaves have a
   fixed size, so vectors with a common direction need no more comparisons per tree than others.
2. Each iteration compares a node's forward and reverse neighbours with each other, and every list
   keeps its top candidates. A list is saturated when it has no entry below the threshold; its
   capacity is then doubled. The descent converges when no list gains a close neighbour.
3. A node that saturates the maximum list size is dense (the ``crowded`` column). Storing all pairs
   of a dense cluster would take quadratic space, so its links are counted exactly, tile by tile,
   and never materialized. Links between nearby dense clusters are counted the same way, and any
   such link merges the two clusters.
4. Recall is estimated by comparing samples of dense and non-dense vectors with all rows. If either
   estimate is too low, the descent continues with more trees, and fails if these do not help.

Each iteration is materialized to shared storage and released once the next one completes.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    min_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from bintally.llm.components import connected_components
from bintally.llm.tables import aggregate_by_key, with_group_totals
from bintally.llm.tiles import (
    TILE_PAIR_COLUMNS,
    repartition_and_group,
    explode_tile_pairs,
)
from bintally.llm.workers import prepare_workers
from bintally.operators.ordering import top_n_per_group, add_row_number
from bintally.workspace.scratch import release, materialize_to_parquet

_log = logging.getLogger(__name__)

# Sentinels outside the range of any cosine, even with rounding error.
_BELOW_ALL, _ABOVE_ALL = -2.0, 2.0
# Upper bound on the rounding error in a sum of angles derived from cosines.
_ANGLE_TOLERANCE = 1e-5
_RECALL_BLOCK_ROWS = 2048
_TREE_DEPTH = 62
# Centroids are summed in fixed point at this precision, so the result is independent of row order.
_CENTROID_PRECISION = 2.0**-20
_EDGE_SCHEMA = "node long, other long, cosine double"


class LowRecallError(RuntimeError):
    """Raised when the estimated recall is too low for the result to be usable."""


@dataclass(frozen=True)
class NNDescentConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        neighbours, max_neighbours: Initial and maximum capacity of a neighbour list.
        leaf_size: Approximate maximum number of vectors compared pairwise at once.
        seed_miss_rate: Approximate probability that the trees alone miss a pair at the threshold.
            This is a target, subject to the limit of ``max_trees`` per attempt.
        audit_queries: Number of dense or non-dense vectors checked by brute force in one scan.
        audit_linked: Each stratum (dense, non-dense) is scanned until this many sampled vectors
            have true links, or until ``audit_share`` of the stratum has been checked.
        min_recall: Estimated recall at which the search stops. It runs up to ``attempts`` times.
        required_recall: Estimated recall below which the search fails after the last attempt.
    """

    threshold: float = 0.98
    neighbours: int = 8
    max_neighbours: int = 64
    leaf_size: int = 256
    seed_miss_rate: float = 0.002
    max_trees: int = 64
    audit_queries: int = 2000
    audit_linked: int = 200
    audit_share: float = 0.02
    min_recall: float = 0.99
    required_recall: float = 0.9
    attempts: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    def cosine_at(self, angle_multiple: float) -> float:
        """Return the cosine of a multiple of the threshold angle."""
        return math.cos(angle_multiple * math.acos(self.threshold))

    def trees(self, num_vectors: int, variance: float) -> int:
        """Return the number of trees needed for a pair at the threshold to share a leaf.

        ``variance`` is the vectors' mean squared distance from their centroid. The smaller it is,
        the wider the pair's angle as seen from the centroid, unless all vectors are linked anyway.
        """
        max_distance = 1 - self.threshold
        angle = math.acos(
            1 - max_distance / variance if variance > max_distance else self.threshold
        )
        miss_prob = 1 - (1 - angle / math.pi) ** math.ceil(
            math.log2(2 * num_vectors / self.leaf_size)
        )
        return min(
            math.ceil(math.log(self.seed_miss_rate) / math.log(miss_prob)),
            self.max_trees,
        )


class EmbeddingDuplicates(NamedTuple):
    """Result of near-duplicate detection.

    Attributes:
        vectors: One row per ``vec_id`` with ``n_links`` to other vectors, ``component_id`` (the
            smallest id in its connected component) and ``kept`` (whether that is its own id).
        links: Edges of ``node``, ``other`` and ``cosine``, in both directions. Identical vectors
            appear under their smallest id. Pairs within a dense cluster are counted but not listed.
        recall: Mean fraction of true links found per sampled vector, or None if none has any.
            Dense and non-dense vectors are averaged separately, and the lower mean is reported.
        audited_links: Number of true links that the recall estimate is based on.
    """

    vectors: DataFrame
    links: DataFrame
    recall: float | None
    audited_links: int


def find_embedding_duplicates(
    df: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> EmbeddingDuplicates:
    """Find near duplicates by cosine among rows of integer ``vec_id``, ``embedding`` and ``label``.

    Only vectors with the same label and dimension are compared, in double precision. A row gets no
    links if its id, label or vector is null, or if the vector is zero or has a null or non-finite
    element. Rows are deduplicated by id (including null) deterministically, preferring a valid row.
    Ties between neighbours are broken by id. Empty input gives empty output, and all other columns
    are ignored regardless of their names.

    Raises:
        LowRecallError: The estimated recall stays below ``config.required_recall``.
    """
    prepare_workers(df.sparkSession)
    prepared = materialize_to_parquet(_prepare_vectors(df))
    by_vector = prepared.dropna().groupBy("block", "vector")
    points = materialize_to_parquet(
        by_vector.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )

    graph, spanning_edges = None, []
    for attempt in range(config.attempts):
        pools = _build_tree_leaves(points, config, attempt)
        min_cosine = _BELOW_ALL
        while graph is None or not pools.isEmpty():
            edge_dfs = _search_pools(pools, points, graph, config)
            stale_dfs = (
                [pools, *edge_dfs] if graph is None else [pools, *edge_dfs, graph]
            )
            candidates = reduce(DataFrame.union, edge_dfs)
            spanning_edges.append(
                materialize_to_parquet(
                    candidates.filter(isnull("cosine")).select("node", "other")
                )
            )
            graph = materialize_to_parquet(
                _merge_neighbour_lists(graph, candidates.dropna(), config)
            )
            release(*stale_dfs)
            # Search every neighbourhood once, then only those with a new edge near the threshold.
            pools = materialize_to_parquet(
                _build_neighbourhood_pools(graph, min_cosine)
            )
            min_cosine = config.cosine_at(2)
        components = connected_components(reduce(DataFrame.union, spanning_edges))
        links = _symmetrise_edges(
            graph.filter(~col("crowded") & (col("cosine") >= config.threshold))
        )
        nodes = materialize_to_parquet(
            _summarise_node_links(points, graph, links, components, config)
        )
        recall, audited_links = _estimate_recall(nodes, config)
        if recall is None or recall >= config.min_recall:
            break
    else:
        if recall < config.required_recall:
            raise LowRecallError(
                f"the recall is only {recall:.3f} after {config.attempts} attempts"
            )
        _log.warning(
            "the audited recall is %.3f after %d attempts", recall, config.attempts
        )

    component = coalesce("component", "vec_id")
    vectors = prepared.join(nodes, ["block", "vector"], "left").select(
        "vec_id",
        zeroifnull(col("linked") + col("copies") - 1).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )
    return EmbeddingDuplicates(vectors, links, recall, audited_links)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Return one row per id with its ``vector`` and blocking key ``block``, both null if invalid."""
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    has_keys = isnotnull("vec_id") & isnotnull("label")
    is_valid = has_keys & is_finite & exists(vector, lambda value: value != 0)
    point = struct(
        xxhash64("label", size(vector)).alias("block"), vector.alias("vector")
    )
    return (
        df.select(col("vec_id").cast("long"), when(is_valid, point).alias("point"))
        .groupBy("vec_id")
        .agg(F.min("point").alias("point"))
        .select("vec_id", "point.*")
    )


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalised rows."""
    values = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.sort_by("block")
        _, starts = np.unique(rows["block"].to_numpy(), return_index=True)
        for start, end in pairwise([*starts, len(rows)]):
            yield rows.slice(start, end - start)


def _compute_centroids(points: DataFrame) -> DataFrame:
    """Return each block's ``size`` and the centroid (``centre``) of its normalised vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _split_by_block(batches):
            quantised_sum = (
                np.rint(_to_unit_matrix(rows["vector"]) / _CENTROID_PRECISION)
                .astype(np.int64)
                .sum(axis=0)
            )
            columns = {
                "block": rows["block"][:1],
                "size": [len(rows)],
                "steps": [quantised_sum],
            }
            yield pa.record_batch(columns)

    partial_sums = points.select("block", "vector").mapInArrow(
        compute_partial_sums, "block long, size long, steps array<long>"
    )
    axis_sums = partial_sums.select(
        "block", "size", posexplode("steps").alias("axis", "steps")
    )
    mean = (F.sum("steps") * _CENTROID_PRECISION / F.sum("size")).alias("mean")
    axis_means = axis_sums.groupBy("block", "axis").agg(
        F.sum("size").alias("size"), mean
    )
    centroid = sort_array(collect_list(struct("axis", "mean")))["mean"]
    return axis_means.groupBy("block", "size").agg(centroid.alias("centre"))


def _build_tree_leaves(
    points: DataFrame, config: NNDescentConfig, attempt: int
) -> DataFrame:
    """Assign nodes to candidate pools of at most ``leaf_size``. A block that fits is a single pool.

    A node's path in a tree encodes which side of each hyperplane it lies on. Nodes are ranked by
    path and split into equal-sized leaves, so denser regions are partitioned more finely.
    """

    def compute_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _split_by_block(batches):
            centroid = np.array(rows["centre"][0].as_py())
            centred_vectors = _to_unit_matrix(rows["vector"]) - centroid
            for tree in range(
                config.trees(rows["size"][0].as_py(), 1 - centroid @ centroid)
            ):
                rng = np.random.default_rng([config.seed, attempt, tree])
                sign_bits = (
                    centred_vectors @ rng.normal(size=(len(centroid), _TREE_DEPTH)) > 0
                )
                path_columns = {
                    "tree": np.full(len(rows), tree),
                    "path": sign_bits @ bit_values,
                }
                yield pa.record_batch(
                    {"block": rows["block"], "node": rows["node"], **path_columns}
                )

    bit_values = 1 << np.arange(_TREE_DEPTH)
    block_sizes = points.groupBy("block").count()
    large_blocks = materialize_to_parquet(
        block_sizes.filter(col("count") > config.leaf_size).select("block")
    )
    pools = points.join(large_blocks, "block", "left_anti").select(
        col("block").alias("pool"), "node"
    )
    if large_blocks.isEmpty():
        return materialize_to_parquet(pools)
    with_centroids = points.join(
        materialize_to_parquet(_compute_centroids(points.join(large_blocks, "block"))),
        "block",
    )
    paths = materialize_to_parquet(
        with_centroids.mapInArrow(
            compute_paths, "block long, node long, tree long, path long"
        )
    )
    ranked = add_row_number(
        paths, ["block", "tree"], ["path", xxhash64("tree", "node")], "rank"
    )
    leaf_id = xxhash64("block", "tree", ceil(col("rank") / config.leaf_size))
    leaves = materialize_to_parquet(pools.union(ranked.select(leaf_id, "node")))
    release(paths)
    return leaves


def _build_neighbourhood_pools(graph: DataFrame, min_cosine: float) -> DataFrame:
    """Build a pool of all neighbours for each endpoint of a new edge with at least ``min_cosine``.

    Edges from dense nodes trigger no search: they are links, so both ends are already connected.
    """
    new_edges = graph.filter(
        col("is_new") & ~col("crowded") & (col("cosine") >= min_cosine)
    )
    endpoints = new_edges.select(
        explode(array("node", "other")).alias("node")
    ).distinct()
    neighbours = _symmetrise_edges(graph).join(
        materialize_to_parquet(endpoints), "node", "left_semi"
    )
    return neighbours.select(col("node").alias("pool"), col("other").alias("node"))


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    forward = edges.select("node", "other", "cosine")
    reverse = edges.select("other", "node", "cosine")
    return (
        forward.union(reverse)
        .groupBy("node", "other")
        .agg(F.max("cosine").alias("cosine"))
    )


def _attach_min_cosines(points: DataFrame, graph: DataFrame | None) -> DataFrame:
    """Return each node's ``vector`` and ``floor``, the cosine that a new neighbour must exceed."""
    if graph is None:
        return points.select("node", "vector", lit(_BELOW_ALL).alias("floor"))
    min_cosines = graph.filter(isnotnull("floor")).select("node", "floor")
    return (
        points.select("node", "vector")
        .join(min_cosines, "node", "left")
        .fillna(_BELOW_ALL, "floor")
    )


def _search_pools(
    pools: DataFrame,
    points: DataFrame,
    graph: DataFrame | None,
    config: NNDescentConfig,
) -> list[DataFrame]:
    """Search pools of any size and return scratch tables of candidate and spanning edges.

    Every pair in a pool is compared unless both nodes are dense, as those links are counted exactly
    later. Leaves are compared first because they identify the dense nodes cheaply.
    """
    sized_pools = materialize_to_parquet(
        with_group_totals(pools, ["pool"], size=count("*")).filter("size > 1")
    )
    leaf_edges = materialize_to_parquet(
        _compare_within_leaves(sized_pools, _attach_min_cosines(points, graph), config)
    )
    large_pools = sized_pools.filter(col("size") > config.leaf_size)
    if large_pools.isEmpty():
        release(sized_pools)
        return [leaf_edges]
    known_edges = (
        leaf_edges
        if graph is None
        else leaf_edges.union(graph.select(leaf_edges.columns))
    )
    links = (
        known_edges.filter(col("cosine") >= config.threshold)
        .select("node", "other")
        .distinct()
    )
    is_dense = (count("*") >= config.max_neighbours).alias("settled")
    flagged_points = points.join(links.groupBy("node").agg(is_dense), "node", "left")
    members = large_pools.join(flagged_points.fillna(False, "settled"), "node").select(
        col("pool").alias("group"), "node", "vector", "settled"
    )
    members = materialize_to_parquet(members)
    cross_leaf_edges = materialize_to_parquet(_find_pool_links(members, config))
    release(sized_pools, members)
    return [leaf_edges, cross_leaf_edges]


def _compare_within_leaves(
    pools: DataFrame, vectors: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Hash-partition each pool into leaves according to its ``size`` and compare within each leaf.

    Returns candidate neighbours for each node, plus edges with a null cosine that span the leaf's
    connected components. These keep a dense cluster connected whatever its neighbour lists contain.
    """

    def compare_leaf(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        nodes = rows["node"].to_numpy()
        unit_vectors = _to_unit_matrix(rows["vector"])
        cosines = unit_vectors @ unit_vectors.T
        np.fill_diagonal(cosines, -np.inf)
        adjacency = cosines >= config.threshold

        top_idx = np.argsort(-cosines, axis=1, kind="stable")[
            :, : config.max_neighbours
        ]
        top_cosines = np.take_along_axis(cosines, top_idx, axis=1)
        within_limit = (
            np.arange(top_idx.shape[1])
            < adjacency.sum(axis=1, keepdims=True) + config.neighbours
        )
        src_idx, rank = np.nonzero(
            within_limit & (top_cosines > rows["floor"].to_numpy()[:, None])
        )
        return _build_edge_table(
            nodes, cosines, adjacency, src_idx, top_idx[src_idx, rank]
        )

    leaf_id = pmod(xxhash64("pool", "node"), ceil(col("size") / config.leaf_size))
    leaves = pools.select("pool", leaf_id.alias("leaf"), "node").join(vectors, "node")
    return repartition_and_group(leaves, "pool", "leaf").applyInArrow(
        compare_leaf, _EDGE_SCHEMA
    )


def _find_pool_links(members: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Like ``_compare_within_leaves``, but tiled over whole pools, with only links as candidates.

    A node with more than ``max_neighbours`` links in one tile pair is dense, so all of its links
    are still counted.
    """

    def compare_tile_pair(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        unit_vectors = _to_unit_matrix(rows["vector"])
        cosines = unit_vectors @ unit_vectors.T
        adjacency = (cosines >= config.threshold) & _tile_pair_mask(key, rows)
        active_idx = np.flatnonzero(adjacency.any(axis=1) & ~rows["settled"].to_numpy())
        sorted_idx = np.argsort(
            np.where(adjacency[active_idx], -cosines[active_idx], np.inf), kind="stable"
        )
        top_idx = sorted_idx[:, : config.max_neighbours]
        row_idx, rank = np.nonzero(adjacency[active_idx[:, None], top_idx])
        return _build_edge_table(
            rows["node"].to_numpy(),
            cosines,
            adjacency,
            active_idx[row_idx],
            top_idx[row_idx, rank],
        )

    tile_pairs = repartition_and_group(
        explode_tile_pairs(members, lit(1), config.leaf_size), *TILE_PAIR_COLUMNS
    )
    return tile_pairs.applyInArrow(compare_tile_pair, _EDGE_SCHEMA)


def _tile_pair_mask(key: tuple, rows: pa.Table) -> np.ndarray:
    """Return a mask of the row pairs to compare in this tile pair and in no other of the group."""
    _, low_tile, high_tile = key
    settled = rows["settled"].to_numpy()
    tile = rows["tile"].to_numpy()
    mask = ((tile[:, None] != tile) | (low_tile == high_tile)) & ~(
        settled[:, None] & settled
    )
    np.fill_diagonal(mask, False)
    return mask


def _build_edge_table(
    nodes: np.ndarray,
    cosines: np.ndarray,
    adjacency: np.ndarray,
    src_idx: np.ndarray,
    dst_idx: np.ndarray,
) -> pa.Table:
    """Return edges from rows ``src_idx`` to ``dst_idx``, plus spanning edges with a null cosine."""
    roots = _find_component_roots(adjacency)
    non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
    edge_cosines = np.concatenate(
        [cosines[src_idx, dst_idx], np.full(len(non_root_idx), np.nan)]
    )
    return pa.table(
        {
            "node": nodes[np.concatenate([src_idx, non_root_idx])],
            "other": nodes[np.concatenate([dst_idx, roots[non_root_idx]])],
            "cosine": pa.array(edge_cosines, mask=np.isnan(edge_cosines)),
        }
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(len(adjacency))
    while adjacency.any():
        new_roots = np.minimum(
            roots, np.where(adjacency, roots, len(roots)).min(axis=1)
        )
        if np.array_equal(new_roots, roots):
            break
        roots = new_roots[new_roots]
    return roots


def _merge_neighbour_lists(
    graph: DataFrame | None, candidates: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Merge candidates into the neighbour lists, doubling each capacity to exceed its link count.

    The last entry of a full list stores the list's ``floor``. A dense node accepts no new entries.
    """
    edges = candidates.withColumn("is_new", lit(True))
    if graph is not None:
        edges = edges.union(graph.select("node", "other", "cosine", lit(False)))
    merged = edges.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"), bool_and("is_new").alias("is_new")
    )
    top_edges = top_n_per_group(
        merged, ["node"], [desc("cosine"), "other"], config.max_neighbours, "rank"
    )
    link_count = count_if(col("cosine") >= config.threshold).over(
        Window.partitionBy("node")
    )
    doublings = greatest(ceil(log2((link_count + 1) / config.neighbours)), lit(0))
    capacity = least(
        config.neighbours * F.pow(2, doublings), lit(config.max_neighbours)
    )
    min_cosine = when(col("crowded"), _ABOVE_ALL).otherwise(col("cosine"))
    return (
        top_edges.withColumns(
            {"length": capacity, "crowded": link_count >= config.max_neighbours}
        )
        .filter(col("rank") <= col("length"))
        .withColumn("floor", when(col("rank") == col("length"), min_cosine))
        .drop("rank", "length")
    )


def _summarise_node_links(
    points: DataFrame,
    graph: DataFrame,
    links: DataFrame,
    components: DataFrame,
    config: NNDescentConfig,
) -> DataFrame:
    """Add each point's ``component``, non-identical ``linked`` vector count and ``crowded`` flag."""
    with_components = points.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    neighbour_copies = points.select(
        col("node").alias("other"), col("copies").alias("linked")
    )
    counts = links.join(neighbour_copies, "other").select("node", "linked")
    dense_nodes = materialize_to_parquet(
        graph.filter("crowded").select("node").distinct()
    )
    if not dense_nodes.isEmpty():
        clusters = _build_dense_clusters(
            materialize_to_parquet(with_components.join(dense_nodes, "node"))
        )
        counts = counts.union(_count_intra_cluster_links(clusters, config))
        nearby_pairs = materialize_to_parquet(_find_nearby_clusters(clusters, config))
        if not nearby_pairs.isEmpty():
            cross_links = materialize_to_parquet(
                _count_inter_cluster_links(clusters, nearby_pairs, config)
            )
            counts = counts.union(cross_links.select("node", "linked"))
            merged_components = connected_components(
                cross_links.select("component", "reached")
            )
            with_components = with_components.join(
                merged_components.toDF("component", "joined"), "component", "left"
            ).select(
                *points.columns, coalesce("joined", "component").alias("component")
            )
    totals = counts.groupBy("node").agg(F.sum("linked").alias("linked"))
    flagged_points = with_components.join(
        dense_nodes.withColumn("crowded", lit(True)), "node", "left"
    )
    return flagged_points.join(totals, "node", "left").fillna(
        {"linked": 0, "crowded": False}
    )


def _build_dense_clusters(dense_nodes: DataFrame) -> DataFrame:
    """Add each node's ``angle`` to its leader, the component's dense node with the smallest id."""
    with_leaders = with_group_totals(
        dense_nodes, ["component"], leader=min_by("vector", "node")
    )
    return materialize_to_parquet(
        with_leaders.withColumn("angle", _angle_between("vector", "leader")).drop(
            "leader"
        )
    )


def _count_intra_cluster_links(
    clusters: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return partial counts that sum to the exact link counts among each component's dense nodes.

    Nodes within half the threshold angle of the same leader are guaranteed to be linked. Their
    counts are derived from the group total, so a tight cluster needs no pairwise comparisons.
    """

    def count_links(key: tuple, rows: pa.Table) -> pa.Table:
        unit_vectors = _to_unit_matrix(rows["vector"])
        adjacency = (
            unit_vectors @ unit_vectors.T >= config.threshold
        ) & _tile_pair_mask(key, rows)
        return pa.table(
            {"node": rows["node"], "linked": adjacency @ rows["copies"].to_numpy()}
        )

    is_core = col("angle") < math.acos(config.threshold) / 2 - _ANGLE_TOLERANCE
    group_key = col("component").alias("group")
    members = clusters.select(
        group_key, "node", "vector", "copies", is_core.alias("settled")
    )
    core_nodes = with_group_totals(
        members.filter("settled"), ["group"], total=F.sum("copies")
    )
    tile_pairs = repartition_and_group(
        explode_tile_pairs(members, lit(1), config.leaf_size), *TILE_PAIR_COLUMNS
    )
    return tile_pairs.applyInArrow(count_links, "node long, linked long").union(
        core_nodes.select("node", col("total") - col("copies"))
    )


def _find_nearby_clusters(clusters: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Pair each ``component`` with every ``other`` whose dense cluster may be linked to its own.

    Any vector linked to a cluster lies within ``reach`` (the cluster radius plus the threshold
    angle) of its ``leader``. Both columns describe the ``other`` cluster. The larger cluster of
    each pair is marked ``settled``.
    """
    max_gap = math.acos(config.threshold) + _ANGLE_TOLERANCE

    def find_pairs(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "ascending"), ("node", "ascending")])
        unit_vectors = _to_unit_matrix(rows["leader"])
        radii = rows["radius"].to_numpy()
        gaps = np.arccos(np.clip(unit_vectors @ unit_vectors.T, -1, 1)) - (
            radii[:, None] + radii
        )
        src_idx, dst_idx = np.nonzero((gaps <= max_gap) & _tile_pair_mask(key, rows))
        cluster_ids = rows["node"].to_numpy()
        return pa.table(
            {
                "component": cluster_ids[src_idx],
                "other": cluster_ids[dst_idx],
                "settled": src_idx > dst_idx,
            }
        )

    aggregations = {
        "leader": min_by("vector", "node"),
        "radius": F.max("angle"),
        "size": count("*"),
    }
    cluster_stats = aggregate_by_key(clusters, ["block", "component"], **aggregations)
    leaders = cluster_stats.withColumnsRenamed({"block": "group", "component": "node"})
    tiled_leaders = explode_tile_pairs(
        leaders.withColumn("settled", lit(False)), lit(1), config.leaf_size
    )
    pairs = repartition_and_group(tiled_leaders, *TILE_PAIR_COLUMNS).applyInArrow(
        find_pairs, "component long, other long, settled boolean"
    )
    search_radius = (col("radius") + max_gap).alias("reach")
    return pairs.join(
        cluster_stats.select(col("component").alias("other"), "leader", search_radius),
        "other",
    )


def _count_inter_cluster_links(
    clusters: DataFrame, nearby_pairs: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return partial counts that sum to the exact link counts between nearby dense clusters.

    Each row also has the node's ``component`` and a component it links to (``reached``). These
    pairs are the edges along which components are merged.
    """

    def count_links(key: tuple, rows: pa.Table) -> pa.Table:
        unit_vectors = _to_unit_matrix(rows["vector"])
        components = rows["component"].to_numpy()
        cross_mask = _tile_pair_mask(key, rows) & (components[:, None] != components)
        link_counts = (
            (unit_vectors @ unit_vectors.T >= config.threshold) & cross_mask
        ) @ rows["copies"].to_numpy()
        id_columns = rows.select(["node", "component", "reached"])
        return id_columns.append_column("linked", pa.array(link_counts)).filter(
            link_counts > 0
        )

    pair_key = concat_ws(
        " ", least("component", "other"), greatest("component", "other")
    )
    candidates = clusters.join(nearby_pairs, "component").filter(
        _angle_between("vector", "leader") <= col("reach")
    )
    pair_columns = (
        pair_key.alias("group"),
        "component",
        col("other").alias("reached"),
        "settled",
    )
    members = materialize_to_parquet(
        candidates.select(*pair_columns, "node", "vector", "copies")
    )
    tile_pairs = repartition_and_group(
        explode_tile_pairs(members, lit(1), config.leaf_size), *TILE_PAIR_COLUMNS
    )
    return tile_pairs.applyInArrow(
        count_links, "node long, component long, reached long, linked long"
    )


def _angle_between(left_col: str, right_col: str) -> Column:
    """Return the angle between two vector columns, without overflow or underflow at any scale."""

    def compute_angles(left: pa.Array, right: pa.Array) -> pa.Array:
        dims = pc.list_value_length(left).to_numpy()
        cosines = np.empty(len(left))
        for dim in np.unique(dims):
            mask = dims == dim
            products = _to_unit_matrix(left.filter(mask)) * _to_unit_matrix(
                right.filter(mask)
            )
            cosines[mask] = products.sum(axis=1)
        return pa.array(np.arccos(np.clip(cosines, -1, 1)))

    return arrow_udf(compute_angles, "double")(left_col, right_col)


def _estimate_recall(
    nodes: DataFrame, config: NNDescentConfig
) -> tuple[float | None, int]:
    """Return the recall on a seeded sample of nodes, and the number of true links in the sample.

    Dense nodes are sampled and averaged separately, or their exact counts would mask other misses.
    """
    with_sample_key = nodes.withColumn("lot", xxhash64(lit(config.seed), "node"))
    stratum_recalls, total_links = [], 0
    for is_dense, stratum_size in nodes.groupBy("crowded").count().collect():
        stratum = with_sample_key.filter(col("crowded") == is_dense)
        node_recalls = []
        num_checked = 0
        remaining = stratum
        while (
            len(node_recalls) < config.audit_linked
            and num_checked < min(config.audit_share, 1) * stratum_size
        ):
            sample = remaining.orderBy("lot").limit(config.audit_queries).toArrow()
            ground_truth = _count_true_links(nodes, sample, config)
            found_counts = sample["linked"].take(ground_truth["query"]).to_numpy()
            node_recalls.extend(
                np.minimum(found_counts / ground_truth["links"].to_numpy(), 1)
            )
            total_links = total_links + int(ground_truth["links"].to_numpy().sum())
            num_checked = num_checked + len(sample)
            remaining = stratum.filter(col("lot") > sample["lot"][-1].as_py())
        stratum_recalls += [float(np.mean(node_recalls))] if node_recalls else []
    return min(stratum_recalls, default=None), total_links


def _count_true_links(
    nodes: DataFrame, sample: pa.Table, config: NNDescentConfig
) -> pa.Table:
    """Count the ``links`` of each sampled ``query`` by brute force, omitting queries with none."""
    queries = nodes.sparkSession.sparkContext.broadcast(
        sample.select(["block", "node", "vector"])
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_blocks = queries.value["block"].to_numpy()
        link_counts = np.zeros(len(query_blocks), np.int64)
        for batch in batches:
            for block in np.intersect1d(query_blocks, batch["block"].to_numpy()):
                block_queries = queries.value.filter(query_blocks == block)
                query_vectors = _to_unit_matrix(block_queries["vector"])
                rows = batch.filter(pc.equal(batch["block"], block))
                for start in range(0, len(rows), _RECALL_BLOCK_ROWS):
                    chunk = rows.slice(start, _RECALL_BLOCK_ROWS)
                    adjacency = (
                        query_vectors @ _to_unit_matrix(chunk["vector"]).T
                        >= config.threshold
                    )
                    adjacency &= (
                        block_queries["node"].to_numpy()[:, None]
                        != chunk["node"].to_numpy()
                    )
                    link_counts[query_blocks == block] += (
                        adjacency @ chunk["copies"].to_numpy()
                    )
        yield pa.record_batch(
            {
                "query": np.flatnonzero(link_counts),
                "links": link_counts[link_counts > 0],
            }
        )

    partial_counts = nodes.select("block", "node", "vector", "copies").mapInArrow(
        count_links, "query long, links long"
    )
    return (
        partial_counts.groupBy("query")
        .agg(F.sum("links").alias("links"))
        .toArrow()
        .sort_by("query")
    )

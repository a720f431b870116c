"""Graph algorithms over stock transfers between bins.

Both algorithms iterate until convergence, with no iteration limit. Each iteration is materialized
to shared storage, which truncates lineage and limits recomputation after an executor failure to
part of one iteration.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from bintally.operators.activity import stock_movements
from bintally.operators.joins import skew_safe_semi_join
from bintally.vocabulary import TRANSFER_TYPES
from bintally.workspace.scratch import materialize_to_parquet

# Compact the arrivals into one table at least every this many iterations to keep the union small.
_PASSES_PER_TABLE = 8


def filter_transfers(inventory_txns: DataFrame) -> DataFrame:
    """Return the transactions that moved stock between two different bins."""
    movements = stock_movements(inventory_txns, TRANSFER_TYPES)
    return movements.filter(col("src_bin") != col("dst_bin"))


def transfer_clusters(inventory_txns: DataFrame) -> DataFrame:
    """Cluster bins by connected component of the transfer graph, using the minimum bin as ID."""
    bidirectional_edges = array(
        struct(col("src_bin").alias("node"), col("dst_bin").alias("other")),
        struct(col("dst_bin").alias("node"), col("src_bin").alias("other")),
    )
    edges = materialize_to_parquet(
        filter_transfers(inventory_txns).select(inline(bidirectional_edges)).distinct()
    )
    degrees = edges.groupBy("node").agg(F.count("*").alias("neighbour_count"))
    members = materialize_to_parquet(
        _find_connected_components(edges).join(degrees, "node")
    )
    clusters = members.groupBy("label").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return members.join(materialize_to_parquet(clusters), "label").select(
        col("node").alias("bin"), "cluster_id", "cluster_size", "neighbour_count"
    )


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``label`` that uniquely identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges nodes into
    their neighbours and keeps only the edges between the merged nodes. The graph shrinks by a
    constant factor on average, whether it is a long path or a large star.
    """
    label_mappings = []
    for iteration in count():
        label_mapping = materialize_to_parquet(_choose_merge_targets(links, iteration))
        label_mappings.append(label_mapping)
        links = materialize_to_parquet(_contract_edges(links, label_mapping))
        if links.isEmpty():
            break

    # Propagate labels back from the smallest graph so each join is no larger than its iteration.
    # An ID can refer to different nodes across iterations, but always within the same component.
    labels = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        final_labels = labels.select(
            col("node").alias("label"), col("label").alias("final")
        )
        joined = label_mapping.join(final_labels, "label", "left")
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    return labels


def _choose_merge_targets(links: DataFrame, iteration: int) -> DataFrame:
    """Map each node to a merge target using min-hash selection and one pointer jump.

    A node's parent has the lowest hash among the node and its neighbours. Its merge target is
    that parent's parent.
    """
    hashed_endpoints = [
        struct(
            xxhash64(endpoint, lit(iteration)).alias("lot"), col(endpoint).alias("name")
        )
        for endpoint in ("node", "other")
    ]
    parents = materialize_to_parquet(
        links.groupBy("node").agg(F.min(least(*hashed_endpoints))["name"].alias("pick"))
    )
    grandparents = parents.select(col("node").alias("pick"), col("pick").alias("label"))
    return parents.join(grandparents, "pick").select("node", "label")


def _contract_edges(links: DataFrame, label_mapping: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        links = links.join(label_mapping.withColumnRenamed("node", endpoint), endpoint)
        links = links.drop(endpoint).withColumnRenamed("label", endpoint)
    return links.filter(col("node") != col("other")).distinct()


def shortage_trace(lines: DataFrame, inventory_txns: DataFrame) -> DataFrame:
    """Find the bins each item could have reached by transfer from the bins where it was short.

    Timestamps must strictly increase along a path. Iteration n finds the earliest arrival at each
    bin within n hops and expands only the bins whose arrival improved, since an earlier arrival
    can follow every transfer that a later one can. Paths are never enumerated.

    Most items converge within a few iterations. Whenever the frontier halves, converged items are
    pruned from the working transfers and arrivals, so the remaining iterations process little data.
    """
    join_keys = ["item_code", "bin"]
    shortages = (
        lines.filter(col("variance_qty") < 0).select(join_keys).dropna().distinct()
    )
    # A null arrival marks an origin bin, whose stock is treated as present from the start.
    initial_columns = {"arrival": lit(None).cast("timestamp"), "hops": lit(0)}
    frontier = arrivals = materialize_to_parquet(shortages.withColumns(initial_columns))
    all_edges = (
        filter_transfers(inventory_txns)
        .select("item_code", col("src_bin").alias("bin"), "dst_bin", "ts")
        .dropna()
        .distinct()
    )
    edges = materialize_to_parquet(
        skew_safe_semi_join(all_edges, frontier, ["item_code"])
    )
    converged_arrivals, peak_frontier_size = [], 0
    for hops in count(1):
        reached = (
            edges.join(frontier, join_keys)
            .filter(isnull("arrival") | (col("ts") > col("arrival")))
            .groupBy("item_code", col("dst_bin").alias("bin"))
            .agg(F.min("ts").alias("arrival"), lit(hops).alias("hops"))
        )
        frontier = materialize_to_parquet(_improved(reached, arrivals))
        frontier_size = frontier.count()
        if not frontier_size:
            break
        arrivals = arrivals.unionByName(frontier)
        peak_frontier_size = max(peak_frontier_size, frontier_size)
        if frontier_size <= peak_frontier_size // 2 or hops % _PASSES_PER_TABLE == 0:
            active_items = materialize_to_parquet(
                frontier.select("item_code").distinct()
            )
            converged_arrivals.append(
                arrivals.join(active_items, "item_code", "left_anti")
            )
            arrivals = materialize_to_parquet(
                _deduplicate_arrivals(
                    arrivals.join(active_items, "item_code", "left_semi")
                )
            )
            edges = materialize_to_parquet(
                edges.join(active_items, "item_code", "left_semi")
            )
            peak_frontier_size = frontier_size
    earliest_arrivals = _deduplicate_arrivals(
        reduce(DataFrame.unionByName, converged_arrivals, arrivals)
    ).filter(col("hops") > 0)
    return earliest_arrivals.withColumnsRenamed(
        {"arrival": "earliest_ts", "hops": "fewest_hops"}
    )


def _deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the earliest arrival and fewest hops for each item and bin.

    Origin bins are never revisited, so they keep their null arrival.
    """
    min_exprs = (F.min(name).alias(name) for name in ("arrival", "hops"))
    return arrivals.groupBy("item_code", "bin").agg(*min_exprs)


def _improved(reached: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the rows of ``reached`` that precede all known arrivals for the same item and bin."""
    new = reached.alias("new")
    old = arrivals.alias("old")
    is_not_earlier = isnull("old.arrival") | (col("old.arrival") <= col("new.arrival"))
    key_conditions = [
        col(f"new.{name}") == col(f"old.{name}") for name in ("item_code", "bin")
    ]
    return new.join(old, [*key_conditions, is_not_earlier], "left_anti")

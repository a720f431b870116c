"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from bintally.llm.tables import aggregate_by_key, with_group_totals
from bintally.workspace.scratch import release, materialize_to_parquet


def connected_components(links_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``links_df`` has two node columns, in either order. Duplicate edges, self-loops and edges with
    a null endpoint are ignored. The smallest node of each component is omitted from the result.

    Edges are directed from the larger node to the smaller. Each iteration rewires them towards
    local minima, without increasing the edge count, until they form a star forest. Each iteration
    is materialized to shared storage, and there is no iteration limit. A node's neighbours are
    never collected into a single task.
    """
    pairs_df = links_df.toDF("one", "other")
    edges_df = materialize_to_parquet(
        pairs_df.filter(col("one") != col("other"))
        .select(
            greatest("one", "other").alias("node"), least("one", "other").alias("lower")
        )
        .distinct()
    )
    while not _is_star_forest(edges_df):
        previous_df = edges_df
        edges_df = materialize_to_parquet(_small_star(_large_star(edges_df)))
        release(previous_df)
    return edges_df.withColumnRenamed("lower", "component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbour_df = aggregate_by_key(edges_df, ["node"], least=F.min("lower")).toDF(
        "lower", "least"
    )
    return edges_df.join(min_neighbour_df, "lower", "left").select(
        "node", coalesce("least", "lower").alias("lower")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("lower") == col("least"), col("node")).otherwise(
        col("lower")
    )
    return (
        with_group_totals(edges_df, ["node"], least=F.min("lower"))
        .select(source_node.alias("node"), col("least").alias("lower"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in exactly one edge."""
    endpoints = array(
        struct(col("node").alias("end"), lit(True).alias("points")),
        struct(col("lower").alias("end"), lit(False).alias("points")),
    )
    is_unconverged = (bool_or("points") & (count("*") > 1)).alias("unsettled")
    nodes_df = edges_df.select(inline(endpoints)).groupBy("end").agg(is_unconverged)
    return nodes_df.filter("unsettled").count() == 0

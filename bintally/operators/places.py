"""Current container locations and location history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, isnotnull, lit, some, struct, when

from bintally.operators.activity import get_container_moves
from bintally.operators.ordering import collapse_consecutive_duplicates
from bintally.workspace.scratch import materialize_to_parquet


def location_mismatches(containers: DataFrame, container_txns: DataFrame) -> DataFrame:
    """Return containers whose recorded location differs from their latest move's destination."""
    latest_move = F.max(struct("ts", "txn_id", "parent_name")).alias("move")
    return (
        containers.join(
            get_container_moves(container_txns).groupBy("bin").agg(latest_move), "bin"
        )
        .filter(~col("parent_name").eqNullSafe(col("move.parent_name")))
        .select(
            "bin",
            col("parent_name").alias("recorded_parent"),
            col("move.parent_name").alias("moved_to"),
            col("move.ts").alias("moved_ts"),
            "move.txn_id",
        )
    )


def bin_stays(container_txns: DataFrame) -> DataFrame:
    """Return each container's consecutive stays, with one row per interval at a location.

    A move to the container's current location does not start a new stay.
    """
    moves = (
        get_container_moves(container_txns)
        .select("bin", "ts", "txn_id", "parent_name")
        .distinct()
    )
    return collapse_consecutive_duplicates(
        moves, ["bin"], ["ts", "txn_id"], "parent_name"
    ).select(
        "bin",
        col("run_no").cast("int").alias("stay_no"),
        "parent_name",
        col("ts").alias("from_ts"),
        col("next_run.ts").alias("to_ts"),
        col("run_length").alias("move_count"),
    )


def resolve_root_locations(containers: DataFrame) -> DataFrame:
    """Resolve each container's root (outermost) container and the location of that root.

    Uses pointer jumping: each iteration replaces a container's furthest known ancestor with that
    ancestor's own, doubling the distance, so a depth of n takes log2(n) iterations over the
    unresolved containers. Depths are contiguous, so once an iteration resolves nothing, all
    remaining containers lead into a cycle.
    """
    parents = containers.select(
        col("bin").alias("parent_name"), lit(True).alias("nested")
    )
    is_nested = isnotnull("nested")
    frontier = ancestors = materialize_to_parquet(
        containers.join(parents, "parent_name", "left").select(
            "bin",
            when(is_nested, col("parent_name")).otherwise(col("bin")).alias("ancestor"),
            when(~is_nested, col("parent_name")).alias("place"),
            is_nested.cast("long").alias("depth"),
            (~is_nested).alias("settled"),
        )
    )
    resolved = frontier.filter("settled")
    while _is_partially_resolved(frontier):
        frontier = materialize_to_parquet(
            _jump_pointers(frontier.filter(~col("settled")), ancestors)
        )
        ancestors = resolved.unionByName(frontier)
        resolved = ancestors.filter("settled")

    def value_if_resolved(col_name: str) -> Column:
        return when(col("settled"), col(col_name))

    return ancestors.select(
        "bin",
        value_if_resolved("ancestor").alias("root_bin"),
        value_if_resolved("place").alias("root_place"),
        value_if_resolved("depth").cast("int").alias("nesting_depth"),
        (~col("settled")).alias("in_loop"),
    )


def _is_partially_resolved(containers: DataFrame) -> bool:
    return bool(containers.agg(some("settled") & ~every("settled")).first()[0])


def _jump_pointers(unresolved: DataFrame, ancestors: DataFrame) -> DataFrame:
    descendants = unresolved.select(
        col("bin").alias("inner"),
        col("depth").alias("steps"),
        col("ancestor").alias("bin"),
    )
    return descendants.join(ancestors, "bin").select(
        col("inner").alias("bin"),
        "ancestor",
        "place",
        (col("steps") + col("depth")).alias("depth"),
        "settled",
    )

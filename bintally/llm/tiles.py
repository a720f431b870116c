"""Tiled pairwise comparison within groups of any size, with bounded work per tile pair.

Each group is split into tiles. A task compares a pair of tiles and returns a summary rather than
the member pairs. Members marked ``settled`` do not need to be compared with each other. In a large
group of duplicates nearly all members are settled, so the cost is linear rather than quadratic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from bintally.llm.tables import with_group_totals

TILE_PAIR_COLUMNS = ("group", "low_tile", "high_tile")


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by ``keys`` so that the subgroups of a split group spread across tasks.

    Otherwise Spark would reuse an existing partitioning on the parent group key, since it already
    satisfies the distribution required by the finer grouping.
    """
    return df.repartition(*keys).groupBy(*keys)


def explode_tile_pairs(
    members: DataFrame, weight: Column, tile_weight: int
) -> DataFrame:
    """Replicate each row of ``group``, ``node`` and ``settled`` once per tile pair it belongs to.

    ``TILE_PAIR_COLUMNS`` identify the tile pair, and ``tile`` is the row's own tile. Unless both
    are settled, any two members are compared in exactly one tile pair: either across its two tiles
    or within a tile paired with itself. A group weighing at most ``tile_weight`` is a single tile.
    """

    def count_tiles(condition: Column) -> Column:
        total_weight = F.sum(when(condition, weight).otherwise(0))
        return least(ceil(total_weight / tile_weight), count_if(condition))

    is_split = F.sum(weight) > tile_weight
    with_tile_counts = with_group_totals(
        members,
        ["group"],
        _open=when(is_split, count_tiles(~col("settled"))).otherwise(1),
        _settled=when(is_split, count_tiles(col("settled"))).otherwise(0),
    ).filter(col("_open") > 0)

    # Open tiles are numbered first and pair with all tiles. Settled tiles pair only with open ones.
    node_hash = xxhash64("node")
    in_settled_tile = col("settled") & (col("_settled") > 0)
    tile = when(in_settled_tile, col("_open") + pmod(node_hash, "_settled")).otherwise(
        pmod(node_hash, "_open")
    )
    partner_count = col("_open") + when(in_settled_tile, 0).otherwise(col("_settled"))
    exploded = with_tile_counts.select(
        *members.columns,
        tile.alias("tile"),
        explode(sequence(lit(0), partner_count - 1)).alias("_partner"),
    )
    return exploded.select(
        *members.columns,
        "tile",
        least("tile", "_partner").alias("low_tile"),
        greatest("tile", "_partner").alias("high_tile"),
    )

"""Each container's moves, stock movements and counts as one history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    when,
)

from bintally.operators.activity import bin_touches
from bintally.operators.ordering import add_window_columns
from bintally.vocabulary import MOVE

# The kinds of event, in the order that they take within one instant.
EVENT_KINDS = ("move", "movement", "count")


def bin_timeline(
    container_txns: DataFrame, movements: DataFrame, counts: DataFrame
) -> DataFrame:
    """One row per event of each named container, numbered from 1 by time with the untimed last.

    ``event_id`` is the transaction or the count's first line, and ``detail`` the move's target, the
    movement's type or the count's audit. ``place`` is the target of the last move so far, and null
    for an untimed event. Repeated rows of the logs count once, and no container's history has to
    fit in one task.
    """

    def events(rows: DataFrame, kind: str, *columns: str) -> DataFrame:
        own = rows.select("bin", lit(EVENT_KINDS.index(kind)), *columns)
        return own.toDF("bin", "kind_no", "event_ts", "event_id", "detail")

    moves = container_txns.filter((col("txn_type") == MOVE) & isnotnull("bin"))
    logged = events(moves, "move", "ts", "txn_id", "parent_name").union(
        events(bin_touches(movements), "movement", "ts", "txn_id", "txn_type")
    )
    counted = events(counts, "count", "count_ts", "first_line_no", "audit_name")

    # In a struct, a move to an unknown place still hides the moves before it.
    own_move = when(col("kind_no") == EVENT_KINDS.index("move"), struct("detail"))
    history = add_window_columns(
        logged.distinct().union(counted),
        ["bin"],
        [asc_nulls_last("event_ts"), "kind_no", "event_id"],
        totals={"event_no": lit(1)},
        previous={"earlier_move": own_move},
    )
    place = when(isnotnull("event_ts"), coalesce(own_move, "earlier_move")["detail"])
    kind = lit(list(EVENT_KINDS))[col("kind_no")].alias("event_kind")
    return history.select(
        "bin", "event_no", kind, "event_ts", "event_id", "detail", place.alias("place")
    )

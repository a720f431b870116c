"""Pack documents into training sequences with shortest-pack-first packing (Krell et al., 2021).

Packs are planned from the histogram of piece lengths, whose size depends on the sequence length
rather than the corpus size. Each piece is then assigned to a slot in the plan by its rank among
pieces of the same length.

Some lengths pack poorly without splitting, such as those just over half a sequence. In that case
the least-filled packs are concatenated and split into full sequences, using as many packs as are
needed to meet the padding limit.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Mapping
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from bintally.llm.pieces import slice_token_ids
from bintally.llm.tables import collect_bounded
from bintally.operators.ordering import add_row_number
from bintally.workspace.scratch import materialize_to_parquet

PackingPlan = list[tuple[tuple[int, ...], int]]

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "packs",
    "first_position",
    "pack_width",
)
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


def plan_packs(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Return (length pattern, pack count) pairs that fit within ``capacity``, fullest first.

    Lengths are placed in descending order into the shortest packs, updating all packs with the
    same pattern at once. A length that fits in no existing pack opens new packs, each holding as
    many pieces of that length as possible. Each length adds at most two patterns.
    """
    heap: list[tuple[int, tuple[int, ...], int]] = []

    def push_packs(pattern: tuple[int, ...], num_packs: int) -> None:
        if pattern and num_packs:
            heapq.heappush(heap, (sum(pattern), pattern, num_packs))

    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and heap and heap[0][0] + length <= capacity:
            _, pattern, num_packs = heapq.heappop(heap)
            num_placed = min(num_packs, remaining)
            push_packs(pattern, num_packs - num_placed)
            push_packs((*pattern, length), num_placed)
            remaining -= num_placed
        per_pack = capacity // length
        push_packs((length,) * per_pack, remaining // per_pack)
        push_packs((length,) * (remaining % per_pack), 1)
    return [
        (pattern, num_packs) for _, pattern, num_packs in sorted(heap, reverse=True)
    ]


def split_plan_by_padding(
    plan: PackingPlan, capacity: int, max_padding: float
) -> tuple[PackingPlan, PackingPlan]:
    """Split a plan into the fullest packs that fit the padding budget and the overflow packs.

    The budget is ``max_padding`` times the total token count.
    """
    padding_budget = int(
        max_padding * sum(sum(pattern) * packs for pattern, packs in plan)
    )
    padded, overflow = [], []
    for pattern, packs in plan:
        padding = capacity - sum(pattern)
        num_padded = min(packs, padding_budget // padding) if padding else packs
        padding_budget -= num_padded * padding
        padded += [(pattern, num_padded)] if num_padded else []
        overflow += [(pattern, packs - num_padded)] if num_padded < packs else []
    overflow_padding = sum(
        (capacity - sum(pattern)) * packs for pattern, packs in overflow
    )
    return (padded, overflow) if overflow_padding >= capacity else (plan, [])


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    max_padding: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Args:
        pieces: Rows with ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other
            columns are passed through; an existing ``sequence_id`` or ``offset`` is overwritten.
        max_padding: The padding allowed beyond one sequence's worth, as a fraction of all tokens.
            To meet this limit, a piece may be split into two rows, each with its own ``start``,
            ``length`` and, if present, ``ids``. If None, pieces are never split.

    Pieces of the same length are placed in a seeded random order that scatters duplicate rows, and
    patterns are spread evenly across sequence ids. Any contiguous range of sequences is therefore
    a representative sample of the corpus and its source mix. The result is deterministic, and
    empty input yields empty output.

    Token ids are larger than the source text, so they are shuffled once and never materialized.
    As a result, ``pieces`` is evaluated twice; materialize it first if storage is cheaper than
    tokenizing again.
    """
    piece_key = struct("piece.doc_id", "piece.start", xxhash64("piece").alias("hash"))
    nested = pieces.drop("sequence_id", "offset").select(struct("*").alias("piece"))
    nested = nested.withColumn("turn", piece_key)
    key_counts = materialize_to_parquet(
        nested.groupBy("piece.length", "turn").agg(F.count("*").alias("copies"))
    )
    length_counts = key_counts.groupBy("length").agg(F.sum("copies"))
    histogram = dict(collect_bounded(length_counts, capacity, "lengths of pieces"))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"a piece must have from 1 to {capacity} tokens")
    plan = plan_packs(histogram, capacity)
    padded, overflow = (
        (plan, [])
        if max_padding is None
        else split_plan_by_padding(plan, capacity, max_padding)
    )
    slot_table, sequence_count = _build_slot_table(padded, overflow, capacity)

    copies = key_counts.selectExpr(
        "length", "turn", "explode(sequence(1, copies)) as copy"
    )
    sort_key = xxhash64(lit(seed), "turn", "copy")
    ranked = add_row_number(copies, ["length"], [sort_key, "turn", "copy"], "rank")
    # Safe to broadcast: the sequence length bounds the pattern count and the lengths per pattern.
    slots = broadcast(pieces.sparkSession.createDataFrame(slot_table))
    join_condition = expr(
        "length = slot_length and rank >= first_rank and rank < end_rank"
    )
    position = expr(
        "first_position + (rank - first_rank) % packs * pack_width"
        " + (rank - first_rank) div packs * length"
    )
    positions = ranked.join(slots, join_condition).select(
        "turn", position.alias("position")
    )
    placed = nested.dropDuplicates(["turn"]).join(positions, "turn")
    if overflow:
        placed = _split_at_sequence_boundaries(
            placed, capacity, "ids" in pieces.columns
        )
    sequence_id = _permute_index(expr(f"position div {capacity}"), sequence_count)
    offset = col("position") % capacity
    return placed.select(
        "piece.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def _build_slot_table(
    padded: PackingPlan, overflow: PackingPlan, capacity: int
) -> tuple[pa.Table, int]:
    """Map each length in each pattern to a range of piece ranks and their positions.

    A position is a token offset into the concatenation of all sequences. Returns the slot table
    and the number of sequences.
    """
    slots = []
    placed_counts = Counter()
    total_width = 0
    widths = [capacity] * len(padded) + [sum(pattern) for pattern, _ in overflow]
    for (pattern, packs), width in zip(padded + overflow, widths):
        position = total_width
        for length, run in groupby(pattern):
            repeats = len(list(run))
            first_rank = placed_counts[length] + 1
            placed_counts[length] += repeats * packs
            slots.append(
                (length, first_rank, placed_counts[length] + 1, packs, position, width)
            )
            position += repeats * length
        total_width += packs * width
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns))), -(-total_width // capacity)


def _split_at_sequence_boundaries(
    placed: DataFrame, capacity: int, has_ids: bool
) -> DataFrame:
    def slice_piece(offset: Column, length: Column) -> Column:
        piece = col("piece").withField("start", col("piece.start") + offset)
        piece = piece.withField("length", length)
        if has_ids:
            piece = piece.withField(
                "ids", slice_token_ids(col("piece.ids"), offset, length)
            )
        return struct(
            piece.alias("piece"), (col("position") + offset).alias("position")
        )

    head_len = least("piece.length", capacity - col("position") % capacity)
    parts = array(
        slice_piece(lit(0), head_len),
        slice_piece(head_len, col("piece.length") - head_len),
    )
    return placed.select(inline(parts)).filter(col("piece.length") > 0)


def _permute_index(index: Column, total: int) -> Column:
    """Permute the indices in ``[0, total)`` so that any contiguous range is spread evenly."""
    stride = next(
        n for n in count(int(total * _GOLDEN_SECTION)) if math.gcd(n, total) == 1
    )
    return (index.cast("decimal(18,0)") * stride % max(total, 1)).cast("long")

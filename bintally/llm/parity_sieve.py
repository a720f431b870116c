"""Prune candidate pairs in a set similarity join using parity bitmaps, with no false negatives.

Each set is hashed into a bitmap in which each bit is the parity of the number of elements that map
to it. Shared elements cancel out, so the Hamming distance between two bitmaps is at most the size
of the sets' symmetric difference (Sandes et al., "Bitmap Filter", 2017). Bitmaps use a few bits per
element and are about twenty times smaller than the sets. A task can therefore hold many more of
them, and large groups are replicated far fewer times in the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bintally.llm.tiles import (
    TILE_PAIR_COLUMNS,
    repartition_and_group,
    explode_tile_pairs,
)

_BITS_PER_MEMBER = 2
_MIN_BITMAP_BITS = 256
# A member with more candidates than this in one tile pair is compared in tiles, not pair by pair.
_MAX_REGROUP_CANDIDATES = 8
_MEMBER_SCHEMA = "group long, node long, weight long, label long, settled boolean"


def build_parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build the parity bitmap of distinct 64-bit hashes.

    The width is a power of two that grows with the number of hashes.
    """
    num_bits = max(1 << (_BITS_PER_MEMBER * len(hashes)).bit_length(), _MIN_BITMAP_BITS)
    counts = np.bincount(
        (hashes % np.uint64(num_bits)).astype(np.intp), minlength=num_bits
    )
    return np.packbits(counts & 1).tobytes()


def find_candidate_matches(
    probes: pa.Table, targets: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield probe row indices with the target rows whose Jaccard similarity may meet ``threshold``.

    Both tables must have ``size`` and ``bitmap`` columns describing non-empty sets.
    """
    num, denom = threshold.as_integer_ratio()
    probe_sizes = probes["size"].to_numpy()
    target_sizes = targets["size"].to_numpy()
    probe_widths, target_widths = (
        pc.binary_length(side["bitmap"]).to_numpy() for side in (probes, targets)
    )
    for probe_width in np.unique(probe_widths):
        rows = np.flatnonzero(probe_widths == probe_width)
        min_size = probe_sizes[rows].min()
        max_size = probe_sizes[rows].max()
        candidates = np.flatnonzero(
            (target_sizes * denom >= min_size * num)
            & (target_sizes * num <= max_size * denom)
        )
        if not len(candidates):
            continue
        width = min(probe_width, target_widths[candidates].min())
        candidate_sizes = target_sizes[candidates]
        target_words = _fold_bitmaps(targets["bitmap"].take(candidates), width).T.copy()
        for row, bitmap in zip(rows, _fold_bitmaps(probes["bitmap"].take(rows), width)):
            distances = np.bitwise_count(target_words ^ bitmap[:, None]).sum(
                axis=0, dtype=np.uint32
            )
            max_distances = (
                (candidate_sizes + probe_sizes[row]) * (denom - num) // (denom + num)
            )
            yield row, candidates[distances <= max_distances]


def apply_bitmap_filter(
    members: DataFrame, bitmaps: DataFrame, threshold: Fraction, tile_weight: int
) -> DataFrame:
    """Regroup members so that most dissimilar pairs are no longer compared.

    ``members`` and the result both have ``group``, ``node``, ``weight``, ``label`` and ``settled``.
    ``bitmaps`` has the ``size`` and ``bitmap`` of each ``node``. Two similar members with different
    labels that would have been compared in an input group are still compared in some output group.

    A member with no candidates is dropped. A member with few candidates forms a new group with
    just those. A member with many stays in its original group along with them, which bounds the
    number of output rows per input row for each tile pair.
    """

    def filter_tile_pair(rows: pa.Table) -> pa.Table:
        probes = rows.filter(
            (pc.field("tile") == pc.field("low_tile")) & ~pc.field("settled")
        )
        targets = rows.filter(pc.field("tile") == pc.field("high_tile"))
        return _regroup_by_candidates(probes, targets, threshold)

    tiled = explode_tile_pairs(members, col("weight"), tile_weight).join(
        bitmaps, "node"
    )
    return repartition_and_group(tiled, *TILE_PAIR_COLUMNS).applyInArrow(
        filter_tile_pair, _MEMBER_SCHEMA
    )


def _regroup_by_candidates(
    probes: pa.Table, targets: pa.Table, threshold: Fraction
) -> pa.Table:
    combined = pa.concat_tables([targets, probes])
    nodes, labels, settled = (
        combined[name].to_numpy() for name in ("node", "label", "settled")
    )
    # When a tile is paired with itself, probes match in both directions, so keep only one.
    is_probe = ~settled & (
        combined["tile"].to_numpy() == combined["low_tile"].to_numpy()
    )
    keep_mask = np.zeros(len(combined), bool)
    group_rows = []
    member_rows = []
    for row, candidates in find_candidate_matches(probes, targets, threshold):
        probe_row = len(targets) + row
        is_canonical_pair = ~is_probe[candidates] | (
            nodes[candidates] > nodes[probe_row]
        )
        candidates = candidates[
            is_canonical_pair & (labels[candidates] != labels[probe_row])
        ]
        if len(candidates) > _MAX_REGROUP_CANDIDATES:
            keep_mask[probe_row] = keep_mask[candidates] = True
        elif len(candidates):
            group_rows += [probe_row] * (len(candidates) + 1)
            member_rows += [probe_row, *candidates]

    members = combined.select(["group", "node", "weight", "label", "settled"])
    group_rows = np.array(group_rows, np.intp)
    member_rows = np.array(member_rows, np.intp)
    regrouped = {
        "group": nodes[group_rows],
        "node": nodes[member_rows],
        "weight": members["weight"].take(member_rows),
        "label": labels[member_rows],
        "settled": member_rows != group_rows,
    }
    return pa.concat_tables(
        [members.filter(keep_mask), pa.table(regrouped, schema=members.schema)]
    )


def _fold_bitmaps(bitmaps: pa.ChunkedArray, width: int) -> np.ndarray:
    """XOR-fold bitmaps down to ``width`` bytes and return them as rows of 64-bit words.

    This is equivalent to building the bitmaps of the same sets at that width.
    """
    words = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, width // 8)
        for bitmap in bitmaps.to_pylist()
    )
    return np.array([np.bitwise_xor.reduce(segments) for segments in words])

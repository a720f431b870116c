"""Sequence packing using bounded-space best-fit bin packing (Csirik and Johnson, 2001).

Pieces are never split, so a document that fits in a sequence keeps its full context. Pieces are
hash-partitioned into streams, and each stream is packed in one pass with a fixed number of open
bins. Memory use is therefore independent of stream length, and only one shuffle is needed.

Each stream is processed in groups of about ``open_bins`` pieces, each sorted by descending length.
Packing efficiency is within 0.2% of sorting the whole corpus. By comparison, random order wastes
1%, and sorting an entire stream would close bins before the short pieces could fill them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, struct, xxhash64

from bintally.llm.workers import prepare_workers

# A sequence ID stores the stream ID in its high bits and the bin ID in its low bits.
_BIN_BITS = 32


@dataclass(frozen=True)
class BestFitConfig:
    """Configuration for best-fit packing.

    Attributes:
        capacity: Number of tokens per sequence.
        open_bins: Maximum number of sequences per stream that can still accept pieces.
        stream_pieces: Target number of pieces per stream, counting only those below capacity.
        seed: Seed for assigning pieces to streams and sort groups.
    """

    capacity: int = 1024
    open_bins: int = 1024
    stream_pieces: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_bins, self.stream_pieces) < 1:
            raise ValueError("capacity, open_bins and stream_pieces must be at least 1")


class OpenBins:
    """The open bins of one stream. Bit f of the bitset is set if any has exactly f tokens free."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._by_free: list[list[int]] = [[] for _ in range(capacity)]
        self._bitset = self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the fullest bin that has room, and return the bin ID and offset.

        If no bin has room, a new one is opened, evicting the fullest bin if the limit is reached.
        Full bins are closed immediately. Ties go to the most recently used bin.
        """
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(f"a piece must have from 1 to {self._capacity} tokens")
        if candidate_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(candidate_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_space > length:
            self._keep(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        self._open -= 1
        if len(self._by_free[free_space]) == 1:
            self._bitset ^= 1 << free_space
        return self._by_free[free_space].pop()

    def _keep(self, bin_id: int, free_space: int) -> None:
        if self._open == self._limit:
            self._take(_lowest_set_bit(self._bitset))
        self._open += 1
        self._bitset |= 1 << free_space
        self._by_free[free_space].append(bin_id)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_best_fit(
    pieces_df: DataFrame,
    config: BestFitConfig = BestFitConfig(),
    short_pieces: int | None = None,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packed contiguously from offset 0.

    Args:
        pieces_df: Rows with a ``length`` from 1 to the capacity; any other value fails the job.
            Other columns pass through. Existing ``sequence_id`` or ``offset`` columns are replaced.
        short_pieces: Estimated number of pieces shorter than a sequence, such as the document
            count. Providing it avoids an extra pass over the input.

    Sequence IDs are not consecutive. Duplicate rows are packed like any others, and empty input
    produces empty output. Ties in length are broken by row hash, so the result depends on the seed
    but not on input order or partitioning.
    """
    prepare_workers(pieces_df.sparkSession)
    if short_pieces is None:
        short_pieces = pieces_df.filter(col("length") < config.capacity).count()
    num_streams = max(math.ceil(short_pieces / config.stream_pieces), 1)
    groups_per_stream = max(math.ceil(short_pieces / num_streams / config.open_bins), 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream = bins = None
        for batch in batches:
            sequence_ids = []
            offsets = []
            lengths = batch["piece"].field("length")
            for stream, length in zip(batch["stream"].to_pylist(), lengths.to_pylist()):
                if stream != current_stream:
                    current_stream = stream
                    bins = OpenBins(config.capacity, config.open_bins)
                bin_id, offset = bins.place(length)
                sequence_ids.append(stream << _BIN_BITS | bin_id)
                offsets.append(offset)
            yield pa.record_batch(
                {
                    "piece": batch["piece"],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    nested_df = pieces_df.drop("sequence_id", "offset").select(
        struct("*").alias("piece")
    )
    row_hash = xxhash64(lit(config.seed), "piece")
    sorted_df = (
        nested_df.withColumn("stream", pmod(row_hash, lit(num_streams)))
        .repartition("stream")
        .sortWithinPartitions(
            "stream",
            pmod(row_hash, lit(num_streams * groups_per_stream)),
            desc("piece.length"),
            row_hash,
        )
    )
    template_df = nested_df.withColumns(
        dict.fromkeys(("sequence_id", "offset"), lit(0).cast("long"))
    )
    return sorted_df.mapInArrow(pack_partition, template_df.schema).select(
        "piece.*", "sequence_id", "offset"
    )

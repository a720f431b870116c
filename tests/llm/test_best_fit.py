from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bintally.llm.best_fit import BestFitConfig, OpenBins, pack_best_fit
from bintally.llm.pieces import TOKEN_ID_DTYPE, assemble_sequences, chunk_documents
from bintally.llm.tokenizer import default_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, records, session_settings, create_df

PIECES_SCHEMA = "doc_id long, length long, piece int, stream int, offset int"


def reference_best_fit(
    lengths: list[int], capacity: int, max_open_bins: int
) -> list[tuple[int, int]]:
    """Return each chunk's bin and offset by linear search of open bins, most recently used first."""
    bin_loads, open_bins, placements = [], [], []
    for length in lengths:
        candidates = [
            bin_id for bin_id in open_bins if bin_loads[bin_id] + length <= capacity
        ]
        bin_id = max(candidates, key=bin_loads.__getitem__, default=len(bin_loads))
        open_bins.remove(bin_id) if candidates else bin_loads.append(0)
        placements.append((bin_id, bin_loads[bin_id]))
        bin_loads[bin_id] += length
        if bin_loads[bin_id] < capacity:
            if len(open_bins) == max_open_bins:
                open_bins.remove(max(open_bins, key=bin_loads.__getitem__))
            open_bins.insert(0, bin_id)
    return placements


def test_fullest_bin_is_selected_and_evicted_first():
    bins = OpenBins(capacity=10, limit=2)
    placements = [bins.place(length) for length in (6, 8, 1, 7, 1, 4, 10)]
    assert placements == [(0, 0), (1, 0), (1, 8), (2, 0), (2, 7), (0, 6), (3, 0)]


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(1, 70), max_size=200), st.integers(1, 6))
def test_bitset_placement_matches_linear_search(lengths, max_open_bins):
    bins = OpenBins(70, max_open_bins)
    assert [bins.place(length) for length in lengths] == reference_best_fit(
        lengths, 70, max_open_bins
    )


def test_packed_sequences_round_trip_all_documents(spark, like_a_cluster):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    rows = [
        (n, generate_text(rng, rng.randrange(60))) for n in range(300)
    ] + EDGE_CASE_DOCUMENTS
    chunks_df = chunk_documents(
        documents(spark, rows), 64, end_id=2, short_piece_first=True
    )
    packed_df = pack_best_fit(
        chunks_df, BestFitConfig(64, open_bins=32, stream_pieces=100)
    )
    actual = []
    sequences = records(assemble_sequences(packed_df, 64))
    for sequence in sequences:
        ids, position = np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist(), 0
        for chunk in sequence["pieces"]:
            assert chunk["offset"] == position
            position += chunk["length"]
            actual.append(
                (chunk["doc_id"], chunk["start"], ids[chunk["offset"] : position])
            )
        assert position <= 64

    encoded = [(row[0], [*tokenizer.encode(row[1] or "").ids, 2]) for row in rows]
    chunk_ends = (
        (n, ids, end) for n, ids in encoded for end in range(len(ids), 0, -64)
    )
    assert to_multiset(actual) == to_multiset(
        (n, max(end - 64, 0), ids[:end][-64:]) for n, ids, end in chunk_ends
    )
    assert len(sequences) <= sum(len(ids) for _, ids in encoded) / 64 + 15


def test_packing_preserves_columns_and_is_independent_of_partitioning_and_batch_size(
    spark,
):
    chunks_df = with_conflicting_columns(
        create_df(spark, PIECES_SCHEMA, [(n // 2, n % 7 + 1) for n in range(200)])
    )
    config = BestFitConfig(8, open_bins=4, stream_pieces=30)
    packed_df = pack_best_fit(chunks_df, config)
    expected = to_multiset(packed_df)
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(
        chunks_df.drop("offset")
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert to_multiset(pack_best_fit(packed_df.repartition(5), config)) == expected


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(Exception, match="from 1 to 8"):
        pack_best_fit(
            create_df(spark, PIECES_SCHEMA, [(1, length)]), BestFitConfig(8)
        ).collect()


def test_empty_input_returns_empty_output(spark):
    assert pack_best_fit(chunk_documents(documents(spark, []))).isEmpty()

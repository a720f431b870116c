from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bintally.llm.packing import pack_pieces, plan_packs
from bintally.llm.pieces import TOKEN_ID_DTYPE, assemble_sequences, chunk_documents
from bintally.llm.tokenizer import default_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, records, create_df

PIECES_SCHEMA = "doc_id long, start long, length long"


def test_assigns_longest_pieces_first_to_shortest_pack():
    assert sorted(plan_packs({7: 2, 5: 1, 3: 2, 2: 1}, 10)) == [
        ((5, 3), 1),
        ((7, 2), 1),
        ((7, 3), 1),
    ]
    assert plan_packs({3: 10**12}, 10) == [((3, 3, 3), 10**12 // 3), ((3,), 1)]


@settings(deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**9)))
def test_plan_assigns_each_piece_once_with_bounded_pattern_count(histogram):
    plan = plan_packs(histogram, 32)
    assigned_counts = Counter()
    for pattern, num_packs in plan:
        assert sum(pattern) <= 32
        for length in pattern:
            assigned_counts[length] += num_packs
    assert assigned_counts == histogram and len(plan) <= 2 * len(histogram)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 16), max_size=80))
def test_plan_matches_naive_worst_fit_decreasing(lengths):
    packs = []
    for length in sorted(lengths, reverse=True):
        packs.sort(key=lambda pack: (sum(pack), pack))
        if packs and sum(packs[0]) + length <= 16:
            packs[0] += (length,)
        else:
            packs.append((length,))
    plan = plan_packs(Counter(lengths), 16)
    assert sorted(pattern for pattern, count in plan for _ in range(count)) == sorted(
        packs
    )


def test_split_pieces_preserve_token_ids_and_unpadded_lengths_skip_padding(spark):
    rows = [
        (n, 0, 9, np.arange(9 * n, 9 * n + 9, dtype=TOKEN_ID_DTYPE).tobytes())
        for n in range(20)
    ]
    packed_df = pack_pieces(
        create_df(spark, f"{PIECES_SCHEMA}, ids binary", rows), 16, max_padding=0
    )
    for piece in records(packed_df):
        first_id = 9 * piece["doc_id"] + piece["start"]
        assert (
            piece["ids"]
            == np.arange(
                first_id, first_id + piece["length"], dtype=TOKEN_ID_DTYPE
            ).tobytes()
        )
    sequences = records(assemble_sequences(packed_df, 16, unpadded=(1, 2, 4, 8)))
    token_ids = np.frombuffer(
        b"".join(sequence["ids"] for sequence in sequences), TOKEN_ID_DTYPE
    )
    assert len(sequences) == 12 and sorted(token_ids) == list(range(180))


def test_separates_duplicates_and_preserves_mix_across_sequence_ranges(spark):
    rows = [(n, 0, 4) for n in range(500)] * 2 + [(n, 0, 8) for n in range(500, 1000)]
    packed_pdf = (
        pack_pieces(create_df(spark, PIECES_SCHEMA, rows), 8).toArrow().to_pandas()
    )
    duplicate_sequence_ids = (
        packed_pdf[packed_pdf.doc_id < 500].groupby("doc_id").sequence_id
    )
    assert (
        duplicate_sequence_ids.max() - duplicate_sequence_ids.min() <= 1
    ).sum() <= 10
    counts_per_range = (
        packed_pdf[packed_pdf.doc_id >= 500].sequence_id // 100
    ).value_counts()
    assert len(counts_per_range) == 10 and counts_per_range.between(45, 55).all()


def test_documents_round_trip_through_packed_sequences(spark, like_a_cluster):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    rows = [
        (n, generate_text(rng, rng.randrange(60))) for n in range(300)
    ] + EDGE_CASE_DOCUMENTS
    packed_df = pack_pieces(chunk_documents(documents(spark, rows), 64, end_id=7), 64)
    sequences = records(assemble_sequences(packed_df, 64, pad_id=9))
    actual_pieces = []
    for sequence in sequences:
        ids, position = np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist(), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == position
            position += piece["length"]
            actual_pieces.append(
                (piece["doc_id"], piece["start"], ids[piece["offset"] : position])
            )
        assert position == sequence["n_tokens"] and ids[position:] == [9] * (
            64 - position
        )

    encoded = [(row[0], [*tokenizer.encode(row[1] or "").ids, 7]) for row in rows]
    expected_pieces = (
        (n, start, ids[start : start + 64])
        for n, ids in encoded
        for start in range(0, len(ids), 64)
    )
    assert to_multiset(actual_pieces) == to_multiset(expected_pieces)
    assert sorted(sequence["sequence_id"] for sequence in sequences) == list(
        range(len(sequences))
    )
    assert len(sequences) <= sum(len(ids) for _, ids in encoded) / 64 + 10


def test_packing_preserves_extra_columns_and_is_independent_of_partitioning(spark):
    pieces_df = with_conflicting_columns(
        create_df(spark, PIECES_SCHEMA, [(n, 0, n % 3 + 2) for n in range(90)])
    )
    packed_df = pack_pieces(pieces_df, 8)
    assert to_multiset(packed_df) == to_multiset(
        pack_pieces(packed_df.repartition(5), 8)
    )
    assert to_multiset(packed_df.select(pieces_df.columns)) == to_multiset(pieces_df)


def test_rejects_piece_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(create_df(spark, PIECES_SCHEMA, [(1, 0, 9)]), 8)


def test_handles_empty_input(spark):
    assert assemble_sequences(
        pack_pieces(chunk_documents(documents(spark, [])))
    ).isEmpty()

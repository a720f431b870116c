from __future__ import annotations

import random
import re
from itertools import combinations
from operator import call
from unittest.mock import patch

import pytest

from bintally.llm import minhash, tables
from bintally.llm.minhash import MinHashConfig, drop_near_duplicates, near_duplicates
from bintally.workspace.locations import Location
from bintally.workspace.scratch import materialize_to_parquet
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    sample_words,
    reference_connected_components,
    split_words,
)
from tests.support import to_multiset


def shingles(text: str | None) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_dedup(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    components = reference_connected_components(shingle_sets, edges)
    return [
        (n, len(shingle_sets[n]), components[n], n == components[n])
        for n in shingle_sets
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited_words[position] = f"edit{rng.random()}"
    return edited_words


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build a corpus covering the main near-duplicate patterns.

    Includes a cluster near the similarity threshold, a chain of cumulative edits, documents
    sharing a passage, exact duplicates and short texts.
    """
    rng = random.Random(0)
    base, passage, chain = (sample_words(rng, 120) for _ in range(3))
    word_lists = [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(120)]
    word_lists += [apply_random_edits(rng, words, 1) for words in word_lists[:40]]
    word_lists += [chain := apply_random_edits(rng, chain, 1) for _ in range(25)]
    word_lists += [passage + sample_words(rng, rng.randrange(5, 60)) for _ in range(40)]
    word_lists += [sample_words(rng, 50) for _ in range(30)] + [base] * 30
    texts = [
        *map(" ".join, word_lists),
        "A b",
        "a\t\nB ",
        "b a",
        "É",
        "é",
        "a b a b a b a b",
        "",
        None,
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_duplicate_clusters_match_brute_force(spark, rows):
    assert to_multiset(near_duplicates(documents(spark, rows))) == to_multiset(
        brute_force_dedup(rows, 80)
    )


def test_buckets_larger_than_tile_size_match_brute_force(spark, rows, like_a_cluster):
    result_df = near_duplicates(
        documents(spark, rows), MinHashConfig(threshold=0.85, tile_documents=8)
    )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(rows, 85))


def test_keeps_same_rows_when_ids_exceed_broadcast_limit(
    spark, rows, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    deduped_df = drop_near_duplicates(documents(spark, rows + rows[:20])).select(
        "doc_id"
    )
    assert to_multiset(deduped_df) == to_multiset(
        [n] for n, *_, is_kept in brute_force_dedup(rows, 80) if is_kept
    )
    assert "Broadcast" not in get_executed_plan(deduped_df)


def test_prunes_candidates_that_only_share_a_passage(spark, rows, monkeypatch):
    def links_spy(members, *args, original_links=minhash._links):
        candidate_counts.append(members.filter("node >= 1000").count())
        return original_links(members, *args)

    rng, candidate_counts = random.Random(1), []
    passage = sample_words(rng, 100)
    overlapping_rows = [
        (1000 + n, " ".join(passage + sample_words(rng, 40))) for n in range(200)
    ]
    monkeypatch.setattr(minhash, "_links", links_spy)
    config = MinHashConfig(tile_documents=8, screened_from=1)
    result_df = near_duplicates(documents(spark, rows + overlapping_rows), config)
    assert to_multiset(result_df) == to_multiset(
        brute_force_dedup(rows + overlapping_rows, 80)
    )
    assert candidate_counts[0] > 150 and candidate_counts[1] < candidate_counts[0] / 10


def test_skips_comparisons_between_pages_from_the_same_template(spark):
    # Two pages share 100 of 130 shingles, which is below the threshold, but each is just similar
    # enough to match the bare template.
    template = [f"w{position}" for position in range(104)]
    suffix_lengths = {**dict.fromkeys(range(150), 15), 40: 25, 41: 26, 70: 0}
    rows = [
        (
            doc_id,
            " ".join(
                template
                + [f"own{doc_id}x{position}" for position in range(suffix_length)]
            ),
        )
        for doc_id, suffix_length in suffix_lengths.items()
    ]
    config = MinHashConfig(tile_documents=8, screened_from=1)
    with (
        patch.object(minhash, "_links", wraps=minhash._links) as links_spy,
        patch.object(minhash, "stashed_result", call),
    ):
        result_df = near_duplicates(documents(spark, rows), config)
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(rows, 80))
    assert to_multiset(result_df.filter("kept").select("doc_id")) == to_multiset(
        [[0], [41]]
    )
    members_df = links_spy.call_args.args[0]
    assert members_df.filter("not settled").count() < members_df.count() / 3


def test_shuffles_few_full_shingle_sets_for_similar_documents_below_threshold(spark):
    # Each variant replaces 8 of 300 words with fixed substitutes, so no shingle is unique to it.
    rng = random.Random(2)
    substitutions = [set(rng.sample(range(300), 8)) for _ in range(400)]
    substitutions += [
        replaced ^ set(rng.sample(range(300), rng.randrange(3, 7)))
        for replaced in substitutions[:40]
    ]
    rows = [
        (
            doc_id,
            " ".join(
                f"{'x' if position in replaced else 'w'}{position}"
                for position in range(300)
            ),
        )
        for doc_id, replaced in enumerate(substitutions)
    ]
    with (
        patch.object(minhash, "_sifted", wraps=minhash._sifted) as prefilter_spy,
        patch.object(minhash, "_links", wraps=minhash._links) as links_spy,
        patch.object(minhash, "stashed_result", call),
    ):
        result_df = near_duplicates(
            documents(spark, rows), MinHashConfig(threshold=0.85, tile_documents=4)
        )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(rows, 85))
    assert 10 < result_df.filter("not kept").count() < 40
    assert (
        links_spy.call_args.args[0].count()
        < prefilter_spy.call_args.args[0].count() / 10
    )


def test_cleans_up_intermediate_comparison_tables(spark, rows):
    docs = materialize_to_parquet(documents(spark, rows))
    checkpoint_dir = Location(spark, spark.sparkContext.getCheckpointDir())
    initial_table_count = len(checkpoint_dir.names())
    result_df = near_duplicates(docs)
    assert len(checkpoint_dir.names()) - initial_table_count == 3
    assert result_df.count() == len(rows)


def test_matches_pair_at_threshold_but_not_just_below(spark):
    doc_specs = {1: ("a", 104), 2: ("a", 89), 3: ("b", 104), 4: ("b", 88)}
    rows = [
        (n, " ".join(f"{prefix}{i}" for i in range(size)))
        for n, (prefix, size) in doc_specs.items()
    ]
    result_df = near_duplicates(documents(spark, rows), MinHashConfig(threshold=0.85))
    assert to_multiset(result_df.drop("kept")) == to_multiset(
        [(1, 100, 1), (2, 85, 1), (3, 100, 3), (4, 84, 4)]
    )


def test_signature_agreement_estimates_jaccard_similarity():
    config = MinHashConfig()
    words = [f"w{i}" for i in range(40_000)]
    texts = [
        " ".join(words[start : start + size])
        for start in range(0, 40_000, 200)
        for size in (104, 84)
    ]
    signatures = config.signatures(config.shingle_sets(texts))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / config.hashes) ** 0.5, rel=0.2)


def test_handles_edge_cases_and_empty_input(spark):
    extra_rows = [(9010, LONG_TEXT + " end"), (9011, ""), (9012, "suneho yukato")]
    deduped_df = drop_near_duplicates(
        documents(spark, EDGE_CASE_DOCUMENTS + extra_rows)
    )
    expected = [
        *EDGE_CASE_DOCUMENTS[:7],
        EDGE_CASE_DOCUMENTS[8],
        EDGE_CASE_DOCUMENTS[10],
        *extra_rows[1:],
    ]
    assert to_multiset(deduped_df) == to_multiset(documents(spark, expected))
    assert near_duplicates(documents(spark, [])).isEmpty()

from __future__ import annotations

import random
from collections import Counter

import pytest

from bintally.llm.mixing import compute_capped_targets, mix_sources
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, split_words
from tests.support import to_multiset, records

WEIGHTS = {"big": 5, "middle": 3, "small": 4, None: 1}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["big"] * 400 + ["middle", None, "unwanted"] * 100 + ["small"] * 5
    rows = [
        (n, "w " * rng.randrange(60), None, source) for n, source in enumerate(sources)
    ]
    return documents(spark, rows)


def test_redistributes_shortfall_until_no_source_exceeds_its_cap():
    assert compute_capped_targets([10, 30, 160, 0], [1, 1, 1, 9], 1, 2) == [
        20,
        60,
        120,
        0,
    ]
    assert compute_capped_targets([10, 30], [1, 0], 5, 2) == [20, 0]
    assert compute_capped_targets([], [], 1, 2) == []


def test_quotas_match_sainte_lague_apportionment(spark, like_a_cluster):
    weights = {"a": 53, "b": 24, "c": 23, "d": 23}
    rows = [(n, "w " * 100, None, source) for n, source in enumerate([*weights] * 40)]
    mix = mix_sources(documents(spark, rows), weights, block_words=5, shard_blocks=7)
    allocated_blocks = Counter()
    expected_quotas = Counter()
    target_blocks = {
        source: 3200 * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    for rank in range(3200):
        next_source = max(
            target_blocks,
            key=lambda source: target_blocks[source]
            / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[next_source] += 1
        expected_quotas[rank // 7, next_source] += 1
    assert to_multiset(mix.quotas) == to_multiset(
        (*key, blocks) for key, blocks in expected_quotas.items()
    )


def test_sources_meet_targets_and_no_word_is_sampled_twice_per_epoch(
    docs, like_a_cluster
):
    mix = mix_sources(docs, WEIGHTS, budget=1.2)
    rows = records(mix.documents)
    sampled_words = Counter()
    for row in rows:
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[row["source"], row["target"]] += row["taken"]
    assert len(sampled_words) == 5
    assert all(
        total == pytest.approx(target, rel=0.01)
        for (_, target), total in sampled_words.items()
    )

    position_counts = Counter(
        (excerpt["doc_id"], excerpt["epoch"], excerpt["first_word"] + offset)
        for excerpt in records(mix.excerpts)
        for offset in range(excerpt["n_words"])
    )
    assert max(position_counts.values()) == 1
    assert Counter(key[0] for key in position_counts) == +Counter(
        {r["doc_id"]: r["taken"] for r in rows}
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def sample_documents(df, seed: int) -> Counter:
        return to_multiset(
            mix_sources(df, WEIGHTS, seed=seed).documents.select("doc_id", "taken")
        )

    assert (
        sample_documents(docs.repartition(7), 1)
        == sample_documents(docs, 1)
        != sample_documents(docs, 2)
    )


def test_whole_document_sampling_is_within_one_document_of_target(docs):
    mix = mix_sources(docs, WEIGHTS)
    word_counts = Counter()
    mixed_rows = records(mix.whole_documents(docs))
    assert (
        set(to_multiset(mixed_rows)) <= set(to_multiset(docs))
        and max(to_multiset(mixed_rows).values()) == 2
    )
    planned_rows = records(mix.documents)
    expected_copies = {
        row["doc_id"]: int(row["taken"] / max(row["size"], 1) + 0.5)
        for row in planned_rows
    }
    assert Counter(row["doc_id"] for row in mixed_rows) == +Counter(expected_copies)
    for row in mixed_rows:
        word_counts[row["source"]] += len(split_words(row["text"]))
    assert all(
        abs(word_counts[row["source"]] - row["target"]) < 80 for row in planned_rows
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    mix = mix_sources(docs, lambda sources: dict.fromkeys(sources, 1), budget=2)
    sizes = [(row[0], len(split_words(row[1]))) for row in EDGE_CASE_DOCUMENTS]
    assert to_multiset(mix.documents.select("doc_id", "taken")) == to_multiset(
        (n, 2 * size) for n, size in sizes
    )
    expected_ids = [[n] for n, size in sizes if size] * 2
    assert to_multiset(mix.whole_documents(docs).select("doc_id")) == to_multiset(
        expected_ids
    )
    assert mix_sources(documents(spark, []), {}).documents.isEmpty()

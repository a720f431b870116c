"""Tests for the conversation prefix trie. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, length

from bintally.llm import prefix_trie as trie_module
from bintally.llm.perfect_hash import PerfectHash
from bintally.llm.prefix_trie import build_prefix_trie
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.support import to_multiset, create_df


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return every trie node with its counts and checksum, computed from a dict of all prefixes."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for node, conv_ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_bytes[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
            )

    def build_row(node: tuple, conv_ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(n) for n in conv_ids if len(conversations[n]) == len(node)
        )
        counts = (
            len(conv_ids),
            child_counts[node],
            leaf_counts[node],
            saved_bytes[node],
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        return (
            conv_ids[0],
            len(node),
            parent,
            *counts,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return [build_row(node, conv_ids) for node, conv_ids in ids_by_prefix.items()]


def create_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string, depth int, node int"
    return with_conflicting_columns(create_df(spark, schema, rows))


def flatten_conversations(conversations: dict) -> list[tuple]:
    return [
        (n, 3 * i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 65, 20_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(count):
    keys = np.stack(np.divmod(np.arange(count) - count // 2, 7), axis=1)
    perfect_hash = PerfectHash(np.concatenate([keys, keys[::3]]))
    assert len(perfect_hash) == count and sorted(perfect_hash.slots(keys)) == list(
        range(count)
    )
    for unknown_key in range(7, 40):
        with pytest.raises(KeyError):
            perfect_hash.slots(np.array([[0, unknown_key]]))


@pytest.mark.parametrize("settings", [{}, {"shard_turns": 40, "stretch_turns": 3}])
def test_trie_matches_reference_regardless_of_sharding(spark, like_a_cluster, settings):
    rng = random.Random(0)
    messages = [
        ("user", "ka"),
        ("user", "жи😀"),
        ("userk", "a"),
        ("assistant", "ka"),
        ("", ""),
    ]
    ids = rng.sample(range(-(10**5), 10**6), 400)
    conversations = {
        n: rng.choices(messages, [8, 2, 1, 1, 1], k=rng.randrange(9)) for n in ids
    }
    conversations |= {7: messages * 20, 8: messages * 12 + messages[:1] * 9}
    conv_ids_df = create_df(spark, "conv_id long", zip(conversations))
    trie = build_prefix_trie(
        create_turns_df(spark, flatten_conversations(conversations)),
        conv_ids_df,
        **settings,
    )
    assert to_multiset(trie.with_end_checksums().drop("node")) == to_multiset(
        reference_trie(conversations)
    )
    end_depths_df = trie.ends.join(trie.nodes.select("node", "depth"), "node").drop(
        "node"
    )
    assert to_multiset(end_depths_df) == to_multiset(
        (n, len(turns)) for n, turns in conversations.items()
    )


def test_handles_heavily_duplicated_conversations(spark, like_a_cluster):
    conversations = {
        n: [("system", "ka"), ("user", "to" * (n % 3 // 2))] for n in range(60_000)
    }
    trie = build_prefix_trie(
        create_turns_df(spark, flatten_conversations(conversations))
    )
    assert to_multiset(trie.with_end_checksums().drop("node")) == to_multiset(
        reference_trie(conversations)
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = [(1, 5, "user", LONG_TEXT), (1, None, None, None), (None, 0, "user", "ka")]
    rows += [(2, 0, "", ""), *[(2, 1, "user", LONG_TEXT)] * 2]
    conversations = {n: [("", ""), *[("user", LONG_TEXT)] * n] for n in (1, 2)}
    trie = build_prefix_trie(create_turns_df(spark, rows))
    assert to_multiset(trie.with_end_checksums().drop("node")) == to_multiset(
        reference_trie(conversations)
    )
    assert build_prefix_trie(create_turns_df(spark, [])).with_end_checksums().isEmpty()


def test_orders_tied_turns_deterministically_and_accepts_custom_token_counts(spark):
    rows = [
        (1, 0, "user", "ka"),
        (1, 0, "user", "to"),
        (2, 4, "user", "to"),
        (2, 4, "user", "ka"),
    ]
    nodes_df = build_prefix_trie(
        create_turns_df(spark, rows), tokens=length("text") + 10
    ).nodes
    assert to_multiset(
        nodes_df.select("depth", "n_convs", "saved_tokens")
    ) == to_multiset([(0, 2, 24), (1, 2, 24), (2, 2, 12)])


def test_raises_on_prefix_digest_collision(spark, monkeypatch):
    original_prefixes = trie_module._prefixes

    def build_colliding_prefixes(steps_df):
        colliding_digest = expr("named_struct('high', depth, 'low', depth)")
        return original_prefixes(steps_df).withColumn("node", colliding_digest)

    monkeypatch.setattr(trie_module, "_prefixes", build_colliding_prefixes)
    with pytest.raises(Exception, match="same digest"):
        build_prefix_trie(
            create_turns_df(spark, [(1, 0, "user", "ka"), (2, 0, "user", "to")])
        ).nodes.collect()

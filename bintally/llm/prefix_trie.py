"""Build a prefix trie of conversation turns and compute the tokens saved by prefix sharing.

1. Each conversation prefix is hashed to a digest, and the distinct digests become the nodes.
2. Conversations are hash-partitioned into shards. A shard holds their full paths, so every parent
   is available locally. A node's contribution to its ancestors' totals goes only to the shard of
   its smallest conversation id.
3. Each shard maps its nodes to slots with a minimal perfect hash, scatters the counts into flat
   arrays, and aggregates them bottom-up through the parent slots.
4. The per-shard totals are summed for each node.

A first turn shared by most conversations is therefore spread across all shards and causes no skew.
Very long conversations are partitioned in segments. Text is read once and never shuffled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    desc,
    every,
    expr,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    raise_error,
    sha2,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from bintally.llm.perfect_hash import PerfectHash
from bintally.llm.text import clean_text
from bintally.llm.workers import prepare_workers
from bintally.operators.ordering import add_row_number, add_window_columns
from bintally.session import enable_skew_join_splitting
from bintally.workspace.scratch import materialize_to_parquet

_DIGEST_FIELDS = ("high", "low")
_DIGEST_SCHEMA = "struct<high:long,low:long>"
_SUBTREE_TOTALS = ("n_convs", "n_leaves", "saved_tokens")
_SHARD_TOTALS = ("listings", "n_children", *_SUBTREE_TOTALS)

# Ids that differ only in this many low bits are concatenated into one string before hashing.
_ID_RUN_BITS = 14
_BATCH_ROWS = 4096


class PrefixTrie(NamedTuple):
    """The nodes of a prefix trie and the terminal node of each conversation.

    Attributes:
        nodes: One row per distinct prefix of turns, with its digest (``node``), its ``depth``, the
            smallest ``conv_id`` with that prefix, the same for its parent (``parent_conv_id``),
            the number of conversations with that prefix (``n_convs``), and ``n_children``. Two
            columns are aggregated over the subtree, including the node itself: the leaf count
            (``n_leaves``) and ``saved_tokens``, the tokens saved by processing each node's last
            turn once for all of its conversations.
        ends: The ``node`` at which each ``conv_id`` ends.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_checksums(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a checksum of the conversation ids ending at each.

        The ids are sorted in ascending order and comma-separated. SHA-256 cannot be parallelized,
        so buckets of ids are concatenated in parallel and each node's buckets are then streamed
        through the hash in order. The full id list never has to fit in memory.
        """
        ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
        bucket = shiftright("conv_id", _ID_RUN_BITS).alias("run")
        buckets = self.ends.groupBy("node", bucket).agg(ids.cast("binary").alias("ids"))
        sorted_buckets = (
            buckets.repartition("node").sortWithinPartitions("node", "run").drop("run")
        )
        checksums = sorted_buckets.mapInArrow(
            _compute_checksums, f"node {_DIGEST_SCHEMA}, ends_sha256 string"
        )
        joined = self.nodes.join(checksums, "node", "left")
        filled = joined.fillna(hashlib.sha256().hexdigest(), "ends_sha256")
        return filled.select(*self.nodes.columns, "ends_sha256")


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_turns: int = 200_000,
    stretch_turns: int = 1024,
) -> PrefixTrie:
    """Build a prefix trie from rows with an integer ``conv_id``, ``turn``, ``role`` and ``text``.

    Args:
        conversations: Additional ``conv_id`` values, for conversations that may have no turns.
        tokens: The size of a turn, as an expression over its role and text. Defaults to the length
            of the text in UTF-8 bytes.
        shard_turns: The approximate maximum number of turns that a task holds at once.
        stretch_turns: The segment length: the maximum number of consecutive turns of one
            conversation that are partitioned as a unit.

    Turns are ordered by ``turn``, nulls first. Ties are broken by content hash so that identical
    conversations stay identical, and a duplicate row counts as a repeated turn. A null role or text
    is treated as empty, text is never truncated, and rows with a null id are ignored. The root has
    depth 0 and contains all conversations; with no conversations there are no nodes. Other columns
    are ignored.

    Digests are 128 bits. If two different prefixes collide, reading the nodes raises an error.
    """
    spark = turns.sparkSession
    prepare_workers(spark)
    enable_skew_join_splitting(spark)
    paths = materialize_to_parquet(
        _prefixes(_build_turn_steps(turns, conversations, tokens))
    )
    count_expr = count("*")
    nodes = materialize_to_parquet(
        paths.groupBy("node", "parent", "depth", "content")
        .agg(
            F.min("conv_id").alias("conv_id"),
            every("is_end").cast("long").alias("n_leaves"),
            ((count_expr - 1) * F.max("tokens")).alias("saved_tokens"),
        )
        .drop("content")
    )

    path_cols = ("conv_id", "depth", "node", "parent")
    entries = paths.select(
        *path_cols, col("is_end").cast("long").alias("n_convs")
    ).unionByName(nodes.withColumn("listings", lit(1)), allowMissingColumns=True)
    row_count, max_depth = paths.agg(count_expr, zeroifnull(F.max("depth"))).first()
    if max_depth >= stretch_turns:
        suffix_totals = paths.select(*path_cols).join(
            _compute_suffix_totals(entries, stretch_turns), ["conv_id", "depth"]
        )
        entries = entries.unionByName(suffix_totals, allowMissingColumns=True)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard_count = max(math.ceil(row_count / shard_turns), num_partitions)
    shard_totals = _compute_shard_totals(entries.fillna(0), shard_count, stretch_turns)
    totals = shard_totals.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in _SHARD_TOTALS)
    )
    parents = nodes.select(
        col("node").alias("parent"), col("conv_id").alias("parent_conv_id")
    )
    collision_error = raise_error(lit("two different prefixes have the same digest"))
    enriched_nodes = (
        nodes.drop(*_SUBTREE_TOTALS)
        .join(parents, "parent", "left")
        .join(
            totals.filter(when(col("listings") > 1, collision_error).otherwise(True)),
            "node",
        )
    )
    count_cols = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    return PrefixTrie(
        enriched_nodes.select(
            "node", "conv_id", "depth", "parent_conv_id", *count_cols
        ),
        paths.filter("is_end").select("conv_id", "node"),
    )


def _build_turn_steps(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column | None
) -> DataFrame:
    """Return each turn's ``depth`` and ``content`` digest, plus a root row per conversation."""
    conv_id = col("conv_id").cast("long")
    role = clean_text("role")
    text = clean_text()
    turn_hash = sha2(concat(length(role).cast("string"), lit(":"), role, text), 256)
    content = struct(
        *(xxhash64(lit(field), turn_hash).alias(field) for field in _DIGEST_FIELDS)
    )
    size = zeroifnull(octet_length(text) if tokens is None else tokens).cast("long")
    hashed_turns = materialize_to_parquet(
        turns.select(conv_id, "turn", content.alias("content"), size.alias("tokens"))
    )

    conv_ids = hashed_turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select(conv_id))
    roots = conv_ids.distinct().withColumn("tokens", lit(0))
    steps = hashed_turns.unionByName(roots, allowMissingColumns=True).dropna(
        subset="conv_id"
    )
    # The root row has null turn and content, so it sorts first.
    ranked = add_row_number(steps, ["conv_id"], ["turn", "content"], "place")
    return ranked.select(
        "conv_id", (col("place") - 1).alias("depth"), "content", "tokens"
    )


def _prefixes(steps: DataFrame) -> DataFrame:
    """Add the digests of each step's ``node`` and its ``parent``.

    A digest is derived from the running sum of the hashes of each turn's depth and content. Unlike
    a hash chain, the sum for a single conversation can be computed across multiple tasks.
    """
    terms = {
        field: xxhash64(lit(field), "depth", "content").cast("decimal(19,0)")
        for field in _DIGEST_FIELDS
    }
    running_sums = add_window_columns(
        steps, ["conv_id"], ["depth"], totals=terms, following={"next": col("depth")}
    )

    def build_digest(*sums: Column) -> Column:
        hashes = (xxhash64(total.cast("decimal(38,0)")) for total in sums)
        return struct(
            *(value.alias(field) for value, field in zip(hashes, _DIGEST_FIELDS))
        )

    return running_sums.select(
        *steps.columns,
        build_digest(*map(col, _DIGEST_FIELDS)).alias("node"),
        build_digest(*(col(field) - terms[field] for field in _DIGEST_FIELDS)).alias(
            "parent"
        ),
        isnull("next").alias("is_end"),
    )


def _compute_suffix_totals(entries: DataFrame, stretch_turns: int) -> DataFrame:
    """Return the totals of a conversation's later segments at each segment's last ``depth``."""
    prev_segment_end = (col("depth") - col("depth") % stretch_turns - 1).alias("depth")
    segments = (
        entries.filter(col("depth") >= stretch_turns)
        .groupBy("conv_id", prev_segment_end)
        .agg(*(F.sum(name).alias(f"own_{name}") for name in _SUBTREE_TOTALS))
    )
    segment_totals = {name: col(f"own_{name}") for name in _SUBTREE_TOTALS}
    suffix_sums = add_window_columns(
        segments, ["conv_id"], [desc("depth")], totals=segment_totals
    )
    return suffix_sums.select("conv_id", "depth", *_SUBTREE_TOTALS)


def _compute_shard_totals(
    entries: DataFrame, shard_count: int, stretch_turns: int
) -> DataFrame:
    """Compute the partial totals of each node within each shard."""

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        node_keys = _digests_to_keys(rows["node"])
        parent_keys = _digests_to_keys(rows["parent"])
        table = PerfectHash(np.concatenate([node_keys, parent_keys]))
        slots = table.slots(node_keys)
        parents = table.slots(parent_keys)
        parent_slots, levels = np.zeros((2, len(table)), np.int64)
        parent_slots[slots], levels[slots] = (
            parents,
            rows["depth"].to_numpy() % stretch_turns,
        )

        totals = {name: np.zeros(len(table), np.int64) for name in _SHARD_TOTALS}
        for name in ("listings", *_SUBTREE_TOTALS):
            np.add.at(totals[name], slots, rows[name].to_numpy())
        np.add.at(totals["n_children"], parents, rows["listings"].to_numpy())

        slots_by_level = np.split(np.argsort(levels), np.cumsum(np.bincount(levels)))
        for level_slots in reversed(slots_by_level[1:]):
            for name in _SUBTREE_TOTALS:
                np.add.at(
                    totals[name], parent_slots[level_slots], totals[name][level_slots]
                )
        return pa.table(
            {"node": pa.StructArray.from_arrays(table.keys.T, _DIGEST_FIELDS), **totals}
        )

    segment = expr(f"depth div {stretch_turns}")
    shard = pmod(xxhash64("conv_id", segment), lit(shard_count)).cast("int")
    sharded = (
        entries.withColumn("shard", shard)
        .drop("conv_id")
        .repartitionById(shard_count, "shard")
    )
    schema = ", ".join(
        [f"node {_DIGEST_SCHEMA}", *(f"{name} long" for name in _SHARD_TOTALS)]
    )
    return sharded.groupBy("shard").applyInArrow(aggregate_shard, schema)


def _digests_to_keys(digests: pa.ChunkedArray) -> np.ndarray:
    return np.stack([field.to_numpy() for field in digests.flatten()], axis=1)


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_node_ids(node: dict, buckets: Iterator[dict]) -> dict:
        checksum = hashlib.sha256(next(buckets)["ids"])
        for bucket in buckets:
            checksum.update(b"," + bucket["ids"])
        return {"node": node, "ends_sha256": checksum.hexdigest()}

    rows = (row for batch in batches for row in batch.to_pylist())
    results = (
        hash_node_ids(node, buckets)
        for node, buckets in groupby(rows, itemgetter("node"))
    )
    while batch_rows := list(islice(results, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows)

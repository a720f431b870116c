"""Near-duplicate detection using MinHash LSH, with exact verification of every edge.

1. A single scan computes each document's shingle-set fingerprint and band keys. Documents with the
   same fingerprint are exact duplicates and are collapsed into one node.
2. Nodes that share a band key form a bucket. Buckets with the same minimum node id are compared as
   one group, so a shingle set is shuffled once rather than once per band.
3. Within a task, two nodes are linked if they match on a band, enough of their MinHash values match,
   and their exact Jaccard similarity meets the threshold. Tasks return only spanning edges.
4. A bucket too large for one task is first compared tile by tile, which merges true duplicates. If
   it still has several components, each node outside the largest is compared with every member of
   the bucket.
5. A widely shared passage or template fills buckets with documents below the threshold. In these
   buckets, a shingle count first prunes documents with too many unshared shingles.
6. The remaining candidates are filtered with compact parity bitmaps, and full shingle sets are
   fetched only for members that may have a match.

Bucket sizes are never capped, and a candidate pair is skipped only if it is already connected or
cannot match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from bintally.llm.arrays import lengths_to_offsets, hash_words, splitmix64, spaced_words
from bintally.llm.components import connected_components
from bintally.llm.parity_sieve import build_parity_bitmap, apply_bitmap_filter
from bintally.llm.tables import broadcast_if_small, aggregate_by_key, with_group_totals
from bintally.llm.text import clean_text
from bintally.llm.tiles import (
    TILE_PAIR_COLUMNS,
    repartition_and_group,
    explode_tile_pairs,
)
from bintally.llm.workers import iter_text_chunks, prepare_workers
from bintally.session import enable_skew_join_splitting
from bintally.workspace.scratch import materialize_to_parquet, stashed_result

# A bitmap tile holds this many times as many members as a tile of full shingle sets.
_FILTER_TILES = 32


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity criteria and tuning parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity for two shingle sets to be linked.
        shingle_words: Number of words per shingle.
        hashes: Number of MinHash values per signature.
        miss_rate: Maximum false negative rate for a pair exactly at the threshold, applied
            separately to banding and to the signature check. The parameters of both derive from it.
        tile_documents, tile_shingles: Approximate size limits for one side of a comparison.
        screened_from: Minimum number of unconnected documents for a group to be pruned by shingle
            counts before comparison. Affects performance only, never the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 256
    miss_rate: float = 5e-6
    tile_documents: int = 256
    tile_shingles: int = 1 << 20
    screened_from: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per band that meets ``miss_rate`` at the threshold."""
        valid_row_counts = (
            rows
            for rows in range(1, self.hashes + 1)
            if (1 - self.threshold**rows) ** (self.hashes // rows) <= self.miss_rate
        )
        return max(valid_row_counts, default=1)

    @cached_property
    def least_agreement(self) -> int:
        """The number of matching MinHash values to require, given ``miss_rate`` at the threshold."""
        n, p = self.hashes, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(prob <= self.miss_rate for prob in cdf)

    def shingle_sets(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = hash_words(texts, spaced_words)
        position_hashes = [
            splitmix64(words.whole + np.uint64(pos))
            for pos in range(self.shingle_words)
        ]
        sets = []
        for start, end in pairwise(words.bounds):
            width = max(min(self.shingle_words, end - start), 1)
            stop = end - width + 1
            shingles = np.sort(
                sum(position_hashes[i][start + i : stop + i] for i in range(width))
            )
            sets.append(
                np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))
            )
        return sets

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using multiply-add hashing. Empty sets get zeros."""
        lengths = np.array([len(shingles) for shingles in sets])
        non_empty = lengths > 0
        keys = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(lengths[non_empty])[:-1]
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 32, size=(self.hashes, 2)
        )
        min_hashes = np.zeros((len(sets), self.hashes), np.uint32)
        hashed = np.empty_like(keys)
        for index, (factor, offset) in enumerate(coefficients.astype(np.uint32)):
            np.multiply(keys, factor | np.uint32(1), out=hashed)
            hashed += offset
            min_hashes[non_empty, index] = np.minimum.reduceat(hashed, starts)
        return min_hashes

    def in_bands(self, values: np.ndarray) -> np.ndarray:
        """Reshape an ``(n, hashes)`` array to ``(n, bands, band_rows)``, dropping leftover columns."""
        n_bands = self.hashes // self.band_rows
        return values[:, : n_bands * self.band_rows].reshape(
            len(values), n_bands, self.band_rows
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        indexed_hashes = (
            np.arange(self.hashes, dtype=np.uint64) << np.uint64(32) | signatures
        )
        return self.in_bands(splitmix64(indexed_hashes)).sum(axis=2).view(np.int64)

    def merged_labels(
        self,
        labels: np.ndarray,
        signatures: np.ndarray,
        shingles: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Assign linked sets their minimum label. Sets that already share a label are not compared."""
        numerator, denominator = self.ratio.as_integer_ratio()
        unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
        labels = labels.copy()
        in_current = np.zeros(len(unique_shingles), bool)
        for i in range(1, len(labels)):
            candidates = np.flatnonzero(labels[:i] != labels[i])
            matches = signatures[candidates] == signatures[i]
            enough_matches = matches.sum(axis=1) >= self.least_agreement
            candidates = candidates[enough_matches][
                self.in_bands(matches[enough_matches]).all(axis=2).any(axis=1)
            ]
            if not len(candidates):
                continue
            in_current[sets[i]] = True
            hits = in_current[np.concatenate([sets[j] for j in candidates])]
            in_current[sets[i]] = False
            intersection = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[i] + sizes[candidates] - intersection
            linked_labels = labels[
                [i, *candidates[intersection * denominator >= union * numerator]]
            ]
            labels[np.isin(labels, linked_labels)] = linked_labels.min()
        return labels


def near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster documents whose word shingle sets are similar, directly or transitively.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the
    shingle size forms a single shingle. Shingles are compared by their 64-bit hashes.

    Returns one row per input row, with the integer ``doc_id``, ``n_shingles``, ``component_id`` (the
    minimum id in the cluster) and ``kept`` (whether ``doc_id`` equals ``component_id``).

    Rows with no words or a null id are never linked and are always kept. Rows with a duplicate id
    are each matched on their own text, but an id is a single graph node across all the texts it
    represents. Empty input gives empty output, and all other columns are ignored, regardless of name.
    """
    prepare_workers(docs.sparkSession)
    enable_skew_join_splitting(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), clean_text().alias("text"))
    sketches = materialize_to_parquet(_compute_sketches(texts, method))
    is_linkable = (col("n_shingles") > 0) & isnotnull("doc_id")
    nodes = materialize_to_parquet(
        sketches.filter(is_linkable)
        .groupBy("fingerprint", "n_shingles", "bands")
        .agg(F.min("doc_id").alias("node"))
    )
    clusters = nodes.join(
        stashed_result(_find_components, nodes, texts, method), "node", "left"
    ).select("fingerprint", coalesce("component", "node").alias("first_id"))
    component = when(is_linkable, col("first_id")).otherwise(col("doc_id"))
    return sketches.join(clusters, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the documents that ``near_duplicates`` marks as kept, preserving all columns.

    If several rows share a kept id, only the row whose text sorts first is returned.
    """
    results_by_id = (
        near_duplicates(docs, method).dropna(subset="doc_id").groupBy("doc_id")
    )
    flagged_ids = materialize_to_parquet(
        results_by_id.agg(
            bool_or("kept").alias("kept"), count("*").alias("rows")
        ).filter(~col("kept") | (col("rows") > 1))
    )
    packed_rows = docs.select("doc_id", struct("*").alias("row"))
    kept_rows = packed_rows.join(
        broadcast_if_small(flagged_ids.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_ids = flagged_ids.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        first_row = min_by("row", clean_text("row.text"))
        duplicate_rows = packed_rows.join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
        )
        kept_rows = kept_rows.union(duplicate_rows.groupBy("doc_id").agg(first_row))
    return kept_rows.select("row.*")


def _compute_sketches(texts: DataFrame, method: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in iter_text_chunks(batches):
            sets = method.shingle_sets(batch_texts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "bands": list(method.band_keys(method.signatures(sets))),
                }
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, bands array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _compute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Compute shingle sets, signatures and bitmaps for the candidate nodes only.

    Computing them for every node would produce more data than the corpus itself.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in iter_text_chunks(batches):
            sets = method.shingle_sets(batch_texts)
            yield pa.record_batch(
                {
                    "node": batch["doc_id"],
                    "shingles": [shingles.tobytes() for shingles in sets],
                    "signature": [
                        signature.tobytes() for signature in method.signatures(sets)
                    ],
                    "size": [len(shingles) for shingles in sets],
                    "bitmap": [build_parity_bitmap(shingles) for shingles in sets],
                }
            )

    candidate_ids = broadcast_if_small(
        candidates.select(col("node").alias("doc_id")).distinct()
    )
    candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi").distinct()
    schema = "node long, shingles binary, signature binary, size long, bitmap binary"
    return candidate_texts.mapInArrow(shingle_batches, schema).filter("size > 0")


def _find_components(
    nodes: DataFrame, texts: DataFrame, method: MinHashConfig
) -> DataFrame:
    weight = greatest("n_shingles", lit(method.tile_shingles // method.tile_documents))
    banded = nodes.select(
        "node", weight.alias("weight"), explode("bands").alias("bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("group"), count("*").alias("size")
    )
    members = materialize_to_parquet(
        banded.join(
            materialize_to_parquet(buckets.filter("size > 1").drop("size")), "bucket"
        )
    )
    sets = materialize_to_parquet(_compute_shingle_sets(texts, members, method))

    group_members = materialize_to_parquet(
        members.select("group", "node", "weight").distinct()
    )
    initial_members = group_members.withColumns(
        {"label": col("node"), "settled": col("node") != col("group")}
    )
    components = connected_components(_links(initial_members, sets, method))

    group_weights = group_members.groupBy("group").agg(F.sum("weight").alias("load"))
    oversized_groups = materialize_to_parquet(
        group_weights.filter(col("load") > method.tile_shingles).select("group")
    )
    if oversized_groups.isEmpty():
        return components
    unresolved = _group_by_largest_component(
        members.join(oversized_groups, "group", "left_semi"), components
    )
    candidates = _sifted(_prune_by_size_bound(unresolved, sets, method), sets, method)
    new_edges = materialize_to_parquet(_links(candidates, sets, method))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _group_by_largest_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, grouped by each bucket's largest component."""
    labelled = materialize_to_parquet(
        members.join(components, "node", "left").select(
            "bucket", "node", "weight", coalesce("component", "node").alias("label")
        )
    )
    component_sizes = labelled.groupBy("bucket", "label").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "label"))["label"].alias("group"),
        count("*").alias("parts"),
    )
    regrouped = labelled.join(
        materialize_to_parquet(bucket_stats.filter("parts > 1")), "bucket"
    ).select(
        "group",
        "node",
        "weight",
        "label",
        (col("label") == col("group")).alias("settled"),
    )
    return materialize_to_parquet(regrouped.distinct())


def _prune_by_size_bound(
    members: DataFrame, sets: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Prune comparisons in large groups using each member's upper bound on match size (``reach``).

    A member is dropped if its bound is below the smallest size a match could have. Two members
    whose bounds are both below their own sizes cannot be linked. If such members (for example, pages
    sharing a template) outnumber the largest component, they are marked ``settled`` instead of it.
    """
    unsettled_counts = members.filter(~col("settled")).groupBy("group").count()
    large_groups = materialize_to_parquet(
        unsettled_counts.filter(col("count") >= method.screened_from).select("group")
    )
    if large_groups.isEmpty():
        return members
    size_bounds = _compute_size_bounds(
        members.join(large_groups, "group"), sets, method.ratio
    )
    min_match_size = greatest("smallest", floor(col("size") * float(method.ratio)))
    with_bounds = members.join(size_bounds, ["group", "node"], "left")
    remaining = materialize_to_parquet(
        with_bounds.filter(isnull("reach") | (col("reach") >= min_match_size))
    )

    matches_only_smaller = coalesce(col("reach") < col("size"), lit(False))
    with_swap_flag = with_group_totals(
        remaining, ["group"], swaps=count_if(matches_only_smaller) > count_if("settled")
    )
    is_settled = when(col("swaps"), matches_only_smaller).otherwise(col("settled"))
    return materialize_to_parquet(
        with_swap_flag.withColumn("settled", is_settled).select(members.columns)
    )


def _compute_size_bounds(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each unsettled member's ``size`` and ``reach``, and its group's ``smallest`` set size.

    A set that shares s of its n shingles with other components can only match sets there of size at
    most s + s / threshold - n; this upper bound is ``reach``. Computing it is linear in the group's
    shingle count, whereas pairwise comparison is quadratic.
    """

    def unpack_shingles(packed: pa.Array) -> pa.Array:
        shingles = [np.frombuffer(buffer, np.int64) for buffer in packed.to_pylist()]
        return pa.array(shingles, pa.list_(pa.int64()))

    # An id shared by several texts has several shingle sets, which are counted separately.
    set_id = xxhash64("shingles").alias("set_id")
    shingle = explode(arrow_udf(unpack_shingles, "array<long>")("shingles")).alias(
        "shingle"
    )
    with_sets = members.join(sets.select("node", "shingles", set_id), "node")
    shingles = with_sets.select("group", "node", "set_id", "label", "settled", shingle)
    shared_flags = aggregate_by_key(
        shingles, ["group", "shingle"], is_shared=F.min("label") < F.max("label")
    )
    sizes = members.join(sets.select("node", "size"), "node")
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = expr(
        f"count_if(is_shared) * {numerator + denominator} div {numerator} - count(*)"
    )
    return (
        shingles.filter(~col("settled"))
        .join(shared_flags, ["group", "shingle"])
        .groupBy("group", "node", "set_id")
        .agg(count("*").alias("size"), max_match_size.alias("reach"))
        .groupBy("group", "node")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
        .join(aggregate_by_key(sizes, ["group"], smallest=F.min("size")), "group")
    )


def _sifted(members: DataFrame, sets: DataFrame, method: MinHashConfig) -> DataFrame:
    """Apply the parity bitmap filter to groups whose unsettled members span several tiles."""
    group_weights = (
        members.filter(~col("settled"))
        .groupBy("group")
        .agg(F.sum("weight").alias("load"))
    )
    oversized_groups = materialize_to_parquet(
        group_weights.filter(col("load") > method.tile_shingles).select("group")
    )
    if oversized_groups.isEmpty():
        return members
    regrouped = apply_bitmap_filter(
        members.join(oversized_groups, "group", "left_semi"),
        sets.select("node", "size", "bitmap"),
        method.ratio,
        method.tile_shingles * _FILTER_TILES,
    )
    combined = members.join(oversized_groups, "group", "left_anti").unionByName(
        regrouped
    )
    by_member = combined.groupBy("group", "node", "weight", "label")
    return materialize_to_parquet(by_member.agg(bool_and("settled").alias("settled")))


def _links(members: DataFrame, sets: DataFrame, method: MinHashConfig) -> DataFrame:
    """Return spanning edges, as label pairs, for the verified matches within each group."""

    def compare_tile_pair(table: pa.Table) -> pa.Table:
        labels = table["label"].to_numpy()
        packed = table["shingles"].to_pylist()
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32)
        merged = method.merged_labels(
            labels,
            signatures.reshape(len(labels), method.hashes),
            np.frombuffer(b"".join(packed), np.uint64),
            np.array([len(shingles) // 8 for shingles in packed]),
        )
        changed = merged != labels
        return pa.table({"label": labels[changed], "merged": merged[changed]})

    tiled_members = explode_tile_pairs(
        members, col("weight"), method.tile_shingles
    ).join(sets, "node")
    tile_inputs = tiled_members.select(
        *TILE_PAIR_COLUMNS, "label", "shingles", "signature"
    )
    return repartition_and_group(tile_inputs, *TILE_PAIR_COLUMNS).applyInArrow(
        compare_tile_pair, "label long, merged long"
    )

"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

The documents of each source are concatenated in a seeded random order and split into blocks. The
n-th block of a source has the quotient votes / (2n - 1). Blocks with the highest quotients are
selected and assigned to shards in that order. Each shard therefore gets integer quotas, rounding
error in one shard is offset in the next, and training can stop after any shard without skewing
the mix.

Only document sizes are shuffled, never text, and neither a source nor the ranking has to fit in a
single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bintally.llm.tables import collect_bounded
from bintally.llm.text import WORD_PATTERN, clean_text, word_count
from bintally.operators.ordering import add_row_number, add_window_columns
from bintally.workspace.scratch import materialize_to_parquet

Weights = Mapping[str | None, float]

MAX_SOURCES = 100_000

# For block_words="auto": the maximum block size and the minimum average block count per source.
_MOST_BLOCK_WORDS, _LEAST_BLOCKS = 1024, 512
_BIDS_PER_ROW = 10_000


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of sources.

    Attributes:
        quotas: The number of ``blocks`` per ``source`` and ``shard``.
        excerpts: The word range (``first_word``, ``n_words``) sampled from a ``doc_id`` for each
            ``shard`` and ``epoch``, with one row per document and block.
        documents: One row per input row, with ``doc_id``, ``source``, ``size``, ``source_size``,
            the source's ``target``, the number of words sampled including repeats (``taken``),
            and the seeded random sort key (``lot``).
    """

    quotas: DataFrame
    excerpts: DataFrame
    documents: DataFrame
    seed: int

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows with all columns, repeated as many times as they are sampled.

        The two partially sampled documents of each source are rounded to the nearest whole copy.
        Rows with the same id, source and text all get the same number of copies.

        Within a source, the documents with one extra copy form a contiguous range of sort keys,
        which may wrap around. Two ranges per source therefore determine the copy count of every
        row, and no text is shuffled.
        """
        copies = F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies")
        key_copies = (
            self.documents.filter("size > 0").groupBy("source", "lot").agg(copies)
        )
        span = struct(F.min("lot").alias("first"), F.max("lot").alias("last"), "copies")
        inner_first = sort_array(collect_list("span"), asc=False).alias("ranges")
        spans = key_copies.groupBy(col("source").alias("name"), "copies").agg(
            span.alias("span")
        )
        # Safe to broadcast: at most MAX_SOURCES rows.
        sources = broadcast(
            materialize_to_parquet(spans.groupBy("name").agg(inner_first))
        )

        rows = docs.filter(clean_text().rlike(WORD_PATTERN)).select(
            col("source").cast("string"),
            _random_sort_key(self.seed),
            struct("*").alias("row"),
        )
        matching_ranges = F.filter(
            "ranges", lambda r: col("lot").between(r["first"], r["last"])
        )
        repeats = explode(array_repeat(lit(0), get(matching_ranges, 0)["copies"]))
        joined = rows.join(sources, col("source").eqNullSafe(col("name")))
        return joined.select("row", repeats).select("row.*")


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``budget`` times the total word count across sources by weight.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed.
    """
    targets = [Fraction(0)] * len(sizes)
    active_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight > 0
    }
    words_left = Fraction(budget) * sum(sizes)
    weight_left = sum(active_weights.values())
    for index in sorted(
        active_weights, key=lambda index: sizes[index] / active_weights[index]
    ):
        share = words_left * active_weights[index] / weight_left
        targets[index] = min(share, Fraction(max_epochs * sizes[index]))
        words_left -= targets[index]
        weight_left -= active_weights[index]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int | Literal["auto"] = "auto",
    shard_blocks: int = 8192,
    seed: int = 0,
) -> MixPlan:
    """Plan a weighted mix of documents with ``doc_id``, ``source`` and ``text`` columns.

    Args:
        weights: The weight of each source (0 if omitted), or a function that computes the weights
            from the source names, which are passed sorted by code point with null last.
        budget: The number of words to sample, as a multiple of the total word count.
        max_epochs: The maximum number of times a word may be sampled.
        block_words: Words per block; the last block of each source may be shorter. "auto" uses
            1,024, or fewer if the average source would otherwise get under 512 blocks.
        shard_blocks: Blocks per shard.

    Null is treated as a separate source. Texts without words are never sampled. Every row counts
    as a document, even if its id is null or duplicated. Quotients that tie in double precision are
    resolved in source order. The result depends on the seed, but not on row order or partitioning.
    Empty input yields an empty mix, and other columns are ignored regardless of their names.
    """
    size = word_count(clean_text()).alias("size")
    doc_sizes = materialize_to_parquet(
        docs.select(
            "doc_id", col("source").cast("string"), size, _random_sort_key(seed)
        )
    )
    totals = dict(
        collect_bounded(
            doc_sizes.groupBy("source").agg(F.sum("size")), MAX_SOURCES, "sources"
        )
    )
    names = sorted(totals, key=lambda name: (name is None, name))
    weight_map = weights(names) if callable(weights) else weights
    sizes = [totals[name] for name in names]
    targets = compute_capped_targets(
        sizes, [weight_map.get(name, 0) for name in names], budget, max_epochs
    )

    if block_words == "auto":
        auto_block_words = sum(targets) // (_LEAST_BLOCKS * max(len(names), 1))
        block_words = max(1, min(_MOST_BLOCK_WORDS, auto_block_words))
    blocks = [math.ceil(Fraction(size, block_words)) for size in sizes]
    votes = [
        count * target / max(size, 1)
        for count, target, size in zip(blocks, targets, sizes)
    ]
    sources = docs.sparkSession.createDataFrame(
        pa.table(
            {
                "source_no": pa.array(range(len(names)), pa.int32()),
                "name": pa.array(names, pa.string()),
                "source_size": pa.array(sizes, pa.int64()),
                "target": pa.array(map(float, targets), pa.float64()),
                "blocks": pa.array(blocks, pa.int64()),
                "votes": pa.array(map(float, votes), pa.float64()),
            }
        )
    )

    allocations = _apportion_blocks(
        sources, round(sum(votes)), max_epochs, shard_blocks
    )
    spans = _compute_block_spans(doc_sizes, sources, block_words)
    assigned_spans = spans.join(
        _select_blocks(allocations, seed), ["source_no", "block"], "left"
    )
    doc_cols = ("doc_id", "source", "size", "source_size", "target", "lot")
    words_taken = F.sum(when(isnotnull("shard"), col("n_words")).otherwise(0)).alias(
        "taken"
    )
    return MixPlan(
        quotas=allocations.groupBy("shard", col("name").alias("source")).agg(
            F.count("*").alias("blocks")
        ),
        excerpts=assigned_spans.dropna(subset="shard").select(
            "shard", "epoch", "source", "doc_id", "first_word", "n_words"
        ),
        documents=assigned_spans.groupBy(*doc_cols, "row_no")
        .agg(words_taken)
        .drop("row_no"),
        seed=seed,
    )


def _random_sort_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", "text").alias("lot")


def _apportion_blocks(
    sources: DataFrame, total_blocks: int, max_epochs: int, shard_blocks: int
) -> DataFrame:
    """Return the ``total_blocks`` block allocations with the highest quotients.

    Each row has its index within the source (``seat``) and its ``shard``.
    """
    last_index = col("blocks") * max_epochs - 1
    chunk_starts = sequence(lit(0), last_index, lit(_BIDS_PER_ROW))
    indices = sequence("first", least(last_index, col("first") + _BIDS_PER_ROW - 1))
    num_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = (
        sources.filter("votes > 0")
        .withColumn("first", explode(chunk_starts))
        .repartition(num_partitions, "source_no", "first")
        .select("source_no", "name", "blocks", "votes", explode(indices).alias("seat"))
    )
    quotient = col("votes") / (2 * col("seat") + 1)
    ranked = add_row_number(candidates, [], [quotient.desc(), "source_no"], "rank")
    shard = expr(f"(rank - 1) div {shard_blocks}")
    # Materialize, or Spark estimates the result to be as small as `sources` and broadcasts it.
    return materialize_to_parquet(
        ranked.filter(col("rank") <= total_blocks).withColumn("shard", shard)
    )


def _select_blocks(allocations: DataFrame, seed: int) -> DataFrame:
    """Assign consecutive blocks to each source's allocations, wrapping around from a seeded start.

    Documents are in seeded random order, so a contiguous range of blocks is an unbiased sample. No
    block repeats until all have been used, and documents are split only at the ends of the range.
    """
    start_block = pmod(xxhash64(lit(seed), "name"), "blocks")
    return allocations.select(
        "source_no",
        ((start_block + col("seat")) % col("blocks")).alias("block"),
        expr("seat div blocks").alias("epoch"),
        "shard",
    )


def _compute_block_spans(
    doc_sizes: DataFrame, sources: DataFrame, block_words: int
) -> DataFrame:
    """Return each document's word range per ``block``. Empty documents get a null block."""
    # Safe to broadcast: at most MAX_SOURCES rows.
    source_lookup = broadcast(
        sources.select("source_no", "name", "source_size", "target")
    )
    offsets = add_window_columns(
        doc_sizes.join(source_lookup, col("source").eqNullSafe(col("name"))).drop(
            "name"
        ),
        ["source_no"],
        ["lot", "doc_id"],
        totals={"end": col("size"), "row_no": lit(1)},
    ).withColumn("begin", col("end") - col("size"))
    block_range = expr(
        f"sequence(`begin` div {block_words}, (`end` - 1) div {block_words})"
    )
    spans = offsets.withColumn(
        "block", explode_outer(when(col("size") > 0, block_range))
    )
    begin = greatest("begin", col("block") * block_words)
    end = least("end", (col("block") + 1) * block_words)
    return spans.withColumns(
        {"first_word": begin - col("begin"), "n_words": end - begin}
    )

"""Tokenize documents into pieces before packing, and assemble packed pieces into sequences."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from bintally.llm.arrays import lengths_to_offsets, positions_within_runs
from bintally.llm.text import clean_text
from bintally.llm.tokenizer import encoder_of, broadcast_tokenizer
from bintally.llm.workers import iter_text_chunks, prepare_workers

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def chunk_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 0,
    tokenizer_file: str | None = None,
    short_piece_first: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns one row per piece with ``doc_id``, ``start`` (the token offset within the document),
    ``length``, ``doc_tokens`` and ``ids`` (a binary value of little-endian unsigned 32-bit
    integers). Every piece of a document fills a whole sequence except the last, or the first if
    ``short_piece_first`` is set.

    A null or empty text yields only ``end_id``. Every row is a separate document, even if its id
    is null or duplicated. Other columns are ignored, and empty input yields empty output.
    """
    prepare_workers(docs.sparkSession)
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_broadcast.value)
        for rows, texts in iter_text_chunks(batches):
            encoded = [np.append(encoder.ids(text), end_id) for text in texts]
            token_counts = np.array([len(ids) for ids in encoded])
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
            shift = -token_counts[doc_indices] % capacity if short_piece_first else 0
            raw_starts = positions_within_runs(piece_counts) * capacity - shift
            starts = np.maximum(raw_starts, 0)
            lengths = (
                np.minimum(raw_starts + capacity, token_counts[doc_indices]) - starts
            )
            ids = np.concatenate(encoded).astype(TOKEN_ID_DTYPE)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": [
                        ids[start:end].tobytes()
                        for start, end in pairwise(lengths_to_offsets(lengths))
                    ],
                }
            )

    texts = docs.select(col("doc_id").cast("long"), clean_text().alias("text"))
    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def slice_token_ids(ids: Column, offset: Column, length: Column) -> Column:
    """Return ``length`` token ids from binary ``ids``, starting at the zero-based ``offset``."""
    start_byte = offset * TOKEN_ID_DTYPE.itemsize + 1
    num_bytes = length * TOKEN_ID_DTYPE.itemsize
    return substring(ids, start_byte.cast("int"), num_bytes.cast("int"))


def assemble_sequences(
    packed: DataFrame,
    capacity: int = 1024,
    pad_id: int = 0,
    unpadded: Collection[int] = (),
) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to ``capacity``, ``n_tokens`` and ``pieces``.

    Pieces are listed in order so that a trainer can mask attention across documents. ``unpadded``
    lists other sequence lengths that the trainer accepts without padding, such as powers of two.
    """
    padded_length = when(col("n_tokens").isin(*unpadded), col("n_tokens")).otherwise(
        capacity
    )
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(
            concatenated_ids,
            (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
            padding,
        ).alias("ids"),
        "n_tokens",
        transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )

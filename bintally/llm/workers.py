"""Helpers for running Python code on executors in size-limited chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from bintally.workspace.workers import distribute_library

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 21
_CHUNK_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 64


def prepare_workers(spark: SparkSession) -> None:
    """Configure the session to run this library's Python code on its executors.

    Executors and their Python workers both retain the memory allocated for their largest Arrow
    batch, so a small batch size limit is set unless the session already has one.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
    distribute_library(spark)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Split batches into chunks of about 256 KB of ``text`` and yield each chunk with its texts.

    Texts are never split, so a task's memory use scales with its longest text, not the batch size.
    """
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(row_sizes) // _CHUNK_BYTES, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            chunk = batch.slice(start, end - start)
            yield chunk, chunk["text"].to_pylist()


def apply_text_udf(
    function: Callable[[list[str]], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply ``function`` to ``text`` one chunk at a time, as an Arrow UDF of ``return_type``."""

    def apply(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        return pa.concat_arrays(
            [function(chunk_texts) for _, chunk_texts in iter_text_chunks([batch])]
        )

    return arrow_udf(apply, return_type)(text)

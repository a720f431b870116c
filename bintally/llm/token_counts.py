"""Token counts per section or field, computed by tokenizing each document once.

Tokens can cross section boundaries, so tokenizing sections separately would produce different
tokens than a model sees. Instead, token character spans are joined to the sections, so the section
counts sum to the document's true total. Both sides of this interval join are in the same row, so
it runs within the scan and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from bintally.llm.arrays import positions_within_runs
from bintally.llm.text import clean_text
from bintally.llm.tokenizer import encoder_of, broadcast_tokenizer
from bintally.llm.workers import iter_text_chunks, prepare_workers

# How to assign a token that overlaps several sections. "majority" ties go to the earlier section.
ATTRIBUTION_RULES = ("majority", "first", "last")

_SECTIONS_SCHEMA = "array<struct<name: string, start: long, length: long>>"
_COUNTS = pa.struct(
    [("section", pa.string())]
    + [
        (name, pa.int64())
        for name in ("start", "end", "n_tokens", "n_crossing", "doc_tokens")
    ]
)


def paragraph_sections(text: Column) -> Column:
    """Return one section per line, including its trailing newlines, numbered from 1."""
    return transform(
        regexp_extract_all(text, lit(r"\n*+[^\n]+\n*|\n+"), 0),
        lambda line, index: struct(index + 1, lit(None), F.length(line)),
    )


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Return ``doc_id``, the fields concatenated as ``text``, and their spans as ``sections``."""
    values = [clean_text(name) for name in fields]
    sections = []
    start = lit(0)
    for name, value in zip(fields, values):
        length = F.length(value).alias("length")
        sections.append(struct(lit(name).alias("name"), start.alias("start"), length))
        start = start + F.length(value) + len(separator)
    return df.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*sections).alias("sections"),
    )


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "majority",
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count the tokens in each section of each document.

    ``sections`` is an array of (name, start, length) in zero-based code points. A null start
    defaults to the end of the previously listed section, and a null or negative length is treated
    as 0. Sections are clipped to the text, and any overlap goes to the section that starts first.

    Returns one row per section: ``doc_id``, ``section``, ``start``, ``end``, ``n_tokens``,
    ``n_crossing`` (its tokens that cross a section boundary) and ``doc_tokens``. Tokens outside all
    sections are counted in an extra row with a null section and span, which is also the only row
    for a document without sections. Null text is treated as empty. Each row is processed
    independently, even if its id is null or duplicated. Empty input gives an empty result. Extra
    columns are ignored, regardless of name, unless ``sections`` references them.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {ATTRIBUTION_RULES}")
    prepare_workers(docs.sparkSession)
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        for chunk, texts in iter_text_chunks(batches):
            rows_by_doc = [
                _count_section_tokens(
                    *encoder.spans(text),
                    _resolve_section_overlaps(doc_sections or [], len(text)),
                    rule,
                )
                for text, doc_sections in zip(texts, chunk["sections"].to_pylist())
            ]
            doc_indices = np.repeat(
                np.arange(len(texts)), [len(doc_rows) for doc_rows in rows_by_doc]
            )
            counts = pa.array(
                [row for doc_rows in rows_by_doc for row in doc_rows], _COUNTS
            )
            yield pa.record_batch(
                [chunk["doc_id"].take(doc_indices), *counts.flatten()],
                ["doc_id", *_COUNTS.names],
            )

    return docs.select(
        col("doc_id").cast("long"),
        clean_text().alias("text"),
        sections.cast(_SECTIONS_SCHEMA).alias("sections"),
    ).mapInArrow(
        count_tokens,
        "doc_id long, section string, start long, end long,"
        " n_tokens long, n_crossing long, doc_tokens long",
    )


def _resolve_section_overlaps(
    sections: list[dict | None], text_length: int
) -> list[tuple[str | None, int, int]]:
    """Return non-overlapping (name, start, end) spans, sorted by start and clipped to the text."""
    raw_spans, end = [], 0
    for section in filter(None, sections):
        start = end if section["start"] is None else section["start"]
        end = start + max(section["length"] or 0, 0)
        raw_spans.append((section["name"], start, end))
    clipped_spans, last_end = [], 0
    for name, start, end in sorted(raw_spans, key=lambda section: section[1]):
        start = min(max(start, last_end), text_length)
        last_end = min(max(end, start), text_length)
        clipped_spans.append((name, start, last_end))
    return clipped_spans


def _count_section_tokens(
    starts: np.ndarray,
    ends: np.ndarray,
    sections: list[tuple[str | None, int, int]],
    rule: str,
) -> list[tuple]:
    """Assign one document's token spans to its sections and return the output rows."""
    section_starts, section_ends = (
        np.array([section[1:] for section in sections], np.int64).reshape(-1, 2).T
    )
    first_section = np.searchsorted(section_ends, starts, "right")
    n_overlaps = np.maximum(
        np.searchsorted(section_starts, ends, "left") - first_section, 0
    )
    token_idx = np.arange(len(starts)).repeat(n_overlaps)
    section_idx = first_section.repeat(n_overlaps) + positions_within_runs(n_overlaps)
    overlap = np.minimum(ends[token_idx], section_ends[section_idx]) - np.maximum(
        starts[token_idx], section_starts[section_idx]
    )
    is_inside = overlap == (ends - starts)[token_idx]

    crossing_pairs = np.flatnonzero(~is_inside & (overlap > 0))
    sort_key = {
        "majority": -overlap[crossing_pairs],
        "first": crossing_pairs,
        "last": -crossing_pairs,
    }[rule]
    crossing_pairs = crossing_pairs[np.lexsort((sort_key, token_idx[crossing_pairs]))]
    assigned_pairs = crossing_pairs[np.diff(token_idx[crossing_pairs], prepend=-1) > 0]

    crossing_counts = np.bincount(section_idx[assigned_pairs], minlength=len(sections))
    token_counts = (
        np.bincount(section_idx[is_inside], minlength=len(sections)) + crossing_counts
    )
    counts = zip(sections, token_counts.tolist(), crossing_counts.tolist())
    rows = [
        (*section, n_tokens, n_crossing, len(starts))
        for section, n_tokens, n_crossing in counts
    ]
    n_unassigned = len(starts) - int(token_counts.sum())
    return (
        rows
        if rows and not n_unassigned
        else [*rows, (None, None, None, n_unassigned, 0, len(starts))]
    )

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from bintally.llm.text import clean_text
from bintally.llm.token_counts import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    concat_fields,
    paragraph_sections,
)
from bintally.llm.tokenizer import Encoder, default_tokenizer_file
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, get_executed_plan
from tests.support import to_multiset, records, create_df

SECTIONED_DOCUMENTS_SCHEMA = "doc_id long, text string, parts array<struct<name: string, start: int, length: int>>"

TOKENIZER = Tokenizer.from_file(default_tokenizer_file())
ENCODER = Encoder(Path(default_tokenizer_file()).read_text("utf-8"))


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.text(max_size=6) | st.sampled_from([" ", "\n", "'s", "<|endoftext|>", "the"])
    )
)
@example(["a" * 5000, " " * 5000, "語" * 400])
@example([" " * 1_100_000, "a"])
def test_ids_and_spans_match_tokenizers_library(parts):
    text = "".join(parts)
    expected = TOKENIZER.encode(text, add_special_tokens=False)
    ids = ENCODER.ids(text)
    spans = ENCODER.spans(text)
    assert (ids.tolist(), list(zip(*spans))) == (expected.ids, expected.offsets)


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_assigns_tokens_to_sections_by_attribution_rule(spark, rule):
    rng = random.Random(0)
    rows = []
    expected = Counter()
    for doc_id in range(60):
        text = " ".join(
            rng.choices(["international", "a", "naïve", "😀", "\n\n"], k=12)
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=12))
        spans = [span for span in zip(boundaries, boundaries[1:]) if rng.random() < 0.7]
        rows.append(
            (doc_id, text, [(str(i), a, b - a) for i, (a, b) in enumerate(spans)])
        )
        for start, end in TOKENIZER.encode(text, add_special_tokens=False).offsets:
            overlaps = {
                i: min(end, b) - max(start, a) for i, (a, b) in enumerate(spans)
            }
            candidates = [i for i in overlaps if overlaps[i] > 0]
            rank_key = {
                "majority": overlaps.get,
                "first": lambda i: -i,
                "last": lambda i: i,
            }[rule]
            expected[
                doc_id, str(max(candidates, key=rank_key)) if candidates else None
            ] += 1
    result_rows = records(
        attribute_tokens(
            create_df(spark, SECTIONED_DOCUMENTS_SCHEMA, rows), col("parts"), rule
        )
    )
    assert (
        +Counter({(r["doc_id"], r["section"]): r["n_tokens"] for r in result_rows})
        == expected
    )
    assert any(row["n_crossing"] for row in result_rows)


def test_attributes_tokens_across_concatenated_fields(spark):
    df = create_df(
        spark, "doc_id long, a string, b string, c string", [(1, "inter", "national")]
    )
    counts_df = attribute_tokens(
        concat_fields(df, ["a", "b", "c"], ""), col("sections")
    )
    assert to_multiset(counts_df.drop("doc_id")) == to_multiset(
        [("a", 0, 5, 0, 0, 1), ("b", 5, 13, 1, 1, 1), ("c", 13, 13, 0, 0, 1)]
    )


def test_clips_unordered_overlapping_and_out_of_bounds_sections(spark):
    sections = [
        ("late", 7, 99),
        None,
        ("early", -3, 6),
        ("next", None, 5),
        ("void", 2, None),
    ]
    df = create_df(
        spark,
        SECTIONED_DOCUMENTS_SCHEMA,
        [(1, "one two three", sections), (2, "one two", None)],
    )
    counts_df = attribute_tokens(df, col("parts")).select(
        "section", "start", "end", "n_tokens"
    )
    assert to_multiset(counts_df) == to_multiset(
        [("early", 0, 3, 1), ("void", 3, 3, 0), ("next", 3, 8, 1), ("late", 8, 13, 1)]
        + [(None, None, None, 2)]
    )


def test_uses_offsets_reported_by_normalising_tokenizer(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    docs = documents(spark, [(1, "\nOne   TWO\n\nthree\n")])
    counts_df = attribute_tokens(
        docs, paragraph_sections(clean_text()), tokenizer_file=path
    )
    assert to_multiset(counts_df.select("section", "end", "n_tokens")) == to_multiset(
        [("1", 12, 2), ("2", 18, 1)]
    )


def test_handles_edge_cases_and_empty_input(spark):
    counts_df = attribute_tokens(
        documents(spark, EDGE_CASE_DOCUMENTS), paragraph_sections(clean_text())
    )
    expected_totals = [
        (row[0], len(TOKENIZER.encode(row[1] or "").ids)) for row in EDGE_CASE_DOCUMENTS
    ]
    first_sections_df = counts_df.filter("section is null or section = '1'")
    assert to_multiset(first_sections_df.select("doc_id", "doc_tokens")) == to_multiset(
        expected_totals
    )
    assert sum(row["n_tokens"] for row in records(counts_df)) == sum(
        total for _, total in expected_totals
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    assert attribute_tokens(
        documents(spark, []), paragraph_sections(clean_text())
    ).isEmpty()

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from bintally.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    compute_quality_signals,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    sample_words,
    split_words,
)
from tests.support import to_multiset, records

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_prose(rng: random.Random, num_sentences: int = 15) -> str:
    template = "The {} {} of {} {} is {} in {} {}."
    return " ".join(
        template.format(*sample_words(rng, 7)) for _ in range(num_sentences)
    )


def test_signals_match_reference(spark):
    rng, fragments = random.Random(0), [*"ab   \n\t\u2003", "é😀", "#|", "\r\n"]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
    rows += [(200, "a a a a"), (201, "x y z " * 20_000), *EDGE_CASE_DOCUMENTS]
    signals_df = compute_quality_signals(documents(spark, rows)).select(
        "doc_id", *SIGNALS
    )
    assert to_multiset(signals_df) == to_multiset(
        (row[0], *reference_signals(row[1])) for row in rows
    )


def test_signals_use_no_python_udf_or_shuffle(spark):
    docs = spark.range(5).selectExpr("id as doc_id", "string(id) as text")
    assert not re.search(
        "Python|Arrow|Exchange", get_executed_plan(compute_quality_signals(docs))
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng, pattern_counts = random.Random(0), Counter()
    acc_good = (0.95, 0.9, 0.7, 0.99, 0.6)
    acc_bad = (0.9, 0.6, 0.8, 0.5, 0.55)
    for _ in range(40_000):
        true_label, accuracies = (
            (GOOD, acc_good) if rng.random() < 0.7 else (BAD, acc_bad)
        )
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[
            tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)
        ] += 1
    model = LabelModel.fit(pattern_counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good + model.on_bad == pytest.approx(acc_good + acc_bad, abs=0.03)


def test_rejects_low_quality_documents_but_tolerates_one_unreliable_vote(spark):
    rng = random.Random(0)
    generators = {
        "clean": lambda: generate_prose(rng),
        "brief": lambda: generate_prose(rng, 1),
        "shouted": lambda: generate_prose(rng, 2).upper().replace(" ", "!! ") * 8,
        "symbols": lambda: generate_prose(rng).replace(" ", "### "),
        "list": lambda: " | ".join(sample_words(rng, 90)),
    }
    doc_kinds = ["clean"] * 150 + [*generators] * 12
    rows = [(doc_id, generators[kind]()) for doc_id, kind in enumerate(doc_kinds)]
    scored_df, _ = score_quality(documents(spark, rows))
    outcomes = {
        (doc_kinds[r["doc_id"]], BAD in r["votes"], r["is_good"])
        for r in records(scored_df)
    }
    expected_rejected = {(kind, True, False) for kind in ("shouted", "symbols", "list")}
    assert outcomes == {
        ("clean", False, True),
        ("brief", True, True),
        *expected_rejected,
    }


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(0)
    scored_df, _ = score_quality(
        documents(spark, [(n, generate_prose(rng, 5 + n)) for n in range(30)])
    )
    assert all(row["is_good"] for row in records(scored_df))


def test_handles_edge_cases_and_empty_input(spark):
    scored_rows = records(score_quality(documents(spark, EDGE_CASE_DOCUMENTS))[0])
    assert to_multiset([row["doc_id"]] for row in scored_rows) == to_multiset(
        row[:1] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row["quality"] <= 1 for row in scored_rows)
    assert {row["doc_id"] for row in scored_rows if row["quality"] == 0} == {
        9001,
        9002,
        9003,
    }
    assert score_quality(documents(spark, []))[0].isEmpty()

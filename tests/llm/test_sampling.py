from __future__ import annotations

import random

import pytest

from bintally.llm import tables
from bintally.llm.language import fit_language_model
from bintally.llm.sampling import draw_sample
from tests.llm.corpus import documents, generate_text, get_executed_plan
from tests.support import to_multiset, create_df


def test_sample_respects_budget_and_is_independent_of_partitioning(
    spark, like_a_cluster
):
    rows = [(f"text {i} " * 20, "common") for i in range(500)]
    rows += [("copy", "rare")] * 300 + [("x" * 9000, "rare"), ("other", "rare")]
    examples_df = create_df(spark, "text string, label string", rows)
    sample = draw_sample(examples_df, 20_000, seed=0)
    texts = sample.examples["text"].to_pylist()
    assert 3000 < sum(map(len, texts)) <= 20_000
    assert texts.count("copy") == texts.count("other") == 1
    assert sample.population == {"common": 500, "rare": 3}
    assert (
        draw_sample(examples_df.repartition(5), 20_000, seed=0).examples
        == sample.examples
    )


def test_learns_and_retains_language_with_only_very_long_texts(spark):
    rng = random.Random(0)
    doc_specs = [("aa", 40), ("bb", 40)] * 30 + [("cc", 20_000)] * 3
    rows = [
        (n, generate_text(rng, size, lang), lang)
        for n, (lang, size) in enumerate(doc_specs)
    ]
    docs = documents(spark, rows)
    model = fit_language_model(docs, max_training_chars=60_000)
    assert to_multiset(model.identify(docs).drop("score")) == to_multiset(
        (n, lang) for n, _, lang in rows
    )
    assert model.recognised(docs).count() == len(rows)
    with pytest.raises(ValueError, match="too few for 3 labels"):
        fit_language_model(docs, max_training_chars=1000)


def test_only_small_tables_are_broadcast_or_collected(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 10)
    for row_count, is_broadcast in ((10, True), (11, False)):
        joined_df = spark.range(100).join(
            tables.broadcast_if_small(spark.range(row_count)), "id"
        )
        assert ("Broadcast" in get_executed_plan(joined_df), joined_df.count()) == (
            is_broadcast,
            row_count,
        )
    with pytest.raises(ValueError, match="more than 10 things"):
        tables.collect_bounded(spark.range(11), 10, "things")

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from bintally.llm import tables
from bintally.llm.convnet import ConvNet, ConvNetConfig
from bintally.llm.toxicity import calibrate_thresholds, fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    VOCABULARY,
    documents,
    generate_text,
    get_executed_plan,
)
from tests.support import to_multiset, records, create_df

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_labelled_rows(seed: int, count: int) -> list[tuple]:
    """Generate document rows in which every fourth document contains synthetic insults."""
    rng = random.Random(seed)
    languages = [*VOCABULARY] * count
    return [
        (n, generate_text(rng, 80, languages[n], 3 * (n % 4 == 0)), languages[n])
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (9001, 1),
    ]
    docs = documents(spark, generate_labelled_rows(0, 400) + EDGE_CASE_DOCUMENTS)
    return fit_toxicity_model(docs, create_df(spark, LABELS_SCHEMA, labels))


def test_classifies_unseen_documents(spark, model):
    docs = documents(spark, generate_labelled_rows(1, 120))
    assert all(
        row["rejected"] == (row["doc_id"] % 4 == 0)
        for row in records(model.judge(docs))
    )
    assert to_multiset(model.clean(docs)) == to_multiset(docs.filter("doc_id % 4 > 0"))


def test_detects_insults_at_end_of_very_long_text(spark, model):
    text = generate_text(random.Random(2), 60_000)
    docs = documents(spark, [(1, text), (2, text + " GROBNIK, snarlo!grobnik.")])
    assert to_multiset(model.judge(docs).select("doc_id", "rejected")) == to_multiset(
        [(1, False), (2, True)]
    )


def test_scoring_uses_single_udf_and_no_shuffle(spark, model):
    plan = get_executed_plan(model.judge(documents(spark, EDGE_CASE_DOCUMENTS)))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_reuses_stored_scores_for_training_corpus(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    rows = generate_labelled_rows(0, 400)
    duplicate_id_rows = [
        (doc_id, *row[1:]) for doc_id in (None, 7000) for row in rows[:2]
    ]
    docs = documents(
        spark, rows + duplicate_id_rows + EDGE_CASE_DOCUMENTS[:4]
    ).selectExpr("*", "1 AS content")
    model = fit_toxicity_model(
        docs,
        create_df(spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)]),
    )
    assert to_multiset(model.judge()) == to_multiset(model.judge(docs))
    assert to_multiset(model.clean()) == to_multiset(model.clean(docs))
    assert model.clean().filter("doc_id IS NULL OR doc_id = 7000").count() == 2
    assert "Python" not in get_executed_plan(model.judge())
    assert ("ArrowEvalPython" in get_executed_plan(model.clean())) == (
        broadcast_rows == 0
    )


def test_handles_edge_cases_and_empty_input(spark, model):
    scored_rows = records(model.judge(documents(spark, EDGE_CASE_DOCUMENTS)))
    assert to_multiset([row["doc_id"]] for row in scored_rows) == to_multiset(
        row[:1] for row in EDGE_CASE_DOCUMENTS
    )
    assert not any(row["rejected"] for row in scored_rows)
    assert {row["doc_id"] for row in scored_rows if row["score"] == 0} == {
        9001,
        9002,
        9003,
        9004,
    }
    assert model.judge(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(n, 0) for n in range(20)]], ids=["none", "one class"]
)
def test_rejects_nothing_without_examples_of_both_classes(spark, labels):
    docs = documents(spark, generate_labelled_rows(0, 20))
    assert (
        fit_toxicity_model(docs, create_df(spark, LABELS_SCHEMA, labels))
        .clean(docs)
        .count()
        == 20
    )


def test_calibrates_thresholds_per_language(spark):
    rows = [
        ("shy", 0.12, 1),
        ("shy", 0.02, 0),
        ("loud", 0.9, 1),
        ("loud", 0.62, 0),
    ] * 20
    rows += [("fine", 0.9, 1), ("fine", 0.1, 0), (None, 0.9, 0)] * 20 + [
        ("few", 0.62, 0)
    ]
    scored_df = create_df(spark, "lang string, score double, label int", rows)
    assert calibrate_thresholds(scored_df, 0.3) == {"shy": 0.1, "loud": 0.65}


def test_gradients_match_finite_differences():
    config = ConvNetConfig(buckets=64, dimensions=3, filters=2)
    network, (bucket_ids,) = ConvNet(config), config.word_rows(
        ["one two three four five six"]
    )
    network.embeddings[:] = np.random.default_rng(1).normal(
        size=network.embeddings.shape
    )
    dense_grads, positions, word_grads = network.gradients(bucket_ids, 1)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, bucket_ids[:, positions], word_grads / len(bucket_ids))
    dense_params = (network.kernels, network.biases, network.output, network.intercept)
    for weights, grad in zip(
        (*dense_params, network.embeddings), (*dense_grads, embedding_grads)
    ):
        for index in zip(*np.nonzero(np.atleast_1d(grad))):
            losses = []
            for step in (1e-3, -2e-3, 1e-3):
                weights[index] += step
                losses.append(-math.log(network.forward(bucket_ids).probability))
            numerical_grad = (losses[0] - losses[1]) / 2e-3
            assert numerical_grad == pytest.approx(np.atleast_1d(grad)[index], abs=2e-3)


def test_wide_filter_learns_toxic_phrase_of_individually_benign_words():
    def generate_examples(seed: int, count: int) -> tuple[list[str], np.ndarray]:
        rng = random.Random(seed)
        labels = np.arange(count) % 2
        templates = ["{} mud {} brain {}", "{} mud brain {} {}"]
        fillers = [[generate_text(rng, 3) for _ in range(3)] for _ in labels]
        return [
            templates[label].format(*filler) for label, filler in zip(labels, fillers)
        ], labels

    network, (texts, labels) = ConvNet(ConvNetConfig()), generate_examples(0, 1500)
    network.fit(network.settings.word_rows(texts), labels)
    texts, labels = generate_examples(1, 200)
    assert ((network.probabilities(texts) >= 0.5) == labels).mean() >= 0.95


def test_calibrates_thresholds_on_all_texts_not_used_for_training(spark, monkeypatch):
    calibration_rows = []
    monkeypatch.setattr(
        "bintally.llm.toxicity.calibrate_thresholds",
        lambda df, _: calibration_rows.extend(records(df)),
    )
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)]
    )
    fit_toxicity_model(
        documents(spark, generate_labelled_rows(0, 400)),
        labels_df,
        max_training_chars=60_000,
    )
    assert 280 < len(calibration_rows) < 400
    toxic_weight = sum(row["weight"] for row in calibration_rows if row["label"])
    assert toxic_weight / sum(
        row["weight"] for row in calibration_rows
    ) == pytest.approx(1 / 4)


def test_calibration_applies_sample_weights_to_errors(spark):
    rows = [("aa", 0.62, 0, 0.125)] * 160 + [("aa", 0.62, 1, 1.0)] * 20
    scored_df = create_df(
        spark, "lang string, score double, label int, weight double", rows
    )
    assert calibrate_thresholds(scored_df, 0.3) == {}
    assert calibrate_thresholds(scored_df.drop("weight"), 0.3) == {"aa": 0.65}

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from bintally.llm import tables
from bintally.llm.ftrl import FtrlConfig, SoftmaxLearner
from bintally.llm.language import fit_language_model, compute_idf, count_ngrams
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    VOCABULARY,
    documents,
    generate_text,
    get_executed_plan,
)
from tests.support import to_multiset, records

DOC_IDS_WITHOUT_LETTERS = {9001, 9002, 9003, 9004}


def rows_of(seed: int, num_rows: int, num_words: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = [*VOCABULARY] * num_rows
    return [
        (n, generate_text(rng, num_words, languages[n]), languages[n])
        for n in range(num_rows)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, rows_of(0, 150, 40) + EDGE_CASE_DOCUMENTS)
    )


def test_identifies_unseen_short_texts_without_using_labels(spark, model):
    rows = rows_of(1, 90, 3)
    predictions_df = model.identify(
        documents(spark, [(n, text, "zz") for n, text, _ in rows])
    )
    assert to_multiset(predictions_df.drop("score")) == to_multiset(
        (n, lang) for n, _, lang in rows
    )


def test_prediction_uses_full_text_rather_than_prefix(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 300, 'aa')} {generate_text(rng, 50_000, 'cc')}"
    assert model.identify(documents(spark, [(1, text)])).first().lang_pred == "cc"


def test_filter_keeps_requested_languages_with_one_udf_call_and_no_shuffle(
    spark, model
):
    docs = documents(spark, rows_of(3, 30, 20) + EDGE_CASE_DOCUMENTS[:4])
    filtered_df = model.recognised(docs, languages=["aa", "cc"])
    assert to_multiset(filtered_df) == to_multiset(
        docs.filter("lang in ('aa', 'cc') and doc_id < 9000")
    )
    assert get_executed_plan(filtered_df).count(
        "apply("
    ) == 1 and "Exchange" not in get_executed_plan(filtered_df)


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_identifies_training_corpus_from_stored_logits(
    model, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    docs, languages = model.corpus.docs, ["aa", "cc"]
    assert to_multiset(model.identify()) == to_multiset(model.identify(docs))
    assert to_multiset(model.recognised(languages=languages)) == to_multiset(
        model.recognised(docs, languages=languages)
    )
    assert "text#" not in get_executed_plan(model.identify())


def test_held_out_rows_are_scored_but_excluded_from_training(spark):
    rows = [
        (n, text, "zz" if n % 4 == 0 else lang) for n, text, lang in rows_of(7, 120, 5)
    ]
    docs = documents(spark, rows)
    held_out = docs.doc_id % 4 == 0
    expected_df = fit_language_model(docs.filter(~held_out)).identify(docs)
    assert to_multiset(
        fit_language_model(docs, held_out=held_out).identify()
    ) == to_multiset(expected_df)


def test_handles_edge_cases_and_empty_input(spark, model):
    predictions = records(model.identify(documents(spark, EDGE_CASE_DOCUMENTS)))
    assert to_multiset([row["doc_id"]] for row in predictions) == to_multiset(
        row[:1] for row in EDGE_CASE_DOCUMENTS
    )
    assert {
        row["doc_id"] for row in predictions if row["lang_pred"] == "und"
    } == DOC_IDS_WITHOUT_LETTERS
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert model.identify(documents(spark, [])).isEmpty()


def test_model_fitted_on_empty_corpus_rejects_only_texts_without_letters(spark):
    empty_model = fit_language_model(documents(spark, []))
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    assert set(to_multiset(empty_model.identify(docs).drop("doc_id"))) == {("und", 0.0)}
    assert empty_model.recognised(docs).count() == len(EDGE_CASE_DOCUMENTS) - len(
        DOC_IDS_WITHOUT_LETTERS
    )


def test_learns_each_language_from_a_single_example(spark):
    rows = [(n, chr(0x4E00 + n) * 30, f"l{n}") for n in range(40)]
    docs = documents(spark, rows)
    assert to_multiset(
        fit_language_model(docs).identify(docs).drop("score")
    ) == to_multiset(row[::2] for row in rows)


def test_temperature_scaling_calibrates_confidence_on_noisy_labels(spark):
    rng = random.Random(4)
    noisy_rows = [
        (n, text, lang if rng.random() < 0.7 else rng.choice([*VOCABULARY]))
        for n, text, lang in rows_of(4, 4000, 8)
    ]
    model = fit_language_model(documents(spark, noisy_rows[:3000]))
    predictions = records(model.identify(documents(spark, noisy_rows[3000:])))
    accuracy = np.mean(
        [row["lang_pred"] == noisy_rows[row["doc_id"]][2] for row in predictions]
    )
    assert model.temperature != 1
    assert np.mean([row["score"] for row in predictions]) == pytest.approx(
        accuracy, abs=0.05
    )


def test_ngrams_are_counted_within_each_text():
    texts = ["Aab,  ab!", "", "ÉÉ-é"]
    normalized_texts = [" aab ab ", " ", " éé é "]
    for (_, counts), text in zip(count_ngrams(texts), normalized_texts):
        expected = Counter(
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        )
        assert sorted(counts) == sorted(expected.values())


def test_document_frequencies_cover_all_partitions(spark):
    rows = rows_of(5, 60, 5)
    idf = compute_idf(documents(spark, rows).repartition(7))
    doc_freqs = Counter(
        f for features, _ in count_ngrams([row[1] for row in rows]) for f in features
    )
    assert idf[list(doc_freqs)] == pytest.approx(
        1 + np.log(61 / (1 + np.array([*doc_freqs.values()])))
    )


def test_l1_penalty_zeroes_weights_of_uninformative_features():
    rng = random.Random(0)
    learner = SoftmaxLearner(200, 2, FtrlConfig(l1=2.0))
    for label in [0, 1] * 300:
        learner.learn(
            np.array([label, rng.randrange(2, 200)]), np.ones(2, np.float32), label
        )
    features, weights = learner.sparse_weights()
    assert features.tolist() == weights.argmax(axis=1).tolist() == [0, 1]


def test_temperature_is_calibrated_on_all_texts_not_used_for_training(
    spark, monkeypatch
):
    calibration_rows = []
    monkeypatch.setattr(
        "bintally.llm.language._temperature",
        lambda df, _: calibration_rows.extend(records(df)),
    )
    fit_language_model(documents(spark, rows_of(6, 600, 20)), max_training_chars=20_000)
    assert 500 < len(calibration_rows) < 600

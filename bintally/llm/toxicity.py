"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The network is trained on a size-limited sample of the labelled texts. Thresholds are calibrated on
the held-out remainder, which is at least an eighth of them. Scoring takes one scan and no shuffle,
and the stored scores are reused for both calibration and classification. A score depends only on
the text; the language only selects the threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    create_map,
    least,
    lit,
    struct,
    when,
)

from bintally.llm.convnet import ConvNet, ConvNetConfig
from bintally.llm.sampling import Sample, draw_sample
from bintally.llm.stored_scores import StoredScores
from bintally.llm.tables import collect_bounded, aggregate_by_key
from bintally.llm.text import has_letter, clean_text
from bintally.llm.workers import apply_text_udf, iter_text_chunks, prepare_workers

MAX_THRESHOLDS = 10_000

_CANDIDATE_THRESHOLDS = tuple(step / 20 for step in range(1, 20))
# Penalty, in weighted errors, per unit of distance between a language's threshold and the default.
_THRESHOLD_PRIOR_STRENGTH = 5.0
_WEIGHT_SCALE = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with per-language overrides of the default threshold.

    If the training data lacks either class, ``network`` is None and every text scores 0. When
    called without ``docs``, ``judge`` and ``clean`` use the documents the model was fitted on,
    whose scores are stored in ``corpus``.
    """

    network: Broadcast | None
    default_threshold: float
    thresholds: dict[str, float]
    corpus: StoredScores | None = None

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic, or 0 if it contains no letters."""
        if (network := self.network) is None:
            return lit(0.0)
        return apply_text_udf(
            lambda texts: pa.array(network.value.probabilities(texts)), text, "double"
        )

    def threshold(self, language: Column) -> Column:
        """Return the minimum score for rejection. Null or unknown languages use the default."""
        if not self.thresholds:
            return lit(self.default_threshold)
        threshold_map = create_map(
            *(lit(part) for entry in self.thresholds.items() for part in entry)
        )
        return coalesce(
            threshold_map[language.cast("string")], lit(self.default_threshold)
        )

    def judge(self, docs: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``score``, the language's ``threshold`` and ``rejected`` per row."""
        if docs is None:
            scored = self.corpus.rows
        else:
            scored = docs.select(
                "doc_id", "lang", self.score(clean_text()).alias("score")
            )
        with_threshold = scored.select(
            "doc_id", "score", self.threshold(col("lang")).alias("threshold")
        )
        return with_threshold.withColumn("rejected", col("score") >= col("threshold"))

    def clean(self, docs: DataFrame | None = None) -> DataFrame:
        """Filter out rejected rows, preserving all columns."""
        threshold = self.threshold(col("lang"))
        if docs is not None:
            return docs.filter(self.score(clean_text()) < threshold)
        return self.corpus.without(
            self.corpus.rows.filter(col("score") >= threshold), self.clean
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    default_threshold: float = 0.3,
    max_training_chars: int = 16_000_000,
    settings: ConvNetConfig = ConvNetConfig(),
) -> ToxicityModel:
    """Fit on documents (``doc_id``, ``text``, ``lang``) and labels (``doc_id``, ``toxic``).

    Args:
        default_threshold: The threshold used unless calibration finds a better one for a language.
            It is also the cost of a false positive; a false negative costs one minus this value.
        max_training_chars: The maximum size of the training sample, split evenly between the
            classes. Scores are corrected for the true class proportions.

    Labels with a null id or value are ignored, and an id is toxic if any of its labels is. The
    model classifies each row independently, even if its id is null or duplicated. Empty input gives
    a model that rejects nothing. Extra columns are ignored, regardless of name.
    """
    prepare_workers(docs.sparkSession)
    is_toxic = F.max(col("toxic").cast("boolean")).cast("int")
    doc_labels = aggregate_by_key(
        labels.select("doc_id", "toxic").dropna(), ["doc_id"], label=is_toxic
    )
    cleaned_docs = docs.select(
        "doc_id", clean_text().alias("text"), col("lang").cast("string")
    )
    texts = cleaned_docs.filter(has_letter(col("text")))

    sample = draw_sample(texts, max_training_chars, settings.seed, doc_labels)
    if len(sample.examples["label"].unique()) < 2:
        zero_scores = StoredScores.of(docs, lang=col("lang"), score=lit(0.0))
        return ToxicityModel(None, default_threshold, {}, zero_scores)
    network = docs.sparkSession.sparkContext.broadcast(_fit_network(sample, settings))
    model = ToxicityModel(network, default_threshold, {})
    corpus = StoredScores.of(
        docs,
        lang=col("lang").cast("string"),
        lot=when(has_letter(clean_text()), sample.lot(clean_text())),
        score=model.score(clean_text()),
    )
    holdout = sample.rest(corpus.rows.dropna(subset="lot")).join(doc_labels, "doc_id")
    weighted_holdout = holdout.withColumn("weight", sample.weight(col("label")))
    thresholds = calibrate_thresholds(weighted_holdout, default_threshold)
    return replace(model, thresholds=thresholds, corpus=corpus)


def calibrate_thresholds(scored: DataFrame, default: float) -> dict[str, float]:
    """Find the minimum-cost threshold per ``lang`` from rows with a ``score`` and a 0/1 ``label``.

    Deviation from the default is penalised, so languages with few labels stay close to it. Ties go
    to the lowest threshold. Languages that keep the default are omitted. Errors are weighted by the
    ``weight`` column, if present.
    """
    weight = col("weight") if "weight" in scored.columns else lit(1)

    def weighted_count(condition: Column) -> Column:
        # Integer sums are order-independent, so floating-point error cannot break cost ties.
        scaled_weight = ceil(weight * _WEIGHT_SCALE)
        return F.sum(when(condition, scaled_weight).otherwise(0)) / _WEIGHT_SCALE

    def compute_cost(threshold: float) -> Column:
        is_rejected = col("score") >= threshold
        is_toxic = col("label") == 1
        false_positives = weighted_count(is_rejected & ~is_toxic)
        false_negatives = weighted_count(~is_rejected & is_toxic)
        error_cost = default * false_positives + (1 - default) * false_negatives
        total_cost = error_cost + _THRESHOLD_PRIOR_STRENGTH * abs(threshold - default)
        return struct(total_cost.alias("cost"), lit(threshold).alias("threshold"))

    best_threshold = least(*map(compute_cost, {default, *_CANDIDATE_THRESHOLDS}))[
        "threshold"
    ]
    lang_thresholds = (
        scored.dropna(subset="lang")
        .groupBy("lang")
        .agg(best_threshold.alias("threshold"))
    )
    overrides = lang_thresholds.filter(col("threshold") != default)
    return dict(
        collect_bounded(
            overrides, MAX_THRESHOLDS, "languages with a threshold of their own"
        )
    )


def _fit_network(sample: Sample, settings: ConvNetConfig) -> ConvNet:
    batches = sample.examples.to_batches()
    features = [
        text_features
        for _, texts in iter_text_chunks(batches)
        for text_features in settings.word_rows(texts)
    ]
    labels = sample.examples["label"].to_numpy()
    network = ConvNet(settings)
    network.fit(features, labels)
    n_clean, n_toxic = np.bincount(labels)
    network.intercept += math.log(
        sample.population[1] / sample.population[0] * n_clean / n_toxic
    )
    return network

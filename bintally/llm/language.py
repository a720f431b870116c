"""Language identification by logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are trained on a bounded
sample with follow-the-regularised-leader (FTRL), and the temperature is calibrated on the remaining
texts, at least an eighth of the total. Prediction is a single scan with no shuffle and depends only
on the text. The logits are stored and reused for both calibration and identification.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull, lit, struct, when

from bintally.llm.arrays import SEGMENT_CHARS, letter_words, split_segments
from bintally.llm.ftrl import FtrlConfig, SoftmaxLearner, log_softmax
from bintally.llm.sampling import draw_sample
from bintally.llm.stored_scores import StoredScores
from bintally.llm.text import has_letter, clean_text
from bintally.llm.workers import apply_text_udf, iter_text_chunks, prepare_workers

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
_EXCERPT_CHARS = (12, 120)
_TEMPERATURES = np.geomspace(1 / 8, 8, 49)
_PREDICTION_SCHEMA = "lang_pred string, score double"


def count_ngrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hashed n-grams of 1 to 3 characters and their counts.

    Letters are lowercased, and everything between two words is collapsed to one space. Very long
    texts are split into segments whose counts are summed.
    """
    if max(map(len, texts)) <= SEGMENT_CHARS:
        yield from _count_ngrams_batch(texts)
        return
    for text in texts:
        total = np.zeros(_NUM_FEATURES, np.int64)
        for segment in split_segments(text):
            features, counts = next(_count_ngrams_batch([segment]))
            total[features] += counts
        yield np.flatnonzero(total), total[total > 0]


def _count_ngrams_batch(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    codes, in_word, bounds = letter_words(texts)
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[bounds[:-1]] = True
    symbols = np.where(in_word, codes, np.uint32(ord(" ")))[keep_mask]
    key_type = np.promote_types(
        np.min_scalar_type(len(texts) << _FEATURE_BITS), np.uint32
    )
    key_offsets = (np.arange(len(texts) + 1) << _FEATURE_BITS).astype(key_type)
    text_prefixes = np.repeat(key_offsets[:-1], np.diff(bounds))[keep_mask]

    keys = []
    hashes = np.zeros(len(symbols) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ symbols[offset:]) * _HASH_FACTOR
        key = text_prefixes[offset:] | hashes >> np.uint32(32 - _FEATURE_BITS)
        keys.append(key[text_prefixes[offset:] == text_prefixes[: len(key)]])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    features = (unique_keys % _NUM_FEATURES).astype(np.intp)
    for start, end in pairwise(np.searchsorted(unique_keys, key_offsets)):
        yield features[start:end], counts[start:end]


def tf_idf(
    texts: Sequence[str], idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's feature indices and values: (1 + log count) * IDF, L2-normalised."""
    for features, counts in count_ngrams(texts):
        values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        yield features, values / np.linalg.norm(values)


@dataclass(frozen=True)
class Classifier:
    """Fitted model parameters. ``rows`` maps a feature to its ``weights`` row; row 0 is all zeros."""

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        vectors = tf_idf(texts, self.idf)
        logits = [
            values @ self.weights.take(self.rows[features], axis=0)
            for features, values in vectors
        ]
        return np.array(logits, np.float64)

    def unpacked(self, logits: pa.Array) -> np.ndarray:
        return logits.flatten().to_numpy().reshape(len(logits), len(self.languages))

    def likeliest(self, logits: np.ndarray) -> pa.Array:
        probs = np.exp(log_softmax(logits))
        top_languages = pa.array(self.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [top_languages, probs.max(axis=1)], ["lang_pred", "score"]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A classifier and its temperature. The classifier is None if there was no training data.

    When called without documents, ``identify`` and ``recognised`` use the documents the model was
    fitted on, whose logits are stored in ``corpus``.
    """

    classifier: Broadcast | None
    temperature: float = 1.0
    corpus: StoredScores | None = None

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely language (``lang_pred``) and its probability (``score``).

        Ties are broken alphabetically. Texts with no letters, and all texts if the model is
        untrained, get ``und`` with a score of 0.
        """
        classifier = self.classifier
        temperature = self.temperature
        if classifier is None:
            return _undetermined_prediction()

        def predict_batch(texts: list[str]) -> pa.Array:
            return classifier.value.likeliest(
                classifier.value.logits(texts) / temperature
            )

        prediction = apply_text_udf(predict_batch, text, _PREDICTION_SCHEMA)
        return when(has_letter(text), prediction).otherwise(_undetermined_prediction())

    def identify(self, docs: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row."""
        if docs is None:
            predictions_df = self.corpus.rows.withColumn(
                "found", self._stored_prediction()
            )
        else:
            predictions_df = docs.select(
                "doc_id", self.predict(clean_text()).alias("found")
            )
        return predictions_df.select("doc_id", "found.*")

    def recognised(
        self,
        docs: DataFrame | None = None,
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` with a score of at least ``min_score``.

        All columns are preserved, and any language is accepted by default. An untrained model only
        drops texts with no letters.
        """
        if self.classifier is None:
            return (self.corpus.docs if docs is None else docs).filter(
                has_letter(clean_text())
            )
        allowed_languages = (
            self.classifier.value.languages if languages is None else languages
        )

        def is_accepted(prediction: Column) -> Column:
            return prediction["lang_pred"].isin(*allowed_languages) & (
                prediction["score"] >= min_score
            )

        def predict_and_filter(df: DataFrame) -> DataFrame:
            return df.filter(is_accepted(self.predict(clean_text())))

        if docs is not None:
            return predict_and_filter(docs)
        rejected_df = self.corpus.rows.filter(~is_accepted(self._stored_prediction()))
        return self.corpus.without(rejected_df, predict_and_filter)

    def _stored_prediction(self) -> Column:
        classifier = self.classifier
        temperature = self.temperature
        if classifier is None:
            return _undetermined_prediction()

        def predict_from_logits(logits: pa.Array) -> pa.Array:
            return classifier.value.likeliest(
                classifier.value.unpacked(logits) / temperature
            )

        prediction = arrow_udf(predict_from_logits, _PREDICTION_SCHEMA)("logits")
        return when(isnotnull("lot"), prediction).otherwise(_undetermined_prediction())


def _undetermined_prediction() -> Column:
    return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))


def fit_language_model(
    docs: DataFrame,
    *,
    held_out: Column | None = None,
    max_training_chars: int = 8_000_000,
    epochs: int = 2,
    config: FtrlConfig = FtrlConfig(),
    seed: int = 0,
) -> LanguageModel:
    """Fit a language model on a DataFrame with ``doc_id``, ``text`` and ``lang`` columns.

    Rows with no language, with no letters, or matching ``held_out`` are excluded from training.
    ``max_training_chars`` limits the sample used to fit the weights and is split equally across
    languages; every language is included, however long its texts are. Rows are scored
    independently, even with null or duplicate ids. Empty input gives an untrained model, and all
    other columns are ignored, regardless of name.
    """
    prepare_workers(docs.sparkSession)
    label = col("lang").cast("string")
    if held_out is not None:
        label = when(held_out, None).otherwise(label)
    labelled_df = docs.select(clean_text().alias("text"), label.alias("label"))
    examples_df = labelled_df.filter(
        (col("label") != UNDETERMINED) & has_letter(col("text"))
    )
    sample = draw_sample(examples_df, max_training_chars, seed)
    if not len(sample.examples):
        return LanguageModel(None, corpus=StoredScores.of(docs))
    idf = compute_idf(examples_df)
    fitted = _fit_classifier(sample.examples, idf, epochs, config, seed)
    classifier = docs.sparkSession.sparkContext.broadcast(fitted)

    def compute_logits(texts: list[str]) -> pa.Array:
        return pa.array(list(classifier.value.logits(texts)))

    corpus = StoredScores.of(
        docs,
        label=label,
        lot=when(has_letter(clean_text()), sample.lot(clean_text())),
        logits=apply_text_udf(compute_logits, clean_text(), "array<double>"),
    )
    calibration_df = sample.rest(corpus.rows.dropna(subset="lot"))
    weighted_df = calibration_df.withColumn("weight", sample.weight(col("label")))
    return LanguageModel(classifier, _temperature(weighted_df, classifier), corpus)


def compute_idf(df: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed IDF over all texts. Each task emits one count per feature."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra entry after the last feature holds the total number of texts.
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for _, texts in iter_text_chunks(batches):
            doc_freqs[_NUM_FEATURES] += len(texts)
            for features, _ in count_ngrams(texts):
                doc_freqs[features] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    counts_df = df.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = counts_df.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[_NUM_FEATURES]) / (1 + doc_freqs[:_NUM_FEATURES]))
    ).astype(np.float32)


def _fit_classifier(
    sample: pa.Table, idf: np.ndarray, epochs: int, config: FtrlConfig, seed: int
) -> Classifier:
    """Train on each full text plus a short excerpt of it, since short texts are harder to classify."""
    languages = tuple(sorted(sample["label"].unique().to_pylist()))
    learner = SoftmaxLearner(_NUM_FEATURES, len(languages), config)
    rng = np.random.default_rng(seed)

    def sample_excerpt(text: str) -> str:
        length = rng.integers(*_EXCERPT_CHARS)
        start = text.rfind(" ", 0, rng.integers(max(len(text) - length, 1))) + 1
        return text[start : start + length]

    for _ in range(epochs):
        for batch, texts in iter_text_chunks(
            sample.take(rng.permutation(len(sample))).to_batches()
        ):
            labels = [languages.index(label) for label in batch["label"].to_pylist()]
            for vector, label in zip(
                tf_idf([*texts, *map(sample_excerpt, texts)], idf), labels * 2
            ):
                learner.learn(*vector, label)

    features, weights = learner.sparse_weights()
    feature_to_row = np.zeros(_NUM_FEATURES, np.int32)
    feature_to_row[features] = np.arange(1, len(features) + 1)
    return Classifier(languages, idf, feature_to_row, np.pad(weights, ((1, 0), (0, 0))))


def _temperature(examples_df: DataFrame, classifier: Broadcast) -> float:
    """Return the temperature that minimises the weighted log loss, or 1 if there are no examples.

    Label smoothing adds the equivalent of one wrong label in total (Platt, 1999). Without it,
    perfectly classified examples would drive the temperature to 0.
    """

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label_loss, uniform_loss, count = np.zeros((3, len(_TEMPERATURES)))
        for batch in batches:
            labels = [
                classifier.value.languages.index(x) for x in batch["label"].to_pylist()
            ]
            logits = classifier.value.unpacked(batch["logits"])
            weights = batch["weight"].to_numpy()
            label_indices = np.arange(len(batch)), np.array(labels, np.intp)
            for index, temperature in enumerate(_TEMPERATURES):
                loss = -log_softmax(logits / temperature)
                label_loss[index] += loss[label_indices] @ weights
                uniform_loss[index] += loss.mean(axis=1) @ weights
            count += len(batch)
        yield pa.record_batch(
            {
                "temperature": _TEMPERATURES,
                "on_label": label_loss,
                "on_any": uniform_loss,
                "texts": count,
            }
        )

    logits_df = examples_df.select("label", "weight", "logits")
    known_labels_df = logits_df.filter(col("label").isin(*classifier.value.languages))
    schema = "temperature double, on_label double, on_any double, texts double"
    loss = F.sum("on_label") + F.sum("on_any") / F.sum("texts")
    by_temperature = (
        known_labels_df.mapInArrow(compute_losses, schema)
        .filter("texts > 0")
        .groupBy("temperature")
    )
    best = by_temperature.agg(loss.alias("loss")).orderBy("loss", "temperature").first()
    return best["temperature"] if best else 1.0

"""A small convolutional text classifier in NumPy (Kim, 2014).

A word's embedding is the mean of three rows of a hashed table: two for the word, so that one
collision does not make it another word, and one for its stem. Filters of several widths slide over
the whole text. Max pooling keeps the few largest responses of each, and not only the first, so that
the output layer can tell one stray match from several.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from bintally.llm.arrays import hash_words, letter_words, splitmix64

# Among so many words, only a share this many standard deviations above chance is evidence. Beyond
# that it saturates quickly, so that the words of a small language weigh as much as any.
_EVIDENCE_Z, _EVIDENCE_GAIN = 4.0, 8.0

# The filters are applied at this many places at a time, however long the text.
_PLACES_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class ConvNetConfig:
    """The shape of the network, and how it is trained.

    Attributes:
        filters: The filters of each width.
        pooled: The largest responses that are kept of each filter.
        least_steps: A small sample is gone through as often as it takes to make this many steps.
    """

    buckets: int = 1 << 19
    dimensions: int = 8
    stem_letters: int = 5
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    pooled: int = 3
    epochs: int = 3
    least_steps: int = 4000
    learning_rate: float = 0.1
    embedding_rate: float = 0.02
    word_dropout: float = 0.1
    seed: int = 0

    def word_rows(self, texts: Sequence[str]) -> list[np.ndarray]:
        """For each text, the three rows of the embedding table for each of its words."""
        words = hash_words(texts, letter_words, self.stem_letters)
        hashes = np.stack(
            [words.whole, words.whole >> np.uint64(32), splitmix64(words.stems)]
        )
        rows = (hashes.astype(np.uint32) % np.uint32(self.buckets)).astype(np.int32)
        return np.split(rows, words.bounds[1:-1], axis=1)


class _ForwardPass(NamedTuple):
    """Each filter's largest responses to a text, with the windows and places that gave them."""

    windows: np.ndarray
    places: np.ndarray
    peaks: np.ndarray
    probability: float


class ConvNet:
    """The weights of the network. A filter is as wide as the widest, with zeros beyond its own."""

    def __init__(self, settings: ConvNetConfig) -> None:
        self.settings = settings
        widths = np.repeat(settings.widths, settings.filters)
        taps = np.arange(widths.max()).repeat(settings.dimensions)
        self._in_width = (taps < widths[:, None]).astype(np.float32)
        random = np.random.default_rng(settings.seed)
        self.embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
        self.kernels = random.normal(0, 0.3, self._in_width.shape).astype(np.float32)
        self.kernels *= self._in_width
        self.biases = np.full(len(widths), 0.01, np.float32)
        self.output = random.normal(0, 0.1, (settings.pooled, len(widths))).astype(
            np.float32
        )
        self.intercept = np.zeros(1, np.float32)

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """The probability of the positive class for each text; 0 for one without words."""
        rows = self.settings.word_rows(texts)
        return np.array(
            [self.forward(own).probability if own.size else 0.0 for own in rows]
        )

    def fit(self, examples: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Minimise the log loss over the word rows of some texts, one text at a time."""
        settings = self.settings
        random = np.random.default_rng(self.settings.seed)
        self.embeddings[:, 0] = _compute_class_evidence(
            examples, labels, settings.buckets
        )
        self.kernels[:: settings.filters, 0] = 2.0
        dense = (self.kernels, self.biases, self.output, self.intercept)
        squares = [np.full_like(weights, 1e-3) for weights in dense]
        for _ in range(
            max(settings.epochs, math.ceil(settings.least_steps / len(examples)))
        ):
            for index in random.permutation(len(examples)):
                rows = examples[index]
                rows = rows[:, random.random(rows.shape[1]) >= settings.word_dropout]
                slopes, places, by_word = self.gradients(rows, labels[index])
                for weights, square, slope in zip(dense, squares, slopes):
                    square += slope * slope
                    weights -= settings.learning_rate * slope / np.sqrt(square)
                np.subtract.at(
                    self.embeddings, rows[:, places], settings.embedding_rate * by_word
                )

    def forward(self, rows: np.ndarray) -> _ForwardPass:
        pooled = self.settings.pooled
        each = np.arange(len(self.kernels))
        # A text runs on into blank words, so that even the shortest has enough places to pool.
        place_count, found = rows.shape[1] + pooled, []
        for first in range(0, place_count, _PLACES_AT_ONCE):
            windows = self._windows(
                rows[:, first:], min(place_count - first, _PLACES_AT_ONCE)
            )
            responses = self.kernels @ windows.T
            for _ in range(pooled):
                best = responses.argmax(axis=1)
                found.append((windows[best], first + best, responses[each, best]))
                responses[each, best] = -np.inf
        windows, places, peaks = map(np.array, zip(*found))
        if len(found) > pooled:
            largest = np.argsort(-peaks, axis=0, kind="stable")[:pooled], each
            windows = windows[largest]
            places = places[largest]
            peaks = peaks[largest]

        # The bias and the rectifier keep the order, so they need only be applied to the peaks.
        peaks = np.maximum(peaks + self.biases, 0)
        log_odds = float(np.vdot(self.output, peaks) + self.intercept[0])
        return _ForwardPass(windows, places, peaks, (1 + math.tanh(log_odds / 2)) / 2)

    def gradients(
        self, rows: np.ndarray, label: int
    ) -> tuple[tuple, np.ndarray, np.ndarray]:
        """The slopes of one text's loss: by the dense weights, and by the words at some places."""
        seen = self.forward(rows)
        error = np.float32(seen.probability - label)
        by_peak = error * self.output * (seen.peaks > 0)
        by_kernel = np.einsum("pf,pfw->fw", by_peak, seen.windows) * self._in_width
        by_word = (by_peak[:, :, None] * self.kernels).reshape(
            -1, self.settings.dimensions
        )
        places = (
            seen.places[:, :, None] + np.arange(max(self.settings.widths))
        ).ravel()
        used = (places < rows.shape[1]) & by_word.any(axis=1)
        slopes = (by_kernel, by_peak.sum(axis=0), error * seen.peaks, error)
        return slopes, places[used], by_word[used]

    def _windows(self, rows: np.ndarray, count: int) -> np.ndarray:
        """For the first places of a text, the embeddings of the words that a filter sees there."""
        reach = max(self.settings.widths)
        seen = self.embeddings.take(rows[:, : count + reach], axis=0).mean(axis=0)
        words = np.zeros((count + reach, self.settings.dimensions), np.float32)
        words[: len(seen)] = seen
        return np.concatenate(
            [words[tap : tap + count] for tap in range(reach)], axis=1
        )


def _compute_class_evidence(
    examples: Sequence[np.ndarray], labels: np.ndarray, buckets: int
) -> np.ndarray:
    """How surely each row of the table marks the positive class, from 0 to 1.

    Gradients reach only the words that pooling picks, so from a blank start a network memorises
    rare words before it finds the few telling ones in long texts. One dimension therefore starts
    from counts (Li et al., 2017): the Wilson lower bound of the positive share of the texts with a
    row, as far as it exceeds chance.
    """
    counts = np.zeros((2, buckets))
    for rows, label in zip(examples, labels):
        counts[label, rows.ravel()] += 1
    positive = counts[1]
    seen = counts.sum(axis=0)
    z = _EVIDENCE_Z
    spread = z * np.sqrt(positive * counts[0] / np.maximum(seen, 1) + z * z / 4)
    lower_bound = (positive + z * z / 2 - spread) / (seen + z * z)
    chance = positive.sum() / (seen.sum() + 1)
    return np.tanh(_EVIDENCE_GAIN * np.maximum(lower_bound - chance, 0) / (1 - chance))

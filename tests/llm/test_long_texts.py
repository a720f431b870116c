"""Tests that processing long texts in chunks gives the same results with bounded memory use."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from bintally.llm import arrays, convnet
from bintally.llm.convnet import ConvNet, ConvNetConfig
from bintally.llm.language import count_ngrams
from bintally.llm.minhash import MinHashConfig
from tests.llm.corpus import LONG_TEXT

TEXTS = ["", "one", LONG_TEXT[:3000], "x" * 500 + "\n\n" + "y" * 500]


def test_word_hashes_are_independent_of_segment_size(monkeypatch):
    expected = arrays.hash_words(TEXTS, arrays.spaced_words, 3)
    monkeypatch.setattr(arrays, "SEGMENT_CHARS", 100)
    assert all(
        map(np.array_equal, arrays.hash_words(TEXTS, arrays.spaced_words, 3), expected)
    )


def test_convnet_forward_pass_is_independent_of_chunk_size(monkeypatch):
    network = ConvNet(ConvNetConfig(buckets=1000))
    network.embeddings[:] = np.random.default_rng(0).normal(
        size=network.embeddings.shape
    )
    bucket_ids = np.random.default_rng(1).integers(1000, size=(3, 96))
    expected = network.forward(bucket_ids)
    monkeypatch.setattr(convnet, "_PLACES_AT_ONCE", 7)
    assert all(map(np.allclose, network.forward(bucket_ids), expected))


@pytest.mark.parametrize(
    "work",
    [
        lambda texts: ConvNet(ConvNetConfig(buckets=1000)).probabilities(texts),
        lambda texts: list(count_ngrams(texts)),
        lambda texts: MinHashConfig().shingle_sets(texts),
    ],
    ids=["toxicity", "language", "shingles"],
)
def test_peak_memory_stays_within_a_small_multiple_of_text_size(work):
    text = "some quite common words " * 200_000
    tracemalloc.start()
    work([text])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 16 * len(text)

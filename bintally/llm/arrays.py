"""NumPy utilities for executor-side text processing.

A batch of texts is processed as one flat array, with ``bounds`` holding the start offset of each
text followed by the end offset of the last.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# The intermediate arrays use tens of bytes per character, so longer texts are split into segments.
SEGMENT_CHARS = 1 << 18

_CODE_POINT_BITS = 21
_SPACE_OR_END = re.compile(r"\s|\Z", re.ASCII)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mix of 64-bit values."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def split_segments(text: str) -> Iterator[str]:
    """Split text at whitespace into consecutive segments of about ``SEGMENT_CHARS`` characters."""
    start = 0
    while (end := _SPACE_OR_END.search(text, start + SEGMENT_CHARS).start()) < len(
        text
    ):
        yield text[start:end]
        start = end
    yield text[start:]


class CodePointBatch(NamedTuple):
    """Code points for a batch of texts, with each text padded by one space on either side."""

    codes: np.ndarray
    in_word: np.ndarray
    bounds: np.ndarray


def _to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    padded = [f" {text} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), dtype="<u4")
    return codes, lengths_to_offsets([len(text) for text in padded])


def spaced_words(texts: Sequence[str]) -> CodePointBatch:
    """Tokenize on ASCII whitespace, lowercasing only A to Z."""
    codes, offsets = _to_code_points(texts)
    lowered = np.where(
        (codes >= ord("A")) & (codes <= ord("Z")), codes + np.uint32(32), codes
    )
    return CodePointBatch(
        lowered, (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)), offsets
    )


def letter_words(texts: Sequence[str]) -> CodePointBatch:
    """Tokenize into lowercased runs of letters and combining marks in any script."""
    codes, offsets = _to_code_points([text.lower() for text in texts])
    is_letter = np.bincount(codes) > 0
    for code in np.flatnonzero(is_letter):
        is_letter[code] = unicodedata.category(chr(code))[0] in "LM"
    return CodePointBatch(codes, is_letter.take(codes), offsets)


class WordHashes(NamedTuple):
    """64-bit word and stem hashes for a batch of texts, with per-text offsets."""

    whole: np.ndarray
    stems: np.ndarray
    bounds: np.ndarray


def hash_words(
    texts: Sequence[str],
    tokenizer: Callable[[Sequence[str]], CodePointBatch],
    stem_length: int = 0,
) -> WordHashes:
    """Hash each word and its stem, defined as its first ``stem_length`` characters."""
    if max(map(len, texts)) <= SEGMENT_CHARS:
        return _compute_word_hashes(tokenizer(texts), stem_length)
    hashes_by_text = [
        [
            _compute_word_hashes(tokenizer([segment]), stem_length)
            for segment in split_segments(text)
        ]
        for text in texts
    ]
    return WordHashes(
        np.concatenate(
            [segment.whole for segments in hashes_by_text for segment in segments]
        ),
        np.concatenate(
            [segment.stems for segments in hashes_by_text for segment in segments]
        ),
        lengths_to_offsets(
            [
                sum(len(segment.whole) for segment in segments)
                for segments in hashes_by_text
            ]
        ),
    )


def _compute_word_hashes(batch: CodePointBatch, stem_length: int) -> WordHashes:
    """Hash each word by summing a pseudo-random value per (position, character) pair."""
    boundaries = np.flatnonzero(np.diff(batch.in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    positional_codes = (
        positions_within_runs(lengths) << _CODE_POINT_BITS | batch.codes[batch.in_word]
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(splitmix64(positional_codes))]
    )
    word_offsets = lengths_to_offsets(lengths)[:-1]
    return WordHashes(
        prefix_sums[word_offsets + lengths] - prefix_sums[word_offsets],
        prefix_sums[word_offsets + np.minimum(lengths, stem_length)]
        - prefix_sums[word_offsets],
        np.searchsorted(starts, batch.bounds),
    )

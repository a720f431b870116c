"""Token ids and character spans for a tokenizer defined in a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A byte-level vocabulary maps these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def default_tokenizer_file() -> str:
    """Return the path of the byte-level vocabulary in the ``TOKENIZER_DIR`` directory."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the tokenizer file's contents so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(
        Path(path or default_tokenizer_file()).read_text("utf-8")
    )


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """Return the encoder for a JSON tokenizer definition, cached per worker."""
    return Encoder(definition)


class Encoder:
    """Encodes whole texts as ``tokenizers`` does, without adding special tokens or truncating.

    Plain byte-level BPE vocabularies use tiktoken, which produces the same ids five times as fast.
    Other vocabularies, and texts that tiktoken fails to encode, fall back to ``tokenizers``.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._fast = _to_tiktoken(json.loads(definition))

    def ids(self, text: str) -> np.ndarray:
        ids = self._fast_ids(text)
        return np.array(self._encode(text).ids, np.uint32) if ids is None else ids

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start (inclusive) and end (exclusive) offsets in code points.

        A token that contains only part of a multi-byte character spans the whole character.
        """
        ids = self._fast_ids(text)
        if ids is None:
            starts, ends = (
                np.array(self._encode(text).offsets, np.int64).reshape(-1, 2).T
            )
            return starts, ends
        byte_lengths = self._token_bytes[ids]
        ends = np.cumsum(byte_lengths)
        cumulative_chars = np.cumsum(np.frombuffer(text.encode(), np.uint8) >> 6 != 2)
        return cumulative_chars[ends - byte_lengths] - 1, cumulative_chars[ends - 1]

    def _fast_ids(self, text: str) -> np.ndarray | None:
        try:
            return self._fast and self._fast.encode_to_numpy(
                text, allowed_special="all"
            )
        except ValueError:
            # tiktoken's regex engine overflows its stack on about a million consecutive spaces.
            return None

    def _encode(self, text: str) -> Encoding:
        return self._general.encode(text, add_special_tokens=False)

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        tokens = self._fast.decode_tokens_bytes(range(self._fast.n_vocab))
        return np.array([len(token) for token in tokens])


def _to_tiktoken(definition: dict) -> tiktoken.Encoding | None:
    if not _is_plain_byte_level(definition):
        return None
    unprintable = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
    to_latin1 = {0x100 + index: byte for index, byte in enumerate(unprintable)}
    added_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    ranks = {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in definition["model"]["vocab"].items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def _is_plain_byte_level(definition: dict) -> bool:
    """Check for a byte-level BPE tokenizer with no extra processing and ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        return False
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    token_ids = [
        *range(0x100),
        *merge_ids,
        *sorted(token["id"] for token in added_tokens),
    ]
    return token_ids == list(range(len(token_ids))) and len(model["vocab"]) <= len(
        token_ids
    )

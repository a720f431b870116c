"""Synthetic test documents. All words, including the toxic ones, are invented."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = {
    "aa": "ka to mi ra su ne ho yu".split(),
    "bb": "sch ung ber ach keit pf ge öl".split(),
    "cc": "жи ва ло ст ре ны ко ду".split(),
}
VOCABULARY = {
    lang: list(map("".join, product(syllables, repeat=3)))
    for lang, syllables in _SYLLABLES.items()
}
TOXIC_WORDS = {
    "aa": ["grobnik", "snarlo"],
    "bb": ["dumpfox", "klotzig"],
    "cc": ["хрыбз", "щумзо"],
}

LONG_TEXT = " ".join(f"w{number % 9973}x{number % 7}" for number in range(60_000))

# Null and empty values in every column, a very long text, a duplicate row and a duplicate id.
EDGE_CASE_DOCUMENTS = [
    (9001, None, None, None),
    (9002, "", "aa", ""),
    (9003, " \t\n\x0b\x0c\r ", "aa", "web"),
    (9004, "12 34 ?!", "bb", "web"),
    (9005, "katomi\u00a0rasune 😀 e\u0301\x00 <|endoftext|>", None, "web"),
    (9006, LONG_TEXT, None, "web"),
    (9007, "katomi rasune hoyuka", "aa", None),
    (9007, "katomi rasune hoyuka", "aa", None),
    (9008, "mirasu kakaka", "aa", "web"),
    (9008, "nehoyu tototo", "aa", "web"),
    (None, "suneho yukato", "aa", "web"),
]

# Names that the operators use for output or intermediate columns.
_CONFLICTING_COLUMNS = "score kept size lot row copies label n_words rank length ids group words found".split()


def sample_words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return rng.choices(VOCABULARY[lang], k=count)


def generate_text(
    rng: random.Random, count: int, lang: str = "aa", toxic_count: int = 0
) -> str:
    words = sample_words(rng, count, lang) + rng.choices(
        TOXIC_WORDS[lang], k=toxic_count
    )
    return " ".join(rng.sample(words, len(words)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("own") for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns that test for name collisions."""
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node of its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import permutations

import pytest

from bintally.llm import spelling
from bintally.llm.spelling import PartEnumConfig, extract_words, group_spelling_variants
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df


def reference_variants(
    words: Iterable[str], min_length: int = 7, min_count: int = 2
) -> list[tuple]:
    """Compute the expected variants by trying every single-character deletion and substitution."""
    counts = {
        w: k
        for w, k in Counter(words).items()
        if w and len(w) >= min_length and k >= min_count
    }
    neighbours = defaultdict(set)
    words_by_pattern = defaultdict(list)
    for word in counts:
        for pos in range(len(word)):
            prefix, suffix = word[:pos], word[pos + 1 :]
            for other in [
                *words_by_pattern[prefix, suffix],
                *{prefix + suffix} & counts.keys(),
            ]:
                neighbours[word].add(other)
                neighbours[other].add(word)
            words_by_pattern[prefix, suffix].append(word)
    top_neighbours = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
    }
    parents = {
        word: other
        for word, other in top_neighbours.items()
        if counts[other] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w in counts
    ]


def create_words_df(spark, words: Iterable[str | None]):
    return with_conflicting_columns(
        create_df(spark, "word string, n int", ((word, 0) for word in words))
    )


@pytest.mark.parametrize("method", [PartEnumConfig(), PartEnumConfig(4, 3)])
def test_variants_match_brute_force_regardless_of_config(spark, like_a_cluster, method):
    rng = random.Random(0)
    spellings = [
        "".join(rng.choices("abÉé😀", k=rng.randint(1, 6))) for _ in range(1500)
    ]
    spellings += ["a" * 31 + word + "b" * 30 for word in spellings[:300]]
    words = [word for word in spellings for _ in range(rng.choice([1, 2, 2, 20, 21]))]
    variants_df = group_spelling_variants(
        create_words_df(spark, words), min_length=1, method=method
    )
    assert to_multiset(variants_df) == to_multiset(
        reference_variants(words, min_length=1)
    )


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    counts = {
        "aaaaaaa": 20_000,
        "aaaaaab": 2000,
        "aaaaabb": 200,
        "aaaabbb": 20,
        "aaaabbbb": 2,
    }
    counts |= {"counter": 2, "countzr": 20, "countÀr": 20, "coutner": 900}
    counts |= {"storage": 3, "storages": 29, "storagé": 1, "storag": 500}
    variants_df = group_spelling_variants(
        create_words_df(spark, Counter(counts).elements())
    )
    assert "Python" not in get_executed_plan(variants_df)
    assert to_multiset(variants_df.filter("n < 5")) == to_multiset(
        [
            ("aaaabbbb", "aaaabbb", "aaaaaaa", 2, 1, 20),
            ("counter", "countzr", "countzr", 2, 2, 20),
            ("storage", None, "storage", 3, 1, None),
        ]
    )


def test_anagrams_are_split_into_bounded_buckets(spark):
    words = list(map("".join, permutations("abcdefg")))
    vocabulary_df = create_df(
        spark, "word string, n long", ((word, 2) for word in words)
    )
    bucketed_df = spelling._split_oversized_buckets(
        spelling._generate_signatures(vocabulary_df, 3), 16
    )
    assert bucketed_df.groupBy("bucket").count().filter("count > 16").isEmpty()
    assert bucketed_df.select("word").distinct().count() == len(words)


def test_extract_words_matches_greedily_and_lowercases_only_ascii(spark):
    docs = documents(
        spark, [(1, "ÉCOLE's Straße×2 ŒUF"), (None, "ab-C"), (2, None), (3, "")]
    )
    expected = [
        (1, "École"),
        (1, "s"),
        (1, "straße×"),
        (1, "uf"),
        (None, "ab"),
        (None, "c"),
    ]
    assert to_multiset(extract_words(docs)) == to_multiset(expected)
    assert to_multiset(extract_words(docs, min_length=6)) == to_multiset(
        [(1, "straße×")]
    )


def test_handles_edge_cases_very_long_words_and_empty_input(spark):
    long_word = "ab" * 100_000
    rows = [*EDGE_CASE_DOCUMENTS, (1, f"{long_word} " * 20 + f"{long_word}c " * 2)]
    variants_df = group_spelling_variants(
        extract_words(documents(spark, rows)), min_length=6
    )
    unmatched_counts = {"katomi": 3, "rasune": 3, "hoyuka": 2}
    assert to_multiset(variants_df) == to_multiset(
        [(word, None, word, n, 0, None) for word, n in unmatched_counts.items()]
        + [
            (long_word, None, long_word, 20, 1, None),
            (f"{long_word}c", *[long_word] * 2, 2, 1, 20),
        ]
    )
    assert group_spelling_variants(
        create_words_df(spark, [None, None, "", ""])
    ).isEmpty()
    assert group_spelling_variants(extract_words(documents(spark, []))).isEmpty()


def test_rejects_invalid_config(spark):
    with pytest.raises(ValueError, match="three"):
        PartEnumConfig(parts=2)
    with pytest.raises(ValueError, match="more frequent"):
        group_spelling_variants(create_words_df(spark, []), dominance=1)

"""Weakly supervised document quality scoring, using only built-in DataFrame functions.

Heuristic labelling rules vote good, vote bad, or abstain on each document. No ground truth is
needed: expectation-maximisation estimates each rule's accuracy from how often the rules agree
(Dawid and Skene, 1979). Documents are classified by their posterior probability of being good, so
a single unreliable rule cannot reject a document as it could if every rule had to pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from bintally.llm.tables import collect_bounded
from bintally.llm.text import STOP_WORDS, WORD_PATTERN, clean_text, split_words
from bintally.workspace.scratch import materialize_to_parquet

GOOD, ABSTAIN, BAD = 1, 0, -1

# Upper bound on distinct vote patterns for twelve rules, regardless of corpus size.
MAX_VOTE_PATTERNS = 3**12

# Smoothing prior: each rule starts with 7 correct votes out of 10.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.7, 10
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


class LabellingRule(NamedTuple):
    """Two SQL predicates on ``compute_quality_signals`` columns. Abstains if neither is true."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


def make_ratio_rule(
    name: str, numerator: str, denominator: str, good: str, bad: str
) -> LabellingRule:
    """Build a rule on the ratio of two signals. It abstains when the denominator is 0."""
    ratio = f"try_divide({numerator}, {denominator})"
    return LabellingRule(name, f"{ratio} {good}", f"{ratio} {bad}")


DEFAULT_RULES = (
    LabellingRule("length", good="n_words >= 100", bad="n_words < 20"),
    make_ratio_rule(
        "word_length",
        "word_chars",
        "n_words",
        "between 3 and 7",
        "not between 2 and 10",
    ),
    make_ratio_rule("symbols", "n_symbols", "n_words", "<= 0.02", "> 0.1"),
    make_ratio_rule("letters", "n_letters", "word_chars", ">= 0.9", "< 0.8"),
    make_ratio_rule(
        "letterless_words", "n_letterless_words", "n_words", "<= 0.05", "> 0.2"
    ),
    make_ratio_rule("capitals", "n_capitals", "n_letters", "<= 0.15", "> 0.5"),
    make_ratio_rule("stop_words", "n_stop_words", "n_words", ">= 0.15", "< 0.06"),
    make_ratio_rule(
        "sentences", "n_sentences", "n_words", "between 0.02 and 0.25", "> 0.5"
    ),
    make_ratio_rule("repeated_words", "n_repeat_words", "n_words", "<= 0.15", "> 0.4"),
    make_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", "<= 0.1", "> 0.4"),
)


def compute_quality_signals(
    docs: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Return ``doc_id`` and counts over each row's full text, all 0 for null or empty text.

    Words are split on ASCII whitespace. ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once. Rows are processed independently, without a
    shuffle, in O(n log n) time for n words.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = docs.select("doc_id", clean_text().alias("text")).withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(split(text, "\n"), lambda x: x.rlike(WORD_PATTERN)),
        }
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )
    word_chars = length(concat_ws("", words))
    repeated_positions = transform("repeated", lambda pos: array(pos, pos + 1, pos + 2))
    signals = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": size(array_distinct(flatten(repeated_positions))),
        "n_lines": size(lines),
        "n_letters": word_chars - count_matches(r"[^\p{L}\s\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(r"\s[^\p{L}\s]++(?!\S)")
        ),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_sentences": count_matches(r"[.!?](?!\S)"),
    }
    return _with_repeated_trigrams(tokenized).select(
        "doc_id", *(signal.cast("long").alias(name) for name, signal in signals.items())
    )


def _with_repeated_trigrams(tokenized: DataFrame) -> DataFrame:
    """Add ``repeated``: the start positions of trigrams that occur more than once in ``words``.

    Sorting makes equal trigrams adjacent. The first pass sorts longs with a hash in the high bits
    and the position in the low bits, which cheaply rules out most trigrams. The second pass sorts
    the remaining candidates by their text.
    """
    words = col("words")

    def encode_key(word: Column, pos: Column) -> Column:
        return shiftleft(xxhash64(word, words[pos + 1], words[pos + 2]), 32) + pos

    def decode_key(key: Column) -> Column:
        pos = key.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return struct(trigram.alias("words"), pos.alias("place"))

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    candidates = _filter_adjacent_matches(col("keys"), lambda key: shiftright(key, 32))
    return (
        tokenized.withColumn("keys", sort_array(transform(start_words, encode_key)))
        .withColumn("windows", sort_array(transform(candidates, decode_key)))
        .withColumn(
            "repeated",
            _filter_adjacent_matches(col("windows"), lambda x: x["words"])["place"],
        )
    )


def _filter_adjacent_matches(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    def matches_neighbour(item: Column, index: Column) -> Column:
        return key_fn(item).isin(
            key_fn(get(items, index - 1)), key_fn(get(items, index + 1))
        )

    return F.filter(items, matches_neighbour)


@dataclass(frozen=True)
class LabelModel:
    """Per-rule accuracies, assuming votes are conditionally independent given the true label.

    Attributes:
        good_share: The fraction of good documents among those with a non-abstaining vote.
        on_good, on_bad: Each rule's accuracy on good and on bad documents, respectively.
    """

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], rule_count: int
    ) -> LabelModel:
        """Estimate rule accuracies from the document count of each vote pattern."""
        voted_patterns = sorted(
            (votes, count) for votes, count in pattern_counts.items() if any(votes)
        )
        # A bad document triggers only some rules, so each BAD vote halves the initial posterior.
        posteriors = [0.5 ** votes.count(BAD) for votes, _ in voted_patterns]
        for _ in range(_MAX_ITERATIONS):
            model = cls._maximise(voted_patterns, posteriors, rule_count)
            previous, posteriors = posteriors, model._expect(
                [votes for votes, _ in voted_patterns]
            )
            if all(
                abs(new - old) < _TOLERANCE for new, old in zip(posteriors, previous)
            ):
                break
        return model

    def weights(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weight per vote. Worse-than-chance rules get weight 0."""
        return [
            {
                GOOD: max(math.log(on_good / (1 - on_bad)), 0.0),
                ABSTAIN: 0.0,
                BAD: min(math.log((1 - on_good) / on_bad), 0.0),
            }
            for on_good, on_bad in zip(self.on_good, self.on_bad)
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = lit(self._prior_log_odds())
        for index, rule_weights in enumerate(self.weights()):
            weight_by_vote = array(
                *(lit(rule_weights[vote]) for vote in (BAD, ABSTAIN, GOOD))
            )
            log_odds += weight_by_vote[votes[index] - BAD]
        return 1 / (1 + exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _expect(self, patterns: list[tuple[int, ...]]) -> list[float]:
        prior = self._prior_log_odds()
        weights = self.weights()
        log_odds = (prior + sum(map(dict.get, weights, votes)) for votes in patterns)
        return [(1 + math.tanh(value / 2)) / 2 for value in log_odds]

    @classmethod
    def _maximise(
        cls,
        voted_patterns: list[tuple[tuple[int, ...], int]],
        posteriors: list[float],
        rule_count: int,
    ) -> LabelModel:
        good_counts = [
            count * p_good for (_, count), p_good in zip(voted_patterns, posteriors)
        ]
        bad_counts = [
            count * (1 - p_good)
            for (_, count), p_good in zip(voted_patterns, posteriors)
        ]

        def estimate_accuracy(
            rule_index: int, doc_counts: list[float], correct_vote: int
        ) -> float:
            correct = _PRIOR_ACCURACY * _PRIOR_VOTES
            total = _PRIOR_VOTES
            for (votes, _), count in zip(voted_patterns, doc_counts):
                correct += count * (votes[rule_index] == correct_vote)
                total += count * (votes[rule_index] != ABSTAIN)
            return correct / total

        return cls(
            good_share=(sum(good_counts) + 1)
            / (sum(good_counts) + sum(bad_counts) + 2),
            on_good=tuple(
                estimate_accuracy(i, good_counts, GOOD) for i in range(rule_count)
            ),
            on_bad=tuple(
                estimate_accuracy(i, bad_counts, BAD) for i in range(rule_count)
            ),
        )


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabellingRule] = DEFAULT_RULES,
    min_probability: float = 0.5,
    stop_words: Collection[str] = STOP_WORDS,
) -> tuple[DataFrame, LabelModel]:
    """Fit the label model on all rows and score each row.

    Returns the scored rows and the fitted model. Each row has the ``compute_quality_signals``
    columns, the rules' ``votes``, the posterior ``quality``, and ``is_good``, which is true when
    ``quality >= min_probability``. The text is scanned once, and only the count of each vote
    pattern is collected to fit the model.

    Every row is counted and returned, including those with null or duplicate ids. Text without
    words has a quality of 0. If all rules abstain, the row gets the prior ``good_share``.
    Empty input gives empty output. Other input columns are ignored, whatever their names.
    """
    votes = array(*(rule.vote() for rule in rules))
    with_votes = materialize_to_parquet(
        compute_quality_signals(docs, stop_words)
    ).withColumn("votes", votes)
    pattern_counts = collect_bounded(
        with_votes.groupBy("votes").count(), MAX_VOTE_PATTERNS, "patterns of votes"
    )
    model = LabelModel.fit(
        {tuple(pattern): count for pattern, count in pattern_counts}, len(rules)
    )
    quality = when(col("n_words") > 0, model.posterior(col("votes"))).otherwise(0.0)
    return (
        with_votes.withColumns(
            {"quality": quality, "is_good": quality >= min_probability}
        ),
        model,
    )

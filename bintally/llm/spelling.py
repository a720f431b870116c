"""Spelling variant detection using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Each word is encoded as a binary vector with one dimension per letter occurrence: its first e, its
second e, and so on. One edit changes at most two dimensions. The dimensions are partitioned, and a
signature is generated for every way of omitting two parts, so words one edit apart always share a
signature. An equi-join on signatures generates candidate pairs, which are verified by edit distance.

Anagrams share all their signatures and can skew buckets. Oversized buckets are split by edit
position, which bounds the comparisons per word in each bucket without losing any pairs.

Everything runs in the JVM, and only distinct words are shuffled.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    shiftright,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from bintally.llm.text import clean_text
from bintally.session import enable_skew_join_splitting
from bintally.workspace.scratch import materialize_to_parquet

# Regex character class covering ASCII letters and the upper block of Latin-1.
LATIN_LETTERS = "A-Za-zÀ-ÿ"

# Spark's edit distance takes quadratic time, so longer words are verified by a linear scan.
_LONG_WORD_LENGTH = 64


@dataclass(frozen=True)
class PartEnumConfig:
    """Candidate generation settings. They affect performance only, never the result.

    Attributes:
        parts: Number of dimension partitions. More parts give more signatures and smaller buckets.
            Words have too few letters for a second level of partitioning to be selective.
        bucket_words: Maximum number of words sharing a signature before their bucket is split.
    """

    parts: int = 5
    bucket_words: int = 512

    def __post_init__(self) -> None:
        if self.parts < 3:
            raise ValueError("leaving out two parts takes at least three")


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A to Z are lowercased. Null or empty text produces no rows, and duplicate input rows
    produce duplicate output.
    """
    tokens = regexp_extract_all(clean_text(), lit(f"[{letters}]{{{min_length},}}+"), 0)
    token = col("run")
    lowercased = when(length(token) == octet_length(token), lower(token)).otherwise(
        translate(token, string.ascii_uppercase, string.ascii_lowercase)
    )
    exploded = docs.select("doc_id", explode(tokens).alias("run"))
    return exploded.select("doc_id", lowercased.alias("word"))


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: float = 10,
    method: PartEnumConfig = PartEnumConfig(),
) -> DataFrame:
    """Group spelling variants, given one row per ``word`` occurrence.

    Returns one row per distinct ``word`` that meets ``min_length`` and ``min_count``, with:

    - ``n``, its frequency, and ``n_near``, the number of qualifying words one edit away;
    - ``form``, its preferred spelling, and ``form_n``, that spelling's frequency. This is the most
      frequent neighbour, with ties broken by code point order. Both are null unless the neighbour
      is at least ``dominance`` times as frequent as the word;
    - ``root``, the end of the chain of ``form`` links, or the word itself if ``form`` is null.

    Null words and other columns are ignored, and long words are compared without truncation.
    Empty input gives empty output.
    """
    if dominance <= 1:
        raise ValueError("a form must be more frequent than its variant")
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    vocabulary = materialize_to_parquet(
        counts.filter((length("word") >= min_length) & (col("n") >= min_count))
    )

    symmetric_edges = array(
        struct(col("one.word"), col("other").alias("near")),
        struct(col("other.word"), col("one").alias("near")),
    )
    top_neighbour = F.min(struct((-col("near.n")).alias("rank"), "near"))["near"].alias(
        "best"
    )
    neighbours = find_one_edit_pairs(vocabulary, method).select(inline(symmetric_edges))
    neighbour_stats = neighbours.groupBy("word").agg(
        count("*").alias("n_near"), top_neighbour
    )
    form = when(col("best.n") >= dominance * col("n"), col("best"))
    with_forms = materialize_to_parquet(
        vocabulary.join(neighbour_stats, "word", "left").select(
            "word",
            form["word"].alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            form["n"].alias("form_n"),
        )
    )
    return with_forms.join(_resolve_roots(with_forms), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    vocabulary: DataFrame, method: PartEnumConfig = PartEnumConfig()
) -> DataFrame:
    """Find all word pairs that differ by one inserted, deleted or substituted code point.

    ``one`` and ``other`` are structs of ``word`` and ``n``, and ``one`` sorts first by code point.
    """
    enable_skew_join_splitting(vocabulary.sparkSession)
    entries = _split_oversized_buckets(
        _generate_signatures(vocabulary, method.parts), method.bucket_words
    )

    # One edit leaves half of the word unchanged, which is much cheaper to check than edit distance.
    half_length = expr("span div 2")
    bucketed = entries.repartition("bucket").select(
        "bucket",
        "word",
        "n",
        xxhash64(F.left("word", half_length)).alias("head"),
        xxhash64(F.right("word", col("span") - half_length)).alias("tail"),
    )
    join_condition = expr(
        "a.bucket = b.bucket and (a.head = b.head or a.tail = b.tail) and a.word < b.word"
        f" and (length(a.word) > {_LONG_WORD_LENGTH} or levenshtein(a.word, b.word, 1) = 1)"
    )
    pair_columns = (
        struct("a.word", "a.n").alias("one"),
        struct("b.word", "b.n").alias("other"),
    )
    pairs = materialize_to_parquet(
        bucketed.alias("a")
        .join(bucketed.alias("b"), join_condition)
        .select(*pair_columns)
        .distinct()
    )
    left = col("one.word")
    right = col("other.word")
    return pairs.filter(
        (length(left) <= _LONG_WORD_LENGTH) | _is_one_edit_apart(left, right)
    )


def _is_one_edit_apart(left: Column, right: Column) -> Column:
    """Check that two distinct words are one edit apart by comparing suffixes after the mismatch."""
    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    first_mismatch = array_position(char_matches, False).cast("int")
    suffix_length = greatest(length(left), length(right)) - first_mismatch
    lengths_within_one = F.abs(length(left) - length(right)) <= 1
    return lengths_within_one & (
        F.right(left, suffix_length) == F.right(right, suffix_length)
    )


def _hash_projections(word: Column, num_parts: int) -> Column:
    """Hash the word's projection onto each part, assigning a letter's occurrences round-robin."""

    def add_letter(hashes: Column, letter: Column) -> Column:
        letter_count = length(word) - length(replace(word, letter))

        def update_hash(part_hash: Column, part: Column) -> Column:
            offset = pmod(pmod(xxhash64(letter), lit(num_parts)) + part, lit(num_parts))
            count_in_part = floor((letter_count + offset) / num_parts)
            return when(
                count_in_part > 0, part_hash.bitwiseXOR(xxhash64(letter, count_in_part))
            ).otherwise(part_hash)

        return transform(hashes, update_hash)

    letters = array_distinct(split(word, ""))
    return aggregate(letters, array_repeat(lit(0).cast("long"), num_parts), add_letter)


def _generate_signatures(vocabulary: DataFrame, num_parts: int) -> DataFrame:
    """Return a ``bucket`` per word and signature, for pairs whose longer word has length ``span``.

    The shorter word of a pair differs in only one dimension, so its signatures only need to omit
    each part once.
    """

    def build_signature(omitted: tuple[int, int], extra_length: int) -> Column:
        span = length("word") + extra_length
        projections = (
            col("projections")[part] for part in range(num_parts) if part not in omitted
        )
        bucket = xxhash64(span, *map(lit, omitted), *projections)
        return struct(bucket.alias("bucket"), span.alias("span"))

    covering_pairs = [
        (part - 1, part) for part in sorted({*range(1, num_parts, 2), num_parts - 1})
    ]
    signatures = array(
        *(build_signature(omitted, 0) for omitted in combinations(range(num_parts), 2)),
        *(build_signature(omitted, 1) for omitted in covering_pairs),
    )
    projected = materialize_to_parquet(
        vocabulary.withColumn("projections", _hash_projections(col("word"), num_parts))
    )
    return projected.select("word", "n", inline(signatures))


def _split_oversized_buckets(entries: DataFrame, max_words: int) -> DataFrame:
    """Split buckets larger than ``max_words`` by repeatedly bisecting the range of edit positions.

    Words one edit apart share the prefix and suffix outside that range. Once the range is a single
    code point, the bucket is no larger than the alphabet and all of its pairs are one edit apart.
    """
    start, end = col("first"), col("end")
    midpoint = shiftright(start + end, 1)
    halves = array(
        struct(start, midpoint.alias("end")), struct(midpoint.alias("first"), end)
    )
    affixes = (F.left("word", start), F.right("word", col("span") - end))

    completed = []
    pending = entries.withColumns({"first": lit(0), "end": col("span")})
    while True:
        bucket_sizes = pending.filter(end - start > 1).groupBy("bucket").count()
        oversized = materialize_to_parquet(
            bucket_sizes.filter(col("count") > max_words).select("bucket")
        )
        completed.append(
            pending.join(oversized, "bucket", "left_anti").select(entries.columns)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, completed)
        bisected = pending.join(oversized, "bucket").select(
            *entries.columns, inline(halves)
        )
        pending = materialize_to_parquet(
            bisected.withColumn("bucket", xxhash64("bucket", start, end, *affixes))
        )


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` with a ``form``. Pointer jumping doubles hops per pass."""
    roots = with_forms.dropna(subset="form").select("word", col("form").alias("root"))
    while True:
        next_hops = materialize_to_parquet(
            roots.join(roots.toDF("root", "onward"), "root", "left")
        )
        roots = next_hops.select("word", coalesce("onward", "root").alias("root"))
        if next_hops.dropna(subset="onward").isEmpty():
            return roots

"""Size-bounded stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    least,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from bintally.llm.tables import collect_bounded
from bintally.operators.ordering import add_window_columns
from bintally.workspace.scratch import materialize_to_parquet

MAX_LABELS = 256

# Fixed overhead added to each text's length, so the character budget also bounds the row count.
_ROW_OVERHEAD_CHARS = 200
_CALIBRATION_MODULUS = 8
_SEGMENTS_PER_TEXT = 16
# Labels with fewer texts than this are too rare to reserve any for calibration only.
_SUFFICIENT_TEXT_COUNT = 64


class Sample(NamedTuple):
    """Distinct sampled texts or segments with their ``label``, and population counts per label."""

    examples: pa.Table
    population: dict
    seed: int

    def lot(self, text: Column) -> Column:
        """Return the seeded hash used as a text's sampling key."""
        return _random_sort_key(self.seed, text)

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the calibration rows: unsampled (by ``lot``) or in the calibration split."""
        train_keys = broadcast(
            df.sparkSession.createDataFrame(self._used().select(["lot"]))
        )
        return df.join(train_keys, "lot", "left_anti")

    def weight(self, label: Column) -> Column:
        """Return a weight of at most 1 that restores the true label distribution in ``rest``.

        This corrects for rare labels being sampled at a higher rate than common ones.
        """
        train_counts = Counter(self._used()["label"].to_pylist())
        ratios = {
            name: count / (count - train_counts[name])
            for name, count in self.population.items()
            if count > train_counts[name]
        }
        if not ratios:
            return lit(1.0)
        ratio_by_label = create_map(
            *(lit(item) for entry in ratios.items() for item in entry)
        )
        return coalesce(ratio_by_label[label] / max(ratios.values()), lit(1.0))

    def _used(self) -> pa.Table:
        train_keys = self.examples.select(["lot", "label"]).filter(
            pc.invert(self.examples["spare"])
        )
        return train_keys.group_by(["lot", "label"]).aggregate([])


def is_calibration_text(text: Column) -> Column:
    """Return whether a text is in the 1/8 calibration split. Duplicates get the same result."""
    return pmod(xxhash64(lit("calibration"), text), lit(_CALIBRATION_MODULUS)) == 0


def draw_sample(
    texts: DataFrame, max_chars: int, seed: int, labels: DataFrame | None = None
) -> Sample:
    """Draw a stratified sample of the ``text`` column, totalling at most ``max_chars`` characters.

    The ``label`` comes from ``texts``, or from ``labels`` joined on ``doc_id`` if given. The budget
    is divided equally among labels and filled in seeded hash order. A text that would use over half
    of its label's budget is reduced to seeded segments spread across it. Calibration texts (see
    ``is_calibration_text``) are sampled only for rare labels. Texts are deduplicated, keeping the
    maximum label. Selection shuffles only hashes and lengths, and the result is independent of
    partitioning.

    Raises:
        ValueError: The budget is too small to give every label an example.
    """
    sample_key = _random_sort_key(seed).alias("lot")
    cost = length("text") + _ROW_OVERHEAD_CHARS
    is_calibration = is_calibration_text(col("text"))
    candidates = texts.withColumns(
        {"lot": sample_key, "cost": cost, "spare": is_calibration}
    )
    if labels is not None:
        candidates = candidates.join(labels, "doc_id")
    deduped = materialize_to_parquet(
        candidates.groupBy("lot", "cost", "spare").agg(F.max("label").alias("label"))
    )
    population = dict(
        collect_bounded(deduped.groupBy("label").count(), MAX_LABELS, "labels")
    )
    label_budget = max_chars // max(len(population), 1)
    max_length = label_budget // 2 - _ROW_OVERHEAD_CHARS
    if max_length < 2 * _SEGMENTS_PER_TEXT:
        raise ValueError(
            f"{max_chars} characters are too few for {len(population)} labels"
        )
    is_rare = col("label").isin(
        [label for label, count in population.items() if count < _SUFFICIENT_TEXT_COUNT]
    )
    with_running_cost = add_window_columns(
        deduped.filter(is_rare | ~col("spare")),
        ["label"],
        ["lot"],
        totals={"spent": least("cost", lit(max_length + _ROW_OVERHEAD_CHARS))},
    )
    # Safe to broadcast: the budget allows at most max_chars / _ROW_OVERHEAD_CHARS rows.
    sampled_keys = broadcast(
        with_running_cost.filter(col("spent") <= label_budget).select(
            "lot", "label", "spare"
        )
    )
    sampled_texts = texts.select(sample_key, "text").join(sampled_keys, "lot")
    examples = (
        sampled_texts.withColumn("text", explode(_sample_segments(max_length)))
        .distinct()
        .toArrow()
    )
    if missing := population.keys() - set(examples["label"].to_pylist()):
        raise ValueError(f"no example was drawn for the labels {sorted(missing)}")
    return Sample(
        examples.sort_by([("lot", "ascending"), ("text", "ascending")]),
        population,
        seed,
    )


def _sample_segments(max_length: int) -> Column:
    """Return an array of the full text or, if too long, one seeded segment per equal-sized part."""
    stride = floor(length("text") / _SEGMENTS_PER_TEXT)
    width = max_length // _SEGMENTS_PER_TEXT

    def extract_segment(index: int) -> Column:
        start = (
            index * stride + pmod(xxhash64("lot", lit(index)), stride - width + 1) + 1
        )
        return substring("text", start.cast("int"), width)

    segments = array(*map(extract_segment, range(_SEGMENTS_PER_TEXT)))
    return when(length("text") <= max_length, array("text")).otherwise(segments)


def _random_sort_key(seed: int, text: Column | str = "text") -> Column:
    return xxhash64(lit(seed), text)

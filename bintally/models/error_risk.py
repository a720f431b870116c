"""Predict the probability that a count finds an error in a bin's stock record.

Any stock line can be wrong, and any movement can introduce an error. The model therefore uses only
features known before the count: the bin's recorded stock and how often it has been handled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, lit

from bintally.functions.numbers import parse_quantity, sum_quantity
from bintally.models.classifier import Classifier
from bintally.operators.count_context import attach_prior_touch_count
from bintally.operators.cycles import lines_of_audits
from bintally.operators.variances import compute_count_outcomes

FEATURES = ("stock_lines", "holds_stock", "total_pieces", "touch_count")


def _holds_stock() -> Column:
    return (col("stock_lines") > 0).cast("int")


def build_training_examples(
    audit_lines: DataFrame, audits: DataFrame, movements: DataFrame
) -> DataFrame:
    """Return features and the ``was_wrong`` label for the audits' timestamped, checked counts."""
    outcomes = compute_count_outcomes(
        audit_lines,
        count("item_code").alias("stock_lines"),
        sum_quantity(parse_quantity("quantity")).alias("total_pieces"),
    )
    labelled_counts = lines_of_audits(outcomes, audits).filter(isnotnull("was_wrong"))
    return attach_prior_touch_count(labelled_counts, movements).withColumn(
        "holds_stock", _holds_stock()
    )


def fit(examples: DataFrame) -> Classifier:
    return Classifier.fit(examples, FEATURES, "was_wrong")


def attach_risk(report: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``risk`` (the probability that counting a bin now finds an error) and ``pieces_at_risk``.

    The report must have ``line_count``, ``total_pieces`` and ``touch_count``.
    """
    exposure = greatest(F.abs("total_pieces"), lit(1))
    return (
        report.withColumn("stock_lines", col("line_count"))
        .withColumn("holds_stock", _holds_stock())
        .select(*report.columns, classifier.probability().alias("risk"))
        .withColumn("pieces_at_risk", col("risk") * exposure)
    )

"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def skew_safe_semi_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``, tolerating skew on either side.

    ``right`` is first reduced to its distinct keys. Adaptive query execution splits a skewed
    partition of ``left`` only if both sides come directly from a shuffle, so the keys are
    deduplicated as a single struct, which keeps that aggregate out of the join stage.
    """
    distinct_keys = (
        right.select(struct(*join_keys).alias("key")).distinct().select("key.*")
    )
    return left.join(distinct_keys, list(join_keys), "left_semi").select(left.columns)

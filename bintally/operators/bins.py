"""Identify which containers are stock bins and compute their slot counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, when

from bintally.functions.numbers import slot_count
from bintally.functions.text import empty_as_null, normalise_name


def flatten_containers(raw_containers: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten containers to ``bin``, ``bin_type``, ``parent_name`` and any extra columns."""
    return raw_containers.select(
        "bin",
        col("bin_descriptor.name").alias("bin_type"),
        "parent_name",
        *extra_columns,
    )


def site_containers(containers: DataFrame, *sites: str) -> DataFrame:
    """Return the containers whose direct parent is one of the given sites."""
    return containers.filter(col("parent_name").isin(*sites))


def _is_for_orders() -> Column:
    return coalesce("for_orders", lit(True))


def _holds_items() -> Column:
    return coalesce("holds_items", lit(False))


def classify_descriptors(descriptors: DataFrame) -> DataFrame:
    """Fill null flags with their defaults and classify each container type by usage.

    ``for_orders`` defaults to true and ``holds_items`` defaults to false. Adds
    ``type_class`` (order, stock or neither), ``slot_count`` and ``match_name``.
    """
    type_class = (
        when(_is_for_orders(), "order")
        .when(_holds_items(), "stock")
        .otherwise("neither")
    )
    return descriptors.withColumns(
        {
            "for_orders": _is_for_orders(),
            "holds_items": _holds_items(),
            "type_class": type_class,
            "slot_count": slot_count("div_length", "div_width"),
            "match_name": when(col("type_name") != "", normalise_name("type_name")),
        }
    )


def get_order_type_names(descriptors: DataFrame) -> DataFrame:
    """Return the distinct ``match_name`` values of order bin types, which are never counted."""
    order_types = descriptors.filter(_is_for_orders() & (col("type_name") != ""))
    return order_types.select(
        normalise_name("type_name").alias("match_name")
    ).distinct()


def get_stock_type_slot_counts(descriptors: DataFrame) -> DataFrame:
    """Return the ``slot_count`` of each stock ``bin_type``, using its last entry in the feed."""
    return (
        descriptors.filter(_holds_items() & ~_is_for_orders())
        .groupBy(col("type_name").alias("bin_type"))
        .agg(max_by(slot_count("div_length", "div_width"), "seq").alias("slot_count"))
    )


def flag_order_bins(containers: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Add ``is_order_bin``, ignoring case and surrounding whitespace in ``bin_type``."""
    join_condition = normalise_name("bin_type") == col("match_name")
    joined = containers.join(get_order_type_names(descriptors), join_condition, "left")
    return joined.withColumn("is_order_bin", isnotnull("match_name")).drop("match_name")


def exclude_order_bins(containers: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Drop order bins. Bins of an unknown type are kept because they may hold stock."""
    join_condition = normalise_name("bin_type") == col("match_name")
    return containers.join(
        get_order_type_names(descriptors), join_condition, "left_anti"
    )


def attach_slot_count(bins: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Add ``slot_count`` by exact match on ``bin_type``, defaulting to 1 for unmatched bins."""
    return bins.join(
        get_stock_type_slot_counts(descriptors), "bin_type", "left"
    ).select(*bins.columns, coalesce("slot_count", lit(1)).alias("slot_count"))


def get_stock_bins(
    raw_containers: DataFrame, descriptors: DataFrame, *sites: str
) -> DataFrame:
    """Return ``site``, ``bin`` and ``bin_type`` for the bins to be counted at the given sites."""
    containers = site_containers(flatten_containers(raw_containers), *sites)
    return exclude_order_bins(containers, descriptors).select(
        col("parent_name").alias("site"),
        "bin",
        empty_as_null("bin_type").alias("bin_type"),
    )

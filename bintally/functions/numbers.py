"""Column expressions for quantities and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from bintally.functions.text import strip_whitespace

# Quantities are decimals so that sums are exact and independent of row order.
QUANTITY_TYPE = "decimal(18,3)"
QUANTITY_SUM_TYPE = "decimal(28,3)"

_NUMBER_PATTERN = r"\A-?[0-9]{1,15}(?:\.[0-9]{1,3})?\z"


def parse_quantity(text: Column | str) -> Column:
    """Parse a plain decimal, ignoring padding. Other input, such as ``1,200``, returns null."""
    stripped = strip_whitespace(text)
    return when(stripped.rlike(_NUMBER_PATTERN), stripped.try_cast(QUANTITY_TYPE))


def sum_quantity(quantity: Column | str) -> Column:
    """Aggregate quantities into an exact sum, returning 0 if there are no non-null values."""
    return coalesce(F.sum(quantity), lit(0)).cast(QUANTITY_SUM_TYPE)


def truncate_to_count(number: Column | str) -> Column:
    """Truncate a number toward zero, treating null as 0."""
    return coalesce(number, lit(0)).cast("long")


def slot_count(length: Column | str, width: Column | str) -> Column:
    """Return the number of slots in a grid, treating a null dimension as 1."""
    return coalesce(length, lit(1)) * coalesce(width, lit(1))

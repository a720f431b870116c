"""Data skipping for key lookups in sorted Parquet files, even when the keys are widely scattered.

A min/max index of each file's keys is used to prune files. The exact keys are then pushed down into
the scan, where page-level statistics on small pages skip nearly all other rows. A lookup therefore
reads about one page per key, regardless of table size.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

PAGE_ROWS = 128
WRITE_OPTIONS = {"parquet.page.row.count.limit": PAGE_ROWS}
# With dictionary filtering on, Parquet would decode a column's dictionary again for every key.
READ_OPTIONS = {"parquet.filter.dictionary.enabled": False}

# Maximum number of keys to collect to the driver for file pruning, and to push down into a scan.
_MOST_LISTED, _MOST_PUSHED = 200_000, 8192

# Spark pushes down longer IN lists as a set, for which Parquet prunes only by the set's min and max.
_LIST_LIMIT = "spark.sql.parquet.pushdown.inFilterThreshold"
_LIST_LENGTH = 128


class FileKeyRange(NamedTuple):
    """The minimum and maximum key in a file."""

    low: int | str
    high: int | str
    name: str


def compute_file_ranges(scan_df: DataFrame, key: str) -> list[FileKeyRange]:
    """Return the key range of each file in a scan, sorted by key."""
    ranges = (
        scan_df.groupBy("_metadata.file_name").agg(F.min(key), F.max(key)).collect()
    )
    return sorted(FileKeyRange(low, high, name) for name, low, high in ranges)


def ranges_overlap(ranges: list[FileKeyRange]) -> bool:
    """Return whether consecutive key ranges overlap by more than a shared boundary key."""
    return any(current.high > following.low for current, following in pairwise(ranges))


class LazyKeySet:
    """The keys in an integer or string column, collected only when a table needs them."""

    def __init__(self, df: DataFrame, column: str) -> None:
        self._column = column
        self._values = df.select(column).dropna()

    def are_many(self) -> bool:
        return self._listed is None or len(self._listed) > _LIST_LENGTH

    def files_among(self, ranges: list[FileKeyRange]) -> list[str]:
        """Return the files that may contain any of the keys.

        Falls back to the keys' min/max range if there are too many to collect.
        """
        if self._listed is None:
            low, high = self._extremes
            return [
                file.name for file in ranges if file.low <= high and file.high >= low
            ]

        def may_contain_keys(file: FileKeyRange) -> bool:
            index = bisect_left(self._listed, file.low)
            return index < len(self._listed) and self._listed[index] <= file.high

        return [file.name for file in ranges if may_contain_keys(file)]

    @cached_property
    def condition(self) -> Column:
        """A predicate for exactly these keys, or their min/max range if too many to push down."""
        if self._listed is None or len(self._listed) > _MOST_PUSHED:
            return col(self._column).between(*self._extremes)
        conf = self._values.sparkSession.conf
        if conf.get(_LIST_LIMIT, None) is None:
            conf.set(_LIST_LIMIT, _LIST_LENGTH)
        literals = [
            f"string(X'{key.encode().hex()}')" if isinstance(key, str) else f"{key:d}"
            for key in self._listed
        ]
        chunks = (
            literals[i : i + _LIST_LENGTH]
            for i in range(0, len(literals), _LIST_LENGTH)
        )
        predicates = (f"`{self._column}` in ({', '.join(chunk)})" for chunk in chunks)
        return expr(" or ".join(predicates) or "false")

    @cached_property
    def _listed(self) -> list | None:
        keys = self._values.distinct().limit(_MOST_LISTED + 1).toArrow()[0]
        return sorted(keys.to_pylist()) if len(keys) <= _MOST_LISTED else None

    @cached_property
    def _extremes(self) -> tuple:
        if self._listed:
            return self._listed[0], self._listed[-1]
        return self._values.agg(F.min(self._column), F.max(self._column)).first()

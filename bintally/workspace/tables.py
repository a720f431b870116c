"""Parquet tables that persist job state across runs and batches.

Each table supports only one writer at a time, enforced by a ``Lease`` on its folder.
"""

from __future__ import annotations

import logging
import math
import secrets
from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import IntegralType, StringType, StructType

from bintally.workspace import key_index
from bintally.workspace.key_index import FileKeyRange, LazyKeySet
from bintally.workspace.locations import WRITE_SUCCESS_MARKER_OPTION, Location

log = logging.getLogger(__name__)

PartitionDates = set[date | None]

_WHOLE = "whole"
_CHANGES = "changes"
_SINCE = "since"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_INDEX_FILE = "_index.json"

# Below the first size, a large key set would touch the whole commit. Above the second, it is indexed.
_LOOKUP_BYTES, _INDEX_BYTES = 1 << 20, 4 << 20

# Partitions whose files average less than the first size are compacted into files of the second.
_SMALL_FILE_BYTES = 16 << 20
_MERGED_FILE_BYTES = 128 << 20


def write_table(rows: DataFrame, folder: Location, name: str) -> DataFrame:
    """Overwrite the Parquet table ``name`` in the folder and read it back."""
    target = folder.put(name, rows.write.format("parquet"))
    return folder.spark.read.schema(rows.schema).parquet(target.path)


def set_aside(rows: DataFrame, folder: Location, name: str) -> None:
    """Quarantine rejected rows in the table ``name``, and log a warning if there are any."""
    if not write_table(rows, folder, name).isEmpty():
        log.warning("see %s for input that was set aside", folder / name)


class KeyedTable:
    """A table with a non-null primary key, versioned by numbered commits.

    A commit is a folder holding either a full snapshot or a delta of changed rows, and becomes
    visible only once it is marked finished. An interrupted job therefore leaves the previous state
    readable, and a DataFrame from ``read`` stays pinned to the version it was created from.

    Lookups are supported on the leading key column if it is an integer or a string. Files are
    sorted by that column, and those of a large commit cover disjoint ranges, as ``key_index``
    requires. Small commits are compacted together, and a large one is rewritten only when the
    later commits approach its size.

    Args:
        grows_only: Whether the table is append-only, so that reads need no shuffle. Duplicate
            keys are not deduplicated in this mode.
        file_rows: Maximum number of rows per file.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        key: Sequence[str],
        compact_after: int = 10,
        grows_only: bool = False,
        file_rows: int = 2_000_000,
    ) -> None:
        self.folder = folder
        self.key = list(key)
        self._schema = StructType.fromDDL(schema)
        self._compact_after = compact_after
        self._grows_only = grows_only
        self._file_rows = file_rows

    @property
    def columns(self) -> list[str]:
        return self._schema.names

    def exists(self) -> bool:
        return bool(self._live_commits())

    def read(self, key_filter: LazyKeySet | Column | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by key. A key set may return extra rows."""
        commits = self._live_commits()
        if (
            isinstance(key_filter, LazyKeySet)
            and key_filter.are_many()
            and all(map(self._is_tiny, commits))
        ):
            key_filter = None
        return self._merged(commits, key_filter)

    def part_with(self, rows: DataFrame) -> LazyKeySet:
        """Return the key set of ``rows``, usable on any table with the same leading key column."""
        return LazyKeySet(rows, self.key[0])

    def rows_of(self, rows: DataFrame) -> DataFrame:
        """Return exactly the current rows that match ``rows`` on the leading key column."""
        return self.read(self.part_with(rows)).join(rows, self.key[0], "left_semi")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        return self._commit(rows, _WHOLE)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert or update ``rows`` by key and return them as stored."""
        commits = self._live_commits()
        if len(commits) > self._compact_after:
            self._compact(commits)
        return self._commit(rows, _CHANGES)

    def expired_commits(self) -> list[Location]:
        """Return the obsolete commit folders, for the site's retention job to delete."""
        live_commits = self._live_commits()
        all_commits = self.folder.names("[0-9]*") if live_commits else []
        return [
            self.folder / name
            for name in all_commits
            if name < live_commits[-1] and name not in live_commits
        ]

    def _compact(self, commits: Sequence[str]) -> None:
        sizes = [(self.folder / commit).size() for commit in commits]
        start = len(commits) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        merged_df = self._merged(commits[start:], None).repartitionByRange(*self.key)
        self._commit(merged_df, f"{_SINCE}-{commits[start].partition('-')[0]}")

    def _live_commits(self) -> list[str]:
        """List the finished commits that have not been superseded.

        ``<n>-whole`` supersedes all earlier commits, and ``<n>-since-<k>`` those from k onwards.
        """
        live_commits = []
        for name in self.folder.finished_names("[0-9]*"):
            _, commit_type, *since = name.split("-")
            if commit_type != _CHANGES:
                live_commits = [
                    commit for commit in live_commits if since and commit < since[0]
                ]
            live_commits.append(name)
        return live_commits

    def _is_tiny(self, commit: str) -> bool:
        folder = self.folder / commit
        return not (folder / _INDEX_FILE).exists() and folder.size() < _LOOKUP_BYTES

    def _paths(self, commit: str, key_filter: LazyKeySet | Column | None) -> list[str]:
        folder = self.folder / commit
        if not (isinstance(key_filter, LazyKeySet) and (folder / _INDEX_FILE).exists()):
            return [folder.path]
        ranges = [FileKeyRange(*entry) for entry in (folder / _INDEX_FILE).read_json()]
        return [f"{folder}/{name}" for name in key_filter.files_among(ranges)]

    def _scan(
        self, commits: Sequence[str], key_filter: LazyKeySet | Column | None = None
    ) -> DataFrame:
        paths = [path for commit in commits for path in self._paths(commit, key_filter)]
        reader = self.folder.spark.read.schema(self._schema).options(
            **key_index.READ_OPTIONS
        )
        df = reader.parquet(*paths)
        if key_filter is None:
            return df
        return df.filter(
            key_filter.condition if isinstance(key_filter, LazyKeySet) else key_filter
        )

    def _merged(
        self, commits: Sequence[str], key_filter: LazyKeySet | Column | None
    ) -> DataFrame:
        """Return the latest row per key. Only commits after the first are shuffled to find it."""
        if self._grows_only or len(commits) < 2:
            return self._scan(commits, key_filter)
        base_df = self._scan(commits[:1], key_filter)
        delta_df = self._scan(commits[1:], key_filter)
        latest_df = delta_df if len(commits) == 2 else self._last_rows(delta_df)
        return (
            base_df.join(delta_df, self.key, "left_anti")
            .unionByName(latest_df)
            .select(self.columns)
        )

    def _last_rows(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key. Commit numbers are zero-padded, so the latest path sorts last."""
        latest_row = max_by(struct(*self.columns), "_metadata.file_path").alias("row")
        return df.groupBy(self.key).agg(latest_row).select("row.*")

    def _commit(self, rows: DataFrame, commit_type: str) -> DataFrame:
        commit = self._write(rows, commit_type)
        leading_field = self._schema[self.key[0]]
        can_index = isinstance(leading_field.dataType, IntegralType | StringType)
        if can_index and (self.folder / commit).size() > _INDEX_BYTES:
            ranges = key_index.compute_file_ranges(
                self._scan([commit]), leading_field.name
            )
            if key_index.ranges_overlap(ranges):
                commit = self._write(
                    self._scan([commit]).repartitionByRange(*self.key), commit_type
                )
                ranges = key_index.compute_file_ranges(
                    self._scan([commit]), leading_field.name
                )
            (self.folder / commit / _INDEX_FILE).write_json(ranges)
        (self.folder / commit).mark_finished()
        return self._scan([commit])

    def _write(self, rows: DataFrame, commit_type: str) -> str:
        """Write the next commit without marking it finished, and return its name."""
        versions = [int(name.partition("-")[0]) for name in self.folder.names("[0-9]*")]
        commit = f"{max(versions, default=0) + 1:010d}-{commit_type}"
        writer = (
            rows.select(self.columns)
            .to(self._schema)
            .sortWithinPartitions(self.key[0])
            .write
        )
        options = {
            WRITE_SUCCESS_MARKER_OPTION: False,
            "maxRecordsPerFile": self._file_rows,
        }
        writer.options(**options, **key_index.WRITE_OPTIONS).parquet(
            f"{self.folder}/{commit}"
        )
        return commit


class DatePartitionedLog:
    """An append-only table partitioned by the date column ``partition_column``.

    Rows with the same ``key`` are exact duplicates, so they fall in the same partition. New rows
    therefore only need to be deduplicated against their own partitions, regardless of the size
    of the log.

    Args:
        compact_after: Number of small files above which a partition is compacted.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        key: Sequence[str],
        partition_column: str,
        compact_after: int = 16,
    ) -> None:
        self.folder = folder
        self.key = list(key)
        self._schema = StructType.fromDDL(schema)
        self._divided_by = partition_column
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether at least one write has completed."""
        return self.folder.is_finished()

    def read(self, dates: PartitionDates | None = None) -> DataFrame:
        """Read all rows, or only the given dates. Files in pruned partitions are never listed."""
        partitions = self._date_folders()
        if dates is not None:
            requested_partitions = {
                f"{self._divided_by}={day or _NULL_PARTITION}" for day in dates
            }
            partitions = [name for name in partitions if name in requested_partitions]
        reader = self.folder.spark.read.schema(self._schema)
        if partitions:
            reader = reader.option("basePath", self.folder.path)
        paths = [f"{self.folder}/{name}" for name in partitions]
        return reader.parquet(*paths).select(self._schema.names)

    def dates_of(self, rows: DataFrame) -> PartitionDates:
        """Return the distinct partition dates of ``rows``. Dates are few enough to collect safely."""
        return {row[0] for row in rows.select(self._divided_by).distinct().collect()}

    def add(self, rows: DataFrame, dates: PartitionDates | None = None) -> None:
        """Insert the rows that are not already stored. Idempotent, so safe to retry after a failure.

        Pass ``dates``, if known, to avoid an extra scan of ``rows``. The affected partitions are
        compacted first.
        """
        new_df = rows.select(self._schema.names).distinct()
        if self._date_folders():
            existing_df = self.compact(self.dates_of(rows) if dates is None else dates)
            new_df = new_df.join(existing_df, self.key, "left_anti")
        self.append(new_df)

    def append(self, rows: DataFrame) -> None:
        """Append rows that are known to be new. Skewed dates are split across several tasks."""
        self.folder.guard()
        self.folder.complete_replacements()
        rebalanced_df = rows.select(self._schema.names).hint(
            "rebalance", self._divided_by
        )
        options = {
            # With a shared attempt id, this write would also commit a crashed write's leftover files.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
            WRITE_SUCCESS_MARKER_OPTION: True,
        }
        writer = rebalanced_df.write.options(**options).partitionBy(self._divided_by)
        writer.mode("append").parquet(self.folder.path)

    def compact(self, dates: PartitionDates | None = None) -> DataFrame:
        """Compact partitions that have many small files, and return the same rows as ``read``.

        Larger partitions need more files to trigger compaction, which bounds the write amplification
        per appended file. DataFrames read from a partition before its compaction must be re-read.
        """
        existing_df = self.read(dates)
        file_counts = Counter(
            path.rsplit("/", 2)[1] for path in existing_df.inputFiles()
        )
        candidates = (
            name for name, count in file_counts.items() if count > self._compact_after
        )
        sizes = {name: (self.folder / name).size() for name in candidates}
        fragmented_partitions = [
            name
            for name in sizes
            if sizes[name] < file_counts[name] * _SMALL_FILE_BYTES
        ]
        for name in fragmented_partitions:
            partition_df = self.folder.spark.read.schema(self._schema).parquet(
                f"{self.folder}/{name}"
            )
            target_file_count = math.ceil(sizes[name] / _MERGED_FILE_BYTES)
            compacted_df = partition_df.drop(self._divided_by).coalesce(
                target_file_count
            )
            self.folder.put(name, compacted_df.write.format("parquet"))
        return self.read(dates) if fragmented_partitions else existing_df

    def _date_folders(self) -> list[str]:
        self.folder.complete_replacements()
        return self.folder.names(f"{self._divided_by}=*")

"""Numbered byte-for-byte backups of a folder, each with a checksum manifest for verification.

Executors copy and hash the files block by block through Arrow's file systems: local or mounted
disks, HDFS and cloud object stores. Only file names and checksums are collected to the driver.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem

from bintally.workspace.leases import LEASES_DIR
from bintally.workspace.locations import DRAFTS, REPLACED, Location
from bintally.workspace.workers import distribute_library

Manifest = dict[str, str]

_FILES, _MANIFEST = "files", "manifest.json"
_BLOCK_BYTES = 8 << 20


class BackupStore:
    """A folder of backups, numbered from 1. Backups are immutable and never deleted."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def numbers(self) -> list[int]:
        """Return all backup numbers, oldest first, including those of incomplete backups."""
        return [int(name) for name in self.folder.names("[0-9]*") if name.isdigit()]

    def files(self, number: int) -> Location:
        """Return the location of a backup's copied files."""
        return self._home(number) / _FILES

    def add(self, source: Location) -> int:
        """Back up a folder except drafts, replaced outputs and leases. Return the backup number."""
        number = max(self.numbers(), default=0) + 1
        manifest = compute_checksums(source, copy_to=self.files(number))
        (self._home(number) / _MANIFEST).write_json(manifest)
        self._home(number).mark_finished()
        return number

    def fault(self, number: int, copy_to: Location | None = None) -> str | None:
        """Verify a backup and return a description of the first problem, or None if it is valid.

        If ``copy_to`` is given, the exact bytes being checked are copied there in the same pass.
        """
        if not self._home(number).is_finished():
            return "it was not finished"
        try:
            manifest = (self._home(number) / _MANIFEST).read_json()
        except (OSError, ValueError):
            return "its manifest cannot be read"
        actual = compute_checksums(self.files(number), copy_to)
        name = min(
            (name for name, _ in manifest.items() ^ actual.items()), default=None
        )
        if name is None:
            return None
        if name not in actual:
            return f"{name} is missing"
        return f"{name} has changed" if name in manifest else f"{name} was added"

    def _home(self, number: int) -> Location:
        return self.folder / f"{number:06d}"


def compute_checksums(source: Location, copy_to: Location | None = None) -> Manifest:
    """Return each file's SHA-256 keyed by relative path, optionally copying it to ``copy_to``.

    Tasks are idempotent: a retry writes the same bytes, so losing an executor is safe.
    """
    source_uri = _to_arrow_uri(source)
    target_uri = copy_to and _to_arrow_uri(copy_to)
    names = list(_list_file_names(source_uri))
    if not names:
        return {}

    def checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [
                _checksum_and_copy_file(name, source_uri, target_uri)
                for name in batch["name"].to_pylist()
            ]
            yield batch.append_column("sha256", pa.array(checksums, pa.string()))

    spark = source.spark
    distribute_library(spark)
    num_partitions = min(
        len(names), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    files_df = spark.createDataFrame(pa.table({"name": names})).repartition(
        num_partitions
    )
    return dict(
        sorted(
            files_df.mapInArrow(
                checksum_batches, "name string, sha256 string"
            ).collect()
        )
    )


def _to_arrow_uri(location: Location) -> str:
    return re.sub("^s3a:", "s3:", location.uri)


def _list_file_names(uri: str) -> Iterator[str]:
    """Yield the relative paths of all files except drafts, replaced outputs and leases.

    Hadoop's ``.crc`` files are also skipped, since the manifest makes them redundant.
    """
    file_system, root = FileSystem.from_uri(uri)
    selector = FileSelector(root, allow_not_found=True, recursive=True)
    for entry in file_system.get_file_info(selector):
        name = posixpath.relpath(entry.path, root)
        is_transient = not {DRAFTS, REPLACED, LEASES_DIR}.isdisjoint(name.split("/"))
        if (
            entry.is_file
            and not is_transient
            and not re.fullmatch(r"\..*\.crc", entry.base_name)
        ):
            yield name


def _checksum_and_copy_file(name: str, source_uri: str, target_uri: str | None) -> str:
    checksum = hashlib.sha256()
    with ExitStack() as stack:
        file_system, root = FileSystem.from_uri(source_uri)
        source = file_system.open_input_stream(f"{root}/{name}", compression=None)
        stack.enter_context(source)
        sinks = [checksum.update]
        if target_uri:
            file_system, root = FileSystem.from_uri(target_uri)
            file_system.create_dir(posixpath.dirname(f"{root}/{name}"))
            target = file_system.open_output_stream(f"{root}/{name}", compression=None)
            sinks.append(stack.enter_context(target).write)
        while block := source.read(_BLOCK_BYTES):
            for sink in sinks:
                sink(block)
    return checksum.hexdigest()

"""File and folder operations on any file system that Spark can access.

This module handles only names and small metadata files, never rows. Part files are merged into a
single file by the file system's native concat, or else by streaming their bytes. Outputs are never
deleted: a replaced output moves to a sibling ``_replaced`` folder, where the site's retention
policy can expire it.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable
from contextlib import closing
from datetime import datetime, timezone
from functools import cache, cached_property

from py4j.java_gateway import JavaClass, JavaObject, JVMView, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter, SparkSession

# The marker file of a fully written folder, and the writer option that controls its creation.
SUCCESS_MARKER = "_SUCCESS"
WRITE_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

DRAFTS, REPLACED = "_drafts", "_replaced"

# A fully written draft is renamed to its output's name plus this suffix.
_READY = ".ready"

_CAN_JOIN_FILES = "fs.capability.paths.concat"


@cache
def _get_path_class(jvm: JVMView) -> JavaClass:
    """Return Hadoop's ``Path`` class.

    Cached because the lookup is far slower than creating a path or renaming a file.
    """
    return jvm.org.apache.hadoop.fs.Path


class Location:
    """A path on the session's Hadoop file systems, which need not exist yet.

    Attributes:
        guard: Called before any write at or below the path takes effect. Raises to reject it.
    """

    def __init__(
        self, spark: SparkSession, path: str, guard: Callable[[], None] = lambda: None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.guard = guard
        self._parent: Location | None = None

    def guarded(self, guard: Callable[[], None]) -> Location:
        """Return a copy of this location with an additional write guard."""

        def combined_guard() -> None:
            self.guard()
            guard()

        location = copy.copy(self)
        location.guard = combined_guard
        return location

    @cached_property
    def hadoop_path(self) -> JavaObject:
        return _get_path_class(self.spark._jvm)(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        if self._parent:
            return self._parent.file_system
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path}/{name}", self.guard)
        child._parent = self
        return child

    def __str__(self) -> str:
        return self.path

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(match.getName() for match in self._glob(pattern))

    def finished_names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the matching folders that have a success marker."""
        markers = self._glob(f"{pattern}/{SUCCESS_MARKER}")
        return sorted(marker.getParent().getName() for marker in markers)

    def nested_names(
        self, folder_pattern: str, entry_pattern: str
    ) -> list[tuple[str, str]]:
        """Return the sorted (folder, entry) name pairs matching the patterns, from one listing."""
        matches = self._glob(f"{folder_pattern}/{entry_pattern}")
        return sorted(tuple(match.toString().split("/")[-2:]) for match in matches)

    def parts(self) -> list[Location]:
        """Return the part files that a single write produced in this folder, in row order."""

        # Part file names differ only in their numbers, which can overflow their zero padding.
        def sort_key(name: str) -> tuple[int, int]:
            return int(name.split("-")[1]), len(name)

        return [self / name for name in sorted(self.names("part-*"), key=sort_key)]

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def is_finished(self) -> bool:
        return (self / SUCCESS_MARKER).exists()

    def mark_finished(self) -> None:
        self.guard()
        self.file_system.createNewFile((self / SUCCESS_MARKER).hadoop_path)

    def size(self) -> int:
        """Return the size of this file or folder in bytes."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def modified_at(self) -> datetime:
        """Return this file's modification time, according to the storage's clock."""
        millis = self.file_system.getFileStatus(self.hadoop_path).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, timezone.utc)

    def read_bytes(self) -> bytes:
        """Read the contents of a small file."""
        try:
            with closing(self.file_system.open(self.hadoop_path)) as stream:
                return bytes(stream.readAllBytes())
        except Py4JJavaError as error:
            raise OSError(f"could not read {self}") from error

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file."""
        self.guard()
        with closing(self.file_system.create(self.hadoop_path, True)) as stream:
            stream.write(content)

    def read_json(self) -> dict | list:
        return json.loads(self.read_bytes())

    def write_json(self, value: dict | list) -> None:
        self.write_bytes(json.dumps(value, ensure_ascii=False, indent=1).encode())

    def move_to(self, target: Location) -> None:
        """Rename this entry to ``target``, which must not exist."""
        target.guard()
        if target.exists():
            raise FileExistsError(target.path)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def put(
        self,
        name: str,
        writer: DataFrameWriter,
        pre_commit: Callable[[Location], None] | None = None,
    ) -> Location:
        """Create or replace the entry ``name`` with the writer's output.

        ``pre_commit`` first receives the written draft. It may add files, or raise to reject it.
        """

        def save(path: str) -> None:
            writer.option(WRITE_SUCCESS_MARKER_OPTION, False).save(path)
            if pre_commit:
                pre_commit(Location(self.spark, path))

        return self.put_with(name, save)

    def put_with(self, name: str, save: Callable[[str], None]) -> Location:
        """Create or replace the entry ``name`` with the output that ``save`` writes to a new path.

        The output is staged as a draft and renamed into place once complete, so a job that fails
        mid-write leaves the previous output intact and never exposes a partial one. If a job fails
        between the renames, the next ``output`` or ``put`` call completes the commit.
        """
        self._install(name)
        draft = self / DRAFTS / f"{name}.{uuid.uuid4().hex}"
        save(draft.path)
        draft.move_to(self / DRAFTS / (name + _READY))
        self._install(name)
        return self / name

    def put_file(self, name: str, writer: DataFrameWriter) -> Location:
        """Write the entry ``name`` as a single file by concatenating the writer's partitions.

        This lets many tasks sort and write a large file in parallel. A writer that emits a header
        per partition must have exactly one partition.
        """

        def save(path: str) -> None:
            parts_dir = Location(self.spark, f"{path}.parts")
            writer.save(parts_dir.path)
            # Use the raw file system: a leftover checksum makes a hand-edited file unreadable.
            fs = self.file_system
            gateway = self.spark.sparkContext._gateway
            if is_instance_of(gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
                fs = fs.getRawFileSystem()
            if not fs.rename(
                parts_dir._joined(fs), Location(self.spark, path).hadoop_path
            ):
                raise OSError(f"could not make one file of {parts_dir}")
            fs.delete(parts_dir.hadoop_path, True)

        return self.put_with(name, save)

    def output(self, name: str) -> Location:
        """Return the entry ``name`` for reading, recovering it if a commit was interrupted."""
        if not (self / name).exists():
            self._install(name)
        return self / name

    def retire(self, name: str) -> None:
        """Move the entry ``name`` to the ``_replaced`` folder, if it exists."""
        if (self / name).exists():
            (self / name).move_to(self / REPLACED / f"{name}.{uuid.uuid4().hex}")

    def recover(self) -> None:
        """Recover all entries left missing by an interrupted commit."""
        for name in self._ready_names():
            self.output(name)

    def complete_replacements(self) -> None:
        """Commit all ready drafts, so that none can overwrite a later change to an entry."""
        for name in self._ready_names():
            self._install(name)

    def _joined(self, fs: JavaObject) -> JavaObject:
        """Concatenate this folder's part files into a single file and return its path."""
        non_empty_parts = [part.hadoop_path for part in self.parts() if part.size()]
        if len(non_empty_parts) == 1:
            return non_empty_parts[0]
        merged_path = (self / "whole").hadoop_path
        gateway = self.spark.sparkContext._gateway
        if non_empty_parts and fs.hasPathCapability(merged_path, _CAN_JOIN_FILES):
            sources = gateway.new_array(
                _get_path_class(gateway.jvm), len(non_empty_parts)
            )
            sources[:] = non_empty_parts
            fs.createNewFile(merged_path)
            fs.concat(merged_path, sources)
        else:
            with closing(fs.create(merged_path)) as target:
                for part in non_empty_parts:
                    with closing(fs.open(part)) as source:
                        source.transferTo(target)
        return merged_path

    def _ready_names(self) -> list[str]:
        return [
            draft_name.removesuffix(_READY)
            for draft_name in (self / DRAFTS).names(f"*{_READY}")
        ]

    def _install(self, name: str) -> None:
        ready_draft = self / DRAFTS / (name + _READY)
        target = self / name
        if not ready_draft.exists():
            return
        self.retire(name)
        ready_draft.move_to(target)
        if not target.is_file():
            target.mark_finished()

    def _glob(self, pattern: str) -> list[JavaObject]:
        matches = self.file_system.globStatus((self / pattern).hadoop_path) or []
        return [match.getPath() for match in matches]

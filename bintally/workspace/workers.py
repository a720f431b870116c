"""Distribute the library's Python modules to the executors."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from bintally.workspace.scratch import new_scratch_folder

_ARCHIVE_NAME = "bintally-workers.zip"
_distribution_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including those added later.

    Does nothing if the library was loaded from an archive, which ``--py-files`` already distributed.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _distribution_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        target = new_scratch_folder(spark) / _ARCHIVE_NAME
        target.write_bytes(buffer.getvalue())
        sc.addPyFile(target.path)

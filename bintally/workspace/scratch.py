"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from bintally.errors import CampaignError
from bintally.workspace.locations import Location

# Scratch table location of each DataFrame returned by ``materialize_to_parquet``.
_scratch_locations: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
# Materialized DataFrames that the innermost active ``stashed_result`` call must release.
_intermediates: ContextVar[list[DataFrame]] = ContextVar("intermediates")


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session, whose tasks share one disk, may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or not (
                Location(spark, configured_dir) / current_dir.rsplit("/", 1)[-1]
            ).exists()
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.split("[")[0] != "local":
            raise CampaignError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bintally-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> Location:
    """Return a unique scratch path on shared storage."""
    return Location(spark, f"{_get_checkpoint_folder(spark)}/work-{uuid.uuid4().hex}")


def resolve_work_folder(spark: SparkSession, path: str | None) -> Location:
    """Return a job's working folder: ``path`` if given, otherwise a new scratch folder."""
    return new_scratch_folder(spark) if path is None else Location(spark, path)


def eager_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame eagerly, truncating its lineage and preserving its partitioning."""
    _get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, dense: bool = False) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics, which
    Spark uses to decide whether to broadcast it. It is deleted on ``release`` or application exit.
    ``dense`` enables zstd compression, which is worthwhile when copying an entire input.
    """
    location = new_scratch_folder(df.sparkSession)
    df.write.mode("errorifexists").parquet(
        location.path, compression="zstd" if dense else None
    )
    location.file_system.deleteOnExit(location.hadoop_path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(location.path)
    _scratch_locations[materialized_df] = location
    _intermediates.get([]).append(materialized_df)
    return materialized_df


def stashed_result(step: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize the result of ``step`` and release its intermediate tables, even on failure.

    The step must not pass its materialized DataFrames to anything that outlives it. Tables
    materialized by other threads are not affected.
    """
    intermediate_dfs: list[DataFrame] = []
    try:
        token = _intermediates.set(intermediate_dfs)
        try:
            result_df = step(*args)
        finally:
            _intermediates.reset(token)
        return materialize_to_parquet(result_df)
    finally:
        release(*(df for df in intermediate_dfs if df in _scratch_locations))


def release(*dfs: DataFrame) -> None:
    """Delete ``materialize_to_parquet`` tables. Nothing derived from them may be read afterwards."""
    for df in dfs:
        location = _scratch_locations.pop(df)
        location.file_system.cancelDeleteOnExit(location.hadoop_path)
        location.file_system.delete(location.hadoop_path, True)

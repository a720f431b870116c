"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack, suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trunc
from pyspark.sql.streaming import StreamingQuery

from bintally.config import CampaignConfig
from bintally.functions.times import to_local_date
from bintally.session import enable_skew_join_splitting
from bintally.sources.feeds import SCHEMAS
from bintally.workspace.leases import Lease
from bintally.workspace.locations import Location
from bintally.workspace.settings import SettingsRecord

log = logging.getLogger(__name__)


def read_feed_stream(
    spark: SparkSession, feed: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream, using the feed's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[feed]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(to_local_date(timestamp, "UTC"), "month")


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint in one folder.

    The job holds the folder's lease from start until its query terminates, for any reason. Starting
    raises ``StateLockedError`` if another job holds the lease, and ``SettingsMismatchError`` if the
    tables were written with different ``fixed_settings``. A stalled job that has lost its lease to
    another job cannot commit anything further.

    Args:
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If omitted, the job
            processes all available data and then stops, to be restarted by a scheduler.
    """

    # Settings that affect the stored data and must not change between runs.
    fixed_settings: tuple[str, ...] = ()

    def __init__(
        self,
        folder: Location,
        interval: str | None = None,
        config: CampaignConfig | None = None,
    ) -> None:
        self._held = folder
        self.folder = Location(folder.spark, folder.path, lambda: self._held.guard())
        self._config = config
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, as batches can be replayed."""

    def _start(self, stream: DataFrame, output_mode: str = "append") -> StreamingQuery:
        enable_skew_join_splitting(self.folder.spark)
        with ExitStack() as stack:
            unleased_folder, self._held = self._held, stack.enter_context(
                Lease(self._held)
            )
            stack.callback(setattr, self, "_held", unleased_folder)
            settings = SettingsRecord(self.folder, self._config, self.fixed_settings)
            settings.require_same()
            if self.fixed_settings and not settings.exists():
                settings.write()
            query = (
                stream.writeStream.outputMode(output_mode)
                .foreachBatch(self._apply_cached)
                .option("checkpointLocation", (self.folder / "checkpoint").path)
                .trigger(**self._trigger)
                .start()
            )
            return _LeasedQuery(query, stack.pop_all().close)

    def _apply_cached(self, batch: DataFrame, batch_id: int) -> None:
        self.folder.guard()
        batch.persist()
        try:
            self.apply(batch)
        finally:
            batch.unpersist()
        # Recheck the lease: Spark commits the batch next, which only the current holder may do.
        self.folder.guard()


class _LeasedQuery(StreamingQuery):
    """A query that releases its lease on termination, before ``awaitTermination`` or ``stop`` returns."""

    def __init__(
        self, query: StreamingQuery, release_lease: Callable[[], None]
    ) -> None:
        def release_on_termination() -> None:
            try:
                with suppress(StreamingQueryException):
                    query.awaitTermination()
                release_lease()
            except Exception:
                log.warning(
                    "could not release the lease of a streaming job", exc_info=True
                )

        super().__init__(query._jsq)
        self._watcher = threading.Thread(target=release_on_termination, daemon=True)
        self._watcher.start()

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        try:
            return super().awaitTermination(timeout)
        finally:
            if not self.isActive:
                self._watcher.join()

    def stop(self) -> None:
        super().stop()
        self._watcher.join()

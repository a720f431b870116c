"""Streaming job that tracks the state of paginated fetches as their pages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from bintally.operators.joins import skew_safe_semi_join
from bintally.sources.pages import (
    FETCH_KEY,
    validate_fetches,
    extract_page_metadata,
    get_latest_pages,
)
from bintally.streaming.job import StreamJob
from bintally.workspace.locations import Location
from bintally.workspace.tables import KeyedTable


class PageAssemblyJob(StreamJob):
    """Maintains the state of each fetch in ``fetches``: complete, waiting or failed.

    Each response body is parsed once on arrival, and only its metadata is stored. A later copy of a
    page supersedes the earlier one, so a fetch can transition between any two states.
    """

    def __init__(self, folder: Location, interval: str | None = None):
        super().__init__(folder, interval)
        self._pages = KeyedTable(
            self.folder / "pages",
            "page_id bigint, fetch_id bigint, endpoint string, page_no int, fetched_at timestamp, "
            "item_count int, pages int, bad_time boolean",
            ["fetch_id", "page_id"],
        )
        self.fetches = KeyedTable(
            self.folder / "fetches",
            "fetch_id bigint, endpoint string, fetch_state string, rows_received bigint, "
            "last_fetched_at timestamp, record_count bigint",
            FETCH_KEY,
        )

    def start(self, api_pages: DataFrame) -> StreamingQuery:
        return self._start(extract_page_metadata(api_pages))

    def apply(self, batch: DataFrame) -> None:
        upserted_pages = self._pages.upsert(batch)
        candidate_pages = self._pages.read(self._pages.part_with(upserted_pages))
        validation_results = validate_fetches(
            get_latest_pages(
                skew_safe_semi_join(candidate_pages, upserted_pages, FETCH_KEY)
            )
        )
        fetch_state = (
            when(col("complete"), "complete")
            .when(col("reason") == "missing_page", "waiting")
            .otherwise("failed")
        )
        self.fetches.upsert(validation_results.withColumn("fetch_state", fetch_state))

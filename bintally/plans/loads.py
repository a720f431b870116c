"""Jobs that load downloaded API pages and CSV exports into tables, and write bulk import files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from bintally.config import CampaignConfig
from bintally.operators.bins import classify_descriptors, flatten_containers
from bintally.plans.warehouse import DEFAULT_CONFIG, open_feeds
from bintally.sources import csv_documents
from bintally.sources.bulk_import import export_import_batches, build_import_manifest
from bintally.sources.endpoints import DESCRIPTORS, INVENTORY_TXNS, Endpoint
from bintally.sources.feeds import SCHEMAS
from bintally.sources.pages import (
    FETCH_KEY,
    ParsedPages,
    validate_fetches,
    extract_page_metadata,
    get_latest_pages,
)
from bintally.workspace.locations import Location
from bintally.workspace.scratch import eager_checkpoint, resolve_work_folder
from bintally.workspace.tables import KeyedTable, set_aside, write_table


def _quarantine_rejected_fetches(parsed_pages: ParsedPages, folder: Location) -> None:
    set_aside(
        parsed_pages.rejected_fetches(),
        folder,
        f"rejected_{parsed_pages.endpoint.name}_fetches",
    )


class IncrementalBatch:
    """A batch of new pages for one endpoint, exposing the ``records`` of the fetches it completes.

    Nothing is written to the state folder until ``settle`` is called, so a job can inspect the
    records before committing.
    """

    def __init__(self, pages: DataFrame, endpoint: Endpoint, state: Location) -> None:
        name, self._state = endpoint.name, state
        self._applied = KeyedTable(
            state / f"applied_{name}", "fetch_id bigint", ["fetch_id"], grows_only=True
        )
        self._waiting = KeyedTable(
            state / f"waiting_{name}", SCHEMAS["api_pages"], ["page_id"]
        )
        pages = pages.filter(col("endpoint") == name)
        if self._waiting.exists():
            pages = pages.unionByName(
                self._waiting.read().join(pages, "page_id", "left_anti")
            )
        # Applied fetches are never rejected, so selecting pending pages can skip the anti join below.
        self._pages = pages
        if self._applied.exists():
            pages = pages.join(self._applied.read(), "fetch_id", "left_anti")
        self._load = ParsedPages(pages, endpoint)
        self.records = self._load.records()

    def settle(self) -> None:
        """Commit the applied fetches, so that their pages are skipped without parsing if redelivered.

        Rejected fetches are quarantined, and their pages remain pending for a later batch.
        """
        rejected_fetches = self._load.rejected_fetches()
        _quarantine_rejected_fetches(self._load, self._state)
        self._applied.upsert(self._load.verdicts.filter(isnull("reason")))
        self._waiting.replace(
            self._pages.join(rejected_fetches, "fetch_id", "left_semi")
        )


@contextmanager
def newly_fetched(
    pages: DataFrame,
    endpoint: Endpoint,
    state: Location,
    time_format: str | None = None,
) -> Iterator[DataFrame]:
    """Yield a batch's records, and commit the batch if the ``with`` block exits without error."""
    batch = IncrementalBatch(pages, replace(endpoint, time_format=time_format), state)
    yield batch.records
    batch.settle()


def paged_fetch_check(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check each paginated fetch for completeness, and quarantine the pages of incomplete ones."""
    pages = open_feeds(spark, data_dir)["api_pages"]
    output = resolve_work_folder(spark, folder)
    latest_pages = eager_checkpoint(get_latest_pages(extract_page_metadata(pages)))
    validation_results = write_table(
        validate_fetches(latest_pages), output, "fetch_verdicts"
    )
    rejection_reasons = validation_results.filter(~col("complete")).select(
        *FETCH_KEY, "reason"
    )
    set_aside(pages.join(rejection_reasons, FETCH_KEY), output, "rejected_pages")
    return validation_results.select(
        *FETCH_KEY,
        "pages_declared",
        "pages_missing",
        "pages_bad",
        "complete",
        "record_count",
    )


def load_movement_pages(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    config: CampaignConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Load fetched stock transactions into a typed table. Each fetch is all-or-nothing."""
    output = resolve_work_folder(spark, folder)
    endpoint = replace(INVENTORY_TXNS, time_format=config.time_format)
    parsed_pages = ParsedPages(open_feeds(spark, data_dir)["api_pages"], endpoint)
    _quarantine_rejected_fetches(parsed_pages, output)
    return write_table(parsed_pages.numbered_records(), output, "fetched_movements")


def load_descriptor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and classify the fetched container types, distinguishing missing flags from null ones."""
    parsed_pages = ParsedPages(open_feeds(spark, data_dir)["api_pages"], DESCRIPTORS)
    return classify_descriptors(parsed_pages.numbered_records()).drop(
        "div_length", "div_width"
    )


def csv_export_check(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate each downloaded CSV export, and quarantine the rejected ones."""
    documents = open_feeds(spark, data_dir)["csv_exports"]
    output = resolve_work_folder(spark, folder)
    validation_results = write_table(
        csv_documents.validate_documents(documents), output, "export_verdicts"
    )
    rejected = validation_results.filter(col("verdict") != "ok").select(
        "document_id", "verdict"
    )
    set_aside(documents.join(rejected, "document_id"), output, "rejected_exports")
    return validation_results


def load_inventory_csv(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Load the valid stock exports as typed lines, flagging those at the configured site."""
    lines = csv_documents.stock_lines(
        open_feeds(spark, data_dir)["csv_exports"], config.site
    )
    return write_table(lines, resolve_work_folder(spark, folder), "stock_lines")


def load_audit_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the valid audit exports into one table, and return a timestamped count per audit and bin."""
    records = csv_documents.audit_records(open_feeds(spark, data_dir)["csv_exports"])
    stored_records = write_table(
        records, resolve_work_folder(spark, folder), "audit_records"
    )
    return csv_documents.aggregate_counts_per_document(stored_records)


def import_batches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the containers and the stock as files for bulk import. Returns control totals."""
    feeds = open_feeds(spark, data_dir)
    output = resolve_work_folder(spark, folder)
    export_import_batches(flatten_containers(feeds["containers"]), "Containers", output)
    export_import_batches(feeds["inventory"], "Inventory", output)
    return build_import_manifest("Containers", output).unionByName(
        build_import_manifest("Inventory", output)
    )

"""Readers for feeds in a landing directory: paginated API responses and CSV exports.

A landing directory contains one fetch of each feed::

    containers/page-1.json, page-2.json, ...
    containerDescriptors/...
    containerTransactions/...
    inventoryTransactions/...
    audits/...
    inventory.csv
    audit_export.csv

The page number is taken from the last ``page-<n>``, ``page_<n>`` or ``page=<n>`` in the file path.
Pages may be compressed, e.g. ``page-1.json.gz``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    lit,
    posexplode,
    regexp_extract,
    shiftleft,
    xxhash64,
)

from bintally.errors import FeedError
from bintally.sources.csv_files import scan_audit_export, scan_csv
from bintally.sources.endpoints import FEED_ENDPOINTS, Endpoint
from bintally.sources.feeds import Feeds
from bintally.sources.layouts import AUDIT_EXPORT, INVENTORY
from bintally.sources.pages import ParsedPages
from bintally.workspace.locations import Location
from bintally.workspace.scratch import materialize_to_parquet

INVENTORY_FILE = "inventory.csv"

_PAGE_NUMBER_PATTERN = r".*/page[-_=](\d+)"
_GROUP_SCHEMA = "group_name string, descriptor_names array<string>, cycle_number int"


def scan_paged_json(folder: Location, endpoint: Endpoint) -> DataFrame:
    """Read the records of a single fetch from a directory with one file per page.

    Adds ``seq``, which increases in feed order, and ``landed_at``, the file modification time.

    Raises:
        FeedError: A page is missing, duplicated or malformed, or a timestamp cannot be parsed
            and the endpoint sets ``strict_time``.
    """
    if not folder.exists():
        raise FeedError(f"{folder} does not exist")
    files = folder.spark.read.text(
        folder.path, wholetext=True, recursiveFileLookup=True
    )
    path = col("_metadata.file_path")
    pages = files.select(
        lit(0).alias("fetch_id"),
        lit(endpoint.name).alias("endpoint"),
        regexp_extract(path, _PAGE_NUMBER_PATTERN, 1).try_cast("int").alias("page_no"),
        xxhash64(path).alias("page_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )
    parsed_pages = ParsedPages(pages, endpoint)
    validation = parsed_pages.verdicts.first()
    if validation is None or validation.reason or validation.pages_repeated:
        reason = (
            "missing_page"
            if validation is None
            else validation.reason or "repeated_page"
        )
        raise FeedError(f"the pages in {folder} cannot be loaded: {reason}")

    # There is only one fetch, so select its pages with a filter to avoid shuffling the records.
    is_required = col("page_no").between(1, max(validation.pages_declared, 1))
    return parsed_pages.parsed.filter(is_required & isnotnull("position")).select(
        (shiftleft(col("page_no").cast("long"), 32) + col("position")).alias("seq"),
        *endpoint.columns,
        col("fetched_at").alias("landed_at"),
    )


def scan_bin_groups(source: Location) -> DataFrame:
    """Read the ``bin_groups`` table from a JSON file containing an array of groups."""
    groups = from_json("value", f"array<struct<{_GROUP_SCHEMA}>>", {"mode": "FAILFAST"})
    return (
        source.spark.read.text(source.path, wholetext=True)
        .select(posexplode(groups).alias("seq", "group"))
        .select(col("seq").cast("long"), "group.*")
    )


def open_landing_feeds(landing: Location, time_format: str | None = None) -> Feeds:
    """Open the feeds in a landing directory.

    ``bin_groups`` is configuration and must be added separately. Each file is parsed once.
    Inventory columns are kept as strings so that snapshots are lossless.
    """

    def open_table(name: str) -> DataFrame:
        if name in FEED_ENDPOINTS:
            endpoint = replace(FEED_ENDPOINTS[name], time_format=time_format)
            return scan_paged_json(landing / endpoint.name, endpoint)
        if name == "inventory":
            return materialize_to_parquet(
                scan_csv(landing / INVENTORY_FILE, INVENTORY, verbatim=True), dense=True
            )
        if name == "audit_lines":
            return materialize_to_parquet(
                scan_audit_export(landing / AUDIT_EXPORT.file_name), dense=True
            )
        raise FeedError(f"a landing folder has no {name}")

    return Feeds(open_table)

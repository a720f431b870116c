"""Input table schemas and a loader for feeds stored as Parquet."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from bintally.session import run_concurrently

_STOCK_LINE_SCHEMA = (
    "site string, bin string, slot_no int, item_code string, owner_code string, "
    "lot_number string, quantity decimal(18,3)"
)

SCHEMAS = {
    "containers": "bin string, bin_descriptor struct<name:string>, parent_name string",
    "descriptors": (
        "seq bigint, type_name string, for_orders boolean, holds_items boolean, "
        "div_length int, div_width int"
    ),
    "bin_groups": "seq bigint, group_name string, descriptor_names array<string>, cycle_number int",
    "inventory": _STOCK_LINE_SCHEMA,
    "past_inventory": f"exported_at timestamp, {_STOCK_LINE_SCHEMA}",
    "container_txns": (
        "txn_id bigint, txn_type string, bin string, parent_name string, "
        "ts timestamp, landed_at timestamp"
    ),
    "inventory_txns": (
        "txn_id bigint, txn_type string, src_bin string, dst_bin string, item_code string, "
        "quantity decimal(18,3), ts timestamp, landed_at timestamp"
    ),
    "audits": (
        "audit_id string, audit_name string, audit_status string, audit_type string, "
        "created_ts timestamp"
    ),
    "audit_lines": (
        "line_no bigint, site string, audit_name string, ts_raw string, bin string, "
        "slot_no string, item_code string, owner_code string, lot_number string, "
        "expiration_date string, sort_key string, quantity string, observed_1 string, "
        "observed_2 string, observed_3 string, adjusted string, damaged string, expired string"
    ),
    "api_pages": (
        "page_id bigint, fetch_id bigint, endpoint string, page_no int, fetched_at timestamp, "
        "body string"
    ),
    "csv_exports": "document_id bigint, export_kind string, body string",
    "edited_report": (
        "row_no bigint, bin string, bin_type string, slots string, stock_lines string, "
        "pieces string, activity_raw string, cycle1_raw string, cycle1_audit string, "
        "cycle2_raw string, cycle2_audit string, checked_by string, remarks string"
    ),
}


class Feeds:
    """Input tables keyed by their names in ``SCHEMAS``. Each is opened lazily and only once."""

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def open_now(self, spark: SparkSession, names: Iterable[str]) -> None:
        """Eagerly open the given tables in parallel so that errors surface early."""
        run_concurrently(spark, *(partial(self._open_table, name) for name in names))

    @classmethod
    def of(cls, **tables: DataFrame) -> Feeds:
        """Create feeds from existing DataFrames."""
        return cls(tables.__getitem__)

    def replacing(self, **overrides: DataFrame) -> Feeds:
        """Return a copy of these feeds with the given tables overridden."""
        return Feeds(lambda name: overrides[name] if name in overrides else self[name])


def open_parquet_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Open feeds stored as ``<data_dir>/<name>.parquet``, each a file or a directory."""
    return Feeds(
        lambda name: spark.read.schema(SCHEMAS[name]).parquet(
            f"{data_dir}/{name}.parquet"
        )
    )

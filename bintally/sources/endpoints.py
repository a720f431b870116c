"""Paginated endpoints of the warehouse system's API and their record schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Endpoint:
    """Schema and column mapping for the JSON records of one API endpoint.

    Attributes:
        name: The endpoint name in the API.
        record_schema: The DDL schema of a record. Undeclared JSON keys are ignored.
        columns: Mapping from output column name to source JSON key.
        time: The column to parse from a string into a timestamp.
        time_format: The Spark datetime pattern for that column, in UTC, if it is not ISO 8601.
        strict_time: Whether one unparseable timestamp rejects the whole fetch. Enabled for the
            transaction logs, where a missing timestamp would silently make a bin look idle.
        flags: Boolean columns in which an explicit JSON null means false, while a missing key
            stays null and gets the column's default later. They are declared as variants.
    """

    name: str
    record_schema: str
    columns: Mapping[str, str]
    time: str | None = None
    time_format: str | None = None
    strict_time: bool = False
    flags: tuple[str, ...] = ()


CONTAINERS = Endpoint(
    "containers",
    "name string, descriptor struct<name:string>, parentName string",
    {"bin": "name", "bin_descriptor": "descriptor", "parent_name": "parentName"},
)

DESCRIPTORS = Endpoint(
    "containerDescriptors",
    "name string, isUsableForOrders variant, isItemContainable variant, "
    "subDivisionLength int, subDivisionWidth int",
    {
        "type_name": "name",
        "for_orders": "isUsableForOrders",
        "holds_items": "isItemContainable",
        "div_length": "subDivisionLength",
        "div_width": "subDivisionWidth",
    },
    flags=("for_orders", "holds_items"),
)

CONTAINER_TXNS = Endpoint(
    "containerTransactions",
    "id bigint, type string, containerName string, parentContainer string, insertTime string",
    {
        "txn_id": "id",
        "txn_type": "type",
        "bin": "containerName",
        "parent_name": "parentContainer",
        "ts": "insertTime",
    },
    time="ts",
    strict_time=True,
)

INVENTORY_TXNS = Endpoint(
    "inventoryTransactions",
    "id bigint, type string, sourceContainerName string, destinationContainerName string, "
    "itemCode string, quantity decimal(18,3), insertTime string",
    {
        "txn_id": "id",
        "txn_type": "type",
        "src_bin": "sourceContainerName",
        "dst_bin": "destinationContainerName",
        "item_code": "itemCode",
        "quantity": "quantity",
        "ts": "insertTime",
    },
    time="ts",
    strict_time=True,
)

AUDITS = Endpoint(
    "audits",
    "id string, name string, status string, type string, createTime string",
    {
        "audit_id": "id",
        "audit_name": "name",
        "audit_status": "status",
        "audit_type": "type",
        "created_ts": "createTime",
    },
    time="created_ts",
)

# Maps each feed name to its source endpoint.
FEED_ENDPOINTS = {
    "containers": CONTAINERS,
    "descriptors": DESCRIPTORS,
    "container_txns": CONTAINER_TXNS,
    "inventory_txns": INVENTORY_TXNS,
    "audits": AUDITS,
}

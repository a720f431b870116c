"""Layouts of the CSV files exchanged with the warehouse system and its operators."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from bintally.functions.numbers import QUANTITY_TYPE


@dataclass(frozen=True)
class CsvLayout:
    """File name, headers and column types of a CSV file.

    Attributes:
        file_name: The output file name.
        headers: Mapping from column name to CSV header, in file order.
        types: The Spark type of each non-string column.
        optional: Columns that may be missing from the file.
    """

    file_name: str
    headers: Mapping[str, str]
    types: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {self.types.get(name, 'string')}" for name in self.headers
        )

    @property
    def required_headers(self) -> list[str]:
        return [
            header for name, header in self.headers.items() if name not in self.optional
        ]


# Headers of the warehouse system's inventory export.
INVENTORY = CsvLayout(
    "asrs_current_inventory.csv",
    {
        "site": "Inventory MHE",
        "bin": "Inventory container",
        "slot_no": "Inventory container index",
        "item_code": "Inventory item code",
        "owner_code": "Inventory owner code",
        "lot_number": "Inventory lot number",
        "quantity": "Inventory quantity",
    },
    types={"slot_no": "int", "quantity": QUANTITY_TYPE},
    optional=("slot_no", "item_code", "owner_code", "lot_number"),
)

# Headers of the warehouse system's audit export.
AUDIT_EXPORT = CsvLayout(
    "audit_export.csv",
    {
        "site": "Audit MHE",
        "audit_name": "Audit name",
        "ts_raw": "Audit insert time",
        "bin": "Audit container name",
        "slot_no": "Audit container index",
        "item_code": "Audit item code",
        "owner_code": "Audit owner code",
        "lot_number": "Audit lot number",
        "expiration_date": "Audit expiration date",
        "sort_key": "Audit sortkey",
        "quantity": "Audit quantity",
        "observed_1": "Audit observed quantity 1",
        "observed_2": "Audit observed quantity 2",
        "observed_3": "Audit observed quantity 3",
        "adjusted": "Audit adjusted quantity",
        "damaged": "Audit damaged quantity",
        "expired": "Audit expired quantity",
    },
)

# Headers of the stock bin list.
BIN_LIST = CsvLayout(
    "asrs_bin_list.csv",
    {
        "bin": "name",
        "bin_type": "descriptorName",
        "slot_count": "partitionNumber",
        "stow_ts": "stowDateTime",
    },
    types={"slot_count": "int", "stow_ts": "timestamp_ntz"},
)

# Headers of the per-bin status report, localized for site staff.
STATUS_REPORT = CsvLayout(
    "status_report.csv",
    {
        "bin": "Bin",
        "bin_type": "Type",
        "slot_count": "Slot数",
        "line_count": "商品数",
        "total_pieces": "総Pcs",
        "last_activity_date": "入出庫日",
        "cycle1_date": "Cycle1実施日",
        "cycle1_audit": "Cycle1棚卸し名",
        "cycle2_date": "Cycle2実施日",
        "cycle2_audit": "Cycle2棚卸し名",
    },
    types={
        "slot_count": "int",
        "line_count": "bigint",
        "total_pieces": "bigint",
        "last_activity_date": "date",
        "cycle1_date": "date",
        "cycle2_date": "date",
    },
)

# Headers of the count task list.
TASK_LIST = CsvLayout("next_tasks.csv", {"task_name": "棚卸し作業名", "bin": "Bin"})

"""Small synthetic test feeds in which edge cases are common.

Values are drawn from short lists, so ties, duplicates, nulls and boundary values occur in every
combination. The data is skewed: one bin and one item account for about a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from tests.support import utc

EDGE_CASE_NAMES = [
    "",
    "007",
    "NA",
    " pad ",
    'x "y", z',
    "a\nb",
    "a\r\nb",
    "back\\",
    "ｚ",
    "𠀋",
    "b01",
]
BINS = [f"B{number:02d}" for number in range(50)] + EDGE_CASE_NAMES
BIN_TYPES = ["書籍 Bin"] * 3 + [
    "STD Bin",
    "Shared",
    "std bin ",
    "GROSSE Kiste",
    "",
    None,
]
SITES = ["ASRS-1"] * 6 + ["　ASRS-1\t", "asrs-1", "ASRS-2", None]
ITEMS = ["hot", "hot", "01", "1", "", None]
OWNERS = ["A", "a", None]
STATUSES = [
    "COMPLETED",
    "COMPLETED1",
    "RECEIVED",
    "AUDITING2",
    "CANCELLED",
    "cancelled",
    None,
]
TXN_TYPES = ["TRANSFER_USABLE", "PICK_TRANSFER", "SHIPPING", "DAMAGE", "shipping", None]
QUANTITIES = [Decimal(text) for text in ("1", "1", "2", "0", "-3.5", "0.75")] + [None]
NUMBER_TEXTS = [
    "1",
    "1",
    "2",
    "2",
    "2.0",
    " 3 ",
    "-1.5",
    "1e3",
    "1.2345",
    "２",
    "",
    None,
]
AUDIT_NAMES = [
    *(f"Audit_20240305_101010_{number}" for number in ("00", "01", "001", "02", "05")),
    *(f"Audit_20240601_090000_{number}" for number in ("01", "02", "3", "1234567")),
    *(f"Check {number}" for number in range(8)),
    'Recount "4", aisle\n2',
    "",
]

_DAYS = [
    "2023-05-01",
    "2024-03-01",
    "2024-03-10",
    "2024-03-31",
    "2024-05-01",
    "2024-06-30",
]
_OFFSETS = [
    *(timedelta(minutes=minutes) for minutes in (0, 0, 30, 60, 75, 15 * 60, 24 * 60)),
    *(timedelta(hours=hours, microseconds=-1) for hours in (0, 15, 24)),
    timedelta(minutes=90, microseconds=1),
]


def generate_edge_case_feeds(seed: int) -> dict[str, list[tuple | dict]]:
    generator = _FeedGenerator(seed)
    container_txns = generator.with_copies(
        [generator.container_txn(n) for n in range(200)]
    )
    inventory_txns = generator.with_copies(
        [generator.inventory_txn(n) for n in range(400)]
    )
    stock = [generator.stock_line() for _ in range(250)]
    export_times = [
        utc(day) for day in ("2024-03-01", "2024-04-01", "2024-05-01", "2024-07-01")
    ]
    return {
        "containers": [generator.container(name) for name in BINS],
        "descriptors": [
            (0, "書籍 Bin", False, True, 2, 2),
            (7, "書籍 Bin", False, None, 9, 9),
            (5, "STD Bin", False, True, 3, None),
            (1, "STD Bin", False, True, 1, 1),
            (2, "Shared", False, True, 0, 1),
            (3, " Große kiste", None, True, 1, 1),
            (4, None, True, True, 1, 1),
            (6, "", False, True, 5, 1),
        ],
        "bin_groups": [
            (3, "書籍", ["Shared", "Shared", None], 2),
            (0, "書籍", ["書籍 Bin"], 1),
            (1, "STD", ["STD Bin", "Shared", "Große Kiste"], 2),
            (4, "STD", None, None),
            (2, "RETIRED", [], 3),
        ],
        "inventory": generator.with_copies(generator.sample(stock, 200)),
        "past_inventory": [
            (ts, *line) for ts in export_times for line in generator.sample(stock, 200)
        ],
        "container_txns": container_txns,
        "inventory_txns": inventory_txns,
        "audits": [generator.audit(n) for n in range(40)],
        "audit_lines": [
            generator.audit_line(n) for n in generator.sample(range(-100, 900), 500)
        ],
        "api_pages": generator.pages(),
    }


class _FeedGenerator(random.Random):
    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 30
        return self.sample(rows, len(rows))

    def rarely(self, rare_value, default):
        return rare_value if self.random() < 0.08 else default

    def bin(self) -> str | None:
        return self.choice(
            ["B00", self.choice(BINS[5:]), self.choice([*BINS[5:], "unlisted"])]
        )

    def time(self) -> datetime:
        return utc(self.choice(_DAYS)) + self.choice(_OFFSETS)

    def time_text(self) -> str:
        timestamp = self.time()
        return self.choice(
            [
                timestamp.replace(tzinfo=None).isoformat(" "),
                timestamp.isoformat().replace("+00:00", "Z"),
                timestamp.astimezone(timezone(timedelta(hours=-3.5))).isoformat(),
            ]
        )

    def container(self, name: str) -> tuple:
        descriptor = self.rarely(None, {"name": self.choice(BIN_TYPES)})
        parent_name = self.choice([*SITES, "ASRS-1", "ASRS-1", *self.sample(BINS, 3)])
        return (
            (name, {"name": "Shared"}, "ASRS-1")
            if name == "B00"
            else (name, descriptor, parent_name)
        )

    def stock_line(self) -> tuple:
        lot = self.choice([None, "", "L1", 'a "b"\r\nc\\'])
        codes = (self.choice(ITEMS), self.choice(OWNERS), lot)
        location = (
            self.choice(SITES),
            self.rarely(None, self.bin()),
            self.choice([0, 1, 2, 4, None]),
        )
        return (*location, *codes, self.choice(QUANTITIES))

    def container_txn(self, txn_id: int) -> tuple:
        txn_type = self.choice(["MOVE"] * 6 + ["move", None])
        timestamps = (self.rarely(None, self.time()), self.time())
        return (
            txn_id,
            txn_type,
            self.rarely(None, self.bin()),
            self.choice(SITES),
            *timestamps,
        )

    def inventory_txn(self, txn_id: int) -> tuple:
        source_and_target = (
            self.rarely(None, self.bin()),
            self.choice([None, self.bin(), self.bin()]),
        )
        item_and_quantity = (self.choice(ITEMS), self.choice(QUANTITIES))
        timestamps = (self.rarely(None, self.time()), self.time())
        return (
            txn_id,
            self.choice(TXN_TYPES),
            *source_and_target,
            *item_and_quantity,
            *timestamps,
        )

    def audit(self, number: int) -> tuple:
        name = self.rarely(None, self.choice(AUDIT_NAMES))
        audit_type = self.choice(["CONTAINER"] * 8 + ["ITEM", None])
        return (
            f"id{number}",
            name,
            self.choice(STATUSES),
            audit_type,
            self.rarely(None, self.time()),
        )

    def audit_line(self, line_no: int) -> dict:
        invalid_timestamp = self.choice(
            [None, "", "2024-02-30 00:00:00", "2024-03-05", "soon"]
        )
        numeric_columns = ("quantity", "observed_1", "observed_2", "observed_3")
        return {
            "line_no": line_no,
            "audit_name": self.rarely(
                self.choice([None, "stray"]), self.choice(AUDIT_NAMES[1:])
            ),
            "ts_raw": self.rarely(invalid_timestamp, self.time_text()),
            "bin": self.rarely(
                None, self.choice(["B00", *self.choices(BINS[20:], k=2)])
            ),
            "item_code": self.choice(ITEMS),
            "owner_code": self.choice(OWNERS),
            **{name: self.choice(NUMBER_TEXTS) for name in numeric_columns},
        }

    def record(self, endpoint: str) -> dict:
        raw_timestamp = self.rarely(self.choice([None, None, "soon"]), self.time_text())
        record = {
            "containers": {
                "name": self.rarely(None, self.bin()),
                "descriptor": self.rarely(None, {"name": self.choice(BIN_TYPES)}),
                "parentName": self.choice(SITES),
            },
            "containerDescriptors": {
                "name": self.choice([*BIN_TYPES, " Große "]),
                "isUsableForOrders": self.choice([True, False, None]),
                "isItemContainable": self.choice([True, False, None]),
                "subDivisionLength": self.choice([0, 2, None]),
                "subDivisionWidth": self.choice([1, 3, None]),
            },
            "containerTransactions": {
                "type": self.rarely("move", "MOVE"),
                "containerName": self.choice([self.bin(), "new", None]),
                "parentContainer": self.choice(SITES),
                "insertTime": raw_timestamp,
            },
            "inventoryTransactions": {
                "id": self.rarely(None, self.randrange(380, 420)),
                "type": self.choice(TXN_TYPES),
                "sourceContainerName": self.bin(),
                "quantity": self.choice([1, 2.5, -0.125, None]),
                "insertTime": raw_timestamp,
            },
            "audits": {
                "id": self.rarely(None, f"id{self.randrange(36, 44)}"),
                "status": self.choice(STATUSES[3:]),
                "createTime": raw_timestamp,
            },
        }[endpoint]
        return {key: value for key, value in record.items() if self.random() > 0.1} | {
            "x": [1]
        }

    def body(self, endpoint: str, page_count: int) -> str | None:
        items = [self.record(endpoint) for _ in range(self.randrange(6))]
        declared_page_count = self.rarely(
            self.choice([None, "2", 2.5, 0, -1, 9]), page_count
        )
        page = {"items": items, "pages": declared_page_count}
        text = json.dumps(
            page, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        malformed_bodies = [
            None,
            "",
            "<html>",
            text[:-3],
            text + text,
            f"[{text}]",
            '{"items":{},"pages":1}',
        ]
        return self.rarely(self.choice(malformed_bodies), text)

    def pages(self) -> list[tuple]:
        endpoints = ["containers", "containerDescriptors", "containerTransactions"]
        responses = []
        for endpoint in [*endpoints, "inventoryTransactions", "audits"]:
            for fetch_id in range(20):
                page_count = self.randrange(1, 4)
                page_numbers = [
                    n for n in range(1, page_count + 1) if self.random() > 0.06
                ]
                for page_no in page_numbers + self.choices(
                    range(5), k=self.randrange(2)
                ):
                    body = self.body(endpoint, page_count)
                    responses.append((fetch_id, endpoint, page_no, self.time(), body))
        self.shuffle(responses)
        return [(page_id, *page) for page_id, page in enumerate(responses)]

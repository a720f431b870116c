"""Test data for a ten-container site, with a hand-computed expected report and priority order."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.support import utc

_FETCHED_AT = utc("2024-06-01")

FEEDS = {
    "descriptors": [
        (0, "書籍 Bin 2x2", False, True, 2, 2),
        (1, "書籍 Bin 4x2", False, True, 4, 2),
        (2, "STD Bin 1x1", False, True, None, None),
        (3, "Order Tote", True, True, 1, 1),
        (4, "Legacy Tote", None, True, 1, 1),
    ],
    "bin_groups": [
        (0, "書籍", ["書籍 Bin 2x2", "書籍 Bin 4x2"], 2),
        (1, "STD", ["STD Bin 1x1"], 1),
    ],
    "containers": [
        ("B0", {"name": "書籍 Bin 2x2"}, "DOCK"),
        ("B1", {"name": "書籍 Bin 2x2"}, "ASRS-1"),
        ("B2", {"name": "書籍 Bin 4x2"}, "ASRS-1"),
        ("B3", {"name": "書籍 Bin 2x2"}, "ASRS-1"),
        ("B4", {"name": "書籍 Bin 2x2"}, "ASRS-1"),
        ("B5", {"name": "書籍 Bin 2x2"}, "ASRS-1"),
        ("B6", {"name": "STD Bin 1x1"}, "ASRS-1"),
        ("B7", {"name": " ORDER tote "}, "ASRS-1"),
        ("B8", {"name": "Legacy Tote"}, "ASRS-1"),
        ("B9", {"name": "書籍 bin 2x2"}, "ASRS-1"),
    ],
    "inventory": [
        {"site": "ASRS-1", "bin": "B1", "quantity": Decimal(5)},
        {"site": "\tASRS-1 ", "bin": "B1", "quantity": Decimal(7)},
        {"site": "ASRS-1", "bin": "B1"},
        {"site": "DOCK", "bin": "B2", "quantity": Decimal(9)},
        {"site": "ASRS-1", "bin": "B3", "quantity": Decimal("2.7")},
        {"site": "ASRS-1", "bin": "ZZ", "quantity": Decimal(1)},
    ],
    "container_txns": [
        (1, "MOVE", "B1", "ASRS-1", utc("2024-01-01"), _FETCHED_AT),
        (2, "MOVE", "B1", "ASRS-1", utc("2024-01-11 10:00"), _FETCHED_AT),
        (3, "MOVE", "B2", "DOCK", utc("2024-02-20"), _FETCHED_AT),
        (4, "MOVE", "B4", "ASRS-1", utc("2023-12-01"), _FETCHED_AT),
        (5, "MOVE", "B5", "ASRS-1", utc("2023-11-01"), _FETCHED_AT),
        (6, "MOVE", "B6", "ASRS-1", utc("2023-10-01"), _FETCHED_AT),
    ],
    "inventory_txns": [
        (1, "TRANSFER_USABLE", "B6", "B1", "X", None, utc("2024-01-05"), _FETCHED_AT),
        (
            2,
            "RECEIVE_USABLE",
            None,
            "B2",
            "X",
            None,
            utc("2024-01-10 15:00"),
            _FETCHED_AT,
        ),
        (3, "OTHER", "B3", None, "X", None, utc("2024-02-01"), _FETCHED_AT),
    ],
    "audits": [
        ("0", "A0", "COMPLETED", "CONTAINER", utc("2024-02-28")),
        ("1", "A1", "COMPLETED", "CONTAINER", utc("2024-03-02")),
        ("2", "A2", "RECEIVED", "CONTAINER", utc("2024-03-05")),
        ("3", "A3", "CANCELLED", "CONTAINER", utc("2024-03-06")),
        ("4", "A4", "COMPLETED", "CONTAINER", utc("2024-03-09")),
        ("5", "A5", "COMPLETED", "ITEM", utc("2024-03-10")),
    ],
    "audit_lines": [
        (0, "ASRS-1", "A0", "2024-02-28 00:00:00", "B1"),
        (1, "ASRS-1", "A1", "2024-03-02 00:00:00", "B4"),
        (2, "ASRS-1", "A1", "2024-03-01 00:00:00", "B4"),
        (3, "ASRS-1", "A1", "2024-03-02 00:00:00", "B5"),
        (4, "ASRS-1", "A1", "not a time", "B6"),
        (5, "ASRS-1", "A2", "2024-03-05 00:00:00", "B5"),
        (6, "ASRS-1", "A3", "2024-03-06 00:00:00", "B2"),
        (7, "ASRS-1", "A4", "2024-03-09 00:00:00", "B5"),
        (8, "ASRS-1", "A5", "2024-03-10 00:00:00", "B3"),
    ],
}

_MARCH_2 = date(2024, 3, 2)
_MARCH_5 = date(2024, 3, 5)

# B2 moved before B1 but on the same local date. B4's count uses the timestamp of its first line,
# not the earliest timestamp. B5's open audit is included and its third audit is excluded.
# B6's count has an audit name but a null date.
EXPECTED_REPORT = [
    ("B1", "書籍 Bin 2x2", 4, 3, 12, date(2024, 1, 11), None, None, None, None),
    ("B2", "書籍 Bin 4x2", 8, 0, 0, date(2024, 1, 11), None, None, None, None),
    ("B3", "書籍 Bin 2x2", 4, 1, 2, None, None, None, None, None),
    ("B4", "書籍 Bin 2x2", 4, 0, 0, date(2023, 12, 1), _MARCH_2, "A1", None, None),
    ("B5", "書籍 Bin 2x2", 4, 0, 0, date(2023, 11, 1), _MARCH_2, "A1", _MARCH_5, "A2"),
    ("B6", "STD Bin 1x1", 1, 0, 0, date(2024, 1, 5), None, "A1", None, None),
    ("B9", "書籍 bin 2x2", 1, 0, 0, None, None, None, None, None),
]

EXPECTED_PRIORITY = ["B1", "B2", "B3", "B4"]
